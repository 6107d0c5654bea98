"""Aligned tokens against a plain comparison of all byte ranges."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import token_alignment
from strata.workspace import staged

TEXTS = [None, "", " ", "Hello, wörld!  two  spaces\n\n\ttab", "日本語のテキスト", "<|endoftext|> </s> <s> <0x41> <unk>",
         "a▁b", "\x00\x1c\x85", "é ﬁ ½ 😀👩‍👩‍👧", "unusualwordformations" * 300, "x" * 3000, " " * 3000,
         "1234567.89 don't WE'LL", "same words here", "same words here",
         "a space at the end ", " i ", "a  ", "line \n "]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(text, both, byte_level):
    """Groups and links of one text, by comparing ranges token by token."""
    a, b = both
    source = " " + (text or "")
    ids = [byte_level.encode(source, add_special_tokens=False).ids, b.encode(text or "")]
    ranges = []
    for tokenizer, own in zip(both, ids):
        at, found = 0, []
        for i in own:
            found.append((at, at + len(tokenizer.pieces[i]), i))
            at = found[-1][1]
        ranges.append(found)
        if not text or b"".join(tokenizer.pieces[i] for i in own) != source.encode():
            return "", []
    ends = sorted({r[1] for r in ranges[0]} & {r[1] for r in ranges[1]})
    groups = ["|".join(",".join(str(i) for s, e, i in r if first <= s and e <= last) for r in ranges)
              for first, last in zip([0, *ends], ends)]
    marks = sorted({e for r in ranges for _, e, _ in r})
    links = [tuple(next(i for s, e, i in r if s < mark <= e) for r in ranges) for mark in marks]
    return ";".join(groups), links


def test_groups_and_links(spark, paths, monkeypatch):
    both = token_alignment.tokenizers(*paths)
    byte_level = Tokenizer.from_file(paths[0])
    byte_level.encode_special_tokens = True
    short = [t if t is None else t[:400] for t in TEXTS]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(short)] + [(None, "x", 1)],
                                 "doc_id bigint, text string, n_a int")
    found = staged(token_alignment.aligned(docs, *paths).withColumn("row", F.monotonically_increasing_id()), "links")
    got = {r.doc_id: r for r in found.collect()}
    want = {i: plain(t, both, byte_level) for i, t in enumerate(short)} | {None: plain("x", both, byte_level)}
    assert sum(not links for _, links in want.values()) < len(want) / 2
    total = Counter(pair for _, links in want.values() for pair in links)
    highest = {b: max(n for (_, other), n in total.items() if other == b) for _, b in total}
    for frequent in (5, 100_000):
        counts = {r.row: r for r in token_alignment.link_counts(found, frequent).collect()}
        for doc_id, (groups, links) in want.items():
            r = got[doc_id]
            assert (r.groups, r.n_links) == (groups, len(links)), doc_id
            assert r.n_groups == (groups.count(";") + 1 if groups else 0)
            assert Counter(dict(zip(r.pairs, r.times))) == Counter(a << 32 | b for a, b in links)
            assert bool(links) == (r.row in counts)
            if links:
                assert counts[r.row].count_sum == sum(total[p] for p in links)
                assert counts[r.row].n_best == sum(total[p] == highest[p[1]] for p in links)
    assert token_alignment.aligned(docs.limit(0), *paths).collect() == []


def test_byte_level_ids_and_long_texts(paths, monkeypatch):
    monkeypatch.setattr(token_alignment, "SPAN", 50)
    both = token_alignment.tokenizers(*paths)
    byte_level = Tokenizer.from_file(paths[0])
    byte_level.encode_special_tokens = True
    aligner = token_alignment.Aligner(*both)
    for text in filter(None, TEXTS):
        ids = byte_level.encode(" " + text, add_special_tokens=False).ids
        assert both[0].encode(" " + text) == ids
        n_a, _, _, n_links, groups, *_ = next(aligner.align([text]))
        if n_a:
            assert [int(i) for g in groups.split(";") for i in g.split("|")[0].split(",")] == ids
            assert n_links >= n_a
