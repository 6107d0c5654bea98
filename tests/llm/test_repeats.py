"""Suffix arrays against plain sorting, and cut passages against brute force."""

import random
from collections import Counter

import numpy as np
import pytest

from strata.llm import repeats
from strata.llm.repeats import drop_repeats, text_digest, without_repeats
from strata.llm.suffix_array import common_prefixes, suffix_array
from strata.workspace import staged


def test_suffix_array_is_sorted():
    rng = random.Random(1)
    for _ in range(500):
        letters = rng.choice([1, 2, 3, 10])
        text = [rng.randint(1, letters) for _ in range(rng.randint(0, 60))]
        if rng.random() < 0.3:
            text = (text[:5] * 20)[:80]
        text.append(0)
        array = np.array(text, np.uint16)
        order = suffix_array(array, 200)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(array, order, np.array([], int), 1024)
        for before, at in zip(order, order[1:]):
            a, b = text[at:], text[before:]
            assert shared[at] == next(i for i, (x, y) in enumerate(zip(a, b)) if x != y)


def plain_cut(texts, width):
    found = Counter(t[i:i + width] for t in texts for i in range(len(t) - width + 1))
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - width + 1):
            if found[t[i:i + width]] > 1:
                gone[i:i + width] = [True] * width
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)

    def letters(n):
        return "".join(rng.choice("abcdé ñ\n") for _ in range(n))

    shared = [letters(n) for n in (70, 99, 100, 101, 150, 400)]
    texts = [None, "", "short", "short", "x" * 99, "x" * 100, "y" * 101, "ab" * 2000, "z" * 3000,
             "é" * 60, letters(5000)]
    texts += [letters(rng.randint(0, 300)) + rng.choice(shared) + letters(rng.randint(0, 300))
              + rng.choice(shared) for _ in range(40)]
    texts += texts[-3:] * 5
    return [(i, t, f"digest{i}", None) for i, t in enumerate(texts)] + [(None, None, None, 1)] * 2


@pytest.mark.parametrize("most", [repeats.MOST_SORTED, 1000, 0])
def test_cuts_match_brute_force(spark, rows, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_SORTED", most)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, digest string, kept int")
    found = {bytes(r.digest): r for r in without_repeats(docs, 100).collect()}
    ids = {r[0]: bytes(r[1]) for r in docs.select("doc_id", text_digest()).collect()}
    cuts = list(plain_cut([(r[1] or "").encode() for r in rows], 100))
    assert sum(c[1] > 0 for c in cuts) > 30
    for row, cut in zip(rows, cuts):
        got = found[ids[row[0]]]
        assert (got.n_bytes, got.n_removed, got.n_spans, bytes(got.kept)) == cut, row
    out = drop_repeats(docs, 100)
    assert out.columns == docs.columns
    want = [(r[0], None if r[1] is None else c[3].decode("utf-8", "ignore"), r[2], r[3])
            for r, c in zip(rows, cuts)]
    assert sorted(map(repr, map(tuple, out.collect()))) == sorted(map(repr, want))


def test_copies_of_a_text_are_gathered_once(spark, monkeypatch):
    tables = {}
    monkeypatch.setattr(repeats, "staged", lambda df, name: tables.setdefault(name, staged(df, name)))
    rng = random.Random(3)
    text = "".join(rng.choice("abcdefgh ") for _ in range(1500))
    docs = spark.createDataFrame([(i, text) for i in range(300)], "doc_id bigint, text string")
    assert [r.n_removed for r in without_repeats(docs, 100).collect()] == [1500]
    members = tables["repeated-stretches"]
    assert members.count() == members.select("digest", "start").distinct().count() < 300


def test_passage_quoted_amid_different_text(spark, monkeypatch):
    tables = {}
    monkeypatch.setattr(repeats, "staged", lambda df, name: tables.setdefault(name, staged(df, name)))
    monkeypatch.setattr(repeats, "MOST_SORTED", 20_000)
    rng = random.Random(4)
    passage, *edges = ["".join(rng.choice("abcdefgh ") for _ in range(150)) for _ in range(801)]
    texts = [a + passage + b for a, b in zip(edges[::2], edges[1::2])]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = sorted((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs, 100).collect())
    assert got == sorted(plain_cut([t.encode() for t in texts], 100))
    assert tables["large-groups"].count() and tables["single-strings"].count()


def test_no_documents_and_narrow_widths(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert without_repeats(docs).collect() == [] and drop_repeats(docs).collect() == []
    with pytest.raises(ValueError, match="width"):
        without_repeats(docs, 10)
