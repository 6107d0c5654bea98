"""Byte-pair ids against tiktoken, and the way back."""

import os
import random

import tiktoken

from strata.llm.byte_pairs import PATTERN, byte_pairs, round_trip


def test_ids_and_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = [None, "", "  a  b\n\n c", "don't 12 3a\x1cb\x85 日本語 😀😀 <|endoftext|>", "a" * 300, " " * 300,
             "\x00", "unusualwordformations " * 5000, "same", "same"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "x", 1)],
                                 "doc_id bigint, text string, ids int")
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=byte_pairs(path).ranks,
                              special_tokens={})
    want = {i: t or "" for i, t in enumerate(texts)} | {None: "x"}
    got = round_trip(docs, path).collect()
    assert len(got) == len(want)
    for r in got:
        assert r.ids == plain.encode_ordinary(want[r.doc_id])
        assert bytes(r.decoded) == want[r.doc_id].encode()
    assert round_trip(docs.limit(0), path).collect() == []


def test_long_words():
    pairs = byte_pairs(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    rng = random.Random(3)
    words = ["a" * 100_000, "abab" * 20_000, "=" * 9999 + "-" * 7777, "日本語" * 3000,
             "".join(rng.choices("acgt", k=10_000)), "".join(rng.choices("etaoinshr", k=1500)),
             "".join(rng.choices(["the", "and", "ing", "ation", "th", "e"], k=700))]
    assert [ids.tolist() for ids in pairs.encode(words)] == [plain.encode_ordinary(w) for w in words]
