"""Packed sequences hold every token once, as the tokenizer gives them."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from strata.llm.packing import pack, packed, window_fillings


def test_pieces_cover_all_lengths():
    rng = np.random.default_rng(1)
    for sizes in ([], [1], [4096], [9000, 1, 2], rng.integers(1, 5000, 700).tolist(), [300] * 900,
                  [2048] * 50 + [1024] * 100):
        pieces = pack(sizes, 4096, window_fillings())
        held, rows = defaultdict(list), defaultdict(list)
        for doc, start, length, sequence, offset in pieces:
            held[doc].append((start, length))
            rows[sequence].append((offset, length))
        for parts, totals in ((held, dict(enumerate(sizes))), (rows, None)):
            for key, spans in parts.items():
                at = 0
                for start, length in sorted(spans):
                    assert start == at and length > 0
                    at += length
                assert at == totals[key] if totals else at <= 4096
        assert len(held) == len(sizes)
        waste = sum(4096 - n for r in rows.values() if (n := sum(x for _, x in r)) & (n - 1))
        assert waste <= 0.01 * sum(sizes)


def test_ids_match_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "Hello, WORLD! don't", "é á 　x\x1cy\x85z", "<|endoftext|> a", "many words " * 5000,
             "same", "same", "\x00 \n\t"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)] + [(None, "no id", 5)],
                                 "doc_id bigint, text string, length int")
    found = defaultdict(list)
    for r in packed(docs, path).collect():
        assert len(r.ids) == 4 * r.length
        found[r.doc_id].append((r.start, r.ids, r.doc_tokens))
    tokenizer = Tokenizer.from_file(path)
    for doc, text in [*enumerate(texts), (None, "no id")]:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted(found[doc])
        assert np.frombuffer(b"".join(p[1] for p in pieces), "<u4").tolist() == want
        assert all(p[2] == len(want) for p in pieces)
    assert packed(docs.limit(0), path).collect() == []
