"""Held-out accuracy of the quality model, and rows it must tolerate."""

import random

from strata.llm.quality_model import quality_scores


def test_held_out_accuracy(spark):
    rng = random.Random(3)
    words = ["alpha", "beta", "of", "the", "stream", "river", "été"]

    def text(good):
        end = rng.choice([" ", "  ", ", "]) if good else rng.choice(["### ", " | ", "!! "])
        return end.join(rng.choice(words) for _ in range(rng.randint(5, 80)))

    rows = [(i, text(i % 3 > 0), 1) for i in range(900)]
    rows += [(None, None, 1), (1000, "", 1), (1001, "word " * 100_000, 1), (1000, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, x int")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 900, 2)] + [
        (1, None), (None, 1), (3, 7), (5, 0), (5, 1)], "doc_id bigint, quality int")
    got = quality_scores(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 2]
    assert sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in held) > 0.95 * len(held)
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_scores(docs.limit(0), labels).collect() == []
