"""Rule counts against plain Python, and verdicts on good and broken texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.llm.quality_rules import base_counts, judged, passing

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    text = text or ""
    words = re.findall(WORD, text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 7))) for _ in range(200)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    good = [prose(rng.randint(60, 300)) + ".\n" + prose(20) for _ in range(60)]
    broken = ["### ".join(prose(1) for _ in range(80)) for _ in range(15)]
    odd = [None, "", " \n\x0b ", "a", "a b c", "a b c a b c", "é ü x", "x " * 60,
           "one line\none line\n\n\none line", prose(30_000), "\U0001f600 <b> | #"]
    return [(i, t, "keep", 7) for i, t in enumerate(good + broken + odd)] + [(None, good[0], None, None)]


def test_counts_match_plain_python(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_words string, score int")
    got = docs.select("doc_id", base_counts(F.col("text")).alias("c")).select("doc_id", "c.*").collect()
    want = {r[0]: plain_counts(r[1]) for r in rows}
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[1:] == want[r.doc_id], r


def test_verdicts(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_words string, score int")
    trusted = spark.createDataFrame([(i,) for i in range(0, 60, 2)] * 2 + [(None,)], "doc_id bigint")
    found = {r.doc_id: r for r in judged(docs, trusted).collect()}
    assert all(found[i].kept for i in range(60))
    assert not any(found[i].kept or found[i].base_failed for i in range(60, 75))
    assert all(found[i].base_failed and not found[i].kept for i in range(75, 84))
    kept = passing(docs, trusted)
    assert kept.columns == docs.columns
    assert sorted(map(repr, kept.collect())) == sorted(
        repr(r) for r in docs.collect() if found[r.doc_id].kept)


def test_filter_counts_each_text_once(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_words string, score int")
    plan = passing(docs, docs.select("doc_id"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[^#*$%&|<>]+") == 1


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert judged(docs, docs).collect() == [] and passing(docs, docs).collect() == []
