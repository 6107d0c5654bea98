"""Quality rules for documents, in DataFrame functions throughout.

Fixed rules count words, symbols, repeated lines and repeated phrases. Documents
that pass them are weighed by their word n-grams: hashed into a fixed number of
buckets, the n-grams of trusted texts form one multinomial and those of the
whole corpus another, and a document's score is the mean log ratio of the two
over its own n-grams.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.workspace import staged

SPACE = r"[\x20\x09-\x0D]+"
BUCKETS = 10_000
SMOOTHING = 5.0
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in runs of three words that occur more than once."""

    def covered(starts: Column) -> Column:
        return F.aggregate(F.transform(starts, lambda at, i: F.least(
            F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3)))), F.lit(0), lambda n, v: n + v)

    def starts(runs: Column) -> Column:
        return F.array_sort(F.transform(F.filter(runs, lambda r, i: (
            r.run == F.get(runs, i + 1).run) | ((i > 0) & (
                r.run == F.get(runs, F.greatest(i - 1, F.lit(0))).run))), lambda r: r["at"]))

    def among(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), _bound(
            _bound(ordered, starts), covered)).otherwise(0)

    def runs(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 3, F.greatest(F.size(hashes) - 2, F.lit(0))), lambda h, i: (
            F.xxhash64(h, F.get(hashes, i), F.get(hashes, i + 1))))

    return _bound(_bound(F.transform(words, lambda w: F.xxhash64(w)), runs), among)


def base_counts(text: Column) -> Column:
    """A struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``.

    Words end at ASCII white space. A repeated line holds a word and equals an
    earlier line; repeated words lie in runs of three words that occur twice or
    more in the text, the first occurrence included. A null text has no words.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, SPACE), "")
    counts = [
        _bound(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated"))),
        F.length(F.regexp_replace(text, SPACE, "")),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))]
    return _bound(F.struct(*[c.alias(n) for c, n in zip(counts, "wcsl")]), lambda c: F.struct(*[
        v.cast("bigint").alias(n) for v, n in zip((c.w.n, c.c, c.s, c.l, c.w.repeated), COUNTS)]))


def ngram_buckets(text: Column) -> Column:
    """Buckets of a text's words, signs and pairs of neighbours, lower-cased."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"), 0)
    return _bound(F.transform(tokens, lambda t: F.xxhash64(t)), lambda h: F.transform(
        F.concat(h, F.transform(F.slice(h, 2, F.greatest(F.size(h) - 1, F.lit(0))), lambda t, i: (
            F.xxhash64(t, F.get(h, i))))), lambda v: F.pmod(v, F.lit(BUCKETS))))


def bucket_weights(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """One row with the log ratio of every bucket, trusted texts to all texts.

    Counts cover all rows of ``docs``; those whose ``doc_id`` is in
    ``trusted_ids`` form the target. ``SMOOTHING`` n-grams are added to the target's
    count and to the count its share of the corpus would give, so a bucket with
    little evidence weighs about 0.
    """
    ids = trusted_ids.select("doc_id", F.lit(True).alias("trusted")).distinct()
    counts = (docs.where("text is not null").select("doc_id", "text").join(ids.hint("merge"), "doc_id", "left")
              .select("trusted", F.explode(ngram_buckets(F.col("text"))).alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("raw"), F.count("trusted").alias("target")))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").alias("bucket"))
    filled = staged(every.join(counts, "bucket", "left").na.fill(0), "ngram-counts")
    total = filled.agg(F.sum("raw").alias("all_raw"), F.sum("target").alias("all_target"))
    expected = F.col("raw") * F.col("all_target") / F.greatest("all_raw", F.lit(1))
    ratio = F.log((F.col("target") + SMOOTHING) / (expected + SMOOTHING))
    return filled.join(F.broadcast(total)).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("bucket", ratio.alias("weight")))),
        lambda b: b.weight).alias("weights"))


def judged(docs: DataFrame, trusted_ids: DataFrame, min_words: int = 50,
           max_repeat_percent: int = 50, min_score: float = -0.25) -> DataFrame:
    """``docs`` with the base counts, ``base_failed``, ``score`` and ``kept``.

    ``base_failed`` marks texts under ``min_words`` or with more than
    ``max_repeat_percent`` of their words in repeated runs. ``score`` is the mean
    log likelihood ratio of the text's n-grams, 0 for a text without any; a text
    typical of the corpus and of the trusted texts scores near 0, one made of
    n-grams the trusted texts lack scores well below. ``kept`` is true for texts
    that pass the base rules and score ``min_score`` or more: the same text gets
    the same verdict everywhere. A null text has no words and fails. Rows and other
    columns stay; columns of these names are replaced. Without trusted texts all
    scores are 0.
    """
    new = [*COUNTS, "base_failed", "score", "kept"]
    columns = [c for c in docs.columns if c not in new]
    weights = staged(bucket_weights(docs, trusted_ids), "ngram-weights").scalar()
    ratio = _bound(ngram_buckets(F.coalesce("text", F.lit(""))), lambda buckets: F.aggregate(
        buckets, F.lit(0.0), lambda total, b: total + F.get("_weights", b.cast("int"))
    ) / F.greatest(F.size(buckets), F.lit(1)))

    def verdict(rated: Column) -> Column:
        failed = (rated.base.n_words < min_words) | (
            100 * rated.base.n_repeat_words > max_repeat_percent * rated.base.n_words)
        return F.struct(*[rated.base[c].alias(c) for c in COUNTS], failed.alias("base_failed"),
                        rated.score.alias("score"), (~failed & (rated.score >= min_score)).alias("kept"))

    # One expression for all verdicts: a filter on one of them works out a text once, not once for each rule.
    rated = F.struct(base_counts(F.col("text")).alias("base"), ratio.alias("score"))
    return docs.select(*columns, weights.alias("_weights")).select(
        *columns, _bound(rated, verdict).alias("_rated")).select(*columns, "_rated.*")


def passing(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judged`` keeps, unchanged."""
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "text")
    return judged(rows, trusted_ids).where("kept").select("_row.*")
