"""Secrets in texts: fixed patterns, and long tokens that look random.

Besides keys in known forms, a long token is a secret when nothing in it looks
written. Its encoding is inferred from its letters; tests of uniformity, of runs
and of serial correlation must all fit random draws from that alphabet. Short
tokens pass such tests by chance, so each also gets the chance that an ordinary
word or name of its length changes between letters, capitals and digits as often.
A false-discovery procedure over the tokens of the whole corpus sets the limit.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.spans import SPANS, touching_none, without_spans
from strata.llm.staging import memory_returned

KINDS = ["assign", "access", "hex", "random"]
ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}")
#: Alphabets by encoding, narrowest first.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper-case hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower-case alphanumeric": "abcdefghijklmnopqrstuvwxyz0123456789",
    "upper-case alphanumeric": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "alphanumeric": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-",
}
#: How often neighbours in ordinary names differ in sort: letters, capitals, digits.
ORDINARY_CHANGES = 0.1
#: Steps of the histogram of chances, in decimal orders of magnitude, and their number.
STEP, STEPS = 0.1, 400


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """What the fixed patterns find, by start, then kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _tail(z: float) -> float:
    """The chance that a normal variable lies at least this far from its mean."""
    return math.erfc(abs(z) / math.sqrt(2))


def looks_random(token: str) -> bool:
    """Whether uniformity, runs and serial correlation all fit random draws."""
    body = token.rstrip("=")
    letters = next((a for a in ALPHABETS.values() if set(body) <= set(a)), None)
    if letters is None:
        return False
    size, n = len(letters), len(body)
    values = np.array([letters.index(c) for c in body], float)
    expected = n / size
    chi = ((np.bincount(values.astype(int), minlength=size) - expected) ** 2).sum() / expected
    uniform = ((chi / (size - 1)) ** (1 / 3) - 1 + 2 / (9 * (size - 1))) / math.sqrt(2 / (9 * (size - 1)))
    high = values >= size / 2
    ones = int(high.sum())
    mean = 2 * ones * (n - ones) / n + 1
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    runs = (1 + int((high[1:] != high[:-1]).sum()) - mean) / spread
    centred = values - values.mean()
    serial = (centred[1:] * centred[:-1]).sum() / max((centred ** 2).sum(), 1e-9) * math.sqrt(n)
    return min(_tail(max(uniform, 0)), _tail(runs), _tail(serial)) >= 0.01 / 3


def ordinary_chance(token: str) -> float:
    """Minus log10 of the chance that an ordinary name of this length is as mixed."""
    sort = [c.isdigit() + 2 * c.isupper() for c in token.rstrip("=")]
    n, k = len(sort) - 1, sum(a != b for a, b in zip(sort, sort[1:]))
    if k <= n * ORDINARY_CHANGES:
        return 0.0
    share = k / n
    gain = share * math.log10(share / ORDINARY_CHANGES)
    if share < 1:
        gain += (1 - share) * math.log10((1 - share) / (1 - ORDINARY_CHANGES))
    return n * gain


def tested_tokens(text: str, fixed: list[tuple]) -> list[tuple[int, int, float]]:
    """Long tokens outside the fixed spans: start, end and evidence, 0 unless they look random."""
    found = []
    for start, end in touching_none([m.span() for m in TOKEN.finditer(text)], fixed):
        evidence = ordinary_chance(text[start:end])
        found.append((start, end, evidence if evidence and looks_random(text[start:end]) else 0.0))
    return found


def _evidence(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(STEPS, np.int64)
    for batch in batches:
        for text in batch.column("text").to_pylist():
            for _, _, evidence in tested_tokens(text, fixed_spans(text)):
                counts[min(int(evidence / STEP), STEPS - 1)] += 1
    at = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["step", "n"])


def evidence_limit(docs: DataFrame, false_share: float = 0.01) -> float:
    """The evidence from which at most ``false_share`` of the tokens found are ordinary.

    Benjamini and Hochberg's procedure over every long token of ``docs``, on a
    histogram of fixed size. Infinite where no token qualifies.
    """
    rows = (docs.where("text is not null").select("text").mapInArrow(memory_returned(_evidence), "step bigint, n bigint")
            .groupBy("step").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(STEPS)
    for step, n in rows:
        counts[step] = n
    least = np.arange(STEPS) * STEP
    found = counts[::-1].cumsum()[::-1]
    good = np.flatnonzero((found > 0) & (least > 0) & (
        counts.sum() * 10.0 ** -least <= false_share * found))
    return float(least[good[0]]) if len(good) else math.inf


def all_spans(text: str, limit: float) -> list[tuple[str, int, int, bool]]:
    """Fixed spans, and random tokens whose evidence reaches ``limit``, by start, then kind."""
    fixed = fixed_spans(text)
    spans = [(*s, True) for s in fixed] + [
        ("random", start, end, False) for start, end, evidence in tested_tokens(text, fixed) if evidence >= limit]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def with_secrets(docs: DataFrame, limit: float) -> DataFrame:
    """``docs`` without ``text`` but with ``spans``: kind, start, end, and whether a fixed pattern found it.

    Positions are code points, ends exclusive; spans come by start, then kind
    (assigned values, access keys, hexadecimal strings, random tokens). A null or
    empty text has none. Rows and other columns stay; a column named ``spans`` is
    replaced.
    """
    kinds = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[dict(zip(("kind", "start", "end", "base"), s)) for s in all_spans(text or "", limit)]
                    for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(rows, pa.list_(kinds))], ["row", "spans"])

    rest = [c for c in docs.columns if c not in ("text", "spans")]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *rest).alias("row"), "text")
    schema = rows.select("row", F.lit(None).cast(SPANS).alias("spans")).schema
    return rows.mapInArrow(memory_returned(run), schema).select(*[F.col("row").getField(c).alias(c) for c in rest], "spans")


def redacted(docs: DataFrame, limit: float) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``<secret>``; a null text stays null."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text and without_spans(text, [("secret", *s[1:]) for s in all_spans(text, limit)])
                     for text in batch.column("text").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(memory_returned(run), docs.schema)
