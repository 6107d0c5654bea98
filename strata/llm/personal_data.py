"""Personal data in texts: fixed patterns, and candidates judged by boosted trees.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers. Wider
patterns propose further spans, which may overlap. Boosted trees trained on the
corpus itself judge them by their form and the words around them. Positive examples
are spans that a fixed pattern confirms, rewritten in place without the marks it
needs; negative ones are dates, versions, prices and other numbers that can't be
personal. The threshold is set on examples kept out of training.
"""

from __future__ import annotations

import random
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.boosting import BoostedTrees
from strata.llm.spans import SPANS, touching_none, without_spans
from strata.llm.staging import memory_returned
from strata.workspace import staged

KINDS = ["email", "ip", "card", "phone"]
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
SPELT = re.compile(r"[\[(]at[\])]")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Wider patterns: number groups of any layout, and addresses spelt out in words.
PROPOSED = [
    ("phone", re.compile(r"(?<![\w.+])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,5}){1,4}(?![\w])")),
    ("card", re.compile(r"(?<![\w.])[0-9]{4}(?:[ .-]?[0-9]{4}){2}[ .-]?[0-9]{1,7}(?![\w])")),
    ("ip", re.compile(r"(?<![\w.])[0-9]{1,3}(?: ?\. ?[0-9]{1,3}){3}(?![\w])")),
    ("email", re.compile(r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]+(?:(?:\.| \. | ?[\[(]dot[\])] ?)[\w-]+)+")),
]
#: Words that announce each kind.
CUES = {"email": ("mail", "contact"), "ip": ("ip", "host", "server", "address"),
        "card": ("card", "visa", "credit", "account"), "phone": ("phone", "call", "tel", "fax", "mobile")}
CONTEXT = 30
#: How far an example looks for a space to stand at; without one it stands at the end of the text.
LONGEST_WORD = 10_000
#: Numbers that are no personal data: dates, times, years, and amounts beside a currency.
DATE = re.compile(r"(?:19|20)[0-9]{2}([./-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([./-])[0-3]?[0-9]\2(?:19|20)[0-9]{2}"
                  r"|(?:19|20)[0-9]{2}[ /-](?:19|20)[0-9]{2}")
MONEY_BEFORE, MONEY_AFTER = re.compile(r"(?:[$€£¥]|USD|EUR|GBP) ?$"), re.compile(r" ?(?:[$€£¥]|USD|EUR|GBP)")
VERSION_BEFORE = re.compile(r"(?:version|release|build) $", re.I)
LEAST_PHONE = 7
#: Steps between 0 and 1 at which a threshold may lie.
LEVELS = 10_000


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """What the fixed patterns find, by kind and start."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > last and (text[begin - 1] in "._%+-" or (
                text[begin - 1].isascii() and text[begin - 1].isalnum())):
            begin -= 1
        if begin < at and (domain := DOMAIN.match(text, at + 1)):
            last = domain.end()
            found.append(("email", begin, last))
        at = text.find("@", max(at + 1, last))
    if not DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text)
              if m.end() - m.start() > 15 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Form and context of a proposed span."""
    span, digits = text[start:end], _digits(text[start:end])
    before, after = text[max(0, start - CONTEXT):start].lower(), text[end:end + CONTEXT].lower()
    numbers = [g for g in re.split(r"[^0-9]+", span) if g]
    groups = [len(g) for g in numbers] or [0]
    return [KINDS.index(kind), end - start, len(digits), len(groups), max(groups), min(groups),
            groups[-1], luhn(digits) if digits else 0, span.count("."), span.count("-"), span.count(" "),
            span.count("("), before.endswith("+"), sum(c.isdigit() for c in before),
            sum(c.isdigit() for c in after), any(c in before for c in CUES[kind]),
            any(c in before for k in KINDS if k != kind for c in CUES[k]), len(set(digits)),
            any(len(g) == 4 and g[:2] in ("19", "20") for g in numbers),
            max((min(int(g[-9:]), 1000) for g in numbers), default=0)]


def proposals(text: str) -> list[tuple[str, int, int]]:
    """Spans that may be personal data; they may overlap."""
    if not DIGIT.search(text) and not SPELT.search(text):
        return []
    return [(kind, *m.span()) for kind, pattern in PROPOSED for m in pattern.finditer(text)]


def disguised(kind: str, span: str, rng: random.Random) -> str:
    """A span that a fixed pattern found, in a form that lacks the marks this pattern needs."""
    if kind == "email":
        name, host = span.split("@", 1)
        gap, (left, right) = rng.choice(["", " "]), rng.choice(["[]", "()"])
        dot = rng.choice([".", f"{gap}{left}dot{right}{gap}"])
        return f"{name}{gap}{left}at{right}{gap}{host.replace('.', dot)}"
    if kind == "ip":
        return span.replace(".", rng.choice([". ", " .", " . "]))
    if kind == "card":
        digits = _digits(span)
        return ".".join(digits[i:i + 4] for i in range(0, 16, 4)) + digits[16:]
    groups = re.findall("[0-9]+", span)
    if len(groups[0]) < 4 and sum(map(len, groups[1:])) >= LEAST_PHONE and (
            len(groups[0]) == 1 or rng.random() < 0.7):
        groups = groups[1:]
        if rng.random() < 0.3:
            groups[0] = "0" + groups[0]
    if rng.random() < 0.3:
        groups[0] = f"({groups[0]})"
        return groups[0] + " " + rng.choice(" -").join(groups[1:])
    return rng.choice(" -./").join(groups)


def impersonal_number(rng: random.Random) -> str:
    """A date, version, amount, order number or the like, in a form that may be proposed."""
    n = rng.randint
    year, month, day = n(1900, 2099), n(1, 12), n(1, 31)
    sort = n(0, 6)
    if sort == 0:
        return rng.choice("-/.").join([f"{year}", f"{month:02}", f"{day:02}"])
    if sort == 1:
        return rng.choice("-/.").join([f"{day:02}", f"{month:02}", f"{year}"])
    if sort == 2:
        return f"{year}{rng.choice('-/ ')}{n(1900, 2099)}"
    if sort == 3:
        return ".".join(str(n(10, 99)) for _ in range(n(2, 3))) + rng.choice(["", f".{n(100, 9999)}"])
    if sort == 4:
        return rng.choice(" .").join([str(n(10, 999)), *[f"{n(0, 999):03}" for _ in range(n(1, 2))]])
    if sort == 5:
        return rng.choice([". ", " .", " . "]).join(map(str, [n(256, 999), *[n(0, 999) for _ in range(3)]]))
    digits = f"{n(10 ** 15, 10 ** 16 - 1)}"
    digits = digits[:-1] + str((int(digits[-1]) + luhn(digits)) % 10)
    return rng.choice(["", " ", ".", "-"]).join(digits[i:i + 4] for i in range(0, 16, 4))


def impersonal(text: str, kind: str, start: int, end: int) -> bool:
    """Whether a proposed span is clearly no personal data."""
    span = text[start:end]
    digits = _digits(span)
    if kind == "email":
        return False
    if kind == "ip":
        return any(int(g) > 255 for g in re.findall("[0-9]+", span))
    if kind == "card":
        return not luhn(digits)
    return bool(len(digits) < LEAST_PHONE or DATE.fullmatch(span) or MONEY_AFTER.match(text, end)
                or MONEY_BEFORE.search(text[max(0, start - 5):start])
                or VERSION_BEFORE.search(text[max(0, start - 9):start]))


def _free(text: str) -> list[tuple[str, int, int]]:
    """Proposals that touch no fixed span."""
    spans = proposals(text)
    return touching_none(spans, fixed_spans(text)) if spans else []


def examples(text: str) -> Iterator[tuple[list[float], bool]]:
    """Features of proposals that no fixed span touches, and whether they are personal data."""
    for span in _free(text):
        if impersonal(text, *span):
            yield features(text, *span), False
    for kind, start, end in fixed_spans(text):
        rng = random.Random(zlib.crc32(f"{start} {text[max(0, start - CONTEXT):end]}".encode("utf-8", "replace")))
        gap = rng.randrange(len(text))
        gap = text.find(" ", gap, gap + LONGEST_WORD)
        gap = len(text) if gap < 0 else gap
        for own, low, high, new in ((kind, start, end, disguised(kind, text[start:end], rng)),
                                    (None, gap, gap, f" {impersonal_number(rng)}")):
            before = text[max(0, low - 2 * CONTEXT):low]
            near = before + new + text[high:high + 2 * CONTEXT]
            first, last = len(before), len(before) + len(new)
            for span in _free(near):
                if span[1] < last and first < span[2] and (span[0] != own or span[1:] == (first, last)):
                    yield features(near, *span), span[0] == own


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [e for text in batch.column("text").to_pylist() for e in examples(text)]
        yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.list_(pa.float64())),
                                          pa.array([y for _, y in found], pa.bool_())], ["x", "y"])


class Judge:
    """Boosted trees and the threshold from which a proposal is personal data.

    ``found`` has examples: ``x``, ``y``, how many places ``n`` gave each, the ``share`` of its
    sort that was drawn, and whether it is ``held`` out of training to set the threshold. The
    share of right answers must reach ``precision`` for distinct examples and for all places.
    """

    def __init__(self, found: DataFrame, precision: float):
        self.trees, self.threshold = None, np.inf
        sizes = {(r.held, r.y): r.size for r in found.groupBy("held", "y").agg(F.count(F.lit(1)).alias("size")).collect()}
        if min(sizes.get(sort, 0) for sort in ((False, True), (False, False), (True, True))) < 5:
            return
        self.trees = trees = BoostedTrees(found.where(~F.col("held")))

        def levels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    x = batch.column("x").flatten().to_numpy().reshape(len(batch), -1)
                    level = pa.array((trees.score(x) * LEVELS).astype(np.int64))
                    yield pa.RecordBatch.from_arrays([level, *batch.columns[1:]], ["level", "y", "forms", "places"])

        forms = 1 / F.col("share")
        sums = found.where("held").select("x", "y", forms.alias("forms"), (forms * F.col("n")).alias("places")).mapInArrow(
            levels, "level bigint, y boolean, forms double, places double").groupBy("level").agg(*[
                F.sum(F.when(F.col("y") | F.lit(every), F.col(c)).otherwise(0.0)).alias(f"{c}_{every}")
                for every in (False, True) for c in ("forms", "places")]).orderBy(F.desc("level")).collect()
        totals = np.cumsum([r[1:] for r in sums], axis=0)
        good = np.flatnonzero((totals[:, :2] / totals[:, 2:]).min(axis=1) >= precision)
        if good.size:
            self.threshold = max(0.5, sums[good[-1]].level / LEVELS)

    def accepted(self, x: list) -> list[int]:
        """The proposals that score the threshold or more, best first."""
        score = self.trees.score(np.array(x, float))
        return [i for i in np.argsort(-score, kind="stable").tolist() if score[i] >= self.threshold]


def trained_judge(docs: DataFrame, max_examples: int | None = None, precision: float = 0.98) -> Judge:
    """A judge fitted to all examples from all of ``docs``.

    Equal examples count as one, so text that many documents share doesn't crowd out
    the rest. Spark fits the trees and counts right answers where the examples lie.
    ``precision`` must hold for the distinct examples kept out of training and for all
    their occurrences. With ``max_examples`` about so many are drawn, dealt evenly to the
    kinds and to both answers. With too few examples of either sort the judge accepts nothing.
    """
    found = staged(docs.where("text is not null").select("text").mapInArrow(memory_returned(_examples), "x array<double>, y boolean")
                   .groupBy("x", "y").agg(F.count(F.lit(1)).alias("n")), "examples")
    share = F.lit(1.0)
    if max_examples:
        sorts = found.groupBy(F.col("x")[0].alias("kind"), "y").agg(F.count(F.lit(1)).alias("n")).collect()
        for kind, y, n in sorts:
            share = F.when((F.col("x")[0] == kind) & (F.col("y") == y),
                           min(1.0, max_examples / len(sorts) / n)).otherwise(share)
    drawn = F.pmod(F.xxhash64("x"), F.lit(1 << 30)) < F.col("share") * (1 << 30)
    return Judge(found.withColumn("share", share).where(drawn).withColumn(
        "held", F.pmod(F.xxhash64("x", F.lit(1)), F.lit(4)) == 0), precision)


def all_spans(text: str, judge: Judge) -> list[tuple[str, int, int, bool]]:
    """Fixed spans and accepted proposals that touch none of them, by kind and start."""
    fixed = fixed_spans(text)
    found = [(*s, True) for s in fixed]
    if judge.trees is None or not (spans := proposals(text)):
        return found
    taken: list[tuple[int, int]] = []
    if free := touching_none(spans, fixed):
        for i in judge.accepted([features(text, *s) for s in free]):
            kind, start, end = free[i]
            at = bisect_left(taken, (end,))
            if not at or taken[at - 1][1] <= start:
                taken.insert(at, (start, end))
                found.append((kind, start, end, False))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def _rewriting(judge: Judge, redact: bool):
    kinds = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [all_spans(t, judge) if t else [] for t in texts]
            if redact:
                new = pa.array([without_spans(t, s) if s else t for t, s in zip(texts, found)], pa.string())
            else:
                new = pa.array([[dict(zip(("kind", "start", "end", "base"), s)) for s in spans]
                                for spans in found], pa.list_(kinds))
            yield pa.RecordBatch.from_arrays([batch.column(0), new], ["row", "found"])

    return run


def _applied(docs: DataFrame, judge: Judge, redact: bool) -> DataFrame:
    rest = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *rest).alias("row"), "text")
    kind = "string" if redact else SPANS
    return rows.mapInArrow(memory_returned(_rewriting(judge, redact)), rows.select(
        "row", F.lit(None).cast(kind).alias("found")).schema)


def with_personal_data(docs: DataFrame, judge: Judge) -> DataFrame:
    """``docs`` without ``text`` but with ``spans``: kind, start, end and whether a fixed pattern found it.

    Positions are code points, ends exclusive. Spans come by kind (e-mail, IP, card,
    phone), then start. A null or empty text has none. Rows and other columns stay;
    a column named ``spans`` is replaced.
    """
    rest = [c for c in docs.columns if c not in ("text", "spans")]
    return _applied(docs.select(*rest, "text"), judge, False).select(
        *[F.col("row").getField(c).alias(c) for c in rest], F.col("found").alias("spans"))


def redacted(docs: DataFrame, judge: Judge) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as ``<email>``."""
    return _applied(docs, judge, True).select(*[
        F.col("found").alias("text") if c == "text" else F.col("row").getField(c).alias(c)
        for c in docs.columns])
