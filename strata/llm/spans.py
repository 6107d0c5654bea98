"""Spans found in texts: their column type, and their written form."""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"


def written(spans: Column) -> Column:
    """``kind:start:end`` of every span in the given order, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def base_only(spans: Column) -> Column:
    """The spans that fixed patterns found."""
    return F.filter(spans, lambda s: s.base)


def number_of(spans: Column, kind: str) -> Column:
    """How many base spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s.base & (s.kind == kind))).cast("bigint")


def touching_none(spans: list[tuple], others: list[tuple]) -> list[tuple]:
    """The ``spans`` that overlap none of ``others``; every span ends with its start and end.

    Each is looked up among the sorted others, so long texts take little more than linear time.
    """
    others = sorted(s[-2:] for s in others)
    starts = [start for start, _ in others]
    reach = [0, *accumulate((end for _, end in others), max)]
    return [s for s in spans if reach[bisect_left(starts, s[-1])] <= s[-2]]


def without_spans(text: str, spans: list[tuple]) -> str:
    """``text`` with every span ``(kind, start, end, ...)`` replaced by its kind, as ``<email>``.

    Of overlapping spans the first names the place, and all of them go.
    """
    out, at = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda s: s[1]):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])
