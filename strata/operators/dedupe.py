"""Duplicate removal."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.schemas import FILE_PATH


def dedupe_rows(df: DataFrame, compare: Sequence[str], carry: Iterable[str] = (),
                lineage: str | None = FILE_PATH) -> DataFrame:
    """One row per distinct value of the ``compare`` columns.

    Nulls compare equal, and case and blanks are significant. ``carry`` names
    columns that are functions of the compared ones (such as partition keys
    cut from a date) and are kept as they are. The ``lineage`` column keeps its
    smallest value among the copies, so the result does not depend on which
    copy a task saw first.

    Runs as one hash aggregation with a map-side partial step, so copies are
    merged before the shuffle even when one set of copies is a large share of
    all rows.
    """
    keys = list(compare) + [c for c in carry if c not in compare]
    if lineage is None:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(F.min(lineage).alias(lineage))


def distinct_projection(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct values of a set of columns."""
    return df.select(*columns).distinct()
