"""Differences between an incoming table and a stored one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_IN_NEW = "__in_new"
_IN_OLD = "__in_old"


def new_rows(incoming: DataFrame, existing: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct tuples of ``incoming`` that equal no tuple of ``existing``.

    Tuples compare on ``columns`` with nulls matching nulls, so a row holding
    nulls matches itself and is not reported again on a rerun.

    Both sides are tagged, unioned and grouped on the tuple: one shuffle for
    the whole comparison, with copies on either side merged map-side first, so
    repeated target rows or a hot tuple never turn into a skewed join.
    """
    cols = list(columns)
    left = incoming.select(*cols, F.lit(True).alias(_IN_NEW), F.lit(False).alias(_IN_OLD))
    right = existing.select(*cols, F.lit(False).alias(_IN_NEW), F.lit(True).alias(_IN_OLD))
    return (
        left.unionByName(right)
        .groupBy(*cols)
        .agg(F.bool_or(_IN_NEW).alias(_IN_NEW), F.bool_or(_IN_OLD).alias(_IN_OLD))
        .where(F.col(_IN_NEW) & ~F.col(_IN_OLD))
        .select(*cols)
    )


def missing_rows(existing: DataFrame, incoming: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``existing``, repeats kept and all columns intact, whose tuple
    on ``columns`` equals no tuple of ``incoming`` (nulls matching).

    A left anti join on null-safe keys against the distinct incoming tuples:
    Spark plans the null-safe keys as an ordinary hash-partitioned equi-join.
    """
    cols = list(columns)
    keys = incoming.select(*cols).distinct()
    cond = [existing[c].eqNullSafe(keys[c]) for c in cols]
    return existing.join(keys, on=cond, how="left_anti")


def except_all(new: DataFrame, old: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Multiset difference on ``columns``: a tuple seen m times in ``new`` and
    n times in ``old`` is kept max(m - n, 0) times; nulls compare equal."""
    cols = list(columns)
    return new.select(*cols).exceptAll(old.select(*cols))
