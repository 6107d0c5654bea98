"""Column naming, selection and typing."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import pad_key, parse_amount, parse_strict_date, snake_case_name


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Renames every column to lower case with '_' for spaces and hyphens.

    Raises ``ValueError`` when two names become one, instead of silently
    keeping two columns with the same name.
    """
    new = [snake_case_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {old!r} both become {n!r}")
        seen[n] = old
    return df.toDF(*new)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Renames columns; names that are absent are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Picks and orders columns."""
    return df.select(*names)


def coerce_types(df: DataFrame, dates: Iterable[str] = (), amounts: Iterable[str] = (),
                 date_format: str = "dd/MM/yyyy") -> DataFrame:
    """Types date and amount columns; text that does not parse gives null and
    the row stays.

    Date text must match ``date_format`` exactly and name a real day. Amount
    text must be a plain decimal number once surrounding blanks are dropped.
    Columns that already have a date or numeric type keep their values.
    """
    types = dict(df.dtypes)
    exprs = {}
    for c in dates:
        if c not in types:
            continue
        t = df.schema[c].dataType
        if isinstance(t, T.DateType):
            continue
        if isinstance(t, T.TimestampType):
            exprs[c] = F.to_date(F.col(c))
        else:
            exprs[c] = parse_strict_date(F.col(c).cast("string"), date_format)
    for c in amounts:
        if c not in types:
            continue
        t = df.schema[c].dataType
        if isinstance(t, T.NumericType):
            exprs[c] = F.col(c).cast("double")
        else:
            exprs[c] = parse_amount(F.col(c).cast("string"))
    return df.withColumns(exprs) if exprs else df


def pad_partition_keys(df: DataFrame, keys: Iterable[str] = ("month", "day")) -> DataFrame:
    """Formats the given keys as two-digit text when they read as integers,
    else null. Works whether the keys were read back as text or as numbers."""
    exprs = {k: pad_key(F.col(k).cast("string")) for k in keys if k in df.columns}
    return df.withColumns(exprs) if exprs else df
