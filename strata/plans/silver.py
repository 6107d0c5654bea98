"""Silver: distinct landed rows with normalised names, typed dates and amounts,
padded partition keys and a fresh load time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from strata.operators import (
    coerce_types,
    dedupe_rows,
    pad_partition_keys,
    snake_case_columns,
    with_run_timestamp,
)
from strata.schemas import AUDIT_COLUMNS, FILE_PATH, LANDING_AUDIT, PARTITION_KEYS
from strata.sources.writers import write_counted

# Columns that describe a row's load rather than its data.
NON_DATA_COLUMNS = set(AUDIT_COLUMNS) | set(LANDING_AUDIT) | set(PARTITION_KEYS)


def data_columns(df: DataFrame) -> list[str]:
    """The columns a row's identity rests on: all but audit and partition columns."""
    return [c for c in df.columns if c not in NON_DATA_COLUMNS]


def silver_frame(bronze: DataFrame, run_ts: dt.datetime,
                 dates: Sequence[str] = ("order_date", "ship_date"),
                 amounts: Sequence[str] = ("sales",),
                 date_format: str = "dd/MM/yyyy") -> DataFrame:
    """Turns bronze rows into silver rows.

    1. Rows equal in every data column are one (nulls matching, case and
       blanks significant); ``file_path`` keeps the smallest source file among
       the copies, and the landing's own audit columns are dropped.
    2. Names become snake_case; two names becoming one raises ``ValueError``.
    3. ``dates`` parse strictly, ``amounts`` as plain decimals; text that does
       not parse gives null and the row stays.
    4. ``month`` and ``day`` become two-digit text when they read as integers,
       else null; ``year`` is unchanged.
    5. ``execution_datetime`` is the run time.

    The plan has one shuffle (the dedupe); everything else is a projection.
    """
    keys = [k for k in PARTITION_KEYS if k in bronze.columns]
    deduped = dedupe_rows(bronze, data_columns(bronze), carry=keys, lineage=FILE_PATH)
    return silver_shape(deduped, run_ts, dates, amounts, date_format)


def silver_shape(distinct: DataFrame, run_ts: dt.datetime,
                 dates: Sequence[str] = ("order_date", "ship_date"),
                 amounts: Sequence[str] = ("sales",),
                 date_format: str = "dd/MM/yyyy") -> DataFrame:
    """Steps 2 to 5 of ``silver_frame``, for bronze rows that are known to be distinct."""
    keys = [k for k in PARTITION_KEYS if k in distinct.columns]
    named = snake_case_columns(distinct)
    typed = coerce_types(named, dates=dates, amounts=amounts, date_format=date_format)
    padded = pad_partition_keys(typed, ("month", "day"))
    stamped = with_run_timestamp(padded, run_ts)
    data_named = [c for c in named.columns if c not in NON_DATA_COLUMNS]
    return stamped.select(*data_named, *AUDIT_COLUMNS, *keys)


def load_silver(bronze: DataFrame, path: str, run_ts: dt.datetime, mode: str = "overwrite",
                **kwargs) -> int:
    """Writes silver partitioned by year, month, day; returns rows written."""
    return write_counted(silver_frame(bronze, run_ts, **kwargs), path, mode, PARTITION_KEYS)
