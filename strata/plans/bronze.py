"""Bronze: every landed row, kept as it landed, with lineage, the load time and
date partition keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import date_pieces
from strata.operators import with_run_timestamp
from strata.schemas import FILE_PATH, PARTITION_KEYS
from strata.sources.writers import write_counted


def bronze_frame(landing: DataFrame, run_ts: dt.datetime, date_column: str = "order_date",
                 lineage_column: str | None = "source_file") -> DataFrame:
    """Shapes landed rows as bronze rows.

    Every landing column is kept unchanged. ``file_path`` is the landed file
    (copied from ``lineage_column``, or already present when that is None),
    ``execution_datetime`` the run time, and ``year``, ``month``, ``day`` the
    third, second and first pieces of the date text split at '/', as text and
    not validated. One projection: no shuffle.
    """
    cols = {}
    if lineage_column is not None:
        cols[FILE_PATH] = F.col(lineage_column)
    pieces = date_pieces(F.col(date_column))
    out = landing.withColumns(cols) if cols else landing
    out = with_run_timestamp(out, run_ts)
    return out.withColumns({k: pieces[k] for k in PARTITION_KEYS})


def load_bronze(landing: DataFrame, path: str, run_ts: dt.datetime, mode: str = "overwrite",
                date_column: str = "order_date",
                lineage_column: str | None = "source_file") -> int:
    """Writes the bronze layer partitioned by year, month, day and returns the
    number of rows written. ``overwrite`` replaces any earlier bronze; use
    ``append`` to add rows beside it."""
    frame = bronze_frame(landing, run_ts, date_column, lineage_column)
    return write_counted(frame, path, mode, PARTITION_KEYS)
