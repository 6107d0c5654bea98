"""Parquet writers: save modes, date-partitioned layout and guarded appends."""

from __future__ import annotations

import logging
import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from strata.sources.files import has_stream_log

log = logging.getLogger(__name__)

SAVE_MODES = ("append", "overwrite", "ignore", "errorifexists")
MISSING_KEY_CHOICES = ("flat", "error")


def _check_mode(mode: str) -> str:
    if not isinstance(mode, str):
        raise TypeError("mode must be a string")
    m = mode.lower()
    if m == "error":
        m = "errorifexists"
    if m not in SAVE_MODES:
        raise ValueError(f"unsupported save mode {mode!r}; use one of {SAVE_MODES}")
    return m


def write_table(df: DataFrame, path: str, mode: str, partition_by: Sequence[str] = (),
                on_missing: str = "flat", max_records_per_file: int | None = None,
                replace_partitions: bool = False, counted: Observation | None = None,
                in_place: bool = False) -> None:
    """Writes ``df`` as Parquet under ``path``.

    ``mode`` is one of append, overwrite, ignore, errorifexists; anything else
    raises ``ValueError`` before a byte is written. Overwrite replaces the
    whole dataset (static partition overwrite), not only the partitions the
    rows touch.

    With ``partition_by`` the rows are laid out one directory per key, and are
    first rebalanced on those keys so that each directory gets few files
    rather than one per writing task; adaptive execution splits a key that
    holds a large share of the rows into several files instead of one huge
    task. When a key column is missing the write is flat with a warning
    (``on_missing='flat'``) or fails before writing (``on_missing='error'``).

    With ``replace_partitions`` an overwrite replaces only the partitions the
    rows fall in (dynamic partition overwrite) and leaves all others as they
    are; new files are staged in a hidden folder until the job commits.

    With ``in_place`` the rows are not moved before the write. It is meant for rows that
    already lie together by key, as after ``repartitionByRange``.

    An append to a table that a stream's file sink writes raises ``ValueError``:
    readers would not see the rows.

    ``counted`` receives the number of rows as ``n``, taken after the shuffle, where
    a task that runs again does not count twice.
    """
    if not isinstance(df, DataFrame):
        raise TypeError("df must be a DataFrame")
    if not isinstance(path, str):
        raise TypeError("path must be a string")
    mode = _check_mode(mode)
    if on_missing not in MISSING_KEY_CHOICES:
        raise ValueError(f"on_missing must be one of {MISSING_KEY_CHOICES}")
    if mode == "append" and has_stream_log(df.sparkSession, path):
        raise ValueError(f"{path} is written by a stream; rows appended here would stay unseen")
    keys = list(partition_by)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        if on_missing == "error":
            raise ValueError(f"cannot partition by missing columns {missing}")
        log.warning("partition columns %s are missing; writing %s unpartitioned",
                    missing, path)
        warnings.warn(f"partition columns {missing} are missing; writing {path} unpartitioned",
                      UserWarning, stacklevel=2)
        keys = []
    writer_df = df.hint("rebalance", *keys) if keys and not in_place else df
    if counted:
        writer_df = writer_df.observe(counted, F.count(F.lit(1)).alias("n"))
    overwrite_mode = "dynamic" if replace_partitions and keys else "static"
    writer = writer_df.write.mode(mode).option("partitionOverwriteMode", overwrite_mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if keys:
        writer = writer.partitionBy(*keys)
    writer.parquet(path)


def write_counted(df: DataFrame, path: str, mode: str, partition_by: Sequence[str] = (),
                  **kwargs) -> int:
    """``write_table`` that also returns the number of rows written, counted
    while writing instead of by a second pass over the data.

    ``ignore`` is refused: it may skip the write, and then there is nothing to
    count.
    """
    if _check_mode(mode) == "ignore":
        raise ValueError("a counted write cannot use mode 'ignore'")
    obs = Observation("rows_written")
    write_table(df, path, mode, partition_by, counted=obs, **kwargs)
    return int(obs.get["n"])


def append_if_nonempty(delta: DataFrame, path: str, staging_path: str,
                       partition_by: Sequence[str] = ()) -> tuple[int, DataFrame]:
    """Appends ``delta`` to ``path`` only when it has rows.

    The delta usually reads the very table it is appended to, so it is first
    written to ``staging_path`` (counting rows on the way); that cuts its
    lineage to the target, gives the count without recomputing it, and keeps
    the appended rows readable after the append. With no rows nothing is
    written to the target, so an unchanged rerun leaves it untouched.

    Returns the number of appended rows and the appended rows (read from the
    staging copy).
    """
    n = write_counted(delta, staging_path, "errorifexists")
    staged = delta.sparkSession.read.schema(delta.schema).parquet(staging_path)
    if n > 0:
        write_table(staged, path, "append", partition_by)
    return n, staged
