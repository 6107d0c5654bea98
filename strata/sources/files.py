"""File listings of stored tables, through Spark's own file index."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import types as T

# A declared schema lets the listing skip reading any file footer.
_LISTING_SCHEMA = T.StructType([T.StructField("__listing", T.StringType())])


def data_files(spark: SparkSession, path: str) -> set[str]:
    """The data files of a Parquet table (hidden and marker files excluded),
    as paths Spark can read again; empty when the path does not exist or holds
    no data file. ``inputFiles`` gives URIs, so escapes such as ``%20`` for a
    blank in a partition value are decoded."""
    try:
        return {unquote(f) for f in
                spark.read.schema(_LISTING_SCHEMA).parquet(path).inputFiles()}
    except AnalysisException:
        return set()


def has_stream_log(spark: SparkSession, path: str) -> bool:
    """Whether a stream's file sink writes the table. Readers of such a table see
    only the files in the sink's log."""
    try:
        spark.read.format("binaryFile").load(f"{path}/_spark_metadata")
    except AnalysisException as e:
        if (e.getCondition() or "").startswith("PATH_NOT_FOUND"):
            return False
        raise
    return True
