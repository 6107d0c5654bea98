"""Landing files as a stream, and the bronze stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.functions import date_pieces
from strata.schemas import EXECUTION_DATETIME, FILE_PATH, LANDING_SCHEMA, PARTITION_KEYS
from strata.sources.files import data_files, has_stream_log


def landing_stream(spark: SparkSession, path: str, schema: T.StructType = LANDING_SCHEMA,
                   max_files_per_trigger: int = 100, file_format: str = "parquet") -> DataFrame:
    """New files under ``path`` as a stream, oldest first, at most
    ``max_files_per_trigger`` files per micro-batch. Files of every age are
    taken (no maximum file age), since late files are the norm here."""
    return (spark.readStream.format(file_format).schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false")
            .option("maxFileAge", "36500d")
            .option("recursiveFileLookup", "true")
            .load(path))


def bronze_stream(landing: DataFrame, date_column: str = "order_date",
                  lineage_column: str = "source_file") -> DataFrame:
    """Landed rows shaped as bronze rows; the load time is the micro-batch's
    time."""
    pieces = date_pieces(F.col(date_column))
    return landing.withColumns({
        FILE_PATH: F.col(lineage_column),
        EXECUTION_DATETIME: F.current_timestamp(),
        **{k: pieces[k] for k in PARTITION_KEYS},
    })


def start_bronze_stream(landing: DataFrame, bronze_path: str, checkpoint: str,
                        available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Appends the landing stream to bronze, partitioned by year, month, day.

    Spark's file sink records every committed batch in the table's
    ``_spark_metadata`` log and readers list files through it, so each
    landed file is loaded exactly once and a batch stopped mid-write never
    becomes visible; the checkpoint records which files were taken. The log would
    hide rows that other loads wrote, so a table that holds such rows is refused.
    """
    spark = landing.sparkSession
    if not has_stream_log(spark, bronze_path) and data_files(spark, bronze_path):
        raise ValueError(f"{bronze_path} holds rows of other loads, which a stream would hide")
    writer = (bronze_stream(landing).writeStream.format("parquet")
              .partitionBy(*PARTITION_KEYS)
              .option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(bronze_path)
