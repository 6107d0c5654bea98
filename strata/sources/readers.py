"""Readers for CSV and Parquet tables, and for a target that may not exist yet."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READ_FORMATS = ("csv", "parquet")

# Options that are spelled differently by callers and by Spark's CSV reader.
_CSV_OPTION_ALIASES = {"infer_schema": "inferSchema"}


class TargetUnreadableError(RuntimeError):
    """A target exists but cannot be read as the expected table."""


def _csv_options(options: Mapping[str, object]) -> dict[str, str]:
    out = {"escape": '"'}
    for k, v in options.items():
        key = _CSV_OPTION_ALIASES.get(k, k)
        out[key] = str(v).lower() if isinstance(v, bool) else str(v)
    return out


def read_csv(spark: SparkSession, path: str | list[str], *, header: bool = True,
             infer_schema: bool = False, schema: T.StructType | None = None,
             **options: object) -> DataFrame:
    """Reads CSV files with a header line.

    Doubled quotes inside a quoted field stand for one quote (``escape='"'``),
    so a field such as ``"Pier 4"" North, Delft"`` keeps its comma. Each option
    is honoured on its own; pass ``schema`` to skip the inference pass.
    """
    opts = _csv_options({"header": header, "inferSchema": infer_schema, **options})
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_raw(spark: SparkSession, path: str | list[str], **options: object) -> DataFrame:
    """Reads CSV text with no header handling and no typing.

    Every field is text in columns ``_c0 .. _cN``; header lines stay as data
    rows, blanks inside fields are kept and an empty field gives null.
    """
    opts = _csv_options({"header": False, "inferSchema": False,
                         "ignoreLeadingWhiteSpace": False,
                         "ignoreTrailingWhiteSpace": False, **options})
    return spark.read.options(**opts).csv(path)


def read_by_format(spark: SparkSession, file_format: str, path: str | list[str],
                   options: Mapping[str, object] | None = None,
                   schema: T.StructType | None = None) -> DataFrame:
    """One reader for CSV and Parquet.

    ``file_format`` is checked before anything is read: another format raises
    ``ValueError``, and arguments of the wrong type raise ``TypeError``.
    """
    if not isinstance(spark, SparkSession):
        raise TypeError("spark must be a SparkSession")
    if not isinstance(file_format, str):
        raise TypeError("file_format must be a string")
    if not isinstance(path, (str, list)):
        raise TypeError("path must be a string or a list of strings")
    if options is not None and not isinstance(options, Mapping):
        raise TypeError("options must be a mapping")
    fmt = file_format.lower()
    if fmt not in READ_FORMATS:
        raise ValueError(f"unsupported format {file_format!r}; use one of {READ_FORMATS}")
    options = dict(options or {})
    if fmt == "csv":
        header = bool(options.pop("header", False))
        infer = bool(options.pop("infer_schema", options.pop("inferSchema", False)))
        return read_csv(spark, path, header=header, infer_schema=infer, schema=schema,
                        **options)
    reader = spark.read.options(**{k: str(v) for k, v in options.items()})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*([path] if isinstance(path, str) else path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a partitioned Parquet dataset with a declared schema.

    Partition columns come back with the declared types, so text keys keep
    their padding ('03' stays '03') and a null key reads back as null.
    """
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def read_text_keys(spark: SparkSession, path: str,
                   keys: tuple[str, ...] = ("year", "month", "day")) -> DataFrame:
    """Reads a partitioned Parquet dataset whose data schema is not known in
    advance, with the partition keys as text: the stored schema is inferred,
    then the keys are declared as strings so '03' is not read back as 3."""
    inferred = spark.read.parquet(path).schema
    schema = T.StructType([T.StructField(f.name, T.StringType(), True) if f.name in keys
                           else f for f in inferred.fields])
    return read_partitioned(spark, path, schema)


def _error_class(e: AnalysisException) -> str:
    getter = getattr(e, "getCondition", None) or getattr(e, "getErrorClass", None)
    return (getter() if getter else None) or ""


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType,
                  verify: bool = True,
                  partition_keys: tuple[str, ...] = ("year", "month", "day")) -> DataFrame:
    """Reads a target table, or gives an empty table of ``schema``.

    Only a missing path, or a directory without data files, counts as an empty
    table. Anything else that stops the read raises ``TargetUnreadableError``:
    with ``verify`` every file footer is read (as a distributed job) and the
    stored schema must hold each declared column with its type, so a corrupt
    table never looks empty and never makes a caller append everything again.
    """
    try:
        stored = spark.read.option("mergeSchema", "true").parquet(path).schema if verify \
            else spark.read.parquet(path).schema
    except AnalysisException as e:
        cls = _error_class(e)
        if cls.startswith("PATH_NOT_FOUND") or cls.startswith("UNABLE_TO_INFER_SCHEMA"):
            return spark.createDataFrame([], schema)
        raise TargetUnreadableError(f"cannot read target {path}: {e}") from e
    except Exception as e:
        raise TargetUnreadableError(f"cannot read target {path}: {e}") from e
    stored_types = {f.name: f.dataType for f in stored.fields}
    for f in schema.fields:
        have = stored_types.get(f.name)
        if have is None:
            raise TargetUnreadableError(f"target {path} lacks column {f.name!r}")
        # Partition keys are inferred from directory names; only data columns
        # must match the declared type exactly.
        if have != f.dataType and not (
                f.name in partition_keys and _is_partition_inferred(have, f.dataType)):
            raise TargetUnreadableError(
                f"target {path} stores {f.name!r} as {have.simpleString()}, "
                f"expected {f.dataType.simpleString()}")
    return read_partitioned(spark, path, schema)


def _is_partition_inferred(have: T.DataType, want: T.DataType) -> bool:
    """Text keys may be inferred as numbers, dates or timestamps from their
    directory names, and long keys as shorter numbers; they are read back with
    the declared type anyway."""
    if isinstance(want, T.LongType):
        return isinstance(have, T.IntegerType)
    return isinstance(want, T.StringType) and isinstance(
        have, (T.NumericType, T.StringType, T.NullType, T.DateType, T.TimestampType))
