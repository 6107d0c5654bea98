"""Zipped CSV exports, read on the executors.

Spark's CSV reader does not open zip files, so archives are read as binary
files (one row per archive, as ``spark.read.format("binaryFile")`` lists
them) and unpacked inside ``mapInArrow``: each task opens the archives of
its partition, streams their CSV members through Python's C-coded CSV parser
and emits record batches. Nothing is extracted to disk and nothing passes
through the driver. Spark bounds each Arrow batch handed to the reader by
bytes (``spark.sql.execution.arrow.maxBytesPerBatch``, 64 MB by default) as
well as by rows, so a batch holds only a few large archives, and each member
is read as a stream rather than loaded whole. The rest (naming, typing, lineage, partition keys) is
ordinary Spark expressions.

An archive that is not a readable zip file, or holds a CSV member that does
not decompress or decode as UTF-8, yields one ``bad_archive`` record and no
data, so it can be set aside without failing the load or affecting other
archives.
"""

from __future__ import annotations

import codecs
import csv
import io
import zipfile
from collections.abc import Collection, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import snake_case_name
from strata.schemas import EXPORT_HEADER

KIND_HEADER = "header"
KIND_ROW = "row"
KIND_BAD = "bad_archive"

RECORD_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("length", T.LongType(), True),
    T.StructField("member", T.StringType(), True),
    T.StructField("kind", T.StringType(), False),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("fields", T.ArrayType(T.StringType()), True),
])

_ARROW_SCHEMA = pa.schema([
    ("path", pa.string()), ("length", pa.int64()), ("member", pa.string()), ("kind", pa.string()),
    ("line_no", pa.int64()), ("fields", pa.list_(pa.string()))])

_BATCH_ROWS = 8192
_CHUNK = 1 << 20


def list_archives(spark: SparkSession, path: str, pattern: str = "*.zip") -> DataFrame:
    """Archives under ``path`` as binary-file rows (path, modificationTime,
    length, content)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(path)
            .withColumnRenamed("modificationTime", "modification_time"))


def _is_csv(info: zipfile.ZipInfo) -> bool:
    return not info.is_dir() and info.filename.lower().endswith(".csv")


def _member_ok(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> bool:
    """Decompresses and decodes a member in chunks, keeping nothing."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        with zf.open(info) as fh:
            while True:
                chunk = fh.read(_CHUNK)
                if not chunk:
                    break
                decoder.decode(chunk)
        decoder.decode(b"", final=True)
        return True
    except Exception:
        return False


# An unclosed quote makes one field of the rest of a member; it must not end
# the load of every other archive.
csv.field_size_limit(2**31 - 1)


def _readable_members(content: bytes) -> tuple[zipfile.ZipFile, list[zipfile.ZipInfo]] | None:
    """The archive and its CSV members, or None if one of them can't be read."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [m for m in archive.infolist() if _is_csv(m)]
    except Exception:
        return None
    return (archive, members) if all(_member_ok(archive, m) for m in members) else None


def _member_lines(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> Iterator[list]:
    """The parsed lines of a member that hold anything, header first."""
    with archive.open(member) as raw:
        text = io.TextIOWrapper(raw, encoding="utf-8-sig", newline="")
        for cells in csv.reader(text, quoting=csv.QUOTE_NOTNULL):
            if len(cells) > 1 or (cells and cells[0]):
                yield cells


def _archive_records(path: str, length: int, content: bytes, standard: Sequence[str],
                     kinds: Collection[str]) -> Iterator[tuple]:
    readable = _readable_members(content)
    if readable is None:
        if KIND_BAD in kinds:
            yield path, length, None, KIND_BAD, None, None
        return
    if not {KIND_HEADER, KIND_ROW} & set(kinds):
        return
    archive, members = readable
    for member in members:
        lines = _member_lines(archive, member)
        header = next(lines, None)
        if header is None:
            continue
        if KIND_HEADER in kinds:
            yield path, length, member.filename, KIND_HEADER, 0, header
        if KIND_ROW not in kinds:
            continue
        places = [header.index(name) if name in header else len(header) for name in standard]
        for line_no, cells in enumerate(lines, 1):
            fields = [cells[i] if i < len(header) and i < len(cells) else None for i in places]
            yield path, length, member.filename, KIND_ROW, line_no, fields


def archive_records(archives: DataFrame, standard: Sequence[str] = EXPORT_HEADER,
                    kinds: Collection[str] = (KIND_HEADER, KIND_ROW, KIND_BAD)) -> DataFrame:
    """One record per CSV line of every archive: its header (``kind='header'``,
    fields as written) and its data lines (``kind='row'``, fields in the order
    of ``standard``, matched by header name, so reordered or extra columns are
    handled and missing ones are null). Unreadable archives give one
    ``kind='bad_archive'`` record. A quoted empty field is an empty string,
    an unquoted empty field is null. Only the asked ``kinds`` are parsed."""
    standard, kinds = list(standard), list(kinds)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                path, length, content = (column[i].as_py() for column in batch.columns)
                records = _archive_records(path, length, content, standard, kinds)
                while part := list(islice(records, _BATCH_ROWS)):
                    columns = [pa.array(values, field.type)
                               for values, field in zip(zip(*part), _ARROW_SCHEMA)]
                    yield pa.RecordBatch.from_arrays(columns, schema=_ARROW_SCHEMA)

    return archives.select("path", "length", "content").mapInArrow(unpack, RECORD_SCHEMA)


def zip_csv_rows(archives: DataFrame, standard: Sequence[str] = EXPORT_HEADER) -> DataFrame:
    """The data lines of the readable archives as text columns named as the
    export columns in snake_case (``row_id`` as bigint), with ``file_path`` =
    ``<archive path>/<member>`` and ``line_no``, the data line's number in
    its member."""
    recs = archive_records(archives, standard, [KIND_ROW])
    names = [snake_case_name(n) for n in standard]
    cols = [F.col("fields")[i].alias(n) for i, n in enumerate(names)]
    out = recs.select(*cols, F.concat_ws("/", "path", "member").alias("file_path"), "line_no")
    if "row_id" in names:
        out = out.withColumn("row_id", F.trim("row_id").try_cast("bigint"))
    return out


def unreadable_archives(archives: DataFrame) -> DataFrame:
    """Archives that are not readable zip files or hold a CSV member that does
    not decompress or decode: path and length."""
    return archive_records(archives, kinds=[KIND_BAD]).select("path", "length")


def header_drift(archives: DataFrame, standard: Sequence[str] = EXPORT_HEADER) -> DataFrame:
    """CSV members whose header is not exactly ``standard``: the standard
    names it lacks, the other names it has, and whether the standard names it
    has come in another order."""
    standard = list(standard)
    std = F.array(*[F.lit(n) for n in standard])
    heads = archive_records(archives, standard, [KIND_HEADER])
    header = F.transform("fields", lambda name: F.coalesce(name, F.lit("")))
    present_std = F.filter(header, lambda x: F.array_contains(std, x))
    std_present = F.filter(std, lambda x: F.array_contains(header, x))
    return (
        heads.where(~(header == std))
        .select(
            "path", "member",
            F.filter(std, lambda x: ~F.array_contains(header, x)).alias("missing"),
            F.filter(header, lambda x: ~F.array_contains(std, x)).alias("extra"),
            (present_std != std_present).alias("reordered"),
        )
    )
