"""Uploaded delimited files stored as bytes, read into tables.

A table of uploads (one row per file: id, separator, body bytes) is split
into records on the executors: each task decodes its files (UTF-8 without a
byte-order mark when valid, else Latin-1) and runs the standard CSV state
machine (double-quote quoting, doubled quotes, quoted separators and line
breaks, CRLF or LF).  Everything after that - header handling, field
counts, missing-value tokens, type inference, quarantine - is Spark SQL.
"""

from __future__ import annotations

import csv
import io
import sys
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.parsing import (
    BOOLEAN_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    NA_TOKENS,
)
from tablescope.sources.batches import each_row, in_batches

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)


def decode_body(body: bytes) -> str:
    """UTF-8 without a leading byte-order mark when valid, else Latin-1."""
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return body.decode("latin-1")
    return text[1:] if text.startswith("\ufeff") else text


def split_records(text: str, sep: str) -> list[list[str]]:
    """Records of one delimited text; a final empty line is no record.
    Fields may be of any length."""
    csv.field_size_limit(sys.maxsize)
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=sep, quotechar='"', doublequote=True)
    return [row for row in reader]


_ARROW_RECORD = pa.schema([("file_id", pa.int64()), ("record_no", pa.int64()), ("fields", pa.list_(pa.string()))])


def _files_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[list[str]]]]:
    """Each file that has a body, with its records."""
    for fid, sep, body in each_row(batches, "file_id", "sep", "body"):
        if body is not None:
            yield fid, split_records(decode_body(body), sep or ",")


def _records_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((fid, i, rec) for fid, recs in _files_of_batches(batches) for i, rec in enumerate(recs))
    return in_batches(rows, _ARROW_RECORD)


HEADED_RECORD_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields + [T.StructField("header", T.ArrayType(T.StringType()))]
)


def _headed_records_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((fid, i, rec, recs[0]) for fid, recs in _files_of_batches(batches) for i, rec in enumerate(recs[1:], start=1))
    return in_batches(rows, _ARROW_RECORD.append(pa.field("header", pa.list_(pa.string()))))


# Executors may not have this package installed; ship the parser's code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def upload_records(uploads: DataFrame, id_col: str = "file_id", sep_col: str = "sep", body_col: str = "body") -> DataFrame:
    """``(file_id, record_no, fields)`` for every record of every file.

    ``record_no`` 0 is the header; data records count from 1.  Field texts
    are exact (no trimming, no missing-value handling).
    """
    files = uploads.select(
        F.col(id_col).cast("long").alias("file_id"), F.col(sep_col).alias("sep"), F.col(body_col).alias("body")
    )
    return files.mapInArrow(_records_of_batches, RECORD_SCHEMA)


def upload_records_with_header(
    uploads: DataFrame, id_col: str = "file_id", sep_col: str = "sep", body_col: str = "body"
) -> DataFrame:
    """``(file_id, record_no, fields, header)`` for every data record, the
    file's header carried beside each record (works on streams too)."""
    files = uploads.select(
        F.col(id_col).cast("long").alias("file_id"), F.col(sep_col).alias("sep"), F.col(body_col).alias("body")
    )
    return files.mapInArrow(_headed_records_of_batches, HEADED_RECORD_SCHEMA)


def na_to_null(c: Column) -> Column:
    return F.when(~c.isin(*NA_TOKENS), c)


def upload_header(records: DataFrame) -> list[str]:
    """The header shared by the files (their first records must agree)."""
    headers = records.where(F.col("record_no") == 0).select("fields").distinct().limit(2).collect()
    if not headers:
        return []
    if len(headers) > 1:
        raise ValueError("uploaded files do not share one header")
    return list(headers[0]["fields"])


def split_by_width(records: DataFrame, header: list[str]) -> tuple[DataFrame, DataFrame]:
    """Data records with exactly the header's width that are not a repeated
    header, and the quarantined rest (wrong width) with the reason."""
    width = len(header)
    data = records.where(F.col("record_no") > 0)
    header_arr = F.array(*[F.lit(h) for h in header])
    good = data.where((F.size("fields") == width) & ~(F.col("fields") == header_arr))
    bad = data.where(F.size("fields") != width).select(
        "file_id",
        "record_no",
        "fields",
        F.format_string("expected %d fields, found %d", F.lit(width), F.size("fields")).alias("error"),
    )
    return good, bad


def read_uploads_raw(
    uploads: DataFrame, header: list[str] | None = None, records: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """All uploaded records as all-string columns named by the header, with
    missing-value tokens as NULL; plus the quarantined records.  Pass
    ``records`` (from :func:`upload_records`, possibly materialized) to
    avoid parsing the bodies again."""
    records = records if records is not None else upload_records(uploads)
    header = header if header is not None else upload_header(records)
    good, bad = split_by_width(records, header)
    table = good.select(
        "file_id",
        "record_no",
        *[na_to_null(F.col("fields")[i]).alias(name) for i, name in enumerate(header)],
    )
    return table, bad


def infer_types(df: DataFrame, columns: list[str]) -> dict[str, str]:
    """One type per column over all rows, as the upload reader infers it:
    bigint (sign and digits), else double (decimal number), else boolean
    (true/false in any case), else string.  An all-NULL column is double."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count_if(v.rlike(INTEGER_PATTERN)).alias(f"i{i}"),
            F.count_if(v.rlike(DECIMAL_PATTERN)).alias(f"d{i}"),
            F.count_if(v.rlike(BOOLEAN_PATTERN)).alias(f"b{i}"),
        ]
    row = df.agg(*aggs).collect()[0]
    types = {}
    for i, c in enumerate(columns):
        n = row[f"n{i}"]
        if n == 0:
            types[c] = "double"
        elif row[f"i{i}"] == n:
            types[c] = "bigint"
        elif row[f"d{i}"] == n:
            types[c] = "double"
        elif row[f"b{i}"] == n:
            types[c] = "boolean"
        else:
            types[c] = "string"
    return types


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    cols = []
    for c in df.columns:
        t = types.get(c)
        if t is None or t == "string":
            cols.append(F.col(c))
        elif t == "boolean":
            cols.append((F.lower(F.col(c)) == "true").alias(c))
        else:
            cols.append(F.col(c).try_cast(t).alias(c))
    return df.select(*cols)


def read_uploads_typed(
    uploads: DataFrame, header: list[str] | None = None, records: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """As :func:`read_uploads_raw`, with per-column types inferred over all rows."""
    raw, bad = read_uploads_raw(uploads, header, records)
    data_cols = [c for c in raw.columns if c not in ("file_id", "record_no")]
    return apply_types(raw, infer_types(raw, data_cols)), bad


def upload_preview(uploads: DataFrame, k: int = 10) -> DataFrame:
    """Per file: its record count and its first ``k`` records (any width),
    missing-value tokens as NULL; a file with no data records gives one row
    with NULL record and fields."""
    records = upload_records(uploads)
    data = records.where(F.col("record_no") > 0)
    totals = data.groupBy("file_id").agg(F.count(F.lit(1)).alias("total_records"))
    files = uploads.select(F.col("file_id").cast("long").alias("file_id")).distinct()
    per_file = files.join(totals, "file_id", "left").select(
        "file_id", F.coalesce(F.col("total_records"), F.lit(0)).cast("bigint").alias("total_records")
    )
    first = data.where(F.col("record_no") <= k).select(
        "file_id", "record_no", F.transform("fields", lambda x: na_to_null(x)).alias("fields")
    )
    return per_file.join(first, "file_id", "left").select("file_id", "total_records", "record_no", "fields")


def _files(spark, paths: str | list[str], sep: str) -> DataFrame:
    return spark.read.format("binaryFile").load(paths).select(
        F.xxhash64("path").alias("file_id"), F.lit(sep).alias("sep"), F.col("content").alias("body")
    )


def read_delimited_files(spark, paths: str | list[str], sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Delimited files on any Hadoop file system read as uploads: every file
    decoded (UTF-8, else Latin-1), records split with quoting, all columns as
    strings with missing-value tokens as NULL; plus quarantined records."""
    return read_uploads_raw(_files(spark, paths, sep))


def read_typed_delimited_files(spark, paths: str | list[str], sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """As :func:`read_delimited_files`, with each column's type inferred over
    all rows of all files."""
    return read_uploads_typed(_files(spark, paths, sep))
