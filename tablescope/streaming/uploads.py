"""Exactly-once ingestion of uploaded delimited files as they arrive.

Uploads land as Parquet files of ``(file_id, file_name, uploaded_at, sep,
body)`` rows.  The stream splits every file into records on the executors
(the same parser as the batch reader) and appends the records to a Parquet
table through Spark's file sink, whose commit log makes each micro-batch
visible exactly once: a stop at any point and a restart from the checkpoint
neither loses nor repeats a record, and a file is committed whole.  Records
whose width differs from the header go to a quarantine table the same way.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablescope.sources.uploads import na_to_null, upload_records_with_header


def typed_records(records: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Records matching the expected header, as named string columns with
    missing-value tokens as NULL; and the quarantined rest."""
    expected = F.array(*[F.lit(c) for c in columns])
    width = len(columns)
    ok = (F.col("header") == expected) & (F.size("fields") == width)
    good = records.where(ok & ~(F.col("fields") == F.col("header"))).select(
        "file_id", "record_no", *[na_to_null(F.col("fields")[i]).alias(c) for i, c in enumerate(columns)]
    )
    bad = records.where(~ok).select(
        "file_id",
        "record_no",
        "fields",
        F.when(F.col("header") != expected, F.lit("unexpected header"))
        .otherwise(F.format_string("expected %d fields, found %d", F.lit(width), F.size("fields")))
        .alias("error"),
    )
    return good, bad


def start_upload_ingest(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    columns: list[str],
    target_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 2,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the record stream and the quarantine stream."""
    uploads = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )
    good, bad = typed_records(upload_records_with_header(uploads), columns)
    queries = []
    for frame, path, name in ((good, target_dir, "records"), (bad, quarantine_dir, "quarantine")):
        writer = (
            frame.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", os.path.join(checkpoint_dir, name))
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        queries.append(writer.start())
    return queries
