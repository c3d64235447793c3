"""Streams: late rows, a stop and a restart, exactly-once results."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from tablescope.operators import charts
from tablescope.sources.uploads import read_uploads_raw
from tablescope.streaming.monthly import read_counts, start_monthly_counts
from tablescope.streaming.uploads import start_upload_ingest


def _arrive(df, landing, i):
    df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(landing, f"_incoming{i}"))
    part = [f for f in os.listdir(os.path.join(landing, f"_incoming{i}")) if f.endswith(".parquet")][0]
    target = os.path.join(landing, f"arrival-{i:03d}.parquet")
    os.rename(os.path.join(landing, f"_incoming{i}", part), target)
    os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def test_monthly_counts_with_late_rows_and_restart(spark, scratch):
    work = os.path.join(scratch, f"monthly-{uuid.uuid4().hex[:8]}")
    landing = os.path.join(work, "in")
    os.makedirs(landing)
    schema = "id bigint, listed_at timestamp_ntz"
    batches = [
        [(1, "2022-01-05 10:00:00"), (2, "2022-02-01 00:00:00")],
        [(3, "2022-01-31 23:59:59"), (4, None)],  # a late January row and a row without a date
        [(5, "2021-12-24 12:00:00"), (5, "2021-12-24 12:00:00")],
    ]
    frames = [spark.createDataFrame(b, "id bigint, listed_at string").select("id", F.col("listed_at").cast("timestamp_ntz")) for b in batches]
    ckpt, store = os.path.join(work, "ckpt"), os.path.join(work, "store")
    _arrive(frames[0], landing, 0)
    start_monthly_counts(spark, landing, frames[0].schema, ckpt, store).awaitTermination()
    _arrive(frames[1], landing, 1)
    _arrive(frames[2], landing, 2)
    start_monthly_counts(spark, landing, frames[0].schema, ckpt, store).awaitTermination()
    got = sorted(map(tuple, read_counts(spark, store).collect()))
    union = frames[0].unionByName(frames[1]).unionByName(frames[2])
    assert got == sorted(map(tuple, charts.monthly_counts(union, "listed_at").collect()))
    assert got == [("2021-12", 2), ("2022-01", 2), ("2022-02", 1)]
    # A rerun with nothing new changes nothing.
    start_monthly_counts(spark, landing, frames[0].schema, ckpt, store).awaitTermination()
    assert sorted(map(tuple, read_counts(spark, store).collect())) == got


def test_upload_ingest_exactly_once(spark, scratch):
    work = os.path.join(scratch, f"ingest-{uuid.uuid4().hex[:8]}")
    landing = os.path.join(work, "in")
    os.makedirs(landing)
    # Made-up upload bodies for the test.
    files = [
        (1, ",", b"a,b\r\n1,2\r\n3,4\r\n"),
        (2, ",", b"a,b\n5,6\n7\nNA,8"),
        (3, ";", b"a;b\r\n\"x;y\";\"q\"\"q\"\r\n"),
    ]
    frames = [spark.createDataFrame([f], "file_id bigint, sep string, body binary") for f in files]
    args = dict(columns=["a", "b"], target_dir=os.path.join(work, "t"), quarantine_dir=os.path.join(work, "q"),
                checkpoint_dir=os.path.join(work, "c"))
    _arrive(frames[0], landing, 0)
    for q in start_upload_ingest(spark, landing, frames[0].schema, **args):
        q.awaitTermination()
    _arrive(frames[1], landing, 1)
    _arrive(frames[2], landing, 2)
    for q in start_upload_ingest(spark, landing, frames[0].schema, **args):
        q.awaitTermination()
    for q in start_upload_ingest(spark, landing, frames[0].schema, **args):
        q.awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(args["target_dir"]).collect()))
    allf = frames[0].unionByName(frames[1]).unionByName(frames[2])
    expect, bad = read_uploads_raw(allf, ["a", "b"])
    assert got == sorted(map(tuple, expect.collect()))
    assert sorted((r["file_id"], r["record_no"]) for r in spark.read.parquet(args["quarantine_dir"]).collect()) == [(2, 2)]
