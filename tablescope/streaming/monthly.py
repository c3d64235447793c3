"""Monthly listing counts kept current while listing rows stream in.

Rows arrive in load order and may be months late for their listing date.
The running count per ``yyyy-MM`` month is Structured Streaming state with
no watermark, so a late row still lands in its own month; the state holds
one number per month, so it stays small however long the stream runs.

Each micro-batch emits only the months it changed (update mode) with their
absolute counts, and ``foreachBatch`` merges them into a counts table kept
as full snapshots (see :class:`tablescope.plans.tables.VersionedStore`).
Replaying a batch after a failure writes the same absolute counts again,
and the checkpoint makes a restarted query resume where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablescope.plans.tables import VersionedStore


def month_counts(rows: DataFrame, time_col: str) -> DataFrame:
    """Running row count per calendar month of ``time_col`` (NULL dropped)."""
    month = F.date_format(F.col(time_col).cast("timestamp_ntz"), "yyyy-MM")
    return rows.select(month.alias("month")).where(F.col("month").isNotNull()).groupBy("month").count()


def merge_counts(store: VersionedStore, updates: DataFrame) -> None:
    """Replace the counts of the updated months in the store."""
    current = store.current()
    updates = updates.select("month", F.col("count").cast("bigint").alias("count"))
    if current is None:
        store.commit(updates)
        return
    kept = current.join(updates.select("month"), "month", "left_anti")
    store.commit(kept.unionByName(updates))


def start_monthly_counts(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    checkpoint_dir: str,
    store_dir: str,
    time_col: str = "listed_at",
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over the Parquet files arriving in ``source_dir``
    (taken in arrival order, ``files_per_trigger`` at a time)."""
    rows = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )
    store = VersionedStore(spark, store_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_counts(store, batch)

    writer = (
        month_counts(rows, time_col)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    current = VersionedStore(spark, store_dir).current()
    if current is None:
        return spark.createDataFrame([], "month string, count bigint")
    return current
