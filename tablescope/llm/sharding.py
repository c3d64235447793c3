"""Cutting a table into contiguous shards of nearly equal size.

The rows are put in order over all tasks.  The sizes of the parts that the
tasks hold are summed first; running sums inside each part, moved by the sum
of the parts before it, give every row its place in the whole table.  The
total is cut at equal distances, so each shard is one unbroken piece of the
order, however the rows were spread before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.sources.tables import materialize, read_table

SHARDS = 40
ROW_BYTES = 16  # what a row takes beside its text


def cut_shards(rows: DataFrame, shards: int, order_by: list[str], size_col: str = "size") -> DataFrame:
    """All rows with their ``shard`` (from 0) and their ``slot`` in it (from
    0, without gaps, in the given order).

    A row goes to the shard in which its middle byte falls, so every cut lies
    within half a row of its target.  Rows larger than a shard's share may
    leave a neighbouring shard empty.  A NULL size counts as 0, NULL keys come
    first, rows with equal keys may come in any order, and an empty table
    gives no rows.
    """
    ordered = materialize(
        rows.select(
            F.struct(*[c for c in rows.columns if c not in ("shard", "slot")]).alias("row"),
            F.coalesce(F.col(size_col).cast("long"), F.lit(0)).alias("size"),
            F.monotonically_increasing_id().alias("tie"),  # lets a very frequent key span several parts
        )
        .repartitionByRange(*[F.col(f"row.{c}") for c in order_by], "tie")
        .withColumn("part", F.spark_partition_id()),
        "rows_in_order",
    )
    # One row per task of the sort: small enough for a single window.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = parts.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("total"),
    )
    so_far = Window.partitionBy("part").orderBy(*[F.col(f"row.{c}") for c in order_by], "tie").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    twice_middle = (2 * (F.col("bytes_before") + F.sum("size").over(so_far)) - F.col("size")).cast("decimal(20,0)")
    placed = ordered.join(F.broadcast(offsets), "part").select(
        "row",
        (F.col("rows_before") + F.count("*").over(so_far)).alias("place"),
        twice_middle.alias("twice_middle"),
        "total",
    )
    target = F.expr(f"(twice_middle * {shards}) div (2 * cast(total as decimal(20,0)))")
    cut = placed.select(
        "row", "place", F.when(F.col("total") == 0, 0).otherwise(F.least(target, F.lit(shards - 1))).cast("int").alias("shard")
    )
    first = cut.groupBy("shard").agg(F.min("place").alias("first"))  # at most one row per shard
    return cut.join(F.broadcast(first), "shard").select("row.*", "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write whole documents as Parquet, one folder ``shard=N`` per shard,
    in the order of their ids."""
    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + ROW_BYTES
    sized = docs.withColumn("shard_bytes", size)
    cut_shards(sized, shards, [id_col], "shard_bytes").drop("shard_bytes").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document, with shards of nearly equal bytes.  A NULL
    text has no bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return cut_shards(docs, SHARDS, ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
