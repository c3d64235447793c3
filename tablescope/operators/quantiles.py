"""Exact order statistics without a single-task buffer.

Spark's ``percentile`` keeps every distinct value of a group in one buffer,
and a bare ``Window.orderBy`` runs in one partition.  Both break when one
column or group holds billions of rows.  The helpers here instead

1. cut each key's values into range buckets at approximate quantile split
   points (a mergeable sketch, so hot keys are fine),
2. take running sums inside each bucket with a window partitioned by
   ``(key, bucket)`` and add per-bucket offsets from a small table.

Quantiles need only the buckets that hold their ranks.  Running counts need all
of them; each window partition then holds about 1/B of one key's distinct values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
_SPLIT_ACCURACY = 10000
# Largest number of distinct values per key that one aggregation buffer may
# hold.  Below it the exact ``percentile`` over (value, count) pairs is used;
# above it, the bucketed running sums.
DEFAULT_MAX_BUFFER = 200_000
# Most rows of split points or bucket sizes that are held as a local table.
MAX_LOCAL_ROWS = 10_000


def _split_probs(buckets: int) -> Column:
    return F.array(*[F.lit(i / buckets) for i in range(1, buckets)])


def _fixed(per_key: DataFrame, name: str) -> DataFrame:
    """A table with a row or a few per key, computed once: a local table that
    joins broadcast when it is small, else a materialized one.  A join by key
    would send all values of a key to one task."""
    from tablescope.sources.tables import materialize

    few = per_key.limit(MAX_LOCAL_ROWS + 1).collect()
    if len(few) <= MAX_LOCAL_ROWS:
        return F.broadcast(per_key.sparkSession.createDataFrame(few, per_key.schema))
    return materialize(per_key, name)


def _fixed_splits(values: DataFrame, keys: list[str], value: str, probs: Column) -> DataFrame:
    """``(*keys, _splits)``: approximate quantiles of each key, fixed before
    use, so a recomputed task (after a lost executor) assigns every value to
    the same bucket again."""
    splits = values.groupBy(*keys).agg(F.percentile_approx(value, probs, _SPLIT_ACCURACY).alias("_splits"))
    return _fixed(splits, "quantile_splits")


def _running_counts(
    counts: DataFrame,
    keys: list[str],
    value: str = "v",
    weight: str = "c",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``before``: the total ``weight`` of rows with the same keys and a
    smaller ``value``.  ``counts`` must hold each (keys, value) once."""
    splits = _fixed_splits(counts, keys, value, _split_probs(buckets))
    # A number of partitions that is asked for is kept: sorted numbers compress
    # so well that merged partitions would put most buckets into one task.
    partitions = max(int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")), buckets)
    bucketed = counts.join(splits, keys, "inner").select(
        *[F.col(k) for k in keys],
        F.col(value),
        F.col(weight),
        F.size(F.filter("_splits", lambda s: s < F.col(value))).alias("_bucket"),
    ).repartition(partitions, *keys, "_bucket")
    bucket_totals = bucketed.groupBy(*keys, "_bucket").agg(F.sum(weight).alias("_bucket_total"))
    offsets = bucket_totals.select(
        *keys,
        "_bucket",
        (
            F.sum("_bucket_total").over(
                Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_local_before", F.coalesce(F.sum(weight).over(in_bucket), F.lit(0)))
    return local.join(offsets, [*keys, "_bucket"], "inner").select(
        *[F.col(k) for k in keys],
        F.col(value),
        F.col(weight),
        (F.col("_offset") + F.col("_local_before")).alias("before"),
    )


def _exact_quantiles(
    long_df: DataFrame,
    keys: list[str],
    probs: list[float],
    value: str = "v",
    buckets: int = DEFAULT_BUCKETS,
    max_buffer: int = DEFAULT_MAX_BUFFER,
    max_distinct: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per ``keys`` with linear interpolation.

    The p-quantile sits at 0-based position p (m - 1) in the sorted non-null
    values and interpolates between its neighbours.  Returns one row per key
    with ``m`` and one double column ``q{i}`` per entry of ``probs``; keys
    without values are absent.

    Keys with at most ``max_buffer`` distinct values take one weighted
    ``percentile`` each.  For the others only the values near the wanted ranks
    are sorted (the closer, the more ``buckets``), so no task holds a whole key.
    A caller that already knows the largest distinct count per key passes it as
    ``max_distinct`` and saves counting the values of each key.
    """
    times = F.lit(1) if weight is None else F.col(weight)
    clean = long_df.where(F.col(value).isNotNull()).select(
        *keys, F.col(value).cast("double").alias("v"), times.cast("long").alias("w")
    )
    if max_distinct is not None and max_distinct <= max_buffer:
        # The percentile buffer is a value -> count map merged map-side, so
        # its size is bounded by the known distinct count.
        agg = clean.groupBy(*keys).agg(
            F.sum("w").alias("m"), F.percentile(F.col("v"), F.array(*[F.lit(p) for p in probs]), F.col("w")).alias("_q")
        )
        return agg.select(*keys, "m", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])
    if max_distinct is not None:
        return _near_quantiles(clean, keys, probs, buckets)
    counts = clean.groupBy(*keys, "v").agg(F.sum("w").alias("c"))
    sizes = counts.groupBy(*keys).agg(F.count("*").alias("_n"))
    wide = _fixed(sizes.where(F.col("_n") > max_buffer).select(*keys), "wide_keys")
    narrow = counts if wide.isEmpty() else counts.join(wide, keys, "left_anti")
    found = narrow.groupBy(*keys).agg(
        F.sum("c").alias("m"),
        F.percentile(F.col("v"), F.array(*[F.lit(p) for p in probs]), F.col("c")).alias("_q"),
    )
    found = found.select(*keys, "m", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])
    if narrow is counts:
        return found
    return found.unionByName(_near_quantiles(clean.join(wide, keys, "left_semi"), keys, probs, buckets))


def _near_quantiles(clean: DataFrame, keys: list[str], probs: list[float], buckets: int) -> DataFrame:
    """Exact quantiles of ``v``, with weight ``w``, for keys with very many
    values: only the values near the wanted ranks are sorted."""
    # Two cuts close around every wanted rank split the values of each key into
    # buckets.  Their sizes tell which ones hold the ranks, wherever the cuts fell.
    reach = 1 / (16 * buckets)
    cuts = sorted({min(max(p + side * reach, 0.0), 1.0) for p in probs for side in (-1, 1)})
    splits = _fixed_splits(clean, keys, "v", F.array(*[F.lit(p) for p in cuts]))
    above = [F.when(F.col("v") > F.get("_splits", F.lit(i)), 1).otherwise(0) for i in range(len(cuts))]
    cut = clean.join(splits, keys, "inner").select(*keys, "v", "w", reduce(Column.__add__, above).alias("_bucket"))
    sizes = cut.groupBy(*keys, "_bucket").agg(F.sum("w").alias("_size"))
    in_key = Window.partitionBy(*keys)
    offset = F.sum("_size").over(in_key.orderBy("_bucket")) - F.col("_size")
    sizes = sizes.select(*keys, "_bucket", "_size", offset.alias("_offset"), F.sum("_size").over(in_key).alias("m"))

    # Each quantile lies between the values at two ranks, often the same.
    place = [F.lit(p) * (F.col("m") - 1) for p in probs]
    ends = [F.struct(F.lit(i).alias("qi"), F.lit(e).alias("end"), rank(x).alias("rank")) for i, x in enumerate(place) for e, rank in enumerate((F.floor, F.ceil))]
    held = (F.col("rank") >= F.col("_offset")) & (F.col("rank") < F.col("_offset") + F.col("_size"))
    wanted = _fixed(sizes.select(*keys, "_bucket", "_offset", "m", F.inline(F.array(*ends))).where(held), "quantile_ranks")
    near = cut.join(wanted, [*keys, "_bucket"], "left_semi").groupBy(*keys, "_bucket", "v").agg(F.sum("w").alias("c"))
    up_to = F.sum("c").over(Window.partitionBy(*keys, "_bucket").orderBy("v"))
    ranked = near.withColumn("_up_to", up_to).join(wanted, [*keys, "_bucket"], "inner")
    local = F.col("rank") - F.col("_offset")
    at_rank = ranked.where((local < F.col("_up_to")) & (local >= F.col("_up_to") - F.col("c")))
    found = at_rank.groupBy(*keys).agg(
        F.first("m").alias("m"),
        *[F.max(F.when((F.col("qi") == i) & (F.col("end") == e), F.col("v"))).alias(f"_v{i}_{e}") for i in range(len(probs)) for e in (0, 1)],
    )
    low, high = [[F.col(f"_v{i}_{e}") for i in range(len(probs))] for e in (0, 1)]
    return found.select(*keys, "m", *[(a + (b - a) * (x - F.floor(x))).alias(f"q{i}") for i, (a, b, x) in enumerate(zip(low, high, place))])


def _packed(keys: list[str]) -> Column:
    """The keys as one struct: unlike NULL itself, a struct of NULLs equals
    another in joins, so groups with a NULL key are kept."""
    return F.struct(*[F.col(k) for k in keys]).alias("_key")


def running_counts(counts: DataFrame, keys: list[str], value: str = "v", weight: str = "c", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``before``: the total ``weight`` of rows with the same keys and a
    smaller ``value``.  ``counts`` must hold each (keys, value) once."""
    if not keys:
        return _running_counts(counts, keys, value, weight, buckets)
    ranked = _running_counts(counts.select(_packed(keys), value, weight), ["_key"], value, weight, buckets)
    return ranked.select("_key.*", value, weight, "before")


def exact_quantiles(
    long_df: DataFrame,
    keys: list[str],
    probs: list[float],
    value: str = "v",
    buckets: int = DEFAULT_BUCKETS,
    max_buffer: int = DEFAULT_MAX_BUFFER,
    max_distinct: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per ``keys`` with linear interpolation: one
    row per key (NULL keys included) with ``m``, the number of non-null
    values, and one double column ``q{i}`` per entry of ``probs``.  With
    ``weight`` each row stands for that many equal values."""
    rest = (probs, value, buckets, max_buffer, max_distinct, weight)
    if not keys:
        return _exact_quantiles(long_df, keys, *rest)
    columns = [value] if weight is None else [value, weight]
    found = _exact_quantiles(long_df.select(_packed(keys), *columns), ["_key"], *rest)
    return found.select("_key.*", "m", *[f"q{i}" for i in range(len(probs))])


def approx_quantiles(
    long_df: DataFrame,
    keys: list[str],
    probs: list[float],
    value: str = "v",
    accuracy: int = 10000,
) -> DataFrame:
    """Sketch-based quantiles per key: each is a value of the column whose rank
    is within about 1/accuracy of the exact position."""
    clean = long_df.where(F.col(value).isNotNull())
    agg = clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("m"),
        F.percentile_approx(F.col(value).cast("double"), F.array(*[F.lit(p) for p in probs]), accuracy).alias("_q"),
    )
    return agg.select(*keys, "m", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])


def row_positions(df: DataFrame, order_cols: list[Column], num_partitions: int | None = None) -> DataFrame:
    """Add ``_position``: the 0-based place of each row in ``order_cols`` order.

    Range-partitions and sorts once, tags every row with its partition and
    its place in it, and materializes that (range bounds come from a sample,
    so a recomputation could cut differently).  Partition sizes then give
    each partition's offset (a table with one row per partition, so its
    broadcast is bounded by the partition count).
    """
    from tablescope.sources.tables import materialize

    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    tagged = materialize(
        df.repartitionByRange(num_partitions, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()),
        "row_positions",
    )
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_part.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part", "inner")
        .withColumn(
            "_position",
            F.col("_offset") + (F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)),
        )
        .drop("_part", "_mid", "_offset")
    )
