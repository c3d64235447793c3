"""Ordered rows, limits, samples and top-category subsets.

Orders always come from the caller (``order_by``), since a distributed
table has no file order.  Top-k uses ``orderBy().limit()``, which Spark runs
as a per-partition top-k plus a final merge, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import col_ref, value_as_text
from tablescope.operators.frequent import top_values

#: Rows whose values one task groups before the shuffle.
ROWS_GROUPED_AT_ONCE = 500_000


def dealt_rows(df: DataFrame) -> DataFrame:
    """The same rows, at most about :data:`ROWS_GROUPED_AT_ONCE` in a task.

    Grouping a column with very many different values keeps them all in the
    memory of the task that reads them, which may be a large part of a file.
    """
    tasks = -(-df.count() // ROWS_GROUPED_AT_ONCE)
    if tasks <= 1:
        return df
    return df.withColumn("_row_id", F.monotonically_increasing_id()).repartition(tasks, "_row_id").drop("_row_id")


def _order(order_by: list[str]):
    return [col_ref(c).asc() for c in order_by]


def preview(df: DataFrame, order_by: list[str], k: int = 10) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order with ``row_no`` from 1 and
    the total row count."""
    total = df.count()
    first = df.orderBy(*_order(order_by)).limit(k)
    w = Window.orderBy(*_order(order_by))
    return first.select(
        F.row_number().over(w).cast("int").alias("row_no"),
        *[col_ref(c) for c in df.columns],
        F.lit(total).cast("bigint").alias("total_rows"),
    )


def limit_rows(df: DataFrame, order_by: list[str], max_rows: int = 100_000) -> DataFrame:
    """The first ``max_rows`` rows in ``order_by`` order, numbered from 1."""
    first = df.orderBy(*_order(order_by)).limit(max_rows)
    w = Window.orderBy(*_order(order_by))
    return first.select(F.row_number().over(w).cast("bigint").alias("row_no"), *[col_ref(c) for c in df.columns])


def sample_values(df: DataFrame, col: str, order_by: list[str], k: int = 10) -> DataFrame:
    """The first ``k`` non-null values of ``col`` in ``order_by`` order."""
    dtype = df.schema[col].dataType
    first = df.where(col_ref(col).isNotNull()).orderBy(*_order(order_by)).limit(k)
    w = Window.orderBy(*_order(order_by))
    return first.select(
        F.row_number().over(w).cast("int").alias("row_no"), value_as_text(col, dtype).alias("value")
    )


def sample_rows(df: DataFrame, size: int = 10_000, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of exactly min(n, size) rows.

    Rows are ranked by a seeded 64-bit hash of their content and the
    ``size`` smallest kept, so the choice does not depend on partitioning.
    """
    cols = [col_ref(c) for c in df.columns]
    h1 = F.xxhash64(F.lit(seed), *cols)
    h2 = F.xxhash64(F.lit(seed + 1), *cols)
    ranked = df.select(*cols, h1.alias("_h1"), h2.alias("_h2"))
    return ranked.orderBy("_h1", "_h2").limit(size).drop("_h1", "_h2")


def keep_top_categories(df: DataFrame, col: str, k: int) -> DataFrame:
    """Rows whose ``col`` is among its ``k`` most frequent values.

    The kept values (at most ``k``) are broadcast into a semi join.
    """
    text = value_as_text(col, df.schema[col].dataType)
    kept = top_values(df.select(text.alias("value")), k).select(F.col("value").alias("_value"))
    return df.join(F.broadcast(kept), text == F.col("_value"), "left_semi")
