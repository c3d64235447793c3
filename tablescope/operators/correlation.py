"""Correlation, rank correlation, tests and least-squares trends.

Pearson r is computed from regression moments over complete pairs, so NULLs
drop out pair by pair and a constant side gives NULL instead of an error.
All pairs share one scan.  A few pairs are unpivoted to one row each and
answered by one small grouped aggregate; for many, every task multiplies the
matrices of its values and of what is present, and the products are summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import numeric_value
from tablescope.functions.stats import correlation_test, counted_corr, safe_corr
from tablescope.operators.concurrent import run_together
from tablescope.operators.profiling import column_stats, with_roles
from tablescope.operators.quantiles import running_counts
from tablescope.sources.tables import materialize

MANY_PAIRS = 500  # from here on, products of matrices are cheaper than a row per pair
BLOCK_COLUMNS = 1000  # columns of each side that a task multiplies at once
#: A variance below this share of its second moment may be rounding only.
LEAST_SHARE = 1e-9


def _dtype(df: DataFrame, name: str):
    for f in df.schema.fields:
        if f.name == name:
            return f.dataType
    raise ValueError(f"unknown column: {name!r}")


def pair_correlations(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """``(col_a, col_b, r, pairs)`` for each listed pair of columns."""
    return _few_pairs(df, pairs) if len(pairs) < MANY_PAIRS else _many_pairs(df, pairs)


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the rows of a task that two columns, one of each side, both
    fill: how many, of the values, of their squares and of their products."""
    total = None
    for batch in batches:
        sides = [side.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1) for side in batch.columns]
        (a, has_a), (b, has_b) = [(np.nan_to_num(side, nan=0.0), (~np.isnan(side)).astype(float)) for side in sides]
        sums = np.stack([has_a.T @ has_b, a.T @ has_b, has_a.T @ b, (a * a).T @ has_b, has_a.T @ (b * b), a.T @ b])
        total = sums if total is None else total + sums
    if total is not None:
        _, rows, columns = total.shape
        places = [np.repeat(np.arange(rows), columns), np.tile(np.arange(columns), rows)]
        names = ["i", "j", "n", "x", "y", "xx", "yy", "xy"]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*places, *total.reshape(6, -1))], names=names)


def _many_pairs(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Correlations from matrix products: a row costs no more memory than its
    columns, and a task passes on one row per pair, not one per row and pair.

    Values are taken from their column's mean.  Pairs whose variance is lost in
    rounding, such as a column that is constant where the other is filled, are
    left to :func:`_few_pairs`.
    """
    spark = df.sparkSession
    names = sorted({c for p in pairs for c in p})
    values = [numeric_value(c, _dtype(df, c)) for c in names]
    spans = df.select(*[v.alias(f"c{i}") for i, v in enumerate(values)]).agg(
        *[f(f"c{i}").alias(f"{f.__name__}{i}") for i in range(len(names)) for f in (F.avg, F.min, F.max)]
    ).collect()[0]
    away = [(v - F.lit(spans[f"avg{i}"])).cast("double") for i, v in enumerate(values)]
    blocks = [range(at, min(at + BLOCK_COLUMNS, len(names))) for at in range(0, len(names), BLOCK_COLUMNS)]
    parts = [
        df.select(F.array(*[away[i] for i in a]).alias("a"), F.array(*[away[i] for i in b]).alias("b"))
        .mapInArrow(_products, "i long, j long, n double, x double, y double, xx double, yy double, xy double")
        .withColumns({"i": F.col("i") + a.start, "j": F.col("j") + b.start})
        for a, b in combinations_with_replacement(blocks, 2)
    ]
    sums = reduce(DataFrame.unionByName, parts).groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "yy", "xy")])
    places = {c: i for i, c in enumerate(names)}
    asked = spark.createDataFrame(
        [(min(places[a], places[b]), max(places[a], places[b]), a, b) for a, b in pairs], "i long, j long, col_a string, col_b string"
    )
    constant = [i for i in range(len(names)) if spans[f"min{i}"] == spans[f"max{i}"]]
    n = F.col("n")
    x, y = F.col("xx") - F.try_divide(F.col("x") * F.col("x"), n), F.col("yy") - F.try_divide(F.col("y") * F.col("y"), n)
    r = F.try_divide(F.col("xy") - F.try_divide(F.col("x") * F.col("y"), n), F.sqrt(F.abs(x)) * F.sqrt(F.abs(y)))
    alone = F.col("i").isin(constant) | F.col("j").isin(constant) | F.coalesce(n < 2, F.lit(True))
    unclear = ~alone & ((x <= LEAST_SHARE * F.col("xx")) | (y <= LEAST_SHARE * F.col("yy")))
    found = materialize(
        asked.join(sums, ["i", "j"], "left").select(
            "col_a", "col_b",
            F.when(~alone, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("r"),
            F.coalesce(n, F.lit(0)).cast("bigint").alias("pairs"),
            unclear.alias("unclear"),
        ),
        "pair_correlations",
    )
    again = [(row["col_a"], row["col_b"]) for row in found.where("unclear").collect()]
    return found.where("not unclear").drop("unclear").unionByName(_few_pairs(df, again))


def _few_pairs(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Correlations from one aggregate over a row per pair.

    Rows are unpivoted to one ``(pair, x, y)`` row per pair, so a single
    small grouped aggregate (four moments) covers every pair, however many.
    """
    spark = df.sparkSession
    if not pairs:
        return spark.createDataFrame([], "col_a string, col_b string, r double, pairs bigint")
    names = sorted({c for p in pairs for c in p})
    idx = {c: i for i, c in enumerate(names)}
    base = df.select(*[numeric_value(c, _dtype(df, c)).alias(f"_c{idx[c]}") for c in names])
    long = base.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(j).alias("_pair"),
                        F.col(f"_c{idx[a]}").alias("_x"),
                        F.col(f"_c{idx[b]}").alias("_y"),
                    )
                    for j, (a, b) in enumerate(pairs)
                ]
            )
        )
    ).where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    agg = long.groupBy("_pair").agg(
        safe_corr(F.col("_y"), F.col("_x")).alias("r"), F.count(F.lit(1)).cast("bigint").alias("pairs")
    )
    names_df = spark.createDataFrame([(j, a, b) for j, (a, b) in enumerate(pairs)], "_pair int, col_a string, col_b string")
    return names_df.join(agg, "_pair", "left").select(
        "col_a", "col_b", "r", F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("pairs")
    )


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Signed Pearson r for every ordered pair, the diagonal included."""
    upper = list(combinations(columns, 2))
    diag = [(c, c) for c in columns]
    corr = pair_correlations(df, upper + diag)
    # The diagonal is exactly 1 wherever r is defined.
    corr = corr.withColumn("r", F.when((F.col("col_a") == F.col("col_b")) & F.col("r").isNotNull(), 1.0).otherwise(F.col("r")))
    mirrored = corr.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r", "pairs"
    )
    return corr.unionByName(mirrored)


def _scope(df: DataFrame, stats: DataFrame | None) -> list[tuple[str, int]]:
    s = with_roles(stats if stats is not None else column_stats(df))
    rows = s.where(F.col("role").isin("numeric", "binary")).select("column", "position").collect()
    return sorted([(r["column"], r["position"]) for r in rows], key=lambda t: t[1])


def strong_pairs(df: DataFrame, threshold: float = 0.5, stats: DataFrame | None = None) -> DataFrame:
    """Pairs of numeric or binary columns with |r| above ``threshold``,
    strongest first (ties: positions of col_a, then col_b)."""
    scope = _scope(df, stats)
    pos = {c: p for c, p in scope}
    pairs = list(combinations([c for c, _ in scope], 2))
    corr = pair_correlations(df, pairs)
    spark = df.sparkSession
    positions = spark.createDataFrame(list(pos.items()) or [("", 0)], "c string, p int")
    pa = positions.select(F.col("c").alias("col_a"), F.col("p").alias("_pa"))
    pb = positions.select(F.col("c").alias("col_b"), F.col("p").alias("_pb"))
    strong = (
        corr.withColumn("abs_r", F.abs("r"))
        .where(F.col("abs_r") > threshold)
        .join(pa, "col_a")
        .join(pb, "col_b")
    )
    w = Window.orderBy(F.col("abs_r").desc(), F.col("_pa"), F.col("_pb"))
    return strong.select("col_a", "col_b", "r", "abs_r", F.row_number().over(w).cast("int").alias("rank"))


def strength_label(abs_r):
    return F.when(abs_r > 0.8, "very strong").when(abs_r > 0.6, "strong").otherwise("moderate")


def top_correlations(df: DataFrame, k: int = 10, stats: DataFrame | None = None) -> DataFrame:
    """The ``k`` strongest pairs with a strength label."""
    return (
        strong_pairs(df, stats=stats)
        .where(F.col("rank") <= k)
        .withColumn("strength", strength_label(F.col("abs_r")))
    )


def related_columns(df: DataFrame, col: str, threshold: float = 0.5, stats: DataFrame | None = None) -> DataFrame:
    """Strong partners of one column, strongest first (ties: position).

    Only that column's pairs are aggregated."""
    scope = _scope(df, stats)
    names = [c for c, _ in scope]
    spark = df.sparkSession
    if col not in names:
        return spark.createDataFrame([], "partner string, r double, abs_r double, rank int")
    pos = dict(scope)
    pairs = [(a, b) for a, b in combinations(names, 2) if col in (a, b)]
    corr = pair_correlations(df, pairs)
    partner = F.when(F.col("col_a") == col, F.col("col_b")).otherwise(F.col("col_a"))
    positions = spark.createDataFrame(list(pos.items()), "partner string, _p int")
    out = (
        corr.select(partner.alias("partner"), "r", F.abs("r").alias("abs_r"))
        .where(F.col("abs_r") > threshold)
        .join(positions, "partner")
    )
    w = Window.orderBy(F.col("abs_r").desc(), F.col("_p"))
    return out.select("partner", "r", "abs_r", F.row_number().over(w).cast("int").alias("rank"))


def pearson_test(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson r over complete pairs, with t, two-sided p and significance."""
    xv = numeric_value(x, _dtype(df, x))
    yv = numeric_value(y, _dtype(df, y))
    row = df.select(xv.alias("x"), yv.alias("y")).agg(
        F.regr_count("y", "x").cast("bigint").alias("m"), safe_corr(F.col("y"), F.col("x")).alias("r")
    )
    return row.select(*correlation_test(F.col("m"), F.col("r"), "r"))


def average_ranks(values: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(keys..., v, rank)``: the 1-based average rank of each distinct ``v``.

    Tied values share the mean of their positions: rows before + (count + 1) / 2.
    Ranks come from bucketed running sums, so no task sorts a whole column.
    """
    keys = keys or []
    counts = values.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("c"))
    if not keys:
        counts = counts.withColumn("_k", F.lit(0))
        ranked = running_counts(counts, ["_k"], "v", "c").drop("_k")
    else:
        ranked = running_counts(counts, keys, "v", "c")
    return ranked.select(*keys, "v", (F.col("before") + (F.col("c") + 1) / 2.0).alias("rank"))


def spearman_test(df: DataFrame, x: str, y: str) -> DataFrame:
    """Spearman's rho (Pearson r of average ranks) over complete pairs, with
    the same t, p and significance as :func:`pearson_test`."""
    xv = numeric_value(x, _dtype(df, x))
    yv = numeric_value(y, _dtype(df, y))
    pairs = df.select(xv.alias("x"), yv.alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    # The two rank tables are independent; their split points are found side by side.
    rx, ry = run_together(
        lambda: average_ranks(pairs.select(F.col("x").alias("v"))).select(
            F.col("v").alias("x"), F.col("rank").alias("rx")
        ),
        lambda: average_ranks(pairs.select(F.col("y").alias("v"))).select(
            F.col("v").alias("y"), F.col("rank").alias("ry")
        ),
    )
    # Equal pairs are joined once, so a frequent value does not carry all its rows.
    distinct = pairs.groupBy("x", "y").agg(F.count(F.lit(1)).alias("c"))
    row = distinct.join(rx, "x").join(ry, "y").agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("m"),
        counted_corr(F.col("ry"), F.col("rx"), F.col("c")).alias("rho"),
    )
    return row.select(*correlation_test(F.col("m"), F.col("rho"), "rho"))


def ols_trend(df: DataFrame, x: str, y: str, by: str | None = None) -> DataFrame:
    """Least-squares line y = intercept + slope x per group, with R^2."""
    from tablescope.functions.columns import value_as_text

    xv = numeric_value(x, _dtype(df, x))
    yv = numeric_value(y, _dtype(df, y))
    g = value_as_text(by, _dtype(df, by)) if by is not None else F.lit(None).cast("string")
    base = df.select(g.alias("group"), xv.alias("x"), yv.alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    if by is not None:
        base = base.where(F.col("group").isNotNull())
    agg = base.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    return agg.select(
        "group",
        F.col("n").cast("bigint").alias("n"),
        slope.alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r2"),
    )
