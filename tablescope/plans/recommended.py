"""The data behind every recommended chart, stacked in one long table.

Each chart type is drawn by the operator of the same purpose, so a chart never
needs more than one aggregate of the table.  Charts of single points hold each
distinct point once, with the number of rows that share it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.columns import numeric_value
from tablescope.operators import charts, correlation
from tablescope.operators.rows import dealt_rows
from tablescope.plans.profile import Facts, chart_specs, gather_facts, target_analysis

CHART_COLUMNS = {
    "series": "string",
    "label": "string",
    "x": "double",
    "y": "double",
    "z": "double",
    "color": "string",
    "count": "bigint",
}


def _color_column(facts: Facts, plotted: list[str]) -> str | None:
    """The first column with at most ten distinct values that is not plotted."""
    few = (c for c in facts.columns if c not in plotted and facts.stats[c]["ndv"] <= 10)
    return next(few, None)


def _distribution(df: DataFrame, columns: list[str], facts: Facts) -> DataFrame:
    return charts.density(df, columns).select(F.col("column").alias("series"), F.col("lo").alias("x"), F.col("density").alias("y"), "count")


def _categorical_counts(df: DataFrame, columns: list[str], facts: Facts) -> DataFrame:
    top = charts.multi_value_counts(df, columns[:4], k=10 if len(columns) > 1 else 15)
    return top.select(F.col("column").alias("series"), F.col("value").alias("label"), "count")


def _time_series(df: DataFrame, columns: list[str], facts: Facts) -> DataFrame:
    means = charts.time_series(df, *columns)
    time, mean = means.schema.fields
    return means.select(numeric_value(time.name, time.dataType).alias("x"), F.col(mean.name).alias("y"))


def _correlation(df: DataFrame, columns: list[str], facts: Facts) -> DataFrame:
    matrix = correlation.correlation_matrix(df, columns)
    return matrix.select(F.col("col_a").alias("series"), F.col("col_b").alias("label"), F.col("r").alias("y"), F.col("pairs").alias("count"))


def _group_statistics(groups: DataFrame) -> DataFrame:
    """A row per group and statistic; the first two columns are the group and
    its size."""
    group, size, *names = groups.columns
    statistics = [F.struct(F.lit(n).alias("series"), F.col(n).cast("double").alias("y")) for n in names]
    return groups.select(F.col(group).alias("label"), F.col(size).alias("count"), F.inline(F.array(*statistics)))


def _boxplot(df: DataFrame, columns: list[str], facts: Facts) -> DataFrame:
    group, value = columns
    return _group_statistics(charts.box_stats(df, value, by=group, k=10))


def _target_analysis(df: DataFrame, columns: list[str], facts: Facts) -> DataFrame:
    target, *predictors = columns
    found = target_analysis(df, target, predictors)
    if "pct" in found.columns:  # shares of a category within each class of the target
        return found.select(F.col("row_value").alias("series"), F.col("col_value").alias("label"), F.col("pct").alias("y"), "count")
    return _group_statistics(found)


def _missing_values(df: DataFrame, columns: list[str], facts: Facts) -> DataFrame:
    rows = [(c, facts.missing_pct(c), facts.stats[c]["missing_count"]) for c in columns]
    return df.sparkSession.createDataFrame(rows, "label string, y double, count bigint")


def _merged(points: DataFrame) -> DataFrame:
    return points.groupBy(*points.columns).agg(F.count(F.lit(1)).alias("count"))


def _scatter(df: DataFrame, columns: list[str], facts: Facts) -> DataFrame:
    x, y, *z = columns
    return _merged(charts.scatter_points(dealt_rows(df), x, y, color=_color_column(facts, columns), z=z[0] if z else None))


def _pairplot(df: DataFrame, columns: list[str], facts: Facts) -> DataFrame:
    points = _merged(charts.pair_points(dealt_rows(df), columns, color=_color_column(facts, columns)))
    return points.withColumnsRenamed({"x_name": "series", "y_name": "label"})


DRAWN_BY = {
    "distribution": _distribution,
    "categorical_counts": _categorical_counts,
    "time_series": _time_series,
    "correlation": _correlation,
    "scatter": _scatter,
    "boxplot": _boxplot,
    "missing_values": _missing_values,
    "pairplot": _pairplot,
    "target_analysis": _target_analysis,
    "scatter3d": _scatter,
}


def recommended_chart_data(df: DataFrame, facts: Facts | None = None) -> DataFrame:
    """Data of every chart that the recommendation rules give, none left out.

    ``chart`` is the chart's rank and ``type`` its type.  What the other
    columns hold depends on the type: bins have a ``series`` (the column), their
    lower bound ``x`` and density ``y``; categories a ``series`` and ``label``;
    group statistics the group as ``label``, the statistic as ``series`` and its
    value ``y``; points ``x``, ``y``, ``z`` and a ``color``.  Times are seconds
    since 1970.  A table for which no rule applies has no rows.
    """
    facts = facts or gather_facts(df)
    drawn = []
    for rank, spec in enumerate(chart_specs(facts, k=None), start=1):
        data = DRAWN_BY[spec["type"]](df, spec["columns"], facts)
        values = [(F.col(c) if c in data.columns else F.lit(None)).cast(t).alias(c) for c, t in CHART_COLUMNS.items()]
        drawn.append(data.select(F.lit(rank).alias("chart"), F.lit(spec["type"]).alias("type"), *values))
    if not drawn:
        columns = ", ".join(f"{c} {t}" for c, t in CHART_COLUMNS.items())
        return df.sparkSession.createDataFrame([], f"chart int, type string, {columns}")
    return reduce(DataFrame.unionByName, drawn)


def scatter_trends(df: DataFrame, facts: Facts | None = None) -> DataFrame:
    """For every recommended scatter chart its correlation ``r`` and, per
    colour, the least-squares line through the points of that colour."""
    facts = facts or gather_facts(df)
    strength = {(p["col_a"], p["col_b"]): p["r"] for p in facts.pairs}
    lines = [
        correlation.ols_trend(df, *spec["columns"], by=_color_column(facts, spec["columns"])).select(
            F.lit(rank).alias("chart"), F.lit(strength[tuple(spec["columns"])]).alias("r"), F.col("group").alias("color"), "n", "slope", "intercept", "r2"
        )
        for rank, spec in enumerate(chart_specs(facts, k=None), start=1)
        if spec["type"] == "scatter"
    ]
    if not lines:
        return df.sparkSession.createDataFrame(
            [], "chart int, r double, color string, n bigint, slope double, intercept double, r2 double"
        )
    return reduce(DataFrame.unionByName, lines)
