"""Chart data for chart specs, custom chart requests and model chart ideas.

Every chart comes back in one long schema, so charts of different types can
be stacked and stored together::

    series string, label string, x double, y double, count bigint

These functions draw one chart; batches of charts (logged requests, parsed
ideas) go through :mod:`tablescope.plans.chart_batch`, which computes each
chart family for all its specs in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablescope.functions.columns import col_ref
from tablescope.operators import profiling


def custom_chart(df: DataFrame, chart_type: str, config: dict, order_by: list[str]) -> DataFrame:
    """Data for one custom chart request ``{chart_type, config}``: bar (x, y,
    color), line (x, y, color), scatter (x, y, color), box (x, y), histogram
    (column, bins), pie (column, top_n), heatmap (columns).  Unknown columns
    or types raise ``ValueError``."""
    from tablescope.plans.chart_batch import batch_charts, custom_spec

    spec = custom_spec(df, "chart", chart_type, config)
    return batch_charts(df, [spec], [], order_by).drop("key", "error")


def idea_chart(df: DataFrame, idea_type: str, columns: list[str], order_by: list[str], ndv: dict | None = None) -> DataFrame:
    """Data for one loose chart idea ``{type, columns}``, as the idea viewer
    draws it; unknown columns are dropped and an unknown type is a bar."""
    from tablescope.plans.chart_batch import batch_charts, idea_spec

    if ndv is None:
        valid = [c for c in columns if c in df.columns]
        stats = profiling.column_stats(df.select(*[col_ref(c) for c in valid])) if valid else None
        ndv = {r["column"]: r["ndv"] for r in stats.collect()} if stats is not None else {}
    spec = idea_spec(df, "idea", idea_type, columns, ndv)
    return batch_charts(df, [spec], [], order_by).drop("key", "error")
