"""Batched chart data agrees with the single-chart operators."""

from __future__ import annotations

import pytest

from tablescope.operators import charts
from tablescope.plans.charts import custom_chart, idea_chart


@pytest.fixture(scope="module")
def table(spark):
    rows = [(i, float(i % 17) * 2.5, ["a", "b", None][i % 3], float(i % 5)) for i in range(200)]
    return spark.createDataFrame(rows, "id bigint, v double, g string, w double")


def test_box_batch_matches_box_stats(spark, table):
    out = custom_chart(table, "box", {"x": "g", "y": "v"}, ["id"]).collect()
    got = {(r["series"], r["label"]): r["y"] for r in out}
    for r in charts.box_stats(table, "v", "g", k=None).collect():
        assert got[(r["group"], "median")] == pytest.approx(r["median"])
        assert got[(r["group"], "upper_whisker")] == pytest.approx(r["upper_whisker"])


def test_unknown_chart_raises_and_idea_falls_back(spark, table):
    with pytest.raises(ValueError):
        custom_chart(table, "radar", {"x": "v"}, ["id"])
    # A one-column scatter idea falls back to a histogram of the number.
    out = idea_chart(table, "scatter", ["v", "missing"], ["id"]).collect()
    assert sum(r["count"] for r in out) == 200 and len(out) == 20
