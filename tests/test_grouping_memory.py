"""Tables with very many different values are grouped in shares of bounded size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablescope.operators import cleaning, profiling, rows
from tablescope.plans import recommended


@pytest.fixture
def shares(monkeypatch):
    """The most rows in one task of every table that is dealt out."""
    monkeypatch.setattr(rows, "ROWS_GROUPED_AT_ONCE", 200)
    seen = []

    def dealt(df, deal=rows.dealt_rows):
        out = deal(df)
        seen.append(max(r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()))
        return out

    for module in (cleaning, profiling, recommended):
        monkeypatch.setattr(module, "dealt_rows", dealt)
    return seen


def table(spark):
    made = [(i, f"text {i // 2}" if i % 10 else None, "a" if i % 3 else "b") for i in range(2000)]
    return spark.createDataFrame(made, "id long, text string, kind string").coalesce(1)


def test_modes_of_many_values(spark, shares):
    fills = cleaning.mode_fill_values(table(spark))
    assert {c: value for c, (value, _) in fills.items()} == {"text": "text 1"}
    assert shares and max(shares) < 400


def test_distinct_counts_of_many_values(spark, shares):
    counts = profiling.distinct_counts(table(spark)).collect()
    assert {r["position"]: r["ndv"] for r in counts} == {0: 2000, 1: 1000, 2: 2}
    assert shares and max(shares) < 400
