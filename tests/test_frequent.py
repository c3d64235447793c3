"""Most frequent values of a column with very many, against a full count."""

import random
from collections import Counter

import pytest

from tablescope.operators import frequent
from tablescope.operators.charts import value_counts
from tablescope.operators.rows import keep_top_categories


@pytest.fixture
def few_tracked(monkeypatch):
    monkeypatch.setattr(frequent, "MANY_VALUES", 10)
    monkeypatch.setattr(frequent.frequent_candidates, "__defaults__", (40,))


def table(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string").repartition(5)


def test_frequent_values_are_exact(spark, few_tracked):
    rng = random.Random(1)
    values = [f"v{min(int(rng.paretovariate(0.6)), 5000)}" for _ in range(20_000)] + [None] * 900 + ["tie a", "tie b"] * 700
    rng.shuffle(values)
    counts = Counter(v for v in values if v is not None)
    best = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:8]
    df = table(spark, values)
    assert frequent.frequent_candidates(df.where("v is not null").toDF("value"), 8).count() < len(counts) / 4
    found = value_counts(df, "v", k=8).orderBy("rank").collect()
    assert [(r["value"], r["count"]) for r in found] == best
    assert keep_top_categories(df, "v", 8).count() == sum(n for _, n in best)


def test_nothing_stands_out(spark, few_tracked):
    df = table(spark, [f"{i:03}" for i in range(300)])
    assert [r["value"] for r in value_counts(df, "v", k=3).orderBy("rank").collect()] == ["000", "001", "002"]
    assert value_counts(df.where("false"), "v", k=3).count() == 0
