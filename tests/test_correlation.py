"""Correlations of wide tables agree with those of single pairs."""

import random
from itertools import combinations

import pytest

from tablescope.operators import correlation


def test_matrix_products_agree_with_single_pairs(spark, monkeypatch):
    monkeypatch.setattr(correlation, "BLOCK_COLUMNS", 5)
    rng = random.Random(9)
    rows = []
    for i in range(300):
        x = rng.gauss(1e9, 3)
        rows.append((
            i, x, x * 2 + rng.random(), rng.choice([None, 1.0, float("nan"), 5.0]), 7.1, None, i % 2 == 0,
            float(i) if i % 2 else None, None if i % 2 else float(-i), 0.1 if i < 200 else rng.random(), 1.0 if i < 200 else None, 3.3 if i == 5 else None,
        ))
    names = ["id", "x", "x2", "gaps", "same", "none", "flag", "odd", "even", "later", "early", "once"]
    kinds = ["long", *["double"] * 5, "boolean", *["double"] * 5]
    table = spark.createDataFrame(rows, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds))).repartition(4)
    pairs = [*combinations(names, 2), ("x", "x"), ("x2", "id")]
    want, got = (
        {(r["col_a"], r["col_b"]): (r["r"], r["pairs"]) for r in way(table, pairs).collect()}
        for way in (correlation._few_pairs, correlation._many_pairs)
    )
    assert set(got) == set(want) == set(pairs)
    for pair, (r, n) in want.items():
        assert got[pair][1] == n, pair
        assert got[pair][0] == (None if r is None else pytest.approx(r, abs=1e-6)), pair


def test_many_columns_and_no_rows(spark):
    table = spark.range(50).selectExpr(*[f"cast(sin(id * {i + 1}) as double) as c{i}" for i in range(60)])
    found = correlation.correlation_matrix(table, table.columns)
    assert found.count() == 3600 and found.where("col_a = col_b and r = 1.0").count() == 60
    empty = correlation.correlation_matrix(table.where("false"), table.columns)
    assert {(r["r"], r["pairs"]) for r in empty.collect()} == {(None, 0)}
