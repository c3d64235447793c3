"""Small hand-made inputs with known answers, edge cases and thresholds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tablescope.operators import charts, cleaning, correlation, filters, profiling, rows
from tablescope.operators.quantiles import exact_quantiles, row_positions, running_counts
from tablescope.sources.extraction import extract_text_tables


def one_col(spark, values, name="x", typ="double"):
    return spark.createDataFrame([(v,) for v in values], f"`{name}` {typ}")


def test_summary_and_quartiles(spark):
    df = one_col(spark, [1.0, 2.0, 3.0, 4.0, 100.0])
    s = profiling.numeric_summary(df).collect()[0]
    assert s["mean"] == pytest.approx(22.0)
    assert s["median"] == pytest.approx(3.0)
    assert s["std"] == pytest.approx(43.617657, rel=1e-6)
    assert s["skew"] == pytest.approx(2.232396, rel=1e-6)
    q = profiling.quartiles(df, ["x"]).collect()[0]
    assert (q["q1"], q["median"], q["q3"]) == (2.0, 3.0, 4.0)


def test_constant_column_has_zero_skew_and_null_for_three_values(spark):
    assert profiling.numeric_summary(one_col(spark, [5.0] * 6)).collect()[0]["skew"] == 0.0
    assert profiling.numeric_summary(one_col(spark, [1.0, 2.0, 9.0])).collect()[0]["skew"] is None


def test_clip_outliers_keeps_nulls(spark):
    df = one_col(spark, [1.0, 2.0, 3.0, 4.0, 100.0, None])
    out = [r["x"] for r in cleaning.clip_outliers(df).collect()]
    assert sorted(out, key=lambda v: (v is None, v)) == [1.0, 2.0, 3.0, 4.0, 7.0, None]


def test_box_whiskers_and_outliers(spark):
    df = one_col(spark, [1.0, 2.0, 3.0, 4.0, 100.0])
    b = charts.box_stats(df, "x").collect()[0]
    assert (b["lower_whisker"], b["upper_whisker"], b["outliers"]) == (1.0, 4.0, 1)
    o = charts.box_outliers(df, "x").collect()
    assert [r["x"] for r in o] == [100.0]


def test_impute_median_gate(spark):
    ten = [float(i) for i in range(1, 9)] + [None, None]
    filled = cleaning.impute_median(one_col(spark, ten)).collect()
    assert all(r["x"] is not None for r in filled)
    eleven = [float(i) for i in range(1, 8)] + [None, None, None]
    assert sum(r["x"] is None for r in cleaning.impute_median(one_col(spark, eleven)).collect()) == 3


def test_impute_mode_smallest_on_ties(spark):
    df = one_col(spark, ["b", "a", "b", "a", "c", None], "s", "string")
    out = [r["s"] for r in cleaning.impute_mode(df).collect()]
    assert out.count("a") == 3 and None not in out


def _raw_frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, c string")


def test_date_hint_threshold(spark):
    nine = ["2021-01-0%d" % (i % 9 + 1) for i in range(9)] + ["junk"]
    eight = ["2021-01-0%d" % (i % 9 + 1) for i in range(8)] + ["junk", "nope"]
    r9 = cleaning.parse_dates_by_hint_report(_raw_frame(spark, nine), ["k"], ["c"]).collect()[0]
    r8 = cleaning.parse_dates_by_hint_report(_raw_frame(spark, eight), ["k"], ["c"]).collect()[0]
    assert r9["converted"] and not r8["converted"]


def test_date_sample_threshold(spark):
    seven = ["3/4/2021"] * 7 + ["x", "y", "z"]
    r = cleaning.parse_dates_by_sample_report(_raw_frame(spark, seven), ["k"], ["c"]).collect()[0]
    assert r["parsed_in_sample"] == 7 and r["converted"]
    six = ["2021-01-01"] * 6
    r = cleaning.parse_dates_by_sample_report(_raw_frame(spark, six), ["k"], ["c"]).collect()[0]
    assert not r["converted"]


def test_numeric_coercion_threshold(spark):
    eight = ["1", "2.5", " 3 ", "-4e2", ".5", "6", "7", "8", "12 EUR", "1d"]
    seven = ["1", "2", "3", "4", "5", "6", "7", "junk", "x", "y"]
    r8 = cleaning.coerce_numeric_report(_raw_frame(spark, eight), columns=["c"]).collect()[0]
    r7 = cleaning.coerce_numeric_report(_raw_frame(spark, seven), columns=["c"]).collect()[0]
    assert r8["parsed"] == 8 and r8["converted"]
    assert r7["parsed"] == 7 and not r7["converted"]


def test_role_thresholds(spark):
    cat = spark.createDataFrame([(f"v{i % 19}",) for i in range(100)], "s string")
    txt = spark.createDataFrame([(f"v{i % 20}",) for i in range(100)], "s string")
    assert profiling.infer_roles(cat).collect()[0]["role"] == "categorical"
    assert profiling.infer_roles(txt).collect()[0]["role"] == "text"
    ids = spark.createDataFrame([(i % 91 + 2,) for i in range(100)], "user_id bigint")
    num = spark.createDataFrame([(i % 90 + 2,) for i in range(100)], "user_id bigint")
    assert profiling.infer_roles(ids).collect()[0]["role"] == "id"
    assert profiling.infer_roles(num).collect()[0]["role"] == "numeric"


def test_histogram_bins(spark):
    h = charts.histogram(one_col(spark, [0.0, 1.0, 2.0, 3.0, 4.0]), "x", bins=2).orderBy("bin").collect()
    assert [(r["lo"], r["hi"], r["count"]) for r in h] == [(0.0, 2.0, 2), (2.0, 4.0, 3)]
    c = charts.histogram(one_col(spark, [5.0, 5.0]), "x", bins=20).collect()
    assert sum(r["count"] for r in c) == 2 and len(c) == 20


def test_not_equals_keeps_null(spark):
    df = one_col(spark, ["a", "b", None], "s", "string")
    kept = [r["s"] for r in filters.filter_equals(df, "s", "a", negate=True).collect()]
    assert sorted(kept, key=str) == [None, "b"]


def test_filter_spec_ignores_incomplete_entries(spark):
    df = spark.createDataFrame([(1.0, "a"), (2.0, "b")], "x double, s string")
    for spec in ({"x": {"min": 1}}, {"s": {"values": []}}, {"nope": {"values": ["a"]}}):
        assert filters.filter_by_spec(df, spec).count() == 2


def test_pearson_spearman_and_trend(spark):
    df = spark.createDataFrame(list(zip([1.0, 2.0, 3.0, 4.0, 5.0], [2.0, 4.0, 5.0, 4.0, 5.0])), "x double, y double")
    p = correlation.pearson_test(df, "x", "y").collect()[0]
    assert p["r"] == pytest.approx(0.774597, rel=1e-5)
    assert p["t"] == pytest.approx(2.121320, rel=1e-5)
    assert p["p"] == pytest.approx(0.124027, rel=1e-4)
    s = correlation.spearman_test(df, "x", "y").collect()[0]
    assert s["rho"] == pytest.approx(0.737865, rel=1e-5)
    t = correlation.ols_trend(df, "x", "y").collect()[0]
    assert (t["slope"], t["intercept"], t["r2"]) == pytest.approx((0.6, 2.2, 0.6))


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0), (3.0, 3.0)], "a double, b double")
    m = {(r["col_a"], r["col_b"]): r["r"] for r in correlation.correlation_matrix(df, ["a", "b"]).collect()}
    assert m[("a", "b")] is None and m[("b", "b")] is None and m[("a", "a")] == 1.0


def test_text_table_ends_at_text_end(spark):
    pages = spark.createDataFrame([(1, 1, "intro\nA\tB\n1\t2")], "id bigint, page int, text string")
    t = extract_text_tables(pages, "id", "page", "text").collect()
    assert len(t) == 1 and t[0]["headers"] == ["A", "B"] and t[0]["rows"] == [["1", "2"]]


def test_empty_all_null_nan_and_odd_names(spark):
    schema = "`a.b` double, `c d` string, `e``f` bigint"
    empty = spark.createDataFrame([], schema)
    odd = spark.createDataFrame([(float("nan"), None, None), (None, None, None)], schema)
    for df in (empty, odd):
        assert len(profiling.column_counts(df).collect()) == 3
        profiling.numeric_summary(df).collect()
        profiling.infer_roles(df).collect()
        charts.histogram(df, "a.b").collect()
        cleaning.clip_outliers(df).collect()
    counts = {r["column"]: r["missing_count"] for r in profiling.column_counts(odd).collect()}
    assert counts["a.b"] == 2


def test_exact_quantiles_bucketed_path_matches_numpy(spark):
    import numpy as np

    vals = [float(v) for v in np.random.default_rng(3).integers(0, 500, 3000)]
    df = spark.createDataFrame([("k", v) for v in vals] + [("j", 1.0)], "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    q = {r["g"]: r for r in exact_quantiles(df, ["g"], probs, max_buffer=0, buckets=8).collect()}
    for i, p in enumerate(probs):
        assert q["k"][f"q{i}"] == pytest.approx(float(np.quantile(vals, p)))
    assert q["j"]["q3"] == 1.0


def test_running_counts_and_positions(spark):
    df = spark.createDataFrame([(0, float(v), 1 + (v % 3)) for v in range(200)], "k int, v double, c long")
    ranked = {r["v"]: r["before"] for r in running_counts(df, ["k"], "v", "c", buckets=7).collect()}
    expect, total = {}, 0
    for v in range(200):
        expect[float(v)] = total
        total += 1 + (v % 3)
    assert ranked == expect
    pos = row_positions(spark.range(500).repartition(7), [F.col("id").desc()], num_partitions=5)
    assert sorted((r["id"], r["_position"]) for r in pos.collect()) == [(i, 499 - i) for i in range(500)]


def test_sample_rows_is_exact_and_repeatable(spark):
    df = spark.range(1000).select((F.col("id") % 37).alias("a"), F.col("id").alias("b"))
    s1 = sorted(map(tuple, rows.sample_rows(df, size=100).collect()))
    s2 = sorted(map(tuple, rows.sample_rows(df.repartition(5), size=100).collect()))
    assert len(s1) == 100 and s1 == s2
    assert rows.sample_rows(df, size=5000).count() == 1000


def test_value_counts_rank_ties_by_value(spark):
    df = one_col(spark, ["b", "a", "c", "c"], "s", "string")
    out = [(r["value"], r["rank"]) for r in charts.value_counts(df, "s").orderBy("rank").collect()]
    assert out == [("c", 1), ("a", 2), ("b", 3)]


def test_p_value_closed_form():
    from tablescope.functions.stats import t_two_sided_p

    # With one degree of freedom the t distribution is Cauchy.
    assert t_two_sided_p(1.0, 1.0) == pytest.approx(0.5)
    assert t_two_sided_p(0.0, 5.0) == pytest.approx(1.0)
    assert math.isclose(t_two_sided_p(2.0, 1e6), math.erfc(2.0 / math.sqrt(2)), rel_tol=1e-4)
