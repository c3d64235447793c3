"""Values at the edges: long fields, large integers, exact times, NULL keys, strict JSON."""

from types import SimpleNamespace

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import numeric_value, value_as_text
from tablescope.operators.profiling import distinct_counts
from tablescope.operators.quantiles import exact_quantiles, running_counts
from tablescope.sources.extraction import _number_text
from tablescope.sources.uploads import split_records


def test_fields_of_any_length():
    assert split_records("a," + "x" * 200_000, ",") == [["a", "x" * 200_000]]


def test_numbers_without_exponent():
    assert [_number_text(v) for v in ("1e-5", "1e17", "2.50", "3", "-0.1")] == ["0.00001", "100000000000000000", "2.5", "3", "-0.1"]


def test_distinct_large_integers(spark):
    ids = spark.range(2**60, 2**60 + 1000)
    assert [r["ndv"] for r in distinct_counts(ids).collect()] == [1000]


def test_times_keep_their_fractions(spark):
    row = spark.sql("SELECT timestamp_ntz'2024-01-02 03:04:05.25' AS t, '1d' AS a, 'NaN' AS b, ' 2.5e1' AS c")
    text = value_as_text("t", T.TimestampNTZType())
    numbers = [numeric_value(c, T.StringType()) for c in "abc"]
    assert tuple(row.select(text, *numbers).first()) == ("2024-01-02 03:04:05.25", None, None, 25.0)


def test_quantiles_of_a_null_group_at_any_size(spark):
    rows = spark.range(1001).select(F.lit(None).cast("string").alias("k"), F.col("id").cast("double").alias("v"))
    for buffer in (10, 10_000):
        assert [tuple(r) for r in exact_quantiles(rows, ["k"], [0.5], max_buffer=buffer).collect()] == [(None, 1001, 500.0)]


def facts(roles, missing=None, pairs=(), targets=(), skew=None):
    return SimpleNamespace(
        rows=9, columns=list(roles), role=roles, pairs=list(pairs), targets=list(targets),
        missing_pct=lambda c: (missing or {}).get(c, 0.0), stats={c: {"ndv": 5} for c in roles},
        summary={c: {"skew": s} for c, s in (skew or {}).items()},
    )


def test_no_task_gets_all_values_of_a_column(spark):
    rows = spark.range(5000).select((F.col("id") % 1).alias("k"), F.col("id").cast("double").alias("v"), F.lit(1).alias("c"))
    quantiles, ranks = exact_quantiles(rows, ["k"], [0.25, 0.5], max_buffer=10), running_counts(rows, ["k"])
    assert [tuple(r) for r in quantiles.collect()] == [(0, 5000, 1249.75, 2499.5)]
    # Joining split points by the column alone would shuffle all its values into one task.
    plans = [found._jdf.queryExecution().executedPlan().toString() for found in (quantiles, ranks)]
    assert all("BroadcastHashJoin" in plan for plan in plans)


def test_quantiles_of_keys_with_few_and_many_values(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 5, "few").otherwise("many").alias("k"), F.col("id").cast("double").alias("v"))
    found = exact_quantiles(rows, ["k"], [0.0, 0.5], max_buffer=10)
    assert sorted(map(tuple, found.collect())) == [("few", 5, 0.0, 2.0), ("many", 995, 5.0, 502.0)]
