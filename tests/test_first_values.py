"""The first values of columns, found without sorting the table."""

from __future__ import annotations

from tablescope.operators.cleaning import first_values


def test_first_values_of_full_sparse_and_empty_columns(spark):
    rows = [(i, f"a{i}", f"b{i}" if i % 3 else None, f"c{i}" if i > 985 else None, None) for i in range(1000)]
    table = spark.createDataFrame(rows, "id long, a string, b string, c string, d string").repartition(5)
    found = first_values(table, ["a", "b", "c", "d"], ["id"], k=4)
    # A window would make tasks sort every value of the table.
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()
    values: dict = {}
    for r in found.orderBy("column", "rank").collect():
        values.setdefault(r["column"], []).append((r["rank"], r["value"]))
    firsts = {"a": (0, 1, 2, 3), "b": (1, 2, 4, 5), "c": (986, 987, 988, 989)}
    assert values == {c: [(rank, f"{c}{i}") for rank, i in enumerate(ids, 1)] for c, ids in firsts.items()}


def test_first_values_of_small_tables(spark):
    table = spark.createDataFrame([(2, "x"), (1, None), (3, "y")], "id long, a string")
    assert [tuple(r) for r in first_values(table, ["a"], ["id"]).orderBy("rank").collect()] == [("a", 1, "x"), ("a", 2, "y")]
    assert first_values(table, [], ["id"]).count() == 0
