"""Operators that combine others, against plain Python on one small table."""

import datetime as dt
import json
import random

import numpy as np
import pytest
from test_datasets import cleaned_column

from tablescope.operators import cleaning, filters, profiling
from tablescope.plans import tables

START = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    return [
        (i, rng.choice([None, "b", "a", "A "]), round(rng.lognormvariate(3, 1), 2) if i % 9 else None, i % 3 == 0, START + dt.timedelta(hours=i), f"text {i}")
        for i in range(400)
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, "id long, kind string, price double, flag boolean, seen timestamp_ntz, note string").repartition(3)


def test_filter_domains(table, rows):
    found = {r["column"]: r for r in profiling.filter_domains(table).collect()}
    prices = [r[2] for r in rows if r[2] is not None]
    assert (found["price"]["min"], found["price"]["max"]) == (min(prices), max(prices))
    assert found["price"]["mean"] == pytest.approx(np.mean(prices))
    assert (found["seen"]["kind"], found["seen"]["first"], found["seen"]["last"]) == ("date", rows[0][4], rows[-1][4])
    assert found["kind"]["values"] == ["A ", "a", "b"] and found["flag"]["values"] == ["false", "true"]
    assert found["note"]["values"] == sorted(r[5] for r in rows)


def test_select_columns(table):
    roles = {r["column"]: r["role"] for r in profiling.infer_roles(table).collect()}
    assert roles == {"id": "id", "kind": "categorical", "price": "numeric", "flag": "binary", "seen": "datetime", "note": "text"}
    assert filters.select_columns(table, roles, ["numeric", "binary", "text"], "T").columns == ["note"]
    assert filters.select_columns(table, roles, search="I").columns == ["id", "kind", "price"]


def test_categories_are_tagged_below_both_limits(spark):
    df = spark.createDataFrame([(str(i % 49), str(i % 50), "x" if i else None, str(i)) for i in range(300)], "a string, b string, c string, d string")
    found = cleaning.tag_categoricals_report(df).collect()
    assert [(r["ndv"], r["tagged"]) for r in found] == [(49, True), (50, False), (1, True), (300, False)]
    few = cleaning.tag_categoricals_report(df.limit(10).selectExpr("c", "'1' as one", "a")).collect()
    assert [r["tagged"] for r in few] == [True, True, False]
    tagged = cleaning.tag_categoricals(df).schema
    assert [f.name for f in tagged.fields if f.metadata.get(cleaning.CATEGORY_TAG)] == ["a", "c"]


def test_raw_cleaning_matches_a_plain_loop(spark):
    rng = random.Random(3)
    columns = {
        "listed on": [f"{rng.randint(1, 12)}/{rng.randint(1, 28)}/2023" for _ in range(80)],
        "area": [rng.choice([None, "70", "71.5", "69", " 72", "900"]) for _ in range(80)],
        "sold": [f"2023-{rng.randint(1, 12)}-{rng.randint(1, 28)}" if i % 7 else None for i in range(80)],
        "mixed": [rng.choice(["1", "x", None]) for _ in range(80)],
        "state": ["open"] * 79 + ["shut"],
    }
    df = spark.createDataFrame([(i, *cells) for i, cells in enumerate(zip(*columns.values()))], ["k", *columns])
    cleaned = cleaning.clean_raw(df, ["k"], protected=["k"])
    kinds = {"timestamp_ntz": "time", "double": "number", "string": "text"}
    expected = {(i + 1,): cleaned_column(name, values) for i, (name, values) in enumerate(columns.items())}
    assert [kinds[t] for _, t in cleaned.dtypes[1:]] == [e[1] for e in expected.values()] == ["time", "number", "time", "text", "text"]
    stats = {r["column"]: r for r in profiling.numeric_summary(cleaned.select("area")).collect()}["area"]
    assert [stats[c] for c in ("min", "max", "mean", "median", "std", "skew")] == pytest.approx(expected[2,][5:])
    for r in profiling.column_counts(cleaned.drop("k")).collect():
        assert [r["missing_count"], r["unique_count"]] == expected[r["position"] + 1,][3:5]


def test_extracted_tables_as_catalog_and_frame(spark):
    wanted = ["Region", "Q1"]
    found = [
        ("page", 1, 1, "A", wanted, [["North", "3"], ["South"], ["East", "4", "beyond"]], None),
        ("page", 1, 2, "B", ["region", "Q1"], [["x", "y"]] * 7, None),
        ("page", 2, 1, "C", wanted, [["North", ""]], None),
        ("office", 1, 1, "D", [], [], None),
        ("office", 3, None, None, None, None, "broken"),
    ]
    schema = "source_kind string, source_id long, table_index int, title string, headers array<string>, rows array<array<string>>, error string"
    extracted = spark.createDataFrame(found, schema)
    catalog = {(r["source_kind"], r["source_id"], r["table_index"]): r for r in tables.table_catalog(extracted).collect()}
    assert {k: (r["row_count"], r["header_count"], len(r["first_rows"]), r["tables_in_source"]) for k, r in catalog.items()} == {
        ("page", 1, 1): (3, 2, 3, 2), ("page", 1, 2): (7, 2, 5, 2), ("page", 2, 1): (1, 2, 1, 1), ("office", 1, 1): (0, 0, 0, 1),
    }
    frame = tables.table_to_frame(extracted.drop("source_kind"), wanted, infer=["Q1"])
    assert dict(frame.dtypes)["Q1"] == "bigint"
    assert sorted(map(tuple, frame.collect())) == [
        (1, 1, 1, "North", 3), (1, 1, 2, "South", None), (1, 1, 3, "East", 4), (2, 1, 1, "North", None)
    ]
