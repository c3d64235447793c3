"""Many tables judged side by side, against a plain loop over single tables."""

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict

import pytest

from tablescope.functions.parsing import DATE_NAME_HINTS, DATE_SHAPE_PATTERNS, MONTH_ABBREVIATIONS, NA_TOKENS
from tablescope.jobs import datasets as J
from tablescope.operators import datasets as D
from tablescope.sources import uploads

NUMBER = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
DATE = re.compile(r"(\w+)-(\w+)-(\d+)(?: (\d\d):(\d\d):(\d\d))?", re.ASCII)


def as_number(text):
    return float(text) if NUMBER.fullmatch(text) else None


def as_time(text):
    found = DATE.fullmatch(text.replace("/", "-"))
    if not found:
        return None
    a, b, c, *clock = found.groups()
    clock = [int(x or 0) for x in clock]
    if b.lower() in MONTH_ABBREVIATIONS:
        orders = [(c, str(MONTH_ABBREVIATIONS.index(b.lower()) + 1), a)]
    else:
        orders = [(a, b, c), (c, a, b), (c, b, a)]
    for year, month, day in orders:
        if len(year) == 4 and len(month) < 3 and len(day) < 3 and (year + month + day).isdigit():
            try:
                return dt.datetime(int(year), int(month), int(day), *clock)
            except ValueError:
                pass
    return None


def quantile(values, p):
    at = p * (len(values) - 1)
    low, high = values[math.floor(at)], values[math.ceil(at)]
    return low + (high - low) * (at - math.floor(at))


def summary(values):
    if not values:
        return [None] * 6
    values, m = sorted(values), len(values)
    mean = sum(values) / m
    second, third = (sum((v - mean) ** k for v in values) / m for k in (2, 3))
    std = math.sqrt(second * m / (m - 1)) if m > 1 else None
    if values[0] == values[-1]:
        second = 0
    skew = None if m <= 3 else 0.0 if second == 0 else third / second**1.5 * math.sqrt(m * (m - 1)) / (m - 2)
    return [values[0], values[-1], mean, quantile(values, 0.5), std, skew]


def role(name, kind, values):
    n, present = len(values), [v for v in values if v is not None]
    distinct = len(set(present))
    if kind == "time" or kind in ("text", "string") and all(v is not None and as_time(v) for v in values):
        return "datetime"
    if kind not in ("text", "string"):
        if set(present) <= {0, 1}:
            return "binary"
        return "id" if ("id" in name.lower() or "key" in name.lower()) and distinct > 0.9 * n else "numeric"
    return "categorical" if distinct < min(0.2 * n, 50) else "text"


def described(name, kind, values):
    present = [v for v in values if v is not None]
    numbers = present if kind not in ("time", "text", "string") else []
    return [name, kind, role(name, kind, values), len(values) - len(present), len(set(present)), *summary([float(v) for v in numbers])]


def cleaned_column(name, values):
    """One column of one file, cleaned step by step."""
    present = [v for v in values if v is not None]
    if 0 < len(values) - len(present) < 0.3 * len(values):
        mode = min(Counter(present).items(), key=lambda x: (-x[1], x[0].encode()))[0]
        values = [mode if v is None else v for v in values]
        present = values
    first = present[:10]
    looks = sum(any(re.match(p, v, re.ASCII) for p in DATE_SHAPE_PATTERNS) for v in first) > 0.8 * len(first)
    times = [v for v in present if as_time(v)]
    if present and (looks or any(h in name.lower() for h in DATE_NAME_HINTS)) and len(times) >= 0.5 * len(present):
        return described(name, "time", [v and as_time(v) for v in values])
    numbers = sorted(as_number(v) for v in present if as_number(v) is not None)
    if len(numbers) <= 0.7 * len(present):
        return described(name, "text", values)
    q1, q3 = quantile(numbers, 0.25), quantile(numbers, 0.75)
    low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    numbers = [None if v is None or as_number(v) is None else min(high, max(low, as_number(v))) for v in values]
    return described(name, "number", numbers)


def read_column(name, values):
    """One column of stacked tables with the type that all its values have."""
    present = [v for v in values if v is not None]
    if all(re.fullmatch(r"[+-]?\d+", v, re.ASCII) for v in present) and present:
        return described(name, "bigint", [None if v is None else int(v) for v in values])
    if all(NUMBER.fullmatch(v) and v.strip() == v for v in present):
        return described(name, "double", [None if v is None else float(v) for v in values])
    if all(v.lower() in ("true", "false") for v in present):
        return described(name, "boolean", [None if v is None else v.lower() == "true" for v in values])
    return described(name, "string", values)


def one_by_one(records, column):
    """The plain loop: every table alone, every column alone."""
    tables = defaultdict(list)
    for r in sorted(records, key=lambda r: r["row_no"]):
        tables[tuple(r["dataset"])].append(r)
    rows = {}
    for dataset, lines in tables.items():
        header = lines[0]["header"]
        cells = [r["cells"] for r in lines if r["cells"] is not None]
        for i, name in enumerate(header):
            values = [c[i] if i < len(c) and c[i] not in NA_TOKENS else None for c in cells]
            rows[(*dataset, i + 1)] = column(name, values)
    return rows


def assert_same_profiles(found, expected, start):
    assert {tuple(r[: start + 1]) for r in found} == set(expected)
    for row in found:
        want = expected[tuple(row[: start + 1])]
        got = [row[c] for c in ("column", "type", "role", "missing_count", "unique_count", *J.SUMMARY)]
        assert got[:5] == want[:5], row
        for a, b in zip(got[5:], want[5:]):
            assert (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)), (row, want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_uploaded_files_match_a_loop_over_files(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    expected = one_by_one(J.uploaded_records(spark, base).collect(), cleaned_column)
    assert_same_profiles(J.upload_file_profiles_job(spark, base).collect(), expected, 2)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stacked_tables_match_a_loop_over_datasets(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    expected = one_by_one(J.stacked_records(J.all_tables(spark, base)).collect(), read_column)
    assert_same_profiles(J.document_datasets_job(spark, base).collect(), expected, 3)


def records(spark, tables):
    rows = [((name,), i, cells, header) for name, header, lines in tables for i, cells in enumerate(lines)]
    return spark.createDataFrame(rows, "dataset struct<name: string>, row_no long, cells array<string>, header array<string>")


def test_cleaning_rules_of_odd_columns(spark):
    days = [f"{i % 28 + 1}-Mar-2024" for i in range(20)]
    lines = [
        [days[i], "7" if i % 5 else None, "x", str(i * i), None, "" if i < 12 else days[i], "5" if i < 14 else "five", "1 " if i % 2 else "0"]
        for i in range(20)
    ]
    header = ["when", "seven", "x", "x", "none", "late", "user id", None]
    tables = [("a", header, lines), ("b", ["when", "Key"], [["soon", "1"], ["2024-02-30", "900"], ["later"]]), ("c", ["day"], [["1-1-2020"]])]
    table = records(spark, tables)
    counts = D.value_counts(table)
    plan = D.plan_cleaning(table, counts)
    found = D.profile_columns(plan, D.cleaned_value_counts(counts, plan)).select("dataset.*", "*").drop("dataset").collect()
    expected = one_by_one(table.collect(), lambda name, values: [name, *cleaned_column(name or "", values)[1:]])
    assert_same_profiles(found, expected, 1)
    cells = D.cleaned_cells(table, plan)
    assert cells.count() == 20 * 8 + 3 * 2 + 1
    assert [r["number"] for r in cells.where("dataset.name = 'a' and position = 2 and row_no < 3").collect()] == [7.0] * 3


def test_stacking_by_exact_header(spark):
    tables = [
        ("page", 5, 1, [" A", "b"], [["1", "x"], ["2"]], None),
        ("office", 9, 2, ["A", "b "], [["3", " y ", "beyond"]], None),
        ("page", 1, 1, ["a", "b"], [["1", "x"]], None),
        ("pdf", 1, 1, ["A", "b"], [], None),
        ("pdf", 2, 1, ["empty"], [], None),
        ("page", 1, 2, [], [["no header"]], None),
        ("page", 3, None, None, None, "broken"),
    ]
    schema = "source_kind string, source_id long, table_index int, headers array<string>, rows array<array<string>>, error string"
    stacked = J.stacked_records(spark.createDataFrame(tables, schema))
    counts = D.value_counts(stacked)
    types = D.read_types(stacked, counts)
    found = D.profile_columns(types, D.typed_value_counts(counts, types)).select("dataset.*", "*").drop("dataset")
    rows = {(r["source_kind"], r["source_id"], r["column"]): (r["n"], r["type"], r["role"], r["missing_count"], r["max"]) for r in found.collect()}
    assert rows == {
        ("office", 9, "A"): (3, "bigint", "numeric", 0, 3.0),
        ("office", 9, "b"): (3, "string", "text", 1, None),
        ("page", 1, "a"): (1, "bigint", "binary", 0, 1.0),
        ("page", 1, "b"): (1, "string", "text", 0, None),
        ("pdf", 2, "empty"): (0, "double", "binary", 0, None),
    }
    assert {r["tables"] for r in stacked.where("dataset.source_id = 9").collect()} == {3}


def test_files_are_read_with_their_own_types(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    rows = J.read_typed_files_job(spark, base).collect()
    columns, texts = defaultdict(list), defaultdict(int)
    for r in rows:
        columns[r["source"], r["file_id"], r["position"]].append(r)
    for (source, _, _), cells in columns.items():
        kind = cells[0]["type"]
        present = [r["text"] for r in cells if r["text"] is not None]
        texts[source, kind] += 1
        if kind == "timestamp":
            assert source == "xlsx" and all(r["time"] is None if r["text"] is None else str(r["time"].date()) == r["text"] for r in cells)
            continue
        assert kind == read_column(cells[0]["column"], present)[1]
        for r in cells:
            number = None if kind == "string" or r["text"] is None else kind != "boolean" and float(r["text"])
            assert r["time"] is None and (r["number"] == number or kind == "boolean")
    assert texts["xlsx", "timestamp"] and texts["csv", "bigint"] and texts["csv", "string"]


def test_typed_files_by_path(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,x,t,b\n1,1.5,a,True\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text("n,x,t,b\n2,NA,3,false\n4,1e3\n", encoding="utf-8")
    table, bad = uploads.read_typed_delimited_files(spark, str(tmp_path))
    assert table.drop("file_id", "record_no").dtypes == [("n", "bigint"), ("x", "double"), ("t", "string"), ("b", "boolean")]
    assert sorted(map(tuple, table.select("n", "x", "t", "b").collect())) == [(1, 1.5, "a", True), (2, None, "3", False)]
    assert bad.count() == 1
