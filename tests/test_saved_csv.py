"""Tables saved as CSV come back as they were."""

from __future__ import annotations

import datetime as dt

from tablescope.sources.tables import export_filtered, read_saved_csv, run_folder, write_csv

SCHEMA = "n double, at timestamp_ntz, flag boolean, s string"
TEXTS = [" edge ", 'a "quoted", part', "back\\slash\\", "two\nlines", "return\r\nline", "\r", "é ∑", "n", '"', ",", "NA", "", None]


def test_values_survive_the_round_trip(spark):
    at = dt.datetime(2024, 2, 29, 23, 59, 59, 123456)
    rows = [(0.1 + i / 3, at, i % 2 == 0, text) for i, text in enumerate(TEXTS)] + [(None, None, None, "x"), (1e-320, at, None, "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    path = run_folder(spark, "round_trip")
    write_csv(df, path)
    missing = {"NA": None, "": None}
    expected = sorted((*row[:3], missing.get(row[3], row[3])) for row in rows if row[0] is not None)
    got = [tuple(r) for r in read_saved_csv(spark, path, df.schema).collect()]
    assert sorted((r for r in got if r[0] is not None), key=lambda r: r[0]) == sorted(expected, key=lambda r: r[0])
    assert [r for r in got if r[0] is None] == [(None, None, None, "x")]


def test_filtered_export_counts_the_written_rows(spark):
    df = spark.createDataFrame([(float(i), None, True, "a\nb") for i in range(10)], SCHEMA)
    assert export_filtered(df, {"n": {"min": 2, "max": 4}}, run_folder(spark, "filtered")) == 3
