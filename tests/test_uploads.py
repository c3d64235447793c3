"""Uploaded delimited files: round trips and a brute-force reading."""

from __future__ import annotations

import csv
import io
import os

import pyarrow.parquet as pq

from tablescope.functions.parsing import NA_TOKENS
from tablescope.jobs import uploads as U
from tablescope.sources.uploads import read_uploads_raw, read_uploads_typed, upload_preview

HEADER = ["id", "name", "amount", "note"]


def _body(rows, sep=",", encoding="utf-8", bom=False, crlf=True, final_newline=True):
    buf = io.StringIO()
    w = csv.writer(buf, delimiter=sep, lineterminator="\r\n" if crlf else "\n")
    w.writerow(HEADER)
    for r in rows:
        w.writerow(r)
    text = buf.getvalue()
    if not final_newline:
        text = text.rstrip("\r\n")
    data = text.encode(encoding)
    return (b"\xef\xbb\xbf" + data) if bom else data


def test_round_trip_with_quotes_separators_and_encodings(spark):
    # Made-up records for the test, with separators, quotes and line breaks inside fields.
    rows = [
        ["1", "Ålesund", "12.5", 'says "hi", then\nleaves'],
        ["2", "Zürich", "", "NA"],
        ["3", "x;y", "junk", "n/a"],
    ]
    files = [
        (1, ",", _body(rows)),
        (2, ";", _body(rows, sep=";", encoding="latin-1", crlf=False, final_newline=False)),
        (3, ",", _body(rows, bom=True)),
        (4, ",", _body(rows + [["5", "short"]]) + b"id,name,amount,note\r\n"),
    ]
    df = spark.createDataFrame(files, "file_id bigint, sep string, body binary")
    table, bad = read_uploads_raw(df)
    got = sorted(tuple(r) for r in table.collect())
    expect = []
    for fid, _, _ in files:
        for i, r in enumerate(rows, start=1):
            expect.append((fid, i, *[None if v in NA_TOKENS else v for v in r]))
    assert got == sorted(expect)
    assert [(r["file_id"], r["record_no"]) for r in bad.collect()] == [(4, 4)]
    typed, _ = read_uploads_typed(df)
    types = dict(typed.dtypes)
    assert types["id"] == "bigint" and types["amount"] == "string"


def test_preview_counts_records_not_lines(spark):
    rows = [["1", "a", "1", "two\nlines"], ["2", "b", "2", ""]]
    df = spark.createDataFrame([(1, ",", _body(rows)), (2, ",", _body([]))], "file_id bigint, sep string, body binary")
    out = {(r["file_id"], r["record_no"]): r for r in upload_preview(df).collect()}
    assert out[(1, 1)]["total_records"] == 2 and out[(1, 2)]["fields"][3] is None
    assert out[(2, None)]["total_records"] == 0


def _brute_force(path):
    rows = []
    for r in pq.read_table(path).to_pylist():
        body = r["body"]
        try:
            text = body.decode("utf-8")
            text = text[1:] if text.startswith("\ufeff") else text
        except UnicodeDecodeError:
            text = body.decode("latin-1")
        recs = list(csv.reader(io.StringIO(text, newline=""), delimiter=r["sep"]))
        header = recs[0]
        for i, rec in enumerate(recs[1:], start=1):
            if len(rec) == len(header) and rec != header:
                rows.append((r["file_id"], i, *[None if v in NA_TOKENS else v for v in rec]))
    return sorted(rows)


def test_raw_records_match_python_reader(spark, data_root):
    for sf in ("sf0.01", "odd"):
        base = os.path.join(data_root, sf)
        got = sorted(tuple(r) for r in U.raw_records(spark, base).collect())
        assert got == _brute_force(os.path.join(base, "csv_uploads.parquet"))
