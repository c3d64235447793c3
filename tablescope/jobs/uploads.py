"""Jobs over ``csv_uploads``: uploaded delimited files read, checked,
converted and cleaned the way the upload form does it.

Records are ordered by ``(file_id, record_no)`` wherever "first values"
matter.  Records with the wrong number of fields go to a quarantine table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from tablescope.operators import cleaning
from tablescope.sources.tables import materialize, read_table, write_result
from tablescope.sources.uploads import read_uploads_raw, read_uploads_typed, upload_preview, upload_records

RECORD_ORDER = ["file_id", "record_no"]
KEYS = ["file_id", "record_no"]


def uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "csv_uploads")


def parsed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of every upload, parsed once and materialized, so the
    several passes of a cleaning job do not parse the bodies again."""
    return materialize(upload_records(uploads(spark, base_dir)), "upload_records_parsed")


def raw_records(spark: SparkSession, base_dir: str) -> DataFrame:
    table, _ = read_uploads_raw(uploads(spark, base_dir), records=parsed_records(spark, base_dir))
    return table


def data_first(df: DataFrame) -> DataFrame:
    """The record columns first (so their positions count from 0), keys last."""
    return df.select(*_data_columns(df), *KEYS)


def _data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in KEYS]


def upload_read_raw_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All records as strings; wrong-width records are quarantined.  Both
    tables are written; the written records are returned."""
    table, bad = read_uploads_raw(uploads(spark, base_dir))
    write_result(bad, "upload_quarantine")
    return write_result(table, "upload_records")


def upload_read_typed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All records with per-column types inferred; wrong-width records are
    quarantined."""
    table, bad = read_uploads_typed(uploads(spark, base_dir))
    write_result(bad, "upload_quarantine")
    return table


def upload_preview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First ten records and the record count of each file."""
    return upload_preview(uploads(spark, base_dir), k=10)


def parse_dates_by_hint_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which upload columns are dates by name or look, and what converts."""
    df = data_first(raw_records(spark, base_dir))
    return cleaning.parse_dates_by_hint_report(df, RECORD_ORDER, _data_columns(df))


def parse_dates_by_sample_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which upload columns become dates by their first ten values."""
    df = data_first(raw_records(spark, base_dir))
    return cleaning.parse_dates_by_sample_report(df, RECORD_ORDER, _data_columns(df))


def coerce_numeric_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which upload columns become numbers (over 70% numeric)."""
    df = data_first(raw_records(spark, base_dir))
    return cleaning.coerce_numeric_report(df, columns=_data_columns(df))


def tag_categoricals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which upload columns are categories (few distinct values)."""
    df = data_first(raw_records(spark, base_dir))
    return cleaning.tag_categoricals_report(df, columns=_data_columns(df))


def upload_clean_raw_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-string records cleaned: mode filling, date and number conversion
    where samples allow, category tags, outlier capping."""
    df = raw_records(spark, base_dir)
    return cleaning.clean_raw(df, RECORD_ORDER, protected=KEYS)


def upload_clean_typed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed records cleaned (median and mode filling, dates, outliers);
    the cleaned table is written and returned."""
    table, bad = read_uploads_typed(uploads(spark, base_dir), records=parsed_records(spark, base_dir))
    write_result(bad, "upload_quarantine")
    cleaned = cleaning.clean(table, RECORD_ORDER, protected=KEYS)
    return write_result(cleaned, "uploads_cleaned")


def upload_analyze_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploads taken through cleaning to a profile, chart recommendations and
    findings, returned together as ``(section, item, name, detail)`` rows."""
    from tablescope.plans.profile import PROFILE_SCHEMA, chart_specs, gather_facts, insight_texts, profile_rows

    table, _ = read_uploads_typed(uploads(spark, base_dir), records=parsed_records(spark, base_dir))
    cleaned = cleaning.clean(table, RECORD_ORDER, protected=KEYS).drop(*KEYS)
    cleaned = write_result(cleaned, "uploads_cleaned")
    facts = gather_facts(cleaned)
    out = []
    names = PROFILE_SCHEMA.fieldNames()
    for row in profile_rows(facts):
        rec = dict(zip(names, row))
        out.append(("profile", rec["position"] + 1, rec["column"], json.dumps(rec, default=str)))
    for i, spec in enumerate(chart_specs(facts)):
        out.append(("chart", i + 1, spec["type"], json.dumps(spec)))
    for i, (kind, message) in enumerate(insight_texts(facts)):
        out.append(("insight", i + 1, kind, message))
    return spark.createDataFrame(out, "section string, item int, name string, detail string")

