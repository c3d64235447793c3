"""Jobs that take in many tables at once, each as a dataset of its own:
uploaded files, and the tables found in pages and documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.jobs.documents import all_tables
from tablescope.operators import datasets as D
from tablescope.sources.extraction import first_sheet_records
from tablescope.sources.tables import materialize, read_table, write_result
from tablescope.sources.uploads import upload_records_with_header

SUMMARY = ["min", "max", "mean", "median", "std", "skew"]


def uploaded_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The records of every delimited file and of each workbook's first sheet.
    Delimited records with another number of fields than their header, and
    unreadable workbooks, are written to quarantine tables; repeated header
    lines are dropped."""
    lines = materialize(upload_records_with_header(read_table(spark, base_dir, "csv_uploads")), "delimited_records")
    fits = F.size("fields") == F.size("header")
    write_result(lines.where(~fits).select("file_id", "record_no", "fields"), "upload_quarantine")
    workbooks = read_table(spark, base_dir, "office_files").where(F.col("kind") == "xlsx")
    sheets, unreadable = first_sheet_records(workbooks)
    write_result(unreadable, "xlsx_quarantine")

    def of(source: str) -> Column:
        return F.struct(F.lit(source).alias("source"), "file_id").alias("dataset")

    delimited = lines.where(fits & (F.col("fields") != F.col("header"))).select(
        of("csv"), F.col("record_no").alias("row_no"), F.col("fields").alias("cells"), "header", F.lit(None).cast("array<boolean>").alias("days")
    )
    return delimited.union(sheets.select(of("xlsx"), F.col("row_no").cast("long"), "cells", "header", "days"))


def upload_file_profiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every uploaded file cleaned and profiled on its own.  The cleaned cells
    of all files are written as one table."""
    records = materialize(uploaded_records(spark, base_dir), "uploaded_records")
    counts = materialize(D.value_counts(records), "uploaded_values")
    plan = materialize(D.plan_cleaning(records, counts), "uploaded_columns")
    write_result(D.cleaned_cells(records, plan).select("dataset.*", "*").drop("dataset"), "uploaded_files_cleaned")
    profile = D.profile_columns(plan, D.cleaned_value_counts(counts, plan))
    return profile.select("dataset.*", "position", "column", "type", "role", "missing_count", "unique_count", *SUMMARY)


def read_typed_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every uploaded file read with the types that its own values have: one
    row per cell, with the text as read and its number or time."""
    records = materialize(uploaded_records(spark, base_dir), "uploaded_records")
    types = D.read_types(records, D.value_counts(records), D.day_columns(records))
    value = F.col("value")
    time = F.when(F.col("type") == "timestamp", value.cast("timestamp_ntz"))
    return D.every_cell(records).join(types, D.COLUMN).select(
        "dataset.*", F.col("row_no").alias("record_no"), "position", "column", "type",
        value.alias("text"), D.typed_number(value).alias("number"), time.alias("time"),
    )


def stacked_records(tables: DataFrame) -> DataFrame:
    """The rows of extracted tables with equal headers put together.

    A dataset is named by its smallest ``(source_kind, source_id,
    table_index)``; white space around headers and cells is removed, and
    tables without headers are left out.  ``tables`` counts those stacked.
    """

    def stripped(cells: str) -> Column:
        return F.transform(cells, lambda cell: F.regexp_replace(cell, r"(?U)^\s+|\s+$", ""))

    headed = tables.where(F.col("error").isNull() & (F.size("headers") > 0)).select(
        F.struct("source_kind", "source_id", "table_index").alias("part"), stripped("headers").alias("header"), "rows"
    )
    names = headed.groupBy("header").agg(F.min("part").alias("dataset"), F.count("*").alias("tables"))
    rows = headed.select("part", "header", F.posexplode_outer("rows").alias("at", "cells"))
    return rows.join(names, "header").select(
        "dataset", "tables", "part", (F.col("at") + 1).alias("row_no"), stripped("cells").alias("cells"), "header"
    )


def document_datasets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The datasets found in all pages, Office files and PDFs: tables with equal
    headers stacked, typed and profiled.  The stacked cells are written."""
    records = materialize(stacked_records(all_tables(spark, base_dir)), "stacked_records")
    counts = materialize(D.value_counts(records), "stacked_values")
    types = materialize(D.read_types(records, counts), "stacked_columns")
    cells = D.every_cell(records).join(types, D.COLUMN)
    write_result(
        cells.select(
            "dataset", "part", "row_no", "position", "column", "type",
            F.col("value").alias("text"), D.typed_number(F.col("value")).alias("number"),
        ),
        "document_datasets",
    )
    profile = D.profile_columns(types, D.typed_value_counts(counts, types))
    stacked = records.select("dataset", "tables").distinct()
    return profile.join(stacked, "dataset").select(
        "dataset.*", "position", "column", "tables", F.col("n").alias("row_count"),
        "type", "role", "missing_count", "unique_count", *SUMMARY,
    )
