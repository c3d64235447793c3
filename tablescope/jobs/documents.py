"""Jobs that pull tables out of fetched pages, Office uploads and PDF text.

Extraction results are written as tables; unreadable documents become
error rows (or quarantine rows) and never fail a job.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.plans import tables as T
from tablescope.sources.extraction import (
    extract_html_tables,
    extract_office_tables,
    extract_text_tables,
    read_xlsx_long,
)
from tablescope.sources.tables import output_root, read_table, write_result

# Header layout of the quarterly-figures tables found on pages.
QUARTERLY_HEADERS = ["Region", "Q1", "Q2", "Q3", "Q4"]


def page_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = read_table(spark, base_dir, "web_pages").where(
        (F.col("http_status") == 200) & F.col("html").isNotNull()
    )
    return extract_html_tables(pages, "page_id", "html")


def office_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_office_tables(read_table(spark, base_dir, "office_files"), "file_id", "kind", "body")


def pdf_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_text_tables(read_table(spark, base_dir, "pdf_text"), "file_id", "page_no", "text")


def page_table_extraction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every HTML table of the successful fetches, written as a table."""
    return write_result(page_tables(spark, base_dir), "page_tables")


def office_table_extraction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word tables and non-empty workbook sheets, written as a table."""
    return write_result(office_tables(spark, base_dir), "office_tables")


def pdf_table_extraction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pipe- and tab-separated tables of PDF text layers, written as a table."""
    return write_result(pdf_tables(spark, base_dir), "pdf_tables")


def all_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return (
        page_tables(spark, base_dir).withColumn("source_kind", F.lit("page"))
        .unionByName(office_tables(spark, base_dir).withColumn("source_kind", F.lit("office")))
        .unionByName(pdf_tables(spark, base_dir).withColumn("source_kind", F.lit("pdf")))
    )


def table_catalog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every extracted table with its size, first rows and tables per source."""
    return T.table_catalog(all_tables(spark, base_dir), k=5)


def table_to_frame_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All page tables with the quarterly layout stacked into one typed table."""
    frame = T.table_to_frame(page_tables(spark, base_dir), QUARTERLY_HEADERS, infer=QUARTERLY_HEADERS[1:])
    return frame


def page_tables_latest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per url, the tables of its latest successful fetch, merged into a
    table store keyed by url (idempotent; newer fetches replace older)."""
    pages = read_table(spark, base_dir, "web_pages").where(F.col("http_status") == 200)
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    latest = (
        pages.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("url", "fetched_at", F.col("page_id").alias("source_id"), "html")
    )
    fetches = latest.select("url", "fetched_at", "source_id")
    extracted = extract_html_tables(latest.where(F.col("html").isNotNull()), "source_id", "html").where(
        F.col("error").isNull()
    )
    incoming = extracted.join(fetches, "source_id").select(
        "url", "fetched_at", "source_id", "table_index", "title", "headers", "rows"
    )
    # Each input folder has a store of its own.
    source = hashlib.sha256(os.path.normpath(base_dir).encode()).hexdigest()[:16]
    store = T.VersionedStore(spark, os.path.join(output_root(spark), "page_tables_latest", source))
    merged = T.merge_latest_by_key(store, incoming, fetches, "url", ["fetched_at", "source_id"])
    return merged.where(F.col("table_index").isNotNull())


def extracted_table_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The largest extracted page table as a typed table, profiled per column
    without cleaning."""
    from tablescope.plans.profile import profile

    tables = page_tables(spark, base_dir).where(F.col("error").isNull())
    pick = tables.orderBy(F.size("rows").desc(), "source_id", "table_index").select("source_id", "table_index")
    first = pick.limit(1).collect()
    if not first:
        return spark.createDataFrame([], profile(spark.range(0).select(F.lit(0).alias("x"))).schema)
    frame = T.chosen_table_frame(tables, first[0]["source_id"], first[0]["table_index"])
    return profile(frame)


def read_xlsx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First sheet of every workbook as raw strings in long form; unreadable
    workbooks are written to a quarantine table."""
    files = read_table(spark, base_dir, "office_files").where(F.col("kind") == "xlsx")
    long, bad = read_xlsx_long(files)
    write_result(bad, "xlsx_quarantine")
    return long
