"""Table extraction from collections of documents.

Each document is parsed on an executor (``mapInArrow``), one document at a
time, with the standard library only: ``html.parser`` for web pages and
``zipfile`` + ``xml.etree`` for Word and Excel files.  Text-layer tables of
PDFs need no parser and are pure Spark SQL (see :func:`extract_text_tables`).
A document that cannot be read gives one row with ``error`` set instead of
failing the job.

Every extractor returns the same shape::

    source_id bigint, table_index int, title string,
    headers array<string>, rows array<array<string>>, error string
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from html.parser import HTMLParser
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.sources.batches import each_row, in_batches

TABLE_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("table_index", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("headers", T.ArrayType(T.StringType())),
        T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("error", T.StringType()),
    ]
)

_ARROW_TABLE = pa.schema(
    [
        ("source_id", pa.int64()),
        ("table_index", pa.int32()),
        ("title", pa.string()),
        ("headers", pa.list_(pa.string())),
        ("rows", pa.list_(pa.list_(pa.string()))),
        ("error", pa.string()),
    ]
)


# ------------------------------------------------------------------- HTML


class _Table:
    def __init__(self, index: int):
        self.index = index
        self.caption: list[str] | None = None
        self.rows: list[dict] = []
        self.section: str | None = None
        self.tbody_no = 0
        self.row: dict | None = None
        self.cell: dict | None = None
        self.in_caption = False

    def close_cell(self):
        if self.cell is not None and self.row is not None:
            self.row["cells"].append(self.cell)
        self.cell = None

    def close_row(self):
        self.close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None

    def open_row(self):
        self.close_row()
        tbody = self.tbody_no if self.section == "tbody" else 0
        self.row = {"section": self.section, "tbody": tbody, "cells": []}

    def open_cell(self, tag: str):
        self.close_cell()
        if self.row is None:
            self.open_row()
        self.cell = {"tag": tag, "text": []}


class _TableParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[_Table] = []
        self.done: list[_Table] = []
        self.count = 0

    def handle_starttag(self, tag, attrs):
        t = self.stack[-1] if self.stack else None
        if tag == "table":
            self.count += 1
            self.stack.append(_Table(self.count))
        elif t is None:
            return
        elif tag == "caption":
            t.in_caption = True
            if t.caption is None:
                t.caption = []
        elif tag in ("thead", "tbody", "tfoot"):
            t.close_row()
            t.section = tag
            if tag == "tbody":
                t.tbody_no += 1
        elif tag == "tr":
            t.open_row()
        elif tag in ("td", "th"):
            t.open_cell(tag)

    def handle_endtag(self, tag):
        if not self.stack:
            return
        t = self.stack[-1]
        if tag == "table":
            t.close_row()
            self.done.append(self.stack.pop())
        elif tag == "caption":
            t.in_caption = False
        elif tag in ("thead", "tbody", "tfoot"):
            t.close_row()
            t.section = None
        elif tag == "tr":
            t.close_row()
        elif tag in ("td", "th"):
            t.close_cell()

    def handle_data(self, data):
        if not self.stack:
            return
        t = self.stack[-1]
        if t.in_caption and t.caption is not None:
            t.caption.append(data)
        # Text of nested markup belongs to every enclosing open cell.
        for table in self.stack:
            if table.cell is not None:
                table.cell["text"].append(data)

    def finish(self) -> list[_Table]:
        self.close()
        while self.stack:
            t = self.stack.pop()
            t.close_row()
            self.done.append(t)
        return sorted(self.done, key=lambda t: t.index)


def _cell_text(cell: dict) -> str:
    return "".join(cell["text"]).strip()


def html_tables(html: str) -> list[tuple[int, str, list[str], list[list[str]]]]:
    """``(index, title, headers, rows)`` for every table with data rows.

    Tables are numbered from 1 in order of their start tags, nested ones
    included; a row belongs to its nearest table.  Headers are the ``th``
    cells of ``thead``, else the cells of the first row.  Rows come from the
    first ``tbody``, else every row outside ``thead``; without ``thead`` the
    header row itself is skipped.  Rows without cells are dropped.
    """
    parser = _TableParser()
    parser.feed(html)
    out = []
    for t in parser.finish():
        has_thead = any(r["section"] == "thead" for r in t.rows)
        if has_thead:
            headers = [_cell_text(c) for r in t.rows if r["section"] == "thead" for c in r["cells"] if c["tag"] == "th"]
            headers = headers or [_cell_text(c) for c in t.rows[0]["cells"]]
        else:
            headers = [_cell_text(c) for c in t.rows[0]["cells"]] if t.rows else []
        if t.tbody_no > 0:
            candidates = [r for r in t.rows if r["section"] == "tbody" and r["tbody"] == 1]
        else:
            candidates = [r for r in t.rows if r["section"] != "thead"]
        if not has_thead and t.rows:
            first = t.rows[0]
            candidates = [r for r in candidates if r is not first]
        rows = [[_cell_text(c) for c in r["cells"]] for r in candidates if r["cells"]]
        if not rows:
            continue
        caption = "".join(t.caption).strip() if t.caption is not None else ""
        title = caption if caption else f"Table {t.index}"
        out.append((t.index, title, headers, rows))
    return out


# ------------------------------------------------------------------- Office

_W = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
_S = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_R = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _read_member(z: zipfile.ZipFile, name: str) -> bytes:
    return z.read(name)


def docx_tables(body: bytes) -> list[tuple[int, str, list[str], list[list[str]]]]:
    """Each body-level Word table as ``Table i``: first row headers, later
    rows data; cell text is the concatenated run text, not stripped."""
    with zipfile.ZipFile(io.BytesIO(body)) as z:
        root = ET.fromstring(_read_member(z, "word/document.xml"))
    doc_body = root.find(f"{_W}body")
    out = []
    if doc_body is None:
        return out
    for i, tbl in enumerate(doc_body.findall(f"{_W}tbl"), start=1):
        rows = []
        for tr in tbl.findall(f"{_W}tr"):
            cells = []
            for tc in tr.findall(f"{_W}tc"):
                cells.append("".join(t.text or "" for t in tc.iter(f"{_W}t")))
            rows.append(cells)
        headers = rows[0] if rows else []
        out.append((i, f"Table {i}", headers, rows[1:]))
    return out


# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)


def _is_date_format(code: str) -> bool:
    cleaned = re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", code)
    return bool(re.search(r"[dmyhs]", cleaned, re.IGNORECASE))


def _number_text(v: str) -> str:
    """The shortest decimal form, without exponent or needless point."""
    text = format(Decimal(repr(float(v))), "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n


class DayText(str):
    """The text of a cell that holds a day, not a text that looks like one."""


class Workbook:
    """The sheets of one ``.xlsx`` file, cells as text."""

    def __init__(self, body: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(body))
        self.shared = self._shared_strings()
        self.date_styles = self._date_styles()
        self.sheets = self._sheets()

    def _shared_strings(self) -> list[str]:
        if "xl/sharedStrings.xml" not in self.zip.namelist():
            return []
        root = ET.fromstring(_read_member(self.zip, "xl/sharedStrings.xml"))
        return ["".join(t.text or "" for t in si.iter(f"{_S}t")) for si in root.findall(f"{_S}si")]

    def _date_styles(self) -> set[int]:
        if "xl/styles.xml" not in self.zip.namelist():
            return set()
        root = ET.fromstring(_read_member(self.zip, "xl/styles.xml"))
        custom = {}
        fmts = root.find(f"{_S}numFmts")
        if fmts is not None:
            for f in fmts.findall(f"{_S}numFmt"):
                custom[int(f.get("numFmtId"))] = f.get("formatCode") or ""
        out = set()
        xfs = root.find(f"{_S}cellXfs")
        if xfs is not None:
            for i, xf in enumerate(xfs.findall(f"{_S}xf")):
                fid = int(xf.get("numFmtId", "0"))
                if fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
                    out.add(i)
        return out

    def _sheets(self) -> list[tuple[str, str]]:
        root = ET.fromstring(_read_member(self.zip, "xl/workbook.xml"))
        rels = ET.fromstring(_read_member(self.zip, "xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall(f"{_PKG_REL}Relationship")}
        out = []
        sheets = root.find(f"{_S}sheets")
        for s in sheets.findall(f"{_S}sheet") if sheets is not None else []:
            target = targets.get(s.get(f"{_R}id"), "")
            path = target.lstrip("/") if target.startswith("/") else "xl/" + target
            out.append((s.get("name"), path))
        return out

    def _cell_text(self, c) -> str | None:
        t = c.get("t")
        if t == "inlineStr":
            is_ = c.find(f"{_S}is")
            return "".join(x.text or "" for x in is_.iter(f"{_S}t")) if is_ is not None else None
        v = c.find(f"{_S}v")
        if v is None or v.text is None:
            return None
        if t == "s":
            return self.shared[int(v.text)]
        if t in ("str", "e"):
            return v.text
        if t == "b":
            return "TRUE" if v.text.strip() == "1" else "FALSE"
        style = int(c.get("s", "0"))
        if style in self.date_styles:
            return DayText((_EXCEL_EPOCH + dt.timedelta(days=int(float(v.text)))).strftime("%Y-%m-%d"))
        return _number_text(v.text)

    def rows(self, path: str) -> list[tuple[int, list[str | None]]]:
        """``(row number, cells)`` of a sheet; missing cells are None and a
        row is padded only up to its last cell."""
        root = ET.fromstring(_read_member(self.zip, path))
        data = root.find(f"{_S}sheetData")
        out = []
        next_row = 1
        for row in data.findall(f"{_S}row") if data is not None else []:
            rno = int(row.get("r", next_row))
            next_row = rno + 1
            cells: dict[int, str | None] = {}
            next_col = 1
            for c in row.findall(f"{_S}c"):
                ref = c.get("r")
                col = _col_index(ref) if ref else next_col
                next_col = col + 1
                cells[col] = self._cell_text(c)
            width = max(cells) if cells else 0
            out.append((rno, [cells.get(i) for i in range(1, width + 1)]))
        return out


def xlsx_tables(body: bytes) -> list[tuple[int, str, list, list]]:
    """One table per sheet that has a row after its first, titled by the
    sheet name; ``i`` counts the kept sheets."""
    wb = Workbook(body)
    out = []
    for name, path in wb.sheets:
        rows = wb.rows(path)
        if len(rows) < 2:
            continue
        out.append((len(out) + 1, name, rows[0][1], [r for _, r in rows[1:]]))
    return out


# ------------------------------------------------------- Spark entry points


TABLES_PER_BATCH = 100


def _tables_batches(kind_of, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def tables() -> Iterator[tuple]:
        for sid, kind, doc in each_row(batches, "source_id", "kind", "doc"):
            try:
                found = [(*table, None) for table in kind_of(kind, doc)]
            except Exception as exc:
                found = [(None, None, None, None, f"{type(exc).__name__}: {exc}")]
            for table in found:
                yield sid, *table

    return in_batches(tables(), _ARROW_TABLE, TABLES_PER_BATCH)


def _parse_document(kind: str, doc):
    if kind == "html":
        return html_tables(doc)
    if kind == "docx":
        return docx_tables(doc)
    if kind == "xlsx":
        return xlsx_tables(doc)
    raise ValueError(f"unsupported document kind: {kind}")


def _extract(batches):
    return _tables_batches(_parse_document, batches)


def _xlsx_first_sheet_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [
            ("file_id", pa.int64()),
            ("sheet_name", pa.string()),
            ("row_no", pa.int32()),
            ("cells", pa.list_(pa.string())),
            ("days", pa.list_(pa.bool_())),
            ("error", pa.string()),
        ]
    )

    def rows() -> Iterator[tuple]:
        for fid, body in each_row(batches, "file_id", "body"):
            try:
                wb = Workbook(body)
                if not wb.sheets:
                    continue
                name, path = wb.sheets[0]
                found = [(name, rno, cells, [isinstance(c, DayText) for c in cells], None) for rno, cells in wb.rows(path)]
            except Exception as exc:
                found = [(None, None, None, None, f"{type(exc).__name__}: {exc}")]
            for row in found:
                yield fid, *row

    return in_batches(rows(), schema)


# Executors may not have this package installed; ship the parsers' code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def extract_html_tables(pages: DataFrame, id_col: str, html_col: str) -> DataFrame:
    """Tables of every page; pages without a ``<table`` tag are skipped by a
    native filter before any Python runs."""
    docs = pages.where(F.col(html_col).rlike("(?i)<table")).select(
        F.col(id_col).cast("long").alias("source_id"), F.lit("html").alias("kind"), F.col(html_col).alias("doc")
    )
    return docs.mapInArrow(_extract, TABLE_SCHEMA)


def extract_office_tables(files: DataFrame, id_col: str, kind_col: str, body_col: str) -> DataFrame:
    """Tables of Word files and non-empty sheets of workbooks."""
    docs = files.where(F.col(kind_col).isin("docx", "xlsx")).select(
        F.col(id_col).cast("long").alias("source_id"), F.col(kind_col).alias("kind"), F.col(body_col).alias("doc")
    )
    return docs.mapInArrow(_extract, TABLE_SCHEMA)


def xlsx_first_sheets(files: DataFrame, id_col: str = "file_id", body_col: str = "body") -> DataFrame:
    """``(file_id, sheet_name, row_no, cells, days, error)``: the rows of each
    workbook's first sheet, or one error row for an unreadable file.  ``days``
    marks the cells in a date style."""
    schema = "file_id bigint, sheet_name string, row_no int, cells array<string>, days array<boolean>, error string"
    docs = files.select(F.col(id_col).cast("long").alias("file_id"), F.col(body_col).alias("body"))
    return docs.mapInArrow(_xlsx_first_sheet_batches, schema)


def first_sheet_records(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(file_id, row_no, cells, days, header)`` for every data row of each
    workbook's first sheet, its first row being the header; and the unreadable
    files."""
    rows = xlsx_first_sheets(files)
    sheet = Window.partitionBy("file_id").orderBy("row_no")
    data = rows.where(F.col("error").isNull()).select(
        "file_id", "row_no", "cells", "days", F.first("cells").over(sheet).alias("header"), F.row_number().over(sheet).alias("place")
    )
    return data.where((F.col("place") > 1) & (F.size("cells") > 0)).drop("place"), rows.where(F.col("error").isNotNull()).select("file_id", "error")


def read_xlsx_long(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """First sheets in long form ``(file_id, sheet_name, row_no, column_pos,
    column_name, value)``, first row as header; and the unreadable files."""
    rows = xlsx_first_sheets(files)
    bad = rows.where(F.col("error").isNotNull()).select("file_id", "error")
    good = rows.where(F.col("error").isNull())
    w = Window.partitionBy("file_id").orderBy("row_no")
    numbered = good.withColumn("_k", F.row_number().over(w))
    header = numbered.where(F.col("_k") == 1).select("file_id", F.col("cells").alias("_header"))
    data = numbered.where((F.col("_k") > 1) & (F.size("cells") > 0))
    joined = data.join(header, "file_id")
    long = joined.select(
        "file_id",
        "sheet_name",
        "row_no",
        F.posexplode(F.col("_header")).alias("_pos", "column_name"),
        "cells",
    )
    return (
        long.select(
            "file_id",
            "sheet_name",
            "row_no",
            (F.col("_pos") + 1).cast("int").alias("column_pos"),
            "column_name",
            F.try_element_at(F.col("cells"), F.col("_pos") + 1).alias("value"),
        ),
        bad,
    )


def extract_text_tables(pages: DataFrame, id_col: str, page_col: str, text_col: str) -> DataFrame:
    """Pipe- or tab-separated tables in page text, in pure Spark SQL.

    A source's non-null pages are joined in page order; a line holding ``|``
    is a row split on ``|`` (else a line holding a tab, split on tabs);
    cells are stripped and empty ones dropped.  A blank line or the end of
    the text ends a table; other lines are skipped.  Tables are numbered
    per source, titled ``Extracted Table``, first row as headers.
    """
    texts = (
        pages.where(F.col(text_col).isNotNull())
        .groupBy(F.col(id_col).cast("long").alias("source_id"))
        .agg(F.sort_array(F.collect_list(F.struct(F.col(page_col), F.col(text_col).alias("t")))).alias("_pages"))
        .select("source_id", F.array_join(F.transform("_pages", lambda p: p["t"]), "\n").alias("text"))
    )
    lines = texts.select("source_id", F.posexplode(F.split("text", "\r?\n")).alias("line_no", "line"))
    stripped = F.regexp_replace(F.col("line"), r"(?U)^\s+|\s+$", "")
    kind = (
        F.when(stripped == "", "blank")
        .when(F.col("line").contains("|"), "pipe")
        .when(F.col("line").contains("\t"), "tab")
        .otherwise("other")
    )
    classified = lines.select("source_id", "line_no", "line", kind.alias("kind"))
    w = Window.partitionBy("source_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    blocks = classified.withColumn("block", F.sum(F.when(F.col("kind") == "blank", 1).otherwise(0)).over(w))
    parts = F.when(F.col("kind") == "pipe", F.split("line", r"\|")).otherwise(F.split("line", "\t"))
    cells = F.filter(F.transform(parts, lambda c: F.regexp_replace(c, r"(?U)^\s+|\s+$", "")), lambda c: c != "")
    rows = blocks.where(F.col("kind").isin("pipe", "tab")).select("source_id", "block", "line_no", cells.alias("cells"))
    tables = rows.groupBy("source_id", "block").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "cells"))).alias("_rows")
    )
    numbered = tables.withColumn(
        "table_index", F.row_number().over(Window.partitionBy("source_id").orderBy("block")).cast("int")
    )
    all_rows = F.transform("_rows", lambda r: r["cells"])
    return numbered.select(
        "source_id",
        "table_index",
        F.lit("Extracted Table").alias("title"),
        all_rows[0].alias("headers"),
        F.slice(all_rows, 2, F.greatest(F.size(all_rows) - 1, F.lit(0))).alias("rows"),
        F.lit(None).cast("string").alias("error"),
    )
