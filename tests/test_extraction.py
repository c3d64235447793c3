"""Table extraction from HTML, Word, Excel and PDF text."""

from __future__ import annotations

import io
import zipfile

from tablescope.sources.extraction import (
    docx_tables,
    extract_html_tables,
    extract_office_tables,
    html_tables,
    read_xlsx_long,
    xlsx_tables,
)

# Made-up page markup for the test.
PAGE = """
<html><body>
<TABLE><CAPTION>  Prices &amp; fees </CAPTION>
<THEAD><TR><TH>Item</TH><TH>Cost</TH></TR></THEAD>
<TBODY><TR><TD> a&nbsp;</TD><TD>1</TD></TR><TR></TR><TR><TD><b>b</b><TD>2</TR></TBODY>
</TABLE>
<table><tr><td>h1</td><td>h2</td></tr><tr><td>x</td><td>y<table><tr><td>in</td></tr><tr><td>z</td></tr></table></td></tr></table>
<table><tr><th>only header</th></tr></table>
<table><tr><td>H</td></tr><tbody><tr><td>r1</td></tr><tr><td>r2</td></tr></tbody></table>
<table><tr><td>cut</td><tr><td>off
"""


def test_html_rules():
    got = {i: (t, h, r) for i, t, h, r in html_tables(PAGE)}
    assert got[1] == ("Prices & fees", ["Item", "Cost"], [["a", "1"], ["b", "2"]])
    assert got[2][1] == ["h1", "h2"] and got[2][2] == [["x", "yinz"]]
    assert got[3] == ("Table 3", ["in"], [["z"]])
    assert 4 not in got
    assert got[5] == ("Table 5", ["H"], [["r1"], ["r2"]])
    assert got[6] == ("Table 6", ["cut"], [["off"]])


def test_html_job_skips_pages_without_tables(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, "<p>none</p>"), (3, None)], "page_id bigint, html string")
    out = extract_html_tables(pages, "page_id", "html").collect()
    assert {r["source_id"] for r in out} == {1} and all(r["error"] is None for r in out)


def _docx(tables):
    w = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"
    body = ""
    for t in tables:
        body += "<w:tbl>"
        for row in t:
            body += "<w:tr>" + "".join(
                f"<w:tc><w:p><w:r><w:t xml:space='preserve'>{c[:2]}</w:t></w:r><w:r><w:t>{c[2:]}</w:t></w:r></w:p></w:tc>"
                for c in row
            ) + "</w:tr>"
        body += "</w:tbl><w:p/>"
    xml = f"<?xml version='1.0'?><w:document xmlns:w='{w}'><w:body>{body}</w:body></w:document>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("word/document.xml", xml)
    return buf.getvalue()


def _xlsx(sheets):
    s = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    r = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pr = "http://schemas.openxmlformats.org/package/2006/relationships"
    strings = []
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        sheet_xml = []
        for i, (name, rows) in enumerate(sheets, start=1):
            data = ""
            for rn, row in enumerate(rows, start=1):
                cells = ""
                for cn, v in enumerate(row):
                    ref = f"{chr(65 + cn)}{rn}"
                    if v is None:
                        continue
                    if isinstance(v, str):
                        strings.append(v)
                        cells += f"<c r='{ref}' t='s'><v>{len(strings) - 1}</v></c>"
                    elif isinstance(v, tuple):
                        cells += f"<c r='{ref}' s='1'><v>{v[0]}</v></c>"
                    else:
                        cells += f"<c r='{ref}'><v>{v}</v></c>"
                data += f"<row r='{rn}'>{cells}</row>"
            z.writestr(f"xl/worksheets/sheet{i}.xml", f"<worksheet xmlns='{s}'><sheetData>{data}</sheetData></worksheet>")
            sheet_xml.append(f"<sheet name='{name}' sheetId='{i}' r:id='rId{i}'/>")
        z.writestr("xl/workbook.xml", f"<workbook xmlns='{s}' xmlns:r='{r}'><sheets>{''.join(sheet_xml)}</sheets></workbook>")
        rels = "".join(
            f"<Relationship Id='rId{i}' Target='worksheets/sheet{i}.xml' Type='x'/>" for i in range(1, len(sheets) + 1)
        )
        z.writestr("xl/_rels/workbook.xml.rels", f"<Relationships xmlns='{pr}'>{rels}</Relationships>")
        sst = "".join(f"<si><t xml:space='preserve'>{t}</t></si>" for t in strings)
        z.writestr("xl/sharedStrings.xml", f"<sst xmlns='{s}'>{sst}</sst>")
        z.writestr(
            "xl/styles.xml",
            f"<styleSheet xmlns='{s}'><cellXfs><xf numFmtId='0'/><xf numFmtId='14'/></cellXfs></styleSheet>",
        )
    return buf.getvalue()


def test_docx_round_trip():
    tables = [[["Name ", "Qty"], ["apple", "3"]], []]
    got = docx_tables(_docx(tables))
    assert got[0] == (1, "Table 1", ["Name ", "Qty"], [["apple", "3"]])
    assert got[1] == (2, "Table 2", [], [])


def test_xlsx_round_trip_and_long_form(spark):
    sheets = [
        ("Data", [["a", "b", "c"], [1, 2.5, (44927,)], [None, " x ", None], ["z"]]),
        ("Empty", [["only", "header"]]),
        ("More", [["k"], [3.0]]),
    ]
    body = _xlsx(sheets)
    got = xlsx_tables(body)
    assert got[0] == (1, "Data", ["a", "b", "c"], [["1", "2.5", "2023-01-01"], [None, " x "], ["z"]])
    assert got[1] == (2, "More", ["k"], [["3"]])
    files = spark.createDataFrame([(1, "xlsx", body), (2, "xlsx", body[:100])], "file_id bigint, kind string, body binary")
    long, bad = read_xlsx_long(files)
    rows = sorted((r["row_no"], r["column_pos"], r["column_name"], r["value"]) for r in long.collect())
    assert rows[:3] == [(2, 1, "a", "1"), (2, 2, "b", "2.5"), (2, 3, "c", "2023-01-01")]
    assert (3, 3, "c", None) in rows and (4, 2, "b", None) in rows
    assert [r["file_id"] for r in bad.collect()] == [2]
    office = extract_office_tables(files, "file_id", "kind", "body").collect()
    errors = [r for r in office if r["error"] is not None]
    assert len(errors) == 1 and errors[0]["table_index"] is None
