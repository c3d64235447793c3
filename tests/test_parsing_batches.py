"""Parsers pass on what they find in many documents in small batches."""

from __future__ import annotations

import pyarrow as pa

from tablescope.sources import extraction, uploads
from tablescope.sources.batches import ROWS_PER_BATCH


def test_records_of_many_files():
    body = b"a,b\n" + b"1,2\n" * 300
    files = pa.RecordBatch.from_pydict({"file_id": list(range(20)), "sep": [","] * 20, "body": [body] * 19 + [None]})
    for parse, records in ((uploads._records_of_batches, 301), (uploads._headed_records_of_batches, 300)):
        found = list(parse(iter([files])))
        assert max(len(b) for b in found) <= ROWS_PER_BATCH
        assert pa.Table.from_batches(found)["file_id"].to_pylist() == [i for i in range(19) for _ in range(records)]


def test_tables_of_many_pages():
    page = "<table><tr><th>h</th></tr><tr><td>x</td></tr></table>" * 30
    pages = pa.RecordBatch.from_pydict({"source_id": list(range(20)), "kind": ["html"] * 20, "doc": [page] * 20})
    found = list(extraction._extract(iter([pages])))
    assert max(len(b) for b in found) <= extraction.TABLES_PER_BATCH
    assert pa.Table.from_batches(found)["source_id"].to_pylist() == [i for i in range(20) for _ in range(30)]
