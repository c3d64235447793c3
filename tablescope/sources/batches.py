"""Reading documents from record batches one at a time, and passing on what was
found in them in small batches, so that a task never holds the contents of many
documents at once."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle

ROWS_PER_BATCH = 1000


def each_row(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """The values of ``columns``, converted row by row."""
    for batch in batches:
        for values in zip(*[batch[c] for c in columns]):
            yield tuple(v.as_py() for v in values)


def in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = ROWS_PER_BATCH) -> Iterator[pa.RecordBatch]:
    """Record batches of at most ``size`` rows."""
    rows = iter(rows)
    while some := list(islice(rows, size)):
        columns = [pa.array(values, kind) for values, kind in zip(zip(*some), schema.types)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


# Executors may not have this package installed; ship the code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
