"""The most frequent values of a column with very many different ones.

Counting every value would send each of them through a shuffle.  Instead every
task keeps a summary of fixed size: when it is full, the smallest counts are
taken off all values, and the amount is remembered.  A value was seen at most
as often as its summaries say plus all amounts taken off, which leaves few
candidates for the first places.  Only these are counted, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.sources.tables import materialize

MANY_VALUES = 1_000_000  # different values up to which all are counted
TRACKED = 20_000  # values that a task's summary holds
MOST_CANDIDATES = 200_000  # beyond these, no value stands out and all are counted


def _summaries(tracked: int):
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = {}
        taken_off = 0
        for batch in batches:
            found = pc.value_counts(batch["value"])
            for value, n in zip(found.field("values").to_pylist(), found.field("counts").to_pylist()):
                counts[value] = counts.get(value, 0) + n
            if len(counts) > tracked:
                least = int(np.partition(np.fromiter(counts.values(), np.int64), -tracked - 1)[-tracked - 1])
                taken_off += least
                counts = {value: n - least for value, n in counts.items() if n > least}
        yield pa.RecordBatch.from_pydict(
            {"value": pa.array([*counts, None], pa.string()), "n": pa.array([*counts.values(), taken_off], pa.int64())}
        )

    return summarize


def frequent_candidates(values: DataFrame, k: int, tracked: int = TRACKED) -> DataFrame | None:
    """A table of values that holds the ``k`` most frequent ones, ties
    included, and usually few others; None if no values stand out."""
    summed = materialize(values.mapInArrow(_summaries(tracked), "value string, n long").groupBy("value").agg(F.sum("n").alias("n")), "value_summaries")
    unseen = summed.where("value is null").agg(F.sum("n")).collect()[0][0] or 0
    known = summed.where("value is not null")
    first = known.orderBy(F.desc("n")).limit(k).agg(F.min("n"), F.count("*")).collect()[0]
    if unseen and (first[1] < k or first[0] <= unseen):  # values outside all summaries may be among them
        return None
    return known.where(F.col("n") + unseen >= (first[0] or 0)).select("value")


def top_values(values: DataFrame, k: int) -> DataFrame:
    """``(value, count)`` of the ``k`` most frequent texts in the column
    ``value``, the smaller value first on ties; NULL is no value."""
    values = values.where(F.col("value").isNotNull())
    if values.agg(F.approx_count_distinct("value")).collect()[0][0] > MANY_VALUES:
        candidates = frequent_candidates(values, k)
        if candidates is not None and candidates.limit(MOST_CANDIDATES + 1).count() <= MOST_CANDIDATES:
            values = values.join(F.broadcast(candidates), "value", "left_semi")
    counts = values.groupBy("value").agg(F.count("*").alias("count"))
    return counts.orderBy(F.desc("count"), "value").limit(k)
