"""How document filters interact: what each one removes in every order.

Documents are counted once by the set of filters that they fail, which gives
at most 2^k cells for k filters.  A walk through all sets of active filters
in Gray-code order then switches one filter at a time and keeps, for each
cell, the number of active filters that it fails; a cell counts as surviving
while that number is 0.  The stored states answer every order of the filters
by differences, without another look at the documents.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.sources.tables import read_table

WORD_BREAK = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 200
LEAST_DISTINCT_PCT = 50
MOST_CAPITALS_PCT = 3
SYMBOLS = "[#$%&*|]"

REPORT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def survivors(cells: np.ndarray) -> np.ndarray:
    """Counts of the documents that pass all active filters, for each set of
    active filters.  ``cells[m]`` holds the counts of those that fail exactly
    the filters whose bits are set in ``m``."""
    masks = np.arange(len(cells))
    failures = np.zeros(len(cells), np.int64)
    alive = cells.sum(axis=0)
    states = np.empty_like(cells)
    states[0] = alive
    active = 0
    for step in range(1, len(cells)):
        bit = step & -step
        active ^= bit
        failing = (masks & bit) != 0
        if active & bit:
            alive = alive - cells[failing & (failures == 0)].sum(axis=0)
            failures[failing] += 1
        else:
            failures[failing] -= 1
            alive = alive + cells[failing & (failures == 0)].sum(axis=0)
        states[active] = alive
    return states


def order_steps(cells: np.ndarray, names: str) -> list[tuple]:
    """Every step of every order of the filters: the order, the step and its
    counts as in :data:`REPORT_SCHEMA`.  The columns of ``cells`` are all,
    good and toxic documents."""
    states = survivors(cells)
    bits = {name: 1 << i for i, name in enumerate(names)}
    fails = {name: states[0][0] - states[bit][0] for name, bit in bits.items()}
    steps, shapley = [], dict.fromkeys(names, 0)
    for order in permutations(names):
        active = 0
        for step, name in enumerate(order, start=1):
            before, active = states[active], active | bits[name]
            removed, good, toxic = before - states[active]
            shapley[name] += removed
            steps.append((
                "".join(order), step, states[active][0], removed, fails[name] - removed, cells[bits[name]][0], good, toxic, name
            ))
    return [(*counts, shapley[name]) for *counts, name in steps]


def fails_cheap_filters(text: Column) -> dict[str, Column]:
    """The filters that look at one text only, true where it fails."""
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    return {
        "A": F.size(words) < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PCT * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > MOST_CAPITALS_PCT * F.length(text),
        "D": text.rlike(SYMBOLS),
    }


def count_cells(docs: DataFrame, labels: DataFrame, failures: dict[str, Column]) -> DataFrame:
    """``(part, mask, docs, good, toxic)``: documents by language and by the
    filters that they fail.  The last bit stands for texts that a smaller id
    has too.

    Equal texts are counted in the tasks before they meet, so a text with very
    many copies costs one row a task.  A NULL text is empty, a NULL language
    the empty string, a NULL id smaller than all others.  Documents without a
    label are neither good nor toxic; one label of several is enough.
    """
    text = F.coalesce("text", F.lit(""))
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())), F.lit(0))
    judged = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("same"), mask.alias("mask")
    )
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    counts = [F.count("*").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    by_id = judged.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"]).groupBy("doc_id", "part", "same", "mask").agg(*counts)
    by_text = by_id.groupBy("part", "same", "mask").agg(
        F.min(F.struct("doc_id", "docs", "good", "toxic")).alias("first"),
        *[F.sum(c).alias(c) for c in ("docs", "good", "toxic")],
    )
    smallest = F.min(F.struct("first.doc_id")).over(Window.partitionBy("same"))  # a row per language of the text
    leads = F.struct("first.doc_id").eqNullSafe(F.col("smallest"))
    split = by_text.withColumn("smallest", smallest).select(
        "part",
        F.inline(F.array(
            F.struct("mask", *[F.when(leads, F.col("first")[c]).otherwise(0).alias(c) for c in ("docs", "good", "toxic")]),
            F.struct(
                (F.col("mask") + (1 << len(failures))).alias("mask"),
                *[(F.col(c) - F.when(leads, F.col("first")[c]).otherwise(0)).alias(c) for c in ("docs", "good", "toxic")],
            ),
        )),
    )
    return split.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")])


def audit_orders(cells: DataFrame, names: str) -> DataFrame:
    """The report on every order of the filters for each part.  ``names`` has
    one letter per bit of ``mask``; a part has at most 2^k rows."""

    def report(part: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((1 << len(names), 3), np.int64)
        counts[part["mask"]] = part[["docs", "good", "toxic"]]
        return pd.DataFrame([(part["part"].iloc[0], *row) for row in order_steps(counts, names)])

    return cells.groupBy("part").applyInPandas(report, REPORT_SCHEMA)


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five filters (short, repetitive, shouting, symbols, copies) remove
    from each language in each of their 120 orders."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    failures = fails_cheap_filters(F.coalesce("text", F.lit("")))
    cells = count_cells(docs, read_table(spark, base_dir, "labels"), failures)
    return audit_orders(cells, "".join(failures) + "E")
