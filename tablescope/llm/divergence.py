"""How far the sources of a language differ in their choice of words.

Each source is a column of word counts over the vocabulary of its language.
The vocabulary is reordered so that words with equal counts lie together, and
every column is stored as runs of equal counts.  Two sources are compared run
by run: where their runs overlap, the difference of one word counts as often
as the overlap is long.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.sources.tables import materialize, read_table

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000  # shares are whole numbers of this
BLOCK_SHAPES = 1 << 14  # rows of the reordered vocabulary that one comparison holds; a power of two
FLUSH_TERMS = 200_000  # distinct words that a task counts before it passes them on

_LETTERS = bytes(
    b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)
).lower()  # lower-cases A-Z, keeps all bytes beyond ASCII, blanks the rest


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and texts that hold it, by language and source."""
    groups: dict[tuple, tuple[Counter, Counter]] = {}

    def flush() -> pa.RecordBatch:
        rows = [(*group, term, n, texts[term]) for group, (found, texts) in groups.items() for term, n in found.items()]
        groups.clear()
        columns = list(zip(*rows)) or [()] * 5
        types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=["lang", "source", "term", "n", "docs"]
        )

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            found, texts = groups.setdefault((lang, source), (Counter(), Counter()))
            terms = text.translate(_LETTERS).split()
            found.update(terms)
            texts.update(set(terms))
        if sum(len(found) for found, _ in groups.values()) > FLUSH_TERMS:
            yield flush()
    yield flush()


def shared_vocabulary(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``(lang, term, total, counts)`` for the terms that stand in enough
    documents of a language; ``counts`` has the sources that use the term."""
    terms = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        _count_terms, "lang string, source string, term binary, n long, docs long"
    )
    by_source = terms.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (
        by_source.groupBy("lang", "term")
        .agg(
            F.sum("docs").alias("docs"),
            F.sum("n").alias("total"),
            F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"),
        )
        .where(F.col("docs") >= least_documents)
        .select("lang", F.col("term").cast("string").alias("term"), "total", "counts")
    )


def scaled_share(count: np.ndarray, total: int) -> np.ndarray:
    """``1 + floor(SCALE * count / total)`` without overflow, three decimal
    digits at a time."""
    share, rest = np.zeros_like(count), count
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // total, rest % total
    return share + 1


def _run_ends(column: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of equal values of a column: where each ends, and its value."""
    last = np.append(column[1:] != column[:-1], True)
    return ends[last], column[last]


def _compare_runs(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> int:
    """Sum of (p - q)^2 / q, rounded down for each word, over two columns."""
    ends = np.union1d(a[0], b[0])
    p, q = a[1][np.searchsorted(a[0], ends)], b[1][np.searchsorted(b[0], ends)]
    return int(((p - q) ** 2 // q * np.diff(ends, prepend=0)).sum())


PARTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def _source_runs(shapes: pa.Table, groups: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each source's shares over one block of the reordered vocabulary."""
    shapes = shapes.sort_by("place")
    ends = np.cumsum(shapes["width"].to_numpy())
    counts = shapes["counts"].combine_chunks()
    cells = counts.flatten()
    rows = np.repeat(np.arange(len(counts)), counts.value_lengths().to_numpy(zero_copy_only=False))
    names, numbers = np.array(cells.field("source").to_pylist(), object), cells.field("n").to_numpy(zero_copy_only=False)
    runs = []
    for source, total, terms in zip(*(groups[c].to_pylist() for c in ("source", "total", "terms"))):
        column = np.ones(len(ends), np.int64)
        column[rows[names == source]] += numbers[names == source]
        runs.append(_run_ends(scaled_share(column, total + terms), ends))
    return runs


def _compare_block(shapes: pa.Table, groups: pa.Table) -> pa.Table:
    """All pairs of sources over one block."""
    sources = groups["source"].to_pylist()
    pairs = [(i, j) for i in range(len(sources)) for j in range(len(sources)) if i != j]
    if len(shapes):
        runs = _source_runs(shapes, groups)
        values = [_compare_runs(runs[i], runs[j]) for i, j in pairs]
    else:
        values = [0] * len(pairs)
    names = [[sources[pair[side]] for pair in pairs] for side in (0, 1)]
    return pa.table([groups["lang"].to_pylist()[:1] * len(pairs), *names, values], schema=PARTS)


def compare_sources(vocabulary: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: the difference of each source from
    each other one (``item``) of its language, over the whole vocabulary.

    Words with the same counts in all sources are one row with a width.  The
    rows are sorted by their counts and compared in blocks of fixed size, so
    no task holds a whole vocabulary.
    """
    shapes = materialize(
        vocabulary.groupBy("lang", "counts")
        .agg(F.count("*").alias("width"))
        .repartitionByRange("lang", "counts")
        .sortWithinPartitions("lang", "counts")
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("block", F.floor(F.col("place") / BLOCK_SHAPES)),
        "vocabulary_shapes",
    )
    # Block -1 is empty: languages without a vocabulary report their pairs too.
    blocks = shapes.select("lang", F.col("block").alias("met")).union(groups.select("lang", F.lit(-1).cast("long"))).distinct()
    parts = (
        shapes.groupBy("lang", "block")
        .cogroup(groups.join(blocks, "lang").groupBy("lang", "met"))
        .applyInArrow(_compare_block, "lang string, source string, item string, value long")
    )
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """The sources of each language ranked by their difference from each other
    (part ``pair``), and the words that each source uses more than its language
    does (part ``term``, the first ``top_terms``).

    A source's share of a word is its count plus one, over all its counts plus
    the vocabulary's size; a difference is ``(p - q)^2 / q`` of two shares.  All
    arithmetic is on whole numbers.  NULL texts, languages and sources are
    empty strings.  A source without words, or in a language without a
    vocabulary, still has its pairs; an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    vocabulary = materialize(shared_vocabulary(docs), "vocabulary")
    langs = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    uses = vocabulary.select("lang", "term", F.col("total").alias("lang_n"), F.inline("counts"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (
        docs.select("lang", "source")
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
    )
    groups = materialize(groups, "vocabulary_sources")

    def share(count: str, total: str) -> Column:
        return F.expr(f"1 + ({SCALE} * cast({count} + 1 as decimal(20,0))) div cast({total} + terms as decimal(20,0))")

    p, q = F.col("p"), F.col("q")
    terms = (
        uses.join(groups, ["lang", "source"])
        .select("lang", "source", F.col("term").alias("item"), share("n", "total").alias("p"), share("lang_n", "lang_total").alias("q"))
        .where(p > q)
        .select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = compare_sources(vocabulary, groups)
    return (
        pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))
        .union(
            terms.select("lang", "source", F.lit("term").alias("part"), "item", "value", rank.alias("rank"))
            .where(F.col("rank") <= top_terms)
        )
    )


def document_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """The word differences between the sources of all documents."""
    return audit_sources(read_table(spark, base_dir, "documents"))
