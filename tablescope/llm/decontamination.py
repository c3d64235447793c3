"""Finding benchmark passages in documents with an Aho-Corasick automaton.

Benchmark texts are lower-cased, reduced to words and cut into windows of ten
words.  One automaton over all windows scans each document's normalised words
once; the places of the hits are carried back to the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablescope.sources.tables import materialize, read_table

WINDOW_WORDS = 10
#: Benchmark text in one automaton (about 1 kB of memory per character of
#: text).  A larger benchmark is scanned for in several passes.
BLOCK_CHARS = 300_000
#: Lower-cases A-Z and turns all ASCII but letters and digits into spaces.
NORMALISE = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
HITS = "n_words long, hit_words array<int>, spans array<struct<start: int, end: int>>, items array<string>"


def _join(words: list[bytes]) -> str:
    """Words as one string with a character per byte and a space around each."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMALISE).split()


def automaton(items: list[tuple[str | None, list[bytes]]], window_words: int = WINDOW_WORDS) -> ahocorasick.Automaton:
    """An automaton over the windows of ``(item id, words)`` pairs; each
    window carries its number of words and the ids of its items."""
    owners: dict[str, set] = defaultdict(set)
    lengths: dict[str, int] = {}
    for item, words in items:
        for i in range(max(1, len(words) - window_words + 1)):
            part = words[i : i + window_words]
            window = _join(part)
            lengths[window] = len(part)
            owners[window].add(item)
    machine = ahocorasick.Automaton()
    for window, ids in owners.items():
        machine.add_word(window, (lengths[window], ids - {None}))
    machine.make_automaton()
    return machine


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, window_words: int) -> Iterator[list]:
    """The benchmark's items in blocks of bounded size.  Very long items are
    cut into pieces that overlap by a window."""
    block, size = [], 0
    step = BLOCK_CHARS // 10
    for item, text in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        words = _words(text)
        for i in range(0, max(len(words) - window_words + 1, min(len(words), 1)), step):
            piece = words[i : i + step + window_words - 1]
            block.append((item, piece))
            size += sum(map(len, piece))
            if size >= BLOCK_CHARS:
                yield block
                block, size = [], 0
    if block:
        yield block


def _scan(text: Column, before: Column, items: list, window_words: int) -> Column:
    @F.pandas_udf(HITS)
    def scan(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        machine = automaton(items, window_words)
        for texts, old_words, old_items in batches:
            rows = []
            for text, seen, known in zip(texts, old_words, old_items):
                words = _words(text)
                found = list(machine.iter(_join(words))) if words and len(machine) else []
                hit, ids = ([] if x is None else list(x) for x in (seen, known))
                if found:
                    # A hit ends at the space after its last word.
                    last = np.searchsorted(np.cumsum([len(w) + 1 for w in words]), [end for end, _ in found])
                    covered = np.zeros(len(words) + 1, np.int32)
                    for end, (_, (length, _)) in zip(last, found):
                        covered[end - length + 1] += 1
                        covered[end + 1] -= 1
                    places = np.flatnonzero(np.cumsum(covered[:-1]) > 0)
                    hit = sorted({*places.tolist(), *hit})
                    ids = sorted(set(ids).union(*(owners for _, (_, owners) in found)))
                rows.append((len(words), hit, _spans(text, hit), ids))
            yield pd.DataFrame(rows, columns=["n_words", "hit_words", "spans", "items"])

    return scan(text, before["hit_words"], before["items"])


def _spans(text: str, hit: list[int]) -> list[tuple[int, int]]:
    """Runs of hit words as places in the original text (end exclusive)."""
    if not hit:
        return []
    places = [m.span() for m in WORD.finditer(text)]
    runs: list[list[int]] = []
    for i in hit:
        if runs and runs[-1][1] == i - 1:
            runs[-1][1] = i
        else:
            runs.append([i, i])
    return [(places[a][0], places[b][1]) for a, b in runs]


def find_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Add the struct column ``benchmark_hits`` to ``docs``: ``n_words``,
    ``hit_words`` (numbers of the words inside a window's occurrence),
    ``spans`` (the same as places in the text) and ``items`` (sorted ids of
    the items found).

    An item of fewer than ``window_words`` words is one window; one without
    words is never found.  A NULL text has no words.  Items without an id mark
    words but are not listed.  The benchmark is read in blocks of bounded
    size; each needs one pass over the documents.
    """
    nothing = F.lit(None).cast(StructType.fromDDL(HITS))
    found = docs.withColumn("benchmark_hits", nothing)
    passes = 0
    for items in _blocks(benchmark, item_col, item_text_col, window_words):
        if passes:
            found = materialize(found, "benchmark_hits")
        found = found.withColumn("benchmark_hits", _scan(F.col(text_col), F.col("benchmark_hits"), items, window_words))
        passes += 1
    if not passes:
        found = found.withColumn("benchmark_hits", _scan(F.col(text_col), F.col("benchmark_hits"), [], window_words))
    return found


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of words of every document that occur in benchmark passages."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    hits = find_benchmark(docs, read_table(spark, base_dir, "benchmark")).select("doc_id", "benchmark_hits.*")
    return hits.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
