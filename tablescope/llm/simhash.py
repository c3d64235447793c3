"""Near-duplicate groups by SimHash fingerprints and Golay-code fuzzy hashing.

A text's fingerprint takes, for each of 64 bits, the majority over the hashes
of its word shingles.  Fingerprints that differ in at most two bits are
linked.  To find them without comparing all pairs, a fingerprint is cut into
three segments.  With two differing bits at most, at least one segment is
equal in both fingerprints, and the segment after it differs in two bits at
most.  That segment is read as a word of the perfect Golay code (23 bits, 12
of them data): the codewords nearest to the word and to its one-bit
neighbours are at most six, and two words within two bits share one of them.
Equal segment and shared codeword form a join key; pairs that meet are
verified on all 64 bits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.components import connected_components
from tablescope.sources.tables import materialize, read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
GOLAY_BITS, GOLAY_DATA_BITS, GOLAY_POLYNOMIAL = 23, 12, 0b101011100011
#: Fingerprints sharing one key are compared with each other up to this many.
#: Larger sets are linked through the values one bit away, without pairs.
DENSE = 48
BROADCAST_ROWS = 500_000  # most dropped documents whose ids and hashes are broadcast
#: Shingles whose bits are summed at once, so that memory does not follow the text.
CHUNK = 1 << 16
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed integer; 0 without words."""
    words = (text or "").encode().translate(LOWER).split()  # at spaces and the controls 9 to 13
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = np.array([xxhash.xxh64_intdigest(joined, HASH_SEED)], np.uint64)
    else:
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = np.concatenate([[0], ends[:-shingle_words]]).tolist()
        stops = (ends[shingle_words - 1 :] - 1).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        part = hashes[i : i + CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint_of(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprints of a text column, as signed 64-bit integers."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return compute(text)


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the code's polynomial."""
    words = words.copy()
    for bit in range(GOLAY_BITS - 1, GOLAY_BITS - GOLAY_DATA_BITS - 1, -1):
        words ^= np.where((words >> bit) & 1, GOLAY_POLYNOMIAL << (bit - GOLAY_BITS + GOLAY_DATA_BITS), 0)
    return words


def _error_table() -> np.ndarray:
    """The one error of at most three bits that leaves each remainder."""
    bits = [0, *(1 << i for i in range(GOLAY_BITS))]
    errors = np.unique([a | b | c for a in bits for b in bits for c in bits])
    table = np.zeros(1 << (GOLAY_BITS - GOLAY_DATA_BITS), np.int64)
    table[_remainder(errors)] = errors
    return table


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word, the data bits of the codewords nearest to it and
    to its 23 one-bit neighbours: 24 columns, with repeats."""
    flips = np.array([0, *(1 << i for i in range(GOLAY_BITS))], np.int64)
    near = words.astype(np.int64)[:, None] ^ flips
    return (near ^ _error_table()[_remainder(near)]) >> (GOLAY_BITS - GOLAY_DATA_BITS)


def fuzzy_keys(prints: np.ndarray) -> list[np.ndarray]:
    """The join keys of each fingerprint: for every segment, its number and
    value with each nearby codeword of the segment after it."""
    unsigned = prints.astype(np.int64).view(np.uint64)
    parts = [((unsigned >> np.uint64(at)) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in SEGMENTS]
    keys = []
    for i, exact in enumerate(parts):
        codes = nearby_codewords(parts[(i + 1) % len(parts)])
        keys.append(((exact << 2 | i) << GOLAY_DATA_BITS)[:, None] | codes)
    return [np.unique(row) for row in np.concatenate(keys, axis=1)]


def _fuzzy_keys_of(prints: Column) -> Column:
    @F.pandas_udf("array<long>")
    def compute(batch: pd.Series) -> pd.Series:
        return pd.Series(fuzzy_keys(batch.to_numpy()))

    return compute(prints)


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints within ``max_distance``
    bits (at most two) of each other.

    ``prints`` has distinct fingerprints in its column ``fp``.  Not every
    linked pair is returned: members of a crowded set are joined to the
    smallest fingerprint that lies, like them, one bit from a common value,
    which gives the same groups.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("the Golay keys find distances of up to two bits")
    keyed = materialize(prints.select("fp", F.explode(_fuzzy_keys_of("fp")).alias("key")), "simhash_keys")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = keyed.join(sizes, "key")
    small = met.where(F.col("n") <= DENSE).select("key", "fp")
    differ = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = small.withColumnRenamed("fp", "a").join(small.withColumnRenamed("fp", "b"), "key")
    pairs = pairs.where((F.col("a") < F.col("b")) & (differ <= max_distance)).select("a", "b")
    # A value one bit from both members of a pair proves at most two differing
    # bits; at most 65 fingerprints lie that near to one value.
    flips = F.array(*[F.lit(x) for x in [0, *(1 << i for i in range(63)), -(1 << 63)][: 1 if max_distance == 0 else 65]])
    crowded = met.where(F.col("n") > DENSE).select("fp").distinct()
    between = crowded.select("fp", F.explode(flips).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("middle"), (F.col("flip") == 0).alias("own")
    )
    around = between.groupBy("middle").agg(F.collect_list("fp").alias("near"), F.max("own").alias("own"))
    if max_distance == 1:
        stars = around.where("own").select(F.col("middle").alias("a"), F.explode("near").alias("b"))
    else:
        stars = around.where(F.size("near") > 1).select(F.array_min("near").alias("a"), F.explode("near").alias("b"))
    return pairs.unionByName(stars.where("a <> b"))


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int) -> DataFrame:
    """Each row's id, a hash of its text, its fingerprint and its group,
    named by the group's smallest fingerprint."""
    text = F.col(text_col)
    prints = materialize(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("copy"), fingerprint_of(text, shingle_words).alias("fp")),
        "simhash",
    )
    groups = connected_components(links(prints.select("fp").distinct(), max_distance))
    groups = groups.select(F.col("vertex").alias("fp"), "component")
    return prints.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most
    ``max_distance`` bits.

    Returns one row per row of ``docs``: the id column, ``fp`` (the signed
    fingerprint) and ``component_id`` (the smallest id of the group).  Texts
    without words have fingerprint 0 and are grouped like any other.  Rows
    with a NULL id take part; a group of such rows only has no component id.
    """
    grouped = _grouped(docs, id_col, text_col, shingle_words, max_distance)
    smallest = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    return grouped.join(smallest, "component").select(F.col("id").alias(id_col), "fp", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the
    smallest id, or any one if no row of the group has an id.  All columns
    stay as they are."""
    grouped = _grouped(docs, id_col, text_col, shingle_words, max_distance)
    kept = grouped.groupBy("component").agg(F.min(F.struct(F.isnull("id").alias("no_id"), "id", "copy")).alias("kept"))
    is_kept = F.col("id").eqNullSafe(F.col("kept.id")) & (F.col("copy") == F.col("kept.copy"))
    judged = grouped.join(kept, "component").groupBy("id", "copy").agg(F.first(is_kept).alias("stays"), F.count("*").alias("n"))
    judged = materialize(judged.where("n > 1 or not stays"), "near_duplicates")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("copy"))
    gone = judged.where("not stays").select(F.col("id").alias("gone_id"), F.col("copy").alias("gone_copy"))
    if gone.count() <= BROADCAST_ROWS:  # then the texts need not be shuffled
        gone = F.broadcast(gone)
    left = rows.join(gone, F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("copy") == F.col("gone_copy")), "left_anti")
    if judged.where("stays").count():  # exact repeats of a kept row, id included
        left = left.dropDuplicates(["id", "copy"])
    return left.select("row.*")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
