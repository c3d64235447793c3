"""Removing byte passages that occurred before, by sorting hashed suffixes.

A passage counts as repeated from 100 bytes on.  Looking at every byte of a
corpus would move many times its size, so the work narrows down in steps:

1. Every stretch of 100 bytes holds one anchor, the 32-byte string in it with
   the smallest hash.  Equal stretches have equal anchors, so only anchors
   that occur twice matter.  Neighbouring stretches with the same anchor form
   a segment.
2. Segments equal to an earlier one are repeated as a whole.
3. Where different segments share an anchor, their suffixes are sorted by the
   hash of the first 100 bytes.  Equal neighbours are compared byte by byte,
   and all but the earliest are repeated.
4. Anchors with very many segments, as of a passage pasted into a large part
   of the documents, are too much for one task.  Their suffixes are hashed
   where the text is read, and Spark finds the earliest place of each hash.

Hashes of any stretch come from polynomial prefix hashes in constant time;
anchors are picked by a cheaper hash.
Between the steps, Bloom filters of fixed size tell the tasks which anchors
and segments are wanted; a false hit costs time and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.sources.tables import materialize, read_table

PASSAGE = 100  # bytes
ANCHOR = 32  # bytes
PRIME = np.uint64((1 << 31) - 1)
BASES = (1_234_567_891, 987_654_321)
MORE_BASES = (1_618_033_988, 1_414_213_562)  # where no bytes are at hand to confirm equal hashes
#: Factors and byte values of the hash that picks anchors: arithmetic modulo
#: 2**64 is quicker than modulo a prime, and good enough to choose by.
BYTE_HASHES = np.random.RandomState(1).randint(0, np.iinfo(np.uint64).max, 256, np.uint64)
HALF_FACTORS = np.random.RandomState(2).randint(0, np.iinfo(np.uint64).max, ANCHOR.bit_length() - 1, np.uint64) | np.uint64(3)
JOINED_BYTES = 50_000  # of texts that are hashed as one string, for speed
FILTER_BLOCKS = 1 << 20  # of 64 bits: 8 MB in every task
CROWD = 20_000  # most segments with one anchor that one task sorts
SLICE_BYTES = 500_000  # of segments that a task gathers before it sorts
SLICE_ROWS = 2_000  # segments sorted at once, unless one anchor has more
CUT_ROWS = 200  # texts shortened at once
_powers: dict[int, np.ndarray] = {}


def _fold(x: np.ndarray) -> np.ndarray:
    """Numbers below 2**62 modulo the prime."""
    for _ in range(2):
        x = (x & PRIME) + (x >> np.uint64(31))
    return np.where(x >= PRIME, x - PRIME, x)


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first powers of a base, at least ``n`` of them."""
    known = _powers.get(base, np.ones(1, np.uint64))
    while len(known) < n:
        known = np.concatenate([known, _fold(known * np.uint64(pow(base, len(known), int(PRIME))))])
    _powers[base] = known
    return known


class PrefixHashes:
    """Hashes of all stretches of a byte string, 31 bits for each base."""

    def __init__(self, data: np.ndarray, bases: tuple[int, int] = BASES):
        numbers = data.astype(np.uint64) + np.uint64(1)
        self.sums = [
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(_fold(numbers * _powers_of(b, len(data))[: len(data)]))])
            for b in bases
        ]
        self.inverse = [_powers_of(pow(b, -1, int(PRIME)), len(data) + 1) for b in bases]

    def short(self, start: np.ndarray | slice, end: np.ndarray | slice, which: int = 0) -> np.ndarray:
        sums = self.sums[which]
        return _fold(_fold(sums[end] - sums[start]) * self.inverse[which][: len(sums)][start])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.short(start, end) << np.uint64(31) | self.short(start, end, 1)).astype(np.int64)


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of every string of ``ANCHOR`` bytes, each from two of half the length."""
    hashes = BYTE_HASHES[data]
    for i in range(ANCHOR.bit_length() - 1):
        half = 1 << i
        hashes = hashes[:-half] * HALF_FACTORS[i] + hashes[half:]
    return hashes


class Segments:
    """The segments of several texts, which are hashed as one string: each
    one's text, the hash of its anchor, and the first and last start of a
    stretch, as places in that string."""

    def __init__(self, texts: list[bytes]):
        self.data = data = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum([len(t) for t in texts])
        self.begins = np.append(0, ends[:-1])
        self.text = self.anchor = self.first = self.last = np.zeros(0, np.int64)
        if len(data) < PASSAGE:
            return
        hashes = _anchor_hashes(data)
        n, width = len(hashes), PASSAGE - ANCHOR + 1
        # Hash above, place below: the minimum is the leftmost smallest hash.
        ranked = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
        ranked[:n] = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(n, dtype=np.uint64)
        blocks = ranked.reshape(-1, width)
        to_left = np.minimum.accumulate(blocks, axis=1).reshape(-1)
        to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
        at = (np.minimum(to_right[: n - width + 1], to_left[width - 1 : n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        for end in ends.tolist():  # no stretch reaches into the next text
            at[max(0, end - PASSAGE + 1) : end] = -1
        cut = np.flatnonzero(np.diff(at)) + 1
        first, last = np.append(0, cut), np.append(cut, len(at)) - 1
        inside = at[first] >= 0
        self.first, self.last = first[inside], last[inside]
        self.anchor = hashes[at[self.first]].view(np.int64)
        self.text = np.searchsorted(ends, self.first, side="right")

    def keep(self, wanted: np.ndarray) -> None:
        for name in ("text", "anchor", "first", "last"):
            setattr(self, name, getattr(self, name)[wanted])

    def place(self) -> np.ndarray:
        """The first start of a stretch, counted in its own text."""
        return self.first - self.begins[self.text]


def _occurrence(anchor, first, seed):
    """A number for one segment of one document, from columns or from arrays."""
    xor = Column.bitwiseXOR if isinstance(anchor, Column) else np.bitwise_xor
    return xor(xor(anchor, first * 16_777_216), seed)


def _filter_bits(key: Column) -> tuple[Column, Column]:
    """The block of a hash in a Bloom filter, and the bits it sets there."""
    bits = F.lit(0).cast("long")
    for shift in (20, 26, 32, 38):
        place = F.shiftright(key, shift).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return key.bitwiseAND(F.lit(FILTER_BLOCKS - 1)), bits


def _filled_blocks(keys: DataFrame, key: Column) -> DataFrame:
    """The blocks (block, bits) of a Bloom filter of hashes: at most
    ``FILTER_BLOCKS`` rows, however many hashes there are."""
    block, bits = _filter_bits(key)
    return keys.select(block.alias("block"), bits.alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("bits"))


def _filter(keys: DataFrame, key: str) -> np.ndarray:
    """A blocked Bloom filter of a column of hashes."""
    rows = _filled_blocks(keys, F.col(key)).toArrow()
    bloom = np.zeros(FILTER_BLOCKS, np.int64)
    bloom[rows["block"].to_numpy()] = rows["bits"].to_numpy()
    return bloom


def _in_filter(keys: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    blocks, hit = bloom[keys & (FILTER_BLOCKS - 1)], np.ones(len(keys), bool)
    for shift in (20, 26, 32, 38):
        hit &= (blocks >> (keys >> shift & 63) & 1).astype(bool)
    return hit


def _among(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which keys stand in a sorted array."""
    if not len(ordered):
        return np.zeros(len(keys), bool)
    return ordered[np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)] == keys


def _joined(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about ``JOINED_BYTES`` in all, and the number of the first."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > JOINED_BYTES:
            yield begin, texts[begin:i]
            begin, size = i, 0
        size += len(text)
    yield begin, texts[begin:]


def _per_text(docs: DataFrame, schema: str, rows: Callable[[list[bytes], np.ndarray], tuple], at_once: int = 500) -> DataFrame:
    """Rows made from texts and their seeds, at most ``at_once`` texts at a time.
    ``rows`` returns the number of each row's text, then the columns.
    ``schema`` begins with the columns id and seed if they are wanted."""
    with_id = schema.startswith("id ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), at_once):
                part = batch.slice(start, at_once)
                texts, seeds, made = [(t or "").encode() for t in part["text"].to_pylist()], part["seed"].to_numpy(), []
                for begin, some in _joined(texts):
                    owner, *columns = rows(some, seeds[begin : begin + len(some)])
                    made.append((owner + begin, *columns))
                owner, *columns = (
                    pa.array(chain(*c), pa.binary()) if isinstance(c[0], list) else pa.array(np.concatenate(c)) for c in zip(*made)
                )
                if with_id:
                    columns = [part["id"].take(owner), part["seed"].take(owner), *columns]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = [field.split()[0] for field in schema.split(", ")]
    return docs.mapInArrow(run, schema)


def _later_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of stretches that repeat an earlier one, from segments that come
    sorted by anchor and place."""
    held: list[pa.Table] = []
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        if sum(t.nbytes for t in held) < SLICE_BYTES:
            continue
        table = pa.concat_tables(held).combine_chunks()
        anchor = table["anchor"].to_numpy()
        open_from = len(table) - int(np.argmax(anchor[::-1] != anchor[-1]) or len(table))
        # The last anchor may go on in the next batch.
        yield from _whole_groups(table.slice(0, open_from))
        held = [table.slice(open_from)]
    if held:
        yield from _whole_groups(pa.concat_tables(held).combine_chunks())


def _whole_groups(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Sort a few thousand segments at a time, never parting those of an anchor."""
    ends = np.append(np.flatnonzero(np.diff(table["anchor"].to_numpy())) + 1, len(table))
    start = 0
    for end, following in zip(ends, np.append(ends[1:], len(table) + SLICE_ROWS)):
        if following - start > SLICE_ROWS:
            yield from _sorted_suffixes(table.slice(start, end - start))
            start = end


def _sorted_suffixes(table: pa.Table) -> Iterator[pa.RecordBatch]:
    if not len(table):
        return
    # Exact repeats of a row are one document: each segment counts once.
    texts = table["string"].to_pylist()
    place = list(zip(table["seed"].to_pylist(), table["first"].to_pylist(), texts))
    new = [i == 0 or place[i] != place[i - 1] for i in range(len(place))]
    table, texts = table.filter(pa.array(new)), [t for t, keep in zip(texts, new) if keep]
    first = table["first"].to_numpy()
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    counts = sizes - PASSAGE + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.repeat(np.cumsum(sizes) - sizes, counts) + inside
    key = PrefixHashes(data).of(start, start + PASSAGE)
    order = np.argsort(key, kind="stable")  # a merge sort: equal suffixes stay in the order of their places
    above, below = order[:-1], order[1:]
    equal = np.flatnonzero(key[above] == key[below])
    stretches = np.lib.stride_tricks.sliding_window_view(data, PASSAGE)
    same = np.zeros(len(equal), bool)
    for i in range(0, len(equal), 20_000):
        part = equal[i : i + 20_000]
        same[i : i + 20_000] = (stretches[start[above[part]]] == stretches[start[below[part]]]).all(axis=1)
    later = np.sort(below[equal[same]])
    if not len(later):
        return
    owner, place = owner[later], first[owner[later]] + inside[later]
    cut = np.flatnonzero((np.diff(owner) != 0) | (np.diff(place) != 1)) + 1
    begin, end = np.append(0, cut), np.append(cut, len(later)) - 1
    rows = pa.array(owner[begin])
    columns = [table["id"].take(rows), table["seed"].take(rows), pa.array(place[begin]), pa.array(place[end])]
    yield from pa.table(columns, ["id", "seed", "first", "last"]).to_batches()


def _without_earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of stretches that are left of each document's segments without
    the stretches that are the earliest of their kind."""
    for batch in batches:
        owner, begin, end = [], [], []
        for i, lists in enumerate(zip(batch["first"], batch["last"], batch["earliest"])):
            first, last, earliest = (x.values.to_numpy(zero_copy_only=False) for x in lists)
            edges = np.zeros(last.max() + 2, np.int32)
            np.add.at(edges, first[~earliest], 1)
            np.add.at(edges, last[~earliest] + 1, -1)
            later = np.cumsum(edges) > 0
            later[first[earliest]] = False
            change = np.flatnonzero(np.diff(later, prepend=False))
            begin.append(change[::2])
            end.append(change[1::2] - 1)
            owner.append(np.full(len(begin[-1]), i))
        if owner:
            rows = pa.array(np.concatenate(owner))
            columns = [batch["id"].take(rows), batch["seed"].take(rows), pa.array(np.concatenate(begin)), pa.array(np.concatenate(end))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "seed", "first", "last"])


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Starts of the stretches that occurred before, as ranges (id, seed,
    first, last), for documents (id, seed, text)."""
    spark, id_type = docs.sparkSession, docs.schema["id"].dataType.simpleString()

    def anchors_of(texts: list[bytes], seeds: np.ndarray) -> tuple:
        found = Segments(texts)
        return found.text, found.anchor

    anchors = _per_text(docs, "anchor long", anchors_of)
    twice = spark.sparkContext.broadcast(_filter(anchors.groupBy("anchor").count().where("count > 1"), "anchor"))

    def shared(texts: list[bytes], seeds: np.ndarray) -> tuple:
        found = Segments(texts)
        found.keep(_in_filter(found.anchor, twice.value))
        size = found.last - found.first
        whole = PrefixHashes(found.data).of(found.first, found.last + PASSAGE) if len(size) else size
        return found.text, found.anchor, whole, found.place(), found.place() + size

    head = f"id {id_type}, seed long, anchor long, "
    found = materialize(_per_text(docs, head + "whole long, first long, last long", shared), "segments")
    place = F.struct(F.isnull("id").alias("no_id"), "id", "seed", "first", "last")
    crowds = found.groupBy("anchor").agg(F.min("whole").alias("a"), F.max("whole").alias("b"), F.count("*").alias("n"))
    earliest = found.groupBy("anchor", "whole").agg(F.min(place).alias("earliest"), F.count("*").alias("copies"))
    known = materialize(
        earliest.join(crowds.where("a <> b").select("anchor", "n"), "anchor", "left").where("copies > 1 or n is not null"),
        "repeated_segments",
    )
    again = known.where("copies > 1").select("anchor", "whole", "earliest")
    whole_ones = found.join(again, ["anchor", "whole"]).where(place != F.col("earliest")).select("id", "seed", "first", "last")

    contested = known.where("n is not null").select(
        _occurrence(F.col("anchor"), F.col("earliest.first"), F.col("earliest.seed")).alias("occurrence")
    )
    wanted = spark.sparkContext.broadcast(_filter(contested, "occurrence"))
    holders = known.where("n is not null").select(F.col("earliest.seed").alias("seed"))
    holding = spark.sparkContext.broadcast(_filter(holders, "seed"))

    crowds = known.where(F.col("n") > CROWD)
    crowded = np.sort(crowds.select("anchor").distinct().toArrow()["anchor"].to_numpy())
    apart = spark.sparkContext.broadcast(crowded)

    def in_question(texts: list[bytes], seeds: np.ndarray, in_crowd: bool) -> Segments:
        holds = _in_filter(seeds, holding.value)
        found = Segments([t if h else b"" for t, h in zip(texts, holds.tolist())])
        hit = _in_filter(_occurrence(found.anchor, found.place(), seeds[found.text]), wanted.value)
        found.keep(hit & (_among(found.anchor, apart.value) == in_crowd))
        return found

    def strings(texts: list[bytes], seeds: np.ndarray) -> tuple:
        found = in_question(texts, seeds, False)
        data, ends = found.data.tobytes(), found.last + PASSAGE
        return found.text, found.anchor, found.place(), [data[a:b] for a, b in zip(found.first.tolist(), ends.tolist())]

    def suffixes(texts: list[bytes], seeds: np.ndarray) -> tuple:
        found = in_question(texts, seeds, True)
        if not len(found.first):
            return (found.first,) * 4
        sizes = found.last - found.first + 1
        start = np.repeat(found.first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        text = np.repeat(found.text, sizes)
        hashes = [PrefixHashes(found.data, b).of(start, start + PASSAGE) for b in (BASES, MORE_BASES)]
        return text, start - found.begins[text], *hashes

    to_sort = (
        _per_text(docs, head + "first long, string binary", strings)
        .repartition("anchor")
        .sortWithinPartitions("anchor", F.isnull("id"), "id", "seed", "first")
    )
    ranges = f"id {id_type}, seed long, first long, last long"
    found_ranges = whole_ones.unionByName(to_sort.mapInArrow(_later_suffixes, ranges))
    if not len(crowded):
        return found_ranges
    start = F.struct(F.isnull("id").alias("no_id"), "id", "seed", "start")
    hashed = _per_text(docs, f"id {id_type}, seed long, start long, hash long, more long", suffixes, at_once=50)
    earliest_ones = hashed.groupBy("hash", "more").agg(F.min(start).alias("e")).select(
        "e.id", "e.seed", F.col("e.start").alias("first"), F.col("e.start").alias("last"), F.lit(True).alias("earliest")
    )
    # Joined by document, not by hash: a stretch that all documents share is no large group here.
    by_document = (
        crowds.select("earliest.id", "earliest.seed", "earliest.first", "earliest.last", F.lit(False).alias("earliest"))
        .unionByName(earliest_ones)
        .groupBy("id", "seed")
        .agg(*[F.collect_list(c).alias(c) for c in ("first", "last", "earliest")])
    )
    return found_ranges.unionByName(by_document.mapInArrow(_without_earliest, ranges))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the ranges of stretches out of texts, a few texts at a time."""
    for batch in batches:
        for start in range(0, len(batch), CUT_ROWS):
            part, made = batch.slice(start, CUT_ROWS), []
            for text, starts, ends in zip(part["text"], part["first"], part["last"]):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int32)
                if starts.is_valid:
                    np.add.at(edges, starts.values.to_numpy(), 1)
                    np.add.at(edges, ends.values.to_numpy() + PASSAGE, -1)
                gone = np.cumsum(edges) > 0  # the last edge is past the text and never gone
                spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                made.append((len(data), int(gone.sum()), spans, data[~gone[:-1]].tobytes()))
            columns = [part["id"], *map(pa.array, zip(*made))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte inside a stretch of 100 bytes that also starts
    earlier: in a document with a smaller id, or further up in the same one.

    Returns the id column, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken
    removed runs) and ``kept`` (the remaining bytes).  Stretches may overlap
    and are judged on the given texts.  NULL counts as an empty text; NULL ids
    come last.  Exact repeats of a row, id included, are one document.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("seed"), F.col(text_col).alias("text"))
    ranges = repeated_ranges(rows).groupBy("id", "seed").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))
    ranges = materialize(ranges, "repeated_ranges")
    # Only texts that may lose something are shuffled to their ranges.
    document = F.xxhash64("id", "seed")
    block, bits = _filter_bits(document)
    touched = F.broadcast(_filled_blocks(ranges, document))
    marked = rows.join(touched, block == touched["block"], "left").select(
        rows["*"], F.coalesce(touched["bits"].bitwiseAND(bits) == bits, F.lit(False)).alias("touched")
    )
    some = marked.where("touched")
    same = (some["seed"] == ranges["seed"]) & some["id"].eqNullSafe(ranges["id"])
    cut = some.join(ranges, same, "left").select(some["id"], "text", "first", "last").mapInArrow(
        _cut, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    raw, none = F.coalesce("text", F.lit("")).cast("binary"), F.lit(0).cast("long")
    whole = marked.where("not touched").select(
        "id", F.length(raw).cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), raw.alias("kept")
    )
    return cut.unionByName(whole).withColumnRenamed("id", id_col)


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What repeated passages take from every document, with a digest of the rest."""
    cut = drop_repeated_passages(read_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
