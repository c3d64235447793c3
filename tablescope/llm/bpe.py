"""Byte-level BPE: texts to token ids and back, with DuckDB inside the tasks.

Spark partitions the texts; each task hands its words to an in-memory DuckDB.
There a recursive query holds one row per word and token position, joins
neighbouring tokens with the merge table and contracts each word's pair of
lowest rank, from the left, until no pair can be merged.  Decoding joins the
ids with the vocabulary and concatenates the pieces in order.

Token ids travel as binary: unsigned 32-bit integers, little-endian.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Words are cut out by this pattern and encoded one by one.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
SLICE_BYTES = 2_000_000  # of text that is worked on at once
KNOWN_WORDS = 400_000  # encoded words that a task remembers, beside as many from before
WORDS_AT_ONCE = 10_000  # words that one query encodes; it holds the rows of all their steps

LONG_WORD = 100  # bytes

#: Contracts the leftmost pair of lowest rank of each word in every step.  A
#: token ends where its word's next one begins; ``turn`` holds a pair's rank and
#: both places, so its minimum names the pair to contract.
ENCODE_SQL = """
WITH RECURSIVE tokens(word, pos, stop, id, done) AS (
    SELECT word, pos, pos + 1, id, false FROM letters
    UNION ALL
    (
        WITH live AS MATERIALIZED (
            SELECT word, pos, stop, id FROM tokens WHERE NOT done
        ), pairs AS MATERIALIZED (
            SELECT a.word, a.pos, b.pos AS taken, b.stop, m.id, m.id::BIGINT * 1000000 + a.pos * 1000 + b.pos AS turn
            FROM live a
            JOIN live b ON a.word = b.word AND a.stop = b.pos
            JOIN merges m ON a.id = m.first_id AND b.id = m.second_id
        ), best AS MATERIALIZED (
            SELECT word, min(turn) AS turn FROM pairs GROUP BY word
        )
        SELECT word, pos, stop, id, turn IS NULL FROM live LEFT JOIN best USING (word)
        WHERE turn IS NULL OR pos NOT IN (turn % 1000, turn // 1000 % 1000)
        UNION ALL
        SELECT word, pos, stop, id, false FROM pairs JOIN best USING (word, turn)
    )
)
SELECT word, id FROM tokens WHERE done ORDER BY word, pos
"""

#: One step for long words: contracts all pairs of the word's lowest rank.
#: This equals one pair after another in a trained vocabulary, where every token
#: comes from parts of lower rank: if the merged token and a neighbour spelled a
#: token of lower rank, its own parts would have met in an earlier step.
#: A recursive query would hold the rows of all steps, which for a very long
#: word are too many.
LONG_STEP_SQL = """
WITH neighbours AS (
    SELECT word, pos, id, lead(id) OVER by_place AS next_id, row_number() OVER by_place AS place
    FROM given WINDOW by_place AS (PARTITION BY word ORDER BY pos)
), ranked AS (
    SELECT n.*, m.id AS merged, min(m.id) OVER (PARTITION BY word) AS best
    FROM neighbours n LEFT JOIN merges m ON n.id = m.first_id AND n.next_id = m.second_id
), runs AS (  -- in a row of equal pairs such as a a a a, every other one is contracted
    SELECT *, best IS NOT NULL AND merged IS NOT DISTINCT FROM best
        AND (place - coalesce(max(place) FILTER (merged IS DISTINCT FROM best) OVER by_place, 0)) % 2 = 1 AS joins
    FROM ranked WINDOW by_place AS (PARTITION BY word ORDER BY pos)
), marked AS (
    SELECT *, coalesce(lag(joins) OVER (PARTITION BY word ORDER BY pos), false) AS taken FROM runs
)
SELECT word, pos, CASE WHEN joins THEN best ELSE id END AS id, best IS NULL AS done FROM marked WHERE NOT taken
"""

DECODE_SQL = """
SELECT text, string_agg(piece, '' ORDER BY pos) AS pieces
FROM ids JOIN vocabulary USING (id) GROUP BY text
"""


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 and rank on each line), by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


class Database:
    """An in-memory DuckDB of one task."""

    def __init__(self):
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})

    def _table(self, name: str, **columns) -> None:
        view = pa.table({k: pa.array(v) for k, v in columns.items()})
        self.db.register("given", view)
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")


class Encoder(Database):
    def __init__(self, tokens: Sequence[bytes]):
        super().__init__()
        self.rank = {token: i for i, token in enumerate(tokens)}
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}  # what was known when it became too much
        pairs = [
            (self.rank[t[:i]], self.rank[t[i:]], rank)
            for rank, t in enumerate(tokens)
            for i in range(1, len(t))
            if t[:i] in self.rank and t[i:] in self.rank
        ]
        first, second, merged = np.array(pairs or [(-1, -1, -1)], np.int32).T
        self._table("merges", first_id=first, second_id=second, id=merged)
        self.byte_ids = np.array([self.rank[bytes([b])] for b in range(256)], np.int32)

    def _learn(self, words: list[str]) -> None:
        """Encode words and remember their ids."""
        raw = [w.encode() for w in words]
        short, long = [], []
        for word, spelled in zip(words, raw):
            if spelled in self.rank:  # a word that is a token stays whole
                self.known[word] = self.rank[spelled].to_bytes(4, "little")
            else:
                (short if len(spelled) < LONG_WORD else long).append((word, spelled))
        for at in range(0, len(short), WORDS_AT_ONCE):
            self._merge(short[at : at + WORDS_AT_ONCE], self._merge_short)
        self._merge(long, self._merge_long)

    def _merge_short(self, letters: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        self._table("letters", **letters)
        return self.db.execute(ENCODE_SQL).fetchnumpy()

    def _merge_long(self, tokens: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        finished = []
        while len(tokens["word"]):
            self.db.register("given", pa.table(tokens))
            found = {name: np.asarray(column) for name, column in self.db.execute(LONG_STEP_SQL).fetchnumpy().items()}
            self.db.unregister("given")
            done = found.pop("done").astype(bool)
            finished.append({name: column[done] for name, column in found.items()})
            tokens = {name: column[~done] for name, column in found.items()}
        whole = {name: np.concatenate([part[name] for part in finished]) for name in tokens}
        order = np.lexsort((whole["pos"], whole["word"]))
        return {name: column[order] for name, column in whole.items()}

    def _merge(self, open_words: list[tuple[str, bytes]], merged: Callable[[dict], dict]) -> None:
        if not open_words:
            return
        sizes = np.array([len(spelled) for _, spelled in open_words])
        ends = np.cumsum(sizes)
        letters = np.frombuffer(b"".join(spelled for _, spelled in open_words), np.uint8)
        owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        place = np.arange(len(letters)) - np.repeat(ends - sizes, sizes)
        found = merged({"word": owner, "pos": place.astype(np.int32), "id": self.byte_ids[letters]})
        ids = found["id"].astype("<u4").tobytes()
        stops = np.searchsorted(found["word"], np.arange(len(sizes)), side="right") * 4
        start = 0
        for (word, _), stop in zip(open_words, stops.tolist()):
            self.known[word] = ids[start:stop]
            start = stop

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = regex.compile(WORD).findall
        split = [cut(t) for t in texts]
        wanted = {w for words in split for w in words}
        if len(self.known.keys() | wanted) > KNOWN_WORDS:
            self.known, self.earlier = {}, self.known
        new = wanted - self.known.keys()
        again = new & self.earlier.keys()
        self.known.update((w, self.earlier[w]) for w in again)
        self._learn(sorted(new - again))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


class Decoder(Database):
    def __init__(self, tokens: Sequence[bytes]):
        super().__init__()
        self._table("vocabulary", id=np.arange(len(tokens), dtype=np.int32), piece=[t.hex() for t in tokens])

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        sizes = np.array([len(e) // 4 for e in encoded])
        if not sizes.sum():
            return [b""] * len(encoded)
        ids = np.frombuffer(b"".join(encoded), "<u4").astype(np.int32)
        owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self._table("ids", text=owner, pos=np.arange(len(ids)), id=ids)
        texts = [b""] * len(encoded)
        for text, pieces in self.db.execute(DECODE_SQL).fetchall():
            texts[text] = bytes.fromhex(pieces)
        return texts


def _slices(values: list, limit: int) -> Iterator[list]:
    """Consecutive values of about ``limit`` in total length; a longer one stands alone."""
    part, size = [], 0
    for value in values:
        if part and size + len(value) > limit:
            yield part
            part, size = [], 0
        part.append(value)
        size += len(value)
    if part:
        yield part


@lru_cache(maxsize=1)
def _coders(tokens: tuple[bytes, ...]) -> tuple[Encoder, Decoder]:
    """The encoder and decoder of this Python process.  Tasks that it runs one
    after another share them, so that common words are encoded once."""
    return Encoder(tokens), Decoder(tokens)


def tokenize(docs: DataFrame, tokens: list[bytes], text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` (binary), ``n_tokens`` and ``decoded`` (the bytes that
    the ids decode to).  A NULL or empty text has no tokens."""

    @F.pandas_udf("ids binary, decoded binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, decoder = _coders(tuple(tokens))
        for batch in batches:
            for part in _slices([t or "" for t in batch], SLICE_BYTES):
                ids = encoder.encode(part)
                yield pd.DataFrame({"ids": ids, "decoded": decoder.decode(ids)})

    return (
        docs.withColumn("token_ids", run(F.col(text_col)))
        .withColumn("decoded", F.col("token_ids.decoded"))
        .withColumn("token_ids", F.col("token_ids.ids"))
        .withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))
    )


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded bytes of
    every document.  ``tokenizer_dir`` defaults to the variable TOKENIZER_DIR."""
    tokens = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return tokenize(read_table(spark, base_dir, "documents").select("doc_id", "text"), tokens).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
