"""Language identification with a small byte convolutional network.

The network embeds the bytes of the lower-cased text, slides filters of several widths over windows of
fixed length, keeps each filter's maximum per window and feeds the maxima to
a softmax over the languages.  It is trained in numpy on a bounded sample of
labelled text and applied to every window of every text; a document's
probabilities are the mean over its windows, weighted by the bytes in them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.sources.tables import read_table

WINDOW = 256  # bytes per window
WIDTHS = (2, 3, 4)  # bytes seen by one filter
FILTERS = 12  # filters per width
EMBEDDING = 6  # numbers per byte
SAMPLES_PER_LANGUAGE = 1000  # most training texts taken per language
SNIPPET_CHARS = 400  # characters taken from each of them, at a hashed place
CHUNK = 64  # windows scored at once, so that the arrays stay in cache
TEXTS = 200  # texts cut into windows at once
UNDETERMINED = "und"


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-padded windows of all texts, each window's text and byte count."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
    buffer = np.zeros((counts.sum(), WINDOW), np.uint8)
    flat, weights = buffer.reshape(-1), np.full(len(buffer), WINDOW, np.float64)
    ends = np.cumsum(counts)
    for text, end, count in zip(texts, ends, counts):
        start = (end - count) * WINDOW
        flat[start : start + len(text)] = np.frombuffer(text, np.uint8)
        weights[end - 1] = len(text) - (count - 1) * WINDOW
    return buffer, np.repeat(np.arange(len(texts)), counts), np.maximum(weights, 1)


class ByteConvNet:
    """Multi-width byte filters, max pooling and a softmax layer."""

    def __init__(self, labels: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.labels = labels
        span, total = max(WIDTHS), FILTERS * len(WIDTHS)
        # Narrow filters are wide ones whose last positions stay zero.
        self.mask = np.zeros((span * EMBEDDING, total), np.float32)
        for i, width in enumerate(WIDTHS):
            self.mask[: width * EMBEDDING, i * FILTERS : (i + 1) * FILTERS] = 1
        self.weights = {
            "bytes": rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
            "filters": rng.normal(0, 0.3, self.mask.shape).astype(np.float32) * self.mask,
            "shift": np.zeros(total, np.float32),
            "out": rng.normal(0, 0.3, (total, len(labels))).astype(np.float32),
            "bias": np.zeros(len(labels), np.float32),
        }

    def _columns(self, windows: np.ndarray) -> np.ndarray:
        """Every filter position's embedded bytes: (window, place, span * embedding)."""
        x = self.weights["bytes"][windows]
        span, places = max(WIDTHS), WINDOW - max(WIDTHS) + 1
        return np.concatenate([x[:, k : k + places] for k in range(span)], axis=2)

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        w = self.weights
        pooled = np.empty((len(windows), len(w["shift"])), np.float32)
        for i in range(0, len(windows), CHUNK):
            pooled[i : i + CHUNK] = (self._columns(windows[i : i + CHUNK]) @ w["filters"]).max(axis=1)
        return self._softmax(np.tanh(pooled + w["shift"]) @ w["out"] + w["bias"])

    def fit(self, texts: list[bytes], targets: np.ndarray, epochs: int = 10, batch: int = 64, rate: float = 0.01, seed: int = 7):
        """Adam on the cross-entropy of single windows.  Every text is seen
        once per epoch, whole or cut to a random shorter piece, so that the
        network also learns to judge short texts."""
        rng, w = np.random.default_rng(seed), self.weights
        first = {k: np.zeros_like(v) for k, v in w.items()}
        second = {k: np.zeros_like(v) for k, v in w.items()}
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(texts))
            for i in range(0, len(order), batch):
                chosen = order[i : i + batch]
                pieces = []
                for j in chosen:
                    length = WINDOW if rng.random() < 0.6 else int(rng.integers(4, 80))
                    start = int(rng.integers(0, max(1, len(texts[j]) - length + 1)))
                    pieces.append(texts[j][start : start + length])
                step += 1
                for k, g in self._gradients(_windows(pieces)[0], targets[chosen]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                    w[k] -= (rate * (1 - epoch / epochs) * change).astype(np.float32)
        return self

    def _gradients(self, windows: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        w, n = self.weights, len(windows)
        columns = self._columns(windows)
        raw = columns @ w["filters"]
        best = raw.argmax(axis=1)  # the place that gave each filter's maximum
        pooled = np.tanh(np.take_along_axis(raw, best[:, None], 1)[:, 0] + w["shift"])
        error = self._softmax(pooled @ w["out"] + w["bias"])
        error[np.arange(n), targets] -= 1
        error /= n
        down = (error @ w["out"].T) * (1 - pooled * pooled)
        seen = columns[np.arange(n)[:, None], best]  # (window, filter, span * embedding)
        to_bytes = down[:, :, None] * w["filters"].T[None]
        places = best[:, :, None] + np.arange(max(WIDTHS))
        grad_bytes = np.zeros_like(w["bytes"])
        np.add.at(grad_bytes, windows[np.arange(n)[:, None, None], places].reshape(-1), to_bytes.reshape(-1, EMBEDDING))
        return {
            "bytes": grad_bytes,
            "filters": np.einsum("nf,nfc->cf", down, seen) * self.mask,
            "shift": down.sum(axis=0),
            "out": pooled.T @ error,
            "bias": error.sum(axis=0),
        }


def train(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
    per_language: int = SAMPLES_PER_LANGUAGE, snippet_chars: int = SNIPPET_CHARS,
) -> ByteConvNet:
    """Fit the network on at most ``per_language`` different texts of each
    language, of which it sees ``snippet_chars`` characters each.

    The sample is drawn by the hash of the text, so it does not depend on row
    order or partitioning, and a text with many copies counts once.  Rows
    without text or language are ignored; if none is left, the model knows no
    language.  One row per language and the sampled snippets are all that
    reaches the driver.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.lower(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).withColumn("draw", F.xxhash64("text"))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n")).collect()}
    if not counts:
        return ByteConvNet([])
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 1.5 * per_language / n))])
    place = F.pmod(F.xxhash64("draw"), F.greatest(F.length("text") - snippet_chars, F.lit(0)) + 1)
    first = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = (
        rows.where(F.pmod("draw", F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
        .select("lang", "draw", F.substring("text", place.cast("int") + 1, F.lit(snippet_chars)).alias("text"))
        .groupBy("lang", "draw").agg(F.min("text").alias("text"))
        .withColumn("first", first)
        .where(F.col("first") <= per_language)
        .toPandas()
        .sort_values(["lang", "draw"])
    )
    labels = sorted(counts)
    targets = sample["lang"].map({lang: i for i, lang in enumerate(labels)}).to_numpy()
    return ByteConvNet(labels).fit([t.encode() for t in sample["text"]], targets)


def language_of(model: ByteConvNet, text: Column) -> Column:
    """A struct column ``(lang, score)`` for a text column: the most probable
    language and its probability, or ``und`` with score 0 for a NULL text, one
    without letters, or any text if the model knows no language."""

    @F.pandas_udf("lang string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labels = np.array(model.labels, object)
        for batch in batches:
            total = np.zeros((len(batch), len(labels)))
            for i in range(0, len(batch), TEXTS):
                windows, owner, weight = _windows([(t or "").encode() for t in batch.iloc[i : i + TEXTS]])
                np.add.at(total, owner + i, model.probabilities(windows) * weight[:, None])
            total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-12)
            yield pd.DataFrame({"lang": labels[total.argmax(axis=1)], "score": total.max(axis=1).clip(0, 1)})

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.labels:
        return nothing
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), judge(F.lower(text))).otherwise(nothing)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents that is kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside
    the held-out third."""
    docs = read_table(spark, base_dir, "documents")
    model = train(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language_of(model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
