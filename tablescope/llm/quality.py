"""Quality rules as a short-circuit cascade of column expressions.

Each rule's cost (seconds a document) and selectivity (share of documents it
rejects) are measured on a sample.  The rules are then chained by rejections
per cost, so that most bad documents fail a cheap rule and the dear ones see
few documents.  The order only affects the time, never which documents pass.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.sources.tables import materialize, read_table

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 2000  # documents on which the rules are timed
TIMINGS = 2  # runs per rule; the fastest counts
TIMES = 5  # evaluations of a rule on each document in one run
#: Rejects nothing but reads what the rules read; its time is that of a bare job.
IDLE = "text = '' and n_words + word_chars + n_symbols + n_dup_lines < 0"


def words_of(text: Column) -> Column:
    """Words between spaces and the control characters 9 to 13; none for NULL."""
    trimmed = F.trim(text, F.lit(SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[ \t-\r]+")).otherwise(F.array().cast("array<string>"))


def word_chars(text: Column) -> Column:
    return F.coalesce(F.length(F.translate(text, SPACE, "")), F.lit(0)).cast("long")


def symbols(text: Column) -> Column:
    return F.coalesce(F.length(text) - F.length(F.translate(text, SYMBOLS, "")), F.lit(0)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return F.transform(F.array(lines), lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))[0]


def _window_hash(words: list[Column]) -> Column:
    return F.xxhash64(*words)


def repeated_words(words: Column, window: int = 3) -> Column:
    """Words inside a window of ``window`` words that the text has twice or more.

    Each window becomes one number: its hash in the upper bits, its place in
    as many lower bits as the text needs.  After sorting, equal windows are
    neighbours.  Windows that share their hash are then sorted by their words,
    so that hashes never decide.
    """

    def shift(value: Column, bits: Column) -> Column:
        return F.call_function("shiftleft", value, bits)

    def count(x: Column) -> Column:
        words, bits = x["words"], x["bits"]
        places = shift(F.lit(1).cast("long"), bits) - 1
        keys = F.transform(
            F.sequence(F.lit(0), F.size(words) - window),
            lambda i: shift(_window_hash([F.get(words, i + k) for k in range(window)]), bits).bitwiseOR(i.cast("long")),
        )

        def twins(ordered: Column, same: Callable[[Column, Column], Column]) -> Column:
            """Members of a sorted array that equal a neighbour."""
            last = F.size(ordered) - 1
            return F.filter(
                ordered,
                lambda x, i: ((i > 0) & same(x, F.get(ordered, F.greatest(i - 1, F.lit(0)))))
                | ((i < last) & same(x, F.get(ordered, F.least(i + 1, last)))),
            )

        def spelled(key: Column) -> Column:
            place = key.bitwiseAND(places).cast("int")
            return F.struct(F.array(*[F.get(words, place + k) for k in range(window)]).alias("window"), place.alias("place"))

        def covered(ordered: Column) -> Column:
            starts = F.transform(twins(ordered, lambda a, b: a["window"] == b["window"]), lambda x: x["place"])
            return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda s: F.sequence(s, s + window - 1)))))

        def likely(ordered: Column) -> Column:
            found = twins(ordered, lambda a, b: F.call_function("shiftright", a.bitwiseXOR(b), bits) == 0)
            return F.transform(F.array(F.sort_array(F.transform(found, spelled))), covered)[0]

        return F.transform(F.array(F.sort_array(keys)), likely)[0].cast("long")

    bits = F.length(F.bin(F.size(words).cast("long")))
    bound = F.array(F.struct(words.alias("words"), bits.alias("bits")))
    return F.when(F.size(words) > window, F.transform(bound, count)[0]).otherwise(F.lit(0).cast("long"))


#: Rejections over the measures ``n_words``, ``word_chars``, ``n_symbols`` and
#: ``n_dup_lines``, or over the text itself.  They name plain junk only.
RULES: dict[str, str] = {
    "few letters": "length(regexp_replace(text, '[^\\\\p{L}]+', '')) < 0.4 * word_chars",
    "many symbols": "n_symbols > 0.25 * n_words",
    "mostly capitals": "length(regexp_replace(text, '[^\\\\p{Lu}]+', '')) > 0.6 * word_chars",
    "mean word length": "word_chars < 2 * n_words or word_chars > 25 * n_words",
    "repeated lines": "n_dup_lines > 0.5 * size(split(text, '\n'))",
    "unfinished lines": "size(regexp_extract_all(text, '(\\\\.\\\\.\\\\.|…)[ \\\\t]*(\n|$)', 0)) > 0.3 * size(split(text, '\n'))",
}


def order_rules(docs: DataFrame, rules: dict[str, str], text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules' names by rejections per second, the best first.

    About ``sample_rows`` documents are drawn and measured once; each rule
    then runs on them by itself, several times over.  The time that a job takes
    without any rule does not count."""
    total = docs.count()
    if not total:
        return list(rules)
    drawn = docs.select(F.col(text_col).alias("text")).sample(min(1.0, sample_rows / total), seed=1)
    sample = materialize(measure(drawn), "quality_sample")
    repeated = sample.withColumn("_again", F.explode(F.sequence(F.lit(1), F.lit(TIMES))))

    def run(rule: str) -> tuple[int, float]:
        seconds = []
        for _ in range(TIMINGS):
            began = time.perf_counter()
            rejected = repeated.agg(F.count_if(F.expr(rule))).first()[0]
            seconds.append(time.perf_counter() - began)
        return rejected, min(seconds)

    idle = run(IDLE)[1]
    measured = {name: run(rule) for name, rule in rules.items()}
    worth = {name: rejected / max(seconds - idle, 0.001) for name, (rejected, seconds) in measured.items()}
    return sorted(rules, key=lambda name: -worth[name])


def cascade(rules: dict[str, str], order: list[str]) -> Column:
    """True for documents that no rule rejects; a later rule is evaluated only
    where the earlier ones did not reject.  Needs the columns that the rules
    name: ``text`` and the measures."""
    verdict = F.when(F.expr(rules[order[0]]), False)
    for name in order[1:]:
        verdict = verdict.when(F.expr(rules[name]), False)
    return verdict.otherwise(True)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures of a text that the rules and reports use; all are 0
    for NULL and for texts without words."""
    text = F.col(text_col)
    return (
        docs.withColumn("_words", words_of(text))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", word_chars(text))
        .withColumn("n_symbols", symbols(text))
        .withColumn("n_dup_lines", repeated_lines(text))
        .withColumn("n_repeat_words", repeated_words(F.col("_words")))
        .drop("_words")
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document and whether it is kept."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    measured = measure(docs)
    order = order_rules(docs, RULES)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(F.col("base_failed"), False).otherwise(cascade(RULES, order)).alias("kept"),
    )
