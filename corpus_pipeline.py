"""Cleaning a web corpus for training, stage by stage.

Each stage takes the documents that the one before it kept and returns those
that it keeps, with the same columns (``doc_id``, ``text``, ``lang``, ``source``
and ``n_chars`` at least); the last returns their tokens.  ``run``
writes every stage's result as Parquet and reads it again, so that a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm import bpe, decontamination, language, lines, simhash
from tablescope.sources.tables import read_table, write_result

LEAST_SCORE = 0.5  # probability that a document's language needs


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: those without letters,
    and mixtures in which none reaches :data:`LEAST_SCORE`.  Documents without
    a language label get the one found.  If no document names its language,
    all that have letters stay as they are."""
    model = language.train(docs)
    if not model.labels:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = docs.withColumn("found", F.explode(F.array(language.language_of(model, F.col("text")))))
    known = judged.where(F.col("found.score") >= LEAST_SCORE)
    return known.withColumn("lang", F.coalesce("lang", "found.lang")).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove passages that stood in an earlier document, and documents of
    which nothing else is left."""
    shortened = lines.drop_repeated_lines(docs)
    left = (F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")
    length = F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return shortened.where(left).withColumn("n_chars", length).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    found = decontamination.find_benchmark(docs, read_table(spark, base_dir, "benchmark"))
    return found.where(F.size("benchmark_hits.hit_words") == 0).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document; ``intact`` says that they decode to its text."""
    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    intact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return bpe.tokenize(docs, tokens).withColumn("intact", intact).select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "intact"
    )


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_passages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = write_result(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
