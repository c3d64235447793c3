import random

import corpus_pipeline
from pyspark.sql import functions as F
from rows import ODD, documents, sentence

from tablescope.llm import language


def labelled(spark, n):
    rng = random.Random(3)
    rows = [(sentence(rng, rng.randint(5, 120), tongue), tongue) for _ in range(n) for tongue in ("north", "south")]
    return spark.createDataFrame([*rows, (None, "north"), ("no label", None)], "text string, lang string")


def test_languages_of_unseen_texts(spark):
    model = language.train(labelled(spark, 150))
    rng = random.Random(4)
    tests = [(sentence(rng, 20, t).upper(), t) for t in ("north", "south") for _ in range(40)]
    found = spark.createDataFrame(tests, "text string, lang string").select("lang", language.language_of(model, F.col("text")).alias("f"))
    rows = found.select("lang", "f.*").toDF("lang", "found", "score").collect()
    assert sum(r["lang"] == r["found"] for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)
    odd = documents(spark, ODD).select("text", language.language_of(model, F.col("text"))["lang"].alias("found")).collect()
    for text, found in odd:
        assert (found == "und") == (not any(c.isalpha() for c in text or ""))


def test_no_labelled_text(spark):
    docs = documents(spark, ["some words", None]).withColumn("lang", F.lit(None).cast("string"))
    for labels in (docs, docs.where("false")):
        model = language.train(labels)
        found = docs.select(language.language_of(model, F.col("text")).alias("f")).select("f.*").collect()
        assert [tuple(r) for r in found] == [("und", 0.0)] * 2
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert [r["text"] for r in kept.collect()] == ["some words"]


def test_held_out_third_matches_crc32(spark):
    import zlib

    rows = spark.range(50).select("id", language.held_out("id").alias("held")).collect()
    assert [r["held"] for r in rows] == [zlib.crc32(str(r["id"]).encode()) % 3 == 1 for r in rows]
