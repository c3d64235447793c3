"""The corpus pipeline over a few documents made up for the test."""

import os
import random

import corpus_pipeline
import pytest
from rows import sentence


def test_run_keeps_each_clean_text_once(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(11)
    texts = [(sentence(rng, 60, tongue), tongue) for _ in range(120) for tongue in ("north", "south")]
    leaked = sentence(rng, 14)
    shared = "\n".join(sentence(rng, 6) for _ in range(4))
    odd = {
        500: (None, "north"),
        501: ("12 + 30 = 42 !", "north"),
        502: (texts[0][0], "north"),  # a copy
        503: (sentence(rng, 30) + " " + leaked + " " + sentence(rng, 30), "north"),
        504: (sentence(rng, 40, "south"), None),
        505: (shared + "\n" + sentence(rng, 50), "north"),
        506: (sentence(rng, 50) + "\n" + shared, "north"),
    }
    rows = [*((i, *t) for i, t in enumerate(texts)), *((i, *t) for i, t in odd.items())]
    docs = [(i, text, lang, "src", len(text or "")) for i, text, lang in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("b1", leaked)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(240), 504, 505, 506}
    assert found[504]["lang"] == "south" and all(r["intact"] for r in found.values())
    assert found[506]["n_tokens"] < found[505]["n_tokens"]


def test_mixed_languages_are_dropped(spark, monkeypatch):
    rng = random.Random(12)
    texts = [(sentence(rng, 60, tongue), tongue) for _ in range(120) for tongue in ("north", "south")]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    monkeypatch.setattr(corpus_pipeline, "LEAST_SCORE", 1.01)
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 0
