import random
import re

import pytest
from rows import ODD, documents, sentence

from tablescope.llm import decontamination


def words(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items):
    mine, hit, found = words(text), set(), set()
    for item, passage in items:
        theirs = words(passage)
        windows = {tuple(theirs[i : i + 10]) for i in range(max(1, len(theirs) - 9))} if theirs else set()
        for window in windows:
            for i in range(len(mine) - len(window) + 1):
                if tuple(mine[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= {item} - {None}
    return len(mine), sorted(hit), sorted(found)


@pytest.mark.parametrize("block", [300_000, 60])
def test_hits_match_a_search_of_every_window(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    rng = random.Random(1)
    passages = [sentence(rng, n) for n in (9, 10, 11, 40)]
    items = [("b", passages[0]), ("a", passages[1]), ("a", passages[1]), ("c", passages[2]), ("d", passages[3]), ("e", None), ("f", "?!"), (None, "Éa xyz")]
    texts = [*ODD, *passages, "So: " + passages[3].upper().replace(" ", ", ") + "!", " ".join(passages), passages[3][30:150], "xx éa xyz", "xx Éa xyz"]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for row in decontamination.find_benchmark(documents(spark, texts), benchmark).collect():
        hits = row["benchmark_hits"]
        assert (hits["n_words"], hits["hit_words"], hits["items"]) == expected(row["text"], items)
        marked = [w for a, b in hits["spans"] for w in words(row["text"][a:b])]
        assert marked == [words(row["text"])[i] for i in hits["hit_words"]]


def test_empty_benchmark(spark):
    empty = spark.createDataFrame([], "item_id string, text string")
    rows = decontamination.find_benchmark(documents(spark, ["a b"]), empty).collect()
    assert [(r["benchmark_hits"]["n_words"], r["benchmark_hits"]["items"]) for r in rows] == [(2, [])]
