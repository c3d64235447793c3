import itertools
import random
import re

from pyspark.sql import functions as F
from rows import ODD, documents, sentence

from tablescope.llm import quality


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    places = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i : i + 3]), []).append(i)
    covered = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_measures(spark):
    rng = random.Random(2)
    loop = sentence(rng, 7)
    texts = [*ODD, "a a a", "a a a a", f"{loop} x {loop}", "#a |b|\n#a |b|\n\n", *(" ".join(rng.choices("ab", k=12)) for _ in range(20))]
    for row in quality.measure(documents(spark, texts)).collect():
        got = tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert got == expected(row["text"]), row["text"]


def test_windows_with_equal_hashes_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(quality, "_window_hash", lambda words: F.length(words[0]).cast("long"))
    texts = ["a b c d e f", "a b c x a b c y b c x", "a b c d e a b c", *(" ".join("abcd"[i * k % 4] for i in range(9)) for k in range(4))]
    for row in quality.measure(documents(spark, texts)).collect():
        assert row["n_repeat_words"] == expected(row["text"])[4], row["text"]


def test_order_never_changes_the_verdict(spark):
    rng = random.Random(5)
    good = [sentence(rng, 80) for _ in range(10)]
    junk = [" ".join(w + "###" for w in good[0].split()), good[1].upper(), "12 34 " * 60]
    docs = quality.measure(documents(spark, [*good, *junk]))
    names = list(quality.RULES)
    for order in itertools.islice(itertools.permutations(names), 0, 700, 233):
        kept = docs.select("doc_id", quality.cascade(quality.RULES, list(order)).alias("kept")).where("kept")
        assert sorted(r["doc_id"] for r in kept.collect()) == list(range(len(good)))
    assert sorted(quality.order_rules(documents(spark, good + junk), quality.RULES)) == sorted(names)
    assert quality.order_rules(documents(spark, good).where(F.lit(False)), quality.RULES) == names
