"""Small documents made up for the tests, with odd ones among them."""

import random

SYLLABLES = {"north": "the an er in on re".split(), "south": "das ein ich und sch ver".split()}


def sentence(rng: random.Random, words: int, tongue: str = "north") -> str:
    return " ".join("".join(rng.choices(SYLLABLES[tongue], k=rng.randint(1, 3))) for _ in range(words))


def documents(spark, texts, **more):
    """A table of the texts with ids from 0 and columns that operators might clash with."""
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, id long")


ODD = [None, "", " \n\t ", "a", "=" * 300, "word " * 400, "日本語 текст é", "\x1c\x85\xa0 z", "A b\nA b\nA b\nA b\nA b"]
