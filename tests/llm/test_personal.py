import random
import re

import numpy as np
from pyspark.sql import functions as F
from rows import ODD, documents

from tablescope.llm import boosting, personal

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)
# Invented addresses and numbers; the card numbers are public test numbers.
TEXTS = [
    "a@b.com_x@y.org z.1@q @@a@b.c@d.e x@y." + "a." * 500 + "b",
    "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4 10.0.0.256",
    "4111 1111 1111 1111-4 4111-1111-1111-1111 4111111111111112",
    "é +1 (234) 555-1234. +1--2 +49.123.4567890 + tel +1 234 567 8901 é@b.de",
    "1" * 3000,
    "a" * 5000 + "@x",
    "q@x.de 10.0.0.1 +1 (234) 555-1234 " * 250,
]


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def expected(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            valid = (True, kind != 1 or max(map(int, m.group().split("."))) <= 255, 12 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15)
            if valid[kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_certain_spans(spark):
    for row in personal.find_personal_data(documents(spark, TEXTS + ODD), {}).collect():
        assert [tuple(s) for s in row["certain"]] == expected(row["text"]) == [tuple(s) for s in row["spans"]]


def test_learned_spans_are_added_and_certain_ones_stay(spark):
    rng = random.Random(3)
    number = lambda: f"({rng.randrange(200, 999)}) {rng.randrange(200, 999)}-{rng.randrange(1000, 9999)}"
    texts = [f"call +1 {number()} or see {rng.randrange(10**6, 10**7)} there" for _ in range(400)]
    selected = personal.learn(documents(spark, texts))
    assert set(selected) == set(personal.KINDS)
    for row in personal.find_personal_data(documents(spark, texts[:5] + TEXTS + ODD), selected).collect():
        assert {tuple(s) for s in row["certain"]} <= {tuple(s) for s in row["spans"]}
        assert [tuple(s) for s in row["certain"]] == expected(row["text"])


def test_national_phone_numbers_are_added(spark):
    # Made-up numbers.
    right = [("write or (555) 123-4567 today", "(555) 123-4567"), ("Tel. 030 1234567, ask", "030 1234567"), ("at 555-123-4567 now", "555-123-4567")]
    wrong = ["on 2024-03-15 we", "order 12345678 came", "token = a3f12345678bc", "ISBN 978-3-16-148410-0", "about 12 345 678 people", "id 4111 1111 1111 1112 x"]
    texts = [text for text, _ in right] + wrong
    for docs in (documents(spark, ODD), documents(spark, ["call +1 (234) 555-1234 now"] * 50)):
        selected = personal.learn(docs)
        assert set(selected) == set(personal.KINDS)
        rows = personal.find_personal_data(documents(spark, texts), selected).orderBy("doc_id").collect()
        found = [[(r["text"][s["start"] : s["end"]], s["kind"]) for s in r["spans"]] for r in rows]
        assert found == [[(number, 3)] for _, number in right] + [[]] * len(wrong)


def test_trees_and_their_sql_agree(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float)
    trees = boosting.fit(x, y)
    odds = boosting.log_odds(trees, x)
    assert ((odds > 0) == y).mean() > 0.97
    table = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "i int, a double, b double, c double")
    rows = table.select("i", F.expr(boosting.to_sql(trees, ["a", "b", "c"])).alias("odds")).collect()
    assert np.allclose([r["odds"] for r in sorted(rows)], odds)
    assert boosting.threshold(np.array([3.0, 2, 2, 1]), np.array([1.0, 1, 0, 1]), 0.9) == 3.0
    assert boosting.threshold(np.array([3.0, 3]), np.array([1.0, 0]), 0.9) is None
