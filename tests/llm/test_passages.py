import random

import pytest
from rows import ODD, documents, sentence

from tablescope.llm import passages


def expected(texts):
    seen, found = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found.append((len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return found


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_removed_bytes_match_a_search_of_every_stretch(spark, monkeypatch, crowd):
    monkeypatch.setattr(passages, "CROWD", crowd)
    rng = random.Random(6)
    shared = [sentence(rng, 40) for _ in range(3)]
    texts = [*ODD, "x" * 99, "x" * 100, "x" * 100, "ab" * 200, "b" + "ab" * 90, "é" * 120]
    for _ in range(25):
        part = rng.choice(shared)
        start = rng.randrange(60)
        texts.append(sentence(rng, rng.randrange(20)) + part[start : start + rng.randrange(80, 240)] + sentence(rng, rng.randrange(20)))
    rows = passages.drop_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows] == expected(texts)


def test_no_task_holds_all_segments_of_a_crowded_anchor(spark, monkeypatch):
    search = passages._later_suffixes

    def checked(batches):
        def small(batch):
            anchors = batch["anchor"].to_pylist()
            assert max(map(anchors.count, anchors), default=0) <= 20
            return batch

        return search(map(small, batches))

    monkeypatch.setattr(passages, "CROWD", 20)
    monkeypatch.setattr(passages, "_later_suffixes", checked)
    rng = random.Random(8)
    shared = "".join(rng.choices("abcdefgh", k=130))
    texts = ["".join(rng.choices("ijklmnop", k=90)) + shared + "".join(rng.choices("qrstuvwx", k=90)) for _ in range(300)]
    rows = passages.drop_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows] == expected(texts)


def test_repeated_rows_are_one_document(spark):
    text = sentence(random.Random(1), 60)
    rows = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    found = passages.drop_repeated_passages(rows).collect()
    assert sorted((r["doc_id"] or 9, r["n_removed"]) for r in found) == [(1, 0), (1, 0), (2, len(text)), (9, len(text))]
    assert passages.drop_repeated_passages(rows.where("false")).count() == 0
