import random

from rows import ODD, sentence

from tablescope.llm import sharding


def balanced(sizes: list[int], shards: int) -> list[int]:
    """Plain version: the shard in which the middle of each row falls."""
    total, before, found = sum(sizes), 0, []
    for size in sizes:
        found.append(min(shards - 1, (2 * before + size) * shards // (2 * total)) if total else 0)
        before += size
    return found


def test_matches_plain_running_sum(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([0, 5, 40, 900]), "clash", -1) for i in range(2000)]
    expected = balanced([r[1] for r in rows], 7)
    slots = [expected[:i].count(shard) for i, shard in enumerate(expected)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "k long, size long, row string, shard int").repartition(5)
    found = sorted(sharding.cut_shards(table, 7, ["k"]).select("k", "shard", "slot", "row").collect())
    assert [(r["shard"], r["slot"]) for r in found] == list(zip(expected, slots))
    assert {r["row"] for r in found} == {"clash"}


def test_repeated_keys_nulls_and_no_rows(spark):
    rows = [(None, 1), (7, None), (7, 10), (7, 10), (7, 10), (1, 0)]
    table = spark.createDataFrame(rows, "k long, size long")
    found = sharding.cut_shards(table, 3, ["k"]).collect()
    assert len(found) == len(rows)
    for shard in range(3):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.cut_shards(table.where("false"), 3, ["k"]).count() == 0
    assert {r["shard"] for r in sharding.cut_shards(table.where("k = 1"), 3, ["k"]).collect()} == {0}


def test_written_shards_hold_all_documents(spark, tmp_path):
    rng = random.Random(5)
    texts = [*ODD, *(sentence(rng, rng.randint(1, 60)) for _ in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = str(tmp_path / "shards")
    sharding.write_shards(docs, path, shards=6)
    back = spark.read.parquet(path).orderBy("shard", "slot").collect()
    assert [(r["doc_id"], r["text"]) for r in back] == list(enumerate(texts))
    assert {r["shard"] for r in back} == set(range(6))
