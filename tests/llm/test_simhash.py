import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from rows import ODD, documents, sentence

from tablescope.llm import simhash
from tablescope.llm.components import connected_components


def test_fingerprint_is_the_majority_of_the_shingle_hashes():
    words = "A b C d é f".split()
    lower = ["a", "b", "c", "d", "é", "f"]
    hashes = [xxhash.xxh64_intdigest(" ".join(lower[i : i + 3]), 42) for i in range(4)]
    bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.fingerprint("\n".join(words)) & (2**64 - 1) == bits
    assert simhash.fingerprint("a B") & (2**64 - 1) == xxhash.xxh64_intdigest("a b", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \t") == 0


def test_words_within_two_bits_share_a_codeword():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 300)
    near = words ^ (1 << rng.integers(0, 23, 300)) ^ (1 << rng.integers(0, 23, 300))
    for a, b in zip(simhash.nearby_codewords(words), simhash.nearby_codewords(near)):
        assert set(a) & set(b) and len(set(a)) <= 6


def groups(prints, distance):
    names = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if bin((prints[i] ^ prints[j]) & (2**64 - 1)).count("1") <= distance and names[i] != names[j]:
                names = [names[j] if n == names[i] else n for n in names]
    return {frozenset(prints[i] for i in range(len(prints)) if names[i] == n) for n in set(names)}


@pytest.mark.parametrize("dense", [48, 2])
@pytest.mark.parametrize("distance", [0, 1, 2])
def test_links_connect_what_is_near(spark, monkeypatch, dense, distance):
    monkeypatch.setattr(simhash, "DENSE", dense)
    rng = random.Random(7)
    prints = {rng.getrandbits(64) - (1 << 63) for _ in range(6)}
    for _ in range(90):
        flip = (1 << rng.randrange(63)) ^ (1 << rng.randrange(63) if rng.random() < 0.6 else 0)
        prints.add(rng.choice(sorted(prints)) ^ flip)
    prints = sorted(prints)
    table = spark.createDataFrame([(p,) for p in prints], "fp long")
    found = {r["vertex"]: r["component"] for r in connected_components(simhash.links(table, distance)).collect()}
    made = {}
    for p in prints:
        made.setdefault(found.get(p, p), set()).add(p)
    assert {frozenset(g) for g in made.values()} == groups(prints, distance)


def test_groups_and_survivors(spark):
    rng = random.Random(8)
    text = sentence(rng, 400)
    docs = documents(spark, [text, sentence(rng, 50), text, text.upper(), *ODD, text])
    rows = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(docs).collect()}
    assert [rows[i] for i in (0, 1, 2, 3, 4, 5, 6)] == [0, 1, 0, 0, 4, 4, 4]
    repeated = docs.union(docs).withColumn("doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id")))
    kept = simhash.drop_near_duplicates(repeated)
    assert kept.columns == docs.columns and kept.count() == len(set(rows.values()))
    assert kept.where(F.col("text") == text).select("doc_id").collect() == [(2,)]
    assert simhash.near_duplicate_groups(docs.where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).select("id", (F.col("id") + 1).alias("next"))
    found = connected_components(chain).collect()
    assert {r["component"] for r in found} == {0} and len(found) == 300
