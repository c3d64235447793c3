"""Judging URLs by a list of allowed and blocked places.

A list entry names a host and the start of a path, such as ``example.org/es/``;
it covers the host with all subdomains and every path that starts so.  Each
URL is broken into the entries that could cover it.  A blocked Bloom filter
over the list lets few of these through, and an exact join with the list
removes its false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.sources.tables import read_table

#: Entries of the listed places and what they ask for.
PLACES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
UNLISTED = "allow"
KEYS_PER_BLOCK = 4
BITS_PER_KEY = 4
#: The filter never has more blocks (of 64 bits) than this, so that it can be
#: broadcast.  A longer list makes it less selective; results stay the same.
MAX_BLOCKS = 1 << 18


def host_of(url: Column) -> Column:
    """The host after the first ``://``, with A-Z lower-cased; '' without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """The path up to a query or fragment; '' without one."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(key: Column) -> Column:
    """The bits of a key in its block of the filter."""
    draw = F.xxhash64(key, F.lit(1))
    bits = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        place = F.shiftright(draw, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def judge_urls(pages: DataFrame, places: DataFrame, url_col: str = "url", unlisted: str = UNLISTED) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``.

    ``places`` has the columns ``rule`` (host and start of the path) and
    ``verdict``.  The longest entry that covers a URL decides; among equally
    long ones that with the longer host, then ``block``.  URLs that no entry
    covers, NULL and text without ``://`` get no rule and the verdict
    ``unlisted``.  Repeated entries count once, NULL entries never.
    """
    listed = places.where(F.col("rule").isNotNull()).select(
        F.concat(
            F.translate(F.substring_index("rule", "/", 1), string.ascii_uppercase, string.ascii_lowercase),
            F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)"),
        ).alias("key"),
        "rule",
        "verdict",
    )
    starts = F.length("key") - F.length(F.substring_index("key", "/", 1))
    # One number for each length that a listed path has.
    shape = listed.agg(F.count("*").alias("n"), F.collect_set(starts).alias("lengths")).first()
    blocks = max(1, min(MAX_BLOCKS, shape["n"] // KEYS_PER_BLOCK))
    block = F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block")
    bloom = listed.select(block, _bits(F.col("key")).alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("filled"))

    judged = pages.select(F.struct("*").alias("row"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*[F.lit(n) for n in shape["lengths"]]).cast("array<int>"), lambda n: n <= F.length("path"))
    possible = judged.select("host", "path").distinct().where("host <> ''").select(
        "host", "path", F.explode(parents).alias("parent"), lengths.alias("lengths")
    ).select("host", "path", "parent", F.explode("lengths").alias("length"))
    keyed = possible.withColumn("key", F.concat("parent", F.expr("substring(path, 1, length)")))
    passed = keyed.select("host", "path", "parent", "key", block, _bits(F.col("key")).alias("bits")).join(F.broadcast(bloom), "block")
    passed = passed.where(F.col("filled").bitwiseAND(F.col("bits")) == F.col("bits"))
    rank = F.struct(F.length("key"), F.length("parent"), F.col("verdict") == "block", "rule")
    best = passed.join(listed, "key").groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), rank).alias("best"))
    own = ("host", "path", "rule", "verdict")
    return judged.join(best, ["host", "path"], "left").select(
        *[F.col("row")[c].alias(c) for c in pages.columns if c not in own],
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages the listed places allow or block."""
    places = spark.createDataFrame(PLACES, "rule string, verdict string")
    return judge_urls(read_table(spark, base_dir, "pages").select("page_id", "url"), places)
