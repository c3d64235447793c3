"""The latest-fetch store: empty fetches, older batches, interrupted writes, two inputs."""

import os

from tablescope.jobs.documents import page_tables_latest_job
from tablescope.plans.tables import VersionedStore, merge_latest_by_key

ROWS, FETCHES = "url string, at int, cell string", "url string, at int"


def merged(spark, store, rows, fetches):
    found = merge_latest_by_key(store, spark.createDataFrame(rows, ROWS), spark.createDataFrame(fetches, FETCHES), "url", ["at"])
    return sorted(tuple(r) for r in found.where("cell is not null").collect())


def test_newest_fetch_wins_also_when_it_is_empty(spark, scratch):
    store = VersionedStore(spark, os.path.join(scratch, "store-empty"))
    first = ([("a", 1, "x"), ("b", 1, "y")], [("a", 1), ("b", 1)])
    assert merged(spark, store, *first) == [("a", 1, "x"), ("b", 1, "y")]
    assert merged(spark, store, [("b", 2, "z")], [("a", 2), ("b", 2)]) == [("b", 2, "z")]
    assert merged(spark, store, *first) == [("b", 2, "z")]


def test_commit_after_an_interrupted_one(spark, scratch):
    root = os.path.join(scratch, "store-interrupted")
    store = VersionedStore(spark, root)
    store.commit(spark.range(1))
    os.makedirs(os.path.join(root, "v000002", "_temporary"))
    assert store.commit(spark.range(2)).count() == 2
    assert store.current().count() == 2 and store.versions() == [1, 3]


def test_inputs_do_not_mix(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    alone = page_tables_latest_job(spark, small).count()
    page_tables_latest_job(spark, os.path.join(data_root, "odd")).count()
    assert page_tables_latest_job(spark, small).count() == alone > 0
