"""Working with extracted tables: catalog, typed frames, a latest-fetch store.

Extracted tables have the shape ``(source_id, table_index, title, headers,
rows, error)`` produced by :mod:`tablescope.sources.extraction`.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.sources.uploads import apply_types, infer_types


def table_catalog(tables: DataFrame, k: int = 5) -> DataFrame:
    """Per table: title, row and header counts, its first ``k`` rows, and the
    number of tables of the same source.  ``tables`` carries ``source_kind``."""
    ok = tables.where(F.col("error").isNull() & F.col("table_index").isNotNull())
    w = Window.partitionBy("source_kind", "source_id")
    return ok.select(
        "source_kind",
        "source_id",
        "table_index",
        "title",
        F.size("rows").cast("int").alias("row_count"),
        F.size("headers").cast("int").alias("header_count"),
        F.slice("rows", 1, k).alias("first_rows"),
        F.count(F.lit(1)).over(w).alias("tables_in_source"),
    )


def unique_names(headers: list[str | None], width: int) -> list[str]:
    """Column names from headers: blanks get ``_cN``, repeats get a suffix,
    and cells beyond the header are named ``_cN`` (N is the 1-based position)."""
    names: list[str] = []
    seen: set[str] = set()
    for i in range(width):
        h = headers[i] if i < len(headers) else None
        base = h.strip() if isinstance(h, str) and h.strip() else f"_c{i + 1}"
        name, n = base, 1
        while name in seen:
            n += 1
            name = f"{base}_{n}"
        seen.add(name)
        names.append(name)
    return names


def rows_to_frame(tables: DataFrame, names: list[str], infer: list[str] | None = None) -> DataFrame:
    """Stack the rows of ``tables`` into columns ``names`` by position: short
    rows padded with NULL, longer ones cut; empty cells NULL.  Columns in
    ``infer`` get one type over all rows by the upload reader's rule."""
    exploded = tables.select(
        "source_id", "table_index", F.posexplode("rows").alias("_pos", "_cells")
    )
    cols = [
        F.nullif(F.try_element_at(F.col("_cells"), F.lit(i + 1)), F.lit("")).alias(n) for i, n in enumerate(names)
    ]
    frame = exploded.select(
        "source_id", "table_index", (F.col("_pos") + 1).cast("int").alias("row_no"), *cols
    )
    if infer:
        frame = apply_types(frame, infer_types(frame, infer))
    return frame


def table_to_frame(tables: DataFrame, headers: list[str], infer: list[str] | None = None) -> DataFrame:
    """All tables whose headers equal ``headers`` exactly, stacked into one
    table named by them (a row per table row, ``row_no`` from 1)."""
    match = tables.where(
        F.col("error").isNull() & (F.col("headers") == F.array(*[F.lit(h) for h in headers]))
    )
    return rows_to_frame(match, headers, infer if infer is not None else headers)


def chosen_table_frame(tables: DataFrame, source_id: int, table_index: int) -> DataFrame:
    """One extracted table as a typed DataFrame named by its (made unique)
    headers; cells beyond the headers become ``_cN`` columns."""
    one = tables.where((F.col("source_id") == source_id) & (F.col("table_index") == table_index))
    meta = one.select("headers", F.aggregate("rows", F.lit(0), lambda acc, r: F.greatest(acc, F.size(r))).alias("w"))
    row = meta.collect()
    if not row:
        raise ValueError(f"no table {table_index} in source {source_id}")
    headers = list(row[0]["headers"] or [])
    width = max(len(headers), row[0]["w"] or 0)
    names = unique_names(headers, width)
    frame = rows_to_frame(one, names, names)
    return frame.drop("source_id", "table_index", "row_no")


# ------------------------------------------------------------------ store


class VersionedStore:
    """A folder of full snapshots ``v000001``, ``v000002``, ... of one table.

    Writers add a new snapshot and never touch old ones, so readers of a
    version are never disturbed; the newest complete snapshot is current.
    Works on any Hadoop-compatible file system (the path decides).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def versions(self, complete: bool = True) -> list[int]:
        """Numbers of the snapshots, on request with interrupted ones."""
        fs, path = self._fs()
        if not fs.exists(path):
            return []
        out = []
        for st in fs.listStatus(path):
            name = st.getPath().getName()
            m = re.fullmatch(r"v(\d{6})", name)
            if m and (not complete or fs.exists(st.getPath().suffix("/_SUCCESS"))):
                out.append(int(m.group(1)))
        return sorted(out)

    def current(self) -> DataFrame | None:
        v = self.versions()
        if not v:
            return None
        return self.spark.read.parquet(f"{self.root}/v{v[-1]:06d}")

    def commit(self, df: DataFrame) -> DataFrame:
        v = self.versions(complete=False)  # an interrupted write keeps its number
        nxt = (v[-1] + 1) if v else 1
        path = f"{self.root}/v{nxt:06d}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)


def merge_latest_by_key(
    store: VersionedStore, incoming: DataFrame, fetches: DataFrame, key: str, order: list[str]
) -> DataFrame:
    """Merge ``incoming`` rows into ``store`` keyed by ``key``.

    ``fetches`` holds one row per key of the incoming batch with the columns
    in ``order`` (newest wins, compared in that order), even for keys without
    rows.  For every key the rows of the newer of stored and incoming fetch
    are kept, so rerunning a batch changes nothing and a newer fetch
    replaces all rows of its key.  A key whose fetch has no rows is stored
    as one row with NULL in all other columns, so that an older batch cannot
    bring its former rows back.
    """
    columns = incoming.columns
    incoming = fetches.select(key, *order).join(incoming.drop(*order), key, "left").select(*columns)
    current = store.current()
    if current is None:
        return store.commit(incoming)
    stored_fetch = current.select(key, *order).distinct()
    newest = (
        stored_fetch.withColumn("_from", F.lit(0))
        .unionByName(fetches.select(key, *order).withColumn("_from", F.lit(1)))
        .withColumn(
            "_rank",
            F.row_number().over(
                Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order], F.col("_from").desc())
            ),
        )
        .where(F.col("_rank") == 1)
        .select(key, "_from")
    )
    keep_old = current.join(newest.where(F.col("_from") == 0).select(key), key, "left_semi")
    take_new = incoming.join(newest.where(F.col("_from") == 1).select(key), key, "left_semi")
    return store.commit(keep_old.unionByName(take_new))
