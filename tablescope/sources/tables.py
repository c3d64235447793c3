"""Reading input tables and writing results.

Results are written as Parquet under an output root taken from the session:
``spark.tablescope.output.dir`` when set, else the session's warehouse
directory (the shared location a cluster names for managed tables).  Each
write goes to a fresh run folder, so nothing is ever overwritten or removed,
and the written copy is read back, which also cuts the lineage.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from tablescope.functions.columns import col_ref
from tablescope.functions.parsing import null_na_tokens

OUTPUT_DIR_CONF = "spark.tablescope.output.dir"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``base_dir``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "tablescope")
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's output of ``name``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(output_root(spark), name, f"run-{stamp}-{uuid.uuid4().hex[:12]}")


def write_result(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet into a new run folder and return the written table."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for streaming checkpoints")
    return root


#: Everything is quoted and nothing trimmed, so that texts come back as they were.
SAVED_CSV = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
ROWS_PER_CSV_FILE = 1_000_000  # a file with line breaks in its texts is read by one task


def write_csv(df: DataFrame, path: str) -> None:
    """Save a table as CSV files with a header line and no index column."""
    options = SAVED_CSV | {"quoteAll": True, "maxRecordsPerFile": ROWS_PER_CSV_FILE}
    df.write.mode("errorifexists").options(**options).csv(path)


def read_saved_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table that :func:`write_csv` saved.  Texts that stand for a missing
    value, such as the empty text or ``NA``, come back as NULL."""
    saved = spark.read.schema(schema).options(**SAVED_CSV, multiLine=True, mode="FAILFAST").csv(path)
    texts = {f.name for f in schema.fields if isinstance(f.dataType, StringType)}
    return saved.select(*[null_na_tokens(col_ref(c)).alias(c) if c in texts else col_ref(c) for c in saved.columns])


def export_filtered(df: DataFrame, spec: dict, path: str) -> int:
    """Write the rows passing a filter dictionary (all rows for an empty
    one) as CSV with a header; returns the number of rows written."""
    from tablescope.operators.filters import spec_predicate

    write_csv(df.where(spec_predicate(df, spec)), path)
    return read_saved_csv(df.sparkSession, path, df.schema).count()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Cut the lineage of ``df`` so later actions all see the same rows:
    a reliable checkpoint when the session names a checkpoint folder, else a
    table written under the output root."""
    spark = df.sparkSession
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
        return df.checkpoint(eager=True)
    return write_result(df, name)
