"""Reading the season tables and bounding what gets broadcast."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatsheet.spec import SPECS, TABLE_ORDER

# Largest lookup table that may be broadcast to every executor.
BROADCAST_ROW_LIMIT = 100_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One season table, with the declared column order (parquet keeps the types)."""
    df = spark.read.parquet(table_path(tables_dir, name))
    spec = SPECS.get(name)
    return df.select(*spec.column_names) if spec else df


def read_season(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The raw season tables by name; lazy, nothing is read until an action runs."""
    return {n: read_table(spark, tables_dir, n) for n in (names or TABLE_ORDER)}


def holds_at_most(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``limit`` rows; a ``limit(limit + 1).count()`` job that stops early."""
    return df.limit(limit + 1).count() <= limit


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast-hint ``df`` only when it provably holds at most ``limit`` rows.

    Above the bound no hint is given and Spark plans a shuffle join.
    """
    return F.broadcast(df) if holds_at_most(df, limit) else df


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for this library's stored outputs, under the cluster's shared checkpoint folder.

    The root is the session's ``spark.checkpoint.dir`` (or the context's
    checkpoint folder). Only a local-mode session with neither set gets a
    fresh temporary folder, which is also made its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="heatsheet-")
        spark.sparkContext.setCheckpointDir(root)
    return "/".join([root.rstrip("/"), *parts])


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one job's outputs."""
    return work_dir(spark, "heatsheet", job, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_dir(spark, "checkpoints"))

def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage: what follows survives lost executors without
    repeating the work before it, and several readers share one computation.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
