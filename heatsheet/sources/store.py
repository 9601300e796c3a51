"""Published table sets that are replaced as a whole.

A :class:`TableSet` is a folder of versions, ``<root>/v=<stamp>/<table>``.
A version becomes visible only once its ``_COMMITTED`` marker exists; the
marker is created after every table of the version is fully written.
Readers always take the newest committed version, so they see either the
whole old set or the whole new one, never a mix, and a run stopped half-way
leaves only an uncommitted folder that no reader ever picks.

File operations go through Hadoop's FileSystem API, so the same code works
on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem serving ``path`` and the path itself, as JVM objects."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small new file that is either complete or absent: written under another name, then renamed."""
    fs, p = hadoop_fs(spark, path)
    _, draft = hadoop_fs(spark, f"{path}.{uuid.uuid4().hex}.draft")
    out = fs.create(draft, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(draft, p):
        raise OSError(f"cannot create {path}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


class TableSet:
    """Versioned folder of tables that is committed atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[str]:
        """Committed versions, oldest first."""
        names = sorted(n for n in list_children(self.spark, self.root) if n.startswith("v="))
        return [n for n in names if path_exists(self.spark, f"{self.root}/{n}/{MARKER}")]

    def current(self) -> str | None:
        v = self.versions()
        return f"{self.root}/{v[-1]}" if v else None

    def new_version(self) -> str:
        return f"{self.root}/v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"

    def commit(self, writers: dict[str, Callable[[str], None]]) -> str:
        """Run each table's writer into a fresh version folder, then commit it."""
        version = self.new_version()
        for name, write in writers.items():
            write(f"{version}/{name}")
        write_text(self.spark, f"{version}/{MARKER}", ",".join(writers))
        return version

    def read(self, name: str) -> DataFrame:
        cur = self.current()
        if cur is None:
            raise FileNotFoundError(f"nothing committed under {self.root}")
        return self.spark.read.parquet(f"{cur}/{name}")

    def tables(self) -> list[str]:
        cur = self.current()
        return [n for n in list_children(self.spark, cur) if not n.startswith("_")] if cur else []


def parquet_writer(df: DataFrame, partition_by: list[str] | None = None) -> Callable[[str], None]:
    def write(path: str) -> None:
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)

    return write
