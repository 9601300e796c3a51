"""Keyed state kept by Structured Streaming and stored as an idempotent change log.

Each micro-batch is reduced to one row per key, and ``foreachBatch`` writes these
rows to ``<root>/changes/batch_id=<n>``, overwriting that one folder, so a batch
replayed after a failure or restart replaces its own output instead of adding to it.
The current table is what the same reduction makes of all batches. A batch therefore costs
as much as its own rows, however many keys came before it, and the stream needs no state store.
:func:`compact_state` snapshots the table so that reads need not scan every batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from heatsheet.sources.store import TableSet, list_children, path_exists, write_text


#: Makes one row per key of rows that it may have made itself, in any order and grouping.
Reduce = Callable[[DataFrame], DataFrame]


def start_keyed_state(
    rows: DataFrame,
    reduce_keys: Reduce,
    root: str,
    checkpoint: str,
    after_batch: Callable[[int], None] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream storing what ``reduce_keys`` makes of each batch of ``rows`` under ``root``.

    ``after_batch`` runs after each batch is stored, for example to publish
    a report from the current state. With ``available_now`` the query
    processes what has arrived and stops; otherwise it keeps running.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        reduce_keys(batch).write.mode("overwrite").parquet(f"{root}/changes/batch_id={batch_id}")
        if after_batch is not None:
            after_batch(batch_id)

    writer = rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _batch_ids(spark: SparkSession, root: str) -> list[int]:
    names = list_children(spark, f"{root}/changes")
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id="))


def current_state(spark: SparkSession, root: str, reduce_keys: Reduce, schema: str) -> DataFrame:
    """One row for every key stored so far (an empty frame of ``schema`` before any batch).

    After :func:`compact_state`, only the compacted snapshot and the batch
    folders written after it are read.
    """
    version = TableSet(spark, f"{root}/snapshot").current()
    covered = -1
    paths = []
    if version is not None:
        covered = int("".join(r[0] for r in spark.read.text(f"{version}/covered.txt").collect()))
        paths.append(f"{version}/state")
    newer = [b for b in _batch_ids(spark, root) if b > covered] if path_exists(spark, f"{root}/changes") else []
    paths += [f"{root}/changes/batch_id={b}" for b in newer]
    if not paths:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).parquet(*paths)
    return reduce_keys(stored) if len(paths) > 1 else stored


def compact_state(spark: SparkSession, root: str, reduce_keys: Reduce, schema: str) -> None:
    """Store the current state as a committed snapshot, so later reads skip the older batches."""
    ids = _batch_ids(spark, root)
    if not ids:
        return
    state = current_state(spark, root, reduce_keys, schema)
    last = ids[-1]

    def write_state(path: str) -> None:
        state.write.mode("overwrite").parquet(path)

    def write_covered(path: str) -> None:
        write_text(spark, path, str(last))

    TableSet(spark, f"{root}/snapshot").commit({"state": write_state, "covered.txt": write_covered})
