"""Row repairs: clear repeated occupants, keep the first typed row, drop exact copies.

Spark has no source row order, so every repair that speaks of "first" takes
an explicit ordering column (the sheet position).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CLEARED_FLAG = "_cleared"


def null_out_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    clear: Sequence[str],
    row_id: str,
    cluster_by: Sequence[str] = (),
    flag: str | None = None,
) -> DataFrame:
    """Keep the first row of each key group unchanged and set ``clear`` columns to NULL on the rest.

    Rows with a NULL in any key column are exempt; they get their own
    singleton window group (keyed by the unique ``row_id``), so empty slots
    can never pile up in one task. ``cluster_by`` (a subset of ``keys``)
    hash-partitions the input first; a later join on those columns then
    reuses the same partitioning instead of shuffling again. The row count
    never changes. With ``flag`` set, a boolean column of that name marks the
    cleared rows.
    """
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    parts = [F.col(k) for k in keys if k in cluster_by]
    salted = [
        F.when(has_key, F.col(k).cast("string")).otherwise(F.concat(F.lit("\u0000"), F.col(row_id).cast("string")))
        for k in keys
        if k not in cluster_by
    ]
    src = df.repartition(*cluster_by) if cluster_by else df
    w = Window.partitionBy(*parts, *salted).orderBy(F.col(order_by), F.col(row_id))
    dup = has_key & (F.row_number().over(w) > 1)
    src = src.withColumn("_dup", dup)
    out: list[Column] = [
        F.when(F.col("_dup"), F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        if c in clear
        else F.col(c)
        for c in df.columns
    ]
    if flag:
        out.append(F.col("_dup").alias(flag))
    return src.select(*out)


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | str) -> DataFrame:
    """One row per key group: the one that sorts first by ``order_by``. NULL keys compare equal.

    Written as a grouped ``min_by`` so that partial aggregation collapses
    each key on the map side before the shuffle; a key holding a large share
    of the rows costs one row per map task, not a giant sorted partition.
    The keys come from the grouping itself, so a reader of only the keys
    neither sorts nor shuffles the other columns.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    order_key = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.distinct()
    kept = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in others]), order_key).alias("_row"))
    return kept.select(*[F.col("_row")[c].alias(c) if c in others else F.col(c) for c in df.columns])


def drop_copies(df: DataFrame, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Keep one copy of rows repeated in every column.

    With ``cluster_by`` the rows are first hash-partitioned on those columns;
    the de-duplication and any later join on them then share that one
    shuffle.
    """
    return (df.repartition(*cluster_by) if cluster_by else df).dropDuplicates()


def changed(before: Column, after: Column) -> Column:
    """True when a repair changed a value's text (NULL-safe)."""
    return ~before.eqNullSafe(after)
