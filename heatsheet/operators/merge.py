"""Key-based merge of corrections into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_by_key(target: DataFrame, updates: DataFrame, keys: Sequence[str], newest: str | None = None) -> DataFrame:
    """Upsert: rows of ``updates`` replace target rows with the same key; new keys are inserted.

    Written as an anti join plus a union, so one shuffle on the key suffices.
    If ``updates`` repeats a key, the row with the greatest ``newest`` value
    stands (the greatest row, column by column, where that is equal or not
    given). Merging the same updates again gives the same table.
    """
    row = F.struct(*target.columns)
    best = F.max(F.struct(F.col(newest).alias("newest"), row.alias("row")) if newest else F.struct(row.alias("row")))
    updates = updates.groupBy(*keys).agg(best.alias("best")).select("best.row.*")
    kept = target.join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates.select(*target.columns))
