"""Differences between two extracts of the same tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changes_between(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """One row per row added, removed or changed: ``table_name, row_key, change, changed_columns``.

    Rows are matched by each table's first column, which must be unique. NULL
    equals NULL and differs from any value. Equal rows give nothing.
    """
    out = []
    for name, before in old.items():
        key, *cols = before.columns
        a = before.select(F.col(key).alias("row_key"), F.struct(*cols).alias("a"))
        b = new[name].select(F.col(key).alias("row_key"), F.struct(*cols).alias("b"))
        differ = F.concat_ws(",", *[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in cols])
        change = F.when(F.col("a").isNull(), "added").when(F.col("b").isNull(), "removed").when(differ != "", "changed")
        rows = a.join(b, "row_key", "full").select(F.lit(name).alias("table_name"), F.col("row_key").cast("string").alias("row_key"), change.alias("change"), F.when(change == "changed", differ).otherwise("").alias("changed_columns"))
        out.append(rows.where("change is not null"))
    return reduce(DataFrame.unionByName, out)
