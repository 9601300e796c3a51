"""Intermediate tables in the folder that the whole cluster shares, and columns that don't clash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatsheet.sources.tables import stored

__all__ = ["free_name", "stored", "with_row_key"]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_row_key(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df``, stored, with a unique column that tells equal rows and rows without an id apart, and that column's name."""
    key = free_name(df, "_row")
    return stored(df.withColumn(key, F.monotonically_increasing_id()), name), key
