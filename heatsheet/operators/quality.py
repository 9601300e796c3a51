"""Constraint checks that return the violating rows instead of raising on the first one.

Row-level rules (required, allowed values, ranges) of one table are compiled
into a single projection, so a table is scanned once for all of them. Key
rules are grouped aggregates (with map-side combining) and anti joins. Only
violations leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, null_rows) for each listed column holding a NULL; one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
    out = counts.select(F.inline(pairs)).where(F.col("null_rows") > 0)
    return out.select(F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("long"))


def disallowed_values(df: DataFrame, table: str, column: str, values: Sequence[str]) -> DataFrame:
    """Values outside an exact, case-sensitive list, with their row counts; NULL passes."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
    return bad.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows"
    )


def range_violation(column: str, lo: int | None, hi: int | None) -> Column:
    c = F.col(column)
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < lo)
    if hi is not None:
        cond = cond | (c > hi)
    return c.isNotNull() & cond


def out_of_range(df: DataFrame, table: str, column: str, lo: int | None, hi: int | None) -> DataFrame:
    """Numbers outside inclusive bounds, with their row counts; NULL passes."""
    bad = df.where(range_violation(column, lo, hi))
    return bad.groupBy(F.col(column).cast("long").alias("value")).agg(F.count("*").alias("rows")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows"
    )


def repeated_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Primary-key values that are NULL or held by more than one row."""
    counts = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count("*").alias("rows"))
    bad = counts.where(F.col("key_value").isNull() | (F.col("rows") > 1))
    return bad.select(F.lit(table).alias("table_name"), "key_value", "rows")


def repeated_business_keys(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Business keys held by more than one row; a key with a NULL never clashes."""
    keyed = df.dropna(subset=list(columns))
    counts = keyed.groupBy(*columns).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)
    second = F.col(columns[1]).cast("string") if len(columns) > 1 else F.lit(None).cast("string")
    return counts.select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(columns)).alias("rule"),
        F.col(columns[0]).cast("string").alias("key_1"),
        second.alias("key_2"),
        "rows",
    )


def missing_parents(
    child: DataFrame, child_table: str, column: str, parent: DataFrame, parent_key: str, row_key: str
) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key (exact comparison)."""
    keys = parent.select(F.col(parent_key).alias(column)).distinct()
    orphans = child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
    return orphans.select(
        F.lit(child_table).alias("child_table"),
        F.lit(column).alias("child_column"),
        F.col(row_key).cast("string").alias("row_key"),
        F.col(column).cast("string").alias("missing_value"),
    )


def count_unmatched(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One-row count of child rows whose reference is NULL or matches no parent."""
    keys = parent.select(F.col(parent_key).alias(column)).distinct()
    return child.join(keys, column, "left_anti").agg(F.count("*").alias("n"))


def row_rule_violations(df: DataFrame, table: str, row_key: str, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """(table_name, rule, row_key) for every row breaking each of ``rules`` (name, condition).

    All the rules are evaluated in one projection and the broken ones
    exploded, so the table is read once whatever the number of rules.
    """
    if not rules:
        return df.sparkSession.createDataFrame([], "table_name string, rule string, row_key string")
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    exploded = df.select(F.col(row_key).cast("string").alias("row_key"), F.explode(broken).alias("rule"))
    return exploded.select(F.lit(table).alias("table_name"), "rule", "row_key")


def rows_with_repeated_key(df: DataFrame, table: str, rule: str, columns: Sequence[str], row_key: str, null_is_violation: bool) -> DataFrame:
    """Every row whose key is repeated (and, for a primary key, every row whose key is NULL).

    Counts come from a grouped aggregate joined back on the key; a hot key
    is split by adaptive skew-join handling rather than sorted in one task.
    If the key is the row's own name, the counts alone tell the rows.
    """
    has_null = F.lit(False)
    for c in columns:
        has_null = has_null | F.col(c).isNull()
    keyed = df.where(~has_null)
    dup_keys = keyed.groupBy(*columns).agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    if list(columns) == [row_key]:
        dups = dup_keys.select(F.explode(F.array_repeat(F.col(row_key).cast("string"), F.col("_n").cast("int"))).alias("row_key"))
    else:
        dups = keyed.join(dup_keys.drop("_n"), list(columns), "left_semi").select(F.col(row_key).cast("string").alias("row_key"))
    if null_is_violation:
        dups = dups.unionByName(df.where(has_null).select(F.col(row_key).cast("string").alias("row_key")))
    return dups.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "row_key")
