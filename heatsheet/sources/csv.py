"""CSV extracts: read by header name, write with a fixed column order."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatsheet.spec import TableSpec

# Options shared by reading and writing: RFC 4180 quoting with doubled quotes,
# white space kept as it is, empty fields for NULL.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
}


def file_headers(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """``(column names, files)`` for each different header line among the CSV files under ``path``.

    One pass over the lines finds each file's first; only those lines reach the driver.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    at = F.col("_metadata.file_block_start").alias("at")
    lines = lines.select("value", F.col("_metadata.file_path").alias("file"), at, F.monotonically_increasing_id().alias("n"))
    first = lines.where("at = 0").groupBy("file").agg(F.min_by("value", "n").alias("header"))
    rows = first.groupBy("header").agg(F.array_sort(F.collect_list("file")).alias("files")).orderBy("header").collect()
    return [(next(csv.reader([r["header"].removeprefix("\ufeff")]), []), [unquote(f) for f in r["files"]]) for r in rows]


def missing_columns(names: Sequence[str], spec: TableSpec) -> list[str]:
    return [c for c in spec.column_names if c not in names]


def read_files(spark: SparkSession, files: list[str], names: Sequence[str], spec: TableSpec, multi_line: bool = True) -> DataFrame:
    """``spec``'s columns and the ``file`` of each row, from files that share the header ``names``; absent columns are NULL."""
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    raw = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower()).schema(schema).csv(files)
    cols = [(F.col(f"c{names.index(c)}") if c in names else F.lit(None)).cast(t).alias(c) for c, t in spec.columns]
    return raw.select(*cols, F.col("_metadata.file_path").alias("file"))


def csv_scan(spark: SparkSession, path: str, spec: TableSpec, multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header into ``spec``'s columns and types.

    Columns are bound by each file's own header, unknown columns are ignored,
    and empty fields become NULL. A file without one of ``spec``'s columns
    raises ``ValueError``. ``multi_line`` allows quoted line breaks inside
    fields; each file is then read by one task, so write many files of moderate size.
    """
    parts = [spark.createDataFrame([], spec.schema)]
    for names, files in file_headers(spark, path):
        if missing := missing_columns(names, spec):
            raise ValueError(f"{files[0]} lacks {', '.join(missing)}")
        parts.append(read_files(spark, files, names, spec, multi_line).drop("file"))
    return reduce(DataFrame.unionByName, parts[1:] or parts)


def take_in(spark: SparkSession, folder: str, spec: TableSpec, stored: str, count_ids: str) -> DataFrame:
    """Store the deliveries ``<folder>/<delivery>/*`` that have all of ``spec``'s columns; leave the others where they are.

    A delivery is refused as a whole if any of its files lacks a column. Returns ``delivery, rows,
    swimmer_ids`` (distinct ``count_ids``, NULL if refused), ``missing_columns`` and ``status``.
    """
    headers = file_headers(spark, folder)
    lacking: dict[str, set[str]] = {}
    for names, files in headers:
        for f in files:
            lacking.setdefault(f.split("/")[-2], set()).update(missing_columns(names, spec))
    refused = {d: ",".join(c for c in spec.column_names if c in gone) for d, gone in lacking.items() if gone}
    delivery = F.element_at(F.split("file", "/"), -2).alias("delivery")
    none = spark.createDataFrame([], spec.schema).select(F.lit("").alias("delivery"), "*")
    good, bad = [none], [none]
    for names, files in headers:
        for parts, of_refused in ((good, False), (bad, True)):
            if own := [f for f in files if (f.split("/")[-2] in refused) == of_refused]:
                parts.append(read_files(spark, own, names, spec).select(delivery, *spec.column_names))
    reduce(DataFrame.unionByName, good).write.mode("overwrite").parquet(stored)
    loaded = spark.read.parquet(stored).groupBy("delivery").agg(F.count("*").alias("rows"), F.count_distinct(count_ids).alias("swimmer_ids"))
    left = reduce(DataFrame.unionByName, bad).groupBy("delivery").agg(F.count("*").alias("rows"))
    known = spark.createDataFrame([(d, refused.get(d, ""), "refused" if d in refused else "loaded") for d in sorted(lacking)], "delivery string, missing_columns string, status string")
    counts = loaded.unionByName(left.withColumn("swimmer_ids", F.lit(None).cast("long")))
    ids = F.when(F.col("status") == "loaded", F.coalesce("swimmer_ids", F.lit(0)))
    return known.join(counts, "delivery", "left").select("delivery", F.coalesce("rows", F.lit(0)).alias("rows"), ids.alias("swimmer_ids"), "missing_columns", "status")


def csv_sink(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Overwrite ``path`` with CSV files holding ``columns`` in that order, with a header.

    NULL is written as an empty field and text is written unchanged. Each
    task writes its own part file, each with the header line.
    """
    df.select(*columns).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read written CSV back as text columns (empty field as NULL), for round-trip checks."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)
