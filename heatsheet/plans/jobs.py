"""Season jobs that store outputs: extract, load, export, refresh and incremental publishing.

Every job writes into a :class:`~heatsheet.sources.store.TableSet` (or a
partitioned folder) and returns a small report DataFrame that reads back
what was stored. Stored season tables are named ``<table>.parquet`` so that
any committed version folder is itself a valid tables folder.
"""

from __future__ import annotations

import hashlib
import json
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatsheet.functions import normalize_date, normalize_id, normalize_time
from heatsheet.operators.clean import changed
from heatsheet.operators.merge import merge_by_key
from heatsheet.plans import checks
from heatsheet.plans.season import (
    LazyTables,
    Season,
    competitor_dim,
    nomination_audit,
    race_results,
    season_points,
    squad_scorecard,
    weekly_trends,
)
from heatsheet.sources.store import TableSet, hadoop_fs, list_children, parquet_writer, write_text
from heatsheet.sources.tables import ensure_checkpoint_dir
from heatsheet.spec import TABLE_ORDER

VIEW_NAMES = ["race_results", "competitor_dim", "season_points", "weekly_trends", "coach_scorecard", "nomination_audit"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _file(name: str) -> str:
    return f"{name}.parquet"


# extract ------------------------------------------------------------------------


def repair_counts(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per raw table, a one-row count of cells changed by the text repairs."""
    out = {}
    for n in TABLE_ORDER:
        df = raw[n]
        if n == "nominations":
            cond = F.count_if(changed(F.col("swimmerID"), normalize_id("swimmerID"))) + F.count_if(
                changed(F.col("dateNominated"), normalize_date("dateNominated"))
            )
        elif n in ("meets", "meet_events", "races"):
            cond = F.count_if(changed(F.col("startTime"), normalize_time("startTime")))
        else:
            cond = F.lit(0)
        out[n] = df.agg(cond.cast("long").alias("values_changed"))
    return out


def season_extract(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Clean the raw tables, store them as one committed version and report the repairs.

    Returns ``table_name, rows_in, rows_out, values_changed, rows_cleared,
    rows_dropped``. Cleared lanes are counted as the drop in non-NULL
    swimmers, since clearing only ever turns a swimmer into NULL.
    """
    season = Season.read(spark, tables_dir)
    store = TableSet(spark, out_root)
    version = store.commit({_file(n): parquet_writer(season.cleaned[n]) for n in TABLE_ORDER})
    stored = {n: spark.read.parquet(f"{version}/{_file(n)}") for n in TABLE_ORDER}
    changes = repair_counts(season.raw)
    rows = []
    for n in TABLE_ORDER:
        rows_in = season.raw[n].agg(F.count("*")).scalar()
        if n == "race_lanes":
            cleared = season.raw[n].agg(F.count("swimmerID")).scalar() - stored[n].agg(F.count("swimmerID")).scalar()
        else:
            cleared = F.lit(0)
        rows.append(
            stored[n]
            .agg(F.count("*").alias("rows_out"))
            .select(
                F.lit(n).alias("table_name"),
                rows_in.alias("rows_in"),
                "rows_out",
                changes[n].scalar().alias("values_changed"),
                cleared.cast("long").alias("rows_cleared"),
                (rows_in - F.col("rows_out")).alias("rows_dropped"),
            )
        )
    return _union(rows)


# load ---------------------------------------------------------------------------


def season_load(spark: SparkSession, season: Season, published_root: str) -> DataFrame:
    """Check every rule over the cleaned tables; publish all of them only if none is broken.

    All violations are counted in one job before anything is written. When
    any table has a violation nothing is written and the previously
    published version stays current.
    """
    season = season.settled()
    audit = checks.constraint_audit(season)
    counts = {r["table_name"]: r["n"] for r in audit.groupBy("table_name").agg(F.count("*").alias("n")).collect()}
    loaded = sum(counts.values()) == 0
    if loaded:
        version = TableSet(spark, published_root).commit(
            {_file(n): parquet_writer(season.cleaned[n]) for n in TABLE_ORDER}
        )
        tables = {n: spark.read.parquet(f"{version}/{_file(n)}") for n in TABLE_ORDER}
    else:
        tables = season.cleaned
    status = "loaded" if loaded else "rejected"
    return _union(
        [
            tables[n].agg(F.count("*").alias("rows")).select(
                F.lit(n).alias("table_name"),
                "rows",
                F.lit(int(counts.get(n, 0))).cast("long").alias("violations"),
                F.lit(status).alias("status"),
            )
            for n in TABLE_ORDER
        ]
    )


# export -------------------------------------------------------------------------


def mart_export(spark: SparkSession, season: Season, mart_root: str) -> DataFrame:
    """Store the six reporting views as one committed version; the fact partitioned by week.

    The flat fact is written first and the views derived from it are
    computed from the stored copy, so the eight-way join runs once.
    """
    store = TableSet(spark, mart_root)
    version = store.new_version()
    fact_path = f"{version}/race_results"
    fact = race_results(season)
    fact.write.mode("overwrite").partitionBy("week").parquet(fact_path)
    if not any(n.startswith("week=") for n in list_children(spark, fact_path)):
        spark.createDataFrame([], fact.schema).write.mode("overwrite").parquet(fact_path)  # without results there is no partition to hold the columns
    stored_fact = spark.read.parquet(fact_path).select(*fact.columns)
    views = {
        "competitor_dim": competitor_dim(season),
        "season_points": season_points(season, stored_fact),
        "weekly_trends": weekly_trends(stored_fact),
        "coach_scorecard": squad_scorecard(stored_fact, ["coach_name", "divisionID", "division_label"]),
        "nomination_audit": nomination_audit(season),
    }
    for name, df in views.items():
        df.write.mode("overwrite").parquet(f"{version}/{name}")
    write_text(spark, f"{version}/_COMMITTED", ",".join(VIEW_NAMES))
    return _union(
        [
            spark.read.parquet(f"{version}/{name}").agg(F.count("*").alias("rows")).select(
                F.lit(name).alias("view_name"), "rows"
            )
            for name in VIEW_NAMES
        ]
    )


# refresh ------------------------------------------------------------------------


def input_fingerprint(spark: SparkSession, tables_dir: str) -> str:
    """A digest of the input files' names, sizes and modification times."""
    fs, root = hadoop_fs(spark, tables_dir)
    items = []
    it = fs.listFiles(root, True)
    while it.hasNext():
        st = it.next()
        items.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(items)).encode()).hexdigest()[:16]


def refresh_run(spark: SparkSession, runs_dir: str, fingerprint: str) -> str:
    """The folder of the newest run if that run read this input, else a folder for a new run.

    An older run's records say nothing about what is published now, since a run on
    another input has replaced its outputs.
    """
    newest = max(list_children(spark, runs_dir), default="")
    name = newest if newest.endswith(f"-{fingerprint}") else f"{int(time.time() * 1000):015d}-{fingerprint}"
    return f"{runs_dir}/{name}"


def season_refresh(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Extract, load, then export, resuming from the last finished stage.

    Each stage commits its output atomically and then records a small stage
    file in the run's folder. The newest run is taken up again if it read the
    same input: its recorded stages are skipped and their committed output is
    reused. Any other input starts a new run, so the published tables always
    belong to the input refreshed last.
    """
    run_dir = refresh_run(spark, f"{root}/runs", input_fingerprint(spark, tables_dir))
    done = set(list_children(spark, run_dir))

    def record(stage: str, info: dict) -> None:
        write_text(spark, f"{run_dir}/{stage}.json", json.dumps(info))

    def recorded(stage: str) -> dict:
        return json.loads("".join(r[0] for r in spark.read.text(f"{run_dir}/{stage}.json").collect()))

    if "extract.json" in done:
        ex = recorded("extract")
    else:
        report = season_extract(spark, tables_dir, f"{root}/cleaned")
        ex = {"version": TableSet(spark, f"{root}/cleaned").current(), "rows": int(report.agg(F.sum("rows_out")).first()[0])}
        record("extract", ex)
    if "load.json" in done:
        ld = recorded("load")
    else:
        cleaned = Season.from_cleaned(spark, {n: spark.read.parquet(f"{ex['version']}/{_file(n)}") for n in TABLE_ORDER}, stored=True)
        report = season_load(spark, cleaned, f"{root}/published")
        rows = report.collect()
        ok = all(r["status"] == "loaded" for r in rows)
        ld = {
            "status": "done" if ok else "failed",
            "rows": sum(r["rows"] for r in rows) if ok else 0,
            "version": TableSet(spark, f"{root}/published").current() if ok else None,
        }
        record("load", ld)
    if ld["status"] != "done":
        xp = {"status": "skipped", "rows": 0}
    elif "export.json" in done:
        xp = recorded("export")
    else:
        published = Season.from_cleaned(spark, {n: spark.read.parquet(f"{ld['version']}/{_file(n)}") for n in TABLE_ORDER})
        report = mart_export(spark, published, f"{root}/mart")
        xp = {"status": "done", "rows": int(report.agg(F.sum("rows")).first()[0])}
        record("export", xp)
    return spark.createDataFrame(
        [("extract", "done", ex["rows"]), ("load", ld["status"], ld["rows"]), ("export", xp["status"], xp["rows"])],
        "stage string, status string, rows bigint",
    )


# incremental publishing ------------------------------------------------------------


def week_of_season(season: Season, week: int) -> Season:
    """The season with only the races and lanes of one week's meets, cut before any repair.

    Repairs never reach from one race into another, so the week's rows come out as in the whole season.
    """
    raw = season.raw
    meets = raw["meets"].where(F.col("weekOfCompetition") == week)
    events = raw["meet_events"].join(meets, "racemeetInstanceID", "left_semi")
    races = raw["races"].join(events, "racemeetEventInstanceID", "left_semi")
    lanes = raw["race_lanes"].join(races, "raceInstanceID", "left_semi")
    cut = {"meets": meets, "meet_events": events, "races": races, "race_lanes": lanes}
    return Season(season.spark, LazyTables(list(raw), lambda n: cut[n] if n in cut else raw[n]))


def publish_week(season: Season, fact_root: str, week: int) -> None:
    """Store one week's flat result fact as partition ``week`` of ``fact_root``, replacing only it.

    A week without rows replaces its partition by an empty one.
    """
    ensure_checkpoint_dir(season.spark)
    rows = race_results(week_of_season(season, week)).checkpoint()
    if rows.isEmpty():
        rows.drop("week").write.mode("overwrite").parquet(f"{fact_root}/week={week}")
    else:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("week").parquet(fact_root)


def weekly_incremental_publish(spark: SparkSession, season: Season, fact_root: str, weeks: list[int]) -> DataFrame:
    """Publish each week in turn, then report the stored rows per week partition."""
    for w in weeks:
        publish_week(season, fact_root, w)
    return spark.read.parquet(fact_root).groupBy("week").agg(F.count("*").alias("rows"))


def season_weeks(season: Season) -> list[int]:
    """The season's weeks, from the (bounded) meets lookup."""
    return sorted(r[0] for r in season.cleaned["meets"].select("weekOfCompetition").distinct().collect() if r[0] is not None)


# upsert -------------------------------------------------------------------------


def upsert_table(spark: SparkSession, root: str, name: str, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Merge ``updates`` into the current version of table ``name`` and commit the result."""
    store = TableSet(spark, root)
    current = store.read(_file(name))
    merged = merge_by_key(current, updates, keys)
    version = store.commit({_file(name): parquet_writer(merged)})
    return spark.read.parquet(f"{version}/{_file(name)}")


def store_table(spark: SparkSession, root: str, name: str, df: DataFrame) -> str:
    return TableSet(spark, root).commit({_file(name): parquet_writer(df)})


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    return TableSet(spark, root).read(_file(name))

# CSV extracts -------------------------------------------------------------------


def export_csv_extracts(season: Season, dst: str) -> None:
    """Write every cleaned table as a CSV extract ``<dst>/<table>.csv`` (header, fixed column order)."""
    from heatsheet.sources.csv import csv_sink

    for n in TABLE_ORDER:
        csv_sink(season.cleaned[n], f"{dst}/{n}.csv", season.cleaned[n].columns)


def load_csv_extracts(spark: SparkSession, src: str, published_root: str) -> DataFrame:
    """Read CSV extracts ``<src>/<table>.csv`` by header name, check every rule, publish all or none."""
    from heatsheet.sources.csv import csv_scan
    from heatsheet.spec import SPECS

    tables = {n: csv_scan(spark, f"{src}/{n}.csv", SPECS[n]) for n in TABLE_ORDER}
    return season_load(spark, Season.from_cleaned(spark, tables), published_root)
