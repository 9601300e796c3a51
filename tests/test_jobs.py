"""Stored outputs: atomic table sets, load rejection, export, refresh and weekly partitions."""

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from heatsheet import catalog
from heatsheet.operators.merge import merge_by_key
from heatsheet.plans import jobs
from heatsheet.plans.reference_sql import VIEWS
from heatsheet.plans.season import Season
from heatsheet.sources.csv import csv_sink, read_csv_text
from heatsheet.sources.store import TableSet, parquet_writer
from heatsheet.spec import SPECS, TABLE_ORDER


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="heatsheet-job-")


def test_table_set_shows_only_committed_versions(spark, root):
    store = TableSet(spark, root)
    first = spark.range(3).toDF("x")
    store.commit({"t": parquet_writer(first)})
    half = store.new_version()
    spark.range(10).toDF("x").write.parquet(f"{half}/t")  # written but never committed
    assert store.read("t").count() == 3
    store.commit({"t": parquet_writer(spark.range(5).toDF("x"))})
    assert store.read("t").count() == 5


def test_extract_is_a_fixed_point(spark, sf_small, root):
    first = {r["table_name"]: r for r in jobs.season_extract(spark, sf_small, f"{root}/a").collect()}
    assert first["nominations"]["rows_dropped"] > 0
    version = TableSet(spark, f"{root}/a").current()
    again = jobs.season_extract(spark, version, f"{root}/b").collect()
    assert all(r["values_changed"] == 0 and r["rows_cleared"] == 0 and r["rows_dropped"] == 0 for r in again)


def test_rejected_load_keeps_published_tables(spark, sf_small, root):
    from tests.season_builder import build, lane, nomination, race, swimmer

    good = build(
        spark,
        swimmers=[swimmer("swmr01"), swimmer("swmr02")],
        races=[race("r1", 1, 1)],
        lanes=[lane("l1", "r1", 1, "swmr01", "1st", 30.0, 1), lane("l2", "r1", 2, None, None, None, 2)],
        nominations=[nomination("n1", "swmr02", 1, 1, 1)],
    )
    ok = jobs.season_load(spark, good, f"{root}/pub")
    assert {r["status"] for r in ok.collect()} == {"loaded"}
    published = TableSet(spark, f"{root}/pub")
    assert sorted(published.tables()) == sorted(f"{n}.parquet" for n in TABLE_ORDER)
    before = published.current()
    # The raw tables break rules (lower-case genders, unknown swimmers), so this load is rejected.
    report = jobs.season_load(spark, Season.read(spark, sf_small), f"{root}/pub")
    assert {r["status"] for r in report.collect()} == {"rejected"}
    assert sum(r["violations"] for r in report.collect()) > 1
    assert published.current() == before and len(published.versions()) == 1
    assert published.read("race_lanes.parquet").count() == 2


def test_export_and_weekly_partitions(spark, sf_small, root):
    season = Season.read(spark, sf_small)
    expected = {name: getattr(catalog, name)(spark, sf_small).count() for name in VIEWS}
    got = dict(jobs.mart_export(spark, season, f"{root}/mart").collect())
    assert got == expected
    mart = TableSet(spark, f"{root}/mart").current()
    week2 = spark.read.parquet(f"{mart}/race_results").where("week = 2").count()
    assert week2 == season.race_results.where("week = 2").count()
    fact = f"{root}/fact"
    jobs.weekly_incremental_publish(spark, season, fact, [1, 2, 3, 4])
    before = {r["week"]: r["rows"] for r in spark.read.parquet(fact).groupBy("week").count().withColumnRenamed("count", "rows").collect()}
    jobs.publish_week(season, fact, 3)
    after = {r["week"]: r["rows"] for r in spark.read.parquet(fact).groupBy("week").count().withColumnRenamed("count", "rows").collect()}
    assert before == after and sum(after.values()) == season.race_results.count()


def test_refresh_resumes_without_repeating(spark, sf_small, root):
    first = jobs.season_refresh(spark, sf_small, f"{root}/r").collect()
    assert [r["stage"] for r in first] == ["extract", "load", "export"]
    versions = TableSet(spark, f"{root}/r/cleaned").versions()
    second = jobs.season_refresh(spark, sf_small, f"{root}/r").collect()
    assert first == second
    assert TableSet(spark, f"{root}/r/cleaned").versions() == versions


def test_csv_round_trip(spark, sf_small, root):
    lanes = Season.read(spark, sf_small).cleaned["race_lanes"]
    cols = SPECS["race_lanes"].column_names
    csv_sink(lanes, f"{root}/csv", cols)
    first_line = spark.read.text(f"{root}/csv").first()[0]
    assert first_line == ",".join(cols)
    back = read_csv_text(spark, f"{root}/csv", cols).select(*[F.col(c).cast(t).alias(c) for c, t in SPECS["race_lanes"].columns])
    assert back.exceptAll(lanes).count() == 0 and lanes.exceptAll(back).count() == 0


def test_csv_extracts_load_losslessly(spark, root):
    from tests.season_builder import build, lane, nomination, race, swimmer

    # Made-up names with a comma and a quote, to exercise CSV quoting.
    good = build(
        spark,
        swimmers=[swimmer("swmr01", first='Jo, "JJ"'), swimmer("swmr02")],
        races=[race("r1", 1, 1)],
        lanes=[lane("l1", "r1", 1, "swmr01", "1st", 30.07, 1), lane("l2", "r1", 2, None, None, None, 2)],
        nominations=[nomination("n1", "swmr02", 1, 1, 1, "TBC")],
    )
    jobs.export_csv_extracts(good, f"{root}/csv")
    report = jobs.load_csv_extracts(spark, f"{root}/csv", f"{root}/pub")
    assert {r["status"] for r in report.collect()} == {"loaded"}
    store = TableSet(spark, f"{root}/pub")
    for n in TABLE_ORDER:
        back = store.read(f"{n}.parquet")
        assert sorted(back.collect()) == sorted(good.cleaned[n].collect()), n


def small_season(spark, root, name, time):
    """A made-up season that keeps every rule, stored as a tables folder."""
    from tests.season_builder import build, lane, nomination, race, swimmer

    season = build(
        spark,
        swimmers=[swimmer("swmr01"), swimmer("swmr02")],
        races=[race("r1", 1, 1), race("r2", 2, 1)],
        lanes=[lane("l1", "r1", 1, "swmr01", "1st", time, 1), lane("l2", "r2", 1, "swmr02", "1st", time, 2)],
        nominations=[nomination("n1", "swmr02", 1, 1, 1)],
    )
    for n in TABLE_ORDER:
        season.raw[n].coalesce(1).write.parquet(f"{root}/{name}/{n}.parquet")
    return f"{root}/{name}"


def published_times(spark, root):
    return {r[0] for r in TableSet(spark, f"{root}/published").read("race_lanes.parquet").select("timeTakenToCompleteRace").collect()}


def test_refresh_publishes_the_input_refreshed_last(spark, root):
    a, b = small_season(spark, root, "a", 30.0), small_season(spark, root, "b", 40.0)
    out = f"{root}/refresh"
    for tables, time in ((a, 30.0), (b, 40.0), (a, 30.0)):
        assert {r["status"] for r in jobs.season_refresh(spark, tables, out).collect()} == {"done"}
        assert published_times(spark, out) == {time}


def test_refresh_recovers_from_a_stop_after_every_stage(spark, root, monkeypatch):
    tables, out, write = small_season(spark, root, "a", 30.0), f"{root}/refresh", jobs.write_text
    for stage in ("extract", "load", "export"):

        def stop(session, path, text, stage=stage):
            if path.endswith(f"{stage}.json"):
                raise KeyboardInterrupt
            write(session, path, text)

        monkeypatch.setattr(jobs, "write_text", stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.season_refresh(spark, tables, out)
    monkeypatch.setattr(jobs, "write_text", write)
    assert [r["status"] for r in jobs.season_refresh(spark, tables, out).collect()] == ["done"] * 3
    assert published_times(spark, out) == {30.0}


def test_emptied_and_changed_weeks_replace_only_themselves(spark, root):
    from tests.season_builder import build, lane, race, swimmer

    def season(lanes):
        return build(spark, swimmers=[swimmer("swmr01"), swimmer("swmr02")], races=[race("r1", 1, 1), race("r2", 2, 1)], lanes=lanes)

    one, two = lane("l1", "r1", 1, "swmr01", "1st", 30.0, 1), lane("l2", "r2", 1, "swmr02", "1st", 31.0, 2)
    more = lane("l3", "r1", 2, "swmr02", "2nd", 33.0, 3)
    fact = f"{root}/fact"
    assert dict(jobs.weekly_incremental_publish(spark, season([one, two]), fact, [1, 2]).collect()) == {1: 1, 2: 1}
    before = sorted(os.listdir(f"{fact}/week=1"))
    jobs.publish_week(season([one, more]), fact, 2)  # week 2 has no rows any more
    assert sorted(os.listdir(f"{fact}/week=1")) == before
    assert {r["raceLaneInstanceID"] for r in spark.read.parquet(fact).collect()} == {"l1"}
    jobs.publish_week(season([one, more]), fact, 1)
    assert {r["raceLaneInstanceID"] for r in spark.read.parquet(fact).collect()} == {"l1", "l3"}


def test_merge_takes_the_newest_of_repeated_keys_and_can_be_repeated(spark):
    target = spark.createDataFrame([("a", 1, 0), ("b", 1, 0)], "k string, v int, at int")
    updates = spark.createDataFrame([("a", 9, 1), ("a", 5, 2), ("c", 7, 1)], "k string, v int, at int")
    once = merge_by_key(target, updates, ["k"], newest="at")
    assert sorted(map(tuple, once.collect())) == [("a", 5, 2), ("b", 1, 0), ("c", 7, 1)]
    assert sorted(merge_by_key(once, updates, ["k"], newest="at").collect()) == sorted(once.collect())
