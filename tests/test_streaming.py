"""Streams reach the same state whatever the arrival order, and survive a restart."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from heatsheet.plans.season import Season, clean_nominations
from heatsheet.spec import SPECS
from heatsheet.streaming import season_streams as live
from tests.season_builder import build, lane, race


def test_earlier_row_arriving_later_wins_after_restart(spark):
    run = tempfile.mkdtemp(prefix="heatsheet-stream-")
    schema = SPECS["nominations"].schema
    # Made-up sign-ups; the row typed first (row_no 1) arrives last.
    batches = [
        [("n3", "2025-02-01", "rme01", "swmr1", 3), ("n4", "TBC", "rme02", "swmr02", 4)],
        [("n2", "2025-02-02 09:00:00", "rme01", " swmr01\t", 2)],
        [("n1", None, "rme01", "swmr001", 1), ("n5", "2025-02-03", "rme02", "swmr03", 5)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{run}/src")
        stream = spark.readStream.schema(schema).parquet(f"{run}/src")
        live.start_nomination_stream(stream, f"{run}/state", f"{run}/ck").awaitTermination()
        if i == 1:
            live.compact_nominations(spark, f"{run}/state")
    got = sorted(tuple(r) for r in live.stored_nominations(spark, f"{run}/state").collect())
    everything = spark.createDataFrame([r for b in batches for r in b], schema)
    expected = sorted(tuple(r) for r in clean_nominations(everything).collect())
    assert got == expected
    assert ("n1", None, "rme01", "swmr01", 1) in got
    me = spark.createDataFrame([("rme01",), ("rme02",), ("rme03",)], "racemeetEventInstanceID string")
    counts = {r[0]: tuple(r[1:]) for r in live.nomination_counts(spark, f"{run}/state", me).collect()}
    assert counts == {"rme01": (1, 3, 1), "rme02": (2, 2, 2), "rme03": (0, 0, 0)}


def test_lane_stream_matches_batch_points(spark, sf_small):
    run = tempfile.mkdtemp(prefix="heatsheet-lanes-")
    static = Season.read(spark, sf_small)
    raw = static.raw["race_lanes"]
    for i in (1, 0):
        raw.where((F.col("row_no") % 2) == i).write.mode("append").parquet(f"{run}/src")
        stream = spark.readStream.schema(raw.schema).parquet(f"{run}/src")
        live.start_lane_stream(stream, static, f"{run}/state", f"{run}/ck", publish_leaderboard=True).awaitTermination()
    from heatsheet.plans.reports import group_leaderboard
    from heatsheet.plans.season import season_points

    assert sorted(live.live_season_points(static, spark, f"{run}/state").collect()) == sorted(season_points(static).collect())
    assert sorted(live.published_leaderboard(spark, f"{run}/state").collect()) == sorted(group_leaderboard(static).collect())


def test_corrections_in_time_count_in_any_order(spark, tmp_path):
    """Made-up corrections: one sent on the last day that arrives last, a repeat, and one sent a day too late."""
    season = build(spark, races=[race("r1", 1, 1)], lanes=[lane(f"l{i}", "r1", i, None, None, 30.0 + i, i) for i in (1, 2, 3)])
    schema, day = "raceLaneInstanceID string, time_seconds double, submitted date", lambda d: dt.date(2025, 3, d)  # the meet is on the 1st
    source, root = str(tmp_path / "in"), str(tmp_path / "state")
    for batch in [[("l1", 29.0, day(2)), ("l2", 1.0, day(5)), ("other", 1.0, day(1))], [("l2", 30.5, day(4)), ("l1", 29.0, day(2))]]:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(source)
        live.start_correction_stream(spark.readStream.schema(schema).parquet(source), season, root, str(tmp_path / "checkpoint")).awaitTermination()
    got = {tuple(r) for r in live.corrected_times(season, spark, root).collect()}
    assert got == {("l1", 29.0, day(2), "applied"), ("l2", 30.5, day(4), "applied"), ("l3", 33.0, None, None)}
    assert live.corrected_times(season, spark, str(tmp_path / "nothing yet")).where("status IS NOT NULL").count() == 0


def test_streams_keep_no_state_of_their_own(spark, tmp_path):
    """Made-up sign-ups: each batch is stored by itself, and the checkpoint holds no second copy of all keys."""
    schema, run = SPECS["nominations"].schema, str(tmp_path)
    for n in (2, 1):
        spark.createDataFrame([(f"n{n}", None, "rme01", "swmr01", n)], schema).coalesce(1).write.mode("append").parquet(f"{run}/in")
        live.start_nomination_stream(spark.readStream.schema(schema).parquet(f"{run}/in"), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    assert [r.row_no for r in live.stored_nominations(spark, f"{run}/out").collect()] == [1]
    assert (tmp_path / "checkpoint" / "offsets").exists() and not (tmp_path / "checkpoint" / "state").exists()


def test_lanes_are_replaced_without_stream_state(spark, tmp_path):
    """Made-up lanes: a swimmer's first lane of a race arrives after the second one."""
    season, run = build(spark, races=[race("r1", 1, 1)], lanes=[]), str(tmp_path)
    for n in (2, 1):
        rows = spark.createDataFrame([lane(f"l{n}", "r1", n, "swmr01", None, 30.0, n)], SPECS["race_lanes"].schema)
        rows.coalesce(1).write.mode("append").parquet(f"{run}/in")
        live.start_lane_stream(spark.readStream.schema(rows.schema).parquet(f"{run}/in"), season, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    assert [r.raceLaneInstanceID for r in live.stored_lanes(spark, f"{run}/out").collect()] == ["l1"]
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_counts_add_up_over_batches_without_stream_state(spark, tmp_path):
    """Made-up sign-ups for one event; two of them are the same swimmer's and arrive in different batches."""
    schema, run = SPECS["nominations"].schema, str(tmp_path)
    for batch in ([("n1", None, "rme01", "swmr1", 1), ("n2", None, "rme01", "swmr02", 2)], [("n3", None, "rme01", "swmr01", 3)], []):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{run}/in")
        live.start_nomination_stream(spark.readStream.schema(schema).parquet(f"{run}/in"), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    events = spark.createDataFrame([("rme01",)], "racemeetEventInstanceID string")
    assert [tuple(r) for r in live.nomination_counts(spark, f"{run}/out", events).collect()] == [("rme01", 2, 3, 2)]
    assert not (tmp_path / "checkpoint" / "state").exists()
