"""Edge cases of the cleaning, views and reports on tiny hand-built seasons."""


from heatsheet.operators.clean import dedupe_keep_first, null_out_duplicates
from heatsheet.plans import checks, reports
from heatsheet.plans.season import coach_scorecard, nomination_audit, season_points
from tests.season_builder import build, lane, nomination, race, swimmer


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(tuple(r) for r in df.collect())


def test_swimmer_in_two_lanes_keeps_first_typed(spark):
    season = build(
        spark,
        swimmers=[swimmer("swmr01")],
        races=[race("r1", 1, 1)],
        lanes=[lane("l6", "r1", 6, "swmr01", "2nd", 31.0, 1), lane("l1", "r1", 1, "swmr01", "1st", 30.0, 2)],
    )
    out = {r["raceLaneInstanceID"]: r for r in season.cleaned["race_lanes"].collect()}
    assert out["l6"]["swimmerID"] == "swmr01" and out["l6"]["resultTypeID"] == "result02"
    assert out["l1"]["swimmerID"] is None and out["l1"]["resultTypeID"] is None
    assert out["l1"]["timeTakenToCompleteRace"] == 30.0 and out["l1"]["laneTypeID"] == "lane01"


def test_null_out_duplicates_laws(spark):
    df = spark.createDataFrame(
        [("a", "r1", "s1", 3), ("b", "r1", "s1", 1), ("c", "r1", None, 2), ("d", "r1", None, 4), ("e", "r2", "s1", 5)],
        "id string, race string, sw string, row_no long",
    )
    once = null_out_duplicates(df, ["race", "sw"], "row_no", ["sw"], "id")
    twice = null_out_duplicates(once, ["race", "sw"], "row_no", ["sw"], "id")
    assert once.count() == df.count()
    assert rows(once) == rows(twice)
    assert rows(once) == [("a", "r1", None, 3), ("b", "r1", "s1", 1), ("c", "r1", None, 2), ("d", "r1", None, 4), ("e", "r2", "s1", 5)]


def test_dedupe_keeps_sheet_order_not_id_order(spark):
    df = spark.createDataFrame(
        [("nom46", "swmr01", "rme11", 1), ("nom23", "swmr01", "rme11", 2), ("nom50", None, "rme11", 3), ("nom51", None, "rme11", 4)],
        "nominationInstanceID string, swimmerID string, racemeetEventInstanceID string, row_no long",
    )
    kept = dedupe_keep_first(df, ["swimmerID", "racemeetEventInstanceID"], "row_no")
    assert rows(kept, "nominationInstanceID") == [("nom46",), ("nom50",)]


def test_nomination_ids_are_repaired_before_dedupe(spark):
    season = build(
        spark,
        swimmers=[swimmer("swmr01")],
        nominations=[nomination("n2", " swmr1", 1, 1, 5), nomination("n1", "swmr001", 1, 1, 7, "2025-02-01 10:00:00")],
    )
    assert rows(season.cleaned["nominations"]) == [("n2", "2025-02-20", "rme11", "swmr01", 5)]


def test_result_less_swim_counts_as_completed(spark):
    season = build(spark, swimmers=[swimmer("swmr01")], races=[race("r1", 1, 1)], lanes=[lane("l1", "r1", 1, "swmr01", None, 30.0, 1)])
    r = season.race_results.first()
    assert r["completed_flag"] == 1 and r["points"] is None and r["positionResult"] is None
    assert season.weekly_trends.count() == 1


def test_race_division_versus_own_division(spark):
    season = build(
        spark,
        swimmers=[swimmer("swmr01", div="div01"), swimmer("swmr02", div="div02", gender="F")],
        races=[race("r1", 1, 1, div="div03")],
        lanes=[lane("l1", "r1", 1, "swmr01", "1st", 30.0, 1)],
    )
    assert season.race_results.first()["divisionID"] == "div03"
    sp = {r["swimmerID"]: r for r in season_points(season).collect()}
    assert sp["swmr01"]["divisionID"] == "div01" and sp["swmr01"]["total_points"] == 8
    never = sp["swmr02"]
    assert (never["races_entered"], never["races_completed"], never["total_points"], never["wins"], never["dnf_dsq"]) == (0, None, 0, 0, 0)


def test_dns_counts_as_raced_in_audit(spark):
    season = build(
        spark,
        swimmers=[swimmer("swmr01"), swimmer("swmr02")],
        races=[race("r1", 1, 1)],
        lanes=[lane("l1", "r1", 1, "swmr01", "DNS", None, 1), lane("l2", "r1", 2, "swmr02", "1st", 30.0, 2)],
        nominations=[nomination("n1", "swmr01", 1, 1, 1), nomination("n2", "swmr01", 2, 1, 2)],
    )
    got = rows(nomination_audit(season), "swimmerID", "racemeetEventInstanceID", "status")
    assert got == [
        ("swmr01", "rme11", "Nominated and raced"),
        ("swmr01", "rme21", "Nominated but did not race"),
        ("swmr02", "rme11", "Raced but did not nominate"),
    ]


def _freestyle_history(spark, swims):
    """One heat per swim, so a swimmer may swim a stroke twice in a week."""
    swimmers = sorted({s for s, *_ in swims})
    return build(
        spark,
        swimmers=[swimmer(s) for s in swimmers],
        races=[race(f"r{i}", w, 1) for i, (_, w, _, _) in enumerate(swims)],
        lanes=[lane(f"l{i}", f"r{i}", 1, s, p, t, i) for i, (s, w, p, t) in enumerate(swims)],
    )


def test_improvement_skips_failed_weeks(spark):
    season = _freestyle_history(spark, [("swmr01", 1, "1st", 32.0), ("swmr01", 2, "DNF", None), ("swmr01", 3, "1st", 30.5)])
    got = rows(reports.period_improvement(season))
    assert got == [("Sam Doe", "13M", 3, 30.5, 32.0, 1.5)]


def test_leaderboard_dense_ranks(spark):
    # (points, wins) of (16, 2), (16, 2), (16, 1), (0, 0) across four swimmers.
    swims = []
    for s, places in [("swmr01", ["1st", "1st", "2nd", "8th"]), ("swmr02", ["1st", "1st", "2nd", "8th"]), ("swmr03", ["1st", "2nd", "2nd", "7th"]), ("swmr04", ["DNS"] * 4)]:
        for w, p in enumerate(places, start=1):
            swims.append((s, w, p, 30.0 if p != "DNS" else None))
    season = _freestyle_history(spark, swims)
    got = rows(reports.group_leaderboard(season), "swimmer_name", "division_rank", "total_points", "wins")
    assert [(r[1], r[2], r[3]) for r in got] == [(1, 24, 2), (1, 24, 2), (2, 24, 1)]


def test_empty_audit_summary_is_nulls(spark):
    season = build(spark)
    assert tuple(reports.reconciliation_summary(season).first()) == (None, None, None, None)


def test_full_attendance_keeps_repeated_names(spark):
    swims = [(s, w, "1st", 30.0) for s in ("swmr01", "swmr02") for w in range(1, 5)]
    season = _freestyle_history(spark, swims)
    assert rows(reports.full_attendance(season)) == [("13M", 2, "Sam Doe, Sam Doe")]


def test_rate_outliers_pooled_baseline(spark):
    swims = []
    outcomes = {"swmr01": ["DNF", "1st", "1st", "1st"], "swmr02": ["1st"] * 4, "swmr03": ["DSQ", "DSQ"]}
    for s, res in outcomes.items():
        for w, p in enumerate(res, start=1):
            swims.append((s, w, p, 30.0))
    season = _freestyle_history(spark, swims)
    got = rows(reports.rate_outliers(season))
    assert got == [("Sam Doe", "13M", 4, 1, 25.0, 12.5)]


def test_slot_utilisation_counts_cleared_lanes_as_unused(spark):
    lanes = [lane(f"l{i}", "r1", i, f"swmr0{i}", "1st", 30.0, i) for i in range(1, 6)]
    lanes.append(lane("l6", "r1", 6, "swmr01", "2nd", 31.0, 6))
    lanes += [lane("l7", "r1", 7, None, None, None, 7), lane("l8", "r1", 8, None, None, None, 8)]
    season = build(spark, swimmers=[swimmer(f"swmr0{i}") for i in range(1, 6)], races=[race("r1", 1, 1)], lanes=lanes)
    assert rows(reports.slot_utilisation(season)) == [("50m freestyle", "freestyle", 8, 5, 62.5)]
    assert checks.empty_slot_count(season).first()[0] == 3


def test_category_coverage_lists_every_week_result(spark):
    """swmr01 misses the medley, swmr03 and swmr02 swam all three strokes: the lower ID is picked, with the backstroke too."""
    entered = {"swmr01": (1, 3), "swmr03": (1, 3, 5), "swmr02": (1, 3, 4, 5)}
    ids = sorted(entered)
    season = build(
        spark,
        swimmers=[swimmer(s, first=s) for s in ids],
        races=[race(f"r{e}", 2, e, start=f"1{e}:00:00") for e in (1, 3, 4, 5)] + [race("other", 3, 2)],
        lanes=[lane(f"l{s}{e}", f"r{e}", ids.index(s) + 1, s, "2nd", 30.0 + e, 10 * e + ids.index(s)) for s in ids for e in entered[s]]
        + [lane("later", "other", 1, "swmr02", "1st", 20.0, 99)],
    )
    got = rows(reports.category_coverage(season), "competitor", "race_start_time", "result", "time_seconds", "points")
    assert got == [("swmr02 Doe", f"1{e}:00:00", "2nd", 30.0 + e, 7) for e in (1, 3, 4, 5)]


def test_running_counts_rows_and_range_frames(spark):
    season = _freestyle_history(spark, [("swmr01", 1, "1st", 30.0), ("swmr01", 1, "2nd", 31.0), ("swmr01", 2, "1st", 29.0)])
    hist = rows(reports.entity_history(season, swimmer_id="swmr01"), "week", "time_seconds", "running_avg_seconds", "races_so_far")
    assert hist == [(1, 30.0, 30.0, 2), (1, 31.0, 30.5, 2), (2, 29.0, 30.0, 3)]
    ra = rows(reports.running_average(season), "week", "time_seconds", "races_so_far")
    assert ra == [(1, 30.0, 1), (1, 31.0, 2), (2, 29.0, 3)]


def test_scorecard_failure_rate_counts_dns_entries(spark):
    season = _freestyle_history(spark, [("swmr01", 1, "DNS", None), ("swmr01", 2, "DNF", None), ("swmr01", 3, "1st", 30.0), ("swmr01", 4, "2nd", 30.0)])
    r = coach_scorecard(season).first()
    assert (r["races_entered"], r["dnf_dsq"], r["dnf_dsq_rate_pct"], r["points_per_swimmer"]) == (4, 1, 25.0, 15.0)


def test_check_rules_on_planted_faults(spark):
    season = build(
        spark,
        swimmers=[swimmer("swmr01", gender="m", age=30, div="div99"), swimmer("swmr01")],
        races=[race("r1", 1, 1)],
        lanes=[lane("l1", "r1", 1, None, None, None, 1), lane("l2", "r1", 2, None, None, None, 2), lane("l3", "r1", 3, "swmrX", None, None, 3)],
    )
    assert rows(checks.check_unique(season)) == []
    assert rows(checks.check_allowed_values(season)) == [("swimmers", "gender", "m", 1)]
    assert rows(checks.check_range(season)) == [("swimmers", "age", 30, 1)]
    assert rows(checks.check_primary_key(season)) == [("swimmers", "swmr01", 2)]
    fk = rows(checks.check_foreign_keys(season))
    assert fk == [("race_lanes", "swimmerID", "l3", "swmrX"), ("swimmers", "divisionID", "swmr01", "div99")]
    audit = rows(checks.constraint_audit(season))
    assert ("swimmers", "primary_key:swimmerID", "swmr01") in audit and audit.count(("swimmers", "primary_key:swimmerID", "swmr01")) == 2
    assert ("race_lanes", "foreign_key:swimmerID", "l3") in audit
