"""The published views on a small made-up season, against rows worked out by hand."""

import datetime as dt

import pytest
from season_builder import build, lane, race, swimmer

from heatsheet.plans import checks, reports
from heatsheet.plans.season import coach_scorecard, season_points


@pytest.fixture(scope="module")
def season(spark):
    return build(
        spark,
        swimmers=[swimmer("swmr01", "Al", "Ray"), swimmer("swmr02", "Di", "Poe", gender="F", div="div02"), swimmer("swmr03", "Ed", "Fox")],
        races=[race("r1", 1, 1), race("r2", 2, 5, pool="poolB")],
        lanes=[
            lane("l1", "r1", 1, "swmr01", "1st", 30.5, 1),
            lane("l2", "r1", 2, "swmr02", "DNF", None, 2),
            lane("l3", "r1", 3, None, None, None, 3),
            lane("l4", "r2", 4, "swmr01", "2nd", 80.0, 4),
        ],
    )


def test_race_results(season):
    got = {r.raceLaneInstanceID: r.asDict() for r in season.race_results.collect()}
    assert sorted(got) == ["l1", "l2", "l4"]
    assert got["l4"] == {
        "raceLaneInstanceID": "l4", "time_seconds": 80.0, "lane_number": 4, "swimmerID": "swmr01", "swimmer_name": "Al Ray", "swimmer_age": 13,
        "swimmer_gender": "M", "divisionID": "div01", "division_label": "13M", "coachID": "coach01", "coach_name": "Ann Lee", "raceInstanceID": "r2",
        "poolLocation": "poolB", "race_start_time": "18:00:00", "eventTypeID": "ev05", "strokeType": "medley", "eventDescription": "100m individual medley",
        "total_distance_m": 100, "racemeetInstanceID": "m2", "week": 2, "racemeetDate": dt.date(2025, 3, 8), "resultTypeID": "result02",
        "positionResult": "2nd", "points": 7, "completed_flag": 1,
    }
    assert (got["l2"]["division_label"], got["l2"]["completed_flag"], got["l2"]["points"]) == ("13M", 0, 0)


def test_competitor_dim(season):
    got = {r.swimmerID: (r.swimmer_name, r.division_label, r.coach_name) for r in season.competitor_dim.collect()}
    assert got == {"swmr01": ("Al Ray", "13M", "Ann Lee"), "swmr02": ("Di Poe", "13F", "Bo Kim"), "swmr03": ("Ed Fox", "13M", "Ann Lee")}


def test_season_points(season):
    got = {r.swimmerID: (r.races_entered, r.races_completed, r.total_points, r.wins, r.dnf_dsq) for r in season_points(season).collect()}
    assert got == {"swmr01": (2, 2, 15, 1, 0), "swmr02": (1, 0, 0, 0, 1), "swmr03": (0, None, 0, 0, 0)}


def test_coach_scorecard(season):
    got = [r.asDict() for r in coach_scorecard(season).collect()]
    assert got == [{
        "coach_name": "Ann Lee", "divisionID": "div01", "division_label": "13M", "swimmer_count": 2, "races_entered": 3, "races_completed": 2,
        "total_points": 15, "points_per_swimmer": 7.5, "wins": 1, "dnf_dsq": 1, "dnf_dsq_rate_pct": 33.33,
    }]


def test_group_roster_and_slots(season):
    roster = {r.divisionID: (r.coach, r.swimmers) for r in checks.group_roster(season).collect()}
    assert roster == {"div01": ("Ann Lee", 2), "div02": ("Bo Kim", 1), "div03": ("Ann Lee", 0)}
    slots = {tuple(r) for r in reports.slot_utilisation(season).collect()}
    assert slots == {("50m freestyle", "freestyle", 3, 2, 66.7), ("100m individual medley", "medley", 1, 1, 100.0)}
