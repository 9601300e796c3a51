"""A tiny hand-built season for edge-case tests.

All names, IDs and results here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from heatsheet.plans.season import Season
from heatsheet.spec import SPECS

COACHES = [("coach01", "Ann", "Lee", dt.date(2020, 1, 1)), ("coach02", "Bo", "Kim", dt.date(2021, 1, 1))]
DIVISIONS = [("div01", 13, "M", "coach01"), ("div02", 13, "F", "coach02"), ("div03", 14, "M", "coach01")]
EVENT_TYPES = [
    ("ev01", "50m freestyle", "freestyle", 50, 1, "individual"),
    ("ev02", "50m breaststroke", "breaststroke", 50, 1, "individual"),
    ("ev03", "50m butterfly", "butterfly", 50, 1, "individual"),
    ("ev04", "50m backstroke", "backstroke", 50, 1, "individual"),
    ("ev05", "100m individual medley", "medley", 25, 4, "medley"),
]
LANE_TYPES = [(f"lane0{i}", i) for i in range(1, 9)]
RESULT_TYPES = [(f"result0{i}", p, 9 - i) for i, p in enumerate(["1st", "2nd", "3rd", "4th", "5th", "6th", "7th", "8th"], start=1)] + [
    ("result09", "DNS", 0),
    ("result10", "DNF", 0),
    ("result11", "DSQ", 0),
]
MEETS = [(f"m{w}", w, dt.date(2025, 3, 1) + dt.timedelta(days=7 * (w - 1)), "17:00:00") for w in range(1, 5)]
MEET_EVENTS = [(f"rme{w}{e}", "17:30:00", f"m{w}", f"ev0{e}") for w in range(1, 5) for e in range(1, 6)]
RESULT = {r[1]: r[0] for r in RESULT_TYPES}


def swimmer(sid: str, first: str = "Sam", last: str = "Doe", age: int = 13, gender: str = "M", div: str = "div01"):
    return (sid, first, last, dt.date(2012, 1, 1), age, gender, div)


def race(rid: str, week: int, event: int, div: str = "div01", start: str = "18:00:00", pool: str = "poolA"):
    return (rid, start, pool, div, f"rme{week}{event}")


def lane(lid: str, rid: str, lane_no: int, sid: str | None, place: str | None, time: float | None, row_no: int):
    return (lid, time, rid, f"lane0{lane_no}", sid, RESULT[place] if place else None, row_no)


def nomination(nid: str, sid: str, week: int, event: int, row_no: int, date: str | None = "2025-02-20"):
    return (nid, date, f"rme{week}{event}", sid, row_no)


def build(spark, swimmers=(), races=(), lanes=(), nominations=(), **overrides) -> Season:
    rows = {
        "coaches": COACHES,
        "divisions": DIVISIONS,
        "event_types": EVENT_TYPES,
        "lane_types": LANE_TYPES,
        "result_types": RESULT_TYPES,
        "meets": MEETS,
        "meet_events": MEET_EVENTS,
        "swimmers": list(swimmers),
        "nominations": list(nominations),
        "races": list(races),
        "race_lanes": list(lanes),
    }
    rows.update(overrides)
    tables = {n: spark.createDataFrame(r, SPECS[n].schema) for n, r in rows.items()}
    return Season(spark, tables)
