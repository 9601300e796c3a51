"""Officials, season cards, clashes, public results, extract changes and CSV deliveries on made-up rows."""

import datetime as dt
import tempfile
from pathlib import Path

import pytest

from heatsheet.operators.changes import changes_between
from heatsheet.plans.officiating import duty_roster, officiating_load
from heatsheet.plans.season_cards import public_results, swimmer_season_card, timetable_clashes
from heatsheet.sources.csv import csv_scan, take_in
from heatsheet.sources.store import TableSet
from heatsheet.sources.tables import ensure_checkpoint_dir
from heatsheet.spec import OFFICIATING, SPECS, I, S, TableSpec
from tests.season_builder import MEETS, build, lane, race, swimmer

DAY = dt.date(2020, 1, 1)


def officiating(spark, duties):
    rows = {
        "officials": [("o1", "Al", "Roe", DAY, "ACTIVE"), ("o2", "Al", "Roe", DAY, "INACTIVE")],
        "role_types": [("r1", "Judge", None, 1), ("r2", "Starter", "starts", 1)],
        "official_racemeet_roles": duties,
    }
    tables = {n: spark.createDataFrame(r, OFFICIATING[n].schema) for n, r in rows.items()}
    return tables | {"meets": spark.createDataFrame(MEETS[:1], SPECS["meets"].schema)}


def test_two_column_key_rejects_a_load_and_keeps_what_is_published(spark):
    ensure_checkpoint_dir(spark)
    root = tempfile.mkdtemp(prefix="heatsheet-officials-")
    good = officiating(spark, [("o1", "m1", "r1"), ("o2", "m1", "r1")])
    assert {r["status"] for r in officiating_load(spark, good, root).collect()} == {"loaded"}
    before = TableSet(spark, root).current()
    bad = officiating(spark, [("o1", "m1", "r1"), ("o1", "m1", "r2"), (None, "m1", "r1"), ("o9", "m9", None)])
    found = {r["rule"]: r["violations"] for r in officiating_load(spark, bad, root).collect() if r["table_name"] == "official_racemeet_roles"}
    assert found == {
        "not_null:officialID": 1, "not_null:racemeetInstanceID": 0, "not_null:roleTypeID": 1, "primary_key:officialID,racemeetInstanceID": 3,
        "foreign_key:officialID": 1, "foreign_key:racemeetInstanceID": 1, "foreign_key:roleTypeID": 0,
    }
    assert TableSet(spark, root).current() == before


def test_roster_counts_repeats_once_and_lists_unstaffed_roles(spark):
    t = officiating(spark, [("o1", "m1", "r1"), ("o1", "m1", "r1"), ("o2", "m1", "r1"), ("o9", "m1", "r2")])
    got = {r["roleTypeID"]: (r["officials_assigned"], r["difference"], r["official_names"]) for r in duty_roster(t["officials"], t["role_types"], t["official_racemeet_roles"], t["meets"]).collect()}
    assert got == {"r1": (2, 1, "Al Roe, Al Roe"), "r2": (0, -1, "")}


@pytest.fixture()
def season(spark):
    return build(
        spark,
        swimmers=[swimmer("swmr01"), swimmer("swmr02"), swimmer("swmr03")],
        races=[race("r1", 1, 1, start="6:00 PM"), race("r2", 1, 2, start="18:00:00", pool="poolA "), race("r3", 2, 1)],
        lanes=[
            lane("l1", "r1", 1, "swmr01", "1st", 30.0, 1), lane("l2", "r1", 2, "swmr02", "2nd", 31.0, 2), lane("l3", "r1", 3, "swmr02", "3rd", 32.0, 3),
            lane("l4", "r2", 1, "swmr01", "DNS", None, 4), lane("l5", "r3", 1, "swmr02", "1st", 29.0, 5),
        ],
    )


def test_clashes_span_typed_forms_but_not_two_lanes_of_one_race(season):
    got = {(r["kind"], r["subject"], r["racemeetInstanceID"], r["start_time"], r["races"]) for r in timetable_clashes(season).collect()}
    assert got == {("swimmer", "swmr01", "m1", "18:00:00", 2), ("pool", "poolA", "m1", "18:00:00", 2)}


def test_season_card_covers_swimmers_who_never_raced(season):
    got = {r["swimmerID"]: r for r in swimmer_season_card(season).collect()}
    one, two, three = (got[f"swmr0{i}"] for i in (1, 2, 3))
    assert (one["freestyle_best"], one["freestyle_weeks"], one["breaststroke_weeks"], one["breaststroke_best"], one["breaststroke_rating"]) == (30.0, 1, 1, None, 1500.0)
    assert (two["freestyle_best"], two["weeks_attended"]) == (29.0, 2) and one["freestyle_rating"] > two["freestyle_rating"]
    assert (three["total_points"], three["weeks_attended"], three["medley_points"], three["medley_rating"]) == (0, 0, 0, None)


def test_public_ids_follow_the_secret_alone(season):
    ids = lambda secret: {r["raceLaneInstanceID"]: r["public_id"] for r in public_results(season, secret).collect()}
    first = ids("made-up secret")
    assert first == ids("made-up secret") and first["l1"] == first["l4"] != first["l2"] == first["l5"]
    assert not set(first.values()) & set(ids("another made-up secret").values())
    assert "made-up" not in public_results(season, "made-up secret")._jdf.queryExecution().toString()


def test_changes_swap_with_the_extracts(spark):
    frame = lambda rows: {"t": spark.createDataFrame(rows, "id string, a int, b string")}
    old, new = frame([("1", 1, None), ("2", 2, "x"), ("3", 3, "x")]), frame([("1", 1, None), ("2", None, "X"), ("4", 3, "x")])
    assert {tuple(r) for r in changes_between(old, new).collect()} == {("t", "2", "changed", "a,b"), ("t", "3", "removed", ""), ("t", "4", "added", "")}
    assert {tuple(r) for r in changes_between(new, old).collect()} == {("t", "2", "changed", "a,b"), ("t", "3", "added", ""), ("t", "4", "removed", "")}
    assert changes_between(old, old).count() == 0


PEOPLE = TableSpec("people", (("id", S), ("first", S), ("n", I)))


def deliver(files):
    root = tempfile.mkdtemp(prefix="heatsheet csv-")  # with a space, as a typed folder name may have
    for name, text in files.items():
        file = Path(root, name, "part.csv")
        file.parent.mkdir(parents=True)
        file.write_text(text)
    return root


def test_each_file_is_read_by_its_own_header(spark):
    root = deliver({"a": "id,first,n\n1,Al,1\n", "b": 'n,extra,first,id\n2,x,"B, o",2\n'})
    assert sorted(map(tuple, csv_scan(spark, root, PEOPLE).collect())) == [("1", "Al", 1), ("2", "B, o", 2)]
    with pytest.raises(ValueError, match="lacks n"):
        csv_scan(spark, deliver({"a": "id,first\n1,Al\n"}), PEOPLE)


def test_incomplete_deliveries_are_refused_as_a_whole(spark):
    root = deliver({"in/a": "id,first,n\n1, Al ,1\n1,,2\n", "in/b": "first,id\nBo,2\n", "in/c": "n,first,id\n"})
    got = {tuple(r) for r in take_in(spark, f"{root}/in", PEOPLE, f"{root}/stored", "id").collect()}
    assert got == {("a", 2, 1, "", "loaded"), ("b", 1, None, "n", "refused"), ("c", 0, 0, "", "loaded")}
    assert {tuple(r) for r in spark.read.parquet(f"{root}/stored").collect()} == {("a", "1", " Al ", 1), ("a", "1", None, 2)}
