"""Physical-plan properties that matter at scale."""

from heatsheet import catalog
from heatsheet.operators.quality import rows_with_repeated_key
from heatsheet.plans.season import Season


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_cartesian_products_or_python_rows(spark, sf_small):
    for name in ("race_results", "season_points", "nomination_audit", "rate_outliers", "constraint_audit", "meet_summary", "place_time_consistency"):
        text = plan(getattr(catalog, name)(spark, sf_small))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_lookups_broadcast_and_scans_pruned(spark, sf_small):
    assert "BroadcastHashJoin" in plan(catalog.slot_utilisation(spark, sf_small))
    scans = [line for line in plan(catalog.empty_slot_count(spark, sf_small)).splitlines() if "FileScan" in line]
    assert scans
    for line in scans:
        read = line.split("ReadSchema: ")[1]
        assert "timeTakenToCompleteRace" not in read and "laneTypeID" not in read


def test_keys_of_kept_rows_are_found_without_the_other_columns(spark, sf_small):
    kept = Season.read(spark, sf_small).cleaned["nominations"]
    assert "min_by" in plan(kept)
    keys = plan(kept.select("swimmerID", "racemeetEventInstanceID"))
    assert "min_by" not in keys and "SortAggregate" not in keys and "dateNominated" not in keys


def test_repeated_row_names_are_found_from_their_counts(spark):
    rows = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "id string")
    found = rows_with_repeated_key(rows, "t", "primary_key:id", ["id"], "id", True)
    assert sorted(r.row_key or "" for r in found.collect()) == ["", "a", "a"]
    assert "Join" not in plan(found)
