"""Components against a brute-force union-find, rating behaviour, and model quality."""

import pytest
from pyspark.sql import functions as F

from heatsheet import catalog
from heatsheet.operators.models import roc_auc
from heatsheet.operators.rating import fit_ratings
from heatsheet.plans.season import Season


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for e, g in edges:
        find(e)
        if g in by_group:
            a, b = find(e), find(by_group[g])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_group[g] = e
    comps = {}
    for e in parent:
        comps.setdefault(find(e), []).append(e)
    return {e: (min(m), len(m)) for m in comps.values() for e in m}


def test_components_on_season(spark, sf_small):
    season = Season.read(spark, sf_small)
    edges = [tuple(r) for r in season.race_results.select("swimmerID", "raceInstanceID").collect()]
    got = {r[0]: (r[1], r[2]) for r in catalog.head_to_head_components(spark, sf_small).collect()}
    assert got == union_find(edges)


def test_rating_orders_a_consistent_winner_first(spark):
    # Made-up results: "w" always wins, "l" always loses, over four weeks.
    rows = []
    for week in range(1, 5):
        for place, who in enumerate(["w", "m", "l"], start=1):
            rows.append((who, "freestyle", f"r{week}", week, place))
    df = spark.createDataFrame(rows, "s string, stroke string, race string, week int, finish int")
    r = {x["s"]: x["rating"] for x in fit_ratings(df, "s", ["stroke"], "race", "week", "finish").collect()}
    assert r["w"] > r["m"] > r["l"]
    assert abs(sum(r.values()) - 3 * 1500) < 1e-6


def test_models_beat_their_baselines(spark, sf_mid):
    season = Season.read(spark, sf_mid)
    pred = catalog.next_time_model(spark, sf_mid)
    rr = season.race_results.where((F.col("completed_flag") == 1) & F.col("time_seconds").isNotNull())
    target = rr.where("week = 4").select("raceLaneInstanceID", "swimmerID", "strokeType", "time_seconds")
    last = (
        rr.where("week < 4")
        .groupBy("swimmerID", "strokeType")
        .agg(F.max_by("time_seconds", F.struct("week", "time_seconds")).alias("last"))
    )
    joined = target.join(last, ["swimmerID", "strokeType"]).join(pred, ["raceLaneInstanceID", "swimmerID"])
    m = joined.agg(
        F.avg(F.abs(F.col("predicted_seconds") - F.col("time_seconds"))).alias("model"),
        F.avg(F.abs(F.col("last") - F.col("time_seconds"))).alias("base"),
    ).first()
    assert m["model"] <= m["base"]
    assert pred.count() == target.count() and pred.where("predicted_seconds <= 0").count() == 0

    risk = catalog.dnf_risk_model(spark, sf_mid)
    observed = season.race_results.where("week = 4").agg(F.avg(F.col("positionResult").isin("DNF", "DSQ").cast("double"))).first()[0]
    assert abs(risk.agg(F.avg("risk")).first()[0] - observed) <= 0.01

    noshow = catalog.no_show_model(spark, sf_mid)
    labels = catalog.nomination_audit(spark, sf_mid).select(
        "swimmerID", "racemeetEventInstanceID", (F.col("status") == "Nominated but did not race").cast("int").alias("y")
    )
    assert roc_auc(noshow.join(labels, ["swimmerID", "racemeetEventInstanceID"]), "y", "no_show_probability") >= 0.53


def test_sketches_within_error(spark, sf_mid):
    season = Season.read(spark, sf_mid)
    races = season.cleaned["races"].select("raceInstanceID", "racemeetEventInstanceID")
    exact = dict(
        season.race_results.join(races, "raceInstanceID").groupBy("racemeetEventInstanceID").agg(F.countDistinct("swimmerID")).collect()
    )
    for r in catalog.approx_distinct_swimmers_by_event(spark, sf_mid).collect():
        assert abs(r["approx_swimmers"] - exact[r["racemeetEventInstanceID"]]) <= 0.05 * exact[r["racemeetEventInstanceID"]]
    times = {}
    for r in season.weekly_trends.select("strokeType", "division_label", "time_seconds").collect():
        times.setdefault((r[0], r[1]), []).append(r[2])
    import math

    for r in catalog.approx_time_quantiles(spark, sf_mid).collect():
        vals = sorted(times[(r["strokeType"], r["division_label"])])
        n = len(vals)
        tol = math.ceil(0.01 * n)
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            exact_pos = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(p - exact_pos) <= tol for p in positions)


@pytest.mark.parametrize("model", ["no_show_model", "next_time_model", "dnf_risk_model"])
def test_models_fit_on_stored_features(spark, sf_small, model):
    """Fitting reads its rows many times, so the season must not be joined again for each time."""
    plan = getattr(catalog, model)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "-features/" in plan and "race_lanes.parquet" not in plan and "nominations.parquet" not in plan
