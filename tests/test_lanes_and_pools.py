"""Pool load against brute force, planted lane effects, and summaries by week against exact answers."""

import math
import random

import pytest
from pyspark.sql import functions as F

from heatsheet import catalog
from heatsheet.plans.lanes_and_pools import lane_advantage, pool_peak_load
from heatsheet.plans.season import Season
from heatsheet.plans.week_summaries import add_week_summaries, spans_of_weeks
from heatsheet.sources.tables import new_run_dir
from tests.season_builder import build, lane, race, swimmer


def test_peak_load_matches_brute_force(spark):
    draw = random.Random(3)
    races, lanes, spans = [], [], {}
    for i in range(150):
        start, pool, week = draw.randrange(86300, 86400) if i % 3 else draw.randrange(100), draw.choice(["A", "B ", "B"]), draw.choice([1, 2])
        times = [draw.choice([None, 0.0, 5.0, 12.5, 30.25, 61.0]) for _ in range(2)]
        races.append(race(f"r{i}", week, 1, pool=pool, start=f"{start // 3600:02}:{start // 60 % 60:02}:{start % 60:02}"))
        lanes += [lane(f"l{i}-{k}", f"r{i}", k + 1, None, None, x, 2 * i + k) for k, x in enumerate(times)]
        if max(x or 0 for x in times) > 0:
            spans.setdefault((pool.strip(), f"m{week}"), []).append((start, start + max(x or 0 for x in times)))
    races.append(race("r-odd", 1, 1, pool="A", start="25:00:00"))
    lanes.append(lane("l-odd", "r-odd", 1, None, None, 30.0, 999))
    want = {}
    for key, own in spans.items():
        under_way = {s: sum(a <= s < b for a, b in own) for s, _ in own}
        most = max(under_way.values())
        at = min(s for s, n in under_way.items() if n == most)
        want[key] = (len(own), most, f"{at // 3600:02}:{at // 60 % 60:02}:{at % 60:02}")
    got = {(r.pool, r.racemeetInstanceID): tuple(r)[2:] for r in pool_peak_load(build(spark, races=races, lanes=lanes)).collect()}
    assert got == want


def test_planted_lane_effects_are_recovered(spark):
    draw = random.Random(8)
    factor = {i: math.exp((i - 4.5) / 100) for i in range(1, 9)}
    speed = {f"swmr{i:02}": 25 + i for i in range(40)}
    lanes = []
    for week in range(1, 5):
        for k, s in enumerate(speed):  # slow swimmers tend to the outer lanes
            n = min(8, max(1, k // 5 + draw.randint(0, 2)))
            lanes.append(lane(f"l{week}-{k}", f"r{week}-{k}", n, s, "1st", speed[s] * factor[n], 100 * week + k))
    races = [race(f"r{w}-{k}", w, 1) for w in range(1, 5) for k in range(40)]
    got = {r.lane_number: r for r in lane_advantage(build(spark, swimmers=[swimmer(s) for s in speed], races=races, lanes=lanes)).collect()}
    assert set(got) == {int(x[3][-1]) for x in lanes} and sum(r.swims for r in got.values()) == 160
    mean = sum(math.log(factor[i]) for i in got) / len(got)
    for i, r in got.items():
        assert r.time_factor == pytest.approx(factor[i] / math.exp(mean), rel=1e-6)
    assert lane_advantage(build(spark)).count() == 0


def test_spans_are_answered_from_the_summaries(spark, sf_mid):
    season, root = Season.read(spark, sf_mid), new_run_dir(spark, "week-summaries")
    add_week_summaries(season, root, [1, 2])
    files = {r[0] for r in spark.read.parquet(root).select(F.input_file_name()).distinct().collect()}
    add_week_summaries(season, root)  # adds weeks 3 and 4
    assert files < {r[0] for r in spark.read.parquet(root).select(F.input_file_name()).distinct().collect()}
    swims = {}
    for r in catalog.weekly_trends(spark, sf_mid).select("strokeType", "week", "swimmerID", "time_seconds").collect():
        swims.setdefault(r.strokeType, []).append(r)
    got = spans_of_weeks(spark, root).collect()
    assert len(got) == 10 * len(swims)
    for r in got:
        own = [x for x in swims[r.strokeType] if r.from_week <= x.week <= r.to_week]
        times, n = sorted(x.time_seconds for x in own), len(own)
        assert r.swims == n and r.approx_swimmers == pytest.approx(len({x.swimmerID for x in own}), rel=0.05)
        places = [i for i, t in enumerate(times, 1) if t == r.approx_median]
        assert min(abs(i - math.ceil(n / 2)) for i in places) <= math.ceil(n / 100)
