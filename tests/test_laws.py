"""Laws that hold whatever the data: keys appear once, totals agree, partitioning changes nothing."""

from pyspark.sql import functions as F

from heatsheet.plans import reports
from heatsheet.plans.season import Season, coach_scorecard, nomination_audit, season_points


def test_audit_covers_each_key_once(spark, sf_small):
    audit = nomination_audit(Season.read(spark, sf_small))
    assert audit.count() == audit.select("swimmerID", "racemeetEventInstanceID").distinct().count()


def test_points_totals_agree(spark, sf_small):
    season = Season.read(spark, sf_small)
    fact = season.race_results
    dim_ids = season.competitor_dim.select("swimmerID")
    fact_total = fact.join(dim_ids, "swimmerID", "left_semi").agg(F.sum("points")).first()[0] or 0
    assert season_points(season).agg(F.sum("total_points")).first()[0] == fact_total
    assert coach_scorecard(season).agg(F.sum("total_points")).first()[0] == fact.agg(F.sum("points")).first()[0]
    weekly = reports.coach_weekly_scorecard(season).agg(F.sum("races_entered"), F.sum("wins"), F.sum("dnf_dsq")).first()
    total = coach_scorecard(season).agg(F.sum("races_entered"), F.sum("wins"), F.sum("dnf_dsq")).first()
    assert tuple(weekly) == tuple(total)
    running = reports.weekly_points_running_total(season)
    last = running.groupBy("swimmerID").agg(F.max_by("points_to_date", "week").alias("last"))
    per_swimmer = fact.groupBy("swimmerID").agg(F.coalesce(F.sum("points"), F.lit(0)).alias("total"))
    assert last.join(per_swimmer, "swimmerID").where("last <> total").count() == 0


def test_personal_bests_count_every_swimmer(spark, sf_small):
    season = Season.read(spark, sf_small)
    pbs = reports.personal_best_periods(season).agg(F.sum("swimmers_with_pb_this_week")).first()[0]
    swimmers = season.weekly_trends.where("strokeType = 'freestyle'").select("swimmerID").distinct().count()
    assert pbs == swimmers


def test_repartitioning_changes_nothing(spark, sf_small):
    season = Season.read(spark, sf_small)
    shuffled = Season(spark, {n: df.repartition(7) for n, df in season.raw.items()})
    for fn in (reports.group_leaderboard, reports.best_per_group, reports.rate_outliers, reports.meet_summary):
        assert sorted(fn(season).collect()) == sorted(fn(shuffled).collect()), fn.__name__
