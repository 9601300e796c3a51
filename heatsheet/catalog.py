"""Every job and report as a function of ``(spark, tables_dir)``.

``tables_dir`` holds one parquet folder per raw season table
(``<tables_dir>/<table>.parquet``). Each function reads the tables it needs,
cleans them, and returns a lazy DataFrame; jobs that store outputs write
them under the session's shared checkpoint folder.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession

from heatsheet.plans import advanced, checks, dashboard, entries, jobs, lanes_and_pools, officiating, planning, repairs, reports, season_cards, week_summaries
from heatsheet.plans import season as views
from heatsheet.plans.season import Season
from heatsheet.sources import csv
from heatsheet.sources.store import TableSet, parquet_writer
from heatsheet.sources.tables import ensure_checkpoint_dir, new_run_dir, work_dir
from heatsheet.spec import SPECS


def _season(spark: SparkSession, tables_dir: str) -> Season:
    return Season.read(spark, tables_dir)


# reporting views -------------------------------------------------------------


def race_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _season(spark, tables_dir).race_results


def competitor_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _season(spark, tables_dir).competitor_dim


def season_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.season_points(_season(spark, tables_dir))


def weekly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _season(spark, tables_dir).weekly_trends


def coach_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.coach_scorecard(_season(spark, tables_dir))


def nomination_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.nomination_audit(_season(spark, tables_dir))


# reports ---------------------------------------------------------------------


def period_improvement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.period_improvement(_season(spark, tables_dir))


def group_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.group_leaderboard(_season(spark, tables_dir))


def leaderboard_top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.leaderboard_top_n(_season(spark, tables_dir))


def best_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.best_per_group(_season(spark, tables_dir))


def running_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.running_average(_season(spark, tables_dir))


def scorecard_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.scorecard_rank(_season(spark, tables_dir))


def reconciliation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reconciliation_summary(_season(spark, tables_dir))


def full_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.full_attendance(_season(spark, tables_dir))


def period_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.period_leaders(_season(spark, tables_dir))


def rate_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rate_outliers(_season(spark, tables_dir))


def slot_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.slot_utilisation(_season(spark, tables_dir))


def personal_best_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.personal_best_periods(_season(spark, tables_dir))


def category_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_coverage(_season(spark, tables_dir))


def entity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.entity_history(_season(spark, tables_dir))


def coach_weekly_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.coach_weekly_scorecard(_season(spark, tables_dir))


def stroke_week_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stroke_week_trend(_season(spark, tables_dir))


def weekly_points_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_points_running_total(_season(spark, tables_dir))


def meet_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.meet_summary(_season(spark, tables_dir))


def pool_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pool_utilisation(_season(spark, tables_dir))


def heat_fill_by_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.heat_fill_by_division(_season(spark, tables_dir))


def place_time_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.place_time_consistency(_season(spark, tables_dir))


def tied_finishes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tied_finishes(_season(spark, tables_dir))


def division_mismatch_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.division_mismatch_entries(_season(spark, tables_dir))


def swimmer_stroke_bests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.swimmer_stroke_bests(_season(spark, tables_dir))


def consistent_improvers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.consistent_improvers(_season(spark, tables_dir))


def late_nominations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_nominations(_season(spark, tables_dir))


def nomination_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.nomination_lead_time(_season(spark, tables_dir))


def nomination_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.nomination_orphans(_season(spark, tables_dir))


# checks and audits -------------------------------------------------------------


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_not_null(_season(spark, tables_dir))


def check_allowed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_allowed_values(_season(spark, tables_dir))


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_range(_season(spark, tables_dir))


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_primary_key(_season(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_unique(_season(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_foreign_keys(_season(spark, tables_dir))


def constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.constraint_audit(_season(spark, tables_dir))


def row_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.row_count_audit(_season(spark, tables_dir))


def orphan_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.orphan_count(_season(spark, tables_dir))


def empty_slot_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.empty_slot_count(_season(spark, tables_dir))


def unmatched_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.unmatched_entities(_season(spark, tables_dir))


def attribute_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.attribute_mismatch(_season(spark, tables_dir))


def group_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.group_roster(_season(spark, tables_dir))


# cleaning ------------------------------------------------------------------------


def normalize_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repairs.normalize_id_report(_season(spark, tables_dir))


def normalize_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repairs.normalize_date_report(_season(spark, tables_dir))


def normalize_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repairs.normalize_time_report(_season(spark, tables_dir))


def null_out_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repairs.null_out_duplicates_report(_season(spark, tables_dir))


def dedupe_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repairs.dedupe_keep_first_report(_season(spark, tables_dir))


def repair_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repairs.repair_audit(_season(spark, tables_dir))


# jobs with stored outputs (under the session's shared checkpoint folder) -------------


def season_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.season_extract(spark, tables_dir, work_dir(spark, "heatsheet", "season", "cleaned"))


def season_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.season_load(spark, _season(spark, tables_dir), work_dir(spark, "heatsheet", "season", "published"))


def mart_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.mart_export(spark, _season(spark, tables_dir), work_dir(spark, "heatsheet", "season", "mart"))


def season_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.season_refresh(spark, tables_dir, work_dir(spark, "heatsheet", "refresh"))


def weekly_incremental_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    season = _season(spark, tables_dir)
    name = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]  # one lasting folder for each season folder
    root = work_dir(spark, "heatsheet", "weekly_fact", name)
    return jobs.weekly_incremental_publish(spark, season, root, jobs.season_weeks(season))


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = SPECS["race_lanes"].column_names
    path = work_dir(spark, "heatsheet", "csv", "race_lanes")
    csv.csv_sink(_season(spark, tables_dir).cleaned["race_lanes"], path, columns)
    return csv.read_csv_text(spark, path, columns)


# sketches, graph, ratings, models and ad-hoc SQL ---------------------------------


def approx_distinct_swimmers_by_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return advanced.approx_distinct_swimmers_by_event(_season(spark, tables_dir))


def approx_distinct_nominators_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return advanced.approx_distinct_nominators_by_week(_season(spark, tables_dir))


def approx_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return advanced.approx_time_quantiles(_season(spark, tables_dir))


def head_to_head_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return advanced.head_to_head_components(_season(spark, tables_dir))


def swimmer_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return advanced.swimmer_rating(_season(spark, tables_dir))


def next_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return advanced.next_time_model(_season(spark, tables_dir))


def no_show_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return advanced.no_show_model(_season(spark, tables_dir))


def dnf_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return advanced.dnf_risk_model(_season(spark, tables_dir))


def view_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return advanced.view_query(_season(spark, tables_dir))


# officials, season cards, clashes and public results ------------------------------


def official_duty_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = officiating.read_officiating(spark, tables_dir)
    return officiating.duty_roster(t["officials"], t["role_types"], t["official_racemeet_roles"], t["meets"])


def officiating_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return officiating.officiating_load(spark, officiating.read_officiating(spark, tables_dir), work_dir(spark, "heatsheet", "officiating"))


def swimmer_season_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_cards.swimmer_season_card(_season(spark, tables_dir))


def timetable_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_cards.timetable_clashes(_season(spark, tables_dir))


def public_results(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Publish and return the results without personal data; without a ``secret``, IDs are new on every run."""
    rows = season_cards.public_results(_season(spark, tables_dir), secret or secrets.token_hex(32))
    version = TableSet(spark, work_dir(spark, "heatsheet", "public")).commit({"results": parquet_writer(rows)})
    return spark.read.parquet(f"{version}/results")


# start lists and the dashboard ----------------------------------------------------


def heat_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entries.heat_sheet(_season(spark, tables_dir))


def season_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the views, bind their names to the new export and compute the dashboard from the stored tables."""
    root = work_dir(spark, "heatsheet", "season", "mart")
    jobs.mart_export(spark, _season(spark, tables_dir), root)
    dashboard.open_views(spark, root)
    return dashboard.dashboard_figures(spark)


# pools, lanes and summaries by week ------------------------------------------------


def pool_peak_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lanes_and_pools.pool_peak_load(_season(spark, tables_dir))


def lane_advantage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lanes_and_pools.lane_advantage(_season(spark, tables_dir))


def mergeable_week_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the summaries of all weeks and answer every span of weeks from these."""
    root = new_run_dir(spark, "week-summaries")
    week_summaries.add_week_summaries(_season(spark, tables_dir), root)
    return week_summaries.spans_of_weeks(spark, root)


# planning ---------------------------------------------------------------------------


def clash_free_timetable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.clash_free_timetable(_season(spark, tables_dir))


def team_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.team_selection(_season(spark, tables_dir))
