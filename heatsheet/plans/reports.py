"""Season reports: the analytical questions a league asks of its results.

Every function takes a :class:`~heatsheet.plans.season.Season` and returns a
lazy DataFrame with a fixed column list. Parameters that a league would vary
(the stroke, the number of rows, the week, the cohort) are arguments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatsheet.functions import hundredths, iso_date_or_null, round_ratio, trim_white_space
from heatsheet.operators import analytics as ops
from heatsheet.plans.season import (
    FAILED,
    NO_SHOW,
    PLACES,
    RACED,
    UNNOMINATED,
    Season,
    coach_scorecard,
    nomination_audit,
    season_points,
    squad_scorecard,
)

LEADERBOARD_COLUMNS = [
    "division_label",
    "division_rank",
    "swimmer_name",
    "coach_name",
    "races_completed",
    "total_points",
    "wins",
]


def exact_mean_seconds(col: str) -> F.Column:
    """Unrounded mean of times, as one division of exact hundredths totals."""
    return F.sum(hundredths(col)).cast("double") / (F.count(col) * 100).cast("double")


def stroke_rows(season: Season, stroke: str) -> DataFrame:
    return season.weekly_trends.where(F.col("strokeType") == stroke)


def period_improvement(season: Season, stroke: str = "freestyle", k: int = 15) -> DataFrame:
    """Largest drops against each swimmer's previous completed swim of one stroke."""
    rows = ops.previous_value_change(
        stroke_rows(season, stroke), "swimmerID", ["week", "time_seconds"], "time_seconds", "prev_week_time", "improvement_seconds"
    )
    top = ops.top_k(
        rows,
        [F.col("improvement_seconds").desc(), F.col("swimmerID"), F.col("week"), F.col("time_seconds")],
        k,
    )
    return top.select(
        "swimmer_name",
        "division_label",
        "week",
        F.col("time_seconds").alias("time_this_week"),
        "prev_week_time",
        "improvement_seconds",
    )


def group_leaderboard(season: Season, top_n: int | None = None) -> DataFrame:
    """Dense rank of scoring swimmers within their own division by points, then wins."""
    scoring = season_points(season).where(F.col("total_points") > 0)
    ranked = ops.dense_rank_within(scoring, "divisionID", ["total_points", "wins"], "division_rank", top_n)
    return ranked.select(*LEADERBOARD_COLUMNS)


def leaderboard_top_n(season: Season, n: int = 3) -> DataFrame:
    return group_leaderboard(season, top_n=n)


def best_per_group(season: Season) -> DataFrame:
    """One fastest swim per stroke and race division; ties to the earliest week, then lowest ID."""
    best = ops.best_per_group(
        season.weekly_trends,
        ["strokeType", "divisionID"],
        ["time_seconds", "week", "swimmerID"],
        ["division_label", "swimmer_name", "time_seconds", "week"],
    )
    return best.select(
        "strokeType",
        "division_label",
        "swimmer_name",
        F.col("time_seconds").alias("fastest_time"),
        F.col("week").alias("set_in_week"),
    )


def running_average(season: Season, stroke: str = "freestyle", k: int = 20) -> DataFrame:
    """Running mean time and swim count per swimmer; the first ``k`` rows by name."""
    rows = ops.running_mean(
        stroke_rows(season, stroke), "swimmerID", ["week", "time_seconds"], "time_seconds", "running_avg_seconds", "races_so_far"
    )
    top = ops.top_k(
        rows,
        [F.col(c) for c in ("swimmer_name", "swimmerID", "week", "time_seconds", "races_so_far")],
        k,
    )
    return top.select("swimmer_name", "week", "time_seconds", "running_avg_seconds", "races_so_far")


def scorecard_rank(season: Season) -> DataFrame:
    """Squads ranked by their (rounded) points per swimmer."""
    ranked = ops.rank_desc(coach_scorecard(season), "points_per_swimmer", "points_rank")
    return ranked.select(
        "points_rank",
        "coach_name",
        "division_label",
        "swimmer_count",
        "total_points",
        "points_per_swimmer",
        "wins",
        "dnf_dsq_rate_pct",
    )


def reconciliation_summary(season: Season, audit: DataFrame | None = None) -> DataFrame:
    """Status counts of the nomination audit and the no-show share of nominations."""
    audit = audit if audit is not None else nomination_audit(season)

    def n(status: str) -> F.Column:
        return F.sum(F.when(F.col("status") == status, 1).otherwise(0)).cast("long")

    sums = audit.agg(n(RACED).alias("nominated_and_raced"), n(NO_SHOW).alias("nominated_no_show"), n(UNNOMINATED).alias("raced_without_nominating"))
    return sums.select(
        "*",
        round_ratio(
            "nominated_no_show", F.col("nominated_and_raced") + F.col("nominated_no_show"), 2, scale=100
        ).alias("nomination_no_show_rate_pct"),
    )


def full_attendance(season: Season, periods: int = 4) -> DataFrame:
    """Per race division, swimmers entered in all ``periods`` weeks, with their sorted names."""
    entity = ["swimmerID", "swimmer_name", "division_label"]
    full = ops.entities_covering_periods(season.race_results, entity, "week", periods)
    return full.groupBy("division_label").agg(
        F.count("*").alias("fully_committed_swimmers"), ops.ordered_list("swimmer_name", ", ").alias("swimmer_names")
    )


def period_leaders(season: Season) -> DataFrame:
    """Top points scorer per race division and week, all ties kept."""
    weekly = season.race_results.groupBy("divisionID", "division_label", "week", "swimmerID", "swimmer_name").agg(
        F.sum("points").cast("long").alias("weekly_points")
    )
    leaders = ops.group_leaders(weekly, ["divisionID", "week"], "weekly_points")
    return leaders.select("division_label", "week", "swimmer_name", "weekly_points")


def rate_outliers(season: Season, min_n: int = 3) -> DataFrame:
    """Swimmers whose DNF/DSQ rate is above the pooled rate of swimmers with ``min_n`` entries."""
    out = ops.rate_above_pooled(
        season.race_results, ["swimmerID", "swimmer_name", "division_label"], F.col("positionResult").isin(*FAILED), min_n
    )
    return out.select("swimmer_name", "division_label", "races", "dnf_dsq", "swimmer_dnf_rate_pct", "season_avg_pct")


def lanes_with_events(season: Season) -> DataFrame:
    """Cleaned lanes joined to their race, meet event and event type (all inner)."""
    t = season.cleaned
    races = t["races"].select("raceInstanceID", "racemeetEventInstanceID")
    events = season.lookup("meet_events").select("racemeetEventInstanceID", "eventTypeID").join(
        season.lookup("event_types").select("eventTypeID", "eventDescription", "strokeType"), "eventTypeID"
    )
    return t["race_lanes"].join(races, "raceInstanceID").join(events, "racemeetEventInstanceID")


def slot_utilisation(season: Season) -> DataFrame:
    """Share of lane slots occupied per event type."""
    return ops.share_used(lanes_with_events(season), ["eventDescription", "strokeType"], "swimmerID", 1)


def personal_best_periods(season: Season, stroke: str = "freestyle") -> DataFrame:
    """Number of swimmers whose personal best fell in each week."""
    best = ops.best_per_group(stroke_rows(season, stroke), ["swimmerID"], ["time_seconds", "week"], ["week"])
    return best.groupBy(F.col("week").alias("pb_week")).agg(F.count("*").alias("swimmers_with_pb_this_week"))


def category_coverage(
    season: Season,
    week: int = 2,
    age: int = 13,
    gender: str = "M",
    required: Sequence[str] = ("freestyle", "butterfly", "medley"),
) -> DataFrame:
    """All of one week's results for the lowest-ID swimmer of a cohort who swam every required stroke."""
    rows = season.race_results.where(F.col("week") == week)
    cohort = rows.where((F.col("swimmer_age") == age) & (F.col("swimmer_gender") == gender))
    chosen = ops.entities_with_all(cohort, "swimmerID", "strokeType", required).agg(F.min("swimmerID").alias("swimmerID"))
    picked = rows.join(chosen, "swimmerID", "left_semi")
    return picked.select(
        F.col("swimmer_name").alias("competitor"),
        "eventDescription",
        "race_start_time",
        F.col("positionResult").alias("result"),
        "time_seconds",
        "points",
    )


def entity_history(season: Season, swimmer_id: str | None = None, stroke: str = "freestyle", periods: int = 4) -> DataFrame:
    """One swimmer's history in a stroke with running mean and swims so far (RANGE count on week).

    Without ``swimmer_id`` the lowest ID with rows of that stroke in all
    ``periods`` weeks is used.
    """
    rows = stroke_rows(season, stroke)
    if swimmer_id is None:
        chosen = ops.entities_covering_periods(rows, ["swimmerID"], "week", periods).agg(
            F.min("swimmerID").alias("swimmerID")
        )
        rows = rows.join(chosen, "swimmerID", "left_semi")
    else:
        rows = rows.where(F.col("swimmerID") == swimmer_id)
    hist = ops.running_mean(
        rows, "swimmerID", ["week", "time_seconds"], "time_seconds", "running_avg_seconds", "races_so_far", count_range_on="week"
    )
    return hist.select("swimmer_name", "week", "time_seconds", "running_avg_seconds", "races_so_far")


# operational reports --------------------------------------------------------


def coach_weekly_scorecard(season: Season) -> DataFrame:
    return squad_scorecard(season.race_results, ["coach_name", "divisionID", "division_label", "week"])


def stroke_week_trend(season: Season) -> DataFrame:
    """Mean time per stroke, division and week, with the change from the previous week that had swims."""
    g = ["strokeType", "divisionID", "division_label", "week"]
    agg = season.weekly_trends.groupBy(*g).agg(
        F.count("*").alias("swims"), exact_mean_seconds("time_seconds").alias("avg_time_seconds")
    )
    w = Window.partitionBy("strokeType", "divisionID").orderBy("week")
    return agg.withColumn("change_seconds", F.col("avg_time_seconds") - F.lag("avg_time_seconds").over(w))


def weekly_points_running_total(season: Season) -> DataFrame:
    """Points per swimmer and week, and the season total after each week."""
    weekly = season.race_results.groupBy("swimmerID", "swimmer_name", "week").agg(
        F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("week_points")
    )
    w = Window.partitionBy("swimmerID").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weekly.withColumn("points_to_date", F.sum("week_points").over(w).cast("long"))


def lanes_per_race(season: Season) -> DataFrame:
    """Lane slots and occupied lanes per race (the cleaned fact is already partitioned by race)."""
    return season.cleaned["race_lanes"].groupBy("raceInstanceID").agg(
        F.count("*").alias("lane_slots"), F.count("swimmerID").alias("lanes_used")
    )


def meet_summary(season: Season) -> DataFrame:
    """One line per weekly meet: races, lane slots used, entries, finishes and points."""
    races = season.cleaned["races"].select("raceInstanceID", "racemeetEventInstanceID")
    me = season.lookup("meet_events").select("racemeetEventInstanceID", "racemeetInstanceID")
    per_race = races.join(lanes_per_race(season), "raceInstanceID", "left")
    by_event = per_race.groupBy("racemeetEventInstanceID").agg(
        F.count("*").alias("races"),
        F.coalesce(F.sum("lane_slots"), F.lit(0)).alias("lane_slots"),
        F.coalesce(F.sum("lanes_used"), F.lit(0)).alias("lanes_used"),
    )
    by_meet = by_event.join(me, "racemeetEventInstanceID").groupBy("racemeetInstanceID").agg(
        F.sum("races").alias("races"), F.sum("lane_slots").alias("lane_slots"), F.sum("lanes_used").alias("lanes_used")
    )
    rr = season.race_results.groupBy("racemeetInstanceID").agg(
        F.count("*").alias("entries"),
        F.sum(F.when((F.col("completed_flag") == 1) & F.col("time_seconds").isNotNull(), 1).otherwise(0)).alias("finishes"),
        F.sum("points").alias("total_points"),
    )
    meets = season.lookup("meets").select("racemeetInstanceID", F.col("weekOfCompetition").alias("week"))
    out = meets.join(by_meet, "racemeetInstanceID", "left").join(rr, "racemeetInstanceID", "left")
    zero = F.lit(0)
    return out.select(
        "racemeetInstanceID",
        "week",
        *[F.coalesce(c, zero).cast("long").alias(c) for c in ("races", "lane_slots", "lanes_used", "entries", "finishes", "total_points")],
    )


def pool_utilisation(season: Season) -> DataFrame:
    """Races, lane slots and occupancy per pool (pool names trimmed of white space)."""
    races = season.cleaned["races"].select("raceInstanceID", trim_white_space("poolLocation").alias("pool"))
    per_race = races.join(lanes_per_race(season), "raceInstanceID", "left")
    agg = per_race.groupBy("pool").agg(
        F.count("*").alias("races"),
        F.coalesce(F.sum("lane_slots"), F.lit(0)).cast("long").alias("lane_slots"),
        F.coalesce(F.sum("lanes_used"), F.lit(0)).cast("long").alias("lanes_used"),
    )
    return agg.withColumn("utilisation_pct", round_ratio("lanes_used", "lane_slots", 1, scale=100))


def heat_fill_by_division(season: Season) -> DataFrame:
    """How full the heats were for each meet event and race division."""
    races = season.cleaned["races"].select("raceInstanceID", "racemeetEventInstanceID", "divisionID")
    per_race = races.join(lanes_per_race(season), "raceInstanceID", "left").select(
        "racemeetEventInstanceID",
        "divisionID",
        F.coalesce("lanes_used", F.lit(0)).alias("used"),
        (F.coalesce("lane_slots", F.lit(0)) - F.coalesce("lanes_used", F.lit(0))).alias("empty"),
    )
    return per_race.groupBy("racemeetEventInstanceID", "divisionID").agg(
        F.count("*").alias("heats"),
        F.sum("used").cast("long").alias("entrants"),
        F.sum("empty").cast("long").alias("empty_lanes"),
        F.sum(F.when(F.col("empty") == 0, 1).otherwise(0)).cast("long").alias("full_heats"),
    )


def placed_lanes(season: Season) -> DataFrame:
    """Cleaned lanes with a time and a place 1st to 8th, with the place as a number."""
    results = season.lookup("result_types").select("resultTypeID", "positionResult")
    lanes = season.cleaned["race_lanes"].join(results, "resultTypeID")
    placed = lanes.where(F.col("timeTakenToCompleteRace").isNotNull() & F.col("positionResult").isin(*PLACES))
    return placed.withColumn("place", F.substring("positionResult", 1, 1).cast("int"))


def place_time_consistency(season: Season) -> DataFrame:
    """Races whose places contradict their times, with the number of inverted pairs.

    A race holds at most its lanes' rows, so each race's (time, place) pairs
    are gathered into one small array and the inversions counted with
    higher-order functions, without emitting row pairs.
    """
    per_race = placed_lanes(season).groupBy("raceInstanceID").agg(
        F.count("*").alias("ranked_rows"),
        F.collect_list(F.struct(F.col("timeTakenToCompleteRace").alias("t"), F.col("place").alias("p"))).alias("rows"),
    )
    inversions = F.aggregate(
        "rows",
        F.lit(0).cast("long"),
        lambda acc, x: acc + F.size(F.filter("rows", lambda y: (y["t"] < x["t"]) & (y["p"] > x["p"]))),
    )
    out = per_race.select("raceInstanceID", "ranked_rows", inversions.alias("inversions"))
    return out.where(F.col("inversions") > 0)


def tied_finishes(season: Season) -> DataFrame:
    """Dead heats: placed finishers of one race sharing a recorded time."""
    placed = placed_lanes(season).where(F.col("swimmerID").isNotNull())
    ties = placed.groupBy("raceInstanceID", F.col("timeTakenToCompleteRace").alias("time_seconds")).agg(
        F.count("*").alias("swimmers"), F.array_join(F.array_sort(F.collect_set("positionResult")), ",").alias("places")
    )
    return ties.where(F.col("swimmers") >= 2)


def division_mismatch_entries(season: Season) -> DataFrame:
    """Entries raced in a division other than the swimmer's registered one."""
    own = season.competitor_dim.select("swimmerID", F.col("divisionID").alias("own_divisionID"))
    rr = season.race_results.join(own, "swimmerID")
    return rr.where(F.col("divisionID") != F.col("own_divisionID")).select(
        "raceLaneInstanceID", "swimmerID", "own_divisionID", F.col("divisionID").alias("race_divisionID"), "week", "strokeType"
    )


def swimmer_stroke_bests(season: Season) -> DataFrame:
    """Each swimmer's best time per stroke, the week it was first set, swims and mean time."""
    return season.weekly_trends.groupBy("swimmerID", "strokeType").agg(
        F.count("*").alias("swims"),
        F.min("time_seconds").alias("best_time"),
        F.min_by("week", F.struct("time_seconds", "week")).alias("best_week"),
        exact_mean_seconds("time_seconds").alias("mean_time"),
    )


def consistent_improvers(season: Season, stroke: str = "freestyle", min_swims: int = 3) -> DataFrame:
    """Swimmers faster at every swim of the season than at the one before, with enough swims."""
    rows = stroke_rows(season, stroke)
    w = Window.partitionBy("swimmerID").orderBy("week", "time_seconds")
    flagged = rows.withColumn("_slower", F.coalesce(F.col("time_seconds") >= F.lag("time_seconds").over(w), F.lit(False)))
    order = F.struct("week", "time_seconds")
    agg = flagged.groupBy("swimmerID").agg(
        F.count("*").alias("swims"),
        F.max(F.col("_slower").cast("int")).alias("_any_slower"),
        F.min_by("time_seconds", order).alias("first_time"),
        F.max_by("time_seconds", order).alias("last_time"),
    )
    return agg.where((F.col("swims") >= min_swims) & (F.col("_any_slower") == 0)).drop("_any_slower")


def nominations_with_meets(season: Season) -> DataFrame:
    """Cleaned nominations with their meet date and week, and the sign-up date when valid."""
    me = season.lookup("meet_events").select("racemeetEventInstanceID", "racemeetInstanceID")
    meets = season.lookup("meets").select("racemeetInstanceID", "racemeetDate", F.col("weekOfCompetition").alias("week"))
    noms = season.cleaned["nominations"].withColumn("_date", iso_date_or_null("dateNominated"))
    return noms.join(me, "racemeetEventInstanceID").join(meets, "racemeetInstanceID")


def late_nominations(season: Season) -> DataFrame:
    """Nominations dated on or after their meet's day, with days late."""
    rows = nominations_with_meets(season).where(F.col("_date") >= F.col("racemeetDate"))
    return rows.select(
        "nominationInstanceID",
        "swimmerID",
        "racemeetEventInstanceID",
        F.col("_date").alias("dateNominated"),
        "racemeetDate",
        F.datediff("_date", "racemeetDate").alias("days_late"),
    )


def nomination_lead_time(season: Season) -> DataFrame:
    """Sign-up lead days per meet event, with late and undated counts."""
    rows = nominations_with_meets(season).withColumn("_lead", F.datediff("racemeetDate", "_date"))
    return rows.groupBy("racemeetEventInstanceID").agg(
        F.count("*").alias("nominations"),
        F.sum(F.when(F.col("_date").isNull(), 1).otherwise(0)).cast("long").alias("undated"),
        F.sum(F.when(F.col("_lead") <= 0, 1).otherwise(0)).cast("long").alias("late"),
        (F.sum("_lead").cast("double") / F.count("_lead").cast("double")).alias("avg_lead_days"),
    )


def nomination_orphans(season: Season) -> DataFrame:
    """Cleaned nominations whose swimmer or meet event matches nothing."""
    t = season.cleaned
    noms = t["nominations"].select("nominationInstanceID", "swimmerID", "racemeetEventInstanceID")
    swimmers = t["swimmers"].select("swimmerID")
    events = season.lookup("meet_events").select("racemeetEventInstanceID")
    no_swimmer = noms.join(swimmers, "swimmerID", "left_anti").withColumn("reason", F.lit("swimmer"))
    no_event = noms.join(events, "racemeetEventInstanceID", "left_anti").withColumn("reason", F.lit("meet_event"))
    cols = ["nominationInstanceID", "swimmerID", "racemeetEventInstanceID", "reason"]
    return no_swimmer.select(*cols).unionByName(no_event.select(*cols))