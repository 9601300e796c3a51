"""The competition model: cleaned season tables and the six reporting views.

A :class:`Season` wraps the eleven tables of one season. ``Season.raw``
holds them as read; :meth:`Season.cleaned` applies the repairs that every
later job relies on:

* nominations: swimmer IDs re-padded, date-times cut to dates, then one row
  per (swimmer, meet event), the one typed first in the sheet;
* race_lanes: a swimmer keyed into two lanes of one race keeps the first
  lane; swimmer and result are cleared on the others;
* meets, meet_events, races: start times rewritten as 24-hour ``HH:MM:SS``;
* swimmers: one copy of rows repeated in every column.

The views are plain functions of the cleaned tables and return lazy
DataFrames; Catalyst prunes the columns each report does not read.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatsheet.functions import normalize_date, normalize_id, normalize_time, round_ratio
from heatsheet.operators.clean import dedupe_keep_first, drop_copies, null_out_duplicates
from heatsheet.sources.tables import BROADCAST_ROW_LIMIT, holds_at_most, new_run_dir, read_table, table_path
from heatsheet.spec import SPECS, TABLE_ORDER

NOT_COMPLETED = ("DNS", "DNF", "DSQ")
FAILED = ("DNF", "DSQ")
PLACES = ("1st", "2nd", "3rd", "4th", "5th", "6th", "7th", "8th")

# Per source table: whether its row count is within the broadcast bound.
_lookup_sizes: dict[str, bool] = {}


class Season:
    """The tables of one season, raw and cleaned, with size-checked lookups."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame], source_dir: str | None = None):
        self.spark = spark
        self.raw = tables
        self.source_dir = source_dir
        self._stored = False

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> Season:
        """A season read from ``<tables_dir>/<table>.parquet``; each table is opened on first use."""
        return cls(spark, LazyTables(TABLE_ORDER, lambda n: read_table(spark, tables_dir, n)), tables_dir)

    @classmethod
    def from_cleaned(cls, spark: SparkSession, tables: Mapping[str, DataFrame], stored: bool = False) -> Season:
        """A season whose tables are already clean (published tables, or a stream's state); ``stored`` if reading them costs no more than a scan."""
        season = cls(spark, tables)
        season._stored = stored
        season.__dict__["cleaned"] = tables
        return season

    @cached_property
    def cleaned(self) -> Mapping[str, DataFrame]:
        raw = self.raw
        return LazyTables(list(raw), lambda n: clean_table(n, raw[n]))

    def settled(self) -> Season:
        """This season with its growing tables cleaned once and stored in the shared folder.

        For jobs that read the cleaned tables many times; the repairs would otherwise run for each read.
        """
        if self._stored:
            return self

        def build(name: str) -> DataFrame:
            df = self.cleaned[name]
            if SPECS[name].lookup:
                return df
            path = new_run_dir(self.spark, "cleaned")
            df.write.parquet(path)
            return self.spark.read.schema(df.schema).parquet(path)

        return Season.from_cleaned(self.spark, LazyTables(list(self.raw), build), stored=True)

    def lookup(self, name: str) -> DataFrame:
        """A cleaned lookup table, broadcast-hinted only if its row count is within the bound."""
        df = self.cleaned[name]
        if not SPECS[name].lookup:
            return df
        key = table_path(self.source_dir, name) if self.source_dir else None
        small = _lookup_sizes.get(key) if key else None
        if small is None:
            small = holds_at_most(self.raw[name], BROADCAST_ROW_LIMIT)
            if key:
                _lookup_sizes[key] = small
        return F.broadcast(df) if small else df

    # views ---------------------------------------------------------------
    @cached_property
    def race_results(self) -> DataFrame:
        return race_results(self)

    @cached_property
    def competitor_dim(self) -> DataFrame:
        return competitor_dim(self)

    @cached_property
    def weekly_trends(self) -> DataFrame:
        return weekly_trends(self.race_results)


# cleaning -------------------------------------------------------------------


def clean_nominations(nominations: DataFrame) -> DataFrame:
    repaired = nominations.withColumn("swimmerID", normalize_id("swimmerID")).withColumn(
        "dateNominated", normalize_date("dateNominated")
    )
    return dedupe_keep_first(repaired, ["swimmerID", "racemeetEventInstanceID"], "row_no")


def clean_race_lanes(race_lanes: DataFrame, flag: str | None = None) -> DataFrame:
    return null_out_duplicates(
        race_lanes,
        keys=["raceInstanceID", "swimmerID"],
        order_by="row_no",
        clear=["swimmerID", "resultTypeID"],
        row_id="raceLaneInstanceID",
        cluster_by=["raceInstanceID"],
        flag=flag,
    )


def clean_table(name: str, df: DataFrame) -> DataFrame:
    """One table's repairs; tables without a repair pass through unchanged."""
    if name in ("meets", "meet_events", "races"):
        df = df.withColumn("startTime", normalize_time("startTime"))
    elif name == "swimmers":
        df = drop_copies(df, cluster_by=["swimmerID"])
    elif name == "nominations":
        df = clean_nominations(df)
    elif name == "race_lanes":
        df = clean_race_lanes(df)
    return df.select(*SPECS[name].column_names) if name in SPECS else df


class LazyTables(Mapping):
    """Tables by name, each built on first access and then kept."""

    def __init__(self, names: list[str], build: Callable[[str], DataFrame]):
        self._names = list(names)
        self._build = build
        self._made: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._made:
            self._made[name] = self._build(name)
        return self._made[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


# views ----------------------------------------------------------------------


def full_name(first: str, last: str) -> Column:
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def division_label(age: str = "age", gender: str = "gender") -> Column:
    """Age followed by ``M`` for gender ``M``, else ``F``: ``13M``."""
    return F.concat(F.col(age).cast("string"), F.when(F.col(gender) == "M", "M").otherwise("F"))


def meet_event_dim(season: Season) -> DataFrame:
    """Meet events with their meet and event type (inner joins on small lookups)."""
    me = season.lookup("meet_events")
    meets = season.lookup("meets").select(
        "racemeetInstanceID", F.col("weekOfCompetition").alias("week"), "racemeetDate"
    )
    et = season.lookup("event_types").select(
        "eventTypeID",
        "strokeType",
        "eventDescription",
        (F.col("distancePerLeg") * F.col("numberOfLegs")).alias("total_distance_m"),
    )
    return me.select("racemeetEventInstanceID", "racemeetInstanceID", "eventTypeID").join(
        meets, "racemeetInstanceID"
    ).join(et, "eventTypeID")


def division_dim(season: Season) -> DataFrame:
    """Divisions with their label and coach (inner join: a division needs its coach)."""
    coaches = season.lookup("coaches").select(
        "coachID", full_name("firstName", "lastName").alias("coach_name")
    )
    return season.lookup("divisions").select(
        "divisionID", division_label().alias("division_label"), "coachID"
    ).join(coaches, "coachID")


def race_results(season: Season) -> DataFrame:
    """Flat result fact: one row per occupied lane, with the race's division and coach.

    The fact is already hash-partitioned by race after cleaning, so the join
    to races reuses that partitioning; races pick up their small lookups by
    broadcast; only the join to swimmers shuffles the fact again.
    """
    t = season.cleaned
    lanes = t["race_lanes"].where(F.col("swimmerID").isNotNull())
    races = (
        t["races"]
        .select("raceInstanceID", "poolLocation", F.col("startTime").alias("race_start_time"), "divisionID", "racemeetEventInstanceID")
        .join(meet_event_dim(season), "racemeetEventInstanceID")
        .join(division_dim(season), "divisionID")
    )
    lane_types = season.lookup("lane_types").select("laneTypeID", F.col("laneNumber").alias("lane_number"))
    swimmers = t["swimmers"].select(
        "swimmerID",
        full_name("firstName", "lastName").alias("swimmer_name"),
        F.col("age").alias("swimmer_age"),
        F.col("gender").alias("swimmer_gender"),
    )
    results = season.lookup("result_types")
    fact = (
        lanes.join(races, "raceInstanceID")
        .join(lane_types, "laneTypeID")
        .join(swimmers, "swimmerID")
        .join(results, "resultTypeID", "left")
    )
    return fact.select(
        "raceLaneInstanceID",
        F.col("timeTakenToCompleteRace").alias("time_seconds"),
        "lane_number",
        "swimmerID",
        "swimmer_name",
        "swimmer_age",
        "swimmer_gender",
        "divisionID",
        "division_label",
        "coachID",
        "coach_name",
        "raceInstanceID",
        "poolLocation",
        "race_start_time",
        "eventTypeID",
        "strokeType",
        "eventDescription",
        "total_distance_m",
        "racemeetInstanceID",
        "week",
        "racemeetDate",
        "resultTypeID",
        "positionResult",
        "points",
        F.when(F.col("positionResult").isin(*NOT_COMPLETED), 0).otherwise(1).alias("completed_flag"),
    )


def competitor_dim(season: Season) -> DataFrame:
    """Swimmer dimension with the swimmer's own division label and coach."""
    return (
        season.cleaned["swimmers"]
        .join(division_dim(season), "divisionID")
        .select(
            "swimmerID",
            "firstName",
            "lastName",
            full_name("firstName", "lastName").alias("swimmer_name"),
            "dob",
            "age",
            "gender",
            "divisionID",
            "division_label",
            "coachID",
            "coach_name",
        )
    )


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def season_points(season: Season, results: DataFrame | None = None) -> DataFrame:
    """Season totals for every registered swimmer, raced or not (own division).

    The fact is aggregated per swimmer first (partial aggregation on the map
    side), so the join to the dimension moves one row per swimmer.
    """
    rr = results if results is not None else season.race_results
    totals = rr.groupBy("swimmerID").agg(
        F.count("raceLaneInstanceID").alias("races_entered"),
        F.sum("completed_flag").cast("long").alias("races_completed"),
        F.sum("points").cast("long").alias("total_points"),
        _count_if(F.col("positionResult") == "1st").alias("wins"),
        _count_if(F.col("positionResult").isin(*FAILED)).alias("dnf_dsq"),
    )
    dim = season.competitor_dim.select("swimmerID", "swimmer_name", "divisionID", "division_label", "coach_name")
    joined = dim.join(totals, "swimmerID", "left")
    return joined.select(
        "swimmerID",
        "swimmer_name",
        "divisionID",
        "division_label",
        "coach_name",
        F.coalesce("races_entered", F.lit(0)).cast("long").alias("races_entered"),
        "races_completed",
        F.coalesce("total_points", F.lit(0)).cast("long").alias("total_points"),
        F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
        F.coalesce("dnf_dsq", F.lit(0)).cast("long").alias("dnf_dsq"),
    )


WEEKLY_TREND_COLUMNS = [
    "swimmerID",
    "swimmer_name",
    "divisionID",
    "division_label",
    "strokeType",
    "eventDescription",
    "week",
    "racemeetDate",
    "time_seconds",
    "positionResult",
    "points",
]


def weekly_trends(results: DataFrame) -> DataFrame:
    """Completed swims with a recorded time."""
    return results.where((F.col("completed_flag") == 1) & F.col("time_seconds").isNotNull()).select(
        *WEEKLY_TREND_COLUMNS
    )


SQUAD_TOTALS = ["swimmer_count", "races_entered", "races_completed", "total_points", "wins", "dnf_dsq"]


def squad_totals(results: DataFrame, by: list[str]) -> DataFrame:
    """Swimmers, entries, points, wins and failures over ``by`` groups of the flat fact.

    Distinct swimmers are counted by aggregating per swimmer first and
    counting those rows, which avoids the row expansion of a mixed distinct
    aggregate and keeps partial aggregation on every level.
    """
    per_swimmer = results.groupBy(*by, "swimmerID").agg(
        F.count("raceLaneInstanceID").alias("n"),
        F.sum("completed_flag").alias("done"),
        F.sum("points").alias("pts"),
        _count_if(F.col("positionResult") == "1st").alias("w"),
        _count_if(F.col("positionResult").isin(*FAILED)).alias("f"),
    )
    return per_swimmer.groupBy(*by).agg(
        F.count("*").alias("swimmer_count"),
        F.sum("n").cast("long").alias("races_entered"),
        F.sum("done").cast("long").alias("races_completed"),
        F.sum("pts").cast("long").alias("total_points"),
        F.sum("w").cast("long").alias("wins"),
        F.sum("f").cast("long").alias("dnf_dsq"),
    )


def squad_figures(totals: DataFrame, by: list[str]) -> DataFrame:
    """:func:`squad_totals` with the points per swimmer and the failure rate."""
    return totals.select(
        *by,
        "swimmer_count",
        "races_entered",
        "races_completed",
        "total_points",
        round_ratio("total_points", "swimmer_count", 2).alias("points_per_swimmer"),
        "wins",
        "dnf_dsq",
        round_ratio("dnf_dsq", "races_entered", 2, scale=100).alias("dnf_dsq_rate_pct"),
    )


def squad_scorecard(results: DataFrame, by: list[str]) -> DataFrame:
    """Coach and division KPIs over ``by`` groups of the flat fact."""
    return squad_figures(squad_totals(results, by), by)


def coach_scorecard(season: Season) -> DataFrame:
    return squad_scorecard(season.race_results, ["coach_name", "divisionID", "division_label"])


RACED = "Nominated and raced"
NO_SHOW = "Nominated but did not race"
UNNOMINATED = "Raced but did not nominate"


def nomination_audit(season: Season) -> DataFrame:
    """Reconcile nominations with swims, one row per (swimmer, meet event).

    Planned and actual keys are unioned and reduced in one aggregate (the
    repeated swims of a pair collapse on the map side) instead of a
    three-branch union of joins.
    """
    t = season.cleaned
    planned = t["nominations"].select(
        "swimmerID", "racemeetEventInstanceID", F.lit(1).alias("nominated"), F.lit(0).alias("raced")
    )
    actual = (
        t["race_lanes"]
        .where(F.col("swimmerID").isNotNull())
        .join(t["races"].select("raceInstanceID", "racemeetEventInstanceID"), "raceInstanceID")
        .select("swimmerID", "racemeetEventInstanceID", F.lit(0).alias("nominated"), F.lit(1).alias("raced"))
    )
    keys = (
        planned.unionByName(actual)
        .groupBy("swimmerID", "racemeetEventInstanceID")
        .agg(F.max("nominated").alias("nominated"), F.max("raced").alias("raced"))
    )
    status = (
        F.when((F.col("nominated") == 1) & (F.col("raced") == 1), F.lit(RACED))
        .when(F.col("nominated") == 1, F.lit(NO_SHOW))
        .otherwise(F.lit(UNNOMINATED))
    )
    dim = season.competitor_dim.select("swimmerID", "swimmer_name", "division_label")
    events = meet_event_dim(season).select("racemeetEventInstanceID", "eventDescription", "week")
    return (
        keys.join(dim, "swimmerID")
        .join(events, "racemeetEventInstanceID")
        .select(
            "swimmerID",
            "swimmer_name",
            "division_label",
            "racemeetEventInstanceID",
            "eventDescription",
            "week",
            status.alias("status"),
        )
    )


__all__ = [
    "FAILED",
    "NOT_COMPLETED",
    "PLACES",
    "Season",
    "TABLE_ORDER",
    "coach_scorecard",
    "competitor_dim",
    "nomination_audit",
    "race_results",
    "season_points",
    "squad_scorecard",
    "weekly_trends",
]
