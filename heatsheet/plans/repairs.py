"""Reports on the cleaning repairs: each repair's input and output side by side, and their counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatsheet.functions import normalize_date, normalize_id, normalize_time
from heatsheet.operators.clean import changed
from heatsheet.plans.season import Season, clean_race_lanes


def normalize_id_report(season: Season) -> DataFrame:
    n = season.raw["nominations"]
    return n.select("nominationInstanceID", F.col("swimmerID").alias("swimmerID_raw"), normalize_id("swimmerID").alias("swimmerID"))


def normalize_date_report(season: Season) -> DataFrame:
    n = season.raw["nominations"]
    return n.select(
        "nominationInstanceID", F.col("dateNominated").alias("dateNominated_raw"), normalize_date("dateNominated").alias("dateNominated")
    )


def normalize_time_report(season: Season) -> DataFrame:
    r = season.raw["races"]
    return r.select("raceInstanceID", F.col("startTime").alias("startTime_raw"), normalize_time("startTime").alias("startTime"))


def null_out_duplicates_report(season: Season) -> DataFrame:
    return season.cleaned["race_lanes"]


def dedupe_keep_first_report(season: Season) -> DataFrame:
    return season.cleaned["nominations"]


def repair_audit(season: Season) -> DataFrame:
    """Rows changed or dropped by each repair, always all seven lines including the total."""
    raw, clean = season.raw, season.cleaned
    id_n = raw["nominations"].agg(F.count_if(changed(F.col("swimmerID"), normalize_id("swimmerID")))).scalar()
    date_n = raw["nominations"].agg(F.count_if(changed(F.col("dateNominated"), normalize_date("dateNominated")))).scalar()
    time_n = reduce(
        lambda a, b: a + b,
        [raw[t].agg(F.count_if(changed(F.col("startTime"), normalize_time("startTime")))).scalar() for t in ("meets", "meet_events", "races")],
    )
    flagged = clean_race_lanes(raw["race_lanes"], flag="_cleared")
    lane_n = flagged.agg(F.count_if("_cleared")).scalar()
    nom_n = raw["nominations"].agg(F.count("*")).scalar() - clean["nominations"].agg(F.count("*")).scalar()
    swim_n = raw["swimmers"].agg(F.count("*")).scalar() - clean["swimmers"].agg(F.count("*")).scalar()
    parts = [("id_normalised", id_n), ("date_normalised", date_n), ("time_normalised", time_n), ("lane_cleared", lane_n), ("nomination_dropped", nom_n), ("swimmer_copy_dropped", swim_n)]
    total = reduce(lambda a, b: a + b, [c for _, c in parts])
    rows = F.array(*[F.struct(F.lit(name).alias("repair"), c.cast("long").alias("rows_affected")) for name, c in parts + [("total", total)]])
    return season.spark.range(1).select(F.inline(rows))
