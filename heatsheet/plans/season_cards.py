"""Reports about single swimmers and bookings: season cards, timetable clashes, anonymous results."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatsheet.functions.text import trim_white_space
from heatsheet.operators.rating import fit_ratings
from heatsheet.plans.season import PLACES, Season, season_points
from heatsheet.sources.tables import ensure_checkpoint_dir
from heatsheet.spec import STROKES


def swimmer_season_card(season: Season) -> DataFrame:
    """One row per swimmer: points, weeks attended, and for each stroke the best time, points, weeks and rating.

    The flat fact is computed once; ratings come from places 1st to 8th only.
    """
    ensure_checkpoint_dir(season.spark)
    columns = ["raceLaneInstanceID", "swimmerID", "strokeType", "raceInstanceID", "week", "positionResult", "points", "completed_flag", "time_seconds"]
    fact = season.race_results.select(*columns).checkpoint()
    place = F.when(F.col("positionResult").isin(*PLACES), F.substring("positionResult", 1, 1).cast("int"))
    entries = fact.select("swimmerID", "strokeType", "raceInstanceID", "week", place.alias("finish"))
    ratings = fit_ratings(entries, "swimmerID", ["strokeType"], "raceInstanceID", "week", "finish")
    weeks = lambda c: F.size(F.collect_set(c)).cast("long")
    totals, rated, cells = [weeks("week").alias("weeks_attended")], [], []
    for s in STROKES:
        own = lambda c, s=s: F.when(F.col("strokeType") == s, F.col(c))
        totals += [
            F.min(F.when(F.col("completed_flag") == 1, own("time_seconds"))).alias(f"{s}_best"),
            F.sum(own("points")).alias(f"{s}_points"),
            weeks(own("week")).alias(f"{s}_weeks"),
        ]
        rated.append(F.max(own("rating")).alias(f"{s}_rating"))
        zero = [F.coalesce(f"{s}_{x}", F.lit(0)).cast("long").alias(f"{s}_{x}") for x in ("points", "weeks")]
        cells += [f"{s}_best", *zero, f"{s}_rating"]
    cards = season_points(season, fact).select("swimmerID", "swimmer_name", "division_label", "total_points")
    cards = cards.join(fact.groupBy("swimmerID").agg(*totals), "swimmerID", "left").join(ratings.groupBy("swimmerID").agg(*rated), "swimmerID", "left")
    return cards.select("swimmerID", "swimmer_name", "division_label", "total_points", F.coalesce("weeks_attended", F.lit(0)).cast("long").alias("weeks_attended"), *cells)


def timetable_clashes(season: Season) -> DataFrame:
    """Swimmers and pools with more than one race at the same start time of the same meet."""
    t = season.cleaned
    meets = season.lookup("meet_events").select("racemeetEventInstanceID", "racemeetInstanceID")
    races = t["races"].join(meets, "racemeetEventInstanceID").select("raceInstanceID", "racemeetInstanceID", F.col("startTime").alias("start_time"), trim_white_space("poolLocation").alias("pool"))
    lanes = t["race_lanes"].where("swimmerID is not null").select("raceInstanceID", F.col("swimmerID").alias("subject"))
    when = ["racemeetInstanceID", "start_time"]
    swims = lanes.join(races, "raceInstanceID").select(F.lit("swimmer").alias("kind"), "subject", *when, "raceInstanceID")
    pools = races.select(F.lit("pool").alias("kind"), F.col("pool").alias("subject"), *when, "raceInstanceID")
    booked = swims.unionByName(pools).groupBy("kind", "subject", *when).agg(F.count_distinct("raceInstanceID").alias("races"))
    return booked.where("races > 1")


def public_results(season: Season, secret: str) -> DataFrame:
    """Results without names, IDs or birth dates; ``public_id`` is a keyed hash (HMAC) of the swimmer's ID.

    The hash runs in a function that carries ``secret`` to the tasks, so that it shows in no query plan or event log.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()

    @F.pandas_udf("string")
    def public_id(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(key, i.encode(), hashlib.sha256).hexdigest())

    return season.race_results.select(
        "raceLaneInstanceID", public_id("swimmerID").alias("public_id"), "division_label", "strokeType", "week", "time_seconds", "positionResult", "points"
    )
