"""How busy the pools are, and which lanes are fast."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatsheet.functions.text import trim_white_space
from heatsheet.plans.season import Season

_CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def pool_peak_load(season: Season) -> DataFrame:
    """The most races under way at once in each pool at each meet, and the earliest start at which it was so.

    A race lasts from its start until its slowest recorded time is over. Races without a time above zero, a
    meet event or a 24-hour start time are left out. Starts and ends are first counted by the second,
    which bounds what one pool needs in a task by the length of a meet, not by its races. As all
    starts are whole seconds, an end may be put off to the next one.
    """
    t = season.cleaned
    meets = season.lookup("meet_events").select("racemeetEventInstanceID", "racemeetInstanceID")
    slowest = t["race_lanes"].groupBy("raceInstanceID").agg(F.max("timeTakenToCompleteRace").alias("lasts")).where("lasts > 0")
    races = t["races"].where(F.col("startTime").rlike(_CLOCK)).join(meets, "racemeetEventInstanceID").join(slowest, "raceInstanceID")
    part = lambda i: F.substring("startTime", 3 * i + 1, 2).cast("long")
    where = [trim_white_space("poolLocation").alias("pool"), "racemeetInstanceID"]
    races = races.select(*where, (part(0) * 3600 + part(1) * 60 + part(2)).alias("start"), F.ceil("lasts").alias("lasts"))
    moment = lambda second, starts, ends: F.struct(second.alias("second"), F.lit(starts).alias("starts"), F.lit(ends).alias("ends"))
    moments = F.explode(F.array(moment(F.col("start"), 1, 0), moment(F.col("start") + F.col("lasts"), 0, 1)))
    key = ["pool", "racemeetInstanceID"]
    seconds = races.select(*key, moments.alias("m")).groupBy(*key, "m.second").agg(F.sum("m.starts").alias("starts"), F.sum("m.ends").alias("ends"))
    so_far = Window.partitionBy(*key).orderBy("second")
    busy = seconds.withColumn("busy", F.sum(F.col("starts") - F.col("ends")).over(so_far))
    first = F.min_by("second", F.struct(-F.col("busy"), "second"))
    peaks = busy.groupBy(*key).agg(F.sum("starts").alias("races"), F.max("busy").alias("peak_races"), first.alias("at"))
    clock = F.format_string("%02d:%02d:%02d", F.expr("at div 3600"), F.expr("at div 60 % 60"), F.expr("at % 60"))
    return peaks.select(*key, "races", "peak_races", clock.alias("peak_start"))


def lane_advantage(season: Season) -> DataFrame:
    """How much faster or slower each lane is than the average one, whoever swam in it.

    The logarithm of a time is taken as the sum of an effect of the swimmer in that event and one of the lane, fitted by least
    squares over all completed swims. The swimmers' effects drop out of the equations swimmer by swimmer, in
    Spark. What is left is one equation for each lane, solved here. ``time_factor`` 0.99 means 1% faster.
    Lanes that no swimmer connects are each compared with their own kind only.
    """
    swims = season.race_results.where("completed_flag = 1 AND time_seconds > 0").select("swimmerID", "eventTypeID", "lane_number", F.log("time_seconds").alias("t"))
    lanes = sorted(r[0] for r in season.lookup("lane_types").select("laneNumber").distinct().collect() if r[0] is not None)
    if not lanes:
        return season.spark.createDataFrame([], "lane_number int, swims long, time_factor double")
    n, k = len(lanes), range(len(lanes))
    own = lambda i, value: F.sum(F.when(F.col("lane_number") == lanes[i], value).otherwise(0.0))
    sums = [own(i, F.lit(1.0)).alias(f"n{i}") for i in k] + [own(i, F.col("t")).alias(f"t{i}") for i in k]
    each = swims.groupBy("swimmerID", "eventTypeID").agg(F.count("*").alias("n"), F.avg("t").alias("mean"), *sums)
    counts = [F.sum(f"n{i}") for i in k]
    shared = [F.sum(F.col(f"n{i}") * F.col(f"n{j}") / F.col("n")) for i in k for j in range(i + 1)]
    excess = [F.sum(F.col(f"t{i}") - F.col(f"n{i}") * F.col("mean")) for i in k]
    found = np.array([x or 0.0 for x in each.agg(*counts, *shared, *excess).first()])
    size, right = found[:n], found[-n:]
    left = np.zeros((n, n))
    left[np.tril_indices(n)] = -found[n:-n]
    left = left + np.tril(left, -1).T + np.diag(size)
    effect = np.linalg.pinv(left, rcond=1e-10, hermitian=True) @ right  # the smallest solution: effects add up to zero
    rows = [(int(lanes[i]), int(size[i]), float(np.exp(effect[i]))) for i in k if size[i]]
    return season.spark.createDataFrame(rows, "lane_number int, swims long, time_factor double")
