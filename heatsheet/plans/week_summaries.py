"""Small summaries of each week's swims that answer questions about any span of weeks.

A summary holds the number of swims, a sketch of the distinct swimmers (HyperLogLog) and one of the times
(KLL quantiles). Sketches of several weeks merge into the sketch of all their swims, so a new week adds its
summaries and no older swim is read again.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatsheet.plans.season import Season
from heatsheet.sources.store import list_children

#: 2 to this power registers: the count of swimmers is within 1% in two cases of three, within 3% practically always.
SWIMMER_BITS = 14
#: Size of the quantile sketch: a time's position is within about 0.1% of all swims.
TIME_SIZE = 4096


def add_week_summaries(season: Season, root: str, weeks: list[int] | None = None) -> None:
    """Summarise the swims of the given ``weeks``, replacing what is stored of these, or of all weeks not stored yet."""
    swims = season.weekly_trends.select("week", "strokeType", "swimmerID", "time_seconds")
    if weeks is None:
        stored = [int(n.removeprefix("week=")) for n in list_children(season.spark, root) if n.startswith("week=")]
        swims = swims.where(~F.col("week").isin(stored)) if stored else swims
    else:
        swims = swims.where(F.col("week").isin(weeks))
    summaries = swims.groupBy("week", "strokeType").agg(
        F.count("*").alias("swims"), F.hll_sketch_agg("swimmerID", SWIMMER_BITS).alias("swimmers"), F.kll_sketch_agg_double("time_seconds", TIME_SIZE).alias("times")
    )
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("week").parquet(root)


def spans_of_weeks(spark: SparkSession, root: str) -> DataFrame:
    """For each stroke and span of stored weeks: the swims, about how many swimmers, and about the median time."""
    schema = "strokeType string, swims long, swimmers binary, times binary, week int"
    stored = spark.read.schema(schema).parquet(root)
    weeks = sorted(r[0] for r in stored.select("week").distinct().collect())
    spans = [F.struct(F.lit(a).alias("from_week"), F.lit(b).alias("to_week")) for a, b in combinations_with_replacement(weeks, 2)]
    if not spans:
        return spark.createDataFrame([], "strokeType string, from_week int, to_week int, swims long, approx_swimmers double, approx_median double")
    within = F.filter(F.array(*spans), lambda s: F.col("week").between(s["from_week"], s["to_week"]))
    merged = stored.withColumn("span", F.explode(within)).groupBy("strokeType", "span.from_week", "span.to_week").agg(
        F.sum("swims").alias("swims"), F.hll_union_agg("swimmers").alias("swimmers"), F.kll_merge_agg_double("times").alias("times")
    )
    swimmers = F.hll_sketch_estimate("swimmers").cast("double").alias("approx_swimmers")
    return merged.select("strokeType", "from_week", "to_week", "swims", swimmers, F.kll_sketch_get_quantile_double("times", F.lit(0.5)).alias("approx_median"))
