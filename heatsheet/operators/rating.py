"""Head-to-head ratings fitted period by period (an Elo update against the field).

For every contest (race) each rated entrant gets an actual score, the share
of the other entrants it finished ahead of (a tie counts half), and an
expected score from its rating against the mean rating of the rest of the
field. After each period (week) the ratings move by ``k`` times the summed
difference. The field mean comes from a window over the contest, so no pair
of entrants is ever materialised, and contests are bounded by their lanes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatsheet.sources.tables import ensure_checkpoint_dir


def fit_ratings(
    entries: DataFrame,
    entity: str,
    category: Sequence[str],
    contest: str,
    period: str,
    order: str,
    base: float = 1500.0,
    k: float = 32.0,
    scale: float = 400.0,
) -> DataFrame:
    """Ratings per (entity, category) after fitting every period in turn.

    ``entries`` holds one row per entrant of a contest with ``order`` the
    finishing order (lower is better). Rows where it is NULL move no rating;
    who never met a rated opponent keeps ``base`` with 0 contests. Returns
    ``entity, *category, rating, contests``.
    """
    spark = entries.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [entity, *category]
    rated = entries.where(F.col(order).isNotNull()).select(*keys, contest, period, order)
    w = Window.partitionBy(contest)
    scored = (
        rated.withColumn("_n", F.count("*").over(w))
        .where(F.col("_n") >= 2)
        .withColumn("_rank", F.rank().over(w.orderBy(order)))
        .withColumn("_ties", F.count("*").over(Window.partitionBy(contest, order)))
        .withColumn("_actual", (F.col("_n") - F.col("_rank") - (F.col("_ties") - 1) / 2.0) / (F.col("_n") - 1))
        .checkpoint()
    )
    periods = sorted(r[0] for r in scored.select(period).distinct().collect())
    ratings = entries.select(*keys).distinct().withColumn("rating", F.lit(base)).withColumn("contests", F.lit(0).cast("long"))
    for p in periods:
        rows = scored.where(F.col(period) == p).join(ratings, keys)
        field = F.sum("rating").over(w)
        rows = rows.withColumn("_opp", (field - F.col("rating")) / (F.col("_n") - 1))
        rows = rows.withColumn("_expected", 1.0 / (1.0 + F.pow(F.lit(10.0), (F.col("_opp") - F.col("rating")) / scale)))
        delta = rows.groupBy(*keys).agg(
            F.sum(F.col("_actual") - F.col("_expected")).alias("_d"), F.count("*").alias("_c")
        )
        ratings = (
            ratings.join(delta, keys, "left")
            .select(
                *keys,
                (F.col("rating") + k * F.coalesce("_d", F.lit(0.0))).alias("rating"),
                (F.col("contests") + F.coalesce("_c", F.lit(0))).cast("long").alias("contests"),
            )
            .checkpoint()
        )
    return ratings
