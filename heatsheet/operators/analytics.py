"""Generic analytic operators over any DataFrame, parameterised by column names.

Each operator is a short composition of Spark built-ins (windows, grouped
aggregates, semi joins). Ordering columns are always completed to a total
order so that limits and "first" rows are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatsheet.functions import hundredths, mean_seconds, round_ratio
from heatsheet.sources.tables import bounded_broadcast, stored


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def previous_value_change(
    df: DataFrame, entity: Sequence[str] | str, order: Sequence[str], value: str, prev_col: str, change_col: str
) -> DataFrame:
    """Add the entity's previous ``value`` (by ``order``) and the exact drop ``previous - value``.

    Values are times to the hundredth; the drop is computed in hundredths.
    Rows without a predecessor are removed.
    """
    w = Window.partitionBy(*_cols(entity)).orderBy(*[F.col(c) for c in order])
    prev = F.lag(value).over(w)
    out = df.withColumn(prev_col, prev).where(F.col(prev_col).isNotNull())
    return out.withColumn(change_col, (hundredths(prev_col) - hundredths(value)).cast("double") / 100.0)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` (a distributed take-ordered, not a global sort)."""
    return df.orderBy(*order).limit(k)


def dense_rank_within(
    df: DataFrame, group: Sequence[str] | str, scores: Sequence[str], rank_col: str, top_n: int | None = None
) -> DataFrame:
    """Dense rank inside each group by ``scores`` descending; keep ranks up to ``top_n`` with ties.

    Only the distinct scores of a group are sorted in one task; its rows are then joined to their ranks. The
    rows are stored first, as both steps read them.
    """
    df = stored(df, "ranked")
    key = [*_cols(group), *scores]
    w = Window.partitionBy(*_cols(group)).orderBy(*[F.col(s).desc() for s in scores])
    ranks = df.select(*key).distinct().select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(key)], F.dense_rank().over(w).alias(rank_col))
    if top_n is not None:
        ranks = ranks.where(F.col(rank_col) <= top_n)
    return df.join(ranks, [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(key)]).select(*df.columns, rank_col)


def best_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Exactly one row per group: the one sorting first by ``order`` (ascending).

    A grouped ``min_by`` with partial aggregation: a hot group costs one
    candidate per map task instead of one sorted partition.
    """
    key = F.struct(*[F.col(c) for c in order])
    best = df.groupBy(*groups).agg(F.min_by(F.struct(*[F.col(c) for c in keep]), key).alias("_best"))
    return best.select(*groups, *[F.col("_best")[c].alias(c) for c in keep if c not in groups])


def running_mean(
    df: DataFrame,
    entity: Sequence[str] | str,
    order: Sequence[str],
    value: str,
    mean_col: str,
    count_col: str,
    count_range_on: str | None = None,
    decimals: int = 2,
) -> DataFrame:
    """Cumulative mean of ``value`` (rounded exactly) and a running count per entity.

    The mean and count use a ROWS frame up to the current row. With
    ``count_range_on`` the count instead uses a RANGE frame on that column,
    so rows tied on it are all counted.
    """
    base = Window.partitionBy(*_cols(entity)).orderBy(*[F.col(c) for c in order])
    rows = base.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(hundredths(value)).over(rows)
    n_rows = F.count(F.lit(1)).over(rows)
    if count_range_on:
        rng = (
            Window.partitionBy(*_cols(entity))
            .orderBy(F.col(count_range_on))
            .rangeBetween(Window.unboundedPreceding, Window.currentRow)
        )
        n_count = F.count(F.lit(1)).over(rng)
    else:
        n_count = n_rows
    return df.withColumn(mean_col, mean_seconds(total, n_rows, decimals)).withColumn(
        count_col, n_count.cast("long")
    )


def rank_desc(df: DataFrame, metric: str, rank_col: str) -> DataFrame:
    """Rank with gaps by ``metric`` descending, NULLs last.

    This is an unpartitioned window, so it runs in a single task: use it only
    on aggregated input whose size is bounded by a dimension.
    """
    w = Window.orderBy(F.col(metric).desc_nulls_last())
    return df.withColumn(rank_col, F.rank().over(w))


def entities_covering_periods(
    df: DataFrame, entity: Sequence[str], period: str, periods: int
) -> DataFrame:
    """Entity groups whose rows cover exactly ``periods`` distinct periods."""
    distinct = df.select(*entity, period).distinct()
    return distinct.groupBy(*entity).agg(F.count("*").alias("_n")).where(F.col("_n") == periods).drop("_n")


def ordered_list(values: str, sep: str) -> Column:
    """Values of a group joined by ``sep`` in ascending code-point order, repeats kept."""
    return F.array_join(F.array_sort(F.collect_list(values)), sep)


def group_leaders(df: DataFrame, group: Sequence[str], score: str) -> DataFrame:
    """Rows whose ``score`` equals their group's largest non-NULL score, ties kept.

    A group whose scores are all NULL keeps all its rows. The maximum is a
    grouped aggregate joined back, so no group is ever sorted. The rows are stored
    first: then the maxima can be counted, and broadcast if they are few, so that rows of few groups needn't move.
    """
    df = stored(df, "leaders")
    best = bounded_broadcast(df.groupBy(*group).agg(F.max(score).alias("_best")))
    joined = df.join(best, list(group))
    return joined.where(F.col("_best").isNull() | (F.col(score) == F.col("_best"))).drop("_best")


def rate_above_pooled(
    df: DataFrame, entity: Sequence[str], failed: Column, min_n: int, decimals: int = 2
) -> DataFrame:
    """Entities with at least ``min_n`` rows whose failure rate is strictly above the pooled rate.

    The pooled rate is total failures over total rows of the qualifying
    entities only, taken as two scalar subqueries of the per-entity totals.
    Rates are compared exactly by cross-multiplying the integer counts.
    """
    per = (
        df.groupBy(*entity)
        .agg(F.count("*").alias("races"), F.sum(F.when(failed, 1).otherwise(0)).cast("long").alias("dnf_dsq"))
        .where(F.col("races") >= min_n)
    )
    pooled_failed = per.agg(F.sum("dnf_dsq")).scalar()
    pooled_rows = per.agg(F.sum("races")).scalar()
    above = per.where(F.col("dnf_dsq") * pooled_rows > pooled_failed * F.col("races"))
    return above.select(
        *entity,
        "races",
        "dnf_dsq",
        round_ratio("dnf_dsq", "races", decimals, scale=100).alias("swimmer_dnf_rate_pct"),
        round_ratio(pooled_failed, pooled_rows, decimals, scale=100).alias("season_avg_pct"),
    )


def share_used(df: DataFrame, group: Sequence[str], occupant: str, decimals: int = 1) -> DataFrame:
    """Slots, used slots (non-NULL occupant) and the used percentage per group."""
    agg = df.groupBy(*group).agg(
        F.count("*").alias("total_lane_slots"), F.count(occupant).alias("lanes_used")
    )
    return agg.withColumn(
        "utilisation_pct", round_ratio("lanes_used", "total_lane_slots", decimals, scale=100)
    )


def entities_with_all(df: DataFrame, entity: str, category: str, required: Sequence[str]) -> DataFrame:
    """Entities having rows in every one of the ``required`` categories (relational division)."""
    hits = df.where(F.col(category).isin(*required)).select(entity, category).distinct()
    return hits.groupBy(entity).agg(F.count("*").alias("_n")).where(F.col("_n") == len(required)).select(entity)
