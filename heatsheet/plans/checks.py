"""Checks of the cleaned season tables against their declared rules, and audit counts.

All checks read ``Season.cleaned`` and follow :mod:`heatsheet.spec`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatsheet.operators import quality as q
from heatsheet.operators.quality import range_violation
from heatsheet.plans.season import Season
from heatsheet.spec import SPECS, TABLE_ORDER, foreign_keys


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(season: Season) -> DataFrame:
    t = season.cleaned
    return _union([q.null_counts(t[n], n, SPECS[n].required) for n in TABLE_ORDER])


def check_allowed_values(season: Season) -> DataFrame:
    t = season.cleaned
    return _union(
        [q.disallowed_values(t[n], n, col, vals) for n in TABLE_ORDER for col, vals in SPECS[n].allowed.items()]
    )


def check_range(season: Season) -> DataFrame:
    t = season.cleaned
    return _union([q.out_of_range(t[n], n, col, *SPECS[n].ranges[col]) for n in TABLE_ORDER for col in SPECS[n].ranges])


def check_primary_key(season: Season) -> DataFrame:
    t = season.cleaned
    return _union([q.repeated_keys(t[n], n, SPECS[n].key) for n in TABLE_ORDER])


def check_unique(season: Season) -> DataFrame:
    t = season.cleaned
    return _union([q.repeated_business_keys(t[n], n, cols) for n in TABLE_ORDER for cols in SPECS[n].unique])


def check_foreign_keys(season: Season) -> DataFrame:
    t = season.cleaned
    return _union(
        [
            q.missing_parents(t[child], child, col, t[parent], SPECS[parent].key, SPECS[child].key)
            for child, col, parent in foreign_keys()
        ]
    )


def constraint_audit(season: Season) -> DataFrame:
    """One row per (cleaned row, broken rule): ``table_name, rule, row_key``.

    Rule texts are ``KIND:COLUMNS`` with KIND one of not_null, allowed,
    range, primary_key, unique and foreign_key. The tables are cleaned and
    stored once, then checked.
    """
    t = season.settled().cleaned
    frames = []
    for n in TABLE_ORDER:
        spec = SPECS[n]
        rules = [(f"not_null:{c}", F.col(c).isNull()) for c in spec.required]
        rules += [(f"allowed:{c}", F.col(c).isNotNull() & ~F.col(c).isin(*v)) for c, v in spec.allowed.items()]
        rules += [(f"range:{c}", range_violation(c, *b)) for c, b in spec.ranges.items()]
        frames.append(q.row_rule_violations(t[n], n, spec.key, rules))
        frames.append(q.rows_with_repeated_key(t[n], n, f"primary_key:{spec.key}", [spec.key], spec.key, True))
        for cols in spec.unique:
            frames.append(q.rows_with_repeated_key(t[n], n, f"unique:{','.join(cols)}", cols, spec.key, False))
    for child, col, parent in foreign_keys():
        fk = q.missing_parents(t[child], child, col, t[parent], SPECS[parent].key, SPECS[child].key)
        frames.append(fk.select(F.col("child_table").alias("table_name"), F.lit(f"foreign_key:{col}").alias("rule"), "row_key"))
    return _union(frames)


def row_count_audit(season: Season) -> DataFrame:
    """Cleaned rows against raw rows per table; one small aggregate per table, unioned."""
    frames = [
        season.cleaned[n].agg(F.count("*").alias("rows")).select(
            F.lit(n).alias("entity"), "rows", season.raw[n].agg(F.count("*")).scalar().alias("expected")
        )
        for n in TABLE_ORDER
    ]
    return _union(frames)


def orphan_count(season: Season) -> DataFrame:
    t = season.cleaned
    swimmers = q.count_unmatched(t["swimmers"], "divisionID", t["divisions"], "divisionID")
    noms = q.count_unmatched(t["nominations"], "swimmerID", t["swimmers"], "swimmerID")
    return swimmers.select(F.col("n").alias("orphan_swimmers"), noms.scalar().alias("orphan_nominations"))


def empty_slot_count(season: Season) -> DataFrame:
    return season.cleaned["race_lanes"].agg(F.count_if(F.col("swimmerID").isNull()).alias("empty_lanes"))


def unmatched_entities(season: Season) -> DataFrame:
    """Distinct swimmers who raced and never nominated, with NOT IN semantics.

    Written as an anti join plus a NULL test (one NULL nominee makes NOT IN
    match nothing), which avoids the broadcast null-aware anti join.
    """
    t = season.cleaned
    raced = t["race_lanes"].where(F.col("swimmerID").isNotNull()).select("swimmerID").distinct()
    nominees = t["nominations"].select("swimmerID")
    unmatched = raced.join(nominees.where(F.col("swimmerID").isNotNull()).distinct(), "swimmerID", "left_anti")
    any_null = nominees.agg(F.count_if(F.col("swimmerID").isNull())).scalar()
    return unmatched.agg(F.count("*").alias("n")).select(
        F.when(any_null > 0, F.lit(0)).otherwise(F.col("n")).cast("long").alias("raced_without_nominating")
    )


def attribute_mismatch(season: Season) -> DataFrame:
    t = season.cleaned
    d = season.lookup("divisions").select("divisionID", F.col("age").alias("_age"), F.col("gender").alias("_gender"))
    j = t["swimmers"].join(d, "divisionID")
    return j.agg(
        F.count_if((F.col("age") != F.col("_age")) | (F.col("gender") != F.col("_gender"))).alias(
            "swimmer_division_mismatches"
        )
    )


def group_roster(season: Season) -> DataFrame:
    t = season.cleaned
    coaches = season.lookup("coaches").select(
        "coachID", F.concat(F.col("firstName"), F.lit(" "), F.col("lastName")).alias("coach")
    )
    members = t["swimmers"].groupBy("divisionID").agg(F.count("*").alias("swimmers"))
    return (
        season.lookup("divisions")
        .join(coaches, "coachID")
        .join(members, "divisionID", "left")
        .select("divisionID", "age", "gender", "coach", F.coalesce("swimmers", F.lit(0)).cast("long").alias("swimmers"))
    )
