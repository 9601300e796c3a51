"""Officials, their roles and duties: rule checks with all-or-nothing publishing, and the duty roster."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatsheet.operators.quality import range_violation
from heatsheet.sources.store import TableSet, parquet_writer
from heatsheet.sources.tables import read_table
from heatsheet.spec import OFFICIATING

# Which table each reference of a duty points to; the column has the same name there.
PARENTS = {"officialID": "officials", "racemeetInstanceID": "meets", "roleTypeID": "role_types"}


def rule_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rule, violations`` for every rule of the three tables, unbroken rules included."""
    out = []
    for name, spec in OFFICIATING.items():
        df, keys = tables[name], list(spec.primary_key)
        rules = {f"not_null:{c}": F.col(c).isNull() for c in spec.required}
        rules |= {f"allowed:{c}": F.col(c).isNotNull() & ~F.col(c).isin(*v) for c, v in spec.allowed.items()}
        rules |= {f"range:{c}": range_violation(c, *b) for c, b in spec.ranges.items()}
        pairs = [F.struct(F.lit(rule).alias("rule"), F.count_if(broken).alias("violations")) for rule, broken in rules.items()]
        out.append(df.agg(F.array(*pairs).alias("found")).select(F.lit(name).alias("table_name"), F.inline("found")))
        broken = (F.col("n") > 1) | reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        repeated = df.groupBy(*keys).agg(F.count("*").alias("n")).agg(F.coalesce(F.sum(F.when(broken, F.col("n"))), F.lit(0)).alias("violations"))
        out.append(repeated.select(F.lit(name).alias("table_name"), F.lit("primary_key:" + ",".join(keys)).alias("rule"), "violations"))
    duties = tables["official_racemeet_roles"]
    for col, parent in PARENTS.items():
        lost = duties.where(F.col(col).isNotNull()).join(tables[parent].select(col), col, "left_anti")
        out.append(lost.agg(F.count("*").alias("violations")).select(F.lit("official_racemeet_roles").alias("table_name"), F.lit(f"foreign_key:{col}").alias("rule"), "violations"))
    return reduce(DataFrame.unionByName, out)


def officiating_load(spark: SparkSession, tables: dict[str, DataFrame], published_root: str) -> DataFrame:
    """Check every rule, then publish all three tables together; if a rule is broken, what is published stays."""
    counts = rule_counts(tables).checkpoint()
    loaded = counts.where("violations > 0").isEmpty()
    if loaded:
        TableSet(spark, published_root).commit({f"{n}.parquet": parquet_writer(tables[n]) for n in OFFICIATING})
    return counts.withColumn("status", F.lit("loaded" if loaded else "rejected"))


def duty_roster(officials: DataFrame, role_types: DataFrame, duties: DataFrame, meets: DataFrame) -> DataFrame:
    """One row per meet and role with the officials on duty against the number required, unstaffed roles included."""
    names = officials.select("officialID", F.concat("firstName", F.lit(" "), "lastName").alias("name")).distinct()
    assigned = (
        duties.select("officialID", "racemeetInstanceID", "roleTypeID").distinct().join(names, "officialID")
        .groupBy("racemeetInstanceID", "roleTypeID")
        .agg(F.count("*").alias("n"), F.array_join(F.array_sort(F.collect_list("name")), ", ").alias("names"))
    )
    # The roles are a short list that every meet needs as a whole.
    roles = role_types.agg(F.collect_list(F.struct("roleTypeID", "roleTitle", "numberRequired"))).scalar()
    needed = meets.withColumn("roles", roles).select("racemeetInstanceID", F.col("weekOfCompetition").alias("week"), "racemeetDate", F.inline("roles"))
    n = F.coalesce("n", F.lit(0))
    return needed.join(assigned, ["racemeetInstanceID", "roleTypeID"], "left").select(
        "racemeetInstanceID", "week", "racemeetDate", "roleTypeID", "roleTitle", "numberRequired",
        n.alias("officials_assigned"), (n - F.col("numberRequired")).alias("difference"), F.coalesce("names", F.lit("")).alias("official_names"),
    )


def read_officiating(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in (*OFFICIATING, "meets")}
