"""Mixing sources to target shares by entropy balancing.

Each document gets a rate, the expected number of times the mix takes it. Of all
rates that meet every source's word target, the mix uses those nearest to one in
relative entropy, with ``MOST_COPIES`` as upper bound. They have the form
``exp(tilt * size)``, with one tilt for each source: the solution of a convex dual
problem, found by Newton steps on sums over the source's documents.

A rate depends on a document's size and source alone, so documents are first counted
by both. The steps run as window sums over these counts: a source with a third of all
documents is as many rows as it has different sizes.

Rates become whole copies by carrying the rounding error from size to size. What is then
missing from a target is made up with smaller and smaller documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatsheet.llm.storage import free_name, stored, with_row_key
from heatsheet.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
NEWTON_STEPS = 24
REPAIRS = 5
#: Documents alike in source and size are ranked in so many groups.
PARTS = 256


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to ``source, source_size``: shares by weight, none above ``MOST_COPIES`` times its size.

    Weights repeat over the sources by code point, null last. If sources are sorted by the share at
    which they are full, those that are full come first; the others divide the rest by weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    ranked = sizes.withColumn("weight", F.element_at(F.lit(list(weights)), (F.row_number().over(order) - 1) % len(weights) + 1))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    room = MOST_COPIES * F.col("source_size")
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(full), F.lit(0))
    per_weight = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full), F.lit(0)))
    # Each level takes the sources before its own as full. It rises while that is so and falls after, so the top is right.
    open_level = F.max("level").over(everything)
    return ranked.withColumn("level", per_weight).withColumn("target", F.least(room.cast("double"), open_level * F.col("weight"))).select(
        "source", "source_size", "target"
    )


def _tilted(classes: DataFrame) -> DataFrame:
    """Add ``rate`` to ``source, size, n, source_size, target``."""
    own = Window.partitionBy("source")
    words = F.col("n") * F.col("size")
    mean = F.sum(words * F.col("size")).over(own) / F.greatest(F.col("source_size"), F.lit(1))
    now = classes.withColumn("x", F.col("size") / F.greatest(mean, F.lit(1.0))).withColumns({"tilt": F.lit(0.0), "low": F.lit(-60.0), "high": F.lit(1e7)})
    rate = F.least(F.exp(F.least(F.col("tilt") * F.col("x"), F.lit(50.0))), F.lit(float(MOST_COPIES)))
    for _ in range(NEWTON_STEPS):
        free = F.when(rate < MOST_COPIES, F.col("x")).otherwise(0.0)
        now = now.withColumns({"taken": F.sum(words * rate).over(own), "slope": F.sum(words * rate * free).over(own)})
        much = F.col("taken") > F.col("target")
        now = now.withColumns({"low": F.when(much, F.col("low")).otherwise(F.col("tilt")), "high": F.when(much, F.col("tilt")).otherwise(F.col("high"))})
        newton = F.col("tilt") - F.log(F.try_divide("taken", "target")) * F.try_divide("taken", "slope")
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        halved = F.when(F.col("high") > 1e6, F.col("low") * 2 + 1).otherwise((F.col("low") + F.col("high")) / 2)
        now = now.withColumn("tilt", F.when(inside, newton).otherwise(halved))
    full = F.col("target") >= MOST_COPIES * F.col("source_size")
    return now.withColumn("rate", F.when(full, float(MOST_COPIES)).otherwise(rate)).drop("x", "tilt", "low", "high", "taken", "slope")


def _rounded(classes: DataFrame) -> DataFrame:
    """Add ``copies``, the whole number of copies taken from the ``n`` documents of a class."""
    own = Window.partitionBy("source")
    down = own.orderBy(F.desc("size"))
    so_far = F.sum(F.col("n") * F.col("rate")).over(down.rowsBetween(Window.unboundedPreceding, 0))
    now = classes.withColumn("so_far", F.round(so_far).cast("long"))
    now = now.withColumn("copies", F.col("so_far") - F.lag("so_far", 1, 0).over(down))
    now = now.withColumn("copies", F.greatest(F.lit(0), F.least("copies", MOST_COPIES * F.col("n"))))
    for _ in range(REPAIRS):
        now = now.withColumn("gap", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(own))
        room = F.when(F.col("gap") > 0, MOST_COPIES * F.col("n") - F.col("copies")).otherwise(F.col("copies"))
        fits = (F.col("size") > 0) & (F.col("size") <= F.abs("gap") / 4)
        now = now.withColumn("room", F.when(fits, room).otherwise(0))
        before = F.coalesce(F.sum(F.col("room") * F.col("size")).over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        step = F.floor((F.abs("gap") - before) / F.greatest(F.col("size"), F.lit(1)))
        now = now.withColumn("copies", F.col("copies") + F.signum("gap").cast("long") * F.greatest(F.lit(0), F.least(step, "room")))
    return now.drop("so_far", "gap", "room")


def _size(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.size(F.filter(F.split(text.cast("string"), r"[\x20\x09-\x0D]+"), lambda w: w != "")), F.lit(0)).cast("long")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns ``doc_id, size`` (words), ``source_size``, ``target`` (both of its source, in words),
    ``copies`` (0 to ``MOST_COPIES``) and ``taken`` (copies times size), one row per row of
    ``docs``. Documents without a source form a source of their own. Null and empty texts
    have size 0 and are taken 0 times. The choice among documents of one source and size follows a
    hash of ``doc_id`` (of the text without one), so reruns agree. No rows give no rows; other columns are ignored.
    """
    return _decided(docs, weights).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def _decided(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, *also: str) -> DataFrame:
    """``doc_id, size, source_size, target, copies`` and the columns ``also`` for each row of ``docs``."""
    size = F.when(F.col("text").isNull(), 0).otherwise(_size(F.col("text"))).cast("long")
    draw = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    sized = docs.select("doc_id", *also, "source", size.alias("size"), draw.alias("draw")).withColumn("part", F.pmod("draw", F.lit(PARTS)))
    sized = stored(sized, "mix-sizes")
    key = ["source", "size"]
    parts = sized.groupBy(*key, "part").agg(F.count("*").alias("part_n"))
    classes = parts.groupBy(*key).agg(F.sum("part_n").alias("n"))
    targets = source_targets(classes.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size")), weights)
    same = lambda a, b, names: [a[c].eqNullSafe(b[c]) for c in names]
    classes = classes.join(targets, same(classes, targets, ["source"])).drop(targets["source"])
    taken = stored(_rounded(_tilted(classes)), "mix-classes")
    spread = parts.join(taken, same(parts, taken, key)).drop(taken["source"], taken["size"])
    upto = F.sum("part_n").over(Window.partitionBy(*key).orderBy("part"))
    share = lambda docs_before: F.floor((F.col("copies") % F.col("n")) * docs_before / F.col("n"))
    spread = spread.withColumn("upto", upto).select(*key, "part", "source_size", "target", F.floor(F.col("copies") / F.col("n")).alias("each"), (share(F.col("upto")) - share(F.col("upto") - F.col("part_n"))).alias("extra"))
    joined = sized.join(spread, same(sized, spread, [*key, "part"])).drop(*[spread[c] for c in [*key, "part"]])
    rank = F.row_number().over(Window.partitionBy(*key, "part").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id", "draw"))
    copies = F.when(F.col("size") == 0, 0).otherwise(F.col("each") + (rank <= F.col("extra")).cast("int")).cast("int")
    return joined.withColumn("copies", copies)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix over all documents."""
    return mix(read_table(spark, tables_dir, "documents"))


def take_mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus itself: each row as many times as the mix takes it, numbered by ``copy``.

    If ``docs`` has a column of that name, it stays and the number is in ``_copy``. Repeated rows and
    rows without an id are documents of their own.
    """
    keyed, key = with_row_key(docs, "mix-rows")
    copies = _decided(keyed, WEIGHTS, key).where("copies > 0").select(key, F.explode(F.sequence(F.lit(1), "copies")).alias(free_name(docs, "copy")))
    return keyed.join(copies, key).drop(key)
