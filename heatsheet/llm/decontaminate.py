"""Finding benchmark passages in training documents, substitutions included.

Every position of a text gives one hash for each spaced seed: a mask that looks
at some words of a short span and ignores the rest, so a changed word at an
ignored place doesn't hide the match. Documents and benchmark items are joined
on these hashes. Around each hit, the two texts are laid side by side and
compared word by word; a passage counts as leaked if some ``WINDOW`` words in a
row (the whole item, if shorter) agree in at least ``AGREE`` of their places.

An item of ``SHORT`` words or fewer has no room for the masks. It is found by the longest run of
words that the allowed number of changes must leave whole, down to a single word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatsheet.llm.storage import free_name, stored
from heatsheet.sources.tables import bounded_broadcast, read_table

#: Word positions that each mask looks at.
MASKS = ((0, 1, 3, 5), (0, 2, 3, 6))
SHORT = 10
WINDOW = 13
AGREE = 0.8
BROADCAST_SEEDS = 2_000_000


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where ``use`` loops over an array."""
    return F.transform(F.array(value), use)[0]


def _agreeing(item: Column, words: Column, shift: Column) -> Column:
    """Most equal words in a window of ``WINDOW`` places, with the item laid ``shift`` words into the text."""
    width = F.least(F.size(item), F.lit(WINDOW))
    same = lambda own: F.transform(item, lambda w, i: F.coalesce(((shift + i >= 0) & (F.get(own, F.greatest(shift + i, F.lit(0))) == w)).cast("int"), F.lit(0)))
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, x: a + x)
    windows = lambda hit: F.transform(F.sequence(F.lit(1), F.size(item) - width + 1), lambda i: total(F.slice(hit, i, width)))
    return _let(words, lambda own: _let(same(own), lambda hit: F.array_max(windows(hit))))


def _run(size: int) -> int:
    """Length of a run of equal words that every match of a short item of ``size`` words has."""
    changes = size - math.ceil(AGREE * size)
    return math.ceil((size - changes) / (changes + 1))


def _seeds(texts: DataFrame, keep: list[str], masks: Sequence[tuple[int, ...]] = MASKS) -> DataFrame:
    """``keep``, ``at`` (word position) and ``seed`` for every position and mask; ends are padded with blanks."""
    span = max(map(max, masks))
    hashed = texts.select(*keep, F.concat(F.transform("words", lambda w: F.xxhash64(w)), F.array_repeat(F.lit(0).cast("long"), span)).alias("h"))
    places = sorted({p for mask in masks for p in mask})
    columns = [F.slice("h", p + 1, F.greatest(F.size("h") - span, F.lit(0))) for p in places]
    each = hashed.select(*keep, F.posexplode(F.arrays_zip(*columns)).alias("at", "near"))
    pick = lambda mask: F.xxhash64(*[F.col("near")[str(places.index(p))] for p in mask], F.lit(MASKS.index(mask) if mask in MASKS else -len(mask)))
    return each.select(*keep, "at", F.explode(F.array(*map(pick, masks))).alias("seed"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, agreeing`` (words of the best window).

    One row for each document and item with a leak; clean documents have none. Letter
    case is ignored. Null and empty texts on either side match nothing. Rows that repeat in
    either table give one row. A null id is reported as null. Other columns are ignored.
    """
    return _leaks(docs, benchmark).groupBy("doc_id", "item_id").agg(F.max("agreeing").alias("agreeing"))


def _key() -> Column:
    """Equal for rows alike in id and text."""
    return F.xxhash64("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")))


def _leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``key, doc_id, item_id, agreeing`` for each place where a document contains an item."""
    docs = docs.select("doc_id", "text", _key().alias("key"))
    items = benchmark.select("item_id", _words("text").alias("words")).where("size(words) > 0").distinct()
    passages, size = items.withColumn("passage", F.col("words")), F.size("words")
    wanted = _seeds(passages.where(size > SHORT), ["item_id", "passage"])
    runs = {}
    for row in items.where(size <= SHORT).select(size.alias("size")).distinct().collect():
        runs.setdefault(tuple(range(_run(row.size))), []).append(row.size)
    for run, sizes in sorted(runs.items()):
        short = _seeds(passages.where(size.isin(sizes)), ["item_id", "passage"], [run])
        wanted = wanted.unionByName(short.where(F.col("at") + len(run) <= F.size("passage")))
    # Where a run is the whole item, one place in a document is enough.
    whole = F.size("passage").isin([n for n in range(1, SHORT + 1) if _run(n) == n])
    marks = bounded_broadcast(wanted.select("item_id", F.xxhash64("passage").alias("passage"), whole.alias("whole"), F.col("at").alias("item_at"), "seed"), BROADCAST_SEEDS)
    found = _seeds(docs.select("key", _words("text").alias("words")), ["key"], [*MASKS, *sorted(runs)]).join(marks, "seed")
    shift = F.col("at") - F.col("item_at")
    places = found.select("key", "item_id", "passage", shift.alias("shift"), F.when(~F.col("whole"), shift).alias("place"))
    hits = places.groupBy("key", "item_id", "passage", "place").agg(F.min("shift").alias("shift")).drop("place")
    hits = stored(hits, "leak-hits")
    pairs = hits.join(items.select(F.xxhash64("words").alias("passage"), F.col("words").alias("item")).distinct(), "passage")
    lined = pairs.join(docs, "key").withColumn("agreeing", _agreeing(F.col("item"), _words("text"), F.col("shift")))
    return lined.where(F.col("agreeing") >= AGREE * F.least(F.size("item"), F.lit(WINDOW))).select("key", "doc_id", "item_id", "agreeing")


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage that a document contains."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark passage, with or without an id."""
    key = free_name(docs, "_key")
    leaks = _leaks(docs, benchmark).select(F.col("key").alias(key)).distinct()
    return docs.withColumn(key, _key()).join(leaks, key, "left_anti").select(docs.columns)
