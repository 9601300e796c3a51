"""SimHash near-duplicates: fingerprints linked at a small Hamming distance.

Candidates come from the pigeonring principle. Cut a fingerprint into ``m``
segments on a ring. If two fingerprints differ in at most ``d`` bits, then
from some segment on, every chain of ``l`` consecutive segments differs in at
most ``l * d / m`` bits. The first links of that chain have a budget below one,
so they must be equal: they are the join key. The longer chains prune the
joined pairs before the whole distance is counted. No link is lost.

Equal fingerprints are one node, so copies never meet each other in the join.
A key shared by very many different fingerprints would still give a quadratic
number of pairs; above ``CROWD`` members its fingerprints are linked through
their one-bit neighbours instead, which costs one row per bit and gives the same
components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatsheet.llm.components import components
from heatsheet.llm.storage import stored, with_row_key
from heatsheet.sources.tables import read_table

SEGMENTS = 8
CROWD = 128
SEED = 42


def fingerprint(text: str | bytes | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, as a signed long; 0 for a text without words."""
    raw = text.encode() if isinstance(text, str) else text or b""
    words = raw.lower().split()  # bytes: lowers A-Z only and splits at ASCII white space only
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    line = b" ".join(words)
    edge = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    ends = (edge[min(shingle, len(words)) :] - 1).tolist()
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = zip(edge[at : min(n, at + (1 << 16))].tolist(), ends[at:], strict=False)
        hashes = np.array([digest(line[s:e], SEED) for s, e in part], np.uint64).astype(">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint`` (long) per row of ``docs``, from whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else None, shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


def _ring(x: str, start: str, width: int) -> str:
    """SQL: ``x`` turned left so that segment ``start`` comes first."""
    return f"(shiftleft({x}, {start} * {width}) | IF({start} = 0, 0L, shiftrightunsigned({x}, 64 - {start} * {width})))"


def fingerprint_links(spark: SparkSession, distinct: DataFrame, max_bits: int, segments: int = SEGMENTS, crowd: int = CROWD) -> DataFrame:
    """Edges ``u, v`` that connect all of ``fingerprint`` (unique longs) within ``max_bits`` bits of each other.

    The edges have the components of the full link graph; they aren't all of its pairs.
    Two fingerprints differ in two bits or fewer if they share a one-bit neighbour, so at
    ``max_bits`` 2 such neighbours stand in for the pairs of a key with over ``crowd`` members.
    At other distances every key is joined pair by pair.
    """
    if 64 % segments or not 0 <= max_bits < segments:
        raise ValueError("segments must divide 64 and exceed max_bits")
    if max_bits == 0:
        return distinct.select(F.col("fingerprint").alias("u"), F.col("fingerprint").alias("v")).limit(0)
    width, equal = 64 // segments, -(-segments // max_bits) - 1
    ring = distinct.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(segments - 1))).alias("start"))
    ring = ring.withColumn("turned", F.expr(_ring("fingerprint", "start", width)))
    ring = ring.withColumn("key", F.expr(f"shiftrightunsigned(turned, {64 - equal * width})"))
    sizes = ring.groupBy("start", "key").agg(F.count("*").alias("size")).where("size > 1")
    ring = stored(ring.join(sizes, ["start", "key"]), "simhash-ring")
    most = crowd if max_bits == 2 else 1 << 62
    a, b = (ring.where(F.col("size") <= most).select("start", "key", F.col("turned").alias(t), F.col("fingerprint").alias(f)) for t, f in (("s", "u"), ("t", "v")))
    chains = [f"bit_count(shiftrightunsigned(s ^ t, {64 - n * width})) <= {n * max_bits // segments}" for n in range(equal + 1, segments)]
    near = a.join(b, ["start", "key"]).where(" AND ".join(["u < v", *chains, f"bit_count(s ^ t) <= {max_bits}"])).select("u", "v")
    # Within a crowded key the first bits are equal, so only the others can differ.
    flips = F.explode(F.expr(f"transform(sequence(0, {63 - equal * width}), i -> shiftleft(1L, i))"))
    crowded = ring.where(F.col("size") > most).select("fingerprint", "turned", "start", flips.alias("bit"))
    back = _ring("(turned ^ bit)", f"(({segments} - start) % {segments})", width)
    return near.unionByName(crowded.select(F.col("fingerprint").alias("u"), F.expr(back).alias("v")))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose SimHash fingerprints chain together at ``max_bits`` or fewer differing bits.

    Returns ``id_col, fingerprint`` (long) and ``component_id``, the smallest id of the group, one
    row per row of ``docs``. Null and word-free texts have fingerprint 0 and are linked like
    others. Rows with a null id keep it and count for no group's smallest id, which is null
    only in a group without ids. Repeated rows stay repeated. No rows give no rows. Other
    columns of ``docs`` are ignored.
    """
    marks = stored(fingerprints(docs, shingle, id_col, text_col), "simhash-fingerprints")
    distinct = marks.groupBy("fingerprint").agg(F.min(id_col).alias("least"))
    found = components(fingerprint_links(docs.sparkSession, distinct.select("fingerprint"), max_bits))
    named = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = named.select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return marks.join(named.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        id_col, "fingerprint", "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: one with the smallest ``doc_id``.

    Of repeated rows one stays. A row without an id stays only in a group without ids.
    """
    keyed, key = with_row_key(docs, "simhash-rows")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)
    groups = near_duplicates(keyed.select(order.alias("place"), "text"), shingle, max_bits, id_col="place")
    extra = groups.where("place <=> component_id = false").select(f"place.{key}")
    return keyed.join(extra, key, "left_anti").select(docs.columns)


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
