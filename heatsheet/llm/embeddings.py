"""Near-duplicate vectors through an inverted index with product quantisation.

Vectors are assigned to coarse lists, and what is left after subtracting a list's centre
is coded subspace by subspace. Both are fitted on a bounded sample; every vector is
indexed. A vector is compared with the lists that can hold its neighbours: those
whose border is near enough, seen from it. How near is measured: some vectors are compared with all others, and
their links tell how far across a border a neighbour lies. There, distances to all coded vectors are sums of
looked-up values. A vector's own coding error bounds how wrong they can be, so no
near vector is ruled out, and the cosine of what remains is computed exactly.

Equal vectors are one entry. Long lists are cut into tiles of bounded size. A tile gives
each vector its number of links and one edge to its group, never all pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatsheet.llm.components import components, smallest_connected
from heatsheet.llm.storage import stored
from heatsheet.sources.tables import read_table

SAMPLE_ROWS = 20_000
MOST_LISTS = 1_024
SUBSPACES = 8
CODES = 64
TILE = 1_024
#: Standard deviations of a neighbour's random offset, across a border, that probes allow for at least.
REACH = 4.0
#: Vectors compared with all others to measure what their links need, and how much more is allowed for.
MEASURED = 2_000
MARGIN = 1.25


@dataclass
class Index:
    centres: np.ndarray  # lists x dimensions
    codebooks: list[np.ndarray]  # for each subspace, codes x its dimensions

    def parts(self, x: np.ndarray) -> list[np.ndarray]:
        return np.array_split(x, len(self.codebooks), axis=-1)


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``x`` from all rows of ``y``."""
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T, 0)


def _nearest(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.concatenate([_squares(x[i : i + 4096], y).argmin(1) for i in range(0, len(x), 4096)]) if len(x) else np.zeros(0, np.int64)


def _k_means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = x[np.random.default_rng(0).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        own = _nearest(x, centres)
        size = np.bincount(own, minlength=len(centres))
        for d in range(x.shape[1]):
            centres[size > 0, d] = np.bincount(own, x[:, d], len(centres))[size > 0] / size[size > 0]
    return centres


def fit_index(sample: np.ndarray, rows: int) -> Index:
    """Index for ``rows`` unit vectors, fitted on a sample of them."""
    centres = _k_means(sample, max(1, min(MOST_LISTS, len(sample), round(math.sqrt(rows) / 2))))
    rest = sample - centres[_nearest(sample, centres)]
    parts = np.array_split(rest, min(SUBSPACES, sample.shape[1]), axis=1)
    return Index(centres, [_k_means(p, min(CODES, len(p))) for p in parts])


def _unit(embedding: pa.Array | pd.Series) -> np.ndarray:
    x = np.stack([np.asarray(e, np.float64) for e in embedding])
    x /= np.abs(x).max(1, keepdims=True)  # no overflow or underflow in the squares
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _needed_reach(index: Index, cosine: float, chosen: np.ndarray):
    """For each batch, how far its links with ``chosen`` cross the border between their lists, as a part of the largest possible distance.

    The larger of two numbers counts: how the pair is found depends on which list has the smaller number.
    """
    most = math.sqrt(2 - 2 * cosine) + 1e-6
    gaps = np.sqrt(_squares(index.centres, index.centres))
    to = _squares(chosen, index.centres)

    def run(batches):
        for whole in batches:
            reach = 0.0
            for at in range(0, len(whole), 2_000):
                x = _unit(whole.slice(at, 2_000)["embedding"].to_pylist())
                d = _squares(x, index.centres)
                a, b = np.nonzero(x @ chosen.T >= cosine)
                i, j = d.argmin(1)[a], to.argmin(1)[b]
                a, b, i, j = (v[i != j] for v in (a, b, i, j))
                across = np.maximum(d[a, j] - d[a, i], to[b, i] - to[b, j]) / (2 * most * gaps[i, j])
                reach = max(reach, across.max(initial=0))
            yield pa.RecordBatch.from_arrays([pa.array([reach])], names=["reach"])

    return run


def _index_rows(index: Index, cosine: float, reach: float):
    """For each vector a row for its own list, with its code, and one for each further list to probe.

    A pair in two lists is found from the list with the smaller number. ``reach`` is the part of the largest distance of
    linked vectors that may lie across a border; with 1 no link can be missed.
    """
    near = math.sqrt(2 - 2 * cosine) * reach + 1e-6
    gaps = np.sqrt(_squares(index.centres, index.centres))

    def run(batches):
        for whole in batches:
            for at in range(0, len(whole), 2_000):
                batch = whole.slice(at, 2_000)
                x = _unit(batch["embedding"].to_pylist())
                d = _squares(x, index.centres)
                own = d.argmin(1)
                rest = x - index.centres[own]
                codes = np.stack([_nearest(p, c) for p, c in zip(index.parts(rest), index.codebooks, strict=True)], axis=1)
                decoded = np.concatenate([c[codes[:, i]] for i, c in enumerate(index.codebooks)], axis=1)
                error = np.linalg.norm(rest - decoded, axis=1)
                probe = d - d.min(1)[:, None] <= 2 * near * gaps[own]
                probe &= np.arange(d.shape[1]) > own[:, None]
                row, to = np.nonzero(probe)
                all_rows = pa.array(np.concatenate([np.arange(len(x)), row]))
                take = lambda c: batch[c].take(all_rows)
                code = [bytes(c) for c in codes.astype(np.uint8)] + [None] * len(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([own, to]), pa.int32()), take("vec_id"), take("copies"), take("embedding"), pa.array(code, pa.binary()), pa.array(np.concatenate([error, np.zeros(len(row))]))],
                    names=["list", "vec_id", "copies", "embedding", "code", "error"],
                )

    return run


def _compare_tile(index: Index, cosine: float):
    most = math.sqrt(2 - 2 * cosine) + 1e-6

    def run(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"vec_id": pd.Series(dtype="int64"), "links": pd.Series(dtype="int64"), "root": pd.Series(dtype="int64")})
        members, probes = tile[tile.member].sort_values("vec_id"), tile[~tile.member].sort_values("vec_id")
        if members.empty or probes.empty:
            return empty
        x, y = _unit(probes.embedding), _unit(members.embedding)
        squares = np.zeros((len(x), len(y)), np.float32)
        coded = key[0] >= 0
        codes = np.frombuffer(b"".join(members.code), np.uint8).reshape(len(y), -1) if coded else None
        for i, (part, book) in enumerate(zip(index.parts(x - index.centres[key[0]]), index.codebooks, strict=True) if coded else ()):
            squares += _squares(part, book).astype(np.float32)[:, codes[:, i]]
        possible = np.sqrt(squares) <= most + members.error.to_numpy() + 1e-3
        px, my = probes.vec_id.to_numpy(), members.vec_id.to_numpy()
        possible &= probes.code.isna().to_numpy()[:, None] | (px[:, None] < my)  # a pair in one list is met twice
        a, b = np.nonzero(possible)
        near = np.concatenate([np.einsum("ij,ij->i", x[a[i : i + 50_000]], y[b[i : i + 50_000]]) >= cosine for i in range(0, len(a), 50_000)] or [np.zeros(0, bool)])
        a, b = a[near], b[near]
        if not len(a):
            return empty
        ids = np.union1d(px[a], my[b])
        links = np.zeros(len(ids), np.int64)
        u, v = np.searchsorted(ids, px[a]), np.searchsorted(ids, my[b])
        np.add.at(links, u, members.copies.to_numpy()[b])
        np.add.at(links, v, probes.copies.to_numpy()[a])
        return pd.DataFrame({"vec_id": ids, "links": links, "root": ids[smallest_connected(u, v, len(ids))]})

    return run


def near_duplicates(vectors: DataFrame, cosine: float = 0.95, exact: bool = False) -> DataFrame:
    """Link vectors with a cosine of ``cosine`` or more: ``vec_id, n_links, component_id, kept``.

    One row per row of ``vectors`` (``vec_id`` long, ``embedding``). ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest ``vec_id`` reachable, ``kept`` marks it.
    Vectors that are null, empty or zero, or that hold null or non-finite components link with nothing, and so do rows
    without an id. Vectors link only with others of their length; those of the most frequent length have the index, and
    each of the others is compared with all of its length, in tiles. Repeated rows are vectors of their own with one id. Other columns are ignored.

    A link across two lists can be missed if it reaches further over their border than those of ``MEASURED`` vectors, by more
    than ``MARGIN``. With ``exact`` none can, but then most vectors meet most others if they have many dimensions.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    valid = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))
    copies = stored(valid.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    sizes = copies.groupBy(F.size("embedding").alias("d")).agg(F.sum("copies").alias("n"), F.count("*").alias("rows")).orderBy(F.desc("n"), "d").first()
    if sizes is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    usual = copies.where(F.size("embedding") == sizes.d)
    sample = usual.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    sample = _unit(sample["embedding"].to_pylist())
    index = fit_index(sample, sizes.rows)
    reach = 1.0
    if not exact:
        needed = usual.select("embedding").mapInArrow(_needed_reach(index, cosine, sample[:MEASURED]), "reach double").agg(F.max("reach")).first()[0]
        reach = min(1.0, max(REACH / math.sqrt(sizes.d), MARGIN * needed))

    fields = "list int, vec_id long, copies long, embedding array<double>, code binary, error double"
    others = copies.where(F.size("embedding") != sizes.d).select((-F.size("embedding")).alias("list"), "vec_id", "copies", "embedding", F.lit(b"").alias("code"), F.lit(0.0).alias("error"))
    rows = stored(usual.mapInArrow(_index_rows(index, cosine, reach), fields).unionByName(others), "vector-index")
    tiles = rows.groupBy("list").agg(F.ceil(F.count("code") / TILE).cast("int").alias("across"), F.ceil(F.count("*") / TILE).cast("int").alias("down"))
    rows = rows.join(F.broadcast(tiles), "list")  # a row for each list (at most MOST_LISTS) and each other length
    spread = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    members = rows.where("code is not null").select("*", spread("across", 1).alias("i"), every("down").alias("j"), F.lit(True).alias("member"))
    probes = rows.select("*", every("across").alias("i"), spread("down", 2).alias("j"), F.lit(False).alias("member"))
    found = members.unionByName(probes).groupBy("list", "i", "j").applyInPandas(_compare_tile(index, cosine), "vec_id long, links long, root long")
    found = stored(found, "vector-links")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = components(found, "vec_id", "root").withColumnRenamed("node", "vec_id")
    named = copies.join(links, "vec_id", "left").join(groups, "vec_id", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "vec_id").alias("component")
    )
    linked = valid.join(named, "embedding").groupBy("vec_id").agg(F.max("n").alias("n"), F.min("component").alias("component"))
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"))
