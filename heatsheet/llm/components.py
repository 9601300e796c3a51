"""Connected components of large graphs by repeated contraction.

Each round every node joins the neighbour with the smallest salted hash (or
stays, if its own is smallest), and edges are rewritten to the nodes joined.
A constant share of the nodes disappears each round, so the edge table shrinks
geometrically and the rounds grow with the logarithm of the longest path. A hub
with a third of all edges costs one partial minimum per task; the joins that
rewrite its edges can be split by adaptive execution. Once no more than
``LAST_EDGES`` contracted edges are left, one task settles them, which saves the
many short rounds at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatsheet.sources.tables import ensure_checkpoint_dir

LAST_EDGES = 10_000


def smallest_connected(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest node of each node's component in the graph of edges ``a, b`` over ``n`` nodes."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b):
            np.minimum.at(new, label[end], low)
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _settle(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each node of at most ``LAST_EDGES`` edges with the smallest node it is connected to."""
    edges = pd.concat(parts)
    nodes, at = np.unique(edges[["u", "v"]].to_numpy(), return_inverse=True)
    ends = at.reshape(-1, 2)
    yield pd.DataFrame({"u": nodes, "to": nodes[smallest_connected(ends[:, 0], ends[:, 1], len(nodes))]})


def components(edges: DataFrame, u: str = "u", v: str = "v") -> DataFrame:
    """``node, component`` (the component's smallest node) for every node of an edge.

    ``u`` and ``v`` are longs. Edges with a null end are ignored; a loop makes
    its node a component of one. No edges give no rows.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.select(F.least(u, v).alias("u"), F.greatest(u, v).alias("v")).where(f"`{u}` is not null and `{v}` is not null")
    links = links.distinct().checkpoint()
    labels = None
    for turn in range(1_000):
        left = links.count()
        if turn and not left:
            break
        if turn and left <= LAST_EDGES:
            joined = links.repartition(1).mapInPandas(_settle, "u long, to long").checkpoint()
        else:
            both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
            rank = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("h"), F.col(c).alias("to"))
            joined = both.groupBy("u").agg(F.min(rank("v")).alias("best"))
            joined = joined.select("u", F.least("best", rank("u"))["to"].alias("to")).checkpoint()
        labels = joined.select(F.col("u").alias("node"), "to") if labels is None else (
            labels.join(joined.select(F.col("u").alias("to"), F.col("to").alias("next")), "to", "left")
            .select("node", F.coalesce("next", "to").alias("to"))
        )
        if turn and left <= LAST_EDGES:
            break
        ends = [joined.select(F.col("u").alias(c), F.col("to").alias(f"to_{c}")) for c in "uv"]
        moved = links.join(ends[0], "u").join(ends[1], "v").where("to_u <> to_v")
        links = moved.select(F.least("to_u", "to_v").alias("u"), F.greatest("to_u", "to_v").alias("v")).distinct().checkpoint()
    labels = labels.checkpoint()
    smallest = labels.groupBy("to").agg(F.min("node").alias("component"))
    return labels.join(smallest, "to").select("node", "component")
