"""Periodic runs in texts: stretches of words that repeat themselves many times over.

A run with period ``q`` shows in the suffixes that start at its first word and ``q`` words
later: they agree up to the run's end. The suffixes of a text are sorted, and neighbours in that
order are joined into classes by decreasing length of their common prefix. Each class
keeps its positions in order. When two classes join, every pair of positions that become
neighbours is a seed: its distance is a period, and the common prefix says how far it holds.
No shorter period fits, as a position between the two would have joined them before.

Only texts in which some short sequence of words occurs twice are sorted at all.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heatsheet.llm.words import Words, blocks, run_hashes, word_hashes

RUNS = "array<struct<start: long, length: long, period: long>>"
_ARROW_RUNS = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))


def _sorted_suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``ids`` in order, and how many first values each shares with the one before it (0 for the first)."""
    n = len(ids)
    ranks, step = [np.unique(ids, return_inverse=True)[1].astype(np.int32)], 1
    while True:
        key = ranks[-1].astype(np.int64) * (n + 1)
        key[: max(n - step, 0)] += ranks[-1][step:] + 1
        order = np.argsort(key, kind="stable")
        new = np.zeros(n, np.int32)
        new[1:] = np.cumsum(key[order[1:]] != key[order[:-1]])
        if n < 2 or new[-1] == n - 1:
            break
        rank = np.empty(n, np.int32)
        rank[order] = new
        ranks.append(rank)
        step *= 2
    shared = np.zeros(n, np.int64)
    a, b = order[:-1].copy(), order[1:].copy()
    for k in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(a, b) < n)
        same = inside[ranks[k][a[inside]] == ranks[k][b[inside]]]
        a[same] += 1 << k
        b[same] += 1 << k
    shared[1:] = a - order[:-1]
    return order, shared


def _seeds(order: np.ndarray, shared: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """``i, j, common``: positions that become neighbours in their class, and their common prefix, from ``least`` up."""
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    classes: dict[int, list[int]] = {}
    for a, b, common in zip(order[edges - 1].tolist(), order[edges].tolist(), shared[edges].tolist(), strict=True):
        small, large = classes.setdefault(a, [a]), classes.setdefault(b, [b])
        if len(small) > len(large):
            small, large = large, small
        places = [bisect_left(large, x) for x in small]
        for k, (x, at) in enumerate(zip(small, places, strict=True)):
            if at and (k == 0 or small[k - 1] < large[at - 1]):
                yield large[at - 1], x, common
            if at < len(large) and (k + 1 == len(small) or large[at] < small[k + 1]):
                yield x, large[at], common
        if len(small) * 64 < len(large):
            for x, at in zip(reversed(small), reversed(places), strict=True):
                large.insert(at, x)
        else:
            large += small
            large.sort()  # merges two sorted stretches
        for x in small:
            classes[x] = large


def periodic_runs(ids: np.ndarray, repeats: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every maximal run in ``ids``, ordered by start and period.

    A run counts if it is at least ``repeats`` (2 or more) times as long as its smallest period, and ``shortest`` long.
    """
    if repeats < 2:
        raise ValueError("repeats must be at least 2")
    least = shortest_overlap(repeats, shortest)
    found = []
    for i, j, common in _seeds(*_sorted_suffixes(ids), least):
        period = j - i
        if period + common >= max(shortest, repeats * period) and (i == 0 or ids[i - 1] != ids[j - 1]):
            found.append((i, period + common, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def shortest_overlap(repeats: int, shortest: int) -> int:
    """The fewest words that a run has in common with itself, one period later."""
    return min(max(shortest, repeats * q) - q for q in range(1, max(shortest, 1) + 1))


def _suspects(words: Words, least: int) -> np.ndarray:
    """The texts in which some sequence of ``least`` words starts twice."""
    start = np.flatnonzero(np.arange(len(words.start)) + least <= words.last())
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[start]
    own = run_hashes(word_hashes(words), start, start + least) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(own)
    again = own[order[1:]] == own[order[:-1]]
    return np.unique(text[order[1:][again]])


def _find(words: Words, text: int, repeats: int, shortest: int) -> tuple[list[tuple[int, int, int]], bytes]:
    """The runs of one text, and the text without their repetitions."""
    own = slice(words.first[text], words.first[text + 1])
    start, end = words.start[own] - words.offsets[text], words.end[own] - words.offsets[text]
    raw, known = words.data[words.offsets[text] : words.offsets[text + 1]].tobytes(), {}
    ids = np.array([known.setdefault(raw[s:e], len(known)) for s, e in zip(start.tolist(), end.tolist(), strict=True)], np.int64)
    runs = periodic_runs(ids, repeats, shortest)
    again = np.zeros(len(ids) + 1, np.int64)
    for first, length, period in runs:
        again[first + period] += 1
        again[first + length] -= 1
    gone = np.cumsum(again[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
    kept, at = [], 0
    for first, stop in edges.reshape(-1, 2).tolist():  # a word goes with the white space before it
        kept.append(raw[at : end[first - 1]])
        at = end[stop - 1]
    return runs, b"".join([*kept, raw[at:]])


def collapse_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6, text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every text and keep only the first period of each.

    Words are separated by ASCII white space. Returns ``docs`` with the shortened text in ``text_col`` and
    the column ``runs`` (``start, length, period`` in words, by start and period), which replaces a
    column of that name. Texts without runs stay as they are; null gives an empty text without
    runs. Every row is treated by itself, so repeated rows and nulls in other columns stay. No
    rows give no rows. One text is read by one task, in memory of about 100 bytes a word.
    """
    least = shortest_overlap(repeats, shortest)
    others = [c for c in docs.columns if c not in (text_col, "runs")]
    columns = [c for c in docs.columns if c in (*others, text_col)]
    rest = F.struct(*[F.col(f"`{c}`") for c in others], F.lit(0).alias("runs"))  # never empty
    docs = docs.select(rest.alias("rest"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in blocks(batch.column(1)):
                n = len(words.first) - 1
                texts, runs = batch.column(1).slice(row, n), [[]] * n
                found = {int(t): _find(words, t, repeats, shortest) for t in _suspects(words, least)}
                if any(r for r, _ in found.values()):
                    texts = texts.to_pylist()
                    for t, (own, text) in found.items():
                        texts[t], runs[t] = text.decode(), [dict(zip(("start", "length", "period"), r, strict=True)) for r in own]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), pa.array(texts, pa.string()), pa.array(runs, _ARROW_RUNS)], names=["rest", "text", "runs"])

    found = docs.mapInArrow(run, StructType([docs.schema["rest"], docs.schema["text"], *StructType.fromDDL(f"runs {RUNS}")]))
    return found.select(*[F.col("text").alias(c) if c == text_col else F.col(f"rest.`{c}`") for c in columns], "runs")


def run_digest(docs: DataFrame) -> DataFrame:
    """The most repetitive run of each document, and digests of all its runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text"))
    # Runs come by start and period, so of equal ones the first stays.
    most = F.expr("aggregate(runs, CAST(NULL AS struct<start:long,length:long,period:long>), (a, r) -> IF(a IS NULL OR r.length * a.period > a.length * r.period, r, a))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), digest(lines).alias("runs_sha256"), digest(words).alias("collapsed_sha256")
    ).select("doc_id", "n_runs", "most.*", F.expr("1000 * most.length div most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
