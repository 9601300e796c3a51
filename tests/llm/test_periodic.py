"""Periodic runs against a brute-force search, on made-up texts."""

import hashlib
import random

import numpy as np
import pytest

from heatsheet.llm import periodic


def brute_force(ids, repeats, shortest):
    """Every maximal stretch with a period, tried period by period; only the smallest period of a stretch counts."""
    found, n = {}, len(ids)
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and ids[j] == ids[j + q]:
                j += 1
            if j > i and j - i + q >= 2 * q:
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((s, length, q) for (s, length), q in found.items() if length >= max(shortest, repeats * q))


@pytest.mark.parametrize("repeats,shortest", [(4, 6), (2, 2), (3, 1)])
def test_runs_match_brute_force(repeats, shortest):
    draw = random.Random(5)
    for _ in range(1500):
        unit = [draw.randrange(3) for _ in range(draw.randint(1, 5))]
        ids = [draw.randrange(3) for _ in range(draw.randint(0, 12))] + unit * draw.randint(0, 7) + unit[: draw.randint(0, 4)] + [draw.randrange(2) for _ in range(draw.randint(0, 9))]
        assert periodic.periodic_runs(np.array(ids, np.int64), repeats, shortest) == brute_force(ids, repeats, shortest), ids


def test_collapsed_texts_and_digest(spark):
    long = "a b " * 50_000 + "end"
    texts = [None, "", " \t", "one", "x x x x x", "x  x x x x\nx y", "go a b c a b c a b c a b c a stop", "é é é é é é", "x x x x x x", long]
    docs = spark.createDataFrame([(i if i else None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in periodic.collapse_runs(docs).collect()}
    assert [tuple(r) for r in got[6].runs] == [(1, 13, 3)] and got[6].text == "go a b c stop"
    assert got[5].text == "x y" and got[4].text == "x x x x x" and got[7].text == "é" and got[None].text == ""
    assert [tuple(r) for r in got[9].runs] == [(0, 100_000, 2)] and got[9].text == "a b end"
    digest = {r.doc_id: r for r in periodic.run_digest(docs.union(docs.limit(1))).collect()}
    row = digest[6]
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (1, 1, 13, 3, 4333)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (row.runs_sha256, row.collapsed_sha256) == (sha("1,13,3\n"), sha("go a b c stop"))
    assert (digest[3].n_runs, digest[3].start, digest[3].exponent_milli, digest[3].runs_sha256) == (0, None, None, sha(""))
    assert periodic.run_digest(docs.limit(0)).count() == 0
