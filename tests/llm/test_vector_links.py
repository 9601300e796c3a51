"""Links of made-up vectors against all cosines, where neighbours differ in few directions and lengths are mixed."""

import numpy as np
import pytest

from heatsheet.llm import embeddings


def links(x: np.ndarray, cosine: float = 0.95) -> np.ndarray:
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    return (x @ x.T >= cosine).sum(1) - 1


@pytest.mark.parametrize("directions", [3, 8])
def test_neighbours_that_differ_in_few_directions(spark, directions):
    draw = np.random.default_rng(directions)
    base = draw.normal(size=(1250, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    axes = np.linalg.qr(draw.normal(size=(64, 64)))[0][:directions]
    x = (base[:, None] + draw.normal(size=(1250, 4, directions)) * 0.2 / np.sqrt(directions) @ axes).reshape(-1, 64)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    want = links(x)
    got = np.array([r.n_links for r in embeddings.near_duplicates(table).orderBy("vec_id").collect()])
    assert want.sum() > 2000 and (got <= want).all() and got.sum() >= 0.995 * want.sum()
    if directions == 3:
        exact = np.array([r.n_links for r in embeddings.near_duplicates(table, exact=True).orderBy("vec_id").collect()])
        assert (exact == want).all()


def test_each_length_is_compared(spark):
    rows = [(i, [1.0, 0.01 * i]) for i in range(4)] + [(10 + i, [1.0, 0.0, 0.01 * i]) for i in range(5)] + [(20, [1.0])]
    got = {r.vec_id: tuple(r)[1:] for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {i: (3, 0, i == 0) for i in range(4)} | {10 + i: (4, 10, i == 0) for i in range(5)} | {20: (0, 20, True)}
