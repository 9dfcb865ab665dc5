"""Linked vectors against all cosines."""

import numpy as np
from pyspark.sql import functions as F

from newslens.llm import vector_groups
from newslens.llm.vector_groups import group_vectors, nearest_cells


def brute_force(rows, least=0.95):
    width = max(len(v) for _, v in rows)
    x = np.array([np.pad(np.array(v, np.float32).astype(float), (0, width - len(v))) for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= least
    group = np.array([i for i, _ in rows])
    ids = group.copy()
    while True:
        lower = np.where(near, group, group.max() + 1).min(1)
        if (lower == group).all():
            return {(int(i), int(n) - 1, int(g), bool(i == g)) for i, n, g in zip(ids, near.sum(1), group)}
        group = lower


def around(rng, centre, n, noise):
    return [(centre + noise * rng.normal(size=len(centre))).tolist() for _ in range(n)]


def made_vectors():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 16)).tolist()
    vectors += around(rng, rng.normal(size=16), 300, 0.03) + around(rng, rng.normal(size=16), 40, 0.2)
    for _ in range(40):
        vectors += around(rng, rng.normal(size=16), 4, 0.15)
    return [(3 * i, v) for i, v in enumerate(vectors)]


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "CELL", 60)
    monkeypatch.setattr(vector_groups, "STORED", 50)
    monkeypatch.setattr(vector_groups, "ASKING", 70)
    rows = made_vectors()
    odd = [(1, None), (2, []), (4, [0.0] * 16), (5, [float("nan")] * 16), (7, [None] * 16), (8, [float("inf")] + [0.0] * 15)]
    table = spark.createDataFrame([*rows, *odd, (10, [1.0]), (None, rows[0][1]), rows[5]], "vec_id long, embedding array<float>")
    got = {tuple(r) for r in group_vectors(table.withColumn("n_links", F.lit("old")), recall=0.9999).collect()}
    assert got == brute_force([*rows, (10, [1.0])]) | {(i, 0, i, True) for i, _ in odd}


def test_search_meets_the_asked_share_of_links(spark, monkeypatch):
    """Pairs just above the least similarity are the hardest to meet."""
    monkeypatch.setattr(vector_groups, "CELL", 20)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1500, 24))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    away = rng.normal(size=x.shape)
    away -= (away * x).sum(1, keepdims=True) * x
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    rows = list(enumerate(np.concatenate([x, 0.951 * x + np.sqrt(1 - 0.951**2) * away]).tolist()))
    found = group_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), recall=0.95)
    assert found.agg(F.sum("n_links")).first()[0] >= 0.93 * 3000


def test_cells_come_by_distance():
    rng = np.random.default_rng(1)
    a, b = rng.random(9), rng.random(7)
    got = list(nearest_cells(a, b, 0.8))
    want = sorted(((x + y, i, j) for i, x in enumerate(a) for j, y in enumerate(b) if x + y <= 0.8))
    assert got == [(i, j) for _, i, j in want]


def test_empty_table(spark):
    assert group_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
