"""Nearest vectors against brute force, on made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from presswork.llm import neighbours

VECTORS = "vec_id long, embedding array<double>, rank int, score string"


def brute_force(rows, queries, most):
    found = {}
    for q in queries:
        a = np.array(rows[q])
        scores = [(-float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), i) for i, x in rows.items() if i != q for b in [np.array(x)]]
        found[q] = sorted((round(s, 9), i) for s, i in scores)[:most]
    return found


def found_by(df):
    found = {}
    for r in sorted(df.collect()):
        found.setdefault(r.query_id, []).append((round(-r.score, 9), r.vec_id))
    return found


def test_odd_vectors_and_ties(spark):
    made = np.random.default_rng(1)
    rows = {i: made.integers(-3, 4, 6).astype(float).tolist() for i in range(60)}
    rows = {i: x for i, x in rows.items() if any(x)} | {i: [1.0, 2.0, 0.0, 0.0, 1.0, 1.0] for i in range(100, 140)}
    odd = [(200, None), (205, [0.0] * 6), (210, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (215, [float("nan")] + [1.0] * 5), (220, [float("inf")] * 6), (225, []),
           (230, [1.0]), (None, [1.0] * 6), (0, rows[0])]
    df = spark.createDataFrame([(i, x, 1, "s") for i, x in [*rows.items(), *odd]], VECTORS).repartition(4)
    got = found_by(neighbours.find_neighbours(df, F.col("vec_id") % 5 == 0))
    assert got == brute_force(rows, [i for i in rows if i % 5 == 0], 5)
    assert neighbours.find_neighbours(df.limit(0), F.lit(True)).count() == 0
    assert neighbours.find_neighbours(df.where("vec_id = 200"), F.lit(True)).count() == 0
    two = found_by(neighbours.find_neighbours(df.where("vec_id in (1, 2)"), F.lit(True)))
    assert {q: [i for _, i in x] for q, x in two.items()} == {1: [2], 2: [1]}


def test_recall_across_cells_and_crowded_nodes(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL", 150)
    monkeypatch.setattr(neighbours, "MEETING", 20)
    monkeypatch.setattr(neighbours, "BLOCK", 400)
    made = np.random.default_rng(2)
    x = made.normal(size=(2_500, 24)) + 2 * made.normal(size=(5, 24))[made.integers(0, 5, 2_500)]
    df = spark.createDataFrame([(i, r.tolist(), 1, "s") for i, r in enumerate(x)], VECTORS)
    got, best = found_by(neighbours.find_neighbours(df, F.col("vec_id") % 50 == 0)), brute_force(dict(enumerate(x)), range(0, 2_500, 50), 5)
    assert got.keys() == best.keys() and all(len(r) == 5 for r in got.values())
    assert sum(len(set(got[q]) & set(best[q])) for q in best) >= 0.9 * 5 * len(best)
