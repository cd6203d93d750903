"""Nearest neighbours against brute force, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from countylens.llm import nearest


def brute_force(rows, queries, count=20):
    found = {}
    for own, query in queries:
        scores = {}
        for number, vector in rows:
            if number != own:
                scores[number] = max(scores.get(number, -np.inf), float(np.dot(np.asarray(query, float), np.asarray(vector, float))))
        found[own] = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:count]
    return found


def search(spark, rows, queries):
    table = lambda entries: spark.createDataFrame([(i, v, 0, "x") for i, v in entries], "vec_id long, embedding array<double>, rank int, vector string")
    found = {}
    for r in nearest.nearest_neighbours(table(rows), table(queries)).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


@pytest.mark.parametrize("group_rows", [50_000, 300])
def test_recall_of_clusters_and_spread_vectors(spark, monkeypatch, group_rows):
    monkeypatch.setattr(nearest, "GROUP_ROWS", group_rows)
    random = np.random.default_rng(8)
    spread = random.standard_normal((900, 24)) * random.uniform(0.5, 2, (900, 1))
    cluster = random.standard_normal(24) + random.standard_normal((600, 24)) * 0.05
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack([spread, cluster]))]
    queries = rows[::20]
    found, expected = search(spark, rows, queries), brute_force(rows, queries)
    assert all(len(found[own]) == 20 for own, _ in queries)
    hits = sum(len({i for i, _ in found[own]} & {i for i, _ in expected[own]}) for own, _ in queries)
    assert hits >= 0.9 * 20 * len(queries)
    vectors = dict(rows)
    assert all(np.isclose(score, np.dot(vectors[own], vectors[i]), rtol=1e-12) for own in found for i, score in found[own])


def test_odd_vectors_ties_and_small_tables(spark):
    rows = [(i, [1.0, float(i % 3)]) for i in range(60)] + [(5, [1.0, 2.0]), (5, [9.0, 9.0])]
    odd = [(100, None), (101, [0.0, 0.0]), (102, [1.0, None]), (103, [float("nan"), 1.0]), (104, [float("inf"), 1.0]), (105, [1.0]),
           (106, []), (None, [1.0, 1.0])]
    queries = [rows[0], rows[20], odd[1], odd[7]]
    found = search(spark, rows + odd, queries)
    assert found == brute_force(rows, queries[:2])
    few = rows[:4]
    assert search(spark, few, few[:1]) == brute_force(few, few[:1])
    assert search(spark, [], []) == {} and search(spark, rows, []) == {} and search(spark, odd[:5], odd[:5]) == {}
