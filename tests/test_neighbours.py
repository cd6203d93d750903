"""Nearest neighbours equal those found by comparing all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from countylens.operators import neighbours
from countylens.operators.neighbours import nearest_rows

SCHEMA = "id long, vector array<double>"


def _by_all_pairs(rows, k):
    found = {}
    for a, v in rows:
        others = sorted((math.dist(v, w), b) for b, w in rows if b != a)[:k]
        found |= {(a, rank): b for rank, (_, b) in enumerate(others, 1)}
    return found


@pytest.mark.parametrize("cells,block", [(2048, 4096), (3, 20)])
def test_equal_to_all_pairs(spark, monkeypatch, cells, block):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    draw = np.random.default_rng(5)
    spread = [list(map(float, v)) for v in draw.integers(0, 12, (150, 3))]  # whole numbers make many ties
    clustered = [list(map(float, v)) for v in 50 + draw.normal(size=(100, 3))]
    copies = [[4.0, 4.0, 4.0]] * 90
    rows = list(enumerate(spread + clustered + copies))
    found = nearest_rows(spark.createDataFrame(rows, SCHEMA), 4, max_cells=cells).collect()
    assert len(found) == 4 * len(rows)
    assert {(r.id, r.rank): r.other for r in found} == _by_all_pairs(rows, 4)


def test_few_rows_and_unusable_ones(spark):
    rows = [(1, [0.0]), (2, [3.0]), (3, [1.0]), (4, None), (5, [None]), (6, [math.nan]), (7, [math.inf]), (None, [1.0])]
    found = nearest_rows(spark.createDataFrame(rows, SCHEMA), 4).collect()
    assert sorted((r.id, r.rank, r.other, r.distance) for r in found) == [
        (1, 1, 3, 1.0), (1, 2, 2, 3.0), (2, 1, 3, 2.0), (2, 2, 1, 3.0), (3, 1, 1, 1.0), (3, 2, 2, 2.0)]
    assert nearest_rows(spark.createDataFrame([], SCHEMA), 4).count() == 0


def test_most_cells_are_ruled_out(spark):
    """On a plane, each row meets a small share of the others."""
    side = 40
    rows = [(x * side + y, [float(x), float(y)], True) for x in range(side) for y in range(side)]
    pivots = np.array([v for _, v, _ in rows[::41]])
    placed = neighbours.place_in_cells(spark.createDataFrame(rows, "id long, vector array<double>, first boolean"), pivots).toPandas()
    radius = placed.groupby("cell").gap.max().reindex(range(len(pivots))).to_numpy()
    asked = spark.createDataFrame(placed.assign(reach=2.0))
    met = neighbours.cells_in_reach(asked, pivots, radius).groupBy("cell").count().toPandas().set_index("cell")["count"]
    compared = (met * placed.groupby("cell").size().reindex(met.index)).sum()
    assert compared < 0.35 * len(rows) ** 2
