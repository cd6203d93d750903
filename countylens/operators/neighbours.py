"""Exact nearest neighbours of numeric vectors, without comparing every pair.

Some of the vectors become pivots, and each row belongs to the cell of its
nearest pivot.  A row's nearest in its own cell bound how far away better ones
can be; distances between the row, the pivots and the edges of their cells then
rule out most other cells, and only the rest are compared.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countylens.workspace import materialize

# Tasks carry these functions with them, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Cells at most; their pivots are held by the driver and every task.
MAX_CELLS = 2048
#: Rows of a cell that one task compares at a time, on average.
BLOCK = 4096
#: Rows whose distances are held in memory together.
STRIP = 128
#: Relative room for rounding when a cell is ruled out.
SLACK = 1e-9

PLACED = "id long, vector array<double>, first boolean, cell int, gap double"
ASKED = "id long, vector array<double>, cell int"
FOUND = "id long, other long, distance double"


def distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row to every other, equal for equal pairs in any block."""
    total = np.zeros((len(rows), len(others)))
    for axis in range(rows.shape[1]):
        gap = rows[:, axis, None] - others[None, :, axis]
        total += gap * gap
    return np.sqrt(total)


def strips(frame: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """A frame in short pieces, each with its vectors as a matrix."""
    for start in range(0, len(frame), STRIP):
        piece = frame.iloc[start : start + STRIP]
        yield piece, np.stack(piece["vector"].to_numpy())


def place_in_cells(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each row's nearest pivot, ``cell``, and its distance to it, ``gap``."""

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for piece, vectors in strips(frame):
                away = distances(vectors, pivots)
                yield piece.assign(cell=away.argmin(axis=1), gap=away.min(axis=1))

    return rows.select("id", "vector", "first").mapInPandas(place, PLACED)


def cells_in_reach(asked: DataFrame, pivots: np.ndarray, radius: np.ndarray) -> DataFrame:
    """One row for each other cell that may hold a row nearer than ``reach``, or any cell if that is null."""
    between = distances(pivots, pivots)
    np.fill_diagonal(between, np.inf)

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for piece, vectors in strips(frame):
                away = distances(vectors, pivots)
                own, gap = piece["cell"].to_numpy(), piece["gap"].to_numpy()[:, None]
                # Rows of a cell lie within its radius, and on their pivot's side of the plane between two pivots.
                least = np.maximum(away - radius, (away**2 - gap**2) / (2 * between[own]))
                reach = piece["reach"].fillna(np.inf).to_numpy(dtype=float)[:, None]
                near = least - SLACK * (away + radius) <= reach
                near[np.arange(len(own)), own] = False
                row, cell = np.nonzero(near)
                yield pd.DataFrame({"id": piece["id"].to_numpy()[row], "vector": piece["vector"].to_numpy()[row], "cell": cell})

    return asked.select("id", "vector", "cell", "gap", "reach").mapInPandas(visit, ASKED)


def nearest_in_cells(asked: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest members of each asked row's cell, ties to the lower id.

    Rows of a full cell are dealt over several parts on both sides, and every part meets every other.
    """

    def compare(questions: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if questions.empty or held.empty:
            return pd.DataFrame({"id": [], "other": [], "distance": []})
        held = held.sort_values("other")
        ids, matrix, found = held["other"].to_numpy(), np.stack(held["place"].to_numpy()), []
        for piece, vectors in strips(questions):
            away = distances(vectors, matrix)
            best = np.argsort(away, axis=1, kind="stable")[:, :k]
            found.append(pd.DataFrame({
                "id": np.repeat(piece["id"].to_numpy(), best.shape[1]), "other": ids[best].ravel(),
                "distance": np.take_along_axis(away, best, axis=1).ravel()}))
        return pd.concat(found)

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    sizes = F.broadcast(parts(asked, "asked_parts").join(parts(members, "held_parts"), "cell"))  # one row per cell
    own = lambda name: F.pmod(F.xxhash64("id"), F.col(name)).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    left = asked.join(sizes, "cell").select("cell", "id", "vector", own("asked_parts").alias("a"), every("held_parts").alias("h"))
    right = members.join(sizes, "cell").select(
        F.col("cell").alias("in_cell"), F.col("id").alias("other"), F.col("vector").alias("place"),
        own("held_parts").alias("in_h"), every("asked_parts").alias("in_a"))
    meeting = left.groupBy("cell", "a", "h").cogroup(right.groupBy("in_cell", "in_a", "in_h"))
    return meeting.applyInPandas(compare, FOUND)


def lowest(rows: DataFrame, keys: list[str], order: list[str], k: int) -> DataFrame:
    """The first ``k`` rows of each group with their ``rank``."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", place).where(F.col("rank") <= k)


def nearest_rows(points: DataFrame, k: int, max_cells: int = MAX_CELLS) -> DataFrame:
    """``id``, ``rank`` (from 1), ``other`` and ``distance`` of the ``k`` rows nearest to each row.

    ``points`` has a unique long ``id`` and ``vector``, an array of doubles of one
    length for all rows.  Distances are Euclidean, ties go to the lower id, and a
    row is not its own neighbour.  Rows with a null id or vector, or with a
    component that is null or not finite, take no part.  With ``k`` rows or fewer,
    each gets all others; an empty table gives none.

    Equal vectors are asked about once, and only their ``k + 1`` lowest ids can be
    anyone's neighbours, so many copies of one vector cost no more than a few.
    """
    spark = points.sparkSession
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf))
    usable = points.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite).select("id", "vector")
    copies = lowest(usable, ["vector"], ["id"], k + 1).select("id", "vector", (F.col("rank") == 1).alias("first"))
    copies = materialize(copies)
    firsts = copies.where("first")
    cells = min(max_cells, math.isqrt(firsts.count()))
    chosen = firsts.orderBy(F.xxhash64("id"), "id").limit(cells).select("vector").collect()  # at most max_cells rows
    if not chosen:
        return spark.createDataFrame([], "id long, rank int, other long, distance double")
    pivots = np.array([row.vector for row in chosen], dtype=float)

    placed = materialize(place_in_cells(copies, pivots))
    radius = np.zeros(len(pivots))
    for row in placed.groupBy("cell").agg(F.max("gap").alias("gap")).collect():  # one row per cell
        radius[row.cell] = row.gap

    asked = placed.where("first")
    near = materialize(nearest_in_cells(asked.select("id", "vector", "cell"), placed, k + 1))
    reach = near.groupBy("id").agg(F.when(F.count("*") > k, F.max("distance")).alias("reach"))
    further = materialize(cells_in_reach(asked.join(reach, "id"), pivots, radius))
    found = lowest(near.unionByName(nearest_in_cells(further, placed, k + 1)), ["id"], ["distance", "other"], k + 1)

    answers = found.join(asked.select("id", "vector"), "id").select("vector", "other", "distance")
    others = usable.join(answers, "vector").where(F.col("id") != F.col("other"))
    return lowest(others, ["id"], ["distance", "other"], k).select("id", F.col("rank").cast("int").alias("rank"), "other", "distance")
