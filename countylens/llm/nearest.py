"""Nearest neighbours of vectors, found in a forest of hash prefixes.

Each tree cuts space by random planes and writes a vector's sides as one long hash
string.  Sorted, these strings are a prefix tree: vectors with a long common prefix
lie together.  A query descends in every tree to the vectors that share its longest
prefix, then ascends in all trees at once, letter by letter, until it has met enough
candidates, whose inner products are computed exactly.

How many are enough depends on the vectors: clustered ones need few, evenly spread
ones a large share of the table.  The forest therefore measures itself first: true
neighbours of some queries, found by comparing those with every row, show how far
queries have to ascend to find nearly all of them.

Trees are split by their first letters into groups that fit a task; a prefix that
holds too many rows (copies, say) is dealt out over several groups, and its queries
visit each of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countylens.sources.tables import table_path
from countylens.workspace import materialize

NEAREST = 20
TREES = 10
LETTERS = 48
#: Ascending goes by this many letters.
STEP = 2
#: Share of true neighbours that the measured queries must find.
RECALL = 0.96
MEASURED_QUERIES = 128
#: Most rows of one tree in one group.
GROUP_ROWS = 50_000
#: So many rows, met over all trees, hold twenty different ones beside the query itself.
LEAST_MET = (NEAREST + 1) * TREES
#: Queries compared with a stretch of a tree at a time.
BLOCK = 128

HASHED_SCHEMA = "vec_id long, vector binary, hashes array<long>"
FOUND_SCHEMA = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and not all of them zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


class Planes:
    """The forest's planes for vectors of one width, drawn from a fixed seed.

    An extra component makes all rows equally long, which turns the largest
    inner product into the smallest angle; queries have none of it.
    """

    def __init__(self, width: int, longest: float) -> None:
        self.longest = longest
        self.planes = np.random.default_rng(width).standard_normal((width + 1, TREES * LETTERS))

    def hashes(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """One hash string per vector and tree, as an integer with its first letter on top."""
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
        scaled = vectors / (lengths if queries else self.longest)
        rest = np.zeros_like(lengths) if queries else np.sqrt(np.maximum(0, 1 - (lengths / self.longest) ** 2))
        sides = np.hstack([scaled, rest]) @ self.planes > 0
        return sides.reshape(-1, TREES, LETTERS) @ (1 << np.arange(LETTERS, dtype=np.int64)[::-1])


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors)).reshape(len(vectors), -1)


def _top(scores: np.ndarray, rows: np.ndarray, ids: np.ndarray, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact scores of a query's best rows, given scores that may be off in the last digits."""
    if len(scores) > count:
        least = np.partition(scores, -count)[-count]
        spare = np.flatnonzero(scores >= least - 1e-9 * max(1.0, abs(least)))
    else:
        spare = np.flatnonzero(scores > -np.inf)
    exact = (rows[spare] * query).sum(axis=1)
    best = np.lexsort((ids[spare], -exact))[:count]
    return ids[spare][best], exact[best]


def _compare(queries: np.ndarray, own: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Position, neighbours' ids and scores for each query, against all given rows but its own."""
    count = NEAREST + len(ids) - len(np.unique(ids))  # room for rows that repeat an id
    for start in range(0, len(queries), BLOCK):
        block = queries[start : start + BLOCK]
        scores = block @ rows.T
        scores[own[start : start + BLOCK, None] == ids] = -np.inf
        for i, query in enumerate(block):
            found, exact = _top(scores[i], rows, ids, query, count)
            keep = found != own[start + i]
            yield start + i, found[keep], exact[keep]


def _best(found: DataFrame, *more: str) -> DataFrame:
    """The nearest rows of each query over all groups, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    distinct = found.groupBy("query_id", "vec_id", *more).agg(F.max("score").alias("score"))
    return distinct.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEAREST)


def hashed(vectors: DataFrame, planes: Planes, queries: bool) -> DataFrame:
    """``vec_id, vector, hashes`` of ``vec_id, vector`` (an array of doubles)."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = np.asarray(batch.column(1).flatten(), np.float64).reshape(len(batch), -1)
                columns = [batch.column(0), pa.array([v.tobytes() for v in values], pa.binary()),
                           pa.array(list(planes.hashes(values, queries)), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "hashes"])

    return vectors.mapInArrow(convert, HASHED_SCHEMA)


def measured(rows: DataFrame, sample: pd.DataFrame) -> pd.DataFrame:
    """True neighbours of sampled queries, with the longest prefix they share with them in any tree."""
    queries, own = _stack(sample["vector"]), sample["vec_id"].to_numpy()
    strings = np.array(sample["hashes"].tolist())

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            ids, hashes = frame["vec_id"].to_numpy(), np.array(frame["hashes"].tolist())
            for i, found, scores in _compare(queries, own, _stack(frame["vector"]), ids):
                order = np.argsort(ids, kind="stable")
                at = order[np.searchsorted(ids, found, sorter=order)]
                differ = np.bitwise_xor(hashes[at], strings[i]).min(axis=1)
                shared = LETTERS - np.ceil(np.log2(differ + 1.0)).astype(int)
                yield pd.DataFrame({"query_id": own[i], "vec_id": found, "shared": shared, "score": scores})

    found = rows.mapInPandas(compare, "query_id long, vec_id long, shared int, score double")
    return _best(found, "shared").select("query_id", "shared").toPandas()


def in_groups(table: DataFrame, sizes: DataFrame, first: int, asks: bool, *payload: str) -> DataFrame:
    """One row per vector and tree with the group it belongs to; queries visit all groups of their prefix."""
    single = table.select("vec_id", *payload, F.posexplode("hashes").alias("tree", "hash")).withColumn(
        "prefix", F.shiftright("hash", LETTERS - first))
    groups = F.explode(F.sequence(F.lit(0), F.col("groups") - 1)) if asks else F.pmod(F.xxhash64("vec_id"), "groups").cast("int")
    return single.join(sizes, ["tree", "prefix"]).select(
        "tree", "prefix", groups.alias("part"), "vec_id", "hash", F.lit(asks).alias("asks"), *payload)


def _stretch(sorted_hashes: np.ndarray, hashes: np.ndarray, depth: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Where the rows that share the first ``depth`` letters with each hash begin and end."""
    rest = (np.int64(1) << (LETTERS - np.asarray(depth, np.int64))) - 1
    return np.searchsorted(sorted_hashes, hashes & ~rest), np.searchsorted(sorted_hashes, hashes | rest, "right")


def candidate_counts(groups: DataFrame, levels: list[int]) -> DataFrame:
    """``query_id, counts``: rows met in all trees together at each level of the ascent."""

    def count(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy()
        rows, queries = np.sort(group["hash"].to_numpy()[~asks]), group["hash"].to_numpy()[asks]
        met = [np.subtract(*_stretch(rows, queries, level)[::-1]) for level in levels]
        return pd.DataFrame({"query_id": group["vec_id"].to_numpy()[asks], "counts": pd.Series(list(np.stack(met, axis=1)), dtype=object)})

    counted = groups.groupBy("tree", "prefix", "part").applyInPandas(count, "query_id long, counts array<long>")
    sums = [F.sum(F.get("counts", F.lit(i))).alias(f"level_{i}") for i in range(len(levels))]
    return counted.groupBy("query_id").agg(*sums).select("query_id", F.array(*(f"level_{i}" for i in range(len(levels)))).alias("counts"))


def enough_candidates(counts: pd.DataFrame, truth: pd.DataFrame, levels: list[int]) -> int:
    """The smallest number of candidates with which the measured queries find enough true neighbours."""
    met = np.array(counts["counts"].tolist()).reshape(-1, len(levels))
    at = {query: i for i, query in enumerate(counts["query_id"])}
    rows = truth["query_id"].map(at).to_numpy()
    wanted, depths = LEAST_MET, np.array(levels)
    while wanted < met.max(initial=0):
        reached = depths[np.maximum((met >= wanted).sum(axis=1) - 1, 0)]
        if (truth["shared"].to_numpy() >= reached[rows]).mean() >= RECALL:
            break
        wanted = math.ceil(1.25 * wanted)
    return wanted


def scored(groups: DataFrame) -> DataFrame:
    """``query_id, vec_id, score`` of the best candidates that each group has for its queries."""

    def search(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy()
        rows, queries = group[~asks].sort_values("hash", kind="stable"), group[asks]
        results = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(rows) and len(queries):
            ids, own = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            vectors, asked = _stack(rows["vector"]), _stack(queries["vector"])
            ends = np.stack(_stretch(rows["hash"].to_numpy(), queries["hash"].to_numpy(), queries["depth"].to_numpy()), axis=1)
            stretches, which = np.unique(ends, axis=0, return_inverse=True)
            for number, (start, end) in enumerate(stretches):
                members = np.flatnonzero(which.reshape(-1) == number)
                if start < end:
                    for i, found, scores in _compare(asked[members], own[members], vectors[start:end], ids[start:end]):
                        results.append(pd.DataFrame({"query_id": own[members[i]], "vec_id": found, "score": scores}))
        return pd.concat(results).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return groups.groupBy("tree", "prefix", "part").applyInPandas(search, FOUND_SCHEMA)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """``query_id, rank, vec_id, score``: the rows with the largest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``; a query never finds rows with
    its own id.  Queries with fewer than twenty other rows get all of them that
    they meet.  Rows without an id, and vectors that are null, zero, or hold null
    or infinite components take no part, nor do those of another width than most.
    Rows that repeat an id count as one, with the best of their scores.
    """
    spark = vectors.sparkSession
    cast = F.col("embedding").cast("array<double>")
    rows, asked = (t.select(F.col("vec_id").cast("long"), cast.alias("vector")).where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
                   for t in (vectors, queries))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    widths = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.max(length).alias("longest"))
    common = widths.orderBy(F.desc("n"), "width").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    planes, fits = Planes(common["width"], common["longest"]), F.size("vector") == common["width"]
    rows = materialize(hashed(rows.where(fits), planes, queries=False))
    asked = materialize(hashed(asked.where(fits), planes, queries=True))

    sample = asked.orderBy(F.xxhash64("vec_id")).limit(MEASURED_QUERIES).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    truth = measured(rows, sample)
    # Groups hold a prefix so short that queries need not look beyond it.
    shares = [(truth["shared"] >= depth).mean() for depth in range(LETTERS + 1)]
    first = max((depth for depth, share in enumerate(shares) if share >= (1 + RECALL) / 2), default=0)
    while True:
        levels = list(range(first, LETTERS + 1, STEP))
        sizes = materialize(
            rows.select(F.posexplode("hashes").alias("tree", "hash"))
            .groupBy("tree", F.shiftright("hash", LETTERS - first).alias("prefix"))
            .agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("groups"))
        )
        narrow = in_groups(rows, sizes, first, False).unionByName(in_groups(asked, sizes, first, True))
        counts = materialize(candidate_counts(narrow, levels))
        # A query far from all others may have too few rows around it: then all groups get shorter prefixes.
        if not first or counts.where(F.get("counts", F.lit(0)) < LEAST_MET).isEmpty():
            break
        first //= 2
    some = counts.join(F.broadcast(spark.createDataFrame(sample[["vec_id"]])), F.col("query_id") == F.col("vec_id"), "left_semi")
    wanted = enough_candidates(some.toPandas(), truth, levels)
    met = F.size(F.filter("counts", lambda count: count >= wanted))
    depths = counts.select(F.col("query_id").alias("vec_id"), (first + STEP * F.greatest(met - 1, F.lit(0))).alias("depth"))
    candidates = in_groups(rows.withColumn("depth", F.lit(0)), sizes, first, False, "vector", "depth").unionByName(
        in_groups(asked.join(depths, "vec_id"), sizes, first, True, "vector", "depth"))
    return _best(scored(candidates)).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours of every twentieth vector among all vectors."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
