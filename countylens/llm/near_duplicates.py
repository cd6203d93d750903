"""Near duplicates by SimHash, found through Golay-code keys.

A document's 64-bit fingerprint takes the majority of its word shingles' hashes
bit by bit; documents whose fingerprints differ in at most four bits are linked.
To find those pairs without comparing everything, a fingerprint is cut into
segments of 23, 23 and 18 bits.  Four differing bits over three segments leave
only a few possible error patterns:

* two segments are equal: both together are the key;
* one is equal and another differs in one or two bits: the equal segment and a
  codeword index of the other are the key;
* none is equal, so two differ in one bit each: their codeword indices are the key.

Codeword indices come from decoding a segment and its neighbours (see
``golay``), so each fingerprint gets several keys and every pair within reach
shares one.  Each pair is reported under the one kind of key its error pattern
calls for, and the bit distance is checked.  Work happens per distinct
fingerprint: thousands of exact copies cost as much as one document.

Joins here ask for a merge join.  A fingerprint has about eighty keys, which
Spark's size estimates do not foresee: it would take them for a small table and
gather them all on the driver to broadcast them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm import golay
from countylens.operators.components import connected_components
from countylens.sources.tables import table_path
from countylens.workspace import fresh_dir

SHINGLE = 4
MAX_BITS = 4
SEED = 42
#: First bit and length of each fingerprint segment.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
_PAIRS = tuple(combinations(range(3), 2))
_ORDERED = tuple(permutations(range(3), 2))
#: Kinds of keys: segments equal, or differing in the given number of bits.
KINDS = (
    [("both equal", i, j) for i, j in _PAIRS]
    + [("equal and one bit", i, j) for i, j in _ORDERED]
    + [("equal and two bits", i, j) for i, j in _ORDERED]
    + [("one bit each", i, j) for i, j in _PAIRS]
)


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles, repeats counted; zero without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, print, text_hash`` of every row; the fingerprint as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text.as_py(), shingle) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values.view(np.int64)), batch.column(2)], ["doc_id", "print", "text_hash"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        compute, "doc_id long, print long, text_hash long"
    )


def _kind_of(errors: tuple[int, int, int]) -> int:
    """The kind of key under which a pair with these errors per segment is reported."""
    for i, j in _PAIRS:
        if errors[i] == errors[j] == 0:
            return KINDS.index(("both equal", i, j))
    for i in range(3):
        if errors[i] == 0:
            j = min((k for k in range(3) if k != i), key=lambda k: errors[k])
            return KINDS.index(("equal and one bit" if errors[j] == 1 else "equal and two bits", i, j))
    i, j = [k for k in range(3) if errors[k] == 1][:2]
    return KINDS.index(("one bit each", i, j))


def keys(prints: np.ndarray, left: bool) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)`` of one side of the join; the key's kind is in its highest bits.

    Where one bit may differ, only one side looks at neighbours; with two bits
    both do.
    """
    words = [(prints >> np.uint64(first)) & np.uint64((1 << length) - 1) for first, length in SEGMENTS]
    exact = [(np.arange(len(prints)), golay.decode(word)) for word in words]
    around = [golay.decode_around(word) for word in words]
    rows, found = [], []
    for kind, (pattern, i, j) in enumerate(KINDS):
        if pattern == "both equal":
            row, key = exact[0][0], words[i] << np.uint64(23) | words[j]
        elif pattern == "one bit each":
            spread, fixed = (i, j) if left else (j, i)
            row, index = around[spread]
            parts = {spread: index.astype(np.uint64), fixed: exact[fixed][1][row].astype(np.uint64)}
            key = parts[i] << np.uint64(12) | parts[j]
        else:
            row, index = around[j] if left or pattern == "equal and two bits" else exact[j]
            key = words[i][row] << np.uint64(12) | index.astype(np.uint64)
        rows.append(row)
        found.append(key | np.uint64(kind) << np.uint64(46))
    return np.concatenate(rows), np.concatenate(found)


def _keyed(prints: DataFrame, left: bool) -> DataFrame:
    name = "left_print" if left else "right_print"

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for part in np.array_split(values, len(values) // 4096 + 1):
                rows, found = keys(part.view(np.uint64), left)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(part[rows])], ["key", name])

    return prints.select("print").mapInArrow(spread, f"key long, {name} long")


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``left_print, right_print`` of all distinct fingerprints at most ``max_bits`` apart."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    kinds = [_kind_of(e) if sum(e) <= MAX_BITS else -1 for e in product(range(MAX_BITS + 1), repeat=3)]
    differing = F.col("left_print").bitwiseXOR(F.col("right_print"))
    errors = [F.bit_count(F.shiftright(differing, first).bitwiseAND((1 << length) - 1)) for first, length in SEGMENTS]
    kind = F.element_at(F.array(*map(F.lit, kinds)), errors[0] * 25 + errors[1] * 5 + errors[2] + 1)
    within = F.bit_count(differing) <= max_bits
    right = _keyed(prints, False).withColumnRenamed("key", "right_key").hint("merge")
    return (
        _keyed(prints, True)
        .join(right, (F.col("key") == F.col("right_key")) & (F.col("left_print") < F.col("right_print"))
              & F.when(within, kind == F.shiftright("key", 46)).otherwise(False))
        .select("left_print", "right_print")
        .distinct()
    )


def duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, print, text_hash, component_id, survivor`` of every row.

    ``component_id`` is the smallest ``doc_id`` reachable over links; rows
    without any word share fingerprint zero and link like others.  Null ids are
    only chosen where a component has no other.  ``survivor`` marks the rows
    that stand for their component: the one with the smallest id and, among
    rows that share it, text hash.  Exact repeats of that row are marked too.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "fingerprints")
    fingerprints(docs, shingle).write.parquet(path)
    prints = spark.read.schema("doc_id long, print long, text_hash long").parquet(path)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    distinct = prints.groupBy("print").agg(first)
    groups = connected_components(links(distinct, max_bits), "left_print", "right_print")
    rooted = distinct.join(groups.hint("merge"), F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("root")
    )
    heads = rooted.groupBy("root").agg(F.min("first").alias("head"))
    classes = rooted.join(heads.hint("merge"), "root").select(F.col("print").alias("class_print"), "head")
    same = F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & F.col("text_hash").eqNullSafe(F.col("head.text_hash"))
    return prints.join(classes.hint("merge"), F.col("print") == F.col("class_print")).select(
        "doc_id", "print", "text_hash", F.col("head.doc_id").alias("component_id"), same.alias("survivor")
    )


def keep_one_each(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    ``docs`` is read twice, so it should be a stored table.
    """
    survivors = (
        duplicate_groups(docs, shingle, max_bits)
        .where("survivor")
        .select(F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("no_id"), "text_hash")
        .distinct()
    )
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        F.col("doc_id").isNull().alias("no_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    kept = rows.join(survivors.hint("merge"), ["id", "no_id", "text_hash"], "left_semi")
    return kept.dropDuplicates(["id", "no_id", "text_hash"]).select("doc.*")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
