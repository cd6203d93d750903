"""Shards of equal size that keep all copies of a text together.

Texts are hashed to the slots of a fixed table.  The slots, and on their own the
few texts that matter for a shard's size, are dealt out by size: the largest
first, each to the shard that holds least so far.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.sources.tables import table_path
from countylens.workspace import fresh_dir, materialize

SHARDS = 64
#: Slots for each shard; a slot then holds about a thousandth of a shard.
SLOTS_PER_SHARD = 1024
#: Texts with more than this share of a shard are placed on their own: at most a hundred a shard.
LARGE_SHARE = 0.01


def deal(sizes: list[tuple[int, int]], shards: int) -> list[int]:
    """The shard of each ``(size, name)``; the fullest and the emptiest shard differ by one size at most."""
    held = [(0, 0, shard) for shard in range(shards)]
    owners = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i][0], sizes[i][1])):
        size, n, shard = held[0]
        heapq.heapreplace(held, (size + sizes[i][0], n + 1, shard))
        owners[i] = shard
    return owners


def text_hash() -> Column:
    """Hash of the whole text; all null texts share one."""
    return F.xxhash64("text")


def n_chars() -> Column:
    return F.coalesce(F.char_length("text"), F.lit(0)).cast("long")


def place_evenly(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc``, the whole row, with its ``shard``, from 0, and the text's ``chars``.

    Equal texts share a shard, however many there are; null texts count as one
    text of no characters.  The placement follows from the texts alone, not from
    the order or the files of the rows.
    """
    spark = docs.sparkSession
    slots = SLOTS_PER_SHARD * shards
    slot = F.pmod("hashed", F.lit(slots)).cast("long")
    texts = materialize(docs.select(text_hash().alias("hashed"), n_chars().alias("chars")).groupBy("hashed").agg(F.sum("chars").alias("chars")))
    total = texts.agg(F.sum("chars")).first()[0] or 0
    large = F.col("chars") > LARGE_SHARE * total / shards
    # A bounded number of rows each: the slots, and texts with a set share of the whole.
    parts = texts.groupBy(F.when(large, F.col("hashed")).alias("text"), F.when(~large, slot).alias("slot")).agg(F.sum("chars").alias("chars")).collect()
    owners = deal([(part.chars, part.slot if part.text is None else part.text) for part in parts], shards)

    def table(name: str, owner: str) -> DataFrame:
        pairs = json.dumps([[part[name], shard] for part, shard in zip(parts, owners) if part[name] is not None])
        pair = F.explode(F.from_json(F.lit(pairs), "array<array<long>>")).alias("pair")
        return F.broadcast(spark.range(1).select(pair).select(F.col("pair")[0].alias(name), F.col("pair")[1].cast("int").alias(owner)))

    return (
        docs.select(F.struct("*").alias("doc"), text_hash().alias("hashed"), n_chars().alias("chars"))
        .join(table("text", "own_shard"), F.col("hashed") == F.col("text"), "left")
        .join(table("slot", "slot_shard"), slot == F.col("slot"), "left")
        .select("doc", F.coalesce("own_shard", "slot_shard").alias("shard"), "chars")
    )


def write_even_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> DataFrame:
    """Write each shard's rows to its own folder ``shard_no=<n>``, large ones by several tasks; return all rows."""
    placed = place_evenly(docs, shards).select("doc.*", F.col("shard").alias("shard_no"))
    placed.hint("rebalance", "shard_no").write.partitionBy("shard_no").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def even_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and length of every document, once all are written by shard."""
    written = write_even_shards(spark.read.parquet(table_path(data_dir, "documents")), fresh_dir(spark, "even-shards"))
    return written.select("doc_id", F.col("shard_no").alias("shard"), n_chars().alias("chars"))
