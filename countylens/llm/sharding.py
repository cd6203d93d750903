"""Placing rows on shards through one lookup table that barely changes with the shards.

Each shard has its own order of preference over the slots of a table whose size
is prime.  Shards take turns, each claiming the first free slot it prefers, until
the table is full; every shard then holds the same number of slots, give or take
one, and adding or removing a shard moves few of the others' slots.  Placing a
row is one hash and one lookup in the table, which every task holds.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.sources.tables import table_path

#: Slots of the lookup table; a prime, well over a hundred times the usual number of shards.
TABLE_SIZE = 65_537
SHARDS = 64
#: A key with more than this share of a shard's fair load has its rows spread over all shards,
HOT_SHARE = 0.25
#: unless it has so few rows that no shard could suffer.
NEVER_HOT_ROWS = 100


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """Shard number of every slot.  ``size`` must be a prime over the number of shards."""
    if not 0 < len(shards) <= size or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct names, at least one and no more than the slots")
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(digest[:8], "big") % size for digest in digests]
    skip = [int.from_bytes(digest[8:16], "big") % (size - 1) + 1 for digest in digests]
    slots, free = [-1] * size, size
    while True:
        for shard in range(len(shards)):
            while slots[place[shard]] >= 0:
                place[shard] = (place[shard] + skip[shard]) % size
            slots[place[shard]] = shard
            free -= 1
            if not free:
                return slots


def slot(hashed: Column, size: int = TABLE_SIZE) -> Column:
    """The slot of a hashed key."""
    return F.pmod(hashed, F.lit(size)).cast("int")


def crowded(hashes: DataFrame, limit: float) -> list[int]:
    """Values of the column ``hashed`` with more rows than ``limit``.

    Slots are counted first: their number is fixed, and only values in full
    slots are counted one by one.  The limit bounds how many values there are.
    """
    slots = hashes.groupBy(slot(F.col("hashed")).alias("full")).count().where(F.col("count") > limit).select("full")
    within = hashes.join(F.broadcast(slots), slot(F.col("hashed")) == F.col("full"))
    return [row.hashed for row in within.groupBy("hashed").count().where(F.col("count") > limit).collect()]


def place(docs: DataFrame, shards: list[str], key: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """``doc``, the whole row, with its ``slot``, ``shard`` and whether its key is ``hot``.

    Rows with equal keys share a shard, unless the key has more than a hundred
    rows and more than a quarter of what a shard should hold: its rows are spread
    by their whole content instead, so one key with a third of all rows fills no
    shard.  Only where a single content is that frequent too, its copies, which
    nothing tells apart, are dealt out by position.  Null keys are placed by the
    text.
    """
    spark = docs.sparkSession
    filled = ",".join(map(str, lookup_table(shards, size)))
    table = spark.range(1).select(F.posexplode(F.split(F.lit(filled), ",")).alias("claimed", "owner")).select(
        "claimed", F.col("owner").cast("int").alias("shard"))
    own = F.when(F.col(key).isNull(), F.xxhash64("text")).otherwise(F.xxhash64(key))
    content = F.xxhash64(F.to_json(F.struct(*(F.col(f"`{name}`") for name in docs.columns))))
    limit = max(HOT_SHARE * docs.count() / len(shards), NEVER_HOT_ROWS)
    hot = crowded(docs.select(own.alias("hashed")), limit)
    copies = crowded(docs.where(own.isin(hot)).select(content.alias("hashed")), limit) if hot else []
    is_hot = own.isin(hot) if hot else F.lit(False)
    spread = F.when(~is_hot, own).when(content.isin(copies) if copies else F.lit(False), F.xxhash64(F.monotonically_increasing_id())).otherwise(content)
    return (
        docs.select(F.struct("*").alias("doc"), slot(spread, size).alias("slot"), is_hot.alias("hot"))
        .join(F.broadcast(table), F.col("slot") == F.col("claimed"))
        .select("doc", "slot", "shard", "hot")
    )


def write_shards(docs: DataFrame, path: str, shards: list[str], key: str = "doc_id") -> None:
    """Write every shard's rows, with all their columns, to its own folder ``shard_no=<n>``.

    Large shards are written by several tasks, small ones by one.
    """
    placed = place(docs, shards, key).select("doc.*", F.col("shard").alias("shard_no"))
    placed.hint("rebalance", "shard_no").write.partitionBy("shard_no").parquet(path)


def shard_placement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot and shard of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    placed = place(docs, [f"shard-{i:05d}" for i in range(SHARDS)])
    return placed.select("doc.doc_id", "slot", "shard", "hot")
