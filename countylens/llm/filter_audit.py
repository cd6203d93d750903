"""How text filters interact: what each one removes in every order they could run in.

A filter that runs late looks useless where earlier ones took its documents.  The
audit therefore looks at all orders at once.  The sets of filters already applied
form a lattice: from each set, one edge per remaining filter leads to the next.
What an edge removes depends on its two ends only, so a table of documents by the
filters they fail is enough to fill the lattice.  Counting the orders that reach an
edge's start and those that leave its end says in how many orders it lies: with
these weights the edges of a filter add up to its Shapley value.  The steps of any
single order are read from the same edges.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countylens.sources.tables import table_path
from countylens.workspace import materialize

#: The audited filters: too few words, repeated words, capitals, symbols, copied text.
FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT = 80
MAX_CAPITALS = 10
SPACES = r"[\x20\x09-\x0D]+"


def paths(size: int) -> list[tuple[int, int, int]]:
    """``state, bit, orders`` of each lattice edge for a number of filters.

    ``state`` has the bits of the filters applied before, ``bit`` is the next
    filter's, and ``orders`` says how many of all orders take this edge.
    """
    full = (1 << size) - 1
    bits = [1 << i for i in range(size)]
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state ^ bit] for bit in bits if state & bit)
    for state in reversed(range(full)):
        leaving[state] = sum(leaving[state | bit] for bit in bits if not state & bit)
    return [(state, bit, reaching[state] * leaving[state | bit])
            for state in range(full) for bit in bits if not state & bit]


def steps(filters: str) -> list[tuple[str, int, int, int]]:
    """``filter_order, step, state, bit`` of every step of every order."""
    rows = []
    for order in permutations(range(len(filters))):
        state = 0
        for step, number in enumerate(order, 1):
            rows.append(("".join(filters[i] for i in order), step, state, 1 << number))
            state |= 1 << number
    return rows


def audit(failed: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every step of every filter order, per part of the documents.

    ``failed`` has a row per document with ``part``, ``failed`` (bit i is set if
    it fails filter i), ``good`` and ``toxic``.  Steps that remove nothing are
    listed too; a table without documents has no parts and gives no rows.
    ``shapley`` is the filter's removed documents summed over all orders.
    """
    tallies = failed.groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    edges = F.array(*(
        F.struct(F.lit(state).alias("state"), F.lit(bit).alias("bit"), F.lit(orders).alias("orders"))
        for state, bit, orders in paths(len(filters))
    ))
    earlier = F.col("failed").bitwiseAND(F.col("edge.state")) != 0
    fails = F.col("failed").bitwiseAND(F.col("edge.bit")) != 0

    def total(condition: Column, amount: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(amount)).otherwise(0))

    crossed = (
        tallies.select("*", F.explode(edges).alias("edge"))
        .groupBy("part", "edge.state", "edge.bit", "edge.orders")
        .agg(
            total(~earlier & ~fails).alias("kept"),
            total(~earlier & fails).alias("removed"),
            total(earlier & fails).alias("redundant"),
            total(F.col("failed") == F.col("edge.bit")).alias("unique_fails"),
            total(~earlier & fails, "good").alias("good_lost"),
            total(~earlier & fails, "toxic").alias("toxic_lost"),
        )
    )
    weighed = crossed.withColumn(
        "shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "bit")))
    listed = failed.sparkSession.createDataFrame(steps(filters), "filter_order string, step int, state int, bit int")
    return weighed.join(F.broadcast(listed), ["state", "bit"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column) -> Column:
    """Bits of the filters that a text fails by itself."""
    words = F.array_remove(F.split(text, SPACES), "")
    n_words = F.size(words).cast("long")
    capitals = F.length(text).cast("long") - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    conditions = [
        n_words < MIN_WORDS,
        100 * F.size(F.array_distinct(words)).cast("long") < MIN_DISTINCT * n_words,
        100 * capitals > MAX_CAPITALS * F.length(text).cast("long"),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0))


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, good, toxic`` of every document, for ``audit``.

    The part is the language, empty where unknown.  Null texts count as empty.
    A document fails the last filter if one with a smaller id has the same text,
    in whatever part; rows without an id are never copies.  Labels that repeat
    for a document count if any of them says so.

    The texts are read once; copies are found by digest.  The first document of
    each text is matched by digest and id together, so a text with very many
    copies is no hot key.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select(
        F.col("doc_id").cast("long").alias("id"), F.coalesce("lang", F.lit("")).alias("part"),
        text_failures(text).alias("alone"), F.unhex(F.sha2(text, 256)).alias("digest"),
    ))
    firsts = rows.groupBy(F.col("digest").alias("same")).agg(F.min("id").alias("first"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copied = F.col("id").isNotNull() & F.col("first").isNull()
    return (
        rows.join(firsts, (F.col("id") == F.col("first")) & (F.col("digest") == F.col("same")), "left")
        .join(marks, F.col("id") == F.col("labelled"), "left")
        .select("part", (F.col("alone") + F.when(copied, 16).otherwise(0)).alias("failed"), "good", "toxic")
    )


def filter_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction of the five filters over all documents, by language."""
    docs, labels = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels"))
    return audit(failed_filters(docs, labels))
