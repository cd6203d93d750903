"""Finding benchmark passages in training text with a positional inverted index.

A passage counts as found where ten of its words in a row occur in a document
(a shorter item must occur whole).  The index is built for the terms that the
benchmark needs, rarest first:

1. count how often each benchmark word occurs in the corpus;
2. pick the three rarest words of every ten-word window as its anchors: where at
   most two words of a window are missing, one of these is there;
3. store the anchors' postings: document, position and the words around it;
4. line each posting up with the anchor's offset in its item and compare word by
   word from there, which intersects the lists of all neighbouring words at
   once.  Windows that match throughout are exact phrases; those with at least
   eight of ten words in their places are proximity matches.

Frequencies only choose the anchors, so what is found in one document never
depends on the others.

Everything is a DataFrame operation.  Common words never reach a shuffle, and a
passage shared by many documents adds a few postings to each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.sources.tables import table_path
from countylens.workspace import fresh_dir, materialize

WINDOW = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything that separates words once A-Z is lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Share of a window's words, in tenths, that makes a proximity match when in place.
NEAR_TENTHS = 8
#: One more than the words that a proximity match may lack.
ANCHORS = WINDOW - NEAR_TENTHS * WINDOW // 10 + 1
#: Most rows of a benchmark-side table that are sent to every task.
BROADCAST_ROWS = 500_000


def split_words(text: Column) -> Column:
    """Words of a text; an empty string may stand before the first and after the last."""
    return F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS)


def count_words(text: Column) -> Column:
    """Number of words, without the empty strings at the ends."""
    words = split_words(text)
    first, last = F.element_at(words, 1) == "", F.element_at(words, -1) == ""
    return (F.size(words) - F.when(F.size(words) == 1, first.cast("int")).otherwise(
        first.cast("int") + last.cast("int"))).cast("long")


def _to_every_task(small: DataFrame) -> DataFrame:
    """Broadcast a benchmark-side table if it is as small as expected, else leave it to Spark."""
    return F.broadcast(small) if small.count() <= BROADCAST_ROWS else small


def _items(benchmark: DataFrame) -> DataFrame:
    """Distinct item texts as ``item`` (words), with the ids that carry each."""
    words = F.filter(split_words(F.col("text")), lambda w: w != "")
    return (
        benchmark.select(F.col("item_id").cast("string").alias("id"), words.alias("item"))
        .where(F.size("item") > 0)
        .groupBy("item")
        .agg(F.collect_set("id").alias("ids"))
    )


def corpus_frequencies(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term, frequency`` of the terms that occur in the documents."""
    found = docs.select(split_words(F.col("text")).alias("words")).select(F.explode_outer("words").alias("word"))
    return (
        found.join(_to_every_task(terms), F.col("word") == F.col("term"))
        .groupBy("term")
        .agg(F.count("*").alias("frequency"))
    )


def anchors(docs: DataFrame, benchmark: DataFrame, near: bool = True) -> DataFrame:
    """The rarest terms of every window, with the item's words around them.

    Exact passages need one term per window, proximity matches three.

    Columns ``term, item_before, item_after, item_words, ids``; the words before
    run away from the anchor, so both sides start next to it.
    """
    items = materialize(_items(benchmark))
    terms = items.select(F.explode("item").alias("term")).distinct()
    frequencies = corpus_frequencies(docs, terms)
    ranked = (
        items.select("item", "ids", F.posexplode("item").alias("at", "term"))
        .join(frequencies, "term", "left")
        .groupBy("item", "ids")
        .agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("frequency", F.lit(0)).alias("n")))).alias("ranks"))
    )
    width = F.least(F.lit(WINDOW), F.size("item"))
    rarest = F.transform(
        F.sequence(F.lit(1), F.size("item") - width + 1),
        lambda start: F.slice(F.array_sort(F.transform(F.slice("ranks", start, width), lambda r: F.struct(r.n, r.at))), 1, ANCHORS if near else 1),
    )
    chosen = ranked.select("item", "ids", F.explode(F.array_distinct(F.flatten(rarest))).alias("rarest")).where("rarest.n > 0")
    at = F.col("rarest.at")
    return materialize(
        chosen.select(
            F.element_at("item", at + 1).alias("term"),
            F.reverse(_before(F.col("item"), at)).alias("item_before"),
            F.slice("item", at + 2, WINDOW - 1).alias("item_after"),
            F.size("item").alias("item_words"),
            "ids",
        )
    )


def _before(words: Column, at: Column) -> Column:
    """Up to nine words before zero-based position ``at``."""
    return F.slice(words, F.greatest(at - (WINDOW - 2), F.lit(1)), F.least(at, F.lit(WINDOW - 1)))


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Where the given terms occur: ``term, doc_id, text_hash, at, before, after``.

    ``before`` and ``after`` hold up to nine neighbouring words, nearest first.
    """
    words = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), split_words(F.col("text")).alias("words")
    )
    return (
        words.select("doc_id", "text_hash", "words", F.posexplode_outer("words").alias("at", "word"))
        .join(_to_every_task(terms), F.col("word") == F.col("term"))
        .select(
            "term", "doc_id", "text_hash", "at",
            F.reverse(_before(F.col("words"), F.col("at"))).alias("before"),
            F.slice("words", F.col("at") + 2, WINDOW - 1).alias("after"),
        )
    )


def _in_place(left: Column, right: Column) -> Column:
    """For each element of ``right``, whether ``left`` has the same there."""
    same = F.zip_with(left, right, lambda a, b: F.coalesce(a == b, F.lit(False)))
    return F.slice(same, F.lit(1), F.size(right))


def _leading(same: Column) -> Column:
    """How many leading elements are true."""
    differs = F.array_position(same, False)
    return F.when(differs == 0, F.size(same)).otherwise(differs - 1).cast("int")


def _near(before: Column, after: Column, width: Column) -> Column:
    """Whether some window around the anchor has nearly all its words in place."""
    same = F.concat(F.reverse(before), F.array(F.lit(True)), after)
    count = lambda part: F.size(F.filter(part, lambda x: x))
    enough = lambda part: 10 * count(part) >= NEAR_TENTHS * width
    starts = F.sequence(F.lit(1), F.size(before) + F.size(after) + 2 - width)
    return enough(same) & F.exists(starts, lambda start: enough(F.slice(same, start, width)))


def find_passages(docs: DataFrame, benchmark: DataFrame, near: bool = True) -> DataFrame:
    """One row per document with a match: covered words, items found, items nearby.

    Columns ``doc_id, text_hash, n_hit, item_ids, near_ids``.  A word is covered
    if it lies in any occurrence of a window.  Documents are told apart by id and
    text, so repeated rows share one result.  Without ``near``, items that occur only
    with words changed are not looked for.
    """
    spark = docs.sparkSession
    wanted = anchors(docs, benchmark, near)
    index = postings(docs, wanted.select("term").distinct())
    path = fresh_dir(spark, "postings")
    index.write.parquet(path)
    width = F.least(F.lit(WINDOW), F.col("item_words"))
    left, right = _leading(F.col("same_before")), _leading(F.col("same_after"))
    aligned = (
        spark.read.schema(index.schema).parquet(path)
        .join(_to_every_task(wanted), "term")
        .select(
            "doc_id", "text_hash", "ids", "at", width.alias("width"),
            _in_place(F.col("before"), F.col("item_before")).alias("same_before"),
            _in_place(F.col("after"), F.col("item_after")).alias("same_after"),
        )
        .select(
            "doc_id", "text_hash", "ids", (F.col("at") - left).alias("first"), (F.col("at") + right + 1).alias("end"),
            (left + right + 1 >= F.col("width")).alias("exact"),
            (_near(F.col("same_before"), F.col("same_after"), F.col("width")) if near else F.lit(False)).alias("near"),
        )
        .where("exact OR near")
    )
    found = aligned.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.struct("first", "end")))).alias("runs"),
        F.array_distinct(F.flatten(F.collect_set(F.when(F.col("exact"), F.col("ids"))))).alias("item_ids"),
        F.array_distinct(F.flatten(F.collect_set("ids"))).alias("near_ids"),
    )
    covered = F.aggregate(
        "runs",
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto")),
        lambda done, run: F.struct(
            (done.words + F.greatest(run.end - F.greatest(run.first, done.upto), F.lit(0))).alias("words"),
            F.greatest(done.upto, run.end).alias("upto"),
        ),
        lambda done: done.words.cast("long"),
    )
    return found.select(
        "doc_id", "text_hash", covered.alias("n_hit"), "item_ids", F.array_except("near_ids", "item_ids").alias("near_ids")
    )


def report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document with its words, covered words, items found and items nearby.

    A null or empty text has no words and is clean.  ``near_ids`` lists items
    that occur with some words changed, but with no window in full.
    """
    found = find_passages(docs, benchmark).withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    rows = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), count_words(F.col("text")).alias("n_words")
    )
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    none = F.array().cast("array<string>")
    return rows.join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"), F.coalesce("near_ids", none).alias("near_ids"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without any benchmark passage, with all their columns."""
    found = find_passages(docs, benchmark, near=False).where("n_hit > 0").select("doc_id", "text_hash")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    return rows.join(found, same, "left_anti").select("doc.*")


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = report(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("item_ids")), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_ids").cast("long").alias("n_near_items"),
    )
