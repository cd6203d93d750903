"""Spelling variants: words one letter apart, led back to their common spelling.

Every word is a path in a trie, and its reverse a path in a second one, so each
cut of the word is a pair of nodes: one for the letters before, one for the letters
after.  Two words are near exactly where such pairs meet:

* both skip one letter between the nodes: a replaced letter;
* one skips a letter where the other skips none: an inserted or deleted letter.

A node's number is computed from its path, so all tasks number a node alike
without sharing a dictionary.  At most one word per letter of the alphabet can
meet at a pair, however large the vocabulary, and no pairs of words are emitted:
each word takes its count and its best neighbour from where it meets others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countylens.workspace import materialize

MIN_LETTERS = 7
MIN_COUNT = 2
#: A spelling is led back to one that is at least this many times as frequent.
FREQUENCY_RATIO = 10
LETTERS = re.compile(r"[A-Za-zÀ-ÿ]{%d,}" % MIN_LETTERS)
#: Distinct words that a task counts before it passes the counts on.
HELD_WORDS = 200_000
#: Node numbers are path polynomials modulo a prime.  Pairs have 122 bits, so unequal ones do not meet in practice.
PRIME, BASE = (1 << 61) - 1, 0x1F3D5B79A2C4E68
#: How a word passes a pair: nothing skipped, a letter skipped, and the last of equal letters skipped.
WHOLE, SKIPPED, SKIPPED_LAST = 0, 1, 2


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word, n`` of the words that occur at least twice in all texts together.

    Words are runs of at least seven letters; A-Z count as lower case, accented
    letters as they are.  Null and empty texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # Lower-casing bytes touches A-Z only.
                counts.update(LETTERS.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    found = docs.select("text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _numbers(letters: str) -> list[int]:
    """Numbers of the trie nodes along a path, from the root on."""
    node, path = 1, [1]
    for letter in letters:
        node = (node * BASE + ord(letter)) % PRIME
        path.append(node)
    return path


def _passes(word: str) -> Iterator[tuple[int, int, int]]:
    """``before, after, how`` of each node pair that a word passes."""
    before, after = _numbers(word), _numbers(word[::-1])[::-1]
    for i, (start, rest) in enumerate(zip(before, after)):
        yield start, rest, WHOLE
        if i < len(word):
            # Skipping any of several equal letters in a row gives the same word: only the last one counts.
            yield start, after[i + 1], SKIPPED if word[i + 1 : i + 2] == word[i] else SKIPPED_LAST


def near_words(words: DataFrame) -> DataFrame:
    """``id, n_near, best`` of the words that have neighbours one letter away.

    ``words`` has distinct ``word`` with ``id`` in the words' order and a
    frequency ``n``.  ``best`` (``n, id``) is the most frequent neighbour, the
    first in order among equals.
    """

    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        names = ["before", "after", "how", "id", "n"]
        for batch in batches:
            rows = []
            for word, number, n in zip(*(column.to_pylist() for column in batch.columns)):
                for passed in _passes(word):
                    rows.append((*passed, number, n))
                    if len(rows) >= 100_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    # A word takes some twenty rows, so the words are dealt out over more tasks than their own size calls for.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = words.select("word", "id", "n").repartition(tasks, "id")
    passed = dealt.mapInArrow(pair_up, "before long, after long, how int, id long, n long")
    own = F.struct((-F.col("n")).alias("less"), "id", "how")
    met = passed.select(
        own.alias("own"), F.collect_list(own).over(Window.partitionBy("before", "after")).alias("met")
    ).where(F.size("met") > 1)
    near = F.filter("met", lambda other: (other.id != F.col("own.id")) & (
        ((other.how > WHOLE) & (F.col("own.how") > WHOLE))
        | ((other.how == WHOLE) & (F.col("own.how") == SKIPPED_LAST))
        | ((other.how == SKIPPED_LAST) & (F.col("own.how") == WHOLE))
    ))
    return (
        met.select("own.id", near.alias("near"))
        .where(F.size("near") > 0)
        .select("id", F.size("near").alias("n_near"), F.array_min("near").alias("best"))
        .groupBy("id")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct("best.less", "best.id")).alias("best"))
        .select("id", "n_near", F.struct((-F.col("best.less")).alias("n"), F.col("best.id").alias("id")).alias("best"))
    )


def roots(forms: DataFrame) -> DataFrame:
    """``id, root``: where the chain of forms from each ``id`` ends.

    ``forms`` has ``id`` and its ``form``.  Every round doubles the steps taken,
    and each step multiplies the frequency, so a handful of rounds suffices.
    """
    found = materialize(forms.select("id", F.col("form").alias("root")))
    while True:
        further = found.select(F.col("id").alias("at"), F.col("root").alias("next"))
        joined = found.join(further, F.col("root") == F.col("at"), "left")
        moved = materialize(joined.select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        found = moved.select("id", "root")
        if moved.where("moved").isEmpty():
            return found


def variants(docs: DataFrame) -> DataFrame:
    """Every word of the vocabulary with its more common spelling.

    ``form`` is the most frequent word one letter away if it is at least ten
    times as frequent, else null; ``root`` follows forms to the last one.
    ``n_near`` counts all words one letter away.  No words, no rows.
    """
    numbered = vocabulary(docs).orderBy("word").withColumn("id", F.monotonically_increasing_id())
    words = materialize(numbered)
    near = materialize(near_words(words))
    spelled = words.join(near.withColumnRenamed("id", "near_id"), F.col("id") == F.col("near_id"), "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("best.n") >= FREQUENCY_RATIO * F.col("n"), F.col("best.id")).alias("form_id"),
    )
    spelled = materialize(spelled)
    ends = roots(spelled.where("form_id IS NOT NULL").select("id", F.col("form_id").alias("form")))
    ends = ends.select(F.col("id").alias("start_id"), F.col("root").alias("root_id"))

    def named(name: str, *also: str) -> DataFrame:
        return words.select(F.col("id").alias(f"{name}_key"), F.col("word").alias(name), *also)

    return (
        spelled.join(named("form", F.col("n").alias("form_n")), F.col("form_id") == F.col("form_key"), "left")
        .join(ends, F.col("id") == F.col("start_id"), "left")
        .join(named("root"), F.col("root_id") == F.col("root_key"), "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
    )
