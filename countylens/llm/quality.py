"""Quality rules: keep documents that read like trusted text.

Two multinomials over hashed byte 4-grams are counted from the whole corpus:
one over a trusted sample, one over every document.  A document's score is the
mean log-likelihood ratio of its n-grams, so long and short texts compare, and
a fixed threshold turns it into a verdict: the same text always gets the same
answer.  A few counted rules (too few words, mostly repeated passages) reject a
document whatever its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.sources.tables import table_path

BUCKETS = 1 << 16
#: Most tasks per core that count n-grams.
TASKS_PER_CORE = 4
#: Bits of the bitmap that tells likely trusted documents from others: 8 MB.
BITMAP_SLOTS = 1 << 26
#: Pseudo-count that draws n-grams with little evidence towards a ratio of one.
PRIOR = 5.0
#: Lowest mean log-likelihood ratio (nats per n-gram) of a kept document.
MIN_SCORE = -0.4
MIN_WORDS = 10
#: Largest share of words, in percent, that may lie in repeated 5-word windows.
MAX_REPEATED = 20
WINDOW = 5
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

RULES_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean, score double"
)


def hashed_ngrams(text: str) -> np.ndarray:
    """Bucket of each byte 4-gram of a text; none for texts of under four bytes."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(data) < 4:
        return np.empty(0, np.uint32)
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    return (grams * np.uint32(2654435761)) >> np.uint32(16)


def repeated_words(words: list[bytes]) -> int:
    """Words covered by 5-word windows that occur at least twice.

    Windows are compared by a 64-bit hash built from the words' own hashes.
    """
    if len(words) <= WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(words) - WINDOW + 1, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(windows)]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text."""
    words = text.encode("utf-8", "replace").split()
    seen: set[str] = set()
    duplicates = 0
    for line in text.split("\n"):
        if line.strip(SPACES):
            duplicates += line in seen
            seen.add(line)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        duplicates,
        repeated_words(words),
    )


@dataclass(frozen=True)
class QualityModel:
    """Log-likelihood ratio per n-gram bucket, and the lowest score to keep."""

    ratios: np.ndarray
    min_score: float = MIN_SCORE

    def assess(self, text: str) -> tuple[int, int, int, int, int, bool, bool, float]:
        """The counts, whether a counted rule fails, the verdict and the score."""
        counts = text_counts(text)
        grams = hashed_ngrams(text)
        score = float(self.ratios[grams].mean()) if len(grams) else 0.0
        failed = counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEATED * counts[0]
        return (*counts, failed, not failed and score >= self.min_score, score)


def count_ngrams(texts: DataFrame) -> np.ndarray:
    """Occurrences of each n-gram bucket in all texts, whatever their number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(hashed_ngrams(text.as_py() or ""), minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    # A task passes on up to one row per bucket, however much it read: fewer, longer tasks move fewer rows.
    tasks = TASKS_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism
    found = texts.coalesce(tasks).mapInArrow(count, "bucket long, n long")
    totals = found.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS)
    counts[totals["bucket"]] = totals["n"]
    return counts


def trusted_texts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``text`` of the documents that ``trusted`` names by ``doc_id``.

    A bitmap of the ids' hashes has a fixed size and goes to every task, which
    drops most other documents before their texts are moved; the join that
    follows is exact.
    """

    def slot(name: str) -> Column:
        return F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(BITMAP_SLOTS))

    ids = trusted.select(F.col("doc_id").cast("long").alias("trusted_id")).where("trusted_id IS NOT NULL")
    bitmap = ids.groupBy(F.bitmap_bucket_number(slot("trusted_id")).alias("stretch")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot("trusted_id"))).alias("bits"))
    rows = docs.select("doc_id", "text", F.bitmap_bit_position(slot("doc_id")).alias("bit"),
                       F.bitmap_bucket_number(slot("doc_id")).alias("own_stretch"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = rows.join(F.broadcast(bitmap), F.col("own_stretch") == F.col("stretch")).where(
        F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1)
    # A semi-join would be moved below the bitmap, and with it all texts.
    return likely.select("doc_id", "text").join(
        ids.distinct().hint("merge"), F.col("doc_id").cast("long") == F.col("trusted_id")).select("text")


def fit(docs: DataFrame, trusted: DataFrame) -> QualityModel:
    """Count both multinomials over ``docs`` (``doc_id``, ``text``).

    ``trusted`` names the trusted documents by ``doc_id``; all of them count.
    With no trusted document every ratio is one, so only the counted rules decide.
    """
    corpus, target = count_ngrams(docs.select("text")), count_ngrams(trusted_texts(docs, trusted))
    expected = corpus * (target.sum() / max(corpus.sum(), 1.0))
    return QualityModel(np.log((target + PRIOR) / (expected + PRIOR)).astype(np.float32))


def assess(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept`` and ``score``.

    A null text counts as empty and fails for having too few words.  Repeated
    rows each get their own, equal row.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RULES_SCHEMA.split(", ")]
        for batch in batches:
            rows = [model.assess(text.as_py() or "") for text in batch.column(1)]
            columns = [list(column) for column in zip(*rows)] or [[] for _ in names[1:]]
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], names
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rate, RULES_SCHEMA)


def keep(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that pass, with all their columns whatever their names."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    position = docs.columns.index("text")

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            verdicts = [model.assess(text.as_py() or "")[6] for text in batch.column(position)]
            yield batch.filter(pa.array(verdicts, pa.bool_()))

    return docs.mapInArrow(passing, docs.schema)


def trusted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that people labelled as good."""
    return spark.read.parquet(table_path(data_dir, "labels")).where("quality = 1").select("doc_id")


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document, against the labelled good ones."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return assess(docs, fit(docs, trusted_labels(spark, data_dir)))
