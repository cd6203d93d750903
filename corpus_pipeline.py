"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, data_dir)``
and returns a DataFrame that is written as Parquet and read again as the next
stage's ``docs``, so a lost executor never repeats an earlier stage.  All but
the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countylens.llm import decontamination, near_duplicates, packing, quality, secrets
from countylens.sources.tables import table_path
from countylens.workspace import fresh_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, against the labelled good ones."""
    return quality.keep(docs, quality.fit(docs, quality.trusted_labels(spark, data_dir)))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of any benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def secret_redaction(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets blanked out."""
    return secrets.redact_secrets(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all remaining documents, placed in training sequences."""
    return packing.pack_documents(docs, packing.default_ranks())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scans", secret_redaction),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``data_dir`` and return the packed pieces."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
