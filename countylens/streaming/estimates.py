"""Continuous upsert of place estimates into the curated table.

Spark's state store keeps the newest release of every estimate.  A micro-batch
compares its rows with that state and writes the estimates it touched, so it costs
what its own rows cost, whatever has arrived before, and neither batching nor the
files' order changes the result.  Rows that fail validation go to the quarantine
log, which a query of its own fills.

For tables beyond the executors' memory, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from countylens.plans.estimates import CURATED_COLUMNS, curated_estimates, merge_estimates, quarantined_rows
from countylens.sources.tables import SCHEMAS
from countylens.streaming.common import BATCH_COLUMN, read_log, run_available, stream_table, write_batch
from countylens.workspace import fresh_dir


def _curated_schema() -> StructType:
    fields = {f.name: f for f in SCHEMAS["place_measures"].fields}
    return StructType([fields[c] for c in CURATED_COLUMNS])


def run_place_measures_upsert(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Apply every estimate file available in ``source_dir`` to the curated table."""
    stream = stream_table(spark, source_dir, "place_measures", max_files_per_trigger)
    for name, rows, mode in (("curated", curated_estimates(stream).select(*CURATED_COLUMNS), "update"),
                             ("quarantine", quarantined_rows(stream), "append")):
        log = os.path.join(work_dir, name)
        run_available(rows, lambda batch, batch_id, log=log: write_batch(batch, log, batch_id),
                      os.path.join(work_dir, "checkpoint", name), mode)


def read_curated(spark: SparkSession, work_dir: str) -> DataFrame:
    """The curated table: the newest release of each estimate over all written updates."""
    return merge_estimates(None, read_log(spark, os.path.join(work_dir, "curated"), _curated_schema()).drop(BATCH_COLUMN))


def stream_place_measures_upsert_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the estimate table of ``data_dir`` into a curated table; return it."""
    work = work_dir or fresh_dir(spark, "stream_place_measures")
    run_place_measures_upsert(spark, data_dir, work)
    return read_curated(spark, work)
