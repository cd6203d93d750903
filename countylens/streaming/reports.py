"""Keep area age profiles current while report exports and their lines stream in.

``report_files`` and ``report_lines`` arrive as two file streams, unioned into
one.  Two queries follow each other, both with their state in Spark's state store:

* The first keeps what has arrived of every export.  A micro-batch gets the exports
  it touched back, complete, and writes their age bands.
* The second reads these bands as a stream and keeps each area's newest export per
  table.  A micro-batch profiles the areas it touched and writes their rows as an
  upsert.

No batch reads lines or bands of earlier ones again, so it costs what its own
exports and areas cost, whatever has arrived before.

An export counts once all its lines have arrived: they have no gap and reach the
row that closes its table.  Until then the area keeps the profile of its earlier
export.  Exports without that row count for readers who know that the input has
ended; the profiles then equal those of a batch job over the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.plans.presets import CLOSING_LABELS, REPORT_TABLES
from countylens.plans.reports import band_rows, profile_from_bands
from countylens.sources.tables import BOOLEAN, DOUBLE, INT, LONG, SCHEMAS, STRING, columns
from countylens.streaming.common import (
    BATCH_COLUMN,
    latest_batch_rows,
    path_exists,
    read_log,
    run_available,
    stream_table,
    write_batch,
)
from countylens.workspace import fresh_dir, materialize

PROFILE_FIELDS = (
    ("geo_id", LONG),
    ("age_group", STRING),
    ("age_rank", INT),
    ("total_pop", LONG),
    ("poverty_count", LONG),
    ("poverty_percent", DOUBLE),
    ("private_count", LONG),
    ("private_percent", DOUBLE),
    ("public_count", LONG),
    ("public_percent", DOUBLE),
    ("uninsured_count", LONG),
    ("uninsured_percent", DOUBLE),
)
BAND_FIELDS = ("line_no", "age_group", "total", "count", "percent")
BANDS_SCHEMA = (
    "geo_id long, table_code string, exported_at timestamp, report_id long, complete boolean,"
    " bands array<struct<line_no: int, age_group: string, total: double, count: double, percent: double>>,"
    f" {BATCH_COLUMN} long"
)
#: Whether a profile counts exports that still wait for lines.
ENDED = "input_ended"


def complete_exports(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``report_id`` of the exports whose lines have all arrived."""
    closing = F.create_map(*(F.lit(text) for pair in CLOSING_LABELS.items() for text in pair))
    closes = F.endswith(F.rtrim("c1"), F.element_at(closing, F.col("table_code")))
    return (
        lines.join(files.select("report_id", "table_code"), "report_id")
        .groupBy("report_id")
        .agg(F.count_distinct("line_no").alias("n_lines"), F.max("line_no").alias("last"), F.max(closes).alias("closed"))
        .where("closed AND n_lines = last")
        .select("report_id")
    )


def export_bands(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Age bands of every export, per area and table it is catalogued for, and whether it is complete."""
    key = ["report_id", "geo_id", "table_code"]
    exports = files.where(F.col("table_code").isin(list(REPORT_TABLES))).groupBy(*key).agg(
        F.max("exported_at").alias("exported_at"))
    found = band_rows(lines.join(exports.withColumn("_export", F.col("report_id")), "report_id"), ["geo_id", "_export"])
    bands = found.withColumnRenamed("_export", "report_id").groupBy(*key).agg(
        F.collect_list(F.struct(*BAND_FIELDS)).alias("bands"))
    complete = complete_exports(files, lines).withColumn("complete", F.lit(True))
    return exports.join(bands, key, "left").join(complete, "report_id", "left").select(
        "geo_id", "table_code", "exported_at", "report_id", F.coalesce("complete", F.lit(False)).alias("complete"), "bands")


def _collect_exports(spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger: int | None) -> None:
    """Write the bands of every export that new files or lines touch."""
    files, lines = (stream_table(spark, source_dir, name, max_files_per_trigger).select(
        "report_id", F.struct(*SCHEMAS[name].fieldNames()).alias(name)) for name in ("report_files", "report_lines"))
    exports = files.unionByName(lines, allowMissingColumns=True).groupBy("report_id").agg(
        F.collect_list("report_files").alias("files"), F.collect_list("report_lines").alias("lines"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        held = materialize(batch)
        bands = export_bands(held.select(F.inline("files")), held.select(F.inline("lines")))
        write_batch(bands, os.path.join(work_dir, "bands"), batch_id)

    run_available(exports, apply, os.path.join(work_dir, "checkpoint", "exports"), "update")


def _profile_areas(spark: SparkSession, work_dir: str) -> None:
    """Write the profiles of every area that new bands touch, with and without incomplete exports."""
    stream = spark.readStream.schema(BANDS_SCHEMA).parquet(os.path.join(work_dir, "bands"))
    export = F.struct("exported_at", "report_id", BATCH_COLUMN, "bands")
    newest = [
        F.struct(F.lit(ended).alias(ENDED), F.lit(code).alias("table_code"),
                 F.max(F.when((F.col("table_code") == code) & (F.lit(ended) | F.col("complete")), export)).alias("export"))
        for code in REPORT_TABLES for ended in (False, True)
    ]
    areas = stream.groupBy("geo_id").agg(F.array(*newest).alias("newest"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        held = materialize(batch)
        bands = held.select("geo_id", F.inline("newest")).select("geo_id", ENDED, "table_code", F.inline("export.bands"))
        profiles = profile_from_bands(bands, ["geo_id", ENDED])
        # An area without bands is written too, so that its earlier rows go.
        write_batch(held.select("geo_id").join(profiles, "geo_id", "left"), os.path.join(work_dir, "profiles"), batch_id)

    run_available(areas, apply, os.path.join(work_dir, "checkpoint", "areas"), "update")


def run_report_ingest(
    spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Ingest every export and line file available in ``source_dir``."""
    _collect_exports(spark, source_dir, work_dir, max_files_per_trigger)
    if path_exists(spark, os.path.join(work_dir, "bands")):
        _profile_areas(spark, work_dir)


def read_profiles(spark: SparkSession, work_dir: str, input_ended: bool = False) -> DataFrame:
    """The profile table: each area's rows from the latest batch that touched it.

    ``input_ended`` says that no more lines will come for the exports seen so
    far, so those still waiting count with the lines they have.
    """
    log = read_log(spark, os.path.join(work_dir, "profiles"), columns(*PROFILE_FIELDS, (ENDED, BOOLEAN)))
    rows = latest_batch_rows(log, ["geo_id"]).where(F.col("age_group").isNotNull() & (F.col(ENDED) == input_ended))
    return rows.drop(ENDED)


def stream_report_ingest_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the export tables of ``data_dir`` into area profiles; return the table."""
    work = work_dir or fresh_dir(spark, "stream_report_ingest")
    run_report_ingest(spark, data_dir, work)
    return read_profiles(spark, work, input_ended=True)
