"""Hourly scorecard edit activity per area, kept current as edits stream in.

Windows are whole UTC hours of ``sent_at``.  A 48-hour watermark bounds how
late an edit may arrive and still count, and lets Spark forget older edits.
Redelivered ``(session_id, seq)`` pairs are dropped within the watermark, so
they count once.

One query does this and writes each batch's new edits, counted per window and
session, to a log kept by week.  The current counts add up that log.  A window
that ends before the watermark can no longer change; the batch that moves the
watermark past it appends its final counts to the activity table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.sources.tables import LONG, TIMESTAMP, columns
from countylens.streaming.common import (
    append_history,
    batch_path,
    path_exists,
    read_buckets,
    run_available,
    stream_table,
    write_batch,
)
from countylens.workspace import fresh_dir

#: In microseconds.
HOUR, WEEK = 3_600_000_000, 604_800_000_000
LATENESS = 48 * HOUR
COUNTS_SCHEMA = columns(("geo_id", LONG), ("window_start", TIMESTAMP), ("session_id", LONG), ("n_edits", LONG))


def _week(micros: Column) -> Column:
    return F.floor(micros / WEEK).cast("int")


def _activity(counts: DataFrame) -> DataFrame:
    """Edits and distinct sessions per area and hour."""
    return counts.groupBy("geo_id", "window_start").agg(
        F.sum("n_edits").alias("n_edits"), F.count_distinct("session_id").alias("n_sessions")
    )


def _close_windows(spark: SparkSession, work_dir: str, batch: DataFrame, batch_id: int) -> None:
    """Append the windows that ended between the previous watermark and this batch's."""
    progress, closed = os.path.join(work_dir, "progress"), os.path.join(work_dir, "closed_windows")
    sent = F.unix_micros("sent_at")
    first, newest = batch.agg(F.min(sent), F.max(sent)).first()
    before, newest_before = batch_path(progress, batch_id - 1), None
    if path_exists(spark, before):
        newest_before = spark.read.schema("newest long").parquet(before).first()[0]
    newest = max((n for n in (newest, newest_before) if n is not None), default=None)
    write_batch(spark.range(0, 1, 1, 1).select(F.lit(newest).cast("long").alias("newest")), progress, batch_id)
    if newest is None:
        return
    upto = newest - LATENESS
    done = first - first % HOUR if newest_before is None else newest_before - LATENESS
    if upto > done:
        weeks = range((done - HOUR) // WEEK, upto // WEEK + 1)
        counts = read_buckets(spark, os.path.join(work_dir, "counts"), COUNTS_SCHEMA, weeks)
        ends = F.unix_micros("window_start") + HOUR
        write_batch(_activity(counts.where((ends > done) & (ends <= upto))), closed, batch_id)


def run_edit_activity(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Count every edit file available in ``source_dir`` and close the windows that are over."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        counts = batch.groupBy("geo_id", "window_start", "session_id").agg(F.count("*").alias("n_edits"))
        append_history(counts, os.path.join(work_dir, "counts"), batch_id, _week(F.unix_micros("window_start")))
        _close_windows(spark, work_dir, batch, batch_id)
        batch.unpersist()

    edits = stream_table(spark, source_dir, "kpi_edits", max_files_per_trigger)
    hour = F.timestamp_micros(F.unix_micros("sent_at") - F.pmod(F.unix_micros("sent_at"), F.lit(HOUR)))
    # A copy that names another area or hour counts there as well, so no copy's arrival decides for the others.
    fresh = edits.withColumn("window_start", hour).withWatermark("sent_at", f"{LATENESS // HOUR} hours").dropDuplicatesWithinWatermark(
        ["geo_id", "window_start", "session_id", "seq"])
    run_available(fresh, apply, os.path.join(work_dir, "checkpoint"))


def read_activity(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current counts of every window seen so far."""
    counts = os.path.join(work_dir, "counts")
    if not path_exists(spark, counts):
        return _activity(spark.createDataFrame([], COUNTS_SCHEMA))
    return _activity(spark.read.schema(COUNTS_SCHEMA).parquet(counts))


def stream_edit_activity_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the edit log of ``data_dir`` into hourly activity; return current counts."""
    work = work_dir or fresh_dir(spark, "stream_edit_activity")
    run_edit_activity(spark, data_dir, work)
    return read_activity(spark, work)
