"""Progress toward targets over time, from the values entered in scorecard sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countylens.plans.benchmark import benchmark_comparison, comparison_inputs
from countylens.plans.scorecard import GAP_DECIMALS, base_table, classify_edits, grade
from countylens.sources.tables import read_table

ROW = ("geo_id", "disparity", "measure")


def kpi_tracking(kpi_edits: DataFrame, comparison: DataFrame) -> DataFrame:
    """Standing progress per area, tracked measure and UTC month or quarter.

    Every progress value entered counts, superseded and cleared ones too; the
    latest sent in a period stands for it.  ``change`` compares it with the
    nearest earlier period that has entries.
    """
    base = base_table(comparison)
    day = F.date_from_unix_date(F.floor(F.unix_micros("sent_at") / 86_400_000_000).cast("int"))
    grains = F.array(*(
        F.struct(F.lit(grain).alias("grain"), F.trunc(day, grain).cast("date").alias("period_start"))
        for grain in ("month", "quarter")
    ))
    entries = classify_edits(kpi_edits, base).where(F.col("reason").isNull() & (F.col("column") == "progress"))
    periods = (
        entries.select(*ROW, "session_id", "seq", "sent_at", "value", F.inline(grains))
        .groupBy(*ROW, "grain", "period_start")
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.max(F.struct("sent_at", "session_id", "seq", "value"))["value"].alias("progress"),
        )
    )
    targets = base.groupBy(*ROW).agg(F.min(F.struct("row_no", "target"))["target"].alias("target")).alias("t")
    same_row = [F.col(f"p.{name}").eqNullSafe(F.col(f"t.{name}")) for name in ROW]
    earlier = F.lag("progress").over(Window.partitionBy(*ROW, "grain").orderBy("period_start"))
    return grade(periods.alias("p").join(targets, same_row, "left").select("p.*", "t.target")).select(
        *ROW, "grain", "period_start", "n_entries", "progress", "target", "gap", "status",
        F.round(F.col("progress") - earlier, GAP_DECIMALS).alias("change"),
    )


def kpi_tracking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_tracking(
        read_table(spark, data_dir, "kpi_edits"), benchmark_comparison(*comparison_inputs(spark, data_dir)))
