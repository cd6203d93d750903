"""Which age bands differ from their area's overall rate by more than survey error.

Report exports carry a margin of error beside every estimate.  A band's gap to
the whole population counts as significant when it exceeds the margin of the
difference, the root of the two squared margins' sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countylens.functions.numbers import parse_report_number
from countylens.plans import presets as P
from countylens.plans.reports import band_rows, export_lines
from countylens.sources.tables import read_table

#: Holds every percent exactly, and its square within Spark's widest decimal.
PERCENT_TYPE = "decimal(18,6)"


def _rate_and_margin() -> Column:
    """The percent cell of a line and the margin beside it, as numbers."""
    uninsured = F.col("table_code") == P.UNINSURED
    margin = F.regexp_replace(F.when(uninsured, F.col("c11")).otherwise(F.col("c7")), "^±", "")
    return F.struct(
        parse_report_number(F.when(uninsured, F.col("c10")).otherwise(F.col("c6"))).alias("percent"),
        parse_report_number(margin).alias("margin"),
    )


def age_gap_significance(report_files: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Every age band of the current exports beside the whole population (line 2).

    Poverty bands are those the profile picks, one per age group; of the other
    tables every band with an age group is judged on its own.  A missing number
    leaves what depends on it null.  Comparisons are exact, so a gap equal to
    its margin is not significant.
    """
    export = Window.partitionBy("report_id")
    lines = (
        export_lines(report_files, report_lines, tables=P.REPORT_TABLES)
        .withColumn("own", _rate_and_margin())
        .withColumn("whole", F.max(F.when(F.col("line_no") == 2, F.col("own"))).over(export))
        .withColumns({"export_id": F.col("report_id"), "label": F.col("c1")})
    )
    bands = band_rows(lines, ["geo_id", "export_id", "label", "own", "whole"])
    earliest = F.min("line_no").over(Window.partitionBy("export_id", "age_group"))
    exact = {name: F.col(name).try_cast(PERCENT_TYPE) for name in ("own.percent", "own.margin", "whole.percent", "whole.margin")}
    gap = exact["own.percent"] - exact["whole.percent"]
    squares = exact["own.margin"] * exact["own.margin"] + exact["whole.margin"] * exact["whole.margin"]
    return (
        bands.withColumn("earliest", earliest)
        .where((F.col("table_code") != P.POVERTY) | (F.col("line_no") == F.col("earliest")))
        .select(
            F.col("export_id").alias("report_id"),
            (F.col("line_no") - 2).cast("bigint").alias("row_no"),
            "geo_id",
            "table_code",
            "label",
            "age_group",
            F.col("own.percent").alias("percent"),
            F.col("own.margin").alias("margin"),
            F.col("whole.percent").alias("whole_percent"),
            F.col("whole.margin").alias("whole_margin"),
            gap.cast("double").alias("gap"),
            F.sqrt(squares.cast("double")).alias("gap_margin"),
            (gap.cast(PERCENT_TYPE) * gap.cast(PERCENT_TYPE) > squares).alias("significant"),
        )
    )


def age_gap_significance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_gap_significance(read_table(spark, data_dir, "report_files"), read_table(spark, data_dir, "report_lines"))
