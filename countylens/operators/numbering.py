"""Row numbers over whole tables, without one task that sees every row.

A table that was sorted or written lies in parts that follow one another.  Rows are
counted per part, the counts add up to where each part starts, and a row's number
is its place within its part beyond that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countylens.workspace import materialize


def number_parts(rows: DataFrame, part: Column, name: str = "row_no") -> DataFrame:
    """Add each row's number, from 1.

    ``part`` tells a row's part; parts follow one another in its order, and rows lie
    in order within a part, which no two tasks share.
    """
    held = materialize(rows.select("*", part.alias("_part"), F.monotonically_increasing_id().alias("_place")))
    sizes = held.groupBy("_part").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    upto = F.sum("_rows").over(Window.orderBy("_part"))  # one row per part, not per row
    starts = sizes.select("_part", (upto - F.col("_rows") - F.col("_first") + 1).alias("_shift"))
    return held.join(starts, "_part").withColumn(name, F.col("_place") + F.col("_shift")).drop("_part", "_place", "_shift")


def number_rows(rows: DataFrame, order_by: Sequence[str | Column], name: str = "row_no") -> DataFrame:
    """Add each row's number in the given order of the whole table, from 1."""
    return number_parts(rows.orderBy(*order_by), F.spark_partition_id(), name)
