"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema means a renamed or retyped column fails the
job at the scan instead of surfacing as nulls further down.  Only the columns
a plan selects are read: Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG, INT, STRING = LongType(), IntegerType(), StringType()
DOUBLE, TIMESTAMP, BOOLEAN = DoubleType(), TimestampType(), BooleanType()


def columns(*fields: tuple[str, DataType]) -> StructType:
    """A schema of nullable columns, in order."""
    return StructType([StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, StructType] = {
    "geo_areas": columns(
        ("geo_id", LONG),
        ("geo_code", STRING),
        ("geo_name", STRING),
        ("state_abbr", STRING),
        ("state_desc", STRING),
        ("population", LONG),
    ),
    "area_places": columns(
        ("location_id", LONG),
        ("geo_id", LONG),
        ("place_name", STRING),
        ("state_desc", STRING),
        ("pop_share", DOUBLE),
        ("listed_at", TIMESTAMP),
    ),
    "place_measures": columns(
        ("year", INT),
        ("state_abbr", STRING),
        ("state_desc", STRING),
        ("location_name", STRING),
        ("location_id", LONG),
        ("data_source", STRING),
        ("category", STRING),
        ("category_id", STRING),
        ("measure", STRING),
        ("measure_id", STRING),
        ("data_value_unit", STRING),
        ("data_value_type", STRING),
        ("data_value_type_id", STRING),
        ("data_value", DOUBLE),
        ("data_value_footnote_symbol", STRING),
        ("data_value_footnote", STRING),
        ("low_confidence_limit", DOUBLE),
        ("high_confidence_limit", DOUBLE),
        ("total_population", LONG),
        ("geolocation", STRING),
        ("release", INT),
        ("loaded_at", TIMESTAMP),
    ),
    "report_files": columns(
        ("report_id", LONG),
        ("geo_id", LONG),
        ("table_code", STRING),
        ("vintage", INT),
        ("file_name", STRING),
        ("exported_at", TIMESTAMP),
    ),
    "report_lines": columns(
        ("report_id", LONG),
        ("line_no", INT),
        ("c1", STRING),
        ("c2", STRING),
        ("c3", STRING),
        ("c4", STRING),
        ("c5", STRING),
        ("c6", STRING),
        ("c7", STRING),
        ("c8", STRING),
        ("c9", STRING),
        ("c10", STRING),
        ("c11", STRING),
    ),
    "measure_targets": columns(
        ("target_id", LONG),
        ("disparity", STRING),
        ("measure", STRING),
        ("target", DOUBLE),
    ),
    "manual_measures": columns(
        ("entry_id", LONG),
        ("geo_id", LONG),
        ("disparity", STRING),
        ("measure", STRING),
        ("local_avg", DOUBLE),
        ("state_avg", DOUBLE),
        ("national_avg", DOUBLE),
        ("target", DOUBLE),
        ("entered_at", TIMESTAMP),
    ),
    "kpi_edits": columns(
        ("session_id", LONG),
        ("seq", LONG),
        ("geo_id", LONG),
        ("choice", STRING),
        ("row", LONG),
        ("col", LONG),
        ("value", STRING),
        ("sent_at", TIMESTAMP),
        ("received_at", TIMESTAMP),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def inline_table(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A small literal table (targets, hand-entered rows) with its 1-based ``row_no``."""
    numbered = [(*row, i) for i, row in enumerate(rows, start=1)]
    return spark.createDataFrame(numbered, StructType([*schema.fields, StructField("row_no", LONG, False)]))
