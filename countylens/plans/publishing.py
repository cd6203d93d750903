"""Age profiles as CSV files that people read one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countylens.plans.reports import AGE_PROFILE_SQL, age_profile
from countylens.sources.csv import scan_csv_in_order, sink_csv
from countylens.sources.tables import read_table
from countylens.workspace import table_dir

ORDER = ("state_abbr", "geo_name", "geo_id", "age_rank")


def publish_profile(profile: DataFrame, geo_areas: DataFrame, path: str) -> DataFrame:
    """Write the profile by state, area and age, replacing the files at ``path``; return them as read back.

    Areas that ``geo_areas`` lacks have no state and name, and come last.
    ``row_no`` is a row's position over all files.
    """
    named = profile.join(geo_areas.select("geo_id", "state_abbr", "geo_name"), "geo_id", "left")
    rows = named.select("state_abbr", "geo_name", *profile.columns)
    sink_csv(rows, path, order_by=ORDER)
    return scan_csv_in_order(profile.sparkSession, path, rows.schema)


def profile_csv_in_order_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Publish the profiles of all areas; by default each run replaces the last one's files."""
    profile = age_profile(read_table(spark, data_dir, "report_files"), read_table(spark, data_dir, "report_lines"))
    return publish_profile(profile, read_table(spark, data_dir, "geo_areas"), path or table_dir(spark, "published_profile"))


# Reference SQL (DuckDB, over views named after the tables)

PROFILE_CSV_IN_ORDER_SQL = f"""SELECT
  row_number() OVER (ORDER BY g.state_abbr NULLS LAST, g.geo_name NULLS LAST, p.geo_id, p.age_rank) AS row_no,
  g.state_abbr, g.geo_name, p.*
FROM ({AGE_PROFILE_SQL}) p LEFT JOIN geo_areas g ON g.geo_id = p.geo_id"""
