"""Which areas need funding most: young people in poverty, elderly people without public cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countylens.plans import presets as P
from countylens.plans.reports import AGE_PROFILE_SQL, band_rows, export_lines, profile_from_bands
from countylens.sources.tables import read_table

YOUNG, ELDERLY = P.AGE_GROUPS[0], P.AGE_GROUPS[-1]


def need_ranking(geo_areas: DataFrame, profile: DataFrame) -> DataFrame:
    """Every area with its standing among the areas of its state.

    An area's standing in an indicator is the share of the state's other areas
    with a smaller value; ``score`` is the mean of both standings.  Areas that
    lack an indicator are listed without score and rank, and count for no one
    else's.  Ranks compare whole numbers of areas, so equal scores are ties,
    which go to the smaller id.
    """
    indicators = profile.groupBy("geo_id").agg(
        F.max(F.when(F.col("age_group") == YOUNG, F.col("poverty_percent"))).alias("youth_poverty"),
        (100 - F.max(F.when(F.col("age_group") == ELDERLY, F.col("public_percent")))).alias("elderly_gap"),
    )
    areas = geo_areas.select("geo_id", "state_abbr").join(indicators, "geo_id", "left").withColumn(
        "ranked", F.col("youth_poverty").isNotNull() & F.col("elderly_gap").isNotNull()
    )
    peers = Window.partitionBy("state_abbr", "ranked")
    smaller = [F.rank().over(peers.orderBy(name)) - 1 for name in ("youth_poverty", "elderly_gap")]
    counted = areas.withColumns({
        "n_areas": F.count(F.when(F.col("ranked"), 1)).over(Window.partitionBy("state_abbr")),
        "ahead_of": smaller[0] + smaller[1],
    })
    score = F.when(F.col("n_areas") > 1, F.col("ahead_of") / (2 * (F.col("n_areas") - 1))).otherwise(0.0)
    place = F.row_number().over(peers.orderBy(F.desc("ahead_of"), "geo_id"))
    return counted.select(
        "geo_id", "state_abbr", "n_areas", "youth_poverty", "elderly_gap",
        F.when(F.col("ranked"), score).alias("score"), F.when(F.col("ranked"), place).alias("need_rank"),
    )


def need_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Need ranking from the two reports it depends on."""
    tables = (P.POVERTY, P.PUBLIC)
    lines = export_lines(read_table(spark, data_dir, "report_files"), read_table(spark, data_dir, "report_lines"), tables)
    return need_ranking(read_table(spark, data_dir, "geo_areas"), profile_from_bands(band_rows(lines, tables=tables)))


# Reference SQL (DuckDB, over views named after the tables)

NEED_RANKING_SQL = f"""WITH areas AS (
  SELECT g.geo_id, g.state_abbr, y.poverty_percent AS youth_poverty, 100 - e.public_percent AS elderly_gap,
    y.poverty_percent + e.public_percent IS NOT NULL AS ranked
  FROM geo_areas g
  LEFT JOIN ({AGE_PROFILE_SQL}) y ON y.geo_id = g.geo_id AND y.age_group = '{YOUNG}'
  LEFT JOIN ({AGE_PROFILE_SQL}) e ON e.geo_id = g.geo_id AND e.age_group = '{ELDERLY}'),
counted AS (
  SELECT a.*, (SELECT count(*) FROM areas b WHERE b.state_abbr = a.state_abbr AND b.ranked) AS n_areas,
    (SELECT count(*) FROM areas b WHERE b.state_abbr = a.state_abbr AND b.ranked AND b.youth_poverty < a.youth_poverty)
    + (SELECT count(*) FROM areas b WHERE b.state_abbr = a.state_abbr AND b.ranked AND b.elderly_gap < a.elderly_gap) AS ahead_of
  FROM areas a)
SELECT geo_id, state_abbr, n_areas, youth_poverty, elderly_gap,
  CASE WHEN ranked AND n_areas > 1 THEN ahead_of / (2.0 * (n_areas - 1)) WHEN ranked THEN 0 END AS score,
  CASE WHEN ranked THEN CAST(row_number() OVER (PARTITION BY state_abbr, ranked ORDER BY ahead_of DESC, geo_id) AS INTEGER)
  END AS need_rank
FROM counted"""
