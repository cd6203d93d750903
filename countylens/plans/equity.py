"""Who is left behind: health by poverty of the area, and where outreach reaches most people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countylens.functions.numbers import parse_report_number
from countylens.functions.rounding import exact_mean
from countylens.operators.numbering import number_rows
from countylens.plans import presets as P
from countylens.plans.areas import AREA_MEASURE_MEANS_SQL, area_measure_means, listings
from countylens.plans.estimates import CRUDE, CURATED_SQL, curated_estimates
from countylens.plans.reports import CURRENT_SQL, export_lines, number_sql
from countylens.sources.tables import read_table

FIFTHS = 5


def poverty_fifths(report_files: DataFrame, report_lines: DataFrame) -> DataFrame:
    """``geo_id, poverty, fifth``: areas by the poverty rate of their whole population, 1 for the least poor.

    Areas without a rate are left out; equal rates follow the id.
    """
    whole = export_lines(report_files, report_lines, tables=[P.POVERTY]).where(F.col("line_no") == 2)
    rates = whole.select("geo_id", parse_report_number("c6").alias("poverty")).where(F.col("poverty").isNotNull())
    numbered = number_rows(rates, ["poverty", "geo_id"])
    n = numbered.count()
    return numbered.select(
        "geo_id", "poverty", (F.floor(FIFTHS * (F.col("row_no") - 1) / F.lit(max(n, 1))) + 1).cast("int").alias("fifth"))


def health_by_poverty_fifth(fifths: DataFrame, means: DataFrame) -> DataFrame:
    """Each measure's mean over the areas of each fifth, and its ratio to the least poor fifth.

    ``means`` are area means; only crude ones with a value count.
    """
    values = means.where((F.col("data_value_type_id") == CRUDE) & F.col("mean_value").isNotNull())
    rows = values.join(fifths, "geo_id").groupBy("measure_id", "fifth").agg(
        F.count("*").alias("n_areas"), F.min("poverty").alias("min_poverty"), F.max("poverty").alias("max_poverty"),
        exact_mean("mean_value").alias("mean_value"))
    least_poor = F.max(F.when(F.col("fifth") == 1, F.col("mean_value"))).over(Window.partitionBy("measure_id"))
    return rows.withColumn("_least_poor", least_poor).select(
        *rows.columns, F.when(F.col("_least_poor") != 0, F.col("mean_value") / F.col("_least_poor")).alias("ratio"))


def outreach_priorities(
    geo_areas: DataFrame, area_places: DataFrame, place_measures: DataFrame, measure_targets: DataFrame
) -> DataFrame:
    """How many people each area lacks to meet each target, ranked within its state.

    An estimate stands for the place's people who live in the area.  An area that
    meets a target needs nobody; it is listed and ranks behind those that do not.
    ``cum_share`` says how much of the state's need the areas up to this rank hold.
    """
    facts = (
        curated_estimates(place_measures, ["measure", "data_value", "total_population"])
        .where((F.col("data_value_type_id") == CRUDE) & F.col("data_value").isNotNull() & F.col("total_population").isNotNull())
        .join(measure_targets.select("target_id", "measure", "target"), "measure")
    )
    people = F.col("total_population") * F.col("pop_share")
    needs = (
        facts.join(listings(area_places), "location_id")
        .groupBy("geo_id", "target_id", "target")
        .agg(F.sum(people).alias("people"), F.sum(people * F.col("data_value") / 100).alias("reached"))
        .join(geo_areas.select("geo_id", "state_abbr"), "geo_id")
        .withColumn("needed", F.greatest(F.round(F.col("people") * F.col("target") / 100 - F.col("reached"), 6), F.lit(0.0)))
    )
    state = Window.partitionBy("state_abbr", "target_id")
    ranked = state.orderBy(F.desc("needed"), "geo_id")
    upto = F.sum("needed").over(ranked.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("needed").over(state)
    return needs.select(
        "geo_id", "target_id", "state_abbr", "people", "reached", "needed",
        F.row_number().over(ranked).alias("state_rank"), F.when(total != 0, upto / total).alias("cum_share"))


def health_by_poverty_fifth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of poor and better-off areas."""
    fifths = poverty_fifths(read_table(spark, data_dir, "report_files"), read_table(spark, data_dir, "report_lines"))
    means = area_measure_means(read_table(spark, data_dir, "place_measures"), read_table(spark, data_dir, "area_places"))
    return health_by_poverty_fifth(fifths, means)


def outreach_priorities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outreach needs of every area and target."""
    return outreach_priorities(*(read_table(spark, data_dir, n) for n in ("geo_areas", "area_places", "place_measures", "measure_targets")))


# Reference SQL (DuckDB, over views named after the tables)

HEALTH_BY_POVERTY_FIFTH_SQL = f"""WITH {CURRENT_SQL.format(per='geo_id, table_code')},
rates AS (
  SELECT cur.geo_id, {number_sql('l.c6')} AS poverty
  FROM cur JOIN report_lines l ON l.report_id = cur.report_id
  WHERE cur.table_code = '{P.POVERTY}' AND l.line_no = 2),
fifths AS (
  SELECT geo_id, poverty, CAST(1 + 5 * (row_number() OVER (ORDER BY poverty, geo_id) - 1) // count(*) OVER () AS INTEGER) AS fifth
  FROM rates WHERE poverty IS NOT NULL),
rows AS (
  SELECT m.measure_id, f.fifth, count(*) AS n_areas, min(poverty) AS min_poverty, max(poverty) AS max_poverty,
    avg(m.mean_value) AS mean_value
  FROM ({AREA_MEASURE_MEANS_SQL}) m JOIN fifths f ON f.geo_id = m.geo_id
  WHERE m.data_value_type_id = '{CRUDE}' AND m.mean_value IS NOT NULL GROUP BY m.measure_id, f.fifth)
SELECT r.*, r.mean_value / nullif(b.mean_value, 0) AS ratio
FROM rows r LEFT JOIN rows b ON b.measure_id = r.measure_id AND b.fifth = 1"""

OUTREACH_PRIORITIES_SQL = f"""WITH sums AS (
  SELECT a.geo_id, t.target_id, t.target, sum(f.total_population * a.pop_share) AS people,
    sum(f.total_population * a.pop_share * f.data_value / 100) AS reached
  FROM ({CURATED_SQL}) f JOIN measure_targets t ON t.measure = f.measure
  JOIN (SELECT geo_id, location_id, max(pop_share) AS pop_share FROM area_places GROUP BY ALL) a ON a.location_id = f.location_id
  WHERE f.data_value_type_id = '{CRUDE}' AND f.data_value IS NOT NULL AND f.total_population IS NOT NULL GROUP BY ALL),
needs AS (
  SELECT s.geo_id, s.target_id, g.state_abbr, s.people, s.reached,
    greatest(round(s.people * s.target / 100 - s.reached, 6), 0) AS needed
  FROM sums s JOIN geo_areas g ON g.geo_id = s.geo_id)
SELECT *, CAST(row_number() OVER ranked AS INTEGER) AS state_rank,
  sum(needed) OVER (ranked ROWS UNBOUNDED PRECEDING) / nullif(sum(needed) OVER (PARTITION BY state_abbr, target_id), 0) AS cum_share
FROM needs WINDOW ranked AS (PARTITION BY state_abbr, target_id ORDER BY needed DESC, geo_id)"""
