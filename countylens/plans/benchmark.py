"""Benchmark comparison: local, state and national means beside policy targets.

For every area and tracked measure the comparison sets the mean over the
area's listed places, its state and the nation beside the measure's target,
then appends the area's hand-entered rows.

The facts are pre-aggregated once per (state, place name, measure) with an
exact decimal sum and that small aggregate is checkpointed; the state and
national means roll up from it and the local mean joins it to the area's
place names, so each fact row is read once whatever the number of areas.
The finished comparison (a few rows per area) is checkpointed as well, since
the scorecard jobs read it in several branches.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countylens.functions.rounding import SUM_TYPE, exact_sum, half_up_mean, half_up_mean_sql, is_exact, other_sum
from countylens.operators.selection import latest_per_key
from countylens.plans.estimates import CRUDE, CURATED_COLUMNS, CURATED_SQL, curated_estimates, valid_rows
from countylens.sources.csv import scan_csv, sink_csv_folders
from countylens.sources.small_files import packed_files
from countylens.sources.tables import BOOLEAN, DOUBLE, LONG, STRING, columns, read_table
from countylens.workspace import fresh_dir, materialize

COMPARISON_COLUMNS = (
    "geo_id",
    "row_no",
    "disparity",
    "measure",
    "local_avg",
    "state_avg",
    "national_avg",
    "target",
    "is_manual",
)
VALUE_COLUMNS = ("local_avg", "state_avg", "national_avg", "target")


def _sums(prefix: str) -> list[Column]:
    return [F.sum(f"_{part}").alias(f"{prefix}_{part}") for part in "sxn"]


def _scoped_means(local: DataFrame, state: DataFrame, nation: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Join local, state and national sums per measure, and take their means.

    ``per`` names further columns to keep apart, such as the release.
    """
    return (
        local.join(state, [*per, "state_desc", "measure"], "left")
        .join(nation, [*per, "measure"], "left")
        .select(
            "geo_id",
            *per,
            "measure",
            half_up_mean("lo_s", "lo_n", other="lo_x").alias("local_avg"),
            half_up_mean("st_s", "st_n", other="st_x").alias("state_avg"),
            half_up_mean("na_s", "na_n", other="na_x").alias("national_avg"),
        )
    )


def _comparison_means(place_agg: DataFrame, local: DataFrame) -> DataFrame:
    """Means of ``local`` sums beside those of their state and the nation."""
    state = place_agg.groupBy("state_desc", "measure").agg(*_sums("st"))
    return _scoped_means(local, state, place_agg.groupBy("measure").agg(*_sums("na")))


def _computed_only(name: str) -> Column:
    """Sort key that orders computed rows by ``name`` and leaves manual rows tied."""
    return F.when(~F.col("is_manual"), F.col(name))


def _with_manual(computed: DataFrame, measure_targets: DataFrame, manual_measures: DataFrame) -> DataFrame:
    """Attach targets, append manual rows and number each area's rows."""
    targets = measure_targets.select("disparity", "measure", "target")
    rows = computed.join(targets, "measure").select(
        "geo_id",
        "disparity",
        "measure",
        *VALUE_COLUMNS,
        F.lit(False).alias("is_manual"),
        F.lit(None).cast("timestamp").alias("entered_at"),
        F.lit(None).cast("bigint").alias("entry_id"),
    )
    manual = manual_measures.select(
        "geo_id",
        "disparity",
        "measure",
        *VALUE_COLUMNS,
        F.lit(True).alias("is_manual"),
        "entered_at",
        "entry_id",
    )
    order = Window.partitionBy("geo_id").orderBy(
        "is_manual", _computed_only("disparity"), _computed_only("measure"), "entered_at", "entry_id"
    )
    numbered = rows.unionByName(manual).select(
        "geo_id",
        F.row_number().over(order).cast("bigint").alias("row_no"),
        "disparity",
        "measure",
        *VALUE_COLUMNS,
        "is_manual",
    )
    return materialize(numbered)


def benchmark_comparison(
    place_measures: DataFrame,
    area_places: DataFrame,
    geo_areas: DataFrame,
    measure_targets: DataFrame,
    manual_measures: DataFrame,
) -> DataFrame:
    """Per area and tracked measure: local, state and national mean beside the target.

    Local rows are facts of the area's state whose place name is one the area
    lists; state rows are facts of that state; national rows are all facts.
    Every delivered row counts, whatever its release or value type.  Means
    skip nulls and round half up to one decimal.  A measure with no local rows
    is left out for that area; one whose local values are all null stays with
    a null mean.  The area's hand-entered rows follow, unchanged.
    """
    tracked = measure_targets.select("measure").distinct()
    facts = place_measures.select("state_desc", "location_name", "measure", "data_value").join(
        tracked, "measure", "left_semi"
    )
    place_agg = materialize(
        facts.groupBy("state_desc", "location_name", "measure").agg(
            exact_sum("data_value").alias("_s"), other_sum("data_value").alias("_x"), F.count("data_value").alias("_n")
        )
    )
    names = (
        area_places.select("geo_id", F.col("place_name").alias("location_name"))
        .distinct()
        .join(geo_areas.select("geo_id", "state_desc"), "geo_id")
    )
    local = (
        names.join(place_agg, ["state_desc", "location_name"])
        .groupBy("geo_id", "state_desc", "measure")
        .agg(*_sums("lo"))
    )
    computed = _comparison_means(place_agg, local)
    return _with_manual(computed, measure_targets, manual_measures)


def benchmark_comparison_latest(
    place_measures: DataFrame,
    area_places: DataFrame,
    geo_areas: DataFrame,
    measure_targets: DataFrame,
    manual_measures: DataFrame,
) -> DataFrame:
    """The comparison over curated crude-prevalence estimates, places matched by id."""
    tracked = measure_targets.select("measure").distinct()
    facts = (
        curated_estimates(place_measures, ["state_desc", "measure", "data_value", "data_value_type_id"])
        .where(F.col("data_value_type_id") == CRUDE)
        .join(tracked, "measure", "left_semi")
    )
    place_agg = materialize(
        facts.groupBy("location_id", "state_desc", "measure").agg(
            exact_sum("data_value").alias("_s"), other_sum("data_value").alias("_x"), F.count("data_value").alias("_n")
        )
    )
    listed = area_places.select("geo_id", "location_id").distinct()
    local = (
        listed.join(place_agg.drop("state_desc"), "location_id")
        .groupBy("geo_id", "measure")
        .agg(*_sums("lo"))
        .join(geo_areas.select("geo_id", "state_desc"), "geo_id")
    )
    computed = _comparison_means(place_agg, local)
    return _with_manual(computed, measure_targets, manual_measures)


def _changes(delivered: DataFrame) -> DataFrame:
    """What each release adds to and takes from the sums of places, as ``_s, _n, _rows, _x``.

    A delivered estimate is added at its own release and taken away at ``_until``,
    the next one that delivers it again.  ``_x`` is no change but the whole value, for
    every release it stands in: subtracting a double such as ``1e40`` would not
    give back what was there before it.
    """
    value, exact = F.col("data_value"), F.coalesce(is_exact("data_value"), F.lit(True))
    number = F.when(exact, F.coalesce(value.try_cast(SUM_TYPE), F.lit(0).cast(SUM_TYPE))).otherwise(F.lit(0).cast(SUM_TYPE))
    counted = value.isNotNull().cast("long")

    def event(release: Column, sign: int) -> Column:
        return F.struct(
            release.alias("release"), (number * sign).cast(SUM_TYPE).alias("_s"), (counted * sign).alias("_n"),
            F.lit(sign).cast("long").alias("_rows"), F.lit(None).cast("double").alias("_x"))

    def standing(release: Column) -> Column:
        return F.struct(
            release.alias("release"), F.lit(0).cast(SUM_TYPE).alias("_s"), F.lit(0).cast("long").alias("_n"),
            F.lit(0).cast("long").alias("_rows"), value.alias("_x"))

    stands = lambda r: (r >= F.col("release")) & (F.col("_until").isNull() | (r < F.col("_until")))
    events = F.concat(
        F.array(event(F.col("release"), 1)),
        F.when(F.col("_until").isNotNull(), F.array(event(F.col("_until"), -1))).otherwise(F.array()),
        F.when(~exact, F.transform(F.filter("_releases", stands), standing)).otherwise(F.array()),
    )
    return delivered.select("location_id", "state_desc", "measure", F.inline(events))


def _running_sums(changes: DataFrame, keys: Sequence[str], releases: Column, prefix: str) -> DataFrame:
    """Sums of the estimates that stand after every release, from the changes each release brings."""
    so_far = Window.partitionBy(*keys).orderBy("release")
    total = lambda name: F.sum(name).over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        changes.groupBy(*keys, "release").agg(*(F.sum(name).alias(name) for name in ("_s", "_n", "_rows", "_x")))
        .select(*keys, F.col("release").alias("_from"), F.lead("release").over(so_far).alias("_until"),
                total("_s").alias(f"{prefix}_s"), total("_n").alias(f"{prefix}_n"), F.col("_x").alias(f"{prefix}_x"),
                total("_rows").alias("_rows"), releases.alias("_releases"))
        .where("_rows > 0")
        .withColumn("release", F.explode(F.expr("filter(_releases, r -> r >= _from AND (_until IS NULL OR r < _until))")))
        .drop("_from", "_until", "_rows", "_releases")
    )


def benchmark_trend(
    place_measures: DataFrame, area_places: DataFrame, geo_areas: DataFrame, measure_targets: DataFrame
) -> DataFrame:
    """Each area's comparison as it stood after every release, and how it moved.

    An estimate holds from the release that delivers it until the next one that
    delivers it again.  It is counted once where it comes and once where it
    goes, not in every release between: the sums of areas, states and the nation
    run over these changes, so the work follows what the releases deliver.
    """
    tracked = measure_targets.select("measure").distinct()
    key = ["location_id", "measure_id", "data_value_type_id"]
    releases = place_measures.select(F.array_sort(F.collect_set("release"))).scalar()
    delivered = latest_per_key(
        valid_rows(place_measures).where(F.col("data_value_type_id") == CRUDE), [*key, "release"], [],
        [c for c in CURATED_COLUMNS if c not in (*key, "release")],
    ).select(*key, "release", "state_desc", "measure", "data_value", releases.alias("_releases"))
    # A later delivery may name another measure text, so the next one is found before measures are chosen.
    following = F.lead("release").over(Window.partitionBy(*key).orderBy("release"))
    changes = materialize(
        _changes(delivered.withColumn("_until", following).join(tracked, "measure", "left_semi"))
        .groupBy("location_id", "state_desc", "measure", "release")
        .agg(*(F.sum(name).alias(name) for name in ("_s", "_n", "_rows", "_x")))
    )
    listed = (
        area_places.select("geo_id", "location_id").distinct()
        .join(geo_areas.select("geo_id", "state_desc"), "geo_id")
        .join(changes.drop("state_desc"), "location_id")
    )
    rows = _scoped_means(
        _running_sums(listed, ["geo_id", "state_desc", "measure"], releases, "lo"),
        _running_sums(changes, ["state_desc", "measure"], releases, "st"),
        _running_sums(changes, ["measure"], releases, "na"),
        ["release"],
    ).join(measure_targets, "measure")
    earlier = F.lag("local_avg").over(Window.partitionBy("geo_id", "target_id").orderBy("release"))
    return rows.select(
        "geo_id", "target_id", "release", "disparity", "measure", *VALUE_COLUMNS,
        F.round(F.col("local_avg") - F.col("state_avg"), 1).alias("gap_to_state"),
        F.round(F.col("local_avg") - earlier, 1).alias("change"),
    )


def manual_latest_entries(manual_measures: DataFrame) -> DataFrame:
    """Latest hand-entered row per (area, disparity, measure), with the entry count."""
    latest = F.max(F.struct("entered_at", "entry_id", *VALUE_COLUMNS))
    return manual_measures.groupBy("geo_id", "disparity", "measure").agg(
        latest.alias("_l"), F.count(F.lit(1)).alias("n_entries")
    ).select(
        "geo_id",
        "disparity",
        "measure",
        F.col("_l.entry_id").alias("entry_id"),
        *[F.col(f"_l.{c}").alias(c) for c in VALUE_COLUMNS],
        "n_entries",
    )


def category_choices(comparison: DataFrame) -> DataFrame:
    """``All`` then each disparity of an area's comparison, by first appearance."""
    firsts = comparison.groupBy("geo_id", "disparity").agg(F.min("row_no").alias("_first"))
    ranked = firsts.select(
        "geo_id",
        F.row_number().over(Window.partitionBy("geo_id").orderBy("_first")).cast("int").alias("rank"),
        F.col("disparity").alias("choice"),
    )
    everything = comparison.select("geo_id").distinct().select(
        "geo_id", F.lit(0).alias("rank"), F.lit("All").alias("choice")
    )
    return everything.unionByName(ranked)


def benchmark_state_summary(comparison: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """Per state and tracked measure: areas above the state mean and at or below target."""
    rows = comparison.where(~F.col("is_manual")).join(geo_areas.select("geo_id", "state_abbr"), "geo_id")
    local = F.col("local_avg")
    return rows.groupBy("state_abbr", "disparity", "measure").agg(
        F.count(F.lit(1)).alias("n_areas"),
        F.count(F.when(local > F.col("state_avg"), 1)).alias("n_above"),
        F.count(F.when(local <= F.col("target"), 1)).alias("n_at_or_below_target"),
    )


_EDGE_SPACE = r"^\s+|\s+$"


def _normal(c: Column) -> Column:
    """Measure text trimmed of white space at both ends and lower-cased."""
    return F.lower(F.regexp_replace(c, _EDGE_SPACE, ""))


def measure_catalog_check(
    measure_targets: DataFrame, place_measures: DataFrame, fail_on_missing: bool = False
) -> DataFrame:
    """Target catalog entries matching no estimate exactly, with near matches.

    With ``fail_on_missing`` the job raises when any target is not matched.
    """
    measures = place_measures.groupBy("measure").agg(F.count(F.lit(1)).alias("_rows"))
    near = measures.select(F.col("measure").alias("_near"), _normal(F.col("measure")).alias("_norm"))
    checked = (
        measure_targets.join(measures, "measure", "left")
        .withColumn("exact_rows", F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint"))
        .join(near, _normal(F.col("measure")) == F.col("_norm"), "left")
        .groupBy("target_id", "disparity", "measure", "exact_rows")
        .agg(F.min("_near").alias("_near"))
        .select(
            "target_id",
            "disparity",
            "measure",
            "exact_rows",
            F.when(F.col("exact_rows") == 0, F.col("_near")).alias("near_measure"),
            (F.col("exact_rows") > 0).alias("ok"),
        )
    )
    if fail_on_missing and checked.where(~F.col("ok")).limit(1).count() > 0:
        raise ValueError("some tracked measures match no estimate exactly")
    return checked


COMPARISON_CSV_SCHEMA = columns(
    ("row_no", LONG),
    ("disparity", STRING),
    ("measure", STRING),
    ("local_avg", DOUBLE),
    ("state_avg", DOUBLE),
    ("national_avg", DOUBLE),
    ("target", DOUBLE),
    ("is_manual", BOOLEAN),
    ("geo_id", LONG),
)


def write_comparison_csv(comparison: DataFrame, path: str) -> None:
    """Write one headed CSV folder per area (``geo_id=<id>``), ``NA`` for missing.

    An area has a bounded number of rows (tracked measures plus its
    hand-entered rows), so its file is put together in one row.
    """
    sink_csv_folders(comparison, path, "geo_id", order_by=["row_no"])


def read_comparison_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the per-area CSV folders back into the comparison layout."""
    with packed_files(spark):  # folders are listed here
        return scan_csv(spark, path, COMPARISON_CSV_SCHEMA).select(*COMPARISON_COLUMNS)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables

BENCHMARK_TABLES = ("place_measures", "area_places", "geo_areas", "measure_targets", "manual_measures")


def comparison_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """The five tables the comparison reads, from a folder of tables."""
    return [read_table(spark, data_dir, t) for t in BENCHMARK_TABLES]


def benchmark_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return benchmark_comparison(*comparison_inputs(spark, data_dir))


def benchmark_comparison_report_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the comparison table and one CSV per area; return the table."""
    out = out_dir or fresh_dir(spark, "benchmark_comparison")
    table = os.path.join(out, "comparison")
    benchmark_comparison(*comparison_inputs(spark, data_dir)).write.mode("overwrite").parquet(table)
    written = spark.read.parquet(table)
    write_comparison_csv(written, os.path.join(out, "comparison_csv"))
    return written


def benchmark_comparison_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return benchmark_comparison_latest(*comparison_inputs(spark, data_dir))


def comparison_csv_export_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each area's comparison as CSV and return the rows read back."""
    out = out_dir or fresh_dir(spark, "comparison_csv")
    write_comparison_csv(benchmark_comparison(*comparison_inputs(spark, data_dir)), out)
    return read_comparison_csv(spark, out)


def benchmark_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return benchmark_trend(*comparison_inputs(spark, data_dir)[:4])


def manual_latest_entries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return manual_latest_entries(read_table(spark, data_dir, "manual_measures"))


def category_choices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_choices(benchmark_comparison(*comparison_inputs(spark, data_dir)))


def benchmark_state_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = comparison_inputs(spark, data_dir)
    return benchmark_state_summary(benchmark_comparison(*inputs), inputs[2])


def measure_catalog_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure_catalog_check(
        read_table(spark, data_dir, "measure_targets"), read_table(spark, data_dir, "place_measures")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables)

_ORDERED_ROWS_SQL = """
SELECT geo_id,
       row_number() OVER (PARTITION BY geo_id ORDER BY is_manual,
         CASE WHEN NOT is_manual THEN disparity END NULLS FIRST,
         CASE WHEN NOT is_manual THEN measure END NULLS FIRST,
         entered_at NULLS FIRST, entry_id NULLS FIRST) AS row_no,
       disparity, measure, local_avg, state_avg, national_avg, target, is_manual
FROM (SELECT * FROM computed UNION ALL
      SELECT geo_id, disparity, measure, local_avg, state_avg, national_avg, target,
             TRUE AS is_manual, entered_at, entry_id FROM manual_measures)"""


def _means_sql(local_from: str, facts: str) -> str:
    return f"""WITH facts AS ({facts}),
local AS ({local_from}),
st AS (SELECT state_desc, measure, sum(data_value::DECIMAL(38,6)) AS s, count(data_value) AS n
       FROM facts GROUP BY state_desc, measure),
na AS (SELECT measure, sum(data_value::DECIMAL(38,6)) AS s, count(data_value) AS n
       FROM facts GROUP BY measure),
computed AS (
  SELECT l.geo_id, t.disparity, l.measure,
         {half_up_mean_sql('l.s', 'l.n')} AS local_avg,
         {half_up_mean_sql('st.s', 'st.n')} AS state_avg,
         {half_up_mean_sql('na.s', 'na.n')} AS national_avg,
         t.target, FALSE AS is_manual, NULL::TIMESTAMP AS entered_at, NULL::BIGINT AS entry_id
  FROM local l
  LEFT JOIN st ON st.state_desc = l.state_desc AND st.measure = l.measure
  LEFT JOIN na ON na.measure = l.measure
  JOIN measure_targets t ON t.measure = l.measure)
{_ORDERED_ROWS_SQL}"""


BENCHMARK_COMPARISON_SQL = _means_sql(
    """SELECT n.geo_id, n.state_desc, f.measure, sum(f.data_value::DECIMAL(38,6)) AS s, count(f.data_value) AS n
       FROM (SELECT DISTINCT ap.geo_id, ap.place_name, g.state_desc
             FROM area_places ap JOIN geo_areas g ON g.geo_id = ap.geo_id) n
       JOIN facts f ON f.state_desc = n.state_desc AND f.location_name = n.place_name
       GROUP BY n.geo_id, n.state_desc, f.measure""",
    """SELECT state_desc, location_name, measure, data_value FROM place_measures
       WHERE measure IN (SELECT measure FROM measure_targets)""",
)

BENCHMARK_COMPARISON_LATEST_SQL = _means_sql(
    """SELECT l.geo_id, g.state_desc, l.measure, l.s, l.n FROM (
         SELECT a.geo_id, f.measure, sum(f.data_value::DECIMAL(38,6)) AS s, count(f.data_value) AS n
         FROM (SELECT DISTINCT geo_id, location_id FROM area_places) a
         JOIN facts f ON f.location_id = a.location_id
         GROUP BY a.geo_id, f.measure) l
       JOIN geo_areas g ON g.geo_id = l.geo_id""",
    f"""SELECT c.location_id, c.state_desc, c.measure, c.data_value FROM ({CURATED_SQL}) c
       WHERE c.data_value_type_id = '{CRUDE}' AND c.measure IN (SELECT measure FROM measure_targets)""",
)

MANUAL_LATEST_ENTRIES_SQL = """SELECT geo_id, disparity, measure, entry_id, local_avg, state_avg, national_avg, target,
  n_entries FROM (
  SELECT *, count(*) OVER (PARTITION BY geo_id, disparity, measure) AS n_entries,
    row_number() OVER (PARTITION BY geo_id, disparity, measure ORDER BY entered_at DESC, entry_id DESC,
      local_avg DESC NULLS LAST, state_avg DESC NULLS LAST, national_avg DESC NULLS LAST,
      target DESC NULLS LAST) AS k
  FROM manual_measures) WHERE k = 1"""

CATEGORY_CHOICES_SQL = f"""WITH comparison AS ({BENCHMARK_COMPARISON_SQL})
SELECT DISTINCT geo_id, 0 AS rank, 'All' AS choice FROM comparison
UNION ALL
SELECT geo_id, CAST(row_number() OVER (PARTITION BY geo_id ORDER BY first_row) AS INTEGER) AS rank,
  disparity AS choice
FROM (SELECT geo_id, disparity, min(row_no) AS first_row FROM comparison GROUP BY geo_id, disparity)"""

BENCHMARK_STATE_SUMMARY_SQL = f"""WITH comparison AS ({BENCHMARK_COMPARISON_SQL})
SELECT g.state_abbr, c.disparity, c.measure, count(*) AS n_areas,
  count(*) FILTER (WHERE c.local_avg > c.state_avg) AS n_above,
  count(*) FILTER (WHERE c.local_avg <= c.target) AS n_at_or_below_target
FROM comparison c JOIN geo_areas g ON g.geo_id = c.geo_id
WHERE NOT c.is_manual GROUP BY g.state_abbr, c.disparity, c.measure"""
