"""Place-level health estimates: ingest, curation and estimate statistics.

``place_measures`` is the large fact table: one estimate per place, measure,
value type and release, delivered with exact repeats, late loads and a later
release that revises some values.  Ingest validates rows and removes
repeats; the curated table keeps, per (place, measure, value type), the row of
the newest release.  Both are single aggregations on the key, for which Spark
sorts rows.  Where whole rows are kept, each place's are brought together first, so
that they are sorted once: sorting input splits before the shuffle too would spill
them to find a few repeats.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from countylens.functions.rounding import exact_mean
from countylens.operators.selection import latest_per_key
from countylens.sources.tables import SCHEMAS, read_table
from countylens.workspace import fresh_dir, read_versioned, replace_table

ESTIMATE_KEY = ("location_id", "measure_id", "data_value_type_id")
CURATED_COLUMNS = (
    "location_id",
    "measure_id",
    "data_value_type_id",
    "release",
    "year",
    "state_abbr",
    "state_desc",
    "location_name",
    "measure",
    "data_value",
    "low_confidence_limit",
    "high_confidence_limit",
    "total_population",
    "loaded_at",
)
CRUDE = "CrdPrv"


def _outside_percent(c: Column) -> Column:
    return (c < 0) | (c > 100)


def invalid_reason() -> Column:
    """Why an estimate row is invalid, or null for a valid row.

    A percent outside 0-100, a confidence limit outside 0-100, a low limit
    above the high limit, or a missing value without a suppression footnote.
    """
    v = F.col("data_value")
    lo, hi = F.col("low_confidence_limit"), F.col("high_confidence_limit")
    return (
        F.when(_outside_percent(v), F.lit("value_out_of_range"))
        .when(_outside_percent(lo) | _outside_percent(hi), F.lit("limit_out_of_range"))
        .when(lo > hi, F.lit("limits_reversed"))
        .when(v.isNull() & F.col("data_value_footnote_symbol").isNull(), F.lit("missing_without_footnote"))
    )


def valid_rows(place_measures: DataFrame) -> DataFrame:
    """Rows that pass validation, as delivered (repeats included)."""
    return place_measures.where(invalid_reason().isNull())


def quarantined_rows(place_measures: DataFrame) -> DataFrame:
    """Rows that fail validation, with the first reason that applies."""
    return place_measures.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())


def _by_place(rows: DataFrame) -> DataFrame:
    """Rows with those of each place in one task."""
    return rows.repartition("location_id")


def ingest_place_measures(place_measures: DataFrame) -> DataFrame:
    """One row per valid estimate and release; exact repeats give one row.

    Columns are copied unchanged (trailing spaces in names kept); suppressed
    estimates stay with a null value.
    """
    rest = [c for c in CURATED_COLUMNS if c not in (*ESTIMATE_KEY, "release")]
    deduped = latest_per_key(_by_place(valid_rows(place_measures)), [*ESTIMATE_KEY, "release"], rest, [])
    return deduped.select(*CURATED_COLUMNS)


def curated_estimates(
    place_measures: DataFrame, columns: Sequence[str] = CURATED_COLUMNS
) -> DataFrame:
    """The curated table: per key, the valid row of the newest release.

    ``columns`` limits what is carried through the shuffle; the key and
    ``release`` are always included.  Equal to merging each release in turn
    into an empty table, since a later release replaces every column.
    """
    payload = [c for c in columns if c not in (*ESTIMATE_KEY, "release")]
    latest = latest_per_key(valid_rows(place_measures), ESTIMATE_KEY, ["release"], payload)
    return latest.select(*ESTIMATE_KEY, "release", *payload)


def merge_estimates(curated: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge valid estimate rows into a curated table; newest release per key wins.

    Idempotent: repeated rows, or merging the same rows again, change nothing.  Rows of a release
    older than the stored one are ignored.
    """
    rows = incoming.select(*CURATED_COLUMNS)
    if curated is not None:
        rows = curated.select(*CURATED_COLUMNS).unionByName(rows)
    rest = [c for c in CURATED_COLUMNS if c not in (*ESTIMATE_KEY, "release")]
    return latest_per_key(_by_place(rows), ESTIMATE_KEY, ["release"], rest).select(*CURATED_COLUMNS)


# ---------------------------------------------------------------------------
# Versioned curated table on shared storage


def upsert_into(spark: SparkSession, table_dir: str, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` into the curated table at ``table_dir`` and return it.

    A failed merge leaves the table as it was, and a repeated one gives the same rows.
    """
    return replace_table(merge_estimates(read_versioned(spark, table_dir), incoming), table_dir)


def write_ingest(place_measures: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write valid deduplicated estimates by release and state, and the quarantine.

    Rows are clustered by the partition columns before the write; adaptive
    execution splits a hot state across tasks and merges small ones.
    """
    clean = ingest_place_measures(place_measures).hint("rebalance", "release", "state_abbr")
    clean.write.mode("overwrite").partitionBy("release", "state_abbr").parquet(clean_path)
    quarantined_rows(place_measures).write.mode("overwrite").parquet(quarantine_path)


# ---------------------------------------------------------------------------
# Estimate statistics


def suppression_rates(place_measures: DataFrame) -> DataFrame:
    """Share of suppressed (null-valued) estimates per state and measure, as delivered."""
    return (
        place_measures.groupBy("state_abbr", "measure_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("data_value").isNull(), 1)).alias("n_suppressed"),
        )
        .withColumn("share", F.col("n_suppressed") / F.col("n_rows"))
    )


def approx_distinct_places(place_measures: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct places per state and measure (HyperLogLog++ sketch)."""
    return place_measures.groupBy("state_abbr", "measure_id").agg(
        F.approx_count_distinct("location_id", rsd).alias("n_places")
    )


def approx_measure_quantiles(place_measures: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of curated crude-prevalence values per state and measure.

    Quantiles come from Spark's mergeable quantile sketch; each is a value of
    the group whose rank is within ``1/accuracy`` of n of the exact rank.
    """
    facts = curated_estimates(
        place_measures, ["state_abbr", "data_value", "data_value_type_id"]
    ).where((F.col("data_value_type_id") == CRUDE) & F.col("data_value").isNotNull())
    q = F.percentile_approx("data_value", [0.25, 0.5, 0.75], accuracy)
    return (
        facts.groupBy("state_abbr", "measure_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "state_abbr",
            "measure_id",
            "n",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
        )
    )


def state_measure_means(place_measures: DataFrame) -> DataFrame:
    """Count, mean, min, max and sample spread per state, measure and value type."""
    facts = curated_estimates(place_measures, ["state_abbr", "data_value"])
    v = F.col("data_value")
    return facts.groupBy("state_abbr", "measure_id", "data_value_type_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(v).alias("n_values"),
        exact_mean(v).alias("mean_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.stddev_samp(v).alias("stddev_value"),
    )


_ROLLUP_LEVELS = {0: "measure", 1: "category", 3: "state", 7: "nation"}


def measure_rollup(place_measures: DataFrame) -> DataFrame:
    """Counts and means of curated crude values at measure, category, state, nation.

    One rollup aggregation; columns outside a level are null and ``level``
    names it.
    """
    facts = curated_estimates(
        place_measures, ["state_abbr", "category", "data_value", "data_value_type_id"]
    ).where(F.col("data_value_type_id") == CRUDE)
    v = F.col("data_value")
    level = None
    gid = F.col("_gid")
    for g, name in _ROLLUP_LEVELS.items():
        level = F.when(gid == g, F.lit(name)) if level is None else level.when(gid == g, F.lit(name))
    return (
        facts.rollup("state_abbr", "category", "measure_id")
        .agg(F.count(v).alias("n_values"), exact_mean(v).alias("mean_value"), F.grouping_id().alias("_gid"))
        .select(level.alias("level"), "state_abbr", "category", "measure_id", "n_values", "mean_value")
    )


def measure_outliers(place_measures: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Curated estimates more than ``threshold`` sample deviations from their state mean.

    Group statistics are aggregated (partial aggregation, tiny result) and
    joined back, so no window has to hold a large state in one partition.
    """
    keys = ["state_abbr", "measure_id", "data_value_type_id"]
    facts = curated_estimates(place_measures, ["state_abbr", "data_value"]).where(
        F.col("data_value").isNotNull()
    )
    stats = facts.groupBy(*keys).agg(
        F.avg("data_value").alias("_mean"), F.stddev_samp("data_value").alias("_sd")
    )
    z = (F.col("data_value") - F.col("_mean")) / F.col("_sd")
    return (
        facts.join(stats.where(F.col("_sd") > 0), keys)
        .select("location_id", "measure_id", "data_value_type_id", "state_abbr", "data_value", z.alias("z"))
        .where(F.abs(F.col("z")) > threshold)
    )


def ci_width_by_measure(place_measures: DataFrame, wide: float = 5.0) -> DataFrame:
    """Confidence-interval widths per state, measure and value type."""
    lo, hi = F.col("low_confidence_limit"), F.col("high_confidence_limit")
    facts = curated_estimates(
        place_measures, ["state_abbr", "low_confidence_limit", "high_confidence_limit"]
    ).where(lo.isNotNull() & hi.isNotNull() & (lo <= hi))
    width = hi - lo
    return facts.groupBy("state_abbr", "measure_id", "data_value_type_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(width).alias("mean_width"),
        F.max(width).alias("max_width"),
        F.count(F.when(width > wide, 1)).alias("n_wide"),
    )


def place_measure_completeness(place_measures: DataFrame) -> DataFrame:
    """Places lacking some (measure, value type) pair present anywhere in the curated table.

    The expected pairs are a catalog dimension (measures times value types),
    computed once as a scalar subquery; each place's present pairs are
    collected per place and subtracted.
    """
    facts = curated_estimates(place_measures, [])
    pair = F.concat_ws("/", "measure_id", "data_value_type_id")
    expected = facts.select(F.sort_array(F.collect_set(pair))).scalar()
    per_place = facts.groupBy("location_id").agg(F.collect_set(pair).alias("_present"))
    missing = F.sort_array(F.array_except(expected, F.col("_present")))
    return (
        per_place.select("location_id", missing.alias("missing"))
        .select("location_id", F.size("missing").cast("bigint").alias("n_missing"), "missing")
        .where(F.col("n_missing") > 0)
    )


def place_name_collisions(place_measures: DataFrame) -> DataFrame:
    """Place names shared by several place ids within one state (exact text)."""
    ids = place_measures.select("state_desc", "location_name", "location_id").distinct()
    return (
        ids.groupBy("state_desc", "location_name")
        .agg(F.count(F.lit(1)).alias("n_places"), F.sort_array(F.collect_list("location_id")).alias("location_ids"))
        .where(F.col("n_places") > 1)
    )


def late_loaded_estimates(place_measures: DataFrame, days: int = 30) -> DataFrame:
    """Distinct estimate rows loaded more than ``days`` after their release first loaded.

    Late rows are chosen before repeats are removed, so only they are held and shuffled.
    """
    rows = place_measures.select(*ESTIMATE_KEY, "release", "loaded_at")
    first = place_measures.groupBy("release").agg(F.min("loaded_at").alias("_first"))
    lag_micros = F.unix_micros("loaded_at") - F.unix_micros("_first")
    return (
        rows.join(F.broadcast(first), "release")  # one row per release
        .where(lag_micros > days * 86_400_000_000)
        .select(
            *ESTIMATE_KEY,
            "release",
            "loaded_at",
            F.floor(lag_micros / F.lit(86_400_000_000)).cast("bigint").alias("lag_days"),
        )
        .distinct()
    )


def release_revisions(place_measures: DataFrame) -> DataFrame:
    """Estimates whose value changed between their first and latest release.

    One aggregation over the delivered rows: repeats carry equal values, and of
    unequal ones within a release the greatest counts.
    """
    ends = [F.max(F.struct(order.alias("order"), "release", "data_value")) for order in (-F.col("release"), F.col("release"))]
    agg = valid_rows(place_measures).groupBy(*ESTIMATE_KEY).agg(ends[0].alias("_f"), ends[1].alias("_l"))
    fv, lv = F.col("_f.data_value"), F.col("_l.data_value")
    return (
        agg.where(F.col("_f.release") < F.col("_l.release"))
        .where(~fv.eqNullSafe(lv))
        .select(
            *ESTIMATE_KEY,
            F.col("_f.release").alias("first_release"),
            F.col("_l.release").alias("last_release"),
            fv.alias("first_value"),
            lv.alias("last_value"),
            (lv - fv).alias("change"),
        )
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "place_measures")


def ingest_place_measures_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and deduplicate estimates; write clean rows and the quarantine."""
    out = out_dir or fresh_dir(spark, "ingest_place_measures")
    clean = os.path.join(out, "clean")
    write_ingest(_facts(spark, data_dir), clean, os.path.join(out, "quarantine"))
    fields = {field.name: field for field in SCHEMAS["place_measures"].fields}
    return spark.read.schema(StructType([fields[name] for name in CURATED_COLUMNS])).parquet(clean).select(*CURATED_COLUMNS)


def upsert_place_measures_job(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every release into the curated table (newest release per key wins)."""
    target = table_dir or fresh_dir(spark, "curated_estimates")
    return upsert_into(spark, target, valid_rows(_facts(spark, data_dir)))


def suppression_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return suppression_rates(_facts(spark, data_dir))


def approx_distinct_places_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_places(_facts(spark, data_dir))


def approx_measure_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_measure_quantiles(_facts(spark, data_dir))


def state_measure_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_measure_means(_facts(spark, data_dir))


def measure_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure_rollup(_facts(spark, data_dir))


def measure_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure_outliers(_facts(spark, data_dir))


def ci_width_by_measure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ci_width_by_measure(_facts(spark, data_dir))


def place_measure_completeness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return place_measure_completeness(_facts(spark, data_dir))


def place_name_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return place_name_collisions(_facts(spark, data_dir))


def late_loaded_estimates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_loaded_estimates(_facts(spark, data_dir))


def release_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_revisions(_facts(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables)

_VALID_SQL = """NOT coalesce(data_value < 0 OR data_value > 100, FALSE)
  AND NOT coalesce(low_confidence_limit < 0 OR low_confidence_limit > 100
                   OR high_confidence_limit < 0 OR high_confidence_limit > 100, FALSE)
  AND NOT coalesce(low_confidence_limit > high_confidence_limit, FALSE)
  AND NOT (data_value IS NULL AND data_value_footnote_symbol IS NULL)"""

_REST = [c for c in CURATED_COLUMNS if c not in (*ESTIMATE_KEY, "release")]
_REST_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in _REST)
_KEY_SQL = ", ".join(ESTIMATE_KEY)
_COLUMNS_SQL = ", ".join(CURATED_COLUMNS)

INGEST_PLACE_MEASURES_SQL = f"""SELECT {_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_KEY_SQL}, release ORDER BY {_REST_DESC}) AS k
  FROM place_measures WHERE {_VALID_SQL}) WHERE k = 1"""

CURATED_SQL = f"""SELECT {_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_KEY_SQL} ORDER BY release DESC, {_REST_DESC}) AS k
  FROM place_measures WHERE {_VALID_SQL}) WHERE k = 1"""

UPSERT_PLACE_MEASURES_SQL = CURATED_SQL

SUPPRESSION_RATES_SQL = """SELECT state_abbr, measure_id, count(*) AS n_rows,
  count(*) FILTER (WHERE data_value IS NULL) AS n_suppressed,
  (count(*) FILTER (WHERE data_value IS NULL))::DOUBLE / count(*) AS share
FROM place_measures GROUP BY state_abbr, measure_id"""

STATE_MEASURE_MEANS_SQL = f"""SELECT state_abbr, measure_id, data_value_type_id, count(*) AS n_rows,
  count(data_value) AS n_values,
  CASE WHEN count(data_value) > 0 THEN sum(data_value::DECIMAL(38,6))::DOUBLE / count(data_value) END AS mean_value,
  min(data_value) AS min_value, max(data_value) AS max_value, stddev_samp(data_value) AS stddev_value
FROM ({CURATED_SQL}) GROUP BY state_abbr, measure_id, data_value_type_id"""

CI_WIDTH_BY_MEASURE_SQL = f"""SELECT state_abbr, measure_id, data_value_type_id, count(*) AS n,
  avg(high_confidence_limit - low_confidence_limit) AS mean_width,
  max(high_confidence_limit - low_confidence_limit) AS max_width,
  count(*) FILTER (WHERE high_confidence_limit - low_confidence_limit > 5) AS n_wide
FROM ({CURATED_SQL})
WHERE low_confidence_limit IS NOT NULL AND high_confidence_limit IS NOT NULL
  AND low_confidence_limit <= high_confidence_limit
GROUP BY state_abbr, measure_id, data_value_type_id"""

MEASURE_ROLLUP_SQL = f"""WITH facts AS (
  SELECT c.state_abbr, p.category, c.measure_id, c.data_value
  FROM ({CURATED_SQL}) c
  JOIN (SELECT location_id, measure_id, data_value_type_id, release, max(category) AS category
        FROM place_measures GROUP BY ALL) p
    USING (location_id, measure_id, data_value_type_id, release)
  WHERE c.data_value_type_id = '{CRUDE}')
SELECT CASE GROUPING(state_abbr, category, measure_id) WHEN 0 THEN 'measure' WHEN 1 THEN 'category'
         WHEN 3 THEN 'state' ELSE 'nation' END AS level,
  state_abbr, category, measure_id, count(data_value) AS n_values,
  CASE WHEN count(data_value) > 0 THEN sum(data_value::DECIMAL(38,6))::DOUBLE / count(data_value) END AS mean_value
FROM facts GROUP BY ROLLUP (state_abbr, category, measure_id)"""

PLACE_NAME_COLLISIONS_SQL = """SELECT state_desc, location_name, count(*) AS n_places,
  list_sort(list(location_id)) AS location_ids
FROM (SELECT DISTINCT state_desc, location_name, location_id FROM place_measures)
GROUP BY state_desc, location_name HAVING count(*) > 1"""

LATE_LOADED_ESTIMATES_SQL = """WITH rows AS (
  SELECT DISTINCT location_id, measure_id, data_value_type_id, release, loaded_at FROM place_measures),
firsts AS (SELECT release, min(loaded_at) AS first_load FROM place_measures GROUP BY release)
SELECT location_id, measure_id, data_value_type_id, r.release, loaded_at,
  floor((epoch_us(loaded_at) - epoch_us(first_load)) / 86400000000)::BIGINT AS lag_days
FROM rows r JOIN firsts f ON f.release = r.release
WHERE loaded_at > first_load + INTERVAL 30 DAY"""

RELEASE_REVISIONS_SQL = f"""WITH rows AS ({INGEST_PLACE_MEASURES_SQL}),
ends AS (
  SELECT {_KEY_SQL}, min(release) AS first_release, max(release) AS last_release
  FROM rows GROUP BY {_KEY_SQL} HAVING min(release) < max(release))
SELECT e.location_id, e.measure_id, e.data_value_type_id, first_release, last_release,
  f.data_value AS first_value, l.data_value AS last_value, l.data_value - f.data_value AS change
FROM ends e
JOIN rows f ON f.location_id = e.location_id AND f.measure_id = e.measure_id
  AND f.data_value_type_id = e.data_value_type_id AND f.release = e.first_release
JOIN rows l ON l.location_id = e.location_id AND l.measure_id = e.measure_id
  AND l.data_value_type_id = e.data_value_type_id AND l.release = e.last_release
WHERE f.data_value IS DISTINCT FROM l.data_value"""

PLACE_MEASURE_COMPLETENESS_SQL = f"""WITH facts AS ({CURATED_SQL}),
pairs AS (SELECT list_sort(list(DISTINCT measure_id || '/' || data_value_type_id)) AS expected FROM facts),
present AS (SELECT location_id, list(DISTINCT measure_id || '/' || data_value_type_id) AS have
            FROM facts GROUP BY location_id)
SELECT location_id, len(missing)::BIGINT AS n_missing, missing FROM (
  SELECT location_id, list_sort(list_filter(expected, lambda x: NOT list_contains(have, x))) AS missing
  FROM present, pairs) WHERE len(missing) > 0"""

MEASURE_OUTLIERS_SQL = f"""WITH facts AS (SELECT * FROM ({CURATED_SQL}) WHERE data_value IS NOT NULL),
stats AS (
  SELECT state_abbr, measure_id, data_value_type_id, avg(data_value) AS m, stddev_samp(data_value) AS sd
  FROM facts GROUP BY state_abbr, measure_id, data_value_type_id)
SELECT f.location_id, f.measure_id, f.data_value_type_id, f.state_abbr, f.data_value,
  (f.data_value - s.m) / s.sd AS z
FROM facts f JOIN stats s USING (state_abbr, measure_id, data_value_type_id)
WHERE s.sd > 0 AND abs((f.data_value - s.m) / s.sd) > 3"""
