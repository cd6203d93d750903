"""Analytics on the area age profile: chart series, weighted rates, state models.

Everything here starts from the age profile (or the band rows behind it) and
is one aggregation or projection more: chart points with hover text, state
rollups, Pearson correlations and a per-age-group least-squares fit computed
from distributed sums, so no group is ever collected to one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.functions.rounding import exact_mean, shortest_decimal_text
from countylens.operators.selection import level_rank
from countylens.plans import presets as P
from countylens.plans.reports import AGE_PROFILE_SQL, CURRENT_SQL, age_profile, band_rows, export_lines, fold_sql
from countylens.sources.tables import read_table

SERIES = (("Private Insurance", "private"), ("Public Insurance", "public"), ("Uninsured", "uninsured"))


def _digits(count: Column) -> Column:
    return F.coalesce(count.cast("bigint").cast("string"), F.lit("NA"))


def poverty_rate_series(profile: DataFrame) -> DataFrame:
    """Chart points of poverty rate by age group, for groups that have a rate."""
    y = F.col("poverty_percent")
    hover = F.concat(
        F.lit("Poverty Rate: "),
        shortest_decimal_text(y),
        F.lit(" %\nCount (individuals): "),
        _digits(F.col("poverty_count")),
    )
    return profile.where(y.isNotNull() & F.col("age_group").isin(list(P.AGE_GROUPS))).select(
        "geo_id",
        F.col("age_group").alias("x"),
        level_rank(F.col("age_group"), P.AGE_GROUPS).alias("x_rank"),
        y.alias("y"),
        hover.alias("hover"),
    )


def coverage_series(profile: DataFrame, visible: Sequence[str] | None = None) -> DataFrame:
    """Private, public and uninsured percents by age group in long form, with hover text.

    Missing rates are kept.  ``visible`` keeps only the named series (the
    chart's legend toggle).
    """
    points = F.array(
        *[
            F.struct(
                F.lit(label).alias("series"),
                F.col(f"{name}_percent").alias("y"),
                F.col(f"{name}_count").cast("bigint").alias("count"),
            )
            for label, name in SERIES
        ]
    )
    long = profile.select(
        "geo_id",
        F.col("age_group").alias("x"),
        level_rank(F.col("age_group"), P.AGE_GROUPS).alias("x_rank"),
        F.inline(points),
    )
    if visible is not None:
        long = long.where(F.col("series").isin(list(visible)))
    hover = F.concat(
        F.col("series"),
        F.lit(": "),
        F.coalesce(shortest_decimal_text(F.col("y")), F.lit("NA")),
        F.lit(" %<br>Count: "),
        _digits(F.col("count")),
    )
    return long.withColumn("hover", hover)


def weighted_coverage_rates(report_files: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Population-weighted cover and uninsured rates beside the unweighted band means.

    ``weighted_percent`` is ``100 * sum(count) / sum(total)`` over the bands
    where both parse; ``mean_percent`` is the profile's unweighted mean.
    """
    codes = (P.PRIVATE, P.PUBLIC, P.UNINSURED)
    bands = band_rows(export_lines(report_files, report_lines, tables=codes), tables=codes)
    both = F.col("count").isNotNull() & F.col("total").isNotNull()
    folded = bands.groupBy("geo_id", "age_group", "table_code").agg(
        F.sum(F.when(both, F.col("count"))).alias("_c"),
        F.sum(F.when(both, F.col("total"))).alias("_t"),
        exact_mean("percent").alias("mean_percent"),
    )
    source = None
    for code in codes:
        cond = F.col("table_code") == code
        name = F.lit(P.SOURCE_NAMES[code])
        source = F.when(cond, name) if source is None else source.when(cond, name)
    return folded.select(
        "geo_id",
        "age_group",
        source.alias("source"),
        F.when(F.col("_t") != 0, F.lit(100.0) * F.col("_c") / F.col("_t")).alias("weighted_percent"),
        "mean_percent",
    )


def state_age_rollup(profile: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """State totals of people, poor, covered and uninsured per age group."""
    rows = profile.join(geo_areas.select("geo_id", "state_abbr"), "geo_id")
    both = F.col("poverty_count").isNotNull() & F.col("total_pop").isNotNull()
    counts = ("poverty_count", "private_count", "public_count", "uninsured_count")
    return rows.groupBy("state_abbr", "age_group").agg(
        F.count(F.lit(1)).alias("n_areas"),
        F.sum("total_pop").alias("total_pop"),
        *[F.sum(c).alias(c) for c in counts],
        F.try_divide(
            F.lit(100.0) * F.sum(F.when(both, F.col("poverty_count"))),
            F.sum(F.when(both, F.col("total_pop"))).cast("double"),
        ).alias("poverty_rate"),
    )


def poverty_uninsured_correlation(profile: DataFrame, geo_areas: DataFrame, min_areas: int = 3) -> DataFrame:
    """Per state and age group: Pearson correlation of poverty rate with uninsured rate."""
    x, y = F.col("poverty_percent"), F.col("uninsured_percent")
    rows = profile.where(x.isNotNull() & y.isNotNull()).join(geo_areas.select("geo_id", "state_abbr"), "geo_id")
    stats = rows.groupBy("state_abbr", "age_group").agg(
        F.count(F.lit(1)).alias("n_areas"),
        F.covar_pop(x, y).alias("_cxy"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
    )
    defined = (F.col("n_areas") >= min_areas) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    r = F.try_divide(F.col("_cxy"), F.sqrt(F.col("_vx") * F.col("_vy")))
    return stats.select("state_abbr", "age_group", "n_areas", F.when(defined, r).alias("r"))


def predict_uninsured_rate(profile: DataFrame, min_rows: int = 4, tolerance: float = 1e-10) -> DataFrame:
    """Per age group, least squares of uninsured percent on poverty and private percents.

    The fit is solved from population (co)variances, all computed in one
    distributed aggregation: ``b = Sxx^-1 Sxy`` and the intercept from the
    means.  Groups with fewer than ``min_rows`` rows or a design whose two
    predictors are (nearly) collinear or constant are left out.
    """
    y, x1, x2 = F.col("uninsured_percent"), F.col("poverty_percent"), F.col("private_percent")
    rows = profile.where(y.isNotNull() & x1.isNotNull() & x2.isNotNull())
    s = rows.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(y).alias("my"),
        F.avg(x1).alias("m1"),
        F.avg(x2).alias("m2"),
        F.var_pop(x1).alias("v11"),
        F.var_pop(x2).alias("v22"),
        F.covar_pop(x1, x2).alias("v12"),
        F.covar_pop(x1, y).alias("c1"),
        F.covar_pop(x2, y).alias("c2"),
        F.var_pop(y).alias("vy"),
    )
    det = F.col("v11") * F.col("v22") - F.col("v12") * F.col("v12")
    b1 = F.try_divide(F.col("c1") * F.col("v22") - F.col("c2") * F.col("v12"), det)
    b2 = F.try_divide(F.col("c2") * F.col("v11") - F.col("c1") * F.col("v12"), det)
    full_rank = (det > F.lit(tolerance) * F.col("v11") * F.col("v22")) & (F.col("v11") > 0) & (F.col("v22") > 0)
    fitted = s.where((F.col("n") >= min_rows) & full_rank).select(
        "age_group", "n", "my", "m1", "m2", "c1", "c2", "vy", b1.alias("b_poverty"), b2.alias("b_private")
    )
    explained = F.col("b_poverty") * F.col("c1") + F.col("b_private") * F.col("c2")
    return fitted.select(
        "age_group",
        "n",
        (F.col("my") - F.col("b_poverty") * F.col("m1") - F.col("b_private") * F.col("m2")).alias("intercept"),
        "b_poverty",
        "b_private",
        F.try_divide(explained, F.col("vy")).alias("r2"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def _profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_profile(read_table(spark, data_dir, "report_files"), read_table(spark, data_dir, "report_lines"))


def poverty_rate_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return poverty_rate_series(_profile(spark, data_dir))


def coverage_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_series(_profile(spark, data_dir))


def weighted_coverage_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weighted_coverage_rates(read_table(spark, data_dir, "report_files"), read_table(spark, data_dir, "report_lines"))


def state_age_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_age_rollup(_profile(spark, data_dir), read_table(spark, data_dir, "geo_areas"))


def poverty_uninsured_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return poverty_uninsured_correlation(_profile(spark, data_dir), read_table(spark, data_dir, "geo_areas"))


def predict_uninsured_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_uninsured_rate(_profile(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables)


def _shortest_sql(value: str) -> str:
    return f"regexp_replace(CAST(CAST(round({value}, 1) AS DECIMAL(38,1)) AS VARCHAR), '[.]0$', '')"


_RANK_SQL = (
    "CAST(CASE {0} WHEN '18 and under' THEN 1 WHEN '19-34' THEN 2 WHEN '35-64' THEN 3 "
    "WHEN '65+' THEN 4 END AS INTEGER)"
)

POVERTY_RATE_SERIES_SQL = f"""SELECT geo_id, age_group AS x, {_RANK_SQL.format('age_group')} AS x_rank,
  poverty_percent AS y,
  'Poverty Rate: ' || {_shortest_sql('poverty_percent')} || ' %' || chr(10) || 'Count (individuals): '
    || coalesce(CAST(poverty_count AS VARCHAR), 'NA') AS hover
FROM ({AGE_PROFILE_SQL})
WHERE poverty_percent IS NOT NULL AND age_group IN ('18 and under', '19-34', '35-64', '65+')"""

COVERAGE_SERIES_SQL = f"""WITH profile AS ({AGE_PROFILE_SQL}),
long AS (
  SELECT geo_id, age_group, 'Private Insurance' AS series, private_percent AS y, private_count AS count FROM profile
  UNION ALL SELECT geo_id, age_group, 'Public Insurance', public_percent, public_count FROM profile
  UNION ALL SELECT geo_id, age_group, 'Uninsured', uninsured_percent, uninsured_count FROM profile)
SELECT geo_id, age_group AS x, {_RANK_SQL.format('age_group')} AS x_rank, series, y, count,
  series || ': ' || coalesce({_shortest_sql('y')}, 'NA') || ' %<br>Count: '
    || coalesce(CAST(count AS VARCHAR), 'NA') AS hover
FROM long"""

STATE_AGE_ROLLUP_SQL = f"""SELECT g.state_abbr, p.age_group, count(*) AS n_areas, sum(p.total_pop)::BIGINT AS total_pop,
  sum(p.poverty_count)::BIGINT AS poverty_count, sum(p.private_count)::BIGINT AS private_count,
  sum(p.public_count)::BIGINT AS public_count, sum(p.uninsured_count)::BIGINT AS uninsured_count,
  CASE WHEN sum(p.total_pop) FILTER (WHERE p.poverty_count IS NOT NULL AND p.total_pop IS NOT NULL) <> 0
       THEN 100.0 * sum(p.poverty_count) FILTER (WHERE p.poverty_count IS NOT NULL AND p.total_pop IS NOT NULL)
            / sum(p.total_pop) FILTER (WHERE p.poverty_count IS NOT NULL AND p.total_pop IS NOT NULL) END
    AS poverty_rate
FROM ({AGE_PROFILE_SQL}) p JOIN geo_areas g ON g.geo_id = p.geo_id
GROUP BY g.state_abbr, p.age_group"""


def _weighted_sql() -> str:
    folds = {P.PRIVATE: (P.PRIVATE_RULES, "private"), P.PUBLIC: (P.PUBLIC_RULES, "public"),
             P.UNINSURED: (P.UNINSURED_RULES, "uninsured")}
    ctes = ",\n".join(fold_sql(code, rules, name) for code, (rules, name) in folds.items())
    both = "cnt IS NOT NULL AND total IS NOT NULL"
    selects = "\nUNION ALL\n".join(
        f"""SELECT geo_id, age_group, '{name}' AS source,
  CASE WHEN sum(total) FILTER (WHERE {both}) <> 0
       THEN 100.0 * sum(cnt) FILTER (WHERE {both}) / sum(total) FILTER (WHERE {both}) END AS weighted_percent,
  CASE WHEN count(pct) > 0 THEN sum(pct::DECIMAL(38,6))::DOUBLE / count(pct) END AS mean_percent
FROM {name}_bands WHERE age_group IS NOT NULL GROUP BY geo_id, age_group"""
        for _, name in folds.values()
    )
    return f"WITH {CURRENT_SQL.format(per='geo_id, table_code')},\n{ctes}\n{selects}"


WEIGHTED_COVERAGE_RATES_SQL = _weighted_sql()
