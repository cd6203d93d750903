"""Census-style report exports: choosing exports, picking age bands, profiles.

An area's report exports arrive as ``report_files`` (one row per export) and
``report_lines`` (every line of every export, cells by position).  The jobs
here keep each area's current export per table, select the age-band rows of
each table by position, fold the bands into four common age groups and merge
the four sources into one profile per area and age group.

All four sources are selected in one pass: the lines of current exports are
shuffled once by ``report_id`` and a single window computes every positional
rule (first sixteen unsuppressed rows, rows after a section heading, first
thirty rows).  The merge is one conditional aggregation on
``(geo_id, age_group)`` instead of three full outer joins.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countylens.functions.numbers import parse_report_number
from countylens.functions.rounding import exact_mean
from countylens.operators.selection import (
    classify,
    contains_any,
    latest_per_key,
    level_rank,
    not_suppressed,
)
from countylens.plans import presets as P
from countylens.sources.csv import sink_csv
from countylens.sources.tables import read_table
from countylens.workspace import next_version, replace_table, table_dir

EXPORT_KEYS = ("geo_id", "table_code")


# ---------------------------------------------------------------------------
# Export choice and staging


def current_exports(
    report_files: DataFrame,
    tables: Sequence[str] | None = None,
    per: Sequence[str] = EXPORT_KEYS,
) -> DataFrame:
    """The current export per ``per`` key: latest ``exported_at``, ties to larger id.

    Returns ``per`` columns plus ``report_id`` and ``exported_at``.
    """
    rf = report_files
    if tables is not None:
        rf = rf.where(F.col("table_code").isin(list(tables)))
    return latest_per_key(rf, per, ["exported_at", "report_id"], [])


def export_lines(
    report_files: DataFrame,
    report_lines: DataFrame,
    tables: Sequence[str] | None = None,
    per: Sequence[str] = EXPORT_KEYS,
) -> DataFrame:
    """Every line of every current export, with the export's key columns."""
    cur = current_exports(report_files, tables, per).drop("exported_at")
    return report_lines.join(cur, "report_id")


# ---------------------------------------------------------------------------
# Band selection


def _by_table(table: Column, choices: dict[str, Column]) -> Column:
    out = None
    for code, value in choices.items():
        cond = table == F.lit(code)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out


def band_rows(
    lines: DataFrame,
    key_cols: Sequence[str] = ("geo_id",),
    tables: Sequence[str] = P.REPORT_TABLES,
) -> DataFrame:
    """Age-band rows of current exports, classified and parsed.

    ``lines`` are lines of current exports carrying ``table_code`` and
    ``key_cols``.  Returns ``key_cols``, ``table_code``, ``line_no``,
    ``age_group``, ``total``, ``count``, ``percent``.

    Row selection per table:

    * poverty: data rows whose percent cell is not ``-`` or ``(X)`` (null
      stays), first sixteen of them;
    * private and public cover: data rows after the first line holding the
      section heading, to the end of the export, whose label contains
      ``Under``, ``to`` or ``years``; no heading gives no rows;
    * uninsured: the first thirty data rows.

    ``tables`` names the tables present in ``lines``; only their cells are
    read, so a single-table query does not scan the other tables' columns.
    """
    table, c1, line_no = F.col("table_code"), F.col("c1"), F.col("line_no")
    in_order = Window.partitionBy("report_id").orderBy("line_no")
    running = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    is_data = line_no >= 3
    poverty_candidate = (table == P.POVERTY) & is_data & not_suppressed(F.col("c6"), P.SUPPRESSED_TOKENS)
    is_marker = _by_table(
        table,
        {code: c1.contains(marker) for code, marker in P.SECTION_MARKERS.items() if code in tables},
    )
    positioned = lines.select(
        *key_cols,
        "report_id",
        "table_code",
        "line_no",
        "c1",
        F.col("c2").alias("total_text"),
        _by_table(table, {code: F.col(cells[1]) for code, cells in P.VALUE_CELLS.items() if code in tables}).alias(
            "count_text"
        ),
        _by_table(table, {code: F.col(cells[2]) for code, cells in P.VALUE_CELLS.items() if code in tables}).alias(
            "percent_text"
        ),
        poverty_candidate.alias("poverty_candidate"),
        F.sum(F.when(poverty_candidate, 1).otherwise(0)).over(running).alias("poverty_pos"),
        F.min(F.when(is_marker, line_no)).over(whole).alias("marker_line")
        if is_marker is not None
        else F.lit(None).cast("int").alias("marker_line"),
    )

    keep_rules = {
        P.POVERTY: F.col("poverty_candidate") & (F.col("poverty_pos") <= P.POVERTY_HEAD_ROWS),
        P.UNINSURED: is_data & (line_no <= 2 + P.UNINSURED_HEAD_ROWS),
        P.PRIVATE: is_data & (line_no > F.col("marker_line")) & contains_any(c1, P.COVER_LABEL_WORDS),
        P.PUBLIC: is_data & (line_no > F.col("marker_line")) & contains_any(c1, P.COVER_LABEL_WORDS),
    }
    group_rules = {
        P.POVERTY: classify(c1, P.POVERTY_RULES),
        P.PRIVATE: classify(c1, P.PRIVATE_RULES),
        P.PUBLIC: classify(c1, P.PUBLIC_RULES),
        P.UNINSURED: classify(c1, P.UNINSURED_RULES),
    }
    keep = _by_table(table, {code: rule for code, rule in keep_rules.items() if code in tables})
    age_group = _by_table(table, {code: rule for code, rule in group_rules.items() if code in tables})
    return (
        positioned.where(keep)
        .select(
            *key_cols,
            "table_code",
            "line_no",
            age_group.alias("age_group"),
            parse_report_number("total_text").alias("total"),
            parse_report_number("count_text").alias("count"),
            parse_report_number("percent_text").alias("percent"),
        )
        .where(F.col("age_group").isNotNull())
    )


def _source_aggs(code: str, name: str) -> list[Column]:
    """Aggregates of one source's bands inside a (key, age_group) group."""
    mine = F.col("table_code") == F.lit(code)
    if code == P.POVERTY:
        first_row = F.min_by(
            F.struct("total", "count", "percent"), F.when(mine, F.col("line_no"))
        )
        return [first_row.alias(f"_{name}_first")]
    return [
        F.min_by(F.col("total"), F.when(mine & F.col("total").isNotNull(), F.col("line_no"))).alias(
            f"_{name}_total"
        ),
        F.count(F.when(mine, 1)).alias(f"_{name}_rows"),
        F.sum(F.when(mine, F.col("count"))).alias(f"_{name}_count"),
        exact_mean(F.when(mine, F.col("percent"))).alias(f"_{name}_percent"),
    ]


def _source_values(code: str, name: str) -> dict[str, Column]:
    """``total``, ``count`` and ``percent`` of one source from its aggregates."""
    if code == P.POVERTY:
        first = F.col(f"_{name}_first")
        return {
            "total": first["total"],
            "count": first["count"],
            "percent": first["percent"],
        }
    rows = F.col(f"_{name}_rows")
    return {
        "total": F.col(f"_{name}_total"),
        "count": F.when(rows > 0, F.coalesce(F.col(f"_{name}_count"), F.lit(0.0))),
        "percent": F.col(f"_{name}_percent"),
    }


def fold_sources(
    bands: DataFrame, codes: Sequence[str], key_cols: Sequence[str] = ("geo_id",)
) -> DataFrame:
    """One row per (key, age group) with every source's folded values.

    Poverty keeps its earliest row per group.  The other sources fold their
    bands: the total of the earliest band that has one, the sum of counts
    (0 when none parses), and the unweighted mean of percents (null when none).
    The percent mean is unweighted on purpose, as the published profile is.
    """
    aggs = [a for code in codes for a in _source_aggs(code, P.SOURCE_NAMES[code])]
    return bands.groupBy(*key_cols, "age_group").agg(*aggs)


def _single_source(spark_df: DataFrame, code: str, key_cols: Sequence[str] = ("geo_id",)) -> DataFrame:
    name = P.SOURCE_NAMES[code]
    folded = fold_sources(spark_df, [code], key_cols)
    vals = _source_values(code, name)
    return folded.select(
        *key_cols,
        "age_group",
        vals["total"].alias(f"{name}_total"),
        vals["count"].alias(f"{name}_count"),
        vals["percent"].alias(f"{name}_percent"),
    )


def source_by_age(report_files: DataFrame, report_lines: DataFrame, code: str) -> DataFrame:
    """Total, count and percent per area and age group from one report table."""
    lines = export_lines(report_files, report_lines, tables=[code])
    return _single_source(band_rows(lines, tables=[code]), code)


def poverty_by_age(report_files: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Poverty total, count and percent per area and age group.

    Picked, not aggregated: the earliest of the first sixteen unsuppressed
    rows of the poverty table that falls in each group.
    """
    return source_by_age(report_files, report_lines, P.POVERTY)


def private_cover_by_age(report_files: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Private cover per area and age group, folded from bands after the heading."""
    return source_by_age(report_files, report_lines, P.PRIVATE)


def public_cover_by_age(report_files: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Public cover per area and age group, folded from bands after the heading."""
    return source_by_age(report_files, report_lines, P.PUBLIC)


def uninsured_by_age(report_files: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Uninsured count and percent per area and age group, from the first 30 rows."""
    return source_by_age(report_files, report_lines, P.UNINSURED)


# ---------------------------------------------------------------------------
# Merged profile

PROFILE_COLUMNS = (
    "age_group",
    "age_rank",
    "total_pop",
    "poverty_count",
    "poverty_percent",
    "private_count",
    "private_percent",
    "public_count",
    "public_percent",
    "uninsured_count",
    "uninsured_percent",
)


def _whole(c: Column) -> Column:
    return c.cast("bigint")


def profile_from_bands(bands: DataFrame, key_cols: Sequence[str] = ("geo_id",)) -> DataFrame:
    """Merge the four sources' bands into one row per (key, age group).

    A group found in any source is kept.  ``total_pop`` is the first non-null
    of the poverty, private, public and uninsured totals.  A count is null
    where its source has no row for the group.
    """
    order = (P.POVERTY, P.PRIVATE, P.PUBLIC, P.UNINSURED)
    folded = fold_sources(bands, order, key_cols)
    values = {code: _source_values(code, P.SOURCE_NAMES[code]) for code in order}
    return folded.select(
        *key_cols,
        "age_group",
        level_rank(F.col("age_group"), P.AGE_GROUPS).alias("age_rank"),
        _whole(F.coalesce(*[values[c]["total"] for c in order])).alias("total_pop"),
        *[
            col
            for code in order
            for col in (
                _whole(values[code]["count"]).alias(f"{P.SOURCE_NAMES[code]}_count"),
                values[code]["percent"].alias(f"{P.SOURCE_NAMES[code]}_percent"),
            )
        ],
    )


def age_profile(report_files: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Merged poverty and coverage profile per area and age group."""
    lines = export_lines(report_files, report_lines, tables=P.REPORT_TABLES)
    return profile_from_bands(band_rows(lines))


def age_profile_by_vintage(report_files: DataFrame, report_lines: DataFrame) -> DataFrame:
    """The age profile computed separately for each survey vintage.

    Exports are chosen per (area, table, vintage) and each vintage is profiled
    on its own.
    """
    per = ("geo_id", "table_code", "vintage")
    lines = export_lines(report_files, report_lines, tables=P.REPORT_TABLES, per=per)
    keys = ("geo_id", "vintage")
    return profile_from_bands(band_rows(lines, keys), keys)


def write_profile(profile: DataFrame, out_dir: str) -> DataFrame:
    """Replace the profile table in ``out_dir`` and its headed CSV copy; return the table.

    Both are versioned: readers take the newest version, and older ones stay.
    The CSV copy writes missing values as ``NA``.
    """
    written = replace_table(profile, os.path.join(out_dir, "age_profile"))
    sink_csv(written, next_version(profile.sparkSession, os.path.join(out_dir, "age_profile_csv")))
    return written


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "report_files"), read_table(spark, data_dir, "report_lines")


def poverty_by_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return poverty_by_age(*_inputs(spark, data_dir))


def private_cover_by_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return private_cover_by_age(*_inputs(spark, data_dir))


def public_cover_by_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return public_cover_by_age(*_inputs(spark, data_dir))


def uninsured_by_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return uninsured_by_age(*_inputs(spark, data_dir))


def age_profile_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute the age profile, replace its table and CSV copy, return the table.

    ``out_dir`` defaults to one folder under the session's checkpoint folder,
    so each run replaces the profile of the one before.
    """
    return write_profile(age_profile(*_inputs(spark, data_dir)), out_dir or table_dir(spark, "age_profile"))


def age_profile_by_vintage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_profile_by_vintage(*_inputs(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables)


def number_sql(cell: str) -> str:
    """SQL form of :func:`parse_report_number` for one cell."""
    text = f"replace(regexp_replace({cell}, '%', ''), ',', '')"
    return (
        f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN CAST({text} AS DOUBLE) END"
    )


def _rules_sql(rules: Sequence[tuple[str, str]]) -> str:
    cases = " ".join(f"WHEN contains(c1, '{needle}') THEN '{group}'" for needle, group in rules)
    return f"CASE {cases} END"


CURRENT_SQL = """cur AS (
  SELECT report_id, geo_id, table_code, vintage FROM (
    SELECT *, row_number() OVER (PARTITION BY {per} ORDER BY exported_at DESC, report_id DESC) AS rn
    FROM report_files) WHERE rn = 1)"""


def _poverty_rows_sql(per: str = "geo_id, table_code") -> str:
    return f"""{CURRENT_SQL.format(per=per)},
pov_lines AS (
  SELECT c.geo_id, c.vintage, l.report_id, l.line_no, l.c1, l.c2, l.c4, l.c6
  FROM report_lines l JOIN cur c ON l.report_id = c.report_id
  WHERE c.table_code = '{P.POVERTY}' AND l.line_no >= 3 AND (l.c6 IS NULL OR l.c6 NOT IN ('-', '(X)'))),
pov_head AS (
  SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY line_no) AS pos FROM pov_lines),
pov_grouped AS (
  SELECT *, {_rules_sql(P.POVERTY_RULES)} AS age_group FROM pov_head WHERE pos <= {P.POVERTY_HEAD_ROWS}),
pov_first AS (
  SELECT *, row_number() OVER (PARTITION BY report_id, age_group ORDER BY line_no) AS k
  FROM pov_grouped WHERE age_group IS NOT NULL),
pov AS (
  SELECT geo_id, vintage, age_group, {number_sql('c2')} AS poverty_total,
         {number_sql('c4')} AS poverty_count, {number_sql('c6')} AS poverty_percent
  FROM pov_first WHERE k = 1)"""


def fold_sql(code: str, rules: Sequence[tuple[str, str]], name: str) -> str:
    count_cell, pct_cell = P.VALUE_CELLS[code][1], P.VALUE_CELLS[code][2]
    if code == P.UNINSURED:
        select_rows = f"l.line_no BETWEEN 3 AND {2 + P.UNINSURED_HEAD_ROWS}"
        marks = ""
        join_marks = ""
    else:
        marker = P.SECTION_MARKERS[code]
        marks = f"""{name}_marks AS (
  SELECT l.report_id, min(l.line_no) AS marker_line
  FROM report_lines l JOIN cur c ON l.report_id = c.report_id
  WHERE c.table_code = '{code}' AND contains(l.c1, '{marker}') GROUP BY l.report_id),
"""
        join_marks = f"JOIN {name}_marks m ON l.report_id = m.report_id"
        words = " OR ".join(f"contains(l.c1, '{w}')" for w in P.COVER_LABEL_WORDS)
        select_rows = f"l.line_no >= 3 AND l.line_no > m.marker_line AND ({words})"
    return f"""{marks}{name}_bands AS (
  SELECT c.geo_id, c.vintage, l.line_no, {_rules_sql(rules).replace('c1', 'l.c1')} AS age_group,
         {number_sql('l.c2')} AS total, {number_sql('l.' + count_cell)} AS cnt,
         {number_sql('l.' + pct_cell)} AS pct
  FROM report_lines l JOIN cur c ON l.report_id = c.report_id {join_marks}
  WHERE c.table_code = '{code}' AND {select_rows}),
{name} AS (
  SELECT geo_id, vintage, age_group,
         arg_min(total, line_no) FILTER (WHERE total IS NOT NULL) AS {name}_total,
         coalesce(sum(cnt), 0) AS {name}_count,
         CASE WHEN count(pct) > 0 THEN sum(pct::DECIMAL(38,6))::DOUBLE / count(pct) END AS {name}_percent
  FROM {name}_bands WHERE age_group IS NOT NULL GROUP BY geo_id, vintage, age_group)"""


_FOLDS = {
    P.PRIVATE: (P.PRIVATE_RULES, "private"),
    P.PUBLIC: (P.PUBLIC_RULES, "public"),
    P.UNINSURED: (P.UNINSURED_RULES, "uninsured"),
}

POVERTY_BY_AGE_SQL = f"""WITH {_poverty_rows_sql()}
SELECT geo_id, age_group, poverty_total, poverty_count, poverty_percent FROM pov"""


def _singlefold_sql(code: str) -> str:
    rules, name = _FOLDS[code]
    return f"""WITH {CURRENT_SQL.format(per='geo_id, table_code')},
{fold_sql(code, rules, name)}
SELECT geo_id, age_group, {name}_total, {name}_count, {name}_percent FROM {name}"""


PRIVATE_COVER_BY_AGE_SQL = _singlefold_sql(P.PRIVATE)
PUBLIC_COVER_BY_AGE_SQL = _singlefold_sql(P.PUBLIC)
UNINSURED_BY_AGE_SQL = _singlefold_sql(P.UNINSURED)


def _profile_sql(per: str, keys: str) -> str:
    folds = ",\n".join(fold_sql(code, rules, name) for code, (rules, name) in _FOLDS.items())
    key_list = [k.strip() for k in keys.split(",")]
    using = ", ".join([*key_list, "age_group"])
    groups = " UNION ".join(
        f"SELECT {keys}, age_group FROM {n}" for n in ("pov", "private", "public", "uninsured")
    )
    whole = "CAST(trunc({}) AS BIGINT)"
    return f"""WITH {_poverty_rows_sql(per)},
{folds},
keys AS ({groups})
SELECT {keys}, k.age_group,
  CAST(CASE k.age_group WHEN '18 and under' THEN 1 WHEN '19-34' THEN 2 WHEN '35-64' THEN 3 WHEN '65+' THEN 4 END AS INTEGER) AS age_rank,
  {whole.format('coalesce(poverty_total, private_total, public_total, uninsured_total)')} AS total_pop,
  {whole.format('poverty_count')} AS poverty_count, poverty_percent,
  {whole.format('private_count')} AS private_count, private_percent,
  {whole.format('public_count')} AS public_count, public_percent,
  {whole.format('uninsured_count')} AS uninsured_count, uninsured_percent
FROM keys k
LEFT JOIN pov USING ({using})
LEFT JOIN private USING ({using})
LEFT JOIN public USING ({using})
LEFT JOIN uninsured USING ({using})"""


AGE_PROFILE_SQL = _profile_sql("geo_id, table_code", "geo_id")
AGE_PROFILE_BY_VINTAGE_SQL = _profile_sql("geo_id, table_code, vintage", "geo_id, vintage")
