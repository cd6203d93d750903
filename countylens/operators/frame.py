"""General DataFrame operators for report-style and comparison tables.

Each takes and returns a DataFrame and works per partition key ``by``
(normally ``["geo_id"]``), so one call handles every area at once.  Row order
is explicit: positional operators need a ``row_no`` column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countylens.functions.numbers import parse_report_number
from countylens.functions.rounding import exact_sum, half_up_mean, other_sum
from countylens.operators.numbering import number_rows
from countylens.operators.selection import classify, level_rank, not_suppressed

ROW_NO = "row_no"


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep, rename and reorder columns: ``{new_name: old_name}`` in output order."""
    return df.select(*[F.col(old).alias(new) for new, old in mapping.items()])


def ensure_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add each column only when it is absent; existing columns (and their nulls) stay."""
    missing = {name: value for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def drop_suppressed(df: DataFrame, column: str, tokens: Sequence[str] = ("-", "(X)")) -> DataFrame:
    """Drop rows whose cell is exactly one of ``tokens``; rows with a null cell stay."""
    return df.where(not_suppressed(F.col(column), tokens))


def filter_pattern(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows whose cell matches the (unanchored, case-sensitive) regular expression."""
    return df.where(F.col(column).rlike(pattern))


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.na.drop(subset=list(columns))


def filter_scope(df: DataFrame, state_col: str, state: str, place_col: str | None = None,
                 places: Sequence[str] | None = None) -> DataFrame:
    """Rows of one state and, optionally, of a list of places (exact text)."""
    cond = F.col(state_col) == F.lit(state)
    if place_col is not None and places is not None:
        cond = cond & F.col(place_col).isin(list(places))
    return df.where(cond)


def filter_category(df: DataFrame, column: str, choice: str, everything: str = "All") -> DataFrame:
    """Rows of one category; the ``everything`` choice keeps all rows."""
    return df if choice == everything else df.where(F.col(column) == F.lit(choice))


def join_catalog(facts: DataFrame, catalog: DataFrame, on: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Keep facts whose key is in the catalog and attach the catalog's columns.

    The catalog's key must be unique.  Spark broadcasts it when its measured
    size allows and shuffles otherwise.
    """
    if not null_safe:
        return facts.join(catalog, list(on), "inner")
    cond = None
    for k in on:
        c = facts[k].eqNullSafe(catalog[k])
        cond = c if cond is None else cond & c
    return facts.join(catalog, cond, "inner").drop(*[catalog[k] for k in on])


def join_scopes(frames: Sequence[DataFrame], on: Sequence[str], how: str = "inner") -> DataFrame:
    """Line several frames up on a shared key (chained equi-joins)."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.join(frame, list(on), how)
    return out


def merge_sources(frames: Sequence[DataFrame], on: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Full outer merge: a key found in any frame survives, with every frame's columns.

    With plain equality a null key matches nothing (chained full outer joins).
    With ``null_safe`` null keys match each other: the keys of all frames are
    unioned and each frame is left-joined on them null-safely.
    """
    if not null_safe:
        out = frames[0]
        for frame in frames[1:]:
            out = out.join(frame, list(on), "full")
        return out
    out = frames[0].select(*on)
    for frame in frames[1:]:
        out = out.unionByName(frame.select(*on))
    out = out.distinct()
    for frame in frames:
        cond = None
        for k in on:
            c = out[k].eqNullSafe(frame[k])
            cond = c if cond is None else cond & c
        out = out.join(frame, cond, "left").drop(*[frame[k] for k in on])
    return out


def combine_bands(df: DataFrame, key: str, total: str, count: str, percent: str,
                  by: Sequence[str] = ("geo_id",)) -> DataFrame:
    """Fold band rows into groups: earliest non-null total, summed counts, mean percent.

    The count is 0 when none parses and the percent mean is unweighted and
    null when no percent parses.  Needs ``row_no`` for "earliest".
    """
    return df.groupBy(*by, key).agg(
        F.min_by(F.col(total), F.when(F.col(total).isNotNull(), F.col(ROW_NO))).alias(total),
        F.coalesce(F.sum(count), F.lit(0.0)).alias(count),
        F.avg(percent).alias(percent),
    )


def scope_mean(df: DataFrame, keys: Sequence[str], value: str, alias: str, digits: int = 1) -> DataFrame:
    """Mean of non-null values per key, rounded half up exactly to ``digits`` decimals."""
    agg = df.groupBy(*keys).agg(exact_sum(value).alias("_s"), other_sum(value).alias("_x"), F.count(value).alias("_n"))
    return agg.select(*keys, half_up_mean("_s", "_n", digits, "_x").alias(alias))


def distinct_rows(df: DataFrame, ignore: Sequence[str] = (ROW_NO,)) -> DataFrame:
    """Remove whole-row duplicates, leaving out position columns."""
    return df.drop(*[c for c in ignore if c in df.columns]).distinct()


def head_rows(df: DataFrame, n: int, by: Sequence[str] = ("geo_id",)) -> DataFrame:
    """The first ``n`` rows of each group by ``row_no``.

    ``row_number`` under a limit lets Spark keep only the first rows of each
    group before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(ROW_NO)
    return df.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= n).drop("_k")


def rows_after_marker(df: DataFrame, column: str, pattern: str, by: Sequence[str] = ("geo_id",)) -> DataFrame:
    """Every row after the first row matching ``pattern``, to the end; none if no match."""
    w = Window.partitionBy(*by)
    marker = F.min(F.when(F.col(column).rlike(pattern), F.col(ROW_NO))).over(w)
    return df.withColumn("_m", marker).where(F.col(ROW_NO) > F.col("_m")).drop("_m")


def first_per_key(df: DataFrame, keys: Sequence[str], by: Sequence[str] = ("geo_id",)) -> DataFrame:
    """The whole first row (by ``row_no``) of each key."""
    w = Window.partitionBy(*by, *keys).orderBy(ROW_NO)
    return df.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1).drop("_k")


def sort_by_levels(df: DataFrame, column: str, levels: Sequence[str], by: Sequence[str] = ("geo_id",)) -> DataFrame:
    """Sort by a declared level order; values outside the levels go last."""
    rank = level_rank(F.col(column), levels)
    return df.orderBy(*by, rank.asc_nulls_last(), column)


def page_rows(df: DataFrame, order_by: Sequence[str], page: int = 1, size: int = 10,
              by: Sequence[str] = ("session_id",), tie_break: str = "row_no") -> DataFrame:
    """One page of each group's rows in order, with ``position`` and ``total_rows``.

    Rows that tie on ``order_by`` follow ``tie_break``, where there is such a
    column, so that none repeats or goes missing between pages.  With no ``by``, pages
    are those of the whole table, which is numbered without one task that sorts it all.
    """
    if not by:
        order = [*order_by, *([tie_break] if tie_break in df.columns else [])]
        numbered = number_rows(df, order, "position")
        return numbered.where(F.col("position").between((page - 1) * size + 1, page * size)).withColumn(
            "total_rows", F.lit(numbered.count()).cast("bigint"))
    w = Window.partitionBy(*by).orderBy(*order_by, *([tie_break] if tie_break in df.columns else []))
    first = (page - 1) * size + 1
    return (
        df.withColumn("position", F.row_number().over(w).cast("bigint"))
        .withColumn("total_rows", F.count(F.lit(1)).over(Window.partitionBy(*by)))
        .where(F.col("position").between(first, first + size - 1))
    )


def append_rows(df: DataFrame, extra: DataFrame) -> DataFrame:
    """Append rows by column name (missing columns null), without de-duplication."""
    return df.unionByName(extra, allowMissingColumns=True)


def clean_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse report cells to doubles: first ``%`` and all commas dropped; else null."""
    return df.withColumns({c: parse_report_number(c) for c in columns})


def classify_labels(df: DataFrame, column: str, rules: Sequence[tuple[str, str]], out: str) -> DataFrame:
    """Group label by the first rule whose substring occurs in it; null when none."""
    return df.withColumn(out, classify(F.col(column), rules))


def coalesce_columns(df: DataFrame, columns: Sequence[str], out: str) -> DataFrame:
    """First non-null of ``columns``."""
    return df.withColumn(out, F.coalesce(*[F.col(c) for c in columns]))


def ordered_category(df: DataFrame, column: str, levels: Sequence[str], rank_col: str | None = None) -> DataFrame:
    """Values outside ``levels`` become null; the level rank goes to ``rank_col``."""
    value = F.when(F.col(column).isin(list(levels)), F.col(column))
    out = df.withColumn(column, value)
    return out.withColumn(rank_col, level_rank(F.col(column), levels)) if rank_col else out
