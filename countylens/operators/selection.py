"""Row selection by key and position.

``latest_per_key`` is an aggregation (``max`` of a struct) rather than a
``row_number`` window, so Spark combines map-side before the shuffle and a hot
key never has to be sorted as one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the payload of the row with the greatest ``order``.

    Ties on ``order`` go to the greatest payload, so the choice is
    deterministic.  Order and payload columns are returned as they were.
    """
    cols = [*order, *[c for c in payload if c not in order]]
    best = F.max(F.struct(*cols)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def classify(label: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """First rule whose substring occurs in ``label`` (case-sensitive); else null."""
    out = None
    for needle, group in rules:
        cond = label.contains(needle)
        out = F.when(cond, F.lit(group)) if out is None else out.when(cond, F.lit(group))
    return out


def contains_any(label: Column, words: Sequence[str]) -> Column:
    """True when ``label`` contains any of ``words`` (case-sensitive)."""
    cond = F.lit(False)
    for w in words:
        cond = cond | label.contains(w)
    return cond


def not_suppressed(cell: Column, tokens: Sequence[str]) -> Column:
    """Keep a row unless its cell is exactly one of ``tokens``; null cells stay."""
    return cell.isNull() | ~cell.isin(list(tokens))


def level_rank(value: Column, levels: Sequence[str]) -> Column:
    """1-based position of ``value`` in ``levels``; null for other values."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), value)
    return F.when(pos > 0, pos.cast("int"))
