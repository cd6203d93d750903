"""Exact half-up rounding for means and display values.

Sums of doubles depend on the order a distributed aggregation adds them in,
and a mean that sits on a rounding tie (12.85) would then round either way.
Means are therefore summed as decimals, which add exactly in any order, and
rounded with integral division, which stays exact at any row count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type used when summing double values exactly.  Source values carry at most a
# few decimals, so six keep them exact.
SUM_TYPE = "decimal(38,6)"
# Values below this leave room to sum 10**16 of them.
LARGEST_EXACT = 1e15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_exact(value: Column | str) -> Column:
    """Whether a double can be summed exactly: six decimals hold it, and sums of it have room; null for null."""
    c = _col(value)
    held = c.try_cast(SUM_TYPE).cast("double") == c
    return F.when(c.isNotNull(), F.coalesce(held & (F.abs(c) < LARGEST_EXACT), F.lit(False)))


def exact_sum(value: Column | str) -> Column:
    """Order-independent sum, as ``decimal(38,6)``, of the values that :func:`is_exact` accepts."""
    c = _col(value)
    return F.sum(F.when(is_exact(c), c.try_cast(SUM_TYPE)))


def other_sum(value: Column | str) -> Column:
    """Plain sum of the values that :func:`exact_sum` leaves out; null where there are none."""
    c = _col(value)
    return F.sum(F.when(~is_exact(c), c))


def exact_mean(value: Column | str) -> Column:
    """Mean of the non-null values, whatever their size; null without any.

    Values that decimals hold are summed exactly, so partitioning can change the
    last digits only where others, such as ``1e40`` or ``4e-7``, take part.
    """
    c = _col(value)
    total = F.coalesce(exact_sum(c).cast("double"), F.lit(0.0)) + F.coalesce(other_sum(c), F.lit(0.0))
    return F.when(F.count(c) > 0, total / F.count(c))


def half_up_mean(total: Column | str, n: Column | str, digits: int = 1, other: Column | str | None = None) -> Column:
    """``total / n`` rounded to ``digits`` decimals, ties away from zero, exactly.

    ``total`` is an exact decimal sum and ``n`` a count.  Null when ``n`` is 0
    or null.  The quotient is taken with integral division so no intermediate
    rounding can move a value across a tie.  ``other`` is the sum of values that
    decimals do not hold; where it is not null, the mean is rounded as a double.
    """
    if other is not None:
        whole = F.coalesce(_col(total).cast("double"), F.lit(0.0)) + _col(other)
        return F.when(_col(other).isNotNull(), F.when(_col(n) > 0, F.round(whole / _col(n), digits))).otherwise(
            half_up_mean(total, n, digits))
    t, k = _col(total), _col(n)
    scale = 10**digits
    twice = (t * F.lit(2 * scale)).cast(SUM_TYPE)
    numerator = (F.abs(twice) + k.cast("decimal(20,0)")).cast(SUM_TYPE)
    denominator = (k * 2).cast("decimal(20,0)")
    units = F.call_function("div", numerator, denominator)
    return F.when(k > 0, F.signum(twice) * units / F.lit(float(scale)))


def half_up_mean_sql(total: str, n: str, digits: int = 1) -> str:
    """The same rounding as :func:`half_up_mean`, written for DuckDB SQL."""
    scale = 10**digits
    return (
        f"CASE WHEN ({n}) > 0 THEN sign({total}) * "
        f"((abs(({total}) * {2 * scale} * 1000000)::HUGEINT + ({n}) * 1000000) "
        f"// (2 * ({n}) * 1000000)) / {float(scale)} END"
    )


def round_half_up(value: Column | str, digits: int = 1) -> Column:
    """Round a double half up (ties away from zero) on its shortest decimal form."""
    return F.round(_col(value), digits)


def shortest_decimal_text(value: Column | str, digits: int = 1) -> Column:
    """Half-up rounded value in its shortest plain form: ``97``, ``1.3``, ``-2.5``.

    Null stays null.  Values too large for a decimal fall back to Spark's own
    double text.
    """
    c = _col(value)
    as_decimal = F.round(c, digits).try_cast(f"decimal(38,{digits})").cast("string")
    trimmed = F.regexp_replace(as_decimal, r"0+$", "")
    plain = F.regexp_replace(trimmed, r"\.$", "")
    fixed = F.when(as_decimal.contains("."), plain).otherwise(as_decimal)
    return F.when(c.isNotNull(), F.coalesce(fixed, c.cast("string")))
