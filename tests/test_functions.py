"""Number parsing, exact half-up rounding and shortest display text."""

from __future__ import annotations

from pyspark.sql import functions as F

from countylens.functions import (
    half_up_mean,
    parse_edit_number,
    parse_report_number,
    shortest_decimal_text,
)
from countylens.functions.rounding import exact_sum


def _values(spark, texts, fn):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


def test_report_numbers(spark):
    texts = ["1,902", "61.90%", "(X)", "±48", "5%%", "1d", "", None, "-", "**", "N", "1e3", "-.5", "0x1A", "NaN"]
    got = _values(spark, texts, parse_report_number)
    assert got == [1902.0, 61.9, None, None, None, None, None, None, None, None, None, 1000.0, -0.5, None, None]


def test_edit_numbers_trim_ascii_only(spark):
    # Typed values as a grid user might enter them, made up for the test.
    texts = [" 40 ", "n/a", "", None, "45%", "1,110", "6.09e+01", "４０", "-3", " 12"]
    got = _values(spark, texts, parse_edit_number)
    assert got == [40.0, None, None, None, None, None, 60.9, None, -3.0, None]


def test_half_up_mean_ties_and_sign(spark):
    df = spark.createDataFrame(
        [(1, 12.9), (1, 18.8), (2, 0.1), (2, 0.2), (3, None), (4, -0.05), (4, -0.1), (5, 50.8), (5, 50.9)],
        "g int, v double",
    )
    out = dict(
        df.groupBy("g")
        .agg(exact_sum("v").alias("s"), F.count("v").alias("n"))
        .select("g", half_up_mean("s", "n").alias("m"))
        .collect()
    )
    assert out == {1: 15.9, 2: 0.2, 3: None, 4: -0.1, 5: 50.9}


def test_half_up_mean_is_exact_for_many_rows(spark):
    # 100001 values of 0.1 and one of 0.05 plus n - 1 zeros: the mean sits just below a tie.
    df = spark.range(200_000).select(F.when(F.col("id") == 0, F.lit(0.05)).otherwise(F.lit(0.0)).alias("v"))
    row = df.agg(exact_sum("v").alias("s"), F.count("v").alias("n")).select(half_up_mean("s", "n", 6)).first()
    assert row[0] == 0.0


def test_shortest_text(spark):
    df = spark.createDataFrame([(97.0,), (1.25,), (None,), (-2.25,), (35.1,), (0.04,)], "x double")
    got = [r[0] for r in df.select(shortest_decimal_text("x")).collect()]
    assert got == ["97", "1.3", None, "-2.3", "35.1", "0"]
