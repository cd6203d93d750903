"""General operators and the raw export reader."""

from __future__ import annotations

import csv
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from countylens.operators import frame as O
from countylens.sources.tables import SCHEMAS, inline_table, read_table


def _lines(spark):
    rows = [
        (1, 1, "AGE", "", "x"),
        (1, 2, "Under 6 years", "1,000", "5%"),
        (1, 3, "PRIVATE HEALTH INSURANCE", "", None),
        (1, 4, "6 to 18 years", "(X)", "-"),
        (1, 5, "6 to 18 years", "2,000", "7.5%"),
        (2, 1, "Under 6 years", "3", "1%"),
    ]
    return spark.createDataFrame(rows, "geo_id bigint, row_no bigint, label string, total string, pct string")


def test_positional_operators(spark):
    df = _lines(spark)
    assert [r.row_no for r in O.head_rows(df, 2).where("geo_id = 1").orderBy("row_no").collect()] == [1, 2]
    assert [r.row_no for r in O.rows_after_marker(df, "label", "PRIVATE").orderBy("row_no").collect()] == [4, 5]
    assert O.drop_suppressed(df, "pct").count() == 5
    firsts = O.first_per_key(df, ["label"]).where("geo_id = 1 AND label = '6 to 18 years'").collect()
    assert [r.row_no for r in firsts] == [4]
    assert O.filter_pattern(df, "label", "Under|to").count() == 4
    assert O.drop_missing(df, ["pct"]).count() == 5


def test_value_operators(spark):
    df = O.clean_numeric(_lines(spark), ["total", "pct"])
    df = O.classify_labels(df, "label", [("Under 6", "young"), ("6 to 18", "young")], "group")
    df = df.withColumn("cnt", F.col("total"))
    folded = O.combine_bands(df.where("group IS NOT NULL"), "group", "total", "cnt", "pct").collect()
    got = {r.geo_id: (r.group, r.total, r.cnt, r.pct) for r in folded}
    assert got[1] == ("young", 1000.0, 3000.0, (5 + 7.5) / 2)
    means = O.scope_mean(df, ["geo_id"], "pct", "mean").collect()
    assert {r.geo_id: r.mean for r in means} == {1: 6.3, 2: 1.0}
    cats = O.ordered_category(_lines(spark), "label", ["Under 6 years", "AGE"], "rank").collect()
    assert {(r.row_no, r.geo_id): (r.label, r.rank) for r in cats}[(5, 1)] == (None, None)
    ordered = O.sort_by_levels(_lines(spark), "label", ["Under 6 years", "6 to 18 years"]).collect()
    assert [r.label for r in ordered if r.geo_id == 1][:3] == ["Under 6 years", "6 to 18 years", "6 to 18 years"]


def test_frame_operators(spark):
    a = spark.createDataFrame([(1, "x"), (None, "y")], "k bigint, a string")
    b = spark.createDataFrame([(1, "p"), (None, "q"), (3, "r")], "k bigint, b string")
    assert O.merge_sources([a, b], ["k"]).count() == 4
    assert O.merge_sources([a, b], ["k"], null_safe=True).count() == 3
    assert O.join_catalog(a, b, ["k"]).count() == 1
    assert O.join_catalog(a, b, ["k"], null_safe=True).count() == 2
    assert O.select_rename(a, {"key": "k"}).columns == ["key"]
    assert O.ensure_columns(a, {"a": F.lit("z"), "c": F.lit(0)}).where("a = 'z'").count() == 0
    assert O.append_rows(a, b).count() == 5
    assert O.distinct_rows(O.append_rows(a, a)).count() == 2
    assert O.filter_category(a, "a", "All").count() == 2 and O.filter_category(a, "a", "x").count() == 1
    paged = O.page_rows(b.withColumn("session_id", F.lit(1)), ["b"], page=2, size=2).collect()
    assert [(r.b, r.position, r.total_rows) for r in paged] == [("r", 3, 3)]


def test_inline_table_numbers_rows(spark):
    targets = inline_table(spark, [(1, "Asthma", "asthma", 35.1), (2, "Access", "cover", None)],
                           SCHEMAS["measure_targets"])
    assert [(r.row_no, r.disparity, r.target) for r in targets.orderBy("row_no").collect()] == [
        (1, "Asthma", 35.1), (2, "Access", None)]
