"""Boundary cases of curation, grading and files; all rows are made up for the tests."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from countylens.functions.rounding import exact_mean
from countylens.operators import frame
from countylens.plans import estimates, reports


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_late_loads_count_full_days_in_any_time_zone(new_york):
    start = datetime.datetime(2026, 2, 20, 12, tzinfo=datetime.timezone.utc)
    rows = [(i, "m", "v", 2026, start + datetime.timedelta(hours=h)) for i, h in enumerate((0, 719.5, 720, 720.5))]
    table = new_york.createDataFrame(rows, "location_id long, measure_id string, data_value_type_id string, release int, loaded_at timestamp")
    assert [r.location_id for r in estimates.late_loaded_estimates(table).collect()] == [3]


def test_pages_follow_the_row_number_on_ties(spark):
    rows = spark.range(40).select(F.lit(1).alias("session_id"), F.lit("x").alias("name"), F.col("id").alias("row_no"))
    pages = [[r.row_no for r in frame.page_rows(rows.repartition(7), ["name"], page=p).collect()] for p in (1, 2, 3, 4)]
    assert [sorted(page) for page in pages] == [list(range(i, i + 10)) for i in (0, 10, 20, 30)]


@pytest.mark.parametrize("partitions", [1, 3])
def test_means_of_any_number(spark, partitions):
    rows = [("big", 1e40), ("big", 10.0), ("small", 4e-7), ("tie", 0.05), ("tie", 0.25), ("mixed", 3.25), ("mixed", 1e-9), ("none", None)]
    table = spark.createDataFrame(rows, "k string, v double").repartition(partitions)
    means = {r.k: r.m for r in table.groupBy("k").agg(exact_mean("v").alias("m")).collect()}
    assert means == {"big": 5e39, "small": 4e-7, "tie": 0.15, "mixed": (3.25 + 1e-9) / 2, "none": None}
    rounded = {r.k: r.m for r in frame.scope_mean(table, ["k"], "v", "m").collect()}
    assert rounded == {"big": 5e39, "small": 0.0, "tie": 0.2, "mixed": 1.6, "none": None}


def test_percents_of_any_size_reach_the_profile(spark):
    cells = {f"c{i}": None for i in range(1, 12)}
    band = lambda percent: {**cells, "table_code": "S2703", "age_group": "19-64", "total": 1.0, "count": 1.0, "percent": percent}
    rows = [{**band(p), "geo_id": 1, "line_no": i} for i, p in enumerate((1e40, 10.0))]
    bands = spark.createDataFrame(rows, "geo_id long, table_code string, age_group string, line_no int, total double, count double, percent double")
    folded = reports.fold_sources(bands, ["S2703"])
    assert folded.select(reports._source_values("S2703", "private")["percent"].alias("p")).first().p == 5e39


def test_pages_of_a_whole_table(spark):
    rows = spark.range(5000).select(F.lit("x").alias("name"), (5000 - F.col("id")).alias("row_no")).repartition(6)
    page = frame.page_rows(rows, ["name"], page=400, by=())
    assert sorted((r.position, r.row_no, r.total_rows) for r in page.collect()) == [(i, i, 5000) for i in range(3991, 4001)]
