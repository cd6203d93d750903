"""Tracking, trends, significance and means on small tables made up for the tests."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from countylens.plans import benchmark, estimates
from countylens.plans.significance import age_gap_significance
from countylens.plans.tracking import kpi_tracking
from countylens.sources.tables import SCHEMAS
from tests.conftest import assert_same_rows


def test_gap_equal_to_its_margin_is_not_significant(spark):
    files = spark.createDataFrame([(1, 5, "S1701", 2023, "a.csv", datetime.datetime(2026, 1, 1))], SCHEMAS["report_files"])
    rates = [("Label", "", ""), ("Population", "10.1%", "±0.3"), ("Under 18 years", "10.6%", "±0.4"),
             ("18 to 34 years", "10.7%", "±0.4"), ("35 to 64 years", "9%", "**"), ("Under 18 years", "50%", "±0.1")]
    lines = spark.createDataFrame([(1, n, label, "1", "", "1", "", rate, margin, *[None] * 4)
                                   for n, (label, rate, margin) in enumerate(rates, 1)], SCHEMAS["report_lines"])
    found = age_gap_significance(files, lines).orderBy("row_no").collect()
    assert [(r.row_no, r.gap, r.gap_margin, r.significant) for r in found] == [
        (1, 0.5, 0.5, False), (2, 0.6, 0.5, True), (3, -1.1, None, None)]


def test_latest_progress_of_each_period_counts(spark):
    comparison = spark.createDataFrame([(5, 1, "Asthma", "m", 9.0, 9.0, 9.0, 20.0, False)], (
        "geo_id long, row_no long, disparity string, measure string, local_avg double, state_avg double,"
        " national_avg double, target double, is_manual boolean"))
    sent = [(1, 1, "10", 1, 31), (1, 2, "12", 1, 5), (2, 1, "18", 3, 1), (2, 2, "n/a", 4, 1)]
    edits = spark.createDataFrame(
        [(s, q, 5, "All", 1, 6, value, *[datetime.datetime(2026, month, day, 12)] * 2) for s, q, value, month, day in sent],
        SCHEMAS["kpi_edits"])
    found = kpi_tracking(edits, comparison).orderBy("grain", "period_start").collect()
    assert [(r.grain, r.period_start.month, r.n_entries, r.progress, r.status, r.change) for r in found] == [
        ("month", 1, 2, 10.0, "warning", None), ("month", 3, 1, 18.0, "success", 8.0), ("month", 4, 1, None, "gray", None),
        ("quarter", 1, 3, 18.0, "success", None), ("quarter", 4, 1, None, "gray", None)]


def test_newest_release_of_the_trend_is_the_latest_comparison(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        trend = benchmark.benchmark_trend_job(spark, folder)
        newest = trend.where(F.col("release") == trend.agg(F.max("release")).first()[0])
        columns = ["geo_id", "disparity", "measure", *benchmark.VALUE_COLUMNS]
        latest = benchmark.benchmark_comparison_latest_job(spark, folder).where("NOT is_manual").select(columns)
        assert newest.count() == latest.count() > 0
        assert newest.select(columns).exceptAll(latest).isEmpty()


def test_trend_equals_the_comparison_after_each_release(spark, sf_small):
    """Made-up deliveries: revised, withdrawn, moved to another state, and too large for decimals."""
    facts = estimates.read_table(spark, sf_small, "place_measures")
    _, listed, areas, targets, manual = benchmark.comparison_inputs(spark, sf_small)
    known = facts.join(targets.select("measure"), "measure", "left_semi").where("data_value IS NOT NULL AND release < 2026")
    some = known.where("crc32(cast(location_id AS string)) % 3 = 0")
    changed = {
        2030: {"data_value": F.lit(1e40), "low_confidence_limit": F.lit(None).cast("double"), "high_confidence_limit": F.lit(None).cast("double")},
        2031: {"data_value": F.lit(None).cast("double")},
        2032: {"state_desc": F.lit("Elsewhere")},
        2034: {"data_value": F.col("data_value")},
    }
    for release, columns in changed.items():
        facts = facts.unionByName(some.withColumns({**columns, "release": F.lit(release)}))
    facts = facts.unionByName(known.limit(1).withColumns({"measure_id": F.lit("OTHER"), "release": F.lit(2033)})).persist()
    trend = benchmark.benchmark_trend(facts, listed, areas, targets).persist()
    columns = ["geo_id", "disparity", "measure", *benchmark.VALUE_COLUMNS]
    releases = [r.release for r in facts.select("release").distinct().collect()]
    assert len(releases) >= 6
    for release in releases:
        then = facts.where(F.col("release") <= release)
        expected = benchmark.benchmark_comparison_latest(then, listed, areas, targets, manual).where("NOT is_manual")
        assert_same_rows(trend.where(F.col("release") == release).select(columns), expected.select(columns))


@pytest.mark.parametrize("values, mean", [([0.00000001, 0.00000003], 2e-8), ([1e40, 3e40], 2e40), ([0.1, None, 0.3], 0.2)])
def test_mean_of_any_doubles(spark, values, mean):
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    assert rows.agg(estimates.exact_mean("v")).first()[0] == pytest.approx(mean, rel=1e-12)


def test_merge_and_revisions_shuffle_the_estimates_once(spark, sf_small):
    facts = estimates.read_table(spark, sf_small, "place_measures")
    for plan in (estimates.release_revisions(facts), estimates.merge_estimates(None, estimates.valid_rows(facts))):
        assert plan._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
