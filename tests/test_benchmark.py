"""Benchmark comparison: scopes, dropped measures, rounding, manual rows, CSV copies."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
from pyspark.sql import functions as F

from countylens.plans import benchmark as B
from countylens.sources.tables import SCHEMAS, read_table
from tests.conftest import assert_same_rows

APOSTROPHE = "Women’s Health"


def _facts(spark, rows):
    full = []
    for state, place, measure, value in rows:
        full.append(
            (2022, "ST", state, place, 1, "SRC", "cat", "C", measure, "M", "%", "Crude prevalence", "CrdPrv",
             value, None if value is not None else "*", None, None, None, 100, "POINT (1 2)", 2025,
             datetime(2025, 1, 1))
        )
    return spark.createDataFrame(full, SCHEMAS["place_measures"])


def _inputs(spark, facts, manual=()):
    areas = spark.createDataFrame(
        [(1, "c1", "One County", "AA", "Alpha", 100), (2, "c2", "Two County", "BB", "Beta", 200)],
        SCHEMAS["geo_areas"],
    )
    listed = spark.createDataFrame(
        [(10, 1, "Town", "Alpha", 1.0, datetime(2025, 1, 1)), (11, 1, "Village", "Alpha", 1.0, datetime(2025, 1, 1)),
         (20, 2, "Town", "Beta", 1.0, datetime(2025, 1, 1))],
        SCHEMAS["area_places"],
    )
    targets = spark.createDataFrame(
        [(1, "Asthma", "asthma", 35.1), (2, APOSTROPHE, "screening", 79.2), (3, "Diabetes", "diabetes", 55.2),
         (4, "Asthma", "untracked text", 1.0)],
        SCHEMAS["measure_targets"],
    )
    man = spark.createDataFrame(list(manual), SCHEMAS["manual_measures"])
    return facts, listed, areas, targets, man


def test_scopes_rounding_and_dropping(spark):
    facts = _facts(
        spark,
        [
            ("Alpha", "Town", "asthma", 12.8),
            ("Alpha", "Village", "asthma", 12.9),
            ("Alpha", "Elsewhere", "asthma", 20.0),
            ("Beta", "Town", "asthma", 1.0),  # same name, other state: national only for area 1
            ("Alpha", "Town", "screening", None),
            ("Alpha", "Elsewhere", "screening", 80.0),
            ("Beta", "Other", "diabetes", 10.0),  # no local rows for area 1: dropped there
        ],
    )
    got = B.benchmark_comparison(*_inputs(spark, facts)).where("geo_id = 1").orderBy("row_no").collect()
    assert [(r.row_no, r.disparity, r.measure) for r in got] == [(1, "Asthma", "asthma"), (2, APOSTROPHE, "screening")]
    asthma, screening = got
    assert (asthma.local_avg, asthma.state_avg, asthma.national_avg, asthma.target) == (12.9, 15.2, 11.7, 35.1)
    assert (screening.local_avg, screening.state_avg, screening.national_avg) == (None, 80.0, 80.0)


def test_manual_rows_follow_in_entry_order(spark):
    facts = _facts(spark, [("Alpha", "Town", "asthma", 10.0)])
    manual = [
        (7, 1, "Zeta", "b", 1.0, None, 2.0, 3.0, datetime(2025, 2, 1)),
        (5, 1, "Alpha", "a", 4.0, 5.0, None, 6.0, datetime(2025, 3, 1)),
        (6, 1, "Zeta", "b", 7.0, 8.0, 9.0, None, datetime(2025, 2, 1)),
    ]
    got = B.benchmark_comparison(*_inputs(spark, facts, manual)).where("geo_id = 1").orderBy("row_no").collect()
    assert [(r.row_no, r.measure, r.is_manual) for r in got] == [
        (1, "asthma", False),
        (2, "b", True),
        (3, "b", True),
        (4, "a", True),
    ]
    assert got[1].local_avg == 7.0 and got[2].local_avg == 1.0


def test_result_does_not_depend_on_partitioning(spark, sf_small):
    first = B.benchmark_comparison_job(spark, sf_small).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        second = B.benchmark_comparison_job(spark, sf_small).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(first, second, tol=0)


def test_fused_aggregate_equals_three_passes(spark, sf_small):
    # The three scope means computed the direct way, one filtered pass each.
    pm = pd.read_parquet(f"{sf_small}/place_measures.parquet")
    ap = pd.read_parquet(f"{sf_small}/area_places.parquet")
    ga = pd.read_parquet(f"{sf_small}/geo_areas.parquet")
    mt = pd.read_parquet(f"{sf_small}/measure_targets.parquet")
    rows = []
    for g in ga.itertuples():
        names = set(ap.loc[ap.geo_id == g.geo_id, "place_name"])
        for t in mt.itertuples():
            m = pm[pm.measure == t.measure]
            if m.empty:
                continue
            local = m[(m.state_desc == g.state_desc) & m.location_name.isin(names)]
            if local.empty:
                continue
            state = m[m.state_desc == g.state_desc]
            rows.append((g.geo_id, t.measure, local.data_value.mean(), state.data_value.mean(), m.data_value.mean()))
    expected = pd.DataFrame(rows, columns=["geo_id", "measure", "l", "s", "n"])
    got = B.benchmark_comparison_job(spark, sf_small).where(~F.col("is_manual")).toPandas()
    merged = got.merge(expected, on=["geo_id", "measure"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    for ours, direct in (("local_avg", "l"), ("state_avg", "s"), ("national_avg", "n")):
        diff = (merged[ours] - merged[direct]).abs().dropna()
        assert (diff <= 0.05 + 1e-9).all()
        assert merged[ours].isna().equals(merged[direct].isna())


def test_csv_copy_round_trips(spark, tmp_path):
    # Text with quotes, commas and a curly apostrophe, made up for the test.
    comparison = spark.createDataFrame(
        [(1, 1, 'Say "hi", ok', APOSTROPHE, None, 2.5, 1e-7, 97.0, False),
         (1, 2, "", "plain", 1.25, None, None, None, True),
         (2, 1, "x", "y", 3.0, 4.0, 5.0, 6.0, False)],
        "geo_id bigint, row_no bigint, disparity string, measure string, local_avg double, state_avg double, "
        "national_avg double, target double, is_manual boolean",
    )
    B.write_comparison_csv(comparison, str(tmp_path / "csv"))
    back = B.read_comparison_csv(spark, str(tmp_path / "csv"))
    expected = comparison.withColumn("disparity", F.when(F.col("disparity") != "", F.col("disparity")))
    assert_same_rows(back, expected, tol=0)
    assert sorted(p.name for p in (tmp_path / "csv").iterdir() if p.is_dir()) == ["geo_id=1", "geo_id=2"]


def test_catalog_check_reports_near_matches(spark, sf_mid):
    got = {r.target_id: r for r in B.measure_catalog_check_job(spark, sf_mid).collect()}
    bad = [r for r in got.values() if not r.ok]
    assert bad, "the catalog carries a measure spelled with a trailing space"
    for r in bad:
        assert r.exact_rows == 0
        assert r.near_measure is None or r.near_measure.strip().lower() == r.measure.strip().lower()
    targets = read_table(spark, sf_mid, "measure_targets")
    try:
        B.measure_catalog_check(targets, read_table(spark, sf_mid, "place_measures"), fail_on_missing=True)
        raise AssertionError("expected the check to fail")
    except ValueError:
        pass
