"""Estimate ingest, curation, merges and sketches."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
from pyspark.sql import functions as F

from countylens.plans import estimates as E
from countylens.sources.tables import SCHEMAS, read_table
from tests.conftest import assert_same_rows


def _row(loc, release, value, lo=1.0, hi=2.0, symbol=None, type_id="CrdPrv"):
    return (2022, "AA", "Alpha", "Town", loc, "SRC", "cat", "C", "asthma", "ASTHMA", "%", "Crude prevalence",
            type_id, value, symbol, None, lo, hi, 100, "POINT (1 2)", release, datetime(2025, 1, 1))


def test_validation_and_quarantine_reasons(spark):
    rows = [
        _row(1, 2025, 10.0),
        _row(1, 2025, 10.0),  # exact repeat
        _row(2, 2025, 101.0),
        _row(3, 2025, 10.0, lo=-1.0),
        _row(4, 2025, 10.0, lo=3.0, hi=2.0),
        _row(5, 2025, None),
        _row(6, 2025, None, lo=None, hi=None, symbol="*"),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["place_measures"])
    clean = E.ingest_place_measures(df)
    assert sorted(r.location_id for r in clean.collect()) == [1, 6]
    reasons = {r.location_id: r.reason for r in E.quarantined_rows(df).collect()}
    assert reasons == {2: "value_out_of_range", 3: "limit_out_of_range", 4: "limits_reversed",
                       5: "missing_without_footnote"}


def test_newest_release_wins_and_merges_are_idempotent(spark):
    old = spark.createDataFrame([_row(1, 2025, 10.0), _row(2, 2025, 20.0)], SCHEMAS["place_measures"])
    new = spark.createDataFrame([_row(1, 2026, None, lo=None, hi=None, symbol="*")], SCHEMAS["place_measures"])
    once = E.merge_estimates(E.ingest_place_measures(old), E.ingest_place_measures(new))
    twice = E.merge_estimates(once, E.ingest_place_measures(new))
    older_again = E.merge_estimates(twice, E.ingest_place_measures(old))
    assert_same_rows(once, twice, tol=0)
    assert_same_rows(once, older_again, tol=0)
    got = {r.location_id: (r.release, r.data_value) for r in once.collect()}
    assert got == {1: (2026, None), 2: (2025, 20.0)}


def test_versioned_upsert_table(spark, tmp_path):
    rows = spark.createDataFrame([_row(1, 2025, 10.0)], SCHEMAS["place_measures"])
    first = E.upsert_into(spark, str(tmp_path / "t"), E.ingest_place_measures(rows))
    second = E.upsert_into(spark, str(tmp_path / "t"), E.ingest_place_measures(rows))
    assert_same_rows(first, second, tol=0)
    assert sorted(p.name for p in (tmp_path / "t").iterdir()) == ["v=0", "v=1"]


def test_upsert_equals_release_by_release_merge(spark, sf_small):
    facts = read_table(spark, sf_small, "place_measures")
    releases = sorted(r[0] for r in facts.select("release").distinct().collect())
    table = None
    for rel in releases:
        table = E.merge_estimates(table, E.ingest_place_measures(facts.where(F.col("release") == rel)))
    assert_same_rows(E.curated_estimates(facts), table, tol=0)


def test_approx_distinct_within_five_percent(spark, sf_mid):
    got = E.approx_distinct_places_job(spark, sf_mid).toPandas()
    pm = pd.read_parquet(f"{sf_mid}/place_measures.parquet")
    exact = pm.groupby(["state_abbr", "measure_id"]).location_id.nunique().rename("exact").reset_index()
    merged = got.merge(exact, on=["state_abbr", "measure_id"])
    assert len(merged) == len(exact) == len(got)
    assert ((merged.n_places - merged.exact).abs() <= 0.05 * merged.exact).all()


def test_approx_quartiles_within_one_percent_rank(spark, sf_mid):
    got = E.approx_measure_quantiles_job(spark, sf_mid).toPandas()
    curated = E.curated_estimates(read_table(spark, sf_mid, "place_measures")).toPandas()
    facts = curated[(curated.data_value_type_id == "CrdPrv") & curated.data_value.notna()]
    for r in got.itertuples():
        values = sorted(facts[(facts.state_abbr == r.state_abbr) & (facts.measure_id == r.measure_id)].data_value)
        n = len(values)
        assert r.n == n
        for q, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "a quantile must be a value of the group"
            assert min(abs(k - q * n) for k in ranks) <= max(1.0, 0.01 * n)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_late_rows_are_chosen_before_repeats_are_removed(spark):
    first, late = datetime(2025, 1, 1), datetime(2025, 3, 1)
    rows = [_row(1, 2025, 1.0), *[(*_row(2, 2025, 1.0)[:-1], late)] * 2]
    found = E.late_loaded_estimates(spark.createDataFrame(rows, SCHEMAS["place_measures"]))
    assert [(r.location_id, r.lag_days) for r in found.collect()] == [(2, (late - first).days)]
    plan = _plan(found)
    assert plan.index("HashAggregate(") < plan.index("BroadcastHashJoin")


def test_estimates_are_sorted_once_per_key(spark):
    df = spark.createDataFrame([_row(1, 2025, 10.0), _row(1, 2026, 11.0), _row(1, 2026, 11.0)], SCHEMAS["place_measures"])
    for table, rows in ((E.ingest_place_measures(df), 2), (E.merge_estimates(None, df), 1)):
        assert _plan(table).count("Sort [") == 1 and table.count() == rows
