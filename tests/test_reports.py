"""Age profile jobs: the published county profile, positional rules, reference SQL."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from countylens.plans import reports as R
from countylens.sources.tables import read_table
from tests.conftest import assert_matches_sql, assert_same_rows
from tests.report_fixtures import (
    GOLDEN_PROFILE,
    build_tables,
    county_exports,
    cover_lines,
    ind,
    poverty_lines,
)


def test_golden_county_profile(spark):
    rf, rl = build_tables(spark, county_exports())
    got = R.age_profile(rf, rl).drop("geo_id")
    assert_same_rows(got, pd.DataFrame(GOLDEN_PROFILE, columns=got.columns))


def test_profile_counts_equal_source_counts(spark):
    rf, rl = build_tables(spark, county_exports())
    profile = R.age_profile(rf, rl)
    private = R.private_cover_by_age(rf, rl)
    diff = profile.select("geo_id", "age_group", "private_count").join(
        private.select("geo_id", "age_group", F.col("private_count").cast("bigint").alias("src")),
        ["geo_id", "age_group"],
    )
    assert diff.where(~F.col("private_count").eqNullSafe(F.col("src"))).count() == 0


def test_many_areas_equal_each_alone(spark):
    exports = county_exports(1, 100) + county_exports(2, 200)
    rf, rl = build_tables(spark, exports)
    both = R.age_profile(rf, rl)
    rf1, rl1 = build_tables(spark, county_exports(2, 200))
    assert_same_rows(both.where("geo_id = 2"), R.age_profile(rf1, rl1))


def test_later_export_replaces_earlier(spark):
    old = county_exports(1, 100, datetime(2025, 1, 1))
    new = [(300, 1, "S1701", 2023, datetime(2025, 6, 1), poverty_lines())]
    new[0][5][3] = [ind(2, "Under 18 years"), "7,000", "±1", "1,000", "±1", "14.3%", "±1"]
    rf, rl = build_tables(spark, old + new)
    row = R.poverty_by_age(rf, rl).where("age_group = '18 and under'").first()
    assert (row.poverty_total, row.poverty_count, row.poverty_percent) == (7000.0, 1000.0, 14.3)


def test_export_tie_goes_to_larger_id(spark):
    when = datetime(2025, 1, 1)
    a = (10, 1, "S1701", 2023, when, poverty_lines())
    lines = poverty_lines()
    lines[3] = [ind(2, "Under 18 years"), "1", "±1", "1", "±1", "1.0%", "±1"]
    b = (11, 1, "S1701", 2023, when, lines)
    rf, rl = build_tables(spark, [a, b])
    assert R.poverty_by_age(rf, rl).where("age_group = '18 and under'").first().poverty_total == 1.0


def test_suppressed_rows_do_not_count_but_null_cells_do(spark):
    # Q2: rows whose percent is '-' or '(X)' are skipped before the first 16 are taken;
    # a null percent keeps its row in the count.
    lines = [poverty_lines()[0], poverty_lines()[1]]
    lines += [[ind(2, f"filler {i}"), "1", "", "1", "", None, ""] for i in range(15)]
    lines += [[ind(2, "65 years and over"), "10", "", "2", "", "-", ""]]
    lines += [[ind(2, "Under 18 years"), "20", "", "5", "", "25.0%", ""]]
    rf, rl = build_tables(spark, [(1, 1, "S1701", 2023, datetime(2025, 1, 1), lines)])
    got = {r.age_group: r.poverty_total for r in R.poverty_by_age(rf, rl).collect()}
    assert got == {"18 and under": 20.0}
    lines.insert(2, [ind(2, "one more filler"), "1", "", "1", "", None, ""])
    rf, rl = build_tables(spark, [(1, 1, "S1701", 2023, datetime(2025, 1, 1), lines)])
    assert R.poverty_by_age(rf, rl).count() == 0


def test_marker_twice_and_missing(spark):
    twice = cover_lines("PRIVATE")
    twice.insert(9, [ind(1, "PRIVATE HEALTH INSURANCE ALONE OR IN COMBINATION")] + [""] * 6)
    missing = [r for r in cover_lines("PRIVATE") if "PRIVATE HEALTH" not in r[0]]
    when = datetime(2025, 1, 1)
    rf, rl = build_tables(spark, [(1, 1, "S2703", 2023, when, cover_lines("PRIVATE")),
                                  (2, 2, "S2703", 2023, when, twice),
                                  (3, 3, "S2703", 2023, when, missing)])
    got = R.private_cover_by_age(rf, rl)
    assert got.where("geo_id = 3").count() == 0
    assert_same_rows(got.where("geo_id = 1").drop("geo_id"), got.where("geo_id = 2").drop("geo_id"))


def test_rule_sets_stay_separate(spark):
    # Q4: '19 to 64 years' after the heading goes to 35-64 under the private rules only.
    lines = cover_lines("PRIVATE")
    lines.insert(10, [ind(2, "19 to 64 years"), "100", "", "50", "", "50.0%", ""])
    public = cover_lines("PUBLIC")
    public.insert(10, [ind(2, "19 to 64 years"), "100", "", "50", "", "50.0%", ""])
    when = datetime(2025, 1, 1)
    rf, rl = build_tables(spark, [(1, 1, "S2703", 2023, when, lines), (2, 1, "S2704", 2023, when, public)])
    private = R.private_cover_by_age(rf, rl).where("age_group = '35-64'").first()
    public_row = R.public_cover_by_age(rf, rl).where("age_group = '35-64'").first()
    assert private.private_count == 8216 + 50
    assert public_row.public_count == 2207


def test_empty_group_counts_zero_and_total_from_first_band(spark):
    # Q5 and Q6: null counts sum to 0 with a null mean; the total is the earliest band's.
    head = cover_lines("PRIVATE")[:8]
    bands = [
        [ind(2, "Under 6"), None, "", "(X)", "", "-", ""],
        [ind(2, "6 to 18 years"), "7", "", None, "", None, ""],
        [ind(2, "Under 19"), "8", "", "**", "", "", ""],
    ]
    rf, rl = build_tables(spark, [(1, 1, "S2703", 2023, datetime(2025, 1, 1), head + bands)])
    row = R.private_cover_by_age(rf, rl).first()
    assert (row.private_total, row.private_count, row.private_percent) == (7.0, 0.0, None)
    profile = R.age_profile(rf, rl).first()
    assert profile.total_pop == 7 and profile.poverty_count is None and profile.private_count == 0


def test_vintages_are_profiled_apart(spark):
    exports = county_exports(1, 100) + [
        (200 + i, 1, t, 2022, datetime(2024, 1, 1), rows) for i, (_, _, t, _, _, rows) in enumerate(county_exports())
    ]
    rf, rl = build_tables(spark, exports)
    got = R.age_profile_by_vintage(rf, rl)
    assert got.count() == 8
    assert_same_rows(got.where("vintage = 2022").drop("vintage"), got.where("vintage = 2023").drop("vintage"))


@pytest.mark.parametrize(
    "job,sql",
    [
        (R.poverty_by_age, R.POVERTY_BY_AGE_SQL),
        (R.private_cover_by_age, R.PRIVATE_COVER_BY_AGE_SQL),
        (R.public_cover_by_age, R.PUBLIC_COVER_BY_AGE_SQL),
        (R.uninsured_by_age, R.UNINSURED_BY_AGE_SQL),
        (R.age_profile, R.AGE_PROFILE_SQL),
        (R.age_profile_by_vintage, R.AGE_PROFILE_BY_VINTAGE_SQL),
    ],
)
def test_matches_reference_sql(spark, sf_mid, odd_dir, job, sql):
    for folder in (sf_mid, odd_dir):
        df = job(read_table(spark, folder, "report_files"), read_table(spark, folder, "report_lines"))
        assert_matches_sql(df, folder, sql)
