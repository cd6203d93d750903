"""Scorecards: default grading, edit resolution, last-seq-wins, quarantine, views."""

from __future__ import annotations

from datetime import datetime, timedelta
from countylens.plans.benchmark import category_choices
from countylens.sources.tables import SCHEMAS

APOSTROPHE = "Women’s Health"

# The published comparison table, measures shortened.
COMPARISON = [
    (1, 1, "Asthma", "current asthma", 9.8, 10.3, 10.1, 35.1, False),
    (1, 2, "Diabetes", "diagnosed diabetes", 10.9, 13.0, 10.6, 55.2, False),
    (1, 3, "Hypertension", "high blood pressure", 35.6, 37.8, 33.1, 41.9, False),
    (1, 4, "Mental Health", "depression", 22.0, 20.6, 21.6, 65.6, False),
    (1, 5, APOSTROPHE, "cervical screening", 80.3, 81.1, 81.6, 79.2, False),
    (1, 6, "Mental Health", "suicide rate (manual)", 2.41, 1.46, 1.1, 1.28, True),
    (1, 7, APOSTROPHE, "teen births (manual)", 11.6, 1.66, 6.3, 3.14, True),
]


def _comparison(spark, rows=COMPARISON):
    return spark.createDataFrame(
        rows,
        "geo_id bigint, row_no bigint, disparity string, measure string, local_avg double, state_avg double, "
        "national_avg double, target double, is_manual boolean",
    )


def _edits(spark, rows):
    t0 = datetime(2026, 1, 1)
    full = [
        (sid, seq, geo, choice, row, col, value, t0 + timedelta(minutes=seq), t0 + timedelta(minutes=recv))
        for sid, seq, geo, choice, row, col, value, recv in rows
    ]
    return spark.createDataFrame(full, SCHEMAS["kpi_edits"])


def test_category_choices_in_first_appearance_order(spark):
    got = [(r.rank, r.choice) for r in category_choices(_comparison(spark)).orderBy("rank").collect()]
    assert got == [(0, "All"), (1, "Asthma"), (2, "Diabetes"), (3, "Hypertension"), (4, "Mental Health"),
                   (5, APOSTROPHE)]
