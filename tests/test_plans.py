"""Physical plans: no Python on the data path, pruned scans, facts read once."""

from __future__ import annotations

import pytest
from countylens.plans import estimates as E
from countylens.plans import reports as R
from countylens.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schema(plan: str, table: str) -> str:
    lines = [line for line in plan.split("\n") if "FileScan" in line and f"{table}.parquet" in line]
    assert lines, f"no scan of {table}"
    return " ".join(line.split("ReadSchema:")[1] for line in lines if "ReadSchema:" in line)


def test_scans_read_only_needed_columns(spark, sf_small):
    schema = _read_schema(_plan(R.poverty_by_age_job(spark, sf_small)), "report_lines")
    for needed in ("c1:", "c2:", "c4:", "c6:"):
        assert needed in schema
    for margin_or_other in ("c3:", "c5:", "c7:", "c8:", "c10:"):
        assert margin_or_other not in schema
    facts = _read_schema(_plan(E.suppression_rates_job(spark, sf_small)), "place_measures")
    assert "geolocation" not in facts and "measure_id" in facts
