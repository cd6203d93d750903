"""Streaming jobs equal their batch results, across batching, order and restarts."""

from __future__ import annotations

import os
import shutil

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from countylens.plans import estimates as E
from countylens.plans import reports as R
from countylens.plans.benchmark import benchmark_comparison, comparison_inputs
from countylens.sources.tables import SCHEMAS, read_table
from countylens.streaming import activity as SA
from countylens.streaming import estimates as SE
from countylens.streaming import reports as SR
from tests.conftest import assert_same_rows


def _split(table: pa.Table, name: str, folder: str, parts: int, order: str | None = None) -> list[str]:
    """Write ``table`` as ``parts`` files ``<name>-<i>.parquet``; return their paths in order."""
    frame = table.to_pandas()
    if order:
        frame = frame.sort_values(order, kind="stable")
    chunks = [frame.iloc[i::parts] if order is None else frame.iloc[len(frame) * i // parts: len(frame) * (i + 1) // parts]
              for i in range(parts)]
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk, schema=table.schema, preserve_index=False), path)
        paths.append(path)
    return paths


def test_upsert_stream_ignores_arrival_order(spark, sf_small, tmp_path):
    source, work = tmp_path / "source", str(tmp_path / "work")
    source.mkdir()
    facts = pq.read_table(f"{sf_small}/place_measures.parquet")
    frame = facts.to_pandas().sort_values("release", ascending=False, kind="stable")
    _split(pa.Table.from_pandas(frame, schema=facts.schema, preserve_index=False), "place_measures", str(source), 3,
           order=None)
    SE.run_place_measures_upsert(spark, str(source), work, max_files_per_trigger=1)
    SE.run_place_measures_upsert(spark, str(source), work, max_files_per_trigger=1)
    expected = E.curated_estimates(read_table(spark, sf_small, "place_measures"))
    assert_same_rows(SE.read_curated(spark, work), expected, tol=0)


def test_report_stream_with_lines_before_exports(spark, sf_small, tmp_path):
    source, work = tmp_path / "source", str(tmp_path / "work")
    source.mkdir()
    _split(pq.read_table(f"{sf_small}/report_lines.parquet"), "report_lines", str(source), 2)
    SR.run_report_ingest(spark, str(source), work)
    _split(pq.read_table(f"{sf_small}/report_files.parquet"), "report_files", str(source), 2)
    SR.run_report_ingest(spark, str(source), work, max_files_per_trigger=1)
    expected = R.age_profile(read_table(spark, sf_small, "report_files"), read_table(spark, sf_small, "report_lines"))
    assert_same_rows(SR.read_profiles(spark, work), expected)
    assert_same_rows(SR.read_profiles(spark, work, input_ended=True), expected)


def test_profile_changes_once_a_new_export_is_complete(spark, sf_small, tmp_path):
    source, work = tmp_path / "source", str(tmp_path / "work")
    source.mkdir()
    files = pq.read_table(f"{sf_small}/report_files.parquet").to_pandas()
    lines = pq.read_table(f"{sf_small}/report_lines.parquet").to_pandas()
    old = files[files.table_code == "S1701"].sort_values("exported_at").iloc[-1]
    # A later export of the same table, made up from the old one with other counts.
    new = old.copy()
    new["report_id"], new["exported_at"] = 10**9, old.exported_at + pd.Timedelta(days=1)
    new_lines = lines[lines.report_id == old.report_id].assign(report_id=10**9).sort_values("line_no")
    new_lines.loc[new_lines.line_no > 2, "c4"] = "77"
    half = len(new_lines) // 2

    def arrive(name: str, label: str, rows: pd.DataFrame) -> pd.DataFrame:
        schema = pq.read_schema(f"{sf_small}/{name}.parquet")
        pq.write_table(pa.Table.from_pandas(rows, schema=schema, preserve_index=False), source / f"{name}-{label}.parquet")
        SR.run_report_ingest(spark, str(source), work)
        return SR.read_profiles(spark, work).toPandas()

    arrive("report_files", "old", files)
    before = arrive("report_lines", "old", lines)
    for name, label, rows in (("report_files", "new", pd.DataFrame([new])), ("report_lines", "half", new_lines[:half])):
        assert_same_rows(arrive(name, label, rows), before)
    after = arrive("report_lines", "rest", new_lines[half:])
    assert set(after[after.geo_id == old.geo_id].poverty_count) == {77}
    assert_same_rows(after, R.age_profile(*(spark.read.schema(SCHEMAS[n]).parquet(f"{source}/{n}-*.parquet")
                                            for n in ("report_files", "report_lines"))))


def test_export_without_closing_row_counts_when_the_input_ends(spark, sf_small, tmp_path):
    source, work = tmp_path / "source", str(tmp_path / "work")
    source.mkdir()
    lines = pq.read_table(f"{sf_small}/report_lines.parquet").to_pandas()
    short = lines[lines.line_no <= 20]
    _split(pq.read_table(f"{sf_small}/report_files.parquet"), "report_files", str(source), 1)
    _split(pa.Table.from_pandas(short, schema=pq.read_schema(f"{sf_small}/report_lines.parquet"), preserve_index=False),
           "report_lines", str(source), 1)
    expected = R.age_profile(read_table(spark, sf_small, "report_files"), spark.createDataFrame(short, SCHEMAS["report_lines"]))
    for _ in range(2):
        SR.run_report_ingest(spark, str(source), work)
        assert SR.read_profiles(spark, work).count() == 0
        assert_same_rows(SR.read_profiles(spark, work, input_ended=True), expected)


def test_batch_of_lines_writes_its_own_exports_and_areas_only(spark, sf_small, tmp_path):
    """The second batch brings the closing line of one export; nothing else is worked on again."""
    source, work = tmp_path / "source", str(tmp_path / "work")
    source.mkdir()
    shutil.copy(f"{sf_small}/report_files.parquet", source)
    lines = pq.read_table(f"{sf_small}/report_lines.parquet")
    frame = lines.to_pandas()
    last = frame.index == frame[frame.report_id == frame.report_id.iloc[0]].line_no.idxmax()
    for label, rows in (("a", frame[~last]), ("b", frame[last])):
        pq.write_table(pa.Table.from_pandas(rows, schema=lines.schema, preserve_index=False), source / f"report_lines-{label}.parquet")
        SR.run_report_ingest(spark, str(source), work)
    second = spark.read.parquet(os.path.join(work, "bands")).where("batch_id = 1").collect()
    assert [r.report_id for r in second] == [frame.report_id.iloc[0]]
    touched = spark.read.parquet(os.path.join(work, "profiles")).where("batch_id = 1").select("geo_id").distinct().collect()
    assert [r.geo_id for r in touched] == [second[0].geo_id]
    expected = R.age_profile(read_table(spark, sf_small, "report_files"), read_table(spark, sf_small, "report_lines"))
    assert_same_rows(SR.read_profiles(spark, work, input_ended=True), expected)


def test_activity_stream_counts_redeliveries_once(spark, sf_small, tmp_path):
    source, work = tmp_path / "source", str(tmp_path / "work")
    source.mkdir()
    _split(pq.read_table(f"{sf_small}/kpi_edits.parquet"), "kpi_edits", str(source), 3, order="received_at")
    SA.run_edit_activity(spark, str(source), work, max_files_per_trigger=1)
    edits = pd.read_parquet(f"{sf_small}/kpi_edits.parquet").drop_duplicates(["session_id", "seq"])
    edits["window_start"] = edits.sent_at.dt.floor("h")
    expected = edits.groupby(["geo_id", "window_start"]).agg(
        n_edits=("seq", "size"), n_sessions=("session_id", "nunique")
    ).reset_index()
    got = SA.read_activity(spark, work).toPandas()
    assert_same_rows(got[list(expected.columns)], expected)
    closed = spark.read.parquet(os.path.join(work, "closed_windows"))
    assert 0 < closed.count() <= len(expected)
    over = expected.window_start + pd.Timedelta(hours=49) <= edits.sent_at.max()
    assert closed.count() == over.sum()
    assert closed.join(SA.read_activity(spark, work), ["geo_id", "window_start", "n_edits", "n_sessions"], "left_anti").count() == 0
    assert closed.where(F.col("n_edits") <= 0).count() == 0
