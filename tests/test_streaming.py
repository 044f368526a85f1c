"""Streaming jobs over several micro-batches, with late rows and a restart, against batch results."""

import pytest
from pyspark.sql import functions as F

from fieldcheck.plans import imports, notes, reports
from fieldcheck.sources.tables import read_table
from fieldcheck.streaming import jobs
from tests.compare import rows_of_spark

CHUNKS = 4


def _stage(spark, src: str, dst: str, table: str, order: str, parts: int, upto: int | None = None):
    """Write a table into ``dst`` as ``parts`` files in arrival order (all, or the first ``upto``)."""
    df = read_table(spark, src, table)
    bounds = df.select(F.percentile_approx(order, [i / parts for i in range(1, parts)])).first()[0]
    edges = [None, *bounds, None]
    for i in range(parts if upto is None else upto):
        lo, hi = edges[i], edges[i + 1]
        part = df
        if lo is not None:
            part = part.where(F.col(order) > lo)
        if hi is not None:
            part = part.where(F.col(order) <= hi)
        part.coalesce(1).write.mode("append").parquet(f"{dst}/{table}.parquet")


@pytest.fixture(scope="module")
def staged(spark, sf0001, tmp_path_factory):
    """sf0.001 tables with the streamed ones split into arrival-ordered files."""
    root = str(tmp_path_factory.mktemp("stream-source"))
    for t in ["site_registry", "equipment_notes", "report_files"]:
        read_table(spark, sf0001, t).write.parquet(f"{root}/{t}.parquet")
    _stage(spark, sf0001, root, "sensor_tests", "imported_at", CHUNKS)
    _stage(spark, sf0001, root, "note_requests", "requested_at", CHUNKS)
    # Rows arrive in reverse row order, so lower row numbers of a file come late.
    _stage(spark, sf0001, root, "report_rows", "row_no", CHUNKS)
    return root


def same(a, b):
    return rows_of_spark(a) == rows_of_spark(b.select(*a.columns))


def test_device_days_in_batches(spark, staged, sf0001):
    got = jobs.run_device_days(spark, staged, max_files=1)
    assert same(got, reports.device_days(spark, sf0001))


def test_trend_alerts_profile_intervals_in_batches(spark, staged, sf0001):
    trend = jobs.run_consolidated_trend(spark, staged, max_files=1)
    want = reports.consolidated_trend(spark, sf0001, "1900-01-01", "2999-12-31").drop("site_order")
    assert same(trend, want)
    assert same(jobs.run_site_profile(spark, staged, max_files=1), reports.site_profile(spark, sf0001))
    counts = jobs.run_interval_counts(spark, staged, max_files=1)
    assert same(counts, reports.interval_counts(spark, sf0001, "1900-01-01", "2999-12-31"))
    alerts = jobs.run_failure_alerts(spark, staged, max_files=2)
    tests = reports.filter_dates(spark, sf0001, "1900-01-01", "2999-12-31")
    want_alerts = (
        tests.where((F.col("outcome") == "fail") & F.col("equipment_id").isNotNull())
        .groupBy("site", "equipment_id", "test_date")
        .agg(F.min("time_tested").alias("first_fail_time"), F.count(F.lit(1)).alias("failing_rows"))
    )
    assert same(alerts, want_alerts)


def test_import_rows_arriving_out_of_order(spark, staged, sf0001):
    got = jobs.run_import_reports(spark, staged, max_files=1)
    want = imports.import_reports(spark, sf0001)
    assert same(got, want)


def test_note_requests_in_batches(spark, staged, sf0001):
    got = jobs.run_note_requests(spark, staged, max_files=1)
    assert same(got, notes.apply_note_requests(spark, sf0001))


def test_restart_continues_from_checkpoint(spark, sf0001, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    read_table(spark, sf0001, "site_registry").write.parquet(f"{src}/site_registry.parquet")
    _stage(spark, sf0001, src, "sensor_tests", "imported_at", CHUNKS, upto=2)
    first = jobs.run_device_days(spark, src, f"{out}/table", f"{out}/cp", max_files=1)
    assert first.count() > 0
    # The rest of the rows arrive while the job is stopped; the restart picks them up once.
    df = read_table(spark, sf0001, "sensor_tests")
    bounds = df.select(F.percentile_approx("imported_at", [i / CHUNKS for i in range(1, CHUNKS)])).first()[0]
    df.where(F.col("imported_at") > bounds[1]).coalesce(1).write.mode("append").parquet(f"{src}/sensor_tests.parquet")
    again = jobs.run_device_days(spark, src, f"{out}/table", f"{out}/cp", max_files=1)
    assert same(again, reports.device_days(spark, sf0001))
    # Running once more with nothing new changes nothing.
    assert same(jobs.run_device_days(spark, src, f"{out}/table", f"{out}/cp"), reports.device_days(spark, sf0001))


def test_streamed_import_keeps_the_audit(spark, staged, sf0001, tmp_path):
    out = str(tmp_path / "imp")
    jobs.run_import_reports(spark, staged, f"{out}/table", f"{out}/cp", max_files=1, audit_path=f"{out}/audit")
    got = spark.read.parquet(f"{out}/audit")
    assert same(got, imports.import_audit(spark, sf0001))


def test_compacted_changelog_gives_same_state(spark, sf0001, tmp_path, monkeypatch):
    from fieldcheck.streaming import changelog

    monkeypatch.setattr(changelog, "COMPACT_EVERY", 2)
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _stage(spark, sf0001, src, "sensor_tests", "imported_at", CHUNKS, upto=3)
    jobs.run_device_days(spark, src, f"{out}/table", f"{out}/cp", max_files=1)
    assert changelog._numbered_dirs(spark, f"{out}/table{changelog.SNAPSHOTS}", "upto=")
    df = read_table(spark, sf0001, "sensor_tests")
    bounds = df.select(F.percentile_approx("imported_at", [i / CHUNKS for i in range(1, CHUNKS)])).first()[0]
    df.where(F.col("imported_at") > bounds[2]).coalesce(1).write.mode("append").parquet(f"{src}/sensor_tests.parquet")
    again = jobs.run_device_days(spark, src, f"{out}/table", f"{out}/cp", max_files=1)
    assert same(again, reports.device_days(spark, sf0001))


def test_continuous_query_keeps_the_view_current(spark, staged, sf0001, tmp_path):
    out = str(tmp_path / "live")
    query = jobs.start_failure_alerts(spark, staged, f"{out}/table", f"{out}/cp", every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = jobs.failure_alerts_view(spark, f"{out}/table")
    want = jobs.run_failure_alerts(spark, sf0001)
    assert same(got, want)
    query = jobs.start_device_days(spark, staged, f"{out}/days", f"{out}/days-cp", every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert same(jobs.device_days_view(spark, f"{out}/days"), reports.device_days(spark, sf0001))
