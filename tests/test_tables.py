"""Written tables and exports read back as written; rewrites are idempotent."""

import glob

import pytest
from pyspark.sql import functions as F

from fieldcheck.operators import matrix, trends, verdicts
from fieldcheck.plans import maintenance, reports, stored
from fieldcheck.sinks.tables import export_matrix, read_device_days
from fieldcheck.sources.tables import read_report_files, read_sites, scan_tests
from tests.compare import rows_of_spark


def test_refresh_is_idempotent_and_equals_full_build(spark, sf001, tmp_path):
    out = str(tmp_path / "rollup")
    first = rows_of_spark(maintenance.refresh_device_days(spark, sf001, out_dir=out))
    tests = scan_tests(spark, sf001)
    stamp = F.lit("2026-05-15 00:00:00").cast("timestamp_ntz")
    maintenance.refresh_rollup(spark, tests, tests.where(F.col("imported_at") > stamp), out)
    again = rows_of_spark(read_device_days(spark, out))
    assert first == again == rows_of_spark(reports.device_days(spark, sf001))


def test_export_matrix_csv(spark, sf001, tmp_path):
    site_rows = scan_tests(spark, sf001, site="Kestrel Deep")
    first = verdicts.first_daily_outcomes(verdicts.filter_dates(site_rows, "2026-04-01", "2026-04-30"))
    cells = matrix.matrix_report(spark, first)
    export_matrix(cells, str(tmp_path / "matrix"))
    files = glob.glob(str(tmp_path / "matrix" / "*.csv"))
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read().splitlines()
    header = lines[0].split(",")
    assert header[0] == "equipment_id" and header[-1] == "failed" and header[1:-1] == sorted(header[1:-1])
    assert [ln.split(",")[0] for ln in lines[-3:]] == ["Total Failures", "Failure Rate", "Availability"]
    devices = cells.where("row_kind = 'device'").select("row_label").distinct().count()
    assert len(lines) == 1 + devices + 3


@pytest.mark.parametrize("purge", [False, True])
def test_remove_sites_keeps_positions(spark, sf001, tmp_path, purge):
    reg = maintenance.remove_sites(spark, sf001, ["Anvil Hill"], purge=purge, out_dir=str(tmp_path / "r"))
    orders = {r.site: r.site_order for r in reg.collect()}
    assert "Anvil Hill" not in orders and orders["Kestrel Deep"] == 0
    if purge:
        left = stored.open_tables(spark, str(tmp_path / "r" / "tables"))
        assert left.read("tests").count() > 0 == left.read("tests").where(F.col("site") == "Anvil Hill").count()
        assert not left.folders("notes", lambda values: values["site"] == "Anvil Hill")


def test_scheduled_run_repeats_its_reports_and_follows_a_reset(spark, sf0001, tmp_path):
    out = str(tmp_path / "run")
    first = {r.output: r.rows for r in stored.scheduled_report_run(spark, sf0001, out_dir=out).collect()}
    tables = stored.open_tables(spark, f"{out}/tables")
    assert tables.read("audit").count() == read_report_files(spark, sf0001).count()
    imported = tables.read("tests").where("file_id IS NOT NULL").count()
    assert imported == tables.read("audit").agg(F.sum("rows_imported")).first()[0]
    assert glob.glob(f"{out}/matrix/*/*.csv") and glob.glob(f"{out}/site_fail_export/grid/*.csv")

    gone = next(name.split(":")[1] for name in first if name.startswith("matrix_report:"))
    stored.reset_sites(spark, sf0001, (gone,), f"{out}/tables")
    second = {r.output: r.rows for r in stored.scheduled_report_run(spark, sf0001, out_dir=out).collect()}
    assert set(first) - set(second) == {f"matrix_report:{gone}"}
    assert all(second[name] == first[name] for name in second if name.startswith("matrix_report:"))
    tables = stored.open_tables(spark, f"{out}/tables")
    assert rows_of_spark(tables.read("device_days")) == rows_of_spark(verdicts.device_days(tables.read("tests")))
    trend = spark.read.parquet(f"{out}/consolidated_trend")
    want = trends.consolidated_trend(verdicts.filter_dates(tables.read("tests"), "2026-03-01", "2026-05-31"), read_sites(spark, sf0001))
    assert rows_of_spark(trend) == rows_of_spark(want)


def test_command_line_runs_a_job(spark, sf0001, tmp_path, capsys):
    from fieldcheck.__main__ import available_jobs, main

    assert {"consolidated_trend", "matrix_report", "stream_device_days"} <= set(available_jobs())
    out = str(tmp_path / "trend")
    assert main(["consolidated_trend", "--data-dir", sf0001, "--out", out, "--param", "start=2026-04-01",
                 "--param", "end=2026-04-30"]) == 0
    written = spark.read.parquet(out)
    assert rows_of_spark(written) == rows_of_spark(
        reports.consolidated_trend(spark, sf0001, "2026-04-01", "2026-04-30").select(*written.columns)
    )


def test_site_reports_keep_their_order(spark, sf001, tmp_path):
    import csv

    from fieldcheck.operators import failures, trends
    from fieldcheck.sinks.tables import export_site_reports

    tests = verdicts.filter_dates(scan_tests(spark, sf001), "2026-03-01", "2026-05-31")
    sites = read_sites(spark, sf001)
    report = failures.site_fail_export_rows(tests, sites)
    grid = trends.site_failure_grid_wide(trends.site_failure_grid(tests, sites))
    out = str(tmp_path / "export")
    export_site_reports(report, grid, out)
    folders = sorted(glob.glob(f"{out}/reports/site=*"))
    assert len(folders) == report.select("site").distinct().count()
    for folder in folders:
        rows = []
        for path in sorted(glob.glob(f"{folder}/*.csv")):
            with open(path, encoding="utf-8") as fh:
                rows += [(-int(r["failed_days"]), r["equipment_id"]) for r in csv.DictReader(fh)]
        assert rows == sorted(rows)
    with open(glob.glob(f"{out}/grid/*.csv")[0], encoding="utf-8") as fh:
        header = fh.readline().strip().split(",")
    assert header[0] == "test_date" and header[1:] == sorted(header[1:])


def test_register_sites_twice_adds_nothing(spark, sf001, odd):
    from fieldcheck.operators import sites as site_ops

    for data_dir in (sf001, odd):
        tests = scan_tests(spark, data_dir)
        once = site_ops.register_sites(read_sites(spark, data_dir), tests)
        twice = site_ops.register_sites(once, tests)
        assert rows_of_spark(once) == rows_of_spark(twice)
        orders = [r.site_order for r in once.collect()]
        assert len(orders) == len(set(orders))


def test_command_line_keeps_texts_and_lists():
    from fieldcheck.__main__ import available_jobs, parse_params

    jobs = available_jobs()
    assert parse_params(jobs["note_history"], ["equipment_id=0401234"]) == {"equipment_id": "0401234"}
    assert parse_params(jobs["remove_sites"], ["names=Redan 4", "purge=true"]) == {"names": ["Redan 4"], "purge": True}
    assert jobs["register_sites"] is maintenance.register_sites
