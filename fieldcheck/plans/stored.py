"""Jobs that change the stored tables: tests, notes, their audit and the device-day rollup.

The tables live together in one folder (``tables_dir``, or a fresh one below the
session's shared folder) and change by whole partitions, published in one step
(``fieldcheck.sources.stored_tables``).  A job that is stopped leaves them as they
were; run again, it does all of its work once.  Every change of tests brings the
rollup up to date in the same step, by recomputing only the site-dates it touched.

A new folder first takes in the tables of ``data_dir``; later runs work on what is
stored there.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcheck.functions.columns import site_storage_name
from fieldcheck.operators import cleaning, failures, matrix, notes as note_ops, trends, verdicts
from fieldcheck.plans.defaults import MONTH_END, MONTH_START, QUARTER_END, QUARTER_START
from fieldcheck.schemas import DEVICE_DAYS, EQUIPMENT_NOTES, IMPORT_AUDIT, QUARANTINE, SITE_MOVES, STORED_TESTS
from fieldcheck.session import scratch_path
from fieldcheck.sinks.tables import export_csv, export_site_reports, write_table
from fieldcheck.sources.stored_tables import StoredTables
from fieldcheck.sources.tables import read_note_requests, read_notes, read_report_files, read_report_rows, read_sites, read_table, read_tests
from fieldcheck.sources.workbooks import decode_workbooks

DEFAULT_RESET = ("Redan 4",)
# Header texts and time formats of reports that imports used to turn away.
LATER_RULES = cleaning.ReadingRules(
    time_formats=(*cleaning.USUAL.time_formats, "dd.MM.yyyy HH:mm", "yyyy-MM-ddTHH:mm:ss"),
    more_headers=(("Equipment ID", "equipment_id"), ("Result", "outcome"), ("outcome ", "outcome")),
)

BY_DAY = ["site", "test_date"]
LAYOUTS = {
    "tests": (STORED_TESTS, BY_DAY),
    "device_days": (DEVICE_DAYS, BY_DAY),
    "notes": (EQUIPMENT_NOTES, ["site"]),
    "audit": (IMPORT_AUDIT, []),
    "quarantine": (QUARANTINE, []),
    "moves": (SITE_MOVES, []),
}


def open_tables(spark: SparkSession, tables_dir: str | None = None, data_dir: str | None = None, names: Iterable[str] = ("tests", "notes")) -> StoredTables:
    """The stored tables of a folder; a new one takes in the named tables of ``data_dir`` first."""
    tables = StoredTables(spark, tables_dir or scratch_path(spark, "tables"), LAYOUTS)
    if data_dir is not None and tables.is_new:
        if "tests" in names:
            seen = read_tests(spark, data_dir).withColumns({"file_id": F.lit(None).cast("bigint"), "row_no": F.col("source_row")})
            tables.add("tests", seen)
            update_device_days(tables)
        if "notes" in names:
            tables.add("notes", read_notes(spark, data_dir))
        tables.publish()
    return tables


def update_device_days(tables: StoredTables) -> None:
    """Recompute the rollup of exactly those site-dates whose tests have changed since the last published version.

    Site-dates without tests any more lose their rows.
    """
    days = tables.changed("tests")
    if days:
        tables.replace("device_days", verdicts.device_days(tables.read("tests", days)), days)


# Imports -------------------------------------------------------------------


def import_rows(tables: StoredTables, files: DataFrame, rows: DataFrame, rules: cleaning.ReadingRules = cleaning.USUAL) -> None:
    """Import the files that have no audit row yet: facts, set-aside rows, audit and rollup in one published step."""
    if tables.parts["audit"]:
        seen = tables.read("audit").select("file_id")
        files, rows = files.join(seen, "file_id", "left_anti"), rows.join(seen, "file_id", "left_anti")
    if files.isEmpty():
        return
    tables.add("tests", cleaning.import_reports(files, rows, rules=rules).withColumn("test_id", F.lit(None).cast("bigint")))
    tables.add("quarantine", cleaning.quarantine_bad_rows(files, rows, with_cells=True, rules=rules))
    tables.add("audit", cleaning.import_audit(files, rows, rules))
    update_device_days(tables)
    tables.publish()


def _imported(tables: StoredTables) -> DataFrame:
    return tables.read("tests").where("file_id IS NOT NULL").select(*cleaning.FACT_COLUMNS)


def import_reports(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Import the received report rows into the stored tests; returns all imported ones."""
    tables = open_tables(spark, tables_dir)
    import_rows(tables, read_report_files(spark, data_dir), read_report_rows(spark, data_dir))
    return _imported(tables)


def import_workbook_files(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Decode the received spreadsheet files and import their rows into the stored tests; returns all imported ones.

    Files that can't be read, or lack a required column, have an audit row with the
    reason.  Each file is decoded once, into a table in the shared folder.
    """
    tables = open_tables(spark, tables_dir)
    received = read_table(spark, data_dir, "workbook_files").withColumnRenamed("workbook_id", "file_id").drop("received_at")
    if tables.parts["audit"]:
        received = received.join(tables.read("audit").select("file_id"), "file_id", "left_anti")
    decoded = decode_workbooks(received, with_file_row=True)
    path = scratch_path(spark, "decoded")
    decoded.write.parquet(path)
    decoded = spark.read.schema(decoded.schema).parquet(path)
    files = decoded.where("row_no IS NULL").select("file_id", "site", "file_name", "headers")
    import_rows(tables, files, decoded.where("row_no IS NOT NULL").select("file_id", "row_no", "cells", "numeric", "date_1904"))
    return _imported(tables).withColumnRenamed("file_id", "workbook_id")


def undo_import(spark: SparkSession, data_dir: str, import_id: str | None = None, tables_dir: str | None = None) -> DataFrame:
    """Take back the import of one batch of files, by default the last received; returns the rollup afterwards.

    Only site-dates with rows of the batch are rewritten.  Its files lose their audit
    rows too, so that they can be imported again.
    """
    files = read_report_files(spark, data_dir)
    tables = open_tables(spark, tables_dir)
    if tables.is_new:
        import_rows(tables, files, read_report_rows(spark, data_dir))
    if import_id is None:
        last = files.orderBy(F.desc("received_at"), F.desc("file_id")).select("import_id").first()
        import_id = last and last.import_id
    remove_files(tables, files.where(F.col("import_id") == import_id).select("file_id"))
    return tables.read("device_days")


def remove_files(tables: StoredTables, files: DataFrame) -> None:
    """Remove all that was imported from the given files (``file_id``), and correct the rollup."""
    # One row per touched site-date; the partitions to rewrite are known before any of their rows are read.
    touched = {(r.site, str(r.test_date)) for r in tables.read("tests").join(files, "file_id", "left_semi").select(*BY_DAY).distinct().collect()}
    days = tables.folders("tests", lambda v: (v["site"], v["test_date"]) in touched)
    if days:
        tables.replace("tests", tables.read("tests", days).join(files, "file_id", "left_anti"), days)
        update_device_days(tables)
    for name in ("audit", "quarantine"):
        listed = tables.read(name)
        if not listed.join(files, "file_id", "left_semi").isEmpty():
            tables.replace(name, listed.join(files, "file_id", "left_anti"), [""])
    tables.publish()


def reimport_rejected_reports(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None, rules: cleaning.ReadingRules = LATER_RULES
) -> DataFrame:
    """Import what earlier imports turned away and ``rules`` can now read; returns the new rows.

    A row stays out if its file already has an imported one of the same device and
    second.  The audit and set-aside rows of the files concerned are corrected; a
    second run adds nothing.
    """
    files, rows = read_report_files(spark, data_dir), read_report_rows(spark, data_dir)
    tables = open_tables(spark, tables_dir)
    if tables.is_new:
        import_rows(tables, files, rows)
    audit = tables.read("audit")
    # Only files that were rejected, or had rows without a time, can give new rows.
    open_files = audit.where("status = 'rejected' OR bad_dates > 0").select("file_id")
    files, rows = files.join(open_files, "file_id", "left_semi"), rows.join(open_files, "file_id", "left_semi")
    have = tables.read("tests").join(open_files, "file_id", "left_semi").select(*(F.col(c).alias(f"_{c}") for c in cleaning.DEDUP_KEY), F.col("row_no").alias("_row"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cleaning.DEDUP_KEY]
    timed = cleaning.import_reports(files, rows, rules=rules, dedup_key=[*cleaning.DEDUP_KEY])
    fresh = timed.join(have, same, "left_anti").withColumn("test_id", F.lit(None).cast("bigint"))
    added = tables.add("tests", fresh)
    if added:
        new = tables.read_parts("tests", added)
        counts = new.groupBy("file_id").agg(F.count(F.lit(1)).alias("_new"))
        changed = counts.select("file_id")
        again = cleaning.import_audit(files.join(changed, "file_id", "left_semi"), rows.join(changed, "file_id", "left_semi"), rules)
        tables.replace("audit", audit.join(changed, "file_id", "left_anti").unionByName(again), [""])
        left = cleaning.quarantine_bad_rows(files.join(changed, "file_id", "left_semi"), rows, with_cells=True, rules=rules)
        tables.replace("quarantine", tables.read("quarantine").join(changed, "file_id", "left_anti").unionByName(left), [""])
        update_device_days(tables)
        tables.publish()
    return tables.read_parts("tests", added).select(*cleaning.FACT_COLUMNS)


# Sites ---------------------------------------------------------------------


def reset_sites(spark: SparkSession, data_dir: str, names: tuple[str, ...] = DEFAULT_RESET, tables_dir: str | None = None) -> DataFrame:
    """Take the named sites' partitions out of tests, notes and rollup; returns the tests that are left.

    No file of another site is read or written.
    """
    tables = open_tables(spark, tables_dir, data_dir)
    for name in ("tests", "notes", "device_days"):
        tables.drop(name, tables.folders(name, lambda values: values["site"] in names))
    tables.publish()
    return tables.read("tests").select("test_id", "site")


def site_moves(stored: DataFrame, sites: DataFrame) -> DataFrame:
    """Rows ``old_site``, ``new_site``: stored names that aren't registered but share a registered site's storage name."""
    owners = sites.groupBy("db_file").agg(F.min_by("site", "site_order").alias("new_site"))
    strange = stored.select("site").distinct().join(sites.select("site"), "site", "left_anti")
    return strange.select(F.col("site").alias("old_site"), site_storage_name("site").alias("db_file")).join(owners, "db_file").select("old_site", "new_site")


def merge_site_names(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Bring tests and notes stored under another spelling of a registered site back to that site.

    Returns one row per moved test and note.  Their rows are added beside those of the
    right site, the old names' partitions go, and the rollup follows, all in one step.
    A second run finds nothing to move.
    """
    tables = open_tables(spark, tables_dir, data_dir)
    names = tables.read("tests").select("site").union(tables.read("notes").select("site"))
    # At most one row per site name.
    moves = {r.old_site: r.new_site for r in site_moves(names, read_sites(spark, data_dir)).collect()}
    if not moves:
        return tables.read_parts("moves", set())
    moved = []
    for name, kind, row_id in (("tests", "test", "test_id"), ("notes", "note", "note_id")):
        old = tables.folders(name, lambda values: values["site"] in moves)
        new_site = F.create_map(*(F.lit(x) for pair in moves.items() for x in pair))[F.col("site")]
        rows = tables.read(name, old)
        moved.append(rows.select(F.lit(kind).alias("kind"), F.col(row_id).alias("row_id"), F.col("site").alias("old_site"), new_site.alias("new_site")))
        tables.add(name, rows.withColumn("site", new_site))
        tables.drop(name, old)
    log = tables.add("moves", moved[0].unionByName(moved[1]))
    update_device_days(tables)
    tables.publish()
    return tables.read_parts("moves", log)


# Notes ---------------------------------------------------------------------


def add_notes(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Add the requested notes under fresh ids, beside the stored ones; returns the added notes."""
    tables = open_tables(spark, tables_dir, data_dir, ["notes"])
    last = tables.read("notes").agg(F.coalesce(F.max("note_id"), F.lit(0))).first()[0]
    added = note_ops.add_notes(read_note_requests(spark, data_dir)).withColumn("note_id", F.col("request_id") + last)
    parts = tables.add("notes", added)
    tables.publish()
    stored = tables.read_parts("notes", parts).withColumn("request_id", F.col("note_id") - last)
    return stored.select("request_id", "site", "equipment_id", "note_text", "created_date", "created_by")


def delete_notes(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Apply the delete requests, rewriting only the sites they name; returns the notes that are left."""
    tables = open_tables(spark, tables_dir, data_dir, ["notes"])
    requests = read_note_requests(spark, data_dir)
    named = {r.site for r in requests.where("action = 'delete'").select("site").distinct().collect()}
    sites = tables.folders("notes", lambda values: values["site"] in named)
    if sites:
        tables.replace("notes", note_ops.delete_notes(tables.read("notes", sites), requests), sites)
        tables.publish()
    return tables.read("notes")


# Scheduled run -------------------------------------------------------------


def scheduled_report_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables_dir: str | None = None,
    start: str = QUARTER_START,
    end: str = QUARTER_END,
    matrix_start: str = MONTH_START,
    matrix_end: str = MONTH_END,
) -> DataFrame:
    """Import new report files, then rewrite the reports from the stored tables.

    The trend and the status matrix of each registered site are read from the
    device-day rollup, which the import keeps up to date; the failure report, its
    ranking and the date-by-site grid from the tests of the range.  Returns one row per
    written output with its row count.
    """
    base = out_dir.rstrip("/") if out_dir else scratch_path(spark, "scheduled")
    tables = open_tables(spark, tables_dir or f"{base}/tables", data_dir)
    import_rows(tables, read_report_files(spark, data_dir), read_report_rows(spark, data_dir))
    sites = read_sites(spark, data_dir)
    days = tables.read("device_days")
    in_range = verdicts.filter_dates(tables.read("tests"), start, end)

    def written(name: str, rows: DataFrame) -> DataFrame:
        write_table(rows, f"{base}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{base}/{name}")

    outputs = {"consolidated_trend": written("consolidated_trend", trends.consolidated_trend_of_days(verdicts.filter_dates(days, start, end), sites))}
    report = written("site_failures", failures.site_fail_export_rows(in_range, sites))
    outputs["consolidated_ranking"] = written("consolidated_ranking", failures.consolidated_ranking(report, sites))
    grid = trends.site_failure_grid(in_range, sites)
    export_site_reports(report, trends.site_failure_grid_wide(grid), f"{base}/site_fail_export")
    outputs["site_fail_export"] = report

    month = verdicts.filter_dates(days, matrix_start, matrix_end)
    active = month.join(sites.select("site"), "site", "left_semi").select("site").distinct()
    for site in sorted(r.site for r in active.collect()):
        cells = written(f"matrix_cells/{site.replace('/', '_')}", matrix.matrix_report(spark, month.where(F.col("site") == site)))
        export_csv(matrix.matrix_wide(cells), f"{base}/matrix/{site.replace('/', '_')}")
        outputs[f"matrix_report:{site}"] = cells
    return spark.createDataFrame([(name, rows.count(), base) for name, rows in outputs.items()], "output string, rows long, location string")
