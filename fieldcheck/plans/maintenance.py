"""Jobs that write one table each: the fact load, the device-day rollup and its
refresh, rows set aside by imports, the registry, and notes after requests.
Jobs that change several stored tables together are in ``fieldcheck.plans.stored``.

Tables are written below ``out_dir`` when given, else below a fresh folder
in the session's shared checkpoint folder; each job returns the written
table read back, so what it returns is what a later reader sees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcheck.operators import cleaning, device_sets, notes as note_ops, sites as site_ops, verdicts
from fieldcheck.operators.joins import only_registered
from fieldcheck.plans import reports, stored
from fieldcheck.plans.defaults import QUARTER_END, QUARTER_START, REFRESH_CUTOFF
from fieldcheck.schemas import EQUIPMENT_NOTES, SITE_REGISTRY
from fieldcheck.session import scratch_path
from fieldcheck.sinks.tables import (
    read_device_days,
    write_device_days,
    write_partitioned,
    write_table,
)
from fieldcheck.sources.tables import (
    read_note_requests,
    read_notes,
    read_report_files,
    read_report_rows,
    read_sites,
    read_tests,
)


DEFAULT_REMOVED = ("Anvil Hill",)


def _out(spark: SparkSession, purpose: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, purpose)


# Facts ---------------------------------------------------------------------


def load_site_tests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write registered sites' facts partitioned by site and test date; rerunning replaces."""
    path = _out(spark, "facts", out_dir)
    facts = reports.load_site_tests_frame(spark, data_dir)
    write_partitioned(facts, path, ["site", "test_date"], dynamic=False, sort_cols=["equipment_id", "time_tested"])
    back = spark.read.schema(facts.schema).parquet(path)
    return back.select(*facts.columns)


# Device-day rollup ---------------------------------------------------------


def build_device_days(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the device-day rollup from all facts and store it by site and test date."""
    path = _out(spark, "device-days", out_dir)
    write_device_days(verdicts.device_days(read_tests(spark, data_dir)), path, dynamic=False)
    return read_device_days(spark, path)


def refresh_rollup(spark: SparkSession, all_tests: DataFrame, batch: DataFrame, path: str) -> None:
    """Recompute only the (site, test date) partitions a batch touches, from all their rows."""
    touched = verdicts.with_test_date(verdicts.known_devices(batch)).select("site", "test_date").distinct()
    _recompute_days(spark, all_tests, touched, path)


def _recompute_days(spark: SparkSession, tests: DataFrame, touched: DataFrame, path: str) -> None:
    """Replace the rollup's partitions of the given site-dates, written out first so that their size is known.

    Dynamic partition overwrite replaces exactly those partitions, so a run
    restarted after a stop gives the same table.
    """
    path_of_keys = scratch_path(spark, "touched-days")
    write_table(touched.select("site", "test_date"), path_of_keys)
    keys = spark.read.schema("site string, test_date date").parquet(path_of_keys)
    # The dates also reach the scan, as a filter that skips partitions or row groups.
    dates = [r.test_date for r in keys.select("test_date").distinct().collect()]
    rows = verdicts.with_test_date(tests).where(F.col("test_date").isin(dates)).join(keys, ["site", "test_date"], "left_semi")
    write_device_days(verdicts.device_days(rows), path)


def refresh_device_days(spark: SparkSession, data_dir: str, cutoff: str = REFRESH_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Rollup of rows stored up to ``cutoff``, then refreshed with the rows stored after it."""
    path = _out(spark, "device-days-refresh", out_dir)
    tests = read_tests(spark, data_dir)
    stamp = F.lit(dt.datetime.fromisoformat(cutoff).isoformat(sep=" ")).cast("timestamp_ntz")
    write_device_days(verdicts.device_days(tests.where(F.col("imported_at") <= stamp)), path)
    refresh_rollup(spark, tests, tests.where(F.col("imported_at") > stamp), path)
    return read_device_days(spark, path)


def quarantine_bad_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the rows of accepted workbooks that import drops, with their cells and the reason."""
    path = _out(spark, "quarantine", out_dir)
    files, rows = read_report_files(spark, data_dir), read_report_rows(spark, data_dir)
    write_table(cleaning.quarantine_bad_rows(files, rows, with_cells=True), path)
    return spark.read.parquet(path).select("file_id", "row_no", "reason")


def rolling_device_counts(
    spark: SparkSession, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END, days: int = 30, out_dir: str | None = None
) -> DataFrame:
    """Different devices tested and failing in the report range that ends on each day, per registered site and over all.

    The daily device sets are stored first and serve any other range as well
    (``device_sets.trailing_counts``).
    """
    base = _out(spark, "device-sets", out_dir)
    worst = verdicts.worst_daily_outcomes(only_registered(read_tests(spark, data_dir), read_sites(spark, data_dir)))
    write_table(worst, f"{base}/days")
    worst = spark.read.schema(worst.schema).parquet(f"{base}/days")
    write_table(device_sets.number_devices(worst), f"{base}/numbers")
    numbers = spark.read.schema("equipment_id string, number int").parquet(f"{base}/numbers")
    write_table(device_sets.daily_sets(worst, numbers), f"{base}/sets")
    sets = spark.read.schema(device_sets.SETS).parquet(f"{base}/sets")
    return device_sets.trailing_counts(sets, dt.date.fromisoformat(start), dt.date.fromisoformat(end), days)


# Registry and notes maintenance --------------------------------------------


def register_sites(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the registry with new site names added; a second run adds nothing."""
    path = _out(spark, "registry", out_dir)
    updated = site_ops.register_sites(read_sites(spark, data_dir), read_tests(spark, data_dir))
    write_table(updated.coalesce(1), path)
    return spark.read.schema(SITE_REGISTRY).parquet(path)


def remove_sites(spark: SparkSession, data_dir: str, names=DEFAULT_REMOVED, purge: bool = False, out_dir: str | None = None) -> DataFrame:
    """Write the registry without the named sites; with ``purge`` the stored tests and notes lose them too."""
    base = _out(spark, "registry-remove", out_dir)
    write_table(site_ops.remove_sites(read_sites(spark, data_dir), names).coalesce(1), f"{base}/registry")
    if purge:
        stored.reset_sites(spark, data_dir, tuple(names), f"{base}/tables")
    return spark.read.schema(SITE_REGISTRY).parquet(f"{base}/registry")


def apply_note_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the notes table after applying the requests, as a whole new version."""
    path = _out(spark, "notes", out_dir)
    after = note_ops.apply_note_requests(read_notes(spark, data_dir), read_note_requests(spark, data_dir))
    write_table(after, path)
    return spark.read.schema(EQUIPMENT_NOTES).parquet(path)
