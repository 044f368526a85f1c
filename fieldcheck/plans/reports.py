"""Report jobs over the stored test facts.

Each job reads the stored tables from ``data_dir`` and returns a lazy
DataFrame; nothing is collected except small bounded lists (tested dates of
one matrix, active site names).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcheck.operators import failures, matrix, profile, trends, verdicts
from fieldcheck.operators.joins import attach_site_order, only_registered, registered_tests as _registered
from fieldcheck.plans.defaults import (
    AS_OF,
    DEFAULT_MATRIX_PATTERN,
    DEFAULT_SITE,
    MONTH_END,
    MONTH_START,
    QUARTER_END,
    QUARTER_START,
)
from fieldcheck.sources.tables import read_notes, read_sites, read_tests


def _tests_in(spark: SparkSession, data_dir: str, start: str, end: str) -> DataFrame:
    return verdicts.filter_dates(read_tests(spark, data_dir), start, end)


def _site_tests(spark: SparkSession, data_dir: str, site: str, start: str, end: str) -> DataFrame:
    return _tests_in(spark, data_dir, start, end).where(F.col("site") == site)


# Ranges and registry -------------------------------------------------------


def filter_dates(spark: SparkSession, data_dir: str, start: str = MONTH_START, end: str = MONTH_END) -> DataFrame:
    """Test rows whose calendar date is in [start, end]."""
    return _tests_in(spark, data_dir, start, end).select(
        "test_id", "site", "equipment_id", "serial", "time_tested", "outcome", "test_date"
    )


def recent_tests(spark: SparkSession, data_dir: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Test rows from ``days`` days before ``as_of`` through ``as_of``."""
    tests = verdicts.recent_tests(read_tests(spark, data_dir), as_of, days)
    return tests.select("test_id", "site", "equipment_id", "time_tested", "outcome", "test_date")


def registered_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows of registered sites with the registry position."""
    tests = _registered(read_tests(spark, data_dir), read_sites(spark, data_dir))
    return tests.select("test_id", "site", "site_order", "equipment_id", "time_tested", "outcome")


# Verdicts ----------------------------------------------------------------


def minute_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.minute_outcomes(read_tests(spark, data_dir))


def first_daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.first_daily_outcomes(read_tests(spark, data_dir))


def worst_daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.worst_daily_outcomes(read_tests(spark, data_dir))


def device_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both daily verdicts per (site, device, date) over all history."""
    return verdicts.device_days(read_tests(spark, data_dir))


# Trends ------------------------------------------------------------------


def consolidated_trend(spark: SparkSession, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    """Daily pass/fail device counts and failure rate for every registered site."""
    return trends.consolidated_trend(_tests_in(spark, data_dir, start, end), read_sites(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    """The daily trend for every site name in the facts, registered or not."""
    return trends.daily_trend(verdicts.worst_daily_outcomes(_tests_in(spark, data_dir, start, end)))


def trend_extent(spark: SparkSession, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    return trends.trend_extent(consolidated_trend(spark, data_dir, start, end))


def trend_series(spark: SparkSession, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END, measure: str = "rate") -> DataFrame:
    return trends.trend_series(consolidated_trend(spark, data_dir, start, end), measure)


def rolling_failure_rate(spark: SparkSession, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END, days: int = 7) -> DataFrame:
    return trends.rolling_failure_rate(consolidated_trend(spark, data_dir, start, end), days)


def verdict_disagreement(spark: SparkSession, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    return trends.verdict_disagreement(verdicts.device_days(_tests_in(spark, data_dir, start, end)))


def daily_failed_devices(spark: SparkSession, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    return trends.daily_failed_devices(verdicts.worst_daily_outcomes(_tests_in(spark, data_dir, start, end)))


def failure_dates(spark: SparkSession, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    return trends.failure_dates(_tests_in(spark, data_dir, start, end), read_sites(spark, data_dir))


def site_failure_grid(spark: SparkSession, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    return trends.site_failure_grid(_tests_in(spark, data_dir, start, end), read_sites(spark, data_dir))


# Failures and rankings ---------------------------------------------------


def failed_days(spark: SparkSession, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    return failures.failed_days(_tests_in(spark, data_dir, start, end))


def modal_serial(spark: SparkSession, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    return failures.modal_serial(_tests_in(spark, data_dir, start, end))


def site_fail_export(spark: SparkSession, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    """Per registered site, failing devices with their usual serial and failed days."""
    return failures.site_fail_export_rows(_tests_in(spark, data_dir, start, end), read_sites(spark, data_dir))


def cross_site_failed_days(spark: SparkSession, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    sites = read_sites(spark, data_dir)
    report = failures.site_fail_export_rows(_tests_in(spark, data_dir, start, end), sites)
    return failures.cross_site_failed_days(report, sites)


def sites_affected(spark: SparkSession, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    return failures.sites_affected(_tests_in(spark, data_dir, start, end), read_sites(spark, data_dir))


def consolidated_ranking(spark: SparkSession, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    """Devices ranked across registered sites by total failed days."""
    sites = read_sites(spark, data_dir)
    report = failures.site_fail_export_rows(_tests_in(spark, data_dir, start, end), sites)
    return failures.consolidated_ranking(report, sites)


def failing_device_count(spark: SparkSession, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    return failures.failing_device_count(failed_days(spark, data_dir, start, end))


def most_failed(spark: SparkSession, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END, k: int = 10) -> DataFrame:
    return failures.most_failed(failed_days(spark, data_dir, start, end), k)


def repeat_failure_devices(spark: SparkSession, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END, min_days: int = 3) -> DataFrame:
    return failures.repeat_failure_devices(_tests_in(spark, data_dir, start, end), min_days)


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.failure_streaks(verdicts.worst_daily_outcomes(read_tests(spark, data_dir)))


def failing_devices_with_notes(spark: SparkSession, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    return failures.failing_devices_with_notes(
        failed_days(spark, data_dir, start, end), read_notes(spark, data_dir)
    )


# Status matrix -----------------------------------------------------------


def _first_days(spark: SparkSession, data_dir: str, site: str, start: str, end: str) -> DataFrame:
    return verdicts.first_daily_outcomes(_site_tests(spark, data_dir, site, start, end))


def status_matrix(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE, start: str = MONTH_START, end: str = MONTH_END) -> DataFrame:
    tests = _site_tests(spark, data_dir, site, start, end)
    # The dates alone don't need the verdicts.
    dates = sorted(r.test_date for r in verdicts.known_devices(tests).select("test_date").distinct().collect())
    return matrix.status_matrix(verdicts.first_daily_outcomes(tests), dates)


def first_test_failures(spark: SparkSession, data_dir: str, start: str = MONTH_START, end: str = MONTH_END) -> DataFrame:
    return matrix.first_test_failures(verdicts.first_daily_outcomes(_tests_in(spark, data_dir, start, end)))


def daily_kpis(spark: SparkSession, data_dir: str, start: str = MONTH_START, end: str = MONTH_END) -> DataFrame:
    return matrix.daily_kpis(verdicts.first_daily_outcomes(_tests_in(spark, data_dir, start, end)))


def matrix_report(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE, start: str = MONTH_START, end: str = MONTH_END) -> DataFrame:
    """The status matrix of one site as cells, with totals and daily metric rows."""
    return matrix.matrix_report(spark, _first_days(spark, data_dir, site, start, end))


def sort_report(spark: SparkSession, data_dir: str, column: str = matrix.FAILED_COLUMN, descending: bool = True) -> DataFrame:
    return matrix.sort_report(matrix_report(spark, data_dir), column, descending)


def search_matrix(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_MATRIX_PATTERN) -> DataFrame:
    matrix.check_pattern(spark, pattern)
    return matrix.search_matrix(matrix.row_labels(_site_tests(spark, data_dir, DEFAULT_SITE, MONTH_START, MONTH_END)), pattern)


def tag_rows(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_MATRIX_PATTERN, site: str = DEFAULT_SITE) -> DataFrame:
    matrix.check_pattern(spark, pattern)
    noted = read_notes(spark, data_dir).where(F.col("site") == site)
    return matrix.tag_rows(matrix.row_labels(_site_tests(spark, data_dir, site, MONTH_START, MONTH_END)), noted, pattern)


# Profiles and activity ---------------------------------------------------


def site_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.site_profile(read_tests(spark, data_dir))


def approx_site_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_site_profile(read_tests(spark, data_dir))


def approx_daily_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_daily_devices(read_tests(spark, data_dir))


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.outcome_distribution(read_tests(spark, data_dir))


def tested_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.tested_days(read_tests(spark, data_dir))


def most_tested(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return profile.most_tested(tested_days(spark, data_dir), k)


def interval_counts(spark: SparkSession, data_dir: str, start: str = MONTH_START, end: str = MONTH_END) -> DataFrame:
    return profile.interval_counts(_tests_in(spark, data_dir, start, end))


def overdue_devices(spark: SparkSession, data_dir: str, as_of: str = AS_OF, days: int = 7) -> DataFrame:
    return profile.overdue_devices(read_tests(spark, data_dir), as_of, days)


def load_site_tests_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts of registered sites with registry position and test date."""
    tests = attach_site_order(read_tests(spark, data_dir), read_sites(spark, data_dir))
    return tests.select(
        "test_id", "site", "site_order", "equipment_id", "serial", "equipment_type", "employee_id",
        "technician_name", "section", "shift", "time_tested", "gas_type", "measured_value", "outcome",
        "source_file", "source_row", "imported_at", "test_date",
    )


def device_test_gaps(spark: SparkSession, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    """Longest run of untested days per device in a range, to find skipped routine tests."""
    return profile.device_test_gaps(_tests_in(spark, data_dir, start, end))


def site_week_summary(spark: SparkSession, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    """Weekly devices tested and failures per registered site, for safety meetings."""
    tests = only_registered(_tests_in(spark, data_dir, start, end), read_sites(spark, data_dir))
    return profile.site_week_summary(verdicts.device_days(tests))
