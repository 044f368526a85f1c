"""Reports served from the stored device-day rollup.

The rollup (``maintenance.build_device_days``, kept current by
``maintenance.refresh_device_days`` or the streaming rollup) holds one row per
site, device and date, partitioned by site and test date.  Every report that
only needs daily verdicts can read it instead of the raw test rows: a date
range prunes partitions, and the rows read are device-days, far fewer than
tests.  Results equal the same reports computed from the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcheck.operators import failures, matrix, profile, trends
from fieldcheck.operators.joins import attach_site_order, only_registered
from fieldcheck.operators.verdicts import filter_dates
from fieldcheck.plans.defaults import DEFAULT_SITE, MONTH_END, MONTH_START, QUARTER_END, QUARTER_START
from fieldcheck.sinks.tables import read_device_days
from fieldcheck.sources.tables import read_sites


def rollup(spark: SparkSession, rollup_path: str, start: str | None = None, end: str | None = None) -> DataFrame:
    days = read_device_days(spark, rollup_path)
    return days if start is None else filter_dates(days, start, end)


def consolidated_trend(spark: SparkSession, rollup_path: str, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    sites = read_sites(spark, data_dir)
    days = only_registered(rollup(spark, rollup_path, start, end), sites)
    trend = attach_site_order(trends.daily_trend(days), sites)
    return trend.select("site", "site_order", "test_date", "pass", "fail", "total_tests", "failure_rate")


def daily_trend(spark: SparkSession, rollup_path: str, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    return trends.daily_trend(rollup(spark, rollup_path, start, end))


def daily_failed_devices(spark: SparkSession, rollup_path: str, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    return trends.daily_failed_devices(rollup(spark, rollup_path, start, end))


def verdict_disagreement(spark: SparkSession, rollup_path: str, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    return trends.verdict_disagreement(rollup(spark, rollup_path, start, end))


def daily_kpis(spark: SparkSession, rollup_path: str, start: str = MONTH_START, end: str = MONTH_END) -> DataFrame:
    return matrix.daily_kpis(rollup(spark, rollup_path, start, end))


def first_test_failures(spark: SparkSession, rollup_path: str, start: str = MONTH_START, end: str = MONTH_END) -> DataFrame:
    return matrix.first_test_failures(rollup(spark, rollup_path, start, end))


def failed_days(spark: SparkSession, rollup_path: str, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    fails = rollup(spark, rollup_path, start, end).where("any_failed")
    return fails.groupBy("site", "equipment_id").agg(F.count(F.lit(1)).alias("failed_days"))


def failure_streaks(spark: SparkSession, rollup_path: str) -> DataFrame:
    return failures.failure_streaks(rollup(spark, rollup_path))


def site_week_summary(spark: SparkSession, rollup_path: str, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    days = only_registered(rollup(spark, rollup_path, start, end), read_sites(spark, data_dir))
    return profile.site_week_summary(days)


def matrix_report(spark: SparkSession, rollup_path: str, site: str = DEFAULT_SITE, start: str = MONTH_START, end: str = MONTH_END) -> DataFrame:
    days = rollup(spark, rollup_path, start, end).where(F.col("site") == site)
    return matrix.matrix_report(spark, days)
