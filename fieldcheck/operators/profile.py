"""Whole-history statistics: site profiles, outcome shares and test activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldcheck.functions.columns import floor_time, format_hhmm, outcome_label
from fieldcheck.operators.failures import top_per_site
from fieldcheck.operators.verdicts import known_devices

# log2 of the nominal entries of the theta sketches behind the estimated
# distinct counts: exact up to 16,384 distinct values, about 0.8% relative
# standard error above.
THETA_LG_ENTRIES = 14


def site_profile(tests: DataFrame) -> DataFrame:
    """Rows, first and last date and exact distinct devices per site.

    Distinct devices are counted in two steps (per device, then per site)
    instead of a distinct aggregate, so no row is duplicated by an expand
    and the first step is partially aggregated before its shuffle.
    """
    per_device = tests.groupBy("site", "equipment_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("test_date").alias("first_date"),
        F.max("test_date").alias("last_date"),
    )
    return per_device.groupBy("site").agg(
        F.sum("n").cast("long").alias("total_records"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("equipment_id").alias("unique_equipment"),
    )


def approx_site_profile(tests: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Site profile with the distinct device count estimated by a theta sketch (one shuffle)."""
    return tests.groupBy("site").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.min("test_date").alias("first_date"),
        F.max("test_date").alias("last_date"),
        F.theta_sketch_estimate(F.theta_sketch_agg("equipment_id", lg_entries)).alias(
            "approx_equipment"
        ),
    )


def approx_daily_devices(tests: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Estimated distinct devices and exact row count per site and date."""
    agg = tests.groupBy("site", "test_date").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("equipment_id", lg_entries)).alias(
            "approx_devices"
        ),
        F.count(F.lit(1)).alias("test_rows"),
        F.count("equipment_id").alias("known"),
    )
    return agg.where(F.col("known") > 0).drop("known")


def outcome_distribution(tests: DataFrame) -> DataFrame:
    """Count and share of rows per site and raw outcome text; NULL is its own group."""
    counts = tests.groupBy("site", "outcome").agg(F.count(F.lit(1)).alias("records"))
    site_total = F.sum("records").over(Window.partitionBy("site"))
    return counts.select(
        "site",
        "outcome",
        outcome_label("outcome").alias("label"),
        "records",
        (F.col("records") / site_total).alias("share"),
    )


def tested_days(tests: DataFrame) -> DataFrame:
    """Distinct tested dates per site and device, over whatever rows are given."""
    days = known_devices(tests).select("site", "equipment_id", "test_date").distinct()
    return days.groupBy("site", "equipment_id").agg(F.count(F.lit(1)).alias("tested_days"))


def most_tested(days: DataFrame, k: int = 5) -> DataFrame:
    return top_per_site(days, "tested_days", k)


def interval_counts(tests: DataFrame, minutes: int = 30) -> DataFrame:
    """Raw rows per device, date and n-minute interval, labelled by its start 'HH:mm'."""
    rows = known_devices(tests).select(
        "site", "equipment_id", "test_date", floor_time("time_tested", minutes).alias("bucket")
    )
    counts = rows.groupBy("site", "equipment_id", "test_date", "bucket").agg(
        F.count(F.lit(1)).alias("test_count")
    )
    return counts.select(
        "site", "equipment_id", "test_date", format_hhmm("bucket").alias("interval"), "test_count"
    )


def overdue_devices(tests: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Devices whose latest test date is before ``as_of - (days - 1)``."""
    end = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    cutoff = end - dt.timedelta(days=days - 1)
    latest = (
        known_devices(tests)
        .where(F.col("test_date") <= F.lit(end))
        .groupBy("site", "equipment_id")
        .agg(F.max("test_date").alias("last_test_date"))
    )
    return latest.where(F.col("last_test_date") < F.lit(cutoff)).select(
        "site",
        "equipment_id",
        "last_test_date",
        F.datediff(F.lit(end), F.col("last_test_date")).alias("days_since"),
    )


def device_test_gaps(tests: DataFrame) -> DataFrame:
    """Per site and device tested on two or more dates: the longest run of untested days.

    ``gap_days`` counts the calendar days strictly between two consecutive
    tested dates (0 when the device was tested every day between its first
    and last test); ``gap_start`` and ``gap_end`` bound the earliest longest
    run.  The window holds one row per tested date of one device.
    """
    days = known_devices(tests).select("site", "equipment_id", "test_date").distinct()
    w = Window.partitionBy("site", "equipment_id").orderBy("test_date")
    paired = days.withColumn("next_date", F.lead("test_date").over(w)).where(F.col("next_date").isNotNull())
    gap = F.datediff("next_date", "test_date") - 1
    per_device = paired.groupBy("site", "equipment_id").agg(
        F.max_by(F.struct("test_date", "next_date"), F.struct(gap, -F.unix_date("test_date"))).alias("g"),
        F.max(gap).alias("gap_days"),
        (F.count(F.lit(1)) + 1).alias("tested_days"),
    )
    has_gap = F.col("gap_days") > 0
    return per_device.select(
        "site",
        "equipment_id",
        F.col("tested_days").cast("long").alias("tested_days"),
        F.col("gap_days").cast("int").alias("gap_days"),
        F.when(has_gap, F.date_add("g.test_date", 1)).alias("gap_start"),
        F.when(has_gap, F.date_sub("g.next_date", 1)).alias("gap_end"),
    )


def week_start(d: str) -> Column:
    """Monday of the ISO week holding a date."""
    return F.date_sub(F.col(d), (F.dayofweek(F.col(d)) + 5) % 7)


def site_week_summary(device_days: DataFrame) -> DataFrame:
    """Per site and week (from Monday): devices tested, device-days, worst and first-test failures.

    Two partial aggregations: per (site, week, device), then per (site, week).
    """
    per_device = device_days.withColumn("week_start", week_start("test_date")).groupBy(
        "site", "week_start", "equipment_id"
    ).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if("any_failed").alias("failed"),
        F.count_if("first_failed").alias("first_failed"),
    )
    agg = per_device.groupBy("site", "week_start").agg(
        F.count(F.lit(1)).alias("devices"),
        F.sum("days").cast("long").alias("device_days"),
        F.sum("failed").cast("long").alias("failed_device_days"),
        F.sum("first_failed").cast("long").alias("first_test_failures"),
    )
    return agg.withColumn("first_failure_rate", F.col("first_test_failures") / F.col("device_days"))
