"""Repeat-failure reports: failed days, usual serials, rankings and streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcheck.functions.columns import is_fail
from fieldcheck.operators.joins import attach_site_order, only_registered
from fieldcheck.operators.ranking import global_row_number
from fieldcheck.operators.verdicts import known_devices


def failed_dates(tests: DataFrame) -> DataFrame:
    """Distinct (site, device, date) with a failing row.

    Failing rows are filtered before the shuffle, so the skewed pooled
    device only contributes its (few) failing dates.
    """
    return (
        known_devices(tests)
        .where(is_fail("outcome"))
        .select("site", "equipment_id", "test_date")
        .distinct()
    )


def failed_days(tests: DataFrame) -> DataFrame:
    """Per site and device, distinct dates with a failing row; never-failing devices absent."""
    return failed_dates(tests).groupBy("site", "equipment_id").agg(
        F.count(F.lit(1)).alias("failed_days")
    )


def modal_serial(tests: DataFrame) -> DataFrame:
    """Per site and device, the most frequent non-NULL serial (ties: smallest), '' if none.

    Rows are counted per serial first, by partial aggregation in every task, so
    only one row per device and serial is left to choose from.
    """
    counts = known_devices(tests).groupBy("site", "equipment_id", "serial").agg(F.count(F.lit(1)).alias("n"))
    most = F.when(F.col("serial").isNotNull(), F.struct(-F.col("n"), F.col("serial")))
    return counts.groupBy("site", "equipment_id").agg(F.coalesce(F.min_by("serial", most), F.lit("")).alias("serial"))


def site_fail_report(tests: DataFrame) -> DataFrame:
    """Per site and device with failed days >= 1: usual serial and failed-day count.

    Both figures come out of one aggregation over the scan: the serial
    mode and the set of failing dates (bounded by the days in range).
    """
    agg = known_devices(tests).groupBy("site", "equipment_id").agg(
        F.coalesce(F.mode("serial", deterministic=True), F.lit("")).alias("serial"),
        F.size(F.collect_set(F.when(is_fail("outcome"), F.col("test_date")))).cast("long").alias(
            "failed_days"
        ),
    )
    return agg.where(F.col("failed_days") > 0)


def site_fail_export_rows(tests: DataFrame, sites: DataFrame) -> DataFrame:
    """The per-site failure report restricted to registered sites."""
    return site_fail_report(only_registered(tests, sites)).select(
        "site", "equipment_id", "serial", "failed_days"
    )


def cross_site_failed_days(site_report: DataFrame, sites: DataFrame) -> DataFrame:
    """Failed days summed over registered sites; serial of the first registered failing site."""
    ordered = attach_site_order(site_report, sites)
    return ordered.groupBy("equipment_id").agg(
        F.min_by("serial", "site_order").alias("serial"),
        F.sum("failed_days").cast("long").alias("total_failed_days"),
    )


def sites_affected(tests: DataFrame, sites: DataFrame) -> DataFrame:
    """Per failing device, its sorted distinct failing registered sites joined by ', '."""
    fails = known_devices(only_registered(tests, sites)).where(is_fail("outcome"))
    pairs = fails.select("equipment_id", "site").distinct()
    agg = pairs.groupBy("equipment_id").agg(F.sort_array(F.collect_list("site")).alias("names"))
    return agg.select(
        "equipment_id",
        F.array_join("names", ", ").alias("sites_affected"),
        F.size("names").alias("site_count"),
    )


def consolidated_ranking(site_report: DataFrame, sites: DataFrame) -> DataFrame:
    """Rank devices over all registered sites by total failed days.

    One aggregation per device collects the total, the first registered
    site's serial and the failing site names (bounded by the registry).
    The rank is a distributed row number over the aggregated devices.
    """
    ordered = attach_site_order(site_report, sites)
    per_device = ordered.groupBy("equipment_id").agg(
        F.min_by("serial", "site_order").alias("serial"),
        F.sum("failed_days").cast("long").alias("total_failed_days"),
        F.array_join(F.sort_array(F.collect_set("site")), ", ").alias("sites_affected"),
    )
    ranked = global_row_number(per_device, ["-total_failed_days", "equipment_id"], "rank")
    return ranked.select("rank", "equipment_id", "serial", "total_failed_days", "sites_affected")


def top_per_site(df: DataFrame, measure: str, k: int) -> DataFrame:
    """Top ``k`` devices per site by a measure, ties by device id; ranks never shared."""
    w = Window.partitionBy("site").orderBy(F.desc(measure), F.asc("equipment_id"))
    ranked = df.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("site", "rank", "equipment_id", measure)


def most_failed(failed: DataFrame, k: int = 10) -> DataFrame:
    return top_per_site(failed, "failed_days", k)


def failing_device_count(failed: DataFrame) -> DataFrame:
    return failed.groupBy("site").agg(F.count(F.lit(1)).alias("failing_devices"))


def repeat_failure_devices(tests: DataFrame, min_days: int = 3) -> DataFrame:
    """Devices failing on at least ``min_days`` dates, with first and last failed date."""
    agg = failed_dates(tests).groupBy("site", "equipment_id").agg(
        F.count(F.lit(1)).alias("failed_days"),
        F.min("test_date").alias("first_fail_date"),
        F.max("test_date").alias("last_fail_date"),
    )
    return agg.where(F.col("failed_days") >= min_days)


def failure_streaks(device_days: DataFrame) -> DataFrame:
    """Maximal runs of consecutive failed calendar days per site and device.

    Gaps and islands: within a device, a failed date minus its row number
    is constant along a run.  The window holds one row per failed date of
    one device, which the calendar bounds.
    """
    fails = device_days.where("any_failed").select("site", "equipment_id", "test_date")
    w = Window.partitionBy("site", "equipment_id").orderBy("test_date")
    islands = fails.withColumn(
        "island", F.date_sub(F.col("test_date"), F.row_number().over(w))
    )
    runs = islands.groupBy("site", "equipment_id", "island").agg(
        F.min("test_date").alias("streak_start"), F.max("test_date").alias("streak_end")
    )
    return runs.select(
        "site",
        "equipment_id",
        "streak_start",
        "streak_end",
        (F.datediff("streak_end", "streak_start") + 1).alias("days"),
    )


def failing_devices_with_notes(failed: DataFrame, notes: DataFrame) -> DataFrame:
    """Failed-day rows with the device's note count and newest note text at the same site."""
    per_device = notes.groupBy("site", "equipment_id").agg(
        F.count(F.lit(1)).alias("note_count"),
        F.max_by("note_text", F.struct("created_date", "note_id")).alias("latest_note"),
    )
    joined = failed.join(per_device, ["site", "equipment_id"], "left")
    return joined.select(
        "site",
        "equipment_id",
        "failed_days",
        F.coalesce("note_count", F.lit(0)).cast("long").alias("note_count"),
        "latest_note",
    )
