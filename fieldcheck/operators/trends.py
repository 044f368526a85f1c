"""Daily trends over the worst-of-day verdict, per site and across sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcheck.functions.columns import is_fail, safe_ratio
from fieldcheck.operators.joins import attach_site_order, only_registered
from fieldcheck.operators.verdicts import known_devices, worst_daily_outcomes
from fieldcheck.session import shared_dir


def daily_trend(device_days: DataFrame) -> DataFrame:
    """Per site and date: pass and fail device counts and the failure rate.

    Counts are of devices tested (device-days), not of test rows.
    """
    agg = device_days.groupBy("site", "test_date").agg(
        F.count_if("any_failed").alias("fail"), F.count(F.lit(1)).alias("total_tests")
    )
    return agg.select(
        "site",
        "test_date",
        (F.col("total_tests") - F.col("fail")).alias("pass"),
        "fail",
        "total_tests",
        safe_ratio("fail", "total_tests").alias("failure_rate"),
    )


def consolidated_trend(tests: DataFrame, sites: DataFrame) -> DataFrame:
    """The daily trend of every registered site, with its registry position.

    Rates stay per site; they are never pooled.  Unregistered site names are
    dropped before the aggregation with a broadcast semi-join.
    """
    return consolidated_trend_of_days(worst_daily_outcomes(only_registered(tests, sites)), sites)


def consolidated_trend_of_days(device_days: DataFrame, sites: DataFrame) -> DataFrame:
    """The same trend from device-days that have been worked out before."""
    trend = attach_site_order(daily_trend(only_registered(device_days, sites)), sites)
    return trend.select(
        "site", "site_order", "test_date", "pass", "fail", "total_tests", "failure_rate"
    )


def trend_extent(trend: DataFrame) -> DataFrame:
    """Peak daily failures and number of dates per site, plus an all-sites row (site NULL)."""
    return trend.rollup("site").agg(
        F.max("fail").cast("long").alias("peak_fail"),
        F.count_distinct("test_date").alias("dates"),
    )


def trend_series(trend: DataFrame, measure: str = "rate") -> DataFrame:
    """Date-ordered chart points per site: failure rate in percent, or failed devices."""
    if measure == "rate":
        value = F.col("failure_rate") * 100.0
    elif measure == "count":
        value = F.col("fail").cast("double")
    else:
        raise ValueError("measure must be 'rate' or 'count'")
    w = Window.partitionBy("site").orderBy("test_date")
    return trend.select(
        "site",
        F.row_number().over(w).alias("position"),
        "test_date",
        value.alias("value"),
    )


def rolling_failure_rate(trend: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day sums of failed and tested devices per site and their ratio.

    The frame is a range over the day number, so dates without rows add
    nothing and no calendar filling is needed.
    """
    day_no = F.unix_date("test_date")
    w = Window.partitionBy("site").orderBy(day_no).rangeBetween(-(days - 1), 0)
    rolled = trend.select(
        "site",
        "test_date",
        F.sum("fail").over(w).cast("long").alias("rolling_fail"),
        F.sum("total_tests").over(w).cast("long").alias("rolling_total"),
    )
    return rolled.withColumn("rolling_rate", safe_ratio("rolling_fail", "rolling_total"))


def verdict_disagreement(device_days: DataFrame) -> DataFrame:
    """Per site and date, device-days whose first minute passes but which fail later."""
    agg = device_days.groupBy("site", "test_date").agg(
        F.count_if(~F.col("first_failed") & F.col("any_failed")).alias("hidden_failures"),
        F.count_if("any_failed").alias("any_failures"),
    )
    return agg.where(F.col("hidden_failures") > 0)


def daily_failed_devices(device_days: DataFrame) -> DataFrame:
    """Devices with a failed day per site and date; dates without failures are absent."""
    return (
        device_days.where("any_failed")
        .groupBy("site", "test_date")
        .agg(F.count(F.lit(1)).alias("failed_devices"))
    )


def failure_dates(tests: DataFrame, sites: DataFrame) -> DataFrame:
    """Distinct dates on which any registered site has a failing row."""
    fails = known_devices(only_registered(tests, sites)).where(is_fail("outcome"))
    return fails.select("test_date").distinct()


def site_failure_grid(tests: DataFrame, sites: DataFrame) -> DataFrame:
    """Failed devices per failure date and active registered site, zero-filled.

    One pass over the rows builds a small per (site, date) table: the
    number of devices whose worst verdict fails that date (rows without a
    device id make a site active but are no device).  It is materialised in
    the shared checkpoint folder, the active site names (bounded by the
    registry) are read from it, and the grid is a pivot over those names,
    unpivoted again, so no cross join is needed; missing cells become 0.
    """
    shared_dir(tests.sparkSession)
    registered = only_registered(tests, sites)
    per_device = registered.groupBy("site", "equipment_id", "test_date").agg(
        F.bool_or(is_fail("outcome")).alias("any_failed")
    )
    site_dates = (
        per_device.groupBy("site", "test_date")
        .agg(F.count_if(F.col("any_failed") & F.col("equipment_id").isNotNull()).alias("failed_devices"))
        .checkpoint()
    )
    active = sorted(r["site"] for r in site_dates.select("site").distinct().collect())
    failing = site_dates.where(F.col("failed_devices") > 0)
    if not active:
        return failing.select("test_date", "site", F.col("failed_devices").cast("long"))
    wide = failing.groupBy("test_date").pivot("site", active).agg(F.first("failed_devices"))
    stacked = wide.select(
        "test_date",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("site"), F.coalesce(F.col(f"`{s}`"), F.lit(0)).cast("long").alias("failed_devices"))
                    for s in active
                ]
            )
        ).alias("cell"),
    )
    return stacked.select("test_date", "cell.site", "cell.failed_devices")


def site_failure_grid_wide(grid: DataFrame) -> DataFrame:
    """The grid with one column per site in ascending name order, dates ascending."""
    names = sorted(r["site"] for r in grid.select("site").distinct().collect())
    wide = grid.groupBy("test_date").pivot("site", names).agg(F.first("failed_devices"))
    return wide.orderBy("test_date")
