"""Date ranges and the minute and day verdicts every report builds on.

There are two daily verdicts.  The status matrix and its daily metrics use
the verdict of the device's *first* tested minute of the day; trends,
rankings and failure reports fail a device-day when *any* of its tests
fails.  Both come out of one aggregation keyed by (site, device, date), so
the raw rows are shuffled once, after map-side partial aggregation; a
device that holds a large share of all rows is reduced to one partial row
per date and task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcheck.functions.columns import calendar_date, floor_time, is_fail

DEVICE_DAY_KEY = ["site", "equipment_id", "test_date"]


def _as_date(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def with_test_date(tests: DataFrame) -> DataFrame:
    if "test_date" in tests.columns:
        return tests
    return tests.withColumn("test_date", calendar_date("time_tested"))


def filter_dates(tests: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Rows whose calendar date lies in [start, end]; a reversed range is empty.

    The predicate is on the date of the timestamp, which Spark pushes to the
    Parquet scan as a timestamp range (and prunes ``test_date`` partitions
    of a partitioned fact table).
    """
    tests = with_test_date(tests)
    return tests.where(F.col("test_date").between(_as_date(start), _as_date(end)))


def recent_tests(tests: DataFrame, as_of: str | dt.date, days: int = 30) -> DataFrame:
    """Rows from ``days`` days before ``as_of`` through ``as_of``, inclusive."""
    end = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    return filter_dates(tests, end - dt.timedelta(days=days), end)


def known_devices(tests: DataFrame) -> DataFrame:
    """Rows with a device id; per-device reports ignore rows without one."""
    return tests.where(F.col("equipment_id").isNotNull())


def minute_outcomes(tests: DataFrame) -> DataFrame:
    """Per (site, device, clock minute): failed if any row in it fails."""
    rows = known_devices(tests).select(
        "site",
        "equipment_id",
        floor_time("time_tested").alias("minute"),
        is_fail("outcome").alias("fail"),
    )
    return rows.groupBy("site", "equipment_id", "minute").agg(F.bool_or("fail").alias("failed"))


def device_days(tests: DataFrame) -> DataFrame:
    """Both daily verdicts per (site, device, date) in one aggregation.

    ``first_failed``: the earliest tested minute of the day holds a failing
    row, i.e. the earliest failing minute equals the earliest minute.
    ``any_failed``: some row of the day fails.  Repeated rows change nothing.
    """
    rows = with_test_date(known_devices(tests)).select(
        "site",
        "equipment_id",
        "test_date",
        "time_tested",
        is_fail("outcome").alias("fail"),
    )
    # Only the two earliest times of a device-day are floored to the minute, not every row's.
    agg = rows.groupBy(*DEVICE_DAY_KEY).agg(
        F.min("time_tested").alias("first_time"),
        F.min(F.when(F.col("fail"), F.col("time_tested"))).alias("first_fail_time"),
        F.bool_or("fail").alias("any_failed"),
    )
    return agg.select(
        *DEVICE_DAY_KEY,
        F.coalesce(floor_time("first_fail_time") == floor_time("first_time"), F.lit(False)).alias("first_failed"),
        "any_failed",
    )


def first_daily_outcomes(tests: DataFrame) -> DataFrame:
    return device_days(tests).select(*DEVICE_DAY_KEY, "first_failed")


def worst_daily_outcomes(tests: DataFrame) -> DataFrame:
    """Any-fail verdict per device-day; needs no minute, so it is cheaper."""
    rows = with_test_date(known_devices(tests))
    return rows.groupBy(*DEVICE_DAY_KEY).agg(F.bool_or(is_fail("outcome")).alias("any_failed"))
