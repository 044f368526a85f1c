"""Long-run measures of sensors, devices, technicians and imports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldcheck.functions.columns import clean_text
from fieldcheck.operators.joins import only_registered
from fieldcheck.operators.lineage import CONTENT_COLUMNS, without_copies
from fieldcheck.operators.verdicts import worst_daily_outcomes


def _filled(name: str) -> Column:
    """Neither NULL nor empty."""
    return F.col(name) != ""


def sensor_drift(tests: DataFrame, as_of: str | dt.date, days: int = 30) -> DataFrame:
    """Median reading of each sensor in the last ``days`` days, against its earlier readings.

    A sensor is a device, serial and gas.  Rows imported more than once count
    once; sensors without readings in both periods are left out.
    """
    end = dt.date.fromisoformat(str(as_of))
    start = end - dt.timedelta(days=days - 1)
    value = F.col("measured_value")
    usable = (
        tests.where(F.col("time_tested") < F.lit(str(end + dt.timedelta(days=1))).cast("timestamp_ntz"))
        .where(value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf")))
        .select(*CONTENT_COLUMNS)
    )
    # Adding 0.0 turns a reading of -0.0 into 0.0.
    readings = (
        without_copies(usable)
        .withColumns({"gas": F.upper(clean_text("gas_type")), "measured_value": value + F.lit(0.0)})
        .where(_filled("equipment_id") & _filled("serial") & _filled("gas"))
    )
    recent = F.col("time_tested") >= F.lit(str(start)).cast("timestamp_ntz")
    both = readings.groupBy("equipment_id", "serial", "gas").agg(
        F.count_if(recent).alias("recent_tests"),
        F.count_if(~recent).alias("earlier_tests"),
        F.median(F.when(recent, value)).alias("recent_median"),
        F.median(F.when(~recent, value)).alias("earlier_median"),
    )
    ratio = F.when(F.col("earlier_median") != 0, F.col("recent_median") / F.col("earlier_median"))
    return both.where("recent_tests > 0 AND earlier_tests > 0").withColumn("ratio", ratio)


def technician_failure_ratio(tests: DataFrame) -> DataFrame:
    """Failures each technician recorded, against those expected from the devices tested.

    A test is expected to fail as often as all counted tests of its device at
    its site do.  Rows imported more than once count once.  Tests are first
    summed per device and technician, so a device that many technicians test
    is only a few rows when its share of failures is taken.
    """
    usable = tests.where(F.col("equipment_id").isNotNull() & _filled("employee_id")).select(*CONTENT_COLUMNS)
    counted = without_copies(usable)
    failed = F.count_if(F.col("outcome") == "fail")
    pairs = counted.groupBy("site", "equipment_id", "employee_id").agg(F.count(F.lit(1)).alias("tests"), failed.alias("failures"))
    device = Window.partitionBy("site", "equipment_id")
    expected = F.col("tests") * F.sum("failures").over(device) / F.sum("tests").over(device)
    per_person = pairs.withColumn("expected", expected).groupBy("employee_id").agg(
        F.sum("tests").alias("tests"), F.sum("failures").alias("failures"), F.sum("expected").alias("expected_failures")
    )
    ratio = F.when(F.col("expected_failures") != 0, F.col("failures") / F.col("expected_failures"))
    return per_person.withColumn("ratio", ratio)


def device_survival(tests: DataFrame, sites: DataFrame) -> DataFrame:
    """Share of each site's devices still free of failure, by days since their first test.

    The product-limit estimate: a device is watched until its first failed
    date, or until its last tested date if it never failed.
    """
    devices = only_registered(worst_daily_outcomes(tests), sites).groupBy("site", "equipment_id").agg(
        F.min("test_date").alias("first"),
        F.max("test_date").alias("last"),
        F.min(F.when(F.col("any_failed"), F.col("test_date"))).alias("failed_on"),
    )
    day = F.date_diff(F.coalesce("failed_on", "last"), "first")
    lengths = devices.groupBy("site", day.alias("day")).agg(
        F.count(F.lit(1)).alias("ended"), F.count("failed_on").alias("failures")
    )
    # One row per site and length from here on.
    longer = Window.partitionBy("site").orderBy(F.desc("day"))
    shorter = Window.partitionBy("site").orderBy("day")
    at_risk = lengths.withColumn("at_risk", F.sum("ended").over(longer))
    return (
        at_risk.where("failures > 0")
        .withColumn("surviving", F.product(1 - F.col("failures") / F.col("at_risk")).over(shorter))
        .select("site", "day", "at_risk", "failures", "surviving")
    )


def import_throughput(audit: DataFrame, files: DataFrame, attempts: DataFrame) -> DataFrame:
    """Rows imported per second by file size; a band starts at a power of two bytes, or at 0.

    Attempts that were broken off, or that end before they start, don't count.
    """
    took = (F.col("finished_at") - F.col("started_at")).cast("interval second").cast("decimal(18,6)")
    size = F.col("byte_size")
    band = F.when(size < 1, F.lit(0)).otherwise(F.expr("shiftleft(1L, length(bin(byte_size)) - 1)"))
    ended = attempts.where(F.col("finished_at") >= F.col("started_at")).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.sum(took).alias("seconds")
    )
    known = files.select("file_id", band.cast("long").alias("band_from"))
    per_band = (
        ended.join(known, "file_id").join(audit.select("file_id", "rows_imported"), "file_id")
        .groupBy("band_from")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum(F.col("rows_imported") * F.col("attempts")).alias("rows_imported"),
            F.sum("seconds").cast("double").alias("seconds"),
        )
    )
    return per_band.withColumn("rows_per_second", F.when(F.col("seconds") != 0, F.col("rows_imported") / F.col("seconds")))
