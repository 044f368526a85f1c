"""Exact numbers of different devices over any range of days, from stored daily sets.

Counts of different devices can't be added up over days.  So each site-date keeps
the set of its devices as bitmaps over device numbers, one for every 32,768 numbers,
and a range is the union of its days' bitmaps.  No test row is read again, and a
merged bitmap has a fixed size however many device-days went into it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcheck.operators.ranking import global_row_number

SETS = "site string, test_date date, bucket bigint, tested binary, failed binary"


def number_devices(days: DataFrame) -> DataFrame:
    """A number from 1 for every device, in order of device id."""
    return global_row_number(days.select("equipment_id").distinct(), ["equipment_id"], "number")


def daily_sets(days: DataFrame, numbers: DataFrame) -> DataFrame:
    """Per site and date, the devices tested and those that failed, as bitmaps over device numbers."""
    bit = F.bitmap_bit_position("number")
    return (
        days.join(numbers, "equipment_id")
        .groupBy("site", "test_date", F.bitmap_bucket_number("number").alias("bucket"))
        .agg(F.bitmap_construct_agg(bit).alias("tested"), F.bitmap_construct_agg(F.when(F.col("any_failed"), bit)).alias("failed"))
    )


def trailing_counts(sets: DataFrame, start: dt.date, end: dt.date, days: int) -> DataFrame:
    """Devices tested and failing in the range from ``days`` before each date through it, per site and over all (site NULL).

    ``as_of`` runs from ``start`` to ``end``; a date whose range holds no tests has no rows.
    """
    first, last = F.greatest("test_date", F.lit(start)), F.least(F.date_add("test_date", days), F.lit(end))
    reached = sets.where(first <= last).withColumn("as_of", F.explode(F.sequence(first, last)))
    merged = [F.bitmap_or_agg(name).alias(name) for name in ("tested", "failed")]
    by_site = reached.groupBy("as_of", "site", "bucket").agg(*merged)
    overall = by_site.groupBy("as_of", "bucket").agg(*merged).withColumn("site", F.lit(None).cast("string"))
    sizes = [F.sum(F.bitmap_count(name)).cast("long").alias(f"{name}_devices") for name in ("tested", "failed")]
    return by_site.unionByName(overall).groupBy("as_of", "site").agg(*sizes)
