"""Failure risk: the chance that a device's next tested day at a site fails.

Features of a device-day only look at that day and earlier days of the
same device (trailing windows over one row per device-day, at that site and
at all sites), plus that site's failure rate on that day.  The label is the worst verdict of
the device's next tested day.  A logistic regression from Spark ML is
trained on device-days before a cutoff and scores the requested dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcheck.functions.columns import is_fail
from fieldcheck.operators.verdicts import DEVICE_DAY_KEY, known_devices, with_test_date

FEATURES = [
    "failed_today",
    "first_failed_today",
    "fail_rows_today",
    "rows_today",
    "prior_fail_rate",
    "tested_days_so_far",
    "recent_fail_days",
    "days_since_fail",
    "gap_days",
    "site_fail_rate_today",
    "smoothed_fail_rate",
    "recent_fail_rate",
    "fail_row_share",
    "device_fail_rate_all_sites",
]


def device_day_features(tests: DataFrame) -> DataFrame:
    """One row per device-day with trailing features and the next day's verdict as label."""
    rows = with_test_date(known_devices(tests)).select(
        *DEVICE_DAY_KEY,
        F.make_timestamp_ntz(
            F.year("time_tested"), F.month("time_tested"), F.dayofmonth("time_tested"),
            F.hour("time_tested"), F.minute("time_tested"), F.lit(0),
        ).alias("minute"),
        is_fail("outcome").alias("fail"),
    )
    days = rows.groupBy(*DEVICE_DAY_KEY).agg(
        F.bool_or("fail").alias("any_failed"),
        F.min("minute").alias("first_minute"),
        F.min(F.when(F.col("fail"), F.col("minute"))).alias("first_fail_minute"),
        F.count_if("fail").alias("fail_rows"),
        F.count(F.lit(1)).alias("rows"),
    )
    days = days.withColumn(
        "first_failed", F.coalesce(F.col("first_fail_minute") == F.col("first_minute"), F.lit(False))
    )
    site_day = days.groupBy("site", "test_date").agg(
        F.avg(F.col("any_failed").cast("double")).alias("site_fail_rate_today")
    )
    days = days.join(site_day, ["site", "test_date"])
    dev = Window.partitionBy("site", "equipment_id").orderBy("test_date")
    so_far = dev.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    recent = dev.rowsBetween(-2, Window.currentRow)
    last_week = dev.rowsBetween(-6, Window.currentRow)
    # The same device at every site, up to and including this date.
    everywhere = (
        Window.partitionBy("equipment_id")
        .orderBy(F.unix_date("test_date"))
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    failed_int = F.col("any_failed").cast("int")
    last_fail = F.max(F.when(F.col("any_failed"), F.col("test_date"))).over(so_far)
    feats = days.select(
        *DEVICE_DAY_KEY,
        failed_int.cast("double").alias("failed_today"),
        F.col("first_failed").cast("double").alias("first_failed_today"),
        F.col("fail_rows").cast("double").alias("fail_rows_today"),
        F.col("rows").cast("double").alias("rows_today"),
        (F.sum(failed_int).over(so_far) / F.count(F.lit(1)).over(so_far)).alias("prior_fail_rate"),
        F.count(F.lit(1)).over(so_far).cast("double").alias("tested_days_so_far"),
        F.sum(failed_int).over(recent).cast("double").alias("recent_fail_days"),
        F.coalesce(F.datediff("test_date", last_fail), F.lit(365)).cast("double").alias("days_since_fail"),
        F.coalesce(F.datediff("test_date", F.lag("test_date").over(dev)), F.lit(30)).cast("double").alias("gap_days"),
        "site_fail_rate_today",
        ((F.sum(failed_int).over(so_far) + 1) / (F.count(F.lit(1)).over(so_far) + 10)).alias("smoothed_fail_rate"),
        F.avg(failed_int).over(last_week).alias("recent_fail_rate"),
        (F.col("fail_rows") / F.col("rows")).alias("fail_row_share"),
        F.avg(failed_int).over(everywhere).alias("device_fail_rate_all_sites"),
        F.lead("any_failed").over(dev).cast("double").alias("label"),
        F.lead("test_date").over(dev).alias("next_date"),
    )
    return feats


def failure_risk(
    tests: DataFrame,
    train_before: str | dt.date,
    score_start: str | dt.date,
    score_end: str | dt.date,
) -> DataFrame:
    """Risk in [0, 1] for each device-day in the scoring range."""
    cutoff = F.lit(dt.date.fromisoformat(train_before) if isinstance(train_before, str) else train_before)
    lo = F.lit(dt.date.fromisoformat(score_start) if isinstance(score_start, str) else score_start)
    hi = F.lit(dt.date.fromisoformat(score_end) if isinstance(score_end, str) else score_end)
    feats = device_day_features(tests)
    train = feats.where(
        (F.col("test_date") < cutoff) & F.col("label").isNotNull() & (F.col("next_date") < cutoff)
    )
    estimator = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = estimator.fit(train)
    scored = model.transform(feats.where(F.col("test_date").between(lo, hi)))
    return scored.select(
        *DEVICE_DAY_KEY, vector_to_array("probability").getItem(1).alias("risk")
    )
