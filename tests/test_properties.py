"""Laws that hold for any test rows, checked on generated rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldcheck.functions.columns import calendar_date
from fieldcheck.operators import failures, trends, verdicts
from fieldcheck.schemas import SENSOR_TESTS, SITE_REGISTRY
from tests.compare import rows_of_spark

OUTCOMES = st.sampled_from(["pass", "fail", "Fail", " fail", "", None, "Not tested"])
ROW = st.tuples(
    st.sampled_from(["North", "South", "north"]),
    st.sampled_from(["A", "B", "C", None]),
    st.integers(min_value=0, max_value=3 * 24 * 60 * 60 - 1),
    OUTCOMES,
)
BASE = dt.datetime(2024, 3, 1)
REGISTRY = [(0, "South", "s.db"), (1, "North", "n.db"), (2, "East", "e.db")]


def frame(spark, rows):
    data = [
        (i, site, eq, "s1", None, None, None, None, None, BASE + dt.timedelta(seconds=sec), None, None, out, "f", i, BASE)
        for i, (site, eq, sec, out) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SENSOR_TESTS).withColumn("test_date", calendar_date("time_tested"))


def brute_device_days(rows):
    days = {}
    for site, eq, sec, out in rows:
        if eq is None:
            continue
        t = BASE + dt.timedelta(seconds=sec)
        minute = t.replace(second=0)
        key = (site, eq, t.date())
        days.setdefault(key, []).append((minute, out == "fail"))
    result = {}
    for key, items in days.items():
        first = min(m for m, _ in items)
        result[key] = (any(f for m, f in items if m == first), any(f for _, f in items))
    return result


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_device_days_match_brute_force(spark, rows):
    got = {(r.site, r.equipment_id, r.test_date): (r.first_failed, r.any_failed)
           for r in verdicts.device_days(frame(spark, rows)).collect()}
    assert got == brute_device_days(rows)
    assert all(a or not f for f, a in got.values())


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_copies_and_partitioning_change_no_verdict(spark, rows):
    df = frame(spark, rows)
    once = rows_of_spark(verdicts.device_days(df))
    assert rows_of_spark(verdicts.device_days(df.unionByName(df).repartition(3))) == once


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_grid_sums_to_failed_days_and_rates_complement(spark, rows):
    df = frame(spark, rows)
    sites = spark.createDataFrame(REGISTRY, SITE_REGISTRY)
    grid = trends.site_failure_grid(df, sites)
    report = failures.site_fail_export_rows(df, sites)
    total_grid = grid.agg(F.coalesce(F.sum("failed_devices"), F.lit(0))).first()[0]
    total_days = report.agg(F.coalesce(F.sum("failed_days"), F.lit(0))).first()[0]
    assert total_grid == total_days
    trend = trends.consolidated_trend(df, sites)
    assert trend.where(F.abs(F.col("failure_rate") - F.col("fail") / F.col("total_tests")) > 1e-12).count() == 0
    assert trend.where(F.col("pass") + F.col("fail") != F.col("total_tests")).count() == 0


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_rate_and_availability_sum_to_one(spark, rows):
    from fieldcheck.operators import matrix

    kpis = matrix.daily_kpis(verdicts.first_daily_outcomes(frame(spark, rows)))
    assert kpis.where(F.abs(F.col("failure_rate") + F.col("availability") - 1) > 1e-12).count() == 0
    assert kpis.where(F.col("total_failures") > F.col("devices")).count() == 0


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_interval_counts_conserve_rows(spark, rows):
    from fieldcheck.operators import profile

    counts = profile.interval_counts(frame(spark, rows))
    total = counts.agg(F.coalesce(F.sum("test_count"), F.lit(0))).first()[0]
    assert total == sum(1 for _, eq, _, _ in rows if eq is not None)
    labels = {r.interval for r in counts.select("interval").distinct().collect()}
    assert all(label[-2:] in ("00", "30") and len(label) == 5 for label in labels)
