"""Small hand-derived cases: every report over one made-up set of test rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldcheck.functions.columns import calendar_date
from fieldcheck.operators import failures, matrix, profile, trends, verdicts
from fieldcheck.schemas import SENSOR_TESTS, SITE_REGISTRY

# Made-up rows: sites, devices and serials are invented for the test.
ROWS = [
    ("North", "A", "007", "2024-03-01 06:00:05", "pass"),
    ("North", "A", "007", "2024-03-01 06:00:40", "fail"),
    ("North", "A", "008", "2024-03-01 06:29:59", "pass"),
    ("North", "A", "008", "2024-03-02 06:30:00", "pass"),
    ("North", "A", None, "2024-03-02 14:00:00", "fail"),
    ("North", "B", None, "2024-03-01 00:00:00", "Fail"),
    ("North", "B", None, "2024-03-04 23:59:59", "fail"),
    ("North", "B", "900", "2024-03-05 00:00:00", "fail"),
    ("North", "C", "", "2024-03-02 08:00:00", None),
    ("North", None, "555", "2024-03-01 09:00:00", "fail"),
    ("South", "A", "100", "2024-03-01 10:00:00", "fail"),
    ("South", "A", "100", "2024-03-01 10:00:00", "fail"),
    ("South", "D", "200", "2024-03-03 11:00:00", "pass"),
    ("West", "E", "300", "2024-03-03 12:00:00", "pass"),
]
REGISTRY = [(0, "South", "s.db"), (1, "North", "n.db"), (2, "West", "w.db"), (3, "East", "e.db")]
START, END = "2024-03-01", "2024-03-04"


@pytest.fixture(scope="module")
def tests_df(spark):
    rows = []
    for i, (site, eq, serial, ts, outcome) in enumerate(ROWS, start=1):
        rows.append(
            (i, site, eq, serial, None, None, None, None, None, dt.datetime.fromisoformat(ts), None, None,
             outcome, "f.xlsx", i + 1, dt.datetime(2024, 3, 6))
        )
    df = spark.createDataFrame(rows, SENSOR_TESTS)
    return df.withColumn("test_date", calendar_date("time_tested"))


@pytest.fixture(scope="module")
def sites(spark):
    return spark.createDataFrame(REGISTRY, SITE_REGISTRY)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(tuple(r) for r in df.collect())


D = dt.date


def test_matrix_report_north(spark, tests_df):
    north = verdicts.filter_dates(tests_df, START, END).where(F.col("site") == "North")
    cells = matrix.matrix_report(spark, verdicts.first_daily_outcomes(north))
    wide = matrix.matrix_wide(cells)
    assert wide.columns == ["equipment_id", "2024-03-01", "2024-03-02", "2024-03-04", "failed"]
    assert [tuple(r) for r in wide.collect()] == [
        ("A", "fail", "pass", "-", "1"),
        ("B", "pass", "-", "fail", "1"),
        ("C", "-", "pass", "-", "0"),
        ("Total Failures", "1", "0", "1", "0"),
        ("Failure Rate", "50.00%", "0.00%", "100.00%", ""),
        ("Availability", "50.00%", "100.00%", "0.00%", ""),
    ]
    kinds = {(r.row_label, r.row_kind, r.row_order) for r in cells.select("row_label", "row_kind", "row_order").distinct().collect()}
    assert ("A", "device", 1) in kinds and ("Availability", "metric", 6) in kinds


def test_consolidated_trend(tests_df, sites):
    trend = trends.consolidated_trend(verdicts.filter_dates(tests_df, START, END), sites)
    assert rows(trend, "site", "test_date", "pass", "fail", "total_tests", "failure_rate") == sorted([
        ("South", D(2024, 3, 1), 0, 1, 1, 1.0),
        ("South", D(2024, 3, 3), 1, 0, 1, 0.0),
        ("North", D(2024, 3, 1), 1, 1, 2, 0.5),
        ("North", D(2024, 3, 2), 1, 1, 2, 0.5),
        ("North", D(2024, 3, 4), 0, 1, 1, 1.0),
        ("West", D(2024, 3, 3), 1, 0, 1, 0.0),
    ])


def test_site_fail_report_and_ranking(tests_df, sites):
    report = failures.site_fail_export_rows(verdicts.filter_dates(tests_df, START, END), sites)
    assert rows(report) == sorted([("North", "A", "007", 2), ("North", "B", "", 1), ("South", "A", "100", 1)])
    ranking = failures.consolidated_ranking(report, sites)
    assert [tuple(r) for r in ranking.orderBy("rank").collect()] == [
        (1, "A", "100", 3, "North, South"),
        (2, "B", "", 1, "North"),
    ]


def test_site_failure_grid(tests_df, sites):
    grid = trends.site_failure_grid(verdicts.filter_dates(tests_df, START, END), sites)
    assert rows(grid) == sorted([
        (D(2024, 3, 1), "North", 1), (D(2024, 3, 1), "South", 1), (D(2024, 3, 1), "West", 0),
        (D(2024, 3, 2), "North", 1), (D(2024, 3, 2), "South", 0), (D(2024, 3, 2), "West", 0),
        (D(2024, 3, 4), "North", 1), (D(2024, 3, 4), "South", 0), (D(2024, 3, 4), "West", 0),
    ])
    wide = trends.site_failure_grid_wide(grid)
    assert wide.columns == ["test_date", "North", "South", "West"]
    total = sum(r.failed_devices for r in grid.collect())
    failed = failures.failed_days(verdicts.filter_dates(tests_df, START, END))
    registered = failed.join(sites.select("site"), "site", "left_semi")
    assert total == sum(r.failed_days for r in registered.collect())


def test_interval_counts_north(tests_df):
    north = verdicts.filter_dates(tests_df, START, END).where(F.col("site") == "North")
    assert rows(profile.interval_counts(north), "equipment_id", "test_date", "interval", "test_count") == sorted([
        ("A", D(2024, 3, 1), "06:00", 3),
        ("A", D(2024, 3, 2), "06:30", 1),
        ("A", D(2024, 3, 2), "14:00", 1),
        ("B", D(2024, 3, 1), "00:00", 1),
        ("B", D(2024, 3, 4), "23:30", 1),
        ("C", D(2024, 3, 2), "08:00", 1),
    ])


def test_site_profile_all_history(tests_df):
    assert rows(profile.site_profile(tests_df)) == sorted([
        ("North", 10, D(2024, 3, 1), D(2024, 3, 5), 3),
        ("South", 3, D(2024, 3, 1), D(2024, 3, 3), 2),
        ("West", 1, D(2024, 3, 3), D(2024, 3, 3), 1),
    ])


def test_outcome_distribution_north(tests_df):
    dist = profile.outcome_distribution(tests_df.where(F.col("site") == "North"))
    got = {(r.outcome, r.records, round(r.share, 3), r.label) for r in dist.collect()}
    assert got == {("fail", 5, 0.5, "Fail"), ("pass", 3, 0.3, "Pass"), ("Fail", 1, 0.1, "Fail"), (None, 1, 0.1, None)}


def test_most_tested_north(tests_df):
    top = profile.most_tested(profile.tested_days(tests_df.where(F.col("site") == "North")))
    assert [tuple(r)[1:] for r in top.orderBy("rank").collect()] == [(1, "B", 3), (2, "A", 2), (3, "C", 1)]


def test_first_failed_implies_any_failed(tests_df):
    days = verdicts.device_days(tests_df)
    assert days.where(F.col("first_failed") & ~F.col("any_failed")).count() == 0


def test_reversed_range_is_empty_with_schema(tests_df):
    out = verdicts.filter_dates(tests_df, END, START)
    assert out.count() == 0 and out.columns == tests_df.columns


def test_repeated_import_doubles_counts_not_verdicts(tests_df):
    twice = tests_df.unionByName(tests_df)
    assert rows(verdicts.device_days(twice)) == rows(verdicts.device_days(tests_df))
    once = {(r.equipment_id, r.interval): r.test_count for r in profile.interval_counts(tests_df).collect()}
    doubled = {(r.equipment_id, r.interval): r.test_count for r in profile.interval_counts(twice).collect()}
    assert doubled == {k: 2 * v for k, v in once.items()}


def test_repartitioning_changes_nothing(tests_df, sites):
    a = trends.consolidated_trend(tests_df, sites)
    b = trends.consolidated_trend(tests_df.repartition(5, "equipment_id"), sites)
    assert rows(a) == rows(b)


def test_search_and_sort_on_matrix(spark, tests_df):
    north = verdicts.filter_dates(tests_df, START, END).where(F.col("site") == "North")
    cells = matrix.matrix_report(spark, verdicts.first_daily_outcomes(north))
    kept = matrix.search_matrix(cells, "  ^B ")
    assert sorted(r.row_label for r in kept.collect()) == sorted(["B", "Total Failures", "Failure Rate", "Availability"])
    ordered = matrix.sort_report(cells, "2024-03-01", descending=False)
    assert [r.row_label for r in ordered.orderBy("position").collect()] == [
        "C", "A", "B", "Total Failures", "Failure Rate", "Availability"
    ]
    by_failed = matrix.sort_report(cells, "failed", descending=True)
    assert [r.row_label for r in by_failed.orderBy("position").collect()][:3] == ["A", "B", "C"]


def test_trend_derivatives_on_tables(spark, sf001):
    from fieldcheck.plans import reports

    trend = {(r.site, r.test_date): r for r in reports.consolidated_trend(spark, sf001).collect()}
    one_day = reports.rolling_failure_rate(spark, sf001, days=1).collect()
    assert all(
        r.rolling_fail == trend[(r.site, r.test_date)].fail
        and r.rolling_total == trend[(r.site, r.test_date)].total_tests
        for r in one_day
    )
    extent = {r.site: r for r in reports.trend_extent(spark, sf001).collect()}
    overall = extent.pop(None)
    assert overall.peak_fail == max(r.peak_fail for r in extent.values())
    assert overall.dates >= max(r.dates for r in extent.values())
    counts = reports.trend_series(spark, sf001, measure="count").collect()
    assert all(r.value == trend[(r.site, r.test_date)].fail for r in counts)


def test_window_boundaries(tests_df):
    same_day = verdicts.recent_tests(tests_df, "2024-03-03", days=0)
    assert {r.test_date for r in same_day.collect()} == {D(2024, 3, 3)}
    assert verdicts.recent_tests(tests_df, "2024-03-04", days=3).count() == 13
    overdue = {(r.site, r.equipment_id): (r.last_test_date, r.days_since)
               for r in profile.overdue_devices(tests_df, "2024-03-05", days=2).collect()}
    assert overdue == {
        ("North", "A"): (D(2024, 3, 2), 3),
        ("North", "C"): (D(2024, 3, 2), 3),
        ("South", "A"): (D(2024, 3, 1), 4),
        ("South", "D"): (D(2024, 3, 3), 2),
        ("West", "E"): (D(2024, 3, 3), 2),
    }
