"""Reports read from the stored rollup equal the same reports from raw rows."""

import pytest

from fieldcheck.plans import maintenance, reports, serving
from tests.compare import rows_of_spark


@pytest.fixture(scope="module")
def rollup_path(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("rollup"))
    maintenance.build_device_days(spark, sf001, out_dir=path)
    return path


def same(a, b):
    return rows_of_spark(a) == rows_of_spark(b.select(*a.columns))


@pytest.mark.parametrize(
    "name",
    ["daily_trend", "daily_failed_devices", "verdict_disagreement", "daily_kpis", "first_test_failures",
     "failed_days", "failure_streaks", "matrix_report"],
)
def test_served_report_equals_raw(spark, sf001, rollup_path, name):
    assert same(getattr(serving, name)(spark, rollup_path), getattr(reports, name)(spark, sf001))


def test_served_cross_site_reports(spark, sf001, rollup_path):
    assert same(serving.consolidated_trend(spark, rollup_path, sf001), reports.consolidated_trend(spark, sf001))
    assert same(serving.site_week_summary(spark, rollup_path, sf001), reports.site_week_summary(spark, sf001))
