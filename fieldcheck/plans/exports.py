"""Reports that are also written as files for people to open.

Files go below ``out_dir`` when given, else below a fresh folder in the
session's shared checkpoint folder; each job returns the report's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldcheck.operators import trends
from fieldcheck.plans import reports
from fieldcheck.plans.defaults import DEFAULT_SITE, MONTH_END, MONTH_START, QUARTER_END, QUARTER_START
from fieldcheck.session import scratch_path
from fieldcheck.sinks.tables import export_csv, export_matrix, export_site_reports


def export_status_matrix(
    spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE, start: str = MONTH_START, end: str = MONTH_END, out_dir: str | None = None
) -> DataFrame:
    """The status matrix of one site, also as a CSV with one column per date."""
    cells = reports.matrix_report(spark, data_dir, site, start, end)
    export_matrix(cells, out_dir or scratch_path(spark, "matrix"))
    return cells


def export_site_failures(spark: SparkSession, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END, out_dir: str | None = None) -> DataFrame:
    """Failing devices per registered site, also as one CSV report per site beside the date-by-site grid."""
    report = reports.site_fail_export(spark, data_dir, start, end)
    grid = trends.site_failure_grid_wide(reports.site_failure_grid(spark, data_dir, start, end))
    export_site_reports(report, grid, out_dir or scratch_path(spark, "site-failures"))
    return report


def export_failure_grid(spark: SparkSession, data_dir: str, start: str = QUARTER_START, end: str = QUARTER_END, out_dir: str | None = None) -> DataFrame:
    """Failed devices per date and site, also as a CSV with one column per site."""
    grid = reports.site_failure_grid(spark, data_dir, start, end)
    export_csv(trends.site_failure_grid_wide(grid), out_dir or scratch_path(spark, "failure-grid"))
    return grid
