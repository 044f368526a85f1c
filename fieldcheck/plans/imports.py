"""Jobs that turn received workbooks into test facts, and their audit views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldcheck.operators import cleaning, reliability
from fieldcheck.sources.tables import read_report_files, read_report_rows, read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_report_files(spark, data_dir), read_report_rows(spark, data_dir)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_headers(read_report_files(spark, data_dir))


def validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.validate_files(read_report_files(spark, data_dir))


def fill_optional_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_optional_columns(*_inputs(spark, data_dir))


def parse_test_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_test_times(*_inputs(spark, data_dir))


def recover_serial_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.recover_serial_dates(*_inputs(spark, data_dir))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.quarantine_bad_rows(*_inputs(spark, data_dir))


def duplicate_rows_within_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.duplicate_rows_within_file(*_inputs(spark, data_dir))


def import_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.import_reports(*_inputs(spark, data_dir))


def import_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.import_audit(*_inputs(spark, data_dir))


def import_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows imported per second by file size."""
    return reliability.import_throughput(
        import_audit(spark, data_dir), read_report_files(spark, data_dir), read_table(spark, data_dir, "import_attempts")
    )


def import_missed_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-days whose failure the import hides."""
    return cleaning.import_missed_failures(*_inputs(spark, data_dir))
