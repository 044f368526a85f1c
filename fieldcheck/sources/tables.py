"""Readers for the stored tables, with declared schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcheck.functions.columns import calendar_date
from fieldcheck.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table by name from a folder of Parquet tables."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored test facts with their calendar date.

    A fact table stored partitioned by ``site`` and ``test_date`` keeps its
    partition column, so date-range filters prune whole partitions; a flat
    table gets the date computed, and range filters on it reach the Parquet
    scan as a ``time_tested`` range.
    """
    tests = read_table(spark, data_dir, "sensor_tests")
    if "test_date" in tests.columns:
        return tests
    return tests.withColumn("test_date", calendar_date(F.col("time_tested")))


def read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_registry")


def read_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "equipment_notes")


def read_note_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "note_requests")


def read_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_files")


def read_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_rows")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream of Parquet files, with its declared schema.

    A table kept as a folder streams its files as they appear; a table kept
    as one file streams that file from its parent folder.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def scan_tests(spark: SparkSession, data_dir: str, site: str | None = None, columns: list[str] | None = None) -> DataFrame:
    """Stored facts of one site (or all), with only the named columns read."""
    tests = read_tests(spark, data_dir)
    if site is not None:
        tests = tests.where(F.col("site") == site)
    return tests.select(*columns) if columns else tests
