"""Lineage, estimation and risk jobs over the stored test facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldcheck.operators import lineage, reliability, risk
from fieldcheck.plans.defaults import QUARTER_END, RISK_SCORE_END, RISK_SCORE_START
from fieldcheck.sources.tables import read_sites, read_tests


def serial_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.serial_changes(read_tests(spark, data_dir))


def roaming_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.roaming_devices(read_tests(spark, data_dir))


def repeated_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.repeated_imports(read_tests(spark, data_dir))


def serial_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices linked through shared serials, as connected components."""
    return lineage.serial_device_groups(spark, read_tests(spark, data_dir))


def failure_risk_model(spark: SparkSession, data_dir: str, score_start: str = RISK_SCORE_START, score_end: str = RISK_SCORE_END) -> DataFrame:
    """Risk that each device's next tested day fails, for device-days in the scoring range."""
    return risk.failure_risk(read_tests(spark, data_dir), score_start, score_start, score_end)


def sensor_drift(spark: SparkSession, data_dir: str, as_of: str = QUARTER_END, days: int = 30) -> DataFrame:
    """How far each sensor's median reading moved in the last days."""
    return reliability.sensor_drift(read_tests(spark, data_dir), as_of, days)


def technician_failure_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures recorded per technician against those expected."""
    return reliability.technician_failure_ratio(read_tests(spark, data_dir))


def device_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of devices per site still free of failure, by days since their first test."""
    return reliability.device_survival(read_tests(spark, data_dir), read_sites(spark, data_dir))
