"""Jobs over the site registry that only return rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldcheck.operators import sites as ops
from fieldcheck.sources.tables import read_sites, read_tests


def site_storage_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.site_storage_names(read_sites(spark, data_dir), read_tests(spark, data_dir))
