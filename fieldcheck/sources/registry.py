"""Read site registry documents: JSON objects of site name to storage file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldcheck.operators.sites import registry_from_json


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Ordered registry rows (site_order, site, db_file) from registry JSON files.

    Each file is read whole, so a document may span lines; entry order in
    the document becomes ``site_order``.
    """
    return registry_from_json(spark.read.text(path, wholetext=True))
