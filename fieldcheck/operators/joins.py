"""Registry joins; Spark chooses to broadcast the registry by its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def registered_tests(tests: DataFrame, sites: DataFrame) -> DataFrame:
    """Test rows of registered sites (exact name) with the registry position.

    Sites are matched on the exact text, so a differently-cased spelling is
    not registered.  While Spark broadcasts the registry, partitions of
    other sites are pruned if the facts are partitioned by site.
    """
    return tests.join(_positions(sites), "site", "inner")


def only_registered(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Rows whose site is registered, without adding columns."""
    return df.join(sites.select("site"), "site", "left_semi")


def attach_site_order(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the registry position to rows of registered sites."""
    return df.join(_positions(sites), "site", "inner")


def _positions(sites: DataFrame) -> DataFrame:
    """One position per registered name: the first, should a name be registered twice."""
    return sites.groupBy("site").agg(F.min("site_order").alias("site_order"))
