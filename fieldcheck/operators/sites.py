"""The site registry: storage names, registering, unregistering and resetting sites."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcheck.functions.columns import registry_entries, report_label, site_storage_name


def registry_from_json(text: DataFrame, column: str = "value") -> DataFrame:
    """Ordered registry rows from JSON objects of site name to storage file.

    Each input row holds one whole registry document; entry order is kept
    as ``site_order``.
    """
    entries = text.select(F.posexplode(registry_entries(column)).alias("pos", "entry"))
    return entries.select(
        F.col("pos").cast("int").alias("site_order"),
        F.col("entry.key").alias("site"),
        F.col("entry.value").alias("db_file"),
    )


def site_storage_names(sites: DataFrame, tests: DataFrame) -> DataFrame:
    """Every site name in the registry or the facts with its storage name and report label."""
    registered = sites.select("site", F.lit(True).alias("registered")).distinct()
    names = sites.select("site").unionByName(tests.select("site")).distinct()
    joined = names.join(registered, "site", "left")
    return joined.select(
        "site",
        site_storage_name("site").alias("storage_name"),
        report_label("site").alias("report_label"),
        F.coalesce("registered", F.lit(False)).alias("registered"),
    )


def register_sites(sites: DataFrame, tests: DataFrame) -> DataFrame:
    """The registry plus every trimmed, non-blank site name of the facts not yet in it.

    New names are appended after the largest position in code-point order,
    so running it again adds nothing.
    """
    candidates = (
        tests.select(F.trim("site").alias("site"))
        .where(F.col("site").isNotNull() & (F.col("site") != ""))
        .distinct()
    )
    new = candidates.join(sites.select("site"), "site", "left_anti")
    top = sites.agg(F.max("site_order")).first()[0]
    start = -1 if top is None else top
    numbered = new.select(
        (F.lit(start) + F.row_number().over(Window.orderBy("site"))).cast("int").alias("site_order"),
        "site",
        site_storage_name("site").alias("db_file"),
    )
    return sites.select("site_order", "site", "db_file").unionByName(numbered)


def remove_sites(sites: DataFrame, names: Iterable[str]) -> DataFrame:
    """The registry without the named sites; positions are not renumbered."""
    return sites.where(~F.col("site").isin(list(names)))


def reset_sites(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Rows of a site-keyed table without the named sites."""
    return df.where(~F.col("site").isin(list(names)))
