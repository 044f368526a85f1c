"""Device and import lineage: serial changes, roaming devices, repeated imports, serial groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcheck.operators.components import connected_components
from fieldcheck.operators.verdicts import known_devices

# Every stored column except the surrogate id and the storage time; rows
# equal in all of these are copies of one workbook row.
CONTENT_COLUMNS = [
    "site",
    "equipment_id",
    "serial",
    "equipment_type",
    "employee_id",
    "technician_name",
    "section",
    "shift",
    "time_tested",
    "gas_type",
    "measured_value",
    "outcome",
    "source_file",
    "source_row",
]


def copies_together(tests: DataFrame, by: Sequence[str] = ("source_file", "source_row", "time_tested", "equipment_id")) -> DataFrame:
    """Bring copies of a row into one partition, so that grouping by content needs no further shuffle.

    Few rows have copies.  Grouping them before the shuffle too would keep
    nearly every row of a task's input in memory and save nothing.
    """
    return tests.repartition(*by)


def without_copies(tests: DataFrame) -> DataFrame:
    """One row of each group of copies.

    The rows of a device in one file are shuffled together: they share most
    texts, so they compress well, and later sums per device start from fewer
    rows.  A device with very many tests still spreads over its files.  Copies
    are found by sorting, which holds each row of a task once; grouping by all
    columns would hold it twice.
    """
    # Numbers that tell most rows apart come first, so that sorting seldom compares texts.
    first = ["source_row", "time_tested"]
    copies = Window.partitionBy(*first, *(c for c in CONTENT_COLUMNS if c not in first)).orderBy("source_row")
    placed = copies_together(tests, ["source_file", "equipment_id"]).withColumn("place", F.row_number().over(copies))
    return placed.where("place = 1").drop("place")


def serial_changes(tests: DataFrame) -> DataFrame:
    """Per device recorded under two or more serials at a site: when each serial was seen.

    One aggregation per (site, device, serial), then a count of serials per
    device over those few rows.
    """
    rows = known_devices(tests).where(F.col("serial").isNotNull() & (F.col("serial") != ""))
    per_serial = rows.groupBy("site", "equipment_id", "serial").agg(
        F.min("time_tested").alias("first_seen"),
        F.max("time_tested").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"),
    )
    multi = (
        per_serial.groupBy("site", "equipment_id")
        .agg(F.count(F.lit(1)).alias("serials"))
        .where(F.col("serials") >= 2)
        .select("site", "equipment_id")
    )
    return per_serial.join(multi, ["site", "equipment_id"], "left_semi")


def roaming_devices(tests: DataFrame) -> DataFrame:
    """Devices seen at two or more site names, with the sorted names."""
    pairs = known_devices(tests).select("equipment_id", "site").distinct()
    agg = pairs.groupBy("equipment_id").agg(F.sort_array(F.collect_list("site")).alias("names"))
    return agg.where(F.size("names") >= 2).select(
        "equipment_id",
        F.size("names").alias("site_count"),
        F.array_join("names", ", ").alias("sites"),
    )


def repeated_imports(tests: DataFrame) -> DataFrame:
    """Groups of stored rows equal in every column but id and storage time, with copies >= 2.

    Grouping treats NULLs as equal, as the rule requires.
    """
    agg = copies_together(tests).groupBy(*CONTENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("test_id").alias("first_test_id"),
        F.min("imported_at").alias("first_imported_at"),
    )
    return agg.where(F.col("copies") >= 2).select(
        "site",
        "source_file",
        "source_row",
        "equipment_id",
        "time_tested",
        "copies",
        "first_test_id",
        "first_imported_at",
    )


def serial_links(tests: DataFrame) -> DataFrame:
    """Distinct (serial, device) pairs of rows with a usable serial."""
    rows = known_devices(tests).where(F.col("serial").isNotNull() & (F.col("serial") != ""))
    return rows.select("serial", "equipment_id").distinct()


def serial_device_groups(spark: SparkSession, tests: DataFrame) -> DataFrame:
    """Connected components of devices linked by a shared serial.

    Each serial becomes a star: every device carrying it is linked to the
    serial's smallest device, so a serial with many devices adds one edge per
    device, never all pairs.
    """
    links = serial_links(tests)
    center = links.groupBy("serial").agg(F.min("equipment_id").alias("center"))
    labels = connected_components(links.join(center, "serial").select("equipment_id", "center"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("equipment_id"), F.col("component").alias("group_id"), "group_size"
    )
