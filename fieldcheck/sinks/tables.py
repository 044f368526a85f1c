"""Writers for partitioned Parquet tables and report exports.

Partitioned writes use a rebalance hint on the partition columns, so
adaptive execution splits a large partition (one busy site-date) over
several tasks and files instead of one, and merges small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcheck.schemas import DEVICE_DAYS

# Upper bound on rows per written file.
MAX_RECORDS_PER_FILE = 5_000_000


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    mode: str = "overwrite",
    dynamic: bool = True,
    sort_cols: list[str] | None = None,
) -> None:
    """Write a table partitioned by columns.

    With ``dynamic`` overwrite only the partitions present in ``df`` are
    replaced, so rewriting a subset of partitions is idempotent and the
    rest of the table is left as it was.
    """
    out = df.hint("rebalance", *partition_cols)
    if sort_cols:
        out = out.sortWithinPartitions(*partition_cols, *sort_cols)
    writer = out.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer.partitionBy(*partition_cols).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)


def write_device_days(days: DataFrame, path: str, dynamic: bool = True) -> None:
    """Store a device-day rollup partitioned by site and test date; without ``dynamic``, replace all of it."""
    write_partitioned(
        days.select(*DEVICE_DAYS.fieldNames()), path, ["site", "test_date"], dynamic=dynamic, sort_cols=["equipment_id"]
    )


def read_device_days(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DEVICE_DAYS).parquet(path).select(*DEVICE_DAYS.fieldNames())


def export_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV of a sorted frame, in numbered parts that follow each other in its order, each with a header.

    Sorting deals the rows out by range, so no task holds a whole long report; a
    short one is a single part.
    """
    df.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)


def export_site_reports(report: DataFrame, grid_wide: DataFrame, path: str, fmt: str = "csv") -> None:
    """One report per site with failures, most failed days first, plus the date-by-site grid.

    A site's report is in numbered parts that follow each other in its order.
    """
    ordered = report.orderBy("site", F.desc("failed_days"), F.asc("equipment_id"))
    writer = ordered.write.mode("overwrite").partitionBy("site")
    if fmt == "csv":
        writer.option("header", True).csv(f"{path}/reports")
        export_csv(grid_wide, f"{path}/grid")
    else:
        writer.parquet(f"{path}/reports")
        write_table(grid_wide, f"{path}/grid")


def export_matrix(report: DataFrame, path: str) -> None:
    """Write a status matrix (cells) as one UTF-8 CSV: equipment_id, dates ascending, failed."""
    from fieldcheck.operators.matrix import matrix_wide

    export_csv(matrix_wide(report), path)
