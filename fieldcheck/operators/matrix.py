"""The status matrix of one site: device-by-date first-minute verdicts.

The matrix is kept in long form (one row per cell) with an explicit
``row_kind`` and ``row_order``; the wide form is only produced for export.
Only the list of tested dates reaches the driver, and it is bounded by the
length of the report range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcheck.functions.columns import format_date, numeric_key, percent_text
from fieldcheck.operators.ranking import global_row_number
from fieldcheck.operators.verdicts import known_devices
from fieldcheck.session import shared_dir

METRIC_ROWS = ["Total Failures", "Failure Rate", "Availability"]
FAILED_COLUMN = "failed"


def tested_dates(first_days: DataFrame) -> list[dt.date]:
    """Dates on which the site tested any device, ascending."""
    return _shape(first_days)[0]


def _shape(first_days: DataFrame) -> tuple[list[dt.date], int]:
    """Tested dates (bounded by the report range) and number of devices, in one job."""
    row = first_days.agg(
        F.sort_array(F.collect_set("test_date")).alias("dates"),
        F.count_distinct("equipment_id").alias("devices"),
    ).first()
    dates = list(row["dates"] or [])
    return dates, int(row["devices"] or 0)


def _device_cells(first_days: DataFrame) -> DataFrame:
    """One row per device with a map of date to first-minute verdict.

    The map holds at most one entry per tested date, so its size is bounded
    by the report range however many rows a device has.
    """
    return first_days.groupBy("equipment_id").agg(
        F.map_from_entries(F.collect_list(F.struct("test_date", "first_failed"))).alias("verdicts"),
        F.count_if("first_failed").alias("failed"),
    )


def status_matrix(first_days: DataFrame, dates: list[dt.date] | None = None) -> DataFrame:
    """Long form: one row per device and tested date; 'fail', 'pass' or '-'."""
    if dates is None:
        dates = tested_dates(first_days)
    per_device = _device_cells(first_days)
    date_array = F.array(*[F.lit(d) for d in dates]) if dates else F.array().cast("array<date>")
    exploded = per_device.select("equipment_id", "verdicts", F.explode(date_array).alias("test_date"))
    verdict = F.element_at("verdicts", F.col("test_date"))
    return exploded.select(
        "equipment_id",
        "test_date",
        F.when(verdict.isNull(), F.lit("-"))
        .when(verdict, F.lit("fail"))
        .otherwise(F.lit("pass"))
        .alias("cell"),
    )


def first_test_failures(first_days: DataFrame) -> DataFrame:
    """Per site and device, days whose first tested minute failed (zero included)."""
    return first_days.groupBy("site", "equipment_id").agg(F.count_if("first_failed").alias("failed"))


def daily_kpis(first_days: DataFrame) -> DataFrame:
    """Per site and date: first-test failures, failure rate, availability, and their text."""
    agg = first_days.groupBy("site", "test_date").agg(
        F.count_if("first_failed").alias("total_failures"),
        F.count(F.lit(1)).alias("devices"),
    )
    n, d = F.col("total_failures"), F.col("devices")
    return agg.select(
        "site",
        "test_date",
        "total_failures",
        "devices",
        (n / d).alias("failure_rate"),
        (F.lit(1.0) - n / d).alias("availability"),
        percent_text(n, d).alias("failure_rate_text"),
        percent_text(d - n, d).alias("availability_text"),
    )


def matrix_report(spark: SparkSession, first_days: DataFrame) -> DataFrame:
    """The status matrix of one site as cells, with the failed-day column and metric rows.

    ``first_days`` holds the first-minute verdicts of one site in the range.
    Devices are numbered by id in code-point order with a distributed row
    number over one row per device, after aggregation.
    """
    # The verdicts feed three parts (shape, device cells, metric rows); they
    # are one row per device and tested date of one site, so they are
    # materialised once into the shared checkpoint folder instead of being
    # recomputed from the raw rows three times.
    shared_dir(spark)
    first_days = first_days.select("equipment_id", "test_date", "first_failed").checkpoint()
    dates, n_devices = _shape(first_days)
    per_device = global_row_number(_device_cells(first_days), ["equipment_id"], "row_order")
    labels = [d.isoformat() for d in dates]
    date_cells = [
        F.struct(
            F.lit(label).alias("column_label"),
            F.when(F.element_at("verdicts", F.lit(d)).isNull(), F.lit("-"))
            .when(F.element_at("verdicts", F.lit(d)), F.lit("fail"))
            .otherwise(F.lit("pass"))
            .alias("cell"),
        )
        for d, label in zip(dates, labels)
    ]
    failed_cell = F.struct(
        F.lit(FAILED_COLUMN).alias("column_label"), F.col("failed").cast("string").alias("cell")
    )
    device_rows = per_device.select(
        F.col("row_order").cast("int").alias("row_order"),
        F.lit("device").alias("row_kind"),
        F.col("equipment_id").alias("row_label"),
        F.explode(F.array(*date_cells, failed_cell)).alias("c"),
    ).select("row_order", "row_kind", "row_label", "c.column_label", "c.cell")

    kpis = first_days.groupBy("test_date").agg(
        F.count_if("first_failed").alias("n"), F.count(F.lit(1)).alias("d")
    )
    metric_cells = kpis.select(
        format_date("test_date").alias("column_label"),
        F.col("n").cast("string").alias("total"),
        percent_text("n", "d").alias("rate"),
        percent_text(F.col("d") - F.col("n"), "d").alias("avail"),
    )
    metric_rows = metric_cells.select(
        "column_label",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("i"), F.col("total").alias("cell")),
                F.struct(F.lit(1).alias("i"), F.col("rate").alias("cell")),
                F.struct(F.lit(2).alias("i"), F.col("avail").alias("cell")),
            )
        ).alias("m"),
    )
    names = F.array(*[F.lit(x) for x in METRIC_ROWS])
    metric_rows = metric_rows.select(
        (F.lit(n_devices + 1) + F.col("m.i")).cast("int").alias("row_order"),
        F.lit("metric").alias("row_kind"),
        F.element_at(names, F.col("m.i") + 1).alias("row_label"),
        "column_label",
        F.col("m.cell").alias("cell"),
    )
    # The 'failed' cells of the metric rows; an empty matrix has no metric rows.
    failed_cells = list(zip(METRIC_ROWS, ["0", "", ""])) if dates else []
    metric_failed = spark.createDataFrame(
        [(n_devices + 1 + i, "metric", name, FAILED_COLUMN, cell) for i, (name, cell) in enumerate(failed_cells)],
        "row_order int, row_kind string, row_label string, column_label string, cell string",
    )
    return device_rows.unionByName(metric_rows).unionByName(metric_failed)


def matrix_wide(report: DataFrame) -> DataFrame:
    """Wide form for export: equipment_id, the date columns ascending, failed; in row order."""
    labels = sorted(
        r["column_label"]
        for r in report.select("column_label").distinct().collect()
        if r["column_label"] != FAILED_COLUMN
    )
    wide = (
        report.groupBy("row_order", "row_label")
        .pivot("column_label", labels + [FAILED_COLUMN])
        .agg(F.first("cell"))
    )
    return wide.orderBy("row_order").select(
        F.col("row_label").alias("equipment_id"), *[F.col(f"`{c}`") for c in labels + [FAILED_COLUMN]]
    )


def row_labels(tests: DataFrame) -> DataFrame:
    """``row_kind`` and ``row_label`` of the matrix rows over one site's tests, without working out any cell."""
    devices = known_devices(tests).select("equipment_id").distinct()
    metrics = devices.limit(1).select(F.lit("metric").alias("row_kind"), F.explode(F.array(*map(F.lit, METRIC_ROWS))).alias("row_label"))
    return devices.select(F.lit("device").alias("row_kind"), F.col("equipment_id").alias("row_label")).unionByName(metrics)


def search_matrix(report: DataFrame, pattern: str) -> DataFrame:
    """Matrix rows whose lower-cased device id contains a regex match; metric rows always kept.

    The pattern is trimmed and lower-cased; a blank pattern keeps every row.
    """
    p = (pattern or "").strip().lower()
    rows = report.select("row_kind", "row_label").distinct()
    if not p:
        return rows
    keep = (F.col("row_kind") == "metric") | F.lower("row_label").rlike(p)
    return rows.where(keep)


def check_pattern(spark: SparkSession, pattern: str) -> None:
    """Raise now, on the driver, if a search pattern is not a valid regular expression."""
    p = (pattern or "").strip().lower()
    if p:
        spark.range(1).select(F.lit("x").rlike(p)).collect()


def tag_rows(report: DataFrame, noted: DataFrame, pattern: str) -> DataFrame:
    """Display tag per matrix row: metric row, search match (with notes), or has notes."""
    p = (pattern or "").strip().lower()
    rows = report.select("row_kind", "row_label").distinct()
    flagged = rows.join(
        noted.select(F.col("equipment_id").alias("row_label"), F.lit(True).alias("has_notes")).distinct(),
        "row_label",
        "left",
    )
    has_notes = F.coalesce(F.col("has_notes"), F.lit(False))
    match = F.lower("row_label").rlike(p) if p else F.lit(False)
    tag = (
        F.when(F.col("row_kind") == "metric", "metric_row")
        .when(match & has_notes, "highlight_with_notes")
        .when(match, "highlight")
        .when(has_notes, "has_notes")
        .otherwise("")
    )
    return flagged.select("row_kind", "row_label", tag.alias("tag"))


def sort_report(report: DataFrame, column: str = FAILED_COLUMN, descending: bool = True) -> DataFrame:
    """Order matrix rows by one column: numerically if every device cell is a number.

    Device rows come first, ties by device id ascending; the metric rows
    follow in their own order.  The numeric test is one small aggregate.
    """
    cells = report.where(F.col("column_label") == column).select(
        "row_order", "row_kind", "row_label", "cell"
    )
    devices = cells.where(F.col("row_kind") == "device")
    all_numeric = devices.agg(
        F.coalesce(F.bool_and(numeric_key("cell").isNotNull()), F.lit(True)).alias("ok")
    ).first()["ok"]
    key = numeric_key("cell") if all_numeric else F.col("cell")
    device_key = F.when(F.col("row_kind") == "device", key)
    is_metric = (F.col("row_kind") == "metric").cast("int")
    metric_order = F.when(F.col("row_kind") == "metric", F.col("row_order"))
    keyed = cells.select(
        "row_kind",
        "row_label",
        "cell",
        is_metric.alias("k0"),
        device_key.alias("k1"),
        F.when(F.col("row_kind") == "device", F.col("row_label")).alias("k2"),
        metric_order.alias("k3"),
    )
    ranked = global_row_number(keyed, ["k0", "-k1" if descending else "k1", "k2", "k3"], "position")
    return ranked.select("position", "row_kind", "row_label", "cell")
