"""Structured Streaming versions of the incremental jobs.

Every job reads its table as a stream of Parquet files, keeps mergeable
per-key aggregates in Spark's state store (no watermark: rows of any age
are accepted and update their key), and writes each micro-batch's updated
keys to a changelog table (see ``changelog``).  The current result is the
newest row per key, plus, for site- or day-level figures, one aggregation
over that small per-key state.

``run_*`` functions start a query, drain the available input and return
the current result; ``changelog.start_update_stream`` with a
processing-time trigger runs the same aggregations continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldcheck.functions.columns import floor_time, format_hhmm, is_fail
from fieldcheck.operators import cleaning, notes as note_ops
from fieldcheck.operators.joins import only_registered
from fieldcheck.operators.trends import daily_trend
from fieldcheck.operators.verdicts import DEVICE_DAY_KEY, known_devices, with_test_date
from fieldcheck.session import scratch_path
from fieldcheck.sinks.tables import write_partitioned, write_table
from fieldcheck.sources.tables import read_notes, read_report_files, read_sites, stream_table
from fieldcheck.streaming import changelog
from fieldcheck.streaming.changelog import latest, start_update_stream


def run_to_end(query, spark: SparkSession | None = None, table: str | None = None, key: list[str] | None = None) -> None:
    """Drain an available-now query, then snapshot its changelog if enough batches piled up."""
    changelog.run_to_end(query)
    if spark is not None and table is not None and key is not None:
        changelog.compact_if_due(spark, table, key)


def _paths(spark: SparkSession, name: str, table_path: str | None, checkpoint_path: str | None) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return table_path or f"{base}/table", checkpoint_path or f"{base}/checkpoint"


# Aggregation-based streams ------------------------------------------------
#
# Each stream below is (state builder, key, view): the builder turns the
# stream of test rows into mergeable per-key aggregates, the view turns the
# newest state per key into the result.  ``run_*`` drains the available rows
# and returns the view; ``start_*`` keeps the query running on a
# processing-time trigger, and ``*_view`` reads the current result at any time.

TEST_STATE_SCHEMAS = {
    "device_days": "site string, equipment_id string, test_date date, first_minute timestamp_ntz, "
    "first_fail_minute timestamp_ntz, any_failed boolean",
    "trend": "site string, equipment_id string, test_date date, any_failed boolean",
    "intervals": "site string, equipment_id string, test_date date, bucket timestamp_ntz, test_count bigint",
    "alerts": "site string, equipment_id string, test_date date, first_fail_time timestamp_ntz, failing_rows bigint",
    "profile": "site string, equipment_id string, n bigint, first_date date, last_date date",
}
INTERVAL_KEY = ["site", "equipment_id", "test_date", "bucket"]
PROFILE_KEY = ["site", "equipment_id"]


def device_day_updates(tests: DataFrame) -> DataFrame:
    """Mergeable per device-day state: earliest minute, earliest failing minute, any failure."""
    rows = with_test_date(known_devices(tests)).select(
        *DEVICE_DAY_KEY, floor_time("time_tested").alias("minute"), is_fail("outcome").alias("fail")
    )
    return rows.groupBy(*DEVICE_DAY_KEY).agg(
        F.min("minute").alias("first_minute"),
        F.min(F.when(F.col("fail"), F.col("minute"))).alias("first_fail_minute"),
        F.bool_or("fail").alias("any_failed"),
    )


def trend_updates(tests: DataFrame, sites: DataFrame) -> DataFrame:
    """Worst verdict per device-day of registered sites."""
    return with_test_date(known_devices(only_registered(tests, sites))).groupBy(*DEVICE_DAY_KEY).agg(
        F.bool_or(is_fail("outcome")).alias("any_failed")
    )


def interval_updates(tests: DataFrame, minutes: int = 30) -> DataFrame:
    """Raw row counts per device, date and n-minute bucket."""
    rows = with_test_date(known_devices(tests))
    return rows.select(
        "site", "equipment_id", "test_date", floor_time("time_tested", minutes).alias("bucket")
    ).groupBy(*INTERVAL_KEY).agg(F.count(F.lit(1)).alias("test_count"))


def alert_updates(tests: DataFrame) -> DataFrame:
    """Earliest failing time and failing row count per failing device-day."""
    rows = with_test_date(known_devices(tests))
    return rows.where(is_fail("outcome")).groupBy(*DEVICE_DAY_KEY).agg(
        F.min("time_tested").alias("first_fail_time"), F.count(F.lit(1)).alias("failing_rows")
    )


def profile_updates(tests: DataFrame) -> DataFrame:
    """Rows and date span per site and device (NULL device ids form one group)."""
    return with_test_date(tests).groupBy(*PROFILE_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("test_date").alias("first_date"),
        F.max("test_date").alias("last_date"),
    )


def device_days_view(spark: SparkSession, table_path: str) -> DataFrame:
    state = latest(spark, table_path, DEVICE_DAY_KEY, TEST_STATE_SCHEMAS["device_days"])
    return state.select(
        *DEVICE_DAY_KEY,
        F.coalesce(F.col("first_fail_minute") == F.col("first_minute"), F.lit(False)).alias("first_failed"),
        "any_failed",
    )


def consolidated_trend_view(spark: SparkSession, table_path: str) -> DataFrame:
    return daily_trend(latest(spark, table_path, DEVICE_DAY_KEY, TEST_STATE_SCHEMAS["trend"]))


def interval_counts_view(spark: SparkSession, table_path: str) -> DataFrame:
    state = latest(spark, table_path, INTERVAL_KEY, TEST_STATE_SCHEMAS["intervals"])
    return state.select(
        "site", "equipment_id", "test_date", format_hhmm("bucket").alias("interval"), "test_count"
    )


def failure_alerts_view(spark: SparkSession, table_path: str) -> DataFrame:
    return latest(spark, table_path, DEVICE_DAY_KEY, TEST_STATE_SCHEMAS["alerts"])


def site_profile_view(spark: SparkSession, table_path: str) -> DataFrame:
    state = latest(spark, table_path, PROFILE_KEY, TEST_STATE_SCHEMAS["profile"])
    return state.groupBy("site").agg(
        F.sum("n").cast("long").alias("total_records"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("equipment_id").alias("unique_equipment"),
    )


def _updates(spark: SparkSession, data_dir: str, kind: str, max_files: int | None, minutes: int = 30) -> DataFrame:
    tests = stream_table(spark, data_dir, "sensor_tests", max_files)
    if kind == "device_days":
        return device_day_updates(tests)
    if kind == "trend":
        return trend_updates(tests, read_sites(spark, data_dir))
    if kind == "intervals":
        return interval_updates(tests, minutes)
    if kind == "alerts":
        return alert_updates(tests)
    return profile_updates(tests)


_KEYS = {"device_days": DEVICE_DAY_KEY, "trend": DEVICE_DAY_KEY, "intervals": INTERVAL_KEY,
         "alerts": DEVICE_DAY_KEY, "profile": PROFILE_KEY}


def _run(spark, data_dir, kind, table_path, checkpoint_path, max_files, minutes=30) -> str:
    table, cp = _paths(spark, f"stream-{kind}", table_path, checkpoint_path)
    query = start_update_stream(_updates(spark, data_dir, kind, max_files, minutes), table, cp)
    run_to_end(query, spark, table, _KEYS[kind])
    return table


def _start(spark, data_dir, kind, table_path, checkpoint_path, every, minutes=30) -> StreamingQuery:
    updates = _updates(spark, data_dir, kind, None, minutes)
    return start_update_stream(updates, table_path, checkpoint_path, available_now=False, processing_time=every)


def run_device_days(spark: SparkSession, data_dir: str, table_path: str | None = None, checkpoint_path: str | None = None, max_files: int | None = None) -> DataFrame:
    """The device-day rollup kept from streamed test rows; late rows of any age apply."""
    return device_days_view(spark, _run(spark, data_dir, "device_days", table_path, checkpoint_path, max_files))


def run_consolidated_trend(spark: SparkSession, data_dir: str, table_path: str | None = None, checkpoint_path: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per registered site and date: pass, fail, devices tested and failure rate, over all dates."""
    return consolidated_trend_view(spark, _run(spark, data_dir, "trend", table_path, checkpoint_path, max_files))


def run_interval_counts(spark: SparkSession, data_dir: str, table_path: str | None = None, checkpoint_path: str | None = None, max_files: int | None = None, minutes: int = 30) -> DataFrame:
    """Raw test rows per device, date and half-hour, from streamed test rows."""
    return interval_counts_view(spark, _run(spark, data_dir, "intervals", table_path, checkpoint_path, max_files, minutes))


def run_failure_alerts(spark: SparkSession, data_dir: str, table_path: str | None = None, checkpoint_path: str | None = None, max_files: int | None = None) -> DataFrame:
    """One alert per failing device-day: earliest failing time and failing row count."""
    return failure_alerts_view(spark, _run(spark, data_dir, "alerts", table_path, checkpoint_path, max_files))


def run_site_profile(spark: SparkSession, data_dir: str, table_path: str | None = None, checkpoint_path: str | None = None, max_files: int | None = None) -> DataFrame:
    """Rows, date span and exact distinct devices per site, from per-device state."""
    return site_profile_view(spark, _run(spark, data_dir, "profile", table_path, checkpoint_path, max_files))


def start_device_days(spark: SparkSession, data_dir: str, table_path: str, checkpoint_path: str, every: str = "1 minute") -> StreamingQuery:
    return _start(spark, data_dir, "device_days", table_path, checkpoint_path, every)


def start_consolidated_trend(spark: SparkSession, data_dir: str, table_path: str, checkpoint_path: str, every: str = "1 minute") -> StreamingQuery:
    return _start(spark, data_dir, "trend", table_path, checkpoint_path, every)


def start_interval_counts(spark: SparkSession, data_dir: str, table_path: str, checkpoint_path: str, every: str = "1 minute", minutes: int = 30) -> StreamingQuery:
    return _start(spark, data_dir, "intervals", table_path, checkpoint_path, every, minutes)


def start_failure_alerts(spark: SparkSession, data_dir: str, table_path: str, checkpoint_path: str, every: str = "1 minute") -> StreamingQuery:
    return _start(spark, data_dir, "alerts", table_path, checkpoint_path, every)


def start_site_profile(spark: SparkSession, data_dir: str, table_path: str, checkpoint_path: str, every: str = "1 minute") -> StreamingQuery:
    return _start(spark, data_dir, "profile", table_path, checkpoint_path, every)


# Workbook import ----------------------------------------------------------

IMPORT_KEY = cleaning.DEDUP_KEY
IMPORT_PAYLOAD = ["row_no", "site", "outcome", "serial", "measured_value"]


def run_import_reports(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    checkpoint_path: str | None = None,
    max_files: int | None = None,
    facts_path: str | None = None,
    audit_path: str | None = None,
) -> DataFrame:
    """Workbook rows streamed in, cleaned, and kept as the lowest row per (file, device, second).

    A later-arriving lower row number replaces the row kept before for its
    key, so the result equals a batch import of everything received.  A
    second query on the same stream keeps per-file row and bad-time counters,
    from which the per-file audit is rebuilt after each run.  The facts are
    written partitioned by site and test date, and the audit beside them
    (``<table>-facts`` and ``<table>-audit`` unless paths are given).
    """
    table, cp = _paths(spark, "stream-import", table_path, checkpoint_path)
    files = read_report_files(spark, data_dir)
    rows = stream_table(spark, data_dir, "report_rows", max_files)
    timed = cleaning.timed_rows(files, rows)
    updates = timed.where(F.col("time_tested").isNotNull()).groupBy(*IMPORT_KEY).agg(
        F.min_by(F.struct(*IMPORT_PAYLOAD), "row_no").alias("r"),
        F.count(F.lit(1)).alias("copies"),
    )
    counters = timed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("time_tested").isNull()).alias("bad"),
    )
    read_counts = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_read"))
    kept_query = start_update_stream(updates, table, cp)
    count_query = start_update_stream(counters, f"{table}-files", f"{cp}-files")
    read_query = start_update_stream(read_counts, f"{table}-reads", f"{cp}-reads")
    for q, path, key in ((kept_query, table, IMPORT_KEY), (count_query, f"{table}-files", ["file_id"]),
                         (read_query, f"{table}-reads", ["file_id"])):
        run_to_end(q, spark, path, key)
    state = latest(spark, table, IMPORT_KEY)
    facts = state.select(
        "file_id",
        F.col("r.row_no").alias("row_no"),
        F.col("r.site").alias("site"),
        "equipment_id",
        "time_tested",
        F.col("r.outcome").alias("outcome"),
        F.col("r.serial").alias("serial"),
        cleaning.reading(F.col("r.measured_value")).alias("measured_value"),
        F.col("time_tested").cast("date").alias("test_date"),
    )
    write_partitioned(facts, facts_path or f"{table}-facts", ["site", "test_date"])
    write_table(import_audit_view(spark, files, table), audit_path or f"{table}-audit")
    return facts


def import_audit_view(spark: SparkSession, files: DataFrame, table_path: str) -> DataFrame:
    """The per-file import audit from the streaming import's state tables."""
    kept = latest(spark, table_path, IMPORT_KEY).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("kept"), F.sum("copies").alias("timed")
    )
    counts = latest(spark, f"{table_path}-files", ["file_id"], "file_id long, rows_in long, bad long")
    reads = latest(spark, f"{table_path}-reads", ["file_id"], "file_id long, rows_read long")
    joined = (
        cleaning.file_layout(files)
        .join(reads, "file_id", "left")
        .join(counts, "file_id", "left")
        .join(kept.select("file_id", (F.col("timed") - F.col("kept")).alias("dups")), "file_id", "left")
    )
    return cleaning.audit_rows(joined)


# Note requests ------------------------------------------------------------


def notes_view(spark: SparkSession, start: DataFrame, table_path: str) -> DataFrame:
    """Current notes: the starting notes plus every added note, less every removed id."""
    added = _read_or_empty(spark, f"{table_path}/added", start.schema)
    removed = _read_or_empty(spark, f"{table_path}/removed", "note_id long, batch_id long")
    everything = start.unionByName(added.select(*start.columns))
    return everything.join(removed.select("note_id"), "note_id", "left_anti")


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def run_note_requests(spark: SparkSession, data_dir: str, table_path: str | None = None, checkpoint_path: str | None = None, max_files: int | None = None) -> DataFrame:
    """Apply streamed note requests to the notes, writing only each micro-batch's changes.

    Batch ``n`` applies its requests, in arrival order, to the current
    notes and appends the notes it adds and the ids it removes as
    partition ``batch_id=n`` of two change tables; a replayed batch
    overwrites the same partitions from the same input, so each request
    takes effect once.  New note ids are ``max(starting id) + request_id``.
    """
    table, cp = _paths(spark, "stream-notes", table_path, checkpoint_path)
    start = read_notes(spark, data_dir)
    id_base = start.agg(F.max("note_id")).first()[0] or 0
    added_schema = T.StructType([*start.schema.fields, T.StructField("batch_id", T.LongType())])

    def apply(batch: DataFrame, batch_id: int) -> None:
        done = F.col("batch_id") < batch_id
        added = _read_or_empty(spark, f"{table}/added", added_schema)
        removed = _read_or_empty(spark, f"{table}/removed", "note_id long, batch_id long")
        current = (
            start.unionByName(added.where(done).select(*start.columns))
            .join(removed.where(done).select("note_id"), "note_id", "left_anti")
        )
        new_notes, gone = note_ops.note_request_changes(current, batch, id_base)
        for df, name in ((new_notes, "added"), (gone, "removed")):
            (
                df.withColumn("batch_id", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(f"{table}/{name}")
            )

    query = (
        stream_table(spark, data_dir, "note_requests", max_files)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", cp)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return notes_view(spark, start, table)
