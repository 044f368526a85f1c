"""Changelog tables fed by streaming aggregations.

A streaming aggregation runs in update mode with no watermark, so late rows
of any age update their key (the aggregates used here are all mergeable:
counts, minima, any-of).  Each micro-batch's updated rows are written by
``foreachBatch`` into the partition ``batch_id=<n>`` of a changelog table,
overwriting that partition only.  A batch replayed after a restart writes
the same partition again, so the table is exactly-once across restarts
together with the query's checkpoint.  Readers take the newest row per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(path)
        )

    return write


def start_update_stream(
    updates: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start writing a streaming aggregation's updates into a changelog table."""
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(batch_writer(table_path))
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now and not processing_time:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


SNAPSHOTS = "_snapshots"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _numbered_dirs(spark: SparkSession, path: str, prefix: str, complete: bool = False) -> list[int]:
    """Numbers of the folders ``<prefix><number>``; with ``complete`` only of those whose write has ended."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    folders = [st.getPath() for st in fs.listStatus(p) if st.isDirectory() and st.getPath().getName().startswith(prefix)]
    if complete:
        folders = [f for f in folders if fs.exists(f.suffix("/_SUCCESS"))]
    return sorted(int(f.getName()[len(prefix):]) for f in folders)


def latest(spark: SparkSession, table_path: str, key: list[str], schema: str | None = None) -> DataFrame:
    """Newest row per key of a changelog table (one aggregation, no window).

    When a complete snapshot exists (see ``compact``), only the newest one and
    the batches after it are read.  If nothing has been written yet,
    returns an empty frame with ``schema``.
    """
    if schema is not None and not _numbered_dirs(spark, table_path, f"{BATCH}="):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(table_path)
    values = [c for c in log.columns if c not in key and c != BATCH]
    snaps = _numbered_dirs(spark, f"{table_path}{SNAPSHOTS}", "upto=", complete=True)
    if snaps:
        upto = snaps[-1]
        base = spark.read.parquet(f"{table_path}{SNAPSHOTS}/upto={upto}").withColumn(BATCH, F.lit(upto).cast("long"))
        log = base.select(*key, *values, BATCH).unionByName(
            log.where(F.col(BATCH) > upto).select(*key, *values, BATCH)
        )
    newest = log.groupBy(*key).agg(F.max_by(F.struct(*values), BATCH).alias("v"))
    return newest.select(*key, *[F.col(f"v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, table_path: str, key: list[str]) -> int | None:
    """Write the newest row per key up to the last batch as a snapshot; return that batch.

    Readers then skip every batch up to the snapshot (partition pruning on
    ``batch_id``).  Batches are left in place; a snapshot is only added.
    """
    batches = _numbered_dirs(spark, table_path, f"{BATCH}=")
    if not batches:
        return None
    upto = batches[-1]
    log = spark.read.parquet(table_path).where(F.col(BATCH) <= upto)
    values = [c for c in log.columns if c not in key and c != BATCH]
    snaps = _numbered_dirs(spark, f"{table_path}{SNAPSHOTS}", "upto=", complete=True)
    if snaps:
        prev = snaps[-1]
        base = spark.read.parquet(f"{table_path}{SNAPSHOTS}/upto={prev}").withColumn(BATCH, F.lit(prev).cast("long"))
        log = base.select(*key, *values, BATCH).unionByName(
            log.where(F.col(BATCH) > prev).select(*key, *values, BATCH)
        )
    newest = log.groupBy(*key).agg(F.max_by(F.struct(*values), BATCH).alias("v"))
    state = newest.select(*key, *[F.col(f"v.{c}").alias(c) for c in values])
    state.write.mode("overwrite").parquet(f"{table_path}{SNAPSHOTS}/upto={upto}")
    return upto


# A snapshot is written once this many batches have arrived since the last one.
COMPACT_EVERY = 20


def compact_if_due(spark: SparkSession, table_path: str, key: list[str], every: int | None = None) -> int | None:
    """Snapshot the changelog when enough batches arrived since the last snapshot."""
    batches = _numbered_dirs(spark, table_path, f"{BATCH}=")
    snaps = _numbered_dirs(spark, f"{table_path}{SNAPSHOTS}", "upto=", complete=True)
    last = snaps[-1] if snaps else -1
    if sum(1 for b in batches if b > last) >= (every or COMPACT_EVERY):
        return compact(spark, table_path, key)
    return None
