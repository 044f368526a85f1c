"""Ranges of large binary files as units of work for tasks."""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcheck.llm.frames import task_slices
from fieldcheck.portable import ship_by_value

ship_by_value(__name__)


def open_file(uri: str):
    """Open a file for reads at any offset, in any store that Arrow knows by its URI."""
    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem().open_input_file(unquote(parts.path))
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


def block_frame(spark: SparkSession, path: str, block_bytes: int) -> DataFrame:
    """Rows ``file``, ``start``, ``size`` that cover every file below ``path``.

    Only names and lengths are read here.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length").where("length > 0")
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long")))
    blocks = files.select(F.col("path").alias("file"), "length", start.alias("start"))
    size = F.least(F.lit(block_bytes).cast("long"), F.col("length") - F.col("start"))
    # With a stated number, adaptive execution doesn't take these short rows for little work and join them into one task.
    return blocks.select("file", "start", size.alias("size")).repartition(task_slices(files, 1), "file", "start")
