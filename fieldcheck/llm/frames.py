"""Small helpers the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def without(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns that a result is about to add, so that its names are unambiguous."""
    return df.drop(*names)


def empty_if_null(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def task_slices(df: DataFrame, per_task: int = 4) -> int:
    """How many slices spread rows evenly over the session's shuffle partitions."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))) * per_task
