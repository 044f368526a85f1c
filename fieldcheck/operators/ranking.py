"""Row numbers over a whole frame (or within large groups) without one-task sorts.

An unpartitioned window sorts every row in a single task, and a window per
group sorts a whole group in one task.  Here a fixed number of rows, chosen by
hash, serve as split points; every row falls into the slice between two of them,
rows are numbered within their slice, and each slice starts where the counts of
the slices before it end.  All of it is one lazy plan: no job runs while a query
is built, filters still reach the scan, and the input is aggregated once because
Spark reuses its shuffle.  Split points and counts are a few rows per group
whatever the size of the frame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLITS = 64
_SLICE, _BASE, _KEYS, _POINTS = "__slice", "__base", "__keys", "__points"


def _sort_key(name: str) -> Column:
    return F.desc_nulls_last(name[1:]) if name.startswith("-") else F.asc_nulls_last(name)


def _comes_first(one: Column, other: Column, order: list[str]) -> Column:
    """Whether the values of ``one`` stand before those of ``other``; nulls come last."""

    def decided_by(later: Column, name: str) -> Column:
        a, b = one[name.lstrip("-")], other[name.lstrip("-")]
        before = (a > b) if name.startswith("-") else (a < b)
        return F.coalesce(before, a.isNotNull() & b.isNull()) | (a.eqNullSafe(b) & later)

    return reduce(decided_by, reversed(order), F.lit(False))


def global_row_number(df: DataFrame, order: list[str], name: str, partition_by: list[str] | None = None, splits: int = SPLITS) -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... in ``order`` (restarting per ``partition_by`` group).

    ``order`` lists columns, with ``-`` before those that fall; together they
    must order the rows of a group completely.
    """
    groups = list(partition_by or [])
    keys = F.struct(*groups, *(c.lstrip("-") for c in order))
    points = df.select(keys.alias(_KEYS)).orderBy(F.xxhash64(_KEYS)).limit(splits).agg(F.collect_list(_KEYS))
    earlier = F.filter(_POINTS, lambda point: _comes_first(point, F.col(_KEYS), groups + order))
    sliced = df.withColumn(_KEYS, keys).withColumn(_POINTS, points.scalar()).withColumn(_SLICE, F.size(earlier)).drop(_KEYS, _POINTS)
    counts = sliced.groupBy(*groups, _SLICE).agg(F.count(F.lit(1)).alias("n"))
    running = F.sum("n").over(Window.partitionBy(*groups).orderBy(_SLICE)) - F.col("n")
    # The starts are looked up by group and slice: one entry for each, whatever the number of rows.
    slice_key = F.to_json(F.struct(*groups, _SLICE))
    starts = counts.select(F.struct(slice_key, running).alias(_BASE)).agg(F.map_from_entries(F.collect_list(_BASE)))
    place = F.row_number().over(Window.partitionBy(*groups, _SLICE).orderBy(*map(_sort_key, order)))
    numbered = sliced.withColumn(name, place).withColumn(_BASE, starts.scalar())
    return numbered.withColumn(name, (F.col(name) + F.element_at(_BASE, slice_key)).cast("int")).drop(_SLICE, _BASE)
