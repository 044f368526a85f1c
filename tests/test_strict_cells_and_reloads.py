"""Import cells that must not be read, and full loads into a folder that already holds more."""

import re

from pyspark.sql import functions as F

from fieldcheck.operators import cleaning
from fieldcheck.sinks.tables import write_partitioned


def test_cells_are_read_as_a_whole(spark):
    texts = ["2026-03-01 06:00:05", "2026-03-01 06:00:05\n", "2026-03-01 06:00:60", "46082.25", "46082.25\n", "5d", "7f", " 5.0 "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    read = {p: [r[0] for r in rows.where(F.col("t").rlike(p)).collect()] for p in (cleaning.ISO_TIME, cleaning.DECIMAL_NUMBER, cleaning.READING)}
    assert read[cleaning.ISO_TIME] == texts[:1] and read[cleaning.DECIMAL_NUMBER] == ["46082.25"]
    assert [re.sub(r"\s", "", t) for t in read[cleaning.READING]] == ["46082.25", "46082.25", "5.0"]


def test_full_load_leaves_no_old_partitions(spark, tmp_path):
    both = spark.createDataFrame([("a", 1), ("b", 2)], "site string, n int")
    for rows in (both, both.where("site = 'a'")):
        write_partitioned(rows, str(tmp_path / "facts"), ["site"], dynamic=False)
    assert spark.read.parquet(str(tmp_path / "facts")).count() == 1
