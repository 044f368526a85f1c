"""Column expressions on edge values."""

import datetime as dt

from pyspark.sql import functions as F

from fieldcheck.functions import columns as C


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_percent_text_rounds_half_to_even_on_exact_fraction(spark):
    assert one(spark, C.percent_text(F.lit(1), F.lit(32))) == "3.12%"
    assert one(spark, C.percent_text(F.lit(3), F.lit(32))) == "9.38%"
    assert one(spark, C.percent_text(F.lit(1), F.lit(8000))) == "0.01%"
    assert one(spark, C.percent_text(F.lit(3), F.lit(8000))) == "0.04%"
    assert one(spark, C.percent_text(F.lit(2), F.lit(3))) == "66.67%"
    assert one(spark, C.percent_text(F.lit(0), F.lit(5))) == "0.00%"
    assert one(spark, C.percent_text(F.lit(5), F.lit(5))) == "100.00%"
    assert one(spark, C.percent_text(F.lit(1), F.lit(0))) is None


def test_floor_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = F.lit("2024-03-10 02:41:10").cast("timestamp_ntz")
        assert one(spark, C.floor_time(ts, 30)) == dt.datetime(2024, 3, 10, 2, 30)
        assert one(spark, C.format_hhmm(C.floor_time(ts, 30))) == "02:30"
        assert one(spark, C.format_minute(ts)) == "2024-03-10 02:41"
        assert one(spark, C.floor_time(ts, unit="second")) == dt.datetime(2024, 3, 10, 2, 41, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_outcome_label(spark):
    assert one(spark, C.outcome_label(F.lit("NOT TESTED"))) == "Not tested"
    assert one(spark, C.outcome_label(F.lit(" fail"))) == " fail"
    assert one(spark, C.outcome_label(F.lit(""))) == ""
    assert one(spark, C.outcome_label(F.lit(None).cast("string"))) is None


def test_clean_text_strips_all_white_space(spark):
    assert one(spark, C.clean_text(F.lit(" \t\n in store \r\n "))) == "in store"
    assert one(spark, C.clean_text(F.lit("  line one\nline two "))) == "line one\nline two"
    assert one(spark, C.clean_text(F.lit(" \n\t "))) is None


def test_note_line(spark):
    ts = F.lit("2024-03-02 09:30:45").cast("timestamp_ntz")
    assert one(spark, C.note_line(ts, F.lit("tech1"), F.lit("cell replaced"))) == "[2024-03-02 09:30] by tech1: cell replaced"
    assert one(spark, C.note_line(ts, F.lit(""), F.lit("x"))) == "[2024-03-02 09:30]: x"
    assert one(spark, C.note_line(ts, F.lit(None).cast("string"), F.lit("x"))) == "[2024-03-02 09:30]: x"


def test_numeric_key(spark):
    assert one(spark, C.numeric_key(F.lit(" 1,234.5% "))) == 1234.5
    assert one(spark, C.numeric_key(F.lit("-"))) is None


def test_storage_names(spark):
    assert one(spark, C.site_storage_name(F.lit("Ironvale No.2"))) == "audit_ironvale_no.2.db"
    assert one(spark, C.report_label(F.lit("x" * 40))) == "x" * 31


def test_registry_entries_keep_order(spark):
    from fieldcheck.operators.sites import registry_from_json

    text = spark.createDataFrame([('{"Zeta": "z.db", "Alpha": "a.db", "Mid": "m.db"}',)], "value string")
    got = [tuple(r) for r in registry_from_json(text).orderBy("site_order").collect()]
    assert got == [(0, "Zeta", "z.db"), (1, "Alpha", "a.db"), (2, "Mid", "m.db")]
