"""Workbook import rules on a few made-up files, and audit laws on the stored tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldcheck.operators import cleaning
from fieldcheck.plans import imports
from fieldcheck.schemas import REPORT_FILES, REPORT_ROWS

STORED = ["equipment_id", "serial", "equipment_type", "employee_id", "technician_name", "section",
          "shift", "time_tested", "gas_type", "measured_value", "outcome"]


@pytest.fixture(scope="module")
def workbook(spark):
    # Made-up files: a.xlsx has display headers and an extra Comment column,
    # b.xlsx stored names in reverse order, c.xlsx lacks Outcome, d.xlsx is unreadable,
    # e.xlsx has a misspelt required header, f.xlsx has headers and no rows.
    t0 = dt.datetime(2024, 3, 5)
    files = [
        (1, "imp", "North", "a.xlsx", t0, ["Equipment Id", "Time Tested", "Gas Type", "Outcome", "Comment"], 10),
        (2, "imp", "North", "b.xlsx", t0, list(reversed(STORED)), 10),
        (3, "imp", "North", "c.xlsx", t0, ["Equipment Id", "Time Tested"], 10),
        (4, "imp", "North", "d.xlsx", t0, None, 10),
        (5, "imp", "North", "e.xlsx", t0, ["Equipment ID", "Time Tested", "outcome "], 10),
        (6, "imp", "North", "f.xlsx", t0, ["Equipment Id", "Time Tested", "Outcome"], 10),
    ]
    a = [
        ("A", "2024-03-01 06:00:05.200", "CO", "pass", "x"),
        ("A", "2024-03-01 06:00:05.900", "CH4", "fail", None),
        ("007", "45352.25", None, "pass", None),
        ("B", "03/02/2024 07:15", "CO", "fail", None),
        ("B", "junk", "CO", "pass", None),
        ("B", "1", "CO", "pass", None),
        ("B", "90000", "CO", "pass", None),
    ]
    b_row = {"equipment_id": "A", "time_tested": "2024-03-01 06:00:05", "outcome": "pass", "measured_value": "n/a"}
    rows = [(1, i + 2, list(r)) for i, r in enumerate(a)]
    rows.append((2, 2, [b_row.get(c, "v") for c in reversed(STORED)]))
    rows.append((3, 2, ["A", "2024-03-01 06:00:00"]))
    rows.append((5, 2, ["A", "2024-03-01 06:00:00", "pass"]))
    return spark.createDataFrame(files, REPORT_FILES), spark.createDataFrame(rows, REPORT_ROWS)


def test_import_case(workbook):
    files, rows = workbook
    facts = {(r.file_id, r.row_no): r for r in cleaning.import_reports(files, rows).collect()}
    assert sorted(facts) == [(1, 2), (1, 4), (1, 5), (2, 2)]
    assert facts[(1, 2)].time_tested == dt.datetime(2024, 3, 1, 6, 0, 5)
    assert facts[(1, 4)].equipment_id == "007" and facts[(1, 4)].time_tested == dt.datetime(2024, 3, 1, 6, 0)
    assert facts[(1, 4)].gas_type is None
    assert facts[(1, 5)].time_tested == dt.datetime(2024, 3, 2, 7, 15)
    assert facts[(1, 2)].serial == "" and facts[(1, 2)].measured_value == 0.0
    assert facts[(2, 2)].measured_value is None and facts[(2, 2)].serial == "v"


def test_audit_case(workbook):
    files, rows = workbook
    audit = {r.file_name: r for r in cleaning.import_audit(files, rows).collect()}
    a = audit["a.xlsx"]
    assert (a.status, a.reason, a.rows_read, a.bad_dates, a.duplicates, a.rows_imported) == ("accepted", None, 7, 3, 1, 3)
    assert a.defaulted_columns == ["serial", "equipment_type", "employee_id", "technician_name", "section", "shift", "measured_value"]
    assert (audit["b.xlsx"].status, audit["b.xlsx"].rows_imported, audit["b.xlsx"].defaulted_columns) == ("accepted", 1, [])
    c = audit["c.xlsx"]
    assert (c.status, c.reason, c.rows_read, c.rows_imported, c.defaulted_columns) == ("rejected", "missing: outcome", 1, 0, [])
    d = audit["d.xlsx"]
    assert (d.status, d.reason, d.rows_read) == ("rejected", "unreadable", 0)
    assert audit["e.xlsx"].reason == "missing: equipment_id, outcome"
    f = audit["f.xlsx"]
    assert (f.status, f.rows_read, f.rows_imported) == ("accepted", 0, 0)


def test_quarantine_and_duplicates_case(workbook):
    files, rows = workbook
    q = sorted(tuple(r) for r in cleaning.quarantine_bad_rows(files, rows).collect())
    assert q == [(1, 3, "duplicate"), (1, 6, "bad_time"), (1, 7, "bad_time"), (1, 8, "bad_time")]
    dups = [tuple(r) for r in cleaning.duplicate_rows_within_file(files, rows).collect()]
    assert dups == [(1, 3, 2, "A", dt.datetime(2024, 3, 1, 6, 0, 5))]


def test_time_parsing_edges(spark):
    cases = {
        "2026-03-01 06:00:05": dt.datetime(2026, 3, 1, 6, 0, 5),
        "2026-03-01 06:00:05.999": dt.datetime(2026, 3, 1, 6, 0, 5),
        "03/01/2026 06:00": dt.datetime(2026, 3, 1, 6, 0),
        "31/13/2026 25:00": None,
        "46082.25": dt.datetime(2026, 3, 1, 6, 0),
        "46082.2500000058": dt.datetime(2026, 3, 1, 6, 0, 0),
        "1": None,
        "90000": None,
        "N/A": None,
        "": None,
        " 2026-03-01 06:00:05": None,
        "2026-02-30 06:00:05": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r.raw: r.t for r in df.select("raw", cleaning.parse_time("raw").alias("t")).collect()}
    assert got == cases


def test_audit_law_on_tables(spark, sf001, odd):
    for data_dir in (sf001, odd):
        audit = imports.import_audit(spark, data_dir)
        facts = imports.import_reports(spark, data_dir)
        assert audit.agg(F.sum("rows_imported")).first()[0] == facts.count()
        quarantined = imports.quarantine_bad_rows(spark, data_dir).groupBy("file_id").count()
        joined = audit.where("status = 'accepted'").join(quarantined, "file_id", "left").fillna(0, ["count"])
        assert joined.where(F.col("count") + F.col("rows_imported") != F.col("rows_read")).count() == 0
