"""Jobs that change stored tables: all or nothing, once each, and only the partitions concerned."""

import datetime as dt
import glob
import io
import os
import random
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldcheck.functions.columns import read_time, time_pattern
from fieldcheck.operators import cleaning, device_sets, verdicts
from fieldcheck.plans import stored
from fieldcheck.schemas import TABLES
from fieldcheck.sources import workbooks
from fieldcheck.sources.stored_tables import StoredTables, covering_paths
from tests.compare import rows_of_spark

DAY = dt.datetime(2026, 3, 1, 6, 0, 5)
HEADERS = ["Equipment Id", "Time Tested", "Outcome"]


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """A few invented rows in each table."""
    sites = [(0, "Pit One", "audit_pit_one.db"), (1, "PIT ONE", "audit_pit_one.db"), (2, "Redan 4", "audit_redan_4.db")]
    names = ["Pit One", "pit one", "pit_one", "Redan 4", "Nowhere", "pit one"]
    tests = [
        {"test_id": i, "site": s, "equipment_id": f"D{i % 3}", "time_tested": DAY + dt.timedelta(days=i % 2), "outcome": "fail" if i % 2 else "pass", "source_row": i}
        for i, s in enumerate(names * 2)
    ]
    notes = [{"note_id": i, "site": s, "equipment_id": "D1", "note_text": "x", "created_date": DAY} for i, s in enumerate(names)]
    files = [
        {"file_id": k, "import_id": f"b{k // 2}", "site": "Pit One", "file_name": f"{k}.xlsx", "received_at": DAY + dt.timedelta(days=k), "headers": h}
        for k, h in enumerate([HEADERS, HEADERS, ["Equipment ID", "Time Tested", "Result"], HEADERS, None])
    ]
    times = ["2026-03-01 06:00:05", "02.03.2026 07:00", "2026-03-02T08:00:00", "2026-03-01 06:00:05"]
    rows = [{"file_id": k, "row_no": n + 2, "cells": [f"D{n % 2}" if n < 3 else "D0", t, "fail"]} for k in range(4) for n, t in enumerate(times)]
    folder = str(tmp_path_factory.mktemp("small"))
    for name, values in {"site_registry": sites, "sensor_tests": tests, "equipment_notes": notes, "report_files": files, "report_rows": rows}.items():
        schema = TABLES[name]
        values = [tuple(v.get(f) for f in schema.fieldNames()) if isinstance(v, dict) else v for v in values]
        spark.createDataFrame(values, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def files_of(folder: str) -> dict[str, float]:
    return {p: os.path.getmtime(p) for p in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def assert_rollup_is_current(tables: StoredTables) -> None:
    assert rows_of_spark(tables.read("device_days")) == rows_of_spark(verdicts.device_days(tables.read("tests")))


def stop(*args):
    raise InterruptedError


def test_paths_cover_exactly_the_live_folders():
    rnd = random.Random(1)
    for _ in range(300):
        written = {f"a={rnd.randint(0, 3)}/b={rnd.randint(0, 4)}" for _ in range(12)}
        live = {f for f in written if rnd.random() < rnd.choice([0.2, 0.9, 1.0])}
        paths = covering_paths(live, written)
        assert {f for f in written if any(p == "" or f == p or f.startswith(p + "/") for p in paths)} == live


def test_reset_touches_no_other_site(spark, small, tmp_path):
    out = str(tmp_path)
    before = stored.open_tables(spark, out, small)
    files = files_of(out)
    left = stored.reset_sites(spark, small, ("Redan 4",), out)
    assert left.count() == 10 and left.where("site = 'Redan 4'").count() == 0
    assert files_of(out) == files
    after = stored.open_tables(spark, out)
    assert all(not after.folders(name, lambda v: v["site"] == "Redan 4") for name in ("tests", "notes", "device_days"))
    assert before.folders("tests") - after.folders("tests") == before.folders("tests", lambda v: v["site"] == "Redan 4")
    assert_rollup_is_current(after)


def test_merge_moves_other_spellings_once(spark, small, tmp_path, monkeypatch):
    out = str(tmp_path)
    stored.open_tables(spark, out, small)
    with monkeypatch.context() as patch:
        patch.setattr(StoredTables, "publish", stop)
        with pytest.raises(InterruptedError):
            stored.merge_site_names(spark, small, out)
    moved = stored.merge_site_names(spark, small, out)
    assert {(r.old_site, r.new_site, r.kind): r["count"] for r in moved.groupBy("old_site", "new_site", "kind").count().collect()} == {
        ("pit one", "Pit One", "test"): 4, ("pit_one", "Pit One", "test"): 2, ("pit one", "Pit One", "note"): 2, ("pit_one", "Pit One", "note"): 1,
    }
    tables = stored.open_tables(spark, out)
    assert {r.site for r in tables.read("tests").select("site").distinct().collect()} == {"Pit One", "Redan 4", "Nowhere"}
    assert tables.read("tests").count() == 12 and tables.read("notes").count() == 6
    assert_rollup_is_current(tables)
    assert stored.merge_site_names(spark, small, out).count() == 0


def test_stopped_import_is_completed_once(spark, small, tmp_path, monkeypatch):
    out = str(tmp_path)
    with monkeypatch.context() as patch:
        patch.setattr(stored.cleaning, "import_audit", stop)
        with pytest.raises(InterruptedError):
            stored.import_reports(spark, small, out)
    assert stored.open_tables(spark, out).is_new
    once = rows_of_spark(stored.import_reports(spark, small, out))
    assert once == rows_of_spark(stored.import_reports(spark, small, out))
    assert sorted((r[0], r[1]) for r in once) == [(0, 2), (1, 2), (3, 2)]
    tables = stored.open_tables(spark, out)
    assert {r.file_id: (r.status, r.rows_imported) for r in tables.read("audit").collect()} == {
        0: ("accepted", 1), 1: ("accepted", 1), 2: ("rejected", 0), 3: ("accepted", 1), 4: ("rejected", 0),
    }
    assert_rollup_is_current(tables)


def test_undone_import_leaves_no_trace_and_can_be_repeated(spark, small, tmp_path):
    out = str(tmp_path / "a")
    whole = rows_of_spark(stored.import_reports(spark, small, out).drop("test_id"))
    without = rows_of_spark(stored.undo_import(spark, small, "b0", out))
    tables = stored.open_tables(spark, out)
    assert {r.file_id for r in tables.read("tests").collect()} == {3} and tables.read("audit").count() == 3
    assert rows_of_spark(stored.undo_import(spark, small, "b0", out)) == without == rows_of_spark(stored.undo_import(spark, small, "none such", out))
    assert_rollup_is_current(stored.open_tables(spark, out))
    assert rows_of_spark(stored.import_reports(spark, small, out)) == whole


def test_later_rules_bring_in_rejected_rows_once(spark, small, tmp_path):
    out = str(tmp_path)
    new = stored.reimport_rejected_reports(spark, small, out).collect()
    assert sorted((r.file_id, r.row_no, str(r.time_tested)) for r in new) == sorted(
        [(k, 3, "2026-03-02 07:00:00") for k in range(4)] + [(k, 4, "2026-03-02 08:00:00") for k in range(4)] + [(2, 2, "2026-03-01 06:00:05")]
    )
    tables = stored.open_tables(spark, out)
    audit = {r.file_id: (r.status, r.rows_imported, r.bad_dates, r.duplicates) for r in tables.read("audit").collect()}
    assert audit == {k: ("accepted", 3, 0, 1) for k in range(4)} | {4: ("rejected", 0, 0, 0)}
    assert tables.read("tests").count() == 12
    assert_rollup_is_current(tables)
    assert stored.reimport_rejected_reports(spark, small, out).count() == 0


def test_imports_of_nothing(spark, small, tmp_path):
    for name in ("report_files", "report_rows", "workbook_files"):
        spark.createDataFrame([], TABLES[name]).write.parquet(f"{tmp_path}/in/{name}.parquet")
    assert stored.import_reports(spark, f"{tmp_path}/in").count() == 0
    assert stored.import_workbook_files(spark, f"{tmp_path}/in").count() == 0


def test_imported_files_agree_with_the_rollup(spark, sf0001, tmp_path):
    rows = stored.import_workbook_files(spark, sf0001, str(tmp_path))
    tables = stored.open_tables(spark, str(tmp_path))
    audit = tables.read("audit")
    assert audit.count() == spark.read.parquet(f"{sf0001}/workbook_files.parquet").count()
    assert rows.count() == audit.agg(F.sum("rows_imported")).first()[0] > 0
    assert_rollup_is_current(tables)


# Spreadsheet files made up for these tests.
def workbook(rows: str, shared: str | None = None, settings: str = "", sheets: tuple[str, ...] = ("sheet1",)) -> bytes:
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    link = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        listed = "".join(f'<sheet name="{s}" sheetId="{k + 1}" r:id="r{k}"/>' for k, s in enumerate(sheets))
        z.writestr("xl/workbook.xml", f"<workbook {main} {link}><workbookPr {settings}/><sheets>{listed}</sheets></workbook>")
        targets = "".join(f'<Relationship Id="r{k}" Target="worksheets/{s}.xml"/>' for k, s in enumerate(sheets))
        z.writestr("xl/_rels/workbook.xml.rels", f"<Relationships>{targets}</Relationships>")
        for s in sheets[1:]:
            z.writestr(f"xl/worksheets/{s}.xml", f"<worksheet {main}><sheetData><row r='1'><c><v>9</v></c></row></sheetData></worksheet>")
        z.writestr(f"xl/worksheets/{sheets[0]}.xml", f"<worksheet {main}><sheetData>{rows}</sheetData></worksheet>")
        if shared is not None:
            z.writestr("xl/sharedStrings.xml", f"<sst {main}>{shared}</sst>")
    return out.getvalue()


def row(number: int, *cells: str | float) -> str:
    made = (f"<c><v>{c}</v></c>" if isinstance(c, float) else f'<c t="inlineStr"><is><t>{c}</t></is></c>' for c in cells)
    return f'<row r="{number}">{"".join(made)}</row>'


def test_workbooks_are_imported_by_their_own_rules(spark, tmp_path):
    day = 44620.25
    shared = '<si><t>Equipment Id</t><rPh sb="0" eb="1"><t>reading aid</t></rPh></si><si><r><t>Time </t></r><r><t>Tested</t></r></si><si><t>Outcome</t></si>'
    from_shared = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="D1" t="s"><v>2</v></c></row>'
    body = row(2, "D1", day, "x", "fail") + row(4, "D2", str(day), "x", "pass") + row(5, "D3", 90000.0, "x", "pass")
    good = workbook(from_shared + body, shared, 'date1904="1"', ("sheet2", "sheet1"))
    contents = [
        good, good.replace(b"date1904", b"date1900"), workbook(row(2, *HEADERS) + row(3, "D1", day, "fail")), None, b"", good[:-40],
        b"\xd0\xcf\x11\xe0 legacy", workbook(row(1, *HEADERS)), workbook(from_shared + '<row r="2"><c t="s"><v>7</v></c></row>', shared),
    ]
    # The second file's checksum no longer fits its changed bytes, so it counts as damaged.
    files = [(k, "Pit One", f"{k}.xlsx", DAY, None if c is None else bytearray(c)) for k, c in enumerate(contents)]
    spark.createDataFrame(files, TABLES["workbook_files"]).write.parquet(f"{tmp_path}/in/workbook_files.parquet")
    got = stored.import_workbook_files(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    assert sorted((r.workbook_id, r.row_no, r.equipment_id, str(r.time_tested), r.outcome) for r in got) == [
        (0, 2, "D1", str(dt.datetime(1904, 1, 1, 6) + dt.timedelta(days=44620)), "fail"),
        (0, 4, "D2", str(dt.datetime(1899, 12, 30, 6) + dt.timedelta(days=44620)), "pass"),
    ]
    audit = {r.file_id: r.reason for r in stored.open_tables(spark, f"{tmp_path}/out").read("audit").collect()}
    assert audit == {0: None, 7: None, 2: "missing: equipment_id, time_tested, outcome"} | dict.fromkeys([1, 3, 4, 5, 6, 8], "unreadable")


def test_long_sheets_are_given_out_in_chunks_or_not_at_all(monkeypatch):
    monkeypatch.setattr(workbooks, "CHUNK_ROWS", 10)
    rows = row(1, "a", "b") + "".join(row(n, f"t{n}", float(n)) for n in range(2, 48))
    chunks = list(workbooks.decode_workbook(workbook(rows), with_file_row=True))
    assert max(map(len, chunks)) <= 10 and [r[0] for c in chunks for r in c] == [None, *range(2, 48)]
    assert [r[2] for c in chunks for r in c][5] == ["t6", "6.0"] and [r[3] for c in chunks for r in c][5] == [False, True]
    broken = list(workbooks.decode_workbook(workbook(rows + '<row r="48"><c t="s"><v>1</v></c></row>')))
    assert len(broken) == 1 and broken[0][0][5].startswith("unreadable")


def test_sound_workbooks_are_decoded_with_the_text_columns_of_their_files(spark):
    book = workbook(row(1, "a", "b") + row(2, "x", "y") + row(3, "z"))
    files = spark.createDataFrame([("one", bytearray(book)), ("two", bytearray(workbook(row(1, "a")))), ("three", None)], "name string, content binary")
    got = sorted((r["name"], r.row_no or 0, r.cells, r.error) for r in workbooks.decode_workbooks(files).collect())
    assert got == [("one", 2, ["x", "y"], None), ("one", 3, ["z", None], None), ("three", 0, None, "unreadable: BadZipFile"), ("two", 0, None, None)]


def test_small_workbooks_are_given_out_together(monkeypatch):
    monkeypatch.setattr(workbooks, "GATHERED_ROWS", 5)
    book = workbook(row(1, "a") + row(2, "x") + row(3, "y"))
    long = workbook(row(1, "a") + "".join(row(n, "z") for n in range(2, 10)))
    got = [(places, [r[0] for r in rows]) for places, rows in workbooks.gathered_rows(pa.array([book, None, book, book, long, book]), False)]
    assert got == [([0, 0, 1, 2, 2], [2, 3, None, 2, 3]), ([3, 3] + [4] * 8, [2, 3, *range(2, 10)]), ([5, 5], [2, 3])]
    assert list(workbooks.gathered_rows(pa.array([], pa.binary()), False)) == []


def test_decoded_rows_keep_repeated_missing_and_timed_values_of_their_files(spark):
    book = bytearray(workbook(row(1, "a") + row(2, "x") + row(3, "y")))
    files = spark.createDataFrame([(7, "one", DAY, book), (7, None, DAY, book), (8, "", DAY, None)], "id long, name string, at timestamp_ntz, content binary")
    got = [(r.id, r["name"], r.at, r.row_no) for r in workbooks.decode_workbooks(files.coalesce(1)).collect()]
    assert got == [(7, "one", DAY, 2), (7, "one", DAY, 3), (7, None, DAY, 2), (7, None, DAY, 3), (8, "", DAY, None)]


def test_folders_of_workbooks_are_read_with_their_file_names(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(workbook(row(1, "a") + row(2, "x")))
    (tmp_path / "b.xls").write_bytes(b"not a workbook")
    got = sorted((r.file_name, r.row_no, r.cells, r.error) for r in workbooks.read_workbooks(spark, str(tmp_path)).collect())
    assert got == [("a.xlsx", 2, ["x"], None), ("b.xls", None, None, "unreadable: BadZipFile")]


def test_time_formats(spark):
    texts = ["2026-03-01 06:00:05.25", "1/2/2026 7:05", "01.02.2026", "2026-02-30 00:00:00", "2026-03-01T06:00:05", "x2026-03-01T06:00:05", None]
    formats = {"yyyy-MM-dd HH:mm:ss[.S]": {0: "2026-03-01 06:00:05"}, "d/M/yyyy H:mm": {1: "2026-02-01 07:05:00"},
               "dd.MM.yyyy": {2: "2026-02-01 00:00:00"}, "yyyy-MM-ddTHH:mm:ss": {4: "2026-03-01 06:00:05"}}
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    for fmt, want in formats.items():
        assert {r.i: str(r.at) for r in rows.select("i", read_time("t", fmt).alias("at")).collect() if r["at"]} == want
    for bad in ("HH:mm", "yy-MM-dd", "yyyy-MM-dd MM"):
        with pytest.raises(ValueError, match="time format"):
            time_pattern(bad)
    swapped = cleaning.ReadingRules(time_formats=("dd/MM/yyyy HH:mm", "MM/dd/yyyy HH:mm"))
    assert [str(spark.range(1).select(cleaning.parse_time(F.lit("01/02/2026 00:00"), r)).first()[0])[:10] for r in (swapped, cleaning.USUAL)] == ["2026-02-01", "2026-01-02"]


def test_device_sets_count_exactly_over_any_range(spark):
    rnd = random.Random(8)
    start = dt.date(2026, 3, 1)
    days = {(rnd.choice("AB"), f"D{rnd.randint(0, 40_000)}", start + dt.timedelta(days=rnd.randint(0, 20)), rnd.random() < 0.3) for _ in range(3000)}
    days |= {("A", f"D{i}", start, False) for i in range(40_000)}
    frame = spark.createDataFrame(list(days), "site string, equipment_id string, test_date date, any_failed boolean")
    sets = device_sets.daily_sets(frame, device_sets.number_devices(frame).cache())
    first, last = start + dt.timedelta(days=3), start + dt.timedelta(days=30)
    got = {(r.as_of, r.site): (r.tested_devices, r.failed_devices) for r in device_sets.trailing_counts(sets, first, last, 5).collect()}
    want = {}
    for k in range(3, 31):
        as_of = start + dt.timedelta(days=k)
        for site in ("A", "B", None):
            seen = [(d, f) for s, d, t, f in days if 0 <= (as_of - t).days <= 5 and site in (s, None)]
            if seen:
                want[as_of, site] = (len({d for d, _ in seen}), len({d for d, f in seen if f}))
    assert got == want
