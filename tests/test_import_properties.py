"""Import rules on generated workbooks against a plain Python reading of the same rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fieldcheck.operators import cleaning
from fieldcheck.schemas import REPORT_FILES, REPORT_ROWS

DISPLAY = dict(cleaning.DISPLAY_HEADERS)
HEADER_CHOICES = list(DISPLAY) + list(DISPLAY.values()) + ["Equipment ID", "outcome ", "Comment", "Result"]
TIMES = st.one_of(
    st.sampled_from(["", "N/A", "TBC", "1", "90000", "1.0001", "89999.99", "31/13/2026 25:00", "2026-02-30 06:00:00"]),
    st.builds(lambda d, s: (dt.datetime(2026, 3, 1) + dt.timedelta(days=d, seconds=s)).strftime("%Y-%m-%d %H:%M:%S"),
              st.integers(0, 90), st.integers(0, 86399)),
    st.builds(lambda d, s, ms: (dt.datetime(2026, 3, 1) + dt.timedelta(days=d, seconds=s)).strftime("%Y-%m-%d %H:%M:%S") + f".{ms}",
              st.integers(0, 90), st.integers(0, 86399), st.integers(0, 999)),
    st.builds(lambda d, m: (dt.datetime(2026, 3, 1) + dt.timedelta(days=d, minutes=m)).strftime("%m/%d/%Y %H:%M"),
              st.integers(0, 90), st.integers(0, 1439)),
    st.builds(lambda x: f"{x:.6f}", st.floats(46000, 46200, allow_nan=False)),
)
CELL = st.one_of(st.none(), st.sampled_from(["A", "B", "007", "", "pass", "fail", "2.5", "n/a"]))


def py_time(raw):
    if raw is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d+)?", raw)
    if m:
        try:
            return dt.datetime(*map(int, m.groups()[:6]))
        except ValueError:
            pass
    m = re.fullmatch(r"(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})", raw)
    if m:
        mo, d, y, h, mi = map(int, m.groups())
        try:
            return dt.datetime(y, mo, d, h, mi)
        except ValueError:
            pass
    if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", raw):
        x = float(raw)
        if 1 < x < 90000:
            ms = int(x * 86400000 + 0.5)
            return dt.datetime(1899, 12, 30) + dt.timedelta(seconds=ms // 1000)
    return None


def py_import(files, rows):
    stored = set(DISPLAY.values())
    out = {}
    for file_id, headers in files:
        if headers is None:
            continue
        names = [DISPLAY.get(h, h if h in stored else None) for h in headers]
        pos = {}
        for i, n in enumerate(names):
            if n is not None and n not in pos:
                pos[n] = i
        if not {"equipment_id", "time_tested", "outcome"} <= set(pos):
            continue
        kept = {}
        for fid, row_no, cells in sorted(rows, key=lambda r: r[1]):
            if fid != file_id:
                continue
            t = py_time(cells[pos["time_tested"]])
            if t is None:
                continue
            key = (cells[pos["equipment_id"]], t)
            if key not in kept:
                kept[key] = (row_no, cells[pos["outcome"]], cells[pos["serial"]] if "serial" in pos else "")
        for (eq, t), (row_no, outcome, serial) in kept.items():
            out[(file_id, row_no)] = (eq, t, outcome, serial)
    return out


@st.composite
def workbooks(draw):
    files, rows = [], []
    for file_id in range(1, draw(st.integers(1, 4)) + 1):
        if draw(st.booleans()) and draw(st.booleans()):
            files.append((file_id, None))
            continue
        headers = draw(st.lists(st.sampled_from(HEADER_CHOICES), min_size=1, max_size=8))
        if draw(st.booleans()):
            headers = ["Equipment Id", "Time Tested", "Outcome"] + headers
        files.append((file_id, headers))
        time_positions = [i for i, h in enumerate(headers) if h in ("Time Tested", "time_tested")]
        for row_no in range(2, draw(st.integers(2, 9))):
            cells = [draw(CELL) for _ in headers]
            for i in time_positions:
                cells[i] = draw(TIMES)
            rows.append((file_id, row_no, cells))
            if draw(st.integers(0, 4)) == 0:
                rows.append((file_id, row_no + 100, list(cells)))
    return files, rows


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(workbooks())
def test_import_matches_plain_reading(spark, wb):
    files, rows = wb
    when = dt.datetime(2026, 6, 1)
    fdf = spark.createDataFrame([(fid, "i", "North", f"f{fid}.xlsx", when, h, 1) for fid, h in files], REPORT_FILES)
    rdf = spark.createDataFrame(rows, REPORT_ROWS) if rows else spark.createDataFrame([], REPORT_ROWS)
    got = {
        (r.file_id, r.row_no): (r.equipment_id, r.time_tested, r.outcome, r.serial)
        for r in cleaning.import_reports(fdf, rdf).collect()
    }
    assert got == py_import(files, rows)
    audit = cleaning.import_audit(fdf, rdf).collect()
    assert sum(a.rows_imported for a in audit) == len(got)
