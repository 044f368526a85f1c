"""Note requests against a brute-force replay, on the stored tables and on made-up cases."""

import datetime as dt

import pytest

from fieldcheck.operators import notes as ops
from fieldcheck.schemas import EQUIPMENT_NOTES, NOTE_REQUESTS
from fieldcheck.sources.tables import read_note_requests, read_notes



def replay(notes, requests):
    """Apply requests one by one in arrival order, the obvious way."""
    live = {r["note_id"]: dict(r) for r in notes}
    next_base = max([r["note_id"] for r in notes], default=0)
    for q in sorted(requests, key=lambda q: (q["requested_at"], q["request_id"])):
        if q["action"] == "add":
            text = q["note_text"].strip() if q["note_text"] is not None else ""
            if not text:
                continue
            author = (q["author"] or "").strip() or None
            nid = next_base + q["request_id"]
            live[nid] = {
                "note_id": nid, "site": q["site"], "equipment_id": q["equipment_id"], "note_text": text,
                "created_date": q["requested_at"].replace(microsecond=0), "created_by": author,
            }
        elif q["action"] == "delete":
            hits = [n for n in live.values()
                    if (n["site"], n["equipment_id"], n["note_text"]) == (q["site"], q["equipment_id"], q["note_text"])]
            if hits:
                newest = max(hits, key=lambda n: (n["created_date"], n["note_id"]))
                del live[newest["note_id"]]
    return live


def as_rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_apply_matches_replay(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    notes, requests = read_notes(spark, d), read_note_requests(spark, d)
    want = replay(as_rows(notes), as_rows(requests))
    got = {r["note_id"]: r for r in as_rows(ops.apply_note_requests(notes, requests))}
    assert got == want


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_delete_only_matches_replay(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    notes, requests = read_notes(spark, d), read_note_requests(spark, d)
    deletes = [r for r in as_rows(requests) if r["action"] == "delete"]
    want = replay(as_rows(notes), deletes)
    got = {r["note_id"]: r for r in as_rows(ops.delete_notes(notes, requests))}
    assert got == want


def test_made_up_requests(spark):
    # Made-up notes and requests for one device.
    t = dt.datetime
    notes = spark.createDataFrame([
        (1, "North", "A", "cell replaced", t(2024, 3, 1, 8), None),
        (2, "North", "A", "cell replaced", t(2024, 3, 2, 9, 30, 45), "tech1"),
        (3, "North", "Z", "in store", t(2024, 3, 3, 10), None),
        (4, "South", "A", "cell replaced", t(2024, 3, 4), None),
    ], EQUIPMENT_NOTES)
    requests = spark.createDataFrame([
        (10, "delete", "North", "A", "cell replaced", None, t(2024, 3, 5, 0, 0, 0, 500000)),
        (11, "add", "North", "A", " \n\t ", "tech2", t(2024, 3, 5, 1)),
        (12, "add", "North", "A", "  new head fitted\n", "  ", t(2024, 3, 5, 2, 0, 0, 250000)),
        (13, "delete", "North", "A", "CELL REPLACED", None, t(2024, 3, 5, 3)),
        (14, "delete", "North", "Z", "in store", None, t(2024, 3, 5, 4)),
        (15, "delete", "North", "Z", "in store", None, t(2024, 3, 5, 5)),
    ], NOTE_REQUESTS)
    after = {r.note_id: r for r in ops.apply_note_requests(notes, requests).collect()}
    assert sorted(after) == [1, 4, 16]
    added = after[16]
    assert (added.note_text, added.created_by, added.created_date) == ("new head fitted", None, t(2024, 3, 5, 2))
    latest = {r.request_id: r.note_id for r in ops.latest_matching_notes(notes, requests).collect()}
    assert latest == {10: 2, 14: 3, 15: 3}
    lines = {r.note_id: r.line for r in ops.note_lines(notes).collect()}
    assert lines[2] == "[2024-03-02 09:30] by tech1: cell replaced"
    summary = [(r.equipment_id, r.note_count) for r in ops.notes_summary(notes.where("site = 'North'")).orderBy("position").collect()]
    assert summary == [("Z", 1), ("A", 2)]
    assert ops.search_noted_equipment(notes, ".").count() == 0


def test_add_notes_strip_like_python(spark):
    # Made-up request texts with assorted Unicode white space around and inside them.
    texts = [" cell swapped　", "\x1c\tlevel 3\n", "  two\nlines  ", " ", "", None, "x"]
    t = dt.datetime(2024, 3, 5, 1, 2, 3, 456000)
    requests = spark.createDataFrame(
        [(i, "add", "North", "A", text, text, t) for i, text in enumerate(texts)], NOTE_REQUESTS
    )
    got = {r.request_id: (r.note_text, r.created_by, r.created_date) for r in ops.add_notes(requests).collect()}
    want = {
        i: (text.strip(), text.strip() or None, t.replace(microsecond=0))
        for i, text in enumerate(texts)
        if text is not None and text.strip()
    }
    assert got == want


def test_blank_searches_keep_everything(spark, sf001):
    from pyspark.sql import functions as F

    from fieldcheck.plans import reports

    found = ops.search_noted_equipment(read_notes(spark, sf001), "   ")
    assert found.where(F.col("shown") != F.col("total")).count() == 0
    assert found.count() == ops.noted_equipment(read_notes(spark, sf001)).count()
    tags = reports.tag_rows(spark, sf001, pattern="  ")
    assert tags.where(F.col("tag").startswith("highlight")).count() == 0
    assert tags.where(F.col("tag") == "metric_row").count() == 3
