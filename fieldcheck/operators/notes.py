"""Maintenance notes: summaries, display lines, and add and delete requests.

Notes are insert-and-delete only.  Requests are applied as set operations:
adds become rows, deletes become anti-joins against the notes they remove.
Only the (site, device, text) keys that deletes touch need ordered
processing, and only their newest few notes can be hit, so that work is
bounded by the number of requests, not by the size of the notes table.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcheck.functions.columns import clean_text, floor_time, format_minute, note_line
from fieldcheck.operators.ranking import global_row_number
from fieldcheck.portable import ship_by_value

ship_by_value(__name__)

NOTE_COLUMNS = ["note_id", "site", "equipment_id", "note_text", "created_date", "created_by"]
NOTE_KEY = ["site", "equipment_id", "note_text"]


def noted_equipment(notes: DataFrame) -> DataFrame:
    return notes.select("site", "equipment_id").distinct()


def notes_summary(notes: DataFrame) -> DataFrame:
    """Per site and device: note count, latest note time (and as text), newest first."""
    agg = notes.groupBy("site", "equipment_id").agg(
        F.count(F.lit(1)).alias("note_count"), F.max("created_date").alias("last_note")
    )
    ranked = global_row_number(agg, ["-last_note", "equipment_id"], "position", ["site"])
    return ranked.select(
        "site",
        "equipment_id",
        "note_count",
        "last_note",
        F.coalesce(format_minute("last_note"), F.lit("N/A")).alias("last_note_text"),
        "position",
    )


def notes_profile(notes: DataFrame) -> DataFrame:
    """Total notes and distinct noted devices per site, in two partial aggregations."""
    per_device = notes.groupBy("site", "equipment_id").agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("site").agg(
        F.sum("n").cast("long").alias("total_notes"),
        F.count("equipment_id").alias("noted_devices"),
    )


def note_history(notes: DataFrame, site: str, equipment_id: str) -> DataFrame:
    """One device's notes at one site, newest first, numbered from 1."""
    mine = notes.where((F.col("site") == site) & (F.col("equipment_id") == equipment_id))
    w = Window.partitionBy("site", "equipment_id").orderBy(F.desc("created_date"), F.desc("note_id"))
    return mine.select(
        F.row_number().over(w).alias("position"),
        "note_id",
        "note_text",
        "created_date",
        "created_by",
    )


def note_lines(notes: DataFrame) -> DataFrame:
    return notes.select("note_id", note_line("created_date", "created_by", "note_text").alias("line"))


def search_noted_equipment(notes: DataFrame, text: str) -> DataFrame:
    """Literal, case-insensitive substring search over each site's noted devices."""
    needle = (text or "").strip().lower()
    summary = notes.groupBy("site", "equipment_id").agg(
        F.count(F.lit(1)).alias("note_count"), F.max("created_date").alias("last_note")
    )
    match = F.lower("equipment_id").contains(F.lit(needle))
    counts = summary.groupBy("site").agg(F.count_if(match).alias("shown"), F.count(F.lit(1)).alias("total"))
    return summary.where(match).join(counts, "site").select(
        "site", "equipment_id", "note_count", "last_note", "shown", "total"
    )


def flag_notes(tests: DataFrame, notes: DataFrame) -> DataFrame:
    """Each tested (site, device) with whether any note exists for it at that site."""
    tested = tests.where(F.col("equipment_id").isNotNull()).select("site", "equipment_id").distinct()
    noted = noted_equipment(notes).withColumn("has_notes", F.lit(True))
    joined = tested.join(noted, ["site", "equipment_id"], "left")
    return joined.select(
        "site", "equipment_id", F.coalesce("has_notes", F.lit(False)).alias("has_notes")
    )


def add_notes(requests: DataFrame) -> DataFrame:
    """Add requests as notes: trimmed text (blank rejected), trimmed author or NULL."""
    adds = requests.where(F.col("action") == "add").select(
        "request_id",
        "site",
        "equipment_id",
        clean_text("note_text").alias("note_text"),
        floor_time("requested_at", unit="second").alias("created_date"),
        clean_text("author").alias("created_by"),
    )
    return adds.where(F.col("note_text").isNotNull())


def latest_matching_notes(notes: DataFrame, requests: DataFrame) -> DataFrame:
    """For each delete request, the newest stored note with the same site, device and text.

    Only notes with a requested key are aggregated, to their newest per key, so
    the join sees one candidate per request whatever the number of repeated notes.
    """
    deletes = requests.where(F.col("action") == "delete").select("request_id", *NOTE_KEY)
    newest = notes.join(deletes.select(*NOTE_KEY), NOTE_KEY, "left_semi").groupBy(*NOTE_KEY).agg(
        F.max(F.struct("created_date", "note_id")).alias("newest")
    )
    joined = deletes.join(newest, NOTE_KEY, "inner")
    return joined.select("request_id", "newest.note_id", "newest.created_date")


def delete_notes(notes: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply delete requests alone: each removes the newest remaining exact match.

    With deletes only, k requests for one key remove that key's k newest
    notes, whatever their order.  The notes of a key are ranked newest
    first and those ranked within the key's request count are dropped.
    """
    deletes = (
        requests.where(F.col("action") == "delete")
        .groupBy(*NOTE_KEY)
        .agg(F.count(F.lit(1)).alias("deletes"))
    )
    removed = _newest_per_key(notes, deletes).select("note_id")
    return notes.join(removed, "note_id", "left_anti").select(*NOTE_COLUMNS)


def _newest_per_key(notes: DataFrame, counts: DataFrame) -> DataFrame:
    """For each key in ``counts``, its ``deletes`` newest notes.

    The rank is first cut at the largest count of any key, a constant, so
    Spark keeps only that many rows per key in each task before the
    shuffle; a key with very many repeated notes is never sorted whole in
    one task.
    """
    top = counts.agg(F.max("deletes")).first()[0] or 0
    touched = notes.join(counts, NOTE_KEY, "inner")
    w = Window.partitionBy(*NOTE_KEY).orderBy(F.desc("created_date"), F.desc("note_id"))
    ranked = touched.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(top))
    return ranked.where(F.col("rank") <= F.col("deletes")).drop("rank", "deletes")


def _replay_key(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay one key's events in arrival order and return the note ids removed.

    Stored notes exist from the start; added notes exist from their request.
    A delete removes the newest existing note by (created_date, note_id).
    """
    stored = pdf[pdf["kind"] == "stored"]
    heap = [(-row.created_date.value, -row.note_id) for row in stored.itertuples()]
    heapq.heapify(heap)
    events = pdf[pdf["kind"] != "stored"].sort_values(["at", "request_id"], kind="stable")
    removed = []
    for row in events.itertuples():
        if row.kind == "add":
            heapq.heappush(heap, (-row.created_date.value, -row.note_id))
        elif heap:
            removed.append(-heapq.heappop(heap)[1])
    return pd.DataFrame({"note_id": pd.Series(removed, dtype="int64")})


def note_request_changes(
    notes: DataFrame, requests: DataFrame, id_base: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """The notes that requests add and the note ids they remove, applied in arrival order.

    New notes get ``id_base + request_id`` as id (``id_base`` defaults to
    the largest stored id), which is fresh and larger than any stored id.
    Keys without deletes pass through as set operations.  For keys with
    deletes, only adds of that key and the stored notes that can be reached
    (the newest ``deletes`` of the key) are replayed in order, one small
    pandas group per key.  Returns (added notes, removed note ids).
    """
    max_id = id_base if id_base is not None else (notes.agg(F.max("note_id")).first()[0] or 0)
    adds = add_notes(requests).select(
        (F.lit(max_id) + F.col("request_id")).alias("note_id"),
        "site",
        "equipment_id",
        "note_text",
        "created_date",
        "created_by",
        "request_id",
    )
    adds = adds.join(
        requests.select("request_id", F.col("requested_at").alias("at")), "request_id"
    )
    deletes = requests.where(F.col("action") == "delete").select(
        *NOTE_KEY, F.col("requested_at").alias("at"), "request_id"
    )
    delete_counts = deletes.groupBy(*NOTE_KEY).agg(F.count(F.lit(1)).alias("deletes"))
    reachable = (
        _newest_per_key(notes, delete_counts)
        .select(*NOTE_KEY, "note_id", "created_date", F.lit("stored").alias("kind"),
                F.lit(None).cast("timestamp_ntz").alias("at"), F.lit(None).cast("long").alias("request_id"))
    )
    added_events = adds.join(delete_counts.select(*NOTE_KEY), NOTE_KEY, "left_semi").select(
        *NOTE_KEY, "note_id", "created_date", F.lit("add").alias("kind"), "at", "request_id"
    )
    delete_events = deletes.select(
        *NOTE_KEY,
        F.lit(None).cast("long").alias("note_id"),
        F.lit(None).cast("timestamp_ntz").alias("created_date"),
        F.lit("delete").alias("kind"),
        "at",
        "request_id",
    )
    events = reachable.unionByName(added_events).unionByName(delete_events)
    removed = events.groupBy(*NOTE_KEY).applyInPandas(_replay_key, "note_id long")
    return adds.select(*NOTE_COLUMNS), removed


def apply_note_requests(notes: DataFrame, requests: DataFrame, id_base: int | None = None) -> DataFrame:
    """Apply add and delete requests in arrival order; return the surviving notes."""
    added, removed = note_request_changes(notes, requests, id_base)
    everything = notes.select(*NOTE_COLUMNS).unionByName(added)
    return everything.join(removed, "note_id", "left_anti")
