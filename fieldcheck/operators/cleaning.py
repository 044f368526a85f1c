"""Import of received workbooks into canonical test facts.

A workbook arrives as one ``report_files`` row (its first-row headers) and
its data rows in ``report_rows`` (cell texts aligned with the headers by
position).  Headers vary by file, so each file's header positions are
resolved once, on the file row, with higher-order array functions; rows
then bind their cells by position without any per-row lookup table.

Rules, in order: map headers by exact text (display or stored names);
reject unreadable files and files missing a required column; default
absent optional columns; parse the time with an explicit list of formats
and the spreadsheet day-number form; drop rows without a time; keep the
lowest row number per (device, second) within a file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldcheck.functions.columns import (
    SERIAL_DAY_MAX,
    SERIAL_DAY_MIN,
    SERIAL_DAY_ORIGIN,
    SERIAL_DAY_ORIGIN_1904,
    calendar_date,
    clean_text,
    read_time,
    time_pattern,
)

# Workbook display headers and the stored column each one maps to.
DISPLAY_HEADERS = {
    "Equipment Id": "equipment_id",
    "Serial": "serial",
    "Equipment Type": "equipment_type",
    "Employee": "employee_id",
    "Name": "technician_name",
    "Section": "section",
    "Shift": "shift",
    "Time Tested": "time_tested",
    "Gas Type": "gas_type",
    "Measured Value": "measured_value",
    "Outcome": "outcome",
}
REQUIRED = ["equipment_id", "time_tested", "outcome"]
OPTIONAL = [
    "serial",
    "equipment_type",
    "employee_id",
    "technician_name",
    "section",
    "shift",
    "gas_type",
    "measured_value",
]
# Value given to an optional column the file lacks.
OPTIONAL_DEFAULT = {c: "" for c in OPTIONAL} | {"measured_value": "0.0"}
STORED = [*DISPLAY_HEADERS.values()]

# Stands among the time formats for a spreadsheet day number.
DAY_NUMBER = "day number"
ISO_TIME = time_pattern("yyyy-MM-dd HH:mm:ss[.S]")[0]
DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
# Spark alone would also read the suffixes d and f, as in "5d".
READING = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"

MS_PER_DAY = 86_400_000


@dataclass(frozen=True)
class ReadingRules:
    """How headers and times of workbooks are read.

    ``time_formats`` are tried in order, each on the whole cell.  ``more_headers``
    are pairs of header text and stored column, used in files where no usual header
    stands for that column; the first one listed wins.
    """

    time_formats: tuple[str, ...] = ("yyyy-MM-dd HH:mm:ss[.S]", "MM/dd/yyyy HH:mm", DAY_NUMBER)
    more_headers: tuple[tuple[str, str], ...] = ()


USUAL = ReadingRules()


def _header_map() -> Column:
    pairs = []
    for display, stored in DISPLAY_HEADERS.items():
        pairs += [F.lit(display), F.lit(stored)]
    for stored in STORED:
        pairs += [F.lit(stored), F.lit(stored)]
    return F.create_map(*pairs)


def mapped_headers(headers: str | Column = "headers") -> Column:
    """Stored name of each header (NULL when it maps to nothing), in sheet order."""
    m = _header_map()
    h = F.col(headers) if isinstance(headers, str) else headers
    return F.transform(h, lambda x: F.try_element_at(m, x))


def normalize_headers(files: DataFrame) -> DataFrame:
    """One row per header of each readable file with the stored name it maps to."""
    m = _header_map()
    exploded = files.where(F.col("headers").isNotNull()).select(
        "file_id", F.posexplode("headers").alias("position", "header")
    )
    return exploded.select(
        "file_id",
        F.col("position").cast("int").alias("position"),
        "header",
        F.try_element_at(m, F.col("header")).alias("column_name"),
    )


def file_layout(files: DataFrame, rules: ReadingRules = USUAL) -> DataFrame:
    """Per file: readability, missing required names, acceptance and column positions.

    ``pos_<name>`` is the 1-based position of the first header mapping to
    that stored name, 0 when the file lacks it.
    """
    mapped = mapped_headers("headers")

    def position(name: str) -> Column:
        others = [F.array_position("headers", F.lit(header)) for header, column in rules.more_headers if column == name]
        # array_position gives 0 for a header that isn't there, NULL for an unreadable file.
        return F.coalesce(*(F.nullif(p, F.lit(0)) for p in [F.array_position(mapped, F.lit(name)), *others]), F.lit(0))

    readable = F.col("headers").isNotNull()
    out = files.select("file_id", "site", "file_name", readable.alias("readable"), *[position(c).cast("long").alias(f"pos_{c}") for c in STORED])
    required = F.array(*[F.when(F.col(f"pos_{c}") == 0, F.lit(c)) for c in REQUIRED])
    out = out.withColumn("missing_required", F.when(F.col("readable"), F.array_compact(required)))
    return out.withColumn("accepted", F.col("readable") & (F.size("missing_required") == 0))


def validate_files(files: DataFrame) -> DataFrame:
    return file_layout(files).select("file_id", "readable", "missing_required", F.coalesce("accepted", F.lit(False)).alias("accepted"))


def _cell(name: str) -> Column:
    pos = F.col(f"pos_{name}")
    return F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int")))


def _optional_cell(name: str) -> Column:
    pos = F.col(f"pos_{name}")
    return F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int"))).otherwise(
        F.lit(OPTIONAL_DEFAULT[name])
    )


def bound_rows(files: DataFrame, rows: DataFrame, keep_rejected: bool = False, rules: ReadingRules = USUAL) -> DataFrame:
    """Rows of accepted files with every stored column bound as text.

    The per-file layout is joined to the rows on ``file_id``: it has one
    small row per file, so it is broadcast when its estimated size is small
    and shuffled otherwise.  With ``keep_rejected`` rows of other files are
    kept too, with every bound column NULL and ``accepted`` false.

    Rows may also tell which of their cells are stored as numbers (``numeric``) and
    whether the workbook counts days from 1904 (``date_1904``).
    """
    from_1904 = F.lit(False)
    if "date_1904" in rows.columns:
        from_1904 = F.coalesce(F.col("date_1904") & F.try_element_at("numeric", F.nullif("pos_time_tested", F.lit(0)).cast("int")), from_1904)
    layout = file_layout(files, rules).where("accepted").drop("readable", "missing_required", "file_name")
    joined = rows.join(layout, "file_id", "left" if keep_rejected else "inner")
    return joined.select(
        "file_id",
        "row_no",
        "site",
        "cells",
        F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted"),
        _cell("equipment_id").alias("equipment_id"),
        *[F.when(F.col("accepted"), _optional_cell(c)).alias(c) for c in OPTIONAL],
        _cell("time_tested").alias("raw_time"),
        from_1904.alias("from_1904"),
        _cell("outcome").alias("outcome"),
    )


def fill_optional_columns(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Every accepted row with its eight optional columns, defaults for absent ones."""
    return bound_rows(files, rows).select("file_id", "row_no", *OPTIONAL)


def serial_days(raw: str | Column) -> Column:
    """The raw text as a number when the whole text is a decimal number."""
    r = F.col(raw) if isinstance(raw, str) else raw
    return F.when(r.rlike(DECIMAL_NUMBER), r.try_cast("double"))


def serial_day_time(days: Column, from_1904: Column | None = None) -> Column:
    """Spreadsheet day number to a wall-clock time, rounded to the millisecond, then to the second."""
    in_range = (days > F.lit(SERIAL_DAY_MIN)) & (days < F.lit(SERIAL_DAY_MAX))
    ms = F.round(days * F.lit(MS_PER_DAY)).cast("long")
    seconds = F.floor(ms / F.lit(1000)).cast("long")
    whole_days = F.floor(seconds / F.lit(86400)).cast("int")
    rest = (seconds - whole_days.cast("long") * F.lit(86400)).cast("decimal(18,6)")
    origin = F.lit(SERIAL_DAY_ORIGIN).cast("timestamp_ntz")
    if from_1904 is not None:
        origin = F.when(from_1904, F.lit(SERIAL_DAY_ORIGIN_1904).cast("timestamp_ntz")).otherwise(origin)
    ts = origin + F.make_dt_interval(whole_days, F.lit(0), F.lit(0), rest)
    return F.when(in_range, ts)


def parse_time(raw: str | Column, rules: ReadingRules = USUAL, from_1904: Column | None = None) -> Column:
    """The first reading that works of those listed in ``rules``."""
    r = F.col(raw) if isinstance(raw, str) else raw
    return F.coalesce(*(serial_day_time(serial_days(r), from_1904) if f == DAY_NUMBER else read_time(r, f) for f in rules.time_formats))


def parse_test_times(files: DataFrame, rows: DataFrame) -> DataFrame:
    bound = bound_rows(files, rows)
    return bound.select("file_id", "row_no", "raw_time", parse_time("raw_time").alias("time_tested"))


def recover_serial_dates(files: DataFrame, rows: DataFrame) -> DataFrame:
    bound = bound_rows(files, rows).select("file_id", "row_no", serial_days("raw_time").alias("serial_days"))
    numeric = bound.where(F.col("serial_days").isNotNull())
    in_range = (F.col("serial_days") > SERIAL_DAY_MIN) & (F.col("serial_days") < SERIAL_DAY_MAX)
    return numeric.select(
        "file_id",
        "row_no",
        "serial_days",
        in_range.alias("in_range"),
        serial_day_time(F.col("serial_days")).alias("recovered"),
    )


def timed_rows(files: DataFrame, rows: DataFrame, rules: ReadingRules = USUAL, keep_rejected: bool = False) -> DataFrame:
    """Bound rows with their parsed time (NULL when unreadable)."""
    return bound_rows(files, rows, keep_rejected, rules).withColumn("time_tested", parse_time("raw_time", rules, F.col("from_1904")))


def reading(text: str | Column) -> Column:
    """The text as a number when all of it is one, else NULL."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(READING), t.try_cast("double"))


DEDUP_KEY = ["file_id", "equipment_id", "time_tested"]


def with_kept_row(timed: DataFrame) -> DataFrame:
    """Add ``kept_row_no``: the lowest row number of the row's (file, device, second) group.

    NULL device ids group together.  The window partitions hold only the
    copies of one device-second, so they stay tiny.
    """
    w = Window.partitionBy(*DEDUP_KEY)
    return timed.where(F.col("time_tested").isNotNull()).withColumn(
        "kept_row_no", F.min("row_no").over(w)
    )


def duplicate_rows_within_file(files: DataFrame, rows: DataFrame) -> DataFrame:
    dup = with_kept_row(timed_rows(files, rows)).where(F.col("row_no") != F.col("kept_row_no"))
    return dup.select("file_id", "row_no", "kept_row_no", "equipment_id", "time_tested")


FACT_COLUMNS = [
    "file_id",
    "row_no",
    "site",
    "equipment_id",
    "serial",
    "equipment_type",
    "employee_id",
    "technician_name",
    "section",
    "shift",
    "time_tested",
    "gas_type",
    "measured_value",
    "outcome",
    "test_date",
]


def clean_outcome(outcome: str | Column) -> Column:
    """The outcome in lower case without surrounding white space; a blank one is empty."""
    o = F.col(outcome) if isinstance(outcome, str) else outcome
    return F.when(o.isNotNull(), F.coalesce(F.lower(clean_text(o)), F.lit("")))


def import_reports(
    files: DataFrame, rows: DataFrame, clean_outcomes: bool = False, dedup_key: Sequence[str] = DEDUP_KEY, rules: ReadingRules = USUAL
) -> DataFrame:
    """Canonical test facts of all accepted rows: of rows equal in ``dedup_key``, the first in the file.

    With ``clean_outcomes``, outcomes such as `` Fail`` are stored as ``fail``.
    Nearly every key is unique, so one window after one shuffle does it.
    """
    timed = timed_rows(files, rows, rules).where(F.col("time_tested").isNotNull())
    if clean_outcomes:
        timed = timed.withColumn("outcome", clean_outcome("outcome"))
    place = F.row_number().over(Window.partitionBy(*dedup_key).orderBy("row_no"))
    facts = timed.withColumn("place", place).where("place = 1")
    return facts.select(
        "file_id",
        "row_no",
        "site",
        "equipment_id",
        "serial",
        "equipment_type",
        "employee_id",
        "technician_name",
        "section",
        "shift",
        "time_tested",
        "gas_type",
        reading("measured_value").alias("measured_value"),
        "outcome",
        calendar_date("time_tested").alias("test_date"),
    )


def quarantine_bad_rows(files: DataFrame, rows: DataFrame, with_cells: bool = False, rules: ReadingRules = USUAL) -> DataFrame:
    """Rows of accepted files that import drops, with the reason ('bad_time' or 'duplicate')."""
    timed = timed_rows(files, rows, rules)
    w = Window.partitionBy(*DEDUP_KEY)
    kept = F.when(F.col("time_tested").isNotNull(), F.min("row_no").over(w))
    flagged = timed.withColumn("kept_row_no", kept)
    reason = F.when(F.col("time_tested").isNull(), F.lit("bad_time")).when(
        F.col("row_no") != F.col("kept_row_no"), F.lit("duplicate")
    )
    out = flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
    cols = ["file_id", "row_no", "reason"] + (["cells"] if with_cells else [])
    return out.select(*cols)


def import_audit(files: DataFrame, rows: DataFrame, rules: ReadingRules = USUAL) -> DataFrame:
    """Per received file: status, reason, defaulted columns and row counts.

    One scan of the rows: every row is bound to its file's layout (a left
    join, so rows of rejected files are counted too), then two partial
    aggregations give the counts (per device-second group, then per file),
    joined back to the one-row-per-file layout.
    """
    layout = file_layout(files, rules)
    timed = timed_rows(files, rows, rules, keep_rejected=True)
    groups = timed.groupBy(*DEDUP_KEY).agg(F.count(F.lit(1)).alias("n"))
    per_file = groups.groupBy("file_id").agg(
        F.sum("n").cast("long").alias("rows_read"),
        F.sum(F.when(F.col("time_tested").isNull(), F.col("n")).otherwise(0)).cast("long").alias("bad"),
        F.sum(F.when(F.col("time_tested").isNotNull(), F.col("n") - 1).otherwise(0)).cast("long").alias("dups"),
    )
    return audit_rows(layout.join(per_file, "file_id", "left"))


def audit_rows(joined: DataFrame) -> DataFrame:
    """Format per-file counts as audit rows.

    ``joined`` holds a file's layout (``file_layout``) with ``rows_read``,
    ``bad`` and ``dups`` counts (NULL when the file has no rows).
    """
    accepted = F.coalesce(F.col("accepted"), F.lit(False))
    missing = F.col("missing_required")
    reason = F.when(~F.col("readable"), F.lit("unreadable")).when(
        F.size(missing) > 0, F.concat(F.lit("missing: "), F.array_join(missing, ", "))
    )
    defaulted = F.filter(
        F.array(*[F.struct(F.lit(c).alias("name"), F.col(f"pos_{c}").alias("pos")) for c in OPTIONAL]),
        lambda s: s["pos"] == 0,
    )
    rows_read = F.when(F.col("readable"), F.coalesce("rows_read", F.lit(0))).otherwise(F.lit(0)).cast("long")
    bad = F.when(accepted, F.coalesce("bad", F.lit(0))).otherwise(F.lit(0)).cast("long")
    dups = F.when(accepted, F.coalesce("dups", F.lit(0))).otherwise(F.lit(0)).cast("long")
    return joined.select(
        "file_id",
        "file_name",
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        F.when(accepted, F.transform(defaulted, lambda s: s["name"]))
        .otherwise(F.array().cast("array<string>"))
        .alias("defaulted_columns"),
        rows_read.alias("rows_read"),
        bad.alias("bad_dates"),
        dups.alias("duplicates"),
        F.when(accepted, rows_read - bad - dups).otherwise(F.lit(0)).cast("long").alias("rows_imported"),
    )


def import_missed_failures(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Device-days that pass as imported, but fail with clean outcomes and one row kept per gas.

    ``by_outcome`` and ``by_gas`` tell whether one of the two options is enough.
    All four ways to import are read off the first row of each (file, device,
    second, gas), of which the first of all gases is the one stored by default.
    """
    timed = timed_rows(files, rows).where(F.col("time_tested").isNotNull() & F.col("equipment_id").isNotNull())
    first = F.min(F.struct("row_no", "outcome"))
    per_gas = timed.groupBy("site", *DEDUP_KEY, "gas_type").agg(first.alias("kept"))
    fails, fails_clean = (F.coalesce(o == "fail", F.lit(False)) for o in (F.col("kept.outcome"), clean_outcome(F.col("kept.outcome"))))
    per_second = per_gas.select("site", *DEDUP_KEY, "kept.row_no", fails.alias("raw"), fails_clean.alias("clean")).groupBy("site", *DEDUP_KEY).agg(
        F.min(F.struct("row_no", "raw", "clean")).alias("kept"), F.bool_or("raw").alias("gas"), F.bool_or("clean").alias("both")
    )
    days = per_second.groupBy("site", "equipment_id", calendar_date("time_tested").alias("test_date")).agg(
        F.bool_or("kept.raw").alias("stored"), F.bool_or("kept.clean").alias("by_outcome"), F.bool_or("gas").alias("by_gas"), F.bool_or("both").alias("both")
    )
    return days.where("both AND NOT stored").select("site", "equipment_id", "test_date", "by_outcome", "by_gas")
