"""Declared schemas of the stored tables and derived frames."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
TS = T.TimestampNTZType()
DT = T.DateType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SITE_REGISTRY = _struct(("site_order", I), ("site", S), ("db_file", S))

SENSOR_TESTS = _struct(
    ("test_id", L),
    ("site", S),
    ("equipment_id", S),
    ("serial", S),
    ("equipment_type", S),
    ("employee_id", S),
    ("technician_name", S),
    ("section", S),
    ("shift", S),
    ("time_tested", TS),
    ("gas_type", S),
    ("measured_value", D),
    ("outcome", S),
    ("source_file", S),
    ("source_row", L),
    ("imported_at", TS),
)

REPORT_FILES = _struct(
    ("file_id", L),
    ("import_id", S),
    ("site", S),
    ("file_name", S),
    ("received_at", TS),
    ("headers", T.ArrayType(S)),
    ("byte_size", L),
)

REPORT_ROWS = _struct(("file_id", L), ("row_no", L), ("cells", T.ArrayType(S)))

EQUIPMENT_NOTES = _struct(
    ("note_id", L),
    ("site", S),
    ("equipment_id", S),
    ("note_text", S),
    ("created_date", TS),
    ("created_by", S),
)

NOTE_REQUESTS = _struct(
    ("request_id", L),
    ("action", S),
    ("site", S),
    ("equipment_id", S),
    ("note_text", S),
    ("author", S),
    ("requested_at", TS),
)

IMPORT_ATTEMPTS = _struct(
    ("attempt_id", L),
    ("file_id", L),
    ("started_at", TS),
    ("finished_at", TS),
)

WORKBOOK_FILES = _struct(
    ("workbook_id", L),
    ("site", S),
    ("file_name", S),
    ("received_at", TS),
    ("content", T.BinaryType()),
)

DEVICE_DAYS = _struct(
    ("site", S),
    ("equipment_id", S),
    ("test_date", DT),
    ("first_failed", B),
    ("any_failed", B),
)

# Stored tests: rows loaded from the fact table have a test id, imported ones their file's.
STORED_TESTS = _struct(
    ("test_id", L),
    ("file_id", L),
    ("row_no", L),
    ("site", S),
    ("equipment_id", S),
    ("serial", S),
    ("equipment_type", S),
    ("employee_id", S),
    ("technician_name", S),
    ("section", S),
    ("shift", S),
    ("time_tested", TS),
    ("gas_type", S),
    ("measured_value", D),
    ("outcome", S),
    ("test_date", DT),
)

IMPORT_AUDIT = _struct(
    ("file_id", L),
    ("file_name", S),
    ("status", S),
    ("reason", S),
    ("defaulted_columns", T.ArrayType(S)),
    ("rows_read", L),
    ("bad_dates", L),
    ("duplicates", L),
    ("rows_imported", L),
)

QUARANTINE = _struct(("file_id", L), ("row_no", L), ("reason", S), ("cells", T.ArrayType(S)))

SITE_MOVES = _struct(("kind", S), ("row_id", L), ("old_site", S), ("new_site", S))

TABLES: dict[str, T.StructType] = {
    "site_registry": SITE_REGISTRY,
    "sensor_tests": SENSOR_TESTS,
    "report_files": REPORT_FILES,
    "report_rows": REPORT_ROWS,
    "equipment_notes": EQUIPMENT_NOTES,
    "note_requests": NOTE_REQUESTS,
    "import_attempts": IMPORT_ATTEMPTS,
    "workbook_files": WORKBOOK_FILES,
}

# Stored column names of an imported test row, in storage order.
TEST_COLUMNS = [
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
]
