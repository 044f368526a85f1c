"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Wall-clock values are TIMESTAMP_NTZ; flooring and
formatting read their fields directly, so no session time zone can shift
them (formatting functions that go through the session zone would move
times that fall in a daylight-saving gap).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only outcome text that counts as a failure; case and spaces matter.
FAIL = "fail"

# Spreadsheet day numbers count days from this origin; only numbers strictly
# between these bounds are read as dates.
SERIAL_DAY_ORIGIN = "1899-12-30 00:00:00"
SERIAL_DAY_ORIGIN_1904 = "1904-01-01 00:00:00"
SERIAL_DAY_MIN = 1.0
SERIAL_DAY_MAX = 90000.0

# Storage name of a site: prefix, lower-cased name with spaces as '_', suffix.
STORAGE_PREFIX = "audit_"
STORAGE_SUFFIX = ".db"
# Longest report label (a worksheet-name limit).
REPORT_LABEL_LENGTH = 31

# White space stripped from note text and authors: Unicode white space plus
# the ASCII separator controls that Python's str.strip also removes.
_WS = r"[\s\x{1c}-\x{1f}]"
_OUTER_WS = rf"(?U)^{_WS}+|{_WS}+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_fail(outcome: str | Column = "outcome") -> Column:
    """True only for the exact text 'fail'; NULL and other spellings pass."""
    return col(outcome).eqNullSafe(F.lit(FAIL))


def calendar_date(ts: str | Column) -> Column:
    """The calendar date of a wall-clock timestamp."""
    return col(ts).cast("date")


def floor_time(ts: str | Column, minutes: int | None = None, unit: str = "minute") -> Column:
    """Floor a wall-clock timestamp to the second, the minute or an n-minute bucket."""
    c = col(ts)
    if unit == "second":
        return F.make_timestamp_ntz(
            F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c)
        )
    step = minutes or 1
    if 60 % step:
        raise ValueError("bucket minutes must divide an hour")
    minute = F.minute(c) if step == 1 else F.minute(c) - F.minute(c) % step
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), minute, F.lit(0)
    )


# Fields of a time format: the digits each one takes, and which part of a time it is.
_TIME_FIELDS = {
    "yyyy": (r"\d{4}", "year"), "MM": (r"\d{2}", "month"), "M": (r"\d{1,2}", "month"), "dd": (r"\d{2}", "day"), "d": (r"\d{1,2}", "day"),
    "HH": (r"\d{2}", "hour"), "H": (r"\d{1,2}", "hour"), "mm": (r"\d{2}", "minute"), "ss": (r"[0-5]\d", "second"), "S": (r"\d+", None),
}
_TIME_TOKEN = re.compile("y+|M+|d+|H+|m+|s+|S+|.", re.DOTALL)


def time_pattern(fmt: str) -> tuple[str, dict[str, int]]:
    """Regular expression for a whole text in a time format, and the group of each part of the time.

    A format holds the fields yyyy, MM, M, dd, d, HH, H, mm, ss and S (any number of
    fraction digits); what stands in brackets may be absent; anything else is literal.
    """
    out, groups = [], {}
    for token in _TIME_TOKEN.findall(fmt):
        if token in ("[", "]"):
            out.append("(?:" if token == "[" else ")?")
        elif token in _TIME_FIELDS:
            digits, part = _TIME_FIELDS[token]
            if part in groups:
                raise ValueError(f"{part} stands twice in time format {fmt!r}")
            if part:
                groups[part] = len(groups) + 1
            out.append(f"({digits})" if part else digits)
        elif token[0] in "yMdHmsS":
            raise ValueError(f"unknown field {token!r} in time format {fmt!r}")
        else:
            out.append(re.escape(token))
    if not {"year", "month", "day"} <= set(groups):
        raise ValueError(f"time format {fmt!r} lacks a year, month or day")
    return f"^{''.join(out)}\\z", groups


def read_time(text: str | Column, fmt: str) -> Column:
    """The wall-clock time of a text that is wholly in a format, to the second; NULL for any other."""
    pattern, groups = time_pattern(fmt)
    parts = [F.regexp_extract(col(text), pattern, groups[p]).cast("int") if p in groups else F.lit(0) for p in ("year", "month", "day", "hour", "minute", "second")]
    return F.when(col(text).rlike(pattern), F.try_make_timestamp_ntz(*parts))


def format_hhmm(ts: str | Column) -> Column:
    """'HH:mm' of a wall-clock timestamp."""
    c = col(ts)
    return F.format_string("%02d:%02d", F.hour(c), F.minute(c))


def format_minute(ts: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm' of a wall-clock timestamp."""
    c = col(ts)
    return F.format_string(
        "%04d-%02d-%02d %02d:%02d",
        F.year(c),
        F.month(c),
        F.dayofmonth(c),
        F.hour(c),
        F.minute(c),
    )


def format_date(d: str | Column) -> Column:
    """'yyyy-MM-dd' of a date."""
    return col(d).cast("string")


def safe_ratio(n: str | Column, d: str | Column, default: float = 0.0) -> Column:
    """n / d as a double, or the default when d is zero or NULL."""
    return F.coalesce(F.try_divide(col(n).cast("double"), col(d).cast("double")), F.lit(default))


def percent_text(n: str | Column, d: str | Column, digits: int = 2) -> Column:
    """n / d as a percentage with fixed decimals and '%'.

    Rounding is half to even on the exact fraction, done in integer
    arithmetic so that 1/32 gives '3.12%' and no binary rounding leaks in.
    """
    scale = 10 ** (digits + 2)
    num = col(n).cast("long") * F.lit(scale)
    den = col(d).cast("long")
    r = F.pmod(num, den)
    q = ((num - r) / den).cast("long")
    up = (r * 2 > den) | ((r * 2 == den) & (q % 2 == 1))
    units = q + F.when(up, 1).otherwise(0)
    whole = F.floor(units / F.lit(10**digits)).cast("long")
    frac = units - whole * F.lit(10**digits)
    text = F.concat(
        whole.cast("string"),
        F.lit("."),
        F.lpad(frac.cast("string"), digits, "0"),
        F.lit("%"),
    ) if digits else F.concat(units.cast("string"), F.lit("%"))
    return F.when(den != 0, text)


def count_text(n: str | Column) -> Column:
    """A count with thousands separators."""
    return F.format_number(col(n), 0)


def outcome_label(s: str | Column) -> Column:
    """First character upper-cased, the rest lower-cased; NULL stays NULL."""
    c = col(s)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def site_storage_name(site: str | Column) -> Column:
    return F.concat(
        F.lit(STORAGE_PREFIX),
        F.replace(F.lower(col(site)), F.lit(" "), F.lit("_")),
        F.lit(STORAGE_SUFFIX),
    )


def report_label(site: str | Column) -> Column:
    return F.substring(col(site), 1, REPORT_LABEL_LENGTH)


def clean_text(s: str | Column) -> Column:
    """Strip surrounding white space (newlines too); empty becomes NULL."""
    stripped = F.regexp_replace(col(s), F.lit(_OUTER_WS), F.lit(""))
    return F.nullif(stripped, F.lit(""))


def note_line(created: str | Column, author: str | Column, text: str | Column) -> Column:
    """'[yyyy-MM-dd HH:mm] by author: text', leaving out the author part if blank."""
    a = col(author)
    by = F.when(a.isNotNull() & (a != ""), F.concat(F.lit(" by "), a)).otherwise(F.lit(""))
    return F.concat(F.lit("["), format_minute(created), F.lit("]"), by, F.lit(": "), col(text))


def numeric_key(s: str | Column) -> Column:
    """A display cell read as a number after removing '%', ',' and outer spaces."""
    cleaned = F.trim(F.regexp_replace(col(s), F.lit("[%,]"), F.lit("")))
    return cleaned.try_cast("double")


def registry_entries(json_text: str | Column) -> Column:
    """Ordered (name, file) entries of a JSON object, as an array of structs."""
    return F.map_entries(F.from_json(col(json_text), "map<string,string>"))
