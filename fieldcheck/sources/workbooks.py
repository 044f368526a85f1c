"""Decode received spreadsheet workbooks (.xlsx) into header and cell rows.

Workbooks come as files below a folder or as bytes in a column, and are decoded
in parallel, each by one task with the standard library (``zipfile`` and
``xml.etree``).  Only the first sheet in workbook order counts.  Sheet row 1 holds
the headers; every later row becomes one output row with its cells aligned to the
headers by position.  The sheet is read as a stream of row events, so a long one is
never held as a whole: beyond ``CHUNK_ROWS`` rows it is first read through, to be
sure that it is sound, and then read again to give out its rows.  A damaged file
gives no rows at all, only its error.

Cell values are kept as text, as stored: numbers (including date cells, which
workbooks store as day numbers) keep their digits, and the import's time parsing
reads day numbers.  ``date_1904`` marks workbooks whose day numbers count from 1904,
``numeric`` the cells that are stored as numbers.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcheck.portable import ship_by_value

ship_by_value(__name__)

CHUNK_ROWS = 10_000
# Rows of small workbooks are given to Spark together, this many or a few more at a time.
GATHERED_ROWS = 1_000
MAX_COLUMNS = 16_384
SHEET_ROWS_SCHEMA = "row_no long, headers array<string>, cells array<string>, numeric array<boolean>, date_1904 boolean, error string"
_ARROW_TYPES = {
    "row_no": pa.int64(),
    "headers": pa.list_(pa.string()),
    "cells": pa.list_(pa.string()),
    "numeric": pa.list_(pa.bool_()),
    "date_1904": pa.bool_(),
    "error": pa.string(),
}

_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
_LETTERS = re.compile("[A-Z]+")


def _kind(node: ET.Element) -> str:
    """Element name without its namespace, of which there are two variants."""
    return node.tag.rpartition("}")[2]


def _child(node: ET.Element, kind: str) -> ET.Element | None:
    return next((c for c in node if _kind(c) == kind), None)


def _text(node: ET.Element) -> str:
    """Text of a string item: its own or that of its formatted runs, without reading aids."""
    runs = (t for c in node if _kind(c) in ("t", "r") for t in ([c] if _kind(c) == "t" else c) if _kind(t) == "t")
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), "".join(t.text or "" for t in runs))


def _column(ref: str) -> int:
    n = 0
    for letter in _LETTERS.match(ref)[0]:
        n = n * 26 + ord(letter) - 64
    if n > MAX_COLUMNS:
        raise ValueError(f"no such column: {ref}")
    return n - 1


def _attribute(node: ET.Element, name: str) -> str | None:
    return next((v for k, v in node.attrib.items() if k.rpartition("}")[2] == name), None)


def _first_sheet(book: ET.Element, z: zipfile.ZipFile) -> str:
    """Part that holds the first sheet in workbook order."""
    sheets = _child(book, "sheets")
    link = next(v for k, v in sheets[0].attrib.items() if k.startswith("{") and k.endswith("}id"))
    target = next(r.get("Target") for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")) if r.get("Id") == link)
    return target[1:] if target.startswith("/") else f"xl/{target}"


def _ended(z: zipfile.ZipFile, part: str, kind: str) -> Iterator[ET.Element]:
    """Every element of a kind in a part, each dropped once it has been used."""
    with z.open(part) as stream:
        open_nodes: list[ET.Element] = []
        for event, node in ET.iterparse(stream, ("start", "end")):
            if event == "start":
                open_nodes.append(node)
                continue
            open_nodes.pop()
            if _kind(node) == kind:
                yield node
                if open_nodes:
                    open_nodes[-1].remove(node)


class Workbook:
    """The first sheet of one workbook."""

    def __init__(self, content: bytes) -> None:
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        names = set(self.zip.namelist())
        book = ET.fromstring(self.zip.read("xl/workbook.xml"))
        settings = _child(book, "workbookPr")
        self.date_1904 = settings is not None and _attribute(settings, "date1904") in ("1", "true")
        self.sheet = _first_sheet(book, self.zip)
        self.shared = [_text(si) for si in _ended(self.zip, "xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in names else []

    def rows(self) -> Iterator[tuple[int, list[str | None], list[bool]]]:
        """Row number, cell texts, and which cells are numbers."""
        number = 0
        for row in _ended(self.zip, self.sheet, "row"):
            number = int(row.get("r") or number + 1)
            texts: dict[int, tuple[str | None, bool]] = {}
            at = -1
            for cell in row:
                at = _column(cell.get("r")) if cell.get("r") else at + 1
                texts[at] = self._value(cell)
            width = max(texts, default=-1) + 1
            yield number, [texts.get(k, (None,))[0] for k in range(width)], [k in texts and texts[k][1] for k in range(width)]

    def _value(self, cell: ET.Element) -> tuple[str | None, bool]:
        kind, value = cell.get("t", "n"), _child(cell, "v")
        if kind == "inlineStr":
            inline = _child(cell, "is")
            return (None if inline is None else _text(inline)), False
        if value is None or value.text is None:
            return None, False
        if kind == "s":
            return self.shared[int(value.text)], False
        if kind == "b":
            return ("TRUE" if value.text == "1" else "FALSE"), False
        return value.text, kind == "n"


def decode_workbook(content: bytes | None, with_file_row: bool = False) -> Iterator[list[tuple]]:
    """Output rows of a workbook in chunks; a row without number stands for a file without data rows.

    Such a row also comes first for any other file when ``with_file_row`` is set.
    """
    try:
        book = Workbook(content or b"")
        rows = book.rows()
        first = list(islice(rows, CHUNK_ROWS + 1))
        if len(first) > CHUNK_ROWS:
            for _ in rows:
                pass
            rows = book.rows()
            first = list(islice(rows, CHUNK_ROWS))
    except Exception as err:
        yield [(None, None, None, None, None, f"unreadable: {type(err).__name__}")]
        return
    headers = first[0][1] if first and first[0][0] == 1 else []
    file_row = (None, headers, None, None, book.date_1904, None)
    data = [r for r in first if r[0] > 1]
    if with_file_row or not data:
        yield [file_row]
    while data:
        width = len(headers)
        yield [(n, headers, c + [None] * (width - len(c)), k + [False] * (width - len(k)), book.date_1904, None) for n, c, k in data]
        data = list(islice(rows, CHUNK_ROWS))


def gathered_rows(contents: pa.Array, with_file_row: bool) -> Iterator[tuple[list[int], list[tuple]]]:
    """Output rows of many workbooks, some at a time, and for each row the place of its workbook."""
    places: list[int] = []
    rows: list[tuple] = []
    for place, content in enumerate(contents):
        for chunk in decode_workbook(content.as_py(), with_file_row):
            places += [place] * len(chunk)
            rows += chunk
            if len(rows) >= GATHERED_ROWS:
                yield places, rows
                places, rows = [], []
    if rows:
        yield places, rows


def decode_workbooks(files: DataFrame, content: str = "content", with_file_row: bool = False) -> DataFrame:
    """Rows of the workbooks in a column of bytes, with the other columns of their files.

    NULL, empty, damaged and legacy ``.xls`` contents give one row with ``error``.
    """
    others = files.select(*(c for c in files.columns if c != content)).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, rows in gathered_rows(batch.column(content), with_file_row):
                kept = {name: batch.column(name).take(pa.array(places)) for name in others.names}
                read = {name: pa.array(values, kind) for (name, kind), values in zip(_ARROW_TYPES.items(), zip(*rows))}
                yield pa.RecordBatch.from_pydict(kept | read)

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    return files.select(*others.names, content).mapInArrow(decode, f"{names}, {SHEET_ROWS_SCHEMA}")


def read_workbooks(spark: SparkSession, paths: str | list[str], glob: str = "*.xls*") -> DataFrame:
    """Decode the first sheet of every workbook below ``paths`` into rows.

    Legacy binary ``.xls`` files match the default pattern and come out as
    unreadable, so they are reported rather than silently skipped.  Only the path
    and content columns of ``binaryFile`` are read; it limits a file to 2 GB.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select("path", "content")
    )
    rows = decode_workbooks(files)
    name = F.element_at(F.split("path", "/"), -1).alias("file_name")
    return rows.select("path", name, "row_no", "headers", "cells", "date_1904", "error")
