"""Write pages as WARC archives and read archives back in parallel.

An archive is one long file of records without an index, and a payload may
contain text that looks like a record.  Reading therefore has two passes over
blocks of a file.  First, every place in a block that parses as a record header
names its successor through its content length; following these links inside the
block gives each candidate's exit, the first offset behind the block.  Pointer
jumping from the start of the file over the exits finds where the chain of real
records enters each block.  Then every block is read again from its entry, which
yields the reachable records only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcheck.llm.files import block_frame, open_file
from fieldcheck.llm.frames import task_slices
from fieldcheck.portable import ship_by_value
from fieldcheck.session import scratch_path, shared_dir

ship_by_value(__name__)

MIN_REVISIT_BYTES = 1000
BLOCK_BYTES = 8 << 20
# What is read for a header at first; a longer one is read on to its end.
HEADER_BYTES = 64 << 10
READ_BYTES = 4 << 20

_HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:[!-9;-~]+:[^\r\n]*\r\n)+)\r\n")
_START = re.compile(rb"WARC/1\.[01]\r\n")
# A header that the data end in.
_UNFINISHED = re.compile(rb"WARC/1\.[01]\r\n(?:[!-9;-~]+:[^\r\n]*\r\n)*(?:[!-9;-~]+(?::[^\r\n]*)?)?\r?\Z")
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "

RECORDS = "file string, offset bigint, record_id string, record_type string, target_uri string, payload_digest string, refers_to string, payload_bytes bigint, payload binary"

COLUMNS = [column.split()[0] for column in RECORDS.split(", ")]


def mark_revisits(pages: DataFrame, page: str = "page_id", html: str = "html") -> DataFrame:
    """Distinct rows ``page``, ``digest``, ``size``, ``first``: payloads of pages that repeat that of page ``first``, the one with the largest id.

    Payloads are compared by SHA-1 and length; those under 1000 bytes never count as repeated.
    """
    body = F.encode(F.coalesce(pages[html].cast("string"), F.lit("")), "UTF-8")
    known = pages.select(pages[page].alias("page"), F.sha1(body).alias("digest"), F.octet_length(body).cast("long").alias("size")).where(
        (F.col("size") >= MIN_REVISIT_BYTES) & F.col("page").isNotNull()
    )
    groups = known.groupBy("digest", "size").agg(F.max("page").alias("first"), F.min("page").alias("last")).where("first > last")
    return known.join(groups, ["digest", "size"]).where("page < first").select("page", "digest", "size", "first").distinct()


def write_archives(pages: DataFrame, path: str, page: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record per row into uncompressed archives in the new folder ``path``.

    A record is a ``response`` with the HTML in UTF-8 (null: empty), or a
    ``revisit`` without payload that names its response.  Record ids carry the page
    id; rows without one get ids that no other record refers to.
    """
    rows = pages.select(
        pages[page].alias("page"), pages[url].cast("string").alias("url"), F.coalesce(pages[html].cast("string"), F.lit("")).alias("html")
    )
    body = F.encode("html", "UTF-8")
    rows = rows.withColumns({"digest": F.sha1(body), "size": F.octet_length(body).cast("long")})
    # Written first, the marks have a known size, by which Spark decides whether the HTML must be shuffled to meet them.
    revisits = scratch_path(pages.sparkSession, "revisits")
    mark_revisits(pages, page, html).write.parquet(revisits)
    # A page id may come with several payloads, of which only some are repeated.
    marked = rows.join(pages.sparkSession.read.parquet(revisits), ["page", "digest", "size"], "left")
    http = F.concat(F.lit(_HTTP), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    again = F.col("first").isNotNull()
    content = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("html")))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "), record_name(F.col("page")),
        F.lit("\r\nWARC-Date: 2000-01-01T00:00:00Z\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "%0A"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(again, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), record_name(F.col("first")),
        )).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(content).cast("string"), F.lit("\r\n\r\n"),
    )
    marked.select(F.concat(head, content)).write.option("lineSep", "\r\n\r\n").text(path)


def record_name(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def page_of(record: Column) -> Column:
    return F.regexp_extract(record, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")


def _fields(header: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in header.split(b"\r\n") if line)
    return {k.strip().lower().decode(): v.strip().decode("utf-8", "replace") for k, _, v in pairs}


def _parse(found: re.Match) -> tuple[dict[str, str], int] | None:
    """Header fields and content length, if the header says one."""
    fields = _fields(found[1])
    size = fields.get("content-length", "")
    return (fields, int(size)) if size.isascii() and size.isdigit() and "warc-type" in fields else None


def _exits(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each header-like place of a block, the first offset behind the block that its chain leads to."""
    for frame in blocks:
        for file, start, size in frame[["file", "start", "size"]].itertuples(index=False):
            with open_file(file) as source:
                source.seek(start)
                data, after = source.read(size + HEADER_BYTES), {}
                for begin in _START.finditer(data):
                    at = begin.start()
                    if at >= size:
                        break
                    found = _HEADER.match(data, at)
                    while not found and _UNFINISHED.match(data, at) and (more := source.read(len(data))):
                        data += more
                        found = _HEADER.match(data, at)
                    if found and (parsed := _parse(found)):
                        after[start + at] = start + found.end() + parsed[1] + 4
            if start == 0 and 0 not in after:
                raise ValueError(f"{file} doesn't start with a record header")
            for at in sorted(after, reverse=True):
                after[at] = after.get(after[at], after[at])
            yield pd.DataFrame({"file": file, "at": list(after), "next": list(after.values())}).astype({"at": "int64", "next": "int64"})


def chain_entries(exits: DataFrame) -> DataFrame:
    """Offsets at which the chain from the start of each file enters a block.

    Each round doubles the distance that a link spans, so a file of n blocks takes
    about log n rounds.
    """
    links = exits.checkpoint()
    reached, count = links.where("at = 0").select("file", "at").checkpoint(), -1
    while (now := reached.count()) != count:
        count = now
        ahead = reached.join(links, ["file", "at"]).select("file", F.col("next").alias("at"))
        reached = reached.unionByName(ahead.join(links, ["file", "at"], "left_semi")).distinct().checkpoint()
        onward = links.select("file", F.col("at").alias("next"), F.col("next").alias("far"))
        links = (
            links.join(onward, ["file", "next"], "left").select("file", "at", F.coalesce("far", "next").alias("next")).checkpoint()
        )
    return reached


class _Window:
    """Reads at any offset of a file through a buffer that moves forward."""

    def __init__(self, source) -> None:
        self.source, self.start, self.data = source, 0, b""

    def read(self, at: int, size: int) -> bytes:
        if at < self.start or at + size > self.start + len(self.data):
            self.source.seek(at)
            self.start, self.data = at, self.source.read(max(size, READ_BYTES))
        return self.data[at - self.start : at - self.start + size]


def _header_at(window: _Window, file: str, at: int) -> tuple[dict[str, str], int, int] | None:
    """Fields, content length and length of the header at an offset; None at the end of the file."""
    size = HEADER_BYTES
    head = window.read(at, size)
    while not (found := _HEADER.match(head)) and len(head) == size and _UNFINISHED.match(head):
        size *= 2
        head = window.read(at, size)
    if parsed := found and _parse(found):
        return *parsed, found.end()
    if head:
        raise ValueError(f"{file} has no record header at offset {at}")
    return None


def _records(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in blocks:
        for file, entry, end in frame[["file", "at", "end"]].itertuples(index=False):
            with open_file(file) as source:
                window, at, rows, held = _Window(source), entry, [], 0
                # The header behind the last record is read too, as no other task would miss it.
                while (header := _header_at(window, file, at)) and at < end:
                    fields, size, length = header
                    http, _, payload = window.read(at + length, size).partition(b"\r\n\r\n")
                    whole = _fields(http.partition(b"\r\n")[2]).get("content-length", str(len(payload)))
                    rows.append((
                        file, at, fields.get("warc-record-id"), fields["warc-type"], fields.get("warc-target-uri"),
                        fields.get("warc-payload-digest", "").removeprefix("sha1:"), fields.get("warc-refers-to"), int(whole), payload,
                    ))
                    held += size
                    if held > READ_BYTES:
                        yield pd.DataFrame(rows, columns=COLUMNS)
                        rows, held = [], 0
                    at += length + size + 4
                if rows:
                    yield pd.DataFrame(rows, columns=COLUMNS)


def read_archives(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every record of the uncompressed archives in a folder, with its payload.

    A file in which a record isn't followed by another or by the end of the file is
    damaged and raises an error.
    """
    shared_dir(spark)
    blocks = block_frame(spark, path, block_bytes)
    entries = chain_entries(blocks.mapInPandas(_exits, "file string, at bigint, next bigint"))
    # The first real record that starts in a block is where its chain enters.
    start = F.col("at") - F.col("at") % block_bytes
    tasks = entries.groupBy("file", start.alias("start")).agg(F.min("at").alias("at")).withColumn("end", F.col("start") + block_bytes)
    return tasks.repartition(task_slices(tasks, 1), "file", "start").mapInPandas(_records, RECORDS)
