"""Fill-in-the-middle examples: texts cut at two places and put together in another order.

The places at which a text may be cut are kept as a compressed set of byte offsets
in the manner of Roaring bitmaps: one container for each 65,536 bytes, which is a
sorted array, a bitmap or a list of runs, whichever is smallest.  Cumulative
cardinalities tell which container holds the k-th place, and a select inside it
gives the offset, so a text of any length is cut without a table of its characters.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcheck.llm.frames import without
from fieldcheck.portable import ship_by_value

ship_by_value(__name__)

BLOCK = 1 << 16
MARKERS = ("<P>", "<S>", "<M>")
EXAMPLE = "n long, form string, prefix_chars long, middle_chars long, output string"
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Runs:
    """Runs of consecutive offsets."""

    def __init__(self, offsets: np.ndarray, breaks: np.ndarray) -> None:
        self.rank = np.concatenate([[0], breaks])
        self.start = offsets[self.rank]

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.rank, k, "right")) - 1
        return int(self.start[run]) + k - int(self.rank[run])


class Bitmap:
    """One bit for each of 65,536 offsets."""

    def __init__(self, offsets: np.ndarray) -> None:
        bits = np.zeros(BLOCK, bool)
        bits[offsets] = True
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.rank = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.rank, k, "right")) - 1
        word = int(self.words[at])
        for _ in range(k - int(self.rank[at])):
            word &= word - 1
        return 64 * at + (word & -word).bit_length() - 1


class Offsets:
    """A short sorted array of offsets."""

    def __init__(self, offsets: np.ndarray) -> None:
        self.values = offsets.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.values[k])


def container(offsets: np.ndarray) -> Runs | Bitmap | Offsets:
    """The smallest container for sorted offsets below 65,536: a run takes four bytes, an offset two, a bitmap 8,192."""
    breaks = np.flatnonzero(np.diff(offsets) != 1) + 1
    if 4 * (len(breaks) + 1) < min(2 * len(offsets), BLOCK // 8):
        return Runs(offsets, breaks)
    return Offsets(offsets) if 2 * len(offsets) < BLOCK // 8 else Bitmap(offsets)


class BoundarySet:
    """A sorted set of offsets, given as one array of local offsets for each block."""

    def __init__(self, blocks: Iterable[np.ndarray]) -> None:
        self.containers, self.first, sizes = [], [], [0]
        for number, offsets in enumerate(blocks):
            if len(offsets):
                self.containers.append(container(offsets))
                self.first.append(number * BLOCK)
                sizes.append(len(offsets))
        self.rank = np.cumsum(sizes)

    def __len__(self) -> int:
        return int(self.rank[-1])

    def select(self, k: int) -> int:
        """The offset with ``k`` smaller ones before it."""
        at = int(np.searchsorted(self.rank, k, "right")) - 1
        return self.first[at] + self.containers[at].select(k - int(self.rank[at]))


def boundaries(raw: bytes, unit: str = "character") -> Iterator[np.ndarray]:
    """By block, the offsets in UTF-8 text at which characters, words or lines start, and the end of the text."""
    for base in range(0, len(raw) + 1, BLOCK):
        last = base + BLOCK > len(raw)
        block = np.frombuffer(raw[base : base + BLOCK] + b"\0" * last, np.uint8)
        if unit == "character":
            starts = (block & 0xC0) != 0x80
        else:
            before = np.concatenate([np.frombuffer(raw[base - 1 : base] if base else b"\n", np.uint8), block[:-1]])
            starts = before == 10 if unit == "line" else _WHITE[before] & ~_WHITE[block]
            starts[0] |= base == 0
            starts[-1] |= last
        yield np.flatnonzero(starts)


def make_example(
    text: str, id: object, seed: int, rate: int, suffix_first: int, unit: str = "character", markers: tuple[str, str, str] = MARKERS
) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, characters before and between the cuts, and the output of one text."""
    raw = text.encode()
    places = BoundarySet(boundaries(raw, unit))
    n = len(places) - 1
    digest = hashlib.sha256(f"{seed}:{'' if id is None else id}".encode()).digest()
    h = [int.from_bytes(digest[at : at + 4]) for at in range(0, 16, 4)]
    if not text or h[2] % 100 >= rate or any(m in text for m in markers):
        return n, "plain", None, None, text
    low, high = (places.select(k) for k in sorted((h[0] % (n + 1), h[1] % (n + 1))))
    prefix, middle, suffix = raw[:low].decode(), raw[low:high].decode(), raw[high:].decode()
    p, s, m = markers
    if h[3] % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"{s}{suffix}{p}{prefix}{m}{middle}"
    return n, "psm", len(prefix), len(middle), f"{p}{prefix}{s}{suffix}{m}{middle}"


def fill_in_middle(
    df: DataFrame, text: str = "text", id: str = "doc_id", seed: int = 1, rate: int = 90, suffix_first: int = 20,
    unit: str = "character", markers: tuple[str, str, str] = MARKERS,
) -> DataFrame:
    """Add ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to every row.

    ``rate`` per cent of the texts are cut at two of their ``n`` + 1 places, drawn by
    ``seed`` and id; of those, ``suffix_first`` per cent start with the suffix (``spm``),
    the rest with the prefix (``psm``).  A ``unit`` is a ``character``, ``word`` or ``line``.
    Texts that hold a marker stay ``plain``, as do empty ones; a null text counts as
    empty.  Rows with the same id and text give the same example; rows without an id
    share one draw.  Columns of ``df`` with the names of results are replaced.
    """

    @F.pandas_udf(EXAMPLE)
    def cut(texts: pd.Series, ids: pd.Series) -> pd.DataFrame:
        made = [make_example(t or "", i, seed, rate, suffix_first, unit, markers) for t, i in zip(texts, ids, strict=True)]
        out = pd.DataFrame(made, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    names = ["n", "form", "prefix_chars", "middle_chars", "output"]
    made = df.withColumn("_example", cut(F.col(text).cast("string"), F.col(id).cast("string")))
    keep = [c for c in without(df, *names).columns]
    return made.select(*keep, *(F.col(f"_example.{name}").alias(name) for name in names))


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text from which an example was made."""
    # Cut texts hold no marker of their own, so an output splits into exactly these parts.
    parts = F.split(output, "|".join(re.escape(m) for m in markers), 4)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
