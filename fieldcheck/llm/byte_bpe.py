"""Byte-level byte-pair encoding of whole texts, and decoding.

Each match of a split pattern is encoded alone.  A piece is a linked list of
parts, at first its bytes; the neighbouring parts with the lowest merge rank are
joined until no pair has a rank.  The queue of possible merges keeps a bucket of
list positions for each rank and a two-level bitmap of ranks in use, so the next
rank is the first bit set.  Merging leaves old entries in their buckets; they no
longer match the list and are skipped.  A piece of n bytes takes about n log n
steps however long it is, which keeps unbroken runs of megabytes feasible.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterable
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from fieldcheck.portable import ship_by_value

ship_by_value(__name__)

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words whose ids a Python worker remembers, and the longest word it remembers.
MEMO_WORDS = 800_000
MEMO_LENGTH = 64

_WHITE_RUN = re.compile(r"\s ")
_BITS = [1 << i for i in range(1024)]
# Words of 256 ranks, enough for vocabularies of 262,144 tokens.
_WORDS = len(_BITS)


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks from a vocabulary file of lines ``base64-of-token rank``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    rank_of = ranks.get
    after, before = list(range(1, n + 2)), list(range(-1, n))
    current = [rank_of(piece[at : at + 2], -1) for at in range(n - 1)]
    live = n - 1 - current.count(-1)
    current += (-1, -1)
    # Ranks in use: a bit in one of many words, and a summary bit for each word that isn't zero.
    buckets: dict[int, list[int]] = {}
    words = [0] * (_WORDS if live else 0)
    summary = 0
    fresh = range(n - 1)
    while live:
        for at in fresh:
            rank = current[at]
            if rank >= 0:
                if rank in buckets:
                    heappush(buckets[rank], at)
                else:
                    buckets[rank] = [at]
                    words[rank >> 8] |= _BITS[rank & 255]
                    summary |= _BITS[rank >> 8]
        # The lowest rank whose entry still matches the list, leftmost position first.
        while True:
            word = (summary & -summary).bit_length() - 1
            bits = words[word]
            rank = word << 8 | (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            if len(bucket) > 1:
                at = heappop(bucket)
            else:
                at = buckets.pop(rank)[0]
                words[word] = bits = bits & (bits - 1)
                if not bits:
                    summary &= summary - 1
            if current[at] == rank:
                break
        # Join the part with the next one, and rank the pairs that the longer part makes.
        gone = after[at]
        after[at] = middle = after[gone]
        before[middle] = at
        live -= 1 + (current[gone] >= 0)
        current[gone] = -1
        current[at] = rank = rank_of(piece[at : after[middle]], -1) if middle < n else -1
        live += rank >= 0
        left = before[at]
        if left < 0:
            fresh = (at,)
        else:
            rank = rank_of(piece[left:middle], -1)
            live += (rank >= 0) - (current[left] >= 0)
            current[left] = rank
            fresh = (at, left)
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


class TextEncoder:
    """Encodes texts and remembers the ids of short words it has met."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.spaced = _Memo(self._spaced)
        self.bare = _Memo(self._merged)
        self.ranks = ranks

    def _merged(self, piece: str) -> bytes:
        return array("I", merge_piece(piece.encode(), self.ranks)).tobytes()

    def _spaced(self, word: str) -> bytes:
        """Packed ids of a word with a space before it."""
        text = " " + word
        pieces = self.split(text)
        return self._merged(text) if len(pieces) == 1 else self._joined(pieces)

    def _joined(self, pieces: list[str]) -> bytes:
        return b"".join([self.spaced[p[1:]] if p[0] == " " else self.bare[p] for p in pieces])

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers.

        A space behind a character that isn't white always starts a piece, so
        texts without longer runs of white space can be encoded word by word.
        """
        if len(self.spaced) + len(self.bare) > MEMO_WORDS:
            self.spaced.clear()
            self.bare.clear()
        if _WHITE_RUN.search(text):
            return self._joined(self.split(text))
        first, *rest = text.split(" ")
        return b"".join([self._joined(self.split(first)), *map(self.spaced.__getitem__, rest)])


class _Memo(dict):
    """Packed ids by text; long texts are encoded each time."""

    def __init__(self, encode) -> None:
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        packed = self.encode(text)
        if len(text) <= MEMO_LENGTH:
            self[text] = packed
        return packed


def encoder(spark: SparkSession, ranks: dict[bytes, int]):
    """A column function from text to packed token ids; null gives no ids.

    The vocabulary is broadcast with an empty list, in which each Python worker
    keeps its own encoder, with all the words it remembers, over its tasks.
    """
    shared = spark.sparkContext.broadcast((ranks, []))

    @F.pandas_udf(BinaryType())
    def encode(texts: pd.Series) -> pd.Series:
        table, kept = shared.value
        if not kept:
            kept.append(TextEncoder(table))
        return pd.Series([kept[0].encode(t) if t else b"" for t in texts], dtype=object)

    return encode


def token_list(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of each token, by its id."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def decode_ids(packed: bytes | None, tokens: list[bytes]) -> bytes:
    """The bytes that packed token ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(packed, "<u4").tolist())) if packed else b""


def decoder(spark: SparkSession, ranks: dict[bytes, int]):
    """A column function from packed token ids to the bytes they stand for."""
    shared = spark.sparkContext.broadcast(token_list(ranks))

    @F.pandas_udf(BinaryType())
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([decode_ids(x, shared.value) for x in ids], dtype=object)

    return decode


def binary_array(values: Iterable[bytes]) -> pa.Array:
    """An Arrow array of the values, none of which is kept besides."""
    data, ends = bytearray(), array("i", [0])
    for value in values:
        data += value
        ends.append(len(data))
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])


def add_round_trip(df: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add each text's packed token ids and the bytes that these decode to.

    Both come from the same Python worker, so there is one vocabulary in memory for
    each task, and are collected in Arrow's form, so each is in memory once.  Null and
    empty texts have no ids and no bytes; repeated rows have the same ones.  Columns of
    those names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast((ranks, []))

    @F.arrow_udf("ids binary, decoded binary")
    def convert(texts: pa.Array) -> pa.Array:
        table, kept = shared.value
        if not kept:
            kept += [TextEncoder(table), token_list(table)]
        packed = binary_array(kept[0].encode(t.as_py() or "") for t in texts)
        return pa.StructArray.from_arrays([packed, binary_array(decode_ids(x.as_py(), kept[1]) for x in packed)], ["ids", "decoded"])

    both = df.withColumn("_coded", convert(F.col(text).cast("string")))
    return both.withColumns({ids: F.col("_coded.ids"), decoded: F.col("_coded.decoded")}).drop("_coded")


def add_token_ids(df: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the packed token ids of each row's whole text; a column of that name is replaced."""
    encoded = encoder(df.sparkSession, ranks)(F.col(text).cast("string"))
    # Without a built-in function around it, Spark would encode once more inside each later UDF of the ids.
    return df.withColumn(ids, F.coalesce(encoded, F.lit(b"")))


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
