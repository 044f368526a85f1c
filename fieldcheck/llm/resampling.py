"""Draw documents that resemble a target collection, by importance weights over hashed word n-grams.

Words and word pairs are counted in buckets by the CRC-32 of their text.  The
n-grams themselves are never spelt out: an Aho-Corasick automaton over the distinct
words of the texts at hand, each bounded by spaces, emits for every word its CRC-32
and length, and checksums of neighbouring words combine into that of the n-gram.
Buckets more frequent in the target than in the documents raise a document's
weight, and random noise fixed by the document's id turns the highest sums of both
into a sample drawn in proportion to the weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcheck.llm.frames import without
from fieldcheck.portable import ship_by_value
from fieldcheck.session import scratch_path

ship_by_value(__name__)

BUCKETS = 10_000
NGRAM_WORDS = 2
# Bytes of text for which one automaton is built.
SCAN_BYTES = 4 << 20

# Words are runs of a-z, 0-9 and non-ASCII bytes, A-Z in lower case; anything else becomes a space.
_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b > 127 else 32 for b in range(256)
)


class ChecksumShift:
    """What a CRC-32 turns into when a number of zero bytes follows: a linear map, tabled by byte."""

    def __init__(self) -> None:
        step = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1)
        table = np.arange(256, dtype=np.uint32)[None] << np.array([[0], [8], [16], [24]], np.uint32)
        short = []
        for _ in range(65):
            short.append(table)
            table = step[table & 255] ^ (table >> 8)
        self.short = np.concatenate(short[:64]).ravel()
        # Tables for 64, 128, 256, ... zero bytes.
        self.long = [short[64].ravel()]
        while len(self.long) < 26:
            half = self.long[-1]
            self.long.append(self._apply(half, half, 0))

    @staticmethod
    def _apply(table: np.ndarray, crc: np.ndarray, first: np.ndarray | int) -> np.ndarray:
        out = table[first + (crc & 255)]
        for k in (1, 2, 3):
            out = out ^ table[first + 256 * k + ((crc >> (8 * k)) & 255)]
        return out

    def __call__(self, crc: np.ndarray, zeros: np.ndarray) -> np.ndarray:
        out = self._apply(self.short, crc, (zeros & 63) << 10)
        if len(zeros) and zeros.max() > 63:
            for k, table in enumerate(self.long):
                on = np.flatnonzero((zeros >> (6 + k)) & 1)
                if len(on):
                    out[on] = self._apply(table, out[on], 0)
        return out


class WordScanner:
    """Finds the words of normalised texts, with their checksums and lengths."""

    def __init__(self, pieces: list[bytes], shift: ChecksumShift) -> None:
        words = list(set().union(*(p.split() for p in pieces)))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, word in enumerate(words):
            self.automaton.add_word(f" {word.decode('latin-1')} ", number)
        self.automaton.make_automaton()
        # Checksum of the word, of the word behind a space, and the length of the latter.
        crc = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
        size = np.fromiter(map(len, words), np.int64, len(words))
        behind_space = shift(np.full(len(words), zlib.crc32(b" "), np.uint32), size) ^ crc
        self.payload = np.column_stack([crc, behind_space, size + 1]).astype(np.int64)

    def scan(self, piece: bytes) -> np.ndarray:
        """One payload for each word of a piece, in order."""
        if not len(self.payload):
            return self.payload
        found = self.automaton.iter(f" {piece.decode('latin-1')} ")
        return self.payload[np.fromiter(map(itemgetter(1), found), np.int64)]


def text_pieces(texts: Iterable[str | None], size: int) -> Iterator[tuple[int, bytes]]:
    """Number and normalised text of each document, long ones in pieces cut at spaces."""
    for number, text in enumerate(texts):
        raw = (text or "").encode().translate(_LETTERS)
        at = 0
        while len(raw) - at > size and (stop := raw.find(b" ", at + size)) >= 0:
            yield number, raw[at:stop]
            at = stop
        yield number, raw[at:]


def ngram_checksums(texts: Iterable[str | None], longest: int = NGRAM_WORDS, size: int = SCAN_BYTES) -> Iterator[tuple[int, int, np.ndarray]]:
    """Text number, words and CRC-32 of all runs of 1 to ``longest`` words, for one piece of a text after another."""
    shift = ChecksumShift()
    group: list[tuple[int, bytes]] = []
    held, last, tail = 0, -1, None

    def scanned() -> Iterator[tuple[int, int, np.ndarray]]:
        nonlocal last, tail
        scanner = WordScanner([piece for _, piece in group], shift)
        for number, piece in group:
            found = scanner.scan(piece)
            # Runs that began in the previous piece of the same text go on here.
            before = tail if number == last else found[:0]
            words = np.concatenate([before, found])
            crc = words[:, 0].astype(np.uint32)
            parts = [crc[len(before) :]]
            for k in range(2, longest + 1):
                crc = shift(crc[:-1], words[k - 1 :, 2]) ^ words[k - 1 :, 1].astype(np.uint32)
                parts.append(crc[max(0, len(before) - k + 1) :])
            last, tail = number, words[max(0, len(words) - longest + 1) :]
            yield number, len(found), np.concatenate(parts)

    for number, piece in text_pieces(texts, size):
        group.append((number, piece))
        held += len(piece)
        if held >= size:
            yield from scanned()
            group, held = [], 0
    if group:
        yield from scanned()


def _code(buckets: int) -> np.dtype:
    """The smallest little-endian integers that hold every bucket."""
    return np.min_scalar_type(buckets - 1).newbyteorder("<")


def add_ngrams(df: DataFrame, text: str = "text", buckets: int = BUCKETS, longest: int = NGRAM_WORDS, ngrams: str = "ngrams") -> DataFrame:
    """Add a column ``ngrams``: the number of a text's words, and the buckets of all its n-grams, repeats included.

    Finding them costs far more than reading them, so store the result if both a
    model and weights are made from it.  Null and empty texts have none.
    """
    code = _code(buckets)

    @F.pandas_udf("n_words long, buckets binary")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        sizes, found = np.zeros(len(texts), np.int64), [[] for _ in texts]
        for number, words, crc in ngram_checksums(texts, longest):
            sizes[number] += words
            found[number].append((crc % buckets).astype(code).tobytes())
        return pd.DataFrame({"n_words": sizes, "buckets": [b"".join(parts) for parts in found]})

    return df.withColumn(ngrams, hashed(F.col(text).cast("string")))


def bucket_counts(df: DataFrame, ngrams: str = "ngrams", buckets: int = BUCKETS) -> DataFrame:
    """Rows ``bucket``, ``n``: how many word n-grams of all texts fall into each bucket.

    Every task adds up its own texts, so at most ``buckets`` rows of each are shuffled.
    """
    code = _code(buckets)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            found = np.frombuffer(b"".join(batch["buckets"]), code)
            for a in range(0, len(found), 1_000_000):
                total += np.bincount(found[a : a + 1_000_000], minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counted = df.select(F.col(ngrams)["buckets"].alias("buckets")).mapInPandas(count, "bucket long, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


@dataclass
class ImportanceModel:
    """Thousandths of the log ratio between target and documents, by bucket."""

    gains: np.ndarray
    longest: int = NGRAM_WORDS

    def add_weight(self, df: DataFrame, text: str = "text", ngrams: str | None = None) -> DataFrame:
        """Add ``n_words``, ``n_features`` and ``weight``, the mean gain of a text's n-grams, rounded down.

        Null and empty texts have no n-grams and weight 0.  Columns of those names are replaced.
        ``ngrams`` names the column of ``add_ngrams``, if ``df`` has it; texts aren't needed then.
        """
        gains, code = self.gains, _code(len(self.gains))
        names = ["n_words", "n_features", "weight"]

        @F.pandas_udf("long")
        def weigh(rows: pd.Series) -> pd.Series:
            found = (np.frombuffer(row, code) for row in rows)
            return pd.Series([gains[f].sum() // max(1, len(f)) for f in found], dtype="int64")

        hashed = df.withColumn("_ngrams", F.col(ngrams)) if ngrams else add_ngrams(df, text, len(gains), self.longest, "_ngrams")
        buckets = F.col("_ngrams.buckets")
        added = [F.col("_ngrams.n_words"), F.octet_length(buckets) / code.itemsize, weigh(buckets)]
        return hashed.select(*without(df, *names).columns, *(c.cast("long").alias(name) for c, name in zip(added, names, strict=True)))


def fit(
    documents: DataFrame, target: DataFrame, text: str = "text", buckets: int = BUCKETS, longest: int = NGRAM_WORDS, ngrams: str | None = None
) -> ImportanceModel:
    """Compare the n-grams of all documents with those of all target texts; only one count per bucket is collected.

    ``ngrams`` names the column of ``add_ngrams``, if the documents have it; their texts aren't needed then.
    """

    def counts(df: DataFrame, ngrams: str | None = None) -> np.ndarray:
        hashed = df if ngrams else add_ngrams(df.select(text), text, buckets, longest)
        out = np.zeros(buckets, np.int64)
        for bucket, n in bucket_counts(hashed, ngrams or "ngrams", buckets).collect():
            out[bucket] = n
        return out

    s, t = counts(documents, ngrams), counts(target)
    ratio = (t + 1.0) * float(s.sum() + buckets) / ((s + 1.0) * float(t.sum() + buckets))
    return ImportanceModel(np.floor(1000 * np.log(ratio)).astype(np.int64), longest)


def draw(weighed: DataFrame, percent: int, min_words: int, id: str = "doc_id", seed: int = 7) -> DataFrame:
    """Add ``score`` and ``rank``; of the rows with ``min_words`` words or more, the best ``percent`` have a rank.

    ``score`` is the weight plus Gumbel noise made from ``seed`` and id.  Ranks count
    from 1 by falling score, ties by id with nulls last; other rows have none.  Repeated
    rows each take part.  The rows given are stored once, as they are, so leave out
    texts that aren't needed.  Scores are whole numbers within a range that doesn't
    grow with the table, so places are counted by score first, and only rows with equal
    scores are put in order together.
    """
    spark = weighed.sparkSession
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))
    scored = without(weighed, "score", "rank").withColumn("score", (F.col("weight") + noise).cast("long"))
    path = scratch_path(spark, "drawn")
    scored.write.parquet(path)
    rows = spark.read.schema(scored.schema).parquet(path)

    able = F.coalesce(F.col("n_words") >= min_words, F.lit(False))
    counts = rows.where(able).groupBy("score").agg(F.count(F.lit(1)).alias("_n"))
    places = counts.select(
        F.col("score").alias("_score"),
        (F.sum("_n").over(Window.orderBy(F.desc("score"))) - F.col("_n")).alias("_above"),
        F.floor(F.sum("_n").over(Window.partitionBy()) * percent / 100).alias("_drawn"),
    ).where("_above < _drawn")
    placed = rows.join(places, able & (F.col("score") == F.col("_score")), "left")
    rank = F.col("_above") + F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last(id)))
    ranked = placed.where("_above IS NOT NULL").withColumn("rank", rank)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= F.col("_drawn"), F.col("rank")).cast("long"))
    rest = placed.where("_above IS NULL").withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).drop("_score", "_above", "_drawn")
