"""Find and remove passages of benchmark items in a corpus with an FM-index per shard.

A shard is the batch of documents a task has at hand.  Only runs of words that
occur in the benchmark can hold a test phrase, so the index covers those runs,
each distinct one once.  The phrases of all items are searched together: word by
word from the back, every step narrows a phrase's interval of sorted suffixes
through ranks in a wavelet matrix.  Sampled suffix positions then locate each
occurrence, and overlapping ones merge into spans.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fieldcheck.portable import ship_by_value

ship_by_value(__name__)

PHRASE_WORDS = 10
SAMPLE_EVERY = 8
# Characters of benchmark text that are collected and searched for at a time.
BLOCK_CHARS = 50_000_000

# A word is a run of a-z, 0-9 and non-ASCII bytes; A-Z count as lower case.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
FOUND = "n_words long, spans array<struct<start:int,stop:int>>, item_ids array<bigint>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class WaveletMatrix:
    """Ranks of symbols in a sequence, for many queries at once."""

    def __init__(self, symbols: np.ndarray, levels: int) -> None:
        self.levels = []
        for shift in range(levels - 1, -1, -1):
            bit = (symbols >> shift) & 1
            zeros = np.concatenate([[0], np.cumsum(bit == 0)]).astype(np.int32)
            self.levels.append((shift, zeros))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before position ``end``."""
        start = np.zeros_like(end)
        for shift, zeros in self.levels:
            one = ((symbol >> shift) & 1).astype(bool)
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
            end = np.where(one, zeros[-1] + end - zeros[end], zeros[end])
        return end - start


class FMIndex:
    """Occurrences of phrases in a sequence of runs, each of which ends in a zero."""

    def __init__(self, words: np.ndarray, top: int) -> None:
        n = len(words)
        ends = np.flatnonzero(words == 0)
        # Ends differ from each other, so that the order of suffixes is settled within a run.
        order_key = words.astype(np.int64) + len(ends)
        order_key[ends] = np.arange(len(ends))
        rank, step = np.unique(order_key, return_inverse=True)[1], 1
        while True:
            later = np.zeros(n, np.int64)
            later[: n - step] = rank[step:] + 1
            found, rank = np.unique(rank * (n + 1) + later, return_inverse=True)
            step *= 2
            if len(found) == n:
                break
        suffixes = np.empty(n, np.int64)
        suffixes[rank] = np.arange(n)
        self.last = words[suffixes - 1]  # the word before each suffix; the sequence starts after an end
        self.before = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=top + 1))])
        self.ranks = WaveletMatrix(self.last, max(1, int(top).bit_length()))
        # The walk back from a suffix stops at a sampled position or at the start of its run.
        sampled = (suffixes % SAMPLE_EVERY == 0) | (self.last == 0)
        self.position = np.where(sampled, suffixes, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and position of every occurrence; a row of ``phrases`` is one phrase."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for at in range(phrases.shape[1] - 1, -1, -1):
            word = phrases[which, at]
            low, high = self.before[word] + self.ranks.rank(word, low), self.before[word] + self.ranks.rank(word, high)
            some = high > low
            which, low, high = which[some], low[some], high[some]
        count = high - low
        which = np.repeat(which, count)
        row = np.repeat(low - np.concatenate([[0], count.cumsum()[:-1]]), count) + np.arange(len(which)) if len(which) else low
        moved = np.zeros(len(row), np.int64)
        while (walk := np.flatnonzero(self.position[row] < 0)).size:
            word = self.last[row[walk]]
            row[walk] = self.before[word] + self.ranks.rank(word, row[walk])
            moved[walk] += 1
        return which, self.position[row] + moved


def phrase_table(items: list[tuple[int | None, str | None]], phrase_words: int = PHRASE_WORDS) -> tuple[dict[bytes, int], list, int]:
    """Word numbers from 1; for each phrase length the distinct phrases and the items each belongs to."""
    numbers: dict[bytes, int] = {}
    owners: dict[int, dict[tuple, set]] = {}
    for item, text in items:
        words = tuple(numbers.setdefault(w, len(numbers) + 1) for w in words_of(text))
        size = min(len(words), phrase_words)
        for at in range(len(words) - size + 1 if size else 0):
            owners.setdefault(size, {}).setdefault(words[at : at + size], set()).add(item)
    table = [(np.array(list(x), np.int64), [sorted(i for i in o if i is not None) for o in x.values()]) for x in owners.values()]
    return numbers, table, min(owners, default=0)


def find_in_shard(texts: list[str | None], numbers: dict[bytes, int], table: list, shortest: int) -> list[tuple]:
    """(words, spans, items) of each text."""
    sizes, parts = [], []
    for text in texts:
        words = words_of(text)
        sizes.append(len(words))
        parts.append(np.array([numbers.get(w, 0) for w in words] + [0], np.int64))
    result = [(n, [], []) for n in sizes]
    ids = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    known = np.diff(np.concatenate([[0], (ids > 0).view(np.int8), [0]]))
    starts, ends = np.flatnonzero(known == 1), np.flatnonzero(known == -1)
    long = ends - starts >= max(1, shortest)
    places: dict[bytes, list[int]] = {}
    for a, b in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
        places.setdefault(ids[a:b].tobytes(), []).append(a)
    if not places or not table:
        return result
    runs = [np.frombuffer(x, np.int64) for x in places]
    first = np.concatenate([[0], np.cumsum([len(r) + 1 for r in runs])])
    words = np.zeros(first[-1], np.int64)
    for at, run in zip(first.tolist(), runs, strict=False):
        words[at : at + len(run)] = run
    index, copies = FMIndex(words, len(numbers)), list(places.values())
    doc_start = np.concatenate([[0], np.cumsum(np.array(sizes) + 1)])
    hits: dict[int, list[tuple[int, int]]] = {}
    items: dict[int, set[int]] = {}
    for phrases, owners in table:
        which, position = index.search(phrases)
        run = np.searchsorted(first, position, "right") - 1
        for phrase, r, offset in zip(which.tolist(), run.tolist(), (position - first[run]).tolist(), strict=True):
            for copy in copies[r]:
                at = copy + offset
                doc = int(np.searchsorted(doc_start, at, "right")) - 1
                start = at - int(doc_start[doc])
                hits.setdefault(doc, []).append((start, start + phrases.shape[1]))
                items.setdefault(doc, set()).update(owners[phrase])
    for doc, found in hits.items():
        result[doc] = (sizes[doc], merge_spans(found), sorted(items[doc]))
    return result


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def _searcher(blocks: list[Broadcast], clean: bool):
    @F.pandas_udf(FOUND + ", cleaned string" * clean)
    def search(texts: pd.Series) -> pd.DataFrame:
        texts = list(texts)
        found = [find_in_shard(texts, *phrases.value) for phrases in blocks]
        rows = found[0] if len(found) == 1 else [_combined(x) for x in zip(*found, strict=True)]
        out = pd.DataFrame(rows, columns=["n_words", "spans", "item_ids"])
        if clean:
            out["cleaned"] = pd.Series([cut_spans(t, r[1]) if r[1] else None for t, r in zip(texts, rows, strict=True)], dtype=object)
        return out

    return search


def _combined(found: tuple[tuple, ...]) -> tuple:
    """What several parts of the benchmark found in one text."""
    return found[0][0], merge_spans([s for _, spans, _ in found for s in spans]), sorted({i for *_, items in found for i in items})


def find_benchmark_passages(df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", cleaned: str | None = None) -> DataFrame:
    """Add ``n_words``, ``spans`` and ``item_ids`` to every row.

    A phrase is ten consecutive words of an item, or a whole shorter item.
    ``spans`` are the ranges of word positions that lie in any occurrence, merged
    and in order; ``item_ids`` the items with an occurring phrase.  Null and empty
    texts have no words and no spans; items without words match nothing; items
    without an id give spans only.  The benchmark is searched in blocks of bounded
    size, each in its own pass over the texts.  A column named by ``cleaned`` gets the
    texts without their spans, as ``remove_spans`` gives them, but from the Python
    worker that finds the spans, so that a task needs only one.  Columns of ``df``
    with the names of results are replaced.
    """
    spark = df.sparkSession
    items = benchmark.select(benchmark[item].alias("item"), benchmark[item_text].cast("string").alias("body"))
    chars = items.agg(F.sum(F.length("body"))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1
    parts = (items.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == block) for block in range(blocks))
    phrases = [spark.sparkContext.broadcast(phrase_table([tuple(r) for r in part.collect()])) for part in parts]
    found = df.withColumn("_found", _searcher(phrases, cleaned is not None)(F.col(text).cast("string")))
    results = {name: F.col(f"_found.{name}") for name in ("n_words", "spans", "item_ids")}
    if cleaned is not None:
        results[cleaned] = F.coalesce("_found.cleaned", F.col(text).cast("string"))
    return found.withColumns(results).drop("_found")


def cut_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans and what stands between them."""
    raw = text.encode()
    places = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_WORD_BYTES))]
    kept, at = [], 0
    for start, stop in spans:
        kept.append(raw[at : places[start][0]])
        at = places[stop - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


@F.pandas_udf(StringType())
def remove_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without their spans; those without any stay as they are."""
    return pd.Series([cut_spans(t, [(x["start"], x["stop"]) for x in s]) if t is not None and s is not None and len(s) else t for t, s in zip(texts, spans, strict=True)], dtype=object)
