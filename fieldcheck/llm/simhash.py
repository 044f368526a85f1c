"""Near-duplicate texts by 64-bit SimHash and exact comparison in tiles.

Fingerprints that differ in at most three bits agree on at least one of their
four quarters, so only fingerprints that share a quarter meet.  They are sorted
by the number of set bits and compared tile by tile with numpy: exclusive-or and
bit counts for all pairs of two tiles at once.  A pair of tiles whose bit counts
lie further apart than the radius can hold no match and is skipped.

Equal fingerprints are compared once.  A quarter that very many fingerprints
share is dealt over tasks as pairs of slices.  A tile pair reports a forest that
connects its matches, never all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from fieldcheck.operators.components import connected_components
from fieldcheck.portable import ship_by_value
from fieldcheck.session import shared_dir

ship_by_value(__name__)

RADIUS = 3
SHINGLE_WORDS = 3
TILE = 512
# Fingerprints that share a quarter and are still compared in one task.
SLICE = 8192


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash as a signed 64-bit number; zero for a text without words.

    A-Z count as lower case.  Bytes are split at the six ASCII white-space
    characters.  Every shingle counts as often as it occurs.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), "<u8", len(shingles))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at : at + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([text_fingerprint(t) for t in texts], dtype="int64")


def _forest(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """The smallest index connected with each index."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def compare_tiles(group: np.ndarray, prints: np.ndarray, radius: int = RADIUS, tile: int = TILE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between fingerprints sorted by group and number of set bits."""
    bits = np.bitwise_count(prints).astype(np.int16)
    for a in range(0, len(prints), tile):
        a_end = min(a + tile, len(prints))
        for b in range(a, len(prints), tile):
            b_end = min(b + tile, len(prints))
            if group[b] != group[a_end - 1]:
                if b > a:
                    break
            elif b > a and group[b_end - 1] == group[b] and bits[b] - bits[a_end - 1] > radius:
                break
            near = np.bitwise_count(prints[a:a_end, None] ^ prints[None, b:b_end]) <= radius
            left, right = np.nonzero(np.triu(near, 1) if a == b else near)
            if len(left):
                label = _forest(left, right + (b - a), b_end - a)
                linked = np.flatnonzero(label != np.arange(len(label)))
                yield prints[a + linked], prints[a + label[linked]]


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        ids = rows[["quarter", "low", "high"]].to_numpy()
        last = int((ids == ids[-1]).all(1).argmax()) if len(ids) else 0
        yield from _compare(rows.iloc[:last])
        held = rows.iloc[last:]
    if held is not None:
        yield from _compare(held)


def _compare(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    if len(rows):
        ids = rows[["quarter", "low", "high"]].to_numpy()
        group = np.concatenate([[0], (ids[1:] != ids[:-1]).any(1).cumsum()])
        for a, b in compare_tiles(group, rows["fingerprint"].to_numpy().view(np.uint64)):
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct fingerprints within the radius of each other."""
    quarters = prints.select(
        "fingerprint",
        F.explode(F.array(*(F.shiftrightunsigned("fingerprint", 16 * q).bitwiseAND(F.lit(0xFFFF)) + (q << 16) for q in range(4)))).alias("quarter"),
    )
    slices = (
        quarters.groupBy("quarter").agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("slices")).where("slices > 1")
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("slices", F.lit(1))).cast("int")
    dealt = (
        quarters.join(slices, "quarter", "left")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1)))
        .select("quarter", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    )
    ordered = dealt.repartition("quarter", "low", "high").sortWithinPartitions("quarter", "low", "high", F.bit_count("fingerprint"))
    return ordered.mapInPandas(_links, "a bigint, b bigint")


def near_duplicate_groups(df: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` of every row of ``df``.

    ``component_id`` is the smallest id among rows reachable over links, the row
    itself included; it is null if none of them has an id.  Texts without words
    share fingerprint zero and link like any others.
    """
    shared_dir(df.sparkSession)
    rows = df.select(df[id].alias("id"), fingerprint(df[text].cast("string")).alias("fingerprint")).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    component = connected_components(fingerprint_links(prints.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    named = prints.join(component, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = named.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")
