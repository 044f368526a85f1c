"""Consistent placement of rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size.  Shards take turns, each claiming its next free slot, until the table is
full: shares differ by one slot at most, and when a shard leaves, most slots
keep their shard.  A row's key hashes to a slot, and the table says the shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcheck.llm.frames import without

TABLE_SIZE = 65_537


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """Index of the shard that owns each slot.

    ``size`` must be prime, so that every step length visits all slots, and at
    least the number of shards, so that each owns one.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be given and differ")
    if size < max(2, len(shards)) or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError(f"table size {size} must be a prime of at least the number of shards")
    place, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        place.append(int.from_bytes(digest[:8], "little") % size)
        step.append(int.from_bytes(digest[8:16], "little") % (size - 1) + 1)
    owner, free = [-1] * size, size
    while True:
        for k in range(len(shards)):
            while owner[place[k]] >= 0:
                place[k] = (place[k] + step[k]) % size
            owner[place[k]] = k
            free -= 1
            if not free:
                return owner


def lookup_frame(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """The filled table as rows of ``slot`` and ``shard``."""
    owner = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",")
    names = F.array(*map(F.lit, shards))
    return (
        spark.range(1)
        .select(F.posexplode(owner).alias("slot", "owner"))
        .select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))
    )


def place_on_shards(df: DataFrame, shards: Sequence[str], keys: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, by the hash of its key columns.

    Equal keys share a shard; rows whose keys are all null share one too.  The
    lookup table has ``size`` rows whatever the input, so it is broadcast.
    Columns named ``slot`` or ``shard`` are replaced unless they are keys, in
    which case the call fails.
    """
    if {k.lower() for k in keys} & {"slot", "shard"}:
        raise ValueError("a key column can't be named slot or shard")
    rows = without(df, "slot", "shard").withColumn("slot", F.pmod(F.xxhash64(*keys), F.lit(size)).cast("int"))
    placed = rows.join(F.broadcast(lookup_frame(df.sparkSession, shards, size)), "slot")
    return placed.select(*(c for c in rows.columns if c != "slot"), "slot", "shard")
