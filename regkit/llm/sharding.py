"""Place rows on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized table, and shards take
turns to claim their next free slot.  Every shard gets an equal part of the table (give or take
one slot), and when a shard joins or leaves, most slots keep their owner.  A row hashes to a slot
and reads its owner there, in constant time and without a shuffle, however hot its key is.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The table is sent to every task, so its size is fixed: a prime, well over 100 slots a shard.
TABLE_SIZE = 65_537


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The number of the owning shard for each slot; ``size`` is a prime and at least the number of shards."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards need distinct names, and at least one slot each")
    # Shard s prefers the slots offset, offset + skip, offset + 2 skip, ... modulo the prime size.
    offsets = [zlib.crc32(f"offset {name}".encode()) % size for name in shards]
    skips = [zlib.crc32(f"skip {name}".encode()) % (size - 1) + 1 for name in shards]
    owners = [-1] * size
    filled = 0
    while True:
        for shard, skip in enumerate(skips):
            slot = offsets[shard]
            while owners[slot] >= 0:
                slot = (slot + skip) % size
            owners[slot] = shard
            offsets[shard] = (slot + skip) % size
            filled += 1
            if filled == size:
                return owners


def shard_of(key: Column, shards: list[str], size: int = TABLE_SIZE) -> Column:
    """The name of the shard that holds ``key``; all null keys share one shard."""
    # As text, so that the table is one constant of the plan and not a constant per slot.
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",").cast("array<int>")
    names = F.split(F.lit("\n".join(shards)), "\n")
    return names[owners[F.pmod(F.xxhash64(key.cast("string")), F.lit(size)).cast("int")]]


def add_shards(df: DataFrame, shards: list[str], key_col: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """Add ``shard``, the name of the shard that holds the row's key; a column of that name is replaced."""
    return df.withColumn("shard", shard_of(F.col(f"`{key_col}`"), shards, size))
