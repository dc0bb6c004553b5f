"""Shards get equal parts, and few keys move when one leaves."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
import xxhash

from regkit.llm.sharding import add_shards, fill_table
from tests.llm.rows import no_documents, odd_documents


def test_slots_are_shared_equally_and_mostly_stay():
    names = [f"s{i}" for i in range(20)]
    before, after = fill_table(names, 10_007), fill_table(names[:7] + names[8:], 10_007)
    sizes = Counter(before).values()
    assert len(sizes) == 20 and max(sizes) - min(sizes) <= 1
    left = names[:7] + names[8:]
    moved = sum(names[a] != left[b] for a, b in zip(before, after, strict=True) if names[a] != "s7")
    assert moved < 0.1 * len(before)


def test_keys_lie_where_a_plain_lookup_finds_them(spark):
    """Every shard in turn claims the first free slot in its order of preference, written out in full."""
    names, size = ["north", "south", "east"], 101
    orders = []
    for name in names:
        first, skip = zlib.crc32(f"offset {name}".encode()) % size, zlib.crc32(f"skip {name}".encode()) % (size - 1) + 1
        orders.append([(first + i * skip) % size for i in range(size)])
    owner: dict[int, str] = {}
    for turn in range(size):
        shard = turn % len(names)
        owner[next(slot for slot in orders[shard] if slot not in owner)] = names[shard]
    for row in add_shards(spark.range(500).toDF("doc_id"), names, size=size).collect():
        key = xxhash.xxh64_intdigest(str(row.doc_id).encode(), seed=42)
        signed = key - (1 << 64) if key >> 63 else key
        assert row.shard == owner[signed % size]


def test_shards_need_distinct_names():
    for names in ([], ["a", "a"], ["a", "b", "c"]):
        with pytest.raises(ValueError):
            fill_table(names, 2)


def test_equal_keys_share_a_shard(spark):
    out = add_shards(odd_documents(spark), ["a", "b", "c"]).collect()
    assert {r.shard for r in out} <= {"a", "b", "c"}
    assert len({r.shard for r in out if r.doc_id == 4}) == 1
    assert add_shards(no_documents(spark), ["a"], size=3).count() == 0
    spread = Counter(r.shard for r in add_shards(spark.range(3000).toDF("doc_id"), ["a", "b", "c"]).collect())
    assert min(spread.values()) > 850
