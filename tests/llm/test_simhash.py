"""Fingerprints bit by bit, and groups against all pairs."""

from __future__ import annotations

import random

import xxhash

from regkit.llm import simhash
from regkit.llm.components import connected_components
from tests.llm.rows import no_documents, odd_documents


def plain_fingerprint(text: str) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for space in "\t\n\v\f\r":
        lower = lower.replace(space, " ")
    words = [w for w in lower.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) * (bits >> 63)


def groups_of_pairs(values: dict[int, int], max_bits: int) -> dict[int, int]:
    """Smallest reachable id by comparing all pairs."""
    root = dict.fromkeys(values)
    for start in sorted(values):
        todo = [start] if root[start] is None else []
        while todo:
            at = todo.pop()
            if root[at] is None:
                root[at] = start
                todo += [i for i, v in values.items() if root[i] is None and ((v ^ values[at]) & (1 << 64) - 1).bit_count() <= max_bits]
    return root


def test_fingerprints_follow_the_definition():
    rng = random.Random(3)
    texts = ["", "  ", "One", "One two", "ÀB c\xa0d", "a b c " * 300]
    texts += [" ".join(rng.choice("ab CD éf\tg\nh".split(" ")) for _ in range(rng.randint(1, 700))) for _ in range(40)]
    for text in texts:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_links_connect_what_all_pairs_connect(spark, run_dir, monkeypatch):
    rng = random.Random(4)
    values = []
    for _ in range(25):  # crowds of similar fingerprints, and chains of them
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 60)):
            values.append(value)
            for _ in range(rng.randint(0, 4)):
                value ^= 1 << rng.randrange(64)
    numbers = {i: v for i, v in enumerate(dict.fromkeys(v - (1 << 64) * (v >> 63) for v in values))}
    prints = spark.createDataFrame([(v,) for v in numbers.values()], "fingerprint bigint")
    want = groups_of_pairs(numbers, 3)
    for limit, batch in ((4096, 10_000), (5, 10_000), (5, 3)):  # small limits make most groups too large for memory
        monkeypatch.setattr(simhash, "GROUP_LIMIT", limit)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
        links = simhash.link_fingerprints(prints, 3, f"{run_dir}/links-{limit}-{batch}")
        passed_on = spark.read.parquet(f"{run_dir}/links-{limit}-{batch}/first").where(f"block <> {simhash.LINK}")
        assert passed_on.isEmpty() == (limit > 5)
        roots = {r.node: r.root for r in connected_components(links, f"{run_dir}/roots-{limit}-{batch}").collect()}
        got = {i: roots.get(v, v) for i, v in numbers.items()}
        assert len(set(got.values())) == len(set(want.values()))
        assert len({(got[i], want[i]) for i in numbers}) == len(set(want.values()))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_components_of_long_chains_and_stars(spark, run_dir):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (1, 0)]
    links = spark.createDataFrame(edges, "a bigint, b bigint")
    got = {r.node: r.root for r in connected_components(links, run_dir).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_odd_rows_are_grouped(spark):
    out = [tuple(r) for r in simhash.near_duplicate_groups(spark, odd_documents(spark)).collect()]
    groups = {i: component for i, _, component in out}
    assert len(out) == 8
    assert {groups[i] for i in (1, 2, 3)} == {1}, "texts without words share a fingerprint"
    assert groups[4] == 4 and groups[None] is None
    assert simhash.near_duplicate_groups(spark, no_documents(spark)).count() == 0
