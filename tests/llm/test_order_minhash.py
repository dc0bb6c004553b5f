"""Signatures follow the edit distance, see the order of parts, and equal a plain version."""

from __future__ import annotations

import random
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from regkit.llm.order_minhash import PLACE_BITS, RUN_UNITS, SELECTED, UNITS, add_signature, likeness
from tests.llm.rows import no_documents, odd_documents


def _near(spark, pairs) -> list[float]:
    df = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "i int, a string, b string")
    signed = add_signature(add_signature(df, "a", "sa"), "b", "sb")
    return [r[0] for r in signed.orderBy("i").select(likeness(F.col("sa"), F.col("sb"))).collect()]


def test_likeness_falls_with_edits(spark):
    rng = random.Random(12)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(500)]
    text = [rng.choice(words) for _ in range(800)]
    edited = [text[: 800 - n] + [rng.choice(words) for _ in range(n)] for n in (0, 80, 200, 400, 800)]
    near = _near(spark, [(" ".join(text), " ".join(e)) for e in edited])
    assert near[0] == 1 and near == sorted(near, reverse=True)
    assert near[1] > 0.75 and 0.5 < near[2] < 0.95 and near[4] < 0.1


def test_order_and_repeats_count(spark):
    rng = random.Random(13)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(300)]
    shuffled = rng.sample(words, len(words))
    repeated = " ".join(["echo"] * 400)
    near = _near(spark, [(" ".join(words), " ".join(shuffled)), (repeated, " ".join(["echo"] * 300 + words[:100])), ("a", "a"), ("", None), ("a b", "")])
    assert near[0] < 0.1 and near[1] > 0.4 and near[2:] == [1, 1, 0]


def test_small_edits_leave_most_of_a_text(spark):
    """A typo in every second word, and an insertion into text without spaces; both texts are made up."""
    rng = random.Random(15)
    words = ["".join(rng.choice("abcdefgh") for _ in range(12)) for _ in range(300)]
    typos = [word[:-1] + "z" if i % 2 else word for i, word in enumerate(words)]
    unspaced = "".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(2000))
    near = _near(spark, [(" ".join(words), " ".join(typos)), (unspaced, unspaced[:500] + "新" + unspaced[500:])])
    assert near[0] > 0.2 and near[1] > 0.8


def _hash(*parts: bytes) -> int:
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, seed=value)
    return (value & (1 << 63) - 1) >> PLACE_BITS


def _plain_pairs(text: str) -> list[tuple]:
    """The neighbouring selected runs of a text, found by numbering and sorting all of its runs."""
    units = [match[1].encode() for match in re.finditer(UNITS, text, re.ASCII)]
    seen, ranked = Counter(), []
    for place in range(max(len(units) - RUN_UNITS + 1, min(len(units), 1))):
        run = _hash(*units[place : place + RUN_UNITS])
        ranked.append((_hash(run.to_bytes(8, "little"), seen[run].to_bytes(4, "little")), place))
        seen[run] += 1
    chosen = [rank for rank, _ in sorted(sorted(ranked)[:SELECTED], key=lambda r: r[1])]
    return list(zip(chosen, chosen[1:])) or [(rank, None) for rank in chosen]


def test_signatures_equal_a_plain_version(spark):
    """Each number of a signature stands for one pair of neighbours, in all texts alike."""
    rng = random.Random(16)
    texts = ["", " \n", "a", "word", "two words", "echo " * 500, "漢字" * 300]
    texts += [" ".join("".join(rng.choice("abc é") for _ in range(9)) for _ in range(n)) for n in (1, 5, 40, 70, 600, 600)]
    rows = add_signature(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    number = {}
    for row in rows:
        pairs = _plain_pairs(row.text)
        assert len(row.signature) == len(pairs)
        for pair, found in zip(pairs, row.signature):
            assert number.setdefault(pair, found) == found
    assert len(set(number.values())) == len(number)


def test_odd_rows_are_signed(spark):
    out = add_signature(odd_documents(spark), out_col="score").collect()
    assert {len(r.score) == 0 for r in out if not (r.text or "").strip()} == {True}
    assert len({tuple(r.score) for r in out if r.doc_id == 4}) == 1
    assert add_signature(no_documents(spark)).count() == 0
