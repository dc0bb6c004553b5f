"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random

import pytest

from regkit.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(b))
    return a != b and len(a) - len(b) <= 1 and a[start + 1 :] == b[start + (len(a) == len(b)) :]


def expected(counts: dict[str, int]) -> dict:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b is not None and counts[b] >= 10 * counts[w] else None for w, b in best.items()}

    def root(word):
        return word if form[word] is None else root(form[word])

    return {w: (form[w], root(w), counts[w], len(near[w]), form[w] and counts[form[w]]) for w in counts}


def grouped(spark, counts):
    found = spelling.group_variants(spark, spark.createDataFrame(list(counts.items()), "word string, n bigint"))
    rows = found.collect()
    assert len(rows) == len(counts)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def made_up_words() -> dict[str, int]:
    rng = random.Random(3)
    parts = ["ba", "ko", "ri", "é", "tion", "st", "un", "漢"]
    words = {"".join(rng.choices(parts, k=rng.randint(2, 6))) for _ in range(250)}
    for word in sorted(words)[:150]:
        i = rng.randrange(len(word))
        words |= {word[:i] + word[i + 1 :], word[:i] + "x" + word[i:], word[:i] + "ø" + word[i + 1 :]}
    return {w: 10 ** rng.randint(0, 4) for w in sorted(words - {""})}


@pytest.mark.parametrize("long_list", [2000, 3])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, long_list):
    monkeypatch.setattr(spelling, "LONG_LIST", long_list)
    monkeypatch.setattr(spelling, "FREQUENT_PART", 1 / 200)
    counts = made_up_words()
    assert grouped(spark, counts) == expected(counts)


def test_short_and_equal_words(spark):
    counts = {"": 3, "a": 40, "b": 4, "ab": 400, "abc": 4, "abcd": 1, "abcde": 10, "abXde": 10, "abcdef": 100}
    assert grouped(spark, counts) == expected(counts)


def test_roots_follow_forms(spark):
    counts = {"letters": 10_000, "leters": 1000, "leers": 100, "lers": 10, "other": 10}
    assert grouped(spark, counts)["lers"] == ("leers", "letters", 10, 1, 100)


def test_counting_words(spark):
    rows = [("seventh", 1), ("seventh", 2), (None, 1), ("short", 1), ("short", 1), ("onlyonce", 1), ("", 1)]
    counts = spelling.count_words(spark.createDataFrame(rows, "word string, n int"))
    assert [tuple(r) for r in counts.collect()] == [("seventh", 2)]


def test_no_words_and_null_words(spark):
    assert spelling.group_variants(spark, spark.createDataFrame([], "word string, n bigint")).count() == 0
    rows = spark.createDataFrame([(None, 5, "x"), ("word " * 2000, 2, "y")], "word string, n bigint, root string")
    assert [(r.form, r.n_near) for r in spelling.group_variants(spark, rows).collect()] == [(None, 0)]
