"""Suggested repairs and the growth of the pseudonym map against plain-Python versions.  All identifiers are made up."""

from __future__ import annotations

import random

from regkit.operators import pseudonyms as P
from regkit.operators.repairs import suggest_repairs, with_shortened


def one_error(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        off = [i for i, (x, y) in enumerate(zip(a, b, strict=True)) if x != y]
        return len(off) == 1 or (len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]])
    long, short = sorted((a, b), key=len, reverse=True)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_repairs_equal_those_of_all_pairs(spark):
    rng = random.Random(8)
    known = {("P", "".join(rng.choices("012", k=rng.randint(1, 5)))) for _ in range(120)} | {("P", "å1"), ("P", ""), ("V", "AB 12"), ("P", "0")}
    unknown = {("P", "".join(rng.choices(" 012", k=rng.randint(1, 6)))) for _ in range(80)} | {("P", "1å"), ("P", " 0 "), ("V", "ab 12"), ("V", "BA 12"), ("P", "12\t")}
    unknown -= known
    want = {}
    for kind_of, text in unknown:
        for other_kind, other in known:
            core = text.strip(" ").lstrip("0")
            padding = core != "" and core == other.strip(" ").lstrip("0")
            if kind_of == other_kind and (padding or one_error(text, other)):
                want[kind_of, text, other] = "padding" if padding else "typo"
    schema = "id_type string, identifier string"
    got = suggest_repairs(spark.createDataFrame(sorted(unknown), schema), spark.createDataFrame(sorted(known), schema)).collect()
    assert {(r.id_type, r.identifier, r.suggestion): r.kind for r in got} == want and len(got) == len(want)
    assert all(r.suggestions == sum(key[:2] == (r.id_type, r.identifier) for key in want) for r in got)


def test_identifiers_meet_on_numbers_once_per_shortened_text(spark):
    rows = with_shortened(spark.createDataFrame([("P", "1224"), ("P", "")], "id_type string, identifier string"), "identifier")
    texts = [("1224", "1224"), ("1224", "224"), ("1224", "124"), ("1224", "122"), ("", "")]
    want = spark.createDataFrame(texts, "identifier string, text string").selectExpr("'P' AS id_type", "identifier", "xxhash64(text) AS short")
    assert sorted(rows.collect()) == sorted(want.collect())


def test_no_identifiers(spark):
    none = spark.createDataFrame([], "id_type string, identifier string")
    assert suggest_repairs(none, none).count() == 0


def test_map_growth(spark):
    entries = [("P", "a", 1, "2025-11"), ("P", "a", 1, "2025-11"), ("P", "a", 2, "2026-01"), ("P", "b", 3, "2026-01"), ("V", "a", 4, "2025-12"), ("V", " a", 5, "2026-02")]
    grown = P.map_growth(spark.createDataFrame(entries, "id_type string, identifier string, pseudonym bigint, month string"))
    assert {tuple(r) for r in grown.collect()} == {
        ("P", "2025-11", 1, 1), ("P", "2025-12", 1, 0), ("P", "2026-01", 2, 2), ("P", "2026-02", 2, 0),
        ("V", "2025-12", 1, 1), ("V", "2026-01", 1, 0), ("V", "2026-02", 2, 1),
    }
