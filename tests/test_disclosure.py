"""Units exposed by a few facts: equal to trying every set of facts."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from regkit.operators.disclosure import exposed_units

FILE_SCHEMA = "store string, unit_type string, unit_id string, datasets array<struct<name:string,value:string>>"


def every_set(rows, k, size):
    """Per unit: smallest exposing set, number of such sets and the names in them."""
    holders = defaultdict(set)
    for store, unit_type, unit_id, datasets in rows:
        facts = sorted({tuple(d) for d in datasets}, key=repr)
        for n in range(1, size + 1):
            for chosen in combinations(facts, n):
                holders[store, unit_type, frozenset(chosen)].add(unit_id)
    found = defaultdict(list)
    for (store, unit_type, chosen), units in holders.items():
        parts = [frozenset(p) for n in range(1, len(chosen)) for p in combinations(chosen, n)]
        if len(units) < k and all(len(holders[store, unit_type, part]) >= k for part in parts):
            for unit_id in units:
                found[store, unit_type, unit_id].append(chosen)
    return {
        unit: (min(map(len, sets)), len(sets), sorted({name for chosen in sets for name, _ in chosen})) for unit, sets in found.items()
    }


def as_found(df):
    return {(r.store, r.unit_type, r.unit_id): (r.facts_needed, r.combinations, r.datasets) for r in df.collect()}


@pytest.mark.parametrize(("k", "size"), [(3, 1), (3, 3), (5, 3), (4, 4), (1, 3)])
def test_equals_trying_every_set(spark, run_dir, k, size):
    pick = random.Random(size)
    rows = []
    for n in range(160):
        facts = [(name, pick.choice(["a", "a", "a", "b", "c"])) for name in ("EDUCATION", "MUNICIPALITY", "SEX", "WORK", "Åre")]
        facts += [("WORK", pick.choice("ab"))] * 2 if n % 3 == 0 else []
        rows.append((pick.choice(["N1", "N2"]), pick.choice(["PERSON", None]), f"{n:03}", facts[n % 4:]))
    rows += [("N1", "PERSON", f"same-{n}", [("SEX", "a"), ("WORK", "b")]) for n in range(40)]
    rows.append(("N3", None, "lonely", [("SEX", None)]))
    got = as_found(exposed_units(spark.createDataFrame(rows, FILE_SCHEMA), run_dir, k, size))
    assert got == every_set(rows, k, size)
    assert bool(got) == (k > 1)


def test_empty_file(spark, run_dir):
    assert exposed_units(spark.createDataFrame([], FILE_SCHEMA), run_dir).count() == 0
