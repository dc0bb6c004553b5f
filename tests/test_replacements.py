"""Delivered data against the data they would replace, compared with a plain-Python version."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from regkit.operators.replacements import compare_replacements

CHANGES = "job_id long, data_type string, store string, name string, data_version string, comparable boolean"


def review(spark, deliveries):
    """``deliveries``: job -> (data type, comparable, old rows, new rows), rows as (unit, value)."""
    changes = [(job, kind, "s", f"D{job}", "1_0", comparable) for job, (kind, comparable, _, _) in deliveries.items()]
    old = [("s", f"D{job}", "1_0", *row) for job, (_, _, rows, _) in deliveries.items() for row in rows]
    new = [(job, *row) for job, (_, _, _, rows) in deliveries.items() for row in rows]
    found = compare_replacements(
        spark.createDataFrame(new, "job_id long, unit_id string, value string"),
        spark.createDataFrame(old, "store string, name string, data_version string, unit_id string, value string"),
        spark.createDataFrame(changes, CHANGES),
    )
    return {r.job_id: tuple(r)[1:] for r in found.collect()}


def plain_shift(old, new, read):
    old, new = Counter(map(read, old)), Counter(map(read, new))
    points = sorted(set(old) | set(new))
    n_old, n_new = old.total(), new.total()
    if read is str:
        return sum(abs(old[v] / n_old - new[v] / n_new) for v in points) / 2
    gaps, o, n = [], 0, 0
    for v in points:
        o, n = o + old[v], n + new[v]
        gaps.append(abs(o / n_old - n / n_new))
    return max(gaps)


def test_shift_of_random_values(spark):
    random = Random(3)
    makers = {
        "STRING": (lambda: random.choice(["a", "A", "é", "b "]), str),
        "LONG": (lambda: str(random.choice([random.randrange(-900, 900), 2**60 + random.randrange(5)])), int),
        "DOUBLE": (lambda: random.choice(["-0", "0.0", "1", "1.0", f"{random.gauss(0, 5):.2f}"]), float),
        "DATE": (lambda: f"20{random.randrange(10, 30)}-01-{random.randrange(10, 30)}", lambda v: tuple(map(int, v.split("-")))),
    }
    deliveries = {}
    for job, (kind, (make, _)) in enumerate(makers.items(), start=1):
        rows = [[(f"u{random.randrange(90)}", make()) for _ in range(size)] for size in (700, 500)]
        deliveries[job] = (kind, True, *rows)
    got = review(spark, deliveries)
    for job, (kind, _, old, new) in deliveries.items():
        assert got[job][:4] == (len(old), len(new), len({u for u, _ in old}), len({u for u, _ in new}))
        assert got[job][4] == pytest.approx(plain_shift([v for _, v in old], [v for _, v in new], makers[kind][1]), abs=1e-12)


def test_what_has_no_shift_or_no_row(spark):
    some = [("u", "1"), ("v", "2")]
    deliveries = {
        1: ("LONG", True, some, some),
        2: ("LONG", False, some, some),
        3: ("LONG", True, [*some, ("w", "1.5")], some),
        4: ("LONG", True, [], some),
        5: ("STRING", True, some, []),
        6: ("STRING", True, some, [("u", "01")]),
        7: ("DATE", True, [("u", "2020-02-30")], [("u", "2020-02-28")]),
    }
    assert review(spark, deliveries) == {
        1: (2, 2, 2, 2, 0.0), 2: (2, 2, 2, 2, None), 3: (3, 2, 3, 2, None), 6: (2, 1, 2, 1, 1.0), 7: (1, 1, 1, 1, None)
    }


def test_values_are_counted_once(spark):
    new = spark.createDataFrame([(1, "u", "5")], "job_id long, unit_id string, value string")
    old = spark.createDataFrame([("s", "D1", "1_0", "u", "6")], "store string, name string, data_version string, unit_id string, value string")
    changes = spark.createDataFrame([(1, "LONG", "s", "D1", "1_0", True)], CHANGES)
    plan = compare_replacements(new, old, changes)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan
    assert "ExistingRDD" not in plan and "LocalTableScan" not in plan
