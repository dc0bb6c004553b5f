"""Unit histories against the linked values of single days, computed in plain Python."""

from __future__ import annotations

from collections import defaultdict
from random import Random

from regkit.operators.published import unit_periods

OBSERVATIONS = "store string, name string, data_version string, unit_id string, value string, start_epoch_days short, stop_epoch_days short"


def histories(spark, observations, types=None):
    types = types or {"A": "PERSON", "B": "PERSON", "C": None}
    pointers = spark.createDataFrame([("s", name, "1_0") for name in types], "store string, name string, data_version string")
    unit_types = spark.createDataFrame([("s", *pair) for pair in types.items()], "store string, name string, unit_type string")
    rows = unit_periods(spark.createDataFrame(observations, OBSERVATIONS), pointers, unit_types).collect()
    found = defaultdict(list)
    for r in rows:
        found[r.unit_type, r.unit_id].append((r.period_start, r.period_stop, [tuple(d) for d in r.datasets]))
    return {unit: sorted(periods, key=lambda p: -99999 if p[0] is None else p[0]) for unit, periods in found.items()}


def test_adjoining_spells_with_one_value_are_one_period(spark):
    rows = [
        ("s", "A", "1_0", "u", "x", 0, 9),
        ("s", "A", "1_0", "u", "x", 10, 19),
        ("s", "B", "1_0", "u", "y", 15, None),
        ("s", "A", "1_0", "u", "never", 30, 20),
        ("s", "A", "0_9", "u", "not live", 0, None),
    ]
    assert histories(spark, rows) == {
        ("PERSON", "u"): [(0, 14, [("A", "x")]), (15, 19, [("A", "x"), ("B", "y")]), (20, None, [("B", "y")])]
    }


def test_lasting_values_have_no_beginning_and_repeats_are_kept(spark):
    rows = [
        ("s", "A", "1_0", "u", "x", None, 5),
        ("s", "A", "1_0", "u", "x", -32768, 32767),
        ("s", "C", "1_0", "u", "z", 7, 7),
    ]
    assert histories(spark, rows) == {
        ("PERSON", "u"): [(None, -32769, [("A", "x")]), (-32768, 32767, [("A", "x")] * 2), (32768, None, [("A", "x")])],
        (None, "u"): [(7, 7, [("C", "z")])],
    }


def test_no_observations_give_no_periods(spark):
    assert histories(spark, []) == {}


def test_each_day_shows_the_values_in_force(spark):
    """Random short spells, made up for the test."""
    random = Random(5)
    rows = []
    for _ in range(400):
        start = random.choice([None, *range(12)])
        stop = random.choice([None, *range(12)])
        rows.append(("s", random.choice("ABC"), "1_0", f"u{random.randrange(25)}", random.choice("xy"), start, stop))
    types = {"A": "PERSON", "B": "PERSON", "C": None}
    found = histories(spark, rows, types)
    for day in range(-2, 15):
        want = defaultdict(list)
        for _, name, _, unit, value, start, stop in rows:
            if start is None or (start <= day and (stop is None or stop >= day)):
                want[types[name], unit].append((name, value))
        got = {
            unit: datasets
            for unit, periods in found.items()
            for start, stop, datasets in periods
            if (start is None or start <= day) and (stop is None or stop >= day)
        }
        assert got == {unit: sorted(values) for unit, values in want.items()}
    for periods in found.values():
        for (_, stop, before), (start, _, after) in zip(periods, periods[1:]):
            assert stop < start and (stop + 1 < start or before != after)


def test_observations_are_taken_in_once(spark):
    observations = spark.createDataFrame([("s", "A", "1_0", "u", "x", 0, 9)], OBSERVATIONS)
    pointers = spark.createDataFrame([("s", "A", "1_0")], "store string, name string, data_version string")
    unit_types = spark.createDataFrame([("s", "A", "PERSON")], "store string, name string, unit_type string")
    plan = unit_periods(observations, pointers, unit_types)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan
    assert "ExistingRDD" not in plan and "LocalTableScan" not in plan
