"""Validity periods of code lists against the worked example and a brute-force check."""

from __future__ import annotations

import datetime
import json
import random

from regkit.operators import periods as P
from regkit.operators.deliveries import parsed_deliveries

EPOCH = datetime.date(1970, 1, 1)


def _day(text):
    return (datetime.date.fromisoformat(text) - EPOCH).days


def _doc(codes, sentinels=None):
    domain = {
        "codeList": [
            {"code": c, "categoryTitle": [{"languageCode": "no", "value": f"kode {c}"}], "validFrom": f, **({"validUntil": u} if u else {})}
            for c, f, u in codes
        ]
    }
    if sentinels is not None:
        domain["sentinelAndMissingValues"] = [{"code": s, "categoryTitle": [{"languageCode": "no", "value": "ukjent"}]} for s in sentinels]
    return json.dumps({"temporalityType": "STATUS", "measureVariables": [{"dataType": "STRING", "valueDomain": domain}]})


# Ferry lines of a made-up harbour: "south" pauses and returns, "east" overlaps it, "north" stays open.
FERRIES = [
    ("north", "1970-01-01", None),
    ("south", "1970-01-01", "1970-01-05"),
    ("east", "1970-01-04", "1970-01-12"),
    ("south", "1970-01-11", "1970-01-20"),
]


def _periods(spark, docs):
    deliveries = spark.createDataFrame(
        [(i, "s", f"D{i}", "ADD", d) for i, d in docs], "job_id bigint, store string, dataset string, operation string, doc string"
    )
    parsed = parsed_deliveries(deliveries)
    codes = P.code_lists(parsed)
    periods = P.segment_validity(codes)
    listed = P.append_sentinels(P.codes_per_period(codes, periods), P.sentinel_lists(parsed))
    return periods, listed


def test_returning_overlapping_and_open_codes(spark):
    _, listed = _periods(spark, [(1, _doc(FERRIES, ["unknown"]))])
    rows = sorted(listed.collect(), key=lambda r: r.period_start)
    got = [(r.period_start, r.period_stop, r.all_codes[: r.n_codes], r.all_codes, r.missing_values) for r in rows]
    assert got == [
        (0, 2, ["north", "south"], ["north", "south", "unknown"], ["unknown"]),
        (3, 4, ["north", "south", "east"], ["north", "south", "east", "unknown"], ["unknown"]),
        (5, 9, ["north", "east"], ["north", "east", "unknown"], ["unknown"]),
        (10, 11, ["north", "east", "south"], ["north", "east", "south", "unknown"], ["unknown"]),
        (12, 19, ["north", "south"], ["north", "south", "unknown"], ["unknown"]),
        (20, None, ["north"], ["north", "unknown"], ["unknown"]),
    ]


def test_gap_yields_an_empty_period_and_no_open_period(spark):
    codes = [("a", "1970-01-01", "1970-01-10"), ("b", "1970-01-21", "1970-01-31")]
    _, listed = _periods(spark, [(1, _doc(codes))])
    rows = sorted(listed.collect(), key=lambda r: r.period_start)
    assert [(r.period_start, r.period_stop, r.all_codes[: r.n_codes], r.missing_values) for r in rows] == [
        (0, 9, ["a"], []),
        (10, 19, [], []),
        (20, 30, ["b"], []),
    ]


def test_lists_without_valid_from_or_empty_are_skipped(spark):
    no_from = json.dumps({"measureVariables": [{"valueDomain": {"codeList": [{"code": "x"}]}}]})
    empty = json.dumps({"measureVariables": [{"valueDomain": {"codeList": []}}]})
    periods, _ = _periods(spark, [(1, no_from), (2, empty)])
    assert periods.count() == 0


def test_random_lists_match_brute_force(spark):
    rng = random.Random(7)
    docs = []
    for job_id in range(1, 31):
        codes = []
        for i in range(rng.randint(1, 12)):
            start = rng.randint(0, 60)
            until = start + rng.randint(0, 30) if rng.random() < 0.7 else None
            codes.append((f"c{rng.randint(0, 6)}", (EPOCH + datetime.timedelta(days=start)).isoformat(),
                          None if until is None else (EPOCH + datetime.timedelta(days=until)).isoformat()))
        docs.append((job_id, codes))
    periods, listed = _periods(spark, [(j, _doc(c)) for j, c in docs])
    got = {(r.job_id, r.period_start): (r.period_stop, r.all_codes[: r.n_codes]) for r in listed.collect()}
    want = {}
    for job_id, codes in docs:
        spans = [(c, _day(f), None if u is None else _day(u)) for c, f, u in codes]
        bounds = sorted({f for _, f, _ in spans} | {u + 1 for _, _, u in spans if u is not None})
        keep_open = any(u is None for _, _, u in spans)
        for i, b in enumerate(bounds):
            stop = bounds[i + 1] - 1 if i + 1 < len(bounds) else None
            if stop is None and not keep_open:
                continue
            members = [c for c, f, u in spans if f <= b and (u is None or (stop is not None and stop <= u))]
            want[(job_id, b)] = (stop, members)
    assert got == want
    seqs = {}
    for r in periods.collect():
        seqs.setdefault(r.job_id, []).append((r.period_start, r.seq))
    for values in seqs.values():
        assert [s for _, s in sorted(values)] == list(range(len(values)))


def test_code_usage_counts_every_listed_code(spark, data_root):
    from pyspark.sql import functions as F

    from regkit.plans import deliveries as D

    tables = f"{data_root}/sf0.01"
    usage = {(r.job_id, r.code): r.observations for r in D.code_usage(spark, tables).collect()}
    obs = D.normalize_observations(spark, tables).groupBy("job_id", "value").count().collect()
    counts = {(r.job_id, r.value): r["count"] for r in obs}
    jobs = {j for j, _ in usage}
    assert jobs
    for (job_id, code), n in usage.items():
        assert n == counts.get((job_id, code), 0)
    parsed = parsed_deliveries(spark.read.parquet(f"{tables}/deliveries.parquet"))
    listed = {(r.job_id, r.code) for r in P.code_lists(parsed).where(F.col("code").isNotNull()).collect()}
    assert listed <= set(usage)


def test_overlapping_spells_match_brute_force(spark):
    rng = random.Random(5)
    spells = []
    for line_no in range(1, 400):
        start = rng.randint(0, 40)
        stop = None if rng.random() < 0.1 else start + rng.randint(0, 6)
        spells.append((1, line_no, rng.choice(["a", "b", "c", "hot", "hot", "hot"]), start, stop))
    df = spark.createDataFrame(spells, "job_id bigint, line_no bigint, unit_id string, start_epoch_days smallint, stop_epoch_days smallint")
    got = {(r.job_id, r.line_no) for r in P.overlapping_spells(df).collect()}
    want = set()
    for unit in {s[2] for s in spells}:
        ordered = sorted((s for s in spells if s[2] == unit), key=lambda s: (s[3], s[1]))
        for i, s in enumerate(ordered):
            if any(e[4] is None or e[4] >= s[3] for e in ordered[:i]):
                want.add((s[0], s[1]))
    assert got == want


def test_values_in_force_without_sending_every_code_to_every_task(spark):
    observations = spark.createDataFrame(
        [(1, 1, "A", "EVENT", 15, None), (1, 2, "A", "EVENT", 25, None), (1, 3, "X", "EVENT", 5, None), (1, 4, "B", "FIXED", None, 900), (1, 5, "a", "EVENT", 15, 16), (2, 1, "A", "EVENT", 15, None)],
        "job_id long, line_no long, value string, temporality string, start_epoch_days short, stop_epoch_days short",
    )
    codes = spark.createDataFrame([(1, "A", 10, 20), (1, "B", 10, None), (1, None, 10, None)], "job_id long, code string, valid_from int, valid_until int")
    sentinels = spark.createDataFrame([(1, ["X", None]), (2, ["X"])], "job_id long, sentinels array<string>")
    outside = P.codes_in_force(observations, codes, sentinels)
    assert sorted(tuple(row) for row in outside.collect()) == [(1, 2, "A"), (1, 5, "a")]
    assert "SortMergeJoin" in outside._jdf.queryExecution().executedPlan().toString()
