"""Requests applied in turn: hand-worked sequences, and the state that a whole queue leaves."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from regkit.operators.replay import released_catalog, replay_requests
from regkit.plans import requests
from regkit.sources.tables import read_table

JOBS = (
    "job_id long, store string, operation string, target string, release_status string, description string, "
    "bump_from_version string, bump_to_version string, bump_manifest string, created_at timestamp"
)
DRAFT = "store string, name string, operation string, release_status string, description string, staged_at timestamp, doc string"
LOG = "store string, name string, version string, operation string, release_status string"
START = datetime(2026, 1, 1)


def manifest(*changes, time=1_800_000_000):
    updates = [dict(zip(("name", "operation", "releaseStatus", "description"), change)) for change in changes]
    return json.dumps({"releaseTime": time, "dataStructureUpdates": updates})


def replay(spark, steps, log=(), draft=()):
    """``steps``: (store, operation, target, release status, description, manifest), numbered in order."""
    jobs = [
        (i, store, operation, target, status, description, "1", "2", plan, START + timedelta(minutes=i))
        for i, (store, operation, target, status, description, plan) in enumerate(steps, start=1)
    ]
    draft = spark.createDataFrame([(*row[:5], START, row[5]) for row in draft], DRAFT)
    result = replay_requests(spark.createDataFrame(jobs[::-1], JOBS), spark.createDataFrame(list(log), LOG), draft).cache()
    outcomes = {r.job_id: (r.outcome, r.release_status, r.version) for r in result.where("kind = 'request'").collect()}
    return outcomes, result, draft


def test_each_request_sees_what_earlier_ones_left(spark):
    log = [("s", "OLD", "9.0.0.0", "ADD", "RELEASED"), ("s", "OLD", "10.0.0.0", "CHANGE", "RELEASED"), ("s", "GONE", "9.0.0.0", "REMOVE", "DELETED")]
    draft = [("s", "NEW", "ADD", "DRAFT", "first", "{new}"), ("s", "LATER", "ADD", "DRAFT", "wait", "{later}")]
    added = ("NEW", "ADD", "PENDING_RELEASE", "first")
    removed = ("OLD", "REMOVE", "PENDING_DELETE", "old")
    steps = [
        ("s", "BUMP", "DATASTORE", None, "too early", manifest(added)),
        ("s", "SET_STATUS", "NEW", "PENDING_RELEASE", None, None),
        ("s", "SET_STATUS", "NEW", "PENDING_DELETE", None, None),
        ("s", "BUMP", "DATASTORE", None, "wrong list", manifest(added, removed)),
        ("s", "BUMP", "DATASTORE", None, "release", manifest(added)),
        ("s", "REMOVE", "OLD", None, None, None),
        ("s", "REMOVE", "OLD", None, "oops", None),
        ("s", "ROLLBACK_REMOVE", "OLD", None, None, None),
        ("s", "REMOVE", "OLD", None, "old", None),
        ("s", "REMOVE", "OLD", None, "again", None),
        ("s", "DELETE_DRAFT", "OLD", None, None, None),
        ("s", "BUMP", "DATASTORE", None, "release", manifest(removed, ("LATER", "ADD", "DRAFT", "wait"))),
        ("s", "REMOVE", "OLD", None, "no longer there", None),
        ("s", "REMOVE", "GONE", None, "never there", None),
        ("s", "DELETE_DRAFT", "NEW", None, None, None),
        ("other", "SET_STATUS", "NEW", "DRAFT", None, None),
    ]
    outcomes, result, staged = replay(spark, steps, log, draft)
    assert outcomes == {
        1: ("failed", None, "10.0.0.0"),
        2: ("completed", "PENDING_RELEASE", "10.0.0.0"),
        3: ("failed", "PENDING_RELEASE", "10.0.0.0"),
        4: ("failed", None, "10.0.0.0"),
        5: ("completed", None, "10.1.0.0"),
        6: ("failed", "RELEASED", "10.1.0.0"),
        7: ("completed", "PENDING_DELETE", "10.1.0.0"),
        8: ("completed", "RELEASED", "10.1.0.0"),
        9: ("completed", "PENDING_DELETE", "10.1.0.0"),
        10: ("completed", "PENDING_DELETE", "10.1.0.0"),
        11: ("failed", "PENDING_DELETE", "10.1.0.0"),
        12: ("completed", None, "11.0.0.0"),
        13: ("failed", "DELETED", "11.0.0.0"),
        14: ("failed", "DELETED", "11.0.0.0"),
        15: ("failed", "RELEASED", "11.0.0.0"),
        16: ("failed", None, None),
    }
    assert [r.name for r in result.where("kind = 'draft'").collect()] == ["LATER"]
    entries = result.where("kind = 'release'")
    assert {(r.version, r.name, r.release_status, r.update_type) for r in entries.collect()} == {
        ("10.1.0.0", "NEW", "RELEASED", "MINOR"), ("11.0.0.0", "OLD", "DELETED", "MAJOR")
    }
    before = spark.createDataFrame([("s", "OLD", "10.0.0.0", "{old}"), ("t", "OLD", "1.0.0.0", "{t}")], "store string, name string, version string, doc string")
    assert {tuple(r) for r in released_catalog(before, staged, entries).collect()} == {("s", "NEW", "11.0.0.0", "{new}"), ("t", "OLD", "1.0.0.0", "{t}")}


def test_a_first_release_needs_documents(spark):
    draft = [("s", "A", "ADD", "PENDING_RELEASE", "a", None), ("t", "A", "PATCH_METADATA", "PENDING_RELEASE", "a", "{}")]
    steps = [
        ("s", "BUMP", "DATASTORE", None, "x", manifest(("A", "ADD", "PENDING_RELEASE", "a"))),
        ("t", "BUMP", "DATASTORE", None, None, manifest(("A", "PATCH_METADATA", "PENDING_RELEASE", "a"))),
        ("t", "BUMP", "DATASTORE", None, "x", "{broken"),
        ("t", "BUMP", "DATASTORE", None, "x", manifest(("A", "PATCH_METADATA", "PENDING_RELEASE", "a"), time=None)),
    ]
    outcomes, result, _ = replay(spark, steps, draft=draft)
    assert [outcomes[i] for i in (1, 2, 3, 4)] == [("failed", None, None)] * 3 + [("completed", None, "1.0.0.0")]
    (entry,) = result.where("kind = 'release'").collect()
    assert (entry.update_type, entry.seconds) == ("MAJOR", int(START.timestamp()))


def test_a_whole_queue_leaves_one_consistent_state(spark, data_root, run_dir):
    tables = f"{data_root}/sf0.001"
    outcomes = {r.job_id: r for r in requests.apply_request_queue(spark, tables, out_dir=run_dir).collect()}
    jobs = {r.job_id: r for r in read_table(spark, tables, "jobs").collect()}
    imports = ("ADD", "CHANGE", "PATCH_METADATA")
    worked_off = {"queued": ("SET_STATUS", "REMOVE", "DELETE_DRAFT", "ROLLBACK_REMOVE", "BUMP"), "built": imports}
    assert set(outcomes) == {i for i, r in jobs.items() if r.operation in worked_off.get(r.status, ())}
    recorded = {r.job_id: r.status for r in spark.read.parquet(f"{run_dir}/jobs").collect()}
    assert recorded == {i: outcomes[i].outcome if i in outcomes else r.status for i, r in jobs.items()}

    draft = {(r.store, r.name): r for r in spark.read.parquet(f"{run_dir}/draft_changes").collect()}
    last = {(jobs[i].store, jobs[i].target): i for i in sorted(outcomes, key=lambda i: (jobs[i].status == "built", jobs[i].created_at, i))}
    for (store, target), i in last.items():
        if (store, target) in draft:
            assert outcomes[i].status == draft[store, target].release_status
        if jobs[i].operation in imports and outcomes[i].outcome == "completed":
            assert draft[store, target].operation == jobs[i].operation and draft[store, target].doc
    log = spark.read.parquet(f"{run_dir}/release_log")
    assert log.count() >= read_table(spark, tables, "release_log").distinct().count()
