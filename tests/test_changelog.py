"""Change-log operators against step-by-step Python replays of made-up requests."""

from __future__ import annotations

import datetime
import json
import random

from pyspark.sql import functions as F

from regkit.functions.versions import bump_version
from regkit.operators import changelog as L

T0 = datetime.datetime(2026, 9, 1)
LOG_SCHEMA = "store string, version string, release_time bigint, update_type string, name string, operation string, release_status string, description string"
DRAFT_SCHEMA = "store string, name string, operation string, release_status string, description string, staged_at timestamp, doc string"
JOB_SCHEMA = "job_id bigint, store string, operation string, target string, status string, description string, release_status string, created_at timestamp"


def _log(spark, rows):
    return spark.createDataFrame([(s, v, 0, "MAJOR", n, o, st, "d") for s, v, n, o, st in rows], LOG_SCHEMA)


def _draft(spark, rows):
    return spark.createDataFrame([(s, n, o, st, "d", T0, doc) for s, n, o, st, doc in rows], DRAFT_SCHEMA)


def test_versions_compare_as_integers(spark):
    log = _log(spark, [("s", "9.0.0.0", "a", "ADD", "RELEASED"), ("s", "10.0.0.0", "a", "REMOVE", "DELETED")])
    status = {r.name: r.status for r in L.latest_status(log, _draft(spark, [])).collect()}
    assert status == {"a": "DELETED"}
    df = spark.createDataFrame([("1.2.3.0", "MAJOR"), ("1.2.3.0", "MINOR"), ("1.2.3.0", "PATCH"), ("1_2_3", "PATCH"), ("1_2", "MINOR")], "v string, t string")
    assert [r.n for r in df.select(bump_version(F.col("v"), F.col("t")).alias("n")).collect()] == [
        "2.0.0.0", "1.3.0.0", "1.2.4.0", "1.2.4.0", "1.3.0.0"
    ]


def test_release_and_snapshot_follow_the_rules(spark):
    log = _log(spark, [
        ("s", "1.0.0.0", "a", "ADD", "RELEASED"),
        ("s", "1.0.0.0", "b", "ADD", "RELEASED"),
        ("s", "1.1.0.0", "a", "PATCH_METADATA", "RELEASED"),
        ("s", "2.0.0.0", "b", "REMOVE", "DELETED"),
    ])
    draft = _draft(spark, [
        ("s", "a", "PATCH_METADATA", "PENDING_RELEASE", "{}"),
        ("s", "c", "ADD", "DRAFT", "{}"),
        ("t", "x", "ADD", "PENDING_RELEASE", "{}"),
    ])
    types = {r.store: r.update_type for r in L.release_type(draft).collect()}
    assert types == {"s": "PATCH", "t": "MINOR"}
    versions = {r.store: (r.update_type, r.version) for r in L.next_versions(draft, log).collect()}
    assert versions == {"s": ("PATCH", "2.0.1.0"), "t": ("MAJOR", "1.0.0.0")}
    entries = {(r.store, r.name, r.version, r.release_status) for r in L.append_release(draft, log).collect()}
    assert entries == {("s", "a", "2.0.1.0", "RELEASED"), ("t", "x", "1.0.0.0", "RELEASED")}
    pointers = {(r.name, r.data_version) for r in L.data_pointers(log).collect()}
    assert pointers == {("a", "1_0")}
    snap = {(r.version, r.name, r.since_version) for r in L.snapshot_as_of(log).collect()}
    assert snap == {
        ("1.0.0.0", "a", "1.0.0.0"), ("1.0.0.0", "b", "1.0.0.0"),
        ("1.1.0.0", "a", "1.1.0.0"), ("1.1.0.0", "b", "1.0.0.0"),
        ("2.0.0.0", "a", "1.1.0.0"),
    }


def test_apply_release_and_draft_view(spark):
    log = _log(spark, [("s", "1.0.0.0", "a", "ADD", "RELEASED"), ("s", "1.0.0.0", "b", "ADD", "RELEASED")])
    released = spark.createDataFrame([("s", "a", "1.0.0.0", "A1"), ("s", "b", "1.0.0.0", "B1")], "store string, name string, version string, doc string")
    draft = _draft(spark, [
        ("s", "a", "REMOVE", "PENDING_DELETE", None),
        ("s", "b", "CHANGE", "PENDING_RELEASE", "B2"),
        ("s", "c", "ADD", "DRAFT", "C1"),
        ("u", "z", "ADD", "PENDING_RELEASE", None),
    ])
    snapshot = {(r.store, r.name, r.version, r.source, r.doc) for r in L.apply_release(draft, log, released).collect()}
    assert snapshot == {("s", "b", "2.0.0.0", "draft", "B2")}
    view = {(r.name, r.source, r.doc) for r in L.draft_view(released, draft).collect()}
    assert view == {("b", "draft", "B2"), ("c", "draft", "C1"), ("z", "missing", None)}


def _jobs(spark, rows):
    return spark.createDataFrame(rows, JOB_SCHEMA)


def test_set_release_status_replays_in_order(spark):
    rng = random.Random(3)
    staged = {"a": ("CHANGE", "DRAFT"), "b": ("REMOVE", "PENDING_DELETE"), "c": ("ADD", "PENDING_RELEASE")}
    draft = _draft(spark, [("s", n, op, st, "{}") for n, (op, st) in staged.items()])
    jobs = []
    for i in range(40):
        target = rng.choice(["a", "b", "c", "missing"])
        wanted = rng.choice(["DRAFT", "PENDING_RELEASE", "PENDING_DELETE", None])
        # Equal creation times occur; job ids break the tie.
        jobs.append((i, "s", "SET_STATUS", target, "queued", None, wanted, T0 + datetime.timedelta(hours=rng.randint(0, 10))))
    got = {r.job_id: (r.outcome, r.new_status) for r in L.set_release_status(L.queued_requests(_jobs(spark, jobs), ("SET_STATUS",)), draft).collect()}
    current = {n: st for n, (_, st) in staged.items()}
    want = {}
    for job in sorted(jobs, key=lambda j: (j[7], j[0])):
        job_id, target, wanted = job[0], job[3], job[6]
        if target not in staged or wanted is None:
            want[job_id] = ("rejected", current.get(target))
            continue
        op = staged[target][0]
        if wanted == current[target]:
            want[job_id] = ("noop", wanted)
        elif (wanted in ("PENDING_RELEASE", "DRAFT") and op != "REMOVE") or (wanted == "PENDING_DELETE" and op == "REMOVE"):
            current[target] = wanted
            want[job_id] = ("applied", wanted)
        else:
            want[job_id] = ("rejected", current[target])
    assert got == want


def test_admission_removal_and_discard_replay(spark):
    rng = random.Random(11)
    log = _log(spark, [("s", "1.0.0.0", n, "ADD", "RELEASED") for n in ("r1", "r2", "r3")] + [("s", "2.0.0.0", "r3", "REMOVE", "DELETED")])
    draft = _draft(spark, [("s", "r2", "REMOVE", "PENDING_DELETE", None), ("s", "r1x", "CHANGE", "DRAFT", "{}")])
    initial = {"r1": "RELEASED", "r2": "PENDING_DELETE", "r3": "DELETED", "r1x": "DRAFT"}
    staged_ops = {"r2": "REMOVE", "r1x": "CHANGE"}
    jobs = []
    for i in range(60):
        op = rng.choice(["ADD", "CHANGE", "REMOVE", "PATCH_METADATA", "DELETE_DRAFT", "ROLLBACK_REMOVE"])
        target = rng.choice(["r1", "r2", "r3", "r1x", "new"])
        jobs.append((i, "s", op, target, "queued", rng.choice(["why", None]), None, T0 + datetime.timedelta(hours=rng.randint(0, 20))))
    jobs_df = _jobs(spark, jobs)
    status = L.latest_status(log, draft)
    ordered = sorted(jobs, key=lambda j: (j[7], j[0]))

    admit_requests = L.queued_requests(jobs_df, ("ADD", "CHANGE", "PATCH_METADATA", "REMOVE"), ("queued", "built"))
    delivered, merged = (jobs_df.where(F.col("job_id") % n != 0).select("job_id") for n in (7, 5))
    got = {r.job_id: (r.decision, r.status_before) for r in L.admit_changes(admit_requests, status, draft, delivered, merged).collect()}
    current, removes, want = dict(initial), {n for n, o in staged_ops.items() if o == "REMOVE"}, {}
    for job_id, _, op, target, _, desc, _, _ in ordered:
        if op not in ("ADD", "CHANGE", "PATCH_METADATA", "REMOVE"):
            continue
        s = current.get(target)
        ok = (op == "REMOVE" or job_id % 7 != 0) and (
            (op == "ADD" and s in (None, "DELETED"))
            or (op == "CHANGE" and s == "RELEASED")
            or (op == "PATCH_METADATA" and s == "RELEASED" and job_id % 5 != 0)
            or (op == "REMOVE" and s == "RELEASED" and desc is not None)
        )
        if ok:
            want[job_id] = ("accepted", s)
            current[target] = "PENDING_DELETE" if op == "REMOVE" else "DRAFT"
            if op == "REMOVE":
                removes.add(target)
        elif op == "REMOVE" and target in removes:
            want[job_id] = ("noop", s)
        else:
            want[job_id] = ("rejected", s)
    assert got == want

    removal = {r.job_id: (r.outcome, r.new_status) for r in L.stage_removal(L.queued_requests(jobs_df, ("REMOVE",)), status, draft).collect()}
    current, removes, want = dict(initial), {"r2"}, {}
    for job_id, _, op, target, _, desc, _, _ in ordered:
        if op != "REMOVE":
            continue
        if desc is None:
            want[job_id] = ("rejected", None)
        elif target in removes:
            want[job_id] = ("noop", "PENDING_DELETE")
        elif current.get(target) == "RELEASED":
            removes.add(target)
            current[target] = "PENDING_DELETE"
            want[job_id] = ("staged", "PENDING_DELETE")
        else:
            want[job_id] = ("rejected", None)
    assert removal == want

    discard = {r.job_id: (r.outcome, r.withdrawn_operation) for r in L.discard_drafts(L.queued_requests(jobs_df, ("DELETE_DRAFT", "ROLLBACK_REMOVE")), draft).collect()}
    staged, want = dict(staged_ops), {}
    for job_id, _, op, target, _, _, _, _ in ordered:
        if op not in ("DELETE_DRAFT", "ROLLBACK_REMOVE"):
            continue
        s = staged.get(target)
        if s is not None and ((op == "DELETE_DRAFT" and s != "REMOVE") or (op == "ROLLBACK_REMOVE" and s == "REMOVE")):
            want[job_id] = ("withdrawn", s)
            del staged[target]
        else:
            want[job_id] = ("rejected", None)
    assert discard == want


def test_compare_manifest_is_multiset_equality(spark):
    def manifest(updates):
        return json.dumps({"version": "0.0.0.1", "dataStructureUpdates": [
            {"name": n, "description": "d", "operation": o, "releaseStatus": s} for n, o, s in updates
        ]})

    draft = _draft(spark, [("s", "a", "ADD", "PENDING_RELEASE", "{}"), ("s", "b", "ADD", "DRAFT", "{}"),
                           ("t", "a", "ADD", "PENDING_RELEASE", "{}"), ("u", "a", "ADD", "PENDING_RELEASE", "{}")])
    rows = [
        (1, "s", "BUMP", "DATASTORE", "queued", "d", None, T0, manifest([("a", "ADD", "PENDING_RELEASE"), ("b", "ADD", "DRAFT")])),
        (2, "t", "BUMP", "DATASTORE", "queued", "d", None, T0, manifest([("a", "ADD", "PENDING_RELEASE"), ("a", "ADD", "PENDING_RELEASE")])),
        (3, "u", "BUMP", "DATASTORE", "queued", "d", None, T0, "{not json"),
        (4, "u", "BUMP", "DATASTORE", "queued", "d", None, T0 + datetime.timedelta(hours=1), manifest([])),
    ]
    jobs = spark.createDataFrame(rows, JOB_SCHEMA + ", bump_manifest string")
    got = {r.store: (r.job_id, r.matches, r.manifest_rows, r.pending_rows) for r in L.compare_manifest(L.first_bump_jobs(jobs), draft).collect()}
    assert got == {"s": (1, True, 1, 1), "t": (2, False, 2, 1), "u": (4, False, 0, 1)}


def test_revert_release_returns_changes_and_refuses_restaged(spark):
    log = _log(spark, [("s", "1.0.0.0", "a", "ADD", "RELEASED"), ("s", "2.0.0.0", "a", "REMOVE", "DELETED"), ("s", "2.0.0.0", "b", "ADD", "RELEASED"),
                       ("t", "1.0.0.0", "x", "ADD", "RELEASED")])
    draft = _draft(spark, [("t", "x", "PATCH_METADATA", "DRAFT", "{}")])
    bumps = spark.createDataFrame([("s",), ("t",)], "store string")
    got = {(r.store, r.name, r.release_status, r.reverted_version, r.outcome) for r in L.revert_release(bumps, log, draft).collect()}
    assert got == {("s", "a", "PENDING_DELETE", "2.0.0.0", "pending"), ("s", "b", "PENDING_RELEASE", "2.0.0.0", "pending"),
                   ("t", "x", "PENDING_RELEASE", "1.0.0.0", "refused")}


def test_a_request_without_delivery_leaves_the_next_one_its_turn(spark):
    schema = "job_id bigint, store string, operation string, target string, description string, created_at int"
    asked = spark.createDataFrame([(1, "s", "ADD", "new", None, 1), (2, "s", "ADD", "new", None, 2), (3, "s", "PATCH_METADATA", "old", None, 3)], schema)
    status = spark.createDataFrame([("s", "old", "RELEASED")], "store string, name string, status string")
    draft = spark.createDataFrame([], "store string, name string, operation string")
    delivered = spark.createDataFrame([(2,), (2,), (3,)], "job_id bigint")
    got = L.admit_changes(asked, status, draft, delivered, delivered.where("job_id = 0")).collect()
    assert {(r.job_id, r.decision, r.status_before) for r in got} == {(1, "rejected", None), (2, "accepted", None), (3, "rejected", "RELEASED")}
