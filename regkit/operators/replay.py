"""Requests of a datastore applied one after another, releases included.

A release touches every pending dataset of its store, so what later requests meet depends on all
earlier ones.  The requests of a store therefore pass through one task in order.  That task keeps only
the store's staged changes and the status of datasets with requests, without any documents; the
requests themselves stream past.  Stores are independent of each other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regkit.functions.versions import FIRST_VERSION, version_key
from regkit.operators import changelog as L
from regkit.operators.queue import validate_job_parameters
from regkit.sources.metadata_json import parse_manifest

DRAFT_REQUESTS = ("SET_STATUS", "REMOVE", "DELETE_DRAFT", "ROLLBACK_REMOVE", "BUMP")
RESULT_SCHEMA = (
    "kind string, job_id bigint, outcome string, store string, name string, operation string, release_status string, "
    "description string, version string, update_type string, seconds bigint"
)


def replay_requests(requests: DataFrame, log: DataFrame, draft: DataFrame) -> DataFrame:
    """Apply ``requests`` (distinct jobs) to their stores in ``created_at``, then ``job_id`` order.

    The result holds three kinds of rows: each ``request`` with its ``outcome`` (completed or failed), the
    status of its target and the store's version after it; each dataset change that a ``release`` logs;
    and each change left in the ``draft``.  ``seconds`` is the time of a release or of staging.
    """
    staged = L.clean_draft(draft).select(
        "store", "name", "operation", "release_status", "description", F.unix_timestamp("staged_at").alias("seconds"), F.col("doc").isNotNull().alias("has_doc")
    )
    history = L.clean_log(log)
    asked = requests.select("store", F.col("target").alias("name")).distinct()
    released = history.join(asked, ["store", "name"], "left_semi").groupBy("store", "name").agg(F.max_by("release_status", "vkey").alias("released"))
    datasets = staged.join(released, ["store", "name"], "full").withColumn("step", F.lit(0))
    manifest = parse_manifest(F.col("bump_manifest"))
    steps = requests.join(validate_job_parameters(requests).select("job_id", "valid"), "job_id").select(
        "store", F.col("target").alias("name"), "operation", "release_status", "description", "job_id", "created_at", "valid",
        F.when(F.col("operation") == "BUMP", manifest["releaseTime"].cast("bigint")).otherwise(F.unix_timestamp("created_at")).alias("seconds"),
        manifest["dataStructureUpdates"].alias("manifest"),
        F.lit(1).alias("step"),
    )
    newest = history.groupBy("store").agg(F.max_by("version", "vkey").alias("version"))
    rows = datasets.unionByName(steps, allowMissingColumns=True).join(newest, "store", "left")
    ordered = rows.repartition("store").sortWithinPartitions("store", "step", "created_at", "job_id")
    return ordered.mapInArrow(_replay_batches, RESULT_SCHEMA)


@dataclass
class _Store:
    name: str
    version: str | None
    released: dict[str, str] = field(default_factory=dict)
    staged: dict[str, dict] = field(default_factory=dict)

    def status(self, dataset: str) -> str | None:
        staged = self.staged.get(dataset)
        return staged["release_status"] if staged else self.released.get(dataset)

    def know(self, row: dict) -> None:
        """Take in the state of a dataset before the first request."""
        self.released[row["name"]] = row["released"]
        if row["operation"] is not None:
            self.staged[row["name"]] = row

    def change(self, request: dict) -> bool:
        """Apply a request to one dataset's staged change; false if it is not allowed."""
        dataset, operation, wanted = request["name"], request["operation"], request["release_status"]
        staged = self.staged.get(dataset)
        removal = staged is not None and staged["operation"] == "REMOVE"
        if operation == "REMOVE":
            if request["description"] is None or not (removal or self.status(dataset) == "RELEASED"):
                return False
            if not removal:
                self.staged[dataset] = request | {"release_status": "PENDING_DELETE", "has_doc": False}
            return True
        if staged is None:
            return False
        if operation == "SET_STATUS":
            allowed = ("PENDING_DELETE",) if removal else ("PENDING_RELEASE", "DRAFT")
            if wanted is None or wanted not in (*allowed, staged["release_status"]):
                return False
            self.staged[dataset] = staged | {"release_status": wanted}
            return True
        if removal != (operation == "ROLLBACK_REMOVE"):
            return False
        del self.staged[dataset]
        return True

    def release(self, request: dict) -> list[dict]:
        """The log rows of a release, or none if it fails."""
        approved = Counter(_as_change(u, "releaseStatus") for u in request["manifest"] or [] if not u or u["releaseStatus"] != "DRAFT")
        ready = [row for row in self.staged.values() if row["release_status"] != "DRAFT"]
        pending = [row for row in ready if row["release_status"] in L.PENDING]
        documented = all(row["has_doc"] or row["operation"] == "REMOVE" for row in pending)
        if not (request["valid"] and pending and documented and approved == Counter(_as_change(row, "release_status") for row in ready)):
            return []
        operations = {row["operation"] for row in ready}
        update_type = "MAJOR" if self.version is None or operations & {"CHANGE", "REMOVE"} else "MINOR" if "ADD" in operations else "PATCH"
        self.version = _next_version(self.version, update_type)
        # Without a time in the manifest, a release is as old as its store's latest staged change.
        seconds = request["seconds"] or max((row["seconds"] for row in self.staged.values() if row["seconds"] is not None), default=None)
        entries = []
        for row in pending:
            status = "DELETED" if row["operation"] == "REMOVE" else "RELEASED"
            entries.append(_named(row) | {"kind": "release", "store": self.name, "release_status": status, "version": self.version, "update_type": update_type, "seconds": seconds})
            self.released[row["name"]] = status
            del self.staged[row["name"]]
        return entries

    def left(self) -> list[dict]:
        return [_named(row) | {"kind": "draft", "store": self.name, "release_status": row["release_status"], "seconds": row["seconds"]} for row in self.staged.values()]


def _named(row: dict) -> dict:
    return {key: row[key] for key in ("name", "operation", "description")}


def _as_change(row: dict | None, status: str) -> tuple:
    return tuple(row and row[key] for key in ("name", "description", "operation", status))


def _next_version(version: str | None, update_type: str) -> str:
    if version is None:
        return FIRST_VERSION
    major, minor, patch = map(int, version.split(".")[:3])
    parts = {"MAJOR": (major + 1, 0, 0), "MINOR": (major, minor + 1, 0), "PATCH": (major, minor, patch + 1)}[update_type]
    return ".".join(map(str, (*parts, 0)))


def _replay_batches(batches: Iterator) -> Iterator:
    import pyarrow as pa

    numbers = ("job_id", "seconds")
    schema = pa.schema([(name, pa.int64() if name in numbers else pa.string()) for name in (part.split()[0] for part in RESULT_SCHEMA.split(", "))])
    store = None
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if store is None or store.name != row["store"]:
                found += store.left() if store else []
                store = _Store(row["store"], row["version"])
            if row["step"] == 0:
                store.know(row)
                continue
            is_release = row["operation"] == "BUMP"
            entries = store.release(row) if is_release else []
            done = bool(entries) if is_release else store.change(row)
            status = None if is_release else store.status(row["name"])
            outcome = "completed" if done else "failed"
            found += [*entries, _named(row) | {"kind": "request", "store": store.name, "job_id": row["job_id"], "outcome": outcome, "release_status": status, "version": store.version}]
        yield pa.RecordBatch.from_pylist(found, schema=schema)
    if store:
        yield pa.RecordBatch.from_pylist(store.left(), schema=schema)


def released_catalog(released: DataFrame, draft: DataFrame, entries: DataFrame) -> DataFrame:
    """``store, name, version, doc`` of the snapshot after the releases in ``entries``.

    A dataset takes the document staged in ``draft``, or goes if its last release removed it.  All
    documents of a store carry its newest version.
    """
    order = version_key(F.col("version"))
    last = entries.groupBy("store", "name").agg(F.max_by("operation", order).alias("operation"))
    newest = entries.groupBy("store").agg(F.max_by("version", order).alias("new_version"))
    current = released.dropDuplicates(["store", "name"]).select("store", "name", "version", "doc")
    staged = L.clean_draft(draft).select("store", "name", "operation", "doc")
    brought = last.where("operation <> 'REMOVE'").join(staged, ["store", "name", "operation"]).select("store", "name", F.lit(None).cast("string").alias("version"), "doc")
    kept = current.join(last, ["store", "name"], "left_anti").unionByName(brought)
    return kept.join(newest, "store", "left").select("store", "name", F.coalesce("new_version", "version").alias("version"), "doc")
