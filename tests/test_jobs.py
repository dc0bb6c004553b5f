"""End-to-end jobs on the smallest tables: what they decide and what they write."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from regkit.plans import deliveries, releases, requests
from regkit.sources.tables import read_table


def _local(path: str) -> str:
    return path.replace("file:", "", 1)


def _shared_texts(root: str) -> set[str]:
    """All distinct texts in the Parquet tables below a folder."""
    texts = set()
    for folder, _, files in os.walk(root):
        for name in files:
            if name.endswith(".parquet"):
                table = pq.ParquetFile(f"{folder}/{name}").read()
                for column in table.columns:
                    if pa.types.is_string(column.type):
                        texts |= set(column.unique().to_pylist())
    return texts - {None}


def delivery_files(spark, tables: str) -> str:
    """The clean deliveries as files outside the shared folder, as senders keep them."""
    folder = tempfile.mkdtemp(prefix="regkit-sent-") + "/files"
    clean = deliveries.validation_gate(spark, tables).where("accepted").select("job_id")
    lines = read_table(spark, tables, "delivery_lines").join(clean, "job_id").select("job_id", "line_no", "line").distinct()
    lines.repartition("job_id").sortWithinPartitions("job_id", "line_no").select("job_id", F.col("line").alias("value")).write.partitionBy("job_id").text(folder)
    return folder


def test_reverted_release_can_be_released_again(spark, data_root, run_dir):
    tables = f"{data_root}/sf0.01"
    catalog = f"{run_dir}/tables"
    rows = releases.revert_release(spark, tables, out_dir=f"{run_dir}/revert").collect()
    stores = {r.store: r.reverted_version for r in rows if r.outcome == "pending"}
    if not stores:  # give every store an interrupted release and an empty draft
        jobs = read_table(spark, tables, "jobs").withColumn("status", F.when(F.col("operation") == "BUMP", "initiated").otherwise(F.col("status")))
        jobs.write.parquet(f"{catalog}0/jobs.parquet")
        read_table(spark, tables, "draft_changes").limit(0).write.parquet(f"{catalog}0/draft_changes.parquet")
        for name in ("release_log", "released_metadata"):
            read_table(spark, tables, name).write.parquet(f"{catalog}0/{name}.parquet")
        rows = releases.revert_release(spark, f"{catalog}0", out_dir=f"{run_dir}/revert2").collect()
        stores = {r.store: r.reverted_version for r in rows if r.outcome == "pending"}
        run_dir = f"{run_dir}/revert2"
    else:
        run_dir = f"{run_dir}/revert"
    assert stores
    log = spark.read.parquet(f"{run_dir}/release_log")
    assert log.where(" OR ".join(f"(store = '{s}' AND version = '{v}')" for s, v in stores.items())).count() == 0
    for name in ("release_log", "draft_changes", "released_metadata"):
        spark.read.parquet(f"{run_dir}/{name}").write.parquet(f"{catalog}/{name}.parquet")
    entries = releases.append_release(spark, catalog, out_dir=f"{run_dir}/again").collect()
    assert {(e.store, e.name) for e in entries if e.store in stores} >= {(r.store, r.name) for r in rows if r.outcome == "pending" and r.operation == "REMOVE"}
    snapshot = releases.apply_release(spark, catalog, out_dir=f"{run_dir}/snapshots").collect()
    assert all(r.doc is not None for r in snapshot)


def test_staged_draft_feeds_the_next_job(spark, data_root, run_dir):
    tables = f"{data_root}/sf0.001"
    staged = requests.stage_changes(spark, tables, out_dir=run_dir).collect()
    accepted = {r.job_id for r in requests.admit_changes(spark, tables).collect() if r.decision == "accepted"}
    assert sum(r.source == "staged" for r in staged) == len(accepted)
    draft = spark.read.parquet(f"{run_dir}/draft_changes")
    before = {(r.store, r.name): r for r in read_table(spark, tables, "draft_changes").collect()}
    for row in draft.collect():
        old = before.get((row.store, row.name))
        assert (row.source == "kept") == (old is not None)
        if old:
            assert all(row[c] == old[c] for c in ("operation", "release_status", "description", "staged_at", "doc"))
        else:
            assert row.staged_at is not None and row.release_status == ("PENDING_DELETE" if row.operation == "REMOVE" else "DRAFT")
    draft.drop("source").write.parquet(f"{run_dir}/tables/draft_changes.parquet")
    read_table(spark, tables, "release_log").write.parquet(f"{run_dir}/tables/release_log.parquet")
    assert releases.append_release(spark, f"{run_dir}/tables", out_dir=f"{run_dir}/log") is not None


def test_interrupted_requests_are_recovered(spark, data_root, run_dir):
    tables = f"{data_root}/sf0.01"
    actions = {r.job_id: r for r in requests.recover_interrupted_jobs(spark, tables, out_dir=run_dir).collect()}
    statuses = {r.job_id: r.status for r in read_table(spark, tables, "jobs").collect()}
    recorded = {r.job_id: r.status for r in spark.read.parquet(f"{run_dir}/jobs").collect()}
    assert recorded == {job: (actions[job].new_status or status) if job in actions else status for job, status in statuses.items()}
    assert spark.read.parquet(f"{run_dir}/restored_draft").count() <= spark.read.parquet(f"{run_dir}/draft_changes").count()


def test_release_writes_log_snapshot_and_rebased_draft(spark, data_root, run_dir):
    tables = f"{data_root}/sf0.01"
    out = releases.release_datastore(spark, tables, out_dir=run_dir).collect()
    released = [r for r in out if r.outcome == "released"]
    assert released
    log = spark.read.parquet(f"{run_dir}/release_log")
    before = read_table(spark, tables, "release_log").dropDuplicates(["store", "name", "version"]).count()
    for r in released:
        entries = log.where((F.col("store") == r.store) & (F.col("version") == r.new_version)).count()
        assert entries > 0
        snapshot = spark.read.parquet(f"{run_dir}/snapshots").where((F.col("store") == r.store) & (F.col("version") == r.new_version))
        assert snapshot.count() > 0
    assert log.count() > before
    draft = spark.read.parquet(f"{run_dir}/draft_changes")
    pending = draft.where(F.col("store").isin(*[r.store for r in released]) & F.col("release_status").isin("PENDING_RELEASE", "PENDING_DELETE"))
    assert pending.count() == 0


def test_set_status_writes_the_applied_statuses(spark, data_root, run_dir):
    tables = f"{data_root}/sf0.01"
    results = {r.job_id: r for r in requests.set_release_status(spark, tables, out_dir=run_dir).collect()}
    draft = {(r.store, r.name): r.release_status for r in spark.read.parquet(f"{run_dir}/draft_changes").collect()}
    jobs = read_table(spark, tables, "jobs").dropDuplicates(["job_id"]).where(F.col("job_id").isin(*results)).collect()
    last = {}
    for job in sorted(jobs, key=lambda j: (j.created_at, j.job_id)):
        if results[job.job_id].new_status is not None:
            last[(job.store, job.target)] = results[job.job_id].new_status
    for key, status in last.items():
        assert draft[key] == status
