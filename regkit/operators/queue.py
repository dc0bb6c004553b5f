"""The request queue: parameter checks, dispatch and recovery after a stop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regkit.sources.metadata_json import is_json_object

OPERATIONS = (
    "ADD",
    "CHANGE",
    "PATCH_METADATA",
    "REMOVE",
    "SET_STATUS",
    "DELETE_DRAFT",
    "ROLLBACK_REMOVE",
    "BUMP",
    "DELETE_ARCHIVE",
    "GENERATE_RSA_KEYS",
)
WORKER_OPERATIONS = ("ADD", "CHANGE", "PATCH_METADATA")
SETTLED = ("queued", "built", "completed", "failed")


def distinct_jobs(jobs: DataFrame) -> DataFrame:
    """One row per ``job_id``; listed copies are identical."""
    return jobs.dropDuplicates(["job_id"])


def validate_job_parameters(jobs: DataFrame) -> DataFrame:
    """The parameters each request's operation needs, checked before any work."""
    op = F.col("operation")
    bump_ok = (
        is_json_object(F.col("bump_manifest"))
        & F.col("description").isNotNull()
        & F.col("bump_from_version").isNotNull()
        & F.col("bump_to_version").isNotNull()
        & F.coalesce(F.col("target") == "DATASTORE", F.lit(False))
    )
    problem = (
        F.when(~F.coalesce(op.isin(*OPERATIONS), F.lit(False)), F.lit("unknown_operation"))
        .when((op == "BUMP") & ~bump_ok, F.lit("missing_parameters"))
        .when((op == "REMOVE") & F.col("description").isNull(), F.lit("missing_parameters"))
        .when((op == "SET_STATUS") & F.col("release_status").isNull(), F.lit("missing_parameters"))
    )
    return distinct_jobs(jobs).select("job_id", "store", problem.isNull().alias("valid"), problem.alias("problem"))


def recover_interrupted_jobs(jobs: DataFrame) -> DataFrame:
    """What to do with each request a stop interrupted, and its new status."""
    op, status = F.col("operation"), F.col("status")
    interrupted = distinct_jobs(jobs).where(~status.isin(*SETTLED))
    worker = op.isin(*WORKER_OPERATIONS)
    action = (
        F.when(worker & (status == "importing"), F.lit("restore_draft"))
        .when(worker, F.lit("discard_working_files"))
        .when(op.isin("SET_STATUS", "DELETE_DRAFT", "REMOVE", "ROLLBACK_REMOVE"), F.lit("requeue"))
        .when(op == "BUMP", F.lit("revert_release"))
        .when(op == "GENERATE_RSA_KEYS", F.lit("discard_keys"))
        .otherwise(F.lit("error"))
    )
    new_status = (
        F.when(worker & (status == "importing"), F.lit("built"))
        .when(worker, F.lit("failed"))
        .when(op.isin("SET_STATUS", "DELETE_DRAFT", "REMOVE", "ROLLBACK_REMOVE"), F.lit("queued"))
        .when(op.isin("BUMP", "GENERATE_RSA_KEYS"), F.lit("failed"))
    )
    return interrupted.select("job_id", "store", "operation", action.alias("action"), new_status.alias("new_status"))


def dispatch_job_queue(jobs: DataFrame, deliveries: DataFrame, paused: bool = False) -> DataFrame:
    """Sort listed requests into worker imports, manager work and immediate failures."""
    listed = distinct_jobs(jobs).where(F.col("status").isin(*(("built",) if paused else ("queued", "built"))))
    has_input = deliveries.select("job_id").distinct().withColumn("has_input", F.lit(True))
    joined = listed.join(has_input, "job_id", "left")
    worker = (F.col("status") == "queued") & F.col("operation").isin(*WORKER_OPERATIONS)
    lane = (
        F.when(worker & F.col("has_input").isNotNull(), F.lit("worker"))
        .when(worker, F.lit("failed_no_input"))
        .otherwise(F.lit("manager"))
    )
    return joined.select("job_id", lane.alias("lane"))
