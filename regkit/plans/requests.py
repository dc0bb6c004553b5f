"""Jobs that apply queued requests to the draft, and queue bookkeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regkit.operators import changelog as L
from regkit.operators import queue as Q
from regkit.operators.replay import DRAFT_REQUESTS, released_catalog, replay_requests
from regkit.plans.patches import merged
from regkit.plans.releases import LOG_COLUMNS, revert_release
from regkit.session import materialize, new_run_dir
from regkit.sources.tables import Catalog

DRAFT_COLUMNS = ("store", "name", "operation", "release_status", "description", "staged_at", "doc")


def _status(c: Catalog) -> DataFrame:
    return L.latest_status(c.release_log, c.draft_changes)


def admitted(c: Catalog) -> DataFrame:
    requests = L.queued_requests(c.jobs, ("ADD", "CHANGE", "PATCH_METADATA", "REMOVE"), ("queued", "built"))
    return L.admit_changes(requests, _status(c), c.draft_changes, c.deliveries, merged(c))


def admit_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted, noop or rejected for every import, patch and removal request."""
    return admitted(Catalog(spark, tables_dir)).select("job_id", "decision", "status_before")


def staged_documents(c: Catalog) -> DataFrame:
    """``job_id, doc`` (stored JSON) an accepted request stages: transformed or merged."""
    from regkit.plans.documents import stored_documents
    from regkit.sources.metadata_json import to_metadata_json

    imports = c.deliveries.where(F.col("operation").isin("ADD", "CHANGE")).select("job_id")
    built = stored_documents(c).join(imports, "job_id", "left_semi").select("job_id", to_metadata_json(F.col("doc")).alias("doc"))
    patched = merged(c).select("job_id", to_metadata_json(F.col("doc")).alias("doc"))
    return built.unionByName(patched)


def stage_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The new draft with every accepted request, written with the staged documents."""
    c = Catalog(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "stage-changes")
    created = L.queued_requests(c.jobs, ("ADD", "CHANGE", "PATCH_METADATA", "REMOVE"), ("queued", "built")).select("job_id", "created_at")
    decisions = admitted(c).join(created, "job_id").join(staged_documents(c), "job_id", "left")
    draft = L.stage_changes(c.draft_changes, decisions)
    written = materialize(draft, f"{out_dir}/draft_changes")
    return written.select("store", "name", "operation", "release_status", "description", "source")


def set_release_status(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply queued SET_STATUS requests; the draft with the applied statuses is written."""
    c = Catalog(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "set-status")
    results = materialize(L.set_release_status(L.queued_requests(c.jobs, ("SET_STATUS",)), c.draft_changes), f"{out_dir}/results")
    L.applied_statuses(c.draft_changes, results).select(*DRAFT_COLUMNS).write.mode("errorifexists").parquet(f"{out_dir}/draft_changes")
    return results.select("job_id", "outcome", "new_status")


def discard_drafts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Withdraw staged changes for DELETE_DRAFT and ROLLBACK_REMOVE requests.

    Writes the draft without the withdrawn rows and the draft view without their
    staged documents.
    """
    c = Catalog(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "discard-drafts")
    requests = L.queued_requests(c.jobs, ("DELETE_DRAFT", "ROLLBACK_REMOVE"))
    results = materialize(L.discard_drafts(requests, c.draft_changes), f"{out_dir}/results")
    withdrawn = results.where(F.col("outcome") == "withdrawn").select("store", F.col("target").alias("name"))
    draft = L.clean_draft(c.draft_changes).join(withdrawn, ["store", "name"], "left_anti").select(*DRAFT_COLUMNS)
    draft = materialize(draft, f"{out_dir}/draft_changes")
    L.draft_view(c.released_metadata, draft).write.mode("errorifexists").parquet(f"{out_dir}/draft_view")
    return results.select("job_id", "outcome", "withdrawn_operation")


def stage_removal(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage queued REMOVE requests as PENDING_DELETE; a repeated removal is a noop."""
    c = Catalog(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "stage-removal")
    requests = L.queued_requests(c.jobs, ("REMOVE",))
    results = materialize(L.stage_removal(requests, _status(c), c.draft_changes), f"{out_dir}/results")
    added = results.where(F.col("outcome") == "staged").select(
        "store",
        F.col("target").alias("name"),
        F.lit("REMOVE").alias("operation"),
        F.lit("PENDING_DELETE").alias("release_status"),
        "description",
        F.lit(None).cast("timestamp").alias("staged_at"),
        F.lit(None).cast("string").alias("doc"),
    )
    L.clean_draft(c.draft_changes).select(*DRAFT_COLUMNS).unionByName(added).write.mode("errorifexists").parquet(
        f"{out_dir}/draft_changes"
    )
    return results.select("job_id", "outcome", "new_status")


def validate_job_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every listed request has the parameters its operation needs."""
    return Q.validate_job_parameters(Catalog(spark, tables_dir).jobs).select("job_id", "valid", "problem")


def recover_interrupted_jobs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Action and new status of every request a stop interrupted, with the actions done.

    Writes to a new folder: what undoing interrupted releases leaves (see
    :func:`regkit.plans.releases.revert_release`), the draft without what interrupted imports had
    staged and its view (``restored_draft``, ``draft_view``), and the requests with their new
    statuses (``jobs``).
    """
    c = Catalog(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "recover")
    actions = materialize(Q.recover_interrupted_jobs(c.jobs), f"{out_dir}/actions")
    revert_release(spark, tables_dir, out_dir)
    requests = Q.distinct_jobs(c.jobs)
    half_staged = (
        requests.join(actions.where(F.col("action") == "restore_draft").select("job_id"), "job_id", "left_semi")
        .select("store", F.col("target").alias("name"), "operation", "created_at")
        .alias("r")
    )
    draft = spark.read.parquet(f"{out_dir}/draft_changes").alias("d")
    # The draft holds a dataset once, so the row of an interrupted import is the one staged since its request.
    staged_since = (
        (F.col("d.store") == F.col("r.store"))
        & (F.col("d.name") == F.col("r.name"))
        & (F.col("d.operation") == F.col("r.operation"))
        & (F.col("d.staged_at") >= F.col("r.created_at"))
    )
    restored = materialize(draft.join(half_staged, staged_since, "left_anti").select(*DRAFT_COLUMNS), f"{out_dir}/restored_draft")
    L.draft_view(spark.read.parquet(f"{out_dir}/released_metadata"), restored).write.mode("errorifexists").parquet(f"{out_dir}/draft_view")
    recorded = requests.join(actions.select("job_id", "new_status"), "job_id", "left").withColumn("status", F.coalesce("new_status", "status"))
    recorded.drop("new_status").write.mode("errorifexists").parquet(f"{out_dir}/jobs")
    return actions.select("job_id", "operation", "action", "new_status")


def dispatch_job_queue(spark: SparkSession, tables_dir: str, paused: bool = False) -> DataFrame:
    """One poll of the queue: worker imports, manager work and immediate failures."""
    c = Catalog(spark, tables_dir)
    return Q.dispatch_job_queue(c.jobs, c.deliveries, paused)


def apply_request_queue(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Work off one poll of the queue: each request meets its store as earlier ones left it.

    The queued requests of a store (status changes, removals, withdrawals and releases) go first, then its
    finished imports and patches, each in ``created_at``, then ``job_id`` order.  A request that is not
    allowed fails and changes nothing.

    Writes the state after the last request to a new folder: ``draft_changes``, ``release_log``,
    ``released_metadata`` and ``data_pointers``, and ``jobs`` with each outcome as the new status.
    """
    c = Catalog(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "request-queue")
    steps = materialize(replay_requests(L.queued_requests(c.jobs, DRAFT_REQUESTS), c.release_log, c.draft_changes), f"{out_dir}/steps")
    entries = steps.where("kind = 'release'").withColumn("release_time", F.col("seconds"))
    log = c.release_log.dropDuplicates(["store", "name", "version"]).select(*LOG_COLUMNS).unionByName(entries.select(*LOG_COLUMNS))
    log = materialize(log, f"{out_dir}/release_log")
    L.data_pointers(log).write.parquet(f"{out_dir}/data_pointers")
    released = materialize(released_catalog(c.released_metadata, c.draft_changes, entries), f"{out_dir}/released_metadata")

    # Only removals are staged anew so far; all other changes still have the document they came with.
    staged = L.clean_draft(c.draft_changes).select("store", "name", "operation", "staged_at", "doc")
    draft = steps.where("kind = 'draft'").join(staged, ["store", "name", "operation"], "left")
    draft = draft.withColumn("staged_at", F.coalesce("staged_at", F.timestamp_seconds("seconds"))).select(*DRAFT_COLUMNS)
    draft = materialize(draft, f"{out_dir}/draft_before_imports")

    built = L.queued_requests(c.jobs, L.UPSERT_OPERATIONS, ("built",))
    # Documents are derived only for finished imports.
    deliveries = materialize(c.deliveries.join(built.select("job_id"), "job_id", "left_semi"), f"{out_dir}/built_deliveries")
    c.use_tables(release_log=log, released_metadata=released, draft_changes=draft, deliveries=deliveries)
    decisions = L.admit_changes(built, _status(c), draft, c.deliveries, merged(c))
    decisions = materialize(decisions.join(built.select("job_id", "created_at"), "job_id"), f"{out_dir}/imports")
    accepted = decisions.where("decision = 'accepted'").join(staged_documents(c), "job_id", "left")
    L.stage_changes(draft, accepted).select(*DRAFT_COLUMNS).write.parquet(f"{out_dir}/draft_changes")

    newest = L.clean_log(log).groupBy("store").agg(F.max_by("version", "vkey").alias("version"))
    is_accepted = F.col("decision") == "accepted"
    imported = decisions.join(newest, "store", "left").select(
        "job_id",
        F.when(is_accepted, "completed").otherwise("failed").alias("outcome"),
        F.when(is_accepted, "DRAFT").otherwise(F.col("status_before")).alias("status"),
        "version",
    )
    outcomes = steps.where("kind = 'request'").select("job_id", "outcome", F.col("release_status").alias("status"), "version")
    outcomes = materialize(outcomes.unionByName(imported), f"{out_dir}/outcomes")
    recorded = Q.distinct_jobs(c.jobs).join(outcomes.select("job_id", "outcome"), "job_id", "left")
    recorded.withColumn("status", F.coalesce("outcome", "status")).drop("outcome").write.parquet(f"{out_dir}/jobs")
    return outcomes


# Reference SQL (DuckDB, tables registered as views under their names).

REQUEST_PARAMETER_CHECK_SQL = """
WITH j AS (SELECT DISTINCT ON (job_id) * FROM jobs),
     p AS (SELECT job_id,
                  CASE WHEN operation IS NULL OR operation NOT IN ('ADD', 'CHANGE', 'PATCH_METADATA', 'REMOVE',
                           'SET_STATUS', 'DELETE_DRAFT', 'ROLLBACK_REMOVE', 'BUMP', 'DELETE_ARCHIVE',
                           'GENERATE_RSA_KEYS') THEN 'unknown_operation'
                       WHEN operation = 'BUMP' AND NOT (coalesce(json_valid(bump_manifest), false)
                            AND coalesce(json_type(CASE WHEN json_valid(bump_manifest) THEN bump_manifest END) = 'OBJECT', false)
                            AND description IS NOT NULL AND bump_from_version IS NOT NULL
                            AND bump_to_version IS NOT NULL AND coalesce(target = 'DATASTORE', false))
                            THEN 'missing_parameters'
                       WHEN operation = 'REMOVE' AND description IS NULL THEN 'missing_parameters'
                       WHEN operation = 'SET_STATUS' AND release_status IS NULL THEN 'missing_parameters'
                  END AS problem
           FROM j)
SELECT job_id, problem IS NULL AS valid, problem FROM p
"""

INTERRUPTED_REQUESTS_SQL = """
WITH j AS (SELECT DISTINCT ON (job_id) * FROM jobs WHERE status NOT IN ('queued', 'built', 'completed', 'failed'))
SELECT job_id, operation,
       CASE WHEN operation IN ('ADD', 'CHANGE', 'PATCH_METADATA') AND status = 'importing' THEN 'restore_draft'
            WHEN operation IN ('ADD', 'CHANGE', 'PATCH_METADATA') THEN 'discard_working_files'
            WHEN operation IN ('SET_STATUS', 'DELETE_DRAFT', 'REMOVE', 'ROLLBACK_REMOVE') THEN 'requeue'
            WHEN operation = 'BUMP' THEN 'revert_release'
            WHEN operation = 'GENERATE_RSA_KEYS' THEN 'discard_keys'
            ELSE 'error' END AS action,
       CASE WHEN operation IN ('ADD', 'CHANGE', 'PATCH_METADATA') AND status = 'importing' THEN 'built'
            WHEN operation IN ('ADD', 'CHANGE', 'PATCH_METADATA') THEN 'failed'
            WHEN operation IN ('SET_STATUS', 'DELETE_DRAFT', 'REMOVE', 'ROLLBACK_REMOVE') THEN 'queued'
            WHEN operation IN ('BUMP', 'GENERATE_RSA_KEYS') THEN 'failed' END AS new_status
FROM j
"""

QUEUE_LANES_SQL = """
WITH j AS (SELECT DISTINCT ON (job_id) * FROM jobs WHERE status IN ('queued', 'built'))
SELECT job_id,
       CASE WHEN status = 'queued' AND operation IN ('ADD', 'CHANGE', 'PATCH_METADATA') THEN
                 CASE WHEN job_id IN (SELECT job_id FROM deliveries) THEN 'worker' ELSE 'failed_no_input' END
            ELSE 'manager' END AS lane
FROM j
"""

REMOVAL_OUTCOMES_SQL = """
WITH j AS (SELECT DISTINCT ON (job_id) * FROM jobs WHERE operation = 'REMOVE' AND status = 'queued'),
     l AS (SELECT DISTINCT store, name, version, release_status,
                  CAST(split_part(version, '.', 1) AS BIGINT) * 1000000000000
                  + CAST(split_part(version, '.', 2) AS BIGINT) * 1000000 + CAST(split_part(version, '.', 3) AS BIGINT) AS k
           FROM release_log),
     r AS (SELECT store, name, arg_max(release_status, k) AS status FROM l GROUP BY store, name),
     d AS (SELECT DISTINCT store, name, release_status, operation FROM draft_changes),
     b AS (SELECT j.job_id, j.store, j.target, j.description, j.created_at,
                  CASE WHEN d.name IS NOT NULL THEN d.release_status ELSE r.status END AS s0,
                  coalesce(d.operation = 'REMOVE', false) AS staged0
           FROM j LEFT JOIN d ON d.store = j.store AND d.name = j.target
                  LEFT JOIN r ON r.store = j.store AND r.name = j.target),
     o AS (SELECT *, row_number() OVER (PARTITION BY store, target ORDER BY created_at, job_id) AS rn FROM b),
     w AS (SELECT *, min(CASE WHEN description IS NOT NULL AND s0 = 'RELEASED' AND NOT staged0 THEN rn END)
                       OVER (PARTITION BY store, target) AS win FROM o),
     x AS (SELECT job_id,
                  CASE WHEN description IS NULL THEN 'rejected'
                       WHEN staged0 OR rn > win THEN 'noop'
                       WHEN rn = win THEN 'staged'
                       ELSE 'rejected' END AS outcome
           FROM w)
SELECT job_id, outcome, CASE WHEN outcome <> 'rejected' THEN 'PENDING_DELETE' END AS new_status FROM x
"""

WITHDRAWALS_SQL = """
WITH j AS (SELECT DISTINCT ON (job_id) * FROM jobs WHERE operation IN ('DELETE_DRAFT', 'ROLLBACK_REMOVE') AND status = 'queued'),
     d AS (SELECT DISTINCT store, name, operation FROM draft_changes),
     b AS (SELECT j.job_id, j.store, j.target, j.created_at, d.operation AS staged,
                  (j.operation = 'DELETE_DRAFT' AND d.operation <> 'REMOVE') OR (j.operation = 'ROLLBACK_REMOVE' AND d.operation = 'REMOVE')
                      AS matches
           FROM j LEFT JOIN d ON d.store = j.store AND d.name = j.target),
     o AS (SELECT *, row_number() OVER (PARTITION BY store, target ORDER BY created_at, job_id) AS rn FROM b),
     w AS (SELECT *, min(CASE WHEN coalesce(matches, false) THEN rn END) OVER (PARTITION BY store, target) AS win FROM o)
SELECT job_id, CASE WHEN rn = win THEN 'withdrawn' ELSE 'rejected' END AS outcome,
       CASE WHEN rn = win THEN staged END AS withdrawn_operation
FROM w
"""

STATUS_REQUESTS_SQL = """
WITH j AS (SELECT DISTINCT ON (job_id) * FROM jobs WHERE operation = 'SET_STATUS' AND status = 'queued'),
     d AS (SELECT DISTINCT store, name, operation, release_status FROM draft_changes),
     b AS (SELECT j.job_id, j.store, j.target, j.created_at, j.release_status AS wanted, d.operation AS op, d.release_status AS s0,
                  d.name IS NOT NULL AND coalesce((j.release_status IN ('PENDING_RELEASE', 'DRAFT') AND d.operation <> 'REMOVE')
                                                  OR (j.release_status = 'PENDING_DELETE' AND d.operation = 'REMOVE'), false) AS legal
           FROM j LEFT JOIN d ON d.store = j.store AND d.name = j.target),
     c AS (SELECT *, coalesce(last_value(CASE WHEN legal THEN wanted END IGNORE NULLS) OVER (
                      PARTITION BY store, target ORDER BY created_at, job_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), s0) AS cur
           FROM b),
     x AS (SELECT *, CASE WHEN wanted IS NULL OR op IS NULL THEN 'rejected'
                          WHEN wanted = cur THEN 'noop'
                          WHEN legal THEN 'applied'
                          ELSE 'rejected' END AS outcome
           FROM c)
SELECT job_id, outcome,
       CASE WHEN op IS NULL THEN NULL WHEN outcome = 'applied' THEN wanted ELSE cur END AS new_status
FROM x
"""
