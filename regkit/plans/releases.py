"""Jobs over the release history, the draft and the released snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regkit.operators import changelog as L
from regkit.operators import queue as Q
from regkit.session import materialize, new_run_dir
from regkit.sources.metadata_json import parse_manifest
from regkit.sources.tables import Catalog

LOG_COLUMNS = ("store", "version", "release_time", "update_type", "name", "operation", "release_status", "description")


def latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status of every dataset: staged draft status, else newest release entry."""
    c = Catalog(spark, tables_dir)
    return L.latest_status(c.release_log, c.draft_changes)


def release_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAJOR, MINOR or PATCH per store from its pending changes."""
    return L.release_type(Catalog(spark, tables_dir).draft_changes)


def split_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: changes to release, changes staying in draft, nothing pending."""
    return L.split_pending(Catalog(spark, tables_dir).draft_changes)


def compare_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each store's approved manifest lists exactly its pending changes."""
    c = Catalog(spark, tables_dir)
    return L.compare_manifest(L.first_bump_jobs(c.jobs), c.draft_changes)


def append_release(
    spark: SparkSession, tables_dir: str, release_time: Column | None = None, out_dir: str | None = None
) -> DataFrame:
    """Next version of each store with pending changes and its log entries.

    The extended log (earlier rows unchanged, new rows added) is written as a new table.
    """
    c = Catalog(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "release-log")
    entries = materialize(L.append_release(c.draft_changes, c.release_log, release_time), f"{out_dir}/new_entries")
    earlier = c.release_log.dropDuplicates(["store", "name", "version"]).select(*LOG_COLUMNS)
    earlier.unionByName(entries.select(*LOG_COLUMNS)).write.mode("errorifexists").parquet(f"{out_dir}/release_log")
    return entries


def apply_release(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each releasable store's next snapshot, written per store and version."""
    c = Catalog(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "snapshots")
    snapshot = L.apply_release(c.draft_changes, c.release_log, c.released_metadata)
    snapshot.write.mode("errorifexists").partitionBy("store", "version").parquet(out_dir)
    schema = "name string, source string, doc string, store string, version string"
    return spark.read.schema(schema).parquet(out_dir).select("store", "name", "version", "source", "doc")


def version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release notes per store and version: its update type and changes by operation."""
    log = L.clean_log(Catalog(spark, tables_dir).release_log)
    counts = [
        F.sum((F.col("operation") == op).cast("int")).alias(op.lower() if op != "PATCH_METADATA" else "patch")
        for op in ("ADD", "CHANGE", "PATCH_METADATA", "REMOVE")
    ]
    return log.groupBy("store", "version").agg(F.max("update_type").alias("update_type"), F.count("*").alias("changes"), *counts).select(
        "store", "version", "update_type", "changes",
        *[F.col(c).cast("int").alias(c) for c in ("add", "change", "patch", "remove")],
    )


def data_pointers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data version and file of each live dataset."""
    return L.data_pointers(Catalog(spark, tables_dir).release_log)


def draft_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog as it would look after the next release."""
    c = Catalog(spark, tables_dir)
    return L.draft_view(c.released_metadata, c.draft_changes)


def snapshot_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live datasets at every released version of every store."""
    return L.snapshot_as_of(Catalog(spark, tables_dir).release_log)


def bump_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next version and data suffix of every logged version for each update type."""
    return L.bump_versions(Catalog(spark, tables_dir).release_log)


def interrupted_bumps(c: Catalog) -> DataFrame:
    return Q.distinct_jobs(c.jobs).where((F.col("operation") == "BUMP") & ~F.col("status").isin(*Q.SETTLED))


def revert_release(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Undo the newest release of each store whose release request was interrupted.

    Writes the log without the reverted versions, the draft with the returned changes and
    their documents, the released documents without those that the release had brought
    (``released_metadata``) and the data pointers of what the log then holds
    (``data_pointers``).  Refused stores keep all four unchanged.
    """
    c = Catalog(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "revert-release")
    reverted = materialize(L.revert_release(interrupted_bumps(c), c.release_log, c.draft_changes), f"{out_dir}/reverted")
    undone = reverted.where(F.col("outcome") == "pending")
    log = c.release_log.dropDuplicates(["store", "name", "version"])
    kept_log = log.join(undone.select("store", F.col("reverted_version").alias("version")).distinct(), ["store", "version"], "left_anti")
    kept_log = materialize(kept_log, f"{out_dir}/release_log")

    released = c.released_metadata.dropDuplicates(["store", "name"])
    returned = undone.join(released.select("store", "name", "doc"), ["store", "name"], "left").select(
        "store", "name", "operation", "release_status", "description", F.lit(None).cast("timestamp").alias("staged_at"), "doc"
    )
    draft = L.clean_draft(c.draft_changes).select("store", "name", "operation", "release_status", "description", "staged_at", "doc")
    draft.unionByName(returned).write.mode("errorifexists").parquet(f"{out_dir}/draft_changes")

    # A store's documents carry its newest version; after the revert that is the newest one left.
    newest = L.clean_log(kept_log).groupBy("store").agg(F.max_by("version", "vkey").alias("left_version"))
    newest = newest.join(undone.select("store").distinct(), "store", "left_semi")
    kept = released.join(undone.select("store", "name"), ["store", "name"], "left_anti").join(newest, "store", "left")
    kept.withColumn("version", F.coalesce("left_version", "version")).drop("left_version").write.mode("errorifexists").parquet(
        f"{out_dir}/released_metadata"
    )
    L.data_pointers(kept_log).write.mode("errorifexists").parquet(f"{out_dir}/data_pointers")
    return reverted.select("store", "name", "operation", "release_status", "reverted_version", "outcome")


def release_decisions(c: Catalog) -> DataFrame:
    """Outcome, reason, version and update type of each store's first queued release request."""
    bumps = L.first_bump_jobs(c.jobs, require_manifest=False)
    params = Q.validate_job_parameters(bumps).select("job_id", "valid")
    parsed_bumps = bumps.join(params.where("valid"), "job_id", "left_semi")
    matches = L.compare_manifest(parsed_bumps, c.draft_changes).select("store", "matches")
    pending = L.split_pending(c.draft_changes).select("store", "nothing_pending")
    missing = L.stores_missing_documents(c.draft_changes).withColumn("missing_doc", F.lit(True))
    versions = L.next_versions(c.draft_changes, c.release_log)
    joined = (
        bumps.select("store", "job_id", "bump_manifest")
        .join(params, "job_id", "left")
        .join(matches, "store", "left")
        .join(pending, "store", "left")
        .join(missing, "store", "left")
        .join(versions, "store", "left")
    )
    reason = (
        F.when(~F.col("valid"), F.lit("parameters"))
        .when(~F.coalesce(F.col("matches"), F.lit(False)), F.lit("manifest"))
        .when(F.coalesce(F.col("nothing_pending"), F.lit(True)), F.lit("nothing_pending"))
        .when(F.col("missing_doc").isNotNull(), F.lit("document"))
    )
    released = reason.isNull()
    return joined.select(
        "store",
        "job_id",
        F.when(released, "released").otherwise("failed").alias("outcome"),
        reason.alias("reason"),
        F.when(released, F.col("version")).alias("new_version"),
        F.when(released, F.col("update_type")).alias("update_type"),
        parse_manifest(F.col("bump_manifest"))["releaseTime"].alias("manifest_time"),
    )


def release_datastore(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every store whose queued release manifest matches its pending changes.

    Writes to a new folder: the extended log (``release_log``), the new snapshots
    (``snapshots/store=/version=``), the data pointer maps of non-PATCH releases
    (``data_pointers/store=/version=``), the rebased draft (``draft_changes``) and its
    view (``draft_view``).  Failed stores keep their log, snapshot and draft.
    """
    c = Catalog(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "release")
    decisions = materialize(release_decisions(c), f"{out_dir}/decisions")
    released = decisions.where(F.col("outcome") == "released")
    stores = released.select("store")
    draft = L.clean_draft(c.draft_changes)
    releasing_draft = draft.join(stores, "store", "left_semi")

    clock = released.join(
        releasing_draft.groupBy("store").agg(F.max(F.unix_timestamp("staged_at")).alias("staged_time")), "store", "left"
    ).select("store", F.coalesce(F.col("manifest_time"), F.col("staged_time")).alias("release_time"))
    entries = materialize(L.append_release(releasing_draft, c.release_log, clock), f"{out_dir}/new_entries")
    log = c.release_log.dropDuplicates(["store", "name", "version"]).select(*LOG_COLUMNS).unionByName(entries.select(*LOG_COLUMNS))
    log = materialize(log, f"{out_dir}/release_log")

    snapshot = L.apply_release(releasing_draft, c.release_log, c.released_metadata)
    snapshot.write.mode("errorifexists").partitionBy("store", "version").parquet(f"{out_dir}/snapshots")
    snapshot_schema = "name string, source string, doc string, store string, version string"

    data_releases = released.where(F.col("update_type") != "PATCH").select("store", F.col("new_version").alias("version"))
    pointers = L.data_pointers(log.join(data_releases.select("store"), "store", "left_semi")).join(data_releases, "store")
    pointers.write.mode("errorifexists").partitionBy("store", "version").parquet(f"{out_dir}/data_pointers")

    rebased = draft.join(
        releasing_draft.where(F.col("release_status").isin(*L.PENDING)).select("store", "name"), ["store", "name"], "left_anti"
    )
    rebased = materialize(rebased.select("store", "name", "operation", "release_status", "description", "staged_at", "doc"), f"{out_dir}/draft_changes")
    new_snapshot = spark.read.schema(snapshot_schema).parquet(f"{out_dir}/snapshots").select("store", "name", "doc")
    others = c.released_metadata.dropDuplicates(["store", "name"]).join(stores, "store", "left_anti").select("store", "name", "doc")
    L.draft_view(new_snapshot.unionByName(others), rebased).write.mode("errorifexists").parquet(f"{out_dir}/draft_view")
    return decisions.select("store", "job_id", "outcome", "reason", "new_version", "update_type")


# Reference SQL (DuckDB, tables registered as views under their names).

ORDERED_LOG_SQL = """
SELECT DISTINCT store, name, version, operation, release_status,
       CAST(split_part(version, '.', 1) AS BIGINT) * 1000000000000
       + CAST(split_part(version, '.', 2) AS BIGINT) * 1000000
       + CAST(split_part(version, '.', 3) AS BIGINT) AS k
FROM release_log
"""

VERSION_CHANGES_SQL = """
WITH l AS (SELECT DISTINCT store, version, name, update_type, operation FROM release_log)
SELECT store, version, max(update_type) AS update_type, count(*) AS changes,
       CAST(count(*) FILTER (WHERE operation = 'ADD') AS INTEGER) AS add,
       CAST(count(*) FILTER (WHERE operation = 'CHANGE') AS INTEGER) AS change,
       CAST(count(*) FILTER (WHERE operation = 'PATCH_METADATA') AS INTEGER) AS patch,
       CAST(count(*) FILTER (WHERE operation = 'REMOVE') AS INTEGER) AS remove
FROM l GROUP BY store, version
"""

CURRENT_STATUS_SQL = f"""
WITH l AS ({ORDERED_LOG_SQL}),
     r AS (SELECT store, name, arg_max(release_status, k) AS status, arg_max(operation, k) AS operation
           FROM l GROUP BY store, name),
     d AS (SELECT DISTINCT store, name, release_status, operation FROM draft_changes)
SELECT coalesce(d.store, r.store) AS store, coalesce(d.name, r.name) AS name,
       CASE WHEN d.name IS NOT NULL THEN d.release_status ELSE r.status END AS status,
       CASE WHEN d.name IS NOT NULL THEN d.operation ELSE r.operation END AS operation,
       CASE WHEN d.name IS NOT NULL THEN 'draft' ELSE 'release' END AS source
FROM r FULL OUTER JOIN d ON r.store = d.store AND r.name = d.name
"""

RELEASE_TYPES_SQL = """
WITH d AS (SELECT DISTINCT store, name, operation, release_status FROM draft_changes),
     r AS (SELECT store, max(CASE WHEN release_status IS DISTINCT FROM 'DRAFT' THEN
                                  CASE WHEN operation IN ('CHANGE', 'REMOVE') THEN 3 WHEN operation = 'ADD' THEN 2
                                       WHEN operation = 'PATCH_METADATA' THEN 1 END END) AS m
           FROM d GROUP BY store)
SELECT store, CASE m WHEN 3 THEN 'MAJOR' WHEN 2 THEN 'MINOR' WHEN 1 THEN 'PATCH' END AS update_type FROM r
"""

PENDING_SPLIT_SQL = """
WITH d AS (SELECT DISTINCT store, name, release_status FROM draft_changes)
SELECT store,
       CAST(count(*) FILTER (WHERE release_status IN ('PENDING_RELEASE', 'PENDING_DELETE')) AS INTEGER) AS pending,
       CAST(count(*) FILTER (WHERE release_status = 'DRAFT') AS INTEGER) AS staying,
       count(*) FILTER (WHERE release_status IN ('PENDING_RELEASE', 'PENDING_DELETE')) = 0 AS nothing_pending
FROM d GROUP BY store
"""

DATA_VERSIONS_SQL = f"""
WITH l AS ({ORDERED_LOG_SQL}),
     g AS (SELECT store, name, arg_max(release_status, k) AS status,
                  arg_max(version, k) FILTER (WHERE operation IN ('ADD', 'CHANGE')) AS data_at
           FROM l GROUP BY store, name)
SELECT store, name,
       split_part(data_at, '.', 1) || '_' || split_part(data_at, '.', 2) AS data_version,
       name || '__' || split_part(data_at, '.', 1) || '_' || split_part(data_at, '.', 2) || '.parquet' AS file
FROM g WHERE status = 'RELEASED'
"""

NEXT_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT store, version,
                  CAST(split_part(version, '.', 1) AS INTEGER) AS a,
                  CAST(split_part(version, '.', 2) AS INTEGER) AS b,
                  CAST(split_part(version, '.', 3) AS INTEGER) AS c
           FROM release_log),
     t AS (SELECT * FROM v, (VALUES ('MAJOR'), ('MINOR'), ('PATCH')) AS u(update_type)),
     n AS (SELECT store, version, update_type,
                  CASE update_type WHEN 'MAJOR' THEN a + 1 ELSE a END AS a2,
                  CASE update_type WHEN 'MAJOR' THEN 0 WHEN 'MINOR' THEN b + 1 ELSE b END AS b2,
                  CASE update_type WHEN 'PATCH' THEN c + 1 ELSE 0 END AS c2
           FROM t)
SELECT store, version, update_type, a2 || '.' || b2 || '.' || c2 || '.0' AS next_version, a2 || '_' || b2 AS data_version
FROM n
"""

CATALOG_AS_OF_SQL = f"""
WITH l AS ({ORDERED_LOG_SQL}),
     v AS (SELECT DISTINCT store, version, k FROM l),
     m AS (SELECT v.store, v.version, l.name, l.operation, l.version AS since_version, l.release_status,
                  row_number() OVER (PARTITION BY v.store, v.version, l.name ORDER BY l.k DESC) AS rn
           FROM v JOIN l ON l.store = v.store AND l.k <= v.k)
SELECT store, version, name, operation AS last_operation, since_version
FROM m WHERE rn = 1 AND release_status = 'RELEASED'
"""

DRAFT_OVERLAY_SQL = """
WITH d AS (SELECT DISTINCT ON (store, name) * FROM draft_changes),
     r AS (SELECT DISTINCT ON (store, name) store, name, doc FROM released_metadata)
SELECT r.store, r.name, 'released' AS source, r.doc FROM r
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.store = r.store AND d.name = r.name
                  AND d.operation IN ('REMOVE', 'ADD', 'CHANGE', 'PATCH_METADATA'))
UNION ALL
SELECT store, name, CASE WHEN doc IS NULL THEN 'missing' ELSE 'draft' END, doc FROM d
WHERE operation IN ('ADD', 'CHANGE', 'PATCH_METADATA')
"""

MANIFEST_MATCH_SQL = """
WITH b AS (SELECT DISTINCT ON (job_id) * FROM jobs
           WHERE operation = 'BUMP' AND status = 'queued' AND coalesce(json_valid(bump_manifest), false)
             AND json_type(CASE WHEN json_valid(bump_manifest) THEN bump_manifest END) = 'OBJECT'),
     f AS (SELECT store, job_id FROM (SELECT *, row_number() OVER (PARTITION BY store ORDER BY created_at, job_id) AS rn FROM b) WHERE rn = 1),
     m AS (SELECT f.store, u.name, u.description, u.operation, u.releaseStatus AS s
           FROM f JOIN b USING (job_id),
                unnest(json_transform(b.bump_manifest -> '$.dataStructureUpdates',
                       '[{"name": "VARCHAR", "description": "VARCHAR", "operation": "VARCHAR", "releaseStatus": "VARCHAR"}]')) AS t(u)
           WHERE u.releaseStatus IS DISTINCT FROM 'DRAFT'),
     p AS (SELECT d.store, d.name, d.description, d.operation, d.release_status AS s
           FROM (SELECT DISTINCT ON (store, name) * FROM draft_changes) d JOIN f USING (store)
           WHERE d.release_status IS DISTINCT FROM 'DRAFT'),
     mc AS (SELECT store, name, description, operation, s, count(*) AS n FROM m GROUP BY ALL),
     pc AS (SELECT store, name, description, operation, s, count(*) AS n FROM p GROUP BY ALL),
     diff AS (SELECT coalesce(mc.store, pc.store) AS store FROM mc FULL OUTER JOIN pc
              ON mc.store = pc.store AND mc.name IS NOT DISTINCT FROM pc.name AND mc.description IS NOT DISTINCT FROM pc.description
                 AND mc.operation IS NOT DISTINCT FROM pc.operation AND mc.s IS NOT DISTINCT FROM pc.s
              WHERE coalesce(mc.n, 0) <> coalesce(pc.n, 0))
SELECT f.store, f.job_id, f.store NOT IN (SELECT store FROM diff) AS matches,
       CAST((SELECT count(*) FROM m WHERE m.store = f.store) AS INTEGER) AS manifest_rows,
       CAST((SELECT count(*) FROM p WHERE p.store = f.store) AS INTEGER) AS pending_rows
FROM f
"""
