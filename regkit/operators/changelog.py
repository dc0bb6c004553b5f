"""Change logs, drafts and versioned snapshots of datastore catalogs.

Tables (any number of stores and datasets at once):

* ``log``    release history: ``store, version, release_time, update_type, name,
  operation, release_status, description``; one row per dataset change per version.
* ``draft``  staged changes, at most one per ``(store, name)``: ``operation,
  release_status`` (DRAFT, PENDING_RELEASE, PENDING_DELETE), ``description``, ``doc``.
* ``released`` the latest snapshot: one stored document per live dataset.

Versions compare part by part as integers.  Requests against one dataset are applied
in ``created_at``, then ``job_id`` order; since an accepted request changes the
dataset's status, each such sequence is expressed with windows over
``(store, target)`` instead of a loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regkit.functions.versions import FIRST_VERSION, bump_key, format_version, version_key
from regkit.sources.metadata_json import parse_manifest

PENDING = ("PENDING_RELEASE", "PENDING_DELETE")
DATA_OPERATIONS = ("ADD", "CHANGE")
UPSERT_OPERATIONS = ("ADD", "CHANGE", "PATCH_METADATA")


def clean_log(log: DataFrame) -> DataFrame:
    """One row per ``(store, name, version)`` with an orderable ``vkey``."""
    return log.dropDuplicates(["store", "name", "version"]).withColumn("vkey", version_key(F.col("version")))


def clean_draft(draft: DataFrame) -> DataFrame:
    """One row per ``(store, name)``."""
    return draft.dropDuplicates(["store", "name"])


def request_order(keys: tuple[str, ...] = ("store", "target")) -> Window:
    return Window.partitionBy(*keys).orderBy("created_at", "job_id")


def _order_key() -> Column:
    return F.struct("created_at", "job_id")


def latest_status(log: DataFrame, draft: DataFrame) -> DataFrame:
    """Current status per dataset: its draft entry, else its newest release entry."""
    released = clean_log(log).groupBy("store", "name").agg(
        F.max_by(F.struct("release_status", "operation"), "vkey").alias("r")
    )
    staged = clean_draft(draft).select(
        "store", "name", F.col("release_status").alias("d_status"), F.col("operation").alias("d_operation")
    )
    joined = released.join(staged, ["store", "name"], "full")
    in_draft = F.col("d_status").isNotNull() | F.col("d_operation").isNotNull()
    return joined.select(
        "store",
        "name",
        F.when(in_draft, F.col("d_status")).otherwise(F.col("r.release_status")).alias("status"),
        F.when(in_draft, F.col("d_operation")).otherwise(F.col("r.operation")).alias("operation"),
        F.when(in_draft, F.lit("draft")).otherwise(F.lit("release")).alias("source"),
    )


def release_type(draft: DataFrame) -> DataFrame:
    """MAJOR, MINOR or PATCH per store from its non-DRAFT staged changes."""
    d = clean_draft(draft)
    pending = ~F.col("release_status").eqNullSafe(F.lit("DRAFT"))
    op = F.col("operation")
    rank = F.when(pending & op.isin("CHANGE", "REMOVE"), 3).when(pending & (op == "ADD"), 2).when(
        pending & (op == "PATCH_METADATA"), 1
    )
    grouped = d.groupBy("store").agg(F.max(rank).alias("r"))
    return grouped.select(
        "store",
        F.when(F.col("r") == 3, "MAJOR").when(F.col("r") == 2, "MINOR").when(F.col("r") == 1, "PATCH").alias("update_type"),
    )


def split_pending(draft: DataFrame) -> DataFrame:
    """Per store: changes to release, changes that stay in draft, and whether nothing is pending."""
    d = clean_draft(draft)
    grouped = d.groupBy("store").agg(
        F.sum(F.col("release_status").isin(*PENDING).cast("int")).alias("pending"),
        F.sum((F.col("release_status") == "DRAFT").cast("int")).alias("staying"),
    )
    return grouped.select(
        "store",
        F.coalesce(F.col("pending"), F.lit(0)).cast("int").alias("pending"),
        F.coalesce(F.col("staying"), F.lit(0)).cast("int").alias("staying"),
        (F.coalesce(F.col("pending"), F.lit(0)) == 0).alias("nothing_pending"),
    )


def first_bump_jobs(jobs: DataFrame, require_manifest: bool = True) -> DataFrame:
    """Each store's first queued BUMP job (by ``created_at``, then ``job_id``)."""
    bumps = jobs.dropDuplicates(["job_id"]).where((F.col("operation") == "BUMP") & (F.col("status") == "queued"))
    if require_manifest:
        bumps = bumps.where(parse_manifest(F.col("bump_manifest")).isNotNull())
    ranked = bumps.withColumn("_rank", F.row_number().over(request_order(("store",))))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def _change_key(name: Column, description: Column, operation: Column, status: Column) -> Column:
    return F.to_json(F.struct(name.alias("n"), description.alias("d"), operation.alias("o"), status.alias("s")))


def compare_manifest(bumps: DataFrame, draft: DataFrame) -> DataFrame:
    """Whether each store's approved manifest lists exactly its pending changes (as multisets)."""
    manifest = bumps.select("store", "job_id", F.explode(parse_manifest(F.col("bump_manifest"))["dataStructureUpdates"]).alias("u"))
    manifest_rows = manifest.where(~F.col("u.releaseStatus").eqNullSafe(F.lit("DRAFT"))).select(
        "store",
        _change_key(F.col("u.name"), F.col("u.description"), F.col("u.operation"), F.col("u.releaseStatus")).alias("k"),
    )
    pending_rows = (
        clean_draft(draft)
        .join(bumps.select("store"), "store", "left_semi")
        .where(~F.col("release_status").eqNullSafe(F.lit("DRAFT")))
        .select("store", _change_key(F.col("name"), F.col("description"), F.col("operation"), F.col("release_status")).alias("k"))
    )
    m = manifest_rows.groupBy("store", "k").agg(F.count("*").alias("m"))
    p = pending_rows.groupBy("store", "k").agg(F.count("*").alias("p"))
    per_key = m.join(p, ["store", "k"], "full").groupBy("store").agg(
        F.sum(F.coalesce("m", F.lit(0))).alias("manifest_rows"),
        F.sum(F.coalesce("p", F.lit(0))).alias("pending_rows"),
        F.max((F.coalesce("m", F.lit(0)) != F.coalesce("p", F.lit(0))).cast("int")).alias("mismatch"),
    )
    return bumps.select("store", "job_id").join(per_key, "store", "left").select(
        "store",
        "job_id",
        (F.coalesce(F.col("mismatch"), F.lit(0)) == 0).alias("matches"),
        F.coalesce(F.col("manifest_rows"), F.lit(0)).cast("int").alias("manifest_rows"),
        F.coalesce(F.col("pending_rows"), F.lit(0)).cast("int").alias("pending_rows"),
    )


def next_versions(draft: DataFrame, log: DataFrame) -> DataFrame:
    """``store, update_type, version`` of each store with pending changes.

    A store without log rows starts at 1.0.0.0 with MAJOR; otherwise its highest version
    is bumped by the release type of its pending changes.
    """
    d = clean_draft(draft)
    stores = d.where(F.col("release_status").isin(*PENDING)).select("store").distinct()
    latest = clean_log(log).groupBy("store").agg(F.max("vkey").alias("latest"))
    joined = stores.join(release_type(d), "store", "left").join(latest, "store", "left")
    first = F.col("latest").isNull()
    update_type = F.when(first, F.lit("MAJOR")).otherwise(F.col("update_type"))
    version = F.when(first, F.lit(FIRST_VERSION)).otherwise(format_version(bump_key(F.col("latest"), update_type)))
    return joined.select("store", update_type.alias("update_type"), version.alias("version"))


def append_release(draft: DataFrame, log: DataFrame, release_time: Column | DataFrame | None = None) -> DataFrame:
    """New log entries: one per pending change, at the store's next version.

    ``release_time`` (epoch seconds) is a column for all stores or a ``store,
    release_time`` table; it defaults to the store's latest staging time.
    """
    d = clean_draft(draft)
    pending = d.where(F.col("release_status").isin(*PENDING))
    if release_time is None:
        clock = d.groupBy("store").agg(F.max(F.unix_timestamp("staged_at")).alias("release_time"))
    elif isinstance(release_time, DataFrame):
        clock = release_time.select("store", "release_time")
    else:
        clock = pending.select("store").distinct().withColumn("release_time", release_time.cast("bigint"))
    return (
        pending.join(next_versions(d, log), "store")
        .join(clock, "store")
        .select(
            "store",
            "version",
            F.col("release_time").cast("bigint"),
            "update_type",
            "name",
            "operation",
            F.when(F.col("operation") == "REMOVE", "DELETED").otherwise("RELEASED").alias("release_status"),
            "description",
        )
    )


def stores_missing_documents(draft: DataFrame) -> DataFrame:
    """Stores with a pending non-removal whose staged document is missing."""
    d = clean_draft(draft)
    return (
        d.where(F.col("release_status").isin(*PENDING) & (F.col("operation") != "REMOVE") & F.col("doc").isNull())
        .select("store")
        .distinct()
    )


def apply_release(draft: DataFrame, log: DataFrame, released: DataFrame) -> DataFrame:
    """Next snapshot of each releasable store: removed datasets dropped, others upserted."""
    d = clean_draft(draft)
    versions = next_versions(d, log).join(stores_missing_documents(d), "store", "left_anti").select("store", "version")
    pending = d.where(F.col("release_status").isin(*PENDING)).join(versions.select("store"), "store", "left_semi")
    kept = (
        released.dropDuplicates(["store", "name"])
        .join(versions.select("store"), "store", "left_semi")
        .join(pending.select("store", "name"), ["store", "name"], "left_anti")
        .select("store", "name", F.lit("released").alias("source"), "doc")
    )
    upserted = pending.where(F.col("operation").isin(*UPSERT_OPERATIONS)).select(
        "store", "name", F.lit("draft").alias("source"), "doc"
    )
    return kept.unionByName(upserted).join(versions, "store").select("store", "name", "version", "source", "doc")


def data_pointers(log: DataFrame) -> DataFrame:
    """Data version ``M_m`` and file of each live dataset: its last ADD or CHANGE."""
    l = clean_log(log)
    grouped = l.groupBy("store", "name").agg(
        F.max_by("release_status", "vkey").alias("status"),
        F.max(F.when(F.col("operation").isin(*DATA_OPERATIONS), F.col("vkey"))).alias("data_key"),
    )
    data_version = F.concat_ws("_", F.col("data_key.major"), F.col("data_key.minor"))
    live = grouped.where(F.col("status") == "RELEASED").withColumn(
        "data_version", F.when(F.col("data_key").isNotNull(), data_version)
    )
    return live.select(
        "store", "name", "data_version", F.concat(F.col("name"), F.lit("__"), F.col("data_version"), F.lit(".parquet")).alias("file")
    )


def draft_view(released: DataFrame, draft: DataFrame) -> DataFrame:
    """The latest snapshot overlaid with every staged change (DRAFT rows included)."""
    d = clean_draft(draft)
    removed = d.where(F.col("operation") == "REMOVE").select("store", "name")
    staged = d.where(F.col("operation").isin(*UPSERT_OPERATIONS)).select(
        "store",
        "name",
        F.when(F.col("doc").isNull(), F.lit("missing")).otherwise(F.lit("draft")).alias("source"),
        "doc",
    )
    kept = (
        released.dropDuplicates(["store", "name"])
        .join(removed, ["store", "name"], "left_anti")
        .join(staged.select("store", "name"), ["store", "name"], "left_anti")
        .select("store", "name", F.lit("released").alias("source"), "doc")
    )
    return kept.unionByName(staged)


def snapshot_as_of(log: DataFrame) -> DataFrame:
    """Live datasets at every version of every store, with the change that made them so.

    Each log row holds from its version until the dataset's next log row; the run of
    version numbers it covers is generated and joined on ``(store, version index)``, so
    the work is proportional to the output rather than to versions times datasets.
    """
    l = clean_log(log)
    versions = l.select("store", "version", "vkey").dropDuplicates(["store", "vkey"])
    indexed = versions.withColumn("idx", F.row_number().over(Window.partitionBy("store").orderBy("vkey")) - 1)
    last = indexed.groupBy("store").agg(F.max("idx").alias("last_idx"))
    rows = l.join(indexed.select("store", "vkey", "idx"), ["store", "vkey"])
    by_name = Window.partitionBy("store", "name").orderBy("idx")
    spans = (
        rows.withColumn("next_idx", F.lead("idx").over(by_name))
        .join(last, "store")
        .where(F.col("release_status") == "RELEASED")
        .select(
            "store",
            "name",
            F.col("operation").alias("last_operation"),
            F.col("version").alias("since_version"),
            F.explode(F.sequence("idx", F.coalesce(F.col("next_idx") - 1, F.col("last_idx")))).alias("idx"),
        )
    )
    return spans.join(indexed.select("store", "idx", "version"), ["store", "idx"]).select(
        "store", "version", "name", "last_operation", "since_version"
    )


def bump_versions(log: DataFrame) -> DataFrame:
    """Next version and data-file suffix of every logged version, for each update type."""
    versions = log.select("store", "version").distinct()
    expanded = versions.select("store", "version", F.explode(F.array(*[F.lit(t) for t in ("MAJOR", "MINOR", "PATCH")])).alias("update_type"))
    nxt = format_version(bump_key(version_key(F.col("version")), F.col("update_type")))
    key = bump_key(version_key(F.col("version")), F.col("update_type"))
    return expanded.select(
        "store",
        "version",
        "update_type",
        nxt.alias("next_version"),
        F.concat_ws("_", key["major"], key["minor"]).alias("data_version"),
    )


def queued_requests(jobs: DataFrame, operations: tuple[str, ...], statuses: tuple[str, ...] = ("queued",)) -> DataFrame:
    """Distinct requests with one of ``operations`` and ``statuses``."""
    return jobs.dropDuplicates(["job_id"]).where(F.col("operation").isin(*operations) & F.col("status").isin(*statuses))


def _with_status(requests: DataFrame, status: DataFrame, draft: DataFrame) -> DataFrame:
    staged_remove = clean_draft(draft).where(F.col("operation") == "REMOVE").select(
        "store", F.col("name").alias("target"), F.lit(True).alias("staged_remove")
    )
    current = status.select("store", F.col("name").alias("target"), F.col("status").alias("status0"))
    return (
        requests.join(current, ["store", "target"], "left")
        .join(staged_remove, ["store", "target"], "left")
        .withColumn("staged_remove", F.coalesce(F.col("staged_remove"), F.lit(False)))
    )


def first_winner(df: DataFrame, admissible: Column) -> DataFrame:
    """Mark the first admissible request per ``(store, target)``: ``is_winner``, ``after_winner``, ``winner_op``."""
    whole = Window.partitionBy("store", "target")
    winner = F.min(F.when(admissible, _order_key())).over(whole)
    marked = df.withColumn("_winner", winner)
    return (
        marked.withColumn("is_winner", F.coalesce(_order_key() == F.col("_winner"), F.lit(False)))
        .withColumn("after_winner", F.coalesce(_order_key() > F.col("_winner"), F.lit(False)))
        .withColumn("winner_op", F.first(F.when(F.col("is_winner"), F.col("operation")), ignorenulls=True).over(whole))
        .drop("_winner")
    )


def admit_changes(requests: DataFrame, status: DataFrame, draft: DataFrame, delivered: DataFrame, merged: DataFrame) -> DataFrame:
    """Decide accepted, noop or rejected for import, patch and removal requests.

    ``requests`` are distinct jobs; ``status`` is :func:`latest_status`; ``delivered`` lists the
    ``job_id`` of requests with a delivery, ``merged`` that of patches with a merged document.
    An import or patch without its delivery or document has nothing to stage and is rejected.
    Only the first admissible request per dataset can be accepted, since acceptance stages it.
    """
    base = _with_status(requests, status, draft)
    for jobs, flag in ((delivered, "is_delivered"), (merged, "is_merged")):
        base = base.join(jobs.select("job_id").distinct().withColumn(flag, F.lit(True)), "job_id", "left")
    s0, op = F.col("status0"), F.col("operation")
    is_delivered = F.col("is_delivered").isNotNull()
    admissible = (
        ((op == "ADD") & (s0.isNull() | (s0 == "DELETED")) & is_delivered)
        | ((op == "CHANGE") & (s0 == "RELEASED") & is_delivered)
        | ((op == "PATCH_METADATA") & (s0 == "RELEASED") & is_delivered & F.col("is_merged").isNotNull())
        | ((op == "REMOVE") & (s0 == "RELEASED") & F.col("description").isNotNull())
    )
    marked = first_winner(base, F.coalesce(admissible, F.lit(False)))
    after = F.col("after_winner")
    status_before = F.when(after, F.when(F.col("winner_op") == "REMOVE", "PENDING_DELETE").otherwise("DRAFT")).otherwise(s0)
    staged_remove = F.col("staged_remove") | (after & (F.col("winner_op") == "REMOVE"))
    decision = (
        F.when(F.col("is_winner"), F.lit("accepted"))
        .when((op == "REMOVE") & staged_remove, F.lit("noop"))
        .otherwise(F.lit("rejected"))
    )
    return marked.select("job_id", "store", "target", "operation", "description", decision.alias("decision"), status_before.alias("status_before"))


def stage_changes(draft: DataFrame, admitted: DataFrame) -> DataFrame:
    """The new draft: existing rows (``kept``) plus accepted requests (``staged``)."""
    kept = clean_draft(draft).select(
        "store", "name", "operation", "release_status", "description", "staged_at", "doc", F.lit("kept").alias("source")
    )
    staged = admitted.where(F.col("decision") == "accepted").select(
        "store",
        F.col("target").alias("name"),
        "operation",
        F.when(F.col("operation") == "REMOVE", "PENDING_DELETE").otherwise("DRAFT").alias("release_status"),
        "description",
        F.col("created_at").alias("staged_at"),
        F.col("doc"),
        F.lit("staged").alias("source"),
    )
    return kept.unionByName(staged)


def set_release_status(requests: DataFrame, draft: DataFrame) -> DataFrame:
    """Apply SET_STATUS requests in order; each sees the status the earlier ones left.

    A legal request sets the status and a noop leaves it equal, so the status a request
    meets is the wanted status of the last earlier legal request, or the staged one.
    """
    staged = clean_draft(draft).select(
        "store", F.col("name").alias("target"), F.col("operation").alias("staged_operation"), F.col("release_status").alias("status0")
    )
    base = requests.join(staged, ["store", "target"], "left")
    wanted, op = F.col("release_status"), F.col("staged_operation")
    exists = op.isNotNull()
    legal = exists & (
        (wanted.isin("PENDING_RELEASE", "DRAFT") & (op != "REMOVE")) | ((wanted == "PENDING_DELETE") & (op == "REMOVE"))
    )
    earlier = request_order().rowsBetween(Window.unboundedPreceding, -1)
    current = F.coalesce(F.last(F.when(F.coalesce(legal, F.lit(False)), wanted), ignorenulls=True).over(earlier), F.col("status0"))
    with_current = base.withColumn("current", current).withColumn("legal", F.coalesce(legal, F.lit(False)))
    outcome = (
        F.when(wanted.isNull() | ~exists, F.lit("rejected"))
        .when(wanted == F.col("current"), F.lit("noop"))
        .when(F.col("legal"), F.lit("applied"))
        .otherwise(F.lit("rejected"))
    )
    out = with_current.withColumn("outcome", outcome)
    new_status = F.when(~exists, F.lit(None)).when(F.col("outcome") == "applied", wanted).otherwise(F.col("current"))
    return out.select("job_id", "store", "target", "outcome", new_status.cast("string").alias("new_status"), "created_at")


def applied_statuses(draft: DataFrame, results: DataFrame) -> DataFrame:
    """The draft after :func:`set_release_status`: each row takes its last request's status."""
    last = results.where(F.col("new_status").isNotNull()).groupBy("store", "target").agg(
        F.max_by("new_status", F.struct("created_at", "job_id")).alias("new_status")
    )
    d = clean_draft(draft)
    joined = d.join(last.withColumnRenamed("target", "name"), ["store", "name"], "left")
    return joined.withColumn("release_status", F.coalesce(F.col("new_status"), F.col("release_status"))).drop("new_status")


def discard_drafts(requests: DataFrame, draft: DataFrame) -> DataFrame:
    """DELETE_DRAFT and ROLLBACK_REMOVE: the first matching request withdraws the staged change."""
    staged = clean_draft(draft).select("store", F.col("name").alias("target"), F.col("operation").alias("staged_operation"))
    base = requests.join(staged, ["store", "target"], "left")
    op, staged_op = F.col("operation"), F.col("staged_operation")
    matches = ((op == "DELETE_DRAFT") & (staged_op != "REMOVE")) | ((op == "ROLLBACK_REMOVE") & (staged_op == "REMOVE"))
    marked = first_winner(base, F.coalesce(matches, F.lit(False)))
    return marked.select(
        "job_id",
        "store",
        "target",
        F.when(F.col("is_winner"), "withdrawn").otherwise("rejected").alias("outcome"),
        F.when(F.col("is_winner"), staged_op).alias("withdrawn_operation"),
    )


def stage_removal(requests: DataFrame, status: DataFrame, draft: DataFrame) -> DataFrame:
    """REMOVE requests: stage the removal of a released dataset; repeating it is a noop."""
    base = _with_status(requests, status, draft)
    has_description = F.col("description").isNotNull()
    admissible = has_description & (F.col("status0") == "RELEASED") & ~F.col("staged_remove")
    marked = first_winner(base, F.coalesce(admissible, F.lit(False)))
    outcome = (
        F.when(~has_description, F.lit("rejected"))
        .when(F.col("staged_remove") | F.col("after_winner"), F.lit("noop"))
        .when(F.col("is_winner"), F.lit("staged"))
        .otherwise(F.lit("rejected"))
    )
    out = marked.withColumn("outcome", outcome)
    return out.select(
        "job_id",
        "store",
        "target",
        "description",
        "outcome",
        F.when(F.col("outcome") != "rejected", F.lit("PENDING_DELETE")).alias("new_status"),
    )


def revert_release(bump_jobs: DataFrame, log: DataFrame, draft: DataFrame) -> DataFrame:
    """Take each store's newest release out of the log and return its changes as pending.

    ``bump_jobs`` are the interrupted release requests.  A store is refused when one of
    the reverted datasets has been staged again.
    """
    stores = bump_jobs.select("store").distinct()
    l = clean_log(log).join(stores, "store", "left_semi")
    newest = l.groupBy("store").agg(F.max("vkey").alias("vkey"))
    rows = l.join(newest, ["store", "vkey"])
    staged = clean_draft(draft).select("store", "name", F.lit(True).alias("restaged"))
    flagged = rows.join(staged, ["store", "name"], "left").withColumn(
        "refused", F.max(F.coalesce(F.col("restaged"), F.lit(False))).over(Window.partitionBy("store"))
    )
    return flagged.select(
        "store",
        "name",
        "operation",
        F.when(F.col("release_status") == "DELETED", "PENDING_DELETE").otherwise("PENDING_RELEASE").alias("release_status"),
        F.col("version").alias("reverted_version"),
        F.when(F.col("refused"), "refused").otherwise("pending").alias("outcome"),
        "description",
    )
