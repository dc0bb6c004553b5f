"""Jobs that plan and apply pseudonymization, and write publishable datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regkit.functions.dates import utc_month
from regkit.operators import pseudonyms as P
from regkit.operators import repairs
from regkit.operators import rows as R
from regkit.operators.deliveries import YEARLY_PARTITIONED, join_deliveries, join_facts, usable_profile
from regkit.plans.deliveries import LINE_FIELDS_SQL, gate
from regkit.session import drop_run_dir, materialize, new_run_dir, publish_dir
from regkit.sources import datasets as W
from regkit.sources.delivery_lines import well_formed_lines
from regkit.sources.tables import Catalog


def _plan(c: Catalog) -> DataFrame:
    return P.plan_pseudonymization(c.deliveries, c.unit_types)


def plan_pseudonymization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether pseudonymization runs for each delivery, and in which identifier domains."""
    return _plan(Catalog(spark, tables_dir))


def _identifiers(c: Catalog) -> DataFrame:
    return P.delivery_identifiers(c.lines, _plan(c))


def distinct_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct identifiers per domain that the deliveries ask to pseudonymize."""
    return P.distinct_identifiers(_identifiers(Catalog(spark, tables_dir)))


def _unmapped(c: Catalog) -> DataFrame:
    return P.unmapped_identifiers(_identifiers(c), c.pseudonyms)


def unmapped_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery and column, the identifiers without a known pseudonym."""
    return _unmapped(Catalog(spark, tables_dir)).select("job_id", "column", "id_type", "identifier")


def pseudonym_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery, column and identifier domain: how many distinct identifiers the map knows.

    ``identifiers`` counts distinct identifiers to pseudonymize, ``known`` those with a
    row in the map, ``share_known`` their ratio; it sizes the keyed-hash work before an
    import runs.  The map is joined on ``(id_type, identifier)`` after deduplication.
    """
    c = Catalog(spark, tables_dir)
    ids = _identifiers(c)
    known = c.pseudonyms.select("id_type", "identifier").distinct().withColumn("in_map", F.lit(1))
    flagged = ids.join(known, ["id_type", "identifier"], "left")
    grouped = flagged.groupBy("job_id", "column", "id_type").agg(
        F.count("*").alias("identifiers"), F.count("in_map").alias("known")
    )
    return grouped.select("job_id", "column", "id_type", "identifiers", "known", (F.col("known") / F.col("identifiers")).alias("share_known"))


def pseudonym_map_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers with several pseudonyms and pseudonyms shared by several identifiers."""
    return P.pseudonym_map_conflicts(Catalog(spark, tables_dir).pseudonyms)


def keyed(c: Catalog, key: str = P.DEFAULT_KEY, fail_on_collision: bool = False) -> DataFrame:
    # Which deliveries ask for an identifier makes no difference here, so each meets the map once.
    rows = well_formed_lines(c.lines).select("job_id", "unit_id", "value")
    asked = P.distinct_identifiers(P.identifier_columns(rows, _plan(c)))
    return P.resolve_pseudonyms_keyed(P.unmapped_identifiers(asked, c.pseudonyms), c.pseudonyms, key, fail_on_collision)


def resolve_pseudonyms_keyed(spark: SparkSession, tables_dir: str, key: str = P.DEFAULT_KEY) -> DataFrame:
    """Keyed-hash pseudonyms for identifiers the map lacks; the job fails on a collision."""
    return keyed(Catalog(spark, tables_dir), key, fail_on_collision=True)


def grow_pseudonym_map(spark: SparkSession, tables_dir: str, map_dir: str | None = None) -> DataFrame:
    """Pseudonyms added by successive import runs, one per month of delivery, to one lasting map.

    The map is the ``pseudonyms`` table and one part per run below ``map_dir``.  A run keys its
    new identifiers with its own key (``key-YYYY-MM``); those of earlier runs keep their
    pseudonym.  A part appears whole; on a collision the run fails and adds nothing.
    """
    c = Catalog(spark, tables_dir)
    map_dir = map_dir or new_run_dir(spark, "pseudonym-map")
    months = c.deliveries.select("job_id", utc_month(F.col("received_at")).alias("run"))
    asked = join_deliveries(_identifiers(c), months).groupBy("id_type", "identifier").agg(F.min("run").alias("run"))
    work = new_run_dir(spark, "pseudonym-runs")
    new = materialize(P.unmapped_identifiers(asked, c.pseudonyms), f"{work}/new")
    schema = "id_type string, identifier string, pseudonym bigint"
    parts = spark.createDataFrame([], schema)
    # One round per calendar month.
    for (run,) in new.select("run").distinct().orderBy("run").collect():
        known = c.pseudonyms.select("pseudonym").union(parts.select("pseudonym"))
        added = P.resolve_pseudonyms_keyed(new.where(F.col("run") == run), known, f"key-{run}", fail_on_collision=True)
        # The flag is written too, as a column that nobody reads would not be checked.
        added.write.parquet(f"{work}/{run}")
        publish_dir(spark, f"{work}/{run}", f"{map_dir}/run={run}")
        parts = spark.read.schema(f"{schema}, run string").parquet(map_dir)
    drop_run_dir(spark, work)
    return parts.select("id_type", "identifier", "pseudonym", "run" if "run" in parts.columns else F.lit(None).cast("string").alias("run"))


def pseudonym_map_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per identifier domain and month: identifiers in the lasting map so far, and new pseudonyms.

    Months without new pseudonyms are listed too, up to the map's last one.
    """
    first = Catalog(spark, tables_dir).pseudonyms.select("id_type", "identifier", "pseudonym", utc_month(F.col("assigned_at")).alias("month"))
    added = grow_pseudonym_map(spark, tables_dir).select("id_type", "identifier", "pseudonym", F.col("run").cast("string").alias("month"))
    return P.map_growth(first.unionByName(added))


def pseudonymize_unit_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed line of a pseudonymized delivery with its known pseudonyms."""
    c = Catalog(spark, tables_dir)
    plan = _plan(c).where(F.col("id_type").isNotNull() | F.col("measure_id_type").isNotNull())
    single = P.map_summary(c.pseudonyms).where(F.col("pseudonym").isNotNull())
    out = P.pseudonymize_columns(well_formed_lines(c.lines), plan, single, "inner")
    return out.select("job_id", "line_no", "unit_pseudonym", "value_pseudonym")


def resolved(c: Catalog, jobs: DataFrame, key: str = P.DEFAULT_KEY, work: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean observations of ``jobs``, their identifier mapping, and jobs that cannot resolve.

    Each identifier gets its single known pseudonym or, when unknown, its non-colliding
    keyed pseudonym.  Returns ``(observations, mapping, unresolved_jobs)``; ``mapping``
    has ``id_type, identifier, pseudonym, ok, known``.  All are written as tables below ``work``,
    which hold clear identifiers: later plans start from them instead of repeating the checks
    and the map lookups, and the caller removes them.
    """
    work = work or new_run_dir(c.spark, "resolution")
    jobs = materialize(jobs.select("job_id").distinct(), f"{work}/jobs")
    plan = _plan(c)
    obs = R.normalize_observations(join_deliveries(c.lines, jobs), usable_profile(c.deliveries), deduplicated=True)
    obs = materialize(obs, f"{work}/observations")
    ids = P.identifier_columns(obs, plan).select("job_id", "id_type", "identifier").distinct()
    needed = ids.select("id_type", "identifier").distinct()
    known = P.map_summary(c.pseudonyms.join(needed, ["id_type", "identifier"], "left_semi"))
    mapping = materialize(P.resolved_map(known, keyed(c, key)), f"{work}/mapping")
    unresolved = ids.join(mapping, ["id_type", "identifier"], "left").where(~F.coalesce(F.col("ok"), F.lit(False))).select("job_id").distinct()
    return obs, mapping, materialize(unresolved, f"{work}/unresolved")


def publishable(c: Catalog, key: str = P.DEFAULT_KEY, jobs: DataFrame | None = None, map_part: str | None = None) -> DataFrame:
    """Clean observations of accepted deliveries (only those among ``jobs``, if given) whose identifiers all resolve.

    A delivery with an identifier that has several known pseudonyms or a colliding new
    one contributes nothing.  Adds ``id_type``, ``measure_id_type``, ``unit_pseudonym``
    and ``value_pseudonym``.  The rows come from a written table that holds no clear text of
    pseudonymized columns; the work tables that do are removed before this returns, also on failure.

    With ``map_part``, a new folder, the new pseudonyms of these rows are written there as a part of
    the map, and a collision among them fails the job before any row is written.
    """
    work = new_run_dir(c.spark, "publishable")
    try:
        c.stage_lines(f"{work}/lines")
        accepted = gate(c).where("accepted").select("job_id")
        if jobs is not None:
            accepted = accepted.join(jobs, "job_id", "left_semi")
        jobs = materialize(accepted.distinct(), f"{work}/jobs")
        obs, mapping, unresolved = resolved(c, jobs, key, f"{work}/resolution")
        good = join_deliveries(obs, jobs.join(unresolved, "job_id", "left_anti"))
        if map_part:
            _write_map_part(c, good, mapping, map_part)
        rows = P.pseudonymize_columns(good, _plan(c), mapping.where("ok").select("id_type", "identifier", "pseudonym"))
        return materialize(W.without_clear_text(rows), f"{new_run_dir(c.spark, 'pseudonymized')}/rows")
    finally:
        drop_run_dir(c.spark, work)


def _write_map_part(c: Catalog, rows: DataFrame, mapping: DataFrame, path: str) -> None:
    """Write the pseudonyms in ``mapping`` that were not known before and that ``rows`` use.

    Deliveries with a collision are not among ``rows``, so all unknown identifiers are looked at.
    """
    new = mapping.where(~F.col("known"))
    if not new.where(~F.col("ok")).isEmpty():
        raise ValueError("keyed pseudonym collides with another pseudonym")
    used = P.identifier_columns(rows, _plan(c)).select("id_type", "identifier").distinct()
    new.join(used, ["id_type", "identifier"], "left_semi").select("id_type", "identifier", "pseudonym").write.parquet(path)


def pseudonymize_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishable content of every accepted delivery, identifiers replaced by pseudonyms."""
    out = publishable(Catalog(spark, tables_dir))
    return out.select(
        "job_id",
        "line_no",
        "unit_id",
        "unit_pseudonym",
        "value",
        "value_pseudonym",
        "start_epoch_days",
        "stop_epoch_days",
        "start_year",
    )


YEARLY_SCHEMA = T.StructType(
    [
        T.StructField("unit_id", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("start_epoch_days", T.ShortType()),
        T.StructField("stop_epoch_days", T.ShortType()),
        T.StructField("job_id", T.LongType()),
        T.StructField("start_year", T.StringType()),
    ]
)


def write_year_partitions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean STATUS and ACCUMULATED observations in start-year folders per delivery.

    Layout: ``<out>/job_id=<id>/start_year=<YYYY>/part-*.parquet`` holding unit_id, value
    and both 16-bit day columns.  The rows per year are counted from what was written.
    """
    c = Catalog(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "year-partitions")
    obs = R.normalize_observations(c.lines, usable_profile(c.deliveries), deduplicated=True).where(
        F.col("temporality").isin(*YEARLY_PARTITIONED)
    )
    files = R.conform_schema(obs.select("job_id", *W.OBSERVATION_FILE_COLUMNS, "start_year"))
    W.write_partitioned(files, out_dir, keys=("job_id",))
    written = W.scan_dataset(spark, out_dir, YEARLY_SCHEMA, ["job_id", "start_year"])
    return written.groupBy("job_id", "start_year").agg(F.count("*").alias("rows"))


def repair_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known identifiers that each unmapped one may have been meant to be, for senders to check."""
    c = Catalog(spark, tables_dir)
    return repairs.suggest_repairs(P.distinct_identifiers(_unmapped(c)), P.distinct_identifiers(c.pseudonyms))


def _published_domains(c: Catalog) -> DataFrame:
    """Per released dataset: the identifier domains of its unit ids and of its values, null without one."""
    key_type = {"unit_type": "$.identifierVariables[0].keyType.name", "measure_unit_type": "$.measureVariable.keyType.name"}
    docs = c.released_metadata.dropDuplicates(["store", "name"])
    datasets = docs.select("store", "name", *[F.get_json_object("doc", path).alias(name) for name, path in key_type.items()])
    unit = c.unit_types.select("unit_type", "id_type")
    measure = c.unit_types.select(F.col("unit_type").alias("measure_unit_type"), F.col("id_type").alias("measure_id_type"))
    return datasets.join(unit, "unit_type", "left").join(measure, "measure_unit_type", "left").select("store", "name", "id_type", "measure_id_type")


def renew_pseudonyms(spark: SparkSession, tables_dir: str, key: str = "key-2027", out_dir: str | None = None, map_dir: str | None = None) -> DataFrame:
    """The published data of all released datasets with pseudonyms under a new ``key``.

    Units stay linkable across datasets, as each identifier has one new pseudonym per domain, while the
    old pseudonyms become useless.  A data version with a pseudonym that the map lacks is left out whole.

    ``out_dir`` then holds ``data`` and ``not_renewed`` (the data versions left out, and how many of their
    rows have an unknown pseudonym); both appear at once, or not at all.  ``map_dir`` holds the map with
    the new pseudonyms, and with clear identifiers, so it lies apart.  It is in place before the data.
    A collision among the new pseudonyms fails the job before anything appears.
    """
    c = Catalog(spark, tables_dir)
    out_dir, map_dir = out_dir or new_run_dir(spark, "renewed-data"), map_dir or new_run_dir(spark, "renewed-map")
    version = ["store", "name", "data_version"]
    observation = ["unit_id", "value", "start_epoch_days", "stop_epoch_days"]
    work = new_run_dir(spark, "renewal")
    try:
        # The flag is written too, as a column that nobody reads would not be checked.
        renewed = materialize(P.renewed_pseudonyms(c.pseudonyms, key), f"{work}/map").drop("collision")
        rows = join_facts(c.published_data.select(*version, *observation), _published_domains(c), ["store", "name"])
        rows = materialize(P.replace_pseudonyms(rows, c.pseudonyms, renewed), f"{work}/rows")
        left_out = rows.where("unknown").groupBy(*version).agg(F.count("*").alias("rows"))
        left_out = materialize(left_out, f"{work}/renewed/not_renewed")
        kept = join_facts(rows, left_out, version, "left_anti").select(*version, *observation)
        kept.write.parquet(f"{work}/renewed/data")
        publish_dir(spark, f"{work}/map", map_dir)
        publish_dir(spark, f"{work}/renewed", out_dir)
    finally:
        drop_run_dir(spark, work)
    return spark.read.schema(kept.schema).parquet(f"{out_dir}/data")


# Reference SQL (DuckDB, tables registered as views under their names).

MAP_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT id_type, identifier, pseudonym FROM pseudonyms)
SELECT 'identifier' AS kind, id_type, identifier, CAST(NULL AS BIGINT) AS pseudonym, count(*) AS n
FROM p GROUP BY id_type, identifier HAVING count(*) >= 2
UNION ALL
SELECT 'pseudonym', NULL, NULL, pseudonym, count(*)
FROM p GROUP BY pseudonym HAVING count(*) >= 2
"""

PSEUDONYM_PLAN_SQL = """
WITH d AS (SELECT job_id,
                  CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN doc ->> '$.identifierVariables[0].unitType' END AS ut,
                  CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN doc ->> '$.measureVariables[0].unitType' END AS mut,
                  json_valid(doc) AND json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT' AS parsed
           FROM deliveries)
SELECT d.job_id, d.ut AS unit_type, a.id_type, d.mut AS measure_unit_type, b.id_type AS measure_id_type,
       a.unit_type IS NOT NULL AS registered,
       coalesce(a.requires_pseudonymization, false) OR coalesce(b.requires_pseudonymization, false) AS needs_step
FROM d LEFT JOIN unit_types a ON a.unit_type = d.ut LEFT JOIN unit_types b ON b.unit_type = d.mut
WHERE d.parsed
"""

LINE_IDENTIFIERS_SQL = f"""
WITH p AS ({PSEUDONYM_PLAN_SQL}), f AS (SELECT * FROM ({LINE_FIELDS_SQL}) WHERE NOT malformed)
SELECT f.job_id, 'unit_id' AS "column", p.id_type, f.unit_id AS identifier
FROM f JOIN p USING (job_id) WHERE p.id_type IS NOT NULL AND f.unit_id IS NOT NULL
UNION ALL
SELECT f.job_id, 'value', p.measure_id_type, f.value
FROM f JOIN p USING (job_id) WHERE p.measure_id_type IS NOT NULL AND f.value IS NOT NULL
"""

IDENTIFIERS_TO_PSEUDONYMIZE_SQL = f"""
SELECT DISTINCT id_type, identifier FROM ({LINE_IDENTIFIERS_SQL})
"""

IDENTIFIERS_WITHOUT_PSEUDONYM_SQL = f"""
SELECT DISTINCT job_id, "column", id_type, identifier FROM ({LINE_IDENTIFIERS_SQL}) i
WHERE NOT EXISTS (SELECT 1 FROM pseudonyms m WHERE m.id_type = i.id_type AND m.identifier = i.identifier)
"""

KNOWN_PSEUDONYMS_PER_LINE_SQL = f"""
WITH p AS ({PSEUDONYM_PLAN_SQL}),
     f AS (SELECT * FROM ({LINE_FIELDS_SQL}) WHERE NOT malformed),
     m AS (SELECT id_type, identifier, min(pseudonym) AS pseudonym
           FROM (SELECT DISTINCT id_type, identifier, pseudonym FROM pseudonyms)
           GROUP BY id_type, identifier HAVING count(*) = 1)
SELECT f.job_id, f.line_no, mu.pseudonym AS unit_pseudonym, mv.pseudonym AS value_pseudonym
FROM f JOIN p USING (job_id)
LEFT JOIN m mu ON mu.id_type = p.id_type AND mu.identifier = f.unit_id
LEFT JOIN m mv ON mv.id_type = p.measure_id_type AND mv.identifier = f.value
WHERE p.id_type IS NOT NULL OR p.measure_id_type IS NOT NULL
"""
