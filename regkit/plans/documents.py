"""Jobs that derive, check and write stored metadata documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regkit.operators import metadata as M
from regkit.operators import periods as P
from regkit.operators import profile as A
from regkit.operators import rows as R
from regkit.operators import validate as V
from regkit.operators.deliveries import parsed_deliveries, usable_profile
from regkit.session import materialize, new_run_dir
from regkit.sources.metadata_json import metadata_to_json as round_trip
from regkit.sources.metadata_json import parse_stored_doc, to_metadata_json
from regkit.sources.tables import Catalog


def represented(c: Catalog, with_data: bool = True) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Parsed deliveries, data coverage, status days and represented variables.

    Metadata-only imports (``with_data=False``) carry no lines, so they get no
    coverage and no status dates, and the line table is not read at all.
    """
    parsed = parsed_deliveries(c.deliveries)
    if with_data:
        obs = R.normalize_observations(c.lines, usable_profile(c.deliveries), deduplicated=True)
        days = materialize(A.day_profile(obs), f"{new_run_dir(c.spark, 'day-profile')}/profile")
        coverage = days.select("job_id", "coverage_start", "coverage_latest")
    else:
        spark = c.spark
        coverage = spark.createDataFrame([], "job_id bigint, coverage_start int, coverage_latest int")
        days = spark.createDataFrame([], "job_id bigint, coverage_start int, coverage_latest int, days array<int>")
    codes = P.code_lists(parsed)
    periods = P.segment_validity(codes)
    enumerated = P.append_sentinels(P.codes_per_period(codes, periods), P.sentinel_lists(parsed))
    return parsed, coverage, days, M.represented_variables(parsed, coverage, enumerated)


def stored_documents(c: Catalog, with_data: bool = True) -> DataFrame:
    """``job_id, store, name, doc`` for every parsed delivery (written once per catalog)."""

    def build() -> DataFrame:
        parsed, coverage, days, rv = represented(c, with_data)
        return M.stored_documents(parsed, c.unit_types, coverage, days, rv)

    return c.memo("stored-documents" if with_data else "stored-documents-no-data", build)


def represented_variables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measure's represented variables of every delivered document."""
    rv = represented(Catalog(spark, tables_dir))[3]
    return rv.select(
        "job_id",
        "period_start",
        "period_stop",
        "description",
        "domain_description",
        "unit_of_measure",
        F.array_join("codes", ",").alias("codes"),
        F.array_join("missing_values", ",").alias("missing_values"),
    )


def transform_variables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored measure variable of every delivered document."""
    c = Catalog(spark, tables_dir)
    return M.transform_variables(parsed_deliveries(c.deliveries), c.unit_types).drop("key_description")


def transformable(c: Catalog) -> DataFrame:
    """Job ids of usable deliveries whose document has no fault."""
    usable = usable_profile(c.deliveries).select("job_id")
    return usable.join(V.check_metadata(c.deliveries, c.unit_types).select("job_id"), "job_id", "left_anti")


def transform_metadata(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the stored document of every faultless delivery.

    Documents are written to a new Parquet folder (``store``, ``name``, ``job_id`` and the JSON
    text ``doc``); the returned summary is read back from what was written.
    """
    c = Catalog(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "stored-metadata")
    docs = stored_documents(c).join(transformable(c), "job_id", "left_semi")
    docs.select("job_id", "store", "name", to_metadata_json(F.col("doc")).alias("doc")).write.mode("errorifexists").parquet(
        out_dir
    )
    written = spark.read.parquet(out_dir).select("job_id", "name", parse_stored_doc(F.col("doc")).alias("doc"))
    return M.document_summary(written)


def select_time_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First Start and first Stop attribute of each released document."""
    released = Catalog(spark, tables_dir).released_metadata.dropDuplicates(["store", "name"])
    docs = released.select("store", "name", parse_stored_doc(F.col("doc")).alias("doc"))
    return M.select_time_attributes(docs).drop("kept_attributes")


def successor_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets reachable through successor links, with the fewest steps."""
    released = Catalog(spark, tables_dir).released_metadata.dropDuplicates(["store", "name"])
    docs = released.select("store", "name", parse_stored_doc(F.col("doc")).alias("doc"))
    return M.successor_chains(spark, docs)


def metadata_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Released documents parsed into the typed stored form and written back as JSON."""
    released = Catalog(spark, tables_dir).released_metadata.dropDuplicates(["store", "name"])
    return round_trip(released)


# Reference SQL (DuckDB, tables registered as views under their names).

TIME_ATTRIBUTES_SQL = """
WITH r AS (SELECT DISTINCT ON (store, name) store, name,
                  json_transform(doc, '{"attributeVariables": [{"variableRole": "VARCHAR", "name": "VARCHAR"}]}').attributeVariables AS a
           FROM released_metadata)
SELECT store, name,
       list_filter(a, lambda x: x.variableRole = 'Start')[1].name AS start_attribute,
       list_filter(a, lambda x: x.variableRole = 'Stop')[1].name AS stop_attribute,
       CAST(coalesce(len(a), 0) - (len(list_filter(a, lambda x: x.variableRole = 'Start')) > 0)::INTEGER
            - (len(list_filter(a, lambda x: x.variableRole = 'Stop')) > 0)::INTEGER AS INTEGER) AS dropped
FROM r
"""

# A shortest path never has more steps than there are documents, which ends the recursion on cycles.
SUCCESSOR_REACH_SQL = """
WITH RECURSIVE e AS (
       SELECT DISTINCT store, name, unnest(json_transform(doc -> '$.temporalEnd.successors', '["VARCHAR"]')) AS successor
       FROM released_metadata),
     walk(store, name, successor, depth) AS (
       SELECT store, name, successor, 1 FROM e WHERE successor IS NOT NULL
       UNION
       SELECT w.store, w.name, e.successor, w.depth + 1
       FROM walk w JOIN e ON e.store = w.store AND e.name = w.successor
       WHERE e.successor IS NOT NULL AND w.depth < (SELECT count(*) FROM released_metadata))
SELECT store, name, successor, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY store, name, successor
"""
