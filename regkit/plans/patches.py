"""Jobs that check and merge metadata patches against the released documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regkit.operators import patch as G
from regkit.operators import validate as V
from regkit.plans.documents import stored_documents
from regkit.session import new_run_dir
from regkit.sources.metadata_json import parse_stored_doc, to_metadata_json
from regkit.sources.tables import Catalog


def released_documents(c: Catalog) -> DataFrame:
    """Latest released documents, typed: ``store, name, doc``."""
    released = c.released_metadata.dropDuplicates(["store", "name"])
    return released.select("store", "name", parse_stored_doc(F.col("doc")).alias("doc"))


def pairs(c: Catalog) -> DataFrame:
    """PATCH_METADATA deliveries with their transformed and released documents."""

    def build() -> DataFrame:
        patch_jobs = c.deliveries.where(F.col("operation") == "PATCH_METADATA").select("job_id")
        incoming = stored_documents(c, with_data=False).join(patch_jobs, "job_id", "left_semi")
        return G.patch_pairs(incoming, released_documents(c))

    return c.memo("patch-pairs", build)


def merged(c: Catalog) -> DataFrame:
    """Legal patches merged into their released documents (written once per catalog)."""

    def build() -> DataFrame:
        faulty = V.check_metadata(c.deliveries, c.unit_types).select("job_id").distinct()
        return G.patch_documents(pairs(c), faulty)

    return c.memo("patch-merged", build)


def patch_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every illegal edit an incoming patch makes to its released document."""
    return G.patch_violations(pairs(Catalog(spark, tables_dir)))


def patch_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Legal patches merged into their released documents, which are written as stored JSON."""
    out = merged(Catalog(spark, tables_dir))
    whole = out.select("job_id", "store", "name", to_metadata_json(F.col("doc")).alias("doc"))
    whole.write.mode("errorifexists").parquet(f"{out_dir or new_run_dir(spark, 'patched-documents')}/metadata")
    d = F.col("doc")
    successors = F.col("inc.temporalEnd.successors")
    return out.select(
        "job_id",
        "store",
        "name",
        d["populationDescription"].alias("population"),
        F.array_join(d["subjectFields"], "|").alias("subject_fields"),
        F.when(F.size(successors) > 0, F.array_join(successors, ",")).alias("successors"),
        d["measureVariable"]["label"].alias("measure_label"),
        F.get(d["measureVariable"]["representedVariables"], 0)["description"].alias("first_description"),
        d["temporalCoverage"]["start"].alias("coverage_start"),
        d["temporalCoverage"]["stop"].alias("coverage_stop"),
        F.size(d["temporalStatusDates"]).try_cast("int").alias("status_dates"),
        F.size(d["measureVariable"]["representedVariables"]).try_cast("int").alias("periods"),
        d["measureVariable"]["dataType"].alias("measure_type"),
    ).withColumn("status_dates", F.when(F.col("status_dates") >= 0, F.col("status_dates")))


def patch_value_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relabelled code entries of legally patched enumerated measures."""
    return G.patch_value_domains(merged(Catalog(spark, tables_dir)))
