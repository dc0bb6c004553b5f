"""Document checks, violation summaries and the all-or-nothing import gate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regkit.functions.text import has_text_in
from regkit.operators.deliveries import DATA_TYPES, IMPORT_OPERATIONS, TEMPORALITIES
from regkit.sources.metadata_json import INPUT_TOP_LEVEL_KEYS, is_json_object, parse_input_doc

METADATA_RULES = (
    "unparsable",
    "missing_field",
    "bad_enum",
    "missing_no_text",
    "empty_code_list",
    "missing_valid_from",
    "unknown_unit_type",
    "unknown_field",
)


def _lacks_no_text(texts: Column) -> Column:
    """A present text without a Norwegian entry."""
    return texts.isNotNull() & ~F.coalesce(has_text_in(texts, "no"), F.lit(False))


def _document_rules(doc_text: Column) -> Column:
    d = F.col("d")
    measure = F.get(d["measureVariables"], 0)
    domain = measure["valueDomain"]
    codes = domain["codeList"]
    sentinels = domain["sentinelAndMissingValues"]
    missing_field = (
        d["temporalityType"].isNull()
        | d["sensitivityLevel"].isNull()
        | d["populationDescription"].isNull()
        | d["identifierVariables"].isNull()
        | d["measureVariables"].isNull()
        | measure["dataType"].isNull()
        | domain.isNull()
    )
    bad_enum = F.coalesce(~d["temporalityType"].isin(*TEMPORALITIES), F.lit(False)) | F.coalesce(
        ~measure["dataType"].isin(*DATA_TYPES), F.lit(False)
    )
    title_lacks_no = F.coalesce(F.exists(codes, lambda c: _lacks_no_text(c["categoryTitle"])), F.lit(False)) | F.coalesce(
        F.exists(sentinels, lambda s: _lacks_no_text(s["categoryTitle"])), F.lit(False)
    )
    missing_no_text = (
        _lacks_no_text(d["populationDescription"])
        | _lacks_no_text(measure["name"])
        | _lacks_no_text(measure["description"])
        | title_lacks_no
    )
    unknown_keys = F.array_except(F.json_object_keys(doc_text), F.array(*[F.lit(k) for k in INPUT_TOP_LEVEL_KEYS]))
    checks = [
        F.when(missing_field, F.lit("missing_field")),
        F.when(bad_enum, F.lit("bad_enum")),
        F.when(missing_no_text, F.lit("missing_no_text")),
        F.when(codes.isNotNull() & (F.size(codes) == 0), F.lit("empty_code_list")),
        F.when(F.coalesce(F.exists(codes, lambda c: c["validFrom"].isNull()), F.lit(False)), F.lit("missing_valid_from")),
        F.when(F.size(unknown_keys) > 0, F.lit("unknown_field")),
    ]
    return F.when(~F.col("parsed"), F.array(F.lit("unparsable"))).otherwise(F.array_compact(F.array(*checks)))


def check_metadata(deliveries: DataFrame, unit_types: DataFrame) -> DataFrame:
    """One row per delivery and broken document rule: ``job_id, rule``."""
    with_text = deliveries.select(
        "job_id",
        F.col("doc").alias("doc_text"),
        is_json_object(F.col("doc")).alias("parsed"),
        parse_input_doc(F.col("doc")).alias("d"),
    )
    document = with_text.select("job_id", F.explode(_document_rules(F.col("doc_text"))).alias("rule"))
    used = with_text.where("parsed").select(
        "job_id",
        F.explode(
            F.array_compact(
                F.concat(
                    F.coalesce(F.transform(F.col("d.identifierVariables"), lambda v: v["unitType"]), F.array()),
                    F.array(F.get(F.col("d.measureVariables"), 0)["unitType"]),
                )
            )
        ).alias("unit_type"),
    )
    unknown = (
        used.join(unit_types.select("unit_type"), "unit_type", "left_anti")
        .select("job_id", F.lit("unknown_unit_type").alias("rule"))
    )
    return document.unionByName(unknown).distinct()


def violation_report(row_violations: DataFrame, duplicate_keys: DataFrame, metadata_violations: DataFrame) -> DataFrame:
    """Faults per ``(job_id, source, rule)`` from the row, key and document checks."""
    rows = row_violations.groupBy("job_id", "rule").agg(F.count("*").alias("n")).select(
        "job_id", F.lit("rows").alias("source"), "rule", "n"
    )
    keys = duplicate_keys.groupBy("job_id").agg(F.count("*").alias("n")).select(
        "job_id", F.lit("keys").alias("source"), F.lit("duplicate_key").alias("rule"), "n"
    )
    docs = metadata_violations.select(
        "job_id", F.lit("metadata").alias("source"), "rule", F.lit(1).cast("bigint").alias("n")
    )
    return rows.unionByName(keys).unionByName(docs)


def summary_report(summary: DataFrame, metadata_violations: DataFrame) -> DataFrame:
    """:func:`violation_report` from a :func:`regkit.operators.rows.fault_summary`."""
    from regkit.operators.rows import RULES

    per_rule = F.array(
        *[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("n")) for rule in RULES],
        F.struct(F.lit("duplicate_key").alias("rule"), F.col("duplicate_keys").alias("n")),
    )
    counted = summary.select("job_id", F.explode(per_rule).alias("r")).where(F.col("r.n") > 0)
    rows_and_keys = counted.select(
        "job_id",
        F.when(F.col("r.rule") == "duplicate_key", "keys").otherwise("rows").alias("source"),
        F.col("r.rule").alias("rule"),
        F.col("r.n").cast("bigint").alias("n"),
    )
    docs = metadata_violations.select(
        "job_id", F.lit("metadata").alias("source"), "rule", F.lit(1).cast("bigint").alias("n")
    )
    return rows_and_keys.unionByName(docs)


def validation_gate(deliveries: DataFrame, summary: DataFrame, metadata_violations: DataFrame) -> DataFrame:
    """Accept an import delivery only with at least one line and no fault at all.

    ``summary`` is the per-delivery fault summary (its ``lines`` tell whether a delivery
    has any line); a delivery missing from it has no line or is not usable, and an
    unusable delivery always has a document fault.  ``violations`` adds the summary's
    rule and key counts and one per document fault, as the violation report does.
    One row per ADD or CHANGE delivery: ``job_id, accepted, violations``.
    """
    from regkit.operators.rows import RULES

    imports = deliveries.where(F.col("operation").isin(*IMPORT_OPERATIONS)).select("job_id")
    row_faults = sum((F.col(rule) for rule in RULES), F.col("duplicate_keys"))
    per_job = summary.select("job_id", (F.col("lines") > 0).alias("has_lines"), row_faults.alias("row_faults"))
    documents = metadata_violations.groupBy("job_id").agg(F.count("*").alias("document_faults"))
    joined = imports.join(per_job, "job_id", "left").join(documents, "job_id", "left")
    violations = F.coalesce(F.col("row_faults"), F.lit(0)) + F.coalesce(F.col("document_faults"), F.lit(0))
    return joined.select(
        "job_id",
        (F.coalesce(F.col("has_lines"), F.lit(False)) & (violations == 0)).alias("accepted"),
        violations.cast("bigint").alias("violations"),
    )
