"""Stored metadata documents derived from delivered ones.

The stored form has one language (Norwegian), day numbers instead of dates, and
derived variables: the identifier from the unit-type registry, the measure with its
represented variables (one per validity period of an enumerated domain, or one
coverage-long period of a described domain), and Start/Stop attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regkit.functions.text import canonical_names, localized_text, localized_texts
from regkit.session import materialize, new_run_dir

NOT_AVAILABLE = "N/A"
# Texts of the derived identifier and attribute variables.
IDENTIFIER_DESCRIPTION = "Identifikator"
PSEUDONYM_FORMAT = "PSEUDO48"
ATTRIBUTES = (("Start", "START", "Start", "Startdato"), ("Stop", "STOP", "Stop", "Stoppdato"))


def _measure() -> Column:
    return F.get(F.col("d.measureVariables"), 0)


def represented_variables(parsed: DataFrame, coverage: DataFrame, enumerated: DataFrame) -> DataFrame:
    """Represented variables of each document's measure, one row per period.

    ``enumerated`` holds the periods of the code lists with their codes and sentinels
    (:func:`regkit.operators.periods.append_sentinels`); documents without a code list
    get one period spanning the data's coverage (``coverage``: ``job_id,
    coverage_start, coverage_latest``).
    """
    domain = _measure()["valueDomain"]
    base = parsed.where(F.col("parsed") & domain.isNotNull()).select(
        "job_id",
        F.coalesce(localized_text(_measure()["description"]), F.lit(NOT_AVAILABLE)).alias("description"),
        domain["codeList"].isNotNull().alias("enumerated"),
        localized_text(domain["description"]).alias("domain_description"),
        F.coalesce(localized_text(domain["measurementUnitDescription"]), F.lit(NOT_AVAILABLE)).alias("unit_of_measure"),
    )
    no_list = F.lit(None).cast("array<string>")
    coded = base.where("enumerated").join(enumerated, "job_id").select(
        "job_id",
        F.col("seq").cast("int").alias("seq"),
        "period_start",
        "period_stop",
        "description",
        F.lit(None).cast("string").alias("domain_description"),
        F.lit(None).cast("string").alias("unit_of_measure"),
        F.col("all_codes").alias("codes"),
        F.col("all_categories").alias("categories"),
        "missing_values",
        F.lit(True).alias("enumerated"),
    )
    described = base.where(~F.col("enumerated")).join(coverage, "job_id", "left").select(
        "job_id",
        F.lit(0).alias("seq"),
        F.col("coverage_start").cast("int").alias("period_start"),
        F.col("coverage_latest").cast("int").alias("period_stop"),
        "description",
        "domain_description",
        "unit_of_measure",
        no_list.alias("codes"),
        no_list.alias("categories"),
        no_list.alias("missing_values"),
        F.lit(False).alias("enumerated"),
    )
    return coded.unionByName(described)


def _represented_struct() -> Column:
    enumerated_domain = F.struct(
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("string").alias("unitOfMeasure"),
        F.arrays_zip(F.col("categories").alias("category"), F.col("codes").alias("code")).alias("codeList"),
        F.col("missing_values").alias("missingValues"),
    )
    described_domain = F.struct(
        F.col("domain_description").alias("description"),
        F.col("unit_of_measure").alias("unitOfMeasure"),
        F.lit(None).cast("array<struct<category:string,code:string>>").alias("codeList"),
        F.lit(None).cast("array<string>").alias("missingValues"),
    )
    return F.struct(
        F.col("description"),
        F.struct(F.col("period_start").alias("start"), F.col("period_stop").alias("stop")).alias("validPeriod"),
        F.when(F.col("enumerated"), enumerated_domain).otherwise(described_domain).alias("valueDomain"),
    )


def represented_lists(represented: DataFrame) -> DataFrame:
    """``job_id, represented``: the periods as an array ordered by period number."""
    grouped = represented.groupBy("job_id").agg(F.array_sort(F.collect_list(F.struct("seq", _represented_struct()))).alias("rv"))
    return grouped.select("job_id", F.transform("rv", lambda r: r.getField("col2")).alias("represented"))


def transform_variables(parsed: DataFrame, unit_types: DataFrame) -> DataFrame:
    """Flat stored-measure fields: ``job_id, name, label, not_pseudonym, data_type, ...``."""
    registry = unit_types.select(
        F.col("unit_type").alias("key_type"),
        F.col("requires_pseudonymization").alias("_requires"),
        F.col("label_no").alias("key_label"),
        F.col("description").alias("key_description"),
    )
    measure = _measure()
    base = parsed.where(F.col("parsed") & measure.isNotNull()).select(
        "job_id",
        F.col("dataset").alias("name"),
        localized_text(measure["name"]).alias("label"),
        measure["dataType"].alias("_data_type"),
        measure["format"].alias("format"),
        measure["unitType"].alias("key_type"),
        F.coalesce(localized_text(measure["description"]), F.lit(NOT_AVAILABLE)).alias("description"),
    )
    joined = base.join(registry, "key_type", "left")
    not_pseudonym = ~F.coalesce(F.col("_requires"), F.lit(False))
    return joined.select(
        "job_id",
        "name",
        "label",
        not_pseudonym.alias("not_pseudonym"),
        F.when(not_pseudonym, canonical_names(F.col("_data_type"))).otherwise(F.lit("Long")).alias("data_type"),
        "format",
        "key_type",
        "key_label",
        "description",
        "key_description",
    )


def _derived_variable(role: str, name: Column, label: Column, not_pseudonym: Column, data_type: Column,
                      description: str, fmt: Column, key_type: Column) -> Column:
    period = F.struct(F.col("coverage_start").alias("start"), F.col("coverage_latest").alias("stop"))
    domain = F.struct(
        F.lit(description).alias("description"),
        F.lit(NOT_AVAILABLE).alias("unitOfMeasure"),
        F.lit(None).cast("array<struct<category:string,code:string>>").alias("codeList"),
        F.lit(None).cast("array<string>").alias("missingValues"),
    )
    return F.struct(
        F.lit(role).alias("variableRole"),
        name.alias("name"),
        label.alias("label"),
        not_pseudonym.alias("notPseudonym"),
        data_type.alias("dataType"),
        F.array(F.struct(F.lit(description).alias("description"), period.alias("validPeriod"), domain.alias("valueDomain"))).alias(
            "representedVariables"
        ),
        fmt.alias("format"),
        key_type.alias("keyType"),
    )


def stored_documents(
    parsed: DataFrame,
    unit_types: DataFrame,
    coverage: DataFrame,
    status_days: DataFrame,
    represented: DataFrame,
) -> DataFrame:
    """The stored document ``doc`` of every parsed delivery: ``job_id, store, name, doc``.

    ``coverage`` and ``status_days`` (``job_id, days``) come from the delivery's clean
    data; deliveries without data get ``{}`` coverage and no status dates.
    """
    variables = transform_variables(parsed, unit_types)
    unit_registry = unit_types.select(
        F.col("unit_type").alias("_unit_type"),
        F.col("requires_pseudonymization").alias("_unit_requires"),
        F.col("label_no").alias("_unit_label"),
        F.col("description").alias("_unit_description"),
    )
    base = parsed.where("parsed").select(
        "job_id",
        "store",
        "dataset",
        F.col("d"),
        F.get(F.col("d.identifierVariables"), 0)["unitType"].alias("_unit_type"),
    )
    joined = (
        base.join(unit_registry, "_unit_type", "left")
        .join(variables.drop("name"), "job_id", "left")
        .join(coverage, "job_id", "left")
        .join(status_days.select("job_id", "days"), "job_id", "left")
        .join(represented_lists(represented), "job_id", "left")
    )
    unit_pseudonymized = F.coalesce(F.col("_unit_requires"), F.lit(False))
    identifier = _derived_variable(
        "Identifier",
        F.concat(F.col("_unit_type"), F.lit("_KEY")),
        F.col("_unit_label"),
        ~unit_pseudonymized,
        F.when(unit_pseudonymized, F.lit("Long")).otherwise(F.lit("String")),
        IDENTIFIER_DESCRIPTION,
        F.when(unit_pseudonymized, F.lit(PSEUDONYM_FORMAT)),
        F.when(
            F.col("_unit_type").isNotNull(),
            F.struct(
                F.col("_unit_type").alias("name"),
                F.col("_unit_label").alias("label"),
                F.col("_unit_description").alias("description"),
            ),
        ),
    )
    attributes = F.array(
        *[
            _derived_variable(role, F.lit(name), F.lit(label), F.lit(True), F.lit("Instant"), text, F.lit(None).cast("string"),
                              F.lit(None).cast("struct<name:string,label:string,description:string>"))
            for role, name, label, text in ATTRIBUTES
        ]
    )
    measure = F.struct(
        F.lit("Measure").alias("variableRole"),
        F.col("dataset").alias("name"),
        F.col("label"),
        F.col("not_pseudonym").alias("notPseudonym"),
        F.col("data_type").alias("dataType"),
        F.col("represented").alias("representedVariables"),
        F.col("format"),
        F.when(
            F.col("key_type").isNotNull(),
            F.struct(F.col("key_type").alias("name"), F.col("key_label").alias("label"), F.col("key_description").alias("description")),
        ).alias("keyType"),
    )
    temporal_end = F.col("d.dataRevision.temporalEnd")
    successors = temporal_end["successors"]
    doc = F.struct(
        F.col("dataset").alias("name"),
        F.col("d.temporalityType").alias("temporality"),
        F.lit("no").alias("languageCode"),
        F.col("d.sensitivityLevel").alias("sensitivityLevel"),
        localized_text(F.col("d.populationDescription")).alias("populationDescription"),
        localized_texts(F.col("d.subjectFields")).alias("subjectFields"),
        F.struct(F.col("coverage_start").alias("start"), F.col("coverage_latest").alias("stop")).alias("temporalCoverage"),
        measure.alias("measureVariable"),
        F.array(identifier).alias("identifierVariables"),
        attributes.alias("attributeVariables"),
        F.when(F.col("d.temporalityType") == "STATUS", F.col("days")).alias("temporalStatusDates"),
        F.when(
            temporal_end.isNotNull(),
            F.struct(
                localized_text(temporal_end["description"]).alias("description"),
                F.when(F.size(successors) > 0, successors).alias("successors"),
            ),
        ).alias("temporalEnd"),
    )
    return joined.select("job_id", "store", F.col("dataset").alias("name"), doc.alias("doc"))


def document_summary(docs: DataFrame) -> DataFrame:
    """Flat view of stored documents (``job_id`` or any key columns kept)."""
    d = F.col("doc")
    keys = [c for c in docs.columns if c != "doc"]
    return docs.select(
        *keys,
        d["temporality"].alias("temporality"),
        d["languageCode"].alias("language_code"),
        d["sensitivityLevel"].alias("sensitivity"),
        d["populationDescription"].alias("population"),
        F.array_join(d["subjectFields"], "|").alias("subject_fields"),
        d["temporalCoverage"]["start"].alias("coverage_start"),
        d["temporalCoverage"]["stop"].alias("coverage_latest"),
        F.when(d["temporality"] == "STATUS", F.array_join(F.transform(d["temporalStatusDates"], lambda x: x.cast("string")), ",")).alias(
            "status_dates"
        ),
        F.coalesce(F.size(d["measureVariable"]["representedVariables"]), F.lit(0)).try_cast("int").alias("periods"),
        d["measureVariable"]["dataType"].alias("measure_type"),
        F.get(d["identifierVariables"], 0)["keyType"]["name"].alias("identifier_key"),
        F.when(F.size(d["temporalEnd"]["successors"]) > 0, F.array_join(d["temporalEnd"]["successors"], ",")).alias("successors"),
    )


def select_time_attributes(docs: DataFrame) -> DataFrame:
    """First Start and first Stop attribute of each stored document; the rest dropped."""
    attrs = F.col("doc.attributeVariables")
    start = F.get(F.filter(attrs, lambda a: a["variableRole"] == "Start"), 0)
    stop = F.get(F.filter(attrs, lambda a: a["variableRole"] == "Stop"), 0)
    kept = F.array_compact(F.array(start, stop))
    return docs.select(
        "store",
        "name",
        start["name"].alias("start_attribute"),
        stop["name"].alias("stop_attribute"),
        (F.coalesce(F.size(attrs), F.lit(0)) - F.size(kept)).cast("int").alias("dropped"),
        kept.alias("kept_attributes"),
    )


def successor_chains(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every dataset reachable through ``temporalEnd.successors`` links, with the fewest steps.

    Breadth-first: each round extends the newest pairs by one edge and keeps the pairs
    not seen before, so cycles end.  Rounds run until no new pair appears; each round's
    frontier is written to a table in the shared folder to keep the plan short.
    """
    work = new_run_dir(spark, "successor-chains")
    edges = (
        docs.select("store", "name", F.explode("doc.temporalEnd.successors").alias("successor"))
        .where(F.col("successor").isNotNull())
        .distinct()
    )
    edges = materialize(edges, f"{work}/edges")
    levels = [edges.withColumn("depth", F.lit(1))]
    seen = edges
    frontier = edges
    depth = 1
    while True:
        depth += 1
        step = (
            frontier.alias("f")
            .join(edges.alias("e"), (F.col("f.store") == F.col("e.store")) & (F.col("f.successor") == F.col("e.name")))
            .select(F.col("f.store").alias("store"), F.col("f.name").alias("name"), F.col("e.successor").alias("successor"))
            .distinct()
        )
        new = materialize(step.join(seen, ["store", "name", "successor"], "left_anti"), f"{work}/depth={depth}")
        if new.isEmpty():
            break
        levels.append(new.withColumn("depth", F.lit(depth)))
        seen = seen.unionByName(new)
        frontier = new
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out.select("store", "name", "successor", F.col("depth").cast("int"))
