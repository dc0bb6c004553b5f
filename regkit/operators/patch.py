"""Guarded merge of an incoming metadata patch into its released document.

A patch may change texts (population, subjects, labels, descriptions, categories,
temporal end) but not the structure the published data depends on.  Every illegal
edit is reported as a ``(rule, period_index)`` pair; a pair with none is merged.

Dataset rules: ``name``, ``temporality``, ``language``, ``sensitivity``,
``attribute_count``, ``identifier_key_type``.  Measure rules: ``measure_data_type``,
``measure_format``, ``measure_role``, ``measure_key_type``, and when the released
measure has no key type also ``measure_name`` and ``period_count``.  Period rules (no
released key type, periods paired by position): ``domain_kind``, and for enumerated
domains ``period``, ``missing_values``, ``code_count`` and ``codes``.

All rules are column expressions over one joined row per pair, so checking costs one
equi-join on ``(store, name)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PATCH_RULES = (
    "name",
    "temporality",
    "language",
    "sensitivity",
    "attribute_count",
    "identifier_key_type",
    "measure_data_type",
    "measure_format",
    "measure_role",
    "measure_key_type",
    "measure_name",
    "period_count",
    "domain_kind",
    "period",
    "missing_values",
    "code_count",
    "codes",
)


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def _size(a: Column) -> Column:
    return F.coalesce(F.size(a), F.lit(0))


def patch_pairs(incoming: DataFrame, released: DataFrame) -> DataFrame:
    """Join incoming documents (``job_id, store, name, doc``) to released ones on ``(store, name)``.

    Output: ``job_id, store, name, inc, rel`` with both documents typed.
    """
    rel = released.select("store", "name", F.col("doc").alias("rel"))
    return incoming.select("job_id", "store", "name", F.col("doc").alias("inc")).join(rel, ["store", "name"])


def _enumerated(rv: Column) -> Column:
    return rv["valueDomain"]["codeList"].isNotNull()


def _code_set(rv: Column) -> Column:
    return F.array_sort(F.array_distinct(F.transform(rv["valueDomain"]["codeList"], lambda x: x["code"])))


def violation_list(inc: Column, rel: Column) -> Column:
    """``array<struct<rule, period_index>>`` of every illegal edit of ``rel`` by ``inc``."""
    rm, im = rel["measureVariable"], inc["measureVariable"]
    has_key_type = rm["keyType"].isNotNull()
    rel_id_key = F.get(rel["identifierVariables"], 0)["keyType"]["name"]
    inc_id_key = F.get(inc["identifierVariables"], 0)["keyType"]["name"]
    rel_rv, inc_rv = rm["representedVariables"], im["representedVariables"]
    simple = [
        ("name", _differs(rel["name"], inc["name"])),
        ("temporality", _differs(rel["temporality"], inc["temporality"])),
        ("language", _differs(rel["languageCode"], inc["languageCode"])),
        ("sensitivity", _differs(rel["sensitivityLevel"], inc["sensitivityLevel"])),
        ("attribute_count", _differs(_size(rel["attributeVariables"]), _size(inc["attributeVariables"]))),
        ("identifier_key_type", inc_id_key.isNull() | (rel_id_key.isNotNull() & _differs(rel_id_key, inc_id_key))),
        ("measure_data_type", _differs(rm["dataType"], im["dataType"])),
        ("measure_format", _differs(rm["format"], im["format"])),
        ("measure_role", _differs(rm["variableRole"], im["variableRole"])),
        ("measure_key_type", _differs(rm["keyType"]["name"], im["keyType"]["name"])),
        ("measure_name", ~has_key_type & _differs(rm["name"], im["name"])),
        ("period_count", ~has_key_type & _differs(_size(rel_rv), _size(inc_rv))),
    ]
    no_index = F.lit(None).cast("int")
    flat = F.array_compact(
        F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), no_index.alias("period_index"))) for rule, cond in simple])
    )

    def period_rules(i: Column) -> Column:
        r, c = F.get(rel_rv, i), F.get(inc_rv, i)
        r_enum, c_enum = _enumerated(r), _enumerated(c)
        both = r_enum & c_enum
        checks = [
            ("domain_kind", r_enum != c_enum),
            ("period", r_enum & _differs(r["validPeriod"], c["validPeriod"])),
            ("missing_values", both & _differs(r["valueDomain"]["missingValues"], c["valueDomain"]["missingValues"])),
            ("code_count", both & _differs(_size(r["valueDomain"]["codeList"]), _size(c["valueDomain"]["codeList"]))),
            ("codes", both & _differs(_code_set(r), _code_set(c))),
        ]
        return F.array_compact(
            F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), i.alias("period_index"))) for rule, cond in checks])
        )

    pairs = F.least(_size(rel_rv), _size(inc_rv))
    per_period = F.when(
        ~has_key_type & (pairs > 0), F.flatten(F.transform(F.sequence(F.lit(0), pairs - 1), period_rules))
    ).otherwise(F.array().cast("array<struct<rule:string,period_index:int>>"))
    return F.concat(flat, per_period)


def patch_violations(pairs: DataFrame) -> DataFrame:
    """One row per pair, rule and period: ``job_id, store, name, rule, period_index``."""
    exploded = pairs.select("job_id", "store", "name", F.explode(violation_list(F.col("inc"), F.col("rel"))).alias("v"))
    return exploded.select("job_id", "store", "name", "v.rule", "v.period_index")


def _sorted_entries(code_list: Column) -> Column:
    """Code entries ordered by code as text; ties keep list order."""
    indexed = F.transform(code_list, lambda x, i: F.struct(x["code"].alias("code"), i.alias("pos"), x["category"].alias("category")))
    return F.array_sort(indexed)


def patched_code_list(rel_list: Column, inc_list: Column) -> Column:
    """The released list in code order, each place taken by the incoming entry in code order.

    Both lists hold the same set of codes, but codes that repeat may do so in other numbers.
    """
    return F.zip_with(
        _sorted_entries(rel_list),
        _sorted_entries(inc_list),
        lambda r, c: F.struct(c["category"].alias("category"), c["code"].alias("code")),
    )


def merged_periods(inc: Column, rel: Column) -> Column:
    """Represented variables after the patch.

    With a released key type the released periods stay and all take the first incoming
    description; without, periods pair by position: descriptions from incoming,
    enumerated domains relabelled, described domains taken from incoming.
    """
    rm, im = rel["measureVariable"], inc["measureVariable"]
    rel_rv, inc_rv = rm["representedVariables"], im["representedVariables"]
    first_description = F.get(inc_rv, 0)["description"]

    def keep_with_description(r: Column) -> Column:
        return F.struct(first_description.alias("description"), r["validPeriod"].alias("validPeriod"), r["valueDomain"].alias("valueDomain"))

    def pair(r: Column, i: Column) -> Column:
        c = F.get(inc_rv, i)
        enumerated = F.struct(
            F.lit(None).cast("string").alias("description"),
            F.lit(None).cast("string").alias("unitOfMeasure"),
            patched_code_list(r["valueDomain"]["codeList"], c["valueDomain"]["codeList"]).alias("codeList"),
            r["valueDomain"]["missingValues"].alias("missingValues"),
        )
        described = F.struct(
            c["valueDomain"]["description"].alias("description"),
            c["valueDomain"]["unitOfMeasure"].alias("unitOfMeasure"),
            F.lit(None).cast("array<struct<category:string,code:string>>").alias("codeList"),
            F.lit(None).cast("array<string>").alias("missingValues"),
        )
        return F.struct(
            c["description"].alias("description"),
            r["validPeriod"].alias("validPeriod"),
            F.when(_enumerated(r), enumerated).otherwise(described).alias("valueDomain"),
        )

    return F.when(rm["keyType"].isNotNull(), F.transform(rel_rv, keep_with_description)).otherwise(F.transform(rel_rv, pair))


def merged_document(inc: Column, rel: Column) -> Column:
    """The released document with the editable parts taken from the incoming one."""
    rm, im = rel["measureVariable"], inc["measureVariable"]
    measure = F.struct(
        rm["variableRole"].alias("variableRole"),
        rm["name"].alias("name"),
        im["label"].alias("label"),
        rm["notPseudonym"].alias("notPseudonym"),
        rm["dataType"].alias("dataType"),
        merged_periods(inc, rel).alias("representedVariables"),
        rm["format"].alias("format"),
        F.when(rm["keyType"].isNotNull(), im["keyType"]).alias("keyType"),
    )
    return F.struct(
        rel["name"].alias("name"),
        rel["temporality"].alias("temporality"),
        rel["languageCode"].alias("languageCode"),
        rel["sensitivityLevel"].alias("sensitivityLevel"),
        inc["populationDescription"].alias("populationDescription"),
        inc["subjectFields"].alias("subjectFields"),
        rel["temporalCoverage"].alias("temporalCoverage"),
        measure.alias("measureVariable"),
        F.slice(rel["identifierVariables"], 1, 1).alias("identifierVariables"),
        rel["attributeVariables"].alias("attributeVariables"),
        rel["temporalStatusDates"].alias("temporalStatusDates"),
        inc["temporalEnd"].alias("temporalEnd"),
    )


def patch_documents(pairs: DataFrame, faulty_jobs: DataFrame) -> DataFrame:
    """Merged documents of the pairs with no violation and no document fault.

    ``faulty_jobs`` holds ``job_id`` of deliveries whose document check found a fault.
    Output: ``job_id, store, name, inc, rel, doc``.
    """
    legal = pairs.where(F.size(violation_list(F.col("inc"), F.col("rel"))) == 0).join(faulty_jobs, "job_id", "left_anti")
    return legal.withColumn("doc", merged_document(F.col("inc"), F.col("rel")))


def patch_value_domains(merged: DataFrame) -> DataFrame:
    """Code entries of merged enumerated measures: ``job_id, period_index, pos, code, category, description``."""
    rel_first = F.get(F.col("rel.measureVariable.representedVariables"), 0)
    enumerated = merged.where(_enumerated(rel_first))
    periods = enumerated.select("job_id", F.posexplode("doc.measureVariable.representedVariables").alias("period_index", "rv"))
    entries = periods.select(
        "job_id",
        F.col("period_index").cast("int"),
        F.col("rv.description").alias("description"),
        F.posexplode(_sorted_entries(F.col("rv.valueDomain.codeList"))).alias("pos", "e"),
    )
    return entries.select(
        "job_id", "period_index", F.col("pos").cast("int"), F.col("e.code").alias("code"), F.col("e.category").alias("category"), "description"
    )
