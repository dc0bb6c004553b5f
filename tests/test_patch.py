"""Patch rules and merging on made-up released and incoming documents."""

from __future__ import annotations

import copy
import json

import pytest
from pyspark.sql import functions as F

from regkit.operators import patch as G
from regkit.sources.metadata_json import parse_stored_doc


def _rv(start, stop, codes=None, missing=None, description="beskrivelse"):
    if codes is None:
        domain = {"description": "tekst", "unitOfMeasure": "kr"}
    else:
        domain = {"codeList": [{"category": f"kat {c}", "code": c} for c in codes], "missingValues": missing}
    return {"description": description, "validPeriod": {"start": start, "stop": stop}, "valueDomain": domain}


def _doc(rvs, key_type=None, **overrides):
    measure = {"variableRole": "Measure", "name": "DS", "label": "Mål", "notPseudonym": True, "dataType": "String", "representedVariables": rvs}
    if key_type:
        measure["keyType"] = {"name": key_type, "label": "Person", "description": "p"}
    doc = {
        "name": "DS", "temporality": "STATUS", "languageCode": "no", "sensitivityLevel": "INTERNAL",
        "populationDescription": "Alle", "subjectFields": ["A"], "temporalCoverage": {"start": 0, "stop": 10},
        "measureVariable": measure,
        "identifierVariables": [{"variableRole": "Identifier", "name": "PERSON_KEY", "label": "Person", "notPseudonym": False,
                                 "dataType": "Long", "representedVariables": [], "keyType": {"name": "PERSON", "label": "P", "description": "p"}}],
        "attributeVariables": [{"variableRole": "Start", "name": "START", "label": "Start", "notPseudonym": True, "dataType": "Instant", "representedVariables": []}],
        "temporalStatusDates": [0, 5],
    }
    doc.update(overrides)
    return doc


RELEASED = _doc([_rv(0, 4, ["2", "1"], ["99"]), _rv(5, None, ["1", "2"], ["99"])])


def _edit(doc, fn):
    out = copy.deepcopy(doc)
    fn(out)
    return out


CASES = {
    "texts only": (RELEASED, _edit(RELEASED, lambda d: d.update(populationDescription="Nye", subjectFields=["B", "C"])), []),
    "sensitivity": (RELEASED, _edit(RELEASED, lambda d: d.update(sensitivityLevel="OPEN")), [("sensitivity", None)]),
    "period moved": (RELEASED, _edit(RELEASED, lambda d: d["measureVariable"]["representedVariables"][1]["validPeriod"].update(start=6)), [("period", 1)]),
    "missing values null vs empty": (
        RELEASED,
        _edit(RELEASED, lambda d: d["measureVariable"]["representedVariables"][0]["valueDomain"].update(missingValues=[])),
        [("missing_values", 0)],
    ),
    "code replaced": (
        RELEASED,
        _edit(RELEASED, lambda d: d["measureVariable"]["representedVariables"][0]["valueDomain"]["codeList"][0].update(code="3")),
        [("codes", 0)],
    ),
    "code added and period dropped": (
        RELEASED,
        _edit(RELEASED, lambda d: d["measureVariable"].update(representedVariables=[_rv(0, 4, ["1", "2", "3"], ["99"])])),
        [("period_count", None), ("code_count", 0), ("codes", 0)],
    ),
    "described meets enumerated": (
        _doc([_rv(0, 10)]), _doc([_rv(0, 10, ["1"], [])]), [("domain_kind", 0)],
    ),
    "key type removed": (
        _doc([_rv(0, 10)], key_type="PERSON"), _doc([_rv(0, 10)]), [("measure_key_type", None)],
    ),
    "identifier key missing": (
        RELEASED, _edit(RELEASED, lambda d: d["identifierVariables"][0].update(keyType=None)), [("identifier_key_type", None)],
    ),
}


@pytest.fixture()
def pairs(spark):
    rows = [(i, "s", "DS", json.dumps(rel), json.dumps(inc)) for i, (rel, inc, _) in enumerate(CASES.values())]
    df = spark.createDataFrame(rows, "job_id bigint, store string, name string, rel string, inc string")
    return df.select("job_id", "store", "name", parse_stored_doc(F.col("inc")).alias("inc"), parse_stored_doc(F.col("rel")).alias("rel"))


def test_every_rule_case(pairs):
    got = {}
    for r in G.patch_violations(pairs).collect():
        got.setdefault(r.job_id, set()).add((r.rule, r.period_index))
    for i, (name, (_, _, want)) in enumerate(CASES.items()):
        assert got.get(i, set()) == set(want), name


def test_merge_takes_texts_and_relabels_sorted_codes(spark, pairs):
    merged = G.patch_documents(pairs, spark.createDataFrame([], "job_id bigint")).where("job_id = 0").collect()
    assert len(merged) == 1
    doc = merged[0].doc
    assert doc.populationDescription == "Nye" and doc.subjectFields == ["B", "C"]
    assert doc.temporalCoverage.start == 0 and doc.temporalStatusDates == [0, 5]
    first = doc.measureVariable.representedVariables[0].valueDomain
    assert [c.code for c in first.codeList] == ["1", "2"] and first.missingValues == ["99"]
    entries = G.patch_value_domains(G.patch_documents(pairs, spark.createDataFrame([], "job_id bigint"))).where("job_id = 0").collect()
    assert sorted((r.period_index, r.pos, r.code) for r in entries) == [(0, 0, "1"), (0, 1, "2"), (1, 0, "1"), (1, 1, "2")]


def test_key_type_measure_copies_first_description(spark):
    rel = _doc([_rv(0, 4), _rv(5, 10)], key_type="PERSON")
    inc = _doc([_rv(0, 10, description="ny tekst")], key_type="PERSON")
    df = spark.createDataFrame([(1, "s", "DS", json.dumps(rel), json.dumps(inc))], "job_id bigint, store string, name string, rel string, inc string")
    pairs = df.select("job_id", "store", "name", parse_stored_doc(F.col("inc")).alias("inc"), parse_stored_doc(F.col("rel")).alias("rel"))
    assert G.patch_violations(pairs).count() == 0
    doc = G.patch_documents(pairs, spark.createDataFrame([], "job_id bigint")).collect()[0].doc
    assert [rv.description for rv in doc.measureVariable.representedVariables] == ["ny tekst", "ny tekst"]
    assert [rv.validPeriod.stop for rv in doc.measureVariable.representedVariables] == [4, 10]


def test_repeated_codes_keep_their_own_category(spark):
    """The lists hold the same codes, but the released one repeats 1 and the incoming one 2."""
    rel, inc = _doc([_rv(0, None, ["1", "1", "2"], [])]), _doc([_rv(0, None, ["1", "2", "2"], [])])
    df = spark.createDataFrame([(1, "s", "DS", json.dumps(rel), json.dumps(inc))], "job_id bigint, store string, name string, rel string, inc string")
    pairs = df.select("job_id", "store", "name", parse_stored_doc(F.col("inc")).alias("inc"), parse_stored_doc(F.col("rel")).alias("rel"))
    merged = G.patch_documents(pairs, spark.createDataFrame([], "job_id bigint"))
    entries = sorted((r.pos, r.code, r.category) for r in G.patch_value_domains(merged).collect())
    assert entries == [(0, "1", "kat 1"), (1, "2", "kat 2"), (2, "2", "kat 2")]
    stored = merged.first().doc.measureVariable.representedVariables[0].valueDomain.codeList
    assert [(c.code, c.category) for c in stored] == [(code, category) for _, code, category in entries]
