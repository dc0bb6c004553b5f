"""Stored documents: JSON round trip and derivation from delivered documents."""

from __future__ import annotations

import json

from regkit.plans import documents as Doc
from regkit.sources.tables import read_table


def _drop_nulls(value):
    if isinstance(value, dict):
        return {k: _drop_nulls(v) for k, v in value.items() if v is not None}
    if isinstance(value, list):
        return [_drop_nulls(v) for v in value]
    return value


def test_released_documents_round_trip(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = f"{data_root}/{folder}"
        original = {(r.store, r.name): json.loads(r.doc) for r in read_table(spark, tables, "released_metadata").collect()}
        written = {(r.store, r.name): json.loads(r.json) for r in Doc.metadata_to_json(spark, tables).collect()}
        assert written.keys() == original.keys()
        for key, doc in written.items():
            assert doc == _drop_nulls(original[key])


def test_transformed_documents_are_complete(spark, data_root, run_dir):
    tables = f"{data_root}/sf0.001"
    summary = Doc.transform_metadata(spark, tables, out_dir=run_dir).collect()
    assert summary
    docs = spark.read.parquet(run_dir).collect()
    assert len(docs) == len(summary)
    for r in docs:
        doc = json.loads(r.doc)
        assert doc["languageCode"] == "no" and doc["name"] == r.name
        measure = doc["measureVariable"]
        assert measure["variableRole"] == "Measure" and measure["representedVariables"]
        assert [a["variableRole"] for a in doc["attributeVariables"]] == ["Start", "Stop"]
        if doc["temporality"] == "STATUS" and "temporalStatusDates" in doc:
            assert doc["temporalStatusDates"] == sorted(doc["temporalStatusDates"])


def _no(text: str) -> list[dict]:
    return [{"languageCode": "en", "value": "-"}, {"languageCode": "no", "value": text}]


def test_documents_of_two_small_deliveries(spark, run_dir):
    """Two made-up deliveries worked out by hand: an enumerated STATUS and a described FIXED dataset."""
    common = {
        "sensitivityLevel": "PUBLIC",
        "subjectFields": [_no("Havn"), _no("Ferge")],
        "populationDescription": _no("Alle ferger"),
        "identifierVariables": [{"unitType": "FERRY"}],
    }
    berth = {
        "name": _no("Kai"),
        "description": _no("Kai der fergen ligger"),
        "dataType": "STRING",
        "valueDomain": {
            "codeList": [
                {"code": "N", "categoryTitle": _no("Nord"), "validFrom": "1970-01-01"},
                {"code": "S", "categoryTitle": _no("Sør"), "validFrom": "1970-01-01", "validUntil": "1970-01-10"},
            ],
            "sentinelAndMissingValues": [{"code": "U", "categoryTitle": _no("Ukjent")}],
        },
    }
    length = {
        "name": _no("Lengde"),
        "description": _no("Fergens lengde"),
        "dataType": "LONG",
        "valueDomain": {"description": _no("Hele meter"), "measurementUnitDescription": _no("Meter")},
    }
    docs = [
        common | {"temporalityType": "STATUS", "measureVariables": [berth]},
        common
        | {"temporalityType": "FIXED", "measureVariables": [length], "dataRevision": {"description": _no("-"), "temporalEnd": {"description": _no("-"), "successors": ["A", "B"]}}},
    ]
    deliveries = [(i, "harbour", f"FERRY_{i}", "ADD", json.dumps(doc)) for i, doc in enumerate(docs, start=1)]
    lines = [(1, 1, "f1;N;1970-01-05;1970-01-05;"), (1, 2, "f2;S;1970-01-03;1970-01-03;"), (1, 3, "f2;N;1970-01-05;1970-01-05;"), (1, 4, "f3;N;no date;;")]
    lines += [(2, 1, "f1;80;;1970-01-20;"), (2, 2, "f2;75;;1970-01-12;"), (2, 2, "f2;75;;1970-01-12;")]
    tables = {
        "deliveries": spark.createDataFrame(deliveries, "job_id bigint, store string, dataset string, operation string, doc string"),
        "delivery_lines": spark.createDataFrame(lines, "job_id bigint, line_no bigint, line string"),
        "unit_types": spark.createDataFrame(
            [("FERRY", None, False, "Ferge", "Ferry", "Et skip")],
            "unit_type string, id_type string, requires_pseudonymization boolean, label_no string, label_en string, description string",
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{run_dir}/tables/{name}.parquet")

    periods = sorted(tuple(r) for r in Doc.represented_variables(spark, f"{run_dir}/tables").collect())
    assert periods == [
        (1, 0, 9, "Kai der fergen ligger", None, None, "N,S,U", "U"),
        (1, 10, None, "Kai der fergen ligger", None, None, "N,U", "U"),
        (2, -25567, 19, "Fergens lengde", "Hele meter", "Meter", None, None),
    ]
    summary = {r.job_id: r.asDict() for r in Doc.transform_metadata(spark, f"{run_dir}/tables", out_dir=f"{run_dir}/out").collect()}
    shared = {"language_code": "no", "sensitivity": "PUBLIC", "population": "Alle ferger", "subject_fields": "Havn|Ferge", "identifier_key": "FERRY"}
    assert summary[1] == shared | {
        "job_id": 1, "name": "FERRY_1", "temporality": "STATUS", "coverage_start": 2, "coverage_latest": 4, "status_dates": "2,4",
        "periods": 2, "measure_type": "String", "successors": None,
    }
    assert summary[2] == shared | {
        "job_id": 2, "name": "FERRY_2", "temporality": "FIXED", "coverage_start": -25567, "coverage_latest": 19, "status_dates": None,
        "periods": 1, "measure_type": "Long", "successors": "A,B",
    }
