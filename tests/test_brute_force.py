"""Jobs without reference SQL, checked against plain-Python versions over the same tables."""

from __future__ import annotations

import datetime
import hashlib
import hmac
import json
from collections import deque

import pyarrow.parquet as pq
import pytest

from regkit.plans import deliveries as D
from regkit.plans import documents as Doc
from regkit.plans import identifiers as I

EPOCH = datetime.date(1970, 1, 1)


def _rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _doc(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _no(texts):
    for t in texts or []:
        if t.get("languageCode") == "no":
            return t.get("value")
    return None


def _day(text):
    try:
        return (datetime.date.fromisoformat(text) - EPOCH).days if text and len(text) == 10 else None
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_texts_and_measure_fields(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    registry = {r["unit_type"]: r for r in _rows(tables, "unit_types")}
    want_text, want_vars = {}, {}
    for r in _rows(tables, "deliveries"):
        doc = _doc(r["doc"])
        if doc is None:
            continue
        measure = (doc.get("measureVariables") or [None])[0]
        want_text[r["job_id"]] = (_no(doc.get("populationDescription")), _no((measure or {}).get("name")), _no((measure or {}).get("description")))
        if measure is not None:
            unit = measure.get("unitType")
            pseudo = bool(unit and registry.get(unit, {}).get("requires_pseudonymization"))
            stored = {"STRING": "String", "LONG": "Long", "DOUBLE": "Double", "DATE": "Instant"}.get(measure.get("dataType"), measure.get("dataType"))
            want_vars[r["job_id"]] = (
                r["dataset"], _no(measure.get("name")), not pseudo, "Long" if pseudo else stored, measure.get("format"),
                unit, registry.get(unit, {}).get("label_no") if unit else None, _no(measure.get("description")) or "N/A",
            )
    got_text = {r.job_id: (r.population, r.measure_label, r.measure_description) for r in D.localized_text(spark, tables).collect()}
    assert got_text == want_text
    got_vars = {r.job_id: tuple(r)[1:] for r in Doc.transform_variables(spark, tables).collect()}
    assert got_vars == want_vars


def test_time_attributes_and_successor_chains(spark, data_root):
    tables = f"{data_root}/sf0.1"
    docs = {}
    for r in _rows(tables, "released_metadata"):
        docs[(r["store"], r["name"])] = json.loads(r["doc"])
    want_attrs = {}
    for key, doc in docs.items():
        attrs = doc.get("attributeVariables") or []
        start = next((a["name"] for a in attrs if a.get("variableRole") == "Start"), None)
        stop = next((a["name"] for a in attrs if a.get("variableRole") == "Stop"), None)
        want_attrs[key] = (start, stop, len(attrs) - (start is not None) - (stop is not None))
    got_attrs = {(r.store, r.name): (r.start_attribute, r.stop_attribute, r.dropped) for r in Doc.select_time_attributes(spark, tables).collect()}
    assert got_attrs == want_attrs

    edges = {}
    for (store, name), doc in docs.items():
        edges[(store, name)] = [s for s in ((doc.get("temporalEnd") or {}).get("successors") or []) if s is not None]
    want = set()
    for (store, name) in docs:
        seen, queue = {}, deque([(name, 0)])
        while queue:
            node, depth = queue.popleft()
            for nxt in edges.get((store, node), []):
                if nxt not in seen:
                    seen[nxt] = depth + 1
                    queue.append((nxt, depth + 1))
        want |= {(store, name, s, d) for s, d in seen.items()}
    got = {tuple(r) for r in Doc.successor_chains(spark, tables).collect()}
    assert got == want


def test_values_outside_code_list(spark, data_root):
    tables = f"{data_root}/sf0.01"
    lists = {}
    for r in _rows(tables, "deliveries"):
        doc = _doc(r["doc"])
        domain = (((doc or {}).get("measureVariables") or [{}])[0] or {}).get("valueDomain") or {}
        codes = domain.get("codeList")
        if doc is None or not codes or any(c.get("validFrom") is None for c in codes):
            continue
        sentinels = {s.get("code") for s in domain.get("sentinelAndMissingValues") or []}
        lists[r["job_id"]] = ([(c.get("code"), _day(c.get("validFrom")), _day(c.get("validUntil"))) for c in codes], sentinels, doc["temporalityType"])
    obs = D.normalize_observations(spark, tables).collect()
    want = set()
    for o in obs:
        if o.job_id not in lists:
            continue
        codes, sentinels, temporality = lists[o.job_id]
        day = o.stop_epoch_days if temporality == "FIXED" else o.start_epoch_days
        valid = any(c == o.value and f is not None and f <= day and (u is None or day <= u) for c, f, u in codes)
        if not valid and o.value not in sentinels:
            want.add((o.job_id, o.line_no, o.value))
    got = {tuple(r) for r in D.values_outside_code_list(spark, tables).collect()}
    assert got == want


def test_publishable_rows_at_the_smallest_scale(spark, data_root):
    tables = f"{data_root}/sf0.001"
    accepted = {r.job_id for r in D.validation_gate(spark, tables).collect() if r.accepted}
    assert accepted
    plan = {r.job_id: (r.id_type, r.measure_id_type) for r in I.plan_pseudonymization(spark, tables).collect()}
    known = {}
    for r in _rows(tables, "pseudonyms"):
        known.setdefault((r["id_type"], r["identifier"]), set()).add(r["pseudonym"])

    def pseudonym(id_type, identifier):
        found = known.get((id_type, identifier))
        if found is not None:
            return next(iter(found)) if len(found) == 1 else None
        digest = hmac.new(b"demo-key", f"{id_type}:{identifier}".encode(), hashlib.sha256).digest()
        return int.from_bytes(digest[:6], "big")

    obs = [o for o in D.normalize_observations(spark, tables).collect() if o.job_id in accepted]
    want = set()
    for o in obs:
        id_type, measure_id_type = plan[o.job_id]
        unit_p = pseudonym(id_type, o.unit_id) if id_type else None
        value_p = pseudonym(measure_id_type, o.value) if measure_id_type else None
        want.add((o.job_id, o.line_no, None if id_type else o.unit_id, unit_p, None if measure_id_type else o.value, value_p,
                  o.start_epoch_days, o.stop_epoch_days, o.start_year))
    got = {tuple(r) for r in I.pseudonymize_dataset(spark, tables).collect()}
    assert got == want


def test_year_partitions_hold_every_yearly_observation(spark, data_root, run_dir):
    tables = f"{data_root}/sf0.01"
    counts = {}
    for o in D.normalize_observations(spark, tables).collect():
        if o.start_year is not None:
            counts[(o.job_id, o.start_year)] = counts.get((o.job_id, o.start_year), 0) + 1
    got = {(r.job_id, r.start_year): r.rows for r in I.write_year_partitions(spark, tables, out_dir=run_dir).collect()}
    assert got == counts
