"""Reports over published data and the lasting pseudonym map, against plain-Python versions."""

from __future__ import annotations

import json

from regkit.functions.versions import data_version
from regkit.plans import identifiers
from regkit.sources.tables import read_table


def test_pseudonyms_of_earlier_runs_stay(spark, data_root, run_dir):
    tables = f"{data_root}/sf0.001"
    added = identifiers.grow_pseudonym_map(spark, tables, map_dir=run_dir).collect()
    months = {r.job_id: r.received_at.strftime("%Y-%m") for r in read_table(spark, tables, "deliveries").collect()}
    first = {}
    for r in identifiers.unmapped_identifiers(spark, tables).collect():
        key = (r.id_type, r.identifier)
        first[key] = min(first.get(key, "9"), months[r.job_id])
    assert {(r.id_type, r.identifier): r.run for r in added} == first and first
    assert len({r.pseudonym for r in added}) == len(added)
    stored = spark.read.parquet(run_dir)
    assert stored.count() == len(added) and "run" in stored.columns
