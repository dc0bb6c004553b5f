"""The one-pass fault summary agrees with the line-level checks it summarizes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regkit.operators import rows as R
from regkit.operators import validate as V
from regkit.operators.deliveries import usable_profile
from regkit.plans import deliveries as D
from regkit.sources.tables import read_table
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_line_level_checks(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    lines = read_table(spark, tables, "delivery_lines")
    deliveries = read_table(spark, tables, "deliveries")
    profile = usable_profile(deliveries)
    expected = V.violation_report(
        R.check_delivery_rows(lines, profile),
        R.find_duplicate_keys(lines, profile),
        V.check_metadata(deliveries, read_table(spark, tables, "unit_types")),
    )
    assert_same_rows(D.violation_report(spark, tables), expected.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gate_accepts_only_faultless_deliveries_with_lines(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    gate = {r.job_id: (r.accepted, r.violations) for r in D.validation_gate(spark, tables).collect()}
    report = {}
    for r in D.violation_report(spark, tables).collect():
        report[r.job_id] = report.get(r.job_id, 0) + r.n
    with_lines = {r.job_id for r in read_table(spark, tables, "delivery_lines").select("job_id").distinct().collect()}
    imports = {r.job_id for r in read_table(spark, tables, "deliveries").where(F.col("operation").isin("ADD", "CHANGE")).collect()}
    assert gate.keys() == imports
    for job_id, (accepted, violations) in gate.items():
        assert violations == report.get(job_id, 0)
        assert accepted == (violations == 0 and job_id in with_lines)
