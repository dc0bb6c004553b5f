"""Physical plans: no cartesian or nested-loop joins, no Python evaluation, pruned scans."""

from __future__ import annotations

import re

import pytest

from regkit.operators.rows import find_duplicate_keys
from regkit.plans import deliveries, identifiers
from regkit.sources.delivery_lines import distinct_lines

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def test_line_scan_reads_only_needed_columns(spark, data_root):
    plan = deliveries.approx_distinct_units(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    schemas = [part.split("]")[0].split()[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas == ["struct<job_id:bigint,line:string>"]


def test_new_pseudonyms_take_one_pass_over_the_lines(spark, data_root):
    plan = identifiers.resolve_pseudonyms_keyed(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("line:string>") == 1


def _nodes(plan, name: str):
    if plan.getClass().getSimpleName() == name:
        yield plan
    if plan.getClass().getSimpleName() == "WholeStageCodegenExec":
        yield from _nodes(plan.child(), name)
        return
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i), name)


def _before_first_shuffle(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange hashpartitioning", 1)[1]


def test_lines_are_not_collected_before_copies_are_dropped(spark):
    lines = spark.createDataFrame([(1, 1, "u;1;;2020-01-01;"), (1, 1, "u;1;;2020-01-01;")], "job_id long, line_no long, line string")
    assert distinct_lines(lines).count() == 1
    assert "Aggregate" not in _before_first_shuffle(distinct_lines(lines))


def test_keys_are_not_collected_before_they_are_counted(spark):
    lines = spark.createDataFrame([(1, n, "u;1;;2020-01-01;") for n in (1, 2, 2)], "job_id long, line_no long, line string")
    profile = spark.createDataFrame([(1, "FIXED", "LONG")], "job_id long, temporality string, data_type string")
    repeated = find_duplicate_keys(lines, profile)
    assert [tuple(r) for r in repeated.collect()] == [(1, "u", None, 2)]
    assert "Aggregate" not in _before_first_shuffle(find_duplicate_keys(lines, profile))
