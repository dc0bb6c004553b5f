"""Verdicts on deliveries that have gone quiet: equal to a plain version, in any order, across stops."""

from __future__ import annotations

import datetime
import os
import random
import shutil
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from regkit.operators import rows as R
from regkit.operators.deliveries import usable_profile
from regkit.operators.validate import check_metadata, validation_gate
from regkit.plans.streams import settle_deliveries
from regkit.sources.tables import read_table
from regkit.streaming.lines import LINE_SCHEMA
from regkit.streaming.settlement import Settlement

QUIET = datetime.timedelta(hours=6)
SECOND = datetime.timedelta(seconds=1)


@pytest.fixture(scope="module")
def catalog(spark, data_root):
    return {name: read_table(spark, f"{data_root}/sf0.001", name) for name in ("deliveries", "unit_types", "delivery_lines")}


def plain(spark, catalog, lines):
    """Verdicts from all rows at once; ``lines`` are Python tuples."""
    arrivals = defaultdict(set)
    for job_id, _, _, at in lines:
        arrivals[job_id].add(at)
    until = {job: min(t for t in times if not any(t < u <= t + QUIET for u in times)) for job, times in arrivals.items()}
    counted = {row for row in lines if row[3] <= until[row[0]]}
    frame = spark.createDataFrame([row[:3] for row in counted], "job_id bigint, line_no bigint, line string")
    deliveries = catalog["deliveries"]
    faults = R.fault_summary(frame, usable_profile(deliveries))
    gate = validation_gate(deliveries, faults, check_metadata(deliveries, catalog["unit_types"])).collect()

    def number(rows, job):
        return len({row[1] for row in rows if row[0] == job})

    late = set(lines) - counted
    return sorted(
        (v.job_id, until[v.job_id] + QUIET, number(counted, v.job_id), number(late, v.job_id), v.accepted, v.violations)
        for v in gate if v.job_id in until
    )


def test_equals_plain_version(spark, data_root, catalog):
    lines = [tuple(r) for r in catalog["delivery_lines"].select(*LINE_SCHEMA.names).collect()]
    got = sorted(map(tuple, settle_deliveries(spark, f"{data_root}/sf0.001").collect()))
    assert got == plain(spark, catalog, lines)


@pytest.fixture()
def paused(catalog):
    """Some lines of six deliveries, with made-up arrival times: pauses of just six hours and a little more, and copies."""
    jobs = [r[0] for r in catalog["delivery_lines"].groupBy("job_id").count().orderBy("job_id").limit(6).collect()]
    chosen = catalog["delivery_lines"].where(F.col("job_id").isin(jobs) & (F.col("line_no") <= 12))
    start = datetime.datetime(2026, 9, 1)
    pauses = [QUIET, QUIET + SECOND / 1000, QUIET * 3, SECOND, QUIET - SECOND, QUIET + SECOND]
    rows = []
    for job_id, line_no, line in chosen.select("job_id", "line_no", "line").distinct().collect():
        pause = pauses[jobs.index(job_id)]
        rows.append((job_id, line_no, line, start + SECOND * line_no + pause * (line_no // 5)))
    return rows + rows[::7]


def write(spark, rows, folder, name):
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_any_order_in_many_batches(spark, run_dir, catalog, paused):
    shuffled = random.Random(1).sample(paused, len(paused))
    for part in range(3):
        write(spark, shuffled[part::3], f"{run_dir}/incoming", f"part{part}")
    settlement = Settlement(catalog["deliveries"], catalog["unit_types"], f"{run_dir}/run", QUIET, datetime.timedelta(days=9))
    got = settlement.run(f"{run_dir}/incoming/*", max_files_per_trigger=1)
    assert sorted(map(tuple, got.collect())) == plain(spark, catalog, paused)


@pytest.mark.parametrize("stopped", [False, True])
def test_verdicts_come_once_and_late_lines_are_kept(spark, run_dir, catalog, paused, stopped):
    in_order = sorted(paused, key=lambda row: row[3])
    source, root = f"{run_dir}/incoming", f"{run_dir}/run"
    verdicts = {}
    for part, cut in enumerate([(0, 40), (40, 60), (60, None)]):
        write(spark, in_order[slice(*cut)], source, f"part{part}")
        settlement = Settlement(catalog["deliveries"], catalog["unit_types"], root, QUIET, SECOND * 0)
        found = {r.job_id: (r.settled_at, r.lines, r.accepted, r.violations) for r in settlement.run(f"{source}/*", ended=part == 2).collect()}
        assert verdicts.items() <= found.items()
        verdicts = found
        if stopped and part == 1:
            # As after a stop just before the end of the batch: its verdicts and the record of its end are missing.
            local = Path(root.removeprefix("file:"))
            shutil.rmtree(local / "verdicts" / "step=2")
            for record in ("1", ".1.crc"):
                os.remove(local / "checkpoint" / "commits" / record)
            verdicts = {}
    assert sorted(map(tuple, settlement.result().collect())) == plain(spark, catalog, paused)
    late = [tuple(r)[:2] for r in spark.read.parquet(f"{root}/late").collect()]
    assert late and len(late) == len(set(late))


def test_no_lines(spark, run_dir, catalog):
    write(spark, [], f"{run_dir}/incoming", "part0")
    settlement = Settlement(catalog["deliveries"], catalog["unit_types"], f"{run_dir}/run", QUIET, SECOND)
    assert settlement.run(f"{run_dir}/incoming/*").count() == 0
