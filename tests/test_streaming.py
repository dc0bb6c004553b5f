"""Streaming line jobs: equal to batch results and resumable without double counting."""

from __future__ import annotations

import datetime
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from regkit.streaming import lines as S

T0 = datetime.datetime(2026, 9, 1, 8, 0)


def _write(spark, folder, rows, name):
    df = spark.createDataFrame(rows, S.LINE_SCHEMA)
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def test_dedup_and_windows_resume(spark, run_dir):
    source = f"{run_dir}/incoming"
    first = [(1, n, f"l{n}", T0 + datetime.timedelta(minutes=n)) for n in range(1, 6)]
    # A repeated load of lines 2 and 3, and a chunk arriving two days late.
    second = [first[1], first[2], (1, 6, "l6", T0 + datetime.timedelta(days=2)), (2, 1, "l1", T0)]
    _write(spark, source, first, "part1")
    out1 = S.dedup_lines(spark, f"{source}/*", f"{run_dir}/sink", f"{run_dir}/ckpt")
    assert out1.count() == 5
    windows1 = S.arrival_windows(spark, f"{source}/*", f"{run_dir}/wsink", f"{run_dir}/wckpt")
    assert {(r.job_id, r.lines) for r in windows1.collect()} == {(1, 5)}

    _write(spark, source, second, "part2")
    out2 = S.dedup_lines(spark, f"{source}/*", f"{run_dir}/sink", f"{run_dir}/ckpt")
    assert sorted((r.job_id, r.line_no) for r in out2.collect()) == [(1, 1), (1, 2), (1, 3), (1, 4), (1, 5), (1, 6), (2, 1)]
    windows2 = S.arrival_windows(spark, f"{source}/*", f"{run_dir}/wsink", f"{run_dir}/wckpt")
    got = {(r.job_id, r.window_start, r.lines) for r in windows2.collect()}
    assert got == {(1, T0, 5), (1, T0 + datetime.timedelta(days=2), 1), (2, T0, 1)}


def test_line_validation_equals_batch(spark, data_root, run_dir):
    from regkit.operators.deliveries import usable_profile
    from regkit.operators.rows import check_delivery_rows
    from regkit.sources.tables import read_table

    tables = f"{data_root}/sf0.001"
    profile = usable_profile(read_table(spark, tables, "deliveries"))
    got = {tuple(r) for r in S.line_validation(spark, f"{tables}/delivery_lines.parque[t]", profile, f"{run_dir}/sink", f"{run_dir}/ckpt").collect()}
    lines = read_table(spark, tables, "delivery_lines")
    seen = lines.join(profile, "job_id").groupBy("job_id").agg(F.count_distinct("line_no").alias("lines"))
    bad = check_delivery_rows(lines, profile).groupBy("job_id").agg(F.count_distinct("line_no").alias("bad_lines"))
    every = profile.select("job_id").join(seen, "job_id", "left").join(bad, "job_id", "left")
    want = {(r.job_id, r.lines or 0, r.bad_lines or 0) for r in every.collect()}
    assert got == want


def test_streams_read_a_table_of_many_files(spark, data_root, run_dir):
    from regkit.plans import streams
    from regkit.sources.tables import read_table

    tables = f"{data_root}/sf0.001"
    read_table(spark, tables, "delivery_lines").repartition(5).write.parquet(f"{run_dir}/tables/delivery_lines.parquet")
    read_table(spark, tables, "deliveries").write.parquet(f"{run_dir}/tables/deliveries.parquet")
    for job in (streams.stream_dedup_lines, streams.stream_line_validation, streams.stream_arrival_windows):
        one = sorted(map(tuple, job(spark, tables, f"{run_dir}/{job.__name__}-one").collect()))
        many = sorted(map(tuple, job(spark, f"{run_dir}/tables", f"{run_dir}/{job.__name__}-many").collect()))
        assert one == many and one


@pytest.mark.parametrize("half_written", [False, True])
def test_windows_resume_inside_an_epoch(spark, run_dir, half_written):
    source, sink, checkpoint = f"{run_dir}/incoming", f"{run_dir}/sink", f"{run_dir}/ckpt"
    for part in range(2):
        _write(spark, source, [(1, 10 * part + n, "l", T0 + datetime.timedelta(hours=part)) for n in range(5)], f"part{part}")
        S.arrival_windows(spark, f"{source}/*", sink, checkpoint)
    # A stop after the output was written, or while it was: the last commit record is missing.
    local = Path(sink.removeprefix("file:"))
    for record in ("1", ".1.crc"):
        os.remove(Path(checkpoint.removeprefix("file:")) / "commits" / record)
    if half_written:
        for file in (local / "epoch=1").iterdir():
            os.remove(file)
    got = {(r.window_start, r.lines) for r in S.arrival_windows(spark, f"{source}/*", sink, checkpoint).collect()}
    assert got == {(T0, 5), (T0 + datetime.timedelta(hours=1), 5)}
