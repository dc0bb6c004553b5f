"""Streaming jobs over the delivery lines of a catalog folder."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from regkit.operators.deliveries import usable_profile
from regkit.session import new_run_dir
from regkit.sources.tables import read_table, table_path
from regkit.streaming import lines as S
from regkit.streaming.settlement import Settlement


def _lines(tables_dir: str) -> str:
    """The line table as a path pattern: a stream takes no single file, but a pattern may name one or a folder."""
    return table_path(tables_dir, "delivery_lines")[:-1] + "[t]"


def _dirs(spark: SparkSession, label: str, run_dir: str | None) -> tuple[str, str]:
    run_dir = run_dir or new_run_dir(spark, label)
    return f"{run_dir}/sink", f"{run_dir}/checkpoint"


def stream_dedup_lines(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Each delivery line once, written to a sink table by a resumable stream."""
    sink, checkpoint = _dirs(spark, "stream-dedup", run_dir)
    return S.dedup_lines(spark, _lines(tables_dir), sink, checkpoint)


def stream_line_validation(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Lines seen and lines with faults per usable delivery, counted as they arrive."""
    sink, checkpoint = _dirs(spark, "stream-validation", run_dir)
    profile = usable_profile(read_table(spark, tables_dir, "deliveries"))
    return S.line_validation(spark, _lines(tables_dir), profile, sink, checkpoint)


def stream_arrival_windows(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Distinct lines per delivery and hour of arrival, late chunks included."""
    sink, checkpoint = _dirs(spark, "stream-windows", run_dir)
    return S.arrival_windows(spark, _lines(tables_dir), sink, checkpoint)


def settle_deliveries(
    spark: SparkSession,
    tables_dir: str,
    run_dir: str | None = None,
    quiet: timedelta = timedelta(hours=6),
    disorder: timedelta = timedelta(days=1),
    ended: bool = True,
) -> DataFrame:
    """A verdict on each import delivery once its lines have stopped arriving for ``quiet``; later lines are set aside.

    With ``ended`` false, deliveries that may still get lines wait for the next run in the same ``run_dir``.
    """
    deliveries, unit_types = (read_table(spark, tables_dir, name) for name in ("deliveries", "unit_types"))
    settlement = Settlement(deliveries, unit_types, run_dir or new_run_dir(spark, "settlement"), quiet, disorder)
    return settlement.run(_lines(tables_dir), ended)
