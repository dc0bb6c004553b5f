"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import math

import duckdb

CATALOG_TABLES = (
    "jobs",
    "deliveries",
    "delivery_lines",
    "unit_types",
    "pseudonyms",
    "released_metadata",
    "release_log",
    "draft_changes",
    "published_data",
    "data_files",
)


def duck_catalog(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with each catalog table as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in CATALOG_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def normalized(rows) -> list[tuple]:
    """Rows as sorted tuples with floats rounded and timestamps in naive UTC."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def assert_same_rows(spark_df, expected_rows) -> None:
    got = normalized(spark_df.collect())
    want = normalized(expected_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
