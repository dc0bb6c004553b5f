"""Per-delivery facts read from the delivered metadata documents.

A delivery is *usable* for row checks when its document parses and both its
temporality and its measure's data type are known names (exact case).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regkit.sources.metadata_json import is_json_object, parse_input_doc

TEMPORALITIES = ("FIXED", "STATUS", "ACCUMULATED", "EVENT")
DATA_TYPES = ("STRING", "LONG", "DOUBLE", "DATE")
# Temporalities whose datasets are written as one folder per start year.
YEARLY_PARTITIONED = ("STATUS", "ACCUMULATED")
IMPORT_OPERATIONS = ("ADD", "CHANGE")


# One crowded key may hold a third of all rows; they are spread over so many join keys.
SPREAD = 64


def join_deliveries(rows: DataFrame, facts: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``facts``, with one small row per ``job_id``, to ``rows``, which may crowd on one of them."""
    return join_facts(rows, facts, ["job_id"], how)


def join_facts(rows: DataFrame, facts: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """:func:`join_deliveries` for small ``facts`` under any ``keys``.

    There are few facts, so each task gets them all once and the rows stay where they are.
    """
    return rows.join(F.broadcast(facts), keys, how)


def spread_rows(rows: DataFrame, spread_by: Column, parts: int = SPREAD) -> DataFrame:
    """Number the rows in ``_part``, to join them with :func:`repeat_facts` by that too."""
    return rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))


def repeat_facts(facts: DataFrame, parts: int = SPREAD) -> DataFrame:
    return facts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))


def parsed_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries with ``parsed`` and the typed input document ``d`` (null when unparsed)."""
    return deliveries.select(
        "job_id",
        "store",
        "dataset",
        "operation",
        is_json_object(F.col("doc")).alias("parsed"),
        parse_input_doc(F.col("doc")).alias("d"),
    )


def delivery_profile(deliveries: DataFrame) -> DataFrame:
    """One small row per delivery: temporality, data type, unit types and usability."""
    parsed = parsed_deliveries(deliveries)
    measure = F.get(F.col("d.measureVariables"), 0)
    temporality = F.col("d.temporalityType")
    data_type = measure["dataType"]
    return parsed.select(
        "job_id",
        "store",
        "dataset",
        "operation",
        "parsed",
        temporality.alias("temporality"),
        data_type.alias("data_type"),
        F.get(F.col("d.identifierVariables"), 0)["unitType"].alias("unit_type"),
        measure["unitType"].alias("measure_unit_type"),
        (
            F.col("parsed")
            & F.coalesce(temporality.isin(*TEMPORALITIES), F.lit(False))
            & F.coalesce(data_type.isin(*DATA_TYPES), F.lit(False))
        ).alias("usable"),
    )


def usable_profile(deliveries: DataFrame) -> DataFrame:
    """Temporality and data type of the usable deliveries only."""
    return delivery_profile(deliveries).where("usable").select("job_id", "temporality", "data_type")
