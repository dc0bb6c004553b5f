"""Raw delivery lines: headerless ``unit_id;value;start;stop;`` text.

A line is well formed when splitting at every ``;`` gives exactly five fields and the
fifth (after the trailing separator) is empty.  Fields are kept verbatim: no trimming,
case and leading zeros kept; an empty field becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("unit_id", "value", "start", "stop")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(job_id, line_no)``; rows equal in both are copies of one line.

    Since copies are equal in every column, a plain ``distinct`` over the three columns
    is the same as keeping one row per key, and it runs as a hash aggregation instead of a sort.
    Few lines have copies, so nothing is combined before the shuffle: the tasks that read
    large files would keep all their lines in memory for it.
    """
    columns = ("job_id", "line_no", "line")
    return lines.select(*columns).repartition(*columns).distinct()


def split_fields(parts: Column) -> list[Column]:
    """``[malformed, unit_id, value, start, stop]`` columns for a raw line's ``parts`` between the ``;``."""
    well_formed = (F.size(parts) == 5) & (F.get(parts, 4) == F.lit(""))
    malformed = ~F.coalesce(well_formed, F.lit(False))
    fields = [
        F.when(~malformed, F.nullif(F.get(parts, i), F.lit(""))).alias(name) for i, name in enumerate(FIELDS)
    ]
    return [malformed.alias("malformed"), *fields]


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ("job_id", "line_no")) -> DataFrame:
    """Split every line into its four fields and a ``malformed`` flag (no deduplication).

    Fields and filters on them use the exploded parts, so a line is split once, not once for each use.
    """
    parts = F.explode(F.array(F.split("line", ";", -1))).alias("_parts")
    return lines.select(*keep, parts).select(*keep, *split_fields(F.col("_parts")))


def parse_delivery_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line with its fields, null fields on malformed lines."""
    parsed = parse_lines(distinct_lines(lines.select("job_id", "line_no", "line")))
    return parsed.select("job_id", "line_no", "unit_id", "value", "start", "stop", "malformed")


def well_formed_lines(lines: DataFrame, keep: tuple[str, ...] = ("job_id", "line_no")) -> DataFrame:
    """Fields of the well-formed lines, not deduplicated."""
    return parse_lines(lines, keep).where(~F.col("malformed")).drop("malformed")
