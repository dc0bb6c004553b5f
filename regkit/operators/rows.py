"""Row checks, duplicate keys and typed observations of delivery lines.

Rules a line can break, judged on its verbatim fields:

* ``malformed``   not exactly ``unit_id;value;start;stop;`` (then no other rule)
* ``empty_id``, ``empty_value``
* ``bad_value``   value not of the data type (LONG: ``-?digits`` within 64 bits,
  DOUBLE: ``-?digits`` with optional ``.digits``, DATE: a real ``YYYY-MM-DD``)
* ``bad_date``    a non-empty start or stop that is not a real ``YYYY-MM-DD`` date
* ``date_range``  a real start or stop outside what 16-bit day numbers hold
* ``shape``       judged when the dates are real: FIXED has no start and a stop, STATUS
  both and equal, ACCUMULATED both with stop >= start, EVENT a start and stop >= start
  if present
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regkit.functions.dates import MAX_SHORT_DAY, MIN_SHORT_DAY, is_real_date, real_date
from regkit.operators.deliveries import YEARLY_PARTITIONED, join_deliveries
from regkit.sources.delivery_lines import distinct_lines, parse_lines

RULES = ("malformed", "empty_id", "empty_value", "bad_value", "bad_date", "date_range", "shape")
LONG_PATTERN = r"^-?[0-9]+\z"
DOUBLE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def value_fits(value: Column, data_type: Column) -> Column:
    """True when a non-null value text is valid for the data type."""
    return (
        F.when(data_type == "LONG", value.rlike(LONG_PATTERN) & value.try_cast("bigint").isNotNull())
        .when(data_type == "DOUBLE", value.rlike(DOUBLE_PATTERN))
        .when(data_type == "DATE", is_real_date(value))
        .otherwise(F.lit(True))
    )


def _out_of_range(day: Column) -> Column:
    return F.coalesce((day < MIN_SHORT_DAY) | (day > MAX_SHORT_DAY), F.lit(False))


def shape_fits(start: Column, stop: Column, temporality: Column) -> Column:
    """Whether real start/stop dates have the shape the temporality requires."""
    return (
        F.when(temporality == "FIXED", start.isNull() & stop.isNotNull())
        .when(temporality == "STATUS", start.isNotNull() & stop.isNotNull() & (start == stop))
        .when(temporality == "ACCUMULATED", start.isNotNull() & stop.isNotNull() & (stop >= start))
        .when(temporality == "EVENT", start.isNotNull() & (stop.isNull() | (stop >= start)))
        .otherwise(F.lit(True))
    )


def rule_flags(start_date: Column, stop_date: Column, value_ok: Column, temporality: Column) -> dict[str, Column]:
    """One non-null boolean per rule, from parsed fields and their precomputed checks."""
    unit_id, value, start, stop = F.col("unit_id"), F.col("value"), F.col("start"), F.col("stop")
    malformed = F.col("malformed")
    well_formed = ~malformed
    bad_date = (start.isNotNull() & start_date.isNull()) | (stop.isNotNull() & stop_date.isNull())
    date_range = _out_of_range(F.unix_date(start_date)) | _out_of_range(F.unix_date(stop_date))
    flags = {
        "malformed": malformed,
        "empty_id": well_formed & unit_id.isNull(),
        "empty_value": well_formed & value.isNull(),
        "bad_value": well_formed & value.isNotNull() & ~value_ok,
        "bad_date": well_formed & bad_date,
        "date_range": well_formed & date_range,
        "shape": well_formed & ~bad_date & ~shape_fits(start_date, stop_date, temporality),
    }
    return {rule: F.coalesce(flag, F.lit(False)) for rule, flag in flags.items()}


def rules_array(flags: dict[str, Column]) -> Column:
    """``array<string>`` of the rules whose flag is set, in rule order.

    Built with ``concat_ws`` and ``split`` rather than a lambda, so it stays inside
    whole-stage code generation.
    """
    listed = F.concat_ws(",", *[F.when(flag, F.lit(rule)) for rule, flag in flags.items()])
    return F.when(listed == "", F.array().cast("array<string>")).otherwise(F.split(listed, ","))


def rules_from(start_date: Column, stop_date: Column, value_ok: Column, temporality: Column) -> Column:
    """``array<string>`` of broken rules from parsed fields and their precomputed checks."""
    return rules_array(rule_flags(start_date, stop_date, value_ok, temporality))


def line_rules(temporality: Column, data_type: Column) -> Column:
    """``array<string>`` of the rules a parsed line breaks (columns of :func:`parse_lines`)."""
    return rules_from(
        real_date(F.col("start")), real_date(F.col("stop")), value_fits(F.col("value"), data_type), temporality
    )


def with_rules(parsed: DataFrame) -> DataFrame:
    """Add ``start_date``, ``stop_date`` and ``rules`` to parsed lines with temporality and data type.

    The parses come from a one-row ``inline``, which filters on the rules are not moved below.
    So each text is parsed once, and the generated code stays small enough to be compiled.
    """
    parses = F.struct(
        real_date(F.col("start")).alias("start_date"),
        real_date(F.col("stop")).alias("stop_date"),
        value_fits(F.col("value"), F.col("data_type")).alias("_value_ok"),
    )
    checked = parsed.select("*", F.inline(F.array(parses)))
    flags = rule_flags(F.col("start_date"), F.col("stop_date"), F.col("_value_ok"), F.col("temporality"))
    flagged = checked.select("*", *[flag.alias(f"_is_{rule}") for rule, flag in flags.items()])
    rules = rules_array({rule: F.col(f"_is_{rule}") for rule in flags})
    return flagged.withColumn("rules", rules).drop("_value_ok")


def checked_lines(lines: DataFrame, profile: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Parsed lines of usable deliveries with ``temporality``, ``data_type`` and ``rules``.

    ``profile`` holds ``job_id, temporality, data_type`` of the usable deliveries.  The
    lines of one delivery are spread over several join keys, so a large delivery never
    meets in one task.
    """
    source = distinct_lines(lines) if deduplicate else lines
    parsed = parse_lines(source.select("job_id", "line_no", "line"))
    return with_rules(join_deliveries(parsed, profile))


def check_delivery_rows(lines: DataFrame, profile: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One row per distinct line and broken rule: ``job_id, line_no, rule``.

    Repeated loads of a line break the same rules, so raw rows are checked as they come
    and only the (few) violations are deduplicated.  With ``deduplicated`` the lines
    are already distinct (shared with other steps) and no further shuffle is needed.
    """
    checked = checked_lines(lines, profile, deduplicate=False)
    exploded = checked.select("job_id", "line_no", F.explode_outer("rules").alias("rule"))
    violations = exploded.where(F.col("rule").isNotNull())
    return violations if deduplicated else violations.distinct()


def normalize_observations(lines: DataFrame, profile: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Typed observations of the lines that break no rule.

    Exactly one of ``value_long``, ``value_double`` and ``value_date`` is set, by data
    type (none for STRING).  Day numbers are 16-bit, ``start_year`` is set for the
    yearly-partitioned temporalities.  ``temporality`` and ``data_type`` are kept for
    later steps.  Casts give null instead of failing, as Spark may evaluate them on lines that are left out.
    """
    checked = checked_lines(lines, profile, deduplicate=not deduplicated)
    checked = checked.where(~reduce(or_, [F.col(f"_is_{rule}") for rule in RULES]))
    data_type, temporality = F.col("data_type"), F.col("temporality")
    value = F.col("value")
    return checked.select(
        "job_id",
        "line_no",
        "unit_id",
        "value",
        F.when(data_type == "LONG", value.try_cast("bigint")).alias("value_long"),
        F.when(data_type == "DOUBLE", value.try_cast("double")).alias("value_double"),
        F.when(data_type == "DATE", F.unix_date(value.try_cast("date"))).alias("value_date"),
        F.unix_date(F.col("start_date")).cast("short").alias("start_epoch_days"),
        F.unix_date(F.col("stop_date")).cast("short").alias("stop_epoch_days"),
        F.when(temporality.isin(*YEARLY_PARTITIONED), F.substring("start", 1, 4)).alias("start_year"),
        "temporality",
        "data_type",
    )


OBSERVATION_COLUMNS = (
    "job_id",
    "line_no",
    "unit_id",
    "value",
    "value_long",
    "value_double",
    "value_date",
    "start_epoch_days",
    "stop_epoch_days",
    "start_year",
)


def find_duplicate_keys(lines: DataFrame, profile: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Observation keys held by two or more distinct line numbers of one delivery.

    The key is ``unit_id`` for FIXED data and ``(unit_id, start)`` otherwise, as exact
    text.  Distinct line numbers are counted, so loading a line twice is not a repeat;
    with ``deduplicated`` lines a plain count suffices.
    """
    parsed = parse_lines(lines.select("job_id", "line_no", "line"))
    keyed = (
        join_deliveries(parsed.where(~F.col("malformed") & F.col("unit_id").isNotNull()), profile)
        .select(
            "job_id",
            "unit_id",
            F.when(F.col("temporality") != "FIXED", F.col("start")).alias("start"),
            "line_no",
        )
    )
    n = F.count("*") if deduplicated else F.count("line_no")
    if not deduplicated:
        # Hardly any rows are equal, so the tasks that read large files do not collect them first.
        # With their number given, the tasks after them are not merged, and each keeps few keys in memory.
        tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        keyed = keyed.repartition(tasks, *keyed.columns).distinct()
    counted = keyed.groupBy("job_id", "unit_id", "start").agg(n.alias("lines"))
    return counted.where(F.col("lines") >= 2)


def conform_schema(df: DataFrame) -> DataFrame:
    """Narrow both day columns to 16 bits and make ``start_year`` a string, if present.

    A day outside the 16-bit range raises instead of wrapping around.
    """
    out = df
    for name in ("start_epoch_days", "stop_epoch_days"):
        if name in out.columns:
            out = out.withColumn(name, F.col(name).cast("short"))
    if "start_year" in out.columns:
        out = out.withColumn("start_year", F.col("start_year").cast("string"))
    return out


def fault_summary(lines: DataFrame, profile: DataFrame) -> DataFrame:
    """Per usable delivery: distinct lines, lines breaking each rule, and repeated keys.

    One pass over distinct ``lines``: the lines are counted per observation key (with
    each rule's count alongside), then per delivery.  Both steps aggregate map-side, so a
    delivery or key holding a large share of the lines only moves partial counts.
    Output: ``job_id, lines, duplicate_keys`` and one count column per rule.
    """
    checked = checked_lines(lines, profile, deduplicate=False)
    unit_key = F.when(~F.col("malformed") & F.col("unit_id").isNotNull(), F.col("unit_id"))
    start_key = F.when(F.col("temporality") != "FIXED", F.col("start"))
    flags = [F.col(f"_is_{rule}").cast("long").alias(rule) for rule in RULES]
    keyed = checked.select("job_id", unit_key.alias("unit_key"), start_key.alias("start_key"), *flags)
    per_key = keyed.groupBy("job_id", "unit_key", "start_key").agg(
        F.count("*").alias("n"), *[F.sum(rule).alias(rule) for rule in RULES]
    )
    repeated = F.when(F.col("unit_key").isNotNull() & (F.col("n") >= 2), 1).otherwise(0)
    return per_key.groupBy("job_id").agg(
        F.sum("n").alias("lines"),
        F.sum(repeated).cast("long").alias("duplicate_keys"),
        *[F.sum(rule).alias(rule) for rule in RULES],
    )
