"""Validity periods of time-varying code lists.

A code list's intervals overlap; publishing needs disjoint consecutive periods, each
listing the codes valid throughout it.  Boundaries are every ``validFrom`` and every
``validUntil + 1``; each starts a period that stops the day before the next.  The last
boundary starts an open period, kept only if some code has no ``validUntil``.

Membership is not found by pairing every code with every period: each code covers a
contiguous run of period numbers (from the period starting at its ``validFrom`` to the
one ending at its ``validUntil``), so the run is generated directly and joined on
``(job_id, seq)``.  Work is proportional to the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regkit.functions.dates import MIN_SHORT_DAY, strict_epoch_days
from regkit.functions.text import localized_text
from regkit.operators.deliveries import join_deliveries, repeat_facts, spread_rows


def code_lists(parsed: DataFrame) -> DataFrame:
    """Code entries ``(job_id, pos, code, category, valid_from, valid_until)``.

    Taken from the measure's code list of every parsed document whose list is non-empty
    and whose entries all have ``validFrom``.  Repeated codes are kept.
    """
    codes = F.get(F.col("d.measureVariables"), 0)["valueDomain"]["codeList"]
    eligible = parsed.where(
        F.col("parsed") & (F.size(codes) > 0) & ~F.exists(codes, lambda c: c["validFrom"].isNull())
    )
    exploded = eligible.select("job_id", F.posexplode(codes).alias("pos", "c"))
    return exploded.select(
        "job_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("c.code").alias("code"),
        localized_text(F.col("c.categoryTitle")).alias("category"),
        strict_epoch_days(F.col("c.validFrom")).alias("valid_from"),
        strict_epoch_days(F.col("c.validUntil")).alias("valid_until"),
        F.col("c.validUntil").isNull().alias("open_ended"),
    )


def sentinel_lists(parsed: DataFrame) -> DataFrame:
    """Sentinel and missing-value codes per document, in order: ``job_id, sentinels, categories``."""
    sentinels = F.get(F.col("d.measureVariables"), 0)["valueDomain"]["sentinelAndMissingValues"]
    return parsed.where("parsed").select(
        "job_id",
        F.coalesce(F.transform(sentinels, lambda s: s["code"]), F.array().cast("array<string>")).alias("sentinels"),
        F.coalesce(
            F.transform(sentinels, lambda s: localized_text(s["categoryTitle"])), F.array().cast("array<string>")
        ).alias("sentinel_categories"),
    )


def segment_validity(codes: DataFrame) -> DataFrame:
    """Disjoint consecutive periods per code list: ``job_id, period_start, period_stop, seq``."""
    bounds = codes.select("job_id", F.col("valid_from").alias("b")).unionByName(
        codes.where(F.col("valid_until").isNotNull()).select("job_id", (F.col("valid_until") + 1).alias("b"))
    ).where(F.col("b").isNotNull()).distinct()
    keeps_open = codes.groupBy("job_id").agg(F.max("open_ended").alias("keeps_open"))
    ordered = Window.partitionBy("job_id").orderBy("b")
    periods = bounds.select(
        "job_id",
        F.col("b").alias("period_start"),
        (F.lead("b").over(ordered) - 1).alias("period_stop"),
        (F.row_number().over(ordered) - 1).cast("int").alias("seq"),
    )
    return (
        periods.join(keeps_open, "job_id")
        .where(F.col("period_stop").isNotNull() | F.col("keeps_open"))
        .select("job_id", F.col("period_start").cast("int"), F.col("period_stop").cast("int"), "seq")
    )


def period_members(codes: DataFrame, periods: DataFrame) -> DataFrame:
    """``(job_id, seq, pos, code, category)`` for every code valid throughout a period.

    A code belongs to a period when ``validFrom <= start`` and its ``validUntil`` is
    open or not before the period's stop.
    """
    starts = periods.select("job_id", F.col("period_start").alias("valid_from"), F.col("seq").alias("first_seq"))
    stops = periods.select("job_id", F.col("period_stop").alias("valid_until"), F.col("seq").alias("end_seq"))
    last = periods.groupBy("job_id").agg(F.max("seq").alias("last_seq"))
    ranged = (
        codes.join(starts, ["job_id", "valid_from"])
        .join(stops, ["job_id", "valid_until"], "left")
        .join(last, "job_id")
        .select(
            "job_id",
            "pos",
            "code",
            "category",
            "first_seq",
            F.when(F.col("valid_until").isNull(), F.col("last_seq")).otherwise(F.col("end_seq")).alias("end_seq"),
        )
        .where(F.col("end_seq") >= F.col("first_seq"))
    )
    return ranged.select(
        "job_id", F.explode(F.sequence("first_seq", "end_seq")).alias("seq"), "pos", "code", "category"
    )


def codes_per_period(codes: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period: the belonging codes in list order (``codes`` array and ``n_codes``).

    A period no code covers still gives a row with an empty list.
    """
    members = period_members(codes, periods)
    listed = members.groupBy("job_id", "seq").agg(
        F.array_sort(F.collect_list(F.struct("pos", "code", "category"))).alias("entries")
    )
    joined = periods.join(listed, ["job_id", "seq"], "left")
    entries = F.coalesce(
        F.col("entries"), F.array().cast("array<struct<pos:int,code:string,category:string>>")
    )
    return joined.select(
        "job_id",
        "seq",
        "period_start",
        "period_stop",
        F.transform(entries, lambda e: e["code"]).alias("code_list"),
        F.transform(entries, lambda e: e["category"]).alias("category_list"),
    )


def append_sentinels(period_codes: DataFrame, sentinels: DataFrame) -> DataFrame:
    """Append each list's sentinel codes to every period and list them as missing values."""
    joined = period_codes.join(sentinels, "job_id", "left")
    empty = F.array().cast("array<string>")
    sent = F.coalesce(F.col("sentinels"), empty)
    return joined.select(
        "job_id",
        "seq",
        "period_start",
        "period_stop",
        F.concat("code_list", sent).alias("all_codes"),
        F.concat("category_list", F.coalesce(F.col("sentinel_categories"), empty)).alias("all_categories"),
        F.size("code_list").alias("n_codes"),
        sent.alias("missing_values"),
    )


# Codes grow with the deliveries, so they are repeated for a few join keys only.
CODE_PARTS = 8


def codes_in_force(observations: DataFrame, codes: DataFrame, sentinels: DataFrame) -> DataFrame:
    """Observations whose value is neither a code in force on their day nor a sentinel.

    The day is the start, or the stop for FIXED data.  A sentinel counts as a code in force on
    every day, so one join on ``(job_id, value)`` with a residual date test does both checks.  There
    are many codes, so they are never sent to every task; a frequent code of a large delivery is
    spread over a few join keys.
    """
    day = F.when(F.col("temporality") == "FIXED", F.col("stop_epoch_days")).otherwise(F.col("start_epoch_days"))
    obs = join_deliveries(observations, codes.select("job_id").distinct()).select("job_id", "line_no", "value", day.cast("int").alias("day"))
    always = sentinels.select("job_id", F.explode("sentinels").alias("code"), F.lit(MIN_SHORT_DAY).alias("valid_from"), F.lit(None).cast("int").alias("valid_until"))
    valid = codes.select("job_id", "code", "valid_from", "valid_until").unionByName(always).select(
        F.col("job_id").alias("j"), F.col("code").alias("c"), F.col("valid_from").alias("f"), F.col("valid_until").alias("u")
    )
    obs, valid = spread_rows(obs, F.col("line_no"), CODE_PARTS), repeat_facts(valid, CODE_PARTS).withColumnRenamed("_part", "p")
    in_force = (F.col("f") <= F.col("day")) & (F.col("u").isNull() | (F.col("day") <= F.col("u")))
    same_code = (F.col("job_id") == F.col("j")) & (F.col("_part") == F.col("p")) & (F.col("value") == F.col("c"))
    return obs.join(valid.hint("merge"), same_code & in_force, "left_anti").select("job_id", "line_no", "value")


OPEN_END = 2**31 - 1


def overlapping_spells(spells: DataFrame) -> DataFrame:
    """Spells that start before an earlier spell of the same unit has ended.

    Spells of a unit are ordered by start day, then line number; an open spell (no stop)
    never ends.  Rather than one window over all spells of a unit, which would put a unit
    with very many spells into one task, spells are first reduced per ``(job_id,
    unit_id, start day)``: every spell after the first of its day overlaps that first one
    (stops are never before starts), and the first overlaps when an earlier day's spell
    reaches its start.  The window then runs over distinct start days of a unit, at most
    65,536 of them.  Input: ``job_id, line_no, unit_id, start_epoch_days,
    stop_epoch_days``.
    """
    stop = F.coalesce(F.col("stop_epoch_days").cast("int"), F.lit(OPEN_END))
    keyed = spells.select("job_id", "line_no", "unit_id", F.col("start_epoch_days").cast("int").alias("day"), stop.alias("reach"))
    per_day = keyed.groupBy("job_id", "unit_id", "day").agg(F.min("line_no").alias("first_line"), F.max("reach").alias("reach"))
    earlier_days = Window.partitionBy("job_id", "unit_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_day.select(
        "job_id", "unit_id", "day", "first_line", F.max("reach").over(earlier_days).alias("carried")
    )
    joined = keyed.join(carried, ["job_id", "unit_id", "day"])
    overlaps = (F.col("line_no") != F.col("first_line")) | F.coalesce(F.col("carried") >= F.col("day"), F.lit(False))
    return joined.where(overlaps).select("job_id", "line_no", "unit_id")
