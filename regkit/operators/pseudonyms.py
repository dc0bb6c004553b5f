"""Pseudonymization: which columns, which identifiers, and their integer pseudonyms.

Identifiers are looked up by exact text, so ``'0123'`` and ``'123'`` differ.  A column
is pseudonymized when the registry gives its unit type an identifier domain
(``id_type``).  The map of known pseudonyms is large and is never broadcast: it meets
the distinct identifiers in a shuffle join on ``(id_type, identifier)``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regkit.operators.deliveries import delivery_profile, join_deliveries
from regkit.sources.delivery_lines import well_formed_lines

DEFAULT_KEY = "demo-key"
PSEUDONYM_BITS = 48


def plan_pseudonymization(deliveries: DataFrame, unit_types: DataFrame) -> DataFrame:
    """Per parsed delivery: identifier domains of the unit id and the measure.

    ``needs_step`` is true when either unit type requires pseudonymization; which columns
    are replaced follows ``id_type`` and ``measure_id_type``.
    """
    profile = delivery_profile(deliveries).where("parsed")
    registry = unit_types.select("unit_type", "id_type", "requires_pseudonymization")
    unit = registry.select(
        F.col("unit_type"),
        F.col("id_type"),
        F.col("requires_pseudonymization").alias("unit_requires"),
        F.lit(True).alias("registered"),
    )
    measure = registry.select(
        F.col("unit_type").alias("measure_unit_type"),
        F.col("id_type").alias("measure_id_type"),
        F.col("requires_pseudonymization").alias("measure_requires"),
    )
    return (
        profile.select("job_id", "unit_type", "measure_unit_type")
        .join(unit, "unit_type", "left")
        .join(measure, "measure_unit_type", "left")
        .select(
            "job_id",
            "unit_type",
            "id_type",
            "measure_unit_type",
            "measure_id_type",
            F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
            (F.coalesce(F.col("unit_requires"), F.lit(False)) | F.coalesce(F.col("measure_requires"), F.lit(False))).alias(
                "needs_step"
            ),
        )
    )


def identifier_columns(rows: DataFrame, plan: DataFrame, keep: tuple[str, ...] = ("job_id",)) -> DataFrame:
    """``(*keep, column, id_type, identifier)`` for every pseudonymized field of ``rows``.

    ``rows`` has ``job_id, unit_id, value``; null fields are skipped.
    """
    domains = plan.select("job_id", "id_type", "measure_id_type").where(
        F.col("id_type").isNotNull() | F.col("measure_id_type").isNotNull()
    )
    joined = join_deliveries(rows, domains)
    pairs = F.array(
        F.struct(F.lit("unit_id").alias("column"), F.col("id_type").alias("id_type"), F.col("unit_id").alias("identifier")),
        F.struct(F.lit("value").alias("column"), F.col("measure_id_type").alias("id_type"), F.col("value").alias("identifier")),
    )
    exploded = joined.select(*keep, F.explode(pairs).alias("p")).select(*keep, "p.column", "p.id_type", "p.identifier")
    return exploded.where(F.col("id_type").isNotNull() & F.col("identifier").isNotNull())


def delivery_identifiers(lines: DataFrame, plan: DataFrame) -> DataFrame:
    """Distinct ``(job_id, column, id_type, identifier)`` of the well-formed lines."""
    rows = well_formed_lines(lines.select("job_id", "line_no", "line")).select("job_id", "unit_id", "value")
    return identifier_columns(rows, plan).distinct()


def distinct_identifiers(identifiers: DataFrame) -> DataFrame:
    """Distinct ``(id_type, identifier)`` over all deliveries and columns."""
    return identifiers.select("id_type", "identifier").distinct()


def map_summary(pseudonyms: DataFrame) -> DataFrame:
    """Per known ``(id_type, identifier)``: number of distinct pseudonyms and the single one.

    Repeated map rows count once; ``pseudonym`` is null when there are two or more.
    """
    grouped = pseudonyms.groupBy("id_type", "identifier").agg(
        F.min("pseudonym").alias("low"), F.max("pseudonym").alias("high"), F.count_distinct("pseudonym").alias("n")
    )
    return grouped.select(
        "id_type", "identifier", "n", F.when(F.col("low") == F.col("high"), F.col("low")).alias("pseudonym")
    )


def unmapped_identifiers(identifiers: DataFrame, pseudonyms: DataFrame) -> DataFrame:
    """Identifiers of ``identifiers`` with no row in the map (exact text)."""
    known = pseudonyms.select("id_type", "identifier")
    return identifiers.join(known, ["id_type", "identifier"], "left_anti")


def pseudonym_map_conflicts(pseudonyms: DataFrame) -> DataFrame:
    """Identifiers with several pseudonyms, and pseudonyms held by several identifiers."""
    pairs = pseudonyms.select("id_type", "identifier", "pseudonym").distinct()
    by_identifier = (
        pairs.groupBy("id_type", "identifier")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= 2)
        .select(
            F.lit("identifier").alias("kind"), "id_type", "identifier", F.lit(None).cast("bigint").alias("pseudonym"), "n"
        )
    )
    by_pseudonym = (
        pairs.groupBy("pseudonym")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= 2)
        .select(
            F.lit("pseudonym").alias("kind"),
            F.lit(None).cast("string").alias("id_type"),
            F.lit(None).cast("string").alias("identifier"),
            "pseudonym",
            "n",
        )
    )
    return by_identifier.unionByName(by_pseudonym)


def map_growth(entries: DataFrame) -> DataFrame:
    """``id_type, month, identifiers, new_pseudonyms`` of a map whose ``entries`` carry their month (``YYYY-MM``).

    ``identifiers`` counts those with a pseudonym by the end of the month, each from its earliest.
    """
    new = entries.groupBy("id_type", "month", "identifier", "pseudonym").agg(F.lit(1).alias("one"))
    per_month = new.groupBy("id_type", "month").agg(F.count("*").alias("new_pseudonyms"))
    since = entries.groupBy("id_type", "identifier").agg(F.min("month").alias("month"))
    arrivals = since.groupBy("id_type", "month").agg(F.count("*").alias("arrived"))
    last = entries.agg(F.max("month").alias("last"))
    day = {name: F.to_date(F.concat(name, F.lit("-01"))) for name in ("first", "last")}
    months = entries.groupBy("id_type").agg(F.min("month").alias("first")).join(F.broadcast(last)).select(
        "id_type", F.explode(F.sequence(day["first"], day["last"], F.expr("interval 1 month"))).alias("day")
    )
    listed = months.select("id_type", F.date_format("day", "yyyy-MM").alias("month"))
    # One row per domain and month is left, so the running sum is short.
    so_far = Window.partitionBy("id_type").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    counted = listed.join(per_month, ["id_type", "month"], "left").join(arrivals, ["id_type", "month"], "left")
    return counted.select(
        "id_type", "month", F.sum(F.coalesce("arrived", F.lit(0))).over(so_far).alias("identifiers"), F.coalesce("new_pseudonyms", F.lit(0)).alias("new_pseudonyms")
    )


def _hmac_pads(key: str) -> tuple[bytes, bytes]:
    block = 64
    raw = key.encode("utf-8")
    if len(raw) > block:
        raw = hashlib.sha256(raw).digest()
    raw = raw.ljust(block, b"\0")
    return bytes(b ^ 0x36 for b in raw), bytes(b ^ 0x5C for b in raw)


def keyed_pseudonym(id_type: Column, identifier: Column, key: str = DEFAULT_KEY) -> Column:
    """First 48 bits of HMAC-SHA256(key, ``id_type:identifier``) as a non-negative bigint.

    HMAC is built from two SHA-256 passes over the padded key, so it runs as built-in
    expressions inside whole-stage code generation.  The padded key appears in query
    plans; keep real keys out of logs.
    """
    inner_pad, outer_pad = _hmac_pads(key)
    message = F.encode(F.concat(id_type, F.lit(":"), identifier), "UTF-8")
    inner = F.unhex(F.sha2(F.concat(F.lit(bytearray(inner_pad)), message), 256))
    outer = F.sha2(F.concat(F.lit(bytearray(outer_pad)), inner), 256)
    return F.conv(F.substring(outer, 1, PSEUDONYM_BITS // 4), 16, 10).cast("bigint")


def resolve_pseudonyms_keyed(
    unmapped: DataFrame, pseudonyms: DataFrame, key: str = DEFAULT_KEY, fail_on_collision: bool = False
) -> DataFrame:
    """New pseudonyms for unmapped ``(id_type, identifier)`` from a keyed hash.

    ``collision`` is true when the number equals a known pseudonym or that of another new
    identifier.  With ``fail_on_collision`` the job raises as soon as one is found; the
    message holds no identifier.
    """
    fresh = unmapped.select("id_type", "identifier").distinct().withColumn(
        "pseudonym", keyed_pseudonym(F.col("id_type"), F.col("identifier"), key)
    )
    taken = pseudonyms.select("pseudonym").distinct().withColumn("known", F.lit(True))
    # Hardly any two identifiers share a number, so these windows hold one row or two.
    holders = F.count("*").over(Window.partitionBy("pseudonym"))
    flagged = (
        fresh.where(F.col("pseudonym").isNotNull())
        .withColumn("holders", holders)
        .join(taken, "pseudonym", "left")
        .select(
            "id_type",
            "identifier",
            "pseudonym",
            (F.coalesce(F.col("known"), F.lit(False)) | (F.col("holders") > 1)).alias("collision"),
        )
    )
    if fail_on_collision:
        flagged = flagged.withColumn(
            "collision",
            F.when(F.col("collision"), F.raise_error(F.lit("keyed pseudonym collides with another pseudonym"))).otherwise(
                F.lit(False)
            ),
        )
    return flagged


def resolved_map(summary: DataFrame, keyed: DataFrame) -> DataFrame:
    """``(id_type, identifier, pseudonym, ok)``: the one pseudonym each identifier gets.

    ``ok`` is false for identifiers with several known pseudonyms or a colliding new one.
    """
    known = summary.select(
        "id_type", "identifier", "pseudonym", F.col("pseudonym").isNotNull().alias("ok"), F.lit(True).alias("known")
    )
    new = keyed.select(
        "id_type",
        "identifier",
        F.when(~F.col("collision"), F.col("pseudonym")).alias("pseudonym"),
        (~F.col("collision")).alias("ok"),
        F.lit(False).alias("known"),
    )
    return known.unionByName(new)


def pseudonymize_columns(rows: DataFrame, plan: DataFrame, mapping: DataFrame, how: str = "left") -> DataFrame:
    """Add ``unit_pseudonym`` and ``value_pseudonym`` to ``rows`` by exact-text lookup.

    ``mapping`` holds ``id_type, identifier, pseudonym`` with one row per identifier.
    Row count is unchanged: both lookups are left joins on a unique key.  With ``how="inner"``
    rows of deliveries that ``plan`` lacks are left out.
    """
    domains = plan.select("job_id", "id_type", "measure_id_type")
    with_domains = join_deliveries(rows, domains, how)
    with_unit = _look_up(with_domains, mapping, "id_type", "unit_id", "unit_pseudonym")
    return _look_up(with_unit, mapping, "measure_id_type", "value", "value_pseudonym")


def _look_up(rows: DataFrame, mapping: DataFrame, type_col: str, id_col: str, out_col: str) -> DataFrame:
    """Add the pseudonym of a column; it is null where the column has no identifier domain.

    Such columns hold few frequent values, which would all meet in one task.  So their rows look for
    a checksum of the whole row instead, in no domain, and are spread evenly without a match.
    """
    known = mapping.select(
        F.lit(True).alias("_in_domain"), F.col("id_type").alias("_type"), F.col("identifier").alias("_id"), F.col("pseudonym").alias(out_col)
    )
    asks = F.col(type_col).isNotNull() & F.col(id_col).isNotNull()
    asked = rows.withColumns(
        {
            "_in_domain": asks,
            "_type": F.coalesce(type_col, F.lit("")),
            "_id": F.when(asks, F.col(id_col)).otherwise(F.xxhash64(*rows.columns).cast("string")),
        }
    )
    return asked.join(known, ["_in_domain", "_type", "_id"], "left").drop("_in_domain", "_type", "_id")


def renewed_pseudonyms(pseudonyms: DataFrame, key: str) -> DataFrame:
    """One new pseudonym under ``key`` for every identifier of the map; the job fails if two get the same.

    Old pseudonyms go out of use, so a new one may equal one of them.
    """
    return resolve_pseudonyms_keyed(pseudonyms, pseudonyms.where(F.lit(False)), key, fail_on_collision=True)


def replace_pseudonyms(rows: DataFrame, pseudonyms: DataFrame, renewed: DataFrame) -> DataFrame:
    """Put the ``renewed`` pseudonyms in place of the old ones of ``pseudonyms``, as decimal digits.

    ``unit_id`` holds pseudonyms of the domain ``id_type``, ``value`` those of ``measure_id_type``; where
    a domain is null, the column stays as it is.  ``unknown`` is true where an old pseudonym stands for no
    identifier of its domain, or for several.
    """
    holder = pseudonyms.groupBy("id_type", "pseudonym").agg(F.min("identifier").alias("identifier"), F.max("identifier").alias("other"))
    old = holder.where("identifier = other").select("id_type", "identifier", F.col("pseudonym").cast("string").alias("old"))
    successors = old.join(renewed, ["id_type", "identifier"]).select("id_type", F.col("old").alias("identifier"), "pseudonym")
    found = _look_up(_look_up(rows, successors, "id_type", "unit_id", "new_unit"), successors, "measure_id_type", "value", "new_value")
    unknown = [F.col(domain).isNotNull() & F.col(old).isNotNull() & F.col(new).isNull() for domain, old, new in (("id_type", "unit_id", "new_unit"), ("measure_id_type", "value", "new_value"))]
    return found.withColumns(
        {
            "unknown": unknown[0] | unknown[1],
            "unit_id": F.when(F.col("id_type").isNull(), F.col("unit_id")).otherwise(F.col("new_unit").cast("string")),
            "value": F.when(F.col("measure_id_type").isNull(), F.col("value")).otherwise(F.col("new_value").cast("string")),
        }
    ).drop("new_unit", "new_value")


RESOLVED_SCHEMA = "id_type string, identifier string, pseudonym bigint"


def resolve_with(unmapped: DataFrame, resolver) -> DataFrame:
    """Pseudonyms for unmapped identifiers from a caller's batch function.

    ``resolver`` takes a pandas DataFrame of ``id_type, identifier`` and returns one with
    ``id_type, identifier, pseudonym``; it runs on Arrow batches of the distinct
    identifiers inside the executors.  Spark may run a batch twice, so the resolver must
    be idempotent (the same identifier always gets the same number); persist its output
    before joining it to data.
    """
    distinct = unmapped.select("id_type", "identifier").distinct()

    def batches(frames):
        for frame in frames:
            yield resolver(frame)[["id_type", "identifier", "pseudonym"]]

    return distinct.mapInPandas(batches, RESOLVED_SCHEMA)


def require_pseudonyms(pseudonymized: DataFrame) -> DataFrame:
    """Fail the job when a pseudonymized column found no pseudonym, instead of writing nulls.

    The check sits in the output columns, so it runs whenever the rows are produced; the
    message names no identifier.
    """
    missing_unit = F.col("id_type").isNotNull() & F.col("unit_id").isNotNull() & F.col("unit_pseudonym").isNull()
    missing_value = F.col("measure_id_type").isNotNull() & F.col("value").isNotNull() & F.col("value_pseudonym").isNull()
    error = F.raise_error(F.lit("an identifier has no pseudonym"))
    return pseudonymized.withColumn(
        "unit_pseudonym", F.when(missing_unit, error.cast("bigint")).otherwise(F.col("unit_pseudonym"))
    ).withColumn("value_pseudonym", F.when(missing_value, error.cast("bigint")).otherwise(F.col("value_pseudonym")))
