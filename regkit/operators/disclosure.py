"""Units of a research file that someone who knows a few facts about them could single out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regkit.operators.deliveries import spread_rows
from regkit.operators.published import UNIT
from regkit.session import materialize


def exposed_units(linked: DataFrame, work_dir: str, k: int = 5, size: int = 3) -> DataFrame:
    """Units that some set of at most ``size`` facts singles out, with the datasets that give them away.

    ``linked`` is a research file as :func:`regkit.operators.published.link_units` makes it; a fact is a
    distinct name and value.  A set exposes the units that have all its facts if these are fewer than
    ``k`` of their store and unit type, and each smaller part of it is shared by ``k`` or more.
    Per exposed unit: ``facts_needed`` (size of the smallest such set), ``combinations`` (number of such
    sets) and ``datasets`` (names in them).  Work tables go to ``work_dir``.

    Sets grow by one fact at a time, and only those still shared by ``k`` units grow on.  Units with
    the same shared facts count as one row from then on, unless they are so few that they can be exposed.
    The work grows with the number of sets of one unit's facts, so with the datasets in the file.
    """
    facts = linked.select(F.struct(*UNIT).alias("unit"), F.explode(F.array_distinct("datasets")).alias("f"))
    facts = facts.select("unit", F.struct("unit.store", "unit.unit_type", "f.name", "f.value").alias("fact"), F.lit(1).alias("units"))
    facts = spread_rows(facts, F.col("unit"))
    parts = _units_by_part(facts, "fact")
    numbers = parts.groupBy("fact").agg((F.sum("units") < k).alias("rare")).withColumn("id", F.monotonically_increasing_id())
    # Written before use: an id must stay the same when a lost task runs again.
    numbers = materialize(numbers, f"{work_dir}/facts")
    numbered = facts.join(parts.drop("units").join(numbers, "fact"), ["fact", "_part"])
    units = numbered.groupBy("unit").agg(F.array_sort(F.collect_list(F.struct("id", "rare", "fact.name"))).alias("facts"))
    units = materialize(units, f"{work_dir}/units")

    alone = F.transform(F.filter("facts", lambda f: f["rare"]), lambda f: F.array(f["id"]))
    exposing = units.select("unit", F.explode(alone).alias("chosen"))
    sets = _with_one_more(_holders(units, k))
    for n in range(2, size + 1):
        counted = materialize(_with_shared(_with_one_more(sets), "chosen"), f"{work_dir}/sets_of_{n}")
        rare = counted.where(F.col("shared") < k).select("unit", "chosen")
        exposing = exposing.unionByName(_with_shared_parts(rare, sets) if n > 2 else rare)
        sets = counted.where(F.col("shared") >= k).drop("shared")

    listed = exposing.select("unit", F.size("chosen").alias("n"), F.posexplode("chosen").alias("at", "id"))
    found = listed.groupBy("unit").agg(
        F.min("n").alias("facts_needed"), F.count_if(F.col("at") == 0).alias("combinations"), F.collect_set("id").alias("ids")
    )
    names = F.transform(F.filter("facts", lambda f: F.array_contains("ids", f["id"])), lambda f: f["name"])
    return units.join(found, "unit").select(
        "unit.*", "facts_needed", "combinations", F.array_sort(F.array_distinct(names)).alias("datasets")
    )


def _units_by_part(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key, "_part").agg(F.sum("units").alias("units"))


def _with_shared(rows: DataFrame, key: str) -> DataFrame:
    """Add ``shared``, the number of units over all rows with the same ``key``.

    A key may be that of most rows, so rows meet their total by ``_part`` too.
    """
    parts = _units_by_part(rows, key)
    totals = parts.groupBy(key).agg(F.sum("units").alias("shared"))
    return rows.join(parts.drop("units").join(totals, key), [key, "_part"])


def _holders(units: DataFrame, k: int) -> DataFrame:
    """The shared facts (``rest``) of each unit, or of all ``units`` with the same ones if these are ``k`` or more."""
    shared_facts = F.transform(F.filter("facts", lambda f: ~f["rare"]), lambda f: f["id"])
    single = spread_rows(units.select("unit", shared_facts.alias("rest"), F.lit(1).cast("bigint").alias("units")), F.col("unit"))
    counted = _with_shared(single.where(F.size("rest") > 1), "rest")
    crowds = counted.where(F.col("shared") >= k).groupBy("rest").agg(F.sum("units").alias("units"))
    crowds = spread_rows(crowds.withColumn("unit", F.lit(None).cast(units.schema["unit"].dataType)), F.col("rest"))
    holders = counted.where(F.col("shared") < k).drop("shared").unionByName(crowds)
    return holders.withColumn("chosen", F.array().cast("array<bigint>"))


def _with_one_more(sets: DataFrame) -> DataFrame:
    """Each set of ``chosen`` facts with each of the later ones in ``rest`` added."""
    later = sets.select("*", F.posexplode("rest").alias("at", "fact"))
    return later.select(
        "unit",
        "units",
        "_part",
        F.array_append("chosen", F.col("fact")).alias("chosen"),
        F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
    )


def _with_shared_parts(rare: DataFrame, shared: DataFrame) -> DataFrame:
    """The ``rare`` sets of which each part with one fact less is among the unit's ``shared`` sets.

    The part without the last fact always is, since the set grew from it.
    """
    left_out = rare.select("*", F.explode(F.sequence(F.lit(0), F.size("chosen") - 2)).alias("out"))
    parts = left_out.select("unit", "chosen", F.filter("chosen", lambda _, at: at != F.col("out")).alias("part"))
    known = shared.where("unit IS NOT NULL").select("unit", F.col("chosen").alias("part"))
    complete = parts.join(known, ["unit", "part"]).groupBy("unit", "chosen").agg(F.count("*").alias("n"))
    return complete.where(F.col("n") == F.size("chosen") - 1).drop("n")
