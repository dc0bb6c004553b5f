"""Comparisons and links over the released observations of all data versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regkit.functions.dates import MIN_SHORT_DAY
from regkit.functions.versions import version_key
from regkit.operators.deliveries import join_facts
from regkit.session import materialize, new_run_dir

DATASET = ("store", "name")
OBSERVATION = ("unit_id", "start_epoch_days")
UNIT = ("store", "unit_type", "unit_id")
BEFORE_ALL_DAYS = MIN_SHORT_DAY - 1


def dataset_sizes(observations: DataFrame, files: DataFrame) -> DataFrame:
    """Rows, distinct units and bytes of every ``(store, name, data_version)`` in either table.

    A file listed twice counts once, and files of unreleased data (``DRAFT``) are left out.
    """
    version = [*DATASET, "data_version"]
    # Units are counted from distinct ones, so that a large dataset is spread over its units.
    units = observations.groupBy(*version, "unit_id").agg(F.count("*").alias("n"))
    counts = units.groupBy(*version).agg(F.sum("n").alias("rows"), F.count("unit_id").alias("units"))
    listed = files.where(F.col("data_version") != "DRAFT").dropDuplicates(["store", "path"])
    sizes = listed.groupBy(*version).agg(F.sum("bytes").alias("bytes"))
    return counts.join(sizes, version, "full").select(
        *version, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "units", "bytes")]
    )


def version_steps(observations: DataFrame) -> DataFrame:
    """``previous_version`` of every data version of a dataset, ordered by number; null for the first."""
    versions = observations.select(*DATASET, "data_version").distinct()
    order = Window.partitionBy(*DATASET).orderBy(version_key(F.col("data_version")))
    return versions.withColumn("previous_version", F.lag("data_version").over(order))


def observation_changes(observations: DataFrame) -> DataFrame:
    """Every observation key of a data version or the one before, with its old and new values.

    ``old`` and ``new`` are sorted sets of ``(value, stop_epoch_days)``, null where the version
    lacks the key; ``change`` is added, removed, changed or unchanged.
    """
    steps = version_steps(observations)
    values = observations.groupBy(*DATASET, "data_version", *OBSERVATION).agg(
        F.array_sort(F.collect_set(F.struct("value", "stop_epoch_days"))).alias("values")
    )
    # Each version counts for itself as new and for its successor as old, so one grouping pairs them.
    later_ones = steps.where("previous_version IS NOT NULL")
    as_new = join_facts(values, later_ones, [*DATASET, "data_version"]).withColumn("side", F.lit("new"))
    successors = steps.select(*DATASET, F.col("data_version").alias("later"), F.col("previous_version").alias("data_version"))
    as_old = join_facts(values, successors, [*DATASET, "data_version"]).select(
        *DATASET, F.col("later").alias("data_version"), *OBSERVATION, "values", F.col("data_version").alias("previous_version"), F.lit("old").alias("side")
    )
    paired = as_new.unionByName(as_old).groupBy(*DATASET, "data_version", "previous_version", *OBSERVATION).agg(
        *[F.max(F.when(F.col("side") == side, F.col("values"))).alias(side) for side in ("old", "new")]
    )
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("old") == F.col("new"), "unchanged")
    ).otherwise("changed")
    return paired.withColumn("change", change)


def count_changes(changes: DataFrame) -> DataFrame:
    """Numbers of added, removed, changed and unchanged observations per later data version."""
    kinds = ("added", "removed", "changed", "unchanged")
    return changes.groupBy(*DATASET, "data_version", "previous_version").agg(*[F.count_if(F.col("change") == kind).alias(kind) for kind in kinds])


def link_units(observations: DataFrame, pointers: DataFrame, unit_types: DataFrame, day: int) -> DataFrame:
    """Per store, unit type and unit: name and value of each live dataset's observations in force on ``day``.

    ``pointers`` has the live data version of each dataset, ``unit_types`` its unit type.
    """
    start, stop = F.col("start_epoch_days"), F.col("stop_epoch_days")
    in_force: Column = start.isNull() | ((start <= day) & (stop.isNull() | (stop >= day)))
    rows = of_live_datasets(observations.where(in_force), pointers, unit_types)
    return rows.groupBy(*UNIT).agg(F.array_sort(F.collect_list(F.struct("name", "value"))).alias("datasets"))


def of_live_datasets(observations: DataFrame, pointers: DataFrame, unit_types: DataFrame) -> DataFrame:
    """Observations of each live dataset's current data version, with its unit type."""
    live = pointers.select(*DATASET, "data_version").join(unit_types, [*DATASET])
    return join_facts(observations, live, [*DATASET, "data_version"])


def unit_periods(observations: DataFrame, pointers: DataFrame, unit_types: DataFrame) -> DataFrame:
    """Per store, unit type and unit: the periods in which its list of names and values in force stays the same.

    Takes what :func:`link_units` takes.  ``period_start`` and ``period_stop`` are the first and last
    day, null where the period has no beginning or no end.  Days with nothing in force have no period,
    and observations that stop before they start are never in force.

    Each observation adds one copy of its value on its first day and takes it back on the day after its
    last.  A unit's list changes exactly on the days on which these do not cancel out, so periods are
    never cut where one observation carries on another.  Days are 16-bit numbers: that bounds the rows of
    every window below, while the values of a much-observed unit are spread over days and values.
    """
    start, stop = F.col("start_epoch_days").cast("int"), F.col("stop_epoch_days").cast("int")
    possible = start.isNull() | stop.isNull() | (stop >= start)
    rows = of_live_datasets(observations.where(possible), pointers, unit_types)
    unit = F.struct(*UNIT).alias("unit")
    steps = F.array(
        F.struct(F.coalesce(start, F.lit(BEFORE_ALL_DAYS)).alias("day"), F.lit(1).alias("copies")),
        F.struct(F.when(start.isNotNull(), stop + 1).alias("day"), F.lit(-1).alias("copies")),
    )
    changes = rows.select(unit, "name", "value", F.explode(steps).alias("s")).where("s.day IS NOT NULL")
    changes = changes.groupBy("unit", "name", "value", F.col("s.day").alias("day")).agg(F.sum("s.copies").alias("copies")).where("copies <> 0")
    # Both tables are used several times, and would be shuffled again for each.
    work = new_run_dir(observations.sparkSession, "unit-periods")
    changes = materialize(changes, f"{work}/changes")

    in_time = Window.partitionBy("unit").orderBy("day")
    periods = changes.select("unit", "day").distinct().select(
        "unit", "day", F.row_number().over(in_time).alias("period"), F.lead("day").over(in_time).alias("next_day"), F.count("*").over(Window.partitionBy("unit")).alias("periods")
    )
    periods = materialize(periods, f"{work}/periods")
    of_value = Window.partitionBy("unit", "name", "value").orderBy("period")
    held = changes.join(periods, ["unit", "day"]).select(
        "unit",
        "name",
        "value",
        "period",
        F.sum("copies").over(of_value.rowsBetween(Window.unboundedPreceding, 0)).alias("copies"),
        F.coalesce(F.lead("period").over(of_value) - 1, F.col("periods").cast("int")).alias("last_period"),
    )
    copies = F.array_repeat(F.struct("name", "value"), F.col("copies").cast("int"))
    lists = (
        held.where("copies > 0")
        .select("unit", F.explode(F.sequence("period", "last_period")).alias("period"), copies.alias("copies"))
        .groupBy("unit", "period")
        .agg(F.array_sort(F.flatten(F.collect_list("copies"))).alias("datasets"))
    )
    return lists.join(periods, ["unit", "period"]).select(
        "unit.*", F.when(F.col("day") != BEFORE_ALL_DAYS, F.col("day")).alias("period_start"), (F.col("next_day") - 1).alias("period_stop"), "datasets"
    )
