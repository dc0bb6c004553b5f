"""How far delivered data depart from the published data that they would replace."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regkit.operators.deliveries import join_deliveries, join_facts
from regkit.operators.rows import value_fits
from regkit.session import materialize, new_run_dir

VERSION = ["store", "name", "data_version"]
# Cut points per delivery between which its distinct values are added up side by side.
CUTS = 255


def compare_replacements(delivered: DataFrame, published: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows, distinct units and the shift of the values, per delivery with both old and new rows.

    ``changes`` has one row per delivery: ``job_id, data_type``, the ``store, name, data_version`` it would
    replace, and whether its values are ``comparable``.  ``delivered`` has ``job_id, unit_id, value``.

    ``shift`` runs from 0 (values spread alike) to 1.  For text it is half the sum of the differences
    between old and new shares of each value, for numbers and dates the greatest difference between the
    old and new shares of values up to any point.  It is null where values are not comparable, or where an
    old value does not fit the data type.
    """
    units = _side_by_side("unit_id", delivered, published, changes).groupBy("job_id").agg(
        *[F.sum(side).alias(f"{side}_rows") for side in ("old", "new")], *[F.count_if(F.col(side) > 0).alias(f"{side}_units") for side in ("old", "new")]
    )
    # Both tables are used several times.  They hold no unit ids, and no values that are identifiers.
    work = new_run_dir(changes.sparkSession, "replacement-counts")
    units = materialize(units.where("old_rows > 0 AND new_rows > 0"), f"{work}/units")
    facts = changes.where("comparable").select("job_id", "data_type").join(units.select("job_id", "old_rows", "new_rows"), "job_id")
    values = join_deliveries(_side_by_side("value", delivered, published, changes.where("comparable")), facts)
    values = materialize(values, f"{work}/values")
    is_text = F.col("data_type") == "STRING"
    apart = F.abs(F.col("old") / F.col("old_rows") - F.col("new") / F.col("new_rows"))
    fits = F.coalesce(value_fits(F.col("value"), F.col("data_type")), F.lit(False))
    texts = values.where(is_text).groupBy("job_id").agg((F.sum(apart) / 2).alias("shift"))
    unfit = values.where(~is_text & ~fits).select("job_id").distinct()
    ordered = _greatest_gap(values.where(~is_text & fits)).join(unfit, "job_id", "left_anti")
    # Sums of shares can end a rounding error above 1.
    shifts = texts.unionByName(ordered).withColumn("shift", F.least("shift", F.lit(1.0)))
    return units.join(shifts, "job_id", "left").select("job_id", "old_rows", "new_rows", "old_units", "new_units", "shift")


def _side_by_side(column: str, delivered: DataFrame, published: DataFrame, changes: DataFrame) -> DataFrame:
    """``job_id``, each distinct ``column``, and how many ``old`` and ``new`` rows of the delivery have it."""
    old = published.groupBy(*VERSION, column).agg(F.count("*").alias("old"))
    old = join_facts(old, changes.select("job_id", *VERSION), VERSION).select("job_id", column, "old", F.lit(0).alias("new"))
    new = delivered.groupBy("job_id", column).agg(F.count("*").alias("new"))
    new = join_deliveries(new, changes.select("job_id")).select("job_id", column, F.lit(0).alias("old"), "new")
    return old.unionByName(new).groupBy("job_id", column).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))


def _greatest_gap(values: DataFrame) -> DataFrame:
    """Greatest difference between the old and new shares of values up to any number or date.

    The values of a delivery are cut into ranges of about equal size; each range is added up in a task
    of its own, starting from the sums of the ranges before it.
    """
    whole: Column = F.when(F.col("data_type") == "LONG", F.col("value").try_cast("bigint")).when(
        F.col("data_type") == "DATE", F.unix_date(F.col("value").try_cast("date")).cast("bigint")
    )
    # Adding zero makes -0.0 the same number as 0.0.  Whole numbers beyond 2^53 share a double, so both order the values.
    number = F.coalesce(whole.cast("double"), F.col("value").try_cast("double") + F.lit(0.0))
    numbers = values.select("job_id", "old_rows", "new_rows", number.alias("number"), whole.alias("whole"), "old", "new")
    cuts = numbers.groupBy("job_id").agg(F.percentile_approx("number", [i / (CUTS + 1) for i in range(1, CUTS + 1)], 2000).alias("cuts"))
    ranged = join_deliveries(numbers, cuts).withColumn(
        "range", F.size(F.filter("cuts", lambda cut: cut < F.col("number")))
    )
    before = Window.partitionBy("job_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("job_id", "range").agg(F.sum("old").alias("o"), F.sum("new").alias("n"))
    starts = sums.select("job_id", "range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("o", "n")])
    # By default a window up to the current row takes in all rows of the same number.
    up_to = Window.partitionBy("job_id", "range").orderBy("number", "whole")
    so_far = ranged.drop("cuts").withColumns({"o": F.sum("old").over(up_to), "n": F.sum("new").over(up_to)}).join(starts, ["job_id", "range"])
    gap = F.abs((F.col("o") + F.col("o_before")) / F.col("old_rows") - (F.col("n") + F.col("n_before")) / F.col("new_rows"))
    return so_far.groupBy("job_id").agg(F.max(gap).alias("shift"))
