"""Summaries of clean observations: coverage, snapshot dates, yearly counts, sketches.

All of them aggregate with partial (map-side) aggregation, so a delivery that holds a
large share of all lines never has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regkit.functions.dates import FIXED_COVERAGE_START
from regkit.operators.deliveries import YEARLY_PARTITIONED

# Size of the distinct-count sketch: 2^14 registers, about 0.7 % standard error, and exact
# lists instead of registers for small deliveries.
DISTINCT_LOG_REGISTERS = 14
# Rank accuracy of the quantile sketch: relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def day_profile(observations: DataFrame) -> DataFrame:
    """Coverage and snapshot days of each delivery from one aggregation.

    Observations are first reduced to distinct ``(job_id, start day)`` pairs with the
    latest day reached from each; a delivery has at most 65,536 distinct 16-bit start
    days, so the per-delivery step handles bounded lists.  Output: ``job_id,
    coverage_start, coverage_latest, days`` (sorted distinct start days of STATUS
    deliveries, else null).
    """
    per_day = observations.groupBy("job_id", F.col("start_epoch_days").cast("int").alias("day")).agg(
        F.max(F.greatest("start_epoch_days", "stop_epoch_days")).cast("int").alias("latest"),
        F.max(F.col("temporality") == "FIXED").alias("fixed"),
        F.max(F.col("temporality") == "STATUS").alias("status"),
    )
    per_job = per_day.groupBy("job_id").agg(
        F.min("day").alias("first_day"),
        F.max("latest").alias("coverage_latest"),
        F.max("fixed").alias("fixed"),
        F.max("status").alias("status"),
        F.array_sort(F.collect_list("day")).alias("all_days"),
    )
    return per_job.select(
        "job_id",
        F.when(F.col("fixed"), F.lit(FIXED_COVERAGE_START)).otherwise(F.col("first_day")).cast("int").alias("coverage_start"),
        "coverage_latest",
        F.when(F.col("status"), F.col("all_days")).alias("days"),
    )


def temporal_coverage(observations: DataFrame) -> DataFrame:
    """Earliest and latest day each delivery's observations cover.

    FIXED data has no start dates and starts at 1900-01-01 by convention.
    """
    grouped = observations.groupBy("job_id").agg(
        F.min("start_epoch_days").alias("_start"),
        F.max(F.greatest("start_epoch_days", "stop_epoch_days")).alias("_latest"),
        F.max(F.col("temporality") == "FIXED").alias("_fixed"),
    )
    return grouped.select(
        "job_id",
        F.when(F.col("_fixed"), F.lit(FIXED_COVERAGE_START)).otherwise(F.col("_start")).cast("int").alias("coverage_start"),
        F.col("_latest").cast("int").alias("coverage_latest"),
    )


def status_dates(observations: DataFrame) -> DataFrame:
    """Sorted distinct snapshot days of STATUS deliveries, as ``'d1,d2,...'`` and count.

    Distinct ``(job_id, day)`` pairs are taken first; a delivery has at most 65,536
    distinct 16-bit days, so the collected list per delivery is bounded.
    """
    days = (
        observations.where(F.col("temporality") == "STATUS")
        .select("job_id", F.col("start_epoch_days").cast("int").alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    grouped = days.groupBy("job_id").agg(F.array_sort(F.collect_list("day")).alias("days"))
    return grouped.select(
        "job_id",
        F.array_join(F.transform("days", lambda d: d.cast("string")), ",").alias("status_dates"),
        F.size("days").alias("n_dates"),
        "days",
    )


def yearly_distinct_units(observations: DataFrame) -> DataFrame:
    """Distinct units per ``(job_id, start_year)`` of yearly-partitioned deliveries."""
    yearly = observations.where(F.col("temporality").isin(*YEARLY_PARTITIONED))
    return yearly.groupBy("job_id", "start_year").agg(F.count_distinct("unit_id").alias("units"))


def approx_distinct_units(units: DataFrame, log_registers: int = DISTINCT_LOG_REGISTERS) -> DataFrame:
    """Sketch estimate of distinct ``unit_id`` texts per delivery (HyperLogLog)."""
    sketch = F.hll_sketch_agg("unit_id", F.lit(log_registers))
    return units.groupBy("job_id").agg(F.hll_sketch_estimate(sketch).cast("double").alias("est_units"))


def approx_value_quantiles(observations: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of numeric measures per delivery (mergeable sketch)."""
    numeric = observations.select(
        "job_id", F.coalesce(F.col("value_long").cast("double"), F.col("value_double")).alias("x")
    ).where(F.col("x").isNotNull())
    grouped = numeric.groupBy("job_id").agg(F.percentile_approx("x", [0.5, 0.9], accuracy).alias("q"))
    return grouped.select("job_id", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p90"))
