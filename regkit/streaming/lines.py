"""Delivery lines as a stream: deduplication, continuous checks, arrival windows.

Each job reads a folder (or path pattern) of line files as they arrive, keeps its
state in a checkpoint folder and writes to a sink folder, so a stopped job resumes
where it left off without counting or writing a line twice.  Deduplication keeps every
``(job_id, line_no)`` it has seen, because a repeated load may arrive at any time;
for large streams run the jobs with the RocksDB state store provider.

Aggregating jobs emit the full result each micro-batch (complete mode) into
``<sink>/epoch=<n>``; :func:`latest_result` reads the newest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regkit.operators.deliveries import join_deliveries
from regkit.operators.rows import line_rules
from regkit.sources.delivery_lines import parse_lines

LINE_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of delivery lines from the Parquet files in the folder or glob ``source``.

    New files are picked up as they appear.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def deduplicated(lines: DataFrame) -> DataFrame:
    """Each ``(job_id, line_no)`` once, however far apart its copies arrive."""
    return lines.dropDuplicates(["job_id", "line_no"])


def _snapshot_writer(sink: str):
    def write(batch: DataFrame, epoch: int) -> None:
        # After a stop inside an epoch it runs again: that also commits its state, and its
        # whole result replaces what may be half written.
        batch.write.mode("overwrite").parquet(f"{sink}/epoch={epoch}")

    return write


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_result(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """The newest complete-mode snapshot in ``sink``."""
    epochs = spark.read.parquet(sink).select("epoch").distinct().agg(F.max("epoch").alias("e")).collect()
    if not epochs or epochs[0]["e"] is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{sink}/epoch={epochs[0]['e']}")


def dedup_lines(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Write each distinct line once to the Parquet table ``sink``; returns the sink."""
    stream = deduplicated(line_stream(spark, source)).select("job_id", "line_no", "line", "received_at")
    _run(stream.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.schema(LINE_SCHEMA).parquet(sink)


VALIDATION_SCHEMA = T.StructType(
    [T.StructField("job_id", T.LongType()), T.StructField("lines", T.LongType()), T.StructField("bad_lines", T.LongType())]
)


def line_validation(spark: SparkSession, source: str, profile: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Per usable delivery: distinct lines seen and lines breaking at least one rule.

    ``profile`` is the static ``job_id, temporality, data_type`` of usable deliveries;
    each of them gets a row, with zeros until its first line arrives.
    """
    stream = deduplicated(line_stream(spark, source))
    checked = join_deliveries(parse_lines(stream, ("job_id", "line_no")), profile)
    flagged = checked.select("job_id", (F.size(line_rules(F.col("temporality"), F.col("data_type"))) > 0).cast("long").alias("bad"))
    counts = flagged.groupBy("job_id").agg(F.count("*").alias("lines"), F.sum("bad").alias("bad_lines"))
    _run(counts.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(sink)), checkpoint)
    seen = latest_result(spark, sink, VALIDATION_SCHEMA)
    every = profile.select("job_id").distinct().join(seen, "job_id", "left")
    return every.select(
        "job_id",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("bad_lines"), F.lit(0)).cast("bigint").alias("bad_lines"),
    )


WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("lines", T.LongType()),
    ]
)


def arrival_windows(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Distinct lines per delivery and hour of arrival; late rows still count.

    No watermark is set, so no late row is dropped; the state holds one count per
    delivery and hour.
    """
    stream = deduplicated(line_stream(spark, source))
    counts = stream.groupBy("job_id", F.window("received_at", "1 hour").alias("w")).agg(F.count("*").alias("lines"))
    out = counts.select("job_id", F.col("w.start").alias("window_start"), "lines")
    _run(out.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(sink)), checkpoint)
    return latest_result(spark, sink, WINDOW_SCHEMA)
