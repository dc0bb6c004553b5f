"""A verdict on each delivery as soon as its lines have stopped arriving.

The stream keeps its tables in one folder, each with a part per step, so that a step repeated after
a stop replaces what it had half written and no verdict is lost or given twice:

* ``lines``: every line once; ``arrivals``: first and last arrival per delivery and slot of time;
* ``due``: deliveries that settled in a step; ``late``: the quarantine; ``verdicts``, written last.

Batch n of the stream is step 2n.  The step after it is only taken when the stream has ended.
Copies of a line are known by state that grows with the lines: use the RocksDB state store provider.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regkit.operators.deliveries import IMPORT_OPERATIONS, join_deliveries, usable_profile
from regkit.operators.rows import fault_summary
from regkit.operators.validate import check_metadata, validation_gate
from regkit.session import dir_exists
from regkit.streaming.lines import deduplicated, line_stream

LINE = "job_id bigint, line_no bigint, line string, received_at timestamp"
SCHEMAS = {
    "lines": LINE,
    "arrivals": "job_id bigint, slot bigint, first bigint, last bigint, since int",
    "due": "job_id bigint, until bigint, since int",
    "late": LINE,
    "verdicts": "job_id bigint, settled_at timestamp, lines bigint, accepted boolean, violations bigint",
}
MICROSECOND = timedelta(microseconds=1)


class Settlement:
    """Settles the ``deliveries`` of a stream of lines, with its tables in ``root``.

    A delivery settles when none of its lines arrived for ``quiet``, by the arrival times of all lines.
    Lines may reach the stream up to ``disorder`` later than others that arrived after them; one that
    comes later still, after its delivery's verdict, is a late line whatever its arrival time.
    """

    def __init__(self, deliveries: DataFrame, unit_types: DataFrame, root: str, quiet: timedelta, disorder: timedelta):
        self.spark: SparkSession = deliveries.sparkSession
        self.deliveries = deliveries.where(F.col("operation").isin(*IMPORT_OPERATIONS))
        self.unit_types, self.root = unit_types, root
        self.quiet, self.disorder = quiet // MICROSECOND, disorder // MICROSECOND

    def run(self, source: str, ended: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
        """Take in all lines that are there; if the stream has ``ended``, settle every delivery."""
        if (last := self._last_step()) is not None and self._is_half_done(last + 1):
            self._settle(last + 1)
        lines = deduplicated(line_stream(self.spark, source, max_files_per_trigger))
        writer = lines.writeStream.foreachBatch(lambda batch, number: self._take_in(batch, 2 * number))
        writer.option("checkpointLocation", f"{self.root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
        if ended and (last := self._last_step()) is not None:
            self._settle(last + 1)
        return self.result()

    def result(self) -> DataFrame:
        """All verdicts so far, with the number of lines that came too late for each."""
        late = self._read("late").groupBy("job_id").agg(F.count("*").alias("late_lines"))
        return self._read("verdicts").join(late, "job_id", "left").select(
            "job_id", "settled_at", "lines", F.coalesce("late_lines", F.lit(0)).alias("late_lines"), "accepted", "violations"
        )

    def _read(self, name: str) -> DataFrame:
        schema = f"{SCHEMAS[name]}, step int"
        if not dir_exists(self.spark, f"{self.root}/{name}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def _write(self, name: str, rows: DataFrame, step: int) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/step={step}")
        return self._read(name).where(F.col("step") == step).drop("step")

    def _last_step(self) -> int | None:
        return self._read("arrivals").agg(F.max("step")).first()[0]

    def _is_half_done(self, step: int) -> bool:
        begun, done = f"{self.root}/due/step={step}", f"{self.root}/verdicts/step={step}/_SUCCESS"
        return dir_exists(self.spark, begun) and not dir_exists(self.spark, done)

    def _take_in(self, batch: DataFrame, step: int) -> None:
        lines = self._write("lines", batch.select("job_id", "line_no", "line", "received_at"), step)
        # Arrivals within one slot are closer together than ``quiet``, so its first and last say enough.
        at = F.unix_micros("received_at")
        arrived = lines.select("job_id", F.floor(at / self.quiet).alias("slot"), at.alias("first"), at.alias("last"), F.lit(step).alias("since"))
        known = self._read("arrivals").where(F.col("step") == step - 2).drop("step")
        slots = known.unionByName(arrived).groupBy("job_id", "slot")
        self._write("arrivals", slots.agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("since").alias("since")), step)
        self._settle(step)

    def _settle(self, step: int) -> None:
        """Judge the deliveries that are quiet by now; in an odd step, all that are left."""
        in_batch = step % 2 == 0
        judged = self._read("verdicts").where(F.col("step") < step).select("job_id")
        due = self._write("due", self._quiet_deliveries(step, in_batch).join(judged, "job_id", "left_anti"), step)
        since = due.agg(F.min("since")).first()[0]
        lines = self._read("lines").where(F.col("step").between(step + 1 if since is None else since, step)).drop("step")
        placed = join_deliveries(lines, due)
        in_time = F.unix_micros("received_at") <= F.col("until")
        late = placed.where(~in_time).select(*lines.columns)
        if in_batch:
            new = self._read("lines").where(F.col("step") == step).drop("step")
            late = late.unionByName(join_deliveries(new, judged).select(*lines.columns))
        self._write("late", late, step)

        counted = placed.where(in_time)
        deliveries = self.deliveries.join(due, "job_id", "left_semi")
        faults = fault_summary(counted.select("job_id", "line_no", "line"), usable_profile(deliveries))
        verdicts = validation_gate(deliveries, faults, check_metadata(deliveries, self.unit_types))
        numbers = counted.groupBy("job_id", "until").agg(F.count("*").alias("lines"))
        settled_at = F.timestamp_micros(F.col("until") + self.quiet).alias("settled_at")
        self._write("verdicts", numbers.join(verdicts, "job_id").select("job_id", settled_at, "lines", "accepted", "violations"), step)

    def _quiet_deliveries(self, step: int, by_clock: bool) -> DataFrame:
        """Per import delivery with a pause, the last arrival before its first pause (``until``)."""
        arrivals = self._read("arrivals").where(F.col("step") == step - step % 2).drop("step")
        following = F.lead("first").over(Window.partitionBy("job_id").orderBy("slot"))
        pauses = arrivals.withColumn("following", following).where(F.col("following").isNull() | (F.col("following") > F.col("last") + self.quiet))
        ends = pauses.groupBy("job_id").agg(F.min("last").alias("until"))
        if by_clock:
            now = arrivals.agg(F.max("last")).first()[0]
            ends = ends.where(F.col("until") + self.quiet + self.disorder < F.lit(now))
        begun = arrivals.groupBy("job_id").agg(F.min("since").alias("since"))
        return ends.join(begun, "job_id").join(self.deliveries, "job_id", "left_semi").select("job_id", "until", "since")
