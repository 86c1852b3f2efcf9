"""Monitoring on the log stream: sliding operation rates and quiet periods.

Both read the handler's log entries as a stream and keep counting late
entries (no watermark): the sliding rates keep one small counter per window
and op in the state store; the quiet-period job appends each micro-batch's
distinct point times to a table and derives the gaps from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import monitor as M


def sliding_ops_stream(logs: DataFrame, result_location: str, checkpoint: str,
                       window: str = "5 minutes", slide: str = "1 minute",
                       available_now: bool = True) -> StreamingQuery:
    """Count live document-count points per sliding window and op; keep the table current.

    Complete-mode aggregation: every micro-batch rewrites the (small) result
    table at ``result_location`` with all windows, late entries included.
    """
    points = M.extract_log_metrics(logs).where(
        (F.col("metric") == M.DOC_COUNT) & (F.col("origin") == "live") & F.col("op").isNotNull())
    counts = points.groupBy(F.window("ts", window, slide).alias("w"), "op").agg(
        F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col("w.start").alias("window_start"), "op", "n")
         .write.mode("overwrite").parquet(result_location))

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ops_per_second_from(result: DataFrame, window_seconds: int = 300) -> DataFrame:
    return result.select("window_start", "op", (F.col("n") / float(window_seconds))
                         .alias("ops_per_second"))


def point_times_stream(logs: DataFrame, times_location: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append the distinct live document-count point times of each micro-batch."""
    points = M.extract_log_metrics(logs).where(
        (F.col("metric") == M.DOC_COUNT) & (F.col("origin") == "live"))

    def append(batch: DataFrame, batch_id: int) -> None:
        (batch.select("ts").distinct().withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(os.path.join(times_location, f"batch_id={batch_id}")))

    writer = points.select("ts").writeStream.foreachBatch(append).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def quiet_periods_from(spark: SparkSession, times_location: str, gap_seconds: int = 120
                       ) -> DataFrame:
    """Quiet periods over every point time appended so far."""
    times = spark.read.parquet(times_location).select(
        "ts", F.lit(M.DOC_COUNT).alias("metric"), F.lit("live").alias("origin"))
    return M.quiet_periods(times, gap_seconds)
