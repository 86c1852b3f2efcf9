"""Monitoring: metric points from handler logs, lag statistics and dashboard rates.

Metric lines written by the live handler::

    MIGRATION_METRIC: doc_count source=S op=OP
    MIGRATION_METRIC: lag_ms source=S lag=N
    MIGRATION_METRIC: potential_lag_ms source=S lag=N

become points (``ts``, ``metric``, ``origin``, ``op``, ``value``). Every
statistic here is a grouped aggregate with a map-side partial step; time
windows are Spark's ``[start, end)`` windows on the point time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ordering import floor_div, ns_to_ms, previous_in_order, utc_timestamp

METRIC_MARKER = "MIGRATION_METRIC: "
DOC_COUNT, LAG_MS, POTENTIAL_LAG_MS = "doc_count", "lag_ms", "potential_lag_ms"
METRICS = (DOC_COUNT, LAG_MS, POTENTIAL_LAG_MS)


def _word_after(message: Column, key: str) -> Column:
    """Word characters after the first ``key=`` that is followed by one; null if none."""
    return F.nullif(F.regexp_extract(message, f"{key}=([A-Za-z0-9_]+)", 1), F.lit(""))


def extract_log_metrics(logs: DataFrame, service: str = "replica-sink",
                        resource_type: str = "run_revision") -> DataFrame:
    """Metric points of the handler's log entries.

    The whole marker must match (``lag_ms`` alone is also inside
    ``potential_lag_ms``). ``value`` is 1 for a document count and the digits
    after the first ``lag=`` followed by a digit for a lag, so a negative lag
    yields null and ``lag=12ms`` yields 12.
    """
    msg = F.col("message")
    metric = F.lit(None).cast("string")
    for m in reversed(METRICS):
        metric = F.when(msg.contains(f"{METRIC_MARKER}{m} "), F.lit(m)).otherwise(metric)
    lag = F.nullif(F.regexp_extract(msg, "lag=([0-9]+)", 1), F.lit("")).try_cast("bigint")
    points = logs.where((F.col("resource_type") == resource_type)
                        & (F.col("service_name") == service)).select(
        "insert_id", "ts", metric.alias("metric"), "message")
    return points.where(F.col("metric").isNotNull()).select(
        "insert_id", "ts", "metric", _word_after(msg, "source").alias("origin"),
        F.when(F.col("metric") == DOC_COUNT, _word_after(msg, "op")).alias("op"),
        F.when(F.col("metric") == DOC_COUNT, F.lit(1).cast("bigint")).otherwise(lag).alias("value"))


def operation_counts(points: DataFrame) -> DataFrame:
    """Document-count points per origin and op (null groups kept)."""
    return (points.where(F.col("metric") == DOC_COUNT)
            .groupBy("origin", "op").agg(F.count(F.lit(1)).alias("n")))


def lag_distribution(points: DataFrame, width: int = 1_000_000_000, buckets: int = 1,
                     offset: int = 0) -> DataFrame:
    """Count, sum, min, max, mean and an explicit-bucket histogram of lag points.

    Buckets ``[offset + i*width, offset + (i+1)*width)`` plus underflow and overflow.
    """
    v = F.col("value")
    lags = points.where(F.col("metric").isin(LAG_MS, POTENTIAL_LAG_MS) & v.isNotNull())
    bucket_counts = [F.count_if((v >= offset + i * width) & (v < offset + (i + 1) * width))
                     .alias(f"bucket_{i}") for i in range(buckets)]
    return lags.groupBy("metric", "origin").agg(
        F.count(F.lit(1)).alias("n"), F.sum(v).alias("sum_value"), F.min(v).alias("min_value"),
        F.max(v).alias("max_value"), (F.sum(v) / F.count(F.lit(1))).alias("mean_value"),
        F.count_if(v < offset).alias("underflow"), *bucket_counts,
        F.count_if(v >= offset + buckets * width).alias("overflow"))


def _seconds(duration: str) -> int:
    number, unit = duration.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}
    return int(number) * scale[unit]


def ops_per_second(points: DataFrame, window: str = "1 minute", slide: str | None = None,
                   origin: str = "live") -> DataFrame:
    """Document-count points per op and window, divided by the window length."""
    pts = points.where((F.col("metric") == DOC_COUNT) & (F.col("origin") == origin)
                       & F.col("op").isNotNull())
    w = F.window("ts", window, slide) if slide else F.window("ts", window)
    return (pts.groupBy(w.alias("w"), "op").agg(F.count(F.lit(1)).alias("_n"))
            .select(F.col("w.start").alias("window_start"), "op",
                    (F.col("_n") / float(_seconds(window))).alias("ops_per_second")))


def mean_lag_per_window(points: DataFrame, window: str = "1 minute") -> DataFrame:
    """Sum of lag over count of lag per window (the dashboard's lag chart is this mean)."""
    lags = points.where((F.col("metric") == LAG_MS) & F.col("value").isNotNull())
    return (lags.groupBy(F.window("ts", window).alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("_s"))
            .select(F.col("w.start").alias("window_start"), "n",
                    (F.col("_s") / F.col("n")).alias("mean_lag_ms")))


def replication_activity(points: DataFrame, at: str, reporting: str = "5 minutes",
                         quiet: str = "2 minutes", origin: str = "live") -> DataFrame:
    """Was live replication reporting at ``at`` (UTC wall time), and had it drained?

    Reporting: a live document-count point in ``(at - reporting, at]``.
    Drained: none in ``(at - quiet, at]``. One row.
    """
    at_ts = utc_timestamp(at)
    pts = points.where((F.col("metric") == DOC_COUNT) & (F.col("origin") == origin)
                       & (F.col("ts") <= at_ts))
    in_last = lambda d: F.count_if(F.col("ts") > at_ts - F.expr(f"INTERVAL {d}")) > 0
    return pts.agg(F.max("ts").alias("last_ts"), in_last(reporting).alias("reporting"),
                   (~in_last(quiet)).alias("drained")).select(
        at_ts.alias("at"), "last_ts", "reporting", "drained")


def quiet_periods(points: DataFrame, gap_seconds: int = 120, origin: str = "live") -> DataFrame:
    """Gaps of at least ``gap_seconds`` between consecutive distinct live point times.

    The previous time is found by a segmented scan over minutes, so no task
    holds more than one minute of the time line.
    """
    ts = (points.where((F.col("metric") == DOC_COUNT) & (F.col("origin") == origin))
          .select("ts").distinct()
          .withColumn("_k", F.lit(0))
          .withColumn("_seg", floor_div(F.unix_micros("ts"), 60_000_000)))
    with_prev = previous_in_order(ts, ["_k"], ["ts"], ["ts"], "_seg")
    gap = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / 1e6
    return (with_prev.where(F.col("prev_ts").isNotNull() & (gap >= gap_seconds))
            .select(F.col("prev_ts").alias("quiet_start"), F.col("ts").alias("quiet_end"),
                    gap.alias("gap_seconds")))


# ------------------------------------------------------------------ metric samples

def full_match(c: Column, pattern: str) -> Column:
    """True when the whole string matches ``pattern`` (anchored at both ends); null never matches."""
    return F.coalesce(c.rlike(f"^(?:{pattern})\\z"), F.lit(False))


def backfill_progress(samples: DataFrame, job_pattern: str = "migrationbackfill.*",
                      window: str = "1 minute") -> DataFrame:
    """Per metric and window: the sum over series of each series' mean counter value.

    On a stream with a watermark on ``ts`` too: the second grouping is by the
    first one's window time, so the watermark reaches it.
    """
    pts = samples.where(F.col("metric").isin("backfill/doc_count_write",
                                             "backfill/doc_count_noop_write")
                        & full_match(F.col("job_name"), job_pattern))
    per_series = pts.groupBy("series", "metric", F.window("ts", window).alias("w")).agg(
        F.avg("value").alias("_mean"))
    return (per_series.groupBy("metric", F.window(F.window_time("w"), window).alias("w")).agg(F.sum("_mean").alias("value"))
            .select("metric", F.col("w.start").alias("window_start"), "value"))


def counter_increments(samples: DataFrame, metrics: Sequence[str] = ("backfill/doc_count_write",),
                       job_pattern: str = "migrationbackfill.*") -> DataFrame:
    """Per sample after a series' first: how much its cumulative counter grew.

    The increment is ``value - previous`` or, when the counter went down (a
    restart), ``value``. The previous sample comes from a segmented scan, so
    one busy series does not serialise the job. Columns: ``metric``,
    ``series``, ``ts``, ``increment``.
    """
    pts = (samples.where(F.col("metric").isin(*metrics)
                         & full_match(F.col("job_name"), job_pattern))
           .select("metric", "series", "ts", "value")
           .withColumn("_seg", floor_div(F.unix_micros("ts"), 60_000_000)))
    with_prev = previous_in_order(pts, ["metric", "series"], ["ts"], ["value"], "_seg")
    inc = F.when(F.col("value") < F.col("prev_value"), F.col("value")).otherwise(
        F.col("value") - F.col("prev_value"))
    return (with_prev.where(F.col("prev_value").isNotNull())
            .select("metric", "series", "ts", inc.alias("increment")))


def counter_increase(samples: DataFrame, metric: str = "backfill/doc_count_write",
                     job_pattern: str = "migrationbackfill.*", window: str = "1 minute"
                     ) -> DataFrame:
    """Increase of cumulative counters per window, with resets handled."""
    inc = counter_increments(samples, [metric], job_pattern)
    return (inc.groupBy(F.window("ts", window).alias("w")).agg(F.sum("increment").alias("written"))
            .select(F.col("w.start").alias("window_start"), "written"))


def counter_throughput(samples: DataFrame,
                       metrics: Sequence[str] = ("backfill/doc_count_write",
                                                 "backfill/doc_count_noop_write"),
                       job_pattern: str = "migrationbackfill.*") -> DataFrame:
    """Per counter metric: total increase over the job's run and the rate per second.

    The run spans from the first to the last sample of the given counters in
    the matching jobs, so all counters share one duration. Columns: ``metric``,
    ``started``, ``finished``, ``seconds``, ``total``, ``per_second`` (null for
    a run of no duration).
    """
    metrics = list(metrics)
    pts = (samples.where(F.col("metric").isin(*metrics) & full_match(F.col("job_name"), job_pattern))
           .select("metric", "ts", F.lit(None).cast("double").alias("increment")))
    inc = counter_increments(samples, metrics, job_pattern).select("metric", "ts", "increment")
    totals = [F.coalesce(F.sum(F.when(F.col("metric") == m, F.col("increment"))), F.lit(0.0))
              .alias(f"_total{i}") for i, m in enumerate(metrics)]
    run = pts.unionByName(inc).agg(F.min("ts").alias("started"), F.max("ts").alias("finished"),
                                   *totals)
    per_metric = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"_total{i}").alias("total"))
        for i, m in enumerate(metrics)])).alias("_m")
    seconds = (F.unix_micros("finished") - F.unix_micros("started")) / F.lit(1_000_000.0)
    return run.select("started", "finished", per_metric).select(
        "_m.metric", "started", "finished", seconds.alias("seconds"), "_m.total",
        F.when(seconds > 0, F.col("_m.total") / seconds).alias("per_second"))


def write_rate_by_database(samples: DataFrame, window: str = "1 minute") -> DataFrame:
    """Write rate per database, falling back to the delete rate (never their sum)."""
    seconds = float(_seconds(window))
    pts = samples.where(F.col("metric").isin("db/write_ops_count", "db/delete_ops_count"))
    is_write = F.col("metric") == "db/write_ops_count"
    agg = pts.groupBy("database_id", F.window("ts", window).alias("w")).agg(
        F.count_if(is_write).alias("_nw"),
        F.sum(F.when(is_write, F.col("value"))).alias("_w"),
        F.sum(F.when(~is_write, F.col("value"))).alias("_d"))
    from_deletes = F.col("_nw") == 0
    return agg.select("database_id", F.col("w.start").alias("window_start"),
                      F.when(from_deletes, F.col("_d") / seconds).otherwise(F.col("_w") / seconds)
                      .alias("rate"), from_deletes.alias("from_deletes"))


# ------------------------------------------------------------------ lag probes

def first_sightings(probes: DataFrame) -> DataFrame:
    """Each probe's first sighting in its cycle, with ``lag_ms`` (null without a write time)."""
    first = F.min_by(F.struct("written_ns", "version_ns"), F.col("poll_seq"))
    return (probes.groupBy("cycle_id", "doc_id").agg(first.alias("f"))
            .select("cycle_id", "doc_id",
                    (ns_to_ms(F.col("f.version_ns")) - ns_to_ms(F.col("f.written_ns")))
                    .alias("lag_ms")))


def probe_lag(probes: DataFrame, expected: int = 100) -> DataFrame:
    """Per cycle: probes received, probes with a lag, completeness and the largest lag."""
    return (first_sightings(probes).groupBy("cycle_id").agg(
        F.count(F.lit(1)).alias("received"), F.count("lag_ms").alias("with_lag"),
        F.max("lag_ms").alias("max_lag_ms"))
        .withColumn("complete", F.col("received") == expected)
        .select("cycle_id", "received", "with_lag", "complete", "max_lag_ms"))
