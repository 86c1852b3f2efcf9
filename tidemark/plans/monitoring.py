"""Monitoring jobs over the handler's logs, metric samples and lag probes.

Each public function takes ``(spark, folder)`` with ``function_logs``,
``metric_samples``, ``lag_probes`` (and ``change_feed`` for potential lag) and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.ordering import (
    exact_percentiles, rank_fraction, rank_half, rank_last, truncate_timestamp,
)
from tidemark.operators import feed as FD
from tidemark.operators import monitor as M
from tidemark.operators import replicate as R
from tidemark.plans.settings import RUN, MigrationRun
from tidemark.sources.tables import read_change_feed, read_table, table_path

PROBE_PERCENTILES = {"p50": rank_half, "p90": rank_fraction(90), "p99": rank_fraction(99),
                     "p100": rank_last}


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return M.extract_log_metrics(read_table(spark, folder, "function_logs"))


def log_metric_extraction(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Metric points (document counts, lag, potential lag) of the handler's log lines."""
    return _points(spark, folder)


def logged_operation_counts(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Outcome counts per origin and op from the logged document-count lines."""
    return M.operation_counts(_points(spark, folder))


def live_ops_per_second(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Live operations per second by op, per one-minute window."""
    return M.ops_per_second(_points(spark, folder), "1 minute")


def mean_lag_per_minute(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Mean logged lag per minute (the dashboard's "max lag" chart computes this mean)."""
    return M.mean_lag_per_window(_points(spark, folder), "1 minute")


def lag_distribution(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Lag and potential lag summary with the default one-bucket histogram."""
    return M.lag_distribution(_points(spark, folder))


def replication_drain_check(spark: SparkSession, folder: str, run: MigrationRun = RUN,
                            at: str = "2026-03-02 20:30:00") -> DataFrame:
    """Whether live replication was reporting, and had drained, at ``at`` (UTC)."""
    return M.replication_activity(_points(spark, folder), at)


def quiet_periods_batch(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Stretches of two minutes or more without a live document-count point."""
    return M.quiet_periods(_points(spark, folder))


def approx_lag_percentiles(spark: SparkSession, folder: str, run: MigrationRun = RUN,
                           accuracy: int = 10000) -> DataFrame:
    """Hourly lag percentiles from mergeable quantile sketches (rank error <= n/accuracy)."""
    lags = _points(spark, folder).where((F.col("metric") == M.LAG_MS) & (F.col("origin") == "live")
                                        & F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (lags.groupBy(truncate_timestamp(F.col("ts"), 3600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("hour_start", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def potential_lag(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Potential replication lag per minute: declared by the handler and implied by the feed.

    ``logged_*``: the handler's ``potential_lag_ms`` points in the minute
    (count, mean, max; null when it logged none). ``pending_changes`` and
    ``potential_lag_ms``: at the minute's end, source changes already
    committed but not yet delivered, and the age of the oldest of them - the
    lag a change would have if replication caught up right then.
    """
    pts = _points(spark, folder).where((F.col("metric") == M.POTENTIAL_LAG_MS)
                                       & F.col("value").isNotNull())
    logged = (pts.groupBy(F.window("ts", "1 minute").alias("w"))
              .agg(F.count(F.lit(1)).alias("logged_n"), F.avg("value").alias("logged_mean_ms"),
                   F.max("value").alias("logged_max_ms"))
              .select(F.col("w.end").alias("window_end"), "logged_n", "logged_mean_ms",
                      "logged_max_ms"))
    feed = read_change_feed(spark, table_path(folder, "change_feed"))
    pending = FD.pending_changes_per_window(R.intake_events(feed, run.source_database))
    return logged.join(pending, "window_end", "full").select(
        "window_end", "logged_n", "logged_mean_ms", "logged_max_ms",
        F.coalesce("pending_changes", F.lit(0).cast("bigint")).alias("pending_changes"),
        "potential_lag_ms")


# ------------------------------------------------------------------ metric samples

def backfill_progress(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Backfill write and no-op-write counters: per-series minute mean, summed over series."""
    return M.backfill_progress(read_table(spark, folder, "metric_samples"))


def backfill_write_increase(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Documents written by the backfill per minute, counter resets handled."""
    return M.counter_increase(read_table(spark, folder, "metric_samples"))


def backfill_throughput(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Documents written and no-op writes per second over the whole backfill run.

    Totals are the counters' increases (restarts handled) summed over workers;
    the duration runs from the backfill's first to its last counter sample.
    """
    return M.counter_throughput(read_table(spark, folder, "metric_samples"))


def write_rate_by_database(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Write rate per database and minute, falling back to the delete rate."""
    return M.write_rate_by_database(read_table(spark, folder, "metric_samples"))


# ------------------------------------------------------------------ lag probes

def probe_lag(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Per probe cycle: received probes, probes with a lag, completeness, largest lag."""
    return M.probe_lag(read_table(spark, folder, "lag_probes"))


def lag_probe_report(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Exact lag percentiles per probe cycle and over all cycles (cycle_id null)."""
    lags = M.first_sightings(read_table(spark, folder, "lag_probes"))
    both = lags.select("cycle_id", "lag_ms").unionByName(
        lags.select(F.lit(None).cast("int").alias("cycle_id"), "lag_ms"))
    return exact_percentiles(both, ["cycle_id"], "lag_ms", PROBE_PERCENTILES)
