"""Streaming and incremental replication jobs over a folder of migration tables.

Each public function takes ``(spark, folder)``, runs its stream to completion
(``availableNow``) or its batches in order, and returns the final result as a
DataFrame. State and checkpoints go below the session's work folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import hashing as H
from tidemark.functions.ordering import floor_div
from tidemark.operators import replicate as R
from tidemark.plans.replication import destination_by_source_name
from tidemark.plans.settings import RUN, MigrationRun
from tidemark.session import work_location
from tidemark.sources.json_feed import BROKEN, parse_records, read_records
from tidemark.sources.tables import (
    partition_values, read_change_feed, read_stream_like, read_table, table_path,
)
from tidemark.streaming import checksums as CS
from tidemark.streaming import monitoring as SM
from tidemark.streaming.replication import ReplicationState, initial_state, replicate_stream

HOUR_NS = 3_600_000_000_000


def run_live_replication(spark: SparkSession, folder: str, location: str,
                         run: MigrationRun = RUN, max_files_per_trigger: int | None = None,
                         feed_location: str | None = None, compact_every: int = 100,
                         stream: DataFrame | None = None) -> ReplicationState:
    """Bootstrap the destination state and apply the change-feed stream to it.

    ``stream`` takes the place of the folder's own feed. Re-running with the same
    ``location`` resumes from its checkpoint.
    """
    state = ReplicationState(spark, os.path.join(location, "state"), ["fields"], run.segment_ns)
    prior = destination_by_source_name(spark, folder, run).select("journal_key", "name", "fields")
    state.bootstrap(initial_state(prior, read_table(spark, folder, "hwm_journal"), ["fields"]))
    if stream is None:
        stream = read_change_feed(spark, feed_location or table_path(folder, "change_feed"),
                                  stream=True, max_files_per_trigger=max_files_per_trigger)
    query = replicate_stream(stream, state, os.path.join(location, "checkpoint"),
                             run.source_database, run.cutoff_ns, compact_every=compact_every)
    query.awaitTermination()
    return state


def live_replication(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """The destination after the whole change feed has streamed through replication.

    Per document the newest change after the sync start wins when it beats
    the prior mark; otherwise the prior document stays. Outcomes, quarantine
    and the document-plus-mark rows of every micro-batch are kept in the state.
    """
    state = run_live_replication(spark, folder, work_location(spark, "live-replication"), run)
    docs = R.rekey(state.documents(), run.destination_root)
    return docs.select("name", run.content_hash(docs).alias("content_hash"))


def replicate_json_feed(spark: SparkSession, folder: str, records: str, location: str, run: MigrationRun = RUN,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The destination after a feed of JSON records has streamed through replication.

    ``records`` is a folder of text files. Broken records are no changes; their full text goes to
    ``broken-records/`` below ``location``. A later run with the same ``location`` goes on
    where the last one stopped.
    """
    parsed = parse_records(read_records(spark, records, max_files_per_trigger))
    aside = (parsed.where(F.col(BROKEN).isNotNull()).select(BROKEN).writeStream.format("parquet")
             .option("path", os.path.join(location, "broken-records"))
             .option("checkpointLocation", os.path.join(location, "broken-checkpoint")).trigger(availableNow=True).start())
    state = run_live_replication(spark, folder, location, run, stream=parsed.where(F.col(BROKEN).isNull()).drop(BROKEN))
    aside.awaitTermination()
    docs = R.rekey(state.documents(), run.destination_root)
    return docs.select("name", run.content_hash(docs).alias("content_hash"))


def run_hourly_replication(spark: SparkSession, folder: str, location: str, run: MigrationRun = RUN,
                           compact_every: int = 24) -> ReplicationState:
    """Apply the feed in hourly arrival batches to a persisted destination.

    Events are collapsed once and written partitioned by arrival hour; each
    hour is then applied to the documents and marks the previous hours left.
    Every ``compact_every`` batches the state is folded into a new base, so a
    batch's mark lookup reads at most that many earlier batches instead of the
    whole history. Re-running with the same ``location`` skips the committed
    hours and resumes at the first unprocessed one.
    """
    events_path = os.path.join(location, "events")
    state = ReplicationState(spark, os.path.join(location, "state"), ["fields"], run.segment_ns)
    feed = read_change_feed(spark, table_path(folder, "change_feed"))
    events = (R.intake_events(feed, run.source_database, {"fields": F.col("data.value.fields")})
              .withColumn("batch_id", floor_div(F.col("first_arrival_ns"), HOUR_NS)))
    if not state._exists(os.path.join(events_path, "_SUCCESS")):
        events.write.mode("overwrite").partitionBy("batch_id").parquet(events_path)
    prior = destination_by_source_name(spark, folder, run).select("journal_key", "name", "fields")
    state.bootstrap(initial_state(prior, read_table(spark, folder, "hwm_journal"), ["fields"]))
    hours = partition_values(spark, events_path, "batch_id")
    done = state.committed_batches()
    for i, batch_id in enumerate(hours):
        if batch_id not in done:
            hour = spark.read.schema(events.schema).parquet(events_path).where(F.col("batch_id") == batch_id)
            state.apply_events(hour, batch_id, run.cutoff_ns)
            if compact_every and (i + 1) % compact_every == 0:
                state.compact(batch_id)
    return state


def hourly_incremental_replication(spark: SparkSession, folder: str, run: MigrationRun = RUN,
                                   location: str | None = None, compact_every: int = 24
                                   ) -> DataFrame:
    """Outcome counts per hourly arrival batch and op; see :func:`run_hourly_replication`."""
    location = location or work_location(spark, "hourly-replication")
    outcomes = run_hourly_replication(spark, folder, location, run, compact_every).outcomes()
    return (outcomes.groupBy(F.timestamp_seconds(F.col("batch_id") * F.lit(3600).cast("long")).alias("batch_start"),
                             "op").agg(F.count(F.lit(1)).alias("n")))


def run_hwm_stream(spark: SparkSession, folder: str, location: str, run: MigrationRun = RUN,
                   max_files_per_trigger: int | None = None, feed_location: str | None = None) -> DataFrame:
    """Stream the feed against one mark per document and return the label of each change.

    The marks start from the journal and never expire. They are kept below
    ``location``, as is the checkpoint, from which a later run resumes.
    """
    state = ReplicationState(spark, os.path.join(location, "state"), [], run.segment_ns)
    state.bootstrap(initial_state(None, read_table(spark, folder, "hwm_journal"), []))
    stream = read_change_feed(spark, feed_location or table_path(folder, "change_feed"), stream=True,
                              max_files_per_trigger=max_files_per_trigger)
    replicate_stream(stream, state, os.path.join(location, "checkpoint"), run.source_database,
                     run.cutoff_ns).awaitTermination()
    return state.outcomes().where(F.col("op") != R.NOOP_TIMEDELAY)


def hwm_filter_stream(spark: SparkSession, folder: str, run: MigrationRun = RUN,
                      location: str | None = None) -> DataFrame:
    """Live mutations labelled on a stream, against marks seeded from the journal."""
    location = location or work_location(spark, "hwm-stream")
    return run_hwm_stream(spark, folder, location, run).select("event_id", "name", "version_ns", "op")


def run_live_checksums(spark: SparkSession, folder: str, location: str, run: MigrationRun = RUN,
                       max_files_per_trigger: int | None = None, feed_location: str | None = None,
                       compact_every: int = 100) -> DataFrame:
    """Stream the source snapshot and its change feed into shard checksums kept below ``location``.

    A later run with the same ``location`` goes on after the last complete micro-batch.
    Changes without an event time go to ``quarantine/``, on a stream of their own that
    reads no document.
    """
    docs = read_stream_like(spark, table_path(folder, "source_docs"))
    snapshot = CS.document_versions(
        docs, F.col("version_ns"), H.fingerprint_digest(F.col("fields"), run.fields_schema(docs), run.hints), F.lit(False),
        1, F.lit(0), F.lit(""), run.shards, run.journal_marker)
    feed = read_change_feed(spark, feed_location or table_path(folder, "change_feed"), stream=True,
                            max_files_per_trigger=max_files_per_trigger)
    digest = H.fingerprint_digest(F.col("data.value.fields"), run.fields_schema(feed, "data.value.fields"), run.hints)
    events = R.delivery_events(feed, run.source_database, {"digest": digest}).where(F.col("name").isNotNull())
    changes = CS.document_versions(events, F.col("event_ns"), F.col("digest"), F.col("is_delete"), 0,
                                   F.col("first_arrival_ns"), F.col("event_id"), run.shards, run.journal_marker)
    untimed = (R.missing_event_time(feed, run.source_database).select("event_id", "arrival_ns", "attempt")
               .writeStream.format("parquet").option("path", os.path.join(location, "quarantine"))
               .option("checkpointLocation", os.path.join(location, "quarantine-checkpoint")).trigger(availableNow=True).start())
    CS.keep_checksums(snapshot.unionByName(changes), location, compact_every=compact_every).awaitTermination()
    untimed.awaitTermination()
    return CS.current_checksums(spark, location)


def live_shard_checksums(spark: SparkSession, folder: str, run: MigrationRun = RUN,
                         location: str | None = None) -> DataFrame:
    """The source's shard checksums after the whole change feed, without rescanning its documents."""
    return run_live_checksums(spark, folder, location or work_location(spark, "live-checksums"), run)


def live_ops_sliding(spark: SparkSession, folder: str, run: MigrationRun = RUN, location: str | None = None) -> DataFrame:
    """Live operations per second by op over 5-minute windows sliding every minute (stream).

    A later run with the same ``location`` goes on where the last one stopped.
    """
    location = location or work_location(spark, "ops-sliding")
    logs = read_stream_like(spark, table_path(folder, "function_logs"))
    result = os.path.join(location, "result")
    SM.sliding_ops_stream(logs, result, os.path.join(location, "checkpoint")).awaitTermination()
    return SM.ops_per_second_from(spark.read.parquet(result))


def quiet_periods(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Gaps of two minutes or more between live document-count points (stream)."""
    location = work_location(spark, "quiet-periods")
    logs = read_stream_like(spark, table_path(folder, "function_logs"))
    times = os.path.join(location, "times")
    SM.point_times_stream(logs, times, os.path.join(location, "checkpoint")).awaitTermination()
    return SM.quiet_periods_from(spark, times)
