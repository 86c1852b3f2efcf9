"""Jobs over the source's past: version history, undelivered changes, undoing a faulty release."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import history as P
from tidemark.operators import replicate as R
from tidemark.plans.settings import RUN, MigrationRun
from tidemark.session import work_location
from tidemark.sources.tables import read_change_feed, read_table, store, table_path


def document_history(spark: SparkSession, folder: str, run: MigrationRun = RUN, location: str | None = None) -> DataFrame:
    """Write every document version with its fields and time of validity; return the versions with content hashes.

    The table is written to ``history`` below ``location``, a new folder. Changes
    without an event time have no place in it and go to ``quarantine``.
    """
    location = location or work_location(spark, "history")
    feed = read_change_feed(spark, table_path(folder, "change_feed"))
    R.missing_event_time(feed, run.source_database).write.parquet(os.path.join(location, "quarantine"))
    docs = R.well_formed(read_table(spark, folder, "source_docs"))
    events = R.delivery_events(feed, run.source_database, {"fields": F.when(~R.change_is_delete(), F.col("data.value.fields"))})
    spans = store(P.version_spans(docs, events, segment_ns=run.segment_ns), os.path.join(location, "history"))
    return spans.select("name", "valid_from_ns", "valid_to_ns", run.content_hash(spans).alias("content_hash"))


def lost_changes(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Changes that show, by the document before them, that the feed lost an earlier write or delete."""
    feed = read_change_feed(spark, table_path(folder, "change_feed"))
    return P.lost_changes(R.intake_events(feed, run.source_database, P.before_image()), run.cutoff_ns, run.segment_ns)


def undo_changes(spark: SparkSession, folder: str, run: MigrationRun = RUN, since_ns: int = 1772452800000000000,
                 until_ns: int = 1772456400000000000, location: str | None = None) -> DataFrame:
    """Take back what was done to the source from ``since_ns`` to before ``until_ns``.

    Writes the restores and deletes to ``mutations`` below ``location`` (a new folder), ready for
    replication, and the names of documents changed since to ``conflicts``, for review.
    """
    location = location or work_location(spark, "undo")
    feed = read_change_feed(spark, table_path(folder, "change_feed"))
    deliveries = R.delivery_events(feed, run.source_database, {"before": F.col("data.old_value")})
    undone = store(P.undo(deliveries, since_ns, until_ns), os.path.join(location, "actions"))
    P.undo_mutations(undone).write.parquet(os.path.join(location, "mutations"))
    undone.where(F.col("action") == P.CONFLICT).select("name", "newest_ns").write.parquet(os.path.join(location, "conflicts"))
    return undone.select("name", "action", run.content_hash(undone).alias("content_hash"))
