"""Replication jobs over a folder of migration tables.

Each public function takes ``(spark, folder)`` - the folder holding
``source_docs``, ``dest_docs``, ``hwm_journal`` and ``change_feed`` - and
returns a DataFrame. The run's facts (roots, sync start, backfill arrival)
come from :class:`tidemark.plans.settings.MigrationRun`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import names as N
from tidemark.functions.ordering import (
    exact_percentiles, floor_div, ns_to_ms, ns_to_timestamp, rank_fraction, rank_half, rank_last,
    truncate_timestamp,
)
from tidemark.operators import replicate as R
from tidemark.plans.cutover import cleanup_after_cutover, remove_folder_made_here
from tidemark.plans.migration import migrate
from tidemark.plans.settings import RUN, MigrationRun
from tidemark.session import work_location
from tidemark.sources.tables import read_change_feed, read_table, store, table_path


def change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed of a folder, read with its declared schema."""
    return read_change_feed(spark, table_path(folder, "change_feed"))


def _events(spark: SparkSession, folder: str, run: MigrationRun, with_hash: bool = False
            ) -> DataFrame:
    feed = change_feed(spark, folder)
    carry = {"content_hash": run.content_hash(feed, "data.value.fields")} if with_hash else None
    return R.intake_events(feed, run.source_database, carry)


def _snapshot(spark: SparkSession, folder: str, run: MigrationRun) -> DataFrame:
    return R.snapshot_documents(read_table(spark, folder, "source_docs"), run.journal_marker)


# ------------------------------------------------------------------ intake

def change_feed_intake(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """One row per event of the source database; redeliveries collapsed.

    Deliveries without an event time are set aside (see
    :func:`quarantined_changes`); other databases sharing the feed are ignored.
    """
    return _events(spark, folder, run).select(
        "event_id", "event_ns", "first_arrival_ns", "deliveries", "name", "is_delete")


def quarantined_changes(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Events that cannot be applied, with the first reason, so none is lost silently.

    ``missing_event_time``; after the sync start also ``no_data`` (null data)
    and ``no_document`` (neither value nor old value named). Gated events are
    not listed.
    """
    feed = change_feed(spark, folder).where(F.col("database") == run.source_database)
    first = F.min_by(F.struct("event_ns", F.col("data").isNull().alias("no_data"),
                              R.change_name().isNull().alias("no_name")),
                     F.struct("arrival_ns", "attempt"))
    events = feed.groupBy("event_id").agg(first.alias("f"), F.count(F.lit(1)).alias("deliveries"))
    after = F.col("f.event_ns") > F.lit(run.cutoff_ns)
    reason = (F.when(F.col("f.event_ns").isNull(), F.lit("missing_event_time"))
              .when(after & F.col("f.no_data"), F.lit("no_data"))
              .when(after & F.col("f.no_name"), F.lit("no_document")))
    return (events.select("event_id", reason.alias("reason"), "deliveries")
            .where(F.col("reason").isNotNull()))


def gate_sync_start(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Events split at the sync start: later ones pass, the rest are NOOP_TIMEDELAY."""
    return R.gate_sync_start(_events(spark, folder, run), run.cutoff_ns).select(
        "event_id", "event_ns", "passed", "op")


def decode_changes(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Events after the sync start as upserts or deletes, versioned by event time."""
    muts = R.decode_changes(_events(spark, folder, run, with_hash=True), run.cutoff_ns,
                            payload=["content_hash"])
    return muts.select("event_id", "name", "version_ns", "deleted",
                       F.when(~F.col("deleted"), F.col("content_hash")).alias("content_hash"),
                       "origin", "seq_ns")


def lookup_hwm(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Each live mutation with its document's mark in the journal as it stands."""
    muts = R.decode_changes(_events(spark, folder, run), run.cutoff_ns)
    journal = read_table(spark, folder, "hwm_journal")
    return R.lookup_hwm(muts, journal).select(
        "event_id", "name", "journal_key", "version_ns", "hwm_ns", "newer")


# ------------------------------------------------------------------ snapshot side

def snapshot_mutations(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Snapshot documents as upserts versioned by their own update time."""
    docs = _snapshot(spark, folder, run)
    return docs.select("name", "version_ns", F.lit(False).alias("deleted"),
                       run.content_hash(docs).alias("content_hash"),
                       F.lit(R.BACKFILL).alias("origin"))


def exclude_journal_documents(spark: SparkSession, folder: str, run: MigrationRun = RUN
                              ) -> DataFrame:
    """The source scan without journal bookkeeping documents (malformed names kept)."""
    docs = R.exclude_journal(read_table(spark, folder, "source_docs"), run.journal_marker)
    return docs.select("name", "version_ns", run.content_hash(docs).alias("content_hash"))


def malformed_names(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Names without the ``/documents/`` segment on either side, for quarantine."""
    src = R.malformed(read_table(spark, folder, "source_docs")).select(
        F.lit("source").alias("side"), "name")
    dst = R.malformed(read_table(spark, folder, "dest_docs")).select(
        F.lit("destination").alias("side"), "name")
    return src.unionByName(dst)


def list_collections(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Distinct root collection ids of the source database."""
    return R.list_collections(read_table(spark, folder, "source_docs"))


def scan_collection_group(spark: SparkSession, folder: str, run: MigrationRun = RUN,
                          collection: str = "orders") -> DataFrame:
    """Source documents of one collection group, at any depth."""
    docs = R.scan_collection_group(read_table(spark, folder, "source_docs"), collection)
    return docs.select("name", "version_ns", run.content_hash(docs).alias("content_hash"))


def scan_root_groups_only(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """The legacy backfill scan limited to groups named after a root collection."""
    docs = R.scan_root_groups_only(read_table(spark, folder, "source_docs"))
    return docs.select("name", "version_ns", run.content_hash(docs).alias("content_hash"))


def scan_as_of(spark: SparkSession, folder: str, run: MigrationRun = RUN,
               read_ns: int = 1772460000000000000) -> DataFrame:
    """Source documents as they stood at ``read_ns`` (inclusive).

    History = snapshot rows plus every named change. Per name the newest
    version at or before the read time wins; at equal versions a change beats
    the snapshot row, then the earliest arrival, then the smaller event id.
    """
    docs = R.well_formed(read_table(spark, folder, "source_docs"))
    snap = docs.select("name", "version_ns", F.lit(1).alias("rank"),
                       F.lit(None).cast("bigint").alias("seq_ns"),
                       F.lit(None).cast("string").alias("event_id"), F.lit(False).alias("deleted"),
                       run.content_hash(docs).alias("content_hash"))
    feed = change_feed(spark, folder)
    events = R.delivery_events(feed, run.source_database,
                               {"content_hash": run.content_hash(feed, "data.value.fields")})
    changes = events.where(F.col("name").isNotNull()).select("name", F.col("event_ns").alias("version_ns"), F.lit(0).alias("rank"),
                            F.col("first_arrival_ns").alias("seq_ns"), "event_id",
                            F.col("is_delete").alias("deleted"),
                            F.when(~F.col("is_delete"), F.col("content_hash")).alias("content_hash"))
    history = snap.unionByName(changes).where(F.col("version_ns") <= F.lit(read_ns))
    best = F.min(F.struct((-F.col("version_ns")).alias("nv"), "rank", "seq_ns", "event_id",
                          "version_ns", "deleted", "content_hash"))
    return (history.groupBy("name").agg(best.alias("w"))
            .where(~F.col("w.deleted"))
            .select("name", "w.version_ns", "w.content_hash"))


def rekey_documents(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Source documents renamed into the destination database; fields untouched.

    Malformed names are quarantined (:func:`malformed_names`), never sliced.
    """
    docs = R.well_formed(read_table(spark, folder, "source_docs"))
    return R.rekey(docs, run.destination_root).select(
        "name", "version_ns", run.content_hash(docs).alias("content_hash"))


# ------------------------------------------------------------------ journal checks

def destination_by_source_name(spark: SparkSession, folder: str, run: MigrationRun = RUN
                               ) -> DataFrame:
    """Destination documents keyed by their source name and journal key."""
    dst = R.well_formed(read_table(spark, folder, "dest_docs"))
    source_name = N.full_name(run.source_root, N.relative_path("dest_name"))
    return (dst.withColumnRenamed("name", "dest_name")
            .withColumn("name", source_name)
            .withColumn("journal_key", N.journal_key("name")))


def blocked_resurrections(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Snapshot documents a tombstone keeps deleted: mark >= version, no destination document."""
    snap = _snapshot(spark, folder, run).select("name", "version_ns")
    journal = read_table(spark, folder, "hwm_journal").where(F.col("hwm_ns").isNotNull())
    dst_names = read_table(spark, folder, "dest_docs").select(F.col("name").alias("_target"))
    target = N.full_name(run.destination_root, N.relative_path("name"))
    return (snap.withColumn("journal_key", N.journal_key("name"))
            .join(journal, "journal_key")
            .where(F.col("hwm_ns") >= F.col("version_ns"))
            .withColumn("_target", target)
            .join(dst_names, "_target", "left_anti")
            .select("name", "version_ns", "hwm_ns"))


def backfill_outcomes(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Each snapshot document labelled WRITE or NOOP_WRITE against the journal."""
    snap = _snapshot(spark, folder, run).select(
        "name", N.journal_key("name").alias("journal_key"), "version_ns")
    looked = R.lookup_hwm(snap, read_table(spark, folder, "hwm_journal"))
    return looked.select("name", "version_ns",
                         F.when(F.col("newer"), F.lit(R.WRITE)).otherwise(F.lit(R.NOOP_WRITE))
                         .alias("op"), F.col("hwm_ns").alias("hwm"))


def journal_orphans(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Documents without a usable mark, and marks without a document (tombstones)."""
    docs = destination_by_source_name(spark, folder, run).select("journal_key", "dest_name",
                                                          F.lit(True).alias("_doc"))
    journal = read_table(spark, folder, "hwm_journal").select(
        "journal_key", "hwm_ns", F.lit(True).alias("_row"))
    both = docs.join(journal, "journal_key", "full")
    kind = (F.when(F.col("_row").isNull(), F.lit("no_journal"))
            .when(F.col("_doc").isNull(), F.lit("tombstone"))
            .when(F.col("hwm_ns").isNull(), F.lit("null_hwm")))
    return (both.select("journal_key", kind.alias("kind"), F.col("dest_name").alias("name"))
            .where(F.col("kind").isNotNull()))


def collection_counts_compare(spark: SparkSession, folder: str, run: MigrationRun = RUN
                              ) -> DataFrame:
    """Document counts per collection group on both sides, as a completeness check."""
    def counts(docs: DataFrame, alias: str) -> DataFrame:
        return (docs.groupBy(N.collection_id(N.relative_path("name")).alias("collection_id"))
                .agg(F.count(F.lit(1)).alias(alias)))
    src = counts(_snapshot(spark, folder, run), "src_count")
    dst = counts(R.well_formed(read_table(spark, folder, "dest_docs")), "dst_count")
    both = src.join(dst, "collection_id", "full")
    return both.select("collection_id",
                       F.coalesce("src_count", F.lit(0)).alias("src_count"),
                       F.coalesce("dst_count", F.lit(0)).alias("dst_count")).withColumn(
        "diff", F.col("dst_count") - F.col("src_count"))


# ------------------------------------------------------------------ live labelling

def _live_labelled(spark: SparkSession, folder: str, run: MigrationRun, journal: bool = True
                   ) -> DataFrame:
    """Every live change labelled (NOOP_TIMEDELAY included) in one pass over the feed."""
    marks = read_table(spark, folder, "hwm_journal") if journal else None
    return R.label_changes(_events(spark, folder, run), marks, run.cutoff_ns, run.segment_ns)


def classify_live_changes(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Every live change labelled against the journal as it stood when the change arrived."""
    return _live_labelled(spark, folder, run).select(
        "event_id", "name", "version_ns", "op", "hwm_before")


def live_outcomes_by_collection(spark: SparkSession, folder: str, run: MigrationRun = RUN
                                ) -> DataFrame:
    """Live changes per root collection and outcome, to see where stale or late writes land.

    Each change is counted once (redeliveries collapsed) with the label it
    gets against the journal as it stood when it arrived; changes at or
    before the sync start count as NOOP_TIMEDELAY. A partial count per task
    comes before the shuffle, so a hot collection costs one row per task.
    """
    labelled = _live_labelled(spark, folder, run)
    return (labelled.groupBy(N.root_collection(N.relative_path("name")).alias("root_collection"),
                             "op")
            .agg(F.count(F.lit(1)).alias("n")))


def commit_lag(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Lag of each accepted live mutation: commit (first arrival) minus source commit, in ms."""
    labelled = _live_labelled(spark, folder, run)
    accepted = labelled.where(F.col("op").isin(R.WRITE, R.DELETE))
    return accepted.select("event_id", "name", F.lit(R.LIVE).alias("origin"),
                           (ns_to_ms(F.col("seq_ns")) - ns_to_ms(F.col("version_ns"))).alias("lag_ms"))


PERCENTILES = {"p50": rank_half, "p90": rank_fraction(90), "p99": rank_fraction(99),
               "p100": rank_last}


def commit_lag_by_collection(spark: SparkSession, folder: str, run: MigrationRun = RUN
                             ) -> DataFrame:
    """Exact lag percentiles of accepted live mutations per root collection."""
    lags = commit_lag(spark, folder, run).withColumn(
        "collection", N.root_collection(N.relative_path("name")))
    return exact_percentiles(lags, ["collection"], "lag_ms", PERCENTILES)


def replication_lag_by_minute(spark: SparkSession, folder: str, run: MigrationRun = RUN
                              ) -> DataFrame:
    """Exact commit-lag percentiles of accepted live changes per minute of commit (first arrival)."""
    labelled = _live_labelled(spark, folder, run)
    lags = (labelled.where(F.col("op").isin(R.WRITE, R.DELETE))
            .select(truncate_timestamp(ns_to_timestamp(F.col("seq_ns")), 60).alias("minute"),
                    (ns_to_ms(F.col("seq_ns")) - ns_to_ms(F.col("version_ns"))).alias("lag_ms")))
    return exact_percentiles(lags, ["minute"], "lag_ms",
                             {"p50": rank_half, "p99": rank_fraction(99), "p100": rank_last})


def migration_outcome_counts(spark: SparkSession, folder: str, run: MigrationRun = RUN
                             ) -> DataFrame:
    """The five outcomes per origin over a full migration into a fresh destination."""
    snap = R.snapshot_mutations(_snapshot(spark, folder, run), run.backfill_arrival_ns, payload=())
    labelled = R.label_changes(_events(spark, folder, run), None, run.cutoff_ns, run.segment_ns,
                               snapshot=snap)
    return labelled.groupBy("origin", "op").agg(F.count(F.lit(1)).alias("n"))


def rebuild_journal(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """The journal after the full migration: newest accepted version per key, deletes included."""
    snap = R.snapshot_mutations(_snapshot(spark, folder, run), run.backfill_arrival_ns, payload=())
    live = R.decode_changes(_events(spark, folder, run), run.cutoff_ns)
    muts = snap.select("journal_key", "version_ns").unionByName(
        live.select("journal_key", "version_ns"))
    return R.build_journal(read_table(spark, folder, "hwm_journal"), muts)


# ------------------------------------------------------------------ end-to-end

def _write_state(state: DataFrame, location: str) -> DataFrame:
    """Persist documents and marks together (one row per key) and read them back."""
    return store(state, location)


def _write_counted(state: DataFrame, location: str) -> DataFrame:
    """Write ``state`` to ``state/`` and the number of mutations per outcome to ``outcomes/``.

    The outcomes are counted while the state is written, so nothing is read or
    joined a second time for them. Snapshot names are unique, so each row has the
    outcome of one mutation.
    """
    seen = Observation("outcomes")
    counted = state.observe(seen, *[F.count_if(F.col("op") == op).alias(op) for op in R.OUTCOMES])
    written = _write_state(counted, os.path.join(location, "state"))
    counts = [(R.BACKFILL, op, n) for op, n in seen.get.items() if n]
    state.sparkSession.createDataFrame(counts, "origin string, op string, n long").coalesce(1).write.parquet(os.path.join(location, "outcomes"))
    return written


def run_backfill(spark: SparkSession, folder: str, location: str, run: MigrationRun = RUN,
                 absent_deleted: bool = False) -> DataFrame:
    """Copy the snapshot into the destination and keep the result below ``location``.

    ``state/`` holds each document with its new mark (and the tombstones),
    ``outcomes/`` the counts of each outcome, ``quarantine/`` the snapshot
    documents whose names are malformed. With ``absent_deleted`` the destination's
    documents that the snapshot lacks count as deleted when it was read; journal
    bookkeeping documents stay. Returns the state.
    """
    malformed = R.malformed(read_table(spark, folder, "source_docs"))
    malformed.write.parquet(os.path.join(location, "quarantine"))
    snapshot = _snapshot(spark, folder, run)
    muts = R.snapshot_mutations(snapshot, run.backfill_arrival_ns)
    prior = destination_by_source_name(spark, folder, run)
    if absent_deleted:
        held = R.exclude_journal(prior, run.journal_marker)
        muts = muts.unionByName(R.deletes_of_absent(held, snapshot, run.backfill_arrival_ns))
    return _write_counted(R.apply_mutations(prior, read_table(spark, folder, "hwm_journal"), muts), location)


def backfill_snapshot(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """The destination after copying the snapshot without overwriting newer data.

    Documents whose key holds a newer or equal mark keep their prior content,
    and tombstones stay absent. See :func:`run_backfill` for what is written.
    """
    state = run_backfill(spark, folder, work_location(spark, "backfill"), run)
    docs = state.where(~F.col("deleted"))
    return docs.select(N.full_name(run.destination_root, N.relative_path("name")).alias("name"),
                       run.content_hash(docs).alias("content_hash"), F.col("from_mutation").alias("from_snapshot"))


def resync_after_outage(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """The destination after a fresh snapshot repaired what an outage of the live path left behind.

    Besides writing newer snapshot documents, documents that the snapshot lacks are
    deleted, unless the live path wrote them after the snapshot was read. Marks of
    deleted documents stay as tombstones, so a second run changes nothing.
    """
    state = run_backfill(spark, folder, work_location(spark, "resync"), run, absent_deleted=True)
    docs = state.where(~F.col("deleted"))
    return docs.select(N.full_name(run.destination_root, N.relative_path("name")).alias("name"),
                       run.content_hash(docs).alias("content_hash"), F.col("from_mutation").alias("from_snapshot"))


def backfill_commit_lag(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Lag of each document the backfill wrote: commit minus source version, in ms.

    Each committed transaction counts once, however often the log repeats it.
    """
    log = read_table(spark, folder, "commit_log").where(F.col("origin") == R.BACKFILL).dropDuplicates(["commit_id"])
    writes = log.select("commit_id", "origin", "commit_ns", F.posexplode("writes").alias("pos", "w"))
    return (writes.where(F.col("w.name").isNotNull() & F.col("w.source_ns").isNotNull())
            .select("commit_id", "pos", "w.name", "origin",
                    (ns_to_ms(F.col("commit_ns")) - ns_to_ms(F.col("w.source_ns"))).alias("lag_ms")))


def run_full_migration(spark: SparkSession, folder: str, location: str, run: MigrationRun = RUN) -> DataFrame:
    """Snapshot plus live changes after the sync start, merged into a fresh destination.

    The live path covers every change after the sync start (it starts before
    the snapshot read), so the HWM rule settles the overlap. Below ``location``,
    ``quarantine/names`` and ``quarantine/changes`` hold snapshot documents with
    malformed names and changes without an event time. The destination is first
    written with its marks; then ``documents/`` gets the live documents and the
    marks and tombstones are deleted. Names are those of the source.
    """
    feed = change_feed(spark, folder)
    quarantine = os.path.join(location, "quarantine")
    R.malformed(read_table(spark, folder, "source_docs")).write.parquet(os.path.join(quarantine, "names"))
    R.missing_event_time(feed, run.source_database).write.parquet(os.path.join(quarantine, "changes"))
    events = R.delivery_events(feed, run.source_database, {"fields": F.col("data.value.fields")})
    marks = os.path.join(location, "state")
    state = _write_state(migrate(_snapshot(spark, folder, run), events, run.cutoff_ns, run.backfill_arrival_ns), marks)
    docs = _write_state(R.purge_journal(state), os.path.join(location, "documents"))
    remove_folder_made_here(spark, marks)
    return docs


def full_migration(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """The documents of a fresh destination after the whole migration; see :func:`run_full_migration`."""
    docs = run_full_migration(spark, folder, work_location(spark, "migration"), run)
    return R.rekey(docs, run.destination_root).select("name", run.content_hash(docs).alias("content_hash"))


def tombstone_census(spark: SparkSession, folder: str, run: MigrationRun = RUN,
                     as_of_ns: int | None = None) -> DataFrame:
    """Tombstones a full migration leaves in the journal, by root collection and age.

    Tombstones (marks of deleted documents) keep deleted documents from coming
    back while replication runs and are dropped after cutover; this sizes that
    cleanup. The age is in whole hours from the delete's version to
    ``as_of_ns``, by default the newest mark of the migrated destination (the
    end of the run). Columns: ``root_collection``, ``age_hours``,
    ``tombstones``, ``oldest``, ``newest`` (delete times).
    """
    events = R.delivery_events(change_feed(spark, folder), run.source_database)
    snap = _snapshot(spark, folder, run).select("name", "version_ns")
    state = migrate(snap, events, run.cutoff_ns, run.backfill_arrival_ns, payload=())
    state = _write_state(state.select("name", "hwm_ns", "deleted"),
                         work_location(spark, "census-state"))
    if as_of_ns is None:
        # One scalar: the newest mark (a global aggregate with partial steps).
        as_of_ns = state.agg(F.max("hwm_ns")).first()[0] or 0
    tombs = state.where(F.col("deleted"))
    age = floor_div(F.lit(as_of_ns).cast("bigint") - F.col("hwm_ns"), 3_600_000_000_000)
    return (tombs.groupBy(N.root_collection(N.relative_path("name")).alias("root_collection"),
                          age.alias("age_hours"))
            .agg(F.count(F.lit(1)).alias("tombstones"),
                 ns_to_timestamp(F.min("hwm_ns")).alias("oldest"),
                 ns_to_timestamp(F.max("hwm_ns")).alias("newest")))


def post_cutover_cleanup(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Live destination documents only; no marks, no tombstones survive.

    Journal bookkeeping documents are dropped as well. The cleaned copy is
    written to a new location; the journal copy this run made is removed.
    """
    docs = R.exclude_journal(read_table(spark, folder, "dest_docs"), run.journal_marker)
    journal = read_table(spark, folder, "hwm_journal")
    cleaned = cleanup_after_cutover(spark, docs, journal, work_location(spark, "cutover"))
    return cleaned.select("name", "version_ns", run.content_hash(cleaned).alias("content_hash"))
