"""Replication: snapshot and change stream merged under the high-water-mark rule.

Per document key, a mutation applies only when its version is strictly newer
than the key's high-water mark (HWM); a missing or null mark counts as 0.
Accepted upserts replace the whole document, accepted deletes leave a
tombstone (the mark without a document). Outcomes::

    upsert, version >  h -> WRITE        upsert, version <= h -> NOOP_WRITE
    delete, version >  h -> DELETE       delete, version <= h -> NOOP_DELETE
    live change at or before the sync start            -> NOOP_TIMEDELAY

Mutation rows (``muts``) carry ``name`` (full source name), ``journal_key``,
``version_ns``, ``deleted``, ``origin`` (``backfill`` or ``live``),
``origin_rank`` (0 snapshot, 1 change: snapshot first on equal arrival),
``seq_ns`` (arrival) and ``event_id``, plus any payload columns. All keyed
work partitions by ``journal_key``: fixed width and uniformly spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import names as N
from tidemark.functions.ordering import NS_PER_SECOND, floor_div

WRITE, DELETE = "WRITE", "DELETE"
NOOP_WRITE, NOOP_DELETE, NOOP_TIMEDELAY = "NOOP_WRITE", "NOOP_DELETE", "NOOP_TIMEDELAY"
OUTCOMES = (WRITE, DELETE, NOOP_WRITE, NOOP_DELETE, NOOP_TIMEDELAY)
BACKFILL, LIVE = "backfill", "live"

ORDER = ("seq_ns", "origin_rank", "event_id")


# --------------------------------------------------------------------------- scans

def well_formed(docs: DataFrame) -> DataFrame:
    """Documents whose name holds the ``/documents/`` segment."""
    return docs.where(N.has_documents_segment("name"))


def malformed(docs: DataFrame) -> DataFrame:
    """Documents whose name lacks the ``/documents/`` segment (for quarantine)."""
    return docs.where(~N.has_documents_segment("name"))


def exclude_journal(docs: DataFrame, marker: str = N.JOURNAL_MARKER) -> DataFrame:
    """Drop journal bookkeeping documents: any name containing the marker."""
    return docs.where(~N.is_journal_document("name", marker))


def snapshot_documents(docs: DataFrame, marker: str = N.JOURNAL_MARKER) -> DataFrame:
    """The backfill's input: well-formed names, journal documents dropped."""
    return exclude_journal(well_formed(docs), marker)


def list_collections(docs: DataFrame) -> DataFrame:
    """Distinct root collection ids of the well-formed documents."""
    return (well_formed(docs).select(N.root_collection(N.relative_path("name")).alias("collection"))
            .distinct())


def scan_collection_group(docs: DataFrame, collection: str) -> DataFrame:
    """Documents whose own collection (second-last path segment) is ``collection``."""
    return well_formed(docs).where(N.collection_id(N.relative_path("name")) == F.lit(collection))


def scan_root_groups_only(docs: DataFrame) -> DataFrame:
    """The legacy backfill scan: only groups named after some root collection.

    The root ids are usually few; adaptive execution broadcasts them when
    their measured size allows and shuffles otherwise.
    """
    docs = well_formed(docs).withColumn("_cid", N.collection_id(N.relative_path("name")))
    roots = list_collections(docs).withColumnRenamed("collection", "_cid")
    return docs.join(roots, "_cid", "left_semi").drop("_cid")


def scan_database(docs: DataFrame, root_groups_only: bool = False,
                  marker: str = N.JOURNAL_MARKER) -> DataFrame:
    """The backfill's scan of a whole database.

    Every well-formed document except journal bookkeeping documents. With
    ``root_groups_only`` it reproduces the legacy scan that only reads
    collection groups named after a root collection (and so misses, for
    example, ``users/<u>/devices/<d>``).
    """
    scanned = scan_root_groups_only(docs) if root_groups_only else well_formed(docs)
    return exclude_journal(scanned, marker)


# ------------------------------------------------------------------- mutations

def snapshot_mutations(docs: DataFrame, arrival_ns: int | Column | None = None,
                       payload: Sequence[str] = ("fields",)) -> DataFrame:
    """Each snapshot document as an upsert versioned by its own update time."""
    seq = arrival_ns if isinstance(arrival_ns, Column) else F.lit(arrival_ns).cast("bigint")
    return docs.select(
        "name", N.journal_key("name").alias("journal_key"), "version_ns",
        F.lit(False).alias("deleted"), F.lit(BACKFILL).alias("origin"),
        F.lit(0).alias("origin_rank"), seq.alias("seq_ns"),
        F.lit(None).cast("string").alias("event_id"), *payload)


def change_name(data: str = "data") -> Column:
    """Document named by a change: the new value's name, else the old value's."""
    return F.coalesce(F.col(f"{data}.value.name"), F.col(f"{data}.old_value.name"))


def change_is_delete(data: str = "data") -> Column:
    """False for a named new value, true when only the old value is named, else null."""
    return (F.when(F.col(f"{data}.value.name").isNotNull(), F.lit(False))
            .when(F.col(f"{data}.old_value.name").isNotNull(), F.lit(True)))


def missing_event_time(feed: DataFrame, database: str) -> DataFrame:
    """Deliveries of ``database`` without an event time (quarantined, never applied)."""
    return feed.where((F.col("database") == database) & F.col("event_ns").isNull())


def intake_events(feed: DataFrame, database: str, carry: dict[str, Column] | None = None
                  ) -> DataFrame:
    """Collapse deliveries into events of one database.

    One row per ``event_id`` among rows with an event time: ``event_ns``,
    ``first_arrival_ns`` (earliest delivery), ``deliveries`` (rows, exact
    repeats included), ``name``, ``is_delete`` and each ``carry`` expression,
    all taken from the earliest delivery. Carried expressions are evaluated
    before the shuffle, so carrying a fingerprint instead of the fields moves
    64 bytes per event instead of the document.
    """
    carry = carry or {}
    rows = feed.where((F.col("database") == database) & F.col("event_ns").isNotNull()).select(
        "event_id", "event_ns", "arrival_ns", "attempt",
        change_name().alias("name"), change_is_delete().alias("is_delete"),
        *[expr.alias(alias) for alias, expr in carry.items()])
    first = F.min_by(F.struct("event_ns", "name", "is_delete", *carry.keys()),
                     F.struct("arrival_ns", "attempt"))
    return (rows.groupBy("event_id")
            .agg(F.min("arrival_ns").alias("first_arrival_ns"),
                 F.count(F.lit(1)).alias("deliveries"), first.alias("_first"))
            .select("event_id", "_first.event_ns", "first_arrival_ns", "deliveries",
                    "_first.name", "_first.is_delete", *[f"_first.{c}" for c in carry]))


def passes_sync_start(cutoff_ns: int | None) -> Column:
    """True for an event strictly after the sync start; an event without a time is an error."""
    checked = F.when(F.col("event_ns").isNull(),
                     F.raise_error(F.lit("change event without an event time")))
    passed = (F.col("event_ns") > F.lit(cutoff_ns)) if cutoff_ns is not None else F.lit(False)
    return F.coalesce(checked.cast("boolean"), passed)


def delivery_events(feed: DataFrame, database: str, carry: dict[str, Column] | None = None
                    ) -> DataFrame:
    """Deliveries of one database in the ``intake_events`` shape, without collapsing them.

    For consumers that only keep each key's winner (the final state, a scan
    as of a read time), redeliveries need no de-duplication shuffle: they
    share their event's version, so the winner - lowest (-version, arrival,
    origin, event id) - is always the event's earliest delivery. The carried
    payload then moves through one partially aggregated shuffle only.
    """
    carry = carry or {}
    return feed.where((F.col("database") == database) & F.col("event_ns").isNotNull()).select(
        "event_id", "event_ns", F.col("arrival_ns").alias("first_arrival_ns"),
        F.lit(1).cast("bigint").alias("deliveries"), change_name().alias("name"),
        change_is_delete().alias("is_delete"), *[expr.alias(alias) for alias, expr in carry.items()])


def gate_sync_start(events: DataFrame, cutoff_ns: int | None) -> DataFrame:
    """Label events at or before the sync start NOOP_TIMEDELAY; later ones pass.

    With no cutoff configured nothing passes. Null event times must have been
    quarantined before (:func:`missing_event_time`); one reaching the gate
    fails the job, as an unusable event must never be dropped silently.
    """
    return (events.withColumn("passed", passes_sync_start(cutoff_ns))
            .withColumn("op", F.when(~F.col("passed"), F.lit(NOOP_TIMEDELAY))))


def decode_changes(events: DataFrame, cutoff_ns: int | None,
                   payload: Sequence[str] = ()) -> DataFrame:
    """Events after the cutoff as mutations: upsert of the new value or delete of the old.

    The version is the event time, never the document's own update time.
    Events without a named document produce no mutation.
    """
    gated = gate_sync_start(events, cutoff_ns)
    return (gated.where(F.col("passed") & F.col("name").isNotNull())
            .select("event_id", "name", N.journal_key("name").alias("journal_key"),
                    F.col("event_ns").alias("version_ns"), F.col("is_delete").alias("deleted"),
                    F.lit(LIVE).alias("origin"), F.lit(1).alias("origin_rank"),
                    F.col("first_arrival_ns").alias("seq_ns"), *payload))


# ------------------------------------------------------------------ HWM logic

def lookup_hwm(muts: DataFrame, journal: DataFrame) -> DataFrame:
    """Attach the journal's current mark: ``hwm_ns`` (0 when missing or null), ``newer``."""
    marks = journal.select("journal_key", F.col("hwm_ns").alias("_hwm"))
    return (muts.join(marks, "journal_key", "left")
            .withColumn("hwm_ns", F.coalesce(F.col("_hwm"), F.lit(0).cast("bigint")))
            .withColumn("newer", F.col("version_ns") > F.col("hwm_ns"))
            .drop("_hwm"))


def outcome(deleted: Column, applies: Column) -> Column:
    return (F.when(deleted, F.when(applies, F.lit(DELETE)).otherwise(F.lit(NOOP_DELETE)))
            .otherwise(F.when(applies, F.lit(WRITE)).otherwise(F.lit(NOOP_WRITE))))


def label_mutations(muts: DataFrame, journal: DataFrame | None = None,
                    segment_ns: int = NS_PER_SECOND, counts: str | None = None) -> DataFrame:
    """Label each mutation against its key's HWM at the moment it arrived.

    ``hwm_before`` = max(journal mark, versions of every earlier mutation of the
    key in (``seq_ns``, ``origin_rank``, ``event_id``) order); ``op`` follows.
    Rows whose boolean ``counts`` column is false are labelled but raise no
    mark. A two-level prefix scan: segments of ``segment_ns`` of arrival split
    hot keys, a per-(key, segment) table carries earlier segments and the
    journal mark, and a window finishes each segment.
    """
    contribution = F.when(F.col(counts), F.col("version_ns")) if counts else F.col("version_ns")
    m = (muts.withColumn("_seg", floor_div(F.col("seq_ns"), segment_ns))
         .withColumn("_v", contribution))
    seg_max = m.groupBy("journal_key", "_seg").agg(F.max("_v").alias("_seg_max"))
    earlier = Window.partitionBy("journal_key").orderBy("_seg").rowsBetween(
        Window.unboundedPreceding, -1)
    prior = seg_max.select("journal_key", "_seg", F.max("_seg_max").over(earlier).alias("_prior"))
    if journal is not None:
        marks = journal.select("journal_key", F.col("hwm_ns").alias("_mark"))
        prior = (prior.join(marks, "journal_key", "left")
                 .withColumn("_prior", F.greatest("_prior", "_mark")).drop("_mark"))
    within = Window.partitionBy("journal_key", "_seg").orderBy(*ORDER).rowsBetween(
        Window.unboundedPreceding, -1)
    hwm = F.coalesce(F.greatest(F.col("_prior"), F.max("_v").over(within)),
                     F.lit(0).cast("bigint"))
    return (m.join(prior, ["journal_key", "_seg"])
            .withColumn("hwm_before", hwm)
            .withColumn("op", outcome(F.col("deleted"), F.col("version_ns") > F.col("hwm_before")))
            .drop("_seg", "_prior", "_v"))


def label_changes(events: DataFrame, journal: DataFrame | None, cutoff_ns: int | None,
                  segment_ns: int = NS_PER_SECOND, snapshot: DataFrame | None = None,
                  payload: Sequence[str] = ()) -> DataFrame:
    """Every event's outcome in one pass over the events (and an optional snapshot).

    Events at or before the sync start are ``NOOP_TIMEDELAY`` with a null
    ``hwm_before``: they get a key of their own, so they are labelled in the
    same scan without touching any document's mark. Later events without a
    named document get no outcome. ``snapshot`` holds snapshot mutations
    (:func:`snapshot_mutations`) taking part in the same order.
    """
    rows = events.withColumn("_gated", ~passes_sync_start(cutoff_ns))
    rows = rows.where(F.col("_gated") | F.col("name").isNotNull()).select(
        "event_id", "name",
        F.when(F.col("_gated"), F.concat(F.lit("~"), F.col("event_id")))
        .otherwise(N.journal_key("name")).alias("journal_key"),
        F.col("event_ns").alias("version_ns"), F.col("is_delete").alias("deleted"),
        F.lit(LIVE).alias("origin"), F.lit(1).alias("origin_rank"),
        F.col("first_arrival_ns").alias("seq_ns"), (~F.col("_gated")).alias("_counts"), *payload)
    if snapshot is not None:
        rows = rows.unionByName(snapshot.withColumn("_counts", F.lit(True)))
    labelled = label_mutations(rows, journal, segment_ns, counts="_counts")
    return (labelled
            .withColumn("op", F.when(F.col("_counts"), F.col("op")).otherwise(F.lit(NOOP_TIMEDELAY)))
            .withColumn("hwm_before", F.when(F.col("_counts"), F.col("hwm_before")))
            .withColumn("journal_key", F.when(F.col("_counts"), F.col("journal_key")))
            .drop("_counts"))


def newest_per_key(muts: DataFrame, payload: Sequence[str] = ()) -> DataFrame:
    """Per key the mutation that ends up applied among those given.

    Highest version; equal versions go to the earliest arrival, then the
    snapshot before a change, then the smaller event id. Aggregated with a
    map-side partial step, so a hot key is reduced before the shuffle.
    """
    best = F.min(F.struct((-F.col("version_ns")).alias("neg_version"), *[F.col(c) for c in ORDER],
                          "name", "version_ns", "deleted", "origin", *payload))
    return (muts.groupBy("journal_key").agg(best.alias("_w"))
            .select("journal_key", "_w.name", "_w.version_ns", "_w.deleted", "_w.origin",
                    *[f"_w.{c}" for c in ORDER], *[f"_w.{p}" for p in payload]))


def _prior(state: DataFrame | None, journal: DataFrame | None, payload: Sequence[str]
           ) -> DataFrame | None:
    """Prior documents and marks side by side: ``_p_name``, ``_p_doc``, ``_p_mark``, payload."""
    docs = None if state is None else state.select(
        "journal_key", F.col("name").alias("_p_name"), F.lit(True).alias("_p_doc"),
        *[F.col(p).alias(f"_p_{p}") for p in payload])
    marks = None if journal is None else journal.select(
        "journal_key", F.col("hwm_ns").alias("_p_mark"))
    if docs is None and marks is None:
        return None
    if docs is None:
        return marks.select("journal_key", F.lit(None).cast("string").alias("_p_name"),
                            F.lit(None).cast("boolean").alias("_p_doc"),
                            *[F.lit(None).alias(f"_p_{p}") for p in payload], "_p_mark")
    if marks is None:
        return docs.withColumn("_p_mark", F.lit(None).cast("bigint"))
    return docs.join(marks, "journal_key", "full")


def apply_mutations(state: DataFrame | None, journal: DataFrame | None, muts: DataFrame,
                    payload: Sequence[str] = ("fields",)) -> DataFrame:
    """The core merge: the destination after applying ``muts`` under the HWM rule.

    ``state`` holds documents keyed by ``journal_key`` (with ``name`` and the
    payload); ``journal`` the marks (``hwm_ns``, null counting as 0). Per key
    the newest mutation replaces the prior document when its version exceeds
    the prior mark; a winning delete leaves a tombstone. Result:
    ``journal_key``, ``name``, ``hwm_ns``, ``deleted``, ``from_mutation``, ``op`` and
    the payload. Documents are the rows with ``deleted`` false; tombstones
    (a mark without a document) are the rest. ``op`` is the outcome of the key's
    newest mutation, null for keys without one.
    """
    winners = newest_per_key(muts.where(F.col("version_ns") > 0), payload).select(
        "journal_key", F.col("name").alias("_w_name"), F.col("version_ns").alias("_w_version"),
        F.col("deleted").alias("_w_deleted"), *[F.col(p).alias(f"_w_{p}") for p in payload])
    prior = _prior(state, journal, payload)
    if prior is None:
        merged = winners.select("*", F.lit(None).cast("string").alias("_p_name"),
                                F.lit(None).cast("boolean").alias("_p_doc"),
                                F.lit(None).cast("bigint").alias("_p_mark"),
                                *[F.lit(None).alias(f"_p_{p}") for p in payload])
    else:
        merged = prior.join(winners, "journal_key", "full")
    applies = F.col("_w_version").isNotNull() & (
        F.col("_w_version") > F.coalesce(F.col("_p_mark"), F.lit(0).cast("bigint")))
    return merged.select(
        "journal_key",
        F.when(applies, F.col("_w_name")).otherwise(F.col("_p_name")).alias("name"),
        F.when(applies, F.col("_w_version")).otherwise(F.col("_p_mark")).alias("hwm_ns"),
        F.when(applies, F.col("_w_deleted")).otherwise(F.col("_p_doc").isNull()).alias("deleted"),
        applies.alias("from_mutation"),
        F.when(F.col("_w_version").isNotNull(), outcome(F.col("_w_deleted"), applies)).alias("op"),
        *[F.when(applies, F.col(f"_w_{p}")).otherwise(F.col(f"_p_{p}")).alias(p) for p in payload])


def deletes_of_absent(held: DataFrame, snapshot: DataFrame, read_ns: int, payload: Sequence[str] = ("fields",)) -> DataFrame:
    """A delete at ``read_ns`` for each document of ``held`` that a snapshot read at that time lacks.

    After an outage the changes that deleted these documents may never arrive; the
    snapshot's silence is the evidence. ``held`` has ``name`` (source name), ``journal_key``
    and the payload; documents are matched by relative path. A write newer than
    the read keeps its document, since its mark is higher.
    """
    path = N.relative_path("name")
    absent = (held.select("name", "journal_key", path.alias("_path"))
              .join(snapshot.select(path.alias("_path")), "_path", "left_anti"))
    return absent.select(
        "name", "journal_key", F.lit(read_ns).cast("bigint").alias("version_ns"), F.lit(True).alias("deleted"),
        F.lit(BACKFILL).alias("origin"), F.lit(0).alias("origin_rank"), F.lit(read_ns).cast("bigint").alias("seq_ns"),
        F.lit(None).cast("string").alias("event_id"), *[F.lit(None).cast(held.schema[p].dataType).alias(p) for p in payload])


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Outcomes per origin and op, each mutation counted once."""
    return outcomes.groupBy("origin", "op").agg(F.count(F.lit(1)).alias("n"))


def build_journal(journal: DataFrame | None, muts: DataFrame) -> DataFrame:
    """The journal after ``muts``: each key's newest version when it beats the prior mark.

    A key whose mutations do not exceed its prior mark (null counting as 0)
    keeps its prior row exactly, null included; keys with only versions <= 0
    and no prior row get no row.
    """
    maxima = muts.groupBy("journal_key").agg(F.max("version_ns").alias("_max"))
    if journal is None:
        return maxima.where(F.col("_max") > 0).select("journal_key", F.col("_max").alias("hwm_ns"))
    prior = journal.select("journal_key", "hwm_ns", F.lit(True).alias("_prior"))
    merged = prior.join(maxima, "journal_key", "full")
    newer = F.col("_max") > F.coalesce(F.col("hwm_ns"), F.lit(0).cast("bigint"))
    return (merged.where(F.col("_prior").isNotNull() | newer)
            .select("journal_key", F.when(newer, F.col("_max")).otherwise(F.col("hwm_ns"))
                    .alias("hwm_ns")))


def purge_journal(state: DataFrame, payload: Sequence[str] = ("fields",)) -> DataFrame:
    """After cutover: live documents only, without marks or tombstones."""
    return state.where(~F.col("deleted")).select("name", *payload)


def rekey(docs: DataFrame, destination_root: str, name: str = "name") -> DataFrame:
    """Move names to the destination database: root + relative path.

    Names without ``/documents/`` are an error here; quarantine them first
    with :func:`malformed`.
    """
    path = N.relative_path(name)
    new_name = F.when(path.isNull(),
                      F.raise_error(F.concat(F.lit("document name without /documents/: "),
                                             F.col(name).cast("string"))).cast("string")
                      ).otherwise(N.full_name(destination_root, path))
    return docs.withColumn(name, new_name)
