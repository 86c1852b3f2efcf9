"""Live replication: the change stream applied batch by batch to a persisted state.

The destination state lives under one folder::

    base/                      documents and marks before the first batch
    bases/covered=N/           compacted state after batch N (newest complete one wins)
    batches/batch_id=N/        rows accepted by batch N: document and mark together
    outcomes/batch_id=N/       one outcome per change of batch N, written last:
                               its _SUCCESS marker commits the batch
    quarantine/batch_id=N/     deliveries without an event time

A document and its high-water mark share one row, so they can never
disagree. Batch N classifies its changes against ``base`` and batches ``< N``
only and overwrites its own folders, so replaying a batch after a failure
gives the same result (Structured Streaming replays the last uncommitted
micro-batch with the same id). Within a batch each event counts at its first
arrival. A redelivery in a later batch never exceeds its own mark, so it changes
no document; ``outcomes()`` keeps the label of the event's first batch. No list of
seen events is held.

The HWM is a per-key version, not an event-time watermark: changes of any
age apply when they are newer than their key's mark, so there is no
``withWatermark`` and no state expiry here (a watermark would also make
Spark drop deliveries behind it).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.ordering import NS_PER_SECOND
from tidemark.operators import replicate as R


def initial_state(docs: DataFrame | None, journal: DataFrame | None,
                  payload: Sequence[str] = ("fields",)) -> DataFrame:
    """State rows before replication: prior documents with their marks, and tombstones.

    ``docs`` is keyed by ``journal_key`` with ``name`` and the payload;
    ``journal`` holds ``journal_key`` and ``hwm_ns`` (null allowed).
    """
    return R.apply_mutations(docs, journal, _no_mutations(docs, journal, payload), payload).select(
        "journal_key", "name", "hwm_ns", "deleted", *payload)


def _no_mutations(docs: DataFrame | None, journal: DataFrame | None,
                  payload: Sequence[str]) -> DataFrame:
    like = (docs if docs is not None else journal).where(F.lit(False))
    return like.select(
        "journal_key", F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("bigint").alias("version_ns"), F.lit(None).cast("boolean").alias("deleted"),
        F.lit(None).cast("string").alias("origin"), F.lit(None).cast("int").alias("origin_rank"),
        F.lit(None).cast("bigint").alias("seq_ns"), F.lit(None).cast("string").alias("event_id"),
        *[(F.col(p) if p in like.columns else F.lit(None)).alias(p) for p in payload])


OUTCOME_SCHEMA = ("event_id string, name string, journal_key string, version_ns long, deleted boolean, "
                  "op string, hwm_before long, seq_ns long, batch_id int")


class ReplicationState:
    """The persisted destination of a replication, with batch-wise application."""

    def __init__(self, spark: SparkSession, location: str, payload: Sequence[str] = ("fields",),
                 segment_ns: int = NS_PER_SECOND):
        self.spark = spark
        self.location = location.rstrip("/")
        self.payload = list(payload)
        self.segment_ns = segment_ns
        # Schemas of the state's folders, learnt on first read: later reads
        # skip Parquet schema inference (a Spark job per read).
        self._schemas: dict[str, object] = {}

    def _read(self, kind: str, *parts: str) -> DataFrame:
        """Read a folder of the state; ``kind`` names the folder's layout."""
        path = self._path(*parts)
        schema = self._schemas.get(kind)
        if schema is None:
            df = self.spark.read.parquet(path)
            self._schemas[kind] = df.schema
            return df
        return self.spark.read.schema(schema).parquet(path)

    def _path(self, *parts: str) -> str:
        return os.path.join(self.location, *parts)

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def bootstrap(self, state: DataFrame) -> None:
        """Write the state before the first batch (once; later calls keep it)."""
        if not self._exists(self._path("base", "_SUCCESS")):
            state.write.mode("overwrite").parquet(self._path("base"))

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.location)
        return jvm, root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _complete_partitions(self, folder: str, key: str) -> set[int]:
        """Values of ``key=<n>`` sub-folders of ``folder`` that hold a _SUCCESS marker."""
        jvm, fs = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self._path(folder))
        if not fs.exists(root):
            return set()
        done = set()
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith(key + "=") and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.add(int(name.split("=", 1)[1]))
        return done

    def committed_batches(self) -> set[int]:
        """Batch ids whose outcomes were written completely (the commit marker)."""
        return self._complete_partitions("outcomes", "batch_id")

    def _base(self, before: int | None = None) -> tuple[DataFrame, int]:
        """The newest compacted base covering only batches before ``before``, and its cover."""
        covers = [g for g in self._complete_partitions("bases", "covered")
                  if before is None or g < before]
        if covers:
            g = max(covers)
            return self._read("base", "bases", f"covered={g}"), g
        return self._read("base", "base"), -1

    def _accepted_rows(self) -> DataFrame | None:
        """Accepted rows of all batches: (journal_key, name, hwm_ns, deleted, payload, batch_id)."""
        if self.payload:
            path = self._path("batches")
            if not self._exists(path):
                return None
            return self._read("batches", "batches").select(
                "journal_key", "name", "hwm_ns", "deleted", *self.payload, "batch_id")
        if not self._exists(self._path("outcomes")):
            return None
        return (self._read("outcomes", "outcomes")
                .where(F.col("op").isin(R.WRITE, R.DELETE))
                .select("journal_key", "name", F.col("version_ns").alias("hwm_ns"), "deleted",
                        "batch_id"))

    def marks_before(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """Current marks of ``keys`` as left by the base and batches before ``batch_id``."""
        base, cover = self._base(before=batch_id)
        marks = base.select("journal_key", "hwm_ns")
        if self._exists(self._path("outcomes")):
            accepted = (self._read("outcomes", "outcomes")
                        .where((F.col("batch_id") > cover) & (F.col("batch_id") < batch_id)
                               & F.col("op").isin(R.WRITE, R.DELETE))
                        .select("journal_key", F.col("version_ns").alias("hwm_ns")))
            marks = marks.unionByName(accepted)
        wanted = keys.select("journal_key").distinct()
        return (marks.join(wanted, "journal_key", "left_semi")
                .groupBy("journal_key").agg(F.max("hwm_ns").alias("hwm_ns")))

    def compact(self, upto: int) -> None:
        """Fold every batch up to ``upto`` into a new base generation.

        Later batches and reads start from the newest complete generation, so
        the per-batch mark lookup no longer grows with the stream's history.
        Older generations and batch folders stay untouched.
        """
        self.state(upto).write.mode("overwrite").parquet(self._path("bases", f"covered={upto}"))

    def apply_events(self, events: DataFrame, batch_id: int, cutoff_ns: int | None,
                     quarantine: DataFrame | None = None) -> None:
        """Apply one batch of events (one row per event, ``intake_events`` shape).

        Writes the batch's quarantine, its accepted document rows (when the
        state carries documents) and last its outcomes, whose completion
        commits the batch. Idempotent for a given ``batch_id``.
        """
        part = f"batch_id={batch_id}"
        if quarantine is not None:
            quarantine.write.mode("overwrite").parquet(self._path("quarantine", part))
        # Label on narrow rows; only each key's accepted winner fetches its payload.
        narrow = events.drop(*self.payload)
        muts = R.decode_changes(narrow, cutoff_ns)
        labelled = R.label_changes(narrow, self.marks_before(batch_id, muts), cutoff_ns,
                                   self.segment_ns)
        cols = ["event_id", "name", "journal_key", "version_ns", "deleted", "op", "hwm_before",
                "seq_ns"]
        if self.payload:
            labelled = labelled.persist()
            accepted = R.newest_per_key(labelled.where(F.col("op").isin(R.WRITE, R.DELETE)))
            payloads = events.select("event_id", *self.payload)
            (accepted.join(payloads, "event_id", "left")
             .select("journal_key", "name", F.col("version_ns").alias("hwm_ns"), "deleted",
                     "seq_ns", "event_id", *self.payload)
             .write.mode("overwrite").parquet(self._path("batches", part)))
        try:
            (labelled.select(*cols)
             .write.mode("overwrite").parquet(self._path("outcomes", part)))
        finally:
            if self.payload:
                labelled.unpersist()

    def state(self, upto: int | None = None) -> DataFrame:
        """Latest row per key over the newest base and the batches after it (up to ``upto``)."""
        base, cover = self._base(before=None if upto is None else upto + 1)
        rows = base.select("journal_key", "name", "hwm_ns", "deleted", *self.payload,
                           F.lit(-1).alias("batch_id"))
        deltas = self._accepted_rows()
        if deltas is not None:
            deltas = deltas.where(F.col("batch_id") > cover)
            if upto is not None:
                deltas = deltas.where(F.col("batch_id") <= upto)
            rows = rows.unionByName(deltas)
        latest = F.max_by(F.struct("name", "hwm_ns", "deleted", *self.payload),
                          F.struct(F.coalesce("hwm_ns", F.lit(0).cast("bigint")), "batch_id"))
        return rows.groupBy("journal_key").agg(latest.alias("s")).select(
            "journal_key", "s.name", "s.hwm_ns", "s.deleted", *[f"s.{p}" for p in self.payload])

    def documents(self) -> DataFrame:
        """Live documents of the current state (tombstones excluded)."""
        return self.state().where(~F.col("deleted")).select("name", *self.payload)

    def outcomes(self) -> DataFrame:
        """One outcome per event: that of the first batch which received it."""
        if not self._exists(self._path("outcomes")):
            return self.spark.createDataFrame([], OUTCOME_SCHEMA)
        rows = self.spark.read.schema(OUTCOME_SCHEMA).parquet(self._path("outcomes"))
        first = F.min_by(F.struct(*rows.columns), F.col("batch_id")).alias("first")
        return rows.groupBy("event_id").agg(first).select("first.*")


def replicate_stream(deliveries: DataFrame, state: ReplicationState, checkpoint: str,
                     database: str, cutoff_ns: int | None, available_now: bool = True,
                     processing_time: str | None = None, compact_every: int = 100
                     ) -> StreamingQuery:
    """Continuously apply a change-feed stream: gate, decode, classify, write.

    ``deliveries`` is the raw feed as a streaming DataFrame (declared schema).
    Other databases and unused columns are dropped, redeliveries collapsed to the
    first arrival in their micro-batch, and each micro-batch is applied with
    :meth:`ReplicationState.apply_events`; every ``compact_every`` batches the
    state is folded into a new base. Restarting with the same checkpoint
    resumes after the last committed micro-batch.
    """
    payload = state.payload
    new = F.struct(*(F.col(f"data.value.{c}").alias(c) for c in ("name", *payload)))
    old = F.struct(F.col("data.old_value.name").alias("name"))
    mine = deliveries.where(F.col("database") == database).select(
        "event_id", "database", "event_ns", "arrival_ns", "attempt",
        F.struct(new.alias("value"), old.alias("old_value")).alias("data"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        carry = {p: F.col(f"data.value.{p}") for p in payload}
        # The events feed several writes: cache them so the de-duplication runs once.
        events = R.intake_events(batch, database, carry).persist()
        try:
            if not batch.isEmpty():
                quarantine = R.missing_event_time(batch, database).select(
                    "event_id", "arrival_ns", "attempt",
                    F.lit("missing_event_time").alias("reason"))
                state.apply_events(events, batch_id, cutoff_ns, quarantine)
        finally:
            events.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            state.compact(batch_id)

    writer = mine.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
