"""Verification jobs: checksums, comparisons, diffs, reports and repair.

Each public function takes ``(spark, folder)`` with ``source_docs`` and
``dest_docs`` (or ``tagged_docs`` for the schemaless export) and returns a
DataFrame. Digests are computed once per side and persisted below the
session's work folder, so the checksum phase and the diff phase read the same
narrow table instead of hashing the documents twice.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import hashing as H
from tidemark.functions import names as N
from tidemark.functions import tagged as TG
from tidemark.operators import replicate as R
from tidemark.operators import verify as V
from tidemark.plans.settings import RUN, MigrationRun
from tidemark.session import work_location
from tidemark.sources.tables import read_table


def _sides(spark: SparkSession, folder: str, run: MigrationRun) -> DataFrame:
    src = V.comparable_documents(read_table(spark, folder, "source_docs").select(
        "name", "fields"), V.SOURCE, run.journal_marker)
    dst = V.comparable_documents(read_table(spark, folder, "dest_docs").select(
        "name", "fields"), V.DESTINATION, run.journal_marker)
    return src.unionByName(dst)


def _digests(spark: SparkSession, folder: str, run: MigrationRun) -> DataFrame:
    docs = _sides(spark, folder, run)
    return V.typed_digests(docs, run.fields_schema(docs), run.hints, run.shards)


def _persisted(df: DataFrame, location: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(location)
    return df.sparkSession.read.parquet(location)


# ------------------------------------------------------------------ per document

def fingerprint_documents(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Content hash of every comparable document on both sides."""
    docs = _sides(spark, folder, run)
    return docs.select("side", "name", run.content_hash(docs).alias("content_hash"))


def fingerprint_documents_strict(spark: SparkSession, folder: str, run: MigrationRun = RUN
                                 ) -> DataFrame:
    """Hash binding the relative path and length-prefixed typed values (no collisions by layout)."""
    docs = _sides(spark, folder, run)
    strict = H.strict_digest(F.col("path"), F.col("fields"), run.fields_schema(docs), run.hints)
    return docs.select("side", "name", strict.alias("strict_hash"))


def assign_shards(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Verification shard of every comparable document; equal paths share a shard."""
    return V.assign_shards(_sides(spark, folder, run), run.shards).select(
        "side", "name", "path", "shard")


# ------------------------------------------------------------------ phase 1

def shard_checksums(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Per side and shard: document count and XOR of the fingerprints."""
    return V.shard_checksums(_digests(spark, folder, run))


def compare_shards(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Shards whose count or checksum differ between source and destination."""
    return V.compare_shards(V.shard_checksums(_digests(spark, folder, run)))


def verification_summary(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Documents examined per side and number of mismatching shards (one row)."""
    return V.verification_summary(compare_shards(spark, folder, run))


def sample_mismatched_shards(spark: SparkSession, folder: str, run: MigrationRun = RUN,
                             k: int = 100) -> DataFrame:
    """At most ``k`` mismatching shards, chosen repeatably."""
    return V.sample_mismatched_shards(compare_shards(spark, folder, run), k)


def mismatched_shard_documents(spark: SparkSession, folder: str, run: MigrationRun = RUN
                               ) -> DataFrame:
    """Documents of both sides that fall in a mismatching shard (the diff's input)."""
    digests = _digests(spark, folder, run)
    compared = V.compare_shards(V.shard_checksums(digests))
    bad = compared.where(F.col("mismatch")).select("shard")
    return V.restrict_to_shards(digests, bad).select("side", "name", "shard")


# ------------------------------------------------------------------ phase 2

def diff_documents(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Full row-level diff by relative path: MISSING, EXTRA, MISMATCH."""
    return V.diff_documents(_digests(spark, folder, run)).select(
        "path", "kind", "src_hash", "dst_hash")


def run_verification(spark: SparkSession, digests: DataFrame, location: str, k: int | None = None
                     ) -> V.Verification:
    """Two-phase verification over persisted digests; writes the comparison and report.

    Below ``location``: ``digests/`` (the narrow per-document table),
    ``shards/`` (the shard comparison), ``summary/``, ``diffs/`` and ``report/``
    (one text file). A mismatch never fails the job; it is reported. All mismatching shards
    are diffed unless ``k`` limits them.
    """
    digests = _persisted(digests, os.path.join(location, "digests"))
    result = V.verify_digests(digests, k)
    compared = _persisted(result.compared, os.path.join(location, "shards"))
    summary = _persisted(V.verification_summary(compared), os.path.join(location, "summary"))
    sampled = V.sample_mismatched_shards(compared, k)
    diffs = V.in_report_order(V.diff_documents(V.restrict_to_shards(digests, sampled)))
    diffs = _persisted(diffs, os.path.join(location, "diffs"))
    lines = V.report_lines(summary, compared, diffs)
    V.write_report(lines, os.path.join(location, "report"))
    return V.Verification(compared, summary, sampled, diffs)


def verify(source: DataFrame, destination: DataFrame, location: str, run: MigrationRun = RUN,
           collection: str | None = None, strict: bool = False, k: int | None = None) -> V.Verification:
    """Two-phase verification of two document DataFrames (``name``, ``fields``).

    ``collection`` restricts both sides to one collection group; ``strict``
    makes the checksums bind paths and value boundaries. Digests, the shard
    table, the totals and the report are written below ``location``. To
    verify both databases at one read time, pass their states as of that time
    (for the source, :func:`tidemark.plans.replication.scan_as_of`).
    """
    def side(docs: DataFrame, label: str) -> DataFrame:
        if collection is not None:
            docs = R.scan_collection_group(docs, collection)
        return V.comparable_documents(docs.select("name", "fields"), label, run.journal_marker)
    docs = side(source, V.SOURCE).unionByName(side(destination, V.DESTINATION))
    digests = V.typed_digests(docs, run.fields_schema(docs), run.hints, run.shards, strict=strict)
    return run_verification(docs.sparkSession, digests, location, k)


def verify_migration(spark: SparkSession, folder: str, run: MigrationRun = RUN,
                     read_ns: int | None = None) -> DataFrame:
    """Two-phase reconciliation; returns the differing paths of mismatching shards.

    Faults hidden in a shard whose count and checksum still agree are, by
    design of the checksum phase, not returned. With ``read_ns`` both databases
    are compared as they stood at that time.
    """
    digests = _digests(spark, folder, run) if read_ns is None else _digests_as_of(spark, folder, run, read_ns)
    result = run_verification(spark, digests, work_location(spark, "verify"))
    return result.diffs.select("path", "shard", "kind")


def verify_strict(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Two-phase verification whose checksums bind paths and value boundaries.

    Swapped contents, equal documents cancelling in pairs and nesting
    collisions all change a shard's strict checksum, so every differing path
    is found in phase two. Same outputs and files as :func:`verify_migration`.
    """
    docs = _sides(spark, folder, run)
    digests = V.typed_digests(docs, run.fields_schema(docs), run.hints, run.shards, strict=True)
    result = run_verification(spark, digests, work_location(spark, "verify-strict"))
    return result.diffs.select("path", "shard", "kind")


def verification_report(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """The report's lines (section, ord, text), also written as one text file."""
    location = work_location(spark, "verify-report")
    result = run_verification(spark, _digests(spark, folder, run), location)
    return V.report_lines(result.summary, result.compared, result.diffs)


def verify_collection_group(spark: SparkSession, folder: str, run: MigrationRun = RUN,
                            collection: str = "test_data") -> DataFrame:
    """Verify one collection group: per-shard counts, mismatch and fault counts by kind."""
    def side(table: str, label: str) -> DataFrame:
        docs = R.scan_collection_group(read_table(spark, folder, table).select("name", "fields"),
                                       collection)
        return docs.select(F.lit(label).alias("side"), "name",
                           N.relative_path("name").alias("path"), "fields")
    docs = side("source_docs", V.SOURCE).unionByName(side("dest_docs", V.DESTINATION))
    digests = V.typed_digests(docs, run.fields_schema(docs), run.hints, run.shards)
    compared = V.compare_shards(V.shard_checksums(digests))
    bad = compared.where(F.col("mismatch")).select("shard")
    diffs = V.diff_documents(V.restrict_to_shards(digests, bad))
    kinds = diffs.groupBy("shard").agg(
        F.count_if(F.col("kind") == V.MISSING).alias("missing"),
        F.count_if(F.col("kind") == V.EXTRA).alias("extra"),
        F.count_if(F.col("kind") == V.MISMATCH).alias("mismatched"))
    zero = F.lit(0).cast("bigint")
    return (compared.join(kinds, "shard", "left")
            .select("shard", "src_count", "dst_count", "mismatch",
                    F.coalesce("missing", zero).alias("missing"),
                    F.coalesce("extra", zero).alias("extra"),
                    F.coalesce("mismatched", zero).alias("mismatched")))


def repair_until_clean(spark: SparkSession, folder: str, run: MigrationRun = RUN,
                       max_rounds: int = 10) -> DataFrame:
    """Verify and repair documents until a round finds nothing (at most ``max_rounds``).

    A round diffs the digests of both sides: all of them first, so that faults
    the checksums cannot see are found too, then those of the shards just
    repaired. Below the work folder it writes the shards that differ
    (``rounds/``), the differing paths (``diffs/``; EXTRA ones are deleted) and the
    documents copied from the source (``repairs/``). The next round hashes these
    copies as written. At the end the whole repaired destination is written
    once (``destination/``). A warning tells when the last round still found
    differences.
    """
    location = work_location(spark, "repair")

    def side(table: str, label: str) -> DataFrame:
        return V.comparable_documents(read_table(spark, folder, table).select("name", "fields"), label, run.journal_marker)

    src, dst = side("source_docs", V.SOURCE), side("dest_docs", V.DESTINATION)
    schema = run.fields_schema(src)
    wanted = _persisted(V.typed_digests(src, schema, run.hints, run.shards), os.path.join(location, "digests", "source"))
    held = _persisted(V.typed_digests(dst, schema, run.hints, run.shards), os.path.join(location, "digests", "destination"))
    in_question = wanted.unionByName(held)
    for rounds in range(1, max_rounds + 1):
        diffs = _persisted(V.diff_documents(in_question), os.path.join(location, "diffs", f"round={rounds}"))
        bad = _persisted(diffs.select("shard").distinct(), os.path.join(location, "rounds", f"round={rounds}"))
        if bad.isEmpty():
            break
        copies = (src.join(diffs.where(F.col("kind") != V.EXTRA).select("path"), "path", "left_semi")
                  .select(F.lit(V.DESTINATION).alias("side"), N.full_name(run.destination_root, F.col("path")).alias("name"), "path", "fields"))
        copies = _persisted(copies, os.path.join(location, "repairs", f"round={rounds}"))
        changed = diffs.select("path")
        dst = dst.join(changed, "path", "left_anti").unionByName(copies)
        held = held.join(changed, "path", "left_anti").unionByName(V.typed_digests(copies, schema, run.hints, run.shards))
        in_question = V.restrict_to_shards(wanted.unionByName(held), bad)
    else:
        warnings.warn(f"the destination still differed in round {max_rounds}, the last one", stacklevel=2)
    docs = _persisted(dst.select(N.full_name(run.destination_root, F.col("path")).alias("name"), "fields"),
                      os.path.join(location, "destination"))
    return docs.select("name", H.fingerprint(F.col("fields"), schema, run.hints).alias("content_hash"),
                       F.lit(rounds).alias("rounds"))


# ------------------------------------------------------------------ read time

def verify_as_of(spark: SparkSession, folder: str, run: MigrationRun = RUN,
                 read_ns: int = 1772460000000000000) -> DataFrame:
    """Verify both databases as they stood at one read time while replication runs.

    Returns the two-phase diff (path, shard, kind); differences here are
    replication lag or faults.
    """
    return verify_migration(spark, folder, run, read_ns)


def _digests_as_of(spark: SparkSession, folder: str, run: MigrationRun, read_ns: int) -> DataFrame:
    """Digest rows of both databases as they stood at ``read_ns``.

    Source: snapshot plus changes with a version at or before ``read_ns``.
    Destination: its prior state plus the live changes that had arrived
    (been committed) by ``read_ns``, under the HWM rule. Documents are hashed
    where they are read, so the merges move digests only.
    """
    from tidemark.plans.replication import change_feed, destination_by_source_name

    def hashed(docs: DataFrame, fields: str = "fields") -> Column:
        schema = run.fields_schema(docs, fields)
        return F.struct(H.fingerprint_digest(F.col(fields), schema, run.hints).alias("digest"),
                        H.strict_fields_digest(F.col(fields), schema, run.hints).alias("fields_digest"))

    docs = R.well_formed(read_table(spark, folder, "source_docs"))
    snap = docs.select("name", "version_ns", F.lit(1).alias("rank"), F.lit(None).cast("bigint").alias("seq_ns"),
                       F.lit(None).cast("string").alias("event_id"), F.lit(False).alias("deleted"), hashed(docs).alias("hashes"))
    feed = change_feed(spark, folder)
    events = R.delivery_events(feed, run.source_database, {"hashes": hashed(feed, "data.value.fields")})
    changes = events.where(F.col("name").isNotNull()).select(
        "name", F.col("event_ns").alias("version_ns"), F.lit(0).alias("rank"), F.col("first_arrival_ns").alias("seq_ns"),
        "event_id", F.col("is_delete").alias("deleted"), "hashes")
    history = snap.unionByName(changes).where(F.col("version_ns") <= F.lit(read_ns))
    newest = F.min(F.struct((-F.col("version_ns")).alias("nv"), "rank", "seq_ns", "event_id", "deleted", "hashes"))
    source = history.groupBy("name").agg(newest.alias("w")).where(~F.col("w.deleted")).select("name", "w.hashes")

    prior = destination_by_source_name(spark, folder, run)
    prior = prior.withColumn("hashes", hashed(prior)).drop("fields")
    live = R.decode_changes(events.where(F.col("first_arrival_ns") <= F.lit(read_ns)), run.cutoff_ns, payload=["hashes"])
    state = R.apply_mutations(prior, read_table(spark, folder, "hwm_journal"), live, payload=["hashes"])
    destination = R.rekey(state.where(~F.col("deleted")).select("name", "hashes"), run.destination_root)

    both = (V.comparable_documents(source, V.SOURCE, run.journal_marker)
            .unionByName(V.comparable_documents(destination, V.DESTINATION, run.journal_marker)))
    return V.assign_shards(both, run.shards).select(
        "side", "name", "path", "shard", "hashes.digest", "hashes.fields_digest",
        H.hex_without_leading_zeros(F.col("hashes.digest")).alias("content_hash"))


# ------------------------------------------------------------------ schemaless export

def _tagged(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "tagged_docs")
    return docs.select("name", "side", N.relative_path("name").alias("path"),
                       TG.tagged_digests(F.col("body")).alias("d"))


def fingerprint_tagged_documents(spark: SparkSession, folder: str, run: MigrationRun = RUN
                                 ) -> DataFrame:
    """Content hash of schemaless tagged-JSON documents (equal to the typed hash)."""
    return _tagged(spark, folder).select(
        "name", "side", H.hex_without_leading_zeros(F.col("d.digest")).alias("content_hash"))


def _tagged_digests(spark: SparkSession, folder: str, run: MigrationRun) -> DataFrame:
    t = _tagged(spark, folder)
    return V.assign_shards(t, run.shards).select(
        "side", "name", "path", "shard", F.col("d.digest").alias("digest"),
        F.col("d.fields_digest").alias("fields_digest"),
        H.hex_without_leading_zeros(F.col("d.digest")).alias("content_hash"))


def tagged_shard_checksums(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Shard checksums of the schemaless export, source side against destination side."""
    return V.compare_shards(V.shard_checksums(_tagged_digests(spark, folder, run)))


def diff_tagged_documents(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Row-level diff of the schemaless export, comparing typed values, not JSON text."""
    return V.diff_documents(_tagged_digests(spark, folder, run)).select("path", "kind")


def verify_tagged_migration(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Two-phase verification of the schemaless export, as :func:`verify_migration` does for typed documents."""
    digests = _tagged_digests(spark, folder, run).where(F.col("path").isNotNull())
    result = run_verification(spark, digests, work_location(spark, "verify-tagged"))
    return result.diffs.select("path", "shard", "kind")
