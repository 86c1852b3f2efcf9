"""Verification checksums of the source, kept current from its change feed.

A shard's checksum is the XOR of its documents' fingerprints, so a changed
document can be taken out and put back in: XOR with the old fingerprint removes
it, XOR with the new one adds it. The state lives under one folder::

    versions/batch_id=N/       each document's newest version among those of batch N
    bases/covered=N/           each document's newest version up to batch N
    shard-changes/batch_id=N/  what batch N changed: one small row for each shard

A version is a document's name, fingerprint and place in the order of versions,
without its fields. A micro-batch looks up its own documents in the newest base and the
batches after it. The current checksums are the sum of the changes: no document is
read again.

Per document the highest version counts, whatever order changes arrive in, so
redeliveries, late changes and the places where the stream is cut make no
difference. The snapshot enters as part of the stream. The state never expires: a deleted
document's version must outlive every older change.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import hashing as H
from tidemark.functions import names as N
from tidemark.sources.tables import complete_partitions

# A 256-bit fingerprint as four signed 64-bit numbers.
LANES = ["lane0", "lane1", "lane2", "lane3"]
ORDER = ["newest", "origin_rank", "seq_ns", "event_id"]
CHANGE = "shard int, docs long, " + ", ".join(f"{x} long" for x in LANES)
VERSION = "name string, newest long, origin_rank int, seq_ns long, event_id string, " + CHANGE


def fingerprint_lanes(digest: Column) -> list[Column]:
    """The lanes of a 64-character hex digest; 0 for null, which leaves a checksum as it is."""
    return [F.coalesce(F.conv(digest.substr(16 * i + 1, 16), 16, -10).cast("bigint"), F.lit(0).cast("bigint")).alias(x)
            for i, x in enumerate(LANES)]


def document_versions(docs: DataFrame, version: Column, digest: Column, deleted: Column, origin_rank: int,
                      seq: Column, event_id: Column, shards: int, marker: str) -> DataFrame:
    """Rows of ``docs`` as versions of documents: what the keyed state compares and sums.

    Names without ``/documents/`` and journal documents are left out. Lower values of
    ``origin_rank``, ``seq`` and ``event_id`` win among equal versions.
    """
    held = docs.where(N.has_documents_segment("name") & ~N.is_journal_document("name", marker))
    # The digest is a column before it is cut into lanes, so it is computed once.
    rows = held.select(
        "name", (-version).alias("newest"), F.lit(origin_rank).alias("origin_rank"), seq.cast("bigint").alias("seq_ns"),
        event_id.alias("event_id"), H.shard_of(N.relative_path("name"), shards).alias("shard"),
        F.when(deleted, 0).otherwise(1).cast("bigint").alias("docs"), F.when(~deleted, digest).alias("digest"))
    return rows.select("name", *ORDER, "shard", "docs", *fingerprint_lanes(F.col("digest")))


def _newest(versions: DataFrame) -> DataFrame:
    """The version of each document that counts."""
    best = F.min(F.struct(*[c for c in versions.columns if c != "name"])).alias("best")
    return versions.groupBy("name").agg(best).select("name", "best.*")


def _versions_before(spark: SparkSession, location: str, batch_id: int) -> DataFrame:
    """What the newest base and the batches after it hold, up to, not including, batch ``batch_id``."""
    cover = max((n for n in complete_partitions(spark, os.path.join(location, "bases"), "covered") if n < batch_id), default=-1)
    batches = spark.read.schema(f"{VERSION}, batch_id int").parquet(os.path.join(location, "versions"))
    later = batches.where((F.col("batch_id") > cover) & (F.col("batch_id") < batch_id)).drop("batch_id")
    if cover < 0:
        return later
    return spark.read.schema(VERSION).parquet(os.path.join(location, "bases", f"covered={cover}")).unionByName(later)


def _swaps(held: DataFrame, fresh: DataFrame) -> DataFrame:
    """Take each document's old version out of its shard and put its newest one in.

    ``held`` has all versions so far and ``fresh`` one for each document of this batch.
    """
    def newest(rows: Column) -> Column:
        return F.min(F.when(rows, F.struct(*ORDER, "shard", "docs", *LANES)))

    known = held.join(fresh.select("name"), "name", "left_semi").withColumn("fresh", F.lit(False))
    both = (known.unionByName(fresh.withColumn("fresh", F.lit(True))).groupBy("name")
            .agg(newest(F.lit(True)).alias("now"), newest(~F.col("fresh")).alias("old")))
    none = F.lit(0).cast("bigint")
    return both.select("now.shard", (F.col("now.docs") - F.coalesce("old.docs", none)).alias("docs"),
                       *[F.col(f"now.{x}").bitwiseXOR(F.coalesce(f"old.{x}", none)).alias(x) for x in LANES])


def _totals(changes: DataFrame) -> DataFrame:
    return changes.groupBy("shard").agg(F.sum("docs").alias("docs"), *[F.bit_xor(x).alias(x) for x in LANES])


def keep_checksums(versions: DataFrame, location: str, available_now: bool = True, compact_every: int = 100) -> StreamingQuery:
    """Stream ``versions`` (:func:`document_versions`) into shard totals below ``location``.

    A replayed batch sees the batches before it alone and replaces its own folders. Every
    ``compact_every`` batches the versions are folded into a new base.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, os.path.join(location, "versions", f"batch_id={batch_id}")
        _newest(batch).write.mode("overwrite").parquet(own)
        swaps = _swaps(_versions_before(spark, location, batch_id), spark.read.schema(VERSION).parquet(own))
        _totals(swaps).coalesce(1).write.mode("overwrite").parquet(os.path.join(location, "shard-changes", f"batch_id={batch_id}"))
        if (batch_id + 1) % compact_every == 0:
            base = _newest(_versions_before(spark, location, batch_id + 1))
            base.write.mode("overwrite").parquet(os.path.join(location, "bases", f"covered={batch_id}"))

    writer = versions.writeStream.foreachBatch(publish).option("checkpointLocation", os.path.join(location, "progress"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_checksums(spark: SparkSession, location: str) -> DataFrame:
    """``shard``, ``doc_count`` and ``checksum`` of each shard that holds a document now."""
    changes = spark.read.schema(CHANGE).parquet(os.path.join(location, "shard-changes"))
    digest = F.concat(*[F.lpad(F.hex(x), 16, "0") for x in LANES])
    return (_totals(changes).where(F.col("docs") > 0)
            .select("shard", F.col("docs").alias("doc_count"), H.hex_without_leading_zeros(digest).alias("checksum")))
