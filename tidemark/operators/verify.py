"""Verification: sharded checksums first, then a row-level diff of differing shards.

Both databases are reduced to per-shard (count, XOR of 256-bit fingerprints)
with map-side partial aggregation, so the shuffle carries at most
``tasks x shards`` small rows. Only shards whose count or checksum differ are
diffed document by document, and that diff shuffles just the relative path
and two digests per document, never the documents.

Digest rows (``digests``) carry ``side``, ``name``, ``path``, ``shard``,
``digest`` (64-hex verifier fingerprint), ``content_hash`` (its printed form)
and ``fields_digest`` (strict digest of the typed values, for equality).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import hashing as H
from tidemark.functions import names as N

SOURCE, DESTINATION = "source", "destination"
MISSING, EXTRA, MISMATCH = "MISSING", "EXTRA", "MISMATCH"


def comparable_documents(docs: DataFrame, side: str, marker: str = N.JOURNAL_MARKER) -> DataFrame:
    """Well-formed, non-journal documents of one side with their relative path."""
    return (docs.where(N.has_documents_segment("name") & ~N.is_journal_document("name", marker))
            .select(F.lit(side).alias("side"), "name", N.relative_path("name").alias("path"),
                    *[c for c in docs.columns if c != "name"]))


def assign_shards(docs: DataFrame, shards: int = 100, path: str = "path") -> DataFrame:
    """Add ``shard``: the Java-compatible bucket of the relative path (both sides agree)."""
    return docs.withColumn("shard", H.shard_of(F.col(path), shards))


def typed_digests(docs: DataFrame, schema: T.StructType, hints: H.ValueHints,
                  shards: int = 100, fields: str = "fields", strict: bool = False) -> DataFrame:
    """Digest rows of typed documents (``side``, ``name``, ``path`` present).

    With ``strict`` the checksum digest binds the relative path and value
    boundaries, so swapped contents and nesting collisions change the shard
    checksums too; ``content_hash`` stays the verifier fingerprint.
    """
    digest = H.fingerprint_digest(F.col(fields), schema, hints)
    if strict:
        printed = H.hex_without_leading_zeros(digest)
        return (assign_shards(docs, shards)
                .select("side", "name", "path", "shard",
                        H.strict_digest(F.col("path"), F.col(fields), schema, hints).alias("digest"),
                        H.strict_fields_digest(F.col(fields), schema, hints).alias("fields_digest"),
                        printed.alias("content_hash")))
    return (assign_shards(docs, shards)
            .select("side", "name", "path", "shard", digest.alias("digest"),
                    H.strict_fields_digest(F.col(fields), schema, hints).alias("fields_digest"))
            .withColumn("content_hash", H.hex_without_leading_zeros(F.col("digest"))))


def shard_checksums(digests: DataFrame) -> DataFrame:
    """Per side and shard: document count and XOR of the fingerprints.

    Equal fingerprints in one shard cancel out; that is part of the checksum's definition.
    The XOR runs as eight 32-bit ``bit_xor`` lanes, partially aggregated.
    """
    lanes = H.digest_lanes(F.col("digest"))
    agg = digests.groupBy("side", "shard").agg(
        F.count(F.lit(1)).alias("doc_count"),
        *[F.bit_xor(l).alias(f"_x{i}") for i, l in enumerate(lanes)])
    return agg.select("side", "shard", "doc_count",
                      H.lanes_to_hex([F.coalesce(F.col(f"_x{i}"), F.lit(0).cast("bigint"))
                                      for i in range(H.XOR_LANES)]).alias("checksum"))


def compare_shards(sums: DataFrame) -> DataFrame:
    """Source against destination per shard; an absent side is count 0, checksum '0'.

    One grouping brings both sides together, so the documents are read and hashed once.
    """
    def of(side: str, column: str, absent) -> Column:
        return F.coalesce(F.max(F.when(F.col("side") == side, F.col(column))), absent)

    zero, none = F.lit(0).cast("bigint"), F.lit("0")
    out = sums.groupBy("shard").agg(
        of(SOURCE, "doc_count", zero).alias("src_count"), of(DESTINATION, "doc_count", zero).alias("dst_count"),
        of(SOURCE, "checksum", none).alias("src_checksum"), of(DESTINATION, "checksum", none).alias("dst_checksum"))
    return out.withColumn("mismatch", (F.col("src_count") != F.col("dst_count"))
                          | (F.col("src_checksum") != F.col("dst_checksum")))


def verification_summary(compared: DataFrame) -> DataFrame:
    """Totals of a comparison; zeros (not nulls) when there is nothing to compare."""
    zero = F.lit(0).cast("bigint")
    return compared.agg(
        F.coalesce(F.sum("src_count"), zero).alias("src_total"),
        F.coalesce(F.sum("dst_count"), zero).alias("dst_total"),
        F.coalesce(F.count_if(F.col("mismatch")), zero).alias("mismatched_shards"))


def sample_mismatched_shards(compared: DataFrame, k: int | None = 100, seed: int = 17) -> DataFrame:
    """At most ``k`` mismatching shards (all if None), the same ones on every run over the same inputs."""
    mism = compared.where(F.col("mismatch")).select("shard")
    if k is None:
        return mism
    return mism.orderBy(F.xxhash64(F.col("shard"), F.lit(seed)), "shard").limit(k)


def restrict_to_shards(digests: DataFrame, shards: DataFrame) -> DataFrame:
    """Keep rows in the given shards. The shard list is bounded by the shard count."""
    return digests.join(F.broadcast(shards.select("shard").distinct()), "shard", "left_semi")


def diff_documents(digests: DataFrame) -> DataFrame:
    """Row-level diff by relative path: MISSING, EXTRA or MISMATCH (typed field values differ).

    A path names one document on each side. Both sides meet in one grouping, so
    the documents are read and hashed once.
    """
    def of(side: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.struct("shard", "fields_digest", "content_hash"))).alias(side)

    both = digests.groupBy("path").agg(of(SOURCE), of(DESTINATION))
    src, dst = F.col(SOURCE), F.col(DESTINATION)
    kind = (F.when(dst.isNull(), F.lit(MISSING)).when(src.isNull(), F.lit(EXTRA))
            .when(~src["fields_digest"].eqNullSafe(dst["fields_digest"]), F.lit(MISMATCH)))
    return (both.select("path", F.coalesce(src["shard"], dst["shard"]).alias("shard"), kind.alias("kind"),
                        src["content_hash"].alias("src_hash"), dst["content_hash"].alias("dst_hash"))
            .where(F.col("kind").isNotNull()))


@dataclass
class Verification:
    """Result of a two-phase verification."""

    compared: DataFrame
    summary: DataFrame
    sampled: DataFrame
    diffs: DataFrame


def verify_digests(digests: DataFrame, k: int | None = None) -> Verification:
    """Phase 1 checksums and comparison, phase 2 diff of all mismatching shards, or of ``k`` sampled ones."""
    compared = compare_shards(shard_checksums(digests))
    sampled = sample_mismatched_shards(compared, k)
    diffs = diff_documents(restrict_to_shards(digests, sampled))
    return Verification(compared, verification_summary(compared), sampled, diffs)


# ------------------------------------------------------------------ report

REPORT_SECTIONS = ("totals", "shards", "diffs")


def in_report_order(diffs: DataFrame) -> DataFrame:
    """Diff rows sorted by kind and path over many tasks; ``place`` is the task and the row within it.

    Store the result before :func:`report_lines` counts it: a second run may cut the ranges elsewhere.
    """
    return (diffs.repartitionByRange("kind", "path").sortWithinPartitions("kind", "path")
            .withColumn("place", F.monotonically_increasing_id()))


def _line_numbers(ordered: DataFrame) -> DataFrame:
    """``ordered`` with ``ord`` from 1. Only the row count of each task goes through one window."""
    part, row = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
              .select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")))
    return ordered.withColumn("part", part).join(F.broadcast(before), "part").withColumn("ord", F.col("before") + row + 1)


def report_lines(summary: DataFrame, compared: DataFrame, diffs: DataFrame) -> DataFrame:
    """The report's content lines as (section, ord, text).

    Totals with thousands separators, one line per shard in shard order, and
    diff lines sorted by kind then path. ``diffs`` must come from mismatching
    shards only (as :func:`verify_digests` produces them) and be stored in the
    order of :func:`in_report_order`.
    """
    totals = summary.select(F.explode(F.array(
        F.struct(F.lit(1).cast("bigint").alias("ord"),
                 F.concat(F.lit("* Total Source Documents Examined      : "),
                          F.format_number("src_total", 0)).alias("text")),
        F.struct(F.lit(2).cast("bigint").alias("ord"),
                 F.concat(F.lit("* Total Destination Documents Examined : "),
                          F.format_number("dst_total", 0)).alias("text")),
        F.struct(F.lit(3).cast("bigint").alias("ord"),
                 F.concat(F.lit("* Total Mismatching Shards             : "),
                          F.format_number("mismatched_shards", 0)).alias("text")))).alias("l"))
    totals = totals.select(F.lit("totals").alias("section"), "l.ord", "l.text")
    shard_lines = compared.select(
        F.lit("shards").alias("section"),
        F.row_number().over(Window.orderBy("shard")).cast("bigint").alias("ord"),
        F.format_string("  - Shard %02d: SrcCount=%-8d DstCount=%-8d Mismatch=%b",
                        F.col("shard"), F.col("src_count"), F.col("dst_count"),
                        F.col("mismatch")).alias("text"))
    text = (F.when(F.col("kind") == EXTRA,
                   F.concat(F.lit("EXTRA: "), F.col("path"), F.lit(" | DestHash="), F.col("dst_hash")))
            .when(F.col("kind") == MISSING,
                  F.concat(F.lit("MISSING: "), F.col("path"), F.lit(" | SrcHash="), F.col("src_hash")))
            .otherwise(F.concat(F.lit("MISMATCH: "), F.col("path"), F.lit(" | Fields differ"))))
    # Diff rows only ever come from mismatching shards, so the section is
    # empty exactly when no shard mismatches.
    diff_lines = _line_numbers(diffs).select(F.lit("diffs").alias("section"), "ord", text.alias("text"))
    return totals.unionByName(shard_lines).unionByName(diff_lines)


def write_report(lines: DataFrame, location: str) -> None:
    """Write the report as one text file: totals, shards, then diffs, each in order."""
    section_rank = F.lit(len(REPORT_SECTIONS))
    for rank, section in reversed(list(enumerate(REPORT_SECTIONS))):
        section_rank = F.when(F.col("section") == section, rank).otherwise(section_rank)
    (lines.orderBy(section_rank, "ord").select("text").coalesce(1)
     .write.mode("errorifexists").text(location))
