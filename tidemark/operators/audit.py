"""Audits of a finished or running migration: write order, causes of differences, references.

``write_order_breaches`` replays the destination's commit log and finds writes
that replaced a newer version. ``explain`` tells faults from differences that
replication in flight accounts for, and names the members that differ.
``broken_references`` follows the references inside documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import hashing as H
from tidemark.functions import names as N
from tidemark.functions.ordering import NS_PER_SECOND, floor_div, running_max_before
from tidemark.operators import verify as V

AHEAD, BEHIND, FAULT = "ahead", "behind", "fault"


# ------------------------------------------------------------------ write order

def committed_writes(log: DataFrame) -> DataFrame:
    """Each write of the log's transactions once: ``commit_id``, ``pos``, ``commit_ns``, ``origin`` and the write.

    Rows of one ``commit_id`` are copies of one transaction. Entries without a name
    or a version are no writes, but keep their place in the list.
    """
    writes = log.dropDuplicates(["commit_id"]).select("commit_id", "commit_ns", "origin", F.posexplode("writes").alias("pos", "w"))
    return (writes.where(F.col("w.name").isNotNull() & F.col("w.source_ns").isNotNull())
            .select("commit_id", "pos", "commit_ns", "origin", "w.name", "w.source_ns",
                    F.coalesce("w.is_delete", F.lit(False)).alias("is_delete")))


def write_order_breaches(writes: DataFrame, segment_ns: int = NS_PER_SECOND) -> DataFrame:
    """Writes whose version is not newer than every earlier version of their document.

    Writes are ordered by ``commit_ns``, ``commit_id`` and ``pos``. ``newest_ns`` is the
    highest earlier version (0 without one) and ``revived`` tells that the
    write brought back a document which that version had deleted. The scan
    carries the earlier write that holds the highest version (the first, if
    several do), not just the version, and cuts each document's writes into
    segments of ``segment_ns``, so a document with very many writes is spread over tasks.
    """
    holder = F.struct("source_ns", (-F.col("commit_ns")).alias("c"), (-F.col("commit_id")).alias("i"),
                      (-F.col("pos")).alias("p"), "is_delete")
    rows = writes.withColumn("_holder", holder).withColumn("_segment", floor_div(F.col("commit_ns"), segment_ns))
    seen = running_max_before(rows, ["name"], ["commit_ns", "commit_id", "pos"], "_holder", "_segment", "_newest")
    newest = F.coalesce(F.col("_newest.source_ns"), F.lit(0).cast("bigint"))
    return (seen.withColumn("newest_ns", newest).where(F.col("source_ns") <= F.col("newest_ns"))
            .select("commit_id", "pos", "origin", "name", "source_ns", "newest_ns",
                    (~F.col("is_delete") & F.coalesce(F.col("_newest.is_delete"), F.lit(False))).alias("revived")))


# ------------------------------------------------------------------ differences

def member_digests(fields: Column, schema: T.StructType, hints: H.ValueHints) -> Column:
    """A digest of each top-level member's typed value, in the order of :func:`member_names`; null for null fields."""
    types = {f.name: f for f in schema.fields}
    return F.when(fields.isNotNull(), F.array(*[
        F.sha2(H.encode_value(fields.getField(n), types[n].dataType, n, hints, strict=True, meta=types[n].metadata), 256)
        for n in member_names(schema)]))


def member_names(schema: T.StructType) -> list[str]:
    """Names of the top-level members in ascending byte order."""
    return sorted((f.name for f in schema.fields), key=lambda n: n.encode("utf-8"))


def explain(diffs: DataFrame, docs: DataFrame, journal: DataFrame, source_root: str, schema: T.StructType,
            hints: H.ValueHints) -> DataFrame:
    """``path``, ``kind``, ``cause`` and differing ``fields`` for each row of ``diffs`` (``path``, ``kind``).

    ``docs`` holds both sides (``side``, ``path``, ``version_ns``, ``fields``). The cause compares
    the destination's mark with the source document's version: ``ahead`` (a later
    change was accepted already), ``behind`` (this version was not accepted yet)
    or ``fault`` (accepted, yet the copy differs). ``fields`` is null unless both sides
    have the document; if one side's fields are null as a whole, all members differ.

    Only documents that differ are compared member by member, so the cost of the
    comparison follows the number of differences.
    """
    names = member_names(schema)
    mismatch = F.col("kind") == V.MISMATCH
    # Only the source's version counts, so of the destination only mismatching documents are needed.
    wanted = docs.join(diffs.where(F.col("kind") != V.EXTRA).select("path", mismatch.alias("both")), "path")
    wanted = wanted.where(F.col("both") | (F.col("side") == V.SOURCE))

    def of(side: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.struct("version_ns", "members"))).alias(side)

    members = F.when(F.col("both"), member_digests(F.col("fields"), schema, hints))
    sides = wanted.withColumn("members", members).groupBy("path").agg(of(V.SOURCE), of(V.DESTINATION))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(V.SOURCE).members[i].eqNullSafe(F.col(V.DESTINATION).members[i]), F.lit(n)) for i, n in enumerate(names)]))
    keyed = diffs.join(sides, "path", "left").withColumn("journal_key", N.journal_key(N.full_name(source_root, "path")))
    marks = journal.select("journal_key", F.col("hwm_ns").alias("mark"))
    zero = F.lit(0).cast("bigint")
    mark, version = F.coalesce("mark", zero), F.coalesce(F.col(V.SOURCE).version_ns, zero)
    cause = F.when(mark > version, F.lit(AHEAD)).when(mark < version, F.lit(BEHIND)).otherwise(F.lit(FAULT))
    return keyed.join(marks, "journal_key", "left").select("path", "kind", cause.alias("cause"), F.when(mismatch, differing).alias("fields"))


# ------------------------------------------------------------------ references

def broken_references(docs: DataFrame, source: DataFrame, reference: Column, most_common: int = 1000) -> DataFrame:
    """Documents of ``docs`` whose ``reference`` (a full document name) has no target among ``docs``.

    Targets are matched by relative path, whatever database the reference names.
    Returns ``name``, ``reference`` and ``in_source``: whether ``source`` holds the target. A
    reference without ``/documents/`` has no target anywhere; null references are left out.

    Each distinct target is looked up once. A target that more than one in
    ``most_common`` references share could fill one task when its answer goes back to
    its documents; there are fewer than ``most_common`` of these, so they are broadcast.
    """
    rows = docs.select("name", reference.alias("reference")).where(F.col("reference").isNotNull())
    rows = rows.withColumn("target", N.relative_path("reference"))

    def held(table: DataFrame, flag: str) -> DataFrame:
        return table.select(N.relative_path("name").alias("target")).where(F.col("target").isNotNull()).distinct().withColumn(flag, F.lit(True))

    targets = rows.where(F.col("target").isNotNull()).groupBy("target").agg(F.count(F.lit(1)).alias("n"))
    total = targets.agg(F.sum("n").alias("total"))
    missing = (targets.join(held(docs, "kept"), "target", "left_anti").join(held(source, "in_source"), "target", "left")
               .crossJoin(F.broadcast(total)))  # one row
    common = F.col("n") * most_common > F.col("total")
    answer = ["target", F.coalesce("in_source", F.lit(False)).alias("in_source")]
    found = rows.join(F.broadcast(missing.where(common).select(*answer)), "target")
    # The common targets' rows leave before the shuffle.
    rest = rows.join(F.broadcast(targets.crossJoin(F.broadcast(total)).where(common).select("target")), "target", "left_anti")
    rest = rest.where(F.col("target").isNotNull()).join(missing.where(~common).select(*answer), "target")
    nowhere = rows.where(F.col("target").isNull()).withColumn("in_source", F.lit(False))
    columns = ["name", "reference", "in_source"]
    return found.select(*columns).unionByName(rest.select(*columns)).unionByName(nowhere.select(*columns))
