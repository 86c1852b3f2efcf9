"""The source's past, from its snapshot and change feed: versions, undelivered changes, undoing.

A change carries the document as it was before (its before-image). That is
enough to find changes that the feed never delivered and to take back those of
a given time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import names as N
from tidemark.functions.ordering import NS_PER_SECOND, floor_div, running_max_before
from tidemark.operators import replicate as R

CONFLICT, RESTORE, REMOVE = "conflict", "restore", "delete"
LOST_WRITE, LOST_DELETE = "write", "delete"


def version_spans(docs: DataFrame, events: DataFrame, payload: str = "fields", segment_ns: int = NS_PER_SECOND) -> DataFrame:
    """Every version of every document and the time in which it was valid.

    ``docs`` are snapshot documents (``name``, ``version_ns``) and ``events`` deliveries or events of
    the feed in the shape of :func:`tidemark.operators.replicate.delivery_events`; both carry ``payload``.
    Returns ``name``, ``valid_from_ns``, ``valid_to_ns`` (null for the present
    version) and ``payload``. Deletes end a version and have no row of their own.

    Of entries with equal name and version a change beats the snapshot, then the earliest
    arrival counts, then the smaller event id. A document's versions are scanned in
    segments of ``segment_ns``, so one with very many versions is spread over tasks.
    """
    snapshot = docs.select("name", "version_ns", F.lit(1).alias("rank"), F.lit(None).cast("bigint").alias("seq_ns"),
                           F.lit(None).cast("string").alias("event_id"), F.lit(False).alias("deleted"), payload)
    changes = events.where(F.col("name").isNotNull()).select(
        "name", F.col("event_ns").alias("version_ns"), F.lit(0).alias("rank"), F.col("first_arrival_ns").alias("seq_ns"), "event_id",
        F.col("is_delete").alias("deleted"), payload)
    winner = F.min_by(F.struct("deleted", payload), F.struct("rank", "seq_ns", "event_id"))
    entries = snapshot.unionByName(changes).groupBy("name", "version_ns").agg(winner.alias("w"))
    # Going back in time, the next version is the largest negated one seen so far.
    back = entries.withColumn("_back", -F.col("version_ns")).withColumn("_segment", floor_div(F.col("_back"), segment_ns))
    spans = running_max_before(back, ["name"], ["_back"], "_back", "_segment", "_next")
    return spans.where(~F.col("w.deleted")).select("name", F.col("version_ns").alias("valid_from_ns"), (-F.col("_next")).alias("valid_to_ns"),
                                                   F.col(f"w.{payload}").alias(payload))


def before_image(data: str = "data") -> dict[str, Column]:
    """What :func:`lost_changes` needs of a change's images, to carry through the intake."""
    return {"had_before": F.col(f"{data}.old_value.name").isNotNull(), "before_ns": F.col(f"{data}.old_value.update_ns"),
            "written_ns": F.col(f"{data}.value.update_ns")}


def lost_changes(events: DataFrame, cutoff_ns: int, segment_ns: int = NS_PER_SECOND) -> DataFrame:
    """Changes after ``cutoff_ns`` whose before-image shows that an earlier change was never delivered.

    ``events`` has one row for each event and carries :func:`before_image`. ``lost`` is

    * ``write``: the document before the change was written after ``cutoff_ns``, and no change wrote it;
    * ``delete``: there was no document before the change, though the previous changes
      (``previous_ns``, the highest earlier time) all left one.

    The lookup of writes is by name and time, and earlier changes are scanned in
    segments, so a document with very many changes is spread over tasks.
    """
    changes = events.where(F.col("name").isNotNull())
    times = changes.groupBy("name", "event_ns").agg(F.min(~F.col("is_delete")).alias("left"))
    times = times.withColumn("_at", F.struct("event_ns", "left")).withColumn("_segment", floor_div(F.col("event_ns"), segment_ns))
    times = running_max_before(times, ["name"], ["event_ns"], "_at", "_segment", "_previous").select("name", "event_ns", "_previous")
    written = changes.where(~F.col("is_delete")).select("name", F.explode(F.array("event_ns", "written_ns")).alias("before_ns"))
    written = written.where(F.col("before_ns") > cutoff_ns).distinct().withColumn("_written", F.lit(True))
    checked = changes.where(F.col("event_ns") > cutoff_ns).join(times, ["name", "event_ns"]).join(written, ["name", "before_ns"], "left")
    lost = (F.when(F.col("had_before") & (F.col("before_ns") > cutoff_ns) & F.col("_written").isNull(), F.lit(LOST_WRITE))
            .when(~F.col("had_before") & F.col("_previous.left"), F.lit(LOST_DELETE)))
    return (checked.select("event_id", "name", "event_ns", lost.alias("lost"), F.col("_previous.event_ns").alias("previous_ns"))
            .where(F.col("lost").isNotNull()))


def undo(deliveries: DataFrame, since_ns: int, until_ns: int, payload: str = "fields") -> DataFrame:
    """How to take back all changes from ``since_ns`` to before ``until_ns``: one row for each document changed then.

    ``deliveries`` has the shape of :func:`tidemark.operators.replicate.delivery_events`
    and carries ``before``: the image before the change (``name`` and ``payload``).
    ``action`` is ``conflict`` for a document that changed again later, which is
    to be left alone; else ``restore`` to the ``payload`` before the first of the changes, or
    ``delete`` if there was no document. ``newest_ns`` is the document's newest change.

    Documents are reduced before the shuffle, and only images of the given time are moved.
    """
    inside = (F.col("event_ns") >= since_ns) & (F.col("event_ns") < until_ns)
    first = F.min_by(F.when(inside, F.struct(F.col("before.name").isNotNull().alias("existed"), f"before.{payload}")),
                     F.when(inside, F.struct("event_ns", "first_arrival_ns", "event_id")))
    # Documents whose changes all lie before the time given are dropped early.
    late = deliveries.where(F.col("name").isNotNull() & (F.col("event_ns") >= since_ns))
    found = late.groupBy("name").agg(first.alias("first"), F.max("event_ns").alias("newest_ns")).where(F.col("first").isNotNull())
    action = F.when(F.col("newest_ns") >= until_ns, CONFLICT).when(F.col("first.existed"), RESTORE).otherwise(REMOVE)
    return found.select("name", action.alias("action"), F.when(action == RESTORE, F.col(f"first.{payload}")).alias(payload), "newest_ns")


def undo_mutations(undone: DataFrame, payload: str = "fields") -> DataFrame:
    """The restores and deletes of :func:`undo` as mutations newer than every change of their document."""
    version = F.col("newest_ns") + 1
    return undone.where(F.col("action") != CONFLICT).select(
        F.concat(F.lit("undo-"), N.journal_key("name")).alias("event_id"), "name", N.journal_key("name").alias("journal_key"),
        version.alias("version_ns"), (F.col("action") == REMOVE).alias("deleted"), F.lit(R.LIVE).alias("origin"),
        F.lit(1).alias("origin_rank"), version.alias("seq_ns"), payload)
