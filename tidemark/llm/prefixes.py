"""The prefix tree of conversations: shared beginnings, and what computing each once would save.

A node is a sequence of first turns. Subtree sums come from an Euler tour: every node has an arc
where the tour enters its subtree and one where it leaves, and the running sum at the
second less that at the first is the sum of the subtree. The tour is a linked list over all arcs, so
the running sums are list ranking: blocks of arcs that lie near each other in the tour are
ranked within tasks, which leaves a short list of the blocks' chains, ranked by pointer doubling.

Positions and prefixes are running sums too, over stretches of each conversation, so a
very long one is spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ordering import floor_div, previous_in_order
from tidemark.llm.tables import materialize, scratch
from tidemark.session import ship_with_tasks

ship_with_tasks(__name__)

STRETCH = 1024  # turn numbers in a stretch
BLOCK = 1 << 18  # nodes that a task ranks at once
NO_MEMBERS = hashlib.sha256(b"").hexdigest()
WORD = "[^\\x20\\x09-\\x0D]+"


def prefixes(turns: DataFrame) -> DataFrame:
    """Each turn's ``depth`` in its conversation (``conv``) and the hashes ``a`` and ``b`` of all turns up to it.

    ``up_a`` and ``up_b`` are those of the turns before it, ``top`` tells first turns apart and ``words``
    counts the words of the turn. Equal prefixes have equal hashes (128 bits).
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv", "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit("second"), text, role).alias("y"),
                        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
                        floor_div(F.col("turn").cast("bigint"), STRETCH).alias("stretch"))
    own, all_of = Window.partitionBy("conv", "stretch"), Window.partitionBy("conv").orderBy(F.col("stretch").asc_nulls_first())
    earlier = all_of.rowsBetween(Window.unboundedPreceding, -1)
    order = [F.col("turn").asc_nulls_first(), "x", "y"]

    def with_earlier(df: DataFrame, *sums) -> DataFrame:
        """Add to each stretch's rows what its earlier stretches come to."""
        names = [name for name, _, _ in sums]
        totals = df.groupBy("conv", "stretch").agg(*[total.alias(name) for name, total, _ in sums])
        before = totals.select(F.col("conv").alias("c"), F.col("stretch").alias("s"), *[merge(name).over(earlier).alias(name) for name, _, merge in sums])
        return df.join(before, (F.col("conv") == F.col("c")) & F.col("stretch").eqNullSafe(F.col("s"))).drop("c", "s"), names

    rows, _ = with_earlier(rows, ("before", F.count(F.lit(1)), F.sum))
    rows = rows.withColumn("depth", F.coalesce("before", F.lit(0)) + F.row_number().over(own.orderBy(*order))).drop("before")
    # Each turn adds a number that depends on its place, so the XOR of all stands for the sequence.
    rows = rows.withColumn("da", F.xxhash64("depth", "x", "y")).withColumn("db", F.xxhash64("y", "depth", "x"))
    rows, _ = with_earlier(rows, ("ea", F.bit_xor("da"), F.bit_xor), ("eb", F.bit_xor("db"), F.bit_xor),
                           ("first", F.min_by("da", "depth"), lambda c: F.first(c)))
    zero, upto = F.lit(0).cast("bigint"), own.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    a = F.coalesce("ea", zero).bitwiseXOR(F.bit_xor("da").over(upto))
    b = F.coalesce("eb", zero).bitwiseXOR(F.bit_xor("db").over(upto))
    top = F.coalesce("first", F.first("da").over(upto))
    return (rows.select("conv", "depth", "words", "da", "db", a.alias("a"), b.alias("b"), top.alias("top"))
            .select("conv", "depth", "words", "a", "b", F.col("a").bitwiseXOR(F.col("da")).alias("up_a"), F.col("b").bitwiseXOR(F.col("db")).alias("up_b"), "top"))


def ends(last: DataFrame) -> DataFrame:
    """SHA-256 of the conversations that end at each node (``depth``, ``a``, ``b``), in ascending order.

    The ids of a node stream through its hash in sorted order, so memory does not grow with their number.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def rows(found):
            columns = zip(*found, strict=True) if found else [()] * 4
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(),) * 3 + (pa.string(),), strict=True)], names=["depth", "a", "b", "ends"])

        for batch in batches:
            found = []
            for *place, conv in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if place != node:
                    if node is not None:
                        found.append((*node, digest.hexdigest()))
                    node, digest = place, hashlib.sha256(str(conv).encode())
                else:
                    digest.update(b",%d" % conv)
            yield rows(found)
        if node is not None:
            yield rows([(*node, digest.hexdigest())])

    return (last.select("depth", "a", "b", "conv").repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "conv")
            .mapInArrow(scan, "depth long, a long, b long, ends string"))


ARC = "conv long, arc long, to_conv long, to_arc long, leaves long, saved long"
RANKED = ("conv long, depth long, leaves long, saved long, enter_conv long, enter_arc long, exit_conv long, exit_arc long, open boolean, "
          "head_conv long, head_arc long, head_to_conv long, head_to_arc long, head_leaves long, head_saved long")


def rank_block(conv: np.ndarray, depth: np.ndarray, enter_to: tuple, exit_to: tuple, leaves: np.ndarray, saved: np.ndarray) -> tuple:
    """Rank the arcs of some nodes as far as the tour stays among them.

    A node's arcs are numbered ``2 * depth`` (enter) and ``2 * depth + 1`` (exit); ``enter_to`` and
    ``exit_to`` are the arcs that follow, as conversation (-1 at the tour's end: null) and arc.
    Returns for each arc (enter and exit alternate) the sums up to the end of its chain, the chain's
    last arc, and whether it is a chain's first.
    """
    size = 2 * len(conv)
    own = np.repeat(conv, 2), np.stack([2 * depth, 2 * depth + 1], 1).reshape(-1)
    to = tuple(np.stack([a, b], 1).reshape(-1) for a, b in zip(enter_to, exit_to, strict=True))
    order = np.lexsort((own[1], own[0]))
    names = np.unique(own[0])
    code = np.searchsorted(names, own[0]) * (own[1].max() + 2) + own[1]
    place = np.minimum(np.searchsorted(names, to[0]), len(names) - 1)
    wanted = place * (own[1].max() + 2) + to[1]
    at = np.minimum(np.searchsorted(code[order], wanted), size - 1)
    here = order[at]
    inside = (own[0][here] == to[0]) & (own[1][here] == to[1])
    follows = np.append(np.where(inside, here, size), size)
    first = np.ones(size + 1, bool)
    first[follows] = False
    last = np.arange(size + 1)
    sums = np.zeros((2, size + 1), np.int64)
    sums[0, :size:2], sums[1, :size:2] = leaves, saved
    while (follows[:size] < size).any():
        last = np.where(follows < size, last[follows], last)
        sums += sums[:, follows]
        follows = follows[follows]
    return sums[:, :size], last[:size], first[:size], own, to


def rank_blocks(nodes: DataFrame) -> DataFrame:
    """Rank ``nodes`` block by block: a row for each node, and one for each chain's first arc."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def ranked():
            table = pa.Table.from_batches(held)
            column = {c: table.column(c).combine_chunks() for c in table.column_names}
            end = column["exit_conv"].is_null().to_numpy(zero_copy_only=False)
            conv, depth, enter_conv, enter_arc, exit_conv, exit_arc, leaves, saved = (
                column[c].fill_null(-1).to_numpy() for c in ("conv", "depth", "enter_conv", "enter_arc", "exit_conv", "exit_arc", "leaves", "saved"))
            exit_arc = np.where(end, -1, exit_arc)
            sums, last, first, own, to = rank_block(conv, depth, (enter_conv, enter_arc), (exit_conv, exit_arc), leaves, saved)
            split = last[::2] != last[1::2]
            gone = to[1][last] < 0  # the tour ends there
            outs = [pa.array(x[last][i::2], mask=gone[i::2]) for i in (0, 1) for x in to]
            none = pa.nulls(len(conv), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (conv, depth, sums[0, ::2] - sums[0, 1::2], sums[1, ::2] - sums[1, 1::2])] + outs + [pa.array(split)] + [none] * 6, names=names)
            heads = np.flatnonzero(first)
            none = pa.nulls(len(heads), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [none] * 8 + [pa.nulls(len(heads), pa.bool_())] + [pa.array(x[heads]) for x in own]
                + [pa.array(x[last[heads]], mask=gone[heads]) for x in to] + [pa.array(x[heads]) for x in sums], names=names)

        names = [c.split()[0] for c in RANKED.split(", ")]
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= BLOCK:
                yield from ranked()
                held, size = [], 0
        if size:
            yield from ranked()

    return nodes.mapInArrow(scan, RANKED)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct sequence of first turns, with its place in the tree and what sharing it saves.

    ``turns`` has an integer ``conv``, ``turn`` (ascending, null first), ``role`` and ``text``; other columns are
    ignored. Null roles and texts are empty. Turns of equal number keep an order that depends on
    their content alone. ``conversations`` may name further ones (``conv``) without turns.

    A row is a node: ``conv`` is its smallest member and, with ``depth``, tells nodes apart;
    ``parent`` is its parent's (null for the root), ``members`` the conversations that start with it,
    ``children`` and ``leaves`` the nodes below it without and with steps between. ``saved`` sums up
    over its subtree the words of each node's last turn, once for every member but one.
    ``ends`` is the SHA-256 of the ids of conversations that end there. Without conversations there is no row.
    """
    with scratch(turns.sparkSession, "prefix-tree") as keep:
        rows = keep(prefixes(turns), "turns")
        nothing = [F.lit(0).cast("bigint").alias(c) for c in ("depth", "a", "b")]
        known = rows.groupBy("conv").agg(F.max(F.struct("depth", "a", "b")).alias("last")).select("conv", "last.*")
        if conversations is not None:
            known = known.unionByName(conversations.select("conv", *nothing)).groupBy("conv").agg(F.max(F.struct("depth", "a", "b")).alias("last")).select("conv", "last.*")
        known = keep(known, "conversations")
        found = rows.groupBy("depth", "a", "b").agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("members"), F.max("words").alias("words"),
                                                    *[F.min(c).alias(c) for c in ("up_a", "up_b", "top")])
        root = known.agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("members")).where("members > 0")
        zero = F.lit(0).cast("bigint")
        found = keep(found.unionByName(root.select(*nothing, "conv", "members", zero.alias("words"), *[F.lit(None).cast("long").alias(c) for c in ("up_a", "up_b", "top")])), "nodes")
        above = found.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv").alias("parent"))
        # A parent's children follow each other in the tour by first turn and then by id. Sorting by that and
        # cutting the order into ranges finds each one's neighbour without gathering a parent's children.
        placed = found.join(above, ["depth", "up_a", "up_b"], "left")
        placed = keep(placed.repartitionByRange("parent", "depth", "top", "conv").withColumn("part", F.spark_partition_id()), "placed")
        below = placed.where("depth > 0")
        next_to = previous_in_order(below.select("parent", "depth", "top", "conv", "part"), ["parent", "depth"], ["top", "conv"], ["conv"], "part", "next_")
        below = below.groupBy("parent", (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("children"), F.max_by("conv", F.struct("top", "conv")).alias("child"))
        nodes = (placed.join(next_to.select("conv", "depth", "next_conv"), ["conv", "depth"], "left")
                 .join(below.withColumnRenamed("parent", "conv"), ["conv", "depth"], "left")
                 .withColumn("children", F.coalesce("children", zero)))
        enter, leave = 2 * F.col("depth"), 2 * F.col("depth") + 1
        nodes = keep(nodes.select(
            "conv", "depth", "parent", "members", "children", "a", "b", "top",
            F.coalesce("child", "conv").alias("enter_conv"), F.when(F.col("child").isNull(), leave).otherwise(enter + 2).alias("enter_arc"),
            F.coalesce("next_conv", "parent").alias("exit_conv"), F.when(F.col("next_conv").isNull(), leave - 2).otherwise(enter).alias("exit_arc"),
            F.when(F.col("children") == 0, 1).otherwise(0).cast("long").alias("leaves"), ((F.col("members") - 1) * F.col("words")).alias("saved")), "arcs")
        ranked = keep(rank_blocks(nodes.repartitionByRange("top", "conv", "depth").drop("top", "a", "b", "parent", "members", "children")), "ranked")
        heads = ranked.where("head_conv is not null").select(*[F.col(f"head_{c}").alias(c) for c in ("conv", "arc", "to_conv", "to_arc", "leaves", "saved")])
        step = 0
        while not heads.where("to_conv is not null").isEmpty():
            onward = heads.select(F.col("conv").alias("to_conv"), F.col("arc").alias("to_arc"), *[F.col(c).alias(f"on_{c}") for c in ("to_conv", "to_arc", "leaves", "saved")])
            joined = heads.join(onward, ["to_conv", "to_arc"], "left")
            heads = keep(joined.select("conv", "arc", F.col("on_to_conv").alias("to_conv"), F.col("on_to_arc").alias("to_arc"),
                                       *[(F.col(c) + F.coalesce(f"on_{c}", zero)).alias(c) for c in ("leaves", "saved")]), f"heads-{step}")
            step += 1
        # Only where a node's arcs lie in different chains does the sum need what comes after them.
        sums, within = ranked.where("conv is not null"), ["conv", "depth", "leaves", "saved"]
        split = sums.where("open")
        for side in ("enter", "exit"):
            after = heads.select(F.col("conv").alias(f"{side}_conv"), F.col("arc").alias(f"{side}_arc"), *[F.col(c).alias(f"{side}_{c}") for c in ("leaves", "saved")])
            split = split.join(after, [f"{side}_conv", f"{side}_arc"], "left")
        split = split.select("conv", "depth", *[(F.col(c) + F.coalesce(f"enter_{c}", zero) - F.coalesce(f"exit_{c}", zero)).alias(c) for c in ("leaves", "saved")])
        sums = sums.where("not open").select(*within).unionByName(split)
        out = nodes.drop("leaves", "saved").join(sums, ["conv", "depth"]).join(ends(known), ["depth", "a", "b"], "left")
        return materialize(out.select("conv", "depth", "parent", "members", "children", "leaves", "saved", F.coalesce("ends", F.lit(NO_MEMBERS)).alias("ends")), "prefix-tree")
