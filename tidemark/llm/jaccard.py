"""Groups of documents that share most of their word shingles: an exact Jaccard join.

Two sets can only reach the threshold if they share one of the few rarest shingles of each, so
those are indexed. Relations between sets save most of the remaining work:

* Equal sets are one set.
* Lists are passed through in order of size, sets too large for a set's answer are skipped, and a
  1024-bit signature bounds from below in how many shingles two sets differ. Sets without a
  likely partner leave before any shingles are fetched.
* Every other set is compared with the first set of a list. Where they are similar, the
  answers of the first hold for it too: it belongs to the same group.
* What is left are pairs of different groups. Of two groups' pairs in a list only the most similar
  is compared first.

So the pairs of a large group of near copies are never written down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text as words
from tidemark.llm.collocations import bitmap_of
from tidemark.llm.components import connected, joined
from tidemark.llm.tables import materialize, scratch
from tidemark.session import ship_with_tasks

ship_with_tasks(__name__)

SLOTS = 1 << 20  # counters that estimate how common a shingle is
SLOTS_PER_ROW = 1 << 12
SIGNATURE = 1024
LONG, WIDE = 300, 8192  # sets of more shingles fill up a signature, so their likely pairs are checked with a wider one
LIST_BLOCK = 4096  # sets of one index list that meet in one task


def shingle_sets(column: pa.Array, size: int, hasher: words.Hasher) -> Iterator[np.ndarray]:
    """The sorted, distinct shingle hashes of each text; all its words form one if they are fewer than ``size``."""
    for group in words.groups(column):
        data = words.LOWER[group.data]
        starts, ends, firsts = words.runs(group, words.NOT_SPACE[data])
        found = hasher.ranges(hasher.sums(data), starts, ends)
        whole, _ = words.grams(found, firsts, size)
        for low, high in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
            if high - low >= size:
                yield np.unique(whole[low:high - size + 1])
            elif high > low:
                yield words.grams(found[low:high], np.array([0, high - low]), high - low)[0][:1]
            else:
                yield np.zeros(0, np.uint64)


def measure(docs: DataFrame, size: int) -> DataFrame:
    """``set``, ``n`` and ``bits`` of each row of ``docs`` (``key``, ``blob``, ``text``), and rows with counts of shingles by slot.

    ``set`` is a hash of the whole set, null for an empty one, and ``bits`` its signature: the parity of
    the shingles that fall on each bit. So each shingle that two sets do not share changes one bit
    of their difference at most. A row with a ``slots`` number holds the counts of that range.
    """
    kind = docs.schema["key"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest
        hasher, load, names = words.Hasher(), np.zeros(SLOTS, np.int64), ["key", "blob", "set", "n", "bits", "slots", "load"]
        schema = None
        for batch in batches:
            schema = batch.schema
            ids, sizes, bits, held = [], [], [], []
            for found in shingle_sets(batch.column(2), size, hasher):
                places = (found >> np.uint64(40)).astype(np.int64) % SIGNATURE
                bits.append(np.packbits(np.bincount(places, minlength=SIGNATURE) & 1).tobytes())
                ids.append(xxh64_intdigest(found.tobytes(), 7) if len(found) else 0)
                sizes.append(len(found))
                held.append(found)
                if len(held) == 1000:
                    load += np.bincount((np.concatenate(held) % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
                    held = []
            if held:
                load += np.bincount((np.concatenate(held) % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
            sizes = np.array(sizes, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.array(ids, np.uint64).view(np.int64), mask=sizes == 0), pa.array(sizes), pa.array(bits, pa.binary()),
                                              pa.nulls(len(batch), pa.int32()), pa.nulls(len(batch), pa.binary())], names=names)
        if schema is not None and load.any():
            rows = load.astype("<u4").reshape(-1, SLOTS_PER_ROW)
            none = [pa.nulls(len(rows), t) for t in (schema.field(0).type, schema.field(1).type, pa.int64(), pa.int64(), pa.binary())]
            yield pa.RecordBatch.from_arrays([*none, pa.array(np.arange(len(rows), dtype=np.int32)), pa.array([r.tobytes() for r in rows], pa.binary())], names=names)

    return docs.select("key", "blob", "text").mapInArrow(scan, f"key {kind}, blob binary, set long, n long, bits binary, slots int, load binary")


def total_load(measured: DataFrame) -> np.ndarray:
    """How often shingles of each slot occur over all texts: an array of fixed size."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            for slots, load in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[slots] = total.get(slots, 0) + np.frombuffer(load, "<u8" if len(load) == 8 * SLOTS_PER_ROW else "<u4").astype("<u8")
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], names=["slots", "load"])

    rows = measured.where("slots is not null").select("slots", "load").repartition("slots").mapInArrow(add, "slots int, load binary")
    found = np.zeros((SLOTS // SLOTS_PER_ROW, SLOTS_PER_ROW), np.uint64)
    for row in rows.collect():
        found[row.slots] = np.frombuffer(row.load, "<u8")
    return found.reshape(-1)


def rare_shingles(docs: DataFrame, size: int, percent: int, load: np.ndarray) -> DataFrame:
    """The index entries of each text: a ``token`` for each of its rarest shingles, with its ``set``."""
    shared = docs.sparkSession.sparkContext.broadcast(load)  # of fixed size

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest
        hasher, load = words.Hasher(), shared.value
        for batch in batches:
            tokens, ids = [np.zeros(0, np.uint64)], []
            for found in shingle_sets(batch.column(0), size, hasher):
                if len(found):
                    most = len(found) - (percent * len(found) + 99) // 100 + 1
                    order = np.lexsort((found, load[found % np.uint64(SLOTS)]))
                    tokens.append(found[order[:most]])
                    ids.append(xxh64_intdigest(found.tobytes(), 7))
            counts = [len(t) for t in tokens[1:]]
            columns = np.concatenate(tokens), np.repeat(np.array(ids, np.uint64), counts)
            yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names=["token", "set"])

    return docs.select("text").mapInArrow(scan, "token long, set long")


def contents(docs: DataFrame, size: int, wanted: DataFrame, wide: bool = False) -> DataFrame:
    """The ``shingles`` of each ``set`` of ``wanted`` (``set``, ``blob``), read from ``docs`` (``blob``, ``text``).

    With ``wide`` a signature of :data:`WIDE` bits takes their place.

    A bitmap of fixed size, with a bit for each wanted text, leaves out nearly all others where they are read.
    """
    key = F.xxhash64("blob").alias("key")
    shared = docs.sparkSession.sparkContext.broadcast(bitmap_of(wanted.select(key)))  # of fixed size

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, bits, seen = words.Hasher(), shared.value, set()
        for batch in batches:
            place = batch.column(0).to_numpy().view(np.uint64) % np.uint64(8 * len(bits))
            batch = batch.filter(pa.array((bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0))
            blobs = batch.column(1).to_pylist()
            fresh = [i for i, blob in enumerate(blobs) if blob not in seen and not seen.add(blob)]
            for low in range(0, len(fresh), 500):
                part = batch.take(pa.array(fresh[low:low + 500]))
                sets = list(shingle_sets(part.column(2), size, hasher))
                if wide:
                    places = ((s >> np.uint64(40)).astype(np.int64) % WIDE for s in sets)
                    sets = [np.packbits(np.bincount(x, minlength=WIDE) & 1).view(np.uint64) for x in places]
                ends = np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column(1), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))], names=["blob", "shingles"])
            if len(seen) > 1_000_000:  # a text passed on twice does no harm
                seen.clear()

    found = docs.select(key, "blob", "text").mapInArrow(scan, "blob binary, shingles array<long>")
    return found.join(wanted.select("blob", "set"), "blob").dropDuplicates(["blob"]).select("set", "shingles")


def likely_pairs(sets: np.ndarray, groups: np.ndarray, sizes: np.ndarray, bits: np.ndarray, percent: int, mode: str) -> tuple[np.ndarray, ...]:
    """Pairs of different groups whose signatures allow the threshold, and in how many bits they differ.

    ``all`` gives all of them, ``closest`` the closest pair of each two groups, ``first`` those with the set of the
    smallest number, and ``alone`` each set that is in some pair, paired with itself.
    """
    order = np.argsort(sizes, kind="stable")
    sets, groups, sizes, bits = sets[order], groups[order], sizes[order], bits[order]
    found, partner = [], np.zeros(len(sets), bool)
    starts = [int(np.argmin(sets))] if mode == "first" else range(0, len(sets), 64)
    for low in starts:
        rows = np.arange(low, min(low + (1 if mode == "first" else 64), len(sets)))
        left = 0 if mode == "first" else low
        high = int(np.searchsorted(sizes, sizes[rows[-1]] * 100 // percent, "right"))  # larger sets cannot reach the threshold
        both = sizes[rows, None] + sizes[None, left:high]
        most = both - 2 * ((percent * both + 99 + percent) // (100 + percent))
        differ = np.bitwise_count(bits[rows, None] ^ bits[None, left:high]).sum(2, dtype=np.int64)
        fits = (differ <= most) & (groups[rows, None] != groups[None, left:high])
        if mode != "first":
            fits &= rows[:, None] < np.arange(left, high)
        x, y = np.nonzero(fits)
        if mode == "alone":
            partner[rows[x]] = partner[y + left] = True
        else:
            found.append((rows[x], y + left, differ[x, y]))
    if mode == "alone":
        return sets[partner], sets[partner], np.zeros(partner.sum(), np.int64)
    x, y, differ = (np.concatenate(c) for c in zip(*found, strict=True))
    if mode == "closest" and len(x):
        one, two = np.minimum(groups[x], groups[y]), np.maximum(groups[x], groups[y])
        order = np.lexsort((differ, two, one))
        order = order[np.append(True, (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1]))]
        x, y, differ = x[order], y[order], differ[order]
    return np.minimum(sets[x], sets[y]), np.maximum(sets[x], sets[y]), differ


def pairs_between_groups(lists: DataFrame, percent: int, mode: str) -> DataFrame:
    """Pairs ``a``, ``b`` of sets from each index list (``token``) whose ``root`` differs; see :func:`likely_pairs`.

    A pair comes once for each list that it is in. A list of more than :data:`LIST_BLOCK` sets is cut into blocks, and any two blocks meet in a task of their own.
    """
    blocks = F.ceil(F.col("entries") / LIST_BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set"), blocks).cast("int")
    meets = lists.withColumn("blocks", blocks).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    place = F.when(F.col("blocks") == 1, F.col("token")).otherwise(F.xxhash64("token", F.least("own", "other"), F.greatest("own", "other")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def pairs(table, upto):
            place, sets, groups, sizes = (table.column(i).to_numpy()[:upto] for i in range(4))
            bits = np.frombuffer(b"".join(table.column(4).slice(0, upto).to_pylist()), np.uint64).reshape(-1, SIGNATURE // 64)
            cuts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1], [True]])) if upto else np.zeros(1, np.int64)
            several = np.minimum.reduceat(groups, cuts[:-1]) != np.maximum.reduceat(groups, cuts[:-1]) if upto else []
            found = [likely_pairs(sets[a:b], groups[a:b], sizes[a:b], bits[a:b], percent, mode)
                     for a, b, more in zip(cuts[:-1].tolist(), cuts[1:].tolist(), several, strict=True) if more]
            columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "differ"])

        for batch in batches:
            held = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch]).combine_chunks()
            place = held.column(0).to_numpy()
            whole = int(np.searchsorted(place, place[-1])) if len(place) else 0  # the last list may go on
            if whole:
                yield pairs(held, whole)
                held = held.slice(whole)
        if held is not None:
            yield pairs(held, len(held))

    return (meets.select(place.alias("place"), "set", "root", "n", "bits").repartition("place").sortWithinPartitions("place")
            .mapInArrow(scan, "a long, b long, differ long"))


def similar_documents(df: DataFrame, key: str, text: str, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n`` (distinct shingles) and ``component`` of every row of ``df``.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space; ``shingle`` consecutive words
    make a shingle, and a shorter text is one. Two documents are linked if they share at least
    ``percent`` per cent of the shingles that either has. A component holds all that can be
    reached over links and is named by its smallest key. Null, empty and blank texts have no shingles and are
    linked with nothing; null keys come last. Repeated keys and rows are kept.

    Shingles and sets are told apart by 64-bit hashes; no likely pair goes unchecked.
    """
    docs = df.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("blob", F.unhex(F.md5("text")))
    spark = df.sparkSession
    with scratch(spark, "similar-documents") as keep:
        measured = keep(measure(docs, shingle), "sets")
        rows = measured.where("slots is null")
        entries = keep(rare_shingles(docs, shingle, percent, total_load(measured)), "entries")
        # Grouped by shingle once, for the steps that follow. With the filter, which leaves out nothing, Spark sees that they read the same rows.
        entries = entries.where("token is not null and set is not null").repartition("token").distinct()
        members = F.bit_xor(F.xxhash64("set")).alias("members")
        shared = entries.groupBy("token").agg(F.min("set").alias("least"), F.max("set").alias("most"), F.count(F.lit(1)).alias("entries"), members)
        # Long near copies share many rare shingles, so many lists have the same members: one of them is enough.
        shared = shared.where("least < most").groupBy("least", "most", "entries", "members").agg(F.min("token").alias("token"))
        signs = rows.select("set", "n", "bits").dropDuplicates(["set"])
        lists = keep(entries.join(shared.select("token", "entries"), "token").join(signs, "set").withColumn("root", F.col("set")), "lists")
        alike = keep(pairs_between_groups(lists, percent, "alone").select(F.col("a").alias("set")).distinct(), "alike")
        lists = keep(lists.join(alike, "set", "left_semi"), "alike-lists")
        texts = keep(rows.join(alike, "set").groupBy("set", "n").agg(F.min("blob").alias("blob")), "texts")
        wide = contents(docs, shingle, texts.where(F.col("n") > LONG), wide=True).join(texts.select("set", "n"), "set")
        wide = keep(wide, "wide-signatures")

        def with_both(pairs: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
            """``pairs`` with what ``table`` says of ``a`` as ``x`` and of ``b`` as ``y``."""
            for side, name in (("a", "x"), ("b", "y")):
                pairs = pairs.join(table.select(F.col("set").alias(side), F.struct(*[c for c in table.columns if c != "set"]).alias(name)), side, how)
            return pairs

        def linked(pairs: DataFrame, name: str) -> DataFrame:
            """The pairs that reach the threshold."""
            total = F.col("x.n") + F.col("y.n")
            most = total - 2 * F.ceil(percent * total / (100 + percent))
            differ = F.aggregate(F.zip_with("x.shingles", "y.shingles", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda all_, n: all_ + n)
            likely = keep(with_both(pairs, wide, "left").where(F.coalesce(differ <= most, F.lit(True))).select("a", "b"), f"{name}-likely")
            if likely.isEmpty():
                return likely
            asked = likely.select(F.col("a").alias("set")).unionByName(likely.select(F.col("b").alias("set"))).distinct()
            held = keep(contents(docs, shingle, texts.join(asked, "set", "left_semi").select("set", "blob")), f"{name}-shingles")
            shared = F.size(F.array_intersect("x.shingles", "y.shingles"))
            reached = 100 * shared >= percent * (F.size("x.shingles") + F.size("y.shingles") - shared)
            return keep(with_both(likely, held).where(reached).select("a", "b"), name)

        # A set answers with the closest of the first sets of its lists.
        first = pairs_between_groups(lists, percent, "first").groupBy("b").agg(F.min_by("a", F.struct("differ", "a")).alias("a"))
        compared = first = keep(first.select("a", "b"), "first-pairs")
        groups = connected(linked(first, "first"))
        for mode in ("closest", "all"):
            placed = lists.drop("root").join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
            pairs = keep(pairs_between_groups(placed, percent, mode).select("a", "b").distinct().join(compared, ["a", "b"], "left_anti"), f"{mode}-pairs")
            more, compared = linked(pairs, mode), compared.unionByName(pairs)
            if not more.isEmpty():
                groups = joined(groups, more)
        firsts = rows.where("set is not null").groupBy("set").agg(F.min("key").alias("first"))
        named = firsts.join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
        lowest = named.groupBy("root").agg(F.min("first").alias("component"))
        named = keep(named.join(lowest, "root").select("set", "component"), "components")
        return materialize(rows.join(named, "set", "left").select("key", "n", F.when(F.col("set").isNull(), F.col("key")).otherwise(F.col("component")).alias("component")),
                           "similar-documents")
