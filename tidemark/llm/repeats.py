"""Removal of long passages that occur more than once, over all texts.

The method is that of blockwise suffix sorting: a cover sample of the positions
is ranked first, suffixes are then grouped in buckets that fit a task, and long
ties are settled by the ranks of the sample instead of by comparing texts. Only
whether two suffixes share their first ``length`` bytes matters here, so ranks
are hashes, and the sample is chosen by content: the position of the smallest
hash among those in a window. Equal windows then choose the same place, which is
what a difference cover guarantees too, with a tenth of the positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text as words
from tidemark.llm.tables import materialize, scratch
from tidemark.session import ship_with_tasks

ship_with_tasks(__name__)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def stretches(group: words.Group, hasher: words.Hasher, length: int, sample: int) -> tuple[np.ndarray, ...]:
    """Text, first and last start, sampled place, sample rank and content rank of each stretch of windows.

    A stretch is a run of window starts that choose the same sampled position.
    Its sample rank is the hash of ``sample`` bytes there, its content rank that of
    all bytes which its windows cover.
    """
    size = len(group.data)
    if size < length:
        return tuple(np.zeros(0, t) for t in (np.int64,) * 4 + (np.uint64,) * 2)
    sums = hasher.sums(group.data)
    at = np.arange(size - sample + 1)
    keys = (hasher.ranges(sums, at, at + sample) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    chosen = (sliding_least(keys, length - sample + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    last = group.offsets[1:] - length  # of the window starts of each text
    texts = np.flatnonzero(last >= group.offsets[:-1])
    first, last = group.offsets[:-1][texts], last[texts]
    new = np.zeros(len(chosen) + 1, bool)
    new[1:-1] = chosen[1:] != chosen[:-1]
    new[first] = True
    inside = np.zeros(len(chosen) + 1, np.int64)
    np.add.at(inside, first, 1)
    np.add.at(inside, last + 1, -1)
    new[last + 1] = True
    cuts = np.flatnonzero(new)
    low, high = cuts, np.append(cuts[1:], len(chosen)) - 1
    held = (np.cumsum(inside)[low] > 0) & (high >= low)
    low, high = low[held], high[held]
    doc = texts[np.searchsorted(first, low, "right") - 1]
    start = group.offsets[doc]
    place = chosen[low]
    return doc, low - start, high - start, place - start, hasher.ranges(sums, place, place + sample), hasher.ranges(sums, low, high + length)


def chunks(low: np.ndarray, high: np.ndarray, place: np.ndarray, chunk: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All window starts of the stretches, the index of each part's first one, and each part's number from its sampled place."""
    size = high - low + 1
    at = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
    number = (np.repeat(place, size) - at) // chunk
    new = np.ones(len(at), bool)
    new[1:] = number[1:] != number[:-1]
    new[np.cumsum(size) - size] = True
    first = np.flatnonzero(new)
    return at, first, number[first]


def settle(found: DataFrame, n: Column) -> tuple[DataFrame, DataFrame]:
    """Which ranks (``place``, ``whole``) of ``found`` occur twice or more, and which places also have single ones to compare."""
    ranks = found.groupBy("place", "whole").agg(F.sum(n).alias("n"))
    places = ranks.groupBy("place").agg(F.count("*").alias("variants"), F.min("n").alias("least"))
    return ranks.where("n > 1").select("place", "whole"), places.where("variants > 1 and least = 1").select("place")


def drop_repeats(df: DataFrame, key: str, text: str, length: int = 400, sample: int = 100, chunk: int = 16) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that starts anywhere else too.

    Texts are UTF-8 bytes, and no string crosses texts. Returns one row per row of
    ``df``: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``
    (the remaining bytes, which can begin or end within a character). All copies
    are removed, the first one too. Null texts count as empty; keys may be null or
    repeated, since texts are known by their content.

    Strings are compared by 64-bit hashes. Stretches that occur as a whole are
    settled by their counts. Where a sampled place occurs in different
    surroundings, parts of ``chunk`` windows are compared likewise, and single
    windows only where parts differ.
    """
    chunk = max(1, min(chunk, length // 2))
    docs = df.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("blob", F.unhex(F.md5("text")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = words.Hasher()
        for batch in batches:
            for group in words.groups(batch.column(1)):
                doc, *places, rank, whole = stretches(group, hasher, length, sample)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc + group.first)), *(pa.array(x.astype(np.int32)) for x in places),
                                                  *(pa.array(x.view(np.int64)) for x in (rank, whole))], names=["blob", "low", "high", "at", "place", "whole"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = words.Hasher()
        for batch in batches:
            for row in range(len(batch)):
                group = next(words.groups(batch.column(1).slice(row, 1)))
                parts = batch.column(2)[row].values
                low, high, place, n = (parts.field(i).to_numpy().astype(np.int64) for i in range(4))
                at, first, number = chunks(low, high, place, chunk)
                ends = np.append(first[1:], len(at))
                stretch = np.searchsorted(np.cumsum(high - low + 1), first, "right")
                sums = hasher.sums(group.data)
                # All windows of a part share its core, so a core that occurs once rules them all out.
                core = place[stretch] - number * chunk
                ranks = hasher.ranges(sums, core, core + length - chunk + 1), hasher.ranges(sums, at[first], at[ends - 1] + length)
                own = hasher.ranges(sums, at, at + length)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.full(len(first), row))), *(pa.array(x.astype(np.int32)) for x in (at[first], at[ends - 1])), *(pa.array(x.view(np.int64)) for x in ranks),
                    pa.array(n[stretch]), pa.ListArray.from_arrays(pa.array(np.append(first, len(at)).astype(np.int32)), pa.array(own.view(np.int64)))],
                    names=["blob", "low", "high", "place", "whole", "n", "windows"])

    with scratch(df.sparkSession, "repeats") as keep:
        found = keep(docs.where(F.octet_length("text") >= length).select("blob", "text")
                     .mapInArrow(cut, "blob binary, low int, high int, at int, place long, whole long"), "stretches")
        repeated, unclear = settle(found, F.lit(1))
        settled = found.join(repeated, ["place", "whole"], "left_semi").select("blob", "low", "high").distinct()
        # One stretch stands for all equal ones and counts as two then.
        one = F.min(F.struct("blob", "low", "high", "at")).alias("one")
        unclear = (found.join(unclear, "place", "left_semi").groupBy("place", "whole").agg(one, F.least(F.count("*"), F.lit(2)).alias("n"))
                   .groupBy("one.blob").agg(F.collect_list(F.struct("one.low", "one.high", "one.at", "n")).alias("parts")))
        parts = keep(docs.select("blob", "text").join(keep(unclear, "unclear"), "blob").select("blob", "text", "parts")
                     .mapInArrow(compare, "blob binary, low int, high int, place long, whole long, n long, windows array<long>"), "parts")
        repeated, unclear = settle(parts, F.col("n"))
        whole_parts = parts.where("n = 1").join(repeated, ["place", "whole"], "left_semi").select("blob", "low", "high")
        windows = keep(parts.join(unclear, "place", "left_semi").select("blob", "low", "n", F.posexplode("windows").alias("step", "window"))
                       .select("blob", (F.col("low") + F.col("step")).alias("low"), "n", "window"), "windows")
        again = windows.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window")
        single = windows.where("n = 1").join(again, "window", "left_semi").select("blob", "low", F.col("low").alias("high"))
        spans = materialize(settled.unionByName(whole_parts).unionByName(single).groupBy("blob")
                            .agg(F.collect_list(F.struct("low", "high")).alias("spans")), "repeated-spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                rows = []
                for data, found in zip(batch.column(1).slice(low, 500).cast(pa.binary()), batch.column(2).slice(low, 500), strict=True):
                    data = np.frombuffer(data.as_py(), np.uint8)
                    gone = np.zeros(len(data) + 1, np.int64)
                    if found.is_valid:
                        np.add.at(gone, found.values.field(0).to_numpy(), 1)
                        np.add.at(gone, found.values.field(1).to_numpy() + length, -1)
                    gone = np.cumsum(gone)[:-1] > 0
                    begins = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
                    rows.append((len(data), int(gone.sum()), begins, data[~gone].tobytes()))
                columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(),) * 3 + (pa.binary(),), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, 500), *columns], names=["key", "n_bytes", "n_removed", "n_spans", "kept"])

    return (docs.join(spans, "blob", "left").select("key", "text", "spans")
            .mapInArrow(remove, f"key {df.schema[key].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"))
