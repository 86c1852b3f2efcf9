"""SimHash fingerprints and near-duplicate groups by the generalised pigeonhole principle."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text as words
from tidemark.llm.components import connected
from tidemark.llm.tables import fresh_name, hashed_sample, materialize
from tidemark.session import ship_with_tasks

ship_with_tasks(__name__)


def simhash(tokens: list[bytes], shingle: int) -> int:
    """Bits set in over half of the shingles' XXH64 hashes (seed 42); 0 without words."""
    from xxhash import xxh64_intdigest
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(tokens) - shingle + 1, 1)
    pieces = zip(starts[:last].tolist(), ends[min(shingle, len(tokens)) - 1:].tolist(), strict=True)
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in pieces), np.uint64, last)
    return int(np.packbits(2 * bit_counts(hashes) > last, bitorder="little").view(np.uint64)[0])


def bit_counts(hashes: np.ndarray, block: int = 1 << 16) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, from the lowest."""
    total = np.zeros(64, np.int64)
    for low in range(0, len(hashes), block):
        rows = hashes[low:low + block].astype("<u8").view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(rows, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return total


def fingerprints(df: DataFrame, key: str, text: str, shingle: int = 3) -> DataFrame:
    """``key`` and the 64-bit ``fingerprint`` of each row.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space. A text
    of fewer than ``shingle`` words is one shingle; null, empty and blank texts
    have the fingerprint 0.
    """
    lower = bytes(words.LOWER)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(t.as_py().translate(lower).split(), shingle)
                                 for t in batch.column(1).fill_null("").cast(pa.binary())), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["key", "fingerprint"])

    return (df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
            .mapInArrow(scan, f"key {df.schema[key].dataType.simpleString()}, fingerprint long"))


def correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the 64 bits into parts of about equal width, correlated bits together."""
    spread = bits.std(0)
    level = (bits - bits.mean(0)) / np.where(spread > 0, spread, 1)
    close = np.abs(level.T @ level) / max(len(bits), 1)
    left, found = list(range(64)), []
    for part in range(parts):
        own = [left.pop(0)]
        while len(own) < (64 * (part + 1)) // parts - (64 * part) // parts:
            own.append(left.pop(int(np.argmax(close[np.ix_(left, own)].sum(1)))))
        found.append(sorted(own))
    return found


def agreement(bits: np.ndarray, most: int) -> np.ndarray:
    """Estimated share of all pairs that differ in at most 0, 1, ... ``most`` of these bits."""
    ones = bits.mean(0) if len(bits) else np.full(bits.shape[1], 0.5)
    exactly = np.zeros(most + 1)
    exactly[0] = 1
    for differ in 2 * ones * (1 - ones):
        exactly[1:] = exactly[1:] * (1 - differ) + exactly[:-1] * differ
        exactly[0] *= 1 - differ
    return np.cumsum(exactly)


def allocate(sample: np.ndarray, count: int, distance: int, row_cost: float = 20.0) -> list[tuple[list[int], int]]:
    """Parts of the bits and how many differing bits to probe in each (parts without probes are left out).

    Two fingerprints that differ in at most ``distance`` bits lie within the
    threshold of some part if the thresholds, plus one each, add up to
    ``distance + 1``. Dynamic programming shares these units out so that the
    candidates expected for ``count`` fingerprints and the probe rows (each as
    costly as ``row_cost`` candidates) are fewest.
    """
    if not len(sample):
        sample = np.array([0, ~np.uint64(0)], np.uint64)
    bits = ((sample[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)
    units, best = distance + 1, (np.inf, [])
    for parts in range(1, min(units, 64) + 1):
        state: list[tuple[float, list]] = [(0.0, [])] + [(np.inf, [])] * units
        for own in correlated_parts(bits, parts):
            share = agreement(bits[:, own], distance)
            probes = np.cumsum([math.comb(len(own), t) for t in range(units)])
            cost = [0.0, *(count * count / 2 * share + row_cost * count * (probes + 1))]
            state = [min(((state[u - t][0] + cost[t], state[u - t][1] + ([(own, t - 1)] if t else [])) for t in range(u + 1)),
                         key=lambda x: x[0]) for u in range(units + 1)]
        best = min(best, state[units], key=lambda x: x[0])
    return best[1]


def near_pairs(prints: DataFrame, distance: int, sample_size: int = 4096) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct ``fingerprint`` values that differ in at most ``distance`` bits.

    The parts and thresholds follow from a sample of ``sample_size``
    fingerprints and the number of all; any choice of them finds every pair.
    """
    sample = hashed_sample(prints, sample_size, "fingerprint").toPandas()["fingerprint"].to_numpy(np.int64)
    found = []
    for number, (own, threshold) in enumerate(allocate(sample.view(np.uint64), prints.count(), distance)):
        flips = [sum(1 << b for b in chosen) for t in range(threshold + 1) for chosen in combinations(own, t)]
        flips = np.array(flips, np.uint64).view(np.int64).tolist()
        mask = int(np.array([sum(1 << b for b in own)], np.uint64).view(np.int64)[0])
        found.append((number, mask, flips))
    spark = prints.sparkSession
    parts = F.broadcast(spark.createDataFrame(found, "part int, mask long, flips array<long>"))  # a row for each part
    rows = prints.join(parts)
    place = F.col("fingerprint").bitwiseAND(F.col("mask"))
    stored = rows.select("part", place.alias("place"), F.col("fingerprint").alias("b"))
    probes = rows.select("part", place.alias("own"), F.col("fingerprint").alias("a"), F.explode("flips").alias("flip"))
    probes = probes.select("part", F.col("own").bitwiseXOR(F.col("flip")).alias("place"), "a")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return probes.join(stored, (probes.part == stored.part) & (probes.place == stored.place) & near).select("a", "b").distinct()


def near_duplicates(df: DataFrame, key: str, text: str, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` and ``component`` for every row of ``df``.

    Rows are linked if their fingerprints differ in at most ``distance`` bits; a
    component holds all that can be reached over links, and is named by its
    smallest key. Rows of equal fingerprints are linked without being paired.
    Null keys come last: a component is null only if all its keys are.
    """
    prints = materialize(fingerprints(df, key, text, shingle), "fingerprints")
    firsts = materialize(prints.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct-fingerprints")
    linked = connected(near_pairs(firsts.select("fingerprint"), distance))
    inside = linked.join(firsts.withColumnRenamed("fingerprint", "node"), "node")
    lowest = inside.groupBy("root").agg(F.min("first").alias("lowest"))
    named = linked.join(lowest, "root").select(F.col("node").alias("fingerprint"), "lowest")
    groups = materialize(firsts.join(named, "fingerprint", "left")
                         .select("fingerprint", F.coalesce("lowest", "first").alias("component")), "fingerprint-groups")
    return prints.join(groups, "fingerprint").select("key", "fingerprint", "component")


def one_of_each(df: DataFrame, key: str, text: str, **options) -> DataFrame:
    """``df`` with one row of each component: that of the smallest key.

    If several rows of a component share that key, one of them stays. Rows with
    a null key stay only where their whole component has none: then one does.
    """
    found = near_duplicates(df, key, text, **options)
    leads = F.col("key").eqNullSafe(F.col("component"))
    chosen, many = fresh_name("chosen", df.columns), fresh_name("rows", df.columns)
    leading = found.groupBy("key").agg(F.count("*").alias("rows"), F.max(leads).alias("leads")).where("leads")
    leading = materialize(leading.select(F.col("key").alias(chosen), F.col("rows").alias(many)), "kept-keys")
    unique = (F.col(many) == 1) & F.col(chosen).isNotNull()
    same = F.col(f"`{key}`").eqNullSafe(F.col(chosen))
    # The kept keys grow with the table, so they are never broadcast.
    single = df.join(leading.where(unique).hint("merge"), same, "left_semi")
    if leading.where(~unique).isEmpty():
        return single
    # Repeated or missing keys do not tell rows apart. These rows get numbers and are grouped once more.
    number = fresh_name("number", df.columns)
    repeated = df.join(leading.where(~unique), same, "left_semi").withColumn(number, F.monotonically_increasing_id())
    repeated = materialize(repeated, "repeated-keys")
    numbered = F.struct(F.col(f"`{key}`").alias("key"), F.col(number).alias("number")).alias("id")
    own = near_duplicates(repeated.select(numbered, F.col(f"`{text}`").alias("text")), "id", "text", **options)
    own = own.where(F.col("key") == F.col("component")).select(F.col("key.key"), F.col("key.number").alias(number), "fingerprint")
    heads = found.where(leads).select(F.col("key").alias("head"), F.col("fingerprint").alias("print")).distinct()
    own = own.join(heads, F.col("key").eqNullSafe(F.col("head")) & (F.col("fingerprint") == F.col("print")), "left_semi")
    return single.unionByName(repeated.join(own.select(number), number, "left_semi").drop(number))
