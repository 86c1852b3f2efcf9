"""Phrases whose words stand together more often than chance, by direct-address tiling.

Phrases are counted length by length. A phrase is a pair: the phrase without its last
word, and that word. The most frequent of both get ranks, and the pairs of ranks are
cut into square tiles. Where a task meets a tile often, it counts it in a dense array,
addressed directly by the two ranks; sparse tiles, and pairs without ranks, are sorted and
counted as coordinates. The frequent pairs are ranked anew for the next length.

A phrase can only be frequent if both phrases within it that are one word shorter are, so a
length counts only such places. That test reads one bit for each hash, from a bitmap of fixed
size: it lets some rare phrases through, which the exact counts then remove, and
never hides a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import text as words
from tidemark.llm.tables import materialize, scratch
from tidemark.session import ship_with_tasks

ship_with_tasks(__name__)

TILE_BITS = 10  # a tile holds the pairs of 1024 by 1024 ranks
TILES = 8  # tiles in each direction, so 8192 phrases and words have ranks
BITMAP_BITS = 1 << 26
HELD = 1 << 22  # keys that a task holds before it passes their counts on

# Bytes that end a piece of text, and those that words consist of.
BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORD = ~BREAK
WORD[[0x20, 0x09]] = False


class Reader:
    """Word and phrase hashes of a group of texts. Equal words of different languages differ."""

    def __init__(self, bitmap: np.ndarray | None = None):
        self.hasher, self.bitmap = words.Hasher(), bitmap

    def read(self, group: words.Group, languages: np.ndarray) -> tuple[np.ndarray, ...]:
        """Hash, start and end of each word, and whether it begins a piece; ``languages`` has a hash for each text."""
        data = words.LOWER[group.data]
        starts, ends, firsts = words.runs(group, WORD[data])
        found = self.hasher.ranges(self.hasher.sums(data), starts, ends)
        found = words.mix(found ^ np.repeat(languages, np.diff(firsts)))
        breaks = np.zeros(len(data) + 1, np.int32)
        np.cumsum(BREAK[data], out=breaks[1:])
        begins = np.ones(len(starts), bool)
        begins[1:] = breaks[starts[1:]] != breaks[starts[:-1]]
        begins[firsts[:-1][firsts[:-1] < len(starts)]] = True
        return found, starts, ends, begins

    def frequent(self, keys: np.ndarray) -> np.ndarray:
        place = keys & np.uint64(BITMAP_BITS - 1)
        return (self.bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0

    def phrases(self, found: np.ndarray, begins: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length: the hash of the phrase at each word, and whether it can be frequent.

        The last length is judged by the shorter phrases within it alone.
        """
        keys, held = found, self.frequent(found) if longest > 1 else np.ones(len(found), bool)
        yield keys, held
        for size in range(2, longest + 1):
            keys = extend(keys[:-1], found[size - 1:])
            held = held[:-1] & held[1:] & ~begins[size - 1:]
            if size < longest:
                at = np.flatnonzero(held)
                held[at] = self.frequent(keys[at])
            yield keys, held


def extend(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    return words.mix(phrase * np.uint64(3) + word)


class Tally:
    """Counts of keys, merged while they fit in memory."""

    def __init__(self, limit: int = HELD):
        self.limit, self.parts, self.size = limit, [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        self.parts.append((keys, np.ones(len(keys), np.int64) if counts is None else counts))
        self.size += len(keys)
        if self.size > 2 * self.limit:
            merged = self.merge()
            if len(merged[0]) > self.limit:
                yield merged
            else:
                self.parts, self.size = [merged], len(merged[0])

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([k for k, _ in self.parts]) if self.parts else np.zeros(0, np.uint64)
        counts = np.concatenate([c for _, c in self.parts]) if self.parts else np.zeros(0, np.int64)
        self.parts, self.size = [], 0
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class Tiles:
    """Counts pairs of ranked phrases and ranked words."""

    def __init__(self, phrases: np.ndarray, ranked: np.ndarray):
        self.sides = [(side, np.argsort(side), np.sort(side)) for side in (phrases, ranked)]
        self.pairs, self.size = [], 0

    def ranks(self, keys: np.ndarray, side: int) -> np.ndarray:
        """Rank of each key, or -1."""
        _, order, ordered = self.sides[side]
        if not len(ordered):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)
        return np.where(ordered[at] == keys, order[at], -1)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        low = (1 << TILE_BITS) - 1
        tile = (left >> TILE_BITS) * TILES + (right >> TILE_BITS)
        self.pairs.append(tile << (2 * TILE_BITS) | (left & low) << TILE_BITS | right & low)
        self.size += len(left)

    def flush(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the longer phrases and their counts since the last call."""
        pairs = np.concatenate(self.pairs) if self.pairs else np.zeros(0, np.int64)
        self.pairs, self.size = [], 0
        cells, found = 1 << 2 * TILE_BITS, []
        tiles = (pairs >> 2 * TILE_BITS).astype(np.uint8)
        pairs = pairs[np.argsort(tiles, kind="stable")]
        ends = np.cumsum(np.bincount(tiles, minlength=TILES * TILES))
        for number, (low, high) in enumerate(zip(np.append(0, ends[:-1]), ends, strict=True)):
            if high == low:
                continue
            own = pairs[low:high] & (cells - 1)
            if len(own) >= cells // 8:
                counts = np.bincount(own, minlength=cells)
                at = np.flatnonzero(counts)
                counts = counts[at]
            else:
                at, counts = np.unique(own, return_counts=True)
            left = (number // TILES << TILE_BITS) + (at >> TILE_BITS)
            right = (number % TILES << TILE_BITS) + (at & (1 << TILE_BITS) - 1)
            found.append((extend(self.sides[0][0][left], self.sides[1][0][right]), counts))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _texts(batches: Iterator[pa.RecordBatch], reader: Reader) -> Iterator[tuple]:
    """Each group of texts with the language of each, and what :meth:`Reader.read` finds."""
    for batch in batches:
        languages = batch.column(0).dictionary_encode()
        hashes = np.array([reader.hasher.word(x) for x in languages.dictionary.to_pylist()], np.uint64)
        codes = languages.indices.to_numpy()
        for group in words.groups(batch.column(1)):
            own = codes[group.first:group.first + len(group)]
            yield group, languages.dictionary, own, reader.read(group, hashes[own])


def count_words(docs: DataFrame) -> DataFrame:
    """``key`` and ``n`` of each word, and with a ``lang`` the number of all words of that language."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, totals = Tally(), {}

        def rows(keys, counts):
            return pa.RecordBatch.from_arrays([pa.nulls(len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)], names=["lang", "key", "n"])

        for group, languages, codes, (found, starts, _, _) in _texts(batches, Reader()):
            texts = np.searchsorted(group.offsets, starts, "right") - 1
            for code, n in enumerate(np.bincount(codes[texts], minlength=len(languages)).tolist()):
                totals[languages[code].as_py()] = totals.get(languages[code].as_py(), 0) + n
            for merged in tally.add(found):
                yield rows(*merged)
        yield rows(*tally.merge())
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array([0] * len(totals), pa.int64()), pa.array(list(totals.values()), pa.int64())],
                                         names=["lang", "key", "n"])

    return docs.mapInArrow(scan, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))


def count_phrases(docs: DataFrame, size: int, bitmap: np.ndarray, ranked: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``key`` and ``n`` of all phrases of ``size`` words that can be frequent; ``ranked`` has the phrases and words with ranks."""
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((bitmap, *ranked))  # of fixed size

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, phrases, single = shared.value
        reader, tally, tiles = Reader(bits), Tally(), Tiles(phrases, single)

        def rows(keys, counts):
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])

        for _, _, _, (found, _, _, begins) in _texts(batches, reader):
            if len(found) < size:
                continue
            *_, (shorter, _), (keys, held) = reader.phrases(found, begins, size)
            at = np.flatnonzero(held)
            left, right = tiles.ranks(shorter[at], 0), tiles.ranks(found[at + size - 1], 1)
            dense = (left >= 0) & (right >= 0)
            tiles.add(left[dense], right[dense])
            for merged in tally.add(keys[at[~dense]]):
                yield rows(*merged)
            if tiles.size > HELD:
                for merged in tally.add(*tiles.flush()):
                    yield rows(*merged)
        for merged in tally.add(*tiles.flush()):
            yield rows(*merged)
        yield rows(*tally.merge())

    return docs.mapInArrow(scan, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def read_phrases(docs: DataFrame, longest: int, bitmap: np.ndarray, wanted: np.ndarray) -> DataFrame:
    """Text and cuts of the phrases of 2 to ``longest`` words of ``docs`` that the bitmap ``wanted`` has.

    ``cuts`` has the hashes of both parts for each number of words in the first. ``bitmap`` has all
    frequent phrases.
    """
    shared = docs.sparkSession.sparkContext.broadcast((bitmap, wanted))  # of fixed size
    cut = pa.struct([("first", pa.int64()), ("rest", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, asked, seen = Reader(shared.value[0]), Reader(shared.value[1]), np.zeros(0, np.uint64)
        for group, languages, codes, (found, starts, ends, begins) in _texts(batches, reader):
            lengths = list(reader.phrases(found, begins, max(1, min(longest, len(found)))))
            data, rows, new = words.LOWER[group.data].tobytes(), [], []
            for size, (keys, held) in enumerate(lengths[1:], 2):
                at = np.flatnonzero(held)
                at = at[asked.frequent(keys[at])]
                own, first = np.unique(keys[at], return_index=True)
                fresh = ~np.isin(own, seen, assume_unique=True)
                new.append(own[fresh])
                for p in at[first[fresh]].tolist():
                    phrase = b" ".join(data[starts[i]:ends[i]] for i in range(p, p + size)).decode()
                    cuts = [(int(lengths[k - 1][0][p].view(np.int64)), int(lengths[size - k - 1][0][p + k].view(np.int64))) for k in range(1, size)]
                    text = int(np.searchsorted(group.offsets, starts[p], "right")) - 1
                    rows.append((int(keys[p].view(np.int64)), languages[int(codes[text])].as_py(), size, phrase, cuts))
            # What has been passed on needs no second row, yet a second one does no harm.
            seen = np.concatenate([seen, *new]) if len(seen) < HELD else np.concatenate([np.zeros(0, np.uint64), *new])
            for low in range(0, len(rows), 10_000):
                key, lang, size, phrase, cuts = zip(*rows[low:low + 10_000], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), pa.array(lang, pa.string()), pa.array(size, pa.int32()), pa.array(phrase, pa.string()),
                                                  pa.array([[dict(zip(("first", "rest"), c, strict=True)) for c in x] for x in cuts], pa.list_(cut))],
                                                 names=["key", "lang", "size", "phrase", "cuts"])

    return docs.mapInArrow(scan, "key long, lang string, size int, phrase string, cuts array<struct<first: long, rest: long>>").dropDuplicates(["key"])


def _with_texts(docs: DataFrame, longest: int, bitmap: np.ndarray, phrases: DataFrame, keep) -> DataFrame:
    """``phrases`` with the columns of :func:`read_phrases`.

    Every task would pass on nearly every frequent phrase, though one place of each is enough. So a
    few texts are read first, then more, then all, each time only for phrases not met before.
    """
    known = None
    for share in (64, 8, 1):
        some = docs.where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0)
        found = keep(read_phrases(some, longest, bitmap, bitmap_of(phrases)).join(phrases, "key"), f"texts-{share}")
        known = found if known is None else known.unionByName(found)
        phrases = keep(phrases.join(found, "key", "left_anti"), f"left-{share}")
        if phrases.isEmpty():
            break
    return known


def bitmap_of(keys: DataFrame) -> np.ndarray:
    """One bit for each key's place, in :data:`BITMAP_BITS` bits whatever the number of keys."""
    place = F.col("key").bitwiseAND(F.lit(BITMAP_BITS - 1)) + 1
    blocks = keys.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros((BITMAP_BITS >> 15, 4096), np.uint8)
    for row in blocks.collect():  # 8 MB at most
        found[row.block - 1] = np.frombuffer(row.bits, np.uint8)
    return found.reshape(-1)


def most_frequent(counts: DataFrame) -> np.ndarray:
    """Keys with ranks, the most frequent first."""
    top = counts.orderBy(F.desc("n"), "key").select("key").limit(TILES << TILE_BITS).collect()
    return np.array([r.key for r in top], np.int64).view(np.uint64)


def collocations(df: DataFrame, text: str, language: str, longest: int = 5, least: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` highest-scoring phrases of 2 to ``longest`` words of each language.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends, and the pieces
    into words at spaces and tabs. Null texts are empty; a null language is ``und``. A
    phrase counts (``a``) wherever its words stand together within a piece, and takes part from
    ``least`` places on. Its score is ``1000 * a * n / (l * r)``, rounded down: ``n`` is the number of
    all words of the language, ``l`` and ``r`` the counts of its two parts, cut where the score is
    lowest (the earliest such cut). Phrases that only occur inside a longer one are left out.

    Ranks go by score, then ``a``, then phrase. Without frequent phrases the result is empty.
    """
    spark: SparkSession = df.sparkSession
    docs = df.select(F.coalesce(F.col(f"`{language}`").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    with scratch(spark, "phrase-counts") as keep:
        single = keep(count_words(docs).where(F.col("lang").isNotNull() | (F.col("n") >= least)), "words")
        totals = single.where("lang is not null").select("lang", F.col("n").alias("n"))
        counts = single.where("lang is null").select("key", "n", F.lit(1).alias("size"))
        ranked = phrases = most_frequent(counts)
        bitmap = bitmap_of(counts)
        for size in range(2, longest + 1):
            found = keep(count_phrases(docs, size, bitmap, (phrases, ranked)).where(F.col("n") >= least), f"phrases-{size}")
            if found.isEmpty():
                break
            phrases, counts = most_frequent(found), counts.unionByName(found.withColumn("size", F.lit(size)))
            bitmap = bitmap | bitmap_of(found)
        known = _with_texts(docs, longest, bitmap, counts.where("size > 1").select("key", F.col("n").alias("a")), keep)
        # Counts never rise with length, so a phrase that only occurs inside a longer one does so inside one of the next length.
        inner = known.where("size > 2").select("a", F.explode(F.array(F.element_at("cuts", -1)["first"], F.element_at("cuts", 1)["rest"])).alias("key"))
        left = known.join(inner.groupBy("key").agg(F.max("a").alias("longer")), "key", "left").where("longer is null or longer < a")
        cuts = left.join(F.broadcast(totals), "lang").select("key", "lang", "phrase", "a", "n", F.posexplode("cuts").alias("cut", "parts"))
        cuts = (cuts.withColumn("first", F.col("parts.first")).withColumn("rest", F.col("parts.rest"))
                .join(counts.select(F.col("key").alias("first"), F.col("n").alias("l")), "first")
                .join(counts.select(F.col("key").alias("rest"), F.col("n").alias("r")), "rest"))
        score = F.expr("cast(div(cast(1000 as decimal(4,0)) * cast(a as decimal(16,0)) * cast(n as decimal(16,0)), cast(l as decimal(16,0)) * cast(r as decimal(16,0))) as long)")
        best = (cuts.withColumn("score", score).groupBy("key").agg(F.min_by(F.struct("lang", "phrase", "a", "l", "r", "n", "score"), F.struct("score", "cut")).alias("best"))
                .select("best.*"))
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        top = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        return materialize(top.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"), "collocations")
