"""Scoring texts with a class-based bigram model (Brown et al., 1992).

Exchange clustering puts words into classes so that neighbouring classes tell
most about each other. A word's probability is that of its class after the
class before it, times its share of the class. The most frequent words are
clustered; every other word of the training texts joins the class that suits its
neighbours. Classes of frequent words are held in memory, those of all others in a table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text as words
from tidemark.llm.tables import materialize
from tidemark.session import ship_with_tasks

ship_with_tasks(__name__)

END = 0  # stands for the end of a text among the word hashes


def count_words(batches: Iterator[pa.RecordBatch], most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Partial counts of the words of a text column, at most ``most`` or one group's words at a time."""
    hasher, held, size = words.Hasher(), [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        found, which = np.unique(np.concatenate([h for h, _ in held]), return_inverse=True)
        return found, np.bincount(which, weights=np.concatenate([n for _, n in held])).astype(np.int64)

    def rows(found: np.ndarray, number: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(number)], names=["word", "n"])

    for batch in batches:
        for group in words.groups(batch.column(0)):
            data = words.LOWER[group.data]
            starts, ends, _ = words.runs(group, words.NOT_SPACE[data])
            found, number = np.unique(hasher.ranges(hasher.sums(data), starts, ends), return_counts=True)
            held += [(found, number), (np.array([END], np.uint64), np.array([len(group)]))]
            size += len(found) + 1
            if size > most:
                held = [merged()]
                size = len(held[0][0])
                if size > most // 2:
                    yield rows(*held[0])
                    held, size = [], 0
    if held:
        yield rows(*merged())


def sequences(column: pa.Array, rows: int = 1000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bounds and all numbers of packed 32-bit sequences, some rows at a time."""
    for low in range(0, len(column), rows):
        part = column.slice(low, rows).cast(pa.large_binary())
        _, bounds, data = part.buffers()
        bounds = np.frombuffer(bounds, np.int64)[part.offset:part.offset + len(part) + 1]
        yield low, (bounds - bounds[0]) // 4, np.frombuffer(data, np.int32, (bounds[-1] - bounds[0]) // 4, bounds[0])


def tally(keys: np.ndarray) -> pa.RecordBatch:
    found, number = np.unique(keys, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(number)], names=["key", "n"])


def exchange(pairs: np.ndarray, classes: int, sweeps: int = 8) -> np.ndarray:
    """Class of each word from the counts of word pairs, by exchange clustering.

    Each word in turn moves to the class that raises the likelihood of the class
    bigrams most (Kneser and Ney, 1993), until a sweep moves none. The last word
    is the end of a text and stays alone in the last class.
    """
    size = len(pairs)
    own = np.append(np.arange(size - 1) % classes, classes)
    member = np.eye(classes + 1)[own]
    after, before = pairs @ member, pairs.T @ member  # neighbours of each word by class
    table = member.T @ after

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(sweeps):
        moved = 0
        for word in range(size - 1):
            old, itself = own[word], pairs[word, word]
            right, left = after[word].copy(), before[word].copy()
            right[old] -= itself
            left[old] -= itself
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= itself
            # Gain of the rows, the columns and the shared cell of each class, less that of its totals.
            gain = (f(table + right) - f(table)).sum(1) + (f(table + left[:, None]) - f(table)).sum(0)
            cell = np.diag(table)
            gain += f(cell + right + left + itself) - f(cell + right) - f(cell + left) + f(cell)
            for totals, more in ((table.sum(1), right.sum() + itself), (table.sum(0), left.sum() + itself)):
                gain -= f(totals + more) - f(totals)
            new = int(np.argmax(gain[:classes]))
            table[new] += right
            table[:, new] += left
            table[new, new] += itself
            if new != old:
                moved += 1
                own[word] = new
                for side, counts in ((after, pairs[:, word]), (before, pairs[word])):
                    side[:, old] -= counts
                    side[:, new] += counts
        if not moved:
            break
    return own


@dataclass
class Lexicon:
    """The head of the vocabulary by falling count; its length stands for the end, one more for any other word."""
    hashes: np.ndarray
    counts: np.ndarray

    def __post_init__(self):
        self.order = np.argsort(self.hashes)
        self.sorted = self.hashes[self.order]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.sorted):
            return np.ones(len(hashes), np.int32)
        at = np.minimum(np.searchsorted(self.sorted, hashes), len(self.sorted) - 1)
        return np.where(self.sorted[at] == hashes, self.order[at], len(self.sorted) + 1).astype(np.int32)


def frequent(counts: DataFrame, most: int) -> Lexicon:
    """All words at least as frequent as some count, at most ``most``."""
    level = F.floor(F.log2("n") * 16)
    inner = counts.where(F.col("word") != END)
    levels = inner.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()  # 1000 rows at most
    least, total = None, 0
    for row in levels:
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    head = inner.where(level >= least if least is not None else F.lit(False)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    return Lexicon(head["word"].to_numpy(np.int64).view(np.uint64), head["n"].to_numpy(np.int64))


def last_known(classes: np.ndarray, starts: np.ndarray, end: int, rare: int) -> np.ndarray:
    """The class before each token, past words of the class ``rare``; ``end`` at the start of a text."""
    before = np.empty(len(classes), np.int64)
    before[1:] = classes[:-1]
    before[starts] = end
    return before[np.maximum.accumulate(np.where(before != rare, np.arange(len(classes)), 0))]


def score_texts(df: DataFrame, key: str, text: str, learn: Column, clustered: int = 1024, head: int = 1 << 17,
                classes: int = 32, sweeps: int = 2) -> DataFrame:
    """Log10 probability of every text under a class model and a unigram model.

    Both learn from the rows where ``learn`` holds. Tokens are lower-cased (A-Z)
    words between ASCII white space and one end for each text. Returns ``key``,
    ``learned``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (unigrams, half a count added to every word
    and to one unknown word) and ``score`` (classes). Null texts are empty. With
    nothing to learn from, every token is unknown.

    The ``clustered`` most frequent words are put into ``classes`` by exchange
    clustering, for which their pair counts are held in memory. All other training
    words join the class that fits their neighbours best: first the ``head`` most
    frequent ones, in ``sweeps`` passes over the texts, then the rest by a
    table with a row for each word, however many there are.

    The class before a token is that of the last word among the first ``head``; rarer words
    between leave it as it is. A word that training lacks has the probability of a
    single unknown word under unigrams.
    """
    spark = df.sparkSession
    docs = df.select(F.col(f"`{key}`").alias("key"), F.coalesce(learn, F.lit(False)).alias("learned"), F.col(f"`{text}`").cast("string").alias("text"))
    counts = materialize(docs.where("learned").select("text").mapInArrow(count_words, "word long, n long")
                         .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    tokens, distinct, ends = counts.agg(F.sum("n"), F.count("*"), F.sum(F.when(F.col("word") == END, F.col("n")))).first()
    tokens, ends = tokens or 0, ends or 0
    lexicon = frequent(counts, head)
    size = len(lexicon.hashes)
    clustered = min(clustered, size)
    shared = spark.sparkContext.broadcast(lexicon)  # head * 32 bytes at most

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, row = words.Hasher(), TaskContext.get().partitionId() << 33
        for batch in batches:
            for group in words.groups(batch.column(2)):
                data = words.LOWER[group.data]
                starts, ends_, first = words.runs(group, words.NOT_SPACE[data])
                hashes = hasher.ranges(hasher.sums(data), starts, ends_)
                numbers = shared.value.numbers(hashes)
                other = numbers == size + 1
                bounds = np.concatenate([[0], np.cumsum(other)])[first]
                numbers = np.insert(numbers, first[1:], size)
                place = ((first + np.arange(len(first))) * 4).astype(np.int32)
                columns = [pa.array(np.arange(row, row + len(group))), *(batch.column(i).slice(group.first, len(group)) for i in (0, 1)),
                           pa.BinaryArray.from_buffers(pa.binary(), len(group), [None, pa.py_buffer(place), pa.py_buffer(numbers.astype(np.int32))]),
                           pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes[other].view(np.int64)))]
                row += len(group)
                yield pa.RecordBatch.from_arrays(columns, names=["row", "key", "learned", "tokens", "others"])

    encoded = materialize(docs.mapInArrow(encode, f"row long, key {df.schema[key].dataType.simpleString()}, learned boolean, "
                                                  "tokens binary, others array<long>"), "encoded-texts")
    training = encoded.where("learned").select("tokens")

    def tallied(keys_of) -> DataFrame:
        """Sum up the keys that ``keys_of`` makes of all training tokens and the bounds of their texts."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, bounds, numbers in sequences(batch.column(0)):
                    yield tally(keys_of(numbers.astype(np.int64), bounds[:-1]))
        return training.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))

    # Pairs of the clustered words and the end, which take the numbers up to ``clustered``.
    def pair_keys(numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
        own = np.where(numbers < clustered, numbers, np.where(numbers == size, clustered, -1))
        before = np.concatenate([[clustered], own[:-1]])
        before[starts] = clustered
        both = (own >= 0) & (before >= 0)
        return before[both] * (clustered + 1) + own[both]

    found = tallied(pair_keys).toPandas()  # (clustered + 1) ** 2 rows at most
    pairs = np.zeros((clustered + 1) ** 2)
    pairs[found["key"].to_numpy(np.int64)] = found["n"]
    pairs = pairs.reshape(clustered + 1, clustered + 1)
    first = exchange(pairs, classes)
    rare = classes + 1
    member = np.eye(classes + 1)[first]
    table = member.T @ pairs @ member + 0.5
    class_of = np.concatenate([first[:-1], np.full(size - clustered, rare), [classes, rare]])

    # Neighbour classes of the other head words: 0 to ``classes`` before them, then as many after them.
    def context_keys(numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
        own = class_of[numbers]
        free = (numbers >= clustered) & (numbers < size)
        before = np.concatenate([[classes], own[:-1]])
        before[starts] = classes
        after = np.append(own[1:], classes)
        return np.concatenate([numbers[free & (side != rare)] * 256 + side[free & (side != rare)] + shift
                               for side, shift in ((before, 0), (after, 128))])

    to_class = np.log(table / table.sum(1, keepdims=True))[:, :classes]
    from_class = np.log(table / table.sum(1, keepdims=True))[:classes].T
    inside = np.log(table.sum(0))[:classes]

    @F.pandas_udf("int")
    def best_class(contexts: pd.Series) -> pd.Series:
        seen = np.zeros((len(contexts), 256))
        flat = np.concatenate([np.zeros(0, np.int64), *contexts])
        seen[np.repeat(np.arange(len(contexts)), contexts.map(len)), flat & 255] = flat >> 8
        left, right = seen[:, :classes + 1], seen[:, 128:129 + classes]
        fit = left @ to_class + right @ from_class - np.maximum(left.sum(1), right.sum(1))[:, None] * inside
        return pd.Series(fit.argmax(1).astype(np.int32))

    # How often each neighbour class stands on each side: one number for each.
    contexts = F.collect_list(F.shiftleft("n", 8).bitwiseOR(F.col("side"))).alias("contexts")
    for _ in range(sweeps):  # the first one knows only the classes of clustered neighbours
        sides = tallied(context_keys).select(F.shiftright("key", 8).alias("number"), F.col("key").bitwiseAND(255).alias("side"), "n")
        joined = sides.groupBy("number").agg(contexts).select("number", best_class("contexts").alias("class")).toPandas()  # ``head`` rows at most
        class_of[joined["number"].to_numpy(np.int64)] = joined["class"]
    # Words that never stand beside one with a class join the largest.
    class_of[:size][class_of[:size] == rare] = int(np.argmax(inside))

    def tail_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        """The words beyond the head, with the class before and after each and the row that it is in."""
        for batch in batches:
            for low, bounds, numbers in sequences(batch.column(1)):
                own = class_of[numbers]
                at = np.flatnonzero(own == rare)
                part = batch.slice(low, len(bounds) - 1)
                rows = part.column(0).to_numpy()[np.searchsorted(bounds, at, "right") - 1]
                yield part.column(2).flatten().to_numpy(), last_known(own, bounds[:-1], classes, rare)[at], own[np.minimum(at + 1, len(own) - 1)], rows

    def tail_sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word, before, after, _ in tail_words(batches):
            known = after != rare
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([word, word[known]])), pa.array(np.concatenate([before, 128 + after[known]]))],
                                             names=["word", "side"])

    def tail_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word, before, _, rows in tail_words(batches):
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(word), pa.array(before)], names=["row", "word", "before"])

    # None of these words is frequent, so they are shuffled by word once for both steps.
    places = encoded.select("row", "tokens", "others", "learned")
    tail = (places.where("learned").mapInArrow(tail_sides, "word long, side long").repartition("word")
            .groupBy("word", "side").agg(F.count("*").alias("n")).groupBy("word").agg(contexts, F.sum(F.when(F.col("side") < 128, F.col("n"))).alias("n")))
    tail = materialize(tail.withColumn("class", best_class("contexts")), "word-classes")

    def step_keys(numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
        own = class_of[numbers]
        return (last_known(own, starts, classes, rare) * (rare + 1) + own)[own != rare]

    found = tallied(step_keys).toPandas()
    steps = np.zeros((rare, rare + 1))
    steps.flat[found["key"].to_numpy(np.int64)] = found["n"]
    side = F.explode("contexts").alias("context")
    more = (tail.select("class", side).select("class", F.col("context").bitwiseAND(255).alias("before"), F.shiftright("context", 8).alias("n"))
            .where(F.col("before") < 128).groupBy("before", "class").agg(F.sum("n").alias("n")).toPandas())  # one row for each pair of classes
    steps[more["before"].to_numpy(np.int64), more["class"].to_numpy(np.int64)] += more["n"].to_numpy(np.float64)
    steps = steps[:, :rare]
    unknown = min(0.5 / (tokens + 0.5 * (distinct + 1)), 0.5)
    # Few counts lean on the classes' overall shares.
    overall = (steps.sum(0) + 0.5) / (steps.sum() + 0.5 * rare)
    step = np.log10((steps + 5 * overall) / (steps.sum(1, keepdims=True) + 5) * (1 - unknown))
    seen = np.concatenate([lexicon.counts, [ends]]) + 0.5
    within = np.bincount(class_of[:-1], weights=seen, minlength=rare)
    sizes = tail.groupBy("class").agg(F.sum(F.col("n") + 0.5).alias("n")).toPandas()
    within[sizes["class"].to_numpy(np.int64)] += sizes["n"].to_numpy(np.float64)
    emit = np.append(np.log10(seen / within[class_of[:-1]]), 0.0)
    single = np.append(np.log10(seen), 0.0)
    # A class without words is never asked for. Words beyond the head are scored apart.
    shares = step - np.log10(np.maximum(within, 0.5))
    step = np.column_stack([step, np.zeros(rare)])
    model = spark.sparkContext.broadcast((class_of, step, emit, single))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_of, step, emit, single = model.value
        for batch in batches:
            for low, bounds, numbers in sequences(batch.column(3)):
                own = class_of[numbers]
                logs = step[last_known(own, bounds[:-1], classes, rare), own] + emit[numbers]
                part = batch.slice(low, len(bounds) - 1)
                columns = [*(part.column(i) for i in range(3)), pa.array(np.diff(bounds)),
                           *(pa.array(np.add.reduceat(x, bounds[:-1])) for x in (logs, single[numbers]))]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "key", "learned", "n_tokens", "logs", "singles"])

    scored = encoded.select("row", "key", "learned", "tokens").mapInArrow(score, f"row long, key {df.schema[key].dataType.simpleString()}, learned boolean, n_tokens long, logs double, singles double")
    found = places.mapInArrow(tail_places, "row long, word long, before long").join(tail.select("word", "class", "n"), "word", "left")
    weight = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    share = F.get(F.lit([float(x) for x in shares.ravel()]), (F.col("before") * rare + F.col("class")).cast("int"))
    rest = found.groupBy("row").agg(F.count("*").alias("n_others"), F.count("n").alias("n_seen"), F.sum(weight).alias("other_singles"),
                                    F.sum(F.coalesce(weight + share, F.lit(float(np.log10(unknown))))).alias("other_logs"))
    zero = F.lit(0)
    n_others, n_seen, other_singles, other_logs = (F.coalesce(c, zero) for c in ("n_others", "n_seen", "other_singles", "other_logs"))
    return (scored.join(rest, "row", "left").select(
        "key", "learned", "n_tokens", (F.col("n_tokens") - n_others + n_seen - (0 if ends else 1)).alias("n_known"), F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("singles") + other_singles - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (distinct + 1)))).alias("base_score"),
        (F.col("logs") + other_logs).alias("score")))
