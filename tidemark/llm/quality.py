"""Quality rules: statistics of each text, fixed limits, and an isolation forest.

The forest (Liu, Ting and Zhou, 2008) splits random samples of the rule
statistics at random values. Documents that are soon alone in a part are
anomalous. The scores above which a document is rejected come from labelled
documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text as words
from tidemark.llm.tables import hashed_sample, materialize
from tidemark.session import ship_with_tasks

ship_with_tasks(__name__)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_lines"]
# What the forests look at, in the order of the columns of ``features``.
STATISTICS = ["word length", "symbols", "repeated lines", "repeated words", "capitals", "punctuation"]
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
UPPER = np.isin(np.arange(256), np.arange(0x41, 0x5B))
# ASCII punctuation that is not one of the symbols.
MARKS = np.isin(np.arange(256), np.frombuffer(b"!\"'()+,-./:;=?@[\\]^_`{}~", np.uint8))


def repeated(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once with their owner, and which of them again."""
    own = words.mix(keys ^ words.mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    same = own[order[1:]] == own[order[:-1]]
    again, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    shared[order[:-1][same]] = True
    return shared | again, again


def statistics(group: words.Group, hasher: words.Hasher) -> list[np.ndarray]:
    """The ``COUNTS`` of each text of a group."""
    data, texts = group.data, len(group)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[group.offsets])

    def per_owner(flags: np.ndarray, owner: np.ndarray) -> np.ndarray:
        return np.bincount(owner[flags], minlength=texts)

    inside = words.NOT_SPACE[data]
    sums = hasher.sums(data)
    starts, ends, first = words.runs(group, inside)
    doc = np.repeat(np.arange(texts), np.diff(first))
    hashes, whole = words.grams(hasher.ranges(sums, starts, ends), first, 5)
    window = np.flatnonzero(whole)
    found = np.zeros(len(doc) + 4, bool)
    twice = window[repeated(hashes[window], doc[window])[0]]
    for j in range(5):
        found[twice + j] = True
    low, high, line = words.runs(group, data != 0x0A)
    filled = np.concatenate([[0], np.cumsum(inside)])
    filled = filled[high] > filled[low]
    owner = np.repeat(np.arange(texts), np.diff(line))[filled]
    again = repeated(hasher.ranges(sums, low[filled], high[filled]), owner)[1]
    return [np.diff(first), per_text(inside & ((data & 0xC0) != 0x80)), per_text(SYMBOLS[data]), per_owner(again, owner),
            per_owner(found[:len(doc)], doc), per_text(UPPER[data]), per_text(MARKS[data]), np.bincount(owner, minlength=texts)]


def rule_statistics(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and the rule statistics (``COUNTS``) of every row; null texts count as empty.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts
    the words that lie in a window of five words which occurs more than once in
    the text; ``n_dup_lines`` the lines that equal an earlier one.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = words.Hasher()
        for batch in batches:
            for group in words.groups(batch.column(1)):
                found = [pa.array(x.astype(np.int64)) for x in statistics(group, hasher)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(group.first, len(group)), *found], names=["key", *COUNTS])

    schema = f"key {df.schema[key].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS)
    return df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(measure, schema)


def features(counts: pd.DataFrame) -> np.ndarray:
    """The numbers that the forest splits: shares, so that long texts are not odd by length."""
    n = {c: counts[c].to_numpy(np.float64) for c in COUNTS}
    chars, total = np.maximum(n["word_chars"], 1), np.maximum(n["n_words"], 1)
    return np.column_stack([n["word_chars"] / total, n["n_symbols"] / chars, n["n_dup_lines"] / np.maximum(n["n_lines"], 1),
                            n["n_repeat_words"] / total, n["n_upper"] / chars, n["n_marks"] / chars])


def unsuccessful(size: np.ndarray) -> np.ndarray:
    """Mean depth of an unsuccessful search in a binary tree of ``size`` leaves."""
    n = np.maximum(np.asarray(size, np.float64), 2)
    return np.where(np.asarray(size) < 2, 0.0, 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n)


class Forest:
    """Isolation trees in arrays; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    def __init__(self, sample: np.ndarray, trees: int, size: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.size = max(2, min(size, len(sample)))
        self.depth = math.ceil(math.log2(self.size))
        nodes = (2 << self.depth) - 1
        self.feature = np.full((trees, nodes), -1, np.int8)
        self.split = np.zeros((trees, nodes))
        self.length = np.zeros((trees, nodes))
        for tree in range(trees):
            if len(sample):
                self._grow(rng, tree, 0, 0, sample[rng.choice(len(sample), min(self.size, len(sample)), replace=False)])

    def _grow(self, rng, tree: int, node: int, depth: int, rows: np.ndarray) -> None:
        low, high = rows.min(0), rows.max(0)
        open_ = np.flatnonzero(high > low)
        if depth == self.depth or not len(open_):
            self.length[tree, node] = depth + unsuccessful(np.array(len(rows)))
            return
        f = rng.choice(open_)
        at = rng.uniform(low[f], high[f])
        left = rows[:, f] <= at
        self.feature[tree, node], self.split[tree, node] = f, at
        self._grow(rng, tree, 2 * node + 1, depth + 1, rows[left])
        self._grow(rng, tree, 2 * node + 2, depth + 1, rows[~left])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, from 0 to 1; about 0.5 or less for common rows."""
        total = np.zeros(len(rows))
        at = np.arange(len(rows))
        for feature, split, length in zip(self.feature, self.split, self.length, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                f = feature[node]
                node = np.where(f < 0, node, 2 * node + 1 + (rows[at, f] > split[node]))
            total += length[node]
        return 2.0 ** (-total / len(self.feature) / float(unsuccessful(np.array(self.size))))


def limits(bins: pd.DataFrame, loss: float) -> list[float]:
    """The score of each statistic above which a document is rejected.

    ``bins`` counts labelled documents by ``statistic``, ``score`` and ``good``.
    At most the share ``loss`` of the good ones may lie above a limit. Of these
    limits the highest one is taken that still rejects nearly all of the bad
    documents which the lowest one would. A statistic that does not tell bad from
    good gets the limit 1, which rejects nothing.
    """
    found = []
    for number in range(len(STATISTICS)):
        own = bins[bins.statistic == number].groupby(["score", "good"])["count"].sum().unstack(fill_value=0)
        own = own.reindex(columns=[False, True], fill_value=0).sort_index(ascending=False)
        good, bad = (own[x].cumsum() - own[x] for x in (True, False))  # above each score
        allowed = good <= loss * own[True].sum()
        most = bad[allowed].max() if allowed.any() else 0
        if not own[True].sum() or most <= 10 * loss * own[False].sum():
            found.append(1.0)
        else:
            found.append(float(bad[allowed & (bad >= 0.98 * most)].index.max()))
    return found


def learn(df: DataFrame, labels: DataFrame, key: str, text: str, label: str = "quality", trees: int = 50, size: int = 256,
          loss: float = 0.001) -> tuple[DataFrame, list[Forest], list[float]]:
    """The scored statistics of all rows, the forests and the limits; see ``judge`` for the parameters."""
    found = materialize(rule_statistics(df, key, text), "rule-statistics")
    sample = features(hashed_sample(found, trees * size, "key", *COUNTS).select(*COUNTS).toPandas())
    sample = sample[np.lexsort(sample.T)]  # the same forests whatever order the rows come in
    forests = [Forest(sample[:, [i]], trees, size) for i in range(len(STATISTICS))]

    @F.pandas_udf("array<double>")
    def anomalies(counts: pd.DataFrame) -> pd.Series:
        rows = features(counts)
        scores = np.column_stack([f.score(rows[:, [i]]) for i, f in enumerate(forests)])
        return pd.Series(list(np.round(scores, 3)))

    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    scored = materialize(found.withColumn("base_failed", failed).withColumn("anomalies", anomalies(F.struct(*COUNTS))), "anomalies")
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(f"`{key}`").alias("key")).agg((F.min(label) == 1).alias("good"))
    bins = (scored.where(~F.col("base_failed")).join(known, "key").select("good", F.posexplode("anomalies").alias("statistic", "score"))
            .groupBy("statistic", "score", "good").count().toPandas())  # 2002 rows for each statistic at most
    return scored, forests, limits(bins, loss)


def verdict(text: Column, forests: list[Forest], limit: list[float]) -> Column:
    """Whether a text passes the base rules and the limits, computed where the text is."""
    @F.pandas_udf("boolean")
    def passes(texts: pd.Series) -> pd.Series:
        hasher, found = words.Hasher(), [np.zeros(0, bool)]
        for group in words.groups(pa.array(texts, pa.string(), from_pandas=True)):
            counts = pd.DataFrame(dict(zip(COUNTS, statistics(group, hasher), strict=True)))
            rows = features(counts)
            good = (counts["n_words"] >= 10) & (100 * counts["n_repeat_words"] <= 20 * counts["n_words"])
            for i, forest in enumerate(forests):
                if limit[i] < 1:
                    good &= np.round(forest.score(rows[:, [i]]), 3) <= limit[i]
            found.append(good.to_numpy(bool))
        return pd.Series(np.concatenate(found))

    return passes(text.cast("string"))


def keep_good(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``df`` that ``judge`` keeps. Texts are judged again where they are read, so none is shuffled."""
    _, forests, limit = learn(df, labels, key, text, **options)
    return df.where(verdict(F.col(f"`{text}`"), forests, limit))


def judge(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          trees: int = 50, size: int = 256, loss: float = 0.001) -> DataFrame:
    """Rule statistics, ``base_failed``, ``anomalies`` and ``kept`` for every row of ``df``.

    ``base_failed`` marks texts of under 10 words or with over 20 % of their
    words in repeated windows. Each of the ``STATISTICS`` has a forest of its own,
    so that a document which is odd in one of them stands out; ``anomalies``
    lists the scores. The forests learn from a sample of nearly ``trees * size``
    documents, chosen by a hash of their key and statistics. All labelled
    documents that pass the base rules set the limits (see ``limits``), which a
    kept document does not exceed. Without good labels only the base rules
    reject. Null texts count as empty, null keys have no label, and repeated
    rows are judged alike.
    """
    scored, _, limit = learn(df, labels, key, text, label, trees, size, loss)
    above = [F.col("anomalies")[i] > most for i, most in enumerate(limit)]
    return scored.withColumn("kept", ~reduce(or_, above, F.col("base_failed")))
