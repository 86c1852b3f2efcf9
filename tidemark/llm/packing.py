"""Packing tokenized documents into training sequences of near-equal length.

Documents are cut into pieces, and the pieces of a batch are dealt to windows by
Karmarkar-Karp multiway differencing: partial partitions are merged so that the
fullest windows of one meet the emptiest of the other. If the fullest window
still exceeds the capacity, the batch gets one more window.
"""

from __future__ import annotations

import heapq
import os
import sys
from collections.abc import Iterator
from itertools import chain
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm import text as words
from tidemark.session import ship_with_tasks

ship_with_tasks(__name__)

PIECE_FIELDS = {"start": T.LongType(), "length": T.LongType(), "ids": T.BinaryType(), "doc_tokens": T.LongType(),
                "sequence_id": T.LongType(), "offset": T.LongType()}


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Window number of each piece, by multiway differencing into ``windows`` windows."""
    def entry(order: int, sums: np.ndarray, members: list) -> tuple:
        spread = int(sums[0] - (sums[-1] if len(sums) == windows else 0))
        return -spread, order, sums, members

    # A partial partition lists its windows from the fullest on; missing ones are empty.
    heap = [entry(i, np.array([size]), [[i]]) for i, size in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        _, _, sums, members = heapq.heappop(heap)
        _, _, others, theirs = heapq.heappop(heap)
        # The emptiest windows of one side, which are all that must share, meet the
        # emptiest of the other in opposite order; the fullest stay on their own.
        shared = max(0, len(sums) + len(others) - windows)
        own, kept = len(sums) - shared, len(others) - shared
        joined = [a + b for a, b in zip(members[own:], theirs[kept:][::-1], strict=True)]
        sums = np.concatenate([sums[:own], sums[own:] + others[kept:][::-1], others[:kept]])
        members = members[:own] + joined + theirs[:kept]
        ranked = np.argsort(-sums, kind="stable")
        heapq.heappush(heap, entry(order, sums[ranked], [members[i] for i in ranked.tolist()]))
        order += 1
    found = np.zeros(len(sizes), np.int64)
    for window, pieces in enumerate(heap[0][3] if heap else []):
        found[pieces] = window
    return found


def windows_of(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Deal pieces to the fewest windows, from an even fill on, that hold them all."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        found = difference(sizes, windows)
        if np.bincount(found, weights=sizes).max(initial=0) <= capacity:
            return found
        windows += 1


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; by default ``word_bpe_49k.json`` in the folder ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


# The tokenizer always starts a new word between an ASCII letter or digit and one of these marks.
LETTERS = words.ALPHANUMERIC & (np.arange(256) < 128)
MARKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?*$%&#|()\"", np.uint8))


class WordTokens:
    """Token ids of texts, from a cache of the ids of each word.

    Word-end BPE ignores case and never merges across white space or between
    letters and marks, so a text's ids are those of its words in a row. Words are
    known by their 64-bit hashes. The cache starts anew at ``limit`` words.
    """

    def __init__(self, tokenizer: str, end: int, limit: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer, self.limit, self.end = Tokenizer.from_str(tokenizer), limit, end
        self.hasher = words.Hasher()
        self._clear()

    def _clear(self) -> None:
        """Only the end of a text is known, as word 0."""
        self.index: dict[int, int] = {}
        self.starts, self.ids = np.array([0, 1]), np.array([self.end], np.uint32)

    def __call__(self, group: words.Group) -> tuple[np.ndarray, np.ndarray]:
        """All ids, with the end id after each text, and the bounds of the texts in them."""
        if len(self.index) > self.limit:
            self._clear()
        data, breaks = group.data, None
        if b"<|" not in data.tobytes():  # special tokens are matched in the text as it is
            data = words.LOWER[data]
            breaks = np.zeros(len(data), bool)
            breaks[1:] = MARKS[data[1:]] & LETTERS[data[:-1]]
        starts, ends, first = words.runs(group, words.NOT_SPACE[data], breaks)
        hashes, one, which = np.unique(self.hasher.ranges(self.hasher.sums(data), starts, ends), return_index=True, return_inverse=True)
        known = [self.index.get(h, 0) for h in hashes.tolist()]
        if new := [i for i, at in enumerate(known) if not at]:
            texts = [data[a:b].tobytes().decode() for a, b in zip(starts[one[new]].tolist(), ends[one[new]].tolist(), strict=True)]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            for at, i in enumerate(new, len(self.starts) - 1):
                known[i] = self.index[int(hashes[i])] = at
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))])
        at = np.insert(np.array(known, np.int64)[which], first[1:], 0)
        begins, sizes = self.starts[at], self.starts[at + 1] - self.starts[at]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(begins - bounds[:-1], sizes) + np.arange(bounds[-1])]
        return ids, bounds[first + np.arange(len(first))]


def worker_tokens(tokenizer: str, end: int) -> WordTokens:
    """The word cache of this Python worker, which later tasks of the same worker go on with.

    Functions sent with a task are new in each task, so the cache is kept as a module.
    """
    kept = sys.modules.setdefault("tidemark_word_tokens", ModuleType("tidemark_word_tokens"))
    if getattr(kept, "made_for", None) != (tokenizer, end):
        kept.tokens, kept.made_for = WordTokens(tokenizer, end), (tokenizer, end)
    return kept.tokens


def pack_documents(df: DataFrame, key: str, text: str, tokenizer_json: str, end: int, capacity: int = 4096,
                   piece: int = 512, batch_windows: int = 128) -> DataFrame:
    """Tokenize ``df`` and pack it into sequences of at most ``capacity`` tokens.

    Returns one row per piece of a document: its key, ``start`` (ids of the
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit
    numbers), ``doc_tokens``, and its ``sequence_id`` and ``offset`` there. Every
    document ends with the id ``end``; null and empty texts consist of it alone.
    Keys may be null or repeated: each row is a document of its own.

    Batches of about ``batch_windows`` windows are packed where the text is
    read, so neither texts nor ids are shuffled and a task holds two batches at
    most. A batch wastes less than about one window. Documents are cut every
    ``piece`` ids; smaller pieces balance better.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)
    kind = df.schema[key].dataType
    schema = T.StructType([T.StructField("key", kind), *(T.StructField(n, t) for n, t in PIECE_FIELDS.items())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = worker_tokens(shared.value, end)
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []
        held, full = 0, batch_windows * capacity

        def flush(pieces: list[tuple]) -> pa.RecordBatch:
            nonlocal sequence
            sizes = np.array([len(p[2]) for p in pieces])
            window = windows_of(sizes, capacity)
            order = np.argsort(window, kind="stable")
            ordered, before = window[order], np.cumsum(sizes[order]) - sizes[order]
            first = before[np.searchsorted(ordered, ordered)]
            columns = [pa.array([pieces[i][0] for i in order], kinds[0]), pa.array([pieces[i][1] for i in order], pa.int64()),
                       pa.array(sizes[order]), pa.array([pieces[i][2].tobytes() for i in order], kinds[1]),
                       pa.array([pieces[i][3] for i in order], pa.int64()), pa.array(ordered + sequence), pa.array(before - first)]
            sequence += int(window.max()) + 1
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        kinds = None
        for batch in batches:
            kinds = kinds or (batch.schema.field(0).type, pa.binary())
            for group in words.groups(batch.column(1)):
                ids, bounds = tokens(group)
                for name, a, b in zip(batch.column(0).slice(group.first, len(group)).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    waiting += [(name, at - a, ids[at:min(at + piece, b)], b - a) for at in range(a, b, piece)]
                held += len(ids)
                while held >= 2 * full:
                    count = int(np.searchsorted(np.cumsum([len(p[2]) for p in waiting]), full)) + 1
                    held -= sum(len(p[2]) for p in waiting[:count])
                    yield flush(waiting[:count])
                    waiting = waiting[count:]
        if waiting:
            yield flush(waiting)

    return df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(pack, schema)
