"""Removal of repeated passages against brute force over all windows."""
from collections import Counter

import numpy as np

from tidemark.llm import repeats


def model(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    for t in data:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        spans = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
        yield len(t), int(gone.sum()), spans, bytes(np.frombuffer(t, np.uint8)[~gone])


def check(spark, texts, length, sample):
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "id long, text string, blob int").repartition(3)
    rows = repeats.drop_repeats(df, "id", "text", length, sample).collect()
    want = list(model(texts, length))
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.key], (r.key, r[1:4], want[r.key][:3])


def test_repeats_equal_brute_force(spark, tiny):
    rng = np.random.default_rng(6)

    def noise(size):
        return "".join(rng.choice(list("abcdé "), size))

    shared, long = noise(60), noise(300)
    texts = [None, "", "short", shared, noise(50) + shared + noise(40), shared[:45] + noise(70), noise(30) + shared[10:], long, long, long[:150] + "X" + long[150:],
             noise(20) + long[40:200] + noise(20) + long[100:260], "a" * 500, "ab" * 100, noise(90) * 3, *(noise(200) for _ in range(20)),
             *(noise(int(rng.integers(0, 60))) + shared + noise(int(rng.integers(0, 60))) for _ in range(30))]
    for length, sample in ((40, 10), (41, 41), (33, 1)):
        check(spark, texts, length, sample)
    check(spark, [r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()], 400, 100)
    check(spark, [None, ""], 400, 100)
    assert repeats.drop_repeats(spark.createDataFrame([], "id long, text string"), "id", "text").count() == 0
