"""Exact vector search against brute force."""
import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import jobs, topk


def model(vectors, asks, k):
    found = set()
    for q in filter(asks, vectors):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=False)), i) for i, v in vectors.items() if i != q)
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


def test_matches_equal_brute_force(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet")
    vectors = {r[0]: [math.floor(64 * float(x)) for x in r[1]] for r in table.collect()}
    rows = jobs.nearest_vectors(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == 20 * len([q for q in vectors if q % 20 == 0])
    assert {tuple(r) for r in rows} == model(vectors, lambda q: q % 20 == 0, 20)


def test_odd_vectors_ties_and_many_equal_ones(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [1.0, -0.5, 0.25]) for i in range(300)] + [(i, rng.normal(size=3).tolist()) for i in range(300, 500)]
    vectors = {i: [math.floor(64 * x) for x in v] for i, v in rows} | {500: [64], 501: [], 502: [0, 0, 0], 503: [64 * 10**6] * 3}
    rows += [(500, [1.0]), (501, []), (502, [0.0] * 3), (503, [1e6] * 3), (504, None), (505, [1.0, None, 2.0]), (506, [float("nan"), 1.0, 1.0]), (507, [float("-inf")] * 3), (None, [1.0] * 3)]
    df = spark.createDataFrame(rows, "id long, v array<double>")
    for options in ({"page": 4, "tree_size": 50, "least_trees": 1, "block": 7}, {}):
        got = topk.top_matches(df, "id", "v", F.col("id") % 25 == 0, k=5, **options).collect()
        assert len(got) == len(set(got)) and {tuple(r) for r in got} == model(vectors, lambda q: q % 25 == 0, 5)
    few = topk.top_matches(df.where("id in (300, 301, 504)"), "id", "v", F.lit(True), k=5).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in few) == [(300, 1, 301), (301, 1, 300)]
    assert topk.top_matches(df.limit(0), "id", "v", F.lit(True)).count() == 0


def test_repeated_ids_keep_all_matches(spark):
    rng = np.random.default_rng(6)
    rows = [(i % 40 if i < 80 else 7, rng.integers(-9, 9, 3).astype(float).tolist()) for i in range(120)]  # a third of the rows have id 7
    df = spark.createDataFrame(rows, "id long, v array<double>")
    want = Counter()
    for at, (q, own) in enumerate(rows):
        if q in (7, 8):
            scores = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), i) for other, (i, v) in enumerate(rows) if other != at)
            want.update((q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1))
    for options in ({"page": 4, "tree_size": 20, "least_trees": 1, "block": 7}, {}):
        got = topk.top_matches(df, "id", "v", F.col("id").isin(7, 8), k=5, scale=1.0, **options).collect()
        assert Counter(map(tuple, got)) == want


def test_bounds_spare_comparisons_in_clustered_data():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 8)) * 1000
    vectors = np.floor(np.repeat(centres, 50, axis=0) + rng.normal(size=(1000, 8)) * 5).astype(np.int64)
    pages = topk.build_pages(0, np.arange(1000), vectors, 16)
    seen = []

    class Watched(dict):
        def __getitem__(self, name):
            seen.append(name)
            return super().__getitem__(name)

    topk.search([Watched(p) for p in pages], np.arange(5), vectors[:5], 3)
    assert seen.count("vectors") < len(pages) / 2
