"""Exact search for the vectors of largest inner product, with M-trees.

An M-tree (Ciaccia, Patella and Zezula, 1997) keeps vectors in pages around a
routing vector. A page stores its covering radius and every member's distance
to the routing vector, so the triangle inequality excludes pages and members
without comparing them. One more coordinate makes all vectors equally long; then
the largest inner product is the smallest distance.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import materialize
from tidemark.session import ship_with_tasks

ship_with_tasks(__name__)

PAGES = "tree int, longest double, routing binary, radius double, rows binary, ids binary, vectors binary, distances binary"


def matrix(table: pa.Table, width: int) -> np.ndarray:
    """The rows of an integer list column; shorter ones are filled with zeros."""
    column = table["vector"].combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    found = np.zeros((len(column), width), np.int64)
    found[np.repeat(np.arange(len(column)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return found


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    real = vectors.astype(np.float64)
    return np.column_stack([real, np.sqrt(np.maximum(longest - (real * real).sum(1), 0))])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0))


def build_pages(tree: int, rows: np.ndarray, vectors: np.ndarray, page: int, ids: np.ndarray | None = None) -> list[dict]:
    """Deal vectors to the nearest of some of them; a page holds at most ``2 * page``.

    ``rows`` are unique numbers, which also serve as ids if there are no others.
    """
    ids = rows if ids is None else ids
    longest = float((vectors.astype(np.float64) ** 2).sum(1).max())
    points = lengthened(vectors, longest)
    chosen = points[np.random.default_rng(tree).choice(len(points), -(-len(points) // page), replace=False)]
    apart = distances(points, chosen)
    nearest = apart.argmin(1)
    found = []
    for number, routing in enumerate(chosen):
        members = np.flatnonzero(nearest == number)
        members = members[np.argsort(apart[members, number])]
        for own in (members[i:i + 2 * page] for i in range(0, len(members), 2 * page)):
            near = apart[own, number]
            found.append({"tree": tree, "longest": longest, "routing": routing.tobytes(), "radius": float(near.max()), "rows": rows[own].tobytes(),
                          "ids": ids[own].tobytes(), "vectors": vectors[own].tobytes(), "distances": near.tobytes()})
    return found


def search(pages: list[dict], query_rows: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query index, row, vector id and score of the ``k`` best matches of each query in one tree.

    Each query visits pages in the order of the best score that they can hold,
    until that falls below its ``k``-th best so far. Ties go to smaller ids. Only the
    query's own row is left out.
    """
    width = queries.shape[1]
    longest = pages[0]["longest"]
    own = (queries.astype(np.float64) ** 2).sum(1)
    slack = 1e-9 * (own + longest) + 1e-6  # for rounding of the distances
    exact = float(own.max(initial=0)) * longest < 2.0 ** 104  # then sums of products fit a double
    routing = np.stack([np.frombuffer(p["routing"]) for p in pages])
    apart = distances(np.column_stack([queries, np.zeros(len(queries))]).astype(np.float64), routing)

    def best_score(nearest: np.ndarray, rows=slice(None)) -> np.ndarray:
        return ((own[rows] + longest + 2 * slack[rows])[:, None] - np.maximum(nearest, 0) ** 2) / 2

    bounds = best_score(apart - np.array([p["radius"] for p in pages]))
    order = np.argsort(-bounds, axis=1)
    top = np.full((len(queries), k), -np.inf)
    kept: list[tuple] = []
    for rank in range(len(pages)):
        page = order[:, rank]
        active = np.flatnonzero(bounds[np.arange(len(queries)), page] >= top[:, 0])
        if not len(active):
            break
        for number in np.unique(page[active]).tolist():
            rows = active[page[active] == number]
            members, ids = (np.frombuffer(pages[number][c], np.int64) for c in ("rows", "ids"))
            near = np.frombuffer(pages[number]["distances"])
            possible = best_score(np.abs(apart[rows, number][:, None] - near), rows) >= top[rows, :1]
            columns = np.flatnonzero(possible.any(0))
            vectors = np.frombuffer(pages[number]["vectors"], np.int64).reshape(-1, width)[columns]
            left = queries[rows]
            scores = left.astype(np.float64) @ vectors.T.astype(np.float64) if exact else left @ vectors.T
            fits = (scores >= top[rows, :1]) & (members[columns] != query_rows[rows][:, None])
            row, column = np.nonzero(fits)
            kept.append((rows[row], members[columns][column], ids[columns][column], scores[row, column].astype(np.int64)))
            top[rows] = np.sort(np.concatenate([top[rows], np.where(fits, scores, -np.inf)], axis=1), axis=1)[:, -k:]
    query, found, vec, score = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*kept, strict=True) if kept else ([], [], [], [])))
    ranked = np.lexsort((found, vec, -score, query))
    query = query[ranked]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[first], found[ranked][first], vec[ranked][first], score[ranked][first]


def top_matches(df: DataFrame, key: str, vector: str, queries: Column, k: int = 20, scale: float = 64.0, page: int = 64,
                tree_size: int = 8192, least_trees: int = 24, block: int = 4096) -> DataFrame:
    """The ``k`` rows of largest integer inner product for each row where ``queries`` holds.

    Components are multiplied by ``scale`` and rounded down first. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to smaller
    ids. Only a query's own row is no candidate for it. Ids may be repeated: every
    row is a candidate, and every asking row gets ``k`` matches of its own. Vectors
    that are null or hold a null, infinite or undefined component, and null keys,
    take no part; missing components of shorter vectors count as zero.

    Rows are numbered and dealt to trees by a hash of their number, so many equal
    vectors or ids are spread too. Every block of queries meets every tree in a task of its own,
    which holds ``tree_size`` and ``block`` vectors at most (about; there are at
    least ``least_trees`` trees, to keep a cluster busy).
    """
    real = F.transform(F.col(f"`{vector}`"), lambda x: x.cast("double"))
    odd = F.exists(real, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = df.select(F.col(f"`{key}`").alias("id"), real.alias("real"), F.coalesce(queries, F.lit(False)).alias("asks"), odd.alias("odd"))
    rows = rows.where(F.col("id").isNotNull() & ~F.col("odd")).select("id", "asks", F.transform("real", lambda x: F.floor(x * scale)).alias("vector"))
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    total, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    trees, blocks = max(least_trees, math.ceil(total / tree_size)), max(1, math.ceil(asking / block))

    def build(table: pa.Table) -> pa.Table:
        found = build_pages(table["tree"][0].as_py(), table["row"].to_numpy(), matrix(table, width), page, table["id"].to_numpy().astype(np.int64))
        return pa.Table.from_pylist(found, pa.schema([("tree", pa.int32()), ("longest", pa.float64()), ("routing", pa.binary()), ("radius", pa.float64()),
                                                      ("rows", pa.binary()), ("ids", pa.binary()), ("vectors", pa.binary()), ("distances", pa.binary())]))

    def pack(table: pa.Table) -> pa.Table:
        return pa.table({"block": table["block"][:1], "rows": [table["row"].to_numpy().tobytes()],
                         "ids": [table["id"].to_numpy().astype(np.int64).tobytes()], "queries": [matrix(table, width).tobytes()]})

    def match(pages: pa.Table, asked: pa.Table) -> pa.Table:
        found = ([], [], [], [], [])
        if len(pages):
            for one in asked.to_pylist():
                numbers, ids = (np.frombuffer(one[c], np.int64) for c in ("rows", "ids"))
                query, *others = search(pages.to_pylist(), numbers, np.frombuffer(one["queries"], np.int64).reshape(-1, width), k)
                found = (numbers[query], ids[query], *others)
        return pa.table([pa.array(x, pa.int64()) for x in found], names=["query", "query_id", "row", "vec_id", "score"])

    def part(number: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(number)).cast("int")

    stored = materialize(rows.withColumn("tree", part(trees, 1)).groupBy("tree").applyInArrow(build, PAGES), "metric-pages")
    asked = materialize(rows.where("asks").withColumn("block", part(blocks, 2)).groupBy("block").applyInArrow(pack, "block int, rows binary, ids binary, queries binary"), "query-blocks")
    left = stored.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("tree", "block")
    right = asked.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))).groupBy("tree", "block")
    matches = left.cogroup(right).applyInArrow(match, "query long, query_id long, row long, vec_id long, score long")
    # At most k rows of each query come from each tree.
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("low"), "vec_id", "row"))), 1, k)
    return (matches.groupBy("query", "query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "match"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "match.vec_id", (-F.col("match.low")).alias("score")))
