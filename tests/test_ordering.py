"""Segmented scans and exact percentiles against brute force, with hot keys forced."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.ordering import (
    exact_percentiles, previous_in_order, rank_fraction, rank_half, rank_last, running_max_before,
)

ROWS = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]),
                          st.integers(0, 40), st.integers(-5, 30)), min_size=0, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    data = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "k string, t long, i long, v long").withColumn(
        "seg", F.floor(F.col("t") / 7).cast("long"))


@SETTINGS
@given(rows=ROWS)
def test_running_max_before(spark, rows):
    got = {r.i: r.m for r in running_max_before(_frame(spark, rows), ["k"], ["t", "i"], "v", "seg",
                                                "m").collect()}
    for i, (k, t, v) in enumerate(rows):
        earlier = [v2 for j, (k2, t2, v2) in enumerate(rows) if k2 == k and (t2, j) < (t, i)]
        assert got[i] == (max(earlier) if earlier else None)


@SETTINGS
@given(rows=ROWS)
def test_previous_in_order(spark, rows):
    got = {r.i: r.prev_v for r in previous_in_order(_frame(spark, rows), ["k"], ["t", "i"], ["v"],
                                                    "seg").collect()}
    for i, (k, t, v) in enumerate(rows):
        earlier = sorted(((t2, j), v2) for j, (k2, t2, v2) in enumerate(rows) if k2 == k and (t2, j) < (t, i))
        assert got[i] == (earlier[-1][1] if earlier else None)


RANKS = {"p50": rank_half, "p90": rank_fraction(90), "p99": rank_fraction(99), "p100": rank_last}


@SETTINGS
@given(rows=ROWS)
def test_exact_percentiles(spark, rows):
    df = _frame(spark, rows).withColumn("k", F.when(F.col("k") == "b", F.lit(None)).otherwise(F.col("k")))
    got = {r.k: (r.n, r.p50, r.p90, r.p99, r.p100)
           for r in exact_percentiles(df, ["k"], "v", RANKS, bucket_width=4).collect()}
    groups = {}
    for k, _, v in rows:
        groups.setdefault(None if k == "b" else k, []).append(v)
    expected = {}
    for k, vs in groups.items():
        vs.sort()
        n = len(vs)
        expected[k] = (n, vs[n // 2], vs[n * 90 // 100], vs[n * 99 // 100], vs[n - 1])
    assert got == expected


def test_percentile_positions_of_1_to_100(spark):
    df = spark.range(1, 101).select(F.lit("g").alias("g"), F.col("id").alias("v"))
    r = exact_percentiles(df, ["g"], "v", RANKS).first()
    assert (r.n, r.p50, r.p90, r.p99, r.p100) == (100, 51, 91, 100, 100)
