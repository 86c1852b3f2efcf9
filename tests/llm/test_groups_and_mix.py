"""Near-duplicate groups, components, source mixing and the pipeline against plain Python on small rows.

The damaged, repeated and secret-bearing texts below are made up for these tests.
"""
import os
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import jobs, mixing, simhash
from tidemark.llm.components import connected, joined
from tidemark.llm.tables import hashed_sample, materialize


def fingerprint_model(text, shingle=3):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not tokens:
        return 0
    pieces = [" ".join(tokens[i:i + shingle]) for i in range(max(1, len(tokens) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in pieces]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots_model(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def components_model(prints, distance=3):
    keys = sorted(prints)
    pairs = [(a, b) for i, a in enumerate(keys) for b in keys[i + 1:] if (prints[a] ^ prints[b]).bit_count() <= distance]
    return roots_model(pairs, keys)


def test_near_duplicates_match_all_pairs(spark, tiny):
    base = "some words of a text that several documents share with small changes here and there "
    texts = [r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()]
    texts += [None, "", " \n", "one", "ONE", "one two", base * 9, base * 9 + "end", base * 9 + "other end", (base * 9).upper(), "é " * 400]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = {i: fingerprint_model(t) for i, t in enumerate(texts)}
    groups = components_model(want)
    rows = simhash.near_duplicates(df, "doc_id", "text").collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.fingerprint % (1 << 64), r.component) == (want[r.key], groups[r.key]), r
    kept = {r.doc_id for r in simhash.one_of_each(df, "doc_id", "text").collect()}
    assert kept == set(groups.values())


def test_any_allocation_of_thresholds_finds_every_pair(spark):
    rng = np.random.default_rng(2)
    start = rng.integers(0, 1 << 63, 150, dtype=np.uint64)
    prints = {int(x) for x in start}
    for x in list(prints):
        for flips in (1, 2, 3, 4):
            prints.add(x ^ sum(1 << int(b) for b in rng.choice(64, flips, replace=False)))
    df = spark.createDataFrame([(x - (1 << 64) if x >> 63 else x,) for x in prints], "fingerprint long")
    for distance in (0, 1, 3, 5):
        got = {frozenset((r.a % (1 << 64), r.b % (1 << 64))) for r in simhash.near_pairs(df, distance).collect()}
        every = sorted(prints)
        assert got == {frozenset((a, b)) for i, a in enumerate(every) for b in every[i + 1:] if (a ^ b).bit_count() <= distance}
    for count in (10, 10**6, 10**10):
        chosen = simhash.allocate(start, count, 3)
        assert sum(t + 1 for _, t in chosen) == 4 and len({b for own, _ in chosen for b in own}) == sum(len(own) for own, _ in chosen)


def test_one_row_stays_of_repeated_and_missing_keys(spark):
    alpha, beta, gamma = ("alpha beta gamma delta " * 5, "quite another text about other things " * 4, "a third one, unlike both of them, is here " * 3)
    rows = [(1, alpha), (2, beta), (2, alpha), (2, beta), (None, gamma), (None, gamma), (None, alpha)]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    assert sorted((r.text, r.doc_id) for r in kept if r.doc_id) == [(alpha, 1), (beta, 2)]
    assert [r.text for r in kept if r.doc_id is None] == [gamma]
    assert simhash.one_of_each(spark.createDataFrame([], "doc_id long, text string"), "doc_id", "text").count() == 0


def test_components_of_chains_and_stars(spark):
    rng = np.random.default_rng(8)
    pairs = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(int(a), int(b)) for a, b in rng.integers(200, 300, (70, 2))] + [(5, 5)]
    nodes = {n for a, b in pairs for n in (a, b) if a != b}
    found = connected(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert len(found) == len(nodes) and {r.node: r.root for r in found} == {n: r for n, r in roots_model(pairs, sorted(nodes | {5})).items() if n in nodes}


def test_groups_joined_by_further_links(spark):
    rng = np.random.default_rng(9)
    first, more = ([(int(a), int(b)) for a, b in rng.integers(0, 200, (n, 2)) if a != b] for n in (70, 40))
    groups = connected(spark.createDataFrame(first, "a long, b long"))
    found = joined(groups, spark.createDataFrame(more, "a long, b long")).collect()
    nodes = sorted({n for pair in first + more for n in pair})
    assert len(found) == len(nodes) and {r.node: r.root for r in found} == roots_model(first + more, nodes)


def test_raked_weights_match_the_target_shares(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").withColumn("topic", mixing.topic_of(F.col("text")))
    docs = docs.withColumn("lang", F.when(F.col("lang") != "es", F.col("lang"))).withColumn("mix_weight", F.lit("old"))
    powers = {"source": 0.5, "lang": 0.0, "topic": 1.0}
    rows = mixing.mix_sources(docs, "doc_id", "text", powers, share=0.6).collect()
    assert len(rows) == docs.count()
    total = sum(r.mix_tokens for r in rows)
    for column, power in powers.items():
        before, after = defaultdict(float), defaultdict(float)
        for r in rows:
            assert r.mix_tokens == len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
            before[r[column]] += r.mix_tokens
            after[r[column]] += r.mix_tokens * r.mix_weight
        scale = sum(v ** power for v in before.values())
        assert all(abs(after[c] / total - v ** power / scale) < 2e-3 for c, v in before.items()), column
    assert sum(r.mix_tokens * r.mix_probability for r in rows) == pytest.approx(0.6 * total, rel=1e-6)
    free = [r.mix_probability / r.mix_weight for r in rows if r.mix_probability < 1]
    assert max(free) == pytest.approx(min(free)) and 0.4 < sum(r.mix_tokens for r in rows if r.mix_drawn) / total < 0.8


def test_drawn_tokens_have_the_target_shares(spark):
    # One source and one language outweigh the others by far.
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("some made up words").alias("text"),
                                      F.when(F.col("id") % 50 == 0, "rare").when(F.col("id") % 5 == 1, "usual").otherwise("hot").alias("source"),
                                      F.when(F.col("id") % 7 == 0, "es").otherwise("en").alias("lang"))
    powers = {"source": 0.3, "lang": 0.5}
    drawn = mixing.mix_sources(docs, "doc_id", "text", powers)
    for column, power in powers.items():
        rows = drawn.groupBy(column).agg(F.sum("mix_tokens").alias("now"), F.sum(F.col("mix_tokens") * F.col("mix_draws")).alias("drawn")).collect()
        scale, total = sum(r.now ** power for r in rows), sum(r.drawn for r in rows)
        assert all(abs(r.drawn / total - r.now ** power / scale) < 0.01 for r in rows), rows
        assert total == pytest.approx(0.8 * sum(r.now for r in rows), rel=0.02)


def test_given_shares_are_met_or_the_gap_is_told(spark, recwarn):
    rows = [(i, "one two three", "web" if i % 4 else None, "es" if i % 3 == 0 else "en") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    wanted = {"source": {"web": 0.3, None: 0.7}, "lang": {"es": 3, "en": 1}}
    mixed = mixing.mix_sources(docs, "doc_id", "text", wanted).withColumn("now", F.col("mix_tokens") * F.col("mix_weight") / 1800)
    assert not [w for w in recwarn if "target shares" in str(w.message)]
    for column, value, share in (("source", "web", 0.3), ("source", None, 0.7), ("lang", "es", 0.75), ("lang", "en", 0.25)):
        assert mixed.where(F.col(column).eqNullSafe(F.lit(value))).agg(F.sum("now")).first()[0] == pytest.approx(share, abs=2e-4)
    # All Spanish texts are from one source, so they cannot be more than it.
    tied = docs.withColumn("source", F.when(F.col("lang") == "es", "a").otherwise("b"))
    with pytest.warns(UserWarning, match="missed by 0.[1-9]"):
        mixing.mix_sources(tied, "doc_id", "text", {"source": {"a": 0.2, "b": 0.8}, "lang": {"es": 0.7, "en": 0.3}})


def test_pipeline_draws_tokens_in_the_target_shares(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    tokens = F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))
    before, after = ({r.lang: r.n for r in df.groupBy("lang").agg(tokens.alias("n")).collect()} for df in (docs, corpus_pipeline.mix(spark, docs, "")))
    scale = sum(n ** jobs.MIX["lang"] for n in before.values())
    assert all(abs(after[c] / sum(after.values()) - n ** jobs.MIX["lang"] / scale) < 0.05 for c, n in before.items()), (before, after)


def test_samples_are_bounded_whatever_the_number_of_tasks(spark):
    rows = spark.range(0, 100_000, 1, 1000).withColumn("wide", F.repeat(F.lit("x"), 1000))
    assert 2000 < hashed_sample(rows, 2500, "id").count() <= 2500
    assert hashed_sample(rows.where("id < 50"), 50, "id").count() == 50
    assert hashed_sample(rows.select(F.lit(1).alias("same")), 100, "same").count() <= 100


def test_mixing_takes_odd_tables(spark):
    schema = "doc_id long, text string, source string"
    rows = [(None, None, None), (1, "", None), (1, "a b", "x"), (1, "a b", "x")]
    assert mixing.mix_sources(spark.createDataFrame(rows, schema), "doc_id", "text", {"source": 0.5}).count() == 4
    assert mixing.mix_sources(spark.createDataFrame([], schema), "doc_id", "text", {"source": 0.5}).count() == 0


def test_pipeline_stages_on_odd_documents(spark, odd, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    secret = "plain words before it then password=abcdefghijklmnop and some more words that follow after it in this text"
    extra = [(None, None, None, None, None), (None, secret, "en", "src1", 5), (-1, "", "en", None, 0), (-1, secret + " again", "en", "src1", 7)]
    docs = docs.unionByName(spark.createDataFrame(extra, docs.schema)).withColumn("blob", F.lit(1)).withColumn("path", F.lit("p"))
    for table, folder in ((docs, tiny), (docs.limit(0), tiny), (spark.read.parquet(f"{odd}/documents.parquet"), odd)):
        now, before = table, table.count()
        for name, stage in corpus_pipeline.STAGES:
            now = materialize(stage(spark, now, folder), "stage")
            if name != "pack":
                assert now.columns == table.columns and (now.count() <= before or name == "mix")  # mixing may draw a row repeatedly
                before = now.count()
            if name == "secrets":
                assert now.where("text like '%password=abc%'").count() == 0
        assert (now.count() > 0) == (before > 0)


def test_pipeline_runs_on_a_folder(spark, tiny):
    assert os.path.isdir(tiny) and corpus_pipeline.run(spark, tiny).agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 4096
