"""Phrases and their scores against a count of every phrase in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import collocations


def expected(docs, longest, least, most):
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            found = re.findall("[^ \t]+", piece)
            totals[lang] += len(found)
            counts.update((lang, tuple(found[i:i + k])) for k in range(1, longest + 1) for i in range(len(found) - k + 1))
    candidates = {(lang, p): a for (lang, p), a in counts.items() if len(p) > 1 and a >= least}
    inside = {(lang, p[i:j]) for (lang, p), a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) and a >= candidates[lang, p[i:j]]}
    rows = {}
    for (lang, p), a in candidates.items():
        if (lang, p) not in inside:
            cuts = [(1000 * a * totals[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            rows.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), a, counts[lang, p[:k]], counts[lang, p[k:]], totals[lang], score))
    return {(lang, i, r[2].decode(), *r[3:]) for lang, found in rows.items() for i, r in enumerate(sorted(found)[:most], 1)}


@pytest.mark.parametrize("tile_bits", [10, 1])
def test_phrases_equal_a_full_count(spark, monkeypatch, tile_bits):
    # Tiles of 2 by 2 ranks leave most pairs to the sorted counts.
    monkeypatch.setattr(collocations, "TILE_BITS", tile_bits)
    rng = random.Random(3)
    vocabulary = ["New", "york", "of", "the", "é t", "Éa", "a", "b-c", "x"]
    docs = [("".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  \t", ", ", ".\n", "!", "\x0b"]) for _ in range(rng.randrange(60))),
             rng.choice(["en", "en", "fr", None])) for _ in range(150)]
    docs += [(None, "en"), ("", None), (" .,", "de"), ("new york of the x " * 300, "en"), ("once", "de")] + docs[:20]
    df = spark.createDataFrame(docs, "text string, lang string").repartition(5)
    got = collocations.collocations(df, "text", "lang", longest=5, least=12, most=40)
    assert {tuple(r) for r in got.collect()} == expected(docs, 5, 12, 40)
    assert got.count() > 40


def test_tables_without_frequent_phrases_give_no_rows(spark):
    empty = spark.createDataFrame([], "text string, lang string, n long, key long")
    assert collocations.collocations(empty, "text", "lang").isEmpty()
    assert collocations.collocations(spark.createDataFrame([("a b c", "en")], "text string, lang string"), "text", "lang").isEmpty()


def test_bitmap_takes_few_jobs_however_many_partitions(spark):
    changed = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        spark.sparkContext.setJobGroup("bitmap", "bitmap of keys")
        keys = [0, 5, 40_000, collocations.BITMAP_BITS - 1, collocations.BITMAP_BITS + 7, -1]
        found = collocations.bitmap_of(spark.createDataFrame([(k,) for k in keys], "key long"))
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("bitmap")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    places = np.flatnonzero(np.unpackbits(found, bitorder="little")).tolist()
    assert places == sorted({k % collocations.BITMAP_BITS for k in keys})
    assert 0 < len(jobs) < 10
