"""Class-based scores: unigram base against plain Python, and held-out accuracy of the classes."""
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import classes, jobs


def words_of(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def check_base(rows, texts, learned):
    counts = Counter(w for k, t in texts.items() if learned(k) for w in words_of(t))
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for r in rows:
        own = words_of(texts[r[0]])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total), r
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own), rel=1e-9, abs=1e-9)
        assert math.isfinite(r.score) and r.score <= 1e-9


def test_held_out_texts_are_likelier_than_under_unigrams(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = jobs.language_model_scores(spark, folder).collect()
    check_base(rows, texts, lambda k: zlib.crc32(str(k).encode()) % 5 != 1)
    held = [r for r in rows if r.held_out]
    assert 0.1 < len(held) / len(rows) < 0.3
    base, score, tokens = (sum(r[c] for r in held) for c in ("base_score", "score", "n_tokens"))
    assert 10 ** (-score / tokens) < 0.8 * 10 ** (-base / tokens)


@pytest.mark.parametrize("head", [1, 4, 1000])
def test_odd_rows_and_small_heads(spark, head):
    texts = {0: None, 1: "", 2: " \n", 3: "a b A b c", 4: "a b a b", 5: "x y z " * 500, 6: "a b q é É", 7: "a b a b"}
    df = spark.createDataFrame(list(texts.items()), "id long, text string").repartition(3)
    check_base(classes.score_texts(df, "id", "text", F.col("id") != 6, clustered=3, head=head, classes=2).collect(), texts, lambda k: k != 6)
    check_base(classes.score_texts(df, "id", "text", F.lit(False), head=head).collect(), texts, lambda k: False)
    assert classes.score_texts(df.limit(0), "id", "text", F.lit(True), head=head).count() == 0


def test_probabilities_of_the_next_word_add_up_to_one(spark):
    # Texts of one word each, so an end is sure to follow a word with a class. A word without one does not
    # change what comes next: an end is then as likely as at the start.
    learned = [(f"w{i}",) for i in range(60) for _ in range(30)]
    every = [(w, False) for w in sorted({w for w, in learned})] + [("unknown", False), ("", False)]
    df = spark.createDataFrame([(w, True) for w, in learned] + every, "text string, learn boolean").withColumn("id", F.monotonically_increasing_id())
    for clustered, head in ((0, 20), (0, 60), (0, 1), (30, 60)):
        rows = classes.score_texts(df, "id", "text", F.col("learn"), clustered=clustered, head=head, classes=4).where("not learned").collect()
        end = max(10 ** r.score for r in rows if r.n_tokens == 1)
        total = sum(10 ** r.score for r in rows if r.n_tokens == 2)
        assert len(rows) == 62
        assert 0.99 < end + (total if head == 60 else total / end) <= 1 + 1e-9


def test_exchange_separates_two_kinds_of_words():
    rng = np.random.default_rng(4)
    pairs = np.zeros((21, 21))
    for a in range(20):  # words of even and odd number follow each other only within their kind
        for b in range(20):
            pairs[a, b] = rng.integers(5, 20) if (a // 3) % 2 == (b // 3) % 2 else 0
    own = classes.exchange(pairs, 2)
    assert own[-1] == 2 and len({(own[a], (a // 3) % 2) for a in range(20)}) == 2


def test_words_beyond_the_head_have_classes_too(spark):
    # Made up: nouns follow one of the two most frequent words and verbs the other; only these two fit into the head.
    texts = [f"{lead} {lead} {kind}{i % 30}" for i in range(300) for lead, kind in (("the", "noun"), ("to", "verb"))]
    df = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)] + [(-1, "the the noun5", False), (-2, "the the verb5", False)],
                               "id long, text string, learn boolean")
    rows = {r[0]: r.score for r in classes.score_texts(df, "id", "text", F.col("learn"), clustered=2, head=2, classes=2).where("key < 0").collect()}
    assert rows[-1] > rows[-2] + 1
