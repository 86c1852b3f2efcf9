"""Groups of similar documents against a comparison of all pairs."""

import random
import re

import pytest

from tidemark.llm import jaccard


def expected(docs, shingle, percent):
    sets = []
    for _, text in docs:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i:i + shingle]) for i in range(max(1, len(found) - shingle + 1))} if found else set())
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and b:
                root[find(i)] = find(j)
    lowest = {}
    for i, (key, _) in enumerate(docs):
        lowest[find(i)] = min(lowest.get(find(i), key), key)
    return sorted((key, len(sets[i]), lowest[find(i)]) for i, (key, _) in enumerate(docs))


@pytest.mark.parametrize("shingle,percent,block", [(3, 90, 4096), (2, 70, 5)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, shingle, percent, block):
    monkeypatch.setattr(jaccard, "LIST_BLOCK", block)
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for size in (6, 15, 40, 60, 60, 300):
        base = [rng.choice(words) for _ in range(size)]
        for _ in range(40):  # near copies, many of them close to the threshold
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    common = " ".join(rng.choice(words) for _ in range(30))
    texts += [f"{common} {' '.join(rng.choice(words) for _ in range(rng.randrange(9)))}" for _ in range(40)]
    texts += ["One", "one", "one two", "ONE two", "two one", "", None, " \t", "É a b", "é a b", *texts[:5]]
    docs = list(zip(rng.sample(range(-100, 10_000), len(texts)), texts, strict=True))
    got = jaccard.similar_documents(spark.createDataFrame(docs, "id long, text string").repartition(3), "id", "text", shingle, percent)
    assert sorted(map(tuple, got.collect())) == expected(docs, shingle, percent)


def test_empty_table_and_clashing_names(spark):
    empty = spark.createDataFrame([], "key long, text string, set long, n long")
    assert jaccard.similar_documents(empty, "key", "text").isEmpty()
