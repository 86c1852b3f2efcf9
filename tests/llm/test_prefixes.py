"""The prefix tree against a plain tree built one conversation at a time."""

import hashlib
import random

import pytest

from tidemark.llm import prefixes


def expected(turns, others=()):
    convs = {c: [] for c in others}
    for conv, turn, role, text in turns:
        convs.setdefault(conv, []).append((turn is not None, turn, role or "", text or ""))
    paths = {c: tuple(x[2:] for x in sorted(rows, key=lambda x: (x[0], x[1] or 0))) for c, rows in convs.items()}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], set()).add(c)
    found = set()
    for node, own in members.items():
        inside = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in inside if n)
        ids = ",".join(str(c) for c in sorted(c for c in own if paths[c] == node))
        found.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), sum(n[:-1] == node for n in members if n),
                   sum(n not in parents for n in inside), saved, hashlib.sha256(ids.encode()).hexdigest()))
    return found


def test_shared_and_long_conversations(spark, monkeypatch):
    # Small blocks and stretches, so that chains, conversations and children are cut in many places.
    monkeypatch.setattr(prefixes, "BLOCK", 7)
    monkeypatch.setattr(prefixes, "STRETCH", 3)
    rng = random.Random(2)
    turns = []
    for conv in rng.sample(range(-50, 5000), 120):  # made-up turns
        length = rng.choice([1, 2, 4, 9, 30])
        turns += [(conv, None if t == 0 and conv % 7 == 0 else 2 * t, rng.choice(["user", "user", None]) if t % 2 else "user",
                   rng.choice(["hi there", "go on", "a  b\tc", None]) if t < 6 else f"same {t}") for t in range(length)]
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv long, turn long, role string, text string, depth string").repartition(4)
    others = spark.createDataFrame([(7000,), (turns[0][0],), (-900,)], "conv long")
    got = prefixes.prefix_tree(df, others)
    assert {tuple(r) for r in got.collect()} == expected(turns, [7000, -900])
    assert got.count() == len(expected(turns, [7000, -900]))


@pytest.mark.parametrize("turns", [[], [(3, 0, "user", "hello")], [(3, 1, "user", "hello"), (3, 1, "user", "hello"), (4, 1, "user", "hello")]])
def test_small_tables(spark, turns):
    got = prefixes.prefix_tree(spark.createDataFrame(turns, "conv long, turn long, role string, text string"))
    assert {tuple(r) for r in got.collect()} == (expected(turns) if turns else set())
