"""Near-duplicate groups against an exhaustive comparison."""

import random

from roadimpact.llm import near_duplicates
from roadimpact.llm.components import components


def expected_groups(found, size):
    shingles = near_duplicates.Shingles(size)
    sets = [set(shingles.of((text or "").encode()).tolist()) for text in found]
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    return near_duplicates.roots(len(found), iter(pairs)), sets


def check(spark, found, size):
    docs = spark.createDataFrame(list(enumerate(found)), "doc_id long, text string").selectExpr("*", "'x' as component_id")
    got = {row.doc_id: row for row in near_duplicates.near_duplicates(docs, size).collect()}
    groups, sets = expected_groups(found, size)
    assert {i: row.component_id for i, row in got.items()} == dict(enumerate(groups))
    assert all(row.n_shingles == len(sets[i]) and row.kept == (groups[i] == i) for i, row in got.items())


def chain(words, n, rng):
    """Texts in which each one is the one before with a word changed."""
    for _ in range(n):
        words = list(words)
        words[rng.randrange(len(words))] = f"new{rng.random()}"
        yield " ".join(words)


def test_groups_chains_and_odd_texts(spark):
    rng = random.Random(4)
    found = [None, "", "  ", "one", "ONE", "one two", "two one"]
    for size in (12, 40, 200):
        for _ in range(6):
            found += chain([f"w{rng.randrange(3000)}" for _ in range(size)], 8, rng)
    rng.shuffle(found)
    check(spark, found, 2)
    check(spark, found, 5)


def test_clusters_of_several_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 10)
    monkeypatch.setattr(near_duplicates, "CENTRAL", 2)
    rng = random.Random(5)
    check(spark, list(chain([f"w{n}" for n in range(120)], 90, rng)), 2)


def test_components(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 102), (101, 102), (7, 7)]
    got = {row.node: row.component for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 102: 100}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_large_nodes_branch_until_they_are_small_or_hold_copies(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_LIMIT", 3)
    rng = random.Random(6)
    common = [f"common{n}" for n in range(60)]
    found = []
    for _ in range(40):  # unlike documents that share a long passage, each with a near copy
        own = common + [f"w{rng.randrange(10**6)}" for _ in range(60)]
        found += [" ".join(own), " ".join(own[:-1])]
    found += [" ".join([*common, f"end{n}"]) for n in range(40)]  # one large group of near copies
    check(spark, found, 2)
