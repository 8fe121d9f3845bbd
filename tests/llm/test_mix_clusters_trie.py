"""Source mixing, clustering and conversation tries against plain versions, on small made-up rows."""

import hashlib
import math
import re
from collections import defaultdict

import numpy as np
import pytest

from sigmatrack.llm import centroid_clusters, conversation_trie as trie
from sigmatrack.llm.source_mix import mix

rng = np.random.default_rng(11)
WORDS = "[^\x20\x09-\x0d]+"


def plain_clusters(rows, k, rounds, size, scale):
    kept = [(i, [math.floor(scale * v) for v in x]) for i, x in rows if x is not None and len(x) == size and all(v is not None and math.isfinite(v) for v in x)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [x for _, x in start[:k]]
    far = lambda x, c: sum((a - b) ** 2 for a, b in zip(x, c))
    place = lambda x: min((far(x, c), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        groups = defaultdict(list)
        for _, x in kept:
            groups[place(x)[1]].append(x)
        for i, xs in groups.items():
            centroids[i] = [sum(v) // len(xs) for v in zip(*xs)]
    found = [(i, *place(x)[::-1]) for i, x in kept]
    inertia = defaultdict(int)
    for _, c, d in found:
        inertia[c] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia.values()), digest[c]) for i, c, d in found)


@pytest.mark.parametrize("k, n", [(5, 300), (16, 300), (16, 7), (1, 9), (3, 0)])
def test_clusters(spark, k, n):
    heads = rng.normal(size=(6, 8))
    x = heads[rng.integers(0, 6, n)] + rng.normal(size=(n, 8)) * 0.2
    x[20:60] = x[19:20]  # repeated vectors, some of which may start as centroids
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(900, None), (901, []), (902, [1.0] * 7), (903, [math.nan] * 8), (904, [None] * 8), (905, [math.inf] * 8)]
    table = spark.createDataFrame([(i, v, 0, "a") for i, v in rows], "vec_id bigint, embedding array<double>, cluster int, _v string")
    got = centroid_clusters.clusters(table, k=k, size=8)
    assert sorted(map(tuple, got.collect())) == plain_clusters(rows, k, 3, 8, 64)


def test_bounds_spare_distances_and_change_nothing():
    heads = rng.integers(-400, 400, size=(16, 64))
    x = heads[rng.integers(0, 16, 2000)] + rng.integers(-9, 9, size=(2000, 64))
    pivots, pairs = centroid_clusters._pivot_pairs(heads)
    best, least, exact = centroid_clusters.nearest(x, centroid_clusters._to_pivots(x, pivots), heads, pivots, pairs)
    full = ((x[:, None] - heads[None]) ** 2).sum(axis=2)
    assert (best == full.argmin(axis=1)).all() and (least == full.min(axis=1)).all()
    assert exact < full.size / 2


def plain_trie(convs):
    """{first turns: [conversations, own words]} and the rows that the trie should have."""
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        kids = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(re.findall(WORDS, n[-1][1])) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in own if len(convs[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(own), len(node), parent, len(own), len(kids), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


@pytest.mark.parametrize("small", [20_000, 6])
def test_conversation_trie(spark, monkeypatch, small):
    monkeypatch.setattr(trie, "SMALL", small)
    monkeypatch.setattr(trie, "IDS_AT_ONCE", 3)
    # Made-up turns: few different ones, so that many conversations begin alike; one is long, many are copies.
    say = [("user", "one two"), ("assistant", "three"), ("user", ""), ("", "four five\tsix")]
    convs = {c: tuple(say[i] for i in rng.integers(0, 4, rng.integers(1, 6))) for c in range(60)}
    convs |= {c: (say[0], say[1], say[0]) for c in range(100, 130)} | {200: (say[3],) * 70, 201: (), 202: ()}
    rows = [(c, i if i else None, role or None, text or None, 1) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows + [(None, 0, "user", "lost", 1)], "conv_id bigint, turn bigint, role string, text string, node int")
    ids = spark.createDataFrame([(201,), (202,), (202,)], "conv_id bigint")
    got = trie.conversation_trie(table.repartition(5), ids)
    assert sorted(map(tuple, got.collect())) == plain_trie(convs)


def test_trie_of_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert trie.conversation_trie(none).isEmpty()
    one = trie.conversation_trie(none, spark.createDataFrame([(5,)], "conv_id bigint")).collect()
    assert [tuple(r) for r in one] == plain_trie({5: ()})


def plain_targets(sizes, weights, most=3):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in capped)
        free = sum(weight[s] for s in sizes if s not in capped)
        goal = {s: most * sizes[s] if s in capped else weight[s] * left / free for s in sizes}
        over = {s for s in sizes if s not in capped and goal[s] > most * sizes[s]}
        if not over:
            return goal
        capped |= over


def test_mix(spark):
    rows, sources = [], ["a", "b", "B", "é", "", None, "tiny", "zero", "big"]
    for i in range(3000):
        source = "big" if i % 3 == 0 else sources[i % 8]
        words = 0 if source == "zero" else 1 if source == "tiny" else int(rng.integers(0, 60))
        rows.append((i, " \n".join(["wörd"] * words) or None, source, 7))
    rows += [(5000, "x " * 40_000, "a", 7), (None, "one two", "b", 7), (None, None, None, 7)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")
    got = mix(table).collect()
    size = {i: len(re.findall(WORDS, t or "")) for i, t, _, _ in rows}
    totals, taken, source_of = defaultdict(int), defaultdict(int), {i: s for i, _, s, _ in rows}
    for i, t, s, _ in rows:
        totals[s] += len(re.findall(WORDS, t or ""))
    goals = plain_targets(totals, (5, 2, 1))
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is not None:
            s = source_of[r.doc_id]
            assert (r.size, r.source_size) == (size[r.doc_id], totals[s]) and math.isclose(r.target, goals[s], abs_tol=1e-6)
            taken[s] += r.taken
            assert r.taken in {r.size * n for n in range(4)}
    for s, goal in goals.items():
        assert abs(taken[s] - goal) <= (40_000 if s == "a" else 62), s
    assert math.isclose(sum(goals.values()), sum(totals.values()))
    again = mix(table.repartition(7)).collect()
    assert sorted(got, key=repr) == sorted(again, key=repr)
    assert mix(table.limit(0)).isEmpty()
    assert [r.taken for r in mix(table.where("text is null")).collect()] == [0] * sum(r[1] is None for r in rows)
