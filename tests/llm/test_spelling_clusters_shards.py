"""Spelling variants, clusters and shards against brute force on small tables built here."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidytables.llm import clusters, shards, spelling


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _forms(n_of, factor=2):
    near = {w: [v for v in n_of if _near(w, v)] for w in n_of}
    best = {w: min(vs, key=lambda v: (-n_of[v], v)) if vs else None for w, vs in near.items()}
    form = {w: v if v and n_of[v] >= factor * n_of[w] else None for w, v in best.items()}
    rows = set()
    for w in n_of:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n_of[w], len(near[w]), n_of.get(form[w])))
    return rows


@pytest.mark.parametrize("filter_bytes", [64 << 20, 128])
def test_spelling_variants(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(spelling, "FILTER_BYTES", filter_bytes)
    rnd = random.Random(4)
    n_of = {"".join(rnd.choice("abé") for _ in range(rnd.randint(4, 7))): rnd.randint(1, 60) for _ in range(250)}
    n_of |= {"x" * 3000: 5, "x" * 2999: 50, "aaaaa": 3, "aaaa": 7}
    words = spark.createDataFrame([*n_of.items(), (None, 9)], "word string, n int")
    assert {tuple(r) for r in spelling.spelling_variants(words).collect()} == _forms(n_of)


def test_spelling_of_an_empty_vocabulary(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_vocabulary_counts_long_and_frequent_words(spark):
    words = spark.createDataFrame([(w,) for w in ["seven"] * 3 + ["eight"] * 2 + ["four"] * 9 + [None] * 4], "word string")
    assert [tuple(r) for r in spelling.vocabulary(words).collect()] == [("seven", 3)]
    assert spark.range(1).select(spelling.ascii_lower(F.lit("ÀBcÉ"))).first()[0] == "ÀbcÉ"


def _kmeans(vectors, first, rounds):
    centroids = [list(c) for c in first]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        groups = defaultdict(list)
        for v in vectors:
            groups[nearest(v)[1]].append(v)
        for i, members in groups.items():
            centroids[i] = [sum(x) // len(members) for x in zip(*members)]
    return [nearest(v)[::-1] for v in vectors], centroids


def test_clusters_equal_plain_k_means(spark):
    rnd = random.Random(6)
    rows = [(i, [int(rnd.gauss(rnd.choice((-40, 0, 50)), 12)) for _ in range(4)]) for i in range(400)]
    rows += [(1000 + i, [0, 0, 0, 0]) for i in range(30)] + rows[:5]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>").repartition(5)
    found, centroids = clusters.cluster(vectors, k=7, rounds=5)
    import hashlib

    first = [v for _, _, v in sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), i, v) for i, v in rows)[:7]]
    want, want_centroids = _kmeans([v for _, v in rows], first, 5)
    assert centroids == want_centroids
    assert Counter(map(tuple, found.collect())) == Counter((i, c, d) for (i, _), (c, d) in zip(rows, want))
    whole = clusters.with_inertia(found, centroids).collect()
    assert {r["inertia"] for r in whole} == {sum(d for _, d in want)} and len(whole) == len(rows)


def test_bounds_spare_distances():
    rnd = np.random.default_rng(1)
    vectors = np.concatenate([rnd.integers(-5, 5, (500, 8)) + 100 * i for i in range(4)])
    first = np.array([[100 * i] * 8 for i in range(4)])
    state = clusters.assign(vectors, first[None], None)
    after = clusters.assign(vectors, np.stack([first, first + 1]), state)
    assert (after["lower_seen"] == 0).all()  # nothing was measured again


def test_clusters_of_few_or_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, None]), (3, None), (4, [float("nan"), 1.0]), (5, [1.0]), (6, [-0.01, 0.5])]
    table = spark.createDataFrame(rows, "id long, v array<float>").where(clusters.usable(F.col("v"), 2))
    vectors = table.select("id", clusters.whole(F.col("v"), 64).alias("vector"))
    assert {r["id"]: r["vector"] for r in vectors.collect()} == {1: [64, 128], 6: [-1, 32]}
    found, centroids = clusters.cluster(vectors)
    assert len(centroids) == 2 and [r["distance"] for r in found.collect()] == [0, 0]
    assert clusters.with_inertia(*clusters.cluster(vectors.limit(0))).count() == 0


@pytest.mark.parametrize("bucket_bytes", [4 << 20, 2000])
def test_shards_hold_every_row_once_in_random_order(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(shards, "BUCKET_BYTES", bucket_bytes)
    # Copies, null ids and texts, and columns named like those used inside.
    rows = [(i, "text " * (i % 9), i) for i in range(600)] + [(7, "same", 1)] * 200 + [(None, None, None)] * 50
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long")
    found = shards.shuffled_shards(docs, 6).collect()
    assert Counter((r["doc_id"], r["text"], r["row"]) for r in found) == Counter(rows)
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append((r["slot"], r["doc_id"]))
    assert set(slots) == set(range(6))
    for placed in slots.values():
        assert sorted(s for s, _ in placed) == list(range(len(placed)))
        ids = [i for _, i in sorted(placed, key=lambda p: p[0]) if i not in (7, None)]
        assert ids != sorted(ids) and len(ids) > 50
    assert shards.shuffled_shards(docs.limit(0), 6).count() == 0


def test_one_more_shard_moves_rows_only_into_itself(spark):
    placed = spark.range(5000).select(shards.shard_of(F.col("id"), 24).alias("a"), shards.shard_of(F.col("id"), 25).alias("b")).collect()
    moved = [r for r in placed if r["a"] != r["b"]]
    assert {r["b"] for r in moved} == {24} and 100 < len(moved) < 300
    assert max(Counter(r["a"] for r in placed).values()) < 300


def test_written_shards(spark, scratch):
    docs = spark.range(100).selectExpr("id doc_id", "'t' text")
    shards.write_shards(shards.shuffled_shards(docs, 3), f"{scratch}/out")
    back = spark.read.parquet(f"{scratch}/out")
    assert back.count() == 100 and back.select("shard").distinct().count() == 3
