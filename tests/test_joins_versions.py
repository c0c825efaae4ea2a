"""Lookup joins with a measured broadcast, current versions and late versions."""

from __future__ import annotations

import random

from support import plan_text
from tidytables.operators import versions
from tidytables.operators.joins import fits_broadcast, lookup_join
from tidytables.operators.versions import late_versions, latest_per_key
from pyspark.sql import functions as F


def test_lookup_join_keeps_unmatched_and_multiplies_duplicates(spark):
    people = spark.createDataFrame([("a", "p/1/"), ("b", None), ("c", "p/9/"), ("d", "p/2/")], "name string, hw string")
    planets = spark.createDataFrame([("p/1/", "One"), ("p/2/", "Two"), ("p/2/", "Two again")], "url string, pname string")
    got = sorted(tuple(r) for r in lookup_join(people, planets, "hw", "url").collect())
    assert got == [
        ("a", "p/1/", "p/1/", "One"),
        ("b", None, None, None),
        ("c", "p/9/", None, None),
        ("d", "p/2/", "p/2/", "Two"),
        ("d", "p/2/", "p/2/", "Two again"),
    ]


def test_broadcast_only_when_measured_small(spark):
    left = spark.range(100).select(F.col("id").cast("string").alias("k"))
    right = spark.range(10).select(F.col("id").cast("string").alias("u"))
    assert fits_broadcast(right)
    assert not fits_broadcast(right, max_rows=5)
    assert "BroadcastHashJoin" in plan_text(lookup_join(left, right, "k", "u"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in plan_text(lookup_join(left, right, "k", "u", max_rows=5))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_latest_per_key_against_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(300):
        key = f"k{rnd.randint(0, 20)}"
        day = rnd.randint(1, 28)
        rows.append((key, f"2025-01-{day:02d}T00:00:00.000000Z", f"v{key}{day}"))
    rows += rows[:30]  # copies landed twice
    df = spark.createDataFrame(rows, "url string, edited string, value string")
    got = {r["url"]: (r["edited"], r["value"]) for r in latest_per_key(df, ["url"], [F.to_timestamp("edited")]).collect()}
    want = {}
    for k, e, v in rows:
        if k not in want or e > want[k][0]:
            want[k] = (e, v)
    assert got == want


def test_late_versions_against_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(200):
        url = f"u{rnd.randint(0, 15)}"
        ed = rnd.randint(1, 20)
        landed = rnd.randint(1, 40)
        rows.append((url, f"2025-02-{ed:02d}T00:00:00.000000Z", landed))
    # A version's landing time is that of its rows: keep one landing per version.
    first = {}
    for u, e, landed in rows:
        first.setdefault((u, e), landed)
    rows = [(u, e, first[(u, e)]) for u, e, _ in rows]
    df = spark.createDataFrame(rows, "url string, edited string, d int").withColumn(
        "landed_at", F.timestamp_seconds(F.col("d") * 3600)
    )
    got = {(r["url"], r["edited"]): r["newer_edited"] for r in late_versions(df, "url", "edited", "landed_at").collect()}
    want = {}
    versions = set(first)
    for (u, e) in versions:
        newer = [e2 for (u2, e2) in versions if u2 == u and e2 > e and first[(u2, e2)] < first[(u, e)]]
        if newer:
            want[(u, e)] = max(newer)
    assert got == want


def test_late_versions_hot_key_spans_partitions(spark):
    rnd = random.Random(5)
    first = {}
    for i in range(400):
        url = "hot" if i % 10 else f"u{i % 7}"
        ed = f"2025-03-{rnd.randint(1, 28):02d}T{rnd.randint(0, 23):02d}:00:00.000000Z"
        first.setdefault((url, ed), rnd.randint(1, 5000))
    rows = [(u, e, d) for (u, e), d in first.items()]
    df = spark.createDataFrame(rows, "url string, edited string, d int").withColumn(
        "landed_at", F.timestamp_seconds(F.col("d") * 60)
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r["url"], r["edited"]): r["newer_edited"] for r in late_versions(df, "url", "edited", "landed_at").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = {}
    for (u, e), d in first.items():
        newer = [e2 for (u2, e2), d2 in first.items() if u2 == u and e2 > e and d2 < d]
        if newer:
            want[(u, e)] = max(newer)
    assert got == want and len(want) > 50


def test_shuffled_lookup_matches_plain_join(spark):
    rnd = random.Random(3)
    rows = [(f"r{i}", "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 30)}") for i in range(600)]
    rows += [(f"n{i}", None) for i in range(5)]
    left = spark.createDataFrame(rows, "id string, key string")
    right = spark.createDataFrame(
        [("hot", "H1"), ("hot", "H2")] + [(f"k{i}", f"V{i}") for i in range(0, 30, 2)], "url string, v string"
    )
    for how in ("left", "inner", "left_anti", "left_semi"):
        plain = sorted(tuple(map(str, r)) for r in left.join(right, left["key"] == right["url"], how).collect())
        shuffled = sorted(tuple(map(str, r)) for r in lookup_join(left, right, "key", "url", how, max_rows=0).collect())
        assert shuffled == plain, how


def test_changes_put_only_instants_in_order(spark, monkeypatch):
    ordered = []

    def seen(df, key, at, value, best, name):
        ordered.append((df.columns, df.select(value.alias("v")).schema["v"].dataType.fieldNames()))
        return best_before(df, key, at, value, best, name)

    best_before = versions.best_before
    monkeypatch.setattr(versions, "best_before", seen)
    rows = [("u", f"2025-01-0{d}T00:00:00Z", note) for d, note in ((3, "c"), (1, "a"), (2, "a"), (3, "c"))]
    found = versions.changes(spark.createDataFrame(rows, "url string, edited string, note string"), "url", "edited")
    assert [tuple(r) for r in found.collect()] == [("u", "2025-01-03T00:00:00Z", "2025-01-02T00:00:00Z", "note", "a", "c")]
    assert ordered == [(["url", "edited"], ["_at", "edited"])]
