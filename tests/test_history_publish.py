"""History and changes of people, tables published whole, ratings per film: against brute force, with late rows and restarts."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from landing import LOG_SCHEMA, PAGES_SCHEMA, PERSON_SCHEMA, ROWS_SCHEMA, land, person
from pyspark.sql import functions as F

from tidytables.operators import versions
from tidytables.plans import crawl, incremental, people, ratings
from tidytables.sources import snapshots
from tidytables.streaming import jobs

DAY = dt.timedelta(days=1)


def _people(n, seed):
    """Versions of a few people in random order, the last landing days late; some rows land twice."""
    rnd = random.Random(seed)
    rows = {}
    for _ in range(n):
        batch, url, day = rnd.randint(1, 9), f"u{rnd.randint(1, 4)}", rnd.randint(1, 28)
        rows.setdefault((url, day), person(batch, url, day, name=f"n{rnd.randint(1, 3)}", landed_day=batch))
    return [r for r in rows.values() for _ in range(rnd.choice((1, 1, 2)))]


def test_intervals_of_current_versions(spark, scratch):
    land(spark, scratch, "person_records", _people(60, 1), PERSON_SCHEMA)
    rows = people.people_current_history(spark, scratch).collect()
    of_url = defaultdict(list)
    for r in rows:
        of_url[r["url"]].append(r)
    for versions_of in of_url.values():
        for moment in sorted({r["landed_at"] for r in versions_of}):
            current = max((r for r in versions_of if r["landed_at"] <= moment), key=lambda r: r["edited"])
            holds = [r for r in versions_of if r["current_from"] and r["current_from"] <= moment and (r["current_to"] is None or moment < r["current_to"])]
            assert holds == [current]
        assert [r["edited"] for r in versions_of if r["is_current"]] == [max(r["edited"] for r in versions_of)]


def test_change_feed_replays_to_the_last_version(spark, scratch):
    rows = [list(r) for r in _people(40, 2)]
    lists = [["f1", "f2"], ["f2", "f2", None], [], None, ["f3", "f1"]]
    for r in rows:
        r[11] = lists[int(r[16][8:10]) % 5]
        r[3] = None if int(r[16][8:10]) % 7 == 0 else r[3]
    land(spark, scratch, "person_records", [tuple(r) for r in rows], PERSON_SCHEMA)
    feed = people.people_change_feed(spark, scratch).collect()
    names = PERSON_SCHEMA.replace(" string", "").replace(" array<string>", "").replace(" bigint", "").replace(" timestamp", "").split(", ")
    by_url = defaultdict(dict)
    for r in rows:
        by_url[r[17]][r[16]] = dict(zip(names, r))
    as_set = lambda v: {x for x in v or [] if x is not None}
    for url, found in by_url.items():
        first, last = found[min(found)], found[max(found)]
        state = {"name": first["name"], "height": first["height"], "films": as_set(first["films"])}
        for c in sorted((c for c in feed if c["url"] == url), key=lambda c: c["edited"]):
            if c["column_name"] == "films":
                assert (c["old_value"] is None) != (c["new_value"] is None)
                state["films"] = state["films"] - {c["old_value"]} | ({c["new_value"]} - {None})
            else:
                assert state[c["column_name"]] == c["old_value"]
                state[c["column_name"]] = c["new_value"]
        assert state == {"name": last["name"], "height": last["height"], "films": as_set(last["films"])}


def test_late_rows_of_one_person_within_a_minute(spark):
    n = 3000
    rows = spark.range(n).selectExpr("'u' url", "date_format(timestamp_micros(1000000 + (id * 7919 % 3000) * 1000), \"yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'\") edited", "timestamp_micros(5000000 + id * 10) landed")
    best, late = -1, 0
    for i in range(n):
        late += i * 7919 % n < best
        best = max(best, i * 7919 % n)
    assert versions.late_versions(rows, "url", "edited", "landed").count() == late


def _newest(rows):
    best = {}
    for r in rows:
        best[r[17]] = max(best.get(r[17], ""), r[16])
    return best


def test_people_after_every_batch(spark, scratch):
    rows = _people(80, 3)
    early, root = [r for r in rows if r[0] % 3], f"{scratch}/store"
    land(spark, f"{scratch}/a", "person_records", early, PERSON_SCHEMA)
    land(spark, f"{scratch}/b", "person_records", rows, PERSON_SCHEMA)
    incremental.people_incremental_upsert(spark, f"{scratch}/a", root=root)
    incremental.people_incremental_upsert(spark, f"{scratch}/b", root=root, batches_per_step=2)
    for batch in range(1, 10):
        got = {r["url"]: r["edited"] for r in incremental.people_after(spark, root, batch).collect()}
        assert got == _newest(r for r in rows if r[0] <= batch)


def test_merge_leaves_other_buckets_alone(spark, scratch, monkeypatch):
    monkeypatch.setattr(snapshots, "BUCKET_ROWS", 50)
    at = snapshots.latest(spark, scratch)
    first, _ = snapshots.merge(at, "t", spark.range(400).withColumn("v", F.lit(0)), ["id"], lambda rows: rows)
    at = snapshots.publish(at, {"t": first})
    newest = lambda rows: rows.groupBy("id").agg(F.max("v").alias("v"))
    second, touched = snapshots.merge(at, "t", spark.range(3).withColumn("v", F.lit(1)), ["id"], newest)
    after = snapshots.publish(at, {"t": second})
    assert first.buckets == 8 and 1 <= len(touched) <= 3
    assert {b for b in first.folders if first.folders[b] != second.folders[b]} == {str(b) for b in touched}
    assert after.table("t").groupBy("v").count().orderBy("v").collect() == [(0, 397), (1, 3)]
    assert at.table("t").where("v = 1").isEmpty()  # a reader of the earlier state is not disturbed
    grown, touched = snapshots.merge(after, "t", spark.range(1000, 4000).withColumn("v", F.lit(0)), ["id"], newest)
    assert grown.buckets > 8 and snapshots.publish(after, {"t": grown}).table("t").count() == 3400


def test_running_stream_shows_new_versions(spark, scratch):
    src, root = f"{scratch}/in", f"{scratch}/store"
    land(spark, src, "person_records", [person(1, "u1", 1, name="old")], PERSON_SCHEMA)
    jobs.people_stream_upsert(spark, src, root=root, trigger={"processingTime": "1 second"})
    query = spark.streams.active[0]
    try:
        query.processAllAvailable()
        land(spark, src, "person_records", [person(2, "u1", 9, name="new")], PERSON_SCHEMA)
        query.processAllAvailable()
        assert [r["name"] for r in incremental.people_after(spark, root).collect()] == ["new"]
    finally:
        query.stop()


HEADER = ["", "name", "lead_actor", "rating"]


def _submissions(seed):
    """Made-up submissions of three files; some are rejected, one has no rows."""
    rnd = random.Random(seed)
    log, rows = [], []
    for i in range(1, 16):
        log.append((i, f"{rnd.choice('abc')}.csv" if i != 7 else "../x.csv", "s", dt.datetime(2026, 1, 1) + DAY * rnd.randint(0, 9), HEADER))
        for k in range(0 if i == 11 else rnd.randint(1, 5)):
            rows.append((i, k, f"film {rnd.randint(1, 3)}", rnd.choice("xX"), str(rnd.randint(0, 10)) if i % 4 else "11", None))
    return log, rows + rows[:3]


def _recount(log, rows):
    loaded = {}
    for sid, name, _, at, _ in sorted(log, key=lambda r: (r[3], r[0])):
        if sid % 4 and name != "../x.csv":
            loaded[name] = sid
    found = defaultdict(list)
    for sid, k, name, actor, rating, _ in set(rows):
        if sid in loaded.values():
            found[name, actor].append((sid, int(rating)))
    return {film: (len({s for s, _ in r}), len(r), sum(x for _, x in r) / len(r)) for film, r in found.items()}


def _films(df):
    return {(r["name"], r["lead_actor"]): (r["n_files"], r["n_ratings"], pytest.approx(r["mean_rating"])) for r in df.collect()}


def test_ratings_after_every_submission(spark, scratch):
    log, rows = _submissions(5)
    root = f"{scratch}/store"
    for step in (log[:5], log[:12], log, log):  # each run sees the earlier submissions again
        src = f"{scratch}/in{len(os.listdir(scratch))}"
        land(spark, src, "submission_log", step, LOG_SCHEMA)
        land(spark, src, "submission_rows", rows, ROWS_SCHEMA)
        assert _recount(step, rows) == _films(ratings.film_ratings_refresh(spark, src, root=root))
    at = snapshots.latest(spark, root)
    order = sorted(log, key=lambda r: (r[3], r[0]))
    for i, (sid, name, *_) in enumerate(order):
        if sid % 4 and name != "../x.csv" and i % 3 == 0:
            assert _recount(order[: i + 1], rows) == _films(ratings.ratings_after(at, sid))


def _page(fid, run, endpoint, page, nxt, minute, names, status=200):
    # Made-up catalog responses for the test.
    import json

    link = None if nxt is None else f"https://archive.example/api/{endpoint}/?page={nxt}"
    body = json.dumps({"count": 9, "next": link, "results": [{"name": n, "url": f"u/{n}"} for n in names]})
    return (fid, run, endpoint, page, "r", status, dt.datetime(2025, 5, 1, 0, minute), body)


def test_catalog_is_published_whole(spark, scratch, monkeypatch):
    first = [_page(1, 1, "people", 1, 2, 1, ["a"]), _page(2, 1, "people", 2, None, 2, ["b", "b"]), _page(3, 2, "planets", 1, None, 3, ["p"])]
    half = [_page(4, 3, "people", 1, 2, 10, ["c"])]
    rest = [_page(5, 3, "people", 2, None, 11, ["d"]), _page(6, 4, "planets", 1, None, 12, ["q"])]
    root = f"{scratch}/store"
    names = lambda: sorted(r["name"] for t in ("people", "planets") for r in snapshots.latest(spark, root).table(t).collect())
    publish = lambda: crawl.catalog_snapshot_publish(spark, f"{scratch}/in", root=root)
    land(spark, f"{scratch}/in", "api_pages", first, PAGES_SCHEMA)
    assert sorted(r["name"] for r in publish().collect()) == ["a", "b", "b", "p"] == names()
    reader = snapshots.latest(spark, root)
    land(spark, f"{scratch}/in", "api_pages", half, PAGES_SCHEMA)
    publish()
    assert snapshots.latest(spark, root).number == reader.number  # the run is not complete
    land(spark, f"{scratch}/in", "api_pages", rest, PAGES_SCHEMA)
    write = snapshots.write

    def stops(at, name, df):
        if name == "planets" or len(stopped):
            raise RuntimeError("stopped")
        stopped.append(name)
        return write(at, name, df)

    stopped = []
    monkeypatch.setattr(snapshots, "write", stops)
    with pytest.raises(RuntimeError):
        publish()
    assert names() == ["a", "b", "b", "p"]
    monkeypatch.setattr(snapshots, "write", write)
    publish()
    assert names() == ["c", "d", "q"] and reader.table("people").count() == 3
