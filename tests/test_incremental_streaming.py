"""Batch upserts with restarts, the streaming jobs with restarts, and the crawl chain walk."""

from __future__ import annotations

import json

from landing import PAGES_SCHEMA, PERSON_SCHEMA, PLANET_SCHEMA, land, person, planet
from pyspark.sql import functions as F
from tidytables.plans import crawl, incremental, people
from tidytables.sources import snapshots
from tidytables.streaming import jobs

import datetime as dt

BATCH_1_2 = [person(1, "u1", 1, name="old"), person(2, "u1", 5, name="new"), person(2, "u2", 3), person(2, "u2", 3)]
# Batch 3 holds a late row: an older version of u1 than the one of batch 2.
BATCH_3_4 = [person(3, "u1", 2, name="late"), person(4, "u3", 1, homeworld="p/2/"), person(4, "u2", 9, mass="1,250")]
PLANETS = [planet("p/1/", "One"), planet("p/2/", "Two"), planet("p/2/", "Two v2", edited_day=5)]


def _current(df):
    return sorted((r["url"], r["name"], r["edited"]) for r in df.collect())


def test_upsert_restart_and_late_rows(spark, scratch):
    src_a, src_b, root = f"{scratch}/a", f"{scratch}/b", f"{scratch}/store"
    land(spark, src_a, "person_records", BATCH_1_2, PERSON_SCHEMA)
    incremental.people_incremental_upsert(spark, src_a, root=root, batches_per_step=1)
    land(spark, src_b, "person_records", BATCH_1_2 + BATCH_3_4, PERSON_SCHEMA)
    out = incremental.people_incremental_upsert(spark, src_b, root=root, batches_per_step=1)
    want = _current(people.current_people(spark, src_b))
    assert _current(out) == want
    assert [r for r in want if r[0] == "u1"] == [("u1", "new", "2025-02-05T00:00:00.000000Z")]
    assert snapshots.latest(spark, root).notes["applied"] == [1, 2, 3, 4]
    assert _current(incremental.people_incremental_upsert(spark, src_b, root=root)) == want


def test_homeworlds_refresh_matches_full_recompute(spark, scratch):
    src_a, src_b, root = f"{scratch}/a", f"{scratch}/b", f"{scratch}/store"
    for src, rows in ((src_a, BATCH_1_2), (src_b, BATCH_1_2 + BATCH_3_4)):
        land(spark, src, "person_records", rows, PERSON_SCHEMA)
        land(spark, src, "planet_records", PLANETS, PLANET_SCHEMA)
    incremental.homeworlds_incremental_refresh(spark, src_a, root=root)
    out = incremental.homeworlds_incremental_refresh(spark, src_b, root=root, batches_per_step=1)
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(out.collect(), key=key) == sorted(people.homeworlds_current(spark, src_b).collect(), key=key)
    assert out.where(F.col("person_url") == "u3").first()["homeworld_name"] == "Two v2"


def test_people_stream_upsert_restart(spark, scratch):
    src, root = f"{scratch}/in", f"{scratch}/store"
    land(spark, src, "person_records", BATCH_1_2, PERSON_SCHEMA)
    jobs.people_stream_upsert(spark, src, root=root)
    land(spark, src, "person_records", BATCH_3_4, PERSON_SCHEMA)
    out = jobs.people_stream_upsert(spark, src, root=root)
    assert _current(out) == _current(people.current_people(spark, src))


def test_homeworlds_stream_exactly_once(spark, scratch):
    src, root = f"{scratch}/in", f"{scratch}/store"
    land(spark, src, "planet_records", PLANETS[:2], PLANET_SCHEMA)
    land(spark, src, "person_records", BATCH_1_2, PERSON_SCHEMA)
    jobs.homeworlds_stream(spark, src, root=root)
    land(spark, src, "person_records", BATCH_3_4, PERSON_SCHEMA)
    out = jobs.homeworlds_stream(spark, src, root=root)
    again = jobs.homeworlds_stream(spark, src, root=root)
    key = lambda r: tuple(str(x) for x in r)
    want = sorted(people.homeworlds(spark, src).collect(), key=key)
    assert sorted(out.collect(), key=key) == want == sorted(again.collect(), key=key)


def _page(fid, run, page, status, body, minute):
    return (fid, run, "people", page, f"https://archive.example/api/people/?page={page}", status,
            dt.datetime(2025, 5, 1, 0, minute), body)


def _body(page, nxt, n):
    # Made-up catalog page for the test.
    return json.dumps({"count": 99, "next": None if nxt is None else f"https://archive.example/api/people/?page={nxt}",
                       "results": [{"name": f"p{page}-{i}", "url": f"u{page}-{i}"} for i in range(n)]})


def test_api_stream_ingest_restart(spark, scratch):
    src, root = f"{scratch}/in", f"{scratch}/store"
    land(spark, src, "api_pages", [_page(1, 0, 1, 200, _body(1, 2, 2), 1), _page(2, 0, 2, 503, "<html></html>", 2)], PAGES_SCHEMA)
    jobs.api_stream_ingest(spark, src, root=root)
    land(spark, src, "api_pages", [_page(3, 0, 2, 200, _body(2, None, 3), 3)], PAGES_SCHEMA)
    out = jobs.api_stream_ingest(spark, src, root=root)
    assert sorted((r["fetch_id"], r["name"]) for r in out.collect()) == [
        (1, "p1-0"), (1, "p1-1"), (3, "p2-0"), (3, "p2-1"), (3, "p2-2")]
    quarantined = spark.read.parquet(f"{root}/api_quarantine").collect()
    assert [(r["fetch_id"], r["reason"]) for r in quarantined] == [(2, "http_status")]


def test_chain_walk_against_brute_force(spark, scratch):
    # Run 0: 1 -> 2 -> 3 (end). Run 1: 1 -> 2 -> 3 -> 2 (a cycle). Run 2: 1 -> 5, page 5 missing.
    # Run 3: no usable first page. Page 2 of run 0 was fetched twice; the later fetch counts.
    pages = [
        _page(1, 0, 1, 200, _body(1, 2, 2), 1), _page(2, 0, 2, 200, _body(2, 9, 1), 2), _page(3, 0, 2, 200, _body(2, 3, 4), 3),
        _page(4, 0, 3, 200, _body(3, None, 1), 4),
        _page(5, 1, 1, 200, _body(1, 2, 1), 1), _page(6, 1, 2, 200, _body(2, 3, 1), 2), _page(7, 1, 3, 200, _body(3, 2, 1), 3),
        _page(8, 2, 1, 200, _body(1, 5, 2), 1), _page(9, 2, 2, 200, _body(2, None, 2), 2),
        _page(10, 3, 1, 500, "<html></html>", 1), _page(11, 3, 2, 200, _body(2, None, 1), 2),
    ]
    land(spark, scratch, "api_pages", pages, PAGES_SCHEMA)
    got = {r["run_id"]: (r["pages_visited"], r["records"], r["complete"], r["declared_count"])
           for r in crawl.page_chain_completeness(spark, scratch).collect()}
    assert got == {0: (3, 7, True, 99), 1: (3, 3, False, 99), 2: (1, 2, False, 99), 3: (0, 0, False, None)}
