"""What is missing from crawl runs, and how the fields of their records change."""

from __future__ import annotations

import datetime as dt
import json

from landing import PAGES_SCHEMA, land
from tidytables.plans import crawl


def _page(fetch, run, page, body, status=200, minute=None, endpoint="people"):
    at = dt.datetime(2026, 1, 1, 9, fetch if minute is None else minute)
    body = body if isinstance(body, str) else json.dumps(body)
    return (fetch, run, endpoint, page, "u", status, at, body)


def _body(records, next_page=None):
    return {"count": 9, "next": next_page and f"https://a.example/people/?page={next_page}", "previous": None, "results": records}


def _land(spark, folder, rows):
    land(spark, folder, "api_pages", rows, PAGES_SCHEMA)


def test_refetch_plan_lists_failed_linked_and_first_pages(spark, scratch):
    _land(spark, scratch, [
        _page(1, 1, 1, _body([], 2)),
        _page(2, 1, 2, "busy", status=503),
        _page(3, 1, 2, "busy", status=500, minute=1),   # an earlier response with a later id
        _page(4, 1, 4, _body([], 5)),                   # links to a page never asked for
        _page(5, 2, 3, _body([])),                      # a run without its first page
        _page(6, 3, 1, "busy", status=500),
        _page(7, 3, 1, _body([], 99999999999)),         # done on the second attempt; no such page number
    ])
    got = {(r["run_id"], r["page"]): (r["n_attempts"], r["last_status"]) for r in crawl.crawl_refetch_plan(spark, scratch).collect()}
    assert got == {(1, 2): (2, 503), (1, 5): (0, None), (2, 1): (0, None)}


def test_refetch_plan_has_the_pages_where_runs_stopped(spark, data_root):
    folder = str(data_root / "sf0.01")
    plan = {(r["run_id"], r["page"]) for r in crawl.crawl_refetch_plan(spark, folder).collect()}
    nodes = crawl.usable_pages(crawl.landed(spark, folder, "api_pages"))
    stops = nodes.where("next_page is not null").join(
        nodes.selectExpr("run_id", "page as next_page"), ["run_id", "next_page"], "left_anti").collect()
    assert stops and all((r["run_id"], r["next_page"]) in plan for r in stops)


def test_schema_drift_marks_the_first_run_of_each_type(spark, scratch):
    _land(spark, scratch, [
        # Run 7 is the earlier one, although its id is higher.
        _page(1, 7, 1, _body([{"a": "x", "b": 1}, {"a": None, "b": 1.5}, "no record"])),
        _page(2, 3, 1, '{"results": [{"a": 1, "a": "last", "it\'s": {"n": []}}, {"a": [], "b": true}]}'),
        _page(3, 4, 1, _body([])),
        _page(4, 5, 1, _body([{"a": "x"}]), endpoint="planets"),
    ])
    got = {(r["run_id"], r["field"], r["json_type"]): (r["n_records"], r["is_new"]) for r in crawl.crawl_schema_drift(spark, scratch).collect()}
    assert got == {
        (7, "a", "string"): (1, True), (7, "a", "null"): (1, True), (7, "b", "number"): (2, True), (7, "it's", "absent"): (2, True),
        (3, "a", "string"): (1, False), (3, "a", "array"): (1, True), (3, "b", "boolean"): (1, True), (3, "b", "absent"): (1, True),
        (3, "it's", "object"): (1, True), (3, "it's", "absent"): (1, False),
        (5, "a", "string"): (1, True),
    }


def test_reports_of_no_responses_are_empty(spark, scratch):
    _land(spark, scratch, [])
    assert crawl.crawl_refetch_plan(spark, scratch).count() == 0
    assert crawl.crawl_schema_drift(spark, scratch).count() == 0
