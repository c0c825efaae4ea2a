"""The staged build stopped after each stage and during a write, then resumed."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from landing import PAGES_SCHEMA, land

from tidytables.plans import people

# Made-up catalog responses for the test; the last one cannot be unpacked.
PEOPLE = [{"name": "A", "url": "u/1", "homeworld": "p/1", "mass": "1,250", "height": "183", "birth_year": "19BBY"}, {"name": "B", "url": "u/2", "homeworld": "none", "mass": "na", "height": "x", "birth_year": None}]
PLANETS = [{"name": "One", "url": "p/1", "rotation_period": "24"}]
PAGES = [
    (i, i, endpoint, 1, "r", 200, dt.datetime(2025, 5, 1), body)
    for i, (endpoint, body) in enumerate((("people", json.dumps({"results": PEOPLE})), ("planets", json.dumps({"results": PLANETS})), ("people", "{")))
]


def _files(root):
    """Every data file of the stored stages."""
    return {n: sorted(os.listdir(f"{root}/{n}")) for n in os.listdir(root) if n.endswith(".parquet")}


def test_resume_after_every_stage_and_during_a_write(spark, scratch, monkeypatch):
    land(spark, f"{scratch}/in", "api_pages", PAGES, PAGES_SCHEMA)
    rows = lambda root: {n: sorted(map(str, spark.read.parquet(f"{root}/{n}.parquet").collect())) for n in people.BUILD_STAGES}
    people.homeworlds_build(spark, f"{scratch}/in", root=f"{scratch}/whole")
    want = rows(f"{scratch}/whole")
    root = f"{scratch}/store"
    write = people.write_table

    def stops(df, where, name):
        if name == stopping:
            df.write.parquet(f"{where}/_staging-{name}.parquet-0")  # written, but not moved into place
            raise RuntimeError("stopped")
        return write(df, where, name)

    monkeypatch.setattr(people, "write_table", stops)
    for stopping in people.BUILD_STAGES:
        before = _files(root) if os.path.isdir(root) else {}
        with pytest.raises(RuntimeError):
            people.homeworlds_resume(spark, f"{scratch}/in", root=root)
        after = _files(root)
        assert f"{stopping}.parquet" not in after
        assert {n: after[n] for n in before} == before  # finished stages are not written again
    monkeypatch.setattr(people, "write_table", write)
    people.homeworlds_resume(spark, f"{scratch}/in", root=root)
    done = _files(root)
    assert rows(root) == want
    people.homeworlds_resume(spark, f"{scratch}/in", root=root)
    assert _files(root) == done
