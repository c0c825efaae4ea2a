"""Properties: CSV round trips any text, and a rejected submission changes nothing stored."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from landing import LOG_SCHEMA, ROWS_SCHEMA
from tidytables.plans.submissions import apply_submissions
from tidytables.sources import files

text = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), min_size=1, max_size=12
)


@settings(max_examples=8, deadline=None)
@given(st.lists(text, min_size=1, max_size=6))
def test_csv_round_trips_non_empty_text(spark, tmp_path_factory, values):
    root = str(tmp_path_factory.mktemp("csv")) + f"/{uuid.uuid4().hex}"
    df = spark.createDataFrame([("k", i, v) for i, v in enumerate(values)], "k string, i bigint, v string")
    files.write_csv_files(df, root, "k", "i", ["v"])
    schema = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("v", T.StringType())])
    back = files.read_csv_files(spark, root, "k", schema)
    assert sorted((r["row_id"], r["v"]) for r in back.collect()) == sorted(enumerate(values))


def _snapshot(folder):
    out = {}
    for base, _, names in os.walk(folder):
        for n in names:
            p = os.path.join(base, n)
            with open(p, "rb") as fh:
                out[os.path.relpath(p, folder)] = fh.read()
    return out


def test_rejected_submission_changes_nothing(spark, scratch):
    header = ["", "name", "lead_actor", "rating"]
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    good_log = spark.createDataFrame([(1, "a.csv", "x", t1, header)], LOG_SCHEMA)
    good_rows = spark.createDataFrame([(1, 0, "Film", "Actor", "7", None)], ROWS_SCHEMA)
    root = f"{scratch}/store"
    apply_submissions(spark, good_log, good_rows, root)
    before = {k: v for k, v in _snapshot(root).items() if k.startswith(("films", "film-files", "gate_state"))}
    bad_log = spark.createDataFrame([(2, "a.csv", "x", t2, header)], LOG_SCHEMA)
    bad_rows = spark.createDataFrame([(2, 0, "Film", "Actor", "7.5", None)], ROWS_SCHEMA)
    apply_submissions(spark, bad_log, bad_rows, root)
    after = {k: v for k, v in _snapshot(root).items() if k.startswith(("films", "film-files", "gate_state"))}
    assert before == after
    assert [r["rating"] for r in files.read_films(spark, f"{root}/films", ["a.csv"]).collect()] == [7]
