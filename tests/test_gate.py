"""The submission gate: order, replacement, refusal, empty tables and the streaming variant."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from landing import LOG_SCHEMA, ROWS_SCHEMA, land
from tidytables.plans import submissions
from tidytables.streaming import jobs

HEADER = ["", "name", "lead_actor", "rating"]


def _t(day):
    return dt.datetime(2026, 1, day, 9, 0, 0)


def _rows(sid, ratings):
    return [(sid, i, f"film {sid}-{i}", f"actor {i}", r, None) for i, r in enumerate(ratings)]


LOG = [
    (1, "a.csv", "x", _t(1), HEADER),
    (2, "a.csv", "x", _t(2), HEADER),       # rejected: a rating above 10
    (3, "a.csv", "x", _t(3), HEADER),       # replaces submission 1
    (4, "b.csv", None, _t(1), HEADER),
    (5, "../x.csv", "x", _t(1), HEADER),    # unsafe name: refused
    (6, "c.csv", "x", _t(1), HEADER),       # accepted with no rows: empty partition
    (7, "d.csv", "x", _t(1), ["", "name", "rating"]),  # no lead_actor column: rejected
]
ROWS = _rows(1, ["7", "8"]) + _rows(2, ["7", "11"]) + _rows(3, ["0", "10", "5"]) + _rows(3, ["0"]) + _rows(4, ["1"]) \
    + _rows(5, ["2"]) + _rows(7, ["3"])


def _land(spark, folder, log=LOG):
    land(spark, folder, "submission_log", log, LOG_SCHEMA)
    land(spark, folder, "submission_rows", ROWS, ROWS_SCHEMA)


def _table(df):
    return sorted((r["submission"], r["row_id"], r["name"], r["rating"]) for r in df.collect())


def test_gate_keeps_latest_accepted(spark, scratch):
    _land(spark, f"{scratch}/in")
    out = submissions.film_submission_gate(spark, f"{scratch}/in", root=f"{scratch}/store")
    assert _table(out) == [
        ("a.csv", 0, "film 3-0", 0), ("a.csv", 1, "film 3-1", 10), ("a.csv", 2, "film 3-2", 5),
        ("b.csv", 0, "film 4-0", 1),
    ]
    decisions = {r["submission_id"]: r["decision"] for r in
                 spark.read.parquet(f"{scratch}/store/decisions.parquet").collect()}
    assert decisions == {1: "superseded", 2: "rejected", 3: "loaded", 4: "loaded", 5: "refused_name",
                         6: "loaded", 7: "rejected"}
    # The accepted table without rows leaves an empty partition, and its stored CSV has a header only.
    assert submissions.files.read_films(spark, f"{scratch}/store/films", ["c.csv"]).count() == 0


def test_gate_rerun_changes_nothing(spark, scratch):
    _land(spark, f"{scratch}/in")
    root = f"{scratch}/store"
    runs = []
    for gate in 2 * [submissions.film_submission_gate] + 2 * [submissions.film_submission_gate_first_wins]:
        where = root + gate.__name__
        table = _table(gate(spark, f"{scratch}/in", root=where))
        runs.append((table, sorted(map(tuple, spark.read.parquet(f"{where}/decisions.parquet").collect()))))
    assert runs[0] == runs[1] and runs[2] == runs[3]


def test_stored_csv_keeps_extra_cells(spark, scratch):
    land(spark, f"{scratch}/in", "submission_log", [(1, "a.csv", "x", _t(1), [*HEADER, "year"])], LOG_SCHEMA)
    land(spark, f"{scratch}/in", "submission_rows", [(1, 0, "film", "actor", "7", "1999")], ROWS_SCHEMA)
    submissions.film_submission_gate(spark, f"{scratch}/in", root=f"{scratch}/store")
    stored = submissions.files.read_csv_tables(spark, f"{scratch}/store/film-files", "file_name").first()
    assert dict(zip(stored["names"], stored["cells"])) == {"name": "film", "lead_actor": "actor", "rating": "7", "year": "1999"}
    assert (stored["file_name"], stored["row_id"]) == ("a.csv", 0)


def test_stored_csv_has_the_submitted_header(spark, scratch):
    headers = [["", "name", "lead_actor", "rating", "Name"], ["rating", "lead_actor", "name"]]
    land(spark, f"{scratch}/in", "submission_log", [(i, f"{i}.csv", "x", _t(1), h) for i, h in enumerate(headers)], LOG_SCHEMA)
    land(spark, f"{scratch}/in", "submission_rows", [(i, 0, "film, new", "actor", "7", None) for i in (0, 1)], ROWS_SCHEMA)
    submissions.film_submission_gate(spark, f"{scratch}/in", root=f"{scratch}/store")
    lines = {r["file_name"]: r["value"] for r in spark.read.text(f"{scratch}/store/film-files").where("value like ',%'").collect()}
    assert lines == {"0.csv": ",name,lead_actor,rating,Name", "1.csv": ",rating,lead_actor,name"}
    cells = {r["file_name"]: r["cells"] for r in submissions.files.read_csv_tables(spark, f"{scratch}/store/film-files", "file_name").collect()}
    assert cells == {"0.csv": ["film, new", "actor", "7", "film, new"], "1.csv": ["7", "actor", "film, new"]}


def test_submit_table_accepts_replaces_and_rejects(spark, scratch):
    schema = "name string, lead_actor string, rating bigint, year string"
    good = spark.createDataFrame([(' "A", b\nc ', "x", 7, ""), ("1917", "NA", 0, "1999")], schema)
    submit = lambda df, name: submissions.submit_table(df, submissions.FILM_CONTRACT, f"{scratch}/store", name)
    assert sorted(map(tuple, submit(good, "007").collect())) == [("007", ' "A", b\nc ', "x", 7, None), ("007", "1917", "NA", 0, "1999")]
    submit(good.limit(1), "other")
    with pytest.raises(submissions.ContractViolation) as failed:
        submit(spark.createDataFrame([("a", None, 11, "")], schema), "007")
    assert {(r["column_name"], r["check_name"]) for r in failed.value.rows} == {("lead_actor", "not_null"), ("rating", "le")}
    with pytest.raises(ValueError):
        submit(good, "../x")
    assert submit(good.where("rating = 0"), "007").count() == 1
    assert submit(good.limit(0), "007").count() == 0
    films = spark.read.option("basePath", f"{scratch}/store/films").parquet(f"{scratch}/store/films/submission=other")
    assert films.count() == 1


def test_submitted_tables_and_gated_ones_share_a_store(spark, scratch):
    root = f"{scratch}/store"
    _land(spark, f"{scratch}/in")
    submissions.film_submission_gate(spark, f"{scratch}/in", root=root)
    table = spark.range(5, numPartitions=3).selectExpr("concat('film ', id) name", "'actor' lead_actor", "id rating", "'x' note")
    submissions.submit_table(table, submissions.FILM_CONTRACT, root, "mine.csv")
    films = submissions.files.read_films(spark, f"{root}/films")
    assert sorted(r["row_id"] for r in films.where("submission = 'mine.csv'").collect()) == [0, 1, 2, 3, 4]
    before = spark.read.parquet(f"{root}/decisions.parquet").count()
    submissions.film_partition_load(spark, f"{scratch}/in", key="b.csv", root=root)
    assert spark.read.parquet(f"{root}/decisions.parquet").count() == before
    assert films.where("submission = 'a.csv'").count() == 3


def test_inferred_types_of_every_header_name(spark, scratch):
    land(spark, scratch, "submission_log", [(1, "a", "x", _t(1), ["", "Name", "lead_actorr", "rating", "year", "year"]), (2, "b", "x", _t(1), ["name"])], LOG_SCHEMA)
    land(spark, scratch, "submission_rows", [(1, 0, "1917", None, "7.5", "1999"), (1, 1, "", None, "8", " 7")], ROWS_SCHEMA)
    got = {tuple(r) for r in submissions.infer_submission_types(spark, scratch).collect()}
    assert got == {(1, "Name", "bigint"), (1, "lead_actorr", "string"), (1, "rating", "double"), (1, "year", "string"), (2, "name", "string")}


def test_first_wins_refuses_later_submissions(spark, scratch):
    _land(spark, f"{scratch}/in")
    out = submissions.film_submission_gate_first_wins(spark, f"{scratch}/in", root=f"{scratch}/store")
    assert [r for r in _table(out) if r[0] == "a.csv"] == [("a.csv", 0, "film 1-0", 7), ("a.csv", 1, "film 1-1", 8)]


def test_partition_load_and_read(spark, scratch):
    _land(spark, f"{scratch}/in")
    out = submissions.film_partition_load(spark, f"{scratch}/in", key="a.csv", root=f"{scratch}/store")
    assert [r[1] for r in _table(out)] == [0, 1, 2]
    with pytest.raises(ValueError):
        submissions.film_partition_load(spark, f"{scratch}/in", key="../x.csv", root=f"{scratch}/store")
    with pytest.raises(ValueError):
        submissions.film_partition_load(spark, f"{scratch}/in", key="d.csv", root=f"{scratch}/store")
    submissions.film_submission_gate(spark, f"{scratch}/in", root=f"{scratch}/gate")
    read = submissions.read_film_partition(spark, f"{scratch}/in", key="b.csv", root=f"{scratch}/gate")
    assert _table(read) == [("b.csv", 0, "film 4-0", 1)]
    assert submissions.read_film_partition(spark, f"{scratch}/in", key="d.csv", root=f"{scratch}/gate").count() == 0


def test_stream_gate_older_arrival_never_replaces(spark, scratch):
    src = f"{scratch}/in"
    land(spark, src, "submission_rows", ROWS, ROWS_SCHEMA)
    land(spark, src, "submission_log", [LOG[2], LOG[3]], LOG_SCHEMA)   # the newest a.csv arrives first
    root = f"{scratch}/store"
    jobs.submission_stream_gate(spark, src, root=root)
    land(spark, src, "submission_log", [LOG[0], LOG[1], LOG[4], LOG[5], LOG[6]], LOG_SCHEMA)
    out = jobs.submission_stream_gate(spark, src, root=root)          # restarted from its checkpoint
    batch = submissions.film_submission_gate(spark, src, root=f"{scratch}/batch")
    assert _table(out) == _table(batch)


def test_failure_cases_judge_each_cell_alone(spark, scratch):
    log = [(1, "a.csv", "x", _t(1), HEADER), (2, "b.csv", "x", _t(1), ["", "Name", "rating"])]
    cells = [
        (1, 0, "", "x", "7.7", None), (1, 0, "", "x", "7.7", None), (1, 1, " ", None, "11", None), (1, 2, "a", "b", "-0", None),
        (1, 3, "a", "b", "-" + "9" * 400, None), (1, 4, "a", "b", "9" * 400, None), (1, 5, "a", "b", "+0010", None),
        (2, 0, None, None, " 8", None), (3, 0, None, None, None, None),
    ]
    land(spark, scratch, "submission_log", log, LOG_SCHEMA)
    land(spark, scratch, "submission_rows", cells, ROWS_SCHEMA)
    got = sorted(tuple(r)[:4] for r in submissions.submission_failure_cases(spark, scratch).collect())
    assert got == [
        (1, 0, "name", "not_null"), (1, 0, "rating", "dtype"), (1, 1, "lead_actor", "not_null"), (1, 1, "rating", "le"),
        (1, 3, "rating", "ge"), (1, 4, "rating", "le"), (2, 0, "rating", "dtype"),
    ]


def test_recovery_loads_only_what_differs(spark, scratch):
    source, root = f"{scratch}/in", f"{scratch}/store"
    _land(spark, source)
    log, cells = submissions.submissions(spark, source)
    early = log.where("submission_id in (1, 4)")
    submissions.apply_submissions(spark, early, cells, root)
    late = [(8, "new.csv", "x", _t(5), HEADER), (9, "b.csv", "x", _t(5), HEADER), (10, "a.csv", "x", _t(4), HEADER)]
    # b.csv is submitted again with the same rows, a.csv without any.
    again = [(8, 0, "n", "a", "3", None), (9, 0, "film 4-0", "actor 0", "1", None)]
    submissions.apply_submissions(
        spark, spark.createDataFrame(late + [LOG[5]], LOG_SCHEMA), spark.createDataFrame(again, ROWS_SCHEMA), root, load_from=None)
    files_of_b = {p.name for p in Path(f"{root}/films/submission=b.csv").iterdir()}
    report = lambda: {r["submission"]: (r["action"], r["n_rows"]) for r in submissions.recover_film_loads(spark, root).collect()}
    assert report() == {"a.csv": ("reloaded", 0), "b.csv": ("unchanged", 1), "c.csv": ("unchanged", 0), "new.csv": ("loaded", 1)}
    assert _table(submissions.files.read_films(spark, f"{root}/films")) == [("b.csv", 0, "film 4-0", 1), ("new.csv", 0, "n", 3)]
    assert {p.name for p in Path(f"{root}/films/submission=b.csv").iterdir()} == files_of_b
    assert {a for a, _ in report().values()} == {"unchanged"}
    assert submissions.recover_film_loads(spark, f"{scratch}/nothing").count() == 0


def test_streaming_gate_sends_its_ids_to_the_cells(spark, scratch, monkeypatch):
    _land(spark, scratch)
    plans, apply = [], jobs.apply_submissions

    def noted(spark, log, cells, *args, **kwargs):
        plans.append(cells._jdf.queryExecution().executedPlan().toString())
        return apply(spark, log, cells, *args, **kwargs)

    monkeypatch.setattr(jobs, "apply_submissions", noted)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the log were large
    try:
        out = jobs.submission_stream_gate(spark, scratch, root=f"{scratch}/store")
        batch = submissions.film_submission_gate(spark, scratch, root=f"{scratch}/batch")
        assert _table(out) == _table(batch)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plans and all("BroadcastHashJoin" in p and "SortMergeJoin" not in p for p in plans)
