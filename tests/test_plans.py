"""Physical plans: pushdown, pruning, broadcasts and no Python in the hot path."""

from __future__ import annotations

import pytest

from support import plan_text
from tidytables.plans import crawl, people, submissions
from tidytables.sources import files

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize(
    "job",
    [people.clean_people, people.homeworlds, people.homeworlds_current, people.sentinel_profile,
     people.late_person_rows, submissions.validation_report, submissions.infer_submission_types,
     crawl.latest_page_fetch],
    ids=lambda j: j.__name__,
)
def test_no_python_in_plans(spark, data_root, job):
    plan = plan_text(job(spark, str(data_root / "sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_cleaning_is_one_stage(spark, data_root):
    for job in (people.clean_people, people.clean_planets, people.null_sentinels):
        assert "Exchange" not in plan_text(job(spark, str(data_root / "sf0.01")))


def test_homeworlds_broadcasts_a_pruned_planet_scan(spark, data_root):
    plan = plan_text(people.homeworlds(spark, str(data_root / "sf0.01")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "ReadSchema: struct<url:string,name:string>" in plan or "ReadSchema: struct<name:string,url:string>" in plan


def test_unmatched_homeworlds_reads_only_needed_columns(spark, data_root):
    plan = plan_text(people.unmatched_homeworlds(spark, str(data_root / "sf0.01")))
    assert "ReadSchema: struct<url:string>" in plan
    assert "ReadSchema: struct<homeworld:string>" in plan


def test_partition_read_lists_only_its_folder(spark, scratch):
    schema = "row_id bigint, name string, lead_actor string, rating bigint, submission string"
    df = spark.createDataFrame([(0, "a", "x", 1, "k1"), (0, "b", "y", 2, "k2"), (0, "c", "z", 3, "007")], schema)
    files.replace_partitions(df, f"{scratch}/films", "submission")
    plan = plan_text(files.read_films(spark, f"{scratch}/films", ["007"]))
    assert "submission=007" in plan and "submission=k1" not in plan
