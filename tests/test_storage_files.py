"""Stage tables, CSV files per name and the film table partitioned by name."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidytables.sources import files
from tidytables.sources.storage import read_table, table_exists, table_path, write_table


def test_write_twice_keeps_only_the_second(spark, scratch):
    write_table(spark.range(5), scratch, ["stage", "t"])
    write_table(spark.range(3), scratch, ["stage", "t"])
    assert sorted(r["id"] for r in read_table(spark, scratch, ["stage", "t"]).collect()) == [0, 1, 2]
    assert table_exists(spark, scratch, ["stage", "t"])
    visible = [n for n in os.listdir(os.path.join(scratch, "stage")) if not n.startswith(("_", "."))]
    assert visible == ["t.parquet"]


def test_failed_write_leaves_old_table_readable(spark, scratch):
    write_table(spark.range(4), scratch, "t")
    bad = spark.range(4).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        write_table(bad, scratch, "t")
    assert sorted(r["id"] for r in read_table(spark, scratch, "t").collect()) == [0, 1, 2, 3]
    assert not [n for n in os.listdir(scratch) if n.startswith("_staging")]


@pytest.mark.parametrize("key", ["", "..", "a/b", ["x", ""]])
def test_bad_table_keys_refused(key):
    with pytest.raises(ValueError):
        table_path("/r", key)


@pytest.mark.parametrize("key", ["../x.csv", "_hidden.csv", "b[1].csv", "top films.csv", "", "a\n"])
def test_unsafe_storage_keys_refused(key):
    with pytest.raises(ValueError):
        files.check_key(key)


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up film titles with commas, quotes, line breaks, padding and non-ASCII text.
    rows = [
        ("007", 0, "River, Winter and Glass", "A", "7"),
        ("007", 1, '"Hollow" Returns', " padded ", "8"),
        ("007", 2, "Tide\nGlass", "Å Ñ", "9"),
        ("films.csv", 0, "NA", "None", "1917"),
        ("films.csv", 1, "", None, "x\r\ny"),
    ]
    df = spark.createDataFrame(rows, "k string, i bigint, name string, lead string, r string")
    files.write_csv_files(df, f"{scratch}/csv", "k", "i", ["name", "lead", "r"])
    schema = T.StructType([T.StructField("row_id", T.LongType())] + [T.StructField(c, T.StringType()) for c in ("name", "lead", "r")])
    back = files.read_csv_files(spark, f"{scratch}/csv", "k", schema)
    got = sorted(tuple(r) for r in back.select("k", "row_id", "name", "lead", "r").collect())
    want = sorted((k, i, n or None, l or None, r or None) for k, i, n, l, r in rows)
    assert got == want
    first = [f for f in os.listdir(f"{scratch}/csv/k=007") if f.startswith("part-")][0]
    with open(f"{scratch}/csv/k=007/{first}", encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") in (",name,lead,r", '"",name,lead,r')
    one = files.read_csv_files(spark, f"{scratch}/csv", "k", schema, ["007"])
    assert {r["k"] for r in one.collect()} == {"007"}


def test_large_csv_tables_start_every_file_with_the_header(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_WRITE_TASK", 10)
    df = spark.range(95).selectExpr("'k' k", "id i", "concat('v', id) v")
    files.write_csv_files(df, scratch + "/csv", "k", "i", ["v"])
    parts = [f for f in os.listdir(f"{scratch}/csv/k=k") if f.startswith("part-")]
    schema = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("v", T.StringType())])
    back = files.read_csv_files(spark, scratch + "/csv", "k", schema)
    assert len(parts) > 1 and sorted(r["row_id"] for r in back.collect()) == list(range(95))
    assert files.read_csv_tables(spark, scratch + "/csv", "k").count() == 95


def test_replace_partitions_touches_only_named_keys(spark, scratch):
    root = f"{scratch}/films"
    schema = "row_id bigint, name string, lead_actor string, rating bigint, submission string"
    files.replace_partitions(spark.createDataFrame([(0, "a", "x", 1, "k1"), (0, "b", "y", 2, "k2")], schema), root, "submission")
    files.replace_partitions(spark.createDataFrame([(0, "c", "z", 3, "k1"), (1, "d", "z", 4, "k1")], schema), root, "submission")
    got = sorted(tuple(r) for r in files.read_films(spark, root).collect())
    assert got == [("k1", 0, "c", "z", 3), ("k1", 1, "d", "z", 4), ("k2", 0, "b", "y", 2)]
    files.replace_partitions(spark.createDataFrame([], schema), root, "submission", spark.createDataFrame([("k2",)], "submission string"))
    assert files.read_films(spark, root, ["k2"]).count() == 0
    assert files.read_films(spark, root, ["k1"]).count() == 2
    assert files.read_films(spark, root, ["never"]).count() == 0


def test_partition_key_007_stays_text(spark, scratch):
    root = f"{scratch}/films"
    schema = "row_id bigint, name string, lead_actor string, rating bigint, submission string"
    files.replace_partitions(spark.createDataFrame([(0, "a", "x", 1, "007")], schema), root, "submission")
    df = files.read_films(spark, root)
    assert dict(df.dtypes)["submission"] == "string"
    assert df.first()["submission"] == "007"


def test_replacement_stopped_between_moves_is_completed(spark, scratch):
    write_table(spark.range(3), scratch, "t")
    # The state a writer leaves when it stops after moving the old table aside.
    os.rename(f"{scratch}/t.parquet", f"{scratch}/_replaced-t.parquet-0a")
    spark.range(5).write.parquet(f"{scratch}/_staging-t.parquet-0a")
    assert read_table(spark, scratch, "t").count() == 5


def test_a_folder_per_key_starts_no_process_per_key(spark, scratch):
    films = spark.range(500).selectExpr("0L row_id", "'a' name", "'b' lead_actor", "id rating", "concat(id, '.csv') submission")
    started = time.perf_counter()
    films.repartition("submission").write.partitionBy("submission").parquet(f"{scratch}/plain")
    plain = time.perf_counter() - started
    for _ in range(2):  # new, then replaced
        started = time.perf_counter()
        files.replace_partitions(films, f"{scratch}/films", "submission")
        assert time.perf_counter() - started < plain / 2
    assert files.read_films(spark, f"{scratch}/films").selectExpr("count(distinct submission)", "count(1)").first()[:] == (500, 500)


def test_partition_keys_of_any_text_read_back(spark, scratch):
    keys = ["a b", "x=1", "50%", "a/b", "[é]", "q'\"?", "007"]
    rows = [(0, "n", "l", i, k) for i, k in enumerate(keys)]
    schema = "row_id bigint, name string, lead_actor string, rating bigint, submission string"
    files.replace_partitions(spark.createDataFrame(rows, schema), f"{scratch}/films", "submission")
    assert {r["submission"]: r["rating"] for r in files.read_films(spark, f"{scratch}/films").collect()} == {k: i for i, k in enumerate(keys)}


def test_failed_load_leaves_partitions_as_they_were(spark, scratch):
    schema = "row_id bigint, name string, lead_actor string, rating bigint, submission string"
    films = spark.createDataFrame([(0, "a", "x", 1, "k1"), (0, "b", "y", 2, "k2")], schema)
    files.replace_partitions(films, f"{scratch}/films", "submission")
    failing = F.when(F.col("submission") == "k2", F.raise_error(F.lit("boom")).cast("string")).otherwise("new")
    with pytest.raises(Exception):
        files.replace_partitions(films.withColumn("name", failing), f"{scratch}/films", "submission")
    assert sorted(r["name"] for r in files.read_films(spark, f"{scratch}/films").collect()) == ["a", "b"]
    assert os.listdir(scratch) == ["films"]


def test_small_files_of_many_partitions_are_read_in_few_tasks(spark, scratch):
    films = spark.range(3000).selectExpr("0L row_id", "'a' name", "'b' lead_actor", "id rating", "concat(id, '.csv') submission")
    files.replace_partitions(films, f"{scratch}/films", "submission")
    back = files.read_films(spark, f"{scratch}/films")
    assert back.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    assert back.exceptAll(films.select(back.columns)).isEmpty() and back.count() == 3000


def test_partition_without_a_column_reads_it_as_null(spark, scratch):
    films = spark.createDataFrame([(0, "a", 7, "k1")], "row_id bigint, name string, rating int, submission string")
    files.replace_partitions(films, f"{scratch}/films", "submission")
    assert files.read_films(spark, f"{scratch}/films").first()[:] == ("k1", 0, "a", None, 7)


def test_stored_csv_with_other_columns_than_asked_for_fails(spark, scratch):
    files.write_csv_files(spark.createDataFrame([("k", 0, "a", "b")], "k string, i bigint, v string, w string"), f"{scratch}/csv", "k", "i", ["v", "w"])
    schema = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("v", T.StringType())])
    with pytest.raises(Exception, match="not 1 columns"):
        files.read_csv_files(spark, f"{scratch}/csv", "k", schema).collect()


def test_keys_of_stored_csv_tables_include_those_without_rows(spark, scratch):
    none = spark.createDataFrame([], "k string, i bigint, v string")
    files.write_csv_files(none, f"{scratch}/csv", "k", "i", ["v"], spark.createDataFrame([("007",), ("a.csv",)], "k string"))
    assert {r["k"] for r in files.stored_keys(spark, f"{scratch}/csv", "k").collect()} == {"007", "a.csv"}
    assert files.read_csv_tables(spark, f"{scratch}/csv", "k").count() == 0
