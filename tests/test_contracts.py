"""The film contract on typed DataFrames and on many submitted tables at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidytables.operators.contracts import FILM_CONTRACT, ContractViolation, report, report_rows, submission_checks, validate


def _failures(df):
    return sorted((r["column_name"], r["check_name"], r["violations"]) for r in report(df, FILM_CONTRACT).collect())


def test_rejections_and_acceptances(spark):
    # The misspelt column leaves one lead_actor missing; a float rating fails its type.
    typo = spark.createDataFrame(
        [("Hunt", None, "Mads", 7.0), ("Riders", "Mads", None, 7.7), ("Chaos", "Mads", None, 11.0)],
        "name string, lead_actorr string, lead_actor string, rating double",
    ).select("name", "lead_actorr", F.coalesce("lead_actor", "lead_actorr").alias("lead_actor"), "rating")
    typo = typo.withColumn("lead_actor", F.when(F.col("name") == "Hunt", None).otherwise(F.col("lead_actor")))
    assert _failures(typo) == [("lead_actor", "not_null", 1), ("rating", "dtype", 1)]
    floats = spark.createDataFrame([("a", "b", 7.0), ("c", "d", 7.7), ("e", "f", 11.0)], "name string, lead_actor string, rating double")
    assert _failures(floats) == [("rating", "dtype", 1)]
    high = spark.createDataFrame([("a", "b", 7), ("c", "d", 8), ("e", "f", 11)], "name string, lead_actor string, rating bigint")
    assert _failures(high) == [("rating", "le", 1)]
    good = spark.createDataFrame([("a", "b", 0), ("c", "d", 8), ("e", "f", 10)], "name string, lead_actor string, rating bigint")
    assert _failures(good) == []
    assert validate(good, FILM_CONTRACT) is good
    with pytest.raises(ContractViolation):
        validate(high, FILM_CONTRACT)


def test_missing_and_extra_columns(spark):
    df = spark.createDataFrame([("a", 1, 2020)], "name string, rating int, year int")
    assert _failures(df) == [("lead_actor", "exists", 1)]
    neg = spark.createDataFrame([("a", "b", -1)], "name string, lead_actor string, rating int")
    assert _failures(neg) == [("rating", "ge", 1)]


def test_submission_checks_on_cells(spark):
    tables = spark.createDataFrame(
        [(1, ["", "name", "lead_actor", "rating"]), (2, ["Name", "lead_actor", "rating"]), (3, ["", "name", "lead_actor"]),
         (4, ["", "name", "lead_actor", "rating"])],
        "submission_id bigint, header array<string>",
    )
    cells = spark.createDataFrame(
        [(1, 0, "a", "b", "7"), (1, 0, "a", "b", "7"), (1, 1, "c", "", "11"), (1, 2, "d", " ", "-1"),
         (2, 0, "a", "b", "8.0"), (3, 0, "a", "b", None)],
        "submission_id bigint, row_index bigint, name string, lead_actor string, rating string",
    )
    got = {(r["submission_id"], r["column_name"], r["check_name"]): r["violations"]
           for r in report_rows(submission_checks(tables, cells, FILM_CONTRACT)).collect()}
    assert got[(1, "lead_actor", "not_null")] == 1
    assert got[(1, "rating", "ge")] == 1 and got[(1, "rating", "le")] == 1
    assert got[(1, "name", "exists")] == 0
    assert got[(2, "name", "exists")] == 1 and (2, "name", "dtype") not in got
    assert got[(2, "rating", "dtype")] == 1 and (2, "rating", "ge") not in got
    assert got[(3, "rating", "exists")] == 1 and (3, "rating", "not_null") not in got
    assert got[(4, "rating", "not_null")] == 0 and got[(4, "rating", "le")] == 0
