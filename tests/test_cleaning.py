"""Placeholder pass and typed cleaning of person and planet records."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from support import plan_text
from tidytables.operators.cleaning import clean_people, clean_planets, null_sentinels, person_parsers, unparsable_values

PEOPLE_SCHEMA = "name string, height string, mass string, birth_year string, homeworld string, films array<string>, n int"


def test_exact_placeholders_become_null(spark):
    rows = [(v, "1", "1", "1BBY", "h", ["unknown"], 1) for v in ["unknown", "none", "null", "na", "", None]]
    rows += [(v, "1", "1", "1BBY", "h", ["unknown"], 2) for v in ["Unknown", "n/a", " none", "x"]]
    df = null_sentinels(spark.createDataFrame(rows, PEOPLE_SCHEMA))
    got = [(r["name"], r["films"], r["n"]) for r in df.collect()]
    assert [g[0] for g in got[:6]] == [None] * 6
    assert [g[0] for g in got[6:]] == ["Unknown", "n/a", " none", "x"]
    assert all(g[1] == ["unknown"] for g in got)
    assert df.columns == spark.createDataFrame([], PEOPLE_SCHEMA).columns


texts = st.one_of(st.none(), st.sampled_from(["unknown", "none", "null", "na", "", "Unknown", " na", "x"]), st.text(max_size=5))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(texts, texts), max_size=8))
def test_null_sentinels_is_idempotent_and_keeps_rows(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    once = null_sentinels(df, skip=())
    twice = null_sentinels(once, skip=())
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)
    assert once.count() == len(rows)


def test_clean_people_types_columns_in_place(spark):
    df = spark.createDataFrame(
        [("Luke", "172", "77", "19BBY", "p/1/", [], 1), ("X", "unknown", "1,358", "41.9BBY", "na", [], 2)],
        PEOPLE_SCHEMA,
    )
    out = clean_people(df, "raise")
    assert out.columns == df.columns
    assert dict(out.dtypes)["height"] == "int"
    assert dict(out.dtypes)["mass"] == "double"
    assert dict(out.dtypes)["birth_year"] == "int"
    rows = {r["n"]: r for r in out.collect()}
    assert (rows[1]["height"], rows[1]["mass"], rows[1]["birth_year"]) == (172, 77.0, 19)
    assert (rows[2]["height"], rows[2]["mass"], rows[2]["birth_year"], rows[2]["homeworld"]) == (None, 1358.0, 41, None)


def test_clean_people_raise_fails_on_bad_value(spark):
    df = spark.createDataFrame([("A", "185.5", "1", "1BBY", "h", [], 1)], PEOPLE_SCHEMA)
    with pytest.raises(Exception, match="cannot parse"):
        clean_people(df, "raise").collect()
    assert clean_people(df, "null").first()["height"] is None


def test_clean_planets_has_no_placeholder_pass(spark):
    df = spark.createDataFrame([("Tatooine", "23", "unknown"), ("Alderaan", "24", ""), ("Naboo", "26", "x")],
                               "name string, rotation_period string, climate string")
    out = clean_planets(df, "raise")
    assert [(r["name"], r["rotation_period"], r["climate"]) for r in out.orderBy("name").collect()] == [
        ("Alderaan", 24, ""), ("Naboo", 26, "x"), ("Tatooine", 23, "unknown")]
    bad = spark.createDataFrame([("P", "unknown")], "name string, rotation_period string")
    with pytest.raises(Exception):
        clean_planets(bad, "raise").collect()


def test_unparsable_values_lists_each_bad_cell(spark):
    df = spark.createDataFrame([("u1", "e1", "12.5", "x", "4ABY"), ("u2", "e2", "1", "2", "3BBY")],
                               "url string, edited string, height string, mass string, birth_year string")
    bad = unparsable_values(df, person_parsers("null"), ["url", "edited"]).collect()
    assert sorted((r["url"], r["column_name"], r["value"]) for r in bad) == [
        ("u1", "birth_year", "4ABY"), ("u1", "height", "12.5"), ("u1", "mass", "x")]


def test_cleaning_adds_no_shuffle(spark):
    df = spark.createDataFrame([("A", "1", "1", "1BBY", "h", [], 1)], PEOPLE_SCHEMA)
    plan = plan_text(clean_people(df, "null"))
    assert "Exchange" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan
