"""Exact medians over many ranges, and planets with all their numbers typed."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.errors import PySparkException

from landing import PLANET_SCHEMA, planet
from tidytables.operators import cleaning
from tidytables.operators.medians import exact_medians


def test_medians_equal_brute_force_with_one_key_in_many_ranges(spark):
    rng = random.Random(5)
    values = {"hot": [round(rng.gauss(0, 50), 1) for _ in range(20_001)], "even": [1.0, 1.0, 4.0, 9.0], "one": [-3.5],
              "pair": [2.0, 5.0], "copies": [7.0] * 1000 + [8.0] * 999}
    rows = [(k, v) for k, vs in values.items() for v in vs] + [("hot", None), ("none", None)]
    counts = spark.createDataFrame(rows, "k string, v double").groupBy("k", "v").count()
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps the ranges apart
    try:
        got = {r["k"]: r["median"] for r in exact_medians(counts, "k", "v", "count").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert got == {k: statistics.median(v) for k, v in values.items()}


def test_planet_facts_types_plain_numbers_only(spark):
    columns = [c.split()[0] for c in PLANET_SCHEMA.split(", ")]
    row = dict(zip(columns, planet("p/1/", "unknown", rotation=" 24 "))) | {
        "population": "4,500,000,000", "diameter": "4,500,000,000", "orbital_period": "12.5", "surface_water": "", "gravity": "N/A"}
    raw = spark.createDataFrame([tuple(row[c] for c in columns)], PLANET_SCHEMA)
    got = cleaning.planet_facts(raw, "null").first()
    assert (got["name"], got["rotation_period"], got["population"], got["gravity"]) == (None, 24, 4_500_000_000, "N/A")
    assert got["diameter"] is got["orbital_period"] is got["surface_water"] is None
    with pytest.raises(PySparkException, match="cannot parse whole number: "):
        cleaning.planet_facts(raw).collect()
