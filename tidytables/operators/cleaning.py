"""Replace placeholder strings by null and type columns written as text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidytables.functions.parsing import (
    Parsed,
    parse_grouped_double,
    parse_grouped_int,
    parse_int,
    parse_suffixed_int,
)
from tidytables.functions.text import PLACEHOLDERS

# Columns of person records that hold lists of URLs; the placeholder pass skips them.
PERSON_LIST_COLUMNS = ("films", "species", "vehicles", "starships")


def null_sentinels(
    df: DataFrame,
    sentinels: Iterable[str] = PLACEHOLDERS,
    skip: Iterable[str] = PERSON_LIST_COLUMNS,
) -> DataFrame:
    """Turn exact placeholder strings into null in every string column not skipped.

    The match is exact: case-sensitive and untrimmed, so ``Unknown`` or
    ``" none"`` stay.  Only string columns are touched; lists, numbers and
    timestamps pass through.  Column order is kept and the rewrite is one
    projection, so it fuses with the scan and adds no shuffle.
    """
    values = list(sentinels)
    skipped = set(skip)
    replaced = {
        f.name: F.when(~F.col(f.name).isin(values), F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in skipped
    }
    # A null stays null: ~isin(null) is null, and when() then yields null.
    return df.withColumns(replaced) if replaced else df


def person_parsers(on_error: str) -> dict[str, Parsed]:
    """Parsers of the typed person columns: height, mass and birth year."""
    return {
        "height": parse_int(F.col("height"), on_error),
        "mass": parse_grouped_double(F.col("mass"), ",", on_error),
        "birth_year": parse_suffixed_int(F.col("birth_year"), "BBY", on_error),
    }


def planet_parsers(on_error: str) -> dict[str, Parsed]:
    """Parsers of the typed planet columns: rotation period only."""
    return {"rotation_period": parse_int(F.col("rotation_period"), on_error)}


def replace_columns(df: DataFrame, parsers: Mapping[str, Parsed]) -> DataFrame:
    """Replace each named column by its parsed value, in place."""
    present = {name: p.value for name, p in parsers.items() if name in df.columns}
    return df.withColumns(present) if present else df


def clean_people(
    raw_people: DataFrame,
    on_error: str = "raise",
    sentinels: Iterable[str] = PLACEHOLDERS,
    skip: Iterable[str] = PERSON_LIST_COLUMNS,
) -> DataFrame:
    """Placeholders to null, then typed height (int), mass (double), birth year (int).

    Every row and column is kept.  With ``on_error="raise"`` a value that
    does not parse fails the job when the column is computed; with
    ``"null"`` it becomes null.
    """
    nulled = null_sentinels(raw_people, sentinels, skip)
    return replace_columns(nulled, person_parsers(on_error))


def clean_planets(raw_planets: DataFrame, on_error: str = "raise") -> DataFrame:
    """Type the rotation period as an integer; no placeholder pass, nothing else."""
    return replace_columns(raw_planets, planet_parsers(on_error))


# Planet columns that hold plain whole numbers, with the type that fits their values.
PLANET_NUMBERS = {
    "rotation_period": "int",
    "orbital_period": "int",
    "diameter": "int",
    "surface_water": "int",
    "population": "bigint",
}


def planet_facts(raw_planets: DataFrame, on_error: str = "raise") -> DataFrame:
    """Placeholders to null, then every plain number of a planet typed, as people are cleaned.

    Goes further than :func:`clean_planets`, whose output keeps all other text as landed.
    """
    parsers = {c: parse_grouped_int(c, dtype=dtype, on_error=on_error) for c, dtype in PLANET_NUMBERS.items()}
    return replace_columns(null_sentinels(raw_planets, skip=()), parsers)


def unparsable_values(
    df: DataFrame, parsers: Mapping[str, Parsed], key: list[str]
) -> DataFrame:
    """One row per input row and column whose non-null text does not parse.

    Returns ``key`` columns, ``column_name`` and the offending ``value``.
    Built as one ``stack`` over the parsers, so the input is scanned once.
    """
    present = {n: p for n, p in parsers.items() if n in df.columns}
    if not present:
        raise ValueError("none of the parsed columns is present")
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("value"),
            (~p.ok).alias("bad"),
        )
        for name, p in present.items()
    ]
    return (
        df.select(*key, F.explode(F.array(*entries)).alias("e"))
        .where(F.col("e.bad"))
        .select(*key, "e.column_name", "e.value")
    )
