"""Parse numbers that landed as text.

Each parser returns a :class:`Parsed` pair of columns: ``value`` (the typed
number, or null) and ``ok`` (true when the text was null or parsed).  A text
that does not parse gives a null value, or fails the job when ``on_error`` is
``"raise"``; the failure is an error raised inside the Spark expression, so
it does not depend on the session's ANSI setting.

All parsers are built from JVM-side expressions (``regexp``, ``try_cast``),
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits, surrounded by optional white space; the
# first group is the number itself.
WHOLE_PATTERN = r"^\s*([+-]?[0-9]+)\s*\z"
# Optional sign, digits with an optional fraction, optional exponent,
# surrounded by optional white space; the first group is the number.
DECIMAL_PATTERN = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*\z"

ON_ERROR = ("raise", "null")


@dataclass(frozen=True)
class Parsed:
    """A parsed column and whether its text was acceptable."""

    value: Column
    ok: Column


def _check_on_error(on_error: str) -> None:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")


def _finish(text: Column, value: Column, on_error: str, what: str) -> Parsed:
    ok = text.isNull() | value.isNotNull()
    if on_error == "raise":
        value = F.when(ok, value).otherwise(
            F.raise_error(F.concat(F.lit(f"cannot parse {what}: "), text))
        )
    return Parsed(value, ok)


def parse_int(c: Column | str, on_error: str = "raise") -> Parsed:
    """Text to a 32-bit integer: trimmed optional sign and digits within int range.

    ``" 183 "`` gives 183; ``"185.5"``, ``"1,200"`` and ``"unknown"`` do not parse.
    """
    _check_on_error(on_error)
    text = F.col(c) if isinstance(c, str) else c
    value = F.regexp_extract(text, WHOLE_PATTERN, 1).try_cast("int")
    return _finish(text, value, on_error, "integer")


def parse_grouped_int(
    c: Column | str, separator: str = ",", dtype: str = "int", on_error: str = "raise"
) -> Parsed:
    """Text to a whole number of ``dtype`` after removing every separator wherever it stands.

    ``"1,000,000"`` gives 1000000; ``"12.5"`` and numbers out of the type's range do not parse.
    """
    _check_on_error(on_error)
    text = F.col(c) if isinstance(c, str) else c
    bare = F.replace(text, F.lit(separator), F.lit(""))
    value = F.regexp_extract(bare, WHOLE_PATTERN, 1).try_cast(dtype)
    return _finish(text, value, on_error, "whole number")


def parse_grouped_double(
    c: Column | str, separator: str = ",", on_error: str = "raise"
) -> Parsed:
    """Text to a double after removing every separator wherever it stands.

    ``"1,250"`` gives 1250.0, ``"1,5"`` gives 15.0, ``"1,234,567.5"`` gives 1234567.5.
    """
    _check_on_error(on_error)
    text = F.col(c) if isinstance(c, str) else c
    bare = F.replace(text, F.lit(separator), F.lit(""))
    value = F.regexp_extract(bare, DECIMAL_PATTERN, 1).try_cast("double")
    return _finish(text, value, on_error, "decimal number")


def parse_suffixed_int(
    c: Column | str, marker: str = "BBY", on_error: str = "raise"
) -> Parsed:
    """Text with a unit marker to an integer, truncating toward zero.

    Every occurrence of the literal ``marker`` is removed, the rest is read as
    a decimal number and truncated: ``"41.9BBY"`` gives 41, ``"-41.9BBY"``
    gives -41.  Another marker, as in ``"4ABY"``, does not parse.
    """
    _check_on_error(on_error)
    text = F.col(c) if isinstance(c, str) else c
    bare = F.replace(text, F.lit(marker), F.lit(""))
    number = F.regexp_extract(bare, DECIMAL_PATTERN, 1).try_cast("double")
    value = number.try_cast("int")
    return _finish(text, value, on_error, f"number with marker {marker}")


def parsed(p: Parsed, name: str) -> Column:
    """The value column of a parse, named."""
    return p.value.alias(name)
