"""Text predicates: placeholders and storage keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder values that stand for a missing value in landed records; they
# are matched exactly (case-sensitive, untrimmed) by the cleaning pass.
PLACEHOLDERS = ("unknown", "none", "null", "na", "")

# Values that look like placeholders once trimmed and lower-cased; used to
# profile the variants that the exact cleaning pass keeps.
PLACEHOLDER_LIKE = ("unknown", "none", "null", "na", "n/a", "")

# A name usable as a storage key: starts with a letter or digit, then
# letters, digits, dots, underscores and hyphens (ASCII only).
SAFE_KEY_PATTERN = r"^[A-Za-z0-9][A-Za-z0-9._-]*\z"


def is_placeholder_like(c: Column) -> Column:
    """True when the text, trimmed of spaces and lower-cased, is placeholder-like."""
    return F.lower(F.trim(c)).isin(*PLACEHOLDER_LIKE)


def is_safe_key(c: Column) -> Column:
    """True when the whole text is a safe storage key; false for null."""
    return F.coalesce(c.rlike(SAFE_KEY_PATTERN), F.lit(False))
