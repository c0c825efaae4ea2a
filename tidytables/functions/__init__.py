"""Column functions: parse numbers written as text, recognise placeholders and keys."""

from tidytables.functions.parsing import (
    DECIMAL_PATTERN,
    WHOLE_PATTERN,
    parse_grouped_double,
    parse_int,
    parse_suffixed_int,
    parsed,
)
from tidytables.functions.text import (
    PLACEHOLDERS,
    PLACEHOLDER_LIKE,
    SAFE_KEY_PATTERN,
    is_placeholder_like,
    is_safe_key,
)

__all__ = [
    "DECIMAL_PATTERN",
    "WHOLE_PATTERN",
    "parse_grouped_double",
    "parse_int",
    "parse_suffixed_int",
    "parsed",
    "PLACEHOLDERS",
    "PLACEHOLDER_LIKE",
    "SAFE_KEY_PATTERN",
    "is_placeholder_like",
    "is_safe_key",
]
