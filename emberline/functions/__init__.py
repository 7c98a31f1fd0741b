"""Column-level building blocks: cleaning, strict casts and text normal forms."""

from emberline.functions.cleaning import (
    default_key,
    is_placeholder,
    parse_date_strict,
    standardize_nulls,
    try_bigint,
    try_double,
    typed_value,
)

__all__ = [
    "default_key",
    "is_placeholder",
    "parse_date_strict",
    "standardize_nulls",
    "try_bigint",
    "try_double",
    "typed_value",
]
