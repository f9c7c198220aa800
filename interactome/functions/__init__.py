"""Column-level helpers: missing values, numbers, trimming, lengths and text fields."""

from interactome.functions.text import (
    MISSING_TOKENS,
    PLACEHOLDER_BAIT,
    RESIDUE_MASS,
    WHITESPACE_CLASS,
    clean_run_name,
    estimate_length,
    fill_quantity,
    format_number,
    is_number,
    missing_to_null,
    parse_number,
    quote_field,
    strip_space,
)

__all__ = [
    "MISSING_TOKENS",
    "PLACEHOLDER_BAIT",
    "RESIDUE_MASS",
    "WHITESPACE_CLASS",
    "clean_run_name",
    "estimate_length",
    "fill_quantity",
    "format_number",
    "is_number",
    "missing_to_null",
    "parse_number",
    "quote_field",
    "strip_space",
]
