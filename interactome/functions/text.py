"""Scalar column functions shared by every pipeline.

All of them return JVM-side expressions, so they stay inside whole-stage code
generation; none of them needs Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell texts that a tab-separated report export uses for "no value"
# (the default missing-value tokens of the common CSV readers).
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Bait label written for runs that nobody has labelled yet.
PLACEHOLDER_BAIT = "[INSERT BAIT]"

# Average mass of one amino-acid residue in daltons; weight // 110 estimates length.
RESIDUE_MASS = 110

# Code points stripped from keys: Unicode white space plus the ASCII
# separators 0x1C-0x1F (what str.strip() removes).
WHITESPACE_CODEPOINTS = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x1C, 0x1D, 0x1E, 0x1F, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE_CHARS = "".join(chr(c) for c in WHITESPACE_CODEPOINTS)
# The same set as a regular-expression class that Java and RE2 both read.
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{c:04X}}}" for c in WHITESPACE_CODEPOINTS) + "]"

# A number: optional space, sign, digits with optional fraction or a fraction
# alone, optional exponent, optional space.  Group 1 is the number itself.
NUMBER_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str) -> Column:
    """Null when the whole cell is one of ``MISSING_TOKENS`` (or already null)."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def strip_space(c: Column | str) -> Column:
    """Remove surrounding Unicode white space (tabs, no-break spaces...).

    A character-set trim, not a regular expression: it runs on the raw UTF-8
    bytes inside generated code.
    """
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def is_number(c: Column | str) -> Column:
    """True when the text reads as a decimal number under ``NUMBER_PATTERN``.

    Spark's own cast is more lenient (``1d``, ``0x1p3``, ``NaN``), so the text
    is checked first.  Null for null input.
    """
    return _col(c).rlike(NUMBER_PATTERN)


def parse_number(c: Column | str) -> Column:
    """The text as a double, or null when it is not a number (one regex evaluation)."""
    found = F.regexp_extract(_col(c), NUMBER_PATTERN, 1)
    return F.when(found != "", found.try_cast("double"))


def estimate_length(weight: Column | str, residue_mass: int = RESIDUE_MASS) -> Column:
    """Sequence length estimated as floor(weight / residue_mass); null stays null."""
    return F.floor(_col(weight) / F.lit(residue_mass)).cast("double")


def fill_quantity(c: Column | str, value: float = 0.0) -> Column:
    """Replace a missing (null or NaN) quantity by ``value``."""
    c = _col(c)
    return F.coalesce(F.nanvl(c, F.lit(value)), F.lit(value))


def clean_run_name(c: Column | str, remove: str) -> Column:
    """Delete every occurrence of the literal ``remove`` from a run name."""
    return F.replace(_col(c), F.lit(remove), F.lit(""))


def quote_field(c: Column | str) -> Column:
    """Quote a tab-separated field holding a tab, quote or line break; double inner quotes."""
    c = _col(c)
    return F.when(
        c.rlike('[\t"\r\n]'),
        F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')),
    ).otherwise(c)


def format_number(c: Column | str) -> Column:
    """Shortest decimal text of a double that reads back exactly (``1.0``, ``1.0E7``)."""
    return _col(c).cast("double").cast("string")


def sql_missing_to_null(column: str) -> str:
    """DuckDB/ANSI SQL text of :func:`missing_to_null` for one column."""
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    return f"CASE WHEN {column} IN ({tokens}) THEN NULL ELSE {column} END"


def sql_strip_space(expr: str) -> str:
    """DuckDB SQL text of :func:`strip_space`."""
    return f"regexp_replace({expr}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def sql_parse_number(expr: str) -> str:
    """DuckDB SQL text of :func:`parse_number`."""
    return (
        f"CASE WHEN regexp_matches({expr}, '{NUMBER_PATTERN}') "
        f"THEN TRY_CAST(regexp_extract({expr}, '{NUMBER_PATTERN}', 1) AS DOUBLE) END"
    )
