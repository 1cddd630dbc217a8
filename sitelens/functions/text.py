"""String expressions shared by the company, keyword and matching steps.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: Java's \s, the Unicode
# separators, the information separators U+001C..U+001F and NEXT LINE U+0085.
WHITESPACE_CLASS = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"

# Letters, digits and underscore in the Unicode sense.
WORD_CHARACTER_CLASS = r"[\p{L}\p{N}_]"

# Latin-1 supplement, deleted before tokenising names for the token scorers.
LATIN1_SUPPLEMENT_CLASS = r"[\x{80}-\x{ff}]"

# Markers that stand for a missing value in the company listing.
PLACEHOLDERS = ("Undefined", "null")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove whitespace at both ends, like Python's str.strip()."""
    pattern = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
    return F.regexp_replace(col_of(c), pattern, "")


def normalize_keyword(c: str | Column) -> Column:
    """Company name to quoted search keyword.

    Lower-case, strip, delete everything but letters, digits, ``_ . , -`` and
    space, then wrap in double quotes.  Stripping comes first, so a deleted
    trailing ``&`` leaves its space behind.
    """
    kept = F.regexp_replace(strip(F.lower(col_of(c))), r"[^\p{L}\p{N}_., -]", "")
    return F.concat(F.lit('"'), kept, F.lit('"'))


def unquote(c: str | Column) -> Column:
    """Remove every double-quote character."""
    return F.translate(col_of(c), '"', "")


def remove_literal(c: str | Column, literal: str | None) -> Column:
    """Delete every non-overlapping occurrence of ``literal``, then strip.

    ``None`` leaves the value untouched (not even stripped).
    """
    if literal is None:
        return col_of(c)
    return strip(F.replace(col_of(c), F.lit(literal), F.lit("")))


def space_words(c: str | Column) -> Column:
    """Split on every single space; runs of spaces give empty words."""
    return F.split(col_of(c), " ", -1)


def tokens(c: str | Column) -> Column:
    """Word tokens for the token scorers.

    Delete U+0080..U+00FF, lower-case, and take the maximal runs of letters,
    digits and underscore.  NULL stays NULL.
    """
    cleaned = F.lower(F.regexp_replace(col_of(c), LATIN1_SUPPLEMENT_CLASS, ""))
    return F.regexp_extract_all(cleaned, F.lit(WORD_CHARACTER_CLASS + "+"), F.lit(0))


def sorted_token_string(c: str | Column) -> Column:
    """Tokens sorted by code point and joined by one space."""
    return F.array_join(F.array_sort(tokens(c)), " ")


def is_blank(c: str | Column) -> Column:
    """True for a non-NULL value that is empty after stripping."""
    return strip(c) == F.lit("")
