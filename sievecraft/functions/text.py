"""Text normalisation as Spark column expressions.

The canonical text of a page drives classification, language detection, hashing and the
length gate.  All steps are built-in regex and string functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.isspace() sees it: U+0009..U+000D, U+001C..U+001F, U+0085 and
# the Unicode separator categories Zs, Zl and Zp.  Java's \s is narrower.
WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"

# Characters kept by symbol stripping: letters, numbers, underscore, space and . , ! ?
SYMBOLS = r"[^\p{L}\p{N}_ .,!?]"


def collapse_whitespace(text: Column) -> Column:
    """Every maximal whitespace run becomes one ASCII space; nothing is trimmed."""
    return F.regexp_replace(text, WS + "+", " ")


def strip_symbols(text: Column) -> Column:
    """Collapse whitespace, then delete every character that is not kept (see SYMBOLS)."""
    return F.regexp_replace(collapse_whitespace(text), SYMBOLS, "")


def normalize_text(text: Column) -> Column:
    """Canonical content: collapse, strip symbols, trim spaces, full Unicode lower-case.

    Missing text gives ''.  Whitespace collapses before symbols are deleted, so 'a - b'
    keeps two spaces.
    """
    return F.lower(F.trim(strip_symbols(F.coalesce(text, F.lit("")))))


def content_hash(content: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of normalised content."""
    return F.md5(content.cast("binary"))


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing whitespace (the WS class), keeping inner runs."""
    return F.regexp_replace(text, rf"^{WS}+|{WS}+$", "")
