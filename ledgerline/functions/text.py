"""Text expressions: the combined document string and the three token rules.

All of these are built-in Spark expressions (``concat_ws``, ``lower``,
``regexp_extract_all``), so they run inside whole-stage code generation with
no Python in the hot path.

White space, for every rule, is U+0009..U+000D, U+001C..U+0020, U+0085 and
the Unicode separator category Z.  Java's ``\\s`` is ASCII-only by default,
so the class is spelled out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline import schema

# Character class of white space shared by the token rules and label trimming.
WHITESPACE_CLASS = r"[\t-\r\x1c-\x20\x85\p{Z}]"

# Token rules, applied to lower-cased text; each keeps capture group 1.
#   alphanumeric: runs of ASCII letters and digits followed by white space
#   whitespace:   runs of non-white-space followed by white space
#   words:        runs of two or more Unicode letters, digits or underscores
TOKEN_PATTERNS: dict[str, str] = {
    "alphanumeric": r"([a-z0-9]+)" + WHITESPACE_CLASS,
    "whitespace": r"([^\t-\r\x1c-\x20\x85\p{Z}]+)" + WHITESPACE_CLASS,
    "words": r"([\p{L}\p{N}_]{2,})",
}

TOKEN_RULES: tuple[str, ...] = ("alphanumeric", "whitespace", "words")


def combined_text(columns: Sequence[str] = schema.TEXT_COLUMNS) -> Column:
    """One document per row: the text columns joined by single spaces.

    A missing value becomes the empty string first, so it still adds its
    separator; a bare ``concat_ws`` would skip it.  That matters because a
    token needs trailing white space to count under two of the rules.
    """
    return F.concat_ws(" ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def tokens(text: Column, rule: str = "words") -> Column:
    """Tokens of ``text`` under ``rule``, in order, with repeats.

    A null text gives an empty array, never null.  Letters are lower-cased one by
    one: ``lower`` alone would look at what surrounds a capital sigma and turn a
    dotted capital I into two characters.
    """
    if rule not in TOKEN_PATTERNS:
        raise ValueError(f"unknown token rule {rule!r}; expected one of {TOKEN_RULES}")
    return F.regexp_extract_all(
        F.lower(F.translate(F.coalesce(text, F.lit("")), "Σİ", "σi")), F.lit(TOKEN_PATTERNS[rule]), F.lit(1)
    )


def trim_whitespace(value: Column) -> Column:
    """Strip leading and trailing white space, Unicode spaces included.

    Spark's ``trim`` removes only U+0020.
    """
    return F.regexp_replace(
        value, F.lit(f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"), F.lit("")
    )
