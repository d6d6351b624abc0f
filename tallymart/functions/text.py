"""Expressions for cleaning and parsing source text."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower, lpad, regexp_replace, translate

from tallymart.schema.extracts import TextFormat

_PADDING_CHARACTERS = (" ", r"\t", r"\r", r"\n")
_PADDING = "".join(_PADDING_CHARACTERS)
POSTAL_DIGITS = 5


def clean_text(column: str) -> Column:
    """Trim spaces, tabs and line breaks from a string column, and convert blanks to null.

    Trimming copies the value, so it is skipped in the common case where there is nothing to trim.
    """
    has_trailing_padding = " OR ".join(
        f"endswith(`{column}`, '{c}')" for c in _PADDING_CHARACTERS
    )
    trimmed = f"nullif(btrim(`{column}`, '{_PADDING}'), '')"
    return expr(
        f"if(`{column}` < '!' OR {has_trailing_padding}, {trimmed}, `{column}`)"
    )


def parse(column: str, text_format: TextFormat) -> Column:
    """Parse a string column, returning null for blank or malformed values.

    The regex check is needed because Spark's casts also accept ``1e3``, ``+5`` or a bare year.
    """
    regex = f"^[{_PADDING}]*{text_format.pattern}[{_PADDING}]*\\\\z"
    return expr(
        f"if(`{column}` RLIKE '{regex}', try_cast(`{column}` AS {text_format.type}), NULL)"
    )


def pad_prefix(prefix: Column | str) -> Column:
    """Left-pad a postal prefix with zeros, or truncate a full postal code to its prefix."""
    return lpad(prefix, POSTAL_DIGITS, "0")


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, strip accents and collapse repeated spaces."""
    unaccented = regexp_replace(
        translate(lower(text), *_accented_letters()), r"\p{Mn}", ""
    )
    return regexp_replace(unaccented, " {2,}", " ")


@cache
def _accented_letters() -> tuple[str, str]:
    """Map each precomposed lowercase Latin, Greek and Cyrillic letter to its base letter."""
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, range(0xC0, 0x2000))
        if letter.islower() and not unicodedata.is_normalized("NFD", letter)
    }
    return "".join(base_letters), "".join(base_letters.values())
