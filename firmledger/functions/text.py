"""Normalization and fuzzy matching helpers for names, numbers and addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    length,
    lit,
    nullif,
    overlay,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    transform,
    trim,
    upper,
)

_NUM_CODE_POINTS = 0x110000
# Map the two Cyrillic letters with diacritics to their base letters and drop the combining marks.
_DIACRITIC_REPLACEMENTS = {
    "Ё": "Е",
    "Й": "И",
    "\N{COMBINING DIAERESIS}": "",
    "\N{COMBINING BREVE}": "",
}


def normalize_text(text: Column | str) -> Column:
    """Uppercase text and join its alphanumeric tokens with single spaces; null if there are none.

    Cyrillic diacritics are stripped so that composed and decomposed Unicode forms compare equal.
    """
    normalized = upper(text)
    for char, replacement in _DIACRITIC_REPLACEMENTS.items():
        normalized = replace(normalized, lit(char), lit(replacement))
    words = trim(regexp_replace(normalized, r"[^\p{L}\p{N}\p{M}]++", " "))
    return nullif(words, lit(""))


def code_points(text: Column | str) -> Column:
    """Convert text to an array of Unicode code points."""
    return transform(split(text, ""), lambda char: F.ascii(char).cast("bigint"))


def trigram_set(points: Column) -> Column:
    """Return the distinct trigrams, each encoded as an integer. Requires at least 3 code points."""

    def encode_trigram(i: Column) -> Column:
        return (
            points[i] * _NUM_CODE_POINTS + points[i + 1]
        ) * _NUM_CODE_POINTS + points[i + 2]

    return array_distinct(transform(sequence(lit(0), size(points) - 3), encode_trigram))


def deletion_variants(text: Column) -> Column:
    """Return the text and all of its single-character deletions.

    Two strings share a variant if one character is substituted, deleted, inserted or moved.
    """

    def delete_char(position: Column) -> Column:
        return overlay(text, lit(""), position, 1)

    return array_distinct(transform(sequence(lit(1), length(text) + 1), delete_char))
