"""Strict parsing of source strings into numbers and dates.

Spark's casts are lenient: they accept ``2020`` as a date and ``NaN`` or ``51.2d`` as a number. A
value is therefore well formed only if it matches the expected format and the cast succeeds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, substring

# Accepted format for each type, ignoring leading and trailing spaces.
_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}",
}


def parse_value(text: Column, data_type: str) -> Column:
    """Cast well-formed text to ``data_type``, normalizing negative zero to zero."""
    value = text.try_cast(data_type)
    return value + 0.0 if data_type == "double" else value


def is_well_formed(text: Column, data_type: str) -> Column:
    """Check whether non-null text is a 32-bit ``int``, a finite ``double`` or a valid ``date``."""
    value = text.try_cast(data_type)
    in_range = (
        F.abs(value) < float("inf") if data_type == "double" else value.isNotNull()
    )
    matches_format = _is_safe_to_cast(text, data_type) | text.rlike(
        rf"\A *+{_TYPE_PATTERNS[data_type]} *+\z"
    )
    return matches_format & coalesce(in_range, lit(False))


def _is_safe_to_cast(text: Column, data_type: str) -> Column:
    """Check a few bytes to rule out malformed input that a lenient cast would accept.

    Casts tolerate padding, prefixes such as ``0x``, suffixes, and dates with missing or extra
    parts. This fast path lets nearly all values skip the regex, which costs more than the cast.
    """

    def byte_at(position: int) -> Column:
        return substring(text.cast("binary"), position, 1)

    has_digit_ends = byte_at(1).between(b"1", b"9") & byte_at(-1).between(b"0", b"9")
    if data_type != "date":
        return has_digit_ends
    return (
        has_digit_ends
        & (octet_length(text) == 10)
        & (byte_at(5) == b"-")
        & (byte_at(8) == b"-")
    )
