"""Canonical string formatting for doubles, so that keys derived from them are stable."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    format_string,
    greatest,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    rtrim,
    substring_index,
    transform,
    when,
)

# Distinct decimals with up to this many digits always parse to distinct doubles.
_SAFE_DIGITS = 15


def format_plain_decimal(number: Column) -> Column:
    """Format a finite double as the shortest round-trip decimal string without an exponent.

    For example ``55``, ``55.75`` and ``0.0001``, where a cast gives ``55.0`` and ``1.0E-4``.
    """
    text = number.cast("string")
    is_short_decimal = ~text.contains("E") & (length(text) <= _SAFE_DIGITS)
    # Wrap in a one-element array so that the expensive formatting is evaluated once and reused.
    expanded = transform(
        array(_format_shortest_scientific(number)), _scientific_to_decimal
    )[0]
    return when(is_short_decimal, regexp_replace(text, r"\.0\z", "")).when(
        ~is_short_decimal, expanded
    )


def _format_shortest_scientific(number: Column) -> Column:
    candidates = [
        format_string(f"%.{digits - 1}e", number) for digits in (1, 15, 16, 17)
    ]
    return coalesce(
        *(when(text.try_cast("double") == number, text) for text in candidates)
    )


def _scientific_to_decimal(scientific: Column) -> Column:
    digits = regexp_replace(scientific, r"[-.]|0*e.*", "")
    point_position = substring_index(scientific, "e", -1).try_cast("int") + 1
    zero = lit("0")
    padded = concat(
        repeat(zero, 1 - point_position),
        digits,
        repeat(zero, point_position - length(digits)),
    )
    unsigned_decimal = overlay(
        padded, lit("."), greatest(point_position, lit(1)) + 1, 0
    )
    return concat(
        regexp_extract(scientific, r"\A-?", 0), rtrim(unsigned_decimal, lit("."))
    )
