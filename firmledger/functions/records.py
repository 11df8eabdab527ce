"""Column expressions for splitting a semicolon-delimited record into fields.

``from_csv`` silently repairs malformed quoting and requires the same column order for all rows.
These expressions detect malformed records and let each file's header define the column mapping.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
    when,
)

SEPARATOR = ";"
QUOTE = '"'

# Matches the next field and its separator. A quoted field with escaped (doubled) quotes is matched
# as consecutive quoted segments; an unquoted field must not start with a quote.
_NEXT_FIELD = r'\G((?:"[^"]*")++|(?!")[^;]*);'
_COMPLETE_FIELDS = r'\A(?:(?:(?:"[^"]*+")++|(?!")[^;]*+);)*+'
_UNTERMINATED_FIELD = r'(?:"[^"]*+")*+"[^"]*+'
_NULL_LITERALS = ["", *map("".join, product("nN", "uU", "lL", "lL"))]


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes and stopping at the first malformed field."""
    matched_fields = regexp_extract_all(
        concat(record, lit(SEPARATOR)), lit(_NEXT_FIELD), 1
    )
    return when(record.contains(QUOTE), matched_fields).otherwise(
        split(record, SEPARATOR)
    )


def is_fully_split(record: Column, fields: Column) -> Column:
    """Check whether the fields reconstruct the whole record, meaning its quoting is valid."""
    return array_join(fields, SEPARATOR) == record


def ends_inside_quotes(text: Column) -> Column:
    """Check whether a partial record ends inside a quoted field; null if quoting is malformed."""
    return (
        when(~text.contains(QUOTE), False)
        .when(concat(text, lit(SEPARATOR)).rlike(rf"{_COMPLETE_FIELDS}\z"), False)
        .when(text.rlike(rf"{_COMPLETE_FIELDS}{_UNTERMINATED_FIELD}\z"), True)
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unescaped = replace(
        field.substr(lit(2), length(field) - 2), lit(QUOTE * 2), lit(QUOTE)
    )
    return when(field.startswith(QUOTE), unescaped).otherwise(field)


def blank_to_null(text: Column) -> Column:
    """Convert empty strings and the case-insensitive literal ``null`` to null."""
    return when(~text.isin(_NULL_LITERALS), text)


def parse_header(header: Column) -> Column:
    """Parse a header into column names, ignoring any BOM; null if quoting is malformed."""
    record = regexp_replace(header, "\\A\ufeff", "")
    fields = split_fields(record)
    return when(is_fully_split(record, fields), transform(fields, unquote))


def column_positions(header_names: Column, columns: Sequence[str]) -> Column:
    """Return each column's 1-based header position, or null if any is missing or duplicated."""
    expected = lit(list(columns))
    found = F.filter(header_names, lambda name: array_contains(expected, name))
    positions = transform(
        expected, lambda column: array_position(header_names, column).cast("int")
    )
    return when(sort_array(found) == sort_array(expected), positions)
