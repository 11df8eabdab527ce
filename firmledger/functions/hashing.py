"""Name-based UUIDs and row fingerprints."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    isnull,
    lit,
    lower,
    overlay,
    replace,
    sha1,
    struct,
    substring,
    translate,
    unhex,
    xxhash64,
)


def uuid5(namespace: str, name: Column) -> Column:
    """Return the lowercase, hyphenated UUIDv5 (RFC 4122) of a string, or null for null input."""
    digest = sha1(concat(lit(uuid.UUID(namespace).bytes), name.cast("binary")))
    variant = translate(
        substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab"
    )
    # Overlay on binary because it is cheap, and right to left so that earlier offsets stay valid.
    formatted = substring(digest.cast("binary"), 1, 32)
    formatted = overlay(formatted, lit(b"-"), 21, 0)
    formatted = overlay(formatted, concat(lit(b"-"), variant.cast("binary")), 17, 1)
    formatted = overlay(formatted, lit(b"-5"), 13, 1)
    return overlay(formatted, lit(b"-"), 9, 0).cast("string")


def uuid_to_bytes(uuid_string: Column | str) -> Column:
    """Convert a 36-character UUID string to 16 bytes to reduce shuffle size."""
    return unhex(replace(uuid_string, lit("-"), lit("")))


def bytes_to_uuid(uuid_binary: Column | str) -> Column:
    """Convert the output of ``uuid_to_bytes`` back to a lowercase, hyphenated UUID string."""
    formatted = lower(F.hex(uuid_binary)).cast("binary")
    for position in (21, 17, 13, 9):
        formatted = overlay(formatted, lit(b"-"), position, 0)
    return formatted.cast("string")


def checksum(columns: Sequence[str], seed: int = 1) -> Column:
    """Return a 64-bit hash for detecting duplicates among rows that share a key.

    The collision probability is 1 in 2^64 per comparison, regardless of table size. Spark's hash
    functions skip nulls, so null flags are hashed too, which makes the comparison null-safe.
    """
    return xxhash64(lit(seed), *columns, *map(isnull, columns))


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash to replace wide grouping columns that are not needed in the output.

    It has more hash bits than the warehouse's UUID keys, and shuffles 16 bytes instead of full
    names and addresses.
    """
    return struct(
        checksum(columns).alias("high"), checksum(columns[::-1], seed=2).alias("low")
    )
