"""Test column expressions against pure Python references. The malformed inputs are synthetic."""

import datetime as dt
import itertools
import math
import random
import re
import struct
import unicodedata
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds, transform, when

from firmledger.functions import records
from firmledger.functions.dates import explode_range, utc_day
from firmledger.functions.hashing import checksum, fingerprint, uuid5
from firmledger.functions.keys import LOCATION_COLUMNS, NAMESPACES, location_key
from firmledger.functions.numbers import format_plain_decimal
from firmledger.functions.parsing import parse_value, is_well_formed
from firmledger.functions.text import normalize_text, deletion_variants
from firmledger.runtime import create_local_df

VALID_LITERALS = {
    "int": ["1", "01", "+1", "-2147483648", "2147483647", " 15 "],
    "double": ["5", "5.", ".5", "-0", "55.75", "1e308", "1E-400", " 2.5e+3 "],
    "date": [
        "2020-02-29",
        "2021-1-5",
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
        " 2020-11-1 ",
    ],
}
INVALID_LITERALS = [
    "",
    "NaN",
    "inf",
    "Infinity",
    "0x1p3",
    "2020",
    "2020-05",
    "2020-01-01 00:00",
]


@pytest.fixture
def value(spark):
    """Return the input column for expressions passed to ``evaluate_expression``."""
    return col("value")


def evaluate_expression(spark, values, data_type, expression) -> dict:
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", expression).collect())


def generate_typos(text: str) -> set[str]:
    replacements = ["", *"019+-.,eEdfxT: \t\n\x00\x7f\xa0١"]
    edits = itertools.product(range(len(text) + 1), (0, 1), replacements)
    return {
        text[:pos] + replacement + text[pos + num_deleted :]
        for pos, num_deleted, replacement in edits
    }


def reference_parse_value(text: str, data_type: str):
    text = text.strip(" ")
    try:
        if data_type == "int" and set(text) <= set("+-0123456789"):
            return int(text) if -(2**31) <= int(text) < 2**31 else None
        if data_type == "double" and set(text) <= set("+-.eE0123456789"):
            return float(text) if math.isfinite(float(text)) else None
        if data_type == "date" and re.fullmatch(r"\d{4}-\d\d?-\d\d?", text, re.ASCII):
            return dt.date(*map(int, text.split("-")))
    except ValueError:
        return None
    return None


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("data_type", VALID_LITERALS)
def test_only_well_formed_text_is_parsed(spark, value, settings, data_type, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    texts = set().union(
        *map(generate_typos, VALID_LITERALS[data_type] + INVALID_LITERALS)
    )
    texts = texts.union(
        *map(generate_typos, random.Random(1).sample(sorted(texts), 20))
    )
    is_valid = is_well_formed(value, data_type)
    result_col = F.struct(is_valid, when(is_valid, parse_value(value, data_type)))
    parsed = {text: reference_parse_value(text, data_type) for text in texts}
    expected = {text: (parsed[text] is not None, parsed[text]) for text in texts}
    assert evaluate_expression(spark, texts, "string", result_col) == expected


def test_negative_zero_is_normalized(spark, value):
    formatted = parse_value(value, "double").cast("string")
    assert evaluate_expression(spark, ["-0", "-0.0e5"], "string", formatted) == {
        "-0": "0.0",
        "-0.0e5": "0.0",
    }


@pytest.mark.parametrize("key", ["org_sk", "geo_sk"])
def test_uuid5_matches_standard_library(spark, value, key):
    names = ["", " ", "Ромашка", "😀", "x" * 5000, *map(str, range(300))]
    expected = {
        name: str(uuid.uuid5(uuid.UUID(NAMESPACES[key]), name)) for name in names
    }
    actual = evaluate_expression(
        spark, [*names, None], "string", uuid5(NAMESPACES[key], value)
    )
    assert actual == expected | {None: None}


def test_doubles_are_formatted_as_shortest_plain_decimal(spark, value):
    rng = random.Random(2)
    numbers = [
        0.0,
        55.0,
        -55.75,
        1e-4,
        1e7,
        2e23,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
    ]
    numbers += [round(rng.uniform(-180, 180), rng.randrange(17)) for _ in range(2000)]
    expected = {
        number: format(Decimal(repr(number)).normalize(), "f") for number in numbers
    }
    assert (
        evaluate_expression(spark, numbers, "double", format_plain_decimal(value))
        == expected
    )


def test_finite_doubles_round_trip_through_plain_decimal(spark, value):
    doubles = struct.unpack("2000d", random.Random(3).randbytes(16000))
    formatted = evaluate_expression(
        spark, filter(math.isfinite, doubles), "double", format_plain_decimal(value)
    )
    assert all(
        float(text) == number and "e" not in text.lower()
        for number, text in formatted.items()
    )


def test_location_key_concatenates_fields_without_separator(spark):
    schema = ", ".join(
        f"{name} {'double' if len(name) == 3 else 'string'}"
        for name in LOCATION_COLUMNS
    )
    location_df = create_local_df(
        spark, [("Север", None, "", "г", "007", 55.0, 0.0001)], schema
    )
    expected = uuid.uuid5(uuid.UUID(NAMESPACES["geo_sk"]), "Север__null__г007550.0001")
    assert location_df.select(location_key()).first().geo_sk == str(expected)


@pytest.mark.parametrize("hashed", [checksum, fingerprint])
def test_hashes_distinguish_nulls_and_field_boundaries(spark, hashed):
    pairs = list(itertools.product([None, "", "a", "ab", "b"], repeat=2))
    df = create_local_df(spark, pairs * 2, "first string, second string")
    assert df.select(hashed(df.columns)).distinct().count() == len(pairs)


def reference_parse_record(text: str) -> list[str] | None:
    """Parse a record into fields character by character. Return None if its quoting is malformed."""
    fields, state = [""], "start"
    for char in text:
        if char == ";" and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif char != '"' and state == "closed":
            return None
        else:
            fields[-1] += char
            state = {"start": "bare", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else fields


def test_record_splitting_matches_reference_parser(spark, value):
    char_sequences = (itertools.product('я;"\n', repeat=size) for size in range(7))
    texts = [
        *map("".join, itertools.chain(*char_sequences)),
        '"' + 'a""' * 20_000 + '";b',
    ]
    fields = records.split_fields(value)
    parsed_fields = when(
        records.is_fully_split(value, fields), transform(fields, records.unquote)
    )
    assert evaluate_expression(spark, texts, "string", parsed_fields) == {
        text: reference_parse_record(text) for text in texts
    }


def test_only_empty_strings_and_null_literals_become_null(spark, value):
    non_null_values = [" ", " null", "nul", "nulls", "None"]
    actual = evaluate_expression(
        spark,
        ["", "null", "NuLL", *non_null_values],
        "string",
        records.blank_to_null(value),
    )
    assert actual == dict.fromkeys(["", "null", "NuLL"]) | dict(
        zip(non_null_values, non_null_values)
    )


def test_normalize_text_ignores_case_punctuation_and_unicode_form(spark, value):
    name = 'ООО  "Ёлочный-край" '
    texts = [name, name.lower(), unicodedata.normalize("NFD", name)]
    actual = evaluate_expression(
        spark, [*texts, " - "], "string", normalize_text(value)
    )
    assert actual == dict.fromkeys(texts, "ООО ЕЛОЧНЫИ КРАИ") | {" - ": None}


def test_texts_within_one_edit_share_a_deletion_variant(spark, value):
    similar = ["12345", "12395", "1245", "123456", "13245"]
    dissimilar = ["12999", "123"]
    variants = evaluate_expression(
        spark, similar + dissimilar, "string", deletion_variants(value)
    )
    assert [
        text
        for text in similar + dissimilar
        if set(variants[text]) & set(variants["12345"])
    ] == similar


def test_explode_range_returns_no_rows_for_reversed_bounds(spark):
    ranges_df = create_local_df(
        spark, [(5, 3), (7, 8), (None, 1)], "first int, last int"
    )
    numbers = ranges_df.select(explode_range(col("first"), col("last"))).collect()
    assert [number for (number,) in numbers] == [7, 8]


def test_utc_day_ignores_session_time_zone(spark, value, settings):
    settings({"spark.sql.session.timeZone": "Asia/Kamchatka"})
    days = evaluate_expression(
        spark, [-1, 86_399], "bigint", utc_day(timestamp_seconds(value))
    )
    assert days == {-1: dt.date(1969, 12, 31), 86_399: dt.date(1970, 1, 1)}
