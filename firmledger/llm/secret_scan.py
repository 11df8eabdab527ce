"""Detect credentials in text using regex patterns and structural validation of encoded data.

Patterns match password assignments, access key ids and long hexadecimal strings. In addition, every
base64 or hex run (single-line, line-wrapped or ASCII-armoured) is treated as a candidate: it is
decoded and reported only if the bytes parse as a private key, a signed token, or text containing
one. This avoids false positives on images, hashes, certificates and truncated example keys.

Each row is scanned independently and in full, without a shuffle. A null or empty text has no
secrets, null and duplicate ids are passed through, and no other column is read.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from firmledger.llm.key_formats import (
    from_base64,
    from_hex,
    is_encrypted_pem,
    is_signed_token,
    detect_key_kind,
)
from firmledger.llm.tasks import map_texts

# Each kind maps to (regex, capture group containing the secret, minimum secret length).
_ASSIGNMENT = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT, re.ASCII | re.IGNORECASE), 2, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]{32,}"), 0, 32),
}
PATTERN_KINDS = tuple(_PATTERNS)

_BASE64_CHAR = "[A-Za-z0-9+/_-]"
# A line break, raw or escaped as in a string literal, plus the next line's indentation.
_LINE_SEPARATOR = r"(?:\r?\n|(?:\\++r)?\\++n)[ \t]*+"
_ARMOURED = (
    rf"-----BEGIN [A-Z0-9 ]+-----(?P<headers>(?:{_LINE_SEPARATOR}[\w-]++: [^\r\n\\]*+){{0,8}}+)"
    r"(?P<body>[A-Za-z0-9+/=\s\\]*+)-----END [A-Z0-9 ]+-----"
)
_LINE, _LAST_LINE = (
    f"{_BASE64_CHAR}{{{width}}}+(?!{_BASE64_CHAR})" for width in ("40,80", "1,39")
)
_WRAPPED_BASE64 = f"(?P<lines>{_LINE}(?:{_LINE_SEPARATOR}{_LINE})*+=?=?)(?:(?<!=){_LINE_SEPARATOR}{_LAST_LINE}=?=?)?"
_BASE64_RUN = re.compile(f"{_BASE64_CHAR}{{40,}}=?=?")
# Do not start a run on the letter of a \n, \r or \t escape sequence.
_BASE64_RUN_START = rf"(?={_BASE64_CHAR}{{40}})(?!(?<=\\)[nrt])"
_ENCODED = re.compile(
    f"{_ARMOURED}|{_BASE64_RUN_START}(?:{_WRAPPED_BASE64}|{_BASE64_RUN.pattern})"
)
_JWT_PATTERN = re.compile(r"(?<![\w-])(?=(e[wy][\w-]++\.[\w-]++\.[\w-]++))", re.ASCII)
_LINE_BREAKS = re.compile(r"\s|\\++[nr]?")
_ARMOUR_CHECKSUM = re.compile("=[A-Za-z0-9+/]{4}$")
# Any text with a reportable secret matches this pattern, so other texts can skip the Python scan.
_PREFILTER_PATTERN = (
    "(?i:password|passwd|secret|token|api_?key)|AKIA|-----BEGIN|[A-Za-z0-9+/_-]{32}"
)


class Secret(NamedTuple):
    """A detected secret's kind and span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_secrets(docs: DataFrame, with_names: bool = False) -> DataFrame:
    """Return each row's ``doc_id`` and its ``secrets`` as (kind, start, end), sorted by start.

    Spans of different kinds may overlap. On ties, ``PATTERN_KINDS`` come first, in that order. An
    assignment's span covers only the value, or starts at the variable name if ``with_names`` is set.
    """
    scan = partial(_scan, with_names=with_names)
    secrets = map_texts(
        docs, scan, "array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return docs.select("doc_id", secrets.alias("secrets"))


def redact_secrets(docs: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``. A null text stays null."""

    def redact(texts: pa.Array) -> list[str | None]:
        return [
            _redact_text(texts[row].as_py(), secrets, placeholder) if secrets else None
            for row, secrets in enumerate(_scan(texts))
        ]

    return docs.withColumn("text", coalesce(map_texts(docs, redact, "string"), "text"))


def find_secrets_in_text(text: str, with_names: bool = False) -> list[Secret]:
    """Return the secrets in a single text, with the same spans and order as ``find_secrets``."""
    pattern_matches = [
        Secret(kind, *match.span(0 if with_names else group))
        for kind, (pattern, group, min_length) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    return sorted(
        [*pattern_matches, *_confirmed(text)], key=lambda secret: secret.start
    )


def _scan(texts: pa.Array, with_names: bool = False) -> list[list[Secret]]:
    secrets_by_row = [[]] * len(texts)
    for row in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
        secrets_by_row[row] = find_secrets_in_text(texts[row].as_py(), with_names)
    return secrets_by_row


def _confirmed(text: str) -> Iterator[Secret]:
    for match in _JWT_PATTERN.finditer(text):
        if is_signed_token(match[1]):
            yield Secret("signed_token", *match.span(1))
    for match in _ENCODED.finditer(text):
        decoded = _decode_candidate(match["body"] or match[0])
        if match["lines"]:
            yield from _find_wrapped_secrets(match, decoded)
        elif match["headers"] and is_encrypted_pem(match["headers"], decoded):
            yield Secret("encrypted_key", *match.span())
        elif kind := _detect_secret_kind(decoded):
            yield Secret(kind, *match.span())


def _find_wrapped_secrets(match: re.Match, decoded: bytes) -> Iterator[Secret]:
    """Check wrapped lines as one secret, then line by line. A short last line may be prose."""
    include_last_line = detect_key_kind(decoded) or (decoded and decoded.isascii())
    group = 0 if include_last_line else "lines"
    if kind := _detect_secret_kind(_decode_candidate(match[group])):
        yield Secret(kind, *match.span(group))
        return
    for line in _BASE64_RUN.finditer(match.string, *match.span()):
        if kind := _detect_secret_kind(_decode_candidate(line[0])):
            yield Secret(kind, *line.span())


def _decode_candidate(candidate: str) -> bytes:
    payload = _ARMOUR_CHECKSUM.sub("", _LINE_BREAKS.sub("", candidate))
    return from_hex(payload) or from_base64(payload)


def _detect_secret_kind(decoded: bytes) -> str | None:
    """Detect a key or recurse into nested encodings. Each layer shrinks by at least a quarter."""
    kind = detect_key_kind(decoded)
    if kind is None and decoded.isascii():
        return next((secret.kind for secret in _confirmed(decoded.decode())), None)
    return kind


def _redact_text(text: str, secrets: list[Secret], placeholder: str) -> str:
    parts, cursor = [], 0
    for secret in secrets:
        if secret.start >= cursor:
            parts += [text[cursor : secret.start], placeholder]
        cursor = max(cursor, secret.end)
    return "".join([*parts, text[cursor:]])
