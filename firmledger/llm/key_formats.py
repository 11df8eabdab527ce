"""Distinguish private keys and signed tokens from random data by validating their structure."""

import base64
import json
import re

# The ASN.1 tags that occur in keys.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
# OID prefixes 1.2.840.113549.1.5 and .1.12, for password-based encryption schemes.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
# OIDs 1.2.840.113549.1.12.10.1.1 and .2, for plain and encrypted key bags in a PKCS #12 store.
_KEY_BAGS = (
    bytes.fromhex("2a864886f70d010c0a0101"),
    bytes.fromhex("2a864886f70d010c0a0102"),
)
# OpenPGP (RFC 9580): the secret-key packet type, its versions and the public-key algorithms.
_SECRET_PACKET, _PACKET_VERSIONS = 5, (4, 5, 6)
_PACKET_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)
_CIPHER_HEADER = re.compile(
    "DEK-Info: [A-Z0-9-]+-CBC,(?P<vector>(?:[0-9A-Fa-f]{16}){1,2})"
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Valid signature sizes in bytes, keyed by the algorithm in the token header (RFC 7518, 8037, 8812).
_RSA_SIZES = range(128, 1025)
_SIGNATURE_SIZES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **dict.fromkeys(["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], _RSA_SIZES),
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not; return empty bytes if invalid."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), b"-_", validate=True
        )
    except ValueError:
        return b""


def from_hex(text: str) -> bytes:
    """Decode a hexadecimal string; return empty bytes if invalid."""
    try:
        return bytes.fromhex(text.removeprefix("0x"))
    except ValueError:
        return b""


def detect_key_kind(data: bytes) -> str | None:
    """Return the private key type, or None for other data, including public keys and certificates."""
    if data.startswith(_OPENSSH_MAGIC):
        return "openssh_key" if _is_openssh_body(data[len(_OPENSSH_MAGIC) :]) else None
    if _is_openpgp_secret(data):
        return "openpgp_key"
    outer = _parse_der_elements(data)
    if [tag for tag, _ in outer] != [_SEQUENCE]:
        return None
    fields = _parse_der_elements(outer[0][1])
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    if tags == [_SEQUENCE, _OCTETS] and _parse_algorithm_oid(values[0]).startswith(
        _PASSWORD_SCHEMES
    ):
        return "encrypted_key"
    if fields[:1] == [(_INTEGER, b"\3")] and tags[1:2] == [_SEQUENCE]:
        return "key_store" if any(bag in values[1] for bag in _KEY_BAGS) else None
    if fields[:1] not in ([(_INTEGER, b"\0")], [(_INTEGER, b"\1")]):
        return None
    if tags[:9] == [_INTEGER] * 9:
        return "rsa_key"
    if tags == [_INTEGER] * 6:
        return "dsa_key"
    if tags[1:2] == [_OCTETS] and 20 <= len(values[1]) <= 72:
        return "ec_key"
    if (
        tags[1:3] == [_SEQUENCE, _OCTETS]
        and _parse_algorithm_oid(values[1])
        and _parse_der_elements(values[2])
    ):
        return "private_key"
    return None


def is_encrypted_pem(headers: str, body: bytes) -> bool:
    """Check that the headers specify a cipher (RFC 1423) and the body is aligned to its block size."""
    cipher_match = _CIPHER_HEADER.search(headers)
    return (
        bool(cipher_match and body)
        and len(body) % len(from_hex(cipher_match["vector"])) == 0
    )


def is_signed_token(token: str) -> bool:
    """Check that ``header.payload.signature`` has a known algorithm and a matching signature size."""
    header, payload, signature = map(from_base64, token.split("."))
    try:
        valid_sizes = _SIGNATURE_SIZES[json.loads(header)["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
    return bool(payload) and len(signature) in valid_sizes


def _parse_der_elements(data: bytes) -> list[tuple[int, bytes]]:
    """Parse DER (tag, content) pairs; return an empty list unless they span the input exactly."""
    elements, offset = [], 0
    while offset + 2 <= len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length > 0x7F:
            length_size = length & 0x7F
            if not 1 <= length_size <= 4:
                return []
            length = int.from_bytes(data[offset : offset + length_size])
            offset = offset + length_size
        elements.append((tag, data[offset : offset + length]))
        offset += length
    return elements if offset == len(data) else []


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    """Return the leading OID of an algorithm identifier, or empty bytes if it is malformed."""
    elements = _parse_der_elements(identifier)
    return elements[0][1] if elements and elements[0][0] == _OBJECT_ID else b""


def _parse_openpgp_packets(data: bytes) -> list[tuple[int, bytes]]:
    """Parse packets as (type, body) pairs; return an empty list unless they span the input exactly."""
    packets, offset = [], 0
    while offset + 2 <= len(data) and data[offset] & 0x80:
        header = data[offset]
        length_field = data[offset + 1 : offset + 6]
        is_legacy = not header & 0x40
        if is_legacy:
            length_size = 1 << (header & 3)
            length = int.from_bytes(length_field[:length_size])
        elif length_field[0] < 192:
            length_size, length = 1, length_field[0]
        elif length_field[0] < 224:
            length_size = 2
            length = int.from_bytes(length_field[:2]) - (192 << 8) + 192
        else:
            length_size = 5
            length = int.from_bytes(length_field[1:])
        start = offset + 1 + length_size
        if start > len(data):
            return []
        offset = start + length
        packets.append(((header & 0x3F) >> (2 if is_legacy else 0), data[start:offset]))
    return packets if offset == len(data) else []


def _is_openpgp_secret(data: bytes) -> bool:
    """Check that the first packet is a secret key: version, creation time, algorithm, key material."""
    return any(
        packet_type == _SECRET_PACKET
        and len(body) > 6
        and body[0] in _PACKET_VERSIONS
        and body[5] in _PACKET_ALGORITHMS
        for packet_type, body in _parse_openpgp_packets(data)[:1]
    )


def _is_openssh_body(body: bytes) -> bool:
    """Check the OpenSSH layout: cipher, KDF, KDF options, key count of 1, public and private key."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(body[offset : offset + 4])
        return offset

    offset = skip_strings(0, 3)
    return body[offset : offset + 4] == b"\0\0\0\1" and skip_strings(
        offset + 4, 2
    ) == len(body)
