"""Vectorised word tokenisation and hashing that avoids creating a Python object per word."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from firmledger.llm.arrays import lengths_to_bounds
from firmledger.llm.worker_cache import get_or_create

# The odd 64-bit constants of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB
# Longer words use xxHash, since polynomial hash collisions modulo 2^64 become easy to construct.
_LONGEST_POLYNOMIAL_WORD = 64
_CACHED_POWERS = 1 << 20


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively, so that each output bit depends on every input bit."""
    hashes = (hashes ^ (hashes >> 30)) * _FIRST_MIXER
    hashes = (hashes ^ (hashes >> 27)) * _SECOND_MIXER
    return hashes ^ (hashes >> 31)


class SpanHashes:
    """Polynomial rolling hash that hashes any span of an array in constant time."""

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        powers, self._inverses = (
            _get_cached_powers() if size < _CACHED_POWERS else _powers(size + 1)
        )
        self._sums = np.zeros(size + 1, np.uint64)
        np.multiply(symbols, powers[1 : size + 1], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each span ``start:end``."""
        return mix_hashes(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        )

    def sliding(self, length: int) -> np.ndarray:
        """Hash each sliding window of this length, in order. Only the high bits are well mixed."""
        hashes = self._sums[length:] - self._sums[:-length]
        hashes *= self._inverses[: len(hashes)]
        return hashes


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    factors = np.ones((2, count), np.uint64)
    factors[0, 1:], factors[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(factors, axis=1, out=factors))


def _get_cached_powers() -> tuple[np.ndarray, np.ndarray]:
    return get_or_create(__name__, _powers, _CACHED_POWERS)


class Words:
    """Word offsets and hashes for a batch of 0-terminated texts. Words are runs of nonzero symbols.

    Word i is ``symbols[starts[i]:ends[i]]``. Text j begins at symbol ``text_starts[j]``, and its
    words are ``bounds[j]:bounds[j + 1]``.
    """

    def __init__(self, symbols: np.ndarray, text_starts: np.ndarray):
        edges = np.flatnonzero(np.diff(symbols != 0, prepend=False))
        self.starts = edges[::2].copy()
        self.ends = edges[1::2].copy()
        self.text_starts = text_starts
        self.bounds = np.searchsorted(self.starts, text_starts)
        self.spans = SpanHashes(symbols)
        self.hashes = self.spans.between(self.starts, self.ends)
        for word_idx in np.flatnonzero(
            self.ends - self.starts > _LONGEST_POLYNOMIAL_WORD
        ):
            word_symbols = symbols[self.starts[word_idx] : self.ends[word_idx]]
            self.hashes[word_idx] = xxhash.xxh3_64_intdigest(word_symbols.tobytes())


def split_on_whitespace(texts: pa.Array, fold_ascii: bool = False) -> Words:
    """Split the bytes of each text on ASCII whitespace, optionally lowercasing A-Z."""
    content, bounds = to_terminated_bytes(texts)
    return Words(_build_byte_symbol_table(fold_ascii).take(content), bounds)


def extract_letter_words(texts: pa.Array, with_digits: bool = False) -> Words:
    """Extract lowercased runs of Unicode letters and marks, with offsets in code points."""
    content, _ = to_terminated_bytes(texts)
    code_points = np.frombuffer(str(content, "utf-8").encode("utf-32-le"), np.uint32)
    symbols = get_or_create(
        __name__, _build_letter_symbol_table, "LMN" if with_digits else "LM"
    ).take(code_points)
    return Words(symbols, lengths_to_bounds(pc.utf8_length(texts).to_numpy() + 1))


def to_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one UTF-8 buffer, each followed by a space, and their bounds within it."""
    content = b" ".join([*encode_utf8(texts), b""])
    return np.frombuffer(content, np.uint8), lengths_to_bounds(
        pc.binary_length(texts).to_numpy() + 1
    )


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


@cache
def _build_byte_symbol_table(fold_ascii: bool) -> np.ndarray:
    all_bytes = bytes(range(256))
    symbols = (
        np.array(list(all_bytes.lower() if fold_ascii else all_bytes), np.uint16) + 1
    )
    symbols[list(b" \t\n\v\f\r")] = 0
    return symbols


def _build_letter_symbol_table(categories: str) -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    symbols = (
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in categories
            else 0
        )
        for character in characters
    )
    return np.fromiter(symbols, np.uint32)
