"""Encode chunks of texts to token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from tokenizers import Tokenizer

from firmledger.llm import arrays
from firmledger.llm.words import to_terminated_bytes
from firmledger.llm.worker_cache import get_or_create

# Preprocessing config of a tokenizer that lowercases, drops whitespace and encodes word by word.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_MEMORY_BYTES = 32 << 20
# Bytes and token ids budgeted for an average cached word. Longer words just fill the cache sooner.
_WORD_LETTERS, _WORD_IDS = 10, 5
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


class Encoder:
    """Encodes texts exactly as the tokenizer does, without adding special tokens.

    If the tokenizer encodes each word independently, token ids are cached per word, which is many
    times faster. The cache is cleared when it is full.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_wordwise = _is_wordwise(json.loads(tokenizer_json))
        self._memory = _WordCache(_MEMORY_BYTES)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the bounds of each text."""
        if not self._is_wordwise:
            return arrays.flatten_lists(self._encode_each(texts))
        words, bounds = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        id_lists = self._memory.recall(dict_encoded.dictionary, self._encode_each)
        ids, id_bounds = arrays.flatten_lists(id_lists)
        word_indices = dict_encoded.indices.to_numpy()
        token_counts = np.diff(id_bounds)[word_indices]
        return (
            ids[arrays.concat_ranges(id_bounds[word_indices], token_counts)],
            arrays.lengths_to_bounds(token_counts)[bounds],
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode_batch_fast
        batches = (
            texts[start : start + 64].to_pylist() for start in range(0, len(texts), 64)
        )
        encodings = (
            encoding
            for batch in batches
            for encoding in encode(batch, add_special_tokens=False)
        )
        return pa.array((encoding.ids for encoding in encodings), _TOKEN_IDS_TYPE)


class _WordCache:
    """A cache of words and their token ids, in about ``size`` bytes of preallocated arrays.

    Growing the arrays by copying would leave the allocator holding several times their size. Words
    are looked up by their bytes in an open-addressing hash table with a load factor of at most 0.5.
    """

    def __init__(self, size: int):
        capacity = size // (_WORD_LETTERS + 4 * (_WORD_IDS + 2))
        self._letters = np.zeros(capacity * _WORD_LETTERS, np.uint8)
        self._ids = np.zeros(capacity * _WORD_IDS, np.uint32)
        self._bounds = np.zeros((2, capacity), np.int32)
        self._slots = np.zeros(2 * capacity, np.int32)
        self._forget()

    def recall(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of distinct words, encoding only the cache misses."""
        slots = self._slots_of(words)
        is_miss = self._slots[slots] == 0
        misses = words.filter(is_miss)
        cached_ids = pa.ListArray.from_arrays(
            self._bounds[1, : self._count + 1], pa.array(self._ids)
        )
        ids = pa.concat_arrays(
            [encode(misses), cached_ids.take(self._slots[slots[~is_miss]])]
        )
        self._store(slots[is_miss], _words_to_bytes(misses), ids[: len(misses)])
        return ids.take(
            np.where(is_miss, is_miss.cumsum(), len(misses) + (~is_miss).cumsum()) - 1
        )

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        """Find each word's slot by linear probing, or a free slot if the word is not cached."""
        buffers = pa.py_buffer(self._bounds[0]), pa.py_buffer(self._letters)
        cached_words = pa.StringArray.from_buffers(self._count, *buffers)
        slots = np.fromiter(
            map(xxhash.xxh32_intdigest, _words_to_bytes(words)), np.int64
        )
        pending = np.arange(len(words))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self._slots)
            pending = pending[self._slots[slots[pending]] > 0]
            is_collision = pc.not_equal(
                cached_words.take(self._slots[slots[pending]]), words.take(pending)
            )
            pending = pending[is_collision.to_numpy(zero_copy_only=False)]
        return slots

    def _store(
        self, slots: np.ndarray, word_bytes: np.ndarray, id_lists: pa.Array
    ) -> None:
        """Append words and their token ids, or clear the cache if they do not fit.

        If several words collide on a slot, only one is indexed; the rest are re-encoded next time.
        """
        flat_bytes = np.frombuffer(b"".join(word_bytes), np.uint8)
        ids, id_bounds = arrays.flatten_lists(id_lists)
        start, end = self._count, self._count + len(slots)
        bounds = self._bounds[:, [start]] + [
            arrays.lengths_to_bounds(list(map(len, word_bytes))),
            id_bounds,
        ]
        is_full = (bounds[:, -1] > [len(self._letters), len(self._ids)]).any()
        if is_full or end >= self._bounds.shape[1]:
            self._forget()
            return
        self._letters[bounds[0, 0] : bounds[0, -1]] = flat_bytes
        self._ids[bounds[1, 0] : bounds[1, -1]] = ids
        self._bounds[:, start : end + 1] = bounds
        self._slots[slots], self._count = np.arange(start, end), end

    def _forget(self) -> None:
        """Clear the cache, leaving only the empty-word sentinel that all free slots point to."""
        self._slots[:], self._count = 0, 1


def get_shared_encoder(tokenizer_json: str) -> Encoder:
    """Return the encoder reused by a Python worker's tasks, cached until other work evicts it."""
    return get_or_create(tokenizer_json, Encoder, tokenizer_json)


def _words_to_bytes(words: pa.Array) -> np.ndarray:
    return words.cast(pa.binary()).to_numpy(zero_copy_only=False)


def _is_wordwise(config: dict) -> bool:
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORDWISE_SPLITTERS
        and not config["model"].get("dropout")
        and all(
            token == f"<|{token[2:-2]}|>" and token[2:-2].isalpha()
            for token in added_tokens
        )
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where a word-by-word tokenizer always would, minimising distinct words.

    Splits occur at ASCII whitespace, and between an ASCII letter and a full stop or comma. A
    word's initial capital is lowercased, unless a combining accent may follow it.
    """
    content, text_starts = to_terminated_bytes(texts)
    is_space = (content == ord(" ")) | (content - ord("\t") <= ord("\r") - ord("\t"))
    is_letter = (content | 0x20) - ord("a") < 26
    is_start = ~is_space & np.roll(is_space, 1)
    should_lowercase = is_start & is_letter & (np.roll(content, -1) < 0x80)
    is_start |= ((content == ord(".")) | (content == ord(","))) & np.roll(is_letter, 1)
    flat_bytes = (content | should_lowercase.view(np.uint8) * 0x20)[~is_space]
    offsets = np.append(np.flatnonzero(is_start[~is_space]), len(flat_bytes)).astype(
        np.int32
    )
    buffers = pa.py_buffer(offsets), pa.py_buffer(flat_bytes)
    words = pa.StringArray.from_buffers(len(offsets) - 1, *buffers)
    return words, np.searchsorted(np.flatnonzero(is_start), text_starts)
