"""A compressed full-text index over the word ids of one shard."""

import numpy as np

from firmledger.llm import arrays


class WaveletTree:
    """A sequence stored in log2(alphabet_size) bits per symbol that supports rank queries.

    Each level's nodes are stored in one bit vector, zeros first, as in the wavelet matrix of Claude
    and Navarro (2012). A cumulative popcount per 64-bit block gives constant-time rank per level.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for level in range((alphabet_size - 1).bit_length()):
            bits = (symbols >> level) & 1 == 1
            padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
            blocks = np.packbits(padded, bitorder="little").view("<u8")
            block_ranks = arrays.lengths_to_bounds(np.bitwise_count(blocks)).astype(
                np.int32
            )
            self._levels.append((blocks, block_ranks, len(bits) - int(block_ranks[-1])))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int32)
        )

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before each of its end positions."""
        return self._descend(symbols, ends) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for level, (blocks, block_ranks, num_zeros) in enumerate(self._levels):
            block_indices = (positions >> 6).astype(np.intp)
            prefix_bits = blocks.take(block_indices) << (64 - (positions & 63)).astype(
                np.uint64
            )
            rank1 = block_ranks.take(block_indices) + np.bitwise_count(prefix_bits)
            rank0 = positions - rank1
            positions = rank0 + ((symbols >> level) & 1) * (num_zeros + rank1 - rank0)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform and longest common prefix (LCP) array of a set of texts.

    ``text`` holds positive symbols, with a 0 terminating each text; matches never cross a 0.
    Neither the text nor its suffix array is stored.
    """

    def __init__(self, text: np.ndarray):
        counts = np.bincount(text)
        suffixes, lcp = _build_suffix_array(text)
        self._size = len(text)
        self._rows_before = arrays.lengths_to_bounds(counts).astype(np.int32)
        self._transform = WaveletTree(text[suffixes - 1], len(counts))
        self._shared = lcp.astype(np.min_scalar_type(lcp.max()))

    def matching_statistics(
        self, queries: np.ndarray, occurrences: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest match from each position that is indexed at least ``occurrences`` times.

        ``queries`` use the same layout as the indexed texts. Returns the match lengths and the first
        row of each match's interval. Backward search runs on all queries at once; when a match cannot
        be extended, it falls back to the parent interval (Ohlebusch, Gog and Kügel, 2010).
        """
        lengths, rows = np.zeros((2, len(queries)), np.int32)
        prev_smaller = _nearest_smaller(self._shared, -1)
        next_smaller = _nearest_smaller(self._shared, 1)
        pos = np.flatnonzero(queries == 0) - 1
        match_length = np.zeros(len(pos), np.int32)
        interval = np.array([match_length, match_length + self._size])
        while (is_active := queries[pos] != 0).any():
            pos = pos[is_active]
            match_length = match_length[is_active]
            interval = interval[:, is_active]
            symbol = queries[pos]
            extended = self._rows_before[symbol] + self._transform.rank(
                symbol, interval
            )
            is_match = extended[1] - extended[0] >= occurrences
            lengths[pos], rows[pos] = (
                is_match * (match_length + 1),
                is_match * extended[0],
            )

            depths = self._shared[interval]
            depth = depths.max(axis=0)
            parent = np.where(
                depths == depth,
                [prev_smaller[interval[0]], next_smaller[interval[1]]],
                interval,
            )
            pos = pos - (is_match | (match_length == 0))
            match_length = np.where(is_match, match_length + 1, depth)
            interval = np.where(is_match, extended, parent).astype(np.int32)
        return lengths, rows

    def prefix_numbers(self, rows: np.ndarray, length: int) -> np.ndarray:
        """Return an id per row; ids are equal exactly when the first ``length`` symbols match."""
        return np.cumsum(self._shared < length)[rows]


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and return it with the LCP array.

    The LCP array has an extra trailing 0. Each 0 in the text sorts as a distinct symbol.
    """
    size, is_terminator = len(text), text == 0
    keys = np.where(is_terminator, np.arange(size), text.astype(np.int64) + size)
    suffixes, tied = np.arange(size), np.arange(size)
    rank, ranks = np.zeros(size, np.int32), []
    while len(tied):
        order = np.argsort(keys)
        members = suffixes[tied] = suffixes[tied[order]]
        group_bounds = arrays.run_bounds(keys[order])
        group_sizes = np.diff(group_bounds)
        rank[members] = tied[group_bounds[:-1]].repeat(group_sizes)
        tied = tied[(group_sizes > 1).repeat(group_sizes)]
        members = suffixes[tied]
        keys = rank[members].astype(np.int64) * size + rank[members + (1 << len(ranks))]
        ranks.append(rank.copy())
    lcp = np.zeros(size - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks[:-1]))):
        lcp += (rank[suffixes[:-1] + lcp] == rank[suffixes[1:] + lcp]) << level
    return suffixes, np.pad(lcp, 1)


def _nearest_smaller(values: np.ndarray, step: int) -> np.ndarray:
    """Return the index of the nearest smaller value in direction ``step``; zeros map to that end."""
    positions = np.arange(len(values), dtype=np.int32)
    nearest = np.where(values == 0, positions[-1 if step > 0 else 0], positions + step)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
