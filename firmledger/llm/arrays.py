"""Helpers for ragged arrays: variable-length lists stored in one flat NumPy array.

``bounds`` holds the n + 1 offsets of n lists: list i is ``bounds[i]:bounds[i + 1]``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_bounds(lengths) -> np.ndarray:
    """Convert list lengths to bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def subdivide(bounds: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each list evenly into chunks of at most ``max_length`` elements.

    Return the chunk bounds and the index of each chunk's parent list.
    """
    lengths = np.diff(bounds)
    chunk_counts = -(-lengths // max_length)
    parents = parent_indices(lengths_to_bounds(chunk_counts))
    starts = (
        bounds[parents]
        + concat_ranges(0, chunk_counts) * lengths[parents] // chunk_counts[parents]
    )
    return np.append(starts, bounds[-1]), parents


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    bounds = run_bounds(sorted_values)
    return sorted_values[bounds[:-1]], np.diff(bounds)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow array of numeric lists into its values and bounds."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_bounds(
        pc.list_value_length(lists).to_numpy()
    )


def to_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )


def to_list_array(parents: np.ndarray, num_lists: int, values) -> pa.ListArray:
    """Build an Arrow array of ``num_lists`` lists from values sorted by parent list index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parents, np.arange(num_lists + 1)), pa.array(values)
    )
