"""Latent semantic analysis (LSA) of a benchmark's terms, using a distributed randomised SVD.

The vocabulary is limited to benchmark terms, since only they can make a passage similar to it. This
bounds the size of every matrix that is collected or sent to tasks, regardless of corpus size.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from firmledger.llm import arrays
from firmledger.llm.benchmark import PASSAGE_WORDS, Benchmark, split_normalized_words
from firmledger.llm.tables import sanitized_text
from firmledger.llm.tasks import (
    Batches,
    Workspace,
    iter_chunks,
    map_batches,
    sum_arrays,
)

MAX_COLUMNS = 1 << 15
_PACKED_TERM = np.dtype("<u2")
_OVERSAMPLING = 16
_ROWS_PER_BLOCK = 64


class Vocabulary:
    """A mapping from words to the columns of a TF-IDF matrix, capped at ``MAX_COLUMNS``.

    If there are more words than columns, rarer words share the second half of the columns. No word
    is dropped, so an item that has only rare words can still be retrieved.
    """

    def __init__(self, words: np.ndarray):
        hashes, counts = arrays.value_counts(words)
        self._words = pd.Index(hashes[np.argsort(-counts, kind="stable")])
        ranks = np.arange(len(hashes))
        half = MAX_COLUMNS // 2
        self._columns = np.append(np.minimum(ranks, half + ranks % half), -1)
        self._size = min(len(hashes), MAX_COLUMNS)

    def __len__(self) -> int:
        return self._size

    def columns_of(self, words: np.ndarray) -> np.ndarray:
        """Return each word's column index, or -1 if it is out of vocabulary."""
        return self._columns[self._words.get_indexer(words)]


@dataclass(frozen=True)
class LatentSpace:
    """IDF-weighted term vectors, with a trailing zero vector for out-of-vocabulary words."""

    terms: Vocabulary
    vectors: np.ndarray

    def embed(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the projected TF-IDF vector for each short passage of word hashes."""
        terms = np.append(self.terms.columns_of(words), -1)
        embeddings = np.zeros((len(bounds) - 1, self.vectors.shape[1]), np.float32)
        for offset in range(np.diff(bounds).max(initial=0)):
            positions = bounds[:-1] + offset
            embeddings += self.vectors.take(
                terms[np.where(positions < bounds[1:], positions, -1)], axis=0
            )
        return embeddings


def fit_latent_space(
    docs_df: DataFrame,
    benchmark: Benchmark,
    rank: int,
    sample_passages: int | None = None,
) -> LatentSpace:
    """Fit a latent space by truncated SVD of the TF-IDF matrix of benchmark and corpus passages.

    Document frequencies and the SVD use all corpus passages, whose total weight equals that of the
    benchmark passages. If ``sample_passages`` is set, the SVD uses a hash-based sample of about that
    size. Each term vector is rescaled so its norm equals its IDF: the SVD alone gives rare terms
    such small norms that the words around a passage would dominate its window's embedding.

    Texts are tokenised once. Later passes read only the stored term ids of each passage.
    """
    spark = docs_df.sparkSession
    terms = Vocabulary(benchmark.words)

    def encode_passages(batches: Batches) -> Iterator[Sequence]:
        for chunk in iter_chunks(batches):
            yield [_pack_terms(terms, *_passages(chunk["text"]))]

    benchmark_table = pa.table(
        {"terms": _pack_terms(terms, benchmark.words, benchmark.bounds)}
    )
    with Workspace(spark) as workspace:
        corpus_df = workspace.keep(
            map_batches(
                docs_df.select(sanitized_text()), encode_passages, "terms binary"
            )
        )
        counts = sum_arrays(
            corpus_df, partial(_document_frequencies, len(terms)), (len(terms) + 1,)
        )
        num_passages = int(counts[-1])
        idf = np.log((num_passages + 2) / (counts[:-1] + 1))
        if sample_passages is not None and sample_passages < num_passages:
            corpus_df = corpus_df.where(
                pmod(xxhash64("terms"), lit(num_passages)) < sample_passages
            )
            num_passages = sample_passages
        rows = corpus_df.withColumn(
            "norm", lit(math.sqrt(len(benchmark_table) / max(num_passages, 1)))
        )
        rows = rows.union(
            spark.createDataFrame(benchmark_table).withColumn("norm", lit(1.0))
        )
        _, components = randomized_svd(
            rows, len(terms), rank, unpack=partial(_tf_idf, idf)
        )
    components /= np.linalg.norm(components, axis=1, keepdims=True) + 1e-12
    vectors = np.pad(idf[:, None] * components, ((0, 1), (0, 0)))
    return LatentSpace(terms, np.ascontiguousarray(vectors, np.float32))


def randomized_svd(
    rows: DataFrame,
    columns: int,
    rank: int,
    power_steps: int = 1,
    seed: int = 0,
    unpack: Callable[[Batches], Batches] = iter,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right singular vectors of sparse ``terms``/``weights`` rows.

    Uses the subspace iteration of Halko, Martinsson and Tropp (2011). Each step is one pass in which
    every task multiplies its own rows, so the matrix is never collected. For rows stored in another
    format, ``unpack`` produces those two columns inside the tasks.
    """

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        product_fn = partial(_gram_product, np.ascontiguousarray(basis, np.float32))
        return sum_arrays(
            rows, lambda batches: product_fn(unpack(batches)), basis.shape
        )

    basis = np.random.default_rng(seed).normal(
        size=(columns, min(rank + _OVERSAMPLING, columns))
    )
    for _ in range(power_steps):
        basis, _ = np.linalg.qr(multiply_by_gram(basis))
    eigenvectors, eigenvalues, _ = np.linalg.svd(
        basis.T @ multiply_by_gram(basis), hermitian=True
    )
    return np.sqrt(eigenvalues[:rank]), basis @ eigenvectors[:, :rank]


def _gram_product(basis: np.ndarray, batches: Batches) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, densifying each block of rows over only the terms it uses."""
    product = np.zeros_like(basis)
    for batch in batches:
        terms, bounds = arrays.flatten_lists(batch["terms"])
        row_indices = arrays.parent_indices(bounds)
        weights = arrays.flatten_lists(batch["weights"])[0]
        for start in range(0, batch.num_rows, _ROWS_PER_BLOCK):
            block = slice(*bounds.take([start, start + _ROWS_PER_BLOCK], mode="clip"))
            col_indices, block_terms = pd.factorize(terms[block])
            dense = np.zeros((_ROWS_PER_BLOCK, len(block_terms)), np.float32)
            dense[row_indices[block] - start, col_indices] = weights[block]
            product[block_terms] += dense.T @ (dense @ basis[block_terms])
    return product


def _passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_normalized_words(texts)
    return words.hashes, arrays.subdivide(words.bounds, PASSAGE_WORDS)[0]


def _pack_terms(terms: Vocabulary, words: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the column indices of each passage's in-vocabulary words into a binary value."""
    term_ids = terms.columns_of(words)
    offsets = arrays.lengths_to_bounds(term_ids >= 0)[bounds] * _PACKED_TERM.itemsize
    buffers = offsets.astype(np.int32), term_ids[term_ids >= 0].astype(_PACKED_TERM)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def _term_counts(packed: pa.Array) -> Sequence[np.ndarray]:
    """Return passage indices, term ids and term frequencies, sorted by passage and term."""
    bounds = arrays.lengths_to_bounds(
        pc.binary_length(packed).to_numpy() // _PACKED_TERM.itemsize
    )
    term_ids = np.frombuffer(
        b"".join(packed.to_numpy(zero_copy_only=False)), _PACKED_TERM
    )
    pairs, counts = arrays.value_counts(
        (arrays.parent_indices(bounds) << 32) + term_ids
    )
    return pairs >> 32, pairs.astype(np.int32), counts


def _document_frequencies(columns: int, batches: Batches) -> np.ndarray:
    """Count the passages containing each term; the last element is the total passage count."""
    totals = np.zeros(columns + 1)
    for batch in batches:
        totals[:-1] += np.bincount(_term_counts(batch["terms"])[1], minlength=columns)
        totals[-1] += batch.num_rows
    return totals


def _tf_idf(idf: np.ndarray, batches: Batches) -> Batches:
    """Yield the ``terms`` and TF-IDF ``weights`` of each packed passage, scaled to its ``norm``."""
    for batch in batches:
        passage_indices, term_ids, counts = _term_counts(batch["terms"])
        weights = counts * idf[term_ids]
        l2_norms = np.sqrt(np.bincount(passage_indices, weights**2))
        weights *= batch["norm"].to_numpy()[passage_indices] / l2_norms[passage_indices]
        columns = term_ids, weights.astype(np.float32)
        list_arrays = [
            arrays.to_list_array(passage_indices, batch.num_rows, column)
            for column in columns
        ]
        yield pa.record_batch(list_arrays, ["terms", "weights"])
