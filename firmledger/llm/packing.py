"""Pack tokenized documents into training sequences with little padding and few splits.

Only documents longer than the window are split. Spark builds a histogram of piece lengths, a
packing plan is solved by non-negative least squares (see ``pack_plan``), and each piece is assigned
to a sequence by its rank among pieces of the same length. Ranks come from a range-partitioned sort,
so skew is not a bottleneck even if a third of all pieces have the same length.
"""

import os
from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from firmledger.llm import arrays
from firmledger.llm.pack_plan import Pattern, plan_patterns
from firmledger.llm.tables import id_or_sentinel, sanitized_text
from firmledger.llm.tasks import (
    SMALL_BATCH_CONF,
    Batches,
    Workspace,
    iter_chunks,
    map_batches,
)
from firmledger.llm.tokenizing import get_shared_encoder
from firmledger.operators.ranking import with_position
from firmledger.runtime import use_default_settings, create_local_df

WINDOW = 4096
_DEFAULT_TOKENIZER = "word_bpe_49k.json"
_ID_BYTES = 4
_ALLOCATION_SCHEMA = (
    "size int, first long, count long, first_sequence long, per_sequence int"
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = WINDOW,
    eos_id: int = 2,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split it into full windows plus a remainder.

    Returns one row per piece with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the token
    ``ids`` encoded as little-endian uint32. The tokenizer file is read on the driver and defaults
    to ``word_bpe_49k.json`` in the ``TOKENIZER_DIR`` directory.

    A null or empty text yields only the EOS token. Every row is a separate document, even with a
    null or duplicate id. No other column is read.
    """
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER)
    tokenizer_json = Path(path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Batches) -> Iterator[Sequence]:
        for chunk in iter_chunks(batches):
            ids, bounds = get_shared_encoder(tokenizer_json).encode(chunk["text"])
            ids = np.insert(ids, bounds[1:], eos_id)
            token_counts = np.diff(bounds) + 1
            piece_counts = -(-token_counts // window)
            row_idx = arrays.parent_indices(arrays.lengths_to_bounds(piece_counts))
            start = arrays.concat_ranges(0, piece_counts) * window
            length = np.minimum(token_counts[row_idx] - start, window)
            offsets = arrays.lengths_to_bounds(length * _ID_BYTES)
            buffers = [
                None,
                pa.py_buffer(offsets),
                pa.py_buffer(ids.astype("<u4", copy=False)),
            ]
            encoded_ids = pa.Array.from_buffers(
                pa.large_binary(), len(row_idx), buffers
            )
            yield chunk["doc_id"].take(row_idx), start, length, token_counts[
                row_idx
            ], encoded_ids

    texts = docs.select(col("doc_id").cast("long"), sanitized_text())
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(texts, tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame, window: int = WINDOW, granule: int = 8, depth: int = 3
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Requires ``doc_id``, ``start`` and a ``length`` that fits the window. For planning, lengths are
    rounded up to a multiple of ``granule``, which bounds the size of the histogram and broadcast
    plan. The least-squares solver combines up to ``depth`` lengths. Pieces of equal length are
    assigned in (id, start) order, null ids last. Existing ``sequence_id`` and ``offset`` columns
    are overwritten.
    """
    if window % granule:
        raise ValueError("the window must be a whole number of granules")
    workspace = Workspace(pieces.sparkSession)
    with use_default_settings(pieces.sparkSession, SMALL_BATCH_CONF):
        indexed = workspace.keep(
            pieces.drop("sequence_id", "offset").select(
                struct("*").alias("piece"),
                monotonically_increasing_id().alias("number"),
                id_or_sentinel("doc_id").alias("owner"),
                "start",
                "length",
                ceil(col("length") / granule).cast("int").alias("size"),
            )
        )
    histogram = np.zeros(window // granule + 1, np.int64)
    for size, count in indexed.groupBy("size").count().take(len(histogram)):
        if size not in range(1, len(histogram)):
            raise ValueError(f"every piece must have 1 to {window} tokens")
        histogram[size] = count
    allocations = create_local_df(
        pieces.sparkSession,
        _iter_allocations(plan_patterns(histogram, depth)),
        _ALLOCATION_SCHEMA,
    )

    slot = col("position") - col("first")
    sequence_id = col("first_sequence") + call_function(
        "div", slot, col("per_sequence")
    )
    offset_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "position")
    assignments = workspace.keep(
        with_position(
            indexed.drop("piece"),
            ["size"],
            ["owner", "start", "number"],
            workspace.keep,
        )
        .join(broadcast(allocations), "size")
        .filter((slot >= 0) & (slot < col("count")))
        .withColumn("sequence_id", sequence_id)
        .withColumn("offset", F.sum("length").over(offset_window) - col("length"))
        .select("number", "sequence_id", "offset")
    )
    workspace.free_all_but(indexed, assignments)
    return indexed.join(assignments, "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``.

    Sequences are padded to the window size unless their length is a power of two, since those can
    be batched with others of the same length without padding.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_len = when(bit_count("tokens") == 1, col("tokens").cast("int")).otherwise(
        window
    )
    padded_ids = rpad(
        ids, padded_len * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            padded_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _iter_allocations(patterns: list[Pattern]) -> Iterator[tuple]:
    """Yield one row per pattern and piece size, mapping a range of piece ranks to sequences."""
    allocated, first_sequence = Counter(), 0
    for sizes, repeats in patterns:
        for size, per_sequence in sizes.items():
            yield size, allocated[
                size
            ], repeats * per_sequence, first_sequence, per_sequence
            allocated[size] += repeats * per_sequence
        first_sequence += repeats
