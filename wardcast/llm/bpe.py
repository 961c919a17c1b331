"""Byte-level BPE tokenization implemented as a tree reduction.

Encoded texts form a monoid: merging two encodings gives the encoding of the concatenated texts. Each text is split
in half recursively, the leaves are encoded independently, and adjacent encodings are merged bottom-up.

A merge does not require re-encoding everything. A token sequence is the encoding of its bytes if and only if the same
holds for every adjacent token pair (Berglund and van der Merwe, 2023), so only a window around the split point is
re-encoded. If its outermost tokens are unchanged, so is every pair outside it, and the result is correct; otherwise
the window size doubles. Tokens never cross pre-tokenization boundaries, so windows also stop there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from wardcast.llm import batches
from wardcast.llm.vocabulary import NO_TOKEN, Vocabulary

ENCODED_BYTES, DECODED_TOKENS = 1 << 21, 1 << 20
DECODE_FAN_IN = 32


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, leaf_bytes: int = 256
) -> DataFrame:
    """Add or replace ``token_ids`` with the encoding of the full ``text``, without special tokens.

    Rows are encoded independently with no shuffle, so document ids may be null or duplicated. Null or empty text
    produces no tokens. ``leaf_bytes`` is the maximum leaf size and does not affect the result.
    """
    if leaf_bytes < 1:
        raise ValueError("leaf_bytes must be positive")
    batches.limit_batch_bytes(docs.sparkSession)

    def encode(texts: pa.Array) -> pa.Array:
        chunks = batches.iter_chunk_slices(texts, ENCODED_BYTES)
        return pa.concat_arrays(
            [encode_texts(vocabulary, texts[chunk], leaf_bytes) for chunk in chunks]
        )

    return docs.withColumn("token_ids", arrow_udf(encode, "array<int>")("text"))


def decoded(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null or empty arrays give empty bytes; unknown ids raise an error."""

    def decode(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                decode_ids(vocabulary, ids[chunk])
                for chunk in batches.iter_chunk_slices(ids, DECODED_TOKENS)
            ]
        )

    return arrow_udf(decode, "binary")(token_ids)


def encode_texts(
    vocabulary: Vocabulary, texts: pa.Array, leaf_bytes: int
) -> pa.ListArray:
    """Encode a batch of texts to token ids within a task, reducing all their trees together level by level."""
    data, piece_offsets, text_offsets = _pretokenize(vocabulary.pattern, texts)
    levels = list(_iter_tree_levels(text_offsets, leaf_bytes))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        np.concatenate([piece_offsets, *(middle for _, middle, _ in levels)])
    ] = True
    token_at = _encode_pieces(vocabulary, data, np.flatnonzero(is_boundary))
    for start, middle, end in reversed(levels):
        next_piece = np.searchsorted(piece_offsets, middle, "right")
        low = np.maximum(start, piece_offsets[next_piece - 1])
        high = np.minimum(end, piece_offsets[next_piece])
        needs_merge = low < middle
        _merge_encodings(
            vocabulary,
            data,
            token_at,
            low[needs_merge],
            middle[needs_merge],
            high[needs_merge],
        )
    token_starts = np.flatnonzero(token_at != NO_TOKEN)
    return batches.to_list_array(
        token_at[token_starts], np.searchsorted(token_starts, text_offsets)
    )


def decode_ids(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.BinaryArray:
    """Decode each list of token ids to bytes within a task, concatenating adjacent tokens in a tree reduction."""
    flat_ids, offsets = batches.flatten_lists(ids)
    nodes = vocabulary.tokens.take(flat_ids)
    counts = np.diff(offsets)
    if nodes.null_count:
        raise IndexError("an id is not in the vocabulary")
    while counts.max(initial=0) > DECODE_FAN_IN:
        group_starts = np.flatnonzero(
            batches.concat_ranges(np.zeros_like(counts), counts) % DECODE_FAN_IN == 0
        )
        nodes = pc.binary_join(
            batches.to_list_array(nodes, np.append(group_starts, len(nodes))), b""
        )
        counts = -(-counts // DECODE_FAN_IN)
    return pc.binary_join(
        batches.to_list_array(nodes, batches.sizes_to_offsets(counts)), b""
    )


def _pretokenize(
    pattern: str, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into pieces matching ``pattern``; return the concatenated bytes, piece offsets and text offsets."""
    matches = list(map(regex.compile(pattern).findall, texts.fill_null("").to_pylist()))
    cumulative_counts = batches.sizes_to_offsets(np.array(list(map(len, matches))))
    data, piece_offsets = batches.flatten_bytes(
        pa.array(
            chain.from_iterable(matches), pa.large_string(), size=cumulative_counts[-1]
        )
    )
    return data, piece_offsets, piece_offsets[cumulative_counts]


def _iter_tree_levels(
    offsets: np.ndarray, leaf_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the start, middle and end offsets of the internal nodes at each tree level, top-down."""
    start, end = offsets[:-1], offsets[1:]
    while (needs_split := end - start > leaf_bytes).any():
        start, end = start[needs_split], end[needs_split]
        middle = (start + end) // 2
        yield start, middle, end
        start = np.concatenate([start, middle])
        end = np.concatenate([middle, end])


def _encode_pieces(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Apply ``Vocabulary.merge``, deduplicating the pieces so that each is encoded only once."""
    pieces = batches.to_binary_array(data, offsets).dictionary_encode()
    distinct_data, distinct_offsets = batches.flatten_bytes(pieces.dictionary)
    source_indices = batches.concat_ranges(
        distinct_offsets[pieces.indices.to_numpy()], np.diff(offsets)
    )
    return vocabulary.merge(distinct_data, distinct_offsets)[source_indices]


def _merge_encodings(
    vocabulary: Vocabulary,
    data: np.ndarray,
    token_at: np.ndarray,
    low: np.ndarray,
    middle: np.ndarray,
    high: np.ndarray,
) -> None:
    """Merge the encodings of ``[low, middle)`` and ``[middle, high)``, updating ``token_at`` in place."""
    radius = 4
    while len(middle):
        first = _find_token_start(token_at, np.maximum(middle - radius, low))
        last = _find_token_start(token_at, np.minimum(middle + radius, high) - 1)
        end = last + pc.binary_length(vocabulary.tokens.take(token_at[last])).to_numpy()
        window = batches.concat_ranges(first, end - first)
        offsets = batches.sizes_to_offsets(end - first)
        reencoded = _encode_pieces(vocabulary, data[window], offsets)

        left_stable = (first == low) | (reencoded[offsets[:-1]] == token_at[first])
        right_stable = (end == high) | (
            reencoded[offsets[:-1] + last - first] == token_at[last]
        )
        stable = left_stable & right_stable
        update_mask = np.repeat(stable, end - first)
        token_at[window[update_mask]] = reencoded[update_mask]
        low = low[~stable]
        middle = middle[~stable]
        high = high[~stable]
        radius = 2 * radius


def _find_token_start(token_at: np.ndarray, positions: np.ndarray) -> np.ndarray:
    while (is_continuation := token_at[positions] == NO_TOKEN).any():
        positions = positions - is_continuation
    return positions
