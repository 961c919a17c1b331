"""A byte-level BPE vocabulary, with merging vectorized over many short pieces."""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from wardcast.llm import batches

# Sentinel for a missing token or a pair that cannot be merged.
NO_TOKEN = np.iinfo(np.int32).max

# The published pre-tokenization regex that GPT-2-style byte-level tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Vocabulary:
    """BPE tokens whose ids are their merge ranks. Every byte needs a token, and merges must reach every token."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.pattern = pattern
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._pairs = pd.Index(batches.mix64(np.array(list(merges), np.uint64)))
        self._merged = np.array([*merges.values(), NO_TOKEN], np.int32)

        merged = self.merge(
            *batches.flatten_bytes(
                pa.array([token for token in ranks if token], pa.binary())
            )
        )
        if merged[merged != NO_TOKEN].tolist() != [
            rank for token, rank in ranks.items() if token
        ]:
            raise ValueError("the vocabulary has tokens that its own merges never form")

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a local ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({b64decode(token): int(rank) for token, rank in lines}, pattern)

    def merge(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode each non-empty piece independently. Return the token id starting at each byte, or ``NO_TOKEN``.

        Each iteration merges the lowest-ranked pair in every unfinished piece, left to right.
        """
        encoded = np.full(len(data), NO_TOKEN, np.int32)
        positions = np.arange(len(data))
        tokens = self._byte_ids[data]
        is_start = np.zeros(len(data), bool)
        is_start[offsets[:-1]] = True
        ranks = self._rank_with_next(tokens, is_start, positions)
        while len(positions):
            min_ranks = batches.reduce_over_runs(
                np.minimum, ranks, np.append(np.flatnonzero(is_start), len(ranks))
            )
            is_active = min_ranks != NO_TOKEN
            finished = np.flatnonzero(~is_active)
            encoded[positions[finished]] = tokens[finished]

            to_merge = np.flatnonzero((ranks == min_ranks) & is_active)
            overlap_start = np.maximum.accumulate(
                np.where(np.diff(to_merge, prepend=-2) > 1, to_merge, 0)
            )
            to_merge = to_merge[(to_merge - overlap_start) & 1 == 0]
            tokens[to_merge], ranks[to_merge], is_active[to_merge + 1] = (
                ranks[to_merge],
                -1,
                False,
            )

            active = np.flatnonzero(is_active)
            positions = positions[active]
            tokens = tokens[active]
            is_start = is_start[active]
            ranks = ranks[active]
            just_merged = np.flatnonzero(ranks == -1)
            for stale in (just_merged, just_merged - 1):
                ranks[stale] = self._rank_with_next(tokens, is_start, stale)
        return encoded

    def _rank_with_next(
        self, tokens: np.ndarray, is_start: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        pairs = tokens[indices].astype(np.uint64) << 32 | tokens.take(
            indices + 1, mode="wrap"
        ).astype(np.uint64)
        ranks = self._merged[self._pairs.get_indexer(batches.mix64(pairs))]
        ranks[is_start.take(indices + 1, mode="wrap")] = NO_TOKEN
        return ranks
