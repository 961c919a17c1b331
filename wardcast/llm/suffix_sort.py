"""Two-stage suffix sorting of one block of bytes (Itoh and Tanaka, 1999; Ko and Aluru, 2003)."""

from __future__ import annotations

import numpy as np

from wardcast.llm.batches import (
    sizes_to_offsets,
    sliding_uint64_view,
    run_offsets,
    run_starts,
)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` bytes.

    Only S-type suffixes, which are smaller than their successors, are sorted directly. They are placed at the end
    of the bucket for their first byte. L-type suffixes are placed by induced sorting: each is larger than its
    successor, so an ascending scan of the buckets reaches the successor first and can write the suffix to the next
    free position in its own bucket.
    """
    is_s_type = _s_type_mask(data)
    s_suffixes = _radix_sort_suffixes(data, np.flatnonzero(is_s_type), depth)
    cumulative_l_counts = np.cumsum(np.bincount(data[~is_s_type], minlength=256))
    suffixes = np.empty(len(data), np.int64)
    suffixes[np.arange(len(s_suffixes)) + cumulative_l_counts[data[s_suffixes]]] = (
        s_suffixes
    )

    bucket_offsets = sizes_to_offsets(np.bincount(data, minlength=256))
    next_free = bucket_offsets[:-1].copy()
    follows_l_type = np.concatenate([[False], ~is_s_type])

    def induce(successors: np.ndarray) -> None:
        l_suffixes = successors[follows_l_type[successors]] - 1
        first_bytes = data[l_suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        positions = np.arange(len(l_suffixes)) + np.repeat(
            next_free - sizes_to_offsets(counts)[:-1], counts
        )
        suffixes[positions] = l_suffixes[np.argsort(first_bytes, kind="stable")]
        next_free[:] += counts

    induce(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        bucket_end = bucket_offsets[byte + 1]
        while scan_start < bucket_end:
            scan_end = next_free[byte] if scan_start < next_free[byte] else bucket_end
            induce(suffixes[scan_start:scan_end])
            scan_start = scan_end
    return suffixes


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix length of each suffix and the one listed before it, capped at ``depth`` bytes."""
    words = sliding_uint64_view(data, depth).astype(np.uint64)
    powers_of_256 = 256 ** np.arange(8, dtype=np.uint64)
    lcp = np.full(len(suffixes), depth)
    matching = np.arange(1, len(suffixes))
    lcp[:1] = 0
    for offset in range(0, depth, 8):
        difference = (
            words[offset:][suffixes[matching]] ^ words[offset:][suffixes[matching - 1]]
        )
        mismatches = np.flatnonzero(difference)
        lcp[matching[mismatches]] = (
            offset + 8 - np.searchsorted(powers_of_256, difference[mismatches], "right")
        )
        matching = np.delete(matching, mismatches)
    return np.minimum(
        np.minimum(lcp, depth), len(data) - np.maximum(suffixes, np.roll(suffixes, 1))
    )


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. In a run of equal bytes, the next different byte determines the type."""
    offsets = run_offsets(data)
    is_s_type = np.diff(data[offsets[:-1]].astype(np.int16), append=np.int16(-1)) > 0
    return np.repeat(is_s_type, np.diff(offsets))


def _radix_sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes by MSD radix sort. Each key packs a suffix's tie group number and as many further bytes as fit."""
    words = sliding_uint64_view(data, depth).astype(np.uint64)
    tied = np.arange(len(starts))
    group = np.zeros(len(starts), np.uint64)
    offset = 0
    while offset < depth and len(tied):
        bits = (64 - int(group[-1]).bit_length()) // 8 * 8
        unsorted = starts[tied]
        keys = group << bits | words[offset:][unsorted] >> (64 - bits)
        order = np.argsort(keys)
        starts[tied] = unsorted[order]
        is_group_start = run_starts(keys[order])
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied[still_tied]
        group = is_group_start[still_tied].astype(np.uint64).cumsum()
        offset += bits // 8
    return starts
