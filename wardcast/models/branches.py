"""Executor-side routines for squared-error regression trees: histogram building, split finding and traversal.

``bins`` has one row per stay and one column per feature. ``sums`` is complex-valued, so a single pass accumulates
both the bootstrap weights (real part) and the weighted lengths of stay in days (imaginary part).
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, factorial
from typing import NamedTuple

import numpy as np

# A node's right child is at index ``left + 1``. For a leaf, ``left`` is 0.
NODE = np.dtype(
    [
        ("days", "f8"),
        ("depth", "u1"),
        ("left", "i4"),
        ("feature", "u2"),
        ("cut", "u2"),
        ("gain", "f4"),
    ]
)
# Rows per block when building histograms, sized to fit in the CPU cache.
BLOCK_ROWS = 128

_POISSON_CDF = np.cumsum([exp(-1) / factorial(k) for k in range(18)])


class Split(NamedTuple):
    """A split that sends rows left if their bin for ``feature`` is at most ``cut``. Tuples are (left, right)."""

    feature: int
    cut: int
    gain: float
    draws: tuple[float, float]
    days: tuple[float, float]


@dataclass(frozen=True)
class Splitter:
    """A histogram-based tree builder. ``starts`` holds each feature's histogram offset, then the total bin count."""

    starts: np.ndarray
    max_depth: int
    min_leaf_rows: int

    def histogram(
        self, bins: np.ndarray, sums: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Build each feature's cumulative histogram over ``rows``. Histograms can be added and subtracted."""
        bin_sums = np.zeros(self.starts[-1], complex)
        for offset in range(0, len(rows), BLOCK_ROWS):
            block = rows[offset : offset + BLOCK_ROWS]
            np.add.at(
                bin_sums,
                (bins[block] + self.starts[:-1]).ravel(),
                sums[block].repeat(bins.shape[1]),
            )
        bin_sums[self.starts[1:-1]] -= bin_sums[: self.starts[1]].sum()
        return bin_sums.cumsum()

    def may_split(self, weight: float, depth: int) -> bool:
        return weight >= 2 * self.min_leaf_rows and depth < self.max_depth

    def best(self, histogram: np.ndarray) -> Split | None:
        """Return the valid split that most reduces squared error (the first on a tie), or None if none reduces it."""
        weights = histogram.real
        target_sums = histogram.imag
        total = complex(histogram[-1])
        denom = weights * (total.real - weights)
        denom[
            denom
            < self.min_leaf_rows
            * max(total.real - self.min_leaf_rows, self.min_leaf_rows)
        ] = np.inf
        gains = np.square(target_sums - weights * (total.imag / total.real)) / denom
        best_bin = gains.argmax()
        if not gains[best_bin]:
            return None
        feature = int(self.starts.searchsorted(best_bin, "right")) - 1
        left = complex(histogram[best_bin])
        cut = int(best_bin - self.starts[feature])
        gain = float(gains[best_bin]) * total.real
        right = total - left
        return Split(
            feature,
            cut,
            gain,
            (left.real, right.real),
            (left.imag / left.real, right.imag / right.real),
        )

    def grow(self, bins: np.ndarray, sums: np.ndarray, depth: int) -> np.ndarray:
        """Grow the full subtree rooted at a node at ``depth``, given all rows that reach that node."""
        rows, total = np.arange(len(bins)), sums.sum()
        nodes = [make_leaf(total.imag / total.real, depth)]
        stack = (
            [(0, depth, rows, self.histogram(bins, sums, rows))]
            if self.may_split(total.real, depth)
            else []
        )
        while stack:
            node, depth, rows, histogram = stack.pop()
            if not (split := self.best(histogram)):
                continue
            left = split_leaf(nodes, node, split)
            smaller_side = int(split.draws[1] < split.draws[0])
            if self.may_split(split.draws[1 - smaller_side], depth + 1):
                in_smaller = (bins[rows, split.feature] > split.cut) == smaller_side
                smaller_histogram = self.histogram(bins, sums, rows[in_smaller])
                histogram -= smaller_histogram
                stack.append(
                    (left + 1 - smaller_side, depth + 1, rows[~in_smaller], histogram)
                )
                if self.may_split(split.draws[smaller_side], depth + 1):
                    stack.append(
                        (
                            left + smaller_side,
                            depth + 1,
                            rows[in_smaller],
                            smaller_histogram,
                        )
                    )
        return np.array(nodes, NODE)


def bootstrap_counts(keys: np.ndarray, tree_index: int) -> np.ndarray:
    """Return each row's Poisson(1) bootstrap count for a tree, derived deterministically from its key by SplitMix64."""
    hashes = keys.view(np.uint64) + np.uint64(
        (tree_index + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return _POISSON_CDF.searchsorted((hashes ^ (hashes >> 31)) / 2.0**64)


def make_leaf(days: float, depth: int) -> tuple:
    """Create a leaf ``NODE`` that predicts ``days``."""
    return days, depth, 0, 0, 0, 0.0


def split_leaf(nodes: list[tuple], node: int, split: Split) -> int:
    """Split a leaf in place and return the index of its left child."""
    (days, depth), left = nodes[node][:2], len(nodes)
    nodes[node] = (days, depth, left, split.feature, split.cut, split.gain)
    nodes += [make_leaf(child_days, depth + 1) for child_days in split.days]
    return left


def attach_subtrees(
    base_tree: np.ndarray, subtrees: dict[int, np.ndarray]
) -> np.ndarray:
    """Return a single tree in which each subtree, keyed by leaf index, replaces that leaf of ``base_tree``."""
    nodes = np.concatenate([base_tree, *subtrees.values()])
    offset = len(base_tree)
    for node, subtree in subtrees.items():
        nodes["left"][offset : offset + len(subtree)] += offset * (subtree["left"] > 0)
        nodes[[node, offset]] = nodes[[offset, node]]
        offset += len(subtree)
    return nodes


def find_leaf_indices(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the index of the leaf that each row reaches."""
    left, feature, cut = (
        np.ascontiguousarray(nodes[name]) for name in ("left", "feature", "cut")
    )
    node_indices = np.zeros(len(bins), np.intp)
    rows = np.arange(len(bins))
    while len(rows := rows[left[node_indices[rows]] > 0]):
        current = node_indices[rows]
        node_indices[rows] = left[current] + (
            bins[rows, feature[current]] > cut[current]
        )
    return node_indices
