"""Link 64-bit fingerprints within a Hamming distance using a Gray-ordered tree index (based on Tang et al., 2015).

Fingerprints that are adjacent in Gray order share their leading bits, so a run of them can be summarised by a mask
of the shared bits and the pattern of those bits. Runs are grouped recursively into a tree. A search accumulates the
distance as it descends and prunes a subtree as soon as the total exceeds the threshold.

Spark handles the top of the tree, and individual tasks handle the lower levels. Two fingerprints within distance d
match on at least one of any d + 1 bit blocks, so the data is sorted once with each block rotated to the front, and
a search only compares fingerprints with the same block value. Range partitioning splits the sorted data into
*pages* of bounded size, regardless of skew in the block values.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    spark_partition_id,
)

from wardcast.llm import batches
from wardcast.llm.components import merge_roots
from wardcast.runtime import checkpoint_as_parquet

FAN_OUT = 4
# Per-task chunk sizes: the number of fingerprints to index and of (probe, node) pairs to compare at a time.
INDEXED_AT_ONCE, TESTED_AT_ONCE = 1 << 17, 1 << 17


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = 1 << 17
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values that are transitively linked within ``max_distance``.

    The edges yield the same connected components as the full set of pairs within the distance. Each task emits a
    spanning forest of its matches, so a dense cluster is never expanded into all of its pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    pages = checkpoint_as_parquet(
        _build_pages(fingerprints, max_distance + 1, page_size), "pages"
    )
    join_condition = expr(
        "a.turn = b.turn AND a.block = b.block AND a.page <= b.page "
        f"AND bit_count((a.pattern ^ b.pattern) & a.mask & b.mask) <= {max_distance}"
    )
    headers = pages.drop("members")
    pairs = (
        headers.alias("a")
        .join(headers.alias("b"), join_condition)
        .select("a.turn", "a.block", "a.page", "b.page")
    )
    pairs = pairs.toDF("turn", "block", "probes_page", "members_page")
    for side in ("probes", "members"):
        contents = pages.selectExpr(
            "turn", "block", f"page AS {side}_page", f"members AS {side}"
        )
        pairs = pairs.join(contents, ["turn", "block", f"{side}_page"])
    pairs = pairs.repartition("turn", "block", "probes_page", "members_page")
    return pairs.mapInArrow(
        partial(_spanning_edges, max_distance), "one long, other long"
    )


def _build_pages(fingerprints: DataFrame, n_blocks: int, page_size: int) -> DataFrame:
    """Partition fingerprints, rotated left by ``turn``, into Gray-ordered pages with a ``mask`` and ``pattern``."""
    width = 64 // n_blocks
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_pages = max(n_blocks * fingerprints.count() // page_size + 1, parallelism)
    ranked = (
        fingerprints.select(
            "fingerprint",
            explode(lit([width * block for block in range(n_blocks)])).alias("turn"),
        )
        .selectExpr(
            "turn",
            "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn) AS bits",
        )
        .withColumn("rank", col("bits"))
    )
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    return (
        ranked.repartitionByRange(n_pages, "turn", "rank")
        .withColumns(
            {
                "block": shiftrightunsigned("bits", 64 - width),
                "page": spark_partition_id(),
            }
        )
        .groupBy("turn", "block", "page")
        .agg(
            expr("~(bit_and(bits) ^ bit_or(bits)) AS mask"),
            expr("bit_and(bits) AS pattern"),
            expr("sort_array(collect_list(struct(rank, bits))).bits AS members"),
        )
    )


class _TreeLevel(NamedTuple):
    """Nodes at one tree level. ``mask`` selects the bits shared within a node but not within its parent."""

    mask: np.ndarray
    pattern: np.ndarray
    children: np.ndarray | None


def _build_levels(members: np.ndarray, offsets: np.ndarray) -> list[_TreeLevel]:
    """Build one tree per page and return the levels from the roots to the leaves (individual fingerprints)."""
    levels = [_TreeLevel(~np.zeros_like(members), members, None)]
    while len(levels[0].mask) >= len(offsets):
        level = levels[0]
        starts = np.flatnonzero(
            batches.concat_ranges(np.zeros_like(offsets[1:]), np.diff(offsets))
            % FAN_OUT
            == 0
        )
        child_offsets = np.append(starts, offsets[-1])
        pattern = np.bitwise_and.reduceat(level.pattern, starts)
        mask = np.bitwise_and.reduceat(level.mask, starts) & ~(
            pattern ^ np.bitwise_or.reduceat(level.pattern, starts)
        )
        residual_mask = level.mask & ~np.repeat(mask, np.diff(child_offsets))
        levels[:1] = [
            _TreeLevel(mask, pattern, child_offsets),
            level._replace(mask=residual_mask),
        ]
        offsets = np.searchsorted(child_offsets, offsets)
    return levels


def _search(
    levels: list[_TreeLevel], probes: np.ndarray, roots: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each probe's tree and yield bounded chunks of (probe, fingerprint) indices within ``max_distance``."""
    stack = [(0, np.arange(len(probes)), roots, np.zeros(len(probes), np.uint8))]
    while stack:
        depth, probe_idx, node_idx, distance = stack.pop()
        level = levels[depth]
        distance = distance + np.bitwise_count(
            (probes[probe_idx] ^ level.pattern[node_idx]) & level.mask[node_idx]
        )
        matches = np.flatnonzero(distance <= max_distance)
        if level.children is None:
            yield probe_idx[matches], node_idx[matches]
            continue
        for offset in range(0, len(matches), TESTED_AT_ONCE // FAN_OUT):
            chunk = matches[offset : offset + TESTED_AT_ONCE // FAN_OUT]
            first_child = level.children[node_idx[chunk]]
            counts = level.children[node_idx[chunk] + 1] - first_child
            parents = chunk.repeat(counts)
            stack.append(
                (
                    depth + 1,
                    probe_idx[parents],
                    batches.concat_ranges(first_child, counts),
                    distance[parents],
                )
            )


def _spanning_edges(
    max_distance: int, page_pairs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in page_pairs:
        for chunk in batches.iter_chunk_slices(batch["members"], INDEXED_AT_ONCE):
            members, offsets = batches.flatten_lists(batch["members"][chunk])
            probes, probe_offsets = batches.flatten_lists(batch["probes"][chunk])
            members = members.view(np.uint64)
            probes = probes.view(np.uint64)
            roots = batches.parent_indices(probe_offsets)

            shift = (
                batch["turn"][chunk]
                .to_numpy()
                .astype(np.uint64)[
                    np.concatenate([roots, batches.parent_indices(offsets)])
                ]
            )
            rotated = np.concatenate([probes, members])
            values, node_ids = np.unique(
                (rotated >> shift | rotated << (64 - shift)).view(np.int64),
                return_inverse=True,
            )
            component_roots = np.arange(len(values))
            for probe_idx, member_idx in _search(
                _build_levels(members, offsets), probes, roots, max_distance
            ):
                merge_roots(
                    component_roots,
                    node_ids[probe_idx],
                    node_ids[len(probes) + member_idx],
                )
            non_roots = np.flatnonzero(
                component_roots != np.arange(len(component_roots))
            )
            yield pa.record_batch(
                {"one": values[non_roots], "other": values[component_roots[non_roots]]}
            )
