"""Groups near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    transform,
    xxhash64,
)

from wardcast.functions.arrays import evaluate_once
from wardcast.llm import batches
from wardcast.llm.columns import (
    document_key,
    lower_ascii,
    pack_row,
    unpack_row,
    text_or_empty,
)
from wardcast.llm.components import connected_components
from wardcast.llm.gray_index import find_hamming_edges
from wardcast.operators.joins import join_skew_aware
from wardcast.runtime import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HASHES_PER_CHUNK = 1 << 16


def shingle_hashes(text: Column, shingle_words: int) -> Column:
    """Return the XXH64 hash of each shingle of ``shingle_words`` consecutive words, joined by spaces.

    A text with fewer words produces one shingle, and a text with no words produces none.
    """

    def hash_shingles(words: Column) -> Column:
        start_words = F.slice(
            words, 1, greatest(size(words) - shingle_words + 1, lit(1))
        )
        return transform(
            start_words,
            lambda _, pos: xxhash64(
                concat_ws(" ", *[get(words, pos + i) for i in range(shingle_words)])
            ),
        )

    return evaluate_once(
        regexp_extract_all(lower_ascii(text), lit(WORD_PATTERN), 0), hash_shingles
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each ``document`` key with its ``fingerprint``: the bits set in more than half of its shingle hashes."""
    hashed = docs.select(
        document_key().alias("document"),
        shingle_hashes(text_or_empty(), shingle_words).alias("hashes"),
    )
    return hashed.mapInArrow(
        _simhash_batches,
        f"document {hashed.schema['document'].dataType.simpleString()}, fingerprint long",
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and near-duplicate group (``component_id``) of each input row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. Each group is a
    connected component, identified by its smallest id. Texts are never truncated. Null texts and texts without
    words have fingerprint 0 and are linked like any other. Rows with the same id are grouped independently by
    their text. ``component_id`` is null if every id in the group is null. Other columns are ignored.
    """
    fingerprints, representatives = _group_by_fingerprint(
        docs, shingle_words, max_distance
    )
    grouped = join_skew_aware(
        fingerprints, representatives, ["fingerprint"], spread_by="document"
    )
    return grouped.select(
        "document.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row with the smallest id from each ``find_near_duplicates`` group, preserving all columns."""
    representatives = (
        _group_by_fingerprint(docs, shingle_words, max_distance)[1]
        .filter("first = keeper")
        .select("keeper")
    )
    # Use exactly the same join key type on both sides, so that the join and the deduplication share one shuffle.
    join_key = document_key().cast(representatives.schema["keeper"].dataType)
    retained_docs = docs.select(join_key.alias("keeper"), pack_row()).join(
        representatives, "keeper", "left_semi"
    )
    return unpack_row(retained_docs.dropDuplicates(["keeper"]), {})


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprint of each ``document``, and a lookup table keyed by fingerprint.

    The lookup table holds each fingerprint's ``first`` document and its component's representative (``keeper``).
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    fingerprints = checkpoint(compute_fingerprints(docs, shingle_words))
    nodes = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    roots = connected_components(
        find_hamming_edges(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components = checkpoint(
        nodes.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    representatives = components.groupBy("root").agg(F.min("first").alias("keeper"))
    return fingerprints, join_skew_aware(
        components, representatives, ["root"], spread_by="fingerprint"
    )


def _simhash_batches(hashed: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in hashed:
        fingerprints = np.zeros(len(batch), np.int64)
        for chunk in batches.iter_chunk_slices(batch["hashes"], HASHES_PER_CHUNK):
            hashes, offsets = batches.flatten_lists(batch["hashes"][chunk])
            nonempty_rows = np.flatnonzero(np.diff(offsets))
            starts = offsets[nonempty_rows]
            thresholds = np.diff(offsets)[nonempty_rows] // 2
            for bit in range(64):
                has_majority = np.add.reduceat(hashes >> bit & 1, starts) > thresholds
                fingerprints[chunk][nonempty_rows] |= (
                    has_majority.astype(np.int64) << bit
                )
        yield pa.record_batch(
            {"document": batch["document"], "fingerprint": fingerprints}
        )
