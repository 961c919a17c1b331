"""Exact substring deduplication: uses suffix arrays to find and remove passages that occur in an earlier document.

A suffix array of the whole corpus would be many times its size, so suffixes are partitioned into small arrays.
The *anchor* (minimizer) of a ``min_bytes`` window is the smallest hash among its half-length substrings, and a
*segment* is a run of windows with the same anchor. Identical windows have the same anchor. After exact duplicate
texts are reduced to their earliest occurrence, the algorithm has three steps:

1. Shuffle only the anchors, to find those that occur in more than one document.
2. Shuffle the segments of those anchors by anchor. No other window can be a repeat.
3. Suffix-sort each block of segments. Identical windows become adjacent, with common prefixes of ``min_bytes``,
   and all except those from the earliest document are repeats.

Hashes only determine where bytes are compared, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_distinct,
    decode,
    desc,
    encode,
    expr,
    is_valid_utf8,
    isnotnull,
    length,
    lit,
    map_from_entries,
    octet_length,
    regexp_replace,
    size,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from wardcast.functions.arrays import evaluate_once
from wardcast.llm import batches
from wardcast.llm.columns import merge_spans, pack_row, unpack_row, text_or_empty
from wardcast.llm.suffix_sort import build_lcp_array, build_suffix_array
from wardcast.operators.joins import join_skew_aware
from wardcast.runtime import checkpoint, checkpoint_as_parquet

# Chunk sizes, in bytes of text, for hashing, map-side combining and suffix sorting.
HASHED_BYTES = 1 << 16
COMBINED_BYTES = 1 << 23
SORTED_BYTES = 1 << 18
# Target number of anchors per bucket. A task compares one bucket at a time.
BUCKET_ANCHORS = 1 << 20
# Maximum windows per segment, needed because periodic text produces long runs with the same anchor.
SEGMENT_WINDOWS = 256
# An anchor is considered hot once the sample contains this many distinct segments for it.
HOT_ANCHOR_SAMPLE_HITS = 100
# Only the hottest anchors are sent to the tasks. The selection affects load balancing, never the result.
MAX_HOT_ANCHORS = 1_000_000

_SPAN_SCHEMA = "doc_id long, variant int, start int, end int"
# Matches a UTF-8 sequence missing its leading or trailing bytes, with each byte decoded as one character.
_PARTIAL_UTF8_PATTERN = r"\A[\x80-\xBF]+|(?:[\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"


def find_repeats(
    docs: DataFrame, min_bytes: int = 50, crowd: int = 50_000
) -> DataFrame:
    """Add ``repeats``: the maximal byte spans covered by ``min_bytes`` substrings also found in a smaller ``doc_id``.

    Texts are compared in full as UTF-8, and matches never cross document boundaries. Every input row is returned
    once. A text that is null, empty or shorter than ``min_bytes`` has no repeats. Rows with the same id are
    evaluated independently and do not count as earlier than one another. Rows with a null id are excluded from
    matching. An existing ``repeats`` column is replaced.

    To avoid skew, an anchor with more than about ``crowd`` distinct segments, such as a short line found in a third
    of all documents, is not sent to a single task: its windows are partitioned individually.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    rows = (
        docs.select(coalesce("doc_id", xxhash64("text")).alias("home"), pack_row())
        .join(_find_exact_duplicates(docs, min_bytes), "home", "left")
        .selectExpr(
            "home", "row", "array_contains(copied, hash(row.text)) IS TRUE AS is_copy"
        )
    )
    hot_anchors = _find_hot_anchors(docs, min_bytes, crowd)
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    # Every step reads all columns of these rows and uses the same join key, so Spark shuffles the texts only once.
    segments = (
        rows.join(_find_shared_anchors(rows, min_bytes, n_bytes), "home", "left")
        .withColumn("variant", F.hash("row.text"))
        .mapInArrow(
            partial(_extract_segments, min_bytes, hot_anchors),
            f"{_SPAN_SCHEMA}, anchor int, bytes binary",
        )
        .withColumn(
            "anchor",
            expr("coalesce(anchor, if(bytes IS NULL, hash(doc_id), hash(bytes)))"),
        )
    )
    spans = (
        segments.repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id")
        .mapInArrow(partial(_find_repeated_spans, min_bytes), _SPAN_SCHEMA)
        .repartition("doc_id")
        .groupBy("doc_id", "variant")
        .agg(merge_spans("start", "end").alias("spans"))
        .groupBy(col("doc_id").alias("home"))
        .agg(
            map_from_entries(collect_list(struct("variant", "spans"))).alias(
                "by_variant"
            )
        )
    )
    exact_duplicate_span = when(col("is_copy"), _full_text_span("row.text"))
    repeated_spans = coalesce(
        exact_duplicate_span, try_element_at("by_variant", F.hash("row.text")), array()
    )
    return unpack_row(rows.join(spans, "home", "left"), {"repeats": repeated_spans})


def deduplicated_text(whole_characters: bool = True) -> Column:
    """Return ``text`` with its ``repeats`` spans removed, or an empty string if it is null.

    A span may start or end inside a multi-byte character. The rest of that character is also removed unless
    ``whole_characters`` is False, in which case the result may not be valid UTF-8.
    """

    def slice_text(data: Column, start: Column, end: Column) -> Column:
        raw = substring(data, start + 1, end - start)
        if whole_characters:
            trimmed = regexp_replace(
                decode(raw, "ISO-8859-1"), _PARTIAL_UTF8_PATTERN, ""
            )
            raw = when(is_valid_utf8(raw.cast("string")), raw).otherwise(
                encode(trimmed, "ISO-8859-1")
            )
        return raw.cast("string")

    def remove_spans(data: Column) -> Column:
        starts = array_prepend("repeats.end", 0)
        ends = array_append("repeats.start", length(data))
        return concat_ws(
            "", zip_with(starts, ends, lambda start, end: slice_text(data, start, end))
        )

    return evaluate_once(text_or_empty().cast("binary"), remove_spans)


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove repeated spans and drop fully repeated documents. Documents with null or empty text are kept."""
    other_columns = struct("*").dropFields("text").alias("row")
    has_no_repeats = size("repeats") == 0
    is_fully_repeated = col("repeats") == _full_text_span("text")
    retained_docs = find_repeats(
        docs.select("doc_id", "text", other_columns), min_bytes
    ).filter(~is_fully_repeated)
    text = when(has_no_repeats, col("text")).otherwise(deduplicated_text())
    overrides = {"doc_id": col("doc_id"), "text": text}
    return retained_docs.select(
        *[overrides.get(name, col("row")[name]).alias(name) for name in docs.columns]
    )


def _full_text_span(text: str) -> Column:
    return array(struct(lit(0).alias("start"), octet_length(text).alias("end")))


def _find_exact_duplicates(docs: DataFrame, width: int) -> DataFrame:
    """Return each id (``home``) with the hashes of its texts that also occur under a smaller id (``copied``)."""
    eligible = docs.filter(isnotnull("doc_id") & (octet_length("text") >= width))
    digests = checkpoint(
        eligible.selectExpr(
            "bigint(doc_id) AS home",
            "hash(text) AS variant",
            "sha2(text, 256) AS digest",
        )
    )
    originals = digests.groupBy("digest").agg(
        F.min("home").alias("original"), F.max("home").alias("last")
    )
    duplicates = join_skew_aware(
        digests, originals.filter("original < last"), ["digest"], spread_by="home"
    )
    duplicates = (
        duplicates.filter("home > original")
        .groupBy("home")
        .agg(collect_set("variant").alias("copied"))
    )
    return checkpoint_as_parquet(duplicates, "copies")


class _Segments(NamedTuple):
    """Byte ranges within a buffer of concatenated texts."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, width: int) -> _Segments:
        """Split the texts into segments so that every window belongs to exactly one segment."""
        n_windows = max(len(data) - width + 1, 0)
        boundaries = np.concatenate([offsets, offsets - width + 1])
        is_start = np.zeros(n_windows, bool)
        is_start[boundaries[(boundaries >= 0) & (boundaries < n_windows)]] = is_start[
            ::SEGMENT_WINDOWS
        ] = True
        anchors = [np.empty(0, np.uint64)]
        for pos in range(0, n_windows, HASHED_BYTES):
            chunk_anchors = _window_anchors(
                data[pos : pos + HASHED_BYTES + width - 1], width
            )
            is_start[pos : pos + HASHED_BYTES] |= batches.run_starts(chunk_anchors)
            anchors.append(chunk_anchors[is_start[pos : pos + HASHED_BYTES]])
        start = np.flatnonzero(is_start)
        end = np.append(start, n_windows)[1:] + width - 1
        row = np.searchsorted(offsets, start, "right") - 1
        return cls(row, start, end, batches.mix64(np.concatenate(anchors))).take(
            end <= offsets[row + 1]
        )

    @property
    def tag(self) -> np.ndarray:
        """The low 32 bits of each anchor, which are shuffled. The high 32 bits determine its bucket."""
        return self.anchor.astype(np.int32)

    def take(self, selection: np.ndarray | slice) -> _Segments:
        return _Segments(*(column[selection] for column in self))

    def content(self, data: np.ndarray) -> pa.BinaryArray:
        views = pa.ListViewArray.from_arrays(self.start, self.end - self.start, data)
        return batches.to_binary_array(
            views.flatten().to_numpy(), batches.sizes_to_offsets(self.end - self.start)
        )

    def windows(self, width: int) -> _Segments:
        counts = self.end - self.start - width + 1
        start = batches.concat_ranges(self.start, counts)
        return _Segments(
            np.repeat(self.row, counts),
            start,
            start + width,
            np.repeat(self.anchor, counts),
        )


def _window_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Compute each window's anchor: hash the n-grams, then take a sliding minimum, both by range doubling."""
    ngram_size = (width + 1) // 2
    hashes, covered = data.astype(np.uint64), 1
    while covered < ngram_size:
        step = min(covered, ngram_size - covered)
        hashes = batches.mix64(hashes[:-step] + covered) + hashes[step:]
        covered = covered + step
    hashes = batches.mix64(hashes)
    while covered < width:
        step = min(covered - ngram_size + 1, width - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _parts(
    rows: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, _Segments]]:
    """Yield size-bounded chunks of rows with their text bytes and segments, skipping null ids and exact duplicates."""
    for batch in rows:
        for name in ("doc_id", "text"):
            batch = batch.append_column(name, batch["row"].field(name))
        batch = batch.drop_columns("row").filter(
            pc.and_not(batch["doc_id"].is_valid(), batch["is_copy"])
        )
        for chunk in batches.iter_chunk_slices(batch["text"], COMBINED_BYTES):
            data, offsets = batches.flatten_bytes(batch["text"][chunk])
            yield batch[chunk], data, _Segments.of(data, offsets, width)


def _find_hot_anchors(docs: DataFrame, width: int, crowd: int) -> np.ndarray:
    """Return the tags with about ``crowd`` or more distinct segments, estimated by sampling like a range partitioner."""

    def extract_all_segments(
        texts: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, data, segments in _parts(texts, width):
            yield pa.record_batch(
                {"tag": segments.tag, "bytes": segments.content(data)}
            )

    fraction = min(HOT_ANCHOR_SAMPLE_HITS / crowd, 1.0)
    sampled = docs.sample(fraction, seed=0).selectExpr(
        "struct(doc_id, text) AS row", "false AS is_copy"
    )
    sampled = sampled.mapInArrow(extract_all_segments, "tag int, bytes binary")
    counts = (
        sampled.groupBy("tag")
        .agg(count_distinct(F.hash("bytes")).alias("n"))
        .filter(col("n") >= fraction * crowd)
    )
    return counts.orderBy(desc("n")).limit(MAX_HOT_ANCHORS).toArrow()["tag"].to_numpy()


def _find_shared_anchors(rows: DataFrame, width: int, n_bytes: int) -> DataFrame:
    """Return each id (``home``) with its tags that also occur under another id (``shared``).

    A tag that one task finds in several documents is resolved map-side and emitted once for comparison, which
    avoids bucket skew.
    """
    n_anchors = 4 * n_bytes // (width + 3)
    n_buckets = n_anchors // BUCKET_ANCHORS + 1

    def pack_buckets(
        bucket_keys: np.ndarray, tags: np.ndarray, ids: np.ndarray, settled: bool
    ) -> pa.RecordBatch:
        bucket = (bucket_keys % n_buckets).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(bucket, kind="stable")
        offsets = batches.run_offsets(bucket[order])
        lists = {
            "tags": batches.to_list_array(tags[order], offsets),
            "ids": batches.to_list_array(ids[order], offsets),
        }
        bucket_ids = bucket[order[offsets[:-1]]].astype(np.int64)
        return pa.record_batch(
            {
                "bucket": bucket_ids,
                "settled": np.full(len(bucket_ids), settled),
                **lists,
            }
        )

    def bucket_by_doc_id(tags: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        return pack_buckets(
            batches.mix64(ids.astype(np.uint64)), tags, ids, settled=True
        )

    def partition_anchors(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, segments in _parts(texts, width):
            tags = segments.tag
            ids = part["home"].to_numpy()[segments.row]
            shared_idx, distinct_idx = _find_shared_keys(segments.anchor, ids)
            yield pack_buckets(
                segments.anchor[distinct_idx] >> 32,
                tags[distinct_idx],
                ids[distinct_idx],
                settled=False,
            )
            yield bucket_by_doc_id(tags[shared_idx], ids[shared_idx])

    def find_shared_tags(bucket: pa.Table) -> pa.Table:
        if bucket["settled"][0].as_py():
            return bucket
        tags, ids = _unpack_bucket(bucket)
        shared_idx = _find_shared_keys(tags, ids)[0]
        return pa.table(bucket_by_doc_id(tags[shared_idx], ids[shared_idx]))

    def group_tags_by_doc_id(bucket: pa.Table) -> pa.Table:
        tags, ids = _unpack_bucket(bucket)
        order = np.argsort(ids)
        offsets = batches.run_offsets(ids[order])
        return pa.table(
            {
                "home": ids[order[offsets[:-1]]],
                "shared": batches.to_list_array(tags[order], offsets),
            }
        )

    schema = "bucket long, settled boolean, tags array<int>, ids array<long>"
    shared = (
        rows.mapInArrow(partition_anchors, schema)
        .groupBy("bucket", "settled")
        .applyInArrow(find_shared_tags, schema)
    )
    return shared.groupBy("bucket").applyInArrow(
        group_tags_by_doc_id, "home long, shared array<int>"
    )


def _unpack_bucket(bucket: pa.Table) -> list[np.ndarray]:
    return [
        batches.flatten_lists(bucket[name].combine_chunks())[0]
        for name in ("tags", "ids")
    ]


def _find_shared_keys(
    keys: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of keys that occur with more than one id, and one index per distinct key."""
    order = np.argsort(keys)
    offsets = batches.run_offsets(keys[order])
    ordered_ids = ids[order]
    is_shared = np.minimum.reduceat(ordered_ids, offsets[:-1]) < np.maximum.reduceat(
        ordered_ids, offsets[:-1]
    )
    return np.sort(order[np.repeat(is_shared, np.diff(offsets))]), np.sort(
        order[offsets[:-1]]
    )


def _extract_segments(
    width: int, crowded: np.ndarray, texts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the segments of shared anchors. Segments of hot anchors are split into windows with a null anchor."""
    for part, data, segments in _parts(texts, width):
        tags, offsets = batches.flatten_lists(part["shared"])
        shared_keys = pa.array((batches.parent_indices(offsets) << 32) + tags)
        segments = segments.take(
            np.asarray(pc.is_in((segments.row << 32) + segments.tag, shared_keys))
        )
        segments, duplicates = _deduplicate_segments(part, data, segments)
        is_hot = np.isin(segments.tag, crowded)
        regular_segments = segments.take(~is_hot)
        hot_segments = segments.take(is_hot)
        yield _segments_to_batch(
            part, regular_segments, regular_segments.tag, regular_segments.content(data)
        )
        yield _segments_to_batch(part, _merge_segments(duplicates), None, None)
        for chunk in batches.iter_chunk_slices(
            hot_segments.content(data), SORTED_BYTES
        ):
            windows, duplicates = _deduplicate_segments(
                part, data, hot_segments.take(chunk).windows(width)
            )
            yield _segments_to_batch(part, windows, None, windows.content(data))
            yield _segments_to_batch(part, _merge_segments(duplicates), None, None)


def _deduplicate_segments(
    part: pa.RecordBatch, data: np.ndarray, segments: _Segments
) -> tuple[_Segments, _Segments]:
    """Split segments before the shuffle into earliest occurrences, which need sorting, and known duplicates."""
    content_codes = segments.content(data).dictionary_encode().indices.to_numpy()
    ids = part["home"].to_numpy()[segments.row]
    min_ids = np.full(len(content_codes), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, content_codes, ids)
    is_duplicate = ids > min_ids[content_codes]
    return segments.take(~is_duplicate), segments.take(is_duplicate)


def _merge_segments(segments: _Segments) -> _Segments:
    is_start = batches.run_starts(segments.row) | (
        segments.start > np.roll(segments.end, 1)
    )
    return segments.take(is_start)._replace(end=segments.end[np.roll(is_start, -1)])


def _segments_to_batch(
    part: pa.RecordBatch,
    segments: _Segments,
    anchor: np.ndarray | None,
    content: pa.Array | None,
) -> pa.RecordBatch:
    text_offsets = batches.flatten_bytes(part["text"])[1][segments.row]
    return pa.record_batch(
        {
            "doc_id": part["home"].take(segments.row),
            "variant": part["variant"].take(segments.row),
            "start": (segments.start - text_offsets).astype(np.int32),
            "end": (segments.end - text_offsets).astype(np.int32),
            "anchor": (
                pa.nulls(len(text_offsets), pa.int32()) if anchor is None else anchor
            ),
            "bytes": (
                pa.nulls(len(text_offsets), pa.binary()) if content is None else content
            ),
        }
    )


def _find_repeated_spans(
    width: int, stretches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in segments sorted by anchor and id. A segment with null bytes is a known repeat.

    A block's last anchor may continue in the next block, so its segments that introduced a new window are carried over.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in stretches:
        yield batch.filter(batch["bytes"].is_null()).drop_columns(["anchor", "bytes"])
        candidates = batch.filter(batch["bytes"].is_valid())
        for chunk in batches.iter_chunk_slices(candidates["bytes"], SORTED_BYTES):
            block = pa.concat_batches([*carryover, candidates[chunk]])
            spans, first_rows = _find_repeated_windows(
                block, width, n_judged=sum(map(len, carryover))
            )
            yield spans
            anchors = block["anchor"].to_numpy()
            carryover = [
                block.take(np.unique(first_rows[anchors[first_rows] == anchors[-1]]))
            ]


def _find_repeated_windows(
    block: pa.RecordBatch, width: int, n_judged: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the repeated spans after the first ``n_judged`` rows, and the first row containing each distinct window."""
    data, offsets = batches.flatten_bytes(block["bytes"])
    # Separate segments with 0xFF (unused in UTF-8) so runs of one byte, which the sort scans step by step, don't merge.
    data = np.insert(data, offsets[1:], 0xFF)
    offsets = offsets + np.arange(len(offsets))
    counts = np.diff(offsets) - width
    row_by_pos = np.full(len(data), -1, np.int32)
    row_by_pos[batches.concat_ranges(offsets[:-1], counts)] = np.repeat(
        np.arange(len(block)), counts
    )

    suffixes = build_suffix_array(data, width)
    suffixes = suffixes[row_by_pos[suffixes] >= 0]
    group_offsets = np.append(
        np.flatnonzero(build_lcp_array(data, suffixes, width) < width), len(suffixes)
    )
    rows = row_by_pos[suffixes]
    ids = block["doc_id"].to_numpy()[rows]
    repeated = np.sort(
        suffixes[
            (ids > batches.reduce_over_runs(np.minimum, ids, group_offsets))
            & (rows >= n_judged)
        ]
    )

    run_offsets = batches.run_offsets(repeated - np.arange(len(repeated)))
    span_starts = repeated[run_offsets[:-1]]
    spans = block.select(["doc_id", "variant"]).take(row_by_pos[span_starts])
    start = (
        span_starts
        + (block["start"].to_numpy() - offsets[:-1])[row_by_pos[span_starts]]
    ).astype(np.int32)
    end = (start + np.diff(run_offsets) + width - 1).astype(np.int32)
    spans = spans.append_column("start", pa.array(start)).append_column(
        "end", pa.array(end)
    )
    return spans, np.minimum.reduceat(rows, group_offsets[:-1])
