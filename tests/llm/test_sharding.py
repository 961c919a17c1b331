"""Tests for shard balance, record positions, slot map versioning and incremental rebalancing."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest

from tests.llm import corpus
from tests.support import assert_same_rows, tuples
from wardcast.llm import queries, sharding


def assert_contiguous_positions(sharded_pdf: pd.DataFrame, position_col: str):
    assert all(
        sorted(positions) == list(range(len(positions)))
        for _, positions in sharded_pdf.groupby("shard")[position_col]
    )


def test_document_shards_balances_bytes_and_colocates_duplicates(spark, small_dir):
    sharded_pdf = queries.document_shards(spark, small_dir).toPandas()
    rows = corpus.read_sample_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in rows
    ]
    assert_same_rows(
        sharded_pdf[["doc_id", "size", "text_crc32"]].values.tolist(), expected
    )
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(16))
        and shard_sizes.max() < 1.01 * shard_sizes.min()
    )
    assert sharded_pdf.groupby("text_crc32")["shard"].nunique().max() == 1
    assert_contiguous_positions(sharded_pdf, "slot")


def test_write_shards_preserves_edge_case_documents_with_contiguous_positions(
    spark, tmp_path
):
    rows = corpus.make_edge_case_documents()
    docs_df = corpus.with_conflicting_columns(corpus.table(spark, rows)).selectExpr(
        "*", "'old' AS shard"
    )
    sharding.write_shards(
        docs_df,
        sharding.balance_shards(docs_df, f"{tmp_path}/maps", 4),
        f"{tmp_path}/shards",
    )
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(tuples(written_df.select("doc_id", "text")), rows)
    assert_contiguous_positions(written_df.toPandas(), "position")
    corpus.assert_conflicting_columns_preserved(written_df)


def test_oversized_duplicate_group_is_split_across_shards(spark, tmp_path):
    rng = random.Random(0)
    docs_df = corpus.table(
        spark,
        [
            (doc_id, corpus.random_text(rng, 9) if doc_id % 3 else "x" * 60)
            for doc_id in range(6000)
        ],
    )
    sharded_df = sharding.assign_shards(
        docs_df, sharding.balance_shards(docs_df, str(tmp_path), 16)
    )
    shard_sizes = (
        sharded_df.select("shard", sharding.record_size().alias("size"))
        .toPandas()
        .groupby("shard")["size"]
        .sum()
    )
    assert shard_sizes.max() < 1.01 * shard_sizes.min()


def test_slot_map_versions_are_retained_and_created_only_on_change(spark, tmp_path):
    rng, map_dir = random.Random(0), str(tmp_path)
    docs_df = corpus.table(
        spark, [(doc_id, corpus.random_text(rng, 9)) for doc_id in range(3000)]
    )
    initial, rerun, resized = (
        sharding.balance_shards(docs_df, map_dir, n_shards) for n_shards in (8, 8, 9)
    )
    assert (initial.version, rerun, resized.version) == (1, initial, 2)
    assert (
        sharding.read_slot_map(spark, map_dir, 1),
        sharding.read_slot_map(spark, map_dir),
    ) == (initial, resized)
    assert {new_shard for _, new_shard in resized.moves_from(initial).values()} == {8}


@pytest.mark.parametrize(
    ("n_shards", "growth", "least_moved"),
    [(17, 1, 1 / 17), (15, 1, 1 / 16), (16, 2, 15 / 272)],
)
def test_rebalancing_keeps_data_movement_near_minimum(n_shards, growth, least_moved):
    slot_sizes = np.random.default_rng(0).integers(1, 1000, 4096)
    old_map = sharding.SlotMap(0, 0, (sharding.UNASSIGNED,) * 4096).rebalanced(
        slot_sizes, 16, 0.0
    )
    slot_sizes[np.array(old_map.shard_of) == 3] *= growth
    new_map = old_map.rebalanced(slot_sizes, n_shards, 0.01)
    shard_sizes = np.bincount(new_map.shard_of, slot_sizes)
    assert len(shard_sizes) == n_shards and shard_sizes.max() < 1.01 * shard_sizes.min()
    assert (
        slot_sizes[list(new_map.moves_from(old_map))].sum()
        < 1.01 * least_moved * slot_sizes.sum()
    )


def test_empty_input_returns_uniform_slot_map_and_no_rows(spark, tmp_path):
    docs_df = corpus.table(spark, [])
    slot_map = sharding.balance_shards(docs_df, str(tmp_path), 16)
    assert (
        set(np.bincount(slot_map.shard_of)) == {256}
        and sharding.assign_shards(docs_df, slot_map).count() == 0
    )
