"""Tests for atomic, idempotent writes to stored tables and cached extracts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.hospital import ICU_INTIME, HEART_RATE, Hospital, write_part
from tests.support import get_physical_plan, session_settings, tuples
from wardcast.config import CohortRules, StudyConfig
from wardcast.functions.literals import literal_table
from wardcast.operators.aggregates import concept_statistics
from wardcast.plans.extracts import Extracts
from wardcast.sources.cache import ResultCache
from wardcast.sources.catalog import Catalog
from wardcast.sources.store import (
    COMPACTED_FOLDERS,
    BatchId,
    UpsertTable,
    VersionedTable,
)
from wardcast.streaming.statistics import StatisticsTable


def make_id_value_df(spark, *rows):
    return literal_table(spark, rows, "id long, value string")


def make_failing_df(spark):
    value = when(col("id") < 3, "new").otherwise(raise_error("stopped on purpose"))
    return spark.range(4, numPartitions=4).withColumn("value", value)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    previous_df = table.replace(make_id_value_df(spark, (1, "old")))
    with pytest.raises(PySparkException):
        table.replace(make_failing_df(spark))
    assert tuples(table.read()) == [(1, "old")]
    assert tuples(table.replace(make_id_value_df(spark, (2, "new")))) == [(2, "new")]
    assert tuples(previous_df) == [(1, "old")]


def test_latest_published_version_is_current(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    schema = make_id_value_df(spark).schema
    assert not table.exists()
    for version in range(35):
        table.publish(f"data-{version}", schema)
        assert table.data_paths() == [f"{tmp_path}/data-{version}"]


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    batches = [
        BatchId("stream", 0),
        BatchId("stream", 1),
        BatchId("stream", 1),
        BatchId("stream", 0),
        BatchId("other"),
    ]
    appended = [
        table.append(make_id_value_df(spark, (row_id, "")), batch)
        for row_id, batch in enumerate(batches)
    ]
    assert appended == [True, True, False, False, True]
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 4]


def test_upserts_keep_latest_rows_and_compact_only_small_folders(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id")
    expected = dict.fromkeys(range(20_000), "first")
    table.upsert(spark.range(20_000).withColumn("value", lit("first")), BatchId("load"))
    (initial_load_path,) = table.data_paths()
    for batch_number in range(18):
        changes = {1: f"again {batch_number}", 19_990 + batch_number: "once"}
        assert table.upsert(
            make_id_value_df(spark, *changes.items()), BatchId("stream", batch_number)
        )
        assert (
            table.data_paths()[0] == initial_load_path
            and len(table.data_paths()) <= COMPACTED_FOLDERS
        )
        expected |= changes
    assert dict(tuples(table.read())) == expected
    assert len(table.superseded_folders()) == 2 * COMPACTED_FOLDERS


def test_small_batch_avoids_file_rewrites_and_lookup_uses_data_skipping(
    spark, tmp_path
):
    def make_statistics(stays, value):
        return concept_statistics(
            stays.selectExpr(
                "icustay_id", "'pulse' AS concept", f"double({value}) AS valuenum"
            )
        )

    stays = spark.range(6_400).toDF("icustay_id")
    table = StatisticsTable(spark, str(tmp_path))
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        table.append(make_statistics(stays, 1e9), BatchId("history"))
    initial_files = set(table.read().inputFiles())
    updated_stays = stays.filter("icustay_id >= 6380")
    for batch_number in (1, 2):
        table.append(
            make_statistics(updated_stays, 1e9 + batch_number),
            BatchId("stream", batch_number),
        )
    assert len(initial_files) == 32 and initial_files < set(table.read().inputFiles())
    assert spark.read.parquet(table.data_paths()[-1]).count() == 20

    result = table.read(updated_stays)
    assert sorted(tuples(result)) == [
        (stay, "pulse", 3, 1e9 + 1, 1e9, 1e9 + 2, 1.0) for stay in range(6_380, 6_400)
    ]
    assert "GreaterThanOrEqual(icustay_id,6380)" in get_physical_plan(
        result, "formatted"
    )
    max_stay_ids = [
        pq.read_metadata(file).row_group(0).column(0).statistics.max
        for file in initial_files
    ]
    assert sum(stay >= 6_380 for stay in max_stay_ids) == 1


def test_cache_does_not_reuse_partial_writes(spark, tmp_path):
    cache = ResultCache(spark, str(tmp_path))
    with pytest.raises(PySparkException):
        cache.fetch("tag", {}, lambda: make_failing_df(spark))
    df, reused = cache.fetch("tag", {}, lambda: make_id_value_df(spark, (1, "whole")))
    assert (tuples(df), reused) == ([(1, "whole")], False)
    assert cache.fetch("tag", {}, lambda: pytest.fail("computed again")).reused


def test_extracts_are_recomputed_only_when_config_or_input_files_change(
    spark, tmp_path: Path
):
    hospital = Hospital()
    for stay in (1, 2):
        hospital.stay(stay)
        hospital.vital(stay)
    data_dir = hospital.write(tmp_path)

    def count_recomputed_rows(config):
        extracts = Extracts(
            Catalog(spark, data_dir), config, ResultCache(spark, f"{tmp_path}/cache")
        )
        return {
            tag: df.count()
            for tag, df in extracts.load().items()
            if not extracts.reused[tag]
        }

    assert count_recomputed_rows(StudyConfig(include_labs=False)) == {
        "cohort": 2,
        "demo": 2,
        "agg": 2,
    }
    assert count_recomputed_rows(StudyConfig()) == {"lab_agg": 0}
    write_part(
        data_dir,
        "chartevents",
        [hospital.vital(1, 80, HEART_RATE, charttime=ICU_INTIME)],
    )
    assert count_recomputed_rows(StudyConfig()) == {"agg": 2}
    assert count_recomputed_rows(StudyConfig(cohort=CohortRules(limit=1))) == {
        "cohort": 1,
        "demo": 1,
        "agg": 1,
        "lab_agg": 0,
    }
