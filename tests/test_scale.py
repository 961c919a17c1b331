"""Query plan and partitioning tests for large and skewed tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.hospital import BUN, ICU_INTIME, HEART_RATE, make_edge_case_hospital
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    session_settings,
    tuples,
)
from wardcast import runtime
from wardcast.config import SplitRules
from wardcast.operators import splits
from wardcast.operators.cohort import demographics
from wardcast.operators.joins import JoinRange, join_skew_aware
from wardcast.operators.metrics import join_forecasts_to_actuals
from wardcast.operators.timeline import stay_timeline
from wardcast.queries import events, quality
from wardcast.sources import store
from wardcast.sources.catalog import Catalog
from wardcast.sources.concepts import VITALS
from wardcast.sources.schemas import schema_of
from wardcast.streaming.aggregates import StreamingStatisticsJob, live_aggregates

# Simulate large tables: disable automatic broadcast joins and lower the skew threshold to kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.files.minPartitionNum": "8",
}
# Also disable AQE, so that only the jobs' own skew handling can split a hot key.
NO_AQE_CONF = LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(tuples(df.select(spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    """Write the edge-case dataset plus one skewed stay whose first day holds most chart and lab events."""
    hospital = make_edge_case_hospital()
    hospital.stay(1)
    data_dir = hospital.write(tmp_path_factory.mktemp("hot"))
    for table, itemid in (("chartevents", HEART_RATE), ("labevents", BUN)):
        columns = dict.fromkeys(("subject_id", "hadm_id", "icustay_id"), lit(1)) | {
            "row_id": -col("id"),
            "itemid": lit(itemid),
            "charttime": F.expr(
                f"TIMESTAMP_NTZ '{ICU_INTIME}' + id * INTERVAL 1 SECOND"
            ),
            "valuenum": 50 + col("id") % 997 / 10,
        }
        typed = [
            columns.get(c.name, lit(None)).cast(c.dataType).alias(c.name)
            for c in schema_of(table)
        ]
        spark.range(80_000, numPartitions=8).select(*typed).write.mode(
            "append"
        ).parquet(f"{data_dir}/{table}.parquet")
    return data_dir


def test_vital_aggregates_use_pushdown_column_pruning_and_partial_aggregation(
    spark, small_dir
):
    plan = get_physical_plan(
        events.vital_window_aggregates(spark, small_dir), "formatted"
    )
    filters, read_schema = re.search(
        r"chartevents.parquet]\nPushedFilters: (.*)\nReadSchema: (.*)", plan
    ).groups()
    assert all(
        expr in filters
        for expr in (
            "In(itemid",
            "IsNotNull(valuenum)",
            "Or(IsNull(error),EqualTo(error,0))",
        )
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "icustay_id",
        "itemid",
        "charttime",
        "valuenum",
        "error",
    ]
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "partial_stddev_samp" in plan and "Python" not in plan


@pytest.mark.parametrize(
    ("query", "sql", "n_joins"),
    [
        (events.vital_window_aggregates, events.VITAL_WINDOW_AGGREGATES_SQL, 1),
        (events.lab_window_aggregates, events.LAB_WINDOW_AGGREGATES_SQL, 1),
        (events.window_sweep_aggregates, events.WINDOW_SWEEP_AGGREGATES_SQL, 2),
        (events.population_band, events.POPULATION_BAND_SQL, 2),
        (quality.event_cleaning_audit, quality.EVENT_CLEANING_AUDIT_SQL, 2),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_skewed_stay_is_salted_when_stays_cannot_be_broadcast(
    spark, hot_dir, query, sql, n_joins
):
    with session_settings(spark, NO_AQE_CONF):
        result = query(spark, hot_dir)
        assert_matches_sql(result, sql, hot_dir)
        assert (
            len(re.findall(r"SortMergeJoin \[[^]]*_salt", get_physical_plan(result)))
            == n_joins
        )


@pytest.mark.parametrize(
    "query", [events.clean_window_vitals, events.admission_interval_join]
)
def test_skewed_stay_events_are_spread_across_partitions(spark, hot_dir, query):
    with session_settings(spark, NO_AQE_CONF):
        assert max_partition_fraction(query(spark, hot_dir)) < 0.3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_spreads_null_keys_and_duplicates(
    spark, how
):
    facts = spark.range(60_000, numPartitions=32).selectExpr(
        "get(array(7, NULL, id), int(id % 3)) AS key", "0 AS copy"
    )
    lookup = spark.range(-2, 40_000).selectExpr(
        "if(id < 0, NULL, id div 2) AS key", "id AS value"
    )
    with session_settings(spark, NO_AQE_CONF):
        joined = join_skew_aware(facts, lookup, ["key"], how, spread_by="copy")
        assert_same_rows(tuples(joined), tuples(facts.join(lookup, "key", how)))
        assert max_partition_fraction(joined) < 0.3


def test_out_of_range_hot_key_rows_are_filtered_before_shuffle(spark):
    facts = spark.range(30_000, numPartitions=8).selectExpr(
        "get(array(-7, -8, id), int(id % 3)) AS key", "id AS time"
    )
    lookup = spark.range(-7, 30_000).selectExpr(
        "id AS key", "10 AS opens", "20 AS closes"
    )
    with session_settings(spark, NO_AQE_CONF):
        joined = join_skew_aware(
            facts,
            lookup,
            ["key"],
            spread_by="time",
            reach=JoinRange("time", "opens", "closes"),
        )
        assert sorted(tuples(joined.filter("key < 0").select("time"))) == [
            (12,),
            (15,),
            (18,),
        ]
        assert joined.filter("key >= 0").count() == 10_000


def test_timeline_shuffles_events_once_and_slices_skewed_stays(spark, hot_dir):
    catalog = Catalog(spark, hot_dir)
    tables = (catalog["chartevents"], catalog["icustays"], catalog.concepts(VITALS))
    with session_settings(spark, LARGE_SCALE_CONF):
        assert get_physical_plan(stay_timeline(*tables)).count(
            "Exchange hashpartitioning"
        ) == len(["events", "stays"])
        sliced = stay_timeline(*tables, max_window_rows=30)
        assert "_slice" in get_physical_plan(sliced)
        assert_matches_sql(sliced, events.STAY_TIMELINE_SQL, hot_dir)


def test_streaming_job_spreads_skewed_stay_across_partitions(spark, hot_dir, tmp_path):
    partition_fractions = []

    def counted_events_spy(batch_df):
        counted_df = StreamingStatisticsJob.counted_events(job, batch_df)
        partition_fractions.append(max_partition_fraction(counted_df))
        return counted_df

    with session_settings(spark, NO_AQE_CONF):
        job = live_aggregates(Catalog(spark, hot_dir), str(tmp_path), [VITALS])
        job.counted_events = counted_events_spy
        job.start().awaitTermination()
    assert max(partition_fractions) < 0.3
    stored = job.statistics.read().drop("source", "last_charttime")
    assert_matches_sql(stored, events.VITAL_WINDOW_AGGREGATES_SQL, hot_dir)


def test_demographics_and_forecast_joins_handle_skewed_keys(spark):
    skewed_id = when(col("id") % 3 > 0, 0).otherwise(col("id"))
    ids = spark.range(90_000, numPartitions=8)

    def make_df(name, **columns):
        return ids.select(
            [
                columns.get(c.name, lit(None)).cast(c.dataType).alias(c.name)
                for c in schema_of(name)
            ]
        )

    stays = make_df(
        "icustays", icustay_id=ids.id, hadm_id=skewed_id, subject_id=skewed_id
    ).withColumn("los_icu_days", lit(2.0))
    admissions = make_df("admissions", hadm_id=ids.id)
    patients = make_df("patients", subject_id=ids.id)
    forecasts = make_df("stay_forecasts", forecast_id=ids.id, icustay_id=skewed_id)
    with session_settings(spark, NO_AQE_CONF):
        for result in (
            demographics(stays, admissions, patients),
            join_forecasts_to_actuals(forecasts, stays),
        ):
            assert result.count() == 90_000
            assert max_partition_fraction(result) < 0.3


def test_folds_are_unchanged_when_patients_cannot_be_broadcast(spark, monkeypatch):
    stays = spark.range(90_000, numPartitions=8).selectExpr(
        "id AS icustay_id", "if(id % 3 > 0, 0, id) AS subject_id"
    )
    expected = tuples(splits.split_stays(stays, SplitRules(), 42, folds=True))
    monkeypatch.setattr(splits, "MAX_BROADCAST_ROWS", 10)
    with session_settings(spark, NO_AQE_CONF):
        folds_df = splits.split_stays(stays, SplitRules(), 42, folds=True)
    assert_same_rows(tuples(folds_df), expected)
    assert max_partition_fraction(folds_df) < 0.3


def test_broadcast_if_small_respects_row_limit(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 10)
    with session_settings(spark, LARGE_SCALE_CONF):
        for n_rows, upper_bound, expected in (
            (10, None, True),
            (11, None, False),
            (5, 10, True),
            (5, 11, False),
        ):
            joined = spark.range(100).join(
                runtime.broadcast_if_small(spark.range(n_rows), upper_bound), "id"
            )
            assert ("Broadcast" in get_physical_plan(joined)) is expected


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        runtime.collect_bounded(spark.range(3), 2, "rows")


def test_checkpoint_uses_configured_directory(spark, tmp_path):
    conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with session_settings(spark, conf):
        assert runtime.checkpoint(spark.range(5)).count() == 5
        assert str(tmp_path) in runtime.scratch_folder(spark, "any")
    assert list(tmp_path.glob("*/rdd-*/part-*"))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda size: 1 / size, [1, 0, 2])


@pytest.mark.parametrize("broadcast_rows", [10, 1_000_000])
def test_large_key_lookup_keeps_partition_size_bounded(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(store, "MAX_BROADCAST_ROWS", broadcast_rows)
    table = store.UpsertTable(spark, str(tmp_path), "id")
    table.upsert(
        spark.range(300_000).withColumn("value", lit(1)), store.BatchId("delivery")
    )
    result = table.read(spark.range(0, 300_000, 2))
    assert tuple(result.agg(F.sum("value"), F.max(col("id") % 2)).first()) == (
        150_000,
        0,
    )
    assert max_partition_fraction(result) * 150_000 < 11_000


def test_approx_missingness_uses_salted_shuffled_hash_joins(spark, hot_dir):
    expected = tuples(quality.approx_concept_missingness(spark, hot_dir))
    with session_settings(spark, NO_AQE_CONF):
        result = quality.approx_concept_missingness(spark, hot_dir)
        assert_same_rows(tuples(result), expected)
        plan = get_physical_plan(result)
    assert (
        len(re.findall(r"ShuffledHashJoin \[[^]]*_salt", plan)) == 2
        and "SortMergeJoin" not in plan
    )
