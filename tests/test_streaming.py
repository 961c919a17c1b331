"""Tests that streaming output matches batch results regardless of arrival order, batching and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.hospital import (
    Hospital,
    make_csv_records,
    make_edge_case_hospital,
    write_part,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    session_settings,
    tuples,
)
from wardcast.operators.aggregates import STATISTICS
from wardcast.operators.cohort import started_stays
from wardcast.plans.scoring import Scorer
from wardcast.queries import events, live
from wardcast.runtime import shared_folder
from wardcast.sources import files
from wardcast.sources.catalog import Catalog
from wardcast.sources.concepts import EVENT_SOURCES, VITALS
from wardcast.sources.store import BatchId
from wardcast.streaming.aggregates import (
    live_aggregates,
    live_intensity,
    build_prediction_job,
)
from wardcast.streaming.deliveries import IncrementalStatistics
from wardcast.streaming.ingest import StreamingIngestJob
from wardcast.streaming.sources import read_table_stream


def simulate_event_batches(spark, data_dir, n_batches):
    """Write the edge-case dataset's events in out-of-order batches, yielding a catalog after each batch."""
    hospital = make_edge_case_hospital()
    pending_events = {
        source.events_table: hospital.rows.pop(source.events_table)
        for source in EVENT_SOURCES
    }
    hospital.write(data_dir)
    for batch_number in range(n_batches):
        for table, rows in pending_events.items():
            write_part(data_dir, table, rows[batch_number::n_batches])
        yield Catalog(spark, data_dir)


def stop(*args):
    raise RuntimeError("stopped on purpose")


def process_available(job):
    job.start().awaitTermination()
    return job


def test_aggregates_are_correct_across_restarts_and_small_batches(
    spark, odd_dir, tmp_path
):
    for catalog in simulate_event_batches(spark, tmp_path, 3):
        job = process_available(
            live_aggregates(catalog, f"{tmp_path}/live", files_per_batch=1)
        )
    for source in EVENT_SOURCES:
        stats = (
            job.statistics.read()
            .filter(col("source") == source.name)
            .select("icustay_id", "concept", *STATISTICS)
        )
        assert_matches_sql(stats, events.aggregates_sql(source), odd_dir)


def test_stay_added_between_batches_is_joined_to_later_events(spark, tmp_path):
    first_batch, second_batch = Hospital(), Hospital()
    for stay, hospital in enumerate((first_batch, second_batch)):
        hospital.stay(stay)
        hospital.vital(stay, 70 + stay)
    job = live_aggregates(
        Catalog(spark, first_batch.write(tmp_path)), f"{tmp_path}/live", [VITALS]
    )
    query = job.start("100 milliseconds")
    query.processAllAvailable()
    for table in ("icustays", "chartevents"):
        write_part(tmp_path, table, second_batch.rows[table])
    while not job.statistics.holds(BatchId("stream", 1)):
        query.processAllAvailable()
    query.stop()
    assert dict(tuples(job.statistics.read().select("icustay_id", "mean"))) == {
        0: 70,
        1: 71,
    }


def test_events_are_counted_exactly_once_after_failure_between_table_writes(
    spark, odd_dir, tmp_path
):
    for catalog in simulate_event_batches(spark, tmp_path, 2):
        failing_job = live_intensity(catalog, f"{tmp_path}/live")
        failing_job.stays.upsert = stop
        with pytest.raises(StreamingQueryException):
            process_available(failing_job)
        job = process_available(live_intensity(catalog, f"{tmp_path}/live"))
    assert_matches_sql(job.stays.read(), live.MONITORING_INTENSITY_SQL, odd_dir)


def test_predictions_are_upserted_as_events_arrive(spark, odd_study, tmp_path):
    scorer = Scorer.fit(odd_study)
    for catalog in simulate_event_batches(spark, tmp_path, 2):
        job = process_available(
            build_prediction_job(catalog, f"{tmp_path}/live", scorer)
        )
    batch_predictions = scorer.score_stays(
        catalog, started_stays(catalog["icustays"])
    ).drop("subject_id")
    assert_same_rows(tuples(job.stays.read()), tuples(batch_predictions))


def test_incremental_merge_is_order_independent_and_idempotent(
    spark, odd_dir, odd_study, tmp_path
):
    catalog = odd_study.extracts.catalog
    merged = []
    for part in (2, 0, 2, 1, 0):
        statistics = IncrementalStatistics(
            str(tmp_path), odd_study.extracts.cohort(), catalog.concepts(VITALS)
        )
        merged.append(
            statistics.merge(
                f"part {part}", catalog["chartevents"].filter(col("row_id") % 3 == part)
            )
        )
    assert merged == [True, True, False, True, False]
    expected = f"""
        SELECT icustay_id, concept, {events.STATISTICS_SQL}, count(DISTINCT row_id % 3) AS n_deliveries
        FROM ({events.window_events_sql(VITALS)}) GROUP BY ALL"""
    assert_matches_sql(statistics.table.read(), expected, odd_dir)


def test_files_are_ingested_once_and_rejected_files_can_be_resubmitted(spark, tmp_path):
    def make_job():
        return StreamingIngestJob(
            read_table_stream(Catalog(spark, tmp_path), "csv_records"),
            f"{tmp_path}/typed",
        )

    def write_records(name, *records):
        write_part(
            tmp_path, "csv_records", make_csv_records("chartevents", name, records)
        )

    # Both records are synthetic.
    valid, malformed = "1,1" + "," * 13, "broken"
    existing = set(files.list_folder(spark, shared_folder(spark)))
    write_records("first", valid, valid, malformed)
    write_records("second", valid, *[malformed] * 101)
    failing_job = make_job()
    failing_job.verdicts.upsert = stop
    with pytest.raises(StreamingQueryException):
        process_available(failing_job)
    assert sorted(
        row[:4] for row in tuples(process_available(make_job()).report())
    ) == [
        ("first", "loaded", 1, 2),
        ("second", "failed", 101, 0),
    ]
    write_records("first", valid, valid, malformed)
    write_records("second", valid)
    assert sorted(
        row[:4] for row in tuples(process_available(make_job()).report())
    ) == [
        ("first", "loaded", 1, 2),
        ("second", "loaded", 0, 1),
    ]
    assert not [
        name
        for name in files.list_folder(spark, shared_folder(spark)).keys() - existing
        if "chart" in name
    ]


def test_micro_batch_uses_shuffled_hash_joins_when_stays_cannot_be_broadcast(
    spark, odd_dir, tmp_path
):
    catalog = Catalog(spark, odd_dir)
    columns = (
        "if(row_id % 2 = 0, 'vital', 'lab') AS source",
        "icustay_id AS stay_key",
        "string(itemid) AS concept",
    )
    batch_df = catalog["chartevents"].selectExpr(*columns, "charttime", "valuenum")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            live_intensity(catalog, str(tmp_path)).counted_events(batch_df)
        )
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan
