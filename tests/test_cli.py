"""Tests for the CLI subcommands, using the test Spark session."""

import pytest

from tests.hospital import (
    DAY,
    HOUR,
    Hospital,
    make_csv_records,
    write_gzip_csv,
    write_part,
)
from tests.support import tuples
from wardcast import cli
from wardcast.plans.scoring import Scorer
from wardcast.sources.catalog import Catalog
from wardcast.sources.store import UpsertTable
from wardcast.streaming.statistics import StatisticsTable


@pytest.fixture
def wardcast(spark, capsys):
    """Provide a function that runs a CLI command and returns its captured stdout."""

    def run_cli(*args):
        cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def ward(spark, tmp_path):
    hospital = Hospital()
    for stay_id, length in enumerate([30 * HOUR, 3 * DAY, 9 * DAY, None]):
        hospital.stay(stay_id, length)
        hospital.vital(stay_id, 60 + stay_id)
    hospital.rows["csv_records"] = make_csv_records(
        "d_labitems", "items.csv", ["1,1,,,,"]
    )
    return hospital.write(tmp_path / "data")


def test_load_reports_status_per_table(wardcast, tmp_path):
    write_gzip_csv(tmp_path, "patients", [{"row_id": 1, "subject_id": 1}])
    stdout = wardcast("load", tmp_path, tmp_path / "data", "patients", "notes")
    assert stdout == "patients: loaded, 1 rows\nnotes: unknown\n"


def test_check_prints_validation_status(wardcast, ward, tmp_path):
    assert "loaded" in wardcast("check", ward, tmp_path / "typed")


def test_check_appends_files_idempotently_and_follow_processes_new_rows(
    spark, wardcast, tmp_path
):
    hospital = Hospital()
    data_dir = tmp_path / "data"
    delivery_dir = tmp_path / "delivery"
    hospital.stay(1)
    hospital.vital(1, 60)
    for table in ("icustays", "chartevents", "labevents"):
        write_gzip_csv(tmp_path, table, hospital.rows[table])
        wardcast("load", tmp_path, data_dir, table)
    late_record = "9,1,1,1,211,2024-03-09 14:00:00,,,,80,,,,,"
    write_part(
        delivery_dir,
        "csv_records",
        make_csv_records("chartevents", "late.csv", [late_record]),
    )

    def refresh_statistics():
        wardcast("follow", data_dir, tmp_path, "aggregates")
        return tuples(
            StatisticsTable(spark, f"{tmp_path}/live/aggregates/statistics")
            .read()
            .select("n", "mean")
        )

    assert refresh_statistics() == [(1, 60)]
    for _ in range(2):
        wardcast("check", delivery_dir, data_dir)
    assert refresh_statistics() == [(2, 70)]
    wardcast("check", delivery_dir, data_dir, "--force")
    assert tuples(Catalog(spark, data_dir)["chartevents"].select("valuenum")) == [(80,)]
    with pytest.raises(ValueError, match="rewritten"):
        refresh_statistics()


def test_statistics_class_edges_and_caching_are_configurable(
    spark, wardcast, ward, few_trees, tmp_path
):
    options = (
        "--statistics",
        "max",
        "count",
        "--class-edges",
        1.5,
        10,
        "--no-cache",
        "--folds",
        2,
    )
    wardcast("train", ward, tmp_path, *options[:-2])
    feature_names = [
        name
        for name in Scorer.load(spark, f"{tmp_path}/model").layout.names
        if name.startswith("heart_rate")
    ]
    assert feature_names == [
        "heart_rate_max",
        "heart_rate_count",
        "heart_rate_measured",
    ]
    wardcast(
        "study",
        ward,
        tmp_path,
        "--part",
        "classification",
        *options,
        "--output",
        tmp_path / "out",
    )
    actual = spark.read.parquet(f"{tmp_path}/out").orderBy("icustay_id").collect()
    assert [(row.los_class, row.p_long) for row in actual] == [
        ("short", 0),
        ("medium", 0),
        ("medium", 0),
    ]
    assert not (tmp_path / "extracts").exists()


def test_extract_derives_minimum_stay_from_window_and_reuses_cache(
    spark, wardcast, ward, tmp_path
):
    command = ("extract", ward, tmp_path, "--window-hours", 48, "--no-labs")
    assert wardcast(*command).startswith(
        "agg: computed\ncohort: computed\ndemo: computed\n"
    )
    assert (
        wardcast(*command, "--output", tmp_path / "out")
        == "agg: reused\ncohort: reused\ndemo: reused\n"
    )
    assert sorted(
        row.icustay_id for row in spark.read.parquet(f"{tmp_path}/out").collect()
    ) == [1, 2]


def test_study_applies_options_and_creates_report_directory(
    spark, wardcast, ward, few_trees, tmp_path
):
    wardcast(
        "study",
        ward,
        tmp_path,
        "--part",
        "regression",
        "--draws",
        3,
        "--folds",
        2,
        "--test-share",
        0.3,
    )
    (report_dir,) = tmp_path.glob("reports/regression-*")
    assert (report_dir / "feature_importance" / "_SUCCESS").exists()
    assert spark.read.parquet(f"{report_dir}/tuned_settings").count() == 3


def test_batch_and_streaming_predictions_match_for_open_stays(
    spark, wardcast, ward, tmp_path
):
    wardcast("train", ward, tmp_path)
    wardcast("score", ward, tmp_path, "--output", tmp_path / "out")
    wardcast("follow", ward, tmp_path, "predictions")
    (batch_row,) = spark.read.parquet(f"{tmp_path}/out").collect()
    live_df = UpsertTable(
        spark, f"{tmp_path}/live/predictions/stays", "icustay_id"
    ).read()
    assert batch_row.icustay_id == 3 and batch_row.predicted_days > 9
    assert live_df.filter("icustay_id = 3").first().predicted_days == pytest.approx(
        batch_row.predicted_days
    )


def test_explain_baseline_and_contributions_sum_to_prediction_for_open_stays(
    spark, wardcast, ward, tmp_path
):
    wardcast("train", ward, tmp_path)
    wardcast("explain", ward, tmp_path, "--output", tmp_path / "out")
    rows = spark.read.parquet(f"{tmp_path}/out").collect()
    assert {row.icustay_id for row in rows} == {3}
    assert rows[0].base_days == pytest.approx((1.25 + 3 + 9) / 3)
    assert rows[0].base_days + sum(row.contribution for row in rows) == pytest.approx(
        rows[0].predicted_days
    )


def test_merge_skips_duplicate_delivery(wardcast, ward, tmp_path):
    write_part(tmp_path, "chartevents", [Hospital().vital(1)])
    delivery = tmp_path / "chartevents.parquet"
    assert (
        wardcast("merge", ward, tmp_path, delivery, delivery)
        == f"{delivery}: merged\n{delivery}: skipped\n"
    )


def test_timeline_and_query_print_results(wardcast, ward):
    assert "63.0" in wardcast("timeline", ward, 3)
    assert "medium" in wardcast("query", ward, "class_balance")
