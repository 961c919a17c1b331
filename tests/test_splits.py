"""Tests that splits, folds and samples are grouped by patient and deterministic for a given seed and set of IDs."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import collect_by_stay, tuples
from wardcast.config import SplitRules
from wardcast.functions.literals import literal_table
from wardcast.operators import splits
from wardcast.queries import splits as queries


def make_stays(spark, subject_ids):
    return literal_table(
        spark, enumerate(subject_ids), "icustay_id long, subject_id long"
    )


@pytest.mark.parametrize(
    ("n_patients", "share", "n_test"),
    [(0, 0.2, 0), (1, 0.2, 1), (11, 0.2, 3), (15, 0.2, 3), (100, 0.07, 7), (9, 0, 0)],
)
def test_holdout_fraction_applies_to_patients_and_rounds_up(
    spark, n_patients, share, n_test
):
    split_df = splits.split_stays(
        make_stays(spark, [*range(n_patients)] * 2), SplitRules(test_share=share), 42
    )
    totals = (0, 2 * n_patients, n_patients)
    n_train = n_patients - n_test
    expected = [
        ("test", 2 * n_test, n_test, *totals),
        ("train", 2 * n_train, n_train, *totals),
    ]
    assert sorted(tuples(splits.split_summary(split_df))) == expected


def test_large_split_has_exact_size_and_is_uniform_across_ids(spark):
    stays = spark.range(100_001).select(
        col("id").alias("icustay_id"), col("id").alias("subject_id")
    )
    test_ids = collect_by_stay(
        splits.split_stays(stays, SplitRules(), 42).filter(~splits.is_train())
    )["subject_id"]
    assert len(test_ids) == 20_001
    for buckets in (test_ids % 10, test_ids // 10_001):
        assert np.bincount(buckets) == pytest.approx(2_000, rel=0.1)


def test_folds_are_balanced_despite_one_skewed_patient(spark):
    patients = [-1] * 400 + [
        patient for patient in range(200) for _ in range(patient % 7 + 1)
    ]
    rows = splits.split_stays(
        make_stays(spark, patients), SplitRules(test_share=0), 42, folds=True
    ).collect()
    assert len(rows) == len(patients)
    assert len({(row.subject_id, row.fold) for row in rows}) == len(set(patients))
    fold_sizes = Counter(row.fold for row in rows if row.subject_id != -1)
    assert sorted(fold_sizes) == [0, 1, 2, 3, 4]
    assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 7


def test_split_depends_on_seed_but_not_partitioning(spark):
    stays = make_stays(spark, [stay // 2 for stay in range(120)])

    def collect_split(df, seed):
        return sorted(tuples(splits.split_stays(df, SplitRules(), seed, folds=True)))

    assert (
        collect_split(stays.repartition(5), 42)
        == collect_split(stays, 42)
        != collect_split(stays, 43)
    )


def test_split_and_folds_are_consistent_across_jobs(spark, odd_dir, odd_study):
    folds = queries.grouped_folds(spark, odd_dir)
    rows = sorted(tuples(folds))
    assert rows == sorted(tuples(odd_study.examples.select(*folds.columns)))
    assert [row[:3] for row in rows] == sorted(
        tuples(queries.grouped_split(spark, odd_dir))
    )
    assert all((fold is None) == (split == "test") for *_, split, fold in rows)
    summary = {
        row.split: row.n_stays
        for row in queries.split_summary(spark, odd_dir).collect()
    }
    assert summary == Counter(split for *_, split, _ in rows)


def test_leakage_error_reports_overlapping_patient_count(spark):
    rows = [(1, "a"), (1, "b"), (1, "b"), (2, "a"), (2, "c"), (3, "a"), (3, None)]
    with pytest.raises(splits.LeakageError, match="^2 patients"):
        splits.assert_no_leakage(
            literal_table(spark, rows, "subject_id long, side string"), "side"
        )


def test_patient_overlap_supports_many_groups(spark):
    rows = [(group, f"{group:03}") for group in range(201)] + [
        (0, "200"),
        (0, "200"),
        (0, None),
    ]
    pairs = tuples(
        splits.patient_overlap(
            literal_table(spark, rows, "subject_id long, side string"), "side"
        )
    )
    assert len(set(pairs)) == len(pairs) == 201 * 100
    assert [pair for pair in pairs if pair[-1]] == [("000", "200", 1, 2, 1, True)]


def test_sample_has_exact_size_regardless_of_ranking_strategy(spark, monkeypatch):
    stays = spark.range(5_000).toDF("icustay_id")
    sample = sorted(tuples(splits.sample_stays(stays, 1_000, 42)))
    assert [draw for draw, _ in sample] == list(range(1, 1_001))
    assert np.bincount(
        [stay // 1_000 for stay in {stay for _, stay in sample}]
    ) == pytest.approx(200, rel=0.2)
    monkeypatch.setattr(splits, "MAX_WINDOW_ROWS", 10)
    assert (
        sorted(tuples(splits.sample_stays(stays.repartition(3), 1_000, 42))) == sample
    )


def test_sample_includes_all_rows_of_small_population(spark, odd_dir, odd_study):
    sample = collect_by_stay(queries.sample_rows(spark, odd_dir))
    stays = collect_by_stay(odd_study.matrix.rows)
    assert list(sample["icustay_id"]) == list(stays["icustay_id"])
    assert (
        set(sample["n_population"])
        == {len(stays["icustay_id"])}
        == {sample["draw"].max()}
    )
