"""Tests for the temporal train/test split at the charting system cutover. All stays are synthetic."""

import numpy as np
import pytest
from tests.support import tuples
from wardcast.functions.literals import literal_table
from wardcast.plans.temporal import split_at_system_change

# The cutover falls in a daylight saving time gap in the session time zone.
EARLY = "2021-01-01 00:00:00"
CHANGE = "2021-03-14 02:30:00.000001"
LATE = "2021-06-01 00:00:00"
STAYS = [
    (1, 1, "legacy", EARLY, EARLY, EARLY, "train"),
    (2, 1, "current", LATE, LATE, LATE, "unused"),
    (3, 2, "legacy", EARLY, EARLY, CHANGE, "unused"),
    (4, 2, "current", CHANGE, CHANGE, LATE, "test"),
    (5, 3, "Current", None, EARLY, EARLY, "unused"),
    (6, 4, "legacy", LATE, EARLY, EARLY, "test"),
]
SCHEMA = (
    "icustay_id long, subject_id long, dbsource string, admittime timestamp_ntz, intime timestamp_ntz, "
    "outtime timestamp_ntz, expected string"
)


def collect_temporal_split(spark, rows):
    stays = literal_table(spark, rows, SCHEMA).selectExpr("*", "icustay_id AS hadm_id")
    split_df = split_at_system_change(
        stays.select("icustay_id", "subject_id"), stays.drop("admittime"), stays
    )
    return sorted(tuples(split_df.selectExpr("icustay_id", "string(cutoff)", "split")))


def test_stays_are_split_at_first_admission_in_new_system(spark):
    assert collect_temporal_split(spark, STAYS) == [
        (stay[0], CHANGE, stay[-1]) for stay in STAYS
    ]


def test_all_stays_are_unused_without_system_change(spark):
    non_current_stays = [stay for stay in STAYS if stay[2] != "current"]
    assert collect_temporal_split(spark, non_current_stays) == [
        (stay[0], None, "unused") for stay in non_current_stays
    ]
