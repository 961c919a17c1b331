"""Patient-level train/test splits and cross-validation folds, and seeded sampling of stays.

All assignments use a seeded hash of an ID, so they are independent of row order, partitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardcast.config import SplitRules
from wardcast.operators.joins import join_skew_aware
from wardcast.operators.ranking import MAX_WINDOW_ROWS, bucketed_running_totals
from wardcast.runtime import MAX_BROADCAST_ROWS, checkpoint

TRAIN, TEST = "train", "test"

# Number of leading hash bits used to bucket rows for ranking. Hashes are uniform, so buckets are balanced.
BUCKET_BITS = 13


class LeakageError(ValueError):
    """Raised when a patient has stays in more than one split."""


def _with_seeded_hash(rows: DataFrame, key: str, seed: int) -> DataFrame:
    """Add a seeded hash of ``key`` and its bucket. The hash is one-to-one on 64-bit IDs, so they never collide."""
    key_hash = xxhash64(lit(f"{key}:{seed}"), key)
    return rows.withColumns(
        {"_draw": key_hash, "_slice": shiftright(key_hash, 64 - BUCKET_BITS)}
    )


def split_stays(
    stays: DataFrame, config: SplitRules, seed: int, folds: bool = False
) -> DataFrame:
    """Add ``split``, and optionally ``fold``, to checkpointed stays. Raise ``LeakageError`` on patient overlap.

    The test set is the patients with the lowest hashes: exactly ``test_share`` of all patients, rounded up.
    The split is a comparison against a hash threshold, so the stays are only joined when assigning folds.
    """
    patients = _with_seeded_hash(
        checkpoint(stays.groupBy("subject_id").agg(count("*").alias("n_stays"))),
        "subject_id",
        seed,
    )
    bucket_sizes = dict(sorted(patients.groupBy("_slice").count().collect()))
    n_patients = sum(bucket_sizes.values())
    hash_threshold = _nth_smallest_hash(
        patients, bucket_sizes, ceil(Fraction(str(config.test_share)) * n_patients)
    )
    split = when(col("_draw") <= lit(hash_threshold), TEST).otherwise(TRAIN)
    assigned = _with_seeded_hash(stays, "subject_id", seed).select(
        *stays.columns, split.alias("split")
    )
    if folds:
        patient_folds = _assign_folds(
            patients.filter(split == TRAIN), config.folds, n_patients
        )
        if n_patients <= MAX_BROADCAST_ROWS:
            with_folds = assigned.join(broadcast(patient_folds), "subject_id", "left")
        else:
            with_folds = join_skew_aware(
                assigned, patient_folds, ["subject_id"], "left", spread_by="icustay_id"
            )
        assigned = checkpoint(with_folds.select(*assigned.columns, "fold"))
    assert_no_leakage(assigned, "split")
    return assigned


def _nth_smallest_hash(
    hashed: DataFrame, bucket_sizes: Mapping[int, int], n: int
) -> int | None:
    """Return the n-th smallest hash, sorting only the bucket that contains it."""
    for bucket, size in bucket_sizes.items():
        if n <= size:
            return (
                hashed.filter(col("_slice") == bucket)
                .orderBy("_draw")
                .limit(n)
                .agg(F.max("_draw"))
                .first()[0]
            )
        n -= size
    return None


def _assign_folds(patients: DataFrame, folds: int, n_patients: int) -> DataFrame:
    """Assign patients to folds round-robin, in descending order of stay count.

    Fold sizes differ by at most the largest stay count of any patient. The number of buckets and the
    patients per bucket are both about sqrt(n_patients), which bounds the work per task.
    """
    bucket_bits = n_patients.bit_length() // 2 + 1
    bucketed = patients.withColumns(
        {"_fewer": -col("n_stays"), "_slice": shiftright("_draw", 64 - bucket_bits)}
    )
    ranked = bucketed_running_totals(
        bucketed, [], ["_fewer", "_slice"], ["_draw"], {"_rank": lit(1)}
    )
    return ranked.select(
        "subject_id", ((col("_rank") - 1) % folds).cast("int").alias("fold")
    )


def is_train() -> Column:
    """Return a predicate that matches rows in the training split."""
    return col("split") == TRAIN


def assert_no_leakage(stays: DataFrame, split_col: str) -> None:
    """Raise ``LeakageError``, with the patient count, if any patient is in multiple splits. Nulls are ignored."""
    n_shared = (
        stays.groupBy("subject_id")
        .agg((F.min(split_col) != F.max(split_col)).alias("shared"))
        .filter("shared")
        .count()
    )
    if n_shared:
        raise LeakageError(
            f"{n_shared} patients have stays on more than one side of '{split_col}'"
        )


def split_summary(assigned: DataFrame) -> DataFrame:
    """Count the stays, patients and overlapping patients in the train and test splits."""
    splits = (TRAIN, TEST)
    patients = assigned.groupBy("subject_id").agg(
        *[count_if(col("split") == split).alias(split) for split in splits]
    )
    rows = [
        struct(
            lit(split).alias("split"),
            zeroifnull(F.sum(split)).alias("n_stays"),
            count_if(col(split) > 0).alias("n_patients"),
            count_if(least(*splits) > 0).alias("n_shared"),
            zeroifnull(F.sum(TRAIN) + F.sum(TEST)).alias("total_stays"),
            count("*").alias("total_patients"),
        )
        for split in splits
    ]
    return patients.agg(array(*rows).alias("rows")).select(inline("rows"))


def patient_overlap(stays: DataFrame, split_col: str) -> DataFrame:
    """For every pair of splits in ``split_col``, count the patients in each and in both. Nulls are ignored.

    Patients are first counted by the set of splits they appear in, and each set is exploded into its own pairs.
    Pairs with no overlap are added from a numbered list of the splits.
    """
    assignments = stays.select("subject_id", col(split_col).alias("side")).dropna(
        subset="side"
    )
    split_sets = assignments.groupBy("subject_id").agg(
        sort_array(collect_set("side")).alias("sides")
    )
    split_sets = checkpoint(split_sets.groupBy("sides").count())
    overlap_counts = (
        split_sets.selectExpr("*", "posexplode(sides) AS (place, side_a)")
        .selectExpr(
            "count", "side_a", "explode(slice(sides, place + 2, size(sides))) AS side_b"
        )
        .groupBy("side_a", "side_b")
        .agg(F.sum("count").alias("n_shared"))
    )
    split_sizes = (
        split_sets.select(explode("sides").alias("side"), "count")
        .groupBy("side")
        .agg(F.sum("count"))
    )
    split_sizes = split_sizes.withColumn(
        "number", row_number().over(Window.orderBy("side"))
    )
    splits_b = split_sizes.toDF("side_b", "patients_b", "own").filter("own > 1")
    return (
        splits_b.withColumn("number", expr("explode(sequence(1, own - 1))"))
        .join(split_sizes.toDF("side_a", "patients_a", "number"), "number")
        .join(overlap_counts, ["side_a", "side_b"], "left")
        .select(
            "side_a",
            "side_b",
            "patients_a",
            "patients_b",
            zeroifnull("n_shared").alias("n_shared"),
        )
        .withColumn("leaks", col("n_shared") > 0)
    )


def sample_stays(stays: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a uniform sample of exactly ``size`` stays, or all if there are fewer, numbered by ``draw``."""
    hashed = _with_seeded_hash(stays, "icustay_id", seed)
    if size <= MAX_WINDOW_ROWS:
        ranked = (
            hashed.orderBy("_draw")
            .limit(size)
            .withColumn("_rank", row_number().over(Window.orderBy("_draw")))
        )
    else:
        ranked = bucketed_running_totals(
            hashed, [], ["_slice"], ["_draw"], {"_rank": lit(1)}
        ).filter(f"_rank <= {size}")
    return ranked.select(col("_rank").cast("int").alias("draw"), *stays.columns)
