"""Tests for exact quantiles, running totals and row numbers against sort-based reference results."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, greatest, lit, nullif, when

from tests.support import session_settings, tuples
from wardcast.operators.describe import approximate_medians
from wardcast.operators.quantiles import exact_quantiles
from wardcast.operators.ranking import (
    number_in_slices,
    number_in_windows,
    find_oversized_keys,
    running_totals,
)

QUANTILES = {"lowest": 0.0, "tenth": 0.1, "median": 0.5, "q3": 0.75, "highest": 1.0}


@pytest.fixture
def many_slices(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("kind", [np.float32, np.float64])
def test_quantiles_are_exact_for_any_distribution(spark, kind):
    rng = np.random.default_rng(1)
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "zeros": [0.0, -0.0, 0.0, 1.0, -1.0],
        "signed": rng.normal(size=1_001),
        "crowded": 5 + rng.random(500) * 1e-9,
        "tied": rng.integers(3, size=400),
        "vast": rng.choice([-1, 1], 300)
        * np.float64(np.finfo(kind).max) ** rng.uniform(-0.99, 0.99, 300),
        None: [3.0, 5.0, 9.0],
    }
    groups = {name: np.array(values, kind) for name, values in groups.items()}
    groups_with_nans = groups | {
        "two": np.append(groups["two"], kind("nan")),
        "no value": np.array([np.nan], kind),
    }
    names = [name for name, values in groups_with_nans.items() for _ in values]
    df = spark.createDataFrame(
        pa.table({"name": names, "x": np.concatenate(list(groups_with_nans.values()))})
    ).repartition(3)
    result = {
        name: stats
        for name, *stats in exact_quantiles(df, ["name"], "x", QUANTILES).collect()
    }
    assert result.keys() == groups.keys()
    for name, values in groups.items():
        expected = [
            len(values),
            *np.quantile(values.astype(float), list(QUANTILES.values())),
        ]
        assert result[name] == pytest.approx(expected, rel=1e-14, abs=0)


def test_approximate_median_is_within_rank_error_bound_when_sketch_is_full(spark):
    df = spark.range(2_000_000).select(
        (col("id") > 0).alias("filled"), nullif("id", lit(0)).cast("float")
    )
    result = {
        row.filled: row
        for row in approximate_medians(
            df.toDF("filled", "x"), ["filled"], "x"
        ).collect()
    }
    assert result[True].median == pytest.approx(1_000_000, abs=2_000)
    assert result[False][1:] == (0, 1, None, None, None)


def test_running_totals_accumulate_across_partitions(spark, many_slices):
    df = spark.range(3_000, numPartitions=4).withColumn(
        "key", when(col("id") % 5 == 0, col("id") % 3)
    )
    result = sorted(tuples(running_totals(df, ["key"], ["id"], {"total": col("id")})))
    for key in (None, 0, 1, 2):
        group_rows = [row for row in result if row[1] == key]
        assert [total for *_, total in group_rows] == list(
            accumulate(value for value, *_ in group_rows)
        )
    assert len(result) == 3_000


def test_row_numbering_handles_skewed_keys_and_duplicate_rows(spark, many_slices):
    key = when(col("id") % 3 > 0, 0).otherwise(col("id") % 50)
    time = greatest(col("id") % 701, lit(400))
    df = spark.range(3_000, numPartitions=4).select(
        key.alias("key"), time.alias("time")
    )
    key_counts, expected = Counter(), []
    for row in sorted(tuples(df)):
        key_counts[row[0]] += 1
        expected.append((*row, key_counts[row[0]]))
    assert tuples(find_oversized_keys(df, "key", max_rows=100)) == [(0,)]
    for add_row_numbers in (number_in_slices, number_in_windows):
        assert sorted(tuples(add_row_numbers(df, ["key"], ["time"], "seq"))) == expected
