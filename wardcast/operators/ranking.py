"""Running totals and row numbers that stay parallel on skewed keys.

A window partitioned by key sorts all of a key's rows in one task. Here a key's ordered rows are split
into buckets: each bucket is summed independently and offset by the total of the preceding buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id

from wardcast.runtime import checkpoint

# A key with more rows than this is numbered in buckets instead of in a single window partition.
MAX_WINDOW_ROWS = 1_000_000


def bucketed_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    bucket_cols: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's inclusive running total per key, ordered by ``bucket_cols`` and then ``order``.

    The total of the preceding buckets is prepended to each bucket as a temporary offset row. ``rows`` is
    read twice, so it should be checkpointed or cheap to recompute.
    """
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy(*bucket_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_window = (
        Window.partitionBy(*keys, *bucket_cols)
        .orderBy("_is_own", *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    data_rows = rows.withColumns({**measures, "_is_own": lit(True)})
    offset_rows = (
        data_rows.groupBy(*keys, *bucket_cols)
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumns(
            {
                **{name: F.sum(name).over(offset_window) for name in measures},
                "_is_own": lit(False),
            }
        )
    )
    return (
        data_rows.unionByName(offset_rows, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(bucket_window) for name in measures})
        .filter("_is_own")
        .drop("_is_own")
    )


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add running totals per key, using range partitions as buckets to handle any value distribution.

    Range bounds come from a sample, so the partitioned rows are checkpointed before they are read twice.
    """
    partitioned = checkpoint(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    return bucketed_running_totals(partitioned, keys, ["_slice"], order, measures).drop(
        "_slice"
    )


def find_oversized_keys(
    rows: DataFrame, key: str, max_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Find and checkpoint the non-null keys with more than ``max_rows`` rows. Only the key column is read."""
    return checkpoint(
        rows.groupBy(key).count().filter(col("count") > max_rows).select(key).dropna()
    )


def number_in_windows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number per key with a plain window. Use only when no key is oversized."""
    return rows.withColumn(
        name, row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
    )


def number_in_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number per key, for keys of any size. Tied rows must be interchangeable.

    Rows are salted with their input partition ID, so even exact duplicates are spread across tasks.
    """
    salted = checkpoint(rows.withColumn("_origin", spark_partition_id()))
    return running_totals(salted, keys, [*order, "_origin"], {name: lit(1)}).drop(
        "_origin"
    )
