"""Join and union helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, struct, when

from wardcast.runtime import broadcast_if_small, fits_broadcast, checkpoint

# Hot keys are salted into buckets a quarter the size of an average shuffle partition, subject to a minimum size.
SALT_BUCKETS_PER_PARTITION = 4
MIN_SALT_BUCKET_ROWS = 1_000


class JoinRange(NamedTuple):
    """A fact column and the lookup columns that give its lower and upper bounds in a range join."""

    fact: str
    lowest: str
    highest: str


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join. Null keys match each other, as they do in ``groupBy``."""
    return _equi_join(left, right, keys, how, "<=>")


def join_skew_aware(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    condition: Column | None = None,
    counted: DataFrame | None = None,
    reach: JoinRange | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Perform an inner or left equi-join without sending all of a hot key's fact rows to one task.

    The lookup is broadcast if it fits Spark's broadcast threshold. Otherwise, fact rows are counted per key to
    detect hot keys. Their fact rows are salted by ``spread_by``, and their lookup rows are replicated to every
    salt bucket.

    ``counted`` is an optional cheaper DataFrame to count keys on, such as the facts before cleaning. If ``reach``
    is given, a hot key's fact rows outside the overall range of its lookup rows are dropped before the shuffle.
    ``hashed`` requests a shuffle hash join, which avoids sorting the facts but builds a hash table from each
    lookup partition, so the lookup must be narrow.
    """
    if fits_broadcast(lookup):
        return _equi_join(facts, broadcast(lookup), keys, how, "=", condition)
    hot_keys = _find_hot_keys(facts if counted is None else counted, keys)

    def shuffle_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
        return _equi_join(
            left,
            right.hint("shuffle_hash") if hashed else right,
            on,
            how,
            "=",
            condition,
        )

    if hot_keys is None:
        return shuffle_join(facts, lookup, keys)

    def tag_hot_keys(df: DataFrame, key_stats: DataFrame) -> DataFrame:
        return join_null_safe(
            df, broadcast_if_small(key_stats, _total_salt_buckets(df)), keys, "left"
        )

    if reach is None:
        facts = tag_hot_keys(facts, hot_keys)
    else:
        bounds = F.min(reach.lowest).alias("_lowest"), F.max(reach.highest).alias(
            "_highest"
        )
        key_ranges = (
            tag_hot_keys(lookup, hot_keys)
            .filter("_pieces IS NOT NULL")
            .groupBy(*keys)
            .agg(*bounds)
        )
        facts = tag_hot_keys(
            facts, checkpoint(hot_keys.join(key_ranges, list(keys), "left"))
        )
        facts = facts.filter(
            f"_pieces IS NULL OR {reach.fact} BETWEEN _lowest AND _highest"
        ).drop("_lowest", "_highest")

    # Hashing the input partition ID spreads even duplicate rows and, unlike a random salt, is stable on task retry.
    salted = facts.withColumn(
        "_salt",
        expr(f"pmod(hash({spread_by}, spark_partition_id()), coalesce(_pieces, 1))"),
    )
    replicated = tag_hot_keys(lookup, hot_keys).withColumn(
        "_salt", expr("explode(sequence(0, coalesce(_pieces, 1) - 1))")
    )
    sides = salted.drop("_pieces"), replicated.drop("_pieces")
    return shuffle_join(*sides, [*keys, "_salt"]).drop("_salt")


def _total_salt_buckets(df: DataFrame) -> int:
    return SALT_BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that need multiple salt buckets, with the bucket count in ``_pieces``, or ``None`` if none do.

    The result has fewer rows than ``_total_salt_buckets``.
    """
    candidate_key = when(col("count") > MIN_SALT_BUCKET_ROWS, struct(*keys)).alias(
        "_key"
    )
    key_counts = checkpoint(
        df.groupBy(*keys).count().groupBy(candidate_key).agg(F.sum("count").alias("n"))
    )
    total_rows, max_key_rows = key_counts.selectExpr(
        "sum(n)", "max(n) FILTER (WHERE _key IS NOT NULL)"
    ).first()
    rows_per_bucket = max(
        (total_rows or 0) // _total_salt_buckets(df), MIN_SALT_BUCKET_ROWS
    )
    if max_key_rows is None or max_key_rows <= rows_per_bucket:
        return None
    hot_keys = key_counts.filter(f"_key IS NOT NULL AND n > {rows_per_bucket}")
    return hot_keys.selectExpr("_key.*", f"int(ceil(n / {rows_per_bucket})) AS _pieces")


def _equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    equality_op: str,
    condition: Column | None = None,
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    matches = expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in aliases.items()
        )
    )
    joined = left.join(
        right.withColumnsRenamed(aliases),
        matches if condition is None else matches & condition,
        how,
    )
    return joined.drop(*aliases.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(label_column: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, adding a leading ``label_column`` that identifies each row's input."""
    return union_all(
        df.select(lit(label).alias(label_column), "*") for label, df in dfs.items()
    )
