"""Versioned Parquet tables with atomic commits."""

from __future__ import annotations

import json
import logging
import uuid
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from functools import reduce
from itertools import count
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    max_by,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from wardcast.runtime import MAX_BROADCAST_ROWS, checkpoint
from wardcast.sources import files

logger = logging.getLogger(__name__)

# Minimum number of folders per compaction.
COMPACTED_FOLDERS = 8
# Maximum number of key ranges that a lookup pushes down to the scan for data skipping.
LOOKUP_RANGES = 16
# Target number of keys per lookup task, which bounds how much data each task sorts and aggregates.
LOOKUP_TASK_KEYS = 10_000


class BatchId(NamedTuple):
    """An idempotency key for a write: a delivery name, or a stream name and micro-batch number."""

    origin: str
    number: int = 0


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    folder_sizes: dict[str, int] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)
    rewrites: int = 0

    def holds(self, batch_id: BatchId) -> bool:
        return self.applied.get(batch_id.origin, -1) >= batch_id.number


class VersionedTable:
    """A versioned Parquet table that supports one writer at a time.

    Each write stages data in a new folder, then commits a small version file listing the active folders and
    applied batches. If a job fails mid-write, the previous version remains current. This class never
    deletes data; ``superseded_folders`` lists what a retention job may remove.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return not self._lacks(1)

    def holds(self, batch_id: BatchId) -> bool:
        """Return whether ``batch_id`` has already been applied."""
        return self._current().holds(batch_id)

    def data_paths(self) -> list[str]:
        """Return the current version's data folders, oldest first."""
        return [f"{self.path}/{folder}" for folder in self._current().folder_sizes]

    def rewrites(self) -> int:
        """Return the number of overwrites and compactions, which rewrite existing rows to new files."""
        return self._current().rewrites

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not affect the returned DataFrame."""
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return self._scan(StructType.fromJson(version.schema), version.folder_sizes)

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if none exists, so it can be read before its first batch arrives."""
        if not self.exists():
            self._commit(_Version(1, schema.jsonValue()))

    def stage(self, rows: DataFrame) -> str:
        """Write rows to a new folder that is not visible to readers until it is published."""
        folder = f"data-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}")
        return folder

    def publish(self, folder: str, schema: StructType) -> None:
        """Commit a staged folder, replacing the table's contents."""
        current = self._current()
        self._commit(
            _Version(
                current.number + 1,
                schema.jsonValue(),
                self._measured(folder),
                rewrites=current.rewrites + 1,
            )
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and return the new snapshot."""
        self.publish(self.stage(rows), rows.schema)
        return self.read()

    def append(
        self, rows: DataFrame, batch_id: BatchId | None = None, compact: bool = True
    ) -> bool:
        """Append rows as a new folder unless ``batch_id`` was already applied. Return whether the table changed.

        With ``compact``, the newest folders are merged once there are enough and the oldest is no larger than the rest
        combined. Each rewrite doubles the size of a row's folder, so rewrite and folder counts stay logarithmic.
        """
        current = self._current()
        if batch_id and current.holds(batch_id):
            return False
        sizes = current.folder_sizes | self._measured(self.stage(rows))
        to_compact = _select_folders_to_compact(sizes) if compact else []
        if to_compact:
            compacted_folder = self.stage(
                self._combine(self._scan(rows.schema, to_compact))
            )
            sizes = {
                folder: size
                for folder, size in sizes.items()
                if folder not in to_compact
            } | self._measured(compacted_folder)
        applied_batches = current.applied | dict([batch_id] if batch_id else [])
        self._commit(
            _Version(
                current.number + 1,
                rows.schema.jsonValue(),
                sizes,
                applied_batches,
                current.rewrites + bool(to_compact),
            )
        )
        return True

    def superseded_folders(self) -> list[str]:
        """List folders not referenced by the current version. They can be deleted once no job reads or writes them."""
        active_folders = self._current().folder_sizes
        return [
            f"{self.path}/{name}"
            for name in files.list_folder(self.spark, self.path)
            if name not in active_folders
        ]

    def _combine(self, rows: DataFrame) -> DataFrame:
        """Merge rows from multiple folders. The base implementation returns them unchanged."""
        return rows

    def _version_file(self, version_number: int) -> str:
        return f"{self.path}/_versions/{version_number:012d}.json"

    def _lacks(self, version_number: int) -> bool:
        return not files.exists(self.spark, self._version_file(version_number))

    def _current(self) -> _Version:
        """Find the latest version by exponential search over the gapless numbers, to avoid listing a file per batch."""
        upper_bound = next(filter(self._lacks, (2**power for power in count())))
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._lacks
            )
            - 1
        )
        return (
            _Version(
                **json.loads(files.read_text(self.spark, self._version_file(latest)))
            )
            if latest
            else _Version()
        )

    def _commit(self, version: _Version) -> None:
        files.create_text_atomic(
            self.spark, self._version_file(version.number), json.dumps(asdict(version))
        )
        logger.info("%s is now at version %d", self.path, version.number)

    def _scan(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{folder}" for folder in folders]
        )

    def _measured(self, folder: str) -> dict[str, int]:
        return {
            folder: sum(files.list_folder(self.spark, f"{self.path}/{folder}").values())
        }


def _select_folders_to_compact(folder_sizes: dict[str, int]) -> list[str]:
    folders = list(folder_sizes)
    sizes = list(folder_sizes.values())
    start_indices = (
        i
        for i in range(len(folders) - COMPACTED_FOLDERS + 1)
        if sizes[i] <= sum(sizes[i + 1 :])
    )
    return folders[next(start_indices, len(folders)) :]


class MergeOnReadTable(VersionedTable, ABC):
    """A table that appends changes and merges them on read, so write cost scales with the size of the change.

    Each folder is sorted by ``key``, which lets lookups skip files that contain only other keys.
    """

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        super().__init__(spark, path)
        self.key = key

    @abstractmethod
    def _combine(self, rows: DataFrame) -> DataFrame:
        """Merge the rows for each key. The result must itself be mergeable."""

    def stage(self, rows: DataFrame) -> str:
        return super().stage(
            checkpoint(rows).repartitionByRange(self.key).sortWithinPartitions(self.key)
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the merged rows, optionally filtered to ``keys``, which must already be materialized."""
        rows = super().read()
        return self._combine(rows if keys is None else self._look_up(rows, keys))

    def _look_up(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """Filter rows to ``keys`` and partition by key, so downstream per-key operations need no further shuffle."""
        n_keys, range_filter = self._key_ranges(keys)
        candidates_df = rows.filter(range_filter)
        n_partitions = n_keys // LOOKUP_TASK_KEYS + 1
        if n_keys <= MAX_BROADCAST_ROWS:
            return candidates_df.join(
                broadcast(keys), self.key, "left_semi"
            ).repartition(n_partitions, self.key)
        # Use an inner join: Spark would push a semi join below the repartition and shuffle the rows twice.
        n_partitions = max(
            n_partitions, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        distinct_keys_df = (
            keys.select(self.key)
            .repartition(n_partitions, self.key)
            .distinct()
            .hint("shuffle_hash")
        )
        return candidates_df.repartition(n_partitions, self.key).join(
            distinct_keys_df, self.key
        )

    def _key_ranges(self, keys: DataFrame) -> tuple[int, Column]:
        partitioned_df = keys.repartitionByRange(LOOKUP_RANGES, self.key).withColumn(
            "_range", spark_partition_id()
        )
        ranges = (
            partitioned_df.groupBy("_range")
            .agg(F.count("*"), F.min(self.key), F.max(self.key))
            .collect()
        )
        predicates = [
            col(self.key).between(min_key, max_key) for _, _, min_key, max_key in ranges
        ]
        return sum(n_keys for _, n_keys, _, _ in ranges), reduce(
            or_, predicates, lit(False)
        )


class UpsertTable(MergeOnReadTable):
    """A merge-on-read table that keeps the most recently written row for each key."""

    def create_if_missing(self, schema: StructType) -> None:
        super().create_if_missing(StructType([*schema]).add("_version", "integer"))

    def upsert(self, rows: DataFrame, batch_id: BatchId) -> bool:
        """Insert or replace rows by key, unless ``batch_id`` has already been applied."""
        return self.append(
            rows.withColumn("_version", lit(self._current().number)), batch_id
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        return super().read(keys).drop("_version")

    def _combine(self, rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(self.key)
            .agg(max_by(struct("*"), "_version").alias("latest"))
            .select("latest.*")
        )
