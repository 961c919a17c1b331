"""Load source tables from plain or gzipped CSV files into Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, length, when
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from wardcast.runtime import run_concurrently
from wardcast.sources import files
from wardcast.sources.schemas import MAX_BAD_RECORDS, SOURCE_TABLES, schema_of
from wardcast.sources.store import VersionedTable

LOADED = "loaded"
SKIPPED = "skipped"
UNKNOWN = "unknown"

# Source CSV dialect: header row, quotes escaped by doubling, multiline quoted fields, no whitespace trimming.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Each file is decompressed by a single task. Above this size, repartition to parallelize casting and writing.
REPARTITION_THRESHOLD_BYTES = 256 * 1024 * 1024

_CORRUPT_RECORD_COLUMN = "_unparsed"


class TooManyBadRecords(ValueError):
    """Raised when a load exceeds the bad record limit. The target table is left unchanged."""


class LoadResult(NamedTuple):
    """The load status and current row count of a requested table."""

    table_name: str
    status: str
    n_rows: int | None


def load_tables(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    table_names: Sequence[str] = (),
    force: bool = False,
) -> list[LoadResult]:
    """Load the named tables concurrently, defaulting to all seven. Names are case-insensitive.

    Non-empty tables are skipped unless ``force`` is set, so rerunning the same command
    resumes an interrupted load.
    """

    def load_if_needed(name: str) -> LoadResult:
        if name not in SOURCE_TABLES:
            return LoadResult(name, UNKNOWN, None)
        target = VersionedTable(spark, f"{target_dir}/{name}")
        if not force and target.exists() and (n_rows := target.read().count()):
            return LoadResult(name, SKIPPED, n_rows)
        return LoadResult(
            name,
            LOADED,
            load_table(_source_paths(spark, source_dir, name), schema_of(name), target),
        )

    return run_concurrently(
        spark,
        load_if_needed,
        dict.fromkeys(name.lower() for name in table_names or SOURCE_TABLES),
    )


def load_table(
    paths: Sequence[str],
    schema: StructType,
    target: VersionedTable,
    max_bad_records: int = MAX_BAD_RECORDS,
    spread_bytes: int = REPARTITION_THRESHOLD_BYTES,
) -> int:
    """Overwrite a table with the valid records from ``paths`` and return the row count.

    The files are read once: bad records are counted while valid ones are staged, and the staged rows
    are published only if that count is within the limit. Gzip is not splittable, so large tables should be
    delivered as multiple files.
    """
    metrics = Observation()
    records_df = _read_records(target.spark, paths, schema, spread_bytes).observe(
        metrics,
        count_if("_is_bad").alias("bad"),
        count_if(~col("_is_bad")).alias("good"),
    )
    valid_df = records_df.filter(~col("_is_bad")).select(*schema.names)
    staged_folder = target.stage(valid_df)
    if metrics.get["bad"] > max_bad_records:
        raise TooManyBadRecords(
            f"{metrics.get['bad']} bad records for {target.path}; at most {max_bad_records} are allowed"
        )
    target.publish(staged_folder, valid_df.schema)
    return metrics.get["good"]


def _read_records(
    spark: SparkSession, paths: Sequence[str], schema: StructType, spread_bytes: int
) -> DataFrame:
    """Read typed records with an ``_is_bad`` flag. Timestamps are cast from strings, twice as fast as CSV parsing."""
    ts_columns = [
        field.name for field in schema if isinstance(field.dataType, TimestampNTZType)
    ]
    read_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in ts_columns else f
            for f in schema
        ]
    )
    reader = spark.read.options(
        **CSV_OPTIONS,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    records_df = reader.schema(read_schema.add(_CORRUPT_RECORD_COLUMN, "string")).csv(
        list(paths)
    )
    if max(files.largest_file_size(spark, path) for path in paths) > spread_bytes:
        records_df = records_df.hint("rebalance")
    ts_casts = {
        name: when(
            length(name) >= len("yyyy-MM-dd"), col(name).try_cast("timestamp_ntz")
        )
        for name in ts_columns
    }
    error_conditions = [
        col(_CORRUPT_RECORD_COLUMN).isNotNull(),
        *[
            col(name).isNotNull() & parsed_ts.isNull()
            for name, parsed_ts in ts_casts.items()
        ],
        *[col(field.name).isNull() for field in schema if not field.nullable],
    ]
    return records_df.withColumns(
        {**ts_casts, "_is_bad": reduce(or_, error_conditions)}
    )


def _source_paths(spark: SparkSession, source_dir: str, table: str) -> list[str]:
    """Find a table's input paths, ignoring case: ``<table>.csv.gz``, ``<table>.csv`` or a ``<table>`` folder."""
    candidates = (table, f"{table}.csv", f"{table}.csv.gz")
    paths = [
        f"{source_dir}/{name}"
        for name in files.list_folder(spark, source_dir)
        if name.lower() in candidates
    ]
    if not paths:
        raise FileNotFoundError(f"no CSV files for '{table}' in {source_dir}")
    return paths
