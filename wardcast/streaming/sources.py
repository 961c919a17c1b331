"""Streaming table readers and the base class for micro-batch jobs."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from posixpath import basename, dirname

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardcast.sources import files
from wardcast.sources.catalog import Catalog
from wardcast.sources.schemas import schema_of
from wardcast.sources.store import BatchId, VersionedTable


def read_table_stream(
    catalog: Catalog, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's files as a stream using its declared schema.

    New files in ``<table>.parquet`` are picked up immediately. Appends to a versioned table are picked up on
    restart, because only its version file identifies the committed folders.
    """
    paths = catalog.paths(table)
    if not paths:
        raise FileNotFoundError(f"no table '{table}' in {catalog.folder}")
    reader = catalog.spark.readStream.schema(schema_of(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts one directory or glob pattern, but not a single file or a list of paths.
    return reader.parquet(f"{dirname(paths[0])}/{{{','.join(map(basename, paths))}}}")


def assert_append_only(
    catalog: Catalog, tables: Sequence[str], output_dir: str
) -> None:
    """Raise if a table was rewritten since the job in ``output_dir`` first ran, as its rows would be read twice."""
    metadata_path = f"{output_dir}/_sources.json"
    rewrites_json = json.dumps(
        {
            name: VersionedTable(catalog.spark, f"{catalog.folder}/{name}").rewrites()
            for name in tables
        }
    )
    if not files.exists(catalog.spark, metadata_path):
        files.create_text_atomic(catalog.spark, metadata_path, rewrites_json)
    elif files.read_text(catalog.spark, metadata_path) != rewrites_json:
        raise ValueError(
            f"the tables that {output_dir} follows have been rewritten; follow them into a new folder"
        )


class StreamingJob(ABC):
    """Base class for jobs that update tables from a stream. The checkpoint is stored alongside the tables."""

    def __init__(self, stream_df: DataFrame, output_dir: str) -> None:
        self.stream = stream_df
        self.folder = output_dir

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the job.

        With a ``trigger_interval`` such as '1 minute', the query runs until stopped. Otherwise it processes
        all available data and stops.
        """
        writer = self.stream.writeStream.foreachBatch(
            lambda df, epoch_id: self.apply(df, BatchId("stream", epoch_id))
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/_progress")
            .trigger(**trigger)
            .start()
        )
