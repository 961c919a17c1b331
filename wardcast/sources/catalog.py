"""Resolves input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardcast.sources import files
from wardcast.sources.concepts import STANDARD_CONCEPTS, ConceptMap, EventSource
from wardcast.sources.schemas import schema_of
from wardcast.sources.store import VersionedTable


class Catalog:
    """Provides access by name to the tables in a data directory.

    A table is either ``<name>.parquet`` (a file or directory) or a versioned table ``<name>`` written by
    the CSV loaders. Tables are read with their declared schemas, so column names are lowercase
    and no schema inference job is needed.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")
        self._concepts: dict[EventSource, ConceptMap] = {}

    def __getitem__(self, name: str) -> DataFrame:
        name = name.lower()
        paths = self.paths(name)
        if not paths:
            raise FileNotFoundError(f"no table '{name}' in {self.folder}")
        return self.spark.read.schema(schema_of(name)).parquet(*paths)

    def paths(self, name: str) -> list[str]:
        """Return the table's data paths, or an empty list if the table does not exist."""
        parquet_path = f"{self.folder}/{name}.parquet"
        if files.exists(self.spark, parquet_path):
            return [parquet_path]
        return VersionedTable(self.spark, f"{self.folder}/{name}").data_paths()

    def concepts(self, source: EventSource) -> ConceptMap:
        """Return the source's concept map from the data directory, falling back to the standard definitions."""
        if source not in self._concepts:
            if self.paths(source.concepts_table):
                self._concepts[source] = ConceptMap.from_table(
                    self[source.concepts_table]
                )
            else:
                self._concepts[source] = ConceptMap.from_definitions(
                    self.spark, STANDARD_CONCEPTS[source]
                )
        return self._concepts[source]

    def fingerprint(self, *names: str) -> str:
        """Return a digest that changes whenever any file in the named tables changes."""
        return files.fingerprint(
            self.spark, [path for name in names for path in self.paths(name)]
        )
