"""Disk cache for expensive results, keyed by request parameters."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardcast import __version__
from wardcast.sources.store import VersionedTable


class CachedResult(NamedTuple):
    """A cached DataFrame and whether the lookup was a cache hit."""

    rows: DataFrame
    reused: bool


class ResultCache:
    """A directory of cached Parquet results named ``<tag>_<request hash>``."""

    def __init__(self, spark: SparkSession, cache_dir: str) -> None:
        self.spark = spark
        self.folder = cache_dir

    def fetch(
        self, tag: str, request: Mapping[str, object], compute: Callable[[], DataFrame]
    ) -> CachedResult:
        """Return the committed result for ``request``, computing and storing it on a cache miss.

        The request must include everything the result depends on, including a fingerprint of its inputs.
        The library version is part of the cache key, so results are never reused across releases.
        """
        cache_key = hashlib.sha256(
            json.dumps([__version__, request], sort_keys=True).encode()
        ).hexdigest()[:16]
        table = VersionedTable(self.spark, f"{self.folder}/{tag}_{cache_key}")
        if table.exists():
            return CachedResult(table.read(), reused=True)
        return CachedResult(table.replace(compute()), reused=False)
