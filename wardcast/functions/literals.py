"""Array and table literals for embedding constants, such as feature names or fitted statistics, in a query plan."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a typed array literal.

    The values are sent to the JVM as one JSON string that Catalyst constant-folds; ``lit`` would make one
    JVM call per element.
    """
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def sql_array(values: Iterable, element_type: str) -> str:
    """Return SQL for a short ``array_literal``. Hex encoding makes any text safe under any session quoting settings."""
    return f"from_json(string(X'{json.dumps(list(values)).encode().hex()}'), 'array<{element_type}>')"


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small constant DataFrame that can be read without starting Python workers."""
    names = StructType.fromDDL(schema).names
    records = [dict(zip(names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(array_literal(records, f"struct<{schema}>"))
    )
