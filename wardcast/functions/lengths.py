"""Length-of-stay (LOS) classes and bands."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, get, when

from wardcast.functions.literals import array_literal


class ClassEdges(NamedTuple):
    """Inclusive upper bounds, in days, of the short and medium classes."""

    short: float
    medium: float


# Ordinal LOS classes; a class's code is its index.
CLASS_NAMES = ("short", "medium", "long")
CLASS_THRESHOLDS = ClassEdges(short=3.0, medium=7.0)

# Edges, in days, of the bands used to report prediction errors. Lower bounds are inclusive.
BAND_EDGES = (0, 2, 5, 10, 20, float("inf"))

PROBABILITY_COLUMNS = tuple(f"p_{name}" for name in CLASS_NAMES)


def class_code(days: str, thresholds: ClassEdges = CLASS_THRESHOLDS) -> Column:
    """Map a LOS in days to class code 0, 1 or 2, or to null if it is missing or negative."""
    return expr(
        f"""CASE WHEN {days} < 0 OR isnan({days}) THEN NULL WHEN {days} <= {thresholds.short} THEN 0
                 WHEN {days} <= {thresholds.medium} THEN 1 WHEN {days} > {thresholds.medium} THEN 2 END"""
    )


def class_name(code: Column) -> Column:
    """Map a class code to its name."""
    return get(array_literal(CLASS_NAMES, "string"), code.cast("int"))


def los_class(days: str, thresholds: ClassEdges = CLASS_THRESHOLDS) -> Column:
    """Classify a LOS in days as 'short', 'medium' or 'long'."""
    return class_name(class_code(days, thresholds))


def los_band(days: str) -> Column:
    """Map a LOS in days to the label of its error-reporting band, such as '2-5'."""
    los = col(days)
    return coalesce(
        *[
            when((los >= lo) & (los < hi), f"{lo}-{hi}")
            for lo, hi in pairwise(BAND_EDGES)
        ]
    )
