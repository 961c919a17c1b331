"""Cleaning measurements and assigning them to stays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, lit, sequence, when

from wardcast.functions.numeric import is_not_null_or_nan
from wardcast.functions.times import (
    SECONDS_PER_DAY,
    elapsed_seconds,
    add_hours,
    start_of_day,
)
from wardcast.operators.joins import JoinRange, join_skew_aware
from wardcast.sources.concepts import ConceptMap, EventSource

STAY_DAY_KEYS = ("icustay_id", "day")


def is_not_error(source: EventSource) -> Column:
    """Return false for events flagged as errors. A lab's ``flag`` is a clinical annotation, not an error flag."""
    return expr("error IS NULL OR error = 0") if source.has_error_flag else lit(True)


def is_plausible() -> Column:
    """Return whether a harmonised event's value is within its concept's inclusive range."""
    return expr("lo <= valuenum AND valuenum <= hi")


def is_in_window() -> Column:
    """Return whether an event falls in the joined stay's half-open window, ``[intime, window_end)``."""
    return expr("intime <= charttime AND charttime < window_end")


def harmonise(
    events: DataFrame,
    source: EventSource,
    concepts: ConceptMap,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Keep numeric, non-error events with a known item code, and add ``concept``, ``lo`` and ``hi``."""
    valid_events = events.filter(
        concepts.has_code() & is_not_null_or_nan("valuenum") & is_not_error(source)
    )
    columns = dict.fromkeys(
        ("row_id", source.stay_key, "itemid", "charttime", "valuenum", *carry)
    )
    return valid_events.select(*columns).join(concepts.table, "itemid")


def plausible_events(
    events: DataFrame, source: EventSource, concepts: ConceptMap
) -> DataFrame:
    """Harmonise events and drop values outside their concept's range. Supports streaming DataFrames."""
    return harmonise(events, source, concepts).filter(is_plausible()).drop("lo", "hi")


def join_keys(source: EventSource) -> list[str]:
    """Return the keys for joining ``events_with_join_keys`` to ``windows_with_join_keys``.

    If multiple stays can share a key, the calendar day is included so that each event is only compared
    with stays close to it in time.
    """
    return [source.stay_key, "day"] if source.key_is_shared else [source.stay_key]


def events_with_join_keys(events: DataFrame, source: EventSource) -> DataFrame:
    """Add the ``day`` join key if needed. Events with a null timestamp get an arbitrary day and match no window."""
    return (
        events.withColumn("day", start_of_day("charttime"))
        if source.key_is_shared
        else events
    )


def windows_with_join_keys(
    stays: DataFrame, source: EventSource, hours: int | Column
) -> DataFrame:
    """Add ``window_end`` to stays. If ``day`` is a join key, explode each window to one row per calendar day."""
    windows = stays.withColumn("window_end", add_hours("intime", hours))
    if not source.key_is_shared:
        return windows
    days = sequence(col("intime").cast("date"), col("window_end").cast("date"))
    return windows.withColumn("day", explode(days.cast("array<timestamp_ntz>")))


def join_windows(
    events: DataFrame,
    stays: DataFrame,
    source: EventSource,
    hours: int | Column,
    raw: DataFrame,
    hashed: bool = False,
) -> DataFrame:
    """Join each event to every stay that has the same key and contains the event in its first ``hours``.

    Hot keys are detected on the ``raw`` source table, where only the key columns need to be scanned.
    ``hashed`` requests a shuffle hash join, so tasks keep only the windows in memory and do not sort the events.
    """
    sides = events_with_join_keys(events, source), windows_with_join_keys(
        stays, source, hours
    )
    raw_df = events_with_join_keys(raw, source)
    bounds = JoinRange("charttime", "intime", "window_end")
    joined = join_skew_aware(
        *sides,
        join_keys(source),
        spread_by="charttime",
        counted=raw_df,
        reach=bounds,
        hashed=hashed,
    )
    return joined.filter(is_in_window()).drop("day", "window_end")


def window_events(
    events: DataFrame,
    stays: DataFrame,
    source: EventSource,
    concepts: ConceptMap,
    hours: int,
    carry: tuple[str, ...] = (),
    hashed: bool = False,
) -> DataFrame:
    """Return the clean, plausible events in each stay's first ``hours``, with the stay columns listed in ``carry``."""
    plausible = plausible_events(events, source, concepts)
    stay_columns = dict.fromkeys(("icustay_id", source.stay_key, "intime", *carry))
    return join_windows(
        plausible, stays.select(*stay_columns), source, hours, raw=events, hashed=hashed
    )


def daily_events(
    events: DataFrame, stays: DataFrame, source: EventSource, concepts: ConceptMap
) -> DataFrame:
    """Return the clean, plausible events in each full 24-hour period of a stay, with a 1-based ``day`` index."""
    stay_times = stays.select(
        *dict.fromkeys(("icustay_id", source.stay_key, "intime", "los_icu_days"))
    )
    hours = expr("24 * int(los_icu_days)")
    joined = join_windows(
        plausible_events(events, source, concepts),
        stay_times,
        source,
        hours,
        raw=events,
    )
    return joined.withColumn(
        "day",
        (elapsed_seconds("intime", "charttime") / SECONDS_PER_DAY).cast("int") + 1,
    )


def first_window_events(
    events: DataFrame,
    stays: DataFrame,
    source: EventSource,
    concepts: ConceptMap,
    windows: Sequence[int],
) -> DataFrame:
    """Return ``window_events`` for the longest window. ``first_window`` is the shortest one containing each event."""
    ends = {f"end_{hours}": add_hours("intime", hours) for hours in windows}
    shortest = coalesce(
        *[
            when(col("charttime") < col(f"end_{hours}"), hours)
            for hours in sorted(windows)
        ]
    )
    joined = window_events(
        events,
        stays.withColumns(ends),
        source,
        concepts,
        max(windows),
        tuple(ends),
        hashed=True,
    )
    return joined.select(
        "icustay_id", "concept", "charttime", "valuenum", shortest.alias("first_window")
    )
