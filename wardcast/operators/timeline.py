"""Vital sign time series per stay, and their comparison with cohort statistics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, count_if

from wardcast.functions.numeric import stable_mean, stable_std
from wardcast.functions.times import SECONDS_PER_DAY, elapsed_seconds
from wardcast.operators.events import (
    harmonise,
    is_in_window,
    join_windows,
    windows_with_join_keys,
)
from wardcast.operators.ranking import (
    MAX_WINDOW_ROWS,
    number_in_slices,
    number_in_windows,
    find_oversized_keys,
)
from wardcast.runtime import broadcast_if_small
from wardcast.sources.concepts import VITALS, ConceptMap

TIMELINE_HOURS = 48
# Exceeds the full timestamp range (years 1 to 9999).
UNBOUNDED_HOURS = 10_000 * 366 * 24


def timeline_points(
    chartevents: DataFrame,
    stays: DataFrame,
    concepts: ConceptMap,
    hours: int = TIMELINE_HOURS,
) -> DataFrame:
    """Return the vital signs from each stay's first ``hours``. Implausible values are kept so charts show them."""
    vitals = harmonise(chartevents, VITALS, concepts)
    return join_windows(
        vitals, stays.select("icustay_id", "intime"), VITALS, hours, raw=chartevents
    )


def stay_timeline(
    chartevents: DataFrame,
    stays: DataFrame,
    concepts: ConceptMap,
    hours: int | None = TIMELINE_HOURS,
    icustay_id: int | None = None,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Return the ``timeline_points`` numbered chronologically per stay, optionally for a single stay.

    ``hours=None`` removes the time limit. Regular stays are joined and numbered in one shuffle. The few skewed
    stays with more than ``max_window_rows`` events are handled separately, with a broadcast join and bucketed
    row numbering.
    """
    if icustay_id is not None:
        chartevents, stays = (
            df.filter(col("icustay_id") == icustay_id) for df in (chartevents, stays)
        )
    vitals = harmonise(chartevents, VITALS, concepts).drop("lo", "hi")
    windows = windows_with_join_keys(
        stays.select("icustay_id", "intime"),
        VITALS,
        UNBOUNDED_HOURS if hours is None else hours,
    )

    def join_and_number(
        row_number_fn: Callable[..., DataFrame],
        events: DataFrame,
        stay_windows: DataFrame,
    ) -> DataFrame:
        events_in_window = events.join(stay_windows, "icustay_id").filter(
            is_in_window()
        )
        return row_number_fn(
            events_in_window, ["icustay_id"], ["charttime", "row_id"], "seq"
        )

    skewed_keys = find_oversized_keys(chartevents, "icustay_id", max_window_rows)
    if n_skewed := skewed_keys.count():
        skewed_keys = broadcast_if_small(skewed_keys, n_skewed)
        skewed_windows = broadcast_if_small(
            windows.join(skewed_keys, "icustay_id", "left_semi"), n_skewed
        )
        regular_df = join_and_number(
            number_in_windows,
            vitals.join(skewed_keys, "icustay_id", "left_anti"),
            windows,
        )
        points = regular_df.unionByName(
            join_and_number(number_in_slices, vitals, skewed_windows)
        )
    else:
        points = join_and_number(number_in_windows, vitals, windows)
    return points.select(
        "icustay_id",
        "seq",
        "charttime",
        (elapsed_seconds("intime", "charttime") / SECONDS_PER_DAY).alias(
            "day_fraction"
        ),
        "concept",
        "itemid",
        col("valuenum").alias("value"),
    )


def population_band(points: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Count the points below and above the population band, per stay and concept.

    The band is the mean of the per-stay means, plus or minus their standard deviation. There is one band per
    concept and the concept dictionary is size-checked, so the bands are safe to broadcast.
    """
    bands = (
        aggregates.groupBy("concept")
        .agg(stable_mean("mean").alias("pop_mean"), stable_std("mean").alias("pop_std"))
        .filter(col("pop_std").isNotNull())
    )
    value = col("valuenum")
    pop_mean = col("pop_mean")
    pop_std = col("pop_std")
    return (
        points.join(broadcast(bands), "concept")
        .groupBy("icustay_id", "concept", "pop_mean", "pop_std")
        .agg(
            count("*").alias("n_points"),
            count_if(value < pop_mean - pop_std).alias("n_below"),
            count_if(value > pop_mean + pop_std).alias("n_above"),
        )
    )
