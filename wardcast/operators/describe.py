"""Descriptive statistics for length of stay (LOS) and measurement coverage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_float,
    kll_sketch_get_quantile_float,
    least,
    lit,
    log1p,
    percentile_approx,
    rint,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wardcast.config import CANDIDATE_WINDOWS
from wardcast.functions.lengths import (
    CLASS_THRESHOLDS,
    CLASS_NAMES,
    ClassEdges,
    class_code,
)
from wardcast.functions.numeric import clip, stable_mean, stable_std
from wardcast.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from wardcast.operators.joins import join_null_safe, union_all, union_labelled
from wardcast.operators.quantiles import QUARTILES, exact_quantiles
from wardcast.runtime import broadcast_if_small
from wardcast.sources.concepts import EventSource

DAY_BINS = 60
HOUR_BINS = 70
HOUR_HISTOGRAM_MAX = 168.0

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A KLL sketch of this size has a normalised rank error below 1/2,500 with 99% confidence.
MEDIAN_SKETCH_SIZE = 8_192
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_LOG_SIZE = 14


def window_exclusion(
    durations: DataFrame, windows: Sequence[int] = CANDIDATE_WINDOWS
) -> DataFrame:
    """Return the count and percentage of stays excluded for being shorter than each candidate window."""
    window_counts = [
        struct(
            lit(hours).alias("window_hours"),
            count("*").alias("n_stays"),
            count_if(col("los_hours") < hours).alias("n_excluded"),
        )
        for hours in windows
    ]
    return (
        durations.agg(array(*window_counts).alias("rows"))
        .select(inline("rows"))
        .withColumn("pct_excluded", try_divide(100.0 * col("n_excluded"), "n_stays"))
    )


def histograms(df: DataFrame, max_histograms: int | None = None) -> DataFrame:
    """Compute equal-width histograms, including empty bins, from ``(histogram, bins, unit, value)`` rows.

    Bin edges are reported as ``value / unit``. Binning whole numbers, such as seconds, prevents
    floating-point rounding from assigning a value on an edge to the lower bin.
    """
    lo, hi, bins, unit = (col(name) for name in ("lo", "hi", "bins", "unit"))
    margin = when(F.min("value") == F.max("value"), unit / 2).otherwise(0.0)
    bounds = [
        (F.min("value") - margin).alias("lo"),
        (F.max("value") + margin).alias("hi"),
    ]
    ranges = broadcast_if_small(
        df.groupBy("histogram", "bins", "unit").agg(*bounds), max_histograms
    )
    bin_number = least(floor((col("value") - lo) * bins / (hi - lo)) + 1, bins).cast(
        "int"
    )
    grouped = (
        df.select("histogram", "value")
        .join(ranges, "histogram")
        .groupBy("histogram", bin_number.alias("bin"))
    )

    def bin_edge(edge_index: Column) -> Column:
        return (lo + (hi - lo) * edge_index / bins) / unit

    return (
        ranges.withColumn("bin", explode(sequence(lit(1), bins)))
        .join(grouped.count(), ["histogram", "bin"], "left")
        .select(
            "histogram",
            "bin",
            bin_edge(col("bin") - 1).alias("bin_lo"),
            bin_edge(col("bin")).alias("bin_hi"),
            zeroifnull("count").alias("n"),
        )
    )


def length_histograms(cohort: DataFrame, durations: DataFrame) -> DataFrame:
    """Compute LOS histograms: days and log days for the cohort, and clipped hours for all completed stays."""

    def to_histogram_input(
        df: DataFrame, bins: int, unit: int, value: Column
    ) -> DataFrame:
        return df.select(
            lit(bins).alias("bins"), lit(unit).alias("unit"), value.alias("value")
        )

    days = col("los_icu_days")
    hours = clip(col("los_hours"), 0.0, HOUR_HISTOGRAM_MAX)
    inputs = {
        "days": to_histogram_input(
            cohort, DAY_BINS, SECONDS_PER_DAY, rint(days * SECONDS_PER_DAY)
        ),
        "log_days": to_histogram_input(cohort, DAY_BINS, 1, log1p(days)),
        "hours": to_histogram_input(
            durations, HOUR_BINS, SECONDS_PER_HOUR, rint(hours * SECONDS_PER_HOUR)
        ),
    }
    return histograms(union_labelled("histogram", inputs), len(inputs))


def summarise(df: DataFrame, column: str, exact: bool = True) -> DataFrame:
    """Return one row with a column's count, mean, sample standard deviation, min, quartiles and max.

    With ``exact=False``, the quartiles are approximate and only one pass is needed.
    """
    value = col(column)
    if exact:
        quartiles = (
            exact_quantiles(df, [], column, QUARTILES, max_groups=1)
            .select(array(*QUARTILES))
            .scalar()
        )
    else:
        quartiles = percentile_approx(
            value, list(QUARTILES.values()), QUANTILE_ACCURACY
        )
    return df.agg(
        count(value).alias("n"),
        stable_mean(column).alias("mean"),
        stable_std(column).alias("std"),
        F.min(value).alias("min"),
        quartiles.alias("quartiles"),
        F.max(value).alias("max"),
    ).select(
        "n",
        "mean",
        "std",
        "min",
        *[get("quartiles", i).alias(name) for i, name in enumerate(QUARTILES)],
        "max",
    )


def class_balance(
    cohort: DataFrame, thresholds: ClassEdges = CLASS_THRESHOLDS
) -> DataFrame:
    """Return the count and fraction of stays in each LOS class."""
    class_stats = [
        struct(
            lit(name).alias("los_class"),
            lit(code).alias("class_code"),
            count_if(col("code") == code).alias("n"),
            avg((col("code") == code).cast("double")).alias("share"),
        )
        for code, name in enumerate(CLASS_NAMES)
    ]
    class_codes = cohort.select(class_code("los_icu_days", thresholds).alias("code"))
    return class_codes.agg(array(*class_stats).alias("rows")).select(inline("rows"))


def concept_missingness(
    cohort: DataFrame, aggregates: Mapping[EventSource, DataFrame], top_n: int = 30
) -> DataFrame:
    """Rank concepts by their missing rate in the cohort. The global sort covers only one row per concept."""
    measured_counts = union_all(
        df.groupBy("concept")
        .agg(count("*").alias("n_measured"))
        .select(
            lit(source.name).alias("source"),
            concat(lit(source.feature_prefix), "concept").alias("concept"),
            "n_measured",
        )
        for source, df in aggregates.items()
    )
    return (
        measured_counts.withColumn(
            "missing_fraction", 1 - col("n_measured") / cohort.agg(count("*")).scalar()
        )
        .withColumn(
            "rank", row_number().over(Window.orderBy("n_measured", "concept", "source"))
        )
        .withColumn(f"in_top_{top_n}", col("rank") <= top_n)
    )


def estimated_missingness(
    events: DataFrame, cohort: DataFrame, windows: Sequence[int] = CANDIDATE_WINDOWS
) -> DataFrame:
    """Estimate missingness per concept and window from ``first_window_events`` labelled by ``source``.

    Each event is added only to the HyperLogLog sketch of the shortest window that contains it; longer windows
    merge those sketches. Only sketches are shuffled.
    """
    estimate = hll_sketch_estimate(hll_union_agg("stays"))
    n_measured = greatest(least("estimate", "n_cohort"), lit(1))
    return (
        events.groupBy("source", "concept", "first_window")
        .agg(hll_sketch_agg("icustay_id", SKETCH_LOG_SIZE).alias("stays"))
        .withColumn("window_hours", explode(lit(list(windows))))
        .filter(col("first_window") <= col("window_hours"))
        .groupBy("window_hours", "source", "concept")
        .agg(estimate.alias("estimate"))
        .withColumn("n_cohort", cohort.agg(count("*")).scalar())
        .select(
            "window_hours",
            "source",
            "concept",
            "n_cohort",
            n_measured.alias("n_measured"),
        )
        .withColumn("missing_fraction", 1 - col("n_measured") / col("n_cohort"))
    )


def informative_missingness(cohort: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Compare LOS between stays with and without each concept, using aggregates labelled by ``source``.

    Stays without a concept are never materialised: their totals are the cohort totals minus those of the
    measured stays. LOS is summed in integer seconds so that the subtraction is exact.
    """
    days = col("los_icu_days")
    agg_exprs = {
        "n_stays": count("*"),
        "seconds": F.sum(rint(days * SECONDS_PER_DAY).cast("long")),
        "n_long": count_if(days > CLASS_THRESHOLDS.medium),
    }
    totals = struct(*[expr.alias(name) for name, expr in agg_exprs.items()])
    group_totals = array(
        struct(
            lit(1).alias("measured"),
            *[col("with")[name].alias(name) for name in agg_exprs],
        ),
        struct(
            lit(0).alias("measured"),
            *[(col("all")[n] - col("with")[n]).alias(n) for n in agg_exprs],
        ),
    )
    return (
        aggregates.join(cohort, "icustay_id")
        .groupBy("source", "concept")
        .agg(totals.alias("with"))
        .withColumn("all", cohort.agg(totals).scalar())
        .select("source", "concept", inline(group_totals))
        .filter(col("n_stays") > 0)
        .select(
            "source",
            "concept",
            "measured",
            "n_stays",
            (col("seconds") / col("n_stays") / SECONDS_PER_DAY).alias("los_mean"),
            (col("n_long") / col("n_stays")).alias("share_long"),
        )
    )


def box_statistics(
    df: DataFrame, keys: Sequence[str], column: str, max_groups: int | None = None
) -> DataFrame:
    """Compute exact quartiles per group, with whiskers at the most extreme values within 1.5 * IQR of the box."""
    value = col(column).cast("double")
    q1 = col("q1")
    q3 = col("q3")
    max_whisker_length = 1.5 * (q3 - q1)
    quartiles = broadcast_if_small(
        exact_quantiles(df, keys, column, QUARTILES, max_groups), max_groups
    )
    return (
        join_null_safe(df.select(*keys, column), quartiles, keys)
        .groupBy(*keys, "n", *QUARTILES)
        .agg(
            least(F.min(when(value >= q1 - max_whisker_length, value)), q1).alias(
                "whisker_lo"
            ),
            greatest(F.max(when(value <= q3 + max_whisker_length, value)), q3).alias(
                "whisker_hi"
            ),
        )
        .select(*keys, "n", "whisker_lo", *QUARTILES, "whisker_hi")
    )


def approximate_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute exact counts, min and max and a KLL median of a single-precision column per group, in one pass."""
    value = col(column).cast("double")
    median = kll_sketch_get_quantile_float(
        kll_sketch_agg_float(column, MEDIAN_SKETCH_SIZE), lit(0.5)
    )
    return df.groupBy(*keys).agg(
        count(value).alias("n"),
        count_if(value.isNull()).alias("n_missing"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        when(count(value) > 0, median.cast("double")).alias("median"),
    )
