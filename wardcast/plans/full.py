"""End-to-end study pipeline, from the source tables to the reports."""

from __future__ import annotations

import logging
import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from wardcast.functions.literals import literal_table
from wardcast.models.selection import NO_LABS, WITH_LABS
from wardcast.models.training import Task
from wardcast.operators import describe
from wardcast.operators.cohort import stay_durations
from wardcast.operators.features import category_counts
from wardcast.operators.splits import is_train, split_summary
from wardcast.plans.classification import run_classification
from wardcast.plans.comparison import run_ablation
from wardcast.plans.features import top_distributions, write_matrix
from wardcast.plans.phenotypes import run_phenotypes
from wardcast.plans.regression import BASELINE, run_regression
from wardcast.plans.study import Study
from wardcast.runtime import run_concurrently
from wardcast.sources.reports import Reports

logger = logging.getLogger(__name__)


def _extract(study: Study, reports: Reports) -> None:
    study.extracts.load()


def _describe(study: Study, reports: Reports) -> None:
    extracts = study.extracts
    cohort = extracts.cohort()
    durations = stay_durations(extracts.catalog["icustays"], study.config.cohort)
    reports.write_all(
        window_exclusion=describe.window_exclusion(durations),
        length_histograms=describe.length_histograms(cohort, durations),
        target_summary=describe.summarise(cohort, "los_icu_days"),
        class_balance=describe.class_balance(cohort, study.config.class_edges),
        concept_missingness=describe.concept_missingness(
            cohort, extracts.aggregates_by_source()
        ),
    )


def _prepare(study: Study, reports: Reports) -> None:
    write_matrix(study.matrix, reports)
    write_matrix(study.matrix.without_labs(), reports, "matrix_no_labs")
    reports.write_all(
        feature_inventory=category_counts(study.spark, study.matrix.layout),
        split_summary=split_summary(study.examples),
    )
    study.training.scaling(None)


def _run_regression(study: Study, reports: Reports) -> None:
    run_ablation(study, Task.REGRESSION, reports)


def _tune(study: Study, reports: Reports) -> None:
    run_regression(study, reports)
    reports.write(
        "top_feature_distributions",
        top_distributions(study.matrix, reports.read("feature_importance")),
    )


def _run_classification(study: Study, reports: Reports) -> None:
    run_ablation(study, Task.CLASSIFICATION, reports)
    run_classification(study, reports, reports.read("classification_leaderboard"))


# Phases within a step are independent and run concurrently.
STEPS = (
    {"extract": _extract},
    {"describe": _describe, "prepare": _prepare},
    {
        "explore": run_phenotypes,
        "compare_regressors": _run_regression,
        "tune_regressor": _tune,
        "classify": _run_classification,
    },
)


def run_full_study(study: Study, reports: Reports) -> DataFrame:
    """Run all phases on the same cohort, split and folds, and return a one-row summary. Aborts on any failure."""
    phase_seconds: dict[str, float] = {}

    def run_phase(named_phase: tuple) -> None:
        name, phase = named_phase
        start_time = time.perf_counter()
        phase(study, reports)
        phase_seconds[name] = time.perf_counter() - start_time
        logger.info("%s finished in %.1f s", name, phase_seconds[name])

    for phases in STEPS:
        run_concurrently(study.spark, run_phase, phases.items())
    timings = literal_table(
        study.spark, phase_seconds.items(), "phase string, seconds double"
    )
    return reports.write_all(summary=_build_summary(reports), phase_seconds=timings)[
        "summary"
    ]


def _build_summary(reports: Reports) -> DataFrame:
    """Build the summary metrics from the written reports, so that the summary always matches them."""

    def read_metric(table: str, agg_expr: Column) -> Column:
        return reports.read(table).agg(agg_expr).scalar()

    def max_where(column: str, condition: Column) -> Column:
        return F.max(when(condition, col(column)))

    metrics = {
        "n_cohort": read_metric("target_summary", F.max("n")),
        "n_matrix": read_metric("split_summary", F.max("total_stays")),
        "n_patients": read_metric("split_summary", F.max("total_patients")),
        "n_features": read_metric("matrix_features", count("*")),
        "n_features_no_labs": read_metric("matrix_no_labs_features", count("*")),
        "n_test_patients": read_metric(
            "split_summary", max_where("n_patients", ~is_train())
        ),
        "best_k": read_metric("silhouette_by_k", max_where("k", col("is_best"))),
        **{
            f"mae_{model}": read_metric(
                "regression_metrics", max_where("mae", col("model") == model)
            )
            for model in (BASELINE, NO_LABS, WITH_LABS)
        },
        "best_classifier": read_metric("classification_metrics", F.max("model")),
        "kappa": read_metric("classification_metrics", F.max("kappa")),
    }
    return reports.spark.range(1, numPartitions=1).select(
        *[value.alias(name) for name, value in metrics.items()]
    )
