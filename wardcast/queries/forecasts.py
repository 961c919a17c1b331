"""Queries that evaluate external length-of-stay (LOS) forecasts against actuals, per forecaster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardcast.operators import auroc, metrics
from wardcast.queries.cohort import CLASSES_SQL, ICU_COHORT_SQL, LENGTH_CLASS_SQL
from wardcast.queries.common import standard_extracts

BY_FORECASTER = ("forecaster",)

MATCHED_FORECASTS_SQL = f"""
SELECT f.*, los_icu_days AS actual_days, {LENGTH_CLASS_SQL} AS actual_class
FROM stay_forecasts f JOIN ({ICU_COHORT_SQL}) USING (icustay_id)
"""


def _matched_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    extracts = standard_extracts(spark, data_dir)
    return metrics.join_forecasts_to_actuals(
        extracts.catalog["stay_forecasts"], extracts.cohort()
    )


RESIDUALS_SQL = f"""
SELECT forecast_id, forecaster, icustay_id, actual_days, predicted_days, actual_days - predicted_days AS residual
FROM ({MATCHED_FORECASTS_SQL}) WHERE isfinite(predicted_days)
"""


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual LOS, predicted LOS and residual for each forecast."""
    scored = metrics.residuals(_matched_forecasts(spark, data_dir))
    return scored.select(
        "forecast_id",
        "forecaster",
        "icustay_id",
        "actual_days",
        "predicted_days",
        "residual",
    )


REGRESSION_METRICS_SQL = f"""
SELECT forecaster, count(*) AS n, avg(miss) AS mae, sqrt(avg(miss ** 2)) AS rmse,
       if(count(DISTINCT actual_days) = 1, if(max(miss) = 0, 1, 0), 1 - avg(miss ** 2) / var_pop(actual_days)) AS r2,
       median(miss) AS median_ae, avg(if(miss <= 1, 1, 0)) AS within_1d, avg(if(miss <= 2, 1, 0)) AS within_2d
FROM (SELECT *, abs(residual) AS miss FROM ({RESIDUALS_SQL})) GROUP BY forecaster
"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE, median absolute error, R-squared and the share of forecasts within 1 and 2 days."""
    return metrics.regression_metrics(
        _matched_forecasts(spark, data_dir), BY_FORECASTER
    )


ERROR_BY_BAND_SQL = f"""
SELECT forecaster,
       CASE WHEN actual_days < 2 THEN '0-2' WHEN actual_days < 5 THEN '2-5' WHEN actual_days < 10 THEN '5-10'
            WHEN actual_days < 20 THEN '10-20' ELSE '20-inf' END AS band,
       count(*) AS n, avg(abs(residual)) AS mae, avg(predicted_days) AS mean_pred, avg(actual_days) AS mean_true
FROM ({RESIDUALS_SQL}) GROUP BY ALL
"""


def error_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error by actual LOS band."""
    return metrics.error_by_band(_matched_forecasts(spark, data_dir), BY_FORECASTER)


CONFUSION_MATRIX_SQL = f"""
WITH scored AS (SELECT * FROM ({MATCHED_FORECASTS_SQL}) WHERE predicted_class IN ('short', 'medium', 'long')),
lines AS (SELECT DISTINCT forecaster, unnest(['short', 'medium', 'long']) AS actual_class FROM scored),
cells AS (SELECT *, unnest(['short', 'medium', 'long']) AS predicted_class FROM lines)
SELECT forecaster, actual_class, predicted_class, count(forecast_id) AS n
FROM cells LEFT JOIN scored USING (forecaster, actual_class, predicted_class) GROUP BY ALL
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count forecasts by actual and predicted LOS class."""
    return metrics.confusion_matrix(_matched_forecasts(spark, data_dir), BY_FORECASTER)


CONFUSION_MARGINS_SQL = f"""
SELECT *, sum(n) OVER (PARTITION BY forecaster, actual_class) AS n_actual,
       sum(n) OVER (PARTITION BY forecaster, predicted_class) AS n_predicted
FROM ({CONFUSION_MATRIX_SQL})
"""

CLASS_REPORT_SQL = f"""
WITH classes AS (
    SELECT forecaster, actual_class AS label, if(n > 0, n / n_predicted, 0) AS p, if(n > 0, n / n_actual, 0) AS r,
           if(n > 0, 2 * p * r / (p + r), 0) AS f, n_actual::BIGINT AS s
    FROM ({CONFUSION_MARGINS_SQL}) WHERE actual_class = predicted_class)
SELECT forecaster, label, p AS "precision", r AS recall, f AS f1, s AS support FROM classes
UNION ALL SELECT forecaster, 'macro', avg(p), avg(r), avg(f), sum(s)::BIGINT FROM classes GROUP BY forecaster
UNION ALL SELECT forecaster, 'weighted', sum(p * s) / sum(s), sum(r * s) / sum(s), sum(f * s) / sum(s), sum(s)::BIGINT
    FROM classes GROUP BY forecaster
"""


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per LOS class, with macro and weighted averages."""
    return metrics.class_report(_matched_forecasts(spark, data_dir), BY_FORECASTER)


CLASSIFICATION_METRICS_SQL = f"""
WITH cells AS (
    SELECT m.*, (a.class_code - p.class_code) ** 2 AS cost
    FROM ({CONFUSION_MARGINS_SQL}) m JOIN ({CLASSES_SQL}) a ON a.los_class = actual_class
    JOIN ({CLASSES_SQL}) p ON p.los_class = predicted_class),
agreement AS (
    SELECT forecaster, sum(n) FILTER (cost = 0) / sum(n) AS accuracy,
           1 - sum(cost * n) / nullif(sum(cost * n_actual * n_predicted) / sum(n), 0) AS kappa
    FROM cells GROUP BY forecaster)
SELECT forecaster, support AS n, accuracy, "precision" AS precision_macro, recall AS recall_macro, f1 AS f1_macro, kappa
FROM agreement JOIN ({CLASS_REPORT_SQL}) USING (forecaster) WHERE label = 'macro'
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, macro-averaged precision, recall and F1, and quadratic weighted kappa."""
    return metrics.classification_metrics(
        _matched_forecasts(spark, data_dir), BY_FORECASTER
    )


AUROC_OVR_SQL = f"""
WITH scores AS (
    SELECT forecaster, actual_class, unnest(['short', 'medium', 'long']) AS los_class,
           unnest([p_short, p_medium, p_long]) AS score
    FROM ({MATCHED_FORECASTS_SQL})
    WHERE p_short BETWEEN 0 AND 1 AND p_medium BETWEEN 0 AND 1 AND p_long BETWEEN 0 AND 1),
ranked AS (
    SELECT *, actual_class = los_class AS positive, (rank() OVER by_score + count(*) OVER by_score) / 2 AS middle_rank
    FROM scores WINDOW by_score AS (PARTITION BY forecaster, los_class ORDER BY score)),
areas AS (
    SELECT forecaster, los_class, count(*) FILTER (positive) AS n_positive, count(*) - n_positive AS n_negative,
           (avg(middle_rank) FILTER (positive) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auroc
    FROM ranked GROUP BY forecaster, los_class)
SELECT *, if(count(auroc) OVER own = 3, avg(auroc) OVER own, NULL) AS auroc_macro
FROM areas WINDOW own AS (PARTITION BY forecaster)
"""


def auroc_ovr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest AUROC for each LOS class, and the macro average."""
    return auroc.exact_auroc(_matched_forecasts(spark, data_dir), BY_FORECASTER)


def approx_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the one-vs-rest AUROC to within 0.004 without ranking the scores."""
    return auroc.approximate_auroc(_matched_forecasts(spark, data_dir), BY_FORECASTER)
