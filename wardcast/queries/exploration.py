"""Unsupervised analysis queries (PCA and clustering) on the standardised feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from wardcast.models.clusters import compute_silhouettes, sweep_clusters
from wardcast.models.components import Points, fit_components
from wardcast.plans.phenotypes import run_phenotypes
from wardcast.plans.study import Study
from wardcast.queries.common import scratch_reports


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual and cumulative explained variance of the first 50 principal components."""
    return fit_components(Points.of(Study(spark, data_dir).matrix)).variance()


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's loadings on the first two principal components."""
    return fit_components(Points.of(Study(spark, data_dir).matrix)).loadings()


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each stay onto the first two principal components, keeping length of stay for colouring plots."""
    points = Points.of(Study(spark, data_dir).matrix)
    return points.rows.withColumns(fit_components(points).coordinates()).drop(
        "subject_id", "point"
    )


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's cluster assignment for k from 2 to 6, with the inertia and silhouette score for each k."""
    study = Study(spark, data_dir)
    return sweep_clusters(
        Points.of(study.matrix), study.config.seed, study.config.clusters
    ).memberships()


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of the three length-of-stay classes in feature space, on a sample of 5,000 stays."""
    study = Study(spark, data_dir)
    points = Points.of(study.matrix)
    scores = compute_silhouettes(
        points.rows,
        ["los_class"],
        study.config.seed,
        study.config.clusters.silhouette_sample,
    )
    return scores.agg(
        lit(points.count).cast("long").alias("n_stays"),
        zeroifnull(F.max("n_scored")).alias("n_scored"),
        *[F.max(name).alias(name) for name in ("mean_a", "mean_b", "silhouette")],
    )


def phenotype_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's two PCA coordinates, its cluster at the best k, and that cluster's length-of-stay profile."""
    return run_phenotypes(Study(spark, data_dir), scratch_reports(spark, "phenotypes"))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cluster at the best k: size, mean and median length of stay, and proportion of long stays."""
    reports = scratch_reports(spark, "phenotypes")
    run_phenotypes(Study(spark, data_dir), reports)
    return reports.read("cluster_profile")
