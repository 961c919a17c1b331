"""Cluster stays without using length of stay, then profile each cluster's length of stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from wardcast.models.clusters import cluster_profile, sweep_clusters
from wardcast.models.components import PLOT_COLUMNS, Points, fit_components
from wardcast.plans.study import Study
from wardcast.runtime import checkpoint
from wardcast.sources.reports import Reports


def run_phenotypes(study: Study, reports: Reports) -> DataFrame:
    """Write the PCA, silhouette and cluster reports. Return each stay's coordinates, cluster and cluster profile."""
    points = Points.of(study.matrix)
    components = fit_components(points)
    sweep = sweep_clusters(points, study.config.seed, study.config.clusters)
    k = sweep.best_count()
    projected = sweep.assigned.withColumns(
        {**components.coordinates(), "k": lit(k), "cluster": col(f"cluster_{k}")}
    )
    stays = checkpoint(
        projected.select("icustay_id", "los_icu_days", *PLOT_COLUMNS, "k", "cluster")
    )
    profile = reports.write_all(
        explained_variance=components.variance(),
        component_loadings=components.loadings(),
        silhouette_by_k=sweep.scores,
        cluster_profile=cluster_profile(stays, study.config.class_edges),
    )["cluster_profile"]
    phenotypes = stays.join(broadcast(profile), "cluster").select(
        *stays.columns, *profile.drop("cluster").columns
    )
    return reports.write("phenotypes", phenotypes)
