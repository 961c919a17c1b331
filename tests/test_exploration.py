"""Tests for PCA, silhouette scores and k-means clustering against NumPy reference results."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from tests.brute_force import brute_silhouette, standardised
from tests.hospital import Hospital
from tests.support import assert_same_rows, collect_by_stay, get_physical_plan, tuples
from wardcast.config import ClusterConfig, StudyConfig
from wardcast.functions.literals import literal_table
from wardcast.models import clusters, kmeans
from wardcast.models.components import PrincipalComponents, Points, fit_components
from wardcast.models.training import prepare_solver_input
from wardcast.operators.layout import FeatureLayout
from wardcast.plans.study import Study
from wardcast.queries import exploration

FAST_CLUSTER_CONFIG = StudyConfig(clusters=ClusterConfig(counts=(2, 3), starts=2))


def make_collinear_points(spark, coordinates, labels):
    rows = [
        (stay_id, [coordinate], label)
        for stay_id, (coordinate, label) in enumerate(zip(coordinates, labels))
    ]
    return literal_table(
        spark, rows, "icustay_id long, point array<double>, label string"
    )


@pytest.fixture(scope="module")
def stays(odd_study):
    return collect_by_stay(odd_study.matrix.rows)


@pytest.fixture(scope="module")
def points(stays):
    return standardised(stays["features"])


@pytest.fixture(scope="module")
def directions(points):
    top_components = np.linalg.svd(points)[2][:2]
    return np.array(
        [
            component * np.sign(component[np.abs(component).argmax()])
            for component in top_components
        ]
    )


def test_explained_variance_ratios_are_relative_to_total_variance(
    spark, odd_dir, points
):
    variances = np.linalg.svd(points, compute_uv=False) ** 2
    ratios = (variances / variances.sum())[:50]
    expected = zip(range(1, 51), ratios.tolist(), ratios.cumsum().tolist())
    assert_same_rows(tuples(exploration.pca_variance(spark, odd_dir)), expected)


def test_loadings_match_svd_with_largest_magnitude_entry_positive(
    spark, odd_dir, odd_study, directions
):
    expected = zip(odd_study.matrix.layout.names, *directions.tolist())
    assert_same_rows(tuples(exploration.pca_loadings(spark, odd_dir)), expected)


def test_projects_stays_onto_principal_components(spark, odd_dir, points, directions):
    projected = collect_by_stay(exploration.pca_projection(spark, odd_dir))
    assert np.array([projected["pc1"], projected["pc2"]]) == pytest.approx(
        directions @ points.T, abs=1e-6
    )


def test_zero_variance_component_has_null_loadings(spark, tmp_path):
    hospital = Hospital()
    for stay_id in (1, 2):
        hospital.stay(stay_id)
        hospital.vital(stay_id, 60 + stay_id)
    components = fit_components(
        Points.of(Study(spark, hospital.write(tmp_path)).matrix)
    )
    assert_same_rows(tuples(components.variance()), [(1, 1.0, 1.0), (2, 0.0, 1.0)])
    assert {row.pc2 for row in components.loadings().collect()} == {None}


@pytest.mark.parametrize(
    ("places", "labels", "expected"),
    [
        ([0, 1, 4, 5], "aabb", 0.746032),
        ([0, 2, 4], "aab", 1 / 6),
        ([1, 1, 1, 1], "aabb", 0),
        ([0, 1], "aa", None),
    ],
)
def test_silhouette_matches_hand_computed_values(spark, places, labels, expected):
    result = clusters.compute_silhouettes(
        make_collinear_points(spark, places, labels), ["label"], 42, 5_000
    ).first()
    assert result.silhouette == pytest.approx(expected)


def test_rejects_sample_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(clusters, "MAX_SAMPLE_CELLS", 3)
    with pytest.raises(ValueError, match="too large"):
        clusters.compute_silhouettes(
            make_collinear_points(spark, range(4), "aabb"), ["label"], 42, 5_000
        )


def test_los_class_silhouette_matches_brute_force(spark, odd_dir, stays, points):
    expected = (len(points), len(points), *brute_silhouette(points, stays["los_class"]))
    assert tuple(exploration.silhouette(spark, odd_dir).first()) == pytest.approx(
        expected
    )


def test_sampled_silhouette_is_close_to_exact_score(spark, large_dir, large_study):
    points = Points.of(large_study.matrix)
    exact = clusters.compute_silhouettes(
        points.rows, ["los_class"], 42, points.count
    ).first()
    sampled = exploration.silhouette(spark, large_dir).first()
    assert sampled.n_scored == 5_000 < exact.n_scored
    assert sampled.silhouette == pytest.approx(exact.silhouette, abs=0.01)
    assert (sampled.mean_a, sampled.mean_b) == pytest.approx(
        (exact.mean_a, exact.mean_b), rel=0.03
    )


def test_clustering_is_independent_of_row_order_and_partitioning(odd_study):
    points = Points.of(odd_study.matrix)
    config = ClusterConfig(counts=(6,), starts=1)
    reordered = replace(
        points, rows=points.rows.repartition(5).sortWithinPartitions("los_icu_days")
    )
    expected, result = (
        clusters.sweep_clusters(dataset, 42, config) for dataset in (points, reordered)
    )
    assert list(collect_by_stay(expected.assigned)["cluster_6"]) == list(
        collect_by_stay(result.assigned)["cluster_6"]
    )


def test_kmeans_sweep_converges_and_scores_match_assignments(spark, odd_dir, points):
    sweep = (
        exploration.kmeans_sweep(spark, odd_dir).toPandas().sort_values("icustay_id")
    )
    scores = sweep.groupby("k")[["inertia", "silhouette", "is_best"]].first()
    assert list(scores.index) == [2, 3, 4, 5, 6]
    assert list(scores.index[scores.is_best]) == [scores.silhouette.idxmax()]
    assert scores.inertia.is_monotonic_decreasing
    for k, assignments in sweep.groupby("k"):
        labels = assignments.cluster.to_numpy()
        assert set(labels) == set(range(k))
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(k)]
        )
        squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
        assert list(squared_distances.argmin(axis=1)) == list(labels)
        assert scores.inertia[k] == pytest.approx(squared_distances.min(axis=1).sum())
        assert scores.silhouette[k] == pytest.approx(
            brute_silhouette(points, labels)[2]
        )


def test_kmeans_runs_share_scans_and_match_mllib(odd_study, monkeypatch):
    points = Points.of(odd_study.matrix)
    runs = [(2, 42), (5, 42), (5, 43)]
    runs_per_scan = []
    cluster_totals = kmeans._cluster_totals
    monkeypatch.setattr(
        kmeans,
        "_cluster_totals",
        lambda *args: runs_per_scan.append(len(args[1])) or cluster_totals(*args),
    )
    monkeypatch.setattr(kmeans, "solver_tasks", lambda n_rows: 3)
    clusterings = kmeans.fit_kmeans(points.vectors(), points.count, runs)
    vectors = prepare_solver_input(points.vectors(), 3)
    mllib_models = [
        KMeans(k=k, seed=seed, maxIter=300, tol=0.01).fit(vectors) for k, seed in runs
    ]
    for clustering, model in zip(clusterings, mllib_models):
        assert clustering.centres == pytest.approx(
            np.array(model.clusterCenters()), abs=1e-9
        )
        assert clustering.cost == pytest.approx(model.summary.trainingCost, rel=1e-9)
    iteration_counts = [model.summary.numIter for model in mllib_models]
    assert (len(runs_per_scan), sum(runs_per_scan)) == (
        max(iteration_counts),
        sum(iteration_counts),
    )


def test_inertia_from_batch_totals_uses_cluster_means_not_fitted_centres(spark):
    rows = [
        ([1e6, 0.0], 0),
        ([1e6 + 2, 0.0], 0),
        ([1e6 + 4, 3.0], 0),
        ([0.0, 1.0], 2),
        ([0.0, 5.0], 2),
    ]
    assignments_df = literal_table(
        spark, rows, "point array<double>, cluster_3 int"
    ).repartition(3)
    clustering = kmeans.Clustering(
        np.array([[1e6 + 1, 0.5], [7.0, 7.0], [0.25, 2.0]]), 0.0
    )
    assert_same_rows(
        tuples(clusters._compute_inertia(assignments_df, {3: clustering})),
        [(3, 8.0 + 6.0 + 8.0)],
        tolerance=1e-12,
    )


def test_pca_projection_avoids_higher_order_functions(spark):
    df = literal_table(
        spark,
        [(1, [1.0, 2.0]), (2, [-3.0, 0.5])],
        "icustay_id long, point array<double>",
    )
    components = PrincipalComponents(
        Points(df, 2, FeatureLayout(()), (0, 1)), (1.0, 0.0), (np.array([0.6, 0.8]),)
    )
    projected_df = df.withColumns(components.coordinates()).drop("point")
    assert "lambdafunction" not in get_physical_plan(projected_df)
    assert_same_rows(
        tuples(projected_df), [(1, 2.2, None), (2, -1.4, None)], tolerance=1e-12
    )
