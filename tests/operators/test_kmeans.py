import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from lotline.operators.centres import Centres, gather_members
from lotline.operators.kmeans import ConvergenceError, fit_kmeans, fit_kmeans_sweep
from tests.brute_force import best_inertia, min_max, squared_distances
from tests.support import collect_sorted_tuples


def make_points_df(spark, points):
    return spark.createDataFrame(pd.DataFrame(points).add_prefix("x"))


def test_ties_resolve_to_lowest_cluster_id_and_nulls_are_unlabelled(frame):
    df = frame("x double", [0.0, 1.0, 1.5, None])
    labelled_df = Centres(["x"], [[2.0], [0.0]]).transform(df, distance="d")
    assert collect_sorted_tuples(labelled_df) == [
        (None, None, None),
        (0.0, 1, 0.0),
        (1.0, 0, 1.0),
        (1.5, 0, 0.25),
    ]


def test_empty_cluster_centroid_is_unchanged(frame):
    (fit,) = gather_members(
        frame("x double", [1.0, 3.0, None]), [Centres(["x"], [[0.0], [99.0]])]
    )
    assert (fit.rows, fit.inertia, fit.moved_centres().points) == (
        2,
        10.0,
        [[2.0], [99.0]],
    )


def test_sweep_matches_hand_computed_values(frame):
    fits = fit_kmeans_sweep(
        frame("x int", [0, 2, 10, 12, None]), ["x"], [1, 2, 4, 6], seed=123
    )
    assert {k: fit.inertia for k, fit in fits.items()} == {1: 104, 2: 4, 4: 0, 6: 0}
    assert fits[2].centres.points == [[1.0], [11.0]]
    assert len(fits[6].centres.points) == 4


def test_close_or_rare_distinct_points_get_separate_clusters(frame):
    df = frame("x double", [0.1] * 500 + [0.1 + 1e-16, 0.1 + 1e-15, 1e9])
    fit = fit_kmeans(df, ["x"], 4, seed=123)
    assert ([cluster.rows for cluster in fit.members], fit.inertia) == (
        [500, 1, 1, 1],
        0,
    )


def test_recovers_clusters_despite_extreme_outlier(spark):
    rng = np.random.default_rng(4)
    inliers = np.repeat(np.eye(3), [900, 60, 40], axis=0) + rng.normal(
        0, 0.02, (1000, 3)
    )
    df = make_points_df(spark, np.vstack([inliers, [300, 300, 300]]))
    fit = fit_kmeans(df, df.columns, 4, seed=123)
    assert sorted(cluster.rows for cluster in fit.members) == [1, 40, 60, 900]


@pytest.mark.parametrize("strays", [200, 10_000])
def test_separates_dense_clusters_among_many_outliers(spark, strays):
    rng = np.random.default_rng(strays)
    centres = np.array([[0.0, 0, 0], [1, 1, 0], [0, 1, 1], [1, 0, 1]])
    copies = 10 * strays
    inliers = np.repeat(centres, 50, axis=0) + rng.normal(0, 0.01, (200, 3))
    outliers = rng.uniform(0, 18, (strays, 3))
    df = (
        make_points_df(spark, inliers)
        .selectExpr("*", f"explode(sequence(1, {copies}))")
        .drop("col")
    )
    fit = fit_kmeans(df.union(make_points_df(spark, outliers)), df.columns, 5, seed=123)
    reference_centres = [*centres, outliers.mean(axis=0)]
    inlier_cost, outlier_cost = (
        squared_distances(points, reference_centres).min(axis=1).sum()
        for points in (inliers, outliers)
    )
    assert fit.inertia <= copies * inlier_cost + outlier_cost


def test_raises_when_fit_does_not_converge(spark):
    df = make_points_df(spark, np.random.default_rng(6).random((2000, 2)))
    with pytest.raises(ConvergenceError, match="1 iterations"):
        fit_kmeans(df, df.columns, 3, seed=123, tolerance=1e-9, max_iterations=1)


@pytest.mark.parametrize("seed", [1, 4])
def test_avoids_poor_local_minima_on_imbalanced_heavy_tailed_clusters(spark, seed):
    rng = np.random.default_rng(seed)
    num_clusters = rng.integers(2, 12)
    point_centres = rng.random((num_clusters, 3))[
        rng.choice(num_clusters, 500, p=rng.dirichlet([0.5] * num_clusters))
    ]
    noise = rng.standard_t(rng.choice([1.5, 3, 30]), (500, 3)) * rng.choice(
        [0.001, 0.02, 0.1]
    )
    points = min_max(pd.DataFrame(point_centres + noise))
    df = make_points_df(spark, points)
    for k, fit in fit_kmeans_sweep(df, df.columns, range(2, 10), seed=123).items():
        assert fit.inertia < 1.1 * best_inertia(points, k)


@pytest.mark.parametrize("dimensions", [2, 14])
def test_fit_matches_mllib_quality_and_is_independent_of_partitioning(
    spark, dimensions
):
    points = np.random.default_rng(5).lognormal(0, 0.6, (2000, dimensions))
    df = make_points_df(spark, points)
    fit = fit_kmeans(df, df.columns, 5, seed=123)

    distances = ((points[:, None] - np.array(fit.centres.points)) ** 2).sum(axis=2)
    assert fit.inertia == pytest.approx(distances.min(axis=1).sum())
    vectors_df = VectorAssembler(inputCols=df.columns, outputCol="features").transform(
        df
    )
    assert (
        fit.inertia < 1.02 * KMeans(k=5, seed=123).fit(vectors_df).summary.trainingCost
    )
    repartitioned_fit = fit_kmeans(df.repartition(3), df.columns, 5, seed=123)
    assert np.allclose(repartitioned_fit.centres.points, fit.centres.points)


def test_all_null_input_yields_null_labels(frame):
    df = frame("x double", [None])
    assert collect_sorted_tuples(
        fit_kmeans(df, ["x"], 3, seed=1).centres.transform(df)
    ) == [(None, None)]
