"""Test the clustering jobs against a reference k-means implementation with many restarts."""

import numpy as np
import pytest

from lotline.frames import SchemaError, checksum
from lotline.operators import Centres, MinMaxScaler
from lotline.operators.fitted import Chain
from lotline.plans import cluster_search, clusters
from lotline.sources.versions import get_current_version
from tests.brute_force import (
    assert_good_clustering,
    best_inertia,
    min_max,
    squared_distances,
    with_split,
)
from tests.support import assert_same_table, run_reference_sql

CLUSTER_FEATURES = ["latitude", "longitude", "age"]


@pytest.fixture(scope="module")
def places(awkward):
    return (
        run_reference_sql("property_features", awkward)
        .to_pandas()
        .dropna(subset=CLUSTER_FEATURES)
        .set_index("id")
    )


@pytest.fixture(scope="module")
def homes(awkward):
    return with_split(run_reference_sql("clean_homes", awkward).to_pandas())


def test_value_segments_cluster_standardised_features(spark, awkward, homes, tmp_path):
    actual = (
        clusters.kmeans_value_segments(spark, awkward, str(tmp_path))
        .toPandas()
        .merge(homes)
    )
    raw = actual[["calculatedfinishedsquarefeet", "dollars_per_sqft", "age"]].to_numpy()
    points = actual[["area_scaled", "price_scaled", "age_scaled"]].to_numpy()
    assert len(actual) == len(homes)
    assert np.allclose(points, (raw - raw.mean(axis=0)) / raw.std(axis=0))

    version = get_current_version(spark, str(tmp_path))
    centres = np.array(Chain.load(version).steps[-1].points)
    assert_good_clustering(points, actual.clusters, centres, settled=0.05)
    assert np.allclose(
        actual.squared_distance, ((points - centres[actual.clusters]) ** 2).sum(axis=1)
    )
    assert version.read("centres").count() == 4


def test_clusters_are_fitted_on_training_split_only(spark, awkward, places, tmp_path):
    actual = (
        clusters.kmeans_from_train(spark, awkward, str(tmp_path))
        .toPandas()
        .set_index("id")
    )
    train = places[places.split == "train"]
    assert np.allclose(
        actual.loc[places.index, clusters.SCALED_FEATURES],
        min_max(places[CLUSTER_FEATURES], train[CLUSTER_FEATURES]),
    )
    assert actual.drop(index=places.index, columns="split").isna().all(axis=None)

    centres = Chain.load(get_current_version(spark, str(tmp_path))).steps[-1].points
    labelled_train = actual.loc[train.index]
    assert_good_clustering(
        labelled_train[clusters.SCALED_FEATURES],
        labelled_train.lat_long_age_cluster,
        centres,
    )


def test_centroids_are_reported_in_original_and_scaled_units(spark, awkward, places):
    actual = clusters.kmeans_centroids(spark, awkward).toPandas()
    assert np.allclose(
        min_max(actual[CLUSTER_FEATURES], places[CLUSTER_FEATURES]),
        actual[clusters.SCALED_FEATURES],
    )
    assert set(actual.total_rows) == {actual.row_count.sum()} == {len(places)}
    assert actual.inertia.sum() < 1.05 * best_inertia(
        min_max(places[CLUSTER_FEATURES]), 4
    )


def test_regions_are_scaled_and_clustered_independently(spark, awkward, places):
    actual = clusters.kmeans_by_location(spark, awkward).toPandas().set_index("id")
    assert len(actual) == len(places)
    for in_los_angeles, region in places.groupby(places.fips == 6037):
        region_result = actual.loc[region.index]
        assert set(region_result.side) == {"los_angeles" if in_los_angeles else "other"}
        assert np.allclose(
            region_result[clusters.SCALED_FEATURES], min_max(region[CLUSTER_FEATURES])
        )
        assert region_result.squared_distance.sum() < 1.05 * best_inertia(
            region_result[clusters.SCALED_FEATURES], 4
        )


def test_sweep_inertia_is_close_to_reference(spark, awkward, places):
    points = min_max(places[CLUSTER_FEATURES])
    sweep = clusters.inertia_sweep(spark, awkward).collect()
    assert [row.k for row in sweep] == list(range(1, 10))
    for row in sweep:
        assert row.inertia == pytest.approx(best_inertia(points, row.k), rel=0.08)
        assert row.total_inertia == pytest.approx(
            points.var(ddof=0).sum() * len(points)
        )


def test_interrupted_refit_resumes_with_same_result(
    spark, awkward, small, tmp_path, monkeypatch
):
    original_gather = clusters.gather_members
    scans = []

    def refit(source, stop_after=None):
        def gather_or_interrupt(*args):
            if len(scans) == stop_after:
                raise InterruptedError
            scans.append(source)
            return original_gather(*args)

        scans.clear()
        monkeypatch.setattr(clusters, "gather_members", gather_or_interrupt)
        return clusters.kmeans_refit_centres(spark, source, str(tmp_path))

    # A checkpoint from a different dataset must not be reused.
    for source, stop_after in [(small, 2), (awkward, 4)]:
        with pytest.raises(InterruptedError):
            refit(source, stop_after)
    assert_same_table(
        refit(awkward), run_reference_sql("kmeans_refit_centres", awkward)
    )
    assert len(scans) == 6


def test_checksum_distinguishes_duplicated_rows_and_ignores_order(frame):
    tables = [[1.0, 1.0], [2.0, 2.0], [1.0, 2.0], [2.0, 1.0]]
    assert len({checksum(frame("x double", rows)) for rows in tables}) == 3


def test_downstream_jobs_support_model_with_custom_features(spark, awkward, tmp_path):
    model_path = str(tmp_path)
    features = ["bedroomcnt", "taxrate"]
    labels_df = clusters.kmeans_from_train(
        spark, awkward, model_path, 3, features, "standard", seed=7, label="kind"
    )
    sizes = dict(labels_df.dropna().groupBy("kind").count().collect())
    expected_df = labels_df.selectExpr("id", "kind AS cluster", "squared_distance")
    assert_same_table(
        clusters.nearest_centroid(spark, awkward, model_path), expected_df
    )
    assert (
        dict(
            clusters.cluster_map(spark, awkward, model_path)
            .select("cluster", "row_count")
            .collect()
        )
        == sizes
    )
    refit_df = clusters.kmeans_refit_centres(
        spark, awkward, iterations=1, saved=model_path
    )
    assert dict(refit_df.select("cluster", "row_count").collect()) == sizes

    sales = run_reference_sql("sold_properties", awkward).to_pandas()
    sales = sales.merge(labels_df.toPandas(), left_on="property_id", right_on="id")
    errors_df = (
        clusters.error_by_cluster(spark, awkward, model_path)
        .select("cluster", "mean_logerror")
        .dropna()
    )
    assert dict(errors_df.collect()) == pytest.approx(
        sales.groupby("kind").logerror.mean().dropna().to_dict()
    )


def test_cluster_review_matches_reference_statistics(spark, awkward, places, tmp_path):
    review = (
        clusters.review_learned_clusters(spark, awkward, output=str(tmp_path))
        .toPandas()
        .sort_values("cluster")
    )
    (version_path,) = (tmp_path / "learned").iterdir()
    train = places[places.split == "train"][CLUSTER_FEATURES]
    points = min_max(places[CLUSTER_FEATURES], train)
    centres = (
        Chain.load(get_current_version(spark, str(version_path.parent)))
        .steps[-1]
        .points
    )
    labels = squared_distances(points, centres).argmin(axis=1)
    refit_centres = centres
    for _ in range(10):
        refit_centres = points.groupby(
            squared_distances(points, refit_centres).argmin(axis=1)
        ).mean()
    for name, expected in {"centre": centres, "refit": refit_centres}.items():
        assert np.allclose(
            min_max(
                review[[f"{f}_{name}" for f in CLUSTER_FEATURES]].set_axis(
                    CLUSTER_FEATURES, axis=1
                ),
                train,
            ),
            expected,
        )

    members = places.assign(
        cluster=labels,
        moved=squared_distances(points, refit_centres).argmin(axis=1) != labels,
    )
    expected_stats = members.groupby("cluster").agg(
        {"age": "size", "latitude": "min", "longitude": "max", "moved": "sum"}
    )
    assert np.array_equal(
        review[["row_count", "latitude_min", "longitude_max", "moved_count"]],
        expected_stats,
    )
    assert set(review.total_rows) == {len(places)}
    sales = (
        run_reference_sql("sold_properties", awkward)
        .to_pandas()
        .dropna(subset="logerror")
    )
    for row in review.itertuples():
        in_cluster = sales.property_id.map(members.cluster) == row.cluster
        cluster_errors = sales.logerror[in_cluster]
        other_errors = sales.logerror[~in_cluster]
        t = (cluster_errors.mean() - other_errors.mean()) / np.hypot(
            cluster_errors.sem(), other_errors.sem()
        )
        assert (row.n_in, row.mean_in, row.t_statistic) == pytest.approx(
            (len(cluster_errors), cluster_errors.mean(), t)
        )


def test_missing_model_feature_raises_schema_error(spark, awkward, tmp_path):
    Chain(
        [MinMaxScaler({"pools": 0.0}, {"pools": 1.0}), Centres(["pools"], [[0.0]])]
    ).publish(spark, str(tmp_path))
    with pytest.raises(SchemaError, match="pools"):
        clusters.review_learned_clusters(spark, awkward, saved=str(tmp_path))


def test_selects_clustering_with_lowest_validation_rmse(
    spark, awkward, homes, tmp_path
):
    report = cluster_search.choose_clustering(
        spark, awkward, str(tmp_path), max_k=3
    ).toPandas()
    (selected,) = report[report.chosen].itertuples()
    assert len(report) == 2 * len(cluster_search.FEATURE_SETS)
    assert selected.validate_rmse == report.validate_rmse.min()

    model = Chain.load(get_current_version(spark, str(tmp_path)))
    labelled = model.transform(spark.createDataFrame(homes)).toPandas()
    train, validate = (
        labelled[labelled.split == name] for name in ("train", "validate")
    )
    errors = validate.logerror - validate.cluster.map(
        train.groupby("cluster").logerror.mean()
    )
    baseline_errors = validate.logerror - train.logerror.mean()
    assert selected.validate_rmse == pytest.approx(np.sqrt((errors**2).mean()))
    assert selected.validate_r_squared == pytest.approx(
        1 - (errors**2).sum() / (baseline_errors**2).sum()
    )
