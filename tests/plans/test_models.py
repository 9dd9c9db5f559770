"""Test the regression jobs against a reference least-squares fit and on held-out homes."""

import numpy as np
import pandas as pd
import pytest

from lotline.operators.fitted import Chain
from lotline.plans import linear_models, model_selection
from lotline.plans.clusters import DEFAULT_CENTRES
from lotline.plans.homes import AREA, HOME_KEY, VALUE
from lotline.sources.tables import SALES
from lotline.sources.versions import get_current_version
from tests import awkward_tables
from tests.brute_force import (
    least_squares,
    min_max,
    predict,
    root_mean_square,
    squared_distances,
    with_split,
)
from tests.support import data_folder, run_reference_sql

FEATURES = list(linear_models.ERROR_FEATURES)


@pytest.fixture(scope="module")
def homes(awkward):
    return with_split(run_reference_sql("clean_homes", awkward).to_pandas())


@pytest.fixture(scope="module")
def train(homes):
    return homes[homes.split == "train"]


@pytest.fixture(scope="module")
def scaled(homes, train):
    return min_max(homes[FEATURES], train[FEATURES])


@pytest.fixture(scope="module")
def weights(scaled, train):
    return least_squares(scaled.loc[train.index], train.logerror)


def rmse_by_split(homes, predicted):
    return (
        (homes.logerror - predicted)
        .groupby(homes.split)
        .agg(root_mean_square)
        .to_dict()
    )


def test_coefficients_and_saved_model_predictions_match_least_squares(
    spark, awkward, train, weights, tmp_path
):
    terms = linear_models.linear_error_model(spark, awkward, str(tmp_path)).toPandas()
    assert terms.term.tolist() == [*FEATURES, "intercept"]
    assert terms.coefficient.tolist() == pytest.approx(weights, rel=1e-9)
    assert set(terms.train_rows) == {len(train)}

    properties = (
        run_reference_sql("property_features", awkward).to_pandas().set_index("id")
    )
    expected = predict(min_max(properties[FEATURES], train[FEATURES]), weights)
    for model_path in (str(tmp_path), None):
        actual = linear_models.score_all_homes(
            spark, awkward, saved=model_path
        ).toPandas()
        assert len(actual) == len(properties)
        assert np.allclose(
            actual.predicted_logerror, expected[actual.id], equal_nan=True
        )


def test_model_and_baseline_metrics_match_reference(
    spark, awkward, homes, train, scaled, weights
):
    actual = (
        linear_models.linear_error_scores(spark, awkward).toPandas().set_index("split")
    )
    for name, predicted in {
        "baseline": train.logerror.median(),
        "model": predict(scaled, weights),
    }.items():
        mae = (homes.logerror - predicted).abs().groupby(homes.split).mean()
        assert actual[f"{name}_rmse"].to_dict() == pytest.approx(
            rmse_by_split(homes, predicted)
        )
        assert actual[f"{name}_mae"].to_dict() == pytest.approx(mae.to_dict())


def test_cluster_feature_gain_matches_reference(
    spark, awkward, homes, train, scaled, weights
):
    distances = squared_distances(
        scaled[["latitude", "longitude", "age"]], DEFAULT_CENTRES.points
    )
    cluster = pd.Series(distances.argmin(axis=1))
    encoded = scaled.join(pd.get_dummies(cluster, drop_first=True, dtype=float))
    cluster_predictions = predict(scaled, weights)
    for label, cluster_train in train.groupby(cluster):
        if (
            cluster_weights := least_squares(
                scaled.loc[cluster_train.index], cluster_train.logerror
            )
        ) is not None:
            cluster_predictions = cluster_predictions.mask(
                cluster == label, predict(scaled, cluster_weights)
            )
    expected = {
        "plain": predict(scaled, weights),
        "indicators": predict(
            encoded, least_squares(encoded.loc[train.index], train.logerror)
        ),
        "per_cluster": cluster_predictions,
    }
    actual = (
        linear_models.cluster_feature_gain(spark, awkward)
        .toPandas()
        .set_index(["variant", "split"])
    )
    for variant, predicted in expected.items():
        assert actual.rmse[variant].to_dict() == pytest.approx(
            rmse_by_split(homes, predicted)
        )


def test_fits_one_model_per_location(spark, awkward, homes, scaled):
    actual = (
        linear_models.error_models_by_location(spark, awkward)
        .toPandas()
        .set_index(["side", "split"])
    )
    for location, group in homes.groupby(
        np.where(homes.county == "Los_Angeles", "los_angeles", "other")
    ):
        group_train = group[group.split == "train"]
        predicted = predict(
            scaled.loc[group.index],
            least_squares(scaled.loc[group_train.index], group_train.logerror),
        )
        baseline = rmse_by_split(group, group_train.logerror.median())
        assert actual.model_rmse[location].to_dict() == pytest.approx(
            rmse_by_split(group, predicted)
        )
        assert actual.baseline_rmse[location].to_dict() == pytest.approx(baseline)


def test_selects_best_model_by_validation_rmse(
    spark, awkward, homes, scaled, weights, tmp_path
):
    actual = model_selection.compare_error_models(
        spark, awkward, str(tmp_path)
    ).toPandas()
    actual = homes[list(HOME_KEY)].merge(actual, how="left")
    predictions = actual.filter(regex=r"prediction_\d")
    assert np.isfinite(predictions).all(axis=None)
    assert not predictions.T.duplicated().any()
    assert np.allclose(actual.prediction_1, predict(scaled, weights))

    rmse = pd.DataFrame(
        [rmse_by_split(homes, actual[name]) for name in ["baseline", *predictions]]
    )
    (best,) = set(actual.best_model)
    assert rmse.train.idxmax() == 0
    assert best == rmse.validate[1:].idxmin()

    version = get_current_version(spark, str(tmp_path))
    scores = version.read("scores").sort("number").toPandas()
    assert np.allclose(
        scores[["train_rmse", "validate_rmse"]], rmse[["train", "validate"]]
    )
    assert scores.test_rmse.dropna().to_dict() == pytest.approx(
        rmse.test[[0, best]].to_dict()
    )
    reloaded = (
        Chain.load(version).transform(spark.createDataFrame(homes[FEATURES])).toPandas()
    )
    assert np.allclose(reloaded.prediction, actual[f"prediction_{best}"])


def test_tax_value_model_outperforms_linear_baseline_on_holdout(spark, tmp_path):
    source = data_folder("sf0.01")
    homes = run_reference_sql("clean_homes", source).to_pandas()
    actual = (
        model_selection.tax_value_model(spark, source, str(tmp_path))
        .toPandas()
        .merge(homes)
    )
    assert len(actual) == len(homes)
    assert np.isfinite(actual.predicted_value).all()

    features = min_max(actual[list(model_selection.VALUE_TREND_FEATURES)])
    is_train = actual.split == "train"
    linear_predictions = predict(
        features, least_squares(features[is_train], actual[VALUE][is_train])
    )
    held_out = actual[~is_train]
    model_rmse = root_mean_square(held_out[VALUE] - held_out.predicted_value)
    assert model_rmse < root_mean_square(
        held_out[VALUE] - linear_predictions[~is_train]
    )

    shares = (
        get_current_version(spark, str(tmp_path))
        .read("contributions")
        .toPandas()
        .set_index("feature")
        .share
    )
    assert (shares.idxmax(), shares.sum()) == (AREA, pytest.approx(1))


def test_coefficients_are_null_without_training_rows(spark, empty):
    terms = linear_models.linear_error_model(spark, empty).collect()
    assert [(row.coefficient, row.train_rows) for row in terms] == [(None, 0)] * 8


def test_coefficient_significance_uses_scaled_training_data(
    spark, awkward, train, scaled
):
    features = scaled.loc[train.index]
    weights = least_squares(scaled.loc[train.index], train.logerror)
    design = np.column_stack([features, np.ones(len(features))])
    scores = design * (train.logerror - predict(features, weights)).to_numpy()[:, None]
    gram_inv = np.linalg.inv(design.T @ design)
    variances = (
        np.diag(gram_inv @ scores.T @ scores @ gram_inv)[:-1]
        * len(design)
        / (len(design) - design.shape[1])
    )
    actual = (
        linear_models.linear_error_significance(spark, awkward)
        .toPandas()
        .set_index("feature")
        .loc[FEATURES]
    )
    assert np.allclose(actual.coefficient, weights[:-1]) and np.allclose(
        actual.standard_error, np.sqrt(variances)
    )


def test_feature_contributions_use_validation_split(
    spark, awkward, homes, train, tmp_path
):
    model_selection.tax_value_model(spark, awkward, str(tmp_path))
    model = Chain.load(get_current_version(spark, str(tmp_path)))
    validation = homes[homes.split == "validate"]

    def compute_rmse(pdf):
        input_df = spark.createDataFrame(pdf[[*model_selection.VALUE_FEATURES, VALUE]])
        scored = model.transform(input_df.replace(np.nan, None))
        return root_mean_square(scored.toPandas().eval(f"prediction - {VALUE}"))

    actual = (
        model_selection.tax_value_contributions(spark, awkward)
        .toPandas()
        .set_index("feature")
    )
    assert set(actual.index) == set(
        model_selection.VALUE_FEATURES
    ) and actual.share.sum() == pytest.approx(1)
    assert actual.rmse_with[AREA] == pytest.approx(compute_rmse(validation))
    assert actual.rmse_without[AREA] == pytest.approx(
        compute_rmse(validation.assign(**{AREA: train[AREA].median()}))
    )


def test_predictions_are_null_without_training_rows(spark, tmp_path):
    tables = awkward_tables.build_tables()
    tables[SALES] = [sale for sale in tables[SALES] if sale["id"] % 25 >= 14]
    source = awkward_tables.write(tmp_path, tables)
    for job, target in [
        (model_selection.compare_error_models, "logerror"),
        (model_selection.tax_value_model, VALUE),
    ]:
        actual = job(spark, source).toPandas()
        assert len(actual) > 0 and actual.drop(
            columns=[*HOME_KEY, "split", target]
        ).isna().all(axis=None)
