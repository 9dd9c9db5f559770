import numpy as np
import pandas as pd
import pytest

from lotline.operators.fitted import Fitted
from lotline.operators.least_squares import fit_least_squares, compute_moments
from lotline.operators.regressors import fit_linear_with_residual_forest
from lotline.operators.scoring import ablation_importances, rmse
from lotline.operators.significance import coefficient_tests
from lotline.sources.versions import get_current_version
from tests.support import assert_same_table, collect_sorted_tuples

FEATURES = ["rooms", "latitude"]


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(6)
    pdf = pd.DataFrame(
        {
            "group": rng.integers(0, 3, 600),
            "rooms": rng.integers(1, 6, 600).astype(float),
            "latitude": rng.normal(34e6, 1e5, 600),
        }
    )
    return pdf.assign(
        y=pdf.group + 2 * pdf.rooms + 1e-6 * pdf.latitude + rng.normal(size=600)
    )


def least_squares_predictions(features, y):
    design = np.column_stack([features - features.mean(), np.ones(len(y))])
    return design @ np.linalg.lstsq(design, y, rcond=None)[0]


def predictions(model, df):
    return model.transform(df).toPandas().prediction.to_numpy()


def test_pooled_and_grouped_models_match_numpy_lstsq(spark, table):
    df = spark.createDataFrame(table)
    moments = compute_moments(df, FEATURES, "y", by="group")
    assert predictions(moments.overall(), df) == pytest.approx(
        least_squares_predictions(table[FEATURES], table.y)
    )

    with_indicators = (
        table[FEATURES].assign(one=table.group == 1, two=table.group == 2).astype(float)
    )
    assert predictions(moments.intercept_per_group(), df) == pytest.approx(
        least_squares_predictions(with_indicators, table.y)
    )

    group_predictions = predictions(moments.per_group(), df)
    for _, group in table.groupby("group"):
        assert group_predictions[group.index] == pytest.approx(
            least_squares_predictions(group[FEATURES], group.y)
        )


def test_least_squares_handles_collinear_and_constant_features(spark, table):
    df = spark.createDataFrame(table.assign(twice=2 * table.rooms + 1, constant=0.1))
    model = fit_least_squares(df, [*FEATURES, "twice", "constant"], "y")
    assert not model.unique
    assert predictions(model, df) == pytest.approx(
        least_squares_predictions(table[FEATURES], table.y)
    )


def test_rank_deficient_and_unseen_groups_use_fallback_model(frame):
    schema = "group string, x double, y double"
    train_df = frame(
        schema, [("a", 0.0, 0.0), ("a", 1.0, 2.0), ("b", 1.0, 4.0), ("b", 1.0, 6.0)]
    )
    moments = compute_moments(train_df, ["x"], "y", by="group")
    test_df = frame(schema, [("a", 2.0, None), ("b", 2.0, None), ("c", 2.0, None)])
    assert predictions(moments.per_group(moments.overall()), test_df) == pytest.approx(
        [4, 8, 8]
    )
    assert np.isnan(predictions(moments.per_group(), test_df)[1:]).all()


def test_model_without_valid_training_rows_predicts_null(frame):
    df = frame("x double, y double", [(1.0, None)])
    assert collect_sorted_tuples(fit_least_squares(df, ["x"], "y").transform(df)) == [
        (1.0, None, None)
    ]


def test_residual_forest_captures_nonlinearity_and_round_trips(spark, tmp_path):
    df = spark.range(400).selectExpr("double(id % 20) AS x", "id DIV 20 / 1 AS z")
    df = df.selectExpr("*", "5 * x + IF(z BETWEEN 5 AND 14, 30, 0) AS y")
    model = fit_linear_with_residual_forest(
        df, ["x"], ["x", "z"], "y", 1, numTrees=3, featureSubsetStrategy="all"
    )
    assert model.transform(df).agg(rmse("y", "prediction")).first()[0] < 1
    model.publish(spark, str(tmp_path))
    assert_same_table(
        Fitted.load(get_current_version(spark, str(tmp_path))).transform(df),
        model.transform(df),
    )


def test_ablation_importances_match_explained_variance_ratios(frame):
    rows = [
        (a, b, c, 3 * a + b)
        for a in (-1.0, 1.0)
        for b in (-1.0, 1.0)
        for c in (-1.0, 1.0)
    ]
    df = frame("a double, b double, c double, y double", rows)
    model = fit_least_squares(df, ["a", "b", "c"], "y")
    importances_df = ablation_importances(df, model, dict.fromkeys("abc", 0.0), "y")
    assert dict(importances_df.select("feature", "share").collect()) == pytest.approx(
        {"a": 0.9, "b": 0.1, "c": 0}
    )


def test_coefficient_tests_match_sandwich_estimator(spark, table):
    features = table[FEATURES].assign(
        latitude=(table.latitude - 34e6) / 1e5 + table.rooms
    )
    design = np.column_stack([features, np.ones(len(table))])
    scores = (
        design
        * (table.y - least_squares_predictions(features, table.y)).to_numpy()[:, None]
    )
    gram_inverse = np.linalg.inv(design.T @ design)
    variances = (
        np.diag(gram_inverse @ scores.T @ scores @ gram_inverse)
        * len(table)
        / (len(table) - 3)
    )

    df = spark.createDataFrame(features.assign(y=table.y, copy=table.rooms))
    actual = coefficient_tests(df, FEATURES, "y").toPandas()
    assert actual.standard_error.tolist() == pytest.approx(np.sqrt(variances[:2]))
    assert actual.variance_inflation.tolist() == pytest.approx(
        [1 / (1 - features.corr().iloc[0, 1] ** 2)] * 2
    )
    assert coefficient_tests(df, ["rooms", "copy"], "y").toPandas().p_value.isna().all()
