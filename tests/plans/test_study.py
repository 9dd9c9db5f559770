"""Test jobs that fit on one subset of homes and evaluate others: the study, backtest and saved cleaning rules."""

import numpy as np
import pandas as pd
import pytest

from lotline.frames import SchemaError
from lotline.operators.fitted import Chain
from lotline.plans import cleaning, cleaning_rules, study
from lotline.plans.acquisition import load_homes
from lotline.plans.homes import HOME_KEY
from lotline.plans.linear_models import ERROR_FEATURES
from lotline.plans.model_data import CLUSTER, CLUSTER_INDICATORS
from lotline.sources.versions import get_current_version
from tests.brute_force import least_squares, min_max, predict, root_mean_square
from tests.support import assert_same_table, run_reference_sql

KEY = list(HOME_KEY)


def test_interrupted_study_resumes_and_uses_stored_splits(
    spark, awkward, small, tmp_path, monkeypatch
):
    def interrupt(*args):
        raise InterruptedError

    def count_versions():
        return [
            len(list((tmp_path / name).iterdir())) for name in ("prepared", "model")
        ]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study, "_write_report", interrupt)
        study.run_error_study(spark, awkward, str(tmp_path))
    result = study.run_error_study(spark, awkward, str(tmp_path))
    assert count_versions() == [1, 1]

    prepared, model, report = (
        get_current_version(spark, str(tmp_path / name))
        for name in ("prepared", "model", "report")
    )
    homes = prepared.read("homes").toPandas().merge(result.toPandas())
    drivers = report.read("drivers").toPandas()
    features = homes[drivers.feature].fillna(0).assign(intercept=1)
    is_train = homes.split == "train"
    assert (
        len(homes) == run_reference_sql("clean_homes", awkward).num_rows
        and len(drivers) == 19
    )
    weights, *_ = np.linalg.lstsq(features[is_train], homes.logerror[is_train])
    assert np.allclose(homes.predicted_logerror[is_train], features[is_train] @ weights)
    assert drivers.sort_values("driver_rank").weight.abs().is_monotonic_decreasing
    assert homes[CLUSTER].equals(
        sum(cluster_id * homes[name] for name, cluster_id in CLUSTER_INDICATORS.items())
    )
    medians = homes.groupby("split").logerror.median()
    assert np.allclose(
        homes.baseline, np.where(is_train, medians["train"], medians["validate"])
    )
    rmse = (
        (homes.logerror - homes.predicted_logerror)
        .groupby(homes.split)
        .agg(root_mean_square)
    )
    assert dict(
        report.read("scores").select("split", "model_rmse").collect()
    ) == pytest.approx(rmse.to_dict())

    recomputed = Chain.load(model).transform(
        cleaning.clean_sources(spark, awkward).homes
    )
    stored = result.selectExpr(*KEY, "predicted_logerror AS prediction")
    assert_same_table(recomputed.select(*KEY, "prediction"), stored)
    study.run_error_study(spark, small, str(tmp_path))
    assert count_versions() == [2, 2]


def test_backtest_trains_only_on_prior_months(spark, awkward):
    dates = (
        run_reference_sql("sales", awkward)
        .to_pandas()
        .set_index("id")
        .transaction_date.dropna()
    )
    homes = run_reference_sql("clean_homes", awkward).to_pandas()
    month = homes.prediction_id.map(dates.astype(str).str[:7])
    features = min_max(homes[list(ERROR_FEATURES)])
    actual = (
        study.backtest_error_model(spark, awkward).toPandas().set_index("sale_month")
    )
    assert (
        sorted(actual.index) == sorted(month.dropna().unique())
        and actual.model_rmse.notna().any()
    )
    for test_month, row in actual.iterrows():
        is_test = month == test_month
        is_train = month < test_month
        weights = least_squares(features[is_train], homes.logerror[is_train])
        baseline_errors = homes.logerror[is_test] - homes.logerror[is_train].median()
        model_errors = homes.logerror[is_test] - (
            np.nan if weights is None else predict(features[is_test], weights)
        )
        scores = [
            *map(root_mean_square, (baseline_errors, model_errors)),
            baseline_errors.abs().mean(),
            model_errors.abs().mean(),
        ]
        assert row.tolist() == pytest.approx(
            [is_test.sum(), is_train.sum(), *scores], nan_ok=True
        )


def test_saved_cleaning_rules_fit_on_early_sales_and_apply_to_all(
    spark, awkward, tmp_path
):
    homes = run_reference_sql("cleaning_stages", awkward).to_pandas()
    stages_passed = homes.pop("stages_passed")
    before_cutoff = homes.transactiondate < "2017-07-01"
    verdict = stages_passed.map({0: "land_use", 1: "ranges"}).fillna("kept")
    train = homes[before_cutoff & (verdict == "kept")]
    dense_cols = train.columns[train.count() >= round(0.55 * len(train))]
    verdict[
        (verdict == "kept")
        & (homes[dense_cols].count(axis=1) < round(0.7 * len(dense_cols)))
    ] = "sparse_rows"
    for column in cleaning.OUTLIER_COLUMNS:
        q1, q3 = homes[column][before_cutoff & (verdict == "kept")].quantile(
            [0.25, 0.75]
        )
        in_bounds = homes[column].between(
            q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1), inclusive="neither"
        )
        verdict[(verdict == "kept") & ~in_bounds] = column

    result = cleaning_rules.apply_saved_cleaning(spark, awkward, str(tmp_path))
    expected = homes[KEY].assign(
        learned_from=before_cutoff,
        verdict=verdict,
        age=(2017 - homes.yearbuilt)[verdict == "kept"],
    )
    pd.testing.assert_frame_equal(
        homes[KEY].merge(result.toPandas())[expected.columns], expected
    )
    version = get_current_version(spark, str(tmp_path))
    assert version.read("homes/outcome=rejected").count() == (verdict != "kept").sum()

    reapplied = cleaning_rules.apply_saved_cleaning(
        spark, awkward, saved=str(tmp_path), learn_before="1900"
    )
    assert_same_table(reapplied.drop("learned_from"), result.drop("learned_from"))
    with pytest.raises(SchemaError, match="roomcnt"):
        cleaning_rules.apply_cleaning_rules(
            load_homes(spark, awkward).drop("roomcnt"), version
        )
