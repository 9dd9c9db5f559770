"""Test the invariants that randomized jobs must satisfy for any sample."""

import math

import numpy as np
import pytest

from lotline.operators.splits import SplitFractions
from lotline.plans import exploration, preparation
from lotline.plans.homes import AREA
from tests.support import data_folder, run_reference_sql

SPLIT_FRACTIONS = {"train": 0.56, "validate": 0.24, "test": 0.2}


def assert_split_fractions(splits):
    for name, prob in SPLIT_FRACTIONS.items():
        assert abs((splits == name).sum() - len(splits) * prob) <= 4 * math.sqrt(
            len(splits) * prob * (1 - prob)
        )


def run_split_job(job, spark, source, table, column):
    """Run a split job, assert it preserves every row and its ``column`` value, and return the result sorted by ID."""
    actual = job(spark, source).toPandas().set_index("id")
    expected = run_reference_sql(table, source).to_pandas().set_index("id")
    assert actual[column].sort_index().equals(expected[column].sort_index())
    return actual.sort_index()


def test_stratified_split_preserves_fractions_per_city(spark, awkward):
    actual = run_split_job(
        preparation.split_stratified, spark, awkward, "properties", "regionidcity"
    )
    n_test, n_validation = SplitFractions().sizes(len(actual))
    assert tuple(actual.split.value_counts()[["test", "validate"]]) == (
        n_test,
        n_validation,
    )
    for _, splits in actual.groupby("regionidcity", dropna=False).split:
        assert abs((splits == "test").sum() - len(splits) * n_test / len(actual)) < 1
        assert (
            abs(
                (splits == "validate").sum()
                - (splits != "test").sum() * n_validation / (len(actual) - n_test)
            )
            < 1
        )


def test_split_assignment_is_stable_as_table_grows(spark, small):
    small_result = run_split_job(
        preparation.approx_split, spark, small, "sales", "parcelid"
    )
    large_result = run_split_job(
        preparation.approx_split, spark, data_folder("sf0.01"), "sales", "parcelid"
    )
    shared_ids = small_result.index.intersection(large_result.index)
    assert len(shared_ids) > 500 and small_result.split[shared_ids].equals(
        large_result.split[shared_ids]
    )
    for chunk in np.array_split(large_result.split.to_numpy(), 10):
        assert_split_fractions(chunk)


def test_split_by_parcel_keeps_groups_together_with_default_fractions(spark, awkward):
    sales = run_split_job(
        preparation.split_by_parcel, spark, awkward, "sales", "parcelid"
    )
    splits_by_parcel = sales.groupby("parcelid").split
    assert splits_by_parcel.nunique().max() == 1
    assert_split_fractions(splits_by_parcel.first())


@pytest.mark.parametrize("options", [{}, {"units": 0}], ids=["in units", "row by row"])
def test_bootstrap_bands_match_naive_resampling(spark, small, options):
    homes = (
        run_reference_sql("clean_homes", small)
        .to_pandas()
        .sort_values(["property_id", "prediction_id"])
    )
    rng = np.random.default_rng(0)
    bands = (
        exploration.regression_bands_bootstrap(spark, small, **options)
        .toPandas()
        .sort_values("point")
    )
    assert set(bands.feature) == {AREA, "age"}
    for feature, band in bands.groupby("feature"):
        x, y = homes[feature].to_numpy(), homes.logerror.to_numpy()
        resamples = (rng.integers(len(x), size=len(x)) for _ in range(4000))
        fitted_lines = [
            np.polyval(np.polyfit(x[indices], y[indices], 1), band.x)
            for indices in resamples
        ]
        lower, upper = np.percentile(fitted_lines, [2.5, 97.5], axis=0)
        assert np.allclose(band.x, np.linspace(x.min(), x.max(), 100))
        assert np.allclose(band.fitted, np.polyval(np.polyfit(x, y, 1), band.x))
        assert np.all(
            np.maximum(abs(band.lower_bound - lower), abs(band.upper_bound - upper))
            < 0.15 * (upper - lower)
        )
