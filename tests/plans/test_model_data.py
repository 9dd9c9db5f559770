import numpy as np
import pandas as pd
import pytest

from lotline.frames import SchemaError
from lotline.operators.encoding import fit_indicators
from lotline.operators.fitted import Chain
from lotline.operators.splits import SPLIT_NAMES, SplitFractions
from lotline.plans import model_data
from lotline.plans.homes import (
    AREA,
    HOME_KEY,
    LOT,
    MODEL_MEASURES,
    LOCATION_CODES,
    TAX_AND_AREA,
    VALUE,
    read_properties,
)
from lotline.sources.versions import get_current_version
from tests.brute_force import assert_good_clustering, min_max, squared_distances
from tests.support import assert_same_table, run_reference_sql, collect_sorted_tuples

CLUSTER_FEATURES = ["latitude", "longitude", "age"]


@pytest.fixture(scope="module")
def homes(awkward):
    return (
        run_reference_sql("clean_homes", awkward).to_pandas().set_index(list(HOME_KEY))
    )


def test_preprocessing_is_fitted_on_train_and_reproducible(
    spark, awkward, homes, tmp_path
):
    output = str(tmp_path / "output")
    cache = str(tmp_path / "cache")
    prepared = model_data.prepare_model_data(spark, awkward, output)
    actual = prepared.toPandas().set_index(list(HOME_KEY)).loc[homes.index]
    assert tuple(
        actual.split.value_counts()[["test", "validate"]]
    ) == SplitFractions().sizes(len(homes))

    train = homes[actual.split == "train"]
    scaled_cols = list(MODEL_MEASURES)
    expected = homes.fillna({code: train[code].mode().min() for code in LOCATION_CODES})
    expected = expected.fillna(train[list(TAX_AND_AREA)].median())
    expected[scaled_cols] = min_max(expected[scaled_cols], train[scaled_cols])
    indicators = {
        "built_before_1970": homes.yearbuilt.between(
            homes.yearbuilt.min(), 1970, inclusive="right"
        ),
        "built_after_2000": homes.yearbuilt > 2000,
        "county_Los_Angeles": homes.county == "Los_Angeles",
        "county_Orange": homes.county == "Orange",
    }
    expected = expected.drop(columns=["county", "age_bin"]).join(
        pd.DataFrame(indicators).astype(int)
    )
    pd.testing.assert_frame_equal(
        actual[expected.columns], expected, check_dtype=False, rtol=1e-12
    )

    version = get_current_version(spark, output)
    labels = sum(
        cluster_id * actual[name]
        for name, cluster_id in model_data.CLUSTER_INDICATORS.items()
    )
    centroids = Chain.load(version).steps[-2].points
    assert_good_clustering(
        actual.loc[train.index, CLUSTER_FEATURES], labels[train.index], centroids
    )
    assert (
        len({tuple(version.read(f"homes/split={name}").dtypes) for name in SPLIT_NAMES})
        == 1
    )

    cached_result = model_data.prepare_model_data(
        spark, awkward, output, cache, keep_unused=False
    )
    assert_same_table(cached_result, prepared.drop(*model_data.UNUSED_BY_MODELS))
    assert get_current_version(spark, output).read("homes").count() == len(homes)


def test_prepare_from_settings_imputes_before_scaling_and_preserves_other_columns(
    spark, awkward, tmp_path
):
    actual = (
        model_data.prepare_from_settings(spark, awkward, str(tmp_path))
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    expected = (
        run_reference_sql("properties", awkward)
        .to_pandas()
        .set_index("id")
        .sort_index()
    )
    scaled_cols = list(model_data.SIZE_AND_YEAR)
    is_train = expected.index % 25 < 14
    expected = expected.fillna(
        {"regionidzip": expected.regionidzip[is_train].mode().min()}
    )
    imputed = expected[scaled_cols].fillna(expected[scaled_cols][is_train].median())
    expected[scaled_cols] = (imputed - imputed[is_train].mean()) / imputed[
        is_train
    ].std(ddof=0)
    expected["county_Ventura"] = (~expected.fips.isin([6037, 6059])).astype(int)
    pd.testing.assert_frame_equal(
        actual[expected.columns], expected, check_dtype=False, rtol=1e-9
    )
    assert np.array_equal(actual.split == "train", is_train)

    centroids = Chain.load(get_current_version(spark, str(tmp_path))).steps[-2].points
    assert_good_clustering(
        actual[scaled_cols][is_train],
        actual.home_type[is_train],
        centroids,
        settled=0.05,
    )
    assert np.allclose(
        actual.squared_distance,
        squared_distances(actual[scaled_cols], centroids).min(axis=1),
    )


def test_prepare_from_settings_supports_arbitrary_tables(spark, frame, tmp_path):
    rows = [
        (
            f"order {n}",
            float("nan") if n == 0 else n % 2 * 10.0,
            "red" if n % 2 else None,
        )
        for n in range(40)
    ]
    frame("name string, price double, colour string", rows).write.parquet(
        str(tmp_path / "orders.parquet")
    )
    settings = {
        "table": "orders",
        "key": "name",
        "codes": [],
        "scaler": "min_max",
        "k": 2,
        "label": "tier",
    }
    settings |= dict.fromkeys(["measures", "scaled", "cluster_on"], ["price"])
    prepared = model_data.prepare_from_settings(
        spark, str(tmp_path), encoded=["colour", "tier"], **settings
    )
    actual = (
        prepared.where("name != 'order 0'")
        .select("price", "colour_red", "tier_0", "tier_1")
        .distinct()
    )
    assert (
        collect_sorted_tuples(actual) == [(0.0, 0, 1, 0), (1.0, 1, 0, 1)]
        and prepared.dropna().count() == 40
    )
    with pytest.raises(SchemaError, match="shade"):
        model_data.prepare_from_settings(
            spark, str(tmp_path), encoded=["shade"], **settings
        )


def test_expected_category_missing_from_train_encodes_as_zeros(frame):
    indicators = fit_indicators(
        frame("c string", ["a"]), ["c"], expected={"c": ["a", "b"]}
    )
    assert collect_sorted_tuples(
        indicators.transform(frame("c string", ["a", "b", None]))
    ) == [(0, 0), (0, 0), (1, 0)]


def test_saved_preprocessing_applies_to_new_properties(
    spark, awkward, small, homes, tmp_path
):
    model_data.apply_saved_preparation(spark, awkward, output=str(tmp_path))
    actual = model_data.apply_saved_preparation(
        spark, small, saved=str(tmp_path)
    ).toPandas()

    expected = (
        run_reference_sql("property_features", small)
        .to_pandas()
        .set_index("id")
        .loc[actual.id]
    )
    expected = expected.fillna(homes[[LOT, AREA, VALUE]].median())
    expected = expected.fillna({"regionidzip": homes.regionidzip.mode().min()})
    scaled_cols = [AREA, VALUE, *CLUSTER_FEATURES]
    expected[scaled_cols] = min_max(expected[scaled_cols], homes[scaled_cols])
    columns = ["regionidzip", LOT, *scaled_cols]
    assert np.allclose(actual[columns], expected[columns], rtol=1e-12, equal_nan=True)

    version = get_current_version(spark, str(tmp_path))
    distances = squared_distances(
        actual[CLUSTER_FEATURES], Chain.load(version).steps[-2].points
    )
    labels = np.where(np.isnan(distances[:, 0]), np.nan, distances.argmin(axis=1))
    assert np.array_equal(actual.lat_long_age_cluster, labels, equal_nan=True)
    with pytest.raises(SchemaError, match=LOT):
        model_data.prepare_properties(read_properties(spark, small).drop(LOT), version)
