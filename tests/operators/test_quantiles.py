import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotline.operators import group_summary, quantiles
from lotline.operators.group_summary import summarise_groups
from lotline.operators.quantiles import approx_quantiles, exact_quantiles
from tests.support import collect_sorted_tuples

PROBABILITIES = [0, 0.1, 0.25, 0.5, 0.75, 1]
NUM_ROWS = 3000


def edge_case_columns() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    return pd.DataFrame(
        {
            "heavy_tails": rng.standard_cauchy(NUM_ROWS),
            "far_from_zero": 1e12 + rng.random(NUM_ROWS),
            "one_hot_value": np.where(
                rng.random(NUM_ROWS) < 0.34, 2.5, rng.random(NUM_ROWS) * 9
            ),
            "all_magnitudes": rng.choice([-1, 1], NUM_ROWS)
            * 10 ** rng.uniform(-320, 305, NUM_ROWS),
            "constant": 0.1,
        }
    )


@pytest.mark.parametrize("fetch_limit", [0, quantiles.FETCH_LIMIT])
def test_exact_quantiles_match_numpy(spark, monkeypatch, fetch_limit):
    monkeypatch.setattr(quantiles, "FETCH_LIMIT", fetch_limit)
    monkeypatch.setattr(quantiles, "SUBDIVISIONS", 16)
    pdf = edge_case_columns()
    actual = exact_quantiles(spark.createDataFrame(pdf), list(pdf), PROBABILITIES)
    for column in pdf:
        expected = np.quantile(pdf[column], PROBABILITIES)
        assert actual[column] == pytest.approx(expected, rel=1e-14, abs=0)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=40))
def test_order_statistics_match_sorted_input(frame, numbers):
    df = frame("x double", numbers)
    order_stats = quantiles.order_statistics(
        df, quantiles.compute_column_histograms(df, ["x"]), range
    )["x"]
    assert [order_stats.values[rank] for rank in range(order_stats.count)] == sorted(
        numbers
    )


def test_quantiles_ignore_nulls_and_nans(frame):
    df = frame(
        "x double, y int", [(x, None) for x in (1.0, 2.0, 3.0, 10.0, None, math.nan)]
    )
    expected = {"x": [1.75, 2.5, 4.75], "y": [None] * 3}
    assert exact_quantiles(df, ["x", "y"], [0.25, 0.5, 0.75]) == expected
    assert approx_quantiles(df, ["x", "y"], [0.5], 0.001) == {"x": [2.0], "y": [None]}


def test_rejects_out_of_range_probabilities(frame):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(frame("x double", [1.0]), ["x"], [25])


def check_grouped_quantiles(spark):
    pdf = edge_case_columns().drop(columns="all_magnitudes")
    quantile_specs = {f"{c}_{p * 100:.0f}": (c, p) for c in pdf for p in (0.25, 0.5)}
    pdf["key"] = np.where(np.arange(NUM_ROWS) % 3 == 0, 0, np.arange(NUM_ROWS) % 50)
    actual = summarise_groups(
        spark.createDataFrame(pdf), ["key"], **quantile_specs
    ).toPandas()
    for name, (column, p) in quantile_specs.items():
        expected = pdf.groupby("key")[column].quantile(p)
        assert actual.set_index("key")[name].to_dict() == pytest.approx(
            expected.to_dict(), rel=1e-15
        )


def test_grouped_quantiles_match_pandas(spark):
    check_grouped_quantiles(spark)


@pytest.mark.usefixtures("no_broadcast")
def test_grouped_quantiles_match_pandas_above_sort_limit_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(group_summary, "SORT_LIMIT", 20)
    check_grouped_quantiles(spark)


def test_group_summary_handles_null_keys_and_all_null_values(frame):
    df = frame(
        "key string, x double", [(None, 1.0), (None, 2.0), ("a", None), ("b", 5.0)]
    )
    summary_df = summarise_groups(
        df, ["key"], F.count("*").alias("rows"), median=("x", 0.5)
    )
    assert collect_sorted_tuples(summary_df) == [
        (None, 2, 1.5),
        ("a", 1, None),
        ("b", 1, 5.0),
    ]
