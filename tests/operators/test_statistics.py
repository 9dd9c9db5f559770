import math

import numpy as np
import pandas as pd
import pytest

from lotline.operators.bands import bootstrap_confidence_bands, normal_confidence_bands
from lotline.operators.correlation import pair_statistics
from lotline.operators.density import density_curves
from lotline.operators.histograms import compute_histograms, compute_pair_histograms
from lotline.operators.ranks import rank_correlations
from lotline.operators.significance import correlation_tests, one_way_anova, welch_tests
from lotline.session import session_defaults
from tests.support import collect_sorted_tuples


def test_pairwise_regression_matches_hand_computed_values(frame):
    df = frame(
        "x int, y int, flat double",
        [(x, y, 0.1) for x, y in enumerate([2, 4, 5, 9, None], 1)],
    )
    stats_df = pair_statistics(
        df.repartition(3), [("x", "y"), ("flat", "y"), ("x", "flat")]
    )
    assert collect_sorted_tuples(
        stats_df.select("column_x", "column_y", "n", "slope", "intercept", "r_squared")
    ) == [
        ("flat", "y", 4, None, None, None),
        ("x", "flat", 5, 0, pytest.approx(0.1), None),
        (
            "x",
            "y",
            4,
            pytest.approx(2.2),
            pytest.approx(-0.5),
            pytest.approx(121 / 130),
        ),
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_rank_correlation_averages_tied_ranks_across_partitions(spark):
    rng = np.random.default_rng(7)
    rooms = rng.choice([1.0, 2.0, 3.0, 3.0, 4.0], 3000)
    pdf = pd.DataFrame(
        {"rooms": rooms, "value": np.round(rooms * rng.lognormal(5, 1, 3000))}
    )
    df = spark.createDataFrame(pdf.reset_index()).selectExpr(
        "*", "ln(rooms) AS log_rooms", "1 AS flat"
    )
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = rank_correlations(
            df, ["rooms", "log_rooms", "value", "flat"], "value", "index"
        ).collect()
    expected = pdf.rank().corr().loc["rooms", "value"]
    assert [row.rank_correlation for row in actual[:3]] == pytest.approx(
        [expected, expected, 1], rel=1e-12
    )
    assert actual[3].rank_correlation is None


def test_histograms_include_maximum_and_constants_and_skip_nulls(frame):
    rows = [(0.0, 7.0, None), (4.9, 7.0, None), (10.0, 7.0, None), (None, 7.0, None)]
    df = frame("x double, flat double, absent double", rows)
    assert collect_sorted_tuples(compute_histograms(df, df.columns, bins=2)) == [
        ("flat", 0, 7.0, 7.0, 4),
        ("flat", 1, 7.0, 7.0, 0),
        ("x", 0, 0.0, 5.0, 2),
        ("x", 1, 5.0, 10.0, 1),
    ]
    assert collect_sorted_tuples(compute_pair_histograms(df, df.columns, bins=2)) == [
        ("x", "flat", 0, 0, 2),
        ("x", "flat", 1, 0, 1),
    ]


def test_density_curves_match_exact_gaussian_kde_including_tails(frame):
    values = np.append(np.random.default_rng(8).normal(34e6, 1e4, 2000), 34.3e6)
    df = frame("x double, flat double", [(value, 1.0) for value in [*values, None]])
    curve = density_curves(df, ["x", "flat"], points=50).toPandas().sort_values("point")

    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 50)
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
    expected = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
    assert curve.x.tolist() == pytest.approx(grid, rel=1e-12)
    assert curve.density.tolist() == pytest.approx(expected, rel=1e-8, abs=1e-300)


def test_confidence_bands_skip_constant_features_and_insufficient_samples(frame):
    df = frame("flat int, rare int, y int", [(1, 1, 1), (1, 2, 5), (1, None, 2)])
    assert normal_confidence_bands(df, ["flat", "rare"], "y").isEmpty()


def test_bootstrap_bands_match_row_level_resampling(spark):
    rng = np.random.default_rng(9)
    x = rng.lognormal(0, 0.5, 12_000)
    y = x + x**2 * rng.normal(size=len(x))
    df = spark.createDataFrame(
        pd.DataFrame({"x": x, "y": y, "flat": 1.0}).reset_index()
    )
    band = (
        bootstrap_confidence_bands(df, ["x", "flat"], "y", ["index"], 123, points=5)
        .toPandas()
        .sort_values("x")
    )

    resamples = (rng.integers(len(x), size=len(x)) for _ in range(2000))
    predictions = [
        np.polyval(np.polyfit(x[indices], y[indices], 1), band.x)
        for indices in resamples
    ]
    lower, upper = np.percentile(predictions, [2.5, 97.5], axis=0)
    assert band.fitted.tolist() == pytest.approx(
        np.polyval(np.polyfit(x, y, 1), band.x)
    )
    assert np.all(abs(band.lower_bound - lower) < 0.1 * (upper - lower))
    assert np.all(abs(band.upper_bound - upper) < 0.1 * (upper - lower))


def test_correlation_tests_return_null_for_degenerate_inputs(frame):
    rows = [(0.1, 0.37, 1.0, 1.0), (0.2, 0.44, 3.0, 2.0), (0.7, 0.79, 2.0, None)]
    df = frame("y double, perfect double, loose double, rare double", rows)
    results = {
        row.feature: row for row in correlation_tests(df, df.columns[1:], "y").collect()
    }
    assert (results["perfect"].t_statistic, results["rare"].p_value) == (None, None)
    assert results["loose"].p_value == pytest.approx(
        1 - 2 * math.atan(results["loose"].t_statistic) / math.pi
    )


def test_welch_test_matches_hand_computed_values(frame):
    rows = [("a", 1.0), ("a", 3.0), ("b", 4.0), (None, 6.0), (None, 8.0)]
    a, b = sorted(
        welch_tests(
            frame("g string, y double", rows), "g", ["a", "b", "c"], ["y"]
        ).collect()
    )
    assert (a.n_in, a.n_out, a.mean_in, a.mean_out) == (2, 3, 2.0, 6.0)
    assert a.t_statistic == pytest.approx(-4 / math.sqrt(7 / 3))
    assert a.degrees_of_freedom == pytest.approx(49 / 17)
    assert (b.t_statistic, b.degrees_of_freedom, b.p_value) == (None, None, None)


def test_anova_matches_hand_computed_values_with_large_offset(frame):
    levels = ["a", "a", "b", "b", None, None]
    rows = [
        (g, "same", n, 1e12 + y)
        for n, (g, y) in enumerate(zip(levels, [1, 3, 5, 7, 9, 11]))
    ]
    df = frame("g string, single string, own int, y double", rows)
    assert collect_sorted_tuples(
        one_way_anova(df, ["g", "single", "own"], "y", null_is_level=True)
    ) == [
        (
            "g",
            6,
            3,
            pytest.approx(16),
            pytest.approx(64 / 70),
            pytest.approx((6 / 70) ** 1.5),
        ),
        ("own", 6, 6, None, None, None),
        ("single", 6, 1, None, None, None),
    ]
    assert one_way_anova(df, ["g"], "y").first()[1:4] == (4, 2, pytest.approx(8))
