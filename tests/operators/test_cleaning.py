import numpy as np
import pandas as pd
import pytest

from lotline.frames import SchemaError
from lotline.functions.scalars import whole_number
from lotline.operators import quantiles
from lotline.operators.binning import fit_intervals
from lotline.operators.duplicates import deduplicate_records, get_latest_per_key
from lotline.operators.missing import (
    drop_sparse,
    empty_text_as_null,
    keep_filled_rows,
    missing_by_column,
    missing_by_row,
    materialize_dense_rows,
    with_presence_flags,
)
from lotline.operators.outliers import fit_fences, remove_outliers
from lotline.operators.profiles import compute_modes
from lotline.operators.selection import (
    convert_columns,
    split_by_flag,
    drop_columns,
    select_features_and_target,
)
from tests.support import assert_same_table, collect_sorted_tuples


def test_only_empty_strings_become_null(frame):
    result_df = empty_text_as_null(frame("text string", ["", " ", "None"]))
    assert collect_sorted_tuples(result_df) == [(None,), (" ",), ("None",)]


def test_counts_missing_values_by_column_and_row(frame):
    df = frame(
        "a double, b double", [(1.0, 1.0), (None, 1.0), (None, None), (2.0, 2.0)]
    )
    assert collect_sorted_tuples(missing_by_column(df)) == [
        ("a", 4, 2, 0.5),
        ("b", 4, 1, 0.25),
    ]
    assert collect_sorted_tuples(missing_by_column(df.limit(0))) == [
        ("a", 0, 0, None),
        ("b", 0, 0, None),
    ]
    assert collect_sorted_tuples(missing_by_row(df)) == [
        (0, 0.0, 2),
        (1, 50.0, 1),
        (2, 100.0, 1),
    ]


def test_column_threshold_rounds_half_to_even(frame):
    df = frame(
        "a int, b int",
        [(1 if n < 15 else None, 1 if n < 16 else None) for n in range(30)],
    )
    assert drop_sparse(df, column_share=0.55).columns == ["b"]


def test_row_threshold_rounds_half_to_even(frame):
    columns = [f"c{n}" for n in range(15)]
    rows = [
        (num_non_null,) * num_non_null + (None,) * (15 - num_non_null)
        for num_non_null in (9, 10)
    ]
    df = frame(", ".join(f"{name} int" for name in columns), rows)
    assert collect_sorted_tuples(keep_filled_rows(df, columns, 0.7).select("c0")) == [
        (10,)
    ]


def test_presence_flag_filter_matches_drop_sparse_on_wide_table(frame):
    rng = np.random.default_rng(2)
    present = rng.random((60, 70)) < rng.uniform(0.3, 1, 70)
    rows = [
        (row_id, *(1 if flag else None for flag in row))
        for row_id, row in enumerate(present)
    ]
    df = frame(", ".join(["id int", *(f"c{n} int" for n in range(70))]), rows)
    expected_df = drop_sparse(df, 0.55, 0.8)
    dense_df, dense_columns = materialize_dense_rows(
        with_presence_flags(df, df.columns), ["id"], 0.55, 0.8
    )
    assert 0 < dense_df.count() < 60
    assert dense_columns == expected_df.columns
    assert_same_table(dense_df, expected_df.select("id"))


def test_iqr_fences_exclude_boundary_values_and_nulls(frame):
    df = frame("x double", [1.0, 2.0, 3.0, 4.0, 7.0, None])
    fences = fit_fences(df, ["x"], 1.5)
    assert collect_sorted_tuples(fences.transform(df)) == [
        (1.0,),
        (2.0,),
        (3.0,),
        (4.0,),
    ]
    assert collect_sorted_tuples(fences.losses(df)) == [
        (1, "x", 2.0, 4.0, -1.0, 7.0, 6, 1, 4)
    ]
    status_df = frame("x double", [-1.0, 0.0, 7.0, None]).select(
        fences.steps[0].verdict()
    )
    assert [status for (status,) in status_df.collect()] == [
        "low",
        "kept",
        "high",
        "missing",
    ]


def test_zero_iqr_leaves_no_rows_for_subsequent_fences(frame):
    df = frame("x int, y int", [(5, 1), (5, 2), (5, 3), (5, 4), (9, 5)])
    fences = fit_fences(df, ["x", "y"], 3)
    assert fences.transform(df).isEmpty()
    assert fences.steps[1].q1 is None


def test_outlier_removal_depends_on_column_order(frame):
    df = frame("a int, b int", [(1, 1), (2, 2), (3, 3), (4, 4), (5, 8), (100, 9)])
    assert remove_outliers(df, ["a", "b"], 1.5).count() == 4
    assert remove_outliers(df, ["b", "a"], 1.5).count() == 5


@pytest.mark.parametrize("fetch_limit", [0, quantiles.FETCH_LIMIT])
@pytest.mark.parametrize("k", [0.2, 3])
def test_iqr_fences_match_sequential_pandas_filtering(
    spark, monkeypatch, fetch_limit, k
):
    monkeypatch.setattr(quantiles, "FETCH_LIMIT", fetch_limit)
    rng = np.random.default_rng(3)
    size = rng.lognormal(0, 0.7, 4000)
    pdf = pd.DataFrame(
        {
            "size": size,
            "rooms": np.round(size * 3),
            "value": np.where(
                rng.random(4000) < 0.05, np.nan, size * rng.lognormal(9, 1, 4000)
            ),
            "error": rng.standard_cauchy(4000),
        }
    )
    for fence in fit_fences(spark.createDataFrame(pdf), list(pdf), k).steps:
        expected = pdf[fence.column].quantile([0.25, 0.75]).tolist()
        assert [fence.q1, fence.q3] == pytest.approx(expected, rel=1e-14)
        pdf = pdf[
            pdf[fence.column].between(fence.lower, fence.upper, inclusive="neither")
        ]


def test_intervals_are_right_closed_and_exclude_minimum_by_default(frame):
    years_df = frame(
        "year double", [1920.0, 1921.0, 1970.0, 1971.0, 2000.0, 2001.0, 2016.0, None]
    )
    old = "(1920.0, 1970.0]"
    middle = "(1970.0, 2000.0]"
    new = "(2000.0, 2016.0]"
    binned_df = fit_intervals(years_df, "year", [1970, 2000], "era").transform(years_df)
    assert [row.era for row in binned_df.collect()] == [
        None,
        old,
        old,
        middle,
        middle,
        new,
        new,
        None,
    ]
    inclusive_bins = fit_intervals(
        years_df, "year", [1970, 2000], "era", include_lowest=True
    )
    assert inclusive_bins.transform(years_df).first().era == old
    with pytest.raises(ValueError, match="increase"):
        fit_intervals(years_df, "year", [2000, 1970], "era")


def test_deduplicates_on_all_columns_except_id(frame):
    df = frame(
        "id int, text string",
        [(3, "a"), (1, "a"), (2, "A"), (4, ""), (6, None), (5, None)],
    )
    deduplicated_df = deduplicate_records(df, "id")
    assert collect_sorted_tuples(deduplicated_df) == [
        (1, "a", 2),
        (2, "A", 1),
        (4, "", 1),
        (5, None, 2),
    ]
    assert deduplicate_records(deduplicated_df.drop("copies"), "id").count() == 4


def test_latest_per_key_preserves_entire_row(frame):
    rows = [
        ("a", 2, 1, 0.1),
        ("a", 2, 2, None),
        ("a", None, 3, 0.3),
        ("b", None, 4, 0.4),
    ]
    latest_df = get_latest_per_key(
        frame("key string, day int, id int, x double", rows),
        ["key"],
        ["day", "id"],
        "n",
    )
    assert collect_sorted_tuples(latest_df) == [
        ("a", 2, 2, None, 3),
        ("b", None, 4, 0.4, 1),
    ]


def test_mode_ties_resolve_to_smallest_value(frame):
    df = frame(
        "a bigint, b bigint", [(a, None) for a in (5, 5, 2, 2, 9, None, None, None)]
    )
    assert collect_sorted_tuples(compute_modes(df, ["a", "b"])) == [
        ("a", 5, 2, 2, 2),
        ("b", 0, None, 0, 0),
    ]


def test_failed_conversions_are_counted(frame):
    df = frame("a double, b double", [(1.0, 2.5), (None, 2.0), (0.5, 0.5)])
    converted_df = convert_columns(df, {"a": whole_number, "b": whole_number}, "failed")
    assert collect_sorted_tuples(converted_df) == [
        (None, None, 2),
        (None, 2, 0),
        (1, None, 1),
    ]


def test_split_by_flag_drops_values_other_than_zero_and_one(frame):
    ones_df, zeros_df = split_by_flag(frame("flag int", [1, 0, 2, None]), "flag")
    assert (collect_sorted_tuples(ones_df), collect_sorted_tuples(zeros_df)) == (
        [(1,)],
        [(0,)],
    )


def test_schema_error_lists_missing_columns(frame):
    df = frame("id int, x int, y int", [])
    with pytest.raises(SchemaError, match="size, age"):
        select_features_and_target(df, ["id"], ["x", "size", "age"], "y")
    with pytest.raises(ValueError, match="target"):
        select_features_and_target(df, ["id"], ["x", "y"], "y")
    with pytest.raises(SchemaError, match="z"):
        drop_columns(df, ["x", "z"])
    assert drop_columns(df, ["x", "z"], missing_ok=True).columns == ["id", "y"]
