"""Check that approximate jobs stay within their stated error bounds."""

import pytest

from lotline.plans import estimate_error, profiling, records
from lotline.sources.versions import get_current_version
from tests.support import data_folder, run_reference_sql


@pytest.fixture(scope="module")
def source():
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def properties(source):
    return run_reference_sql("properties", source).to_pandas()


def assert_within_rank_error(estimate, values, probability, relative_error):
    values = values.dropna()
    assert (values < estimate).sum() <= (probability + relative_error) * len(values) + 1
    assert (values > estimate).sum() <= (1 - probability + relative_error) * len(
        values
    ) + 1


def test_approx_quartiles_are_within_rank_error(spark, source, properties):
    rows = profiling.approx_quartiles(spark, source).collect()
    assert len(rows) == 18
    for row in rows:
        assert row.n == properties[row.column_name].count()
        assert_within_rank_error(
            row.estimate, properties[row.column_name], row.probability, 0.001
        )


def test_approx_outlier_filter_keeps_exactly_the_rows_within_iqr_bounds(
    spark, source, properties, tmp_path
):
    remaining = properties
    for step in sorted(
        records.approx_outlier_filter(spark, source, str(tmp_path)).collect()
    ):
        values = remaining[step.column_name]
        margin = 3 * (step.q3 - step.q1)
        assert_within_rank_error(step.q1, values, 0.25, 0.001)
        assert_within_rank_error(step.q3, values, 0.75, 0.001)
        remaining = remaining[
            values.between(step.q1 - margin, step.q3 + margin, inclusive="neither")
        ]
        assert (step.rows_in, step.rows_kept) == (len(values), len(remaining))
    stored = get_current_version(spark, str(tmp_path)).read("properties")
    assert {row.id for row in stored.select("id").collect()} == set(remaining.id)


def test_approx_distinct_counts_are_within_tolerance(spark, source, properties):
    for row in profiling.approx_level_counts(spark, source).collect():
        values = properties[row.column_name].dropna().loc[lambda series: series != ""]
        assert row.n == len(values)
        assert row.level_estimate == pytest.approx(values.nunique(), rel=0.03)


def test_approx_medians_by_zip_are_within_rank_error(spark, source):
    sold = (
        run_reference_sql("sold_properties", source)
        .to_pandas()
        .dropna(subset="logerror")
    )
    errors_by_zip = sold.logerror.abs().groupby(sold.regionidzip.fillna(-1))
    rows = estimate_error.approx_median_error_by_zip(spark, source).fillna(-1).collect()
    assert {row.regionidzip: row.n for row in rows} == errors_by_zip.size().to_dict()
    for row in rows:
        assert_within_rank_error(
            row.median_abs_logerror,
            errors_by_zip.get_group(row.regionidzip),
            0.5,
            0.005,
        )
