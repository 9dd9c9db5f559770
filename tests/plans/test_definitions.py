"""Compare each job that has a reference SQL query against that query on edge-case tables."""

from importlib.resources import files

import pytest

from lotline.cli import BATCH_JOBS
from lotline.plans import acquisition, cleaning, estimate_error, records, tax_value
from tests.support import assert_same_table, run_reference_sql, physical_plan

JOBS_WITH_SQL = [
    job
    for job in BATCH_JOBS
    if files("lotline.plans.sql").joinpath(f"{job.__name__}.sql").is_file()
]
UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def name(job):
    return job.__name__


def assert_matches_sql_definition(spark, job, source):
    result = job(spark, source)
    assert not [node for node in UNSCALABLE_PLAN_NODES if node in physical_plan(result)]
    assert_same_table(result.drop("p_value"), run_reference_sql(job.__name__, source))


@pytest.mark.parametrize("job", JOBS_WITH_SQL, ids=name)
def test_matches_sql_on_edge_case_tables(spark, awkward, job):
    assert_matches_sql_definition(spark, job, awkward)


def test_edge_case_tables_exercise_cleaning_filters_and_key_skew(awkward):
    removed = (
        run_reference_sql("cleaning_funnel", awkward)
        .to_pandas()
        .set_index("stage")
        .rows_removed
    )
    assert (
        removed[
            ["land_use", "ranges", "sparse_rows", "taxvaluedollarcnt", "logerror"]
        ].min()
        > 0
    )
    assert (
        run_reference_sql("clean_homes", awkward)
        .to_pandas()
        .property_id.value_counts(normalize=True)
        .max()
        > 1 / 3
    )


@pytest.mark.parametrize(
    "job", [acquisition.acquire_homes, estimate_error.error_by_county_and_era], ids=name
)
def test_matches_sql_on_sample_tables(spark, small, job):
    assert_matches_sql_definition(spark, job, small)


@pytest.mark.parametrize(
    "job",
    [
        acquisition.validate_sources,
        cleaning.cleaning_funnel,
        estimate_error.rank_error_drivers,
        records.outlier_fences,
        tax_value.value_by_city,
    ],
    ids=name,
)
def test_matches_sql_on_empty_tables(spark, empty, job):
    assert_matches_sql_definition(spark, job, empty)


@pytest.mark.usefixtures("no_broadcast")
def test_cleaning_matches_sql_with_broadcast_disabled(spark, awkward):
    assert_matches_sql_definition(spark, cleaning.clean_homes, awkward)
