"""Check shuffles and scans in the physical plan when only the lookup tables are small enough to broadcast."""

import re

import pytest

from lotline.operators.joins import TINY_LOOKUP_BYTES
from lotline.plans import cleaning, exploration, profiling
from lotline.plans.acquisition import HOME_COLUMNS
from lotline.plans.homes import HOME_KEY
from lotline.sources.tables import LOOKUPS
from tests.support import (
    assert_same_table,
    run_reference_sql,
    physical_plan,
    shuffled_columns,
)


@pytest.fixture(autouse=True)
def large_tables(no_broadcast, monkeypatch):
    monkeypatch.setattr("lotline.operators.joins.TINY_LOOKUP_BYTES", TINY_LOOKUP_BYTES)


@pytest.mark.parametrize(
    "job", [profiling.null_profile_by_column, profiling.null_profile_by_row]
)
def test_null_profiles_shuffle_only_keys_and_flags(spark, awkward, job):
    profile = job(spark, awkward)
    shuffled = shuffled_columns(profile) & set(HOME_COLUMNS)
    assert "parcelid" in shuffled and shuffled <= {
        "parcelid",
        *HOME_KEY,
        *(lookup.key for lookup in LOOKUPS),
    }
    assert_same_table(profile, run_reference_sql(job.__name__, awkward))


def test_cleaning_funnel_uses_one_sort_merge_join_with_predicate_pushdown(
    spark, awkward, monkeypatch
):
    staged, original_stage = [], cleaning.stage
    monkeypatch.setattr(
        cleaning,
        "stage",
        lambda df, label: staged.append(df) or original_stage(df, label),
    )
    assert_same_table(
        cleaning.cleaning_funnel(spark, awkward),
        run_reference_sql("cleaning_funnel", awkward),
    )
    (plan,) = map(physical_plan, staged)
    assert plan.count(") SortMergeJoin") == 1 and re.search(
        r"PushedFilters: .*IsNotNull\(latitude\)", plan
    )


def test_correlations_aggregate_before_exploding_pairs(spark, awkward):
    plan = physical_plan(exploration.pair_correlations(spark, awkward))
    nodes = re.findall(r"^\(\d+\) (Generate|HashAggregate)", plan, re.M)
    assert nodes[:3] == ["HashAggregate", "HashAggregate", "Generate"]
