import math

import pytest
from pyspark.sql import functions as F

from lotline.operators import splits
from lotline.operators.splits import (
    SPLIT_NAMES,
    SplitFractions,
    separate_splits,
    split_exact,
    split_by_hash,
)


def collect_split_assignments(df):
    return dict(df.select("id", "split").collect())


def sizes(df):
    counts = dict(df.groupBy("split").count().collect())
    return tuple(counts.get(name, 0) for name in SPLIT_NAMES)


@pytest.fixture
def cities(spark):
    """Return skewed data: one city with a third of the rows, a null city, and many with only one or two rows."""
    city_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id < 300 THEN id DIV 2 WHEN id % 7 > 0 THEN id % 11 END"
    return spark.range(2003).selectExpr("id", f"{city_expr} AS city")


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (0, (0, 0, 0)),
        (1, (0, 0, 1)),
        (2, (0, 1, 1)),
        (100, (56, 24, 20)),
        (101, (56, 24, 21)),
    ],
)
def test_split_sizes_are_exact(spark, rows, expected):
    assert sizes(split_exact(spark.range(rows), ["id"], 123)) == expected


def test_split_assignment_depends_only_on_seed_and_data(cities):
    baseline = collect_split_assignments(split_exact(cities, ["id"], 123))
    assert baseline == collect_split_assignments(
        split_exact(cities.repartition(5).sort(F.desc("id")), ["id"], 123)
    )
    assert baseline != collect_split_assignments(split_exact(cities, ["id"], 124))


def test_split_sizes_are_exact_when_random_draws_collide(spark, monkeypatch):
    monkeypatch.setattr(splits, "uniform_draw", lambda keys, seed: F.col("id") % 3 / 3)
    assert sizes(split_exact(spark.range(100), ["id"], 123)) == (56, 24, 20)


def test_stratified_split_preserves_class_proportions_within_rounding(cities):
    split_df = split_exact(cities, ["id"], 123, stratify="city")
    test_size, validate_size = SplitFractions().sizes(2003)
    assert split_df.columns == ["id", "city", "split"]
    assert sizes(split_df) == (
        2003 - test_size - validate_size,
        validate_size,
        test_size,
    )
    for city in (
        split_df.groupBy("city")
        .pivot("split", list(SPLIT_NAMES))
        .count()
        .fillna(0, SPLIT_NAMES)
        .collect()
    ):
        non_test_count = city.train + city.validate
        assert abs(city.test - (non_test_count + city.test) * test_size / 2003) < 1
        assert (
            abs(city.validate - non_test_count * validate_size / (2003 - test_size)) < 1
        )
    repartitioned_df = split_exact(cities.repartition(3), ["id"], 123, stratify="city")
    assert collect_split_assignments(repartitioned_df) == collect_split_assignments(
        split_df
    )


def test_stratifying_by_constant_matches_unstratified_split(cities):
    stratified_df = split_exact(
        cities.withColumn("all", F.lit("x")), ["id"], 9, stratify="all"
    )
    assert collect_split_assignments(stratified_df) == collect_split_assignments(
        split_exact(cities, ["id"], 9)
    )


def test_hash_split_assignments_are_stable_as_table_grows(spark):
    before_df, after_df = (
        split_by_hash(spark.range(num_rows), ["id"], 123) for num_rows in (2000, 20_000)
    )
    assert (
        collect_split_assignments(before_df).items()
        <= collect_split_assignments(after_df).items()
    )
    for num_rows, split_df in ((2000, before_df), (20_000, after_df)):
        for size, fraction in zip(sizes(split_df), (0.56, 0.24, 0.2)):
            assert abs(size - num_rows * fraction) < 4 * math.sqrt(
                num_rows * fraction * (1 - fraction)
            )


def test_custom_split_fractions_are_applied_and_validated(spark):
    split_df = split_exact(
        spark.range(10), ["id"], 1, SplitFractions(test=0.5, validate=0)
    )
    assert [subset_df.count() for subset_df in separate_splits(split_df)] == [5, 0, 5]
    with pytest.raises(ValueError, match="between 0 and 1"):
        SplitFractions(test=20)
