import pytest
from pyspark.sql import functions as F

from lotline.operators.joins import find_hot_keys, join_lookup, join_many_to_many
from lotline.session import session_defaults
from lotline.sources.bucketed import get_or_create_bucketed_table
from tests.support import assert_same_table, physical_plan, collect_sorted_tuples


def make_skewed_df(spark, num_rows, hot_key, id_column):
    """Build a DataFrame with ``hot_key`` in a third of the rows, a few null keys, and unique keys elsewhere."""
    key_expr = f"CASE WHEN id % 3 = 0 THEN {hot_key} WHEN id % 50 <> 10 THEN id END"
    return spark.range(num_rows).selectExpr(f"{key_expr} AS key", f"id AS {id_column}")


def largest_partition_fraction(df):
    with session_defaults(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        sizes = [
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("right_hot_key", [1, 2])
def test_salted_join_matches_plain_join(spark, right_hot_key):
    left = make_skewed_df(spark, 1500, 1, "a")
    right = make_skewed_df(spark, 900, right_hot_key, "b")
    joined_df = join_many_to_many(left, right, "key", "a", "b")
    assert {"_left_piece", "_right_piece"} <= set(
        physical_plan(joined_df).replace("#", " ").split()
    )
    assert_same_table(joined_df, left.join(right, "key"))


@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_reduces_partition_skew(spark):
    left = make_skewed_df(spark, 60_000, 1, "a")
    right = spark.range(60_000).selectExpr("id AS key", "id AS b")
    assert largest_partition_fraction(left.join(right, "key")) > 0.33
    assert (
        largest_partition_fraction(join_many_to_many(left, right, "key", "a", "b"))
        < 0.2
    )


@pytest.mark.usefixtures("no_broadcast")
def test_hot_key_detection_is_deterministic(spark):
    df = spark.range(20_000).selectExpr("id % 16 AS key")
    assert find_hot_keys(df, ["key"]) == find_hot_keys(df, ["key"]) != {}


@pytest.fixture
def in_buckets(spark, tmp_path, monkeypatch):
    """Return a helper that widens rows with a string column and writes them to a table bucketed by key."""
    monkeypatch.setattr("lotline.sources.bucketed.ROWS_PER_BUCKET", 500)

    def write_bucketed(df):
        wide_df = df.withColumn("note", F.expr("sha2(string(a), 512)"))
        return get_or_create_bucketed_table(
            spark, str(tmp_path), "today", lambda: wide_df, "key"
        ).rows

    return write_bucketed


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("right_hot_key", ["1", "2", "NULL"])
def test_bucketed_join_matches_plain_join(spark, in_buckets, right_hot_key):
    left = in_buckets(make_skewed_df(spark, 1500, 1, "a"))
    right = make_skewed_df(spark, 900, right_hot_key, "b")
    joined_df = join_many_to_many(left, right, "key", "a", "b", bucketed=True)
    assert "Bucketed: true" in physical_plan(joined_df)
    assert_same_table(joined_df, left.join(right, "key"))


@pytest.mark.usefixtures("no_broadcast")
def test_bucketed_join_reduces_partition_skew(spark, in_buckets):
    left = in_buckets(spark.range(6000).selectExpr("id AS key", "id AS a"))
    right = make_skewed_df(spark, 6000, 1, "b")
    joined_df = join_many_to_many(left, right, "key", "a", "b", bucketed=True)
    assert "Bucketed: true" in physical_plan(joined_df)
    assert largest_partition_fraction(left.join(right, "key")) > 0.33
    assert largest_partition_fraction(joined_df) < 0.2


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("words", [1, 1 << 21])
def test_prefiltering_large_side_preserves_result_for_any_bitmap_size(
    spark, monkeypatch, words
):
    monkeypatch.setattr("lotline.sources.key_filter.BITMAP_WORDS", words)
    large_df = make_skewed_df(spark, 30_000, 1, "a")
    small_df = make_skewed_df(spark, 300, 2, "b")
    joined_df = join_many_to_many(large_df, small_df, "key", "a", "b")
    assert "bit_or" in physical_plan(joined_df)
    assert_same_table(joined_df, large_df.join(small_df, "key"))


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("hot_key", ["1", "999999", "NULL"])
def test_large_lookup_join_matches_left_join(spark, hot_key):
    facts_df = make_skewed_df(spark, 6000, hot_key, "a")
    lookup_df = spark.range(3000).selectExpr("int(id) AS key", "-id AS found")
    joined_df = join_lookup(facts_df, lookup_df, ["key"], ["a"])
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert_same_table(joined_df, facts_df.join(lookup_df, "key", "left"))


def test_small_lookup_is_broadcast_and_supports_null_safe_join(frame):
    facts_df = frame("key int, a int", [(None, 1), (1, 2), (7, 3)])
    lookup_df = frame("key int, name string", [(None, "none"), (1, "one")])
    joined_df = join_lookup(facts_df, lookup_df, ["key"], ["a"], match_nulls=True)
    assert "BroadcastHashJoin" in physical_plan(joined_df)
    assert collect_sorted_tuples(joined_df) == [
        (None, 1, "none"),
        (1, 2, "one"),
        (7, 3, None),
    ]
