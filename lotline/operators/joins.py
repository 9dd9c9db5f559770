"""Equi-joins that handle data skew in the join key.

A side is broadcast only after its size has been checked. Otherwise a shuffle join is used and hot
keys are salted: their rows are spread over several tasks, and the matching rows from the other side
are replicated to each of those tasks. The result is always the same as that of a plain join.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.frames import create_local_df
from lotline.functions.sql import quoted
from lotline.session import run_concurrently
from lotline.sources.key_filter import split_by_key_bitmap

# Lookup tables up to this size are broadcast even when automatic broadcasting is disabled.
TINY_LOOKUP_BYTES = 1 << 20
# The target size of a salt bucket is a quarter of an average task's rows, with this as the minimum.
MIN_ROWS_PER_PIECE = 5_000
_SPLITS_PER_TASK = 4
_SAMPLE_FRACTION = 0.02
_PREFILTER_SIZE_RATIO = 16
# A bucketed table is not shuffled if it is at least this many times larger than the other side. This
# bounds how much of the other side each task must hold in memory. Below this ratio, shuffling the
# bucketed table costs little more than shuffling the other side.
_BUCKETED_JOIN_SIZE_RATIO = 4


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. For stored tables this uses file sizes and triggers no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def can_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether a lookup table is small enough to broadcast."""
    return estimate_size_bytes(lookup_df) <= max(
        _get_broadcast_threshold(lookup_df), TINY_LOOKUP_BYTES
    )


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    bucketed: bool = False,
) -> DataFrame:
    """Inner join two potentially large tables, either of which may have any number of rows per key.

    The ID columns distinguish rows that share a join key. If ``left`` is ``bucketed`` by the key, a
    much smaller ``right`` is shuffled to match its buckets, and only the hot keys of ``left`` are
    shuffled.
    """
    left_bytes = estimate_size_bytes(left)
    right_bytes = estimate_size_bytes(right)
    if min(left_bytes, right_bytes) <= _get_broadcast_threshold(left):
        return left.join(right, key)
    use_bucketed_join = (
        bucketed and right_bytes * _BUCKETED_JOIN_SIZE_RATIO <= left_bytes
    )
    if not use_bucketed_join:
        left, right = _prefilter_by_join_key(left, right, key), _prefilter_by_join_key(
            right, left, key
        )
    left_hot_keys, right_hot_keys = run_concurrently(
        left.sparkSession,
        lambda: find_hot_keys(left, [key]),
        lambda: find_hot_keys(right, [key]),
    )

    def join_with_salting(left: DataFrame, right: DataFrame) -> DataFrame:
        join_keys = [key]
        if left_hot_keys:
            left, right = _salt_hot_keys(
                left, right, [key], left_hot_keys, [left_id], "_left_piece"
            )
            join_keys.append("_left_piece")
        if right_hot_keys:
            right, left = _salt_hot_keys(
                right, left, [key], right_hot_keys, [right_id], "_right_piece"
            )
            join_keys.append("_right_piece")
        return left.join(right, join_keys).drop("_left_piece", "_right_piece")

    if not use_bucketed_join:
        return join_with_salting(left, right)
    hot_values = []
    if left_hot_keys or right_hot_keys:
        # Filtering on key values rather than hashes enables bucket pruning on the second scan.
        cast_key = F.col(key).cast(left.schema[key].dataType)
        hot_df = right.filter(
            F.xxhash64(cast_key).isin(list(left_hot_keys))
            | F.xxhash64(key).isin(list(right_hot_keys))
        )
        hot_values = [
            value for (value,) in hot_df.select(key).dropna().distinct().collect()
        ]
    is_hot = F.col(key).isin(hot_values)
    # A sort-merge join would sort every bucket of ``left`` and spill the large ones.
    unsalted_df = left.join(right.filter(~is_hot).hint("shuffle_hash"), key)
    return (
        unsalted_df.unionByName(
            join_with_salting(left.filter(is_hot), right.filter(is_hot))
        )
        if hot_values
        else unsalted_df
    )


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Left or inner join to a lookup table that has few rows per key but may have many keys.

    ``id_columns`` distinguish fact rows that share a join key. ``match_nulls`` makes the join null-safe.
    """
    join_keys = list(keys)
    if can_broadcast(lookup_df):
        lookup_df = F.broadcast(lookup_df)
    elif hot_keys := find_hot_keys(fact_df, keys):
        fact_df, lookup_df = _salt_hot_keys(
            fact_df, lookup_df, keys, hot_keys, id_columns, "_piece"
        )
        join_keys.append("_piece")
    joined_df = (
        _null_safe_join(fact_df, lookup_df, join_keys, how)
        if match_nulls
        else fact_df.join(lookup_df, join_keys, how)
    )
    return joined_df.drop("_piece") if "_piece" in join_keys else joined_df


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key that is too large for one task to the number of salt buckets it needs.

    Key counts are estimated from a sample, since an error affects only load balance. There cannot be
    more hot keys than splits, so the result size is bounded by the number of shuffle partitions.
    """
    num_splits = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * _SPLITS_PER_TASK
    )
    # PySpark ignores the seed keyword argument unless fraction is also passed by keyword.
    sample_df = df.select(F.xxhash64(*keys).alias("hash")).sample(
        fraction=_SAMPLE_FRACTION, seed=0
    )
    # The rollup adds the total sample count under a null hash.
    key_counts = dict(
        sample_df.rollup("hash").count().orderBy(F.desc("count")).take(num_splits + 1)
    )
    split_size = max(
        MIN_ROWS_PER_PIECE * _SAMPLE_FRACTION, key_counts.pop(None, 0) / num_splits
    )
    return {
        key_hash: math.ceil(count / split_size)
        for key_hash, count in key_counts.items()
        if count > split_size
    }


def _prefilter_by_join_key(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``df`` before the shuffle if ``other_df`` is much smaller, such as one day of sales.

    Rows with a null join key are always dropped.
    """
    if estimate_size_bytes(
        other_df.select(key)
    ) * _PREFILTER_SIZE_RATIO <= estimate_size_bytes(df.select(key)):
        df, _ = split_by_key_bitmap(df, other_df, [key])
    return df.filter(F.isnotnull(key))


def _salt_hot_keys(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    keys: Sequence[str],
    hot_keys: dict[int, int],
    id_columns: Sequence[str],
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each ``skewed_df`` row, and repeat each ``replicated_df`` row for every salt of its key."""
    salt_counts_df = F.broadcast(
        create_local_df(
            skewed_df.sparkSession, hot_keys.items(), "_hash bigint, _pieces int"
        )
    )
    key_hash = F.xxhash64(
        *(F.col(key).cast(skewed_df.schema[key].dataType) for key in keys)
    )

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = df.withColumn("_hash", key_hash).join(
            salt_counts_df, "_hash", "left"
        )
        return joined_df.selectExpr(
            *map(quoted, df.columns), f"{salt_sql} AS {salt_column}"
        )

    id_columns_sql = ", ".join(map(quoted, id_columns))
    return (
        with_salt(skewed_df, f"pmod(hash({id_columns_sql}), coalesce(_pieces, 1))"),
        with_salt(replicated_df, "explode(sequence(0, coalesce(_pieces, 1) - 1))"),
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
