"""Grouping and join helpers for skewed data, where one key may hold a large share of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.frames import require_columns
from lotline.llm.batches import unique_column_name

NUM_SALTS = 64


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``content_col`` for each key.

    Uniqueness is checked on the key column first, so full rows are only shuffled if there are duplicates.
    """
    require_columns(df, [key, content_col])
    keyed_df = df.filter(F.col(key).isNotNull())
    if (
        keyed_df.select(F.col(key).alias("key"))
        .groupBy("key")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return keyed_df
    rank_col = unique_column_name(df, "_place")
    window = Window.partitionBy(key).orderBy(
        F.desc(content_col), F.to_json(F.struct("*"))
    )
    return (
        keyed_df.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    having: str = "true",
    **agg_exprs: str,
) -> DataFrame:
    """Add the SQL aggregates ``agg_exprs`` of each row's group, keeping groups that satisfy ``having``.

    This replaces a window over ``keys`` without sending a whole group to one task. Groups are
    aggregated map-side and joined back on a salt hashed from ``salt_cols``. Each aggregate row is
    replicated only for the salts its group uses, so small groups incur no extra replication.
    Adaptive query execution can split the join further. ``rows`` is evaluated twice.
    """
    salted = _add_salt(rows, salt_cols)
    aggregates = {**agg_exprs, "_salts": "bit_or(shiftleft(1L, _salt))"}
    groups = salted.groupBy(*keys).agg(
        *(F.expr(sql).alias(name) for name, sql in aggregates.items())
    )
    used_salts = F.expr(
        f"explode(filter(sequence(0, {NUM_SALTS - 1}), salt -> getbit(_salts, salt) = 1))"
    )
    replicated = groups.filter(having).withColumn("_salt", used_salts).drop("_salts")
    return sort_merge_join(salted, replicated, [*keys, "_salt"]).drop("_salt")


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per ``key``, salting the join key to handle skew."""
    salted = _add_salt(rows, salt_cols)
    replicated = sort_merge_join(
        salted.select(key, "_salt").distinct(), lookup_df, [key]
    )
    return sort_merge_join(salted, replicated, [key, "_salt"]).drop("_salt")


def _add_salt(rows: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    return rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(NUM_SALTS)).cast("int")
    )


def sort_merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with a sort-merge hint, for generated inputs that are far larger than Spark estimates."""
    return left.join(right.hint("merge"), list(keys), how)


def assign_tiles(
    rows: DataFrame, bucket_col: str, id_col: str, query_col: str, tile_rows: int
) -> DataFrame:
    """Split buckets into tiles so that each (query, member) pair in a bucket appears in exactly one tile.

    Every row is a member of its bucket, and also a query (seeker) if ``query_col`` is true. A tile
    holds at most about ``tile_rows`` rows in each role. Adds ``tile`` and the per-tile role flags
    ``is_seeker`` and ``is_member``. Buckets with a single row or no queries are dropped.
    """
    sized_df = with_group_aggregates(
        rows,
        [bucket_col],
        [id_col],
        "members > 1 AND seekers > 0",
        members="count(*)",
        seekers=f"count_if({query_col})",
    )
    return assign_tiles_by_size(sized_df, bucket_col, id_col, query_col, tile_rows)


def assign_tiles_by_size(
    df: DataFrame, bucket_col: str, id_col: str, query_col: str, tile_rows: int
) -> DataFrame:
    """Shuffle-free :func:`assign_tiles` for rows that already have ``seekers`` and ``members`` bucket counts.

    The counts only size the tile grid, so they may be estimates, or null for a small bucket. No rows are dropped.
    """
    height, width = (
        F.greatest(F.ceil(F.col(name) / tile_rows), F.lit(1))
        for name in ("seekers", "members")
    )
    grid_row, grid_col = (
        F.pmod(F.xxhash64(id_col, bucket_col), size) for size in (height, width)
    )

    def strided_range(start: Column, count: Column, step: Column) -> Column:
        return F.sequence(start, start + (count - 1) * step, step)

    member_tiles = strided_range(grid_col, height, width)
    query_tiles = strided_range(grid_row * width, width, F.lit(1))
    tile_index = F.explode(
        F.when(F.col(query_col), F.array_union(member_tiles, query_tiles)).otherwise(
            member_tiles
        )
    )
    return df.withColumn("place", tile_index).select(
        *df.drop("seekers", "members").columns,
        F.xxhash64(bucket_col, "place").alias("tile"),
        (F.col(query_col) & (F.floor(F.col("place") / width) == grid_row)).alias(
            "is_seeker"
        ),
        (F.col("place") % width == grid_col).alias("is_member"),
    )
