"""Exact ranks and rank correlations without a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.frames import create_local_df, require_columns
from lotline.functions.sql import array, quoted, text
from lotline.operators.joins import can_broadcast, join_lookup
from lotline.sources.storage import stage


def with_mid_ranks(
    counts_df: DataFrame, order_by: Sequence[str], **count_cols: str
) -> DataFrame:
    """Add the average rank of each distinct value, one column per ``rank_name=count_column`` pair.

    The values are range-partitioned, with one range per shuffle partition. Each partition is
    ranked independently and offset by the total count of the preceding partitions.
    """
    partitioned_df = counts_df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are resampled on every evaluation, so materialize the result to fix them.
    partitioned_df = stage(partitioned_df, "ranges")
    sizes = (
        partitioned_df.groupBy("_range")
        .sum(*count_cols.values())
        .toPandas()
        .set_index("_range")
        .sort_index()
    )
    schema = ", ".join(
        ["_range int", *(f"_before_{name} bigint" for name in count_cols)]
    )
    offsets_df = create_local_df(
        counts_df.sparkSession, (sizes.cumsum() - sizes).itertuples(), schema
    )

    cumulative_window = Window.partitionBy("_range").orderBy(*order_by)
    mid_ranks = {
        name: F.col(f"_before_{name}")
        + F.sum(count_col).over(cumulative_window)
        - (F.col(count_col) - 1) / 2
        for name, count_col in count_cols.items()
    }
    return (
        partitioned_df.join(F.broadcast(offsets_df), "_range")
        .withColumns(mid_ranks)
        .drop(*offsets_df.columns)
    )


def rank_correlations(
    df: DataFrame, features: Sequence[str], target: str, id_col: str
) -> DataFrame:
    """Compute each feature's Spearman correlation with the target over the ``n`` rows that have both.

    Only distinct values are ranked. Rows are joined to their feature ranks and then aggregated by
    target value, which avoids joining the target ranks back to the rows.
    """
    # Feature i has values x<i> and ranks a<i>; b<i> is the rank of target y among that feature's rows.
    require_columns(df, [id_col, *features, target])
    feature_indices = range(len(features))
    rows_df = df.selectExpr(
        f"{quoted(id_col)} AS id",
        f"{quoted(target)} AS y",
        *(f"double({quoted(feature)}) AS x{i}" for i, feature in enumerate(features)),
    ).where("y IS NOT NULL")

    # Rank all features in one sequence, since a constant rank offset does not affect correlation.
    values_df = rows_df.selectExpr(
        f"posexplode({array(f'x{i}' for i in feature_indices)}) AS (number, x)"
    ).dropna()
    ranks_df = stage(
        with_mid_ranks(
            values_df.groupBy("number", "x").count(), ["number", "x"], a="count"
        ),
        "ranks",
    )
    for i in feature_indices:
        lookup_df = ranks_df.where(f"number = {i}").selectExpr(
            f"x AS x{i}", f"a AS a{i}"
        )
        # Staging gives each lookup its own size estimate, so a low-cardinality one can be broadcast.
        lookup_df = (
            lookup_df if can_broadcast(lookup_df) else stage(lookup_df, "feature-ranks")
        )
        rows_df = join_lookup(rows_df, lookup_df, [f"x{i}"], ["id"])

    sum_exprs = (
        "count(a{0}) AS n{0}",
        "sum(a{0}) AS a{0}",
        "sum(a{0} * a{0}) AS aa{0}",
    )
    min_max_exprs = ("min(a{0}) AS low{0}", "max(a{0}) AS high{0}")
    totals_df = rows_df.groupBy("y").agg(
        *(
            F.expr(sql.format(i))
            for i in feature_indices
            for sql in sum_exprs + min_max_exprs
        )
    )
    ranked_df = with_mid_ranks(
        totals_df, ["y"], **{f"b{i}": f"n{i}" for i in feature_indices}
    )
    results_sql = array(
        f"struct({text(feature)} AS feature, coalesce(sum(n{i}), 0) AS n, {_pearson_sql(i)} AS rank_correlation)"
        for i, feature in enumerate(features)
    )
    return ranked_df.selectExpr(f"{results_sql} AS results").selectExpr(
        "inline(results)"
    )


def _pearson_sql(i: int) -> str:
    """Return SQL that correlates feature ranks ``a`` and target ranks ``b`` using their sums."""
    n = f"sum(n{i})"
    a = f"sum(a{i})"
    b = f"sum(n{i} * b{i})"
    sum_squares_a = f"sum(aa{i}) - {a} * {a} / {n}"
    sum_squares_b = f"sum(n{i} * b{i} * b{i}) - {b} * {b} / {n}"
    both_vary = f"min(low{i}) < max(high{i}) AND count_if(n{i} > 0) > 1"
    pearson = f"(sum(a{i} * b{i}) - {a} * {b} / {n}) / sqrt(({sum_squares_a}) * ({sum_squares_b}))"
    return f"IF({both_vary}, greatest(-1, least(1, {pearson})), NULL)"
