"""Dividing rows into train, validate and test sets.

Every row draws a number from the seed and its key. The lowest draws go to test, the next to
validate and the rest to train. An exact split only has to find the two draws at which the sets
change; labelling is then a comparison, so the table itself is never shuffled or sorted.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.frames import require_columns
from lotline.functions.draws import uniform_draw
from lotline.functions.sql import array, quoted
from lotline.operators.joins import join_lookup
from lotline.operators.quantiles import order_statistics, compute_column_histograms
from lotline.sources.storage import stage

SPLIT = "split"
SPLIT_NAMES = TRAIN, VALIDATE, TEST = ("train", "validate", "test")

# The draws of a class are counted in slices that hold no more than about this many rows.
ROWS_PER_BUCKET = 1_000_000
_MIN_BUCKETS = 64
# Classes are put in order shard by shard, so that no task has to see all of them.
_STRATUM_SHARDS = 256


@dataclass(frozen=True)
class SplitFractions:
    """The share of all rows for test, and of the rest for validate. By default 56/24/20 in all."""

    test: float = 0.2
    validate: float = 0.3

    def __post_init__(self) -> None:
        if not (0 <= self.test <= 1 and 0 <= self.validate <= 1):
            raise ValueError(f"shares must lie between 0 and 1, got {self}")

    def sizes(self, rows: int) -> tuple[int, int]:
        """The number of test and of validate rows, each rounded up."""
        test = math.ceil(self.test * rows)
        return test, math.ceil(self.validate * (rows - test))


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """One set of a frame that has a ``split`` column."""
    require_columns(df, [SPLIT])
    return df.filter(F.col(SPLIT) == split)


def separate_splits(df: DataFrame) -> tuple[DataFrame, ...]:
    """The train, validate and test rows as three frames."""
    return tuple(filter_split(df, split).drop(SPLIT) for split in SPLIT_NAMES)


def split_by_hash(
    df: DataFrame,
    keys: Sequence[str],
    seed: int,
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """A split with approximate sizes. It runs no job, and a row keeps its set as the table grows."""
    require_columns(df, keys)
    draw = uniform_draw(keys, seed)
    held_out = shares.test + (1 - shares.test) * shares.validate
    return df.withColumn(SPLIT, _split_label(draw < shares.test, draw < held_out))


def split_exact(
    df: DataFrame,
    keys: Sequence[str],
    seed: int,
    shares: SplitFractions = SplitFractions(),
    stratify: str | None = None,
) -> DataFrame:
    """A split with exact sizes. ``keys`` must tell the rows apart.

    With ``stratify``, every value of that column, null too, gets its proportional part of each set,
    rounded down or up.
    """
    require_columns(df, [*keys, stratify] if stratify else keys)
    if stratify:
        return _split_strata(df, F.col(quoted(stratify)), keys, seed, shares)

    def ends(rows: int) -> list[int]:
        return list(accumulate(shares.sizes(rows)))

    draw = uniform_draw(keys, seed)
    drawn = df.select(draw.alias("draw"))
    rows, draws = order_statistics(
        drawn,
        compute_column_histograms(drawn, ["draw"]),
        lambda n: [end + side for end in ends(n) for side in (-1, 0)],
    )["draw"]
    if any(end in draws and draws.get(end - 1) == draws[end] for end in ends(rows)):
        # Two rows drew the same number right where a set ends, so their keys have to decide.
        return _split_strata(df, F.lit(0), keys, seed, shares)
    last_test, last_held_out = (draws.get(end - 1) for end in ends(rows))
    return df.withColumn(SPLIT, _split_label(draw <= last_test, draw <= last_held_out))


def _split_label(is_test: Column, is_held_out: Column) -> Column:
    return F.when(is_test, TEST).when(is_held_out, VALIDATE).otherwise(TRAIN)


def _split_strata(
    df: DataFrame,
    class_of: Column,
    keys: Sequence[str],
    seed: int,
    shares: SplitFractions,
) -> DataFrame:
    """Find the last test and the last validate ticket of each class, and label the rows by them.

    A row's ticket is its draw followed by its key, so no two tickets are equal.
    """
    ticket = F.struct(uniform_draw(keys, seed).alias("_draw"), *keys)
    ticketed = df.withColumns({"_class": class_of, "_ticket": ticket})
    shard = F.pmod(F.hash(F.lit(seed), "_class"), F.lit(_STRATUM_SHARDS)).alias(
        "_shard"
    )
    counted = dict(ticketed.groupBy(shard).count().collect())
    shard_rows = [counted.get(number, 0) for number in range(_STRATUM_SHARDS)]
    slices = array(
        str(max(_MIN_BUCKETS, rows // ROWS_PER_BUCKET)) for rows in shard_rows
    )
    tickets = ticketed.select("_class", "_ticket", shard).withColumn(
        "_slice", F.expr(f"floor(_ticket._draw * {slices}[_shard])")
    )

    sizes = tickets.groupBy("_shard", "_class", "_slice").count()
    final_slices = stage(
        _find_boundary_buckets(sizes, shard_rows, shares), "split-slices"
    )
    candidates = join_lookup(
        tickets,
        final_slices,
        ["_class", "_slice"],
        ["_ticket"],
        "inner",
        match_nulls=True,
    )
    place = F.row_number().over(
        Window.partitionBy("_class", "_ends").orderBy("_ticket")
    )
    last_tickets = (
        candidates.withColumn("_place", place)
        .filter("_place = _last_place")
        .groupBy("_class")
        .agg(
            F.expr(f"max(_ticket) FILTER (WHERE _ends = '{TEST}') AS _last_test"),
            F.expr("max(_ticket) AS _last_held_out"),
        )
    )
    labelled = join_lookup(
        ticketed, stage(last_tickets, "split-ends"), ["_class"], keys, match_nulls=True
    )
    label = _split_label(
        F.expr("_ticket <= _last_test"), F.expr("_ticket <= _last_held_out")
    )
    return labelled.withColumn(SPLIT, label).drop(
        "_class", "_ticket", "_last_test", "_last_held_out"
    )


def _find_boundary_buckets(
    sizes: DataFrame, shard_rows: list[int], shares: SplitFractions
) -> DataFrame:
    """For each class, the slice and the place in it at which its test and its validate rows end.

    The classes are laid end to end, and a set's rows are spaced evenly along them. A class's quota
    is how many fall on it: its exact share rounded down or up, and the quotas add up to the set.
    """
    starts = list(accumulate(shard_rows, initial=0))
    rows = starts[-1]
    test, validate = shares.sizes(rows)

    def tests_within(position: str) -> str:
        return f"(CAST({position} AS DECIMAL(19)) * {test} DIV {max(rows, 1)})"

    def held_out_within(position: str) -> str:
        others = f"CAST({position} - {tests_within(position)} AS DECIMAL(19))"
        return f"({tests_within(position)} + {others} * {validate} DIV {max(rows - test, 1)})"

    quotas = ", ".join(
        f"'{name}', {within('_end')} - {within('_end - _size')}"
        for name, within in ((TEST, tests_within), (VALIDATE, held_out_within))
    )
    shard_start = f"{array(f'{start}L' for start in starts)}[_shard]"
    return (
        sizes.selectExpr(
            "*",
            f"{shard_start} + sum(count) OVER (PARTITION BY _shard ORDER BY _class) AS _end",
            "sum(count) OVER (PARTITION BY _shard, _class) AS _size",
            "sum(count) OVER (PARTITION BY _shard, _class ORDER BY _slice) - count AS _before",
        )
        .selectExpr("*", f"explode(map({quotas})) AS (_ends, _quota)")
        .filter("_quota > _before AND _quota <= _before + count")
        .selectExpr("_class", "_slice", "_ends", "_quota - _before AS _last_place")
    )
