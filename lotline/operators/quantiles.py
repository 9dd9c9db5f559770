"""Exact column quantiles without a global sort or a single-partition aggregation.

Spark's ``percentile`` keeps every distinct value in one task. Here the first scan builds a
histogram with cells about 1% wide, which identifies the cell containing each requested rank. Each
later scan filters to those cells and subdivides them about a thousand ways, until a cell holds one
distinct value or is small enough to collect. Every scan aggregates before its shuffle, so even a
value that fills a third of the column is just one count. 100 billion rows take about four scans.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.frames import require_columns
from lotline.functions.sql import array, double, quoted

# Candidate values are collected and sorted on the driver once at most this many remain.
FETCH_LIMIT = 10_000
SUBDIVISIONS = 1024


class Cell(NamedTuple):
    """A histogram bucket: the minimum, maximum and count of a contiguous range of values."""

    low: float
    high: float
    size: int


@dataclass(frozen=True)
class ColumnHistogram:
    """A column's value distribution, stored as cells in ascending order."""

    cells: list[Cell]

    @property
    def count(self) -> int:
        return sum(cell.size for cell in self.cells)

    def locate(self, rank: int) -> tuple[Cell, int]:
        """Return the cell containing a zero-based rank, and the offset within that cell."""
        for cell in self.cells:
            if rank < cell.size:
                return cell, rank
            rank -= cell.size
        raise RuntimeError(
            "the table changed between two scans; stage it before taking quantiles"
        )

    def spanning(self, first: int, last: int) -> Cell:
        """Merge the cells covering ranks ``first`` through ``last`` into a single cell."""
        low = self.locate(first)[0].low
        high = self.locate(last)[0].high
        return Cell(
            low, high, sum(cell.size for cell in self.cells if low <= cell.low <= high)
        )

    def surely_between(self, low: float, high: float) -> int:
        """Return a lower bound on the number of values strictly between ``low`` and ``high``."""
        return sum(
            cell.size for cell in self.cells if low < cell.low and cell.high < high
        )


class OrderStatistics(NamedTuple):
    """A column's value count and its values at the requested zero-based ranks."""

    count: int
    values: dict[int, float]


class _RankSearch(NamedTuple):
    """Search state for one rank of one column, narrowed to position ``offset`` in ``cell``."""

    column: str
    rank: int
    cell: Cell
    offset: int


def coarse_cell_sql(value: str) -> str:
    """Return SQL that rounds to 7 significant bits, giving 64 ordered cells per power of two.

    This works at any scale. Veltkamp splitting takes three operations; clamping prevents overflow.
    """
    clamped = f"greatest(-1e290D, least(1e290D, {value}))"
    scaled = f"({clamped} * {double(2.0**46 + 1)})"
    return f"({scaled} - ({scaled} - {clamped}))"


def fine_cell_sql(value: str, low: str, high: str) -> str:
    """Return SQL for the index of the value's equal-width cell within ``[low, high]``."""
    return f"floor(({value} - {low}) / ({high} - {low}) * {SUBDIVISIONS})"


def compute_column_histograms(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnHistogram]:
    """Compute a histogram for each column in one scan, ignoring nulls and NaN."""
    require_columns(df, columns)
    histograms = _compute_histograms(
        _unpivot_values(df, map(_as_double, columns)), coarse_cell_sql("value")
    )
    return {column: histograms[series] for series, column in enumerate(columns)}


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return each column's quantiles, linearly interpolated at position ``p * (n - 1)``.

    Nulls and NaN are ignored. A column with no values returns ``None`` for every quantile.
    """
    return _exact_quantiles(df, compute_column_histograms(df, columns), probabilities)


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's median, averaging the two middle values for an even count."""
    return {
        column: median
        for column, (median,) in exact_quantiles(df, columns, [0.5]).items()
    }


def exact_quantiles_of_subset(
    subset: DataFrame,
    column: str,
    probabilities: Sequence[float],
    full_histogram: ColumnHistogram,
    max_removed: int,
) -> list[float | None]:
    """Return exact quantiles of a subset missing at most ``max_removed`` values of ``full_histogram``.

    Removing a few values confines each quantile to a narrow range. If every range holds a single
    distinct value, no scan is needed. Otherwise the first scan already subdivides those ranges.
    """
    if max_removed >= full_histogram.count:
        return exact_quantiles(subset, [column], probabilities)[column]
    positions = [p * (full_histogram.count - max_removed - 1) for p in probabilities]
    spans = [
        full_histogram.spanning(math.floor(pos), math.ceil(pos) + max_removed)
        for pos in positions
    ]
    bucket_exprs = [
        _refinement_bucket_sql(span) for span in spans if span.low < span.high
    ]
    if not bucket_exprs:
        return [span.low for span in spans]
    histogram = _compute_histograms(
        _unpivot_values(subset, [_as_double(column)]),
        coarse_cell_sql("value"),
        *bucket_exprs,
    )[0]
    return _exact_quantiles(subset, {column: histogram}, probabilities)[column]


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    relative_error: float,
) -> dict[str, list[float | None]]:
    """Estimate quantiles in one scan, each within ``relative_error * n`` ranks of the exact value."""
    require_columns(df, columns)
    estimates = df.approxQuantile(
        [quoted(c) for c in columns], list(probabilities), relative_error
    )
    return {
        c: quantiles or [None] * len(probabilities)
        for c, quantiles in zip(columns, estimates)
    }


def order_statistics(
    df: DataFrame,
    histograms: dict[str, ColumnHistogram],
    get_ranks: Callable[[int], Iterable[int]],
) -> dict[str, OrderStatistics]:
    """Return the values at ranks ``get_ranks(value_count)`` for each column in ``histograms``."""
    stats = {
        column: OrderStatistics(histogram.count, {})
        for column, histogram in histograms.items()
    }
    searches = [
        _RankSearch(column, rank, *histograms[column].locate(rank))
        for column, (count, _) in stats.items()
        for rank in get_ranks(count)
        if 0 <= rank < count
    ]
    while searches:
        unresolved = []
        for search in searches:
            column, rank, cell, offset = search
            if offset == 0 or cell.low == cell.high:
                stats[column].values[rank] = cell.low
            elif offset == cell.size - 1:
                stats[column].values[rank] = cell.high
            else:
                unresolved.append(search)
        searches = list(_refine_searches(df, unresolved)) if unresolved else []
    return stats


def _exact_quantiles(
    df: DataFrame,
    histograms: dict[str, ColumnHistogram],
    probabilities: Sequence[float],
) -> dict[str, list[float | None]]:
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError(f"probabilities must lie between 0 and 1, got {probabilities}")

    def get_interpolation_ranks(count: int) -> set[int]:
        return {
            round_fn(p * (count - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        }

    return {
        column: [_interpolate(stats, p) for p in probabilities]
        for column, stats in order_statistics(
            df, histograms, get_interpolation_ranks
        ).items()
    }


def _interpolate(stats: OrderStatistics, probability: float) -> float | None:
    if stats.count == 0:
        return None
    position = probability * (stats.count - 1)
    lower = stats.values[math.floor(position)]
    upper = stats.values[math.ceil(position)]
    return lower + (upper - lower) * (position - math.floor(position))


def _refinement_bucket_sql(span: Cell) -> str:
    """Return SQL that finely buckets values in ``span``, with one overflow bucket on each side."""
    low, high = double(span.low), double(span.high)
    in_range_bucket = (
        "value" if span.size <= FETCH_LIMIT else fine_cell_sql("value", low, high)
    )
    return (
        f"CASE WHEN value < {low} THEN {double(-math.inf)} "
        f"WHEN value > {high} THEN {double(math.inf)} ELSE {in_range_bucket} END"
    )


def _refine_searches(
    df: DataFrame, searches: list[_RankSearch]
) -> Iterator[_RankSearch]:
    """Narrow every search to a smaller cell in one scan."""
    spans = sorted({(search.column, search.cell) for search in searches})
    columns = [_as_double(column) for column, _ in spans]
    lows = [double(cell.low) for _, cell in spans]
    highs = [double(cell.high) for _, cell in spans]
    predicates = [
        f"{c} >= {low} AND {c} <= {high}" for c, low, high in zip(columns, lows, highs)
    ]
    values_df = _unpivot_values(
        df.filter(" OR ".join(predicates)),
        [
            f"IF({predicate}, {column}, NULL)"
            for predicate, column in zip(predicates, columns)
        ],
    )
    if sum(cell.size for _, cell in spans) <= FETCH_LIMIT:
        histograms = _group_by_series(
            (series, value, value, 1) for series, value in values_df.collect()
        )
    else:
        bounds = f"{array(lows)}[series]", f"{array(highs)}[series]"
        histograms = _compute_histograms(values_df, fine_cell_sql("value", *bounds))
    for column, rank, cell, offset in searches:
        yield _RankSearch(
            column, rank, *histograms[spans.index((column, cell))].locate(offset)
        )


def _as_double(column: str) -> str:
    return f"double({quoted(column)})"


def _unpivot_values(df: DataFrame, expressions: Iterable[str]) -> DataFrame:
    unpivoted_df = df.selectExpr(f"posexplode({array(expressions)}) AS (series, value)")
    return unpivoted_df.filter("value IS NOT NULL AND NOT isnan(value)")


def _compute_histograms(
    values_df: DataFrame, *bucket_exprs: str
) -> dict[int, ColumnHistogram]:
    cells_df = values_df.groupBy("series", *map(F.expr, bucket_exprs)).agg(
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr("count(1) AS size"),
    )
    return _group_by_series(
        cells_df.selectExpr("series", "low", "high", "size").collect()
    )


def _group_by_series(cell_rows: Iterable[tuple]) -> dict[int, ColumnHistogram]:
    histograms = defaultdict(lambda: ColumnHistogram([]))
    for series, *cell_fields in sorted(cell_rows):
        histograms[series].cells.append(Cell(*cell_fields))
    return histograms
