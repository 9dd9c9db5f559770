"""K-means clustering on the full dataset, for one or several values of k at once.

Centres are initialized incrementally, one at a time (Likas et al., 2003). Candidates for each new
centre are rows sampled with probability proportional to their squared distance (Arthur and
Vassilvitskii, 2007), and the best few trials are kept. One extra centre is added, because merging two
clusters afterwards often corrects a poor early choice. Lloyd's algorithm then refines the best
initializations.

Each step is a single Spark aggregation over all distinct points, shared by all active trials, so
neither outliers nor dense regions are missed. MLlib's ``KMeans`` supports neither restarts nor k = 1,
would rescan the table for each k, and produces results that depend on the partitioning.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from itertools import chain, combinations, islice
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lotline.frames import require_columns
from lotline.functions.sql import array, quoted, text
from lotline.operators.centres import (
    Centres,
    Clustering,
    ClusterStats,
    Point,
    assign_clusters_per_model,
)
from lotline.session import session_defaults
from lotline.sources.storage import scratch_scope, stage

_CANDIDATES_PER_CENTRE = 20
_NUM_TRIALS_KEPT = 4
_NUM_FINAL_TRIALS = 2
# Points are small but expensive to process, so even a small table benefits from many partitions.
_SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k"
}


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the maximum number of iterations."""


class _Trial(NamedTuple):
    """A candidate clustering, with points sampled as candidates for its next centre."""

    fit: Clustering
    drawn: list[Point]

    @property
    def means(self) -> list[Point]:
        return [cluster.mean for cluster in self.fit.members if cluster.rows]

    @property
    def moves(self) -> list[float]:
        return [
            math.dist(point, cluster.mean)
            for point, cluster in zip(self.fit.centres.points, self.fit.members)
        ]

    @property
    def promise(self) -> float:
        """The inertia around the cluster means, rounded so that summation order cannot affect the ranking."""
        inertia_reduction = sum(
            cluster.rows * shift**2
            for cluster, shift in zip(self.fit.members, self.moves)
        )
        return float(f"{self.fit.inertia - inertia_reduction:.8g}")


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int,
    label_column: str = "cluster",
    tolerance: float = 0.02,
    max_iterations: int = 300,
) -> Clustering:
    """Fit k-means on the rows with no missing ``features``.

    The fit converges when every centre is within ``tolerance`` times the rows' root mean squared
    distance of its cluster mean. :class:`ConvergenceError` is raised if this takes more than
    ``max_iterations``. Clusters are numbered in the sort order of their centres, and fewer than k
    are returned only if there are fewer than k distinct points.
    """
    return fit_kmeans_sweep(
        df, features, [k], seed, label_column, tolerance, max_iterations
    )[k]


def fit_kmeans_sweep(
    df: DataFrame,
    features: Sequence[str],
    cluster_counts: Sequence[int],
    seed: int,
    label_column: str = "cluster",
    tolerance: float = 0.1,
    max_iterations: int = 300,
) -> dict[int, Clustering]:
    """Run :func:`fit_kmeans` for several values of k, sharing every scan between them.

    The default tolerance is looser because these fits are meant for comparison: centre shifts within
    it would reduce the inertia by at most one percent.
    """
    if min(cluster_counts) < 1:
        raise ValueError(
            f"a clustering needs at least one cluster, got {list(cluster_counts)}"
        )
    require_columns(df, features)
    features_df = df.selectExpr(
        *(
            f"double({quoted(feature)}) AS x{axis}"
            for axis, feature in enumerate(features)
        )
    )
    with scratch_scope():
        with session_defaults(df.sparkSession, _SMALL_PARTITION_CONF):
            points_df = stage(
                features_df.dropna().groupBy(*features_df.columns).count(), "points"
            )
        trials_by_size = _seed_centres_incrementally(
            points_df, max(cluster_counts) + 1, seed
        )
        fits = _iterate_until_converged(
            points_df,
            {k: _get_initial_centres(trials_by_size, k) for k in cluster_counts},
            seed,
            tolerance,
            max_iterations,
        )
    return {
        k: replace(
            fit, centres=Centres(list(features), fit.centres.points, label_column)
        )
        for k, fit in fits.items()
    }


def _seed_centres_incrementally(
    points_df: DataFrame, max_centres: int, seed: int
) -> list[list[_Trial]]:
    """Return the best trials for 1 to ``max_centres`` centres, stopping early if no candidates remain."""
    trials_by_size = [
        _assign_and_sample(points_df, [[[0.0] * (len(points_df.columns) - 1)]])
    ]
    trials_by_size[0] = _assign_and_sample(
        points_df, [trials_by_size[0][0].means], _CANDIDATES_PER_CENTRE, f"{seed} 1"
    )
    while len(trials_by_size) < max_centres and (
        candidate_sets := [
            [*trial.means, point]
            for trial in trials_by_size[-1]
            for point in trial.drawn
        ]
    ):
        best_sets = [
            trial.means
            for trial in _select_best_trials(
                _assign_and_sample(points_df, candidate_sets), _NUM_TRIALS_KEPT
            )
        ]
        num_samples = _CANDIDATES_PER_CENTRE // len(best_sets)
        trials_by_size.append(
            _select_best_trials(
                _assign_and_sample(
                    points_df,
                    best_sets,
                    num_samples,
                    f"{seed} {len(trials_by_size) + 1}",
                ),
                _NUM_TRIALS_KEPT,
            )
        )
    return trials_by_size


def _get_initial_centres(
    trials_by_size: list[list[_Trial]], k: int
) -> list[list[Point]]:
    centre_sets = [
        trial.means
        for trial in trials_by_size[min(k, len(trials_by_size)) - 1][:_NUM_FINAL_TRIALS]
    ]
    larger_trials = trials_by_size[k] if 1 < k < len(trials_by_size) else []
    return centre_sets + [
        _merge_closest_clusters(trial.fit)
        for trial in larger_trials
        if len(trial.means) > k
    ]


def _merge_closest_clusters(fit: Clustering) -> list[Point]:
    """Return the cluster means after merging the pair that increases inertia the least (Ward's criterion)."""

    def merge_cost(pair: tuple[ClusterStats, ClusterStats]) -> float:
        return math.dist(pair[0].mean, pair[1].mean) ** 2 / (
            1 / pair[0].rows + 1 / pair[1].rows
        )

    a, b = min(combinations(fit.members, 2), key=merge_cost)
    merged_mean = [
        x + (y - x) * b.rows / (a.rows + b.rows) for x, y in zip(a.mean, b.mean)
    ]
    return [
        merged_mean,
        *(cluster.mean for cluster in fit.members if cluster not in (a, b)),
    ]


def _iterate_until_converged(
    points_df: DataFrame,
    pending_by_k: dict[int, list[list[Point]]],
    seed: int,
    tolerance: float,
    max_iterations: int,
) -> dict[int, Clustering]:
    """Run Lloyd's algorithm for each k until its best trial converges with no empty or missing clusters."""
    fits = dict.fromkeys(pending_by_k)
    for _ in range(max_iterations):
        trials = iter(
            _assign_and_sample(
                points_df,
                [
                    centres
                    for centre_sets in pending_by_k.values()
                    for centres in centre_sets
                ],
                1,
                str(seed),
            )
        )
        for k in list(pending_by_k):
            best_trial, *_ = top_trials = _select_best_trials(
                list(islice(trials, len(pending_by_k.pop(k)))), _NUM_FINAL_TRIALS
            )
            fit = fits[k] = best_trial.fit
            has_all_clusters = len(best_trial.means) == len(fit.members) and (
                len(fit.members) == k or not best_trial.drawn
            )
            if not has_all_clusters or any(
                fit.rows * shift**2 > tolerance**2 * fit.inertia
                for shift in best_trial.moves
            ):
                pending_by_k[k] = [
                    [*trial.means, *trial.drawn][:k] for trial in top_trials
                ]
        if not pending_by_k:
            return fits
    raise ConvergenceError(
        f"k-means has not settled after {max_iterations} iterations for k in {list(pending_by_k)}"
    )


def _select_best_trials(trials: list[_Trial], count: int) -> list[_Trial]:
    """Return the ``count`` trials with the lowest inertia, treating those with equal inertia as duplicates."""
    trials_by_inertia = {trial.promise: trial for trial in reversed(trials)}
    return [trials_by_inertia[inertia] for inertia in sorted(trials_by_inertia)[:count]]


def _assign_and_sample(
    points_df: DataFrame,
    centre_sets: list[list[Point]],
    num_samples: int = 0,
    salt: str = "",
) -> list[_Trial]:
    """Assign all points to clusters for each set of centres, sampling up to ``num_samples`` candidates per set.

    Sampling is weighted. Each point gets an exponential variate that depends only on ``salt`` and the
    point, and its priority is its total squared distance divided by that variate. Candidates are
    chosen from the highest-priority point in each cluster and hash bucket.
    """
    feature_columns = points_df.columns[:-1]
    models = [Centres(feature_columns, sorted(centres)) for centres in centre_sets]
    if not any(centre_sets):
        return [_Trial(Clustering(model, []), []) for model in models]
    agg_exprs = [
        "sum(count) AS rows",
        "sum(count * _distance) AS inertia",
        f"{array(f'greatest(min({x}), least(max({x}), sum(count * {x}) / sum(count)))' for x in feature_columns)} AS mean",
    ]
    if num_samples:
        points_df = _with_sampling_keys(points_df, feature_columns, salt)
        priority_sql = "count * _distance * luck"
        agg_exprs += [
            f"max({priority_sql}) AS pace",
            f"{array(f'max_by({x}, {priority_sql})' for x in feature_columns)} AS winner",
        ]
    grouped = assign_clusters_per_model(points_df, models).groupBy(
        "_model", "_cluster", *(["heat"] if num_samples else [])
    )
    partial_stats = defaultdict(list)
    for row in sorted(grouped.agg(*map(F.expr, agg_exprs)).collect()):
        partial_stats[row["_model"], row["_cluster"]].append(row)

    def build_trial(model_index: int, model: Centres) -> _Trial:
        cluster_partials = [
            partial_stats[model_index, cluster] for cluster in range(len(model.points))
        ]
        top_candidates = heapq.nlargest(
            num_samples, ((row.pace, row.winner) for row in chain(*cluster_partials))
        )
        cluster_stats = list(map(_merge_cluster_stats, cluster_partials, model.points))
        return _Trial(
            Clustering(model, cluster_stats),
            [point for priority, point in top_candidates if priority > 0],
        )

    return [build_trial(model_index, model) for model_index, model in enumerate(models)]


def _with_sampling_keys(
    points_df: DataFrame, feature_columns: Sequence[str], salt: str
) -> DataFrame:
    """Add each point's hash bucket (``heat``) and the reciprocal of its exponential variate (``luck``)."""
    # Round off the low 20 bits, which can differ between two runs of the same feature scaling.
    rounded_sql = ", ".join(
        f"{x} * 1048577 - ({x} * 1048577 - {x})" for x in feature_columns
    )
    return points_df.selectExpr(
        "*", f"xxhash64({text(salt)}, {rounded_sql}) AS bits"
    ).selectExpr(
        "*",
        f"pmod(bits, {_CANDIDATES_PER_CENTRE}) AS heat",
        f"-1 / ln((shiftrightunsigned(bits, 12) + 0.5D) / {2**52}) AS luck",
    )


def _merge_cluster_stats(parts: list[Row], centre: Point) -> ClusterStats:
    """Merge the partial aggregates of a cluster. The mean of identical points stays exact."""
    row_count = sum(part.rows for part in parts)
    reference_mean = parts[0].mean if parts else centre
    mean = [
        x + sum(part.rows / row_count * (part.mean[axis] - x) for part in parts)
        for axis, x in enumerate(reference_mean)
    ]
    return ClusterStats(row_count, sum((part.inertia for part in parts), 0.0), mean)
