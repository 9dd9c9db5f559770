"""Single-machine reference implementations of the model-fitting jobs, for small tables."""

import numpy as np
import pandas as pd


def with_split(homes: pd.DataFrame) -> pd.DataFrame:
    remainder = homes.prediction_id % 25
    return homes.assign(
        split=np.select([remainder < 14, remainder < 20], ["train", "validate"], "test")
    )


def min_max(values: pd.DataFrame, train_df: pd.DataFrame | None = None) -> pd.DataFrame:
    fit_df = values if train_df is None else train_df
    return (values - fit_df.min()) / (fit_df.max() - fit_df.min())


def least_squares(features: pd.DataFrame, target: pd.Series) -> np.ndarray | None:
    """Return the weights followed by the intercept, or ``None`` if the design matrix lacks full column rank."""
    design = np.column_stack([features, np.ones(len(features))])
    weights, _, rank, _ = np.linalg.lstsq(design, target, rcond=None)
    return weights if rank == design.shape[1] else None


def predict(features: pd.DataFrame, weights: np.ndarray) -> pd.Series:
    return features @ weights[:-1] + weights[-1]


def root_mean_square(errors: pd.Series) -> float:
    return float(np.sqrt((errors**2).mean()))


def squared_distances(points, centroids) -> np.ndarray:
    return ((np.asarray(points)[:, None] - np.asarray(centroids)) ** 2).sum(axis=2)


def best_inertia(points, k: int) -> float:
    points, rng, best = np.asarray(points), np.random.default_rng(0), np.inf
    for _ in range(20):
        centroids = rng.choice(np.unique(points, axis=0), k, replace=False)
        for _ in range(30):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
        best = min(best, squared_distances(points, centroids).min(axis=1).sum())
    return best


def assert_good_clustering(points, labels, centroids, settled: float = 0.01) -> None:
    """Assert that points are assigned to the nearest centroid, centroids have converged, and inertia is low."""
    points, labels, distances = (
        np.asarray(points),
        np.asarray(labels),
        squared_distances(points, centroids),
    )
    assert np.array_equal(labels, distances.argmin(axis=1))
    for label, centroid in enumerate(centroids):
        assert (
            np.linalg.norm(points[labels == label].mean(axis=0) - centroid) <= settled
        )
    assert distances.min(axis=1).sum() < 1.05 * best_inertia(points, len(centroids))
