"""A configurable imputation, scaling and clustering pipeline for any table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from lotline.operators.fitted import Chain
from lotline.operators.imputation import fit_median_fills, fit_mode_fills
from lotline.operators.kmeans import fit_kmeans
from lotline.operators.scaling import MIN_MAX, fit_scaler
from lotline.session import run_concurrently


@dataclass(frozen=True)
class PreprocessingRecipe:
    """Impute ``codes`` with the mode and ``measures`` with the median, then scale and cluster.

    ``label`` names the cluster ID column. If set, ``distance`` names a column for the squared
    distance to the centroid.
    """

    codes: Sequence[str] = ()
    measures: Sequence[str] = ()
    scaled: Sequence[str] = ()
    scaler: str = MIN_MAX
    cluster_on: Sequence[str] = ()
    k: int = 4
    seed: int = 0
    label: str = "cluster"
    distance: str | None = None

    def fit(self, train: DataFrame) -> Chain:
        """Fit each configured step on ``train`` as transformed by the preceding steps."""
        imputers = ((fit_mode_fills, self.codes), (fit_median_fills, self.measures))
        steps = run_concurrently(
            train.sparkSession,
            *(
                partial(fit_fn, train, columns)
                for fit_fn, columns in imputers
                if columns
            )
        )
        if self.scaled:
            steps.append(
                fit_scaler(self.scaler, Chain(steps).transform(train), self.scaled)
            )
        if self.cluster_on:
            kmeans_fit = fit_kmeans(
                Chain(steps).transform(train),
                self.cluster_on,
                self.k,
                self.seed,
                self.label,
            )
            steps.append(replace(kmeans_fit.centres, distance=self.distance))
        return Chain(steps)
