"""Grid search for the clustering of homes that best explains the estimate error."""

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lotline.frames import create_local_df
from lotline.operators.centres import Centres, assign_clusters_per_model
from lotline.operators.fitted import Chain
from lotline.operators.kmeans import fit_kmeans_sweep
from lotline.operators.scaling import fit_standard
from lotline.operators.splits import SPLIT, TEST, TRAIN, VALIDATE, filter_split
from lotline.plans.cleaning import read_clean_homes
from lotline.plans.homes import (
    AREA,
    ERROR,
    LOCATION_AND_AGE,
    SEED,
    VALUE,
    with_id_split,
)
from lotline.session import run_concurrently
from lotline.sources.tables import Source
from lotline.sources.versions import publish

# These features are never null in the clean homes, so all candidates are scored on the same rows.
FEATURE_SETS = {
    "location": ("latitude", "longitude"),
    "location_and_age": LOCATION_AND_AGE,
    "size_and_rooms": (AREA, "bedroomcnt", "bathroomcnt"),
    "size_price_and_age": (AREA, "dollars_per_sqft", "age"),
    "value_and_age": (VALUE, "age"),
}
MIN_K = 2
_REPORT_SCHEMA = (
    "feature_set string, features string, k int, train_rows bigint, validate_rows bigint, "
    "inertia double, train_r_squared double, validate_r_squared double, validate_rmse double"
)


def choose_clustering(
    spark: SparkSession, source: Source, output: str | None = None, max_k: int = 8
) -> DataFrame:
    """Rank feature sets and cluster counts by how well their clusters predict the estimate error.

    Each candidate is fitted on the standardised training set and predicts each cluster's mean
    training error. ``validate_r_squared`` is the fractional reduction in validation squared error
    relative to predicting the overall training mean, so extra clusters only improve the score if
    they generalise to held-out homes. The test set is not used. The best model is published.
    """
    features = list(
        dict.fromkeys(name for names in FEATURE_SETS.values() for name in names)
    )
    homes = with_id_split(
        read_clean_homes(spark, source, "prediction_id", *features, ERROR),
        "prediction_id",
    )
    scaler = fit_standard(filter_split(homes, TRAIN), features)
    scaled = scaler.transform(homes).filter(F.col(SPLIT) != TEST)
    candidates = {}

    def fit_and_score(name: str) -> list[Row]:
        fits = fit_kmeans_sweep(
            filter_split(scaled, TRAIN),
            FEATURE_SETS[name],
            range(MIN_K, max_k + 1),
            SEED,
        )
        candidates[name] = [fit.centres for fit in fits.values()]
        return _score_feature_set(scaled, name, candidates[name]).collect()

    scores = run_concurrently(
        spark, *(partial(fit_and_score, name) for name in FEATURE_SETS)
    )
    ranking = sorted(
        chain(*scores), key=lambda row: (row.validate_rmse or 0, row.k, row.feature_set)
    )
    report = create_local_df(
        spark,
        [(*row, rank, rank == 1) for rank, row in enumerate(ranking, start=1)],
        f"{_REPORT_SCHEMA}, candidate_rank int, chosen boolean",
    )
    with publish(spark, output) as version:
        version.write("candidates", report)
        if ranking:
            best = ranking[0]
            Chain([scaler, candidates[best.feature_set][best.k - MIN_K]]).save(version)
    return report


def _score_feature_set(
    scaled: DataFrame, feature_set: str, models: list[Centres]
) -> DataFrame:
    """Score every k for one feature set using the per-cluster count, mean and variance of the error."""
    moments = {
        "n": "count(1)",
        "mean": f"avg({ERROR})",
        "variance": f"var_pop({ERROR})",
    }
    cluster_stats = (
        assign_clusters_per_model(scaled, models)
        .groupBy("_model", "_cluster")
        .agg(
            F.expr(f"sum(_distance) FILTER (WHERE {SPLIT} = '{TRAIN}') AS inertia"),
            *(
                F.expr(f"{sql} FILTER (WHERE {SPLIT} = '{split}') AS {split}_{name}")
                for split in (TRAIN, VALIDATE)
                for name, sql in moments.items()
            ),
        )
        .selectExpr(
            "*",
            "try_divide(sum(train_n * train_mean) OVER (PARTITION BY _model), "
            "sum(train_n) OVER (PARTITION BY _model)) AS overall_mean",
        )
    )

    def sse_sql(split: str, prediction: str) -> str:
        return (
            f"sum({split}_n * ({split}_variance + pow({split}_mean - {prediction}, 2)))"
        )

    def r_squared_sql(split: str) -> str:
        return f"1 - try_divide({sse_sql(split, 'train_mean')}, {sse_sql(split, 'overall_mean')})"

    metrics = [
        "sum(train_n) AS train_rows",
        "sum(validate_n) AS validate_rows",
        "sum(inertia) AS inertia",
        f"{r_squared_sql(TRAIN)} AS train_r_squared",
        f"{r_squared_sql(VALIDATE)} AS validate_r_squared",
        f"sqrt(try_divide({sse_sql(VALIDATE, 'train_mean')}, sum(validate_n))) AS validate_rmse",
    ]
    return cluster_stats.groupBy(
        F.lit(feature_set).alias("feature_set"),
        F.lit(", ".join(FEATURE_SETS[feature_set])).alias("features"),
        (F.col("_model") + MIN_K).alias("k"),
    ).agg(*map(F.expr, metrics))
