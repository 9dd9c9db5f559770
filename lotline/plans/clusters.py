"""Cluster homes, by default on location and age, and summarise the clusters.

Jobs that fit clusters take the features, scaler type, k and seed. Jobs that apply an existing model
take ``saved``, the output directory of any job that publishes a scaler and centroids; if it is not
given, they use ``DEFAULT_CENTRES``.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.frames import checksum, create_local_df, require_columns
from lotline.functions.aggregates import stable_dispersion
from lotline.operators.centres import (
    Centres,
    Clustering,
    ClusterModel,
    summarise_clusters,
    gather_members,
)
from lotline.operators.fitted import Chain, Fitted
from lotline.operators.group_summary import summarise_groups
from lotline.operators.kmeans import fit_kmeans, fit_kmeans_sweep
from lotline.operators.scaling import MIN_MAX, STANDARD, Scaler, fit_min_max, fit_scaler
from lotline.operators.significance import welch_tests
from lotline.operators.splits import SPLIT, TRAIN, filter_split
from lotline.plans.cleaning import read_clean_homes
from lotline.plans.homes import (
    AREA,
    ERROR,
    ABS_ERROR,
    HOME_KEY,
    LOCATION_AND_AGE,
    SEED,
    COUNTY_GROUPS,
    join_with_sales,
    read_properties,
    with_derived_features,
    with_id_split,
)
from lotline.plans.model_data import CLUSTER, CLUSTER_COUNT
from lotline.session import run_concurrently
from lotline.sources.storage import join_path, new_scratch_path, stage
from lotline.sources.tables import PROPERTIES, SALES, Source, Table, read_tables
from lotline.sources.versions import get_current_version, find_current_version, publish

_log = logging.getLogger(__name__)

SCALED_SUFFIX = "_scaled"
SCALED_FEATURES = [feature + SCALED_SUFFIX for feature in LOCATION_AND_AGE]
# Reference centroids for scaled latitude, longitude and age. Reports refer to these cluster IDs.
DEFAULT_CENTRES = Centres(
    SCALED_FEATURES,
    [[0.5, 0.5, 0.6], [0.2, 0.8, 0.3], [0.6, 0.2, 0.3], [0.9, 0.6, 0.2]],
)
REFIT_ITERATIONS = 10
_SHORT_NAMES = {
    AREA + SCALED_SUFFIX: "area_scaled",
    "dollars_per_sqft" + SCALED_SUFFIX: "price_scaled",
}


def select_cluster_features(
    properties: DataFrame, features: Sequence[str], *keep: str
) -> DataFrame:
    """Select ``keep`` and the stored or derived ``features``, nulling all of a row's features if any is null."""
    derived = with_derived_features(properties, [*features, *keep])
    require_columns(derived, [*features, *keep], PROPERTIES.name)
    is_complete = " AND ".join(f"{feature} IS NOT NULL" for feature in features)
    return derived.selectExpr(
        *keep,
        *(f"IF({is_complete}, {feature}, NULL) AS {feature}" for feature in features),
    )


def resolve_cluster_model(properties: DataFrame, saved: str | None) -> ClusterModel:
    """Load the model in ``saved``, or use the default centroids with a scaler fitted on ``properties``."""
    if saved:
        return ClusterModel.within(
            Fitted.load(get_current_version(properties.sparkSession, saved))
        )
    points = select_cluster_features(properties, LOCATION_AND_AGE)
    return ClusterModel(
        fit_min_max(points, LOCATION_AND_AGE, SCALED_SUFFIX), DEFAULT_CENTRES
    )


def describe_centres(spark: SparkSession, fit: Clustering, scaler: Scaler) -> DataFrame:
    """Return each cluster's centroid in scaled and original units, with its row count and inertia."""
    cluster_stats = create_local_df(
        spark,
        [
            (cluster_id, cluster.rows, cluster.inertia)
            for cluster_id, cluster in enumerate(fit.members)
        ],
        f"{fit.centres.label} int, row_count bigint, inertia double",
    )
    return scaler.invert(fit.centres.to_frame(spark)).join(
        F.broadcast(cluster_stats), fit.centres.label
    )


def _publish_model(
    spark: SparkSession, fit: Clustering, scaler: Scaler, output: str | None
) -> None:
    with publish(spark, output) as version:
        Chain([scaler, fit.centres]).save(version)
        version.write("centres", describe_centres(spark, fit, scaler))


def kmeans_value_segments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    k: int = CLUSTER_COUNT,
    features: Sequence[str] = (AREA, "dollars_per_sqft", "age"),
    scaler: str = STANDARD,
    seed: int = SEED,
    label: str = "clusters",
) -> DataFrame:
    """Segment the clean homes (by default on size, price per sq ft and age) and publish the model and centroids."""
    homes = read_clean_homes(spark, source, *HOME_KEY, *features)
    scaler_model = fit_scaler(scaler, homes, features, SCALED_SUFFIX)
    scaled = scaler_model.transform(homes).drop(*features)
    fit = fit_kmeans(scaled, scaler_model.outputs, k, seed, label)
    _publish_model(spark, fit, scaler_model, output)
    return fit.centres.transform(
        scaled, distance="squared_distance"
    ).withColumnsRenamed(_SHORT_NAMES)


def kmeans_from_train(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    k: int = CLUSTER_COUNT,
    features: Sequence[str] = LOCATION_AND_AGE,
    scaler: str = MIN_MAX,
    seed: int = SEED,
    label: str = CLUSTER,
) -> DataFrame:
    """Fit k-means on the training properties, publish the model, and label all three splits."""
    points = select_cluster_features(
        with_id_split(read_properties(spark, source), "id"), features, "id", SPLIT
    )
    scaler_model = fit_scaler(
        scaler, filter_split(points, TRAIN), features, SCALED_SUFFIX
    )
    scaled = scaler_model.transform(points).drop(*features)
    fit = fit_kmeans(filter_split(scaled, TRAIN), scaler_model.outputs, k, seed, label)
    _publish_model(spark, fit, scaler_model, output)
    return fit.centres.transform(scaled, distance="squared_distance")


def kmeans_centroids(
    spark: SparkSession,
    source: Source,
    k: int = CLUSTER_COUNT,
    features: Sequence[str] = LOCATION_AND_AGE,
    scaler: str = MIN_MAX,
    seed: int = SEED,
) -> DataFrame:
    """Fit k-means on all properties and return each cluster's centroid and size."""
    points = select_cluster_features(read_properties(spark, source), features)
    scaler_model = fit_scaler(scaler, points, features, SCALED_SUFFIX)
    fit = fit_kmeans(scaler_model.transform(points), scaler_model.outputs, k, seed)
    return describe_centres(spark, fit, scaler_model).withColumn(
        "total_rows", F.lit(fit.rows).cast("bigint")
    )


def kmeans_by_location(
    spark: SparkSession,
    source: Source,
    k: int = CLUSTER_COUNT,
    features: Sequence[str] = LOCATION_AND_AGE,
    scaler: str = MIN_MAX,
    seed: int = SEED,
) -> DataFrame:
    """Scale and cluster Los Angeles county and the remaining area separately."""
    points = select_cluster_features(
        read_properties(spark, source), features, "id", "side"
    ).dropna()

    def cluster_group(county_group: str) -> DataFrame:
        group_points = points.filter(F.col("side") == county_group)
        scaler_model = fit_scaler(scaler, group_points, features, SCALED_SUFFIX)
        scaled = scaler_model.transform(group_points).drop(*features)
        return fit_kmeans(scaled, scaler_model.outputs, k, seed).centres.transform(
            scaled, "squared_distance"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(cluster_group, g) for g in COUNTY_GROUPS)),
    )


def inertia_sweep(
    spark: SparkSession,
    source: Source,
    max_k: int = 9,
    features: Sequence[str] = LOCATION_AND_AGE,
    scaler: str = MIN_MAX,
    seed: int = SEED,
) -> DataFrame:
    """Compute the properties' k-means inertia for k from 1 to ``max_k``, for the elbow method."""
    points = select_cluster_features(read_properties(spark, source), features)
    scaler_model = fit_scaler(scaler, points, features, SCALED_SUFFIX)
    fits = fit_kmeans_sweep(
        scaler_model.transform(points), scaler_model.outputs, range(1, max_k + 1), seed
    )
    return create_local_df(
        spark,
        [(k, fit.rows, fit.inertia, fits[1].inertia) for k, fit in fits.items()],
        "k int, row_count bigint, inertia double, total_inertia double",
    )


def nearest_centroid(
    spark: SparkSession, source: Source, saved: str | None = None
) -> DataFrame:
    """Label every property with its nearest centroid and the squared distance to it."""
    properties = read_properties(spark, source)
    model = resolve_cluster_model(properties, saved)
    scaled = model.scaler.transform(
        select_cluster_features(properties, model.features, "id")
    )
    return model.centres.transform(scaled, "squared_distance").select(
        "id", "cluster", "squared_distance"
    )


def kmeans_refit_centres(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    iterations: int = REFIT_ITERATIONS,
    saved: str | None = None,
) -> DataFrame:
    """Refit the centroids on the current properties, preserving the cluster IDs and scaler.

    Each iteration publishes its model and the history so far as a checkpoint. An interrupted run
    resumes from the latest checkpoint, unless the data or settings have changed.
    """
    properties = read_properties(spark, source)
    model, history = _refit(
        properties, resolve_cluster_model(properties, saved), output, iterations
    )
    return create_local_df(
        spark,
        [
            (iteration, cluster_id, row_count, inertia, *mean)
            for iteration, cluster_stats in enumerate(history, start=1)
            for cluster_id, (row_count, inertia, mean) in enumerate(cluster_stats)
        ],
        "round_number int, cluster int, row_count bigint, inertia double, "
        + ", ".join(f"{name} double" for name in model.centres.features),
    )


def _refit(
    properties: DataFrame, start: ClusterModel, output: str | None, iterations: int
) -> tuple[ClusterModel, list]:
    """Return the refitted model and the per-cluster statistics from each iteration."""
    spark = properties.sparkSession
    output = output or new_scratch_path(spark, "refit")
    scaled = start.scaler.transform(
        select_cluster_features(properties, start.features)
    ).select(*start.scaler.outputs)
    task = {
        "data": checksum(scaled),
        "start": asdict(start.centres),
        "iterations": iterations,
    }

    centres, history = _load_refit_checkpoint(spark, output, task) or (
        start.centres,
        [],
    )
    while centres.points and len(history) < iterations:
        (fit,) = gather_members(scaled, [centres])
        centres = fit.moved_centres()
        history = [*history, fit.members]
        with publish(spark, output, task=task, history=history) as version:
            Chain([start.scaler, centres]).save(version)
    return ClusterModel(start.scaler, centres), history


def _load_refit_checkpoint(
    spark: SparkSession, output: str, task: dict
) -> tuple[Centres, list] | None:
    version = find_current_version(spark, output)
    metadata = version.notes() if version else {}
    if metadata.get("task") != task or len(metadata["history"]) >= task["iterations"]:
        return None
    _log.info("Resuming after iteration %d", len(metadata["history"]))
    return Chain.load(version).steps[-1], metadata["history"]


def cluster_map(
    spark: SparkSession, source: Source, saved: str | None = None
) -> DataFrame:
    """Return each cluster's size, extent, spread and centroid.

    The axes are the model's first two features: latitude and longitude for location-and-age clusters.
    """
    properties = read_properties(spark, source)
    model = resolve_cluster_model(properties, saved)
    labelled = model.label(select_cluster_features(properties, model.features).dropna())
    return summarise_clusters(labelled, model.located(spark), model.features[1::-1])


def _errors_with_clusters(
    tables: dict[Table, DataFrame], model: ClusterModel
) -> DataFrame:
    labelled = model.label(
        select_cluster_features(tables[PROPERTIES], model.features, "id", "parcelid")
    )
    sales = tables[SALES].select("id", "parcelid", ERROR).dropna(subset=ERROR)
    return join_with_sales(labelled.select("id", "parcelid", "cluster"), sales).select(
        "cluster", ERROR
    )


def _run_cluster_error_tests(
    tables: dict[Table, DataFrame], model: ClusterModel, targets: Sequence[str]
) -> DataFrame:
    errors = with_derived_features(_errors_with_clusters(tables, model), targets)
    return welch_tests(
        errors, "cluster", range(max(len(model.centres.points), 1)), targets
    )


def error_cluster_tests(
    spark: SparkSession, source: Source, saved: str | None = None
) -> DataFrame:
    """Compare each cluster's mean signed and absolute error with all other sales using Welch's t-test."""
    tables = read_tables(spark, source, PROPERTIES, SALES)
    return _run_cluster_error_tests(
        tables, resolve_cluster_model(tables[PROPERTIES], saved), [ERROR, ABS_ERROR]
    )


def error_by_cluster(
    spark: SparkSession, source: Source, saved: str | None = None
) -> DataFrame:
    """Summarise the distribution of the estimate error in each cluster."""
    tables = read_tables(spark, source, PROPERTIES, SALES)
    errors = stage(
        _errors_with_clusters(tables, resolve_cluster_model(tables[PROPERTIES], saved)),
        "errors",
    )
    return summarise_groups(
        with_derived_features(errors, [ABS_ERROR]),
        ["cluster"],
        F.count("*").alias("n"),
        F.avg(ERROR).alias("mean_logerror"),
        F.expr(stable_dispersion("stddev_samp", ERROR)).alias("std_logerror"),
        median_logerror=(ERROR, 0.5),
        median_abs_logerror=(ABS_ERROR, 0.5),
    )


def review_learned_clusters(
    spark: SparkSession,
    source: Source,
    saved: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Summarise fitted clusters, test their estimate error, and report centroid drift after a refit.

    Returns one row per non-empty cluster: its centroid, size and extent, its :func:`error_cluster_tests`
    result, its centroid after :func:`kmeans_refit_centres`, and how many properties the refit reassigns.
    The model in ``saved`` is not modified; the refit is written to ``<output>/refit``. If ``saved`` is not
    given, :func:`kmeans_from_train` first publishes a model to ``<output>/learned``.
    """
    output = output or new_scratch_path(spark, "review")
    if not saved:
        kmeans_from_train(spark, source, saved := join_path(output, "learned"))
    tables = read_tables(spark, source, PROPERTIES, SALES)
    model = resolve_cluster_model(tables[PROPERTIES], saved)
    refit_model, history = _refit(
        tables[PROPERTIES], model, join_path(output, "refit"), REFIT_ITERATIONS
    )

    def broadcast_centres(cluster_model: ClusterModel, suffix: str) -> DataFrame:
        return F.broadcast(
            cluster_model.located(spark).toDF(
                "cluster", *(f"{f}_{suffix}" for f in model.features)
            )
        )

    points = select_cluster_features(tables[PROPERTIES], model.features).dropna()
    labelled = model.label(
        refit_model.label(points).withColumnRenamed("cluster", "refit_cluster")
    )
    extents = labelled.groupBy("cluster").agg(
        F.expr("count(1) AS row_count"),
        F.lit(
            sum(
                row_count
                for cluster_stats in history[:1]
                for row_count, *_ in cluster_stats
            )
        )
        .cast("bigint")
        .alias("total_rows"),
        *(
            F.expr(f"{agg}({axis}) AS {axis}_{agg}")
            for axis in model.features[:2]
            for agg in ("min", "max")
        ),
        F.expr("count_if(cluster != refit_cluster) AS moved_count"),
    )
    tests = _run_cluster_error_tests(tables, model, [ERROR]).select(
        "cluster", "n_in", "mean_in", "t_statistic", "p_value"
    )
    report = (
        broadcast_centres(model, "centre")
        .join(extents, "cluster")
        .join(F.broadcast(tests), "cluster", "left")
    )
    report = report.join(broadcast_centres(refit_model, "refit"), "cluster").fillna(
        {"n_in": 0}
    )
    return report.select(*report.drop("moved_count").columns, "moved_count")
