"""Streaming jobs for property records.

Each ``start_*`` function takes the stream from :func:`lotline.streaming.arrivals.read_file_stream`, and
has a matching ``read_*`` function that returns the stored result.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotline.frames import aggregate_per_column
from lotline.functions.aggregates import mean, stable_dispersion
from lotline.operators.fitted import Chain
from lotline.plans.clusters import resolve_cluster_model, select_cluster_features
from lotline.plans.homes import LOT, OUTLIER_MEASURES, read_properties
from lotline.sources.storage import join_path
from lotline.sources.tables import Source
from lotline.sources.versions import get_current_version
from lotline.streaming.sinks import (
    METRICS_TABLE,
    AVAILABLE_NOW,
    Trigger,
    start_idempotent_sink,
    replace_figures,
    checkpointed_writer,
)

PROFILED_MEASURES = (*OUTLIER_MEASURES, LOT, "yearbuilt", "latitude", "longitude")
_PROFILE_AGGREGATES = {
    "row_count": "count(1)",
    "number_missing_rows": "count(1) - count({0})",
    "min_value": "min({0})",
    "max_value": "max({0})",
    "mean_value": mean("{0}"),
    "std_value": stable_dispersion("stddev_pop", "{0}"),
}


def save_labeller(spark: SparkSession, source: Source, saved: str) -> None:
    """Publish the labelling model to ``saved``: a scaler fitted on the static properties, and the centroids."""
    Chain(list(resolve_cluster_model(read_properties(spark, source), None))).publish(
        spark, saved
    )


def start_labelling(
    properties: DataFrame, saved: str, output: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each incoming property with its scaled features and cluster, using any cluster model in ``saved``."""
    model = resolve_cluster_model(properties, saved)
    labelled = model.label(
        select_cluster_features(properties, model.features, "id")
    ).drop(*model.features)
    return checkpointed_writer(labelled, output, trigger).start(
        join_path(output, "labelled"), format="parquet"
    )


def read_labelled_properties(spark: SparkSession, output: str) -> DataFrame:
    """Return the properties labelled so far."""
    return spark.read.parquet(join_path(output, "labelled"))


def start_profiling(
    properties: DataFrame, output: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain running null counts and scaler statistics for each measure. The state is a single row."""
    profile = aggregate_per_column(properties, PROFILED_MEASURES, _PROFILE_AGGREGATES)
    return start_idempotent_sink(
        profile,
        output,
        trigger,
        partial(replace_figures, output=output),
        mode="complete",
    )


def read_profile(spark: SparkSession, output: str) -> DataFrame:
    """Return one row of statistics per measure, covering all records processed so far."""
    return get_current_version(spark, output).read(METRICS_TABLE)
