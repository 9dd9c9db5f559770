"""Command-line interface: ``python -m lotline <job> --source ... --output ...``.

Each job's options are generated from its function signature, and its help text from its docstring.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from lotline.plans import (
    acquisition,
    cleaning,
    cleaning_rules,
    cluster_search,
    clusters,
    estimate_error,
    exploration,
    linear_models,
    model_data,
    model_selection,
    preparation,
    profiling,
    records,
    study,
    tax_value,
)
from lotline.session import start_session
from lotline.sources.database import Database
from lotline.sources.tables import PROPERTIES, SALES
from lotline.sources.versions import publish_table
from lotline.streaming import properties, sales
from lotline.streaming.arrivals import read_file_stream
from lotline.streaming.sinks import AVAILABLE_NOW

BATCH_JOBS = (
    acquisition.validate_sources,
    acquisition.acquire_homes,
    acquisition.merge_delivery,
    acquisition.csv_inferred_types,
    acquisition.convert_types,
    profiling.null_profile_by_column,
    profiling.null_profile_by_row,
    profiling.null_profile_by_county,
    profiling.numeric_summary,
    profiling.code_modes,
    profiling.category_levels,
    profiling.approx_quartiles,
    profiling.approx_level_counts,
    records.remove_duplicates,
    records.latest_prediction_per_parcel,
    records.drop_sparse_columns,
    records.drop_sparse_rows,
    records.remove_mild_outliers,
    records.outlier_fences,
    records.approx_outlier_filter,
    records.derive_home_features,
    cleaning.clean_homes,
    cleaning.cleaning_funnel,
    cleaning_rules.apply_saved_cleaning,
    preparation.split_three_way,
    preparation.split_stratified,
    preparation.approx_split,
    preparation.split_by_parcel,
    preparation.impute_codes_with_mode,
    preparation.impute_measures_with_median,
    preparation.median_baseline,
    preparation.scale_min_max,
    preparation.scale_standard,
    preparation.scale_from_train,
    preparation.inverse_scaling,
    preparation.one_hot_descriptions,
    preparation.features_and_target,
    preparation.partition_by_location,
    model_data.prepare_model_data,
    model_data.apply_saved_preparation,
    model_data.prepare_from_settings,
    clusters.kmeans_value_segments,
    clusters.kmeans_from_train,
    clusters.kmeans_centroids,
    clusters.kmeans_by_location,
    clusters.inertia_sweep,
    clusters.nearest_centroid,
    clusters.kmeans_refit_centres,
    clusters.cluster_map,
    clusters.error_by_cluster,
    clusters.error_cluster_tests,
    clusters.review_learned_clusters,
    cluster_search.choose_clustering,
    exploration.regression_lines,
    exploration.regression_bands,
    exploration.regression_bands_bootstrap,
    exploration.confirm_target_drivers,
    exploration.pair_correlations,
    exploration.column_histograms,
    exploration.pair_grids,
    exploration.county_pair_correlations,
    exploration.county_pair_grids,
    exploration.county_densities,
    tax_value.value_by_location_anova,
    tax_value.value_correlation_tests,
    tax_value.value_rank_correlations,
    tax_value.value_by_room_count,
    tax_value.value_by_city,
    tax_value.regression_lines_by_city,
    estimate_error.error_by_county_and_era,
    estimate_error.error_by_city,
    estimate_error.approx_median_error_by_zip,
    estimate_error.error_county_tests,
    estimate_error.rank_error_drivers,
    estimate_error.rank_categorical_drivers,
    linear_models.linear_error_model,
    linear_models.linear_error_significance,
    linear_models.linear_error_scores,
    linear_models.cluster_feature_gain,
    linear_models.error_models_by_location,
    linear_models.score_all_homes,
    model_selection.compare_error_models,
    model_selection.tax_value_model,
    model_selection.tax_value_contributions,
    study.run_error_study,
    study.backtest_error_model,
    sales.save_error_fence,
    properties.save_labeller,
)
# Maps each streaming job to its input table.
STREAM_JOBS = {
    sales.start_acquiring: SALES,
    sales.start_screening: SALES,
    sales.start_deduplicating: SALES,
    sales.start_tracking_latest: SALES,
    sales.start_monthly_errors: SALES,
    properties.start_labelling: PROPERTIES,
    properties.start_profiling: PROPERTIES,
}
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    Sequence[str]: {"nargs": "*"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="lotline", description="Run a job on the housing tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (*BATCH_JOBS, *STREAM_JOBS):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.set_defaults(job=job)
        # Skip the first parameter: main() supplies the SparkSession or streaming DataFrame.
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        if job in STREAM_JOBS:
            subparser.add_argument(
                "--landing", required=True, help="folder that files arrive in"
            )
            subparser.add_argument("--files-per-batch", type=int)
        else:
            subparser.add_argument(
                "--result", help="publish the returned rows here, not on screen"
            )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.name == "source":
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--source", help="folder of Parquet source tables")
        source_group.add_argument(
            "--database",
            dest="source",
            type=_read_database_settings,
            metavar="FILE",
            help="JSON file with the JDBC url and options, such as user and password",
        )
    elif parameter.name == "trigger":
        subparser.add_argument(
            "--every",
            dest="trigger",
            type=lambda interval: {"processingTime": interval},
            default=AVAILABLE_NOW,
            metavar="INTERVAL",
            help="keep running, with a batch every INTERVAL, such as '5 minutes'",
        )
    else:
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=parameter.default is parameter.empty,
            default=argparse.SUPPRESS,
            **_ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {}),
        )


def _read_database_settings(path: str) -> Database:
    # Reading from a file keeps the password out of the shell history and the process list.
    options = json.loads(Path(path).read_text(encoding="utf-8"))
    url = options.pop("url")
    connections = options.pop("connections", Database.connections)
    return Database(url, options, connections)


def _run_batch(
    spark: SparkSession, job: Callable, result: str | None, **options: Any
) -> None:
    result_df = job(spark, **options)
    if result_df is not None and result:
        publish_table(result_df, result, job.__name__)
    elif result_df is not None:
        result_df.show(50, truncate=40)


def _run_stream(
    spark: SparkSession,
    job: Callable,
    landing: str,
    files_per_batch: int | None,
    **options: Any,
) -> None:
    stream_df = read_file_stream(spark, landing, STREAM_JOBS[job], files_per_batch)
    job(stream_df, **options).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lotline").setLevel(logging.INFO)
    run_job = _run_stream if options["job"] in STREAM_JOBS else _run_batch
    run_job(start_session(f"lotline {options['job'].__name__}"), **options)
