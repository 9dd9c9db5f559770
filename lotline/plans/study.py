"""End-to-end pipeline for the estimate error study, and a monthly backtest of the error model."""

from dataclasses import replace
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.frames import create_local_df
from lotline.functions.scalars import iso_date
from lotline.operators.centres import Centres
from lotline.operators.fitted import Chain
from lotline.operators.imputation import Fills
from lotline.operators.least_squares import (
    PREDICTION_COL,
    fit_least_squares,
    compute_moments,
)
from lotline.operators.quantiles import exact_medians
from lotline.operators.scoring import score_against_baseline, with_median_baseline
from lotline.operators.splits import SPLIT, TRAIN, VALIDATE, filter_split
from lotline.plans.cleaning import clean_sources, read_clean_homes
from lotline.plans.homes import ERROR, HOME_KEY, MODEL_MEASURES, SEED
from lotline.plans.linear_models import ERROR_FEATURES
from lotline.plans.model_data import CLUSTER, HOME_RECIPE, write_model_data
from lotline.sources.storage import join_path, new_scratch_path, scratch_scope
from lotline.sources.tables import ALL_TABLES, Source, source_fingerprint
from lotline.sources.versions import Version, publish_once

_MEDIAN_BATCH_SIZE = 24


def run_error_study(
    spark: SparkSession, source: Source, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Train, save and evaluate the error model from the source tables, and rank its features.

    Three stages publish under ``output``: ``prepared`` holds the three splits, ``model`` the imputation values,
    scaler, centroids and weights, and ``report`` the ``predictions``, ``scores`` and ``drivers``. Stages
    already completed for the same input files and seed are skipped, so an interrupted run resumes.
    """
    output = output or new_scratch_path(spark, "study")

    @scratch_scope()
    def prepare_data(version: Version) -> None:
        write_model_data(
            clean_sources(spark, source), version, replace(HOME_RECIPE, seed=seed)
        )

    cache_key = {"source": source_fingerprint(spark, source, *ALL_TABLES), "seed": seed}
    prepared = publish_once(
        spark, join_path(output, "prepared"), cache_key, prepare_data
    )
    model = publish_once(
        spark, join_path(output, "model"), prepared.name, partial(_fit_model, prepared)
    )
    report = publish_once(
        spark,
        join_path(output, "report"),
        model.name,
        partial(_write_report, prepared, model),
    )
    return report.read("predictions")


def _fit_model(prepared: Version, version: Version) -> None:
    preprocessor = Chain.load(prepared)
    indicator_columns = [
        name for names in preprocessor.steps[-1].levels.values() for name in names
    ]
    zero_imputer = Fills(dict.fromkeys(MODEL_MEASURES, 0.0))
    train_df = zero_imputer.transform(filter_split(prepared.read("homes"), TRAIN))
    Chain(
        [
            preprocessor,
            zero_imputer,
            fit_least_squares(train_df, [*MODEL_MEASURES, *indicator_columns], ERROR),
        ]
    ).save(version)


def _write_report(prepared: Version, model: Version, version: Version) -> None:
    preprocessor, zero_imputer, linear_model = Chain.load(model).steps
    cluster_model = next(
        step for step in preprocessor.steps if isinstance(step, Centres)
    )
    homes = with_median_baseline(prepared.read("homes"), ERROR, held_out_from=VALIDATE)
    scored = Chain([cluster_model, zero_imputer, linear_model]).transform(homes)
    predictions = version.write(
        "predictions",
        scored.selectExpr(
            *HOME_KEY,
            SPLIT,
            CLUSTER,
            ERROR,
            "baseline",
            f"{PREDICTION_COL} AS predicted_logerror",
        ),
    )
    version.write(
        "scores",
        score_against_baseline(predictions, [SPLIT], ERROR, "predicted_logerror"),
    )
    sorted_weights = sorted(
        linear_model.weights.items(), key=lambda term: -abs(term[1] or 0)
    )
    ranking = [(rank, *term) for rank, term in enumerate(sorted_weights, start=1)]
    version.write(
        "drivers",
        create_local_df(
            version.spark, ranking, "driver_rank int, feature string, weight double"
        ),
    )


def backtest_error_model(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate a linear model and a median baseline on each month, fitting both on all earlier months.

    Sales without a valid date are excluded. A month has no model scores if the fit on earlier sales has
    no unique solution. Monthly co-moments are computed once and combined for each fit.
    """
    homes = read_clean_homes(spark, source, "transactiondate", *ERROR_FEATURES, ERROR)
    homes = homes.filter(iso_date("transactiondate").isNotNull())
    homes = homes.withColumn("sale_month", F.substring("transactiondate", 1, 7))
    moments = compute_moments(homes, ERROR_FEATURES, ERROR, by="sale_month")
    monthly_fits = []
    for months in batched(sorted(moments.groups), _MEDIAN_BATCH_SIZE):
        earlier_errors = homes.select(
            *(F.when(F.col("sale_month") < m, F.col(ERROR)).alias(m) for m in months)
        )
        for month, median in exact_medians(earlier_errors, months).items():
            fit = replace(
                moments,
                groups={m: stats for m, stats in moments.groups.items() if m < month},
            ).overall()
            monthly_fits.append(
                (
                    month,
                    fit.rows,
                    median,
                    fit.intercept if fit.unique else None,
                    [*fit.weights.values()],
                )
            )

    schema = "sale_month string, train_rows bigint, baseline double, intercept double, weights array<double>"
    weighted_sum_sql = " + ".join(
        f"weights[{index}] * {feature}" for index, feature in enumerate(ERROR_FEATURES)
    )
    scored = homes.join(
        F.broadcast(create_local_df(spark, monthly_fits, schema)), "sale_month"
    )
    scored = scored.withColumn(
        PREDICTION_COL, F.expr(f"intercept + {weighted_sum_sql}")
    )
    scores = score_against_baseline(scored, ["sale_month", "train_rows"], ERROR)
    return scores.select(
        "sale_month",
        "n",
        "train_rows",
        "baseline_rmse",
        "model_rmse",
        "baseline_mae",
        "model_mae",
    )
