"""Apply previously fitted cleaning rules to new homes and record rejection reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.frames import require_columns
from lotline.functions.sql import text
from lotline.operators.fitted import Chain
from lotline.operators.imputation import Fills
from lotline.operators.missing import FilledRows, required_count
from lotline.plans.acquisition import load_homes
from lotline.plans.cleaning import (
    FILL_DEFAULTS,
    MIN_ROW_COMPLETENESS,
    IS_IN_RANGE,
    IS_SINGLE_FAMILY,
    clean_sources,
)
from lotline.plans.homes import ABS_ERROR, HOME_KEY, with_derived_features
from lotline.sources.storage import scratch_scope
from lotline.sources.tables import Source
from lotline.sources.versions import Version, get_current_version, publish

KEPT, REJECTED = "kept", "rejected"
KEPT_HOME_FEATURES = ("county", "age", "taxrate", "dollars_per_sqft", ABS_ERROR)


def fit_cleaning_rules(spark: SparkSession, source: Source, where: str) -> Chain:
    """Build a chain of default fills, a completeness filter and outlier fences from homes matching ``where``."""
    with scratch_scope():
        result = clean_sources(spark, source, (), where)
    completeness = FilledRows(
        result.dense_columns,
        required_count(MIN_ROW_COMPLETENESS, len(result.dense_columns)),
    )
    return Chain([Fills(FILL_DEFAULTS), completeness, result.fences])


def apply_cleaning_rules(homes: DataFrame, saved: Version) -> DataFrame:
    """Add a ``verdict`` column using the saved rules: ``kept``, or the first stage that rejects the row.

    The rules are not refitted. Derived features are null for rejected homes.
    """
    imputer, completeness, fences = Chain.load(saved).steps
    required_columns = [
        "propertylandusetypeid",
        "yearbuilt",
        "fips",
        *completeness.columns,
        *(fence.column for fence in fences.steps),
    ]
    require_columns(homes, dict.fromkeys(required_columns), "the joined homes")
    stages = {
        "land_use": F.expr(IS_SINGLE_FAMILY),
        "ranges": F.expr(IS_IN_RANGE),
        "sparse_rows": completeness.condition,
        **{fence.column: F.expr(fence.condition) for fence in fences.steps},
    }
    verdict = F.coalesce(
        *(
            F.when(~condition.eqNullSafe(True), name)
            for name, condition in stages.items()
        ),
        F.lit(KEPT),
    )
    labelled = with_derived_features(
        imputer.transform(homes).withColumn("verdict", verdict), KEPT_HOME_FEATURES
    )
    return labelled.withColumns(
        {
            name: F.when(F.col("verdict") == KEPT, F.col(name))
            for name in KEPT_HOME_FEATURES
        }
    )


def apply_saved_cleaning(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    saved: str | None = None,
    learn_before: str = "2017-07-01",
) -> DataFrame:
    """Clean all homes using saved rules, and quarantine rejected rows with their rejection reason.

    The rules are loaded from ``saved``. If it is not given, they are fitted on the sales whose date
    string sorts before ``learn_before`` (flagged as ``learned_from``) and saved alongside the result.
    Publishes the partitions ``homes/outcome=kept`` and ``homes/outcome=rejected``.
    """
    is_training_row = "false" if saved else f"transactiondate < {text(learn_before)}"
    with publish(spark, output) as version:
        if not saved:
            fit_cleaning_rules(spark, source, is_training_row).save(version)
        labelled = apply_cleaning_rules(
            load_homes(spark, source),
            get_current_version(spark, saved) if saved else version,
        ).selectExpr(
            "*",
            f"({is_training_row}) IS TRUE AS learned_from",
            f"IF(verdict = '{KEPT}', '{KEPT}', '{REJECTED}') AS outcome",
        )
        stored = version.write_parts("homes", labelled, "outcome", (KEPT, REJECTED))
    return stored.select(*HOME_KEY, "learned_from", "verdict", *KEPT_HOME_FEATURES)
