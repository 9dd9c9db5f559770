"""Assign rows to the nearest cluster centre."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import cycle, islice
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.frames import create_local_df, require_columns
from lotline.functions.aggregates import mean, stable_dispersion
from lotline.functions.sql import array, double, quoted
from lotline.operators.fitted import Chain, Fitted
from lotline.operators.scaling import Scaler

Point = list[float]
# Models are padded to a multiple of this many centres, so similar-sized models reuse the same generated code.
_SLOT_STEP = 5


@dataclass(frozen=True)
class Centres(Fitted):
    """Labels each row with the index of its nearest centre by Euclidean distance.

    Ties go to the lowest index, and a row with a null feature gets a null label. ``distance``
    is an optional output column for the squared distance to the centre.
    """

    features: list[str]
    points: list[Point]
    label: str = "cluster"
    distance: str | None = None

    def transform(self, df: DataFrame, distance: str | None = None) -> DataFrame:
        """Add the cluster label, and the squared distance if ``distance`` is set here or on the model."""
        require_columns(df, self.features)
        distance = distance or self.distance
        centre_exprs = [[double(value) for value in point] for point in self.points]
        output_columns = {
            self.label: F.col("_cluster"),
            **({distance: F.col("_distance")} if distance else {}),
        }
        return (
            _with_nearest_centre(df, self.features, centre_exprs)
            .withColumns(output_columns)
            .drop("_cluster", "_distance")
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster with its index and centre coordinates."""
        schema = ", ".join(
            [
                f"{quoted(self.label)} int",
                *(f"{quoted(f)} double" for f in self.features),
            ]
        )
        return create_local_df(
            spark,
            ([cluster_id, *point] for cluster_id, point in enumerate(self.points)),
            schema,
        )


class ClusterModel(NamedTuple):
    """A feature scaler paired with centres in the scaled space that output the ``cluster`` column."""

    scaler: Scaler
    centres: Centres

    @classmethod
    def within(cls, model: Fitted) -> Self:
        """Extract the scaler and centres from a fitted chain that scales and then clusters."""
        scaler = None
        for step in Chain([model]).flattened():
            if isinstance(step, Scaler):
                scaler = step
            elif (
                isinstance(step, Centres)
                and scaler
                and set(step.features) <= set(scaler.outputs)
            ):
                cluster_scaler = scaler.only(
                    [feature.removesuffix(scaler.suffix) for feature in step.features],
                    "_scaled",
                )
                return cls(cluster_scaler, Centres(cluster_scaler.outputs, step.points))
        raise ValueError("the model does not cluster scaled features")

    @property
    def features(self) -> list[str]:
        return list(self.scaler.terms())

    def label(self, df: DataFrame) -> DataFrame:
        """Add the scaled features and the ``cluster`` column."""
        return self.centres.transform(self.scaler.transform(df))

    def located(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``cluster`` with its centre in the original, unscaled units."""
        return self.scaler.invert(self.centres.to_frame(spark)).select(
            "cluster", *self.features
        )


class ClusterStats(NamedTuple):
    """Row count, sum of squared distances and mean of the rows assigned to one cluster."""

    rows: int
    inertia: float
    mean: Point


@dataclass(frozen=True)
class Clustering:
    """Cluster centres with their per-cluster statistics on a dataset."""

    centres: Centres
    members: list[ClusterStats]

    @property
    def rows(self) -> int:
        return sum(cluster.rows for cluster in self.members)

    @property
    def inertia(self) -> float:
        return float(sum(cluster.inertia for cluster in self.members))

    def moved_centres(self) -> Centres:
        """Return the centres updated to their cluster means. Empty clusters keep their centre."""
        return replace(self.centres, points=[cluster.mean for cluster in self.members])


def assign_clusters_per_model(df: DataFrame, models: Sequence[Centres]) -> DataFrame:
    """Return each row once per model, with ``_model``, ``_cluster`` and ``_distance`` columns.

    Rows with a null feature are dropped, and all models must use the same features. The centres
    enter the plan as data rather than as constants in the generated code, so Spark compiles that
    code once for all models and iterations.
    """
    features = models[0].features
    require_columns(df, features)
    num_slots = _SLOT_STEP * math.ceil(
        max(len(model.points) for model in models) / _SLOT_STEP
    )
    centre_columns = [
        [f"_centre_{slot}_{axis}" for axis in range(len(features))]
        for slot in range(num_slots)
    ]

    def build_model_struct(model_id: int, model: Centres) -> str:
        # Padding with duplicate centres is safe because ties go to the lowest index.
        # coalesce makes the values non-nullable, which shortens the generated code.
        padded_points = islice(cycle(model.points), num_slots)
        values = (
            f"coalesce({double(value)}, 0D)"
            for point in padded_points
            for value in point
        )
        return f"struct({', '.join([str(model_id), *values])})"

    model_structs = array(
        build_model_struct(model_id, model) for model_id, model in enumerate(models)
    )
    coordinate_columns = [name for point in centre_columns for name in point]
    non_null_df = df.filter(
        " AND ".join(f"{quoted(feature)} IS NOT NULL" for feature in features)
    )
    exploded_df = non_null_df.selectExpr(
        "*",
        f"inline({model_structs}) AS ({', '.join(['_model', *coordinate_columns])})",
    )
    return _with_nearest_centre(exploded_df, features, centre_columns).drop(
        *coordinate_columns
    )


def gather_members(df: DataFrame, models: Sequence[Centres]) -> list[Clustering]:
    """Compute per-cluster statistics for every model in one scan, skipping rows with a null feature."""
    means_sql = array(mean(quoted(feature)) for feature in models[0].features)
    stats_df = (
        assign_clusters_per_model(df, models)
        .groupBy("_model", "_cluster")
        .agg(F.expr("count(1)"), F.expr("sum(_distance)"), F.expr(means_sql))
    )
    stats_by_cluster = {
        (model_id, cluster_id): ClusterStats(*stats)
        for model_id, cluster_id, *stats in stats_df.collect()
    }
    return [
        Clustering(
            model,
            [
                stats_by_cluster.get((model_id, c), ClusterStats(0, 0.0, point))
                for c, point in enumerate(model.points)
            ],
        )
        for model_id, model in enumerate(models)
    ]


def summarise_clusters(
    labelled_df: DataFrame, centres_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each cluster's row count and per-feature min, max, mean, standard deviation and centre."""
    agg_templates = {
        "min": "min({0})",
        "max": "max({0})",
        "mean": "avg({0})",
        "std": stable_dispersion("stddev_pop", "{0}"),
    }
    stats_df = labelled_df.groupBy("cluster").agg(
        F.expr("count(1) AS row_count"),
        *(
            F.expr(f"{sql.format(feature)} AS {feature}_{name}")
            for feature in features
            for name, sql in agg_templates.items()
        ),
    )
    coordinates_df = centres_df.selectExpr(
        "cluster", *(f"{feature} AS {feature}_centre" for feature in features)
    )
    return stats_df.join(F.broadcast(coordinates_df), "cluster", "left").select(
        "cluster",
        "row_count",
        *(
            f"{feature}_{name}"
            for feature in features
            for name in (*agg_templates, "centre")
        ),
    )


def _with_nearest_centre(
    df: DataFrame, features: list[str], centre_exprs: list[list[str]]
) -> DataFrame:
    if not centre_exprs:
        return df.selectExpr(
            "*", "CAST(NULL AS INT) AS _cluster", f"{double(None)} AS _distance"
        )
    distance_exprs = {
        f"_distance_{cluster_id}": " + ".join(
            f"({quoted(feature)} - {value}) * ({quoted(feature)} - {value})"
            for feature, value in zip(features, point, strict=True)
        )
        for cluster_id, point in enumerate(centre_exprs)
    }
    when_clauses = " ".join(
        f"WHEN {name} THEN {cluster_id}"
        for cluster_id, name in enumerate(distance_exprs)
    )
    return (
        df.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in distance_exprs.items())
        )
        .selectExpr("*", f"least(NULL, {', '.join(distance_exprs)}) AS _distance")
        .selectExpr("*", f"CASE _distance {when_clauses} END AS _cluster")
        .drop(*distance_exprs)
    )
