"""Fitted transformers that can be applied to new data, saved and loaded."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass, fields
from itertools import count
from typing import Any, ClassVar, Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from lotline.sources.storage import read_json, write_json
from lotline.sources.versions import Version, publish

_STATE_FILE = "model.json"


class Fitted(ABC):
    """Base class for the frozen dataclasses that hold fill values, scalers, centres and models.

    ``transform`` is lazy and never triggers an action, so it also works on streaming DataFrames.
    State is saved as human-readable JSON, with any MLlib model alongside it in its native format.
    """

    _kinds: ClassVar[dict[str, type["Fitted"]]] = {}

    def __init_subclass__(cls) -> None:
        Fitted._kinds[cls.__name__] = cls

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the fitted transformation. Raises ``SchemaError`` if ``df`` lacks a required column."""

    def save(self, version: Version) -> None:
        """Save this model to an in-progress version, alongside that version's tables."""
        state = _serialize(self, version, count())
        write_json(version.spark, version.path_of(_STATE_FILE), state)

    def publish(self, spark: SparkSession, output: str | None) -> None:
        """Publish a version of ``output`` that contains only this model."""
        with publish(spark, output) as version:
            self.save(version)

    @classmethod
    def load(cls, version: Version) -> Self:
        """Load the model saved in ``version``."""
        model = _deserialize(
            read_json(version.spark, version.path_of(_STATE_FILE)), version
        )
        if not isinstance(model, cls):
            raise TypeError(
                f"{version.path} holds a {type(model).__name__}, not a {cls.__name__}"
            )
        return model


@dataclass(frozen=True)
class Chain(Fitted):
    """A pipeline of fitted steps that are applied in order and saved together."""

    steps: list[Fitted]

    def transform(self, df: DataFrame) -> DataFrame:
        for step in self.steps:
            df = step.transform(df)
        return df

    def flattened(self) -> Iterator[Fitted]:
        """Yield the steps in order, recursively flattening nested chains."""
        for step in self.steps:
            yield from step.flattened() if isinstance(step, Chain) else [step]


def _serialize(value: Any, version: Version, model_ids: Iterator[int]) -> Any:
    if isinstance(value, Fitted):
        state = {field.name: getattr(value, field.name) for field in fields(value)}
        return {"@kind": type(value).__name__, **_serialize(state, version, model_ids)}
    if isinstance(value, PipelineModel):
        name = f"mllib-{next(model_ids)}"
        value.write().save(version.path_of(name))
        return {"@mllib": name}
    if isinstance(value, dict):
        return {
            key: _serialize(item, version, model_ids) for key, item in value.items()
        }
    if isinstance(value, list):
        return [_serialize(item, version, model_ids) for item in value]
    return value


def _deserialize(value: Any, version: Version) -> Any:
    if isinstance(value, list):
        return [_deserialize(item, version) for item in value]
    if not isinstance(value, dict):
        return value
    if "@mllib" in value:
        return PipelineModel.load(version.path_of(value["@mllib"]))
    state = {
        key: _deserialize(item, version)
        for key, item in value.items()
        if key != "@kind"
    }
    return Fitted._kinds[value["@kind"]](**state) if "@kind" in value else state
