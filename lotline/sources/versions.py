"""Versioned output directories with atomic commits.

A job writes its tables and models into a new numbered version, and writes a commit marker as its
last step. Readers use the latest committed version::

    output/
      v00000001-5f0c2a91d3be/   superseded
      v00000002-a7e41b0c6d58/   current: its _COMPLETE.json exists
      v00000003-09bd77c2e1f4/   uncommitted, left by a killed job; ignored

A rerun therefore replaces all tables atomically, an interrupted job leaves the previous output
readable, and existing data is never deleted. Each directory supports only one writer at a time.
"""

import logging
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lotline.functions.sql import quoted
from lotline.sources import storage
from lotline.sources.storage import join_path

_log = logging.getLogger(__name__)

_COMMIT_MARKER = "_COMPLETE.json"
_VERSION_PATTERN = re.compile(r"v([0-9]{8})-[0-9a-f]+")


@dataclass(frozen=True)
class Version:
    """One version of an output directory. ``own`` is set only if this run created the version."""

    spark: SparkSession
    path: str
    own: storage.OwnFolder | None = None

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    def path_of(self, name: str) -> str:
        return join_path(self.path, name)

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata recorded when this version was published."""
        return storage.read_json(self.spark, self.path_of(_COMMIT_MARKER))

    def parts(self) -> list[str]:
        """Return the names of the versions this one depends on (``builds_on``), followed by its own."""
        return [*self.notes().get("builds_on", []), self.name]

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path_of(table))

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table into this version, then read it back and return it."""
        return storage.write_table(df, self.path_of(table))

    def write_parts(
        self, table: str, df: DataFrame, partition_col: str, values: Sequence[str]
    ) -> DataFrame:
        """Write all ``table/<partition_col>=<value>`` partitions in one pass, then read the table back.

        Each partition can be read as a standalone table, and has the full schema even if it is empty.
        """
        table_path = self.path_of(table)
        df.write.partitionBy(partition_col).parquet(table_path)
        written = storage.list_names(self.spark, table_path)
        for name in (f"{partition_col}={value}" for value in values):
            if name not in written:
                df.drop(partition_col).limit(0).write.parquet(
                    join_path(table_path, name)
                )
        return (
            self.spark.read.schema(df.schema)
            .parquet(table_path)
            .selectExpr(*map(quoted, df.columns))
        )


def _list_version_names(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in storage.list_names(spark, folder)
        if _VERSION_PATTERN.fullmatch(name)
    ]


def iter_committed_versions(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Yield the committed versions in ``folder``, newest first."""
    for name in reversed(_list_version_names(spark, folder)):
        if storage.exists(spark, join_path(folder, name, _COMMIT_MARKER)):
            yield Version(spark, join_path(folder, name))


def find_current_version(spark: SparkSession, folder: str) -> Version | None:
    """Return the latest committed version, or ``None`` if there is none."""
    return next(iter_committed_versions(spark, folder), None)


def get_current_version(spark: SparkSession, folder: str) -> Version:
    """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
    version = find_current_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"no finished output in {folder}")
    return version


def list_superseded_paths(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of older versions that the current version does not depend on."""
    latest = get_current_version(spark, folder)
    referenced = latest.parts()
    older_names = (
        name for name in _list_version_names(spark, folder) if name < latest.name
    )
    return [join_path(folder, name) for name in older_names if name not in referenced]


@contextmanager
def publish(spark: SparkSession, folder: str | None, **notes: Any) -> Iterator[Version]:
    """Create a new version and commit it if the block exits without an error.

    If no ``folder`` is given, the version is created in the session's scratch directory.
    """
    folder = folder or storage.new_scratch_path(spark, "output")
    existing = _list_version_names(spark, folder)
    version_number = (
        int(_VERSION_PATTERN.fullmatch(existing[-1])[1]) + 1 if existing else 1
    )
    version_dir = storage.OwnFolder(spark, folder, f"v{version_number:08d}")
    try:
        yield Version(spark, version_dir.path, version_dir)
    except Exception:
        version_dir.remove()
        raise
    storage.write_json(spark, join_path(version_dir.path, _COMMIT_MARKER), notes)
    _log.info("Published %s", version_dir.path)


def publish_once(
    spark: SparkSession, folder: str, task_key: Any, write_fn: Callable[[Version], Any]
) -> Version:
    """Reuse the current version if it matches ``task_key`` (a JSON value), or publish one with ``write_fn``."""
    version = find_current_version(spark, folder)
    if version and version.notes().get("task") == task_key:
        _log.info("Reusing %s", version.path)
        return version
    with publish(spark, folder, task=task_key) as version:
        write_fn(version)
    return version


def publish_table(df: DataFrame, folder: str | None, table: str) -> DataFrame:
    """Publish a version containing a single table, then read the table back and return it."""
    with publish(df.sparkSession, folder) as version:
        return version.write(table, df)
