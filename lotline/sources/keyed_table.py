"""A merge-on-read table that supports upserting batches by key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.sources import storage, versions
from lotline.sources.key_filter import split_by_key_bitmap

# Sequence number column that tells ``resolve`` which of two rows was upserted later.
ARRIVAL = "_arrival"
_ROWS_TABLE = "rows"


@dataclass(frozen=True)
class KeyedTable:
    """A plain Parquet table whose upsert cost scales with the batch size rather than the table size.

    ``resolve`` deduplicates rows to one per value of ``keys``. Repeating a row, or resolving a subset
    of the rows first, must not change its result; this is what makes upserts idempotent.

    Each batch is stored as a delta alongside the base rows. Reads resolve only the keys that deltas touch,
    and pass the other base rows through without a shuffle. Once ``max_pending`` deltas accumulate, they
    are compacted together. The base is rewritten only when the deltas reach ``pending_share`` of its
    size. Every upsert publishes a version, so an interrupted upsert leaves the previous version intact.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    resolve: Callable[[DataFrame], DataFrame]
    max_pending: int = 32
    pending_share: float = 0.5

    def read(self) -> DataFrame:
        """Return the current snapshot, with one row per key."""
        return self._merged(
            *self._frames(versions.get_current_version(self.spark, self.folder).parts())
        )

    def upsert(self, batch: DataFrame, **metadata: Any) -> versions.Version:
        """Upsert a batch that has one row per key: insert new keys and resolve conflicts on existing ones."""
        current_version = versions.find_current_version(self.spark, self.folder)
        parts = current_version.parts() if current_version else []
        num_retained = self._parts_to_keep(parts)
        with versions.publish(
            self.spark, self.folder, builds_on=parts[:num_retained], **metadata
        ) as version:
            version.write(
                _ROWS_TABLE, self._merged(*self._frames(parts[num_retained:]), batch)
            )
        return version

    def _paths(self, parts: list[str]) -> list[str]:
        return [storage.join_path(self.folder, part, _ROWS_TABLE) for part in parts]

    def _frames(self, parts: list[str]) -> list[DataFrame]:
        return [self.spark.read.parquet(path) for path in self._paths(parts)]

    def _merged(self, base: DataFrame, *deltas: DataFrame) -> DataFrame:
        if not deltas:
            return base
        candidate_df, unchanged_df = split_by_key_bitmap(
            base, reduce(DataFrame.unionByName, deltas), self.keys
        )
        sequenced_dfs = (
            df.withColumn(ARRIVAL, F.lit(seq))
            for seq, df in enumerate([candidate_df, *deltas])
        )
        return unchanged_df.unionByName(
            self.resolve(reduce(DataFrame.unionByName, sequenced_dfs)).drop(ARRIVAL)
        )

    def _parts_to_keep(self, parts: list[str]) -> int:
        """Return how many of the oldest parts to retain. The rest are compacted into the new part."""
        if len(parts) < 2:
            return len(parts)
        base_size, *delta_sizes = (
            storage.get_size_bytes(self.spark, path) for path in self._paths(parts)
        )
        if sum(delta_sizes) >= self.pending_share * base_size:
            return 0
        return 1 if len(delta_sizes) >= self.max_pending else len(parts)
