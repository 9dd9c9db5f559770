"""Exactly-once micro-batch sinks whose per-batch cost does not grow with the number of batches.

Spark replays the last batch after a restart. Each batch is therefore published as one version that
records its batch id, and a batch that is already committed is skipped. The checkpoint is stored in
the output directory, so checkpoints and outputs from different runs cannot be mismatched.
"""

from collections import deque
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lotline.sources.storage import join_path
from lotline.sources.versions import (
    Version,
    get_current_version,
    find_current_version,
    publish,
)

Trigger = Mapping[str, Any]
# Process all available data and stop. Pass {"processingTime": "1 minute"} to keep a job running.
AVAILABLE_NOW: Trigger = {"availableNow": True}
METRICS_TABLE = "figures"
# Number of parts in one generation that are compacted into a single part of the next.
PARTS_PER_MERGE = 16
# Number of batches a reader can lag behind before the files it is reading may be deleted.
RETAINED_BATCHES = 10


def checkpointed_writer(
    stream: DataFrame, output: str, trigger: Trigger
) -> DataStreamWriter:
    """Return a stream writer that stores its checkpoint under ``output`` and resumes from it."""
    checkpoint_path = join_path(output, "_progress")
    return stream.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )


def start_idempotent_sink(
    stream: DataFrame,
    output: str,
    trigger: Trigger,
    write_batch: Callable[[DataFrame, int], Version],
    mode: str = "append",
) -> StreamingQuery:
    """Start the query. ``write_batch`` must publish and return a version of ``output`` with ``batch=<number>``."""
    retention = RetentionPolicy(RETAINED_BATCHES)

    def process_batch(batch_df: DataFrame, number: int) -> None:
        latest = find_current_version(batch_df.sparkSession, output)
        last_committed = latest.notes().get("batch", -1) if latest else -1
        if number > last_committed:
            retention.add(write_batch(batch_df, number))
        elif number == last_committed:
            # A replayed batch must still be evaluated, or Spark would not update its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{output} holds batch {last_committed}, but the saved progress is at {number}"
            )

    return (
        checkpointed_writer(stream, output, trigger)
        .outputMode(mode)
        .foreachBatch(process_batch)
        .start()
    )


def append_tables(output: str, number: int, **tables: DataFrame) -> Version:
    """Atomically append one batch's rows to all of the named tables.

    The version lists the earlier parts it depends on. Tiered compaction keeps both the part count and
    the write amplification logarithmic in the number of batches.
    """
    spark = next(iter(tables.values())).sparkSession
    latest = find_current_version(spark, output)
    parts, generations = (
        (latest.parts(), latest.notes()["generations"]) if latest else ([], [])
    )
    generation = 0
    while generations.count(generation) >= PARTS_PER_MERGE - 1:
        generations, generation = [
            gen for gen in generations if gen > generation
        ], generation + 1
    retained = parts[: len(generations)]
    to_compact = parts[len(generations) :]
    with publish(
        spark,
        output,
        batch=number,
        builds_on=retained,
        generations=[*generations, generation],
    ) as version:
        for name, df in tables.items():
            version.write(
                name,
                (
                    _read_parts(spark, output, to_compact, name).unionByName(df)
                    if to_compact
                    else df
                ),
            )
    return version


def read_appended(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Return all rows committed to a table by :func:`append_tables`."""
    return _read_parts(spark, output, get_current_version(spark, output).parts(), table)


def _read_parts(
    spark: SparkSession, output: str, parts: list[str], table: str
) -> DataFrame:
    return spark.read.parquet(*(join_path(output, part, table) for part in parts))


def replace_figures(figures: DataFrame, number: int, output: str) -> Version:
    """Publish a full snapshot of a small metrics table for the given batch."""
    with publish(figures.sparkSession, output, batch=number) as version:
        version.write(METRICS_TABLE, figures)
    return version


class RetentionPolicy:
    """Deletes versions written by this run once none of the last ``keep`` versions references them."""

    def __init__(self, keep: int):
        self._written: list[Version] = []
        self._needed: deque[list[str]] = deque(maxlen=keep)

    def add(self, version: Version) -> None:
        self._written.append(version)
        self._needed.append(version.parts())
        for expired in [
            v
            for v in self._written
            if not any(v.name in parts for parts in self._needed)
        ]:
            expired.own.remove()
            self._written.remove(expired)
