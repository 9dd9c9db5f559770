"""Best-fit packing of token pieces into sequences, planned from a histogram of piece lengths.

The plan groups all sequences with the same length composition (Krell et al., 2021), so its size
depends on the sequence length rather than the corpus size. Pieces are then ranked within each
length and assigned to the planned slot for their rank.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.frames import create_local_df, require_columns
from lotline.sources.storage import stage

_SHARDS_PER_TASK = 16


class SlotAllocation(NamedTuple):
    """Slots for ``count`` pieces of one length, ``per_sequence`` in each of a run of consecutive sequences."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Allocate slots for ``histogram[length]`` pieces of each length using best-fit decreasing.

    Each length adds at most two groups of sequences and uses each group at most twice, so the plan
    has fewer than ``2 * capacity * (capacity + 1)`` entries, and typically about two per length.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    # Each group is (free tokens, first sequence, number of sequences), sorted from fullest to empty.
    groups = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, num_pieces in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_placed < num_pieces:
            free_tokens, first_sequence, num_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_tokens // length, num_pieces - num_placed)
            num_used = min(num_sequences, (num_pieces - num_placed) // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    num_placed,
                    num_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_tokens,
                )
            )
            num_placed += num_used * per_sequence
            insort(
                groups, (free_tokens - per_sequence * length, first_sequence, num_used)
            )
            if num_used < num_sequences:
                insort(
                    groups,
                    (free_tokens, first_sequence + num_used, num_sequences - num_used),
                )
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Pieces of equal length are ranked by
    a hash of the first two, so the layout is deterministic. Duplicate rows each get a slot. Raises
    ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    require_columns(pieces, ["doc_id", "piece", "length"])
    spark = pieces.sparkSession
    staged_pieces = stage(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = dict(
        staged_pieces.groupBy("length").count().limit(capacity + 1).collect()
    )
    slots = create_local_df(
        spark,
        plan_slots(histogram, capacity),
        ", ".join(f"{name} long" for name in SlotAllocation._fields),
    )
    return (
        _rank_within_length(staged_pieces, histogram)
        .join(F.broadcast(slots), "length")
        .withColumn("slot", F.col("rank") - F.col("first_rank"))
        .filter("slot >= 0 AND slot < count")
        .selectExpr(
            "row.*",
            "first_sequence + slot DIV per_sequence AS sequence_id",
            "first_offset + slot % per_sequence * length AS offset",
        )
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each piece as a ``row`` struct, with its ``length`` and zero-based ``rank`` in hash order.

    Each length is sharded by hash range in proportion to its piece count. Shards are ranked
    independently, then offset by the total size of the preceding shards. There are at most 16
    shards per task, plus one per length.
    """
    spark = pieces.sparkSession
    total_pieces = sum(histogram.values())
    target_shards = _SHARDS_PER_TASK * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    shard_counts = [
        (length, math.ceil(target_shards * count / total_pieces))
        for length, count in histogram.items()
    ]
    piece_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "piece"), 32).alias("draw")
    sharded = (
        pieces.select(
            F.struct("*").alias("row"), F.col("length").cast("long"), piece_hash
        )
        .join(
            F.broadcast(
                create_local_df(spark, shard_counts, "length long, shards long")
            ),
            "length",
        )
        .withColumn("shard", F.expr("shiftright(draw * shards, 32)"))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    )
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .withColumn("before", cumulative_count - F.col("count"))
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "draw", "row.doc_id", "row.piece"
    )
    numbered = sharded.withColumn("number", F.row_number().over(shard_window)).join(
        F.broadcast(shard_offsets), ["length", "shard"]
    )
    return numbered.selectExpr("row", "length", "before + number - 1 AS rank")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with ``doc_ids``, ``lengths`` and concatenated ``ids``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )
