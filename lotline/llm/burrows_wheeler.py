"""Compute Burrows-Wheeler transforms (BWTs) of text shards and merge them without re-sorting suffixes.

A shard is an array of integer symbols below 2**31, in which every string ends in a terminator that
is unique across all shards.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol and start position of each suffix of a shard, in sorted suffix order."""

    preceding: np.ndarray
    positions: np.ndarray


def transform(symbols: np.ndarray, offset: int = 0) -> BurrowsWheelerTransform:
    """Compute a shard's BWT, sorting suffixes by prefix doubling. Positions start at ``offset``."""
    sort_keys = symbols.astype(np.int64)
    prefix_length = 1
    while True:
        order = np.argsort(sort_keys)
        ranks = np.empty_like(order)
        ranks[order] = np.cumsum(
            np.diff(sort_keys[order], prepend=sort_keys[order[0]]) != 0
        )
        if ranks[order[-1]] == len(symbols) - 1:
            return BurrowsWheelerTransform(symbols[order - 1], order + offset)
        sort_keys = ranks * len(symbols) + np.roll(ranks, -prefix_length)
        prefix_length = 2 * prefix_length


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of all suffixes, sorted by their first ``depth`` symbols, and their LCP array.

    The interleave vector records the source shard of each row of the merged BWT. If it is correct for
    prefixes of length h, stably sorting the rows by their preceding symbol makes it correct for
    h + 1 (Holt and McMillan, 2014). Adjacent rows that first diverge in that iteration have an LCP of
    exactly h (Egidi and Manzini, 2017); rows that never diverge get an LCP of ``depth``.
    """
    preceding, positions = (
        np.concatenate(arrays).astype(np.int64) for arrays in zip(*shards, strict=True)
    )
    shard_ids = np.arange(len(shards), dtype=np.min_scalar_type(len(shards)))
    interleave = np.repeat(shard_ids, [len(shard.preceding) for shard in shards])
    row_indices = np.arange(len(interleave))
    lcp = np.full(len(row_indices), depth, np.int32)
    lcp[0] = 0

    def apply_interleave(values: np.ndarray) -> np.ndarray:
        merged = np.empty_like(values)
        merged[np.argsort(interleave, kind="stable")] = values
        return merged

    for prefix_length in range(depth):
        block_ids = np.cumsum(lcp < prefix_length)
        sorted_keys = np.sort(apply_interleave(preceding) << 32 | row_indices)
        source_rows = sorted_keys & 0xFFFFFFFF
        interleave = interleave[source_rows]
        prefix_keys = sorted_keys - source_rows + block_ids[source_rows]
        new_boundaries = 1 + np.flatnonzero(
            (prefix_keys[1:] != prefix_keys[:-1]) & (lcp[1:] == depth)
        )
        if not len(new_boundaries):
            break
        lcp[new_boundaries] = prefix_length
    return apply_interleave(positions), lcp
