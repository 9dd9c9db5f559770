"""Deterministic random numbers derived from a seed and a row's key.

``rand()`` depends on partitioning and row order. A hash of the key does not, so a task that is
retried after an executor failure generates exactly the same numbers.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.sql import double, quoted

# A Poisson(1) sample exceeds this value with probability below 1e-10.
_MAX_POISSON_COUNT = 12


def uniform_draw(key_columns: Sequence[str], seed: int) -> Column:
    """Return a uniform sample in [0, 1) with 53 random bits."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("bigint"), *key_columns), 11
    )
    return bits * 2.0**-53


def poisson_count(uniform_column: str) -> Column:
    """Convert a column of uniform samples to Poisson(1) samples using the inverse CDF."""
    probabilities = (
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT)
    )
    when_clauses = " ".join(
        f"WHEN {quoted(uniform_column)} < {double(threshold)} THEN {count}"
        for count, threshold in enumerate(accumulate(probabilities))
    )
    return F.expr(f"CASE {when_clauses} ELSE {_MAX_POISSON_COUNT} END")
