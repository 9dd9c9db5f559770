"""Bloom-style filter that finds the rows of a large table that may match another table, without shuffling it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.sql import quoted

# Maximum bitmap size in 64-bit words (16 MB), regardless of the number of keys.
BITMAP_WORDS = 1 << 21


def split_by_key_bitmap(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may occur in ``other`` and rows whose key definitely does not.

    Each key of ``other`` sets one bit in a bitmap, whose non-zero words are broadcast. The false
    positive rate is under 1% with one million keys, and about 7% with ten million.
    """
    key_hash = f"xxhash64({', '.join(f'CAST({quoted(k)} AS {df.schema[k].dataType.simpleString()})' for k in keys)})"
    word_index = F.expr(f"pmod({key_hash} >> 6, {BITMAP_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, int({key_hash} & 63))")
    bitmap = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined_df = df.withColumn("_word", word_index).join(
        F.broadcast(bitmap), "_word", "left"
    )
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    columns = list(map(quoted, df.columns))
    return joined_df.filter(might_match).selectExpr(*columns), joined_df.filter(
        ~might_match
    ).selectExpr(*columns)
