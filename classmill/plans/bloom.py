"""A Bloom filter stored as a DataFrame, so that a scan can drop rows with no join match before the shuffle.

Each key sets a few bits of one 64-bit word, and the filter has one row per word in use. A membership test is a single
lookup in a broadcast join, which works in both streaming and batch queries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the broadcast size. The false positive rate is about 2% at 25 million keys and increases beyond that.
MAX_WORDS = 1 << 22
BITS_PER_KEY = 4


def _word(key: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(MAX_WORDS))


def _bits(key: Sequence[str]) -> Column:
    """Build the key's bitmask. Each shift uses only the low six bits of its offset, taken from the top of the hash."""
    offsets = (
        f"int(shiftrightunsigned(xxhash64({', '.join(key)}), {58 - 6 * n}))"
        for n in range(BITS_PER_KEY)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {offset})" for offset in offsets))


def build_bloom_filter(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a Bloom filter from the values in the `key` columns of `df`."""
    return df.groupBy(_word(key).alias("_word")).agg(
        F.bit_or(_bits(key)).alias("_bits")
    )


def apply_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep all rows whose key is in the filter, plus some false positives.

    The key columns must have the same types as those the filter was built from.
    """
    has_all_bits = F.bitwise_not("_bits").bitwiseAND(_bits(key)) == 0
    return df.join(
        F.broadcast(bloom_filter),
        (_word(key) == F.col("_word")) & has_all_bits,
        "left_semi",
    )
