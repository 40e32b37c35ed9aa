"""Longest common subsequence (LCS) length, using the bit-parallel algorithm of Hyyrö (2004)."""

from collections.abc import Hashable, Sequence

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

# The first sequence is processed in blocks of this size, which bounds the bitmask width for any input length.
BLOCK_ITEMS = 1 << 14


def compute_lcs_length(
    first: Sequence[Hashable], second: Sequence[Hashable], block_size: int = BLOCK_ITEMS
) -> int:
    """Return the LCS length. Items unique to one sequence and common prefixes and suffixes add almost no cost."""
    common_items = set(first).intersection(second)
    first, second = (
        [item for item in items if item in common_items] for items in (first, second)
    )
    length = 0
    for _ in range(2):
        while first and second and first[-1] == second[-1]:
            del first[-1], second[-1]
            length += 1
        first.reverse()
        second.reverse()
    carries = bytearray(len(second))
    for start in range(0, len(first), block_size):
        block = first[start : start + block_size]
        match_masks = {}
        for position, item in enumerate(block):
            match_masks[item] = match_masks.get(item, 0) | 1 << position
        unmatched = full_mask = (1 << len(block)) - 1
        for index, item in enumerate(second):
            matches = unmatched & match_masks.get(item, 0)
            total = unmatched + matches + carries[index]
            carries[index], unmatched = (
                total >> len(block),
                (total | unmatched - matches) & full_mask,
            )
        length += len(block) - unmatched.bit_count()
    return length


@F.arrow_udf(LongType())
def common_lengths(firsts: pa.Array, seconds: pa.Array) -> pa.Array:
    """Return the row-wise LCS length of two array columns. Null arrays are treated as empty."""
    return pa.array(
        (
            compute_lcs_length(first.as_py() or [], second.as_py() or [])
            for first, second in zip(firsts, seconds)
        ),
        pa.int64(),
    )
