"""Global ranking with a distributed least-significant-digit (LSD) radix sort.

The rows form one logical array, represented by a position column and split into blocks. Each pass is a stable counting
sort on one digit: it counts rows per (digit, block), computes prefix sums in that order, and positions each row at its
bucket's offset plus the number of earlier rows with the same digit in its block. A task never holds more than one
block's worth of rows for a digit, so skewed keys do not increase task size.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classmill.plans.lineage import materialize, materialize_with_metrics

# Limits the size of the only broadcast table, which has one row per digit value.
MAX_DIGIT_BITS = 16
BLOCK_ROWS = 1 << 22


def radix_ranks(
    df: DataFrame,
    keys: Sequence[Column],
    rank_col: str = "rank",
    digit_bits: int = MAX_DIGIT_BITS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add `rank_col`, a 1-based global row number in ascending order of `keys`, most significant key first.

    Keys must be non-null 64-bit integers; apply `bitwise_not` to sort one descending. The sort is stable, so ties keep
    their read order. Every pass rewrites all columns, so keep the input narrow. Block size is capped at `block_rows`
    and at one task's share of the rows.
    """
    if not 1 <= digit_bits <= MAX_DIGIT_BITS:
        raise ValueError(
            f"A digit must have 1 to {MAX_DIGIT_BITS} bits, not {digit_bits}"
        )
    keys = [key.cast("long") for key in keys]
    indexed_df, stats = materialize_with_metrics(
        df.withColumn("_position", F.monotonically_increasing_id()),
        n_rows=F.count("*"),
        least=F.array(*(F.zeroifnull(F.min(key)) for key in keys)),
        greatest=F.array(*(F.zeroifnull(F.max(key)) for key in keys)),
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_rows = min(block_rows, stats["n_rows"] // n_partitions + 1)
    first_digit, *remaining_digits = _digits(
        keys, stats["least"], stats["greatest"], digit_bits
    )
    indexed_df = _counting_sort(indexed_df, first_digit, block_rows)
    for digit in remaining_digits:
        indexed_df = _counting_sort(materialize(indexed_df), digit, block_rows)
    return indexed_df.withColumn(rank_col, F.col("_position") + 1).drop("_position")


def _digits(
    keys: Sequence[Column],
    key_mins: Sequence[int],
    key_maxes: Sequence[int],
    digit_bits: int,
) -> list[Column]:
    """Split the composite key into digits, least significant first. Each key uses only the bits its range needs."""
    bit_fields, n_bits = [], 0
    for key, low, high in reversed(list(zip(keys, key_mins, key_maxes))):
        width = (high - low).bit_length()
        unsigned = key - F.lit(low) if width < 64 else key.bitwiseXOR(-(1 << 63))
        bit_fields.append((unsigned, n_bits, n_bits + width))
        n_bits += width
    if not n_bits:
        return [F.lit(0)]
    n_passes = -(-n_bits // digit_bits)
    width = -(-n_bits // n_passes)

    def extract_digit(low_bit: int) -> Column:
        parts = (
            (
                F.shiftrightunsigned(value, low_bit - start)
                if start <= low_bit
                else F.shiftleft(value, start - low_bit)
            )
            for value, start, end in bit_fields
            if max(start, low_bit) < min(end, low_bit + width)
        )
        return reduce(lambda acc, part: acc.bitwiseOR(part), parts).bitwiseAND(
            (1 << width) - 1
        )

    return [extract_digit(low_bit) for low_bit in range(0, n_bits, width)]


def _counting_sort(df: DataFrame, digit: Column, block_rows: int) -> DataFrame:
    """Reassign 0-based positions so rows are ordered by `digit`, breaking ties by their current position."""
    bucket_cols = ["_digit", "_block"]
    bucketed_df = df.withColumns(
        {"_digit": digit, "_block": F.expr(f"_position DIV {block_rows}")}
    )
    digit_offset = F.sum("count").over(Window.orderBy("_digit")) - F.col("count")
    digit_offsets_df = (
        bucketed_df.groupBy("_digit")
        .count()
        .select("_digit", digit_offset.alias("start"))
    )
    block_offset = F.sum("count").over(
        Window.partitionBy("_digit").orderBy("_block")
    ) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy(*bucket_cols)
        .count()
        .join(F.broadcast(digit_offsets_df), "_digit")
        .select(*bucket_cols, (F.col("start") + block_offset).alias("_offset"))
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(*bucket_cols).orderBy("_position")) - 1
    )
    return (
        bucketed_df.join(offsets_df, bucket_cols)
        .withColumn("_position", F.col("_offset") + index_in_bucket)
        .drop(*bucket_cols, "_offset")
    )
