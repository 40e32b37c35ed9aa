"""Deterministic random numbers derived only from a seed and the row's doc_id, so that task retries are reproducible."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DRAW_RANGE = 1 << 32


def random_draws(seed: int, n_draws: int) -> list[Column]:
    """Return up to eight pseudorandom integer columns in `[0, DRAW_RANGE)`.

    Each is a group of eight hex digits from the SHA-256 of `<seed>:<doc_id>`. A null doc_id is treated as an empty string.
    """
    hex_digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    return [
        F.conv(F.substring(hex_digest, 8 * i + 1, 8), 16, 10).cast("long")
        for i in range(n_draws)
    ]
