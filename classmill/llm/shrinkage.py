"""Shrink thresholds fitted on small samples toward more general ones, so adding one text never shifts them abruptly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRIOR_SAMPLE_SIZE = 20


def trust(n_texts: Column) -> Column:
    """Return an estimate's weight relative to its fallback, rising linearly from 0 for one text (no variance) to 1."""
    return F.least(
        F.greatest(n_texts - 1, F.lit(0)) / (PRIOR_SAMPLE_SIZE - 1), F.lit(1.0)
    )
