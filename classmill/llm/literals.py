"""Small tables embedded in the query plan as literals."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def string_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[str]]
) -> DataFrame:
    """Build a DataFrame of strings plus `row_no`. Unlike `createDataFrame`, reading it starts no Python worker."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), "array<array<string>>")
    numbered = spark.range(1, numPartitions=1).select(
        F.posexplode(parsed).alias("row_no", "values")
    )
    return numbered.select(
        "row_no",
        *(F.col("values")[index].alias(name) for index, name in enumerate(columns))
    )
