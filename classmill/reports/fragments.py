"""Represent a document as fragment rows, each with an output `file`, a `position` sort key and its `text`.

Layouts never concatenate fragments, so documents can be any size. `sinks.files.write_documents` writes them.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Positions sort lexicographically, with prefixes first. Each part is an integer, a Column or a column name.
Position = Sequence[int | str | Column]
FragmentSpec = tuple[Position, Column | str]


def build_row_fragments(
    df: DataFrame, file_path: Column, *specs: FragmentSpec
) -> DataFrame:
    """Build one fragment per input row for each `(position, text)` spec."""
    max_parts = max(len(position) for position, _ in specs)

    def build_fragment(position: Position, text: Column | str) -> Column:
        parts = [
            F.col(part) if isinstance(part, str) else F.lit(part)
            for part in [*position, *[None] * (max_parts - len(position))]
        ]
        sort_key = F.struct(
            *(part.alias(f"part_{index}") for index, part in enumerate(parts))
        )
        return F.struct(sort_key.alias("position"), F.lit(text).alias("text"))

    return df.select(
        file_path.alias("file"),
        F.inline(F.array(*(build_fragment(*spec) for spec in specs))),
    )


def build_file_fragments(
    df: DataFrame, file_path: Column, *specs: FragmentSpec, using: Sequence[str] = ()
) -> DataFrame:
    """Build fragments that appear once per file. Specs may use the `using` columns, which must be constant per file."""
    return build_row_fragments(
        df.select(file_path.alias("file"), *using).distinct(), F.col("file"), *specs
    )


def union_fragments(*dfs: DataFrame) -> DataFrame:
    """Union fragment DataFrames by column name, allowing missing columns."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
