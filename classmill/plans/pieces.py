"""Split large values into one row per piece. Spark copies rows at nearly every step, which fails for 100 MB rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_INDEX_COLUMNS = ["piece_no", "n_pieces"]


def get_piece_index_columns(df: DataFrame) -> list[str]:
    """Return the piece index columns if the source already split the values. Callers must keep them with the values."""
    return PIECE_INDEX_COLUMNS if set(PIECE_INDEX_COLUMNS) <= set(df.columns) else []


def split_into_pieces(df: DataFrame, column: str, piece_bytes: int) -> DataFrame:
    """Explode `column` into consecutive `piece` rows, each with a zero-based `piece_no` and the total `n_pieces`.

    A null or empty value yields one piece. When applied directly to a scan, the full value is never copied into a
    row. Values that the source already split keep their existing pieces.
    """
    if get_piece_index_columns(df):
        return df.withColumnRenamed(column, "piece")
    n_pieces = F.greatest(F.ceil(F.octet_length(column) / piece_bytes), F.lit(1)).cast(
        "int"
    )
    piece = F.substring(column, F.col("piece_no") * piece_bytes + 1, piece_bytes)
    return (
        df.withColumn(column, F.col(column).cast("binary"))
        .withColumn("piece_no", F.explode(F.sequence(F.lit(0), n_pieces - 1)))
        .withColumns({"n_pieces": n_pieces, "piece": piece})
        .drop(column)
    )


def concat_pieces(index_col: str, piece_col: str) -> Column:
    """Return an aggregate expression that concatenates the bytes of a group's pieces in `index_col` order."""
    sorted_pieces = F.sort_array(
        F.collect_list(
            F.struct(index_col, F.col(piece_col).cast("string").alias("piece"))
        )
    )
    return F.array_join(sorted_pieces["piece"], "").cast("binary")
