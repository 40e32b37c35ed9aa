"""Split a large CSV file into record-aligned chunks in parallel.

A line feed ends a record unless it is inside quotes, which depends on all preceding bytes. In a well-formed file,
quote parity is enough to tell. A stray quote, as in `5" disk`, would flip the parity for the rest of the file, so
each piece instead computes the parser's end state for each of the three possible start states. A prefix scan over
these transitions gives each piece's actual start state, and from that its first record boundary.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.text import concat
from classmill.plans.lineage import materialize
from classmill.plans.pieces import concat_pieces

# Prefixes that put the parser in each state: accepting an opening quote, inside quotes, and in unquoted text.
PARSER_STATES = ["", '"', "x"]
OPENING, QUOTED, PLAIN = range(len(PARSER_STATES))
# An escaped (doubled) quote is treated as a closing quote followed by an opening quote.
CLOSED_QUOTES = r'(?:"[^"]*+")*+'
WHOLE_FIELD = rf'{CLOSED_QUOTES}(?!")[^,\n]*+'
FIRST_RECORD = rf"\A(?:{WHOLE_FIELD},)*+{WHOLE_FIELD}\n"
# The character after the last field's closed quotes determines the end state.
LAST_FIELD = rf"(?s)\A(?:{WHOLE_FIELD}[,\n])*+{CLOSED_QUOTES}(.?)"
# The bytes of the optional UTF-8 byte order mark (BOM).
BYTE_ORDER_MARK = r"\A\xEF\xBB\xBF"


def align_to_records(
    pieces: DataFrame, file_id_col: str, skips_mark: bool = False
) -> DataFrame:
    """Regroup each file's (`piece_no`, `piece`) rows into (`chunk_no`, `content`) rows that end on record boundaries.

    Chunk 0 is the first record, and concatenating the chunks reproduces the file. `file_id_col` is an integer column,
    and all other columns must be constant within a file. A chunk is about one piece long, unless a record is longer.
    """
    file_cols = [
        name for name in pieces.columns if name not in ("piece_no", "n_pieces", "piece")
    ]
    # Decode one character per byte, regardless of the file's actual encoding.
    text = F.decode("piece", "ISO-8859-1")
    if skips_mark:
        text = F.when(
            F.col("piece_no") == 0, F.regexp_replace(text, BYTE_ORDER_MARK, ",,,")
        ).otherwise(text)
    summaries = F.array(
        *(
            _summarize_piece(concat(prefix, text), len(prefix))
            for prefix in PARSER_STATES
        )
    )
    key_cols = [file_id_col, "piece_no"]
    parallelism = pieces.sparkSession.sparkContext.defaultParallelism
    summarized = materialize(
        pieces.repartition(parallelism, *key_cols).withColumn("summaries", summaries)
    )

    def find_boundaries(table: pa.Table) -> pa.Table:
        table = table.sort_by("piece_no")
        chunk_numbers, offsets = (
            pa.array(values, pa.int32())
            for values in zip(*_iter_chunk_boundaries(table["summaries"].to_pylist()))
        )
        return (
            table.select(key_cols)
            .append_column("chunk_no", chunk_numbers)
            .append_column("cut", offsets)
        )

    schema = f"{file_id_col} bigint, piece_no int, chunk_no int, cut int"
    boundaries = materialize(
        summarized.select(*key_cols, "summaries")
        .groupBy(file_id_col)
        .applyInArrow(find_boundaries, schema)
    )
    offset = F.coalesce("cut", F.octet_length("piece"))
    n_bytes = F.octet_length("piece")
    head = F.struct("chunk_no", F.substring("piece", 1, offset).alias("piece"))
    tail = F.struct(
        (F.col("chunk_no") + 1).alias("chunk_no"),
        F.substring("piece", offset + 1, n_bytes).alias("piece"),
    )
    return (
        summarized.join(boundaries, key_cols)
        .select(*file_cols, "piece_no", F.inline(F.array(head, tail)))
        .filter(n_bytes > 0)
        .repartition(parallelism, file_id_col, "chunk_no")
        .groupBy(*file_cols, "chunk_no")
        .agg(concat_pieces("piece_no", "piece").alias("content"))
    )


def _summarize_piece(text: Column, prefix_length: int) -> Column:
    """Return the parser's end state and the byte offset of the piece's first record boundary, or null if it has none."""
    next_char = F.regexp_extract(text, LAST_FIELD, 1)
    first_record = F.regexp_extract(text, FIRST_RECORD, 0)
    end_state = (
        F.when(next_char == "", OPENING).when(next_char == '"', QUOTED).otherwise(PLAIN)
    )
    return F.struct(
        end_state.alias("state"),
        (F.nullifzero(F.length(first_record)) - prefix_length).alias("cut"),
    )


def _iter_chunk_boundaries(
    summaries: list[list[dict]],
) -> Iterator[tuple[int, int | None]]:
    """Yield each piece's starting chunk number and the byte offset where that chunk ends, or None if it continues."""
    state, chunk_no = OPENING, 0
    for transitions in summaries:
        state, offset = transitions[state]["state"], transitions[state]["cut"]
        yield chunk_no, offset
        chunk_no += offset is not None
