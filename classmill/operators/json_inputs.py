"""Parse a column of JSON documents of any size and structure in a single scan, without a shuffle.

Spark's native parser handles ordinary documents. Those it cannot handle, and those spanning multiple chunks, fall back
to `json_scan`, which makes the final decision on validity. They are streamed chunk by chunk and their results are
spread over the same rows, so no row or worker ever holds a whole large document. All other rows drop their raw bytes
before reaching the UDF.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from classmill.functions import json_scan, json_text
from classmill.functions.columns import alias_columns
from classmill.operators.quarantine import rejection
from classmill.plans.lineage import with_column_evaluated_once
from classmill.plans.pieces import split_into_pieces

PIECE_BYTES = 4 << 20


class JsonFormat(NamedTuple):
    """Specification for extracting the same columns from a document type with either parser."""

    source: str
    # Native parser: expressions over the `json` column produced by `json_text.parse_enveloped`.
    is_usable: Column
    columns: Mapping[str, Column]
    # Fallback parser: given a document scanned with `shape`, `problem` returns the rejection reason and detail, if any.
    # Otherwise `rows` returns the output rows, at most one per chunk.
    shape: json_scan.Shape
    problem: Callable[[json_scan.Value], tuple[str, str] | None]
    rows: Callable[[json_scan.Value, int], Iterable[dict]]


def parse_documents(
    inputs: DataFrame,
    column: str,
    json_format: JsonFormat,
    input_id: str,
    item: Column | None = None,
) -> DataFrame:
    """Replace `column` with the format's columns and a `rejection`. A large rejected document has one row per chunk.

    Input documents may be whole or already chunked.
    """
    passthrough_columns = [name for name in inputs.columns if name != column]
    chunk = F.col("piece")
    text = F.try_validate_utf8(F.when(F.col("n_pieces") == 1, chunk).cast("string"))
    parsed = with_column_evaluated_once(
        split_into_pieces(inputs, column, PIECE_BYTES),
        "json",
        json_text.parse_enveloped(text),
    )
    parse_result = F.when(
        json_text.is_whole("json") & json_format.is_usable,
        F.struct(
            F.struct(*alias_columns(json_format.columns)).alias("parsed"),
            F.lit(None).alias("raw"),
        ),
    ).otherwise(F.struct(F.lit(None).alias("parsed"), chunk.alias("raw")))
    routed = parsed.select(
        *passthrough_columns, "piece_no", "n_pieces", F.inline(F.array(parse_result))
    )
    scan_udf = _make_scan_udf(
        routed.schema["parsed"].dataType,
        json_format.shape,
        json_format.problem,
        json_format.rows,
    )
    n_to_scan = F.when(F.isnull("parsed"), F.col("n_pieces"))
    scanned = with_column_evaluated_once(
        routed, "scanned", scan_udf("raw", "piece_no", n_to_scan)
    )
    rejection_rule = (
        F.isnotnull("scanned.reason"),
        F.col("scanned.reason"),
        F.col("scanned.detail"),
    )
    return scanned.where(F.isnotnull("parsed") | F.isnotnull("scanned")).select(
        *passthrough_columns,
        *(
            F.coalesce(f"parsed.{name}", f"scanned.{name}").alias(name)
            for name in json_format.columns
        ),
        rejection(
            json_format.source,
            input_id,
            F.col("raw"),
            rejection_rule,
            item=item,
            part=F.col("scanned.part"),
        ),
    )


def _make_scan_udf(
    row_schema: StructType,
    shape: json_scan.Shape,
    validate: Callable,
    to_rows: Callable,
) -> Callable[..., Column]:
    """Build a UDF that takes a chunk, its index and its document's chunk count (null for rows that need no scan).

    The UDF emits a document's results only after reading its last chunk, so the chunks must be contiguous and in order.
    """
    schema = (
        row_schema.toNullable()
        .add("reason", "string")
        .add("detail", "string")
        .add("part", "integer")
    )
    result_type = to_arrow_type(schema)

    def scan_document(chunks: Iterator[bytes], n_chunks: int) -> Iterable[dict]:
        try:
            document = json_scan.scan(chunks, shape)
        except ValueError as error:
            failure = "unreadable", str(error)
            deque(chunks, maxlen=0)
        else:
            if not (failure := validate(document)):
                return to_rows(document, n_chunks)
        return (
            {"reason": failure[0], "detail": failure[1], "part": part}
            for part in range(n_chunks)
        )

    @F.arrow_udf(schema)
    def scan_pieces(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        stream = _iter_pieces(batches)
        for item in stream:
            if isinstance(item, int):
                yield pa.nulls(item, result_type)
            else:
                results = iter(scan_document(_document(item, stream), item.n_pieces))
                yield from (
                    pa.array([next(results, None)], result_type)
                    for _ in range(item.n_pieces)
                )

    return scan_pieces


class _DocumentPiece(NamedTuple):
    content: bytes
    number: int
    n_pieces: int


def _iter_pieces(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[_DocumentPiece | int]:
    """Yield the chunks to scan, interleaved with the run lengths of rows that need no scan."""
    for chunks, chunk_numbers, chunk_counts in batches:
        n_seen = 0
        for index in pc.indices_nonzero(chunk_counts).to_pylist():
            if index > n_seen:
                yield index - n_seen
            yield _DocumentPiece(
                chunks[index].as_py() or b"",
                chunk_numbers[index].as_py(),
                chunk_counts[index].as_py(),
            )
            n_seen = index + 1
        if len(chunks) > n_seen:
            yield len(chunks) - n_seen


def _document(
    first_chunk: _DocumentPiece, stream: Iterator[_DocumentPiece | int]
) -> Iterator[bytes]:
    for number in range(first_chunk.n_pieces):
        chunk = next(stream, None) if number else first_chunk
        if not isinstance(chunk, _DocumentPiece) or chunk.number != number:
            raise RuntimeError(
                "The pieces of a document were parted on their way to the scan"
            )
        yield chunk.content
