"""Best-two-fit bin packing of documents into sequences (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then swapped for two unpacked
pieces if they leave less unused space. Pieces of equal length are interchangeable, so the algorithm takes only a
histogram of lengths and produces a list of patterns with repeat counts. The size of both is bounded by the capacity,
regardless of corpus size. Each piece is then assigned a position from its rank among pieces of the same length. The
result is a single global packing that does not depend on partitioning.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    text_slices,
)
from classmill.llm.tasks import sanitize_text
from classmill.llm.tokenizing import load_tokenizer
from classmill.plans.lineage import materialize
from classmill.plans.ranking import with_running_sums

SLOT_COLUMNS = [
    "length",
    "first_rank",
    "last_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, and split the result into pieces of `capacity` tokens.

    Only a document's first piece may be shorter. Returns doc_id, piece (0-based), start (token offset in the document),
    length and ids (binary, little-endian uint32); other columns are ignored. A null or empty text produces one piece
    containing only `end_id`. Every row is a separate document, even if it is a duplicate or its doc_id is null.
    """
    get_encoder = load_tokenizer(docs.sparkSession, tokenizer_path, specials_as_text)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[rows] for batch in batches for rows in text_slices(batch["text"])
        ):
            ids, offsets = get_encoder().encode(batch["text"], end_id=end_id)
            piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
            row = offsets_to_row_indices(piece_offsets)
            index = np.arange(piece_offsets[-1])
            boundaries = np.append(
                0, offsets[row + 1] - (piece_offsets[row + 1] - 1 - index) * capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": (index - piece_offsets[row]).astype(np.int32),
                    "start": boundaries[:-1] - offsets[row],
                    "length": np.diff(boundaries),
                    "ids": to_binary_array(ids, boundaries),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text("text").alias("text"),
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` (consecutive from 0) and an `offset`, replacing those columns if present.

    `pieces` must have doc_id, piece and a length from 1 to `capacity`; any other length raises ValueError. Pieces of
    equal length are ordered by doc_id and piece. Duplicate rows are packed separately, and empty input produces empty
    output. All columns are shuffled twice, so drop the token ids first, or use `packed_sequences`.
    """
    unassigned = pieces.drop("sequence_id", "offset")
    materialized = materialize(
        unassigned.select("length", "doc_id", "piece", F.struct("*").alias("row"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    slots = pieces.sparkSession.createDataFrame(_slots(best_two_fit(counts, capacity)))
    ranked = with_running_sums(
        materialized, ["length"], ["doc_id", "piece"], rank=F.lit(1)
    )
    return (
        ranked.join(F.broadcast(slots), "length")
        .filter(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS `offset`",
        )
    )


def packed_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack the output of `tokenize_and_split` into training rows: sequence_id, ids and the source pieces."""
    materialized = materialize(
        pieces.withColumn("piece_key", F.monotonically_increasing_id())
    )
    assignments = pack_pieces(
        materialized.select("piece_key", "doc_id", "piece", "start", "length"), capacity
    )
    piece_metadata = F.struct("offset", "length", "doc_id", "piece", "start").alias(
        "piece"
    )
    return (
        assignments.join(materialized.select("piece_key", "ids"), "piece_key")
        .groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(piece_metadata, "ids"))).alias("parts")
        )
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.piece").alias("pieces"),
        )
    )


def best_two_fit(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield (pattern, repeat count) pairs for a length histogram. A pattern lists the piece lengths in one sequence.

    A pattern repeats until too few pieces of one of its lengths remain, so there are at most a few patterns per length.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    while remaining.any():
        greedy_pattern = _fill_greedily(remaining, capacity)
        pair = _find_tighter_pair(
            remaining, greedy_pattern[-1], capacity - sum(greedy_pattern[:-1])
        )
        pattern = greedy_pattern[:-1] + pair if pair else greedy_pattern
        np.subtract.at(remaining, pair, 1)
        pattern_counts = Counter(pattern)
        extra_repeats = min(
            int(remaining[length]) // n for length, n in pattern_counts.items()
        )
        remaining[greedy_pattern[-1]] += bool(pair)
        np.subtract.at(remaining, pattern, extra_repeats)
        yield pattern, 1 + extra_repeats


def _fill_greedily(remaining: np.ndarray, free_space: int) -> list[int]:
    """Repeatedly select the longest length that fits, decrementing `remaining` in place."""
    pattern = []
    while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
        length = int(candidates[-1])
        n = min(int(remaining[length]), free_space // length)
        pattern += [length] * n
        remaining[length] -= n
        free_space -= length * n
    return pattern


def _find_tighter_pair(
    remaining: np.ndarray, replaced_length: int, free_space: int
) -> list[int]:
    """Return the two lengths that best fill `free_space`, or [] if their sum does not exceed `replaced_length`.

    Ties go to the most balanced pair, which saves short pieces for later gaps.
    """
    shorter = np.flatnonzero(remaining[: free_space // 2 + 1])
    longest_up_to = np.maximum.accumulate(
        np.where(remaining > 0, np.arange(len(remaining)), 0)
    )
    longer = longest_up_to[free_space - shorter]
    totals = np.where(
        (longer > shorter) | (remaining[shorter] > 1), shorter + longer, 0
    )
    if totals.max(initial=0) <= replaced_length:
        return []
    best = np.flatnonzero(totals == totals.max())[-1]
    return [int(longer[best]), int(shorter[best])]


def _slots(patterns: Iterator[tuple[list[int], int]]) -> pa.Table:
    """Build a lookup table with one row per run of equal lengths in a pattern and the piece ranks assigned to it."""
    rows, n_placed, n_sequences = [], Counter(), 0
    for pattern, repeats in patterns:
        offset = 0
        for length, run in groupby(pattern):
            n = len(list(run))
            rows.append(
                (
                    length,
                    n_placed[length] + 1,
                    n_placed[length] + n * repeats,
                    n,
                    n_sequences,
                    offset,
                )
            )
            n_placed[length] += n * repeats
            offset += n * length
        n_sequences += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(SLOT_COLUMNS)).T),
        names=SLOT_COLUMNS,
    )
