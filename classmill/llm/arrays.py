"""Ragged array helpers for use inside tasks. N rows are stored as one flat values array plus N + 1 row offsets."""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in slices of about this size, because the intermediate arrays use tens of bytes per character.
SLICE_BYTES = 1 << 21
# Match the UTF-8 bytes before which a text can be split without breaking a character or a word, respectively.
CHARACTER_START = re.compile(rb"[^\x80-\xbf]")
WORD_END = re.compile(rb"\s")


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each row independently, so that other rows cannot affect its floating-point rounding."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, int]:
    """Dictionary-encode the values and return their zero-based codes and the distinct count."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)


def binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, without copying the bytes."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list array into values and offsets. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap each row's values as one binary value, without copying them."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_ascii_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty words and their row indices."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.not_equal(word_lists.flatten(), "")
    return (
        word_lists.flatten().filter(is_word),
        pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
    )


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to a flat array of code points and its row offsets."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), lengths_to_offsets(
        list(map(len, texts))
    )


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map each code point through `func`, calling it once per distinct character."""
    code_points = code_points.astype(np.intp)
    counts = np.bincount(code_points)
    lookup_table = np.zeros(len(counts), dtype)
    distinct_code_points = np.flatnonzero(counts)
    lookup_table[distinct_code_points] = [
        func(chr(code_point)) for code_point in distinct_code_points.tolist()
    ]
    return lookup_table[code_points]


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Batch the rows into slices of about `SLICE_BYTES`. A single text is never split, regardless of its length."""
    starts = binary_buffers(texts)[1][:-1]
    split_indices = np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_indices.tolist(), len(texts)])
    )


class TextChunk(NamedTuple):
    """A chunk of text from a range of rows. `continues` is true if the last row carries over into the next chunk."""

    rows: slice
    texts: pa.Array
    continues: bool


def iter_text_chunks(texts: pa.Array, boundary: re.Pattern) -> Iterator[TextChunk]:
    """Yield the texts in chunks of about `SLICE_BYTES`, splitting longer texts at the first boundary past that size."""
    for rows in text_slices(texts) if len(texts) else []:
        # Only the last text in a slice can exceed `SLICE_BYTES`.
        first_row, last_row = rows.start, rows.stop - 1
        remaining = memoryview(texts[last_row].as_buffer())
        if len(remaining) <= SLICE_BYTES:
            yield TextChunk(rows, texts[rows], False)
            continue
        while remaining:
            end = (
                match.start()
                if (match := boundary.search(remaining, SLICE_BYTES))
                else len(remaining)
            )
            part = pa.array([str(remaining[:end], "utf-8")], texts.type)
            remaining = remaining[end:]
            yield TextChunk(
                slice(first_row, rows.stop),
                pa.concat_arrays([texts[first_row:last_row], part]),
                bool(remaining),
            )
            first_row = last_row
