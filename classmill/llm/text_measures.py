"""Counts and token statistics of whole texts, for the quality rules. These functions run inside tasks.

A long text is read a stretch at a time. Repeats can lie any distance apart, so a number for each of its words, and its
distinct lines, are kept until it ends. Nothing else grows with its length.
"""

import re
import unicodedata
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from classmill.llm.arrays import (
    CHARACTER_START,
    WORD_END,
    split_ascii_words,
    binary_buffers,
    to_code_points,
    factorize,
    map_characters,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    iter_text_chunks,
)

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
LINE_END = re.compile(rb"\n")
ENTROPY_WINDOW = 64
# About so many 3-word windows are compared with each other at a time.
BLOCK_WINDOWS = 1 << 20


def _byte_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))[data]


def word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words. Words are split at ASCII white space."""
    n_dup_lines = _count_repeated_lines(texts)
    n_words, word_chars, n_symbols = np.zeros((3, len(texts)), np.int64)
    words = []
    for rows, part, _ in iter_text_chunks(texts, WORD_END):
        data, offsets = binary_buffers(part)
        own_words, word_rows = split_ascii_words(part)
        n_words[rows] += np.bincount(word_rows, minlength=len(part))
        word_chars[rows] += pc.utf8_length(part).to_numpy() - row_sums(
            _byte_mask(data, SPACES), offsets
        )
        n_symbols[rows] += row_sums(_byte_mask(data, SYMBOLS), offsets)
        words.append(own_words.dictionary_encode())
    # Joining the stretches gives equal words the same number in all of them.
    words = (
        pa.concat_arrays(words).indices.to_numpy() if words else np.zeros(0, np.int32)
    )
    offsets = lengths_to_offsets(n_words)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": row_sums(
            _is_in_repeated_triple(words, offsets), offsets, np.int32
        ).astype(np.int64),
    }


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    """Repeats are counted within each stretch, and then among the distinct lines of a long text's stretches."""
    counts = np.zeros(len(texts), np.int64)
    of_last_text = []
    for rows, part, continues in iter_text_chunks(texts, LINE_END):
        split = pc.split_pattern(part, "\n")
        has_word = pc.and_not(
            pc.not_equal(split.flatten(), ""), pc.ascii_is_space(split.flatten())
        )
        lines = split.flatten().filter(has_word)
        line_rows = pc.list_parent_indices(split).filter(has_word).to_numpy()
        keys = np.sort(line_rows << 32 | factorize(lines)[0])
        counts[rows] += np.bincount(
            keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(part)
        )
        if continues or of_last_text:
            of_last_text.append(pc.unique(lines.filter(line_rows == len(part) - 1)))
        if of_last_text and not continues:
            ranks = pc.rank(
                pa.chunked_array(of_last_text), tiebreaker="dense"
            ).to_numpy()
            counts[rows.stop - 1] += len(ranks) - int(ranks.max(initial=0))
            of_last_text = []
    return counts


def _is_in_repeated_triple(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Windows are compared within blocks. Then one of each kind goes on to a lane that its words choose.

    So equal windows of different blocks meet, and a window that fills most of a text makes no lane longer.
    """
    covered = np.zeros(len(words), bool)
    lanes = np.full(len(words), -1, np.int16)
    blocks = range(0, len(words) - 2, BLOCK_WINDOWS)
    for first in blocks:
        starts = np.arange(first, min(first + BLOCK_WINDOWS, len(words) - 2))
        repeated, kinds = _find_repeated_windows(words, offsets, starts)
        covered[repeated[:, None] + np.arange(3)] = True
        if len(blocks) == 1:
            return covered
        lanes[starts] = (
            sum(words[starts + step] * np.int64(8191**step) for step in range(3))
            % 1_000_003
            % len(blocks)
        )
        lanes[np.delete(repeated, np.unique(kinds, return_index=True)[1])] = -1
    for lane in range(len(blocks)):
        repeated, _ = _find_repeated_windows(
            words, offsets, np.flatnonzero(lanes == lane)
        )
        covered[repeated[:, None] + np.arange(3)] = True
    return covered


def _find_repeated_windows(
    words: np.ndarray, offsets: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts that share their text and their three words with another, and a number for each such kind.

    Windows are numbered exactly, one word at a time, so no two different ones can be taken for each other.
    """
    next_rows = np.searchsorted(offsets, starts, side="right")
    is_whole = starts + 2 < offsets[next_rows]
    n_distinct = int(words.max()) + 1
    starts = starts[is_whole]
    kinds = next_rows[is_whole]
    for step in range(3):
        kinds, _ = factorize(kinds * n_distinct + words[starts + step])
        repeats = np.bincount(kinds)[kinds] > 1
        starts, kinds = starts[repeats], kinds[repeats]
    return starts, kinds


def dominant_scripts(texts: pa.Array, scripts: Sequence[str]) -> np.ndarray:
    """Which of `scripts`, the first words of Unicode names, most of each text's letters have; ties go to the first.

    Letters of other scripts count as `len(scripts)`, and a text without letters gets one more than that.
    """

    def script(character: str) -> int:
        if not character.isalpha():
            return len(scripts) + 1
        name = unicodedata.name(character, "").partition(" ")[0]
        return scripts.index(name) if name in scripts else len(scripts)

    counts = np.zeros((len(texts), len(scripts) + 1), np.int64)
    for rows, part, _ in iter_text_chunks(texts, CHARACTER_START):
        points, offsets = to_code_points(part.to_pylist())
        found = map_characters(points, script, np.uint8)
        for index in np.flatnonzero(np.bincount(found)[: len(scripts) + 1]):
            counts[rows, index] += row_sums(found == index, offsets)
    return np.where(counts.any(axis=1), counts.argmax(axis=1), len(scripts) + 1)


def token_statistics(
    encoded: Iterable[tuple[slice, np.ndarray, np.ndarray, bool]],
    n_texts: int,
    is_marked: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of tokens, how many of them are marked, and the mean entropy of the windows that cover it.

    The texts come as stretches: their rows, ids and offsets, and whether the last text continues in the next stretch.

    The entropy of a whole text grows with its length; that of `ENTROPY_WINDOW` tokens, in bits, does not. The last
    window overlaps the one before it, a shorter text is one window, and a text without tokens gets 0.
    """
    n_tokens, n_marked = np.zeros((2, n_texts), np.int64)
    bits, carried = np.zeros(n_texts), None
    for rows, ids, offsets, continues in encoded:
        n_earlier, n_settled = n_tokens[rows.start], 0
        n_tokens[rows] += np.diff(offsets)
        n_marked[rows] += row_sums(is_marked[ids], offsets)
        if carried is not None:
            ids = np.concatenate([carried, ids])
            offsets = np.append(0, offsets[1:] + len(carried))
            n_settled = len(carried) - n_earlier % ENTROPY_WINDOW
        bits[rows] += _sum_window_entropies(ids, offsets, n_settled, continues)
        carried = ids[offsets[-2] :][-ENTROPY_WINDOW:] if continues else None
    return n_tokens, n_marked, bits / _n_windows(n_tokens).clip(1)


def _n_windows(n_tokens: np.ndarray) -> np.ndarray:
    return -(-n_tokens // ENTROPY_WINDOW)


def _sum_window_entropies(
    ids: np.ndarray, offsets: np.ndarray, n_settled: int = 0, continues: bool = False
) -> np.ndarray:
    """The sum of the entropies of each text's windows.

    The first `n_settled` ids have had theirs, and serve only as overlap. A text that continues gets full windows only.
    """
    firsts = np.maximum(offsets[:-1], n_settled)
    lengths = offsets[1:] - firsts
    if continues:
        lengths[-1] -= lengths[-1] % ENTROPY_WINDOW
    first_windows = lengths_to_offsets(_n_windows(lengths))
    rows = offsets_to_row_indices(first_windows)
    sizes = np.minimum(np.diff(offsets), ENTROPY_WINDOW)[rows]
    steps = (np.arange(len(rows)) - first_windows[rows]) * ENTROPY_WINDOW
    starts = np.minimum(firsts[rows] + steps, offsets[rows + 1] - sizes)
    windows = np.full((len(rows), ENTROPY_WINDOW), -1, np.int32)
    windows[np.arange(ENTROPY_WINDOW) < sizes[:, None]] = ids[
        concat_ranges(starts, sizes)
    ]
    windows.sort(axis=1)
    runs = np.flatnonzero(np.diff(windows, axis=1, prepend=np.int32(-2)))
    counts = np.diff(runs, append=windows.size) * (windows.ravel()[runs] >= 0)
    n_log_n = np.arange(ENTROPY_WINDOW + 1) * np.log2(
        np.arange(ENTROPY_WINDOW + 1).clip(1)
    )
    bits = (
        n_log_n[sizes] - np.bincount(runs // ENTROPY_WINDOW, n_log_n[counts], len(rows))
    ) / sizes
    return row_sums(bits, first_windows, np.float64)
