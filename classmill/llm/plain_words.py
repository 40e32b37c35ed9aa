"""Vectorized byte-level BPE encoding for plain words.

Most distinct words in a corpus are plain: a run of letters with at most one leading space. For these, a tokenizer only
lowercases (if configured to) and applies merges, yet each call costs several times as much as the merging itself.
"""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from classmill.llm.arrays import to_binary_array, binary_buffers, lengths_to_offsets

# The cased letters of the Latin, Greek and Cyrillic alphabets. None of them is a combining character.
LETTERS = [
    letter
    for letter in map(chr, range(0x530))
    if letter.isalpha() and letter.lower() != letter.upper()
]
LONGEST_WORD = 32
SLOT_BITS = 20


def _byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol: visible Latin-1 characters map to themselves, the rest to U+0100 onward."""
    placeholders = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in map(chr, range(256))
    ]


class PlainWords:
    """Encodes plain words to the same ids as the tokenizer. `pre_tokenize` runs its normalizer, then its pre-tokenizer.

    A letter counts as plain only if `pre_tokenize` handles it as expected. Unsupported tokenizers have no plain words.
    """

    def __init__(self, tokenizer: Tokenizer, pre_tokenize: Callable[[str], list[str]]):
        model = json.loads(tokenizer.to_str())["model"]
        symbols = _byte_symbols()
        self._pattern = None
        self._lowers = pre_tokenize("A") == ["a"]
        self._keeps_space = pre_tokenize(" a") != ["a"]
        suffix = model.get("end_of_word_suffix") or ""
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        if (
            model["type"] != "BPE"
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token.content.strip().isalpha()
                for token in tokenizer.get_added_tokens_decoder().values()
            )
            or any(
                symbol + end not in vocabulary
                for symbol in symbols
                for end in ("", suffix)
            )
        ):
            return

        def is_single_pretoken(word: str) -> bool:
            return pre_tokenize(word) == [
                "".join(symbols[byte] for byte in self._normal(pa.array([word]))[0])
            ]

        if letters := [
            ch
            for ch in LETTERS
            if is_single_pretoken(f" {ch}a{ch}") and is_single_pretoken(f"{ch}a")
        ]:
            self._pattern = f"^ ?[{''.join(letters)}]+$"
        self._byte_ids = np.array(
            [[vocabulary[symbol + end] for symbol in symbols] for end in ("", suffix)],
            np.int32,
        )
        merges = np.array(
            [
                [vocabulary[part] for part in (*pair, "".join(pair))]
                for pair in model["merges"]
            ],
            np.int32,
        )
        self._merged = merges[:, 2]
        self._ranks = _PairRanks(merges[:, 0], merges[:, 1])

    def select(self, words: pa.Array) -> np.ndarray:
        """Return a boolean mask marking the plain words."""
        if self._pattern is None:
            return np.zeros(len(words), bool)
        is_plain = pc.match_substring_regex(
            words.view(pa.string()), self._pattern
        ).to_numpy(zero_copy_only=False)
        return is_plain & (pc.binary_length(words).to_numpy() <= LONGEST_WORD)

    def encode(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the packed token ids of each plain word, in arbitrary word order, and the matching input indices.

        Words of equal length are processed as one matrix, longest first. Each row merges its lowest-ranked pair (the
        leftmost on ties) and moves to the next shorter matrix, until it has no mergeable pair left.
        """
        data, offsets = self._normal(words.view(pa.string()))
        lengths, finished = np.diff(offsets), []
        rows, symbols, ranks = (
            np.zeros(0, np.int64),
            np.zeros(0, np.int32),
            np.zeros(0, np.int32),
        )
        for length in range(lengths.max(initial=1), 0, -1):
            new_rows = np.flatnonzero(lengths == length)
            word_bytes = data[offsets[new_rows, None] + np.arange(length)]
            new_symbols = np.column_stack(
                [
                    self._byte_ids[0].take(word_bytes[:, :-1]),
                    self._byte_ids[1].take(word_bytes[:, -1]),
                ]
            )
            rows, symbols = np.append(rows, new_rows), np.append(
                symbols, new_symbols
            ).reshape(-1, length)
            # Column j holds the rank of the pair starting at j. The last column starts no pair and stays unmergeable.
            ranks = np.append(ranks, self._ranks.of_rows(new_symbols)).reshape(
                -1, length
            )
            pos = ranks.argmin(axis=1) + np.arange(len(rows)) * length
            min_ranks = ranks.take(pos)
            can_merge = min_ranks < self._ranks.none
            finished.append((rows[~can_merge], symbols[~can_merge]))
            rows, pos, min_ranks = rows[can_merge], pos[can_merge], min_ranks[can_merge]
            symbols, ranks = self._merge(
                symbols.ravel(),
                ranks.ravel(),
                np.repeat(can_merge, length),
                pos,
                min_ranks,
                length,
            )
        ids = np.concatenate([symbols.ravel() for _, symbols in finished])
        sizes = np.concatenate([np.full(*symbols.shape) for _, symbols in finished])
        return to_binary_array(ids, lengths_to_offsets(sizes)), np.concatenate(
            [rows for rows, _ in finished]
        )

    def _merge(
        self,
        symbols: np.ndarray,
        ranks: np.ndarray,
        keep_mask: np.ndarray,
        pos: np.ndarray,
        min_ranks: np.ndarray,
        length: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        symbols[pos], ranks[pos], keep_mask[pos + 1] = (
            self._merged[min_ranks],
            self._ranks.none,
            False,
        )
        columns = pos % length
        left = pos[columns > 0]
        right = pos[columns < length - 2]
        ranks[left - 1] = self._ranks.of(symbols[left - 1], symbols[left])
        ranks[right] = self._ranks.of(symbols[right], symbols[right + 2])
        return symbols[keep_mask], ranks[keep_mask]

    def _normal(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.utf8_lower(words) if self._lowers else words
        return binary_buffers(
            words if self._keeps_space else pc.ascii_ltrim(words, " ")
        )


class _PairRanks:
    """Maps token id pairs to merge ranks using a hash table, falling back to binary search on collisions."""

    def __init__(self, left_ids: np.ndarray, right_ids: np.ndarray):
        keys = self._key(left_ids, right_ids)
        self.none = len(left_ids)
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._order = np.argsort(self._keys)
        self._slots = np.full(1 << SLOT_BITS, self.none, np.int32)
        self._slots[self._slot(keys)] = np.arange(len(keys))
        self._slots[np.bincount(self._slot(keys), minlength=len(self._slots)) > 1] = -1

    def of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or the `none` sentinel if the pair has no merge."""
        keys = self._key(left_ids, right_ids)
        ranks = self._slots.take(self._slot(keys))
        collisions = np.flatnonzero(ranks < 0)
        ranks[collisions] = self._order[
            np.searchsorted(self._keys, keys[collisions], sorter=self._order)
        ]
        return np.where(self._keys.take(ranks) == keys, ranks, self.none)

    def of_rows(self, symbols: np.ndarray) -> np.ndarray:
        """Return the merge rank of the pair starting at each position of the matrix."""
        ranks = self.of(symbols.ravel(), np.roll(symbols, -1).ravel()).reshape(
            symbols.shape
        )
        ranks[:, -1] = self.none
        return ranks

    @staticmethod
    def _key(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return left_ids.astype(np.int64) << 24 | right_ids

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        """Map keys to hash table slots with Fibonacci hashing."""
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - SLOT_BITS)
        ).view(np.int64)
