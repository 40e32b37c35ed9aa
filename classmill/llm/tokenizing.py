"""Tokenize full texts by encoding only their distinct words.

Most tokenizers never merge across word boundaries, so a text's token ids are the concatenation of its words' ids. Texts
are split at these boundaries in one vectorized step. Plain words are merged in bulk, and the remaining words are passed
to the tokenizer only if they are missing from the worker's cache.
"""

import os
import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from classmill.functions.text import WHITE_SPACE
from classmill.llm.arrays import to_binary_array, binary_buffers
from classmill.llm.plain_words import LETTERS, PlainWords
from classmill.llm.tasks import cache_per_worker

# Token ids in binary columns are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# The character that represents a space in SentencePiece vocabularies.
SPACE_MARK = "▁"
CLOSING_PUNCTUATION = b".,;:!?"
# Together, these limits cap each worker's cache at about 100 MB for typical words.
CACHED_WORDS = 600_000
LONGEST_CACHED_WORD = 48


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def _build_suffix_table(characters: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the characters' last two UTF-8 bytes, indexed as a big-endian integer.

    A single-byte character matches after any preceding byte.
    """
    table = np.zeros((256, 256), bool)
    for encoded in map(str.encode, characters):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table.ravel()


BLANKS = [*map(chr, range(32)), *WHITE_SPACE, SPACE_MARK]
# False positives are harmless: a character with the same suffix as a multi-byte space only makes a word longer.
ENDS_SPACE = _build_suffix_table(BLANKS)
ENDS_LETTER = _build_suffix_table(LETTERS)
# AFTER_WORD matches the space or line feed after a word, where `word_offsets` always splits. NOWHERE never matches.
AFTER_WORD = re.compile(
    rb"(?s)[ \n]"
    + b"".join(rb"(?<!%s.)" % re.escape(blank.encode()[-2:]) for blank in BLANKS)
)
NOWHERE = re.compile(rb"\A(?!)")
STARTS_LETTER = np.isin(
    np.arange(256),
    [letter.encode()[0] for letter in LETTERS if letter != "\N{MICRO SIGN}"],
)


def word_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Convert the offsets of UTF-8 texts to word offsets. Each word includes its leading whitespace.

    Word boundaries fall before a whitespace run that starts with a space or line feed, after a single line feed that
    precedes a letter, and between a letter and closing punctuation.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    byte_pairs = np.ndarray(max(len(data) - 1, 0), ">u2", data, strides=(1,))
    separators = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n")))
    is_boundary[2:][separators] = ~ENDS_SPACE.take(byte_pairs[separators])
    punctuation = np.flatnonzero(
        reduce(np.logical_or, (data[2:] == byte for byte in CLOSING_PUNCTUATION))
    )
    is_boundary[2:][punctuation] = ENDS_LETTER.take(byte_pairs[punctuation])
    line_feeds = np.flatnonzero(data[:-1] == ord("\n"))
    is_boundary[line_feeds + 1] |= (
        is_boundary[line_feeds] & STARTS_LETTER[data[line_feeds + 1]]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def are_never_split(tokens: Iterable[str]) -> bool:
    """Return True if `word_offsets` finds no word boundary inside any of the tokens."""
    data, offsets = binary_buffers(
        pa.array([f"aa{token}" for token in tokens], pa.string())
    )
    return bool(np.isin(word_offsets(data, offsets), [offsets, offsets + 2]).all())


class TextEncoder:
    """Encodes arrays of texts using `encode_strings`, which receives words, or full texts if `by_word` is false.

    Words selected by `plain` are encoded by it instead.
    """

    def __init__(
        self,
        encode_strings: Callable[[list[str]], Iterable[Sequence[int]]],
        by_word: bool = True,
        plain: PlainWords | None = None,
    ):
        self._encode_strings = encode_strings
        self._by_word = by_word
        self._plain = plain
        self._known: dict[bytes, bytes] = {}

    @property
    def boundary(self) -> re.Pattern:
        """Pattern matching the bytes before which a text can be split without changing its token ids."""
        return AFTER_WORD if self._by_word else NOWHERE

    def encode(
        self, texts: pa.Array, begin_id: int | None = None, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, wrapping each text in `begin_id` and `end_id` if set."""
        data, text_offsets = binary_buffers(texts)
        boundaries = (
            word_offsets(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        words = pc.dictionary_encode(to_binary_array(data, boundaries))
        packed, id_offsets = binary_buffers(
            self._packed_ids(words.dictionary)
            .cast(pa.large_binary())
            .take(words.indices)
        )
        ids = packed.view(ID_TYPE)
        offsets = (
            id_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize
        )
        if begin_id is not None:
            ids = np.insert(ids, offsets[:-1], begin_id)
            offsets = offsets + np.arange(len(offsets))
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return ids, offsets

    def _packed_ids(self, distinct_words: pa.Array) -> pa.Array:
        if (
            self._plain is None
            or not (is_plain := self._plain.select(distinct_words)).any()
        ):
            return self._remembered_ids(distinct_words)
        plain_ids, rows = self._plain.encode(distinct_words.filter(is_plain))
        other_ids = self._remembered_ids(distinct_words.filter(~is_plain))
        inverse_order = np.empty(len(is_plain), np.int64)
        inverse_order[
            np.append(np.flatnonzero(is_plain)[rows], np.flatnonzero(~is_plain))
        ] = np.arange(len(inverse_order))
        return pa.concat_arrays([plain_ids.cast(other_ids.type), other_ids]).take(
            inverse_order
        )

    def _remembered_ids(self, distinct_words: pa.Array) -> pa.Array:
        if len(self._known) > CACHED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries first.
            for _ in range(len(self._known) - CACHED_WORDS * 7 // 8):
                self._known.popitem()
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for index, ids in zip(
            cache_misses,
            self._encode_strings([words[index].decode() for index in cache_misses]),
        ):
            packed[index] = array("I", ids).tobytes()
            if len(words[index]) <= LONGEST_CACHED_WORD:
                self._known[words[index]] = packed[index]
        return pa.array(packed, pa.large_binary())


def load_tokenizer(
    spark: SparkSession, path: str, plain_specials: bool = False
) -> Callable[[], TextEncoder]:
    """Broadcast a `tokenizers` JSON file and return a getter for its encoder. Executors need no local copy of the file.

    Token ids match the library's `encode(text, add_special_tokens=False)`, without truncation or padding. As in the
    library, a special token that appears literally in a text gets its special id, unless `plain_specials` is set.
    """
    factory = partial(
        _build_library_encoder, Path(path).read_text(encoding="utf-8"), plain_specials
    )
    return cache_per_worker(spark, factory)


def _build_library_encoder(definition: str, plain_specials: bool) -> TextEncoder:
    # Disable tokenizer parallelism by default, since Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = plain_specials

    def encode_strings(strings: list[str]) -> Iterable[list[int]]:
        return (
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        )

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            pre_token
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    if tokenizer.pre_tokenizer is None or not _splits_at_words(tokenizer, pre_tokenize):
        return TextEncoder(encode_strings, by_word=False)
    return TextEncoder(encode_strings, plain=PlainWords(tokenizer, pre_tokenize))


def _splits_at_words(
    tokenizer: Tokenizer, pre_tokenize: Callable[[str], list[str]]
) -> bool:
    """Check whether per-word and full-text pre-tokenization agree, probing each character class around boundaries."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        token.lstrip or token.rstrip for token in added_tokens
    ) or not are_never_split(token.content for token in added_tokens):
        return False
    probe = "".join(map("".join, product("sÉ1 \n.'\xa0\u0301", repeat=3)))
    return pre_tokenize(probe) == [
        pre_token for word in _split_words(probe) for pre_token in pre_tokenize(word)
    ]


def _split_words(text: str) -> list[str]:
    """Split a single text into words using `word_offsets`."""
    data, offsets = binary_buffers(pa.array([text]))
    return (
        to_binary_array(data, word_offsets(data, offsets)).cast(pa.string()).to_pylist()
    )
