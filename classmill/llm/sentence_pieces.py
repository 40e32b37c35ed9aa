"""SentencePiece encoding and decoding for merge-type (BPE) models, with the same results as the library.

The library merges characters pair by pair. Its result is also the only way to cut a text into pieces such that each
two neighbours, merged anew from their characters, come out as those two again (van Antwerpen and Neubeck, "So many
tokens, so little time", 2024). So the encoder walks from left to right, tries the longest piece first, checks it
against the piece before, and steps back when none fits. A bitfield of dead ends keeps the walk linear.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from classmill.llm.arrays import to_binary_array, binary_buffers, lengths_to_offsets
from classmill.llm.tasks import map_texts, cache_per_worker
from classmill.llm.tokenizing import SPACE_MARK, TextEncoder, are_never_split

# This holds the remembered checks of pairs to about 40 MB.
PAIR_CACHE_SIZE = 1 << 20
ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
# Comes out differently under another type of model, another normalization or a missing byte fallback.
PROBE_TEXT = (
    "  Unquestionably,  ﬁne\tＡ e\u0301 thereabouts reinterpretations\n12 \U0001f9ed "
)


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary of a model. `surfaces` has the decoded bytes of every id; `ids` only the mergeable pieces."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    begin_id: int
    end_id: int
    unknown_id: int

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Read a model file. It must be of the merge type, with byte fallback, a dummy prefix and no normalization."""
        library = SentencePieceProcessor(model_file=path)
        ids, scores, surfaces = {}, {}, []
        for index in range(library.vocab_size()):
            piece = library.id_to_piece(index).replace(SPACE_MARK, " ")
            if library.is_byte(index):
                surfaces.append(bytes.fromhex(piece[3:5]))
            elif library.is_control(index) or library.is_unknown(index):
                surfaces.append(library.decode([index]).encode())
            else:
                surfaces.append(piece.encode())
                ids[piece], scores[piece] = index, library.get_score(index)
        byte_ids = [library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        model = cls(
            ids,
            scores,
            byte_ids,
            surfaces,
            library.bos_id(),
            library.eos_id(),
            library.unk_id(),
        )
        if model.ids_of(model.merge(" " + PROBE_TEXT)) != library.encode(PROBE_TEXT):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback, a dummy prefix and no normalization"
            )
        return model

    def keeps_to_words(self) -> bool:
        """Whether no piece reaches across the end of a word, so that texts can be encoded word by word."""
        return are_never_split(self.ids)

    def merge(self, text: str) -> list[str]:
        """Merge the characters of a short text, best score first and leftmost among equals."""
        parts = list(text)
        while scores := [
            self.scores.get(left + right, -inf) for left, right in pairwise(parts)
        ]:
            if (best := max(scores)) == -inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def ids_of(self, pieces: list[str]) -> list[int]:
        """The ids of pieces. A character that the vocabulary lacks is spelled in bytes."""
        ids = []
        for piece in pieces:
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.byte_ids[byte] for byte in piece.encode()]
        return ids


class BacktrackingEncoder:
    """Encodes texts inside a task."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._shorter = {
            piece: self._longest_prefix(piece) for piece in model.ids if len(piece) > 1
        }
        self._automaton = ahocorasick.Automaton()
        for piece in self._shorter:
            self._automaton.add_word(piece, (len(piece) - 1, piece))
        self._automaton.make_automaton()
        self._may_follow: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self._n_checked = 0
        self._texts = TextEncoder(self._encode_words, by_word=model.keeps_to_words())

    def encode(self, texts: pa.Array, framed: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, if `framed` with the begin and end ids, and the offsets of the texts in them."""
        frame = (self.model.begin_id, self.model.end_id) if framed else ()
        return self._texts.encode(with_dummy_prefix(texts), *frame)

    def pieces(self, text: str) -> list[str]:
        """The pieces that merging would cut the text into."""
        longest = [*text, ""]
        # Matches come in the order of their ends, so the last one with a given start is the longest.
        for last, (reach, piece) in self._automaton.iter(text):
            longest[last - reach] = piece
        may_follow = self._may_follow
        shorter = self._shorter
        length = len(text)
        dead_ends = bytearray(length // 8 + 1)
        found, at, piece = [""], 0, longest[0]
        while at < length:
            end = at + len(piece)
            if (fits := may_follow[found[-1]].get(piece)) is None:
                fits = self._check_pair(found[-1], piece)
            if fits and not dead_ends[end >> 3] >> (end & 7) & 1:
                found.append(piece)
                at, piece = end, longest[end]
            elif piece in shorter:
                piece = shorter[piece]
            else:
                dead_ends[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= len(piece)
        return found[1:]

    def _check_pair(self, left: str, right: str) -> bool:
        """Whether two neighbours are what their characters merge into. At the start of a text, `left` is empty."""
        self._n_checked += 1
        if self._n_checked % PAIR_CACHE_SIZE == 0:
            self._may_follow.clear()
        fits = self._may_follow[left][right] = self.model.merge(left + right) == (
            [left, right] if left else [right]
        )
        return fits

    def _longest_prefix(self, piece: str) -> str:
        return next(
            (
                piece[:n]
                for n in range(len(piece) - 1, 1, -1)
                if piece[:n] in self.model.ids
            ),
            piece[0],
        )

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        return (
            self.model.ids_of(self.pieces(word.replace(SPACE_MARK, " ")))
            for word in words
        )


def with_dummy_prefix(texts: pa.Array) -> pa.Array:
    """Put a space before each text that is not empty, so that its first word is cut like any other."""
    texts = texts.cast(pa.string())
    return pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
    )


class Decoder:
    """Decodes lists of ids inside a task."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._unknown_id = model.unknown_id
        self._starts_word = np.zeros(len(model.surfaces), np.int64)
        self._starts_word[
            [index for piece, index in model.ids.items() if piece.startswith(" ")]
        ] = 1

    def decode(self, lists: pa.Array) -> pa.Array:
        """The text of each list."""
        ids = lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        rows = lengths_to_offsets(
            pc.list_value_length(lists).fill_null(0).to_numpy()
        ).tolist()
        data, offsets = binary_buffers(self._surfaces.take(ids))
        return pa.array(
            [self._text(data, ids[a:b], offsets[a : b + 1]) for a, b in pairwise(rows)],
            pa.string(),
        )

    def _text(self, data: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> str:
        if offsets[0] == offsets[-1]:
            return ""
        is_control = offsets[1:] == offsets[:-1]
        # A control id shows as nothing, but the bytes on its two sides do not form one character.
        cuts = [offsets[0], *offsets[1:][is_control], offsets[-1]]
        text = "".join(
            _decode_utf8(data[start:end].tobytes()) for start, end in pairwise(cuts)
        )
        return text[self._starts_word[ids[is_control.argmin()]] :]


def _decode_utf8(data: bytes) -> str:
    """The library writes a replacement character for every stray byte, where Python may write one for several."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return ESCAPED_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))


def _to_list_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.view(np.int32))


def encode(docs: DataFrame, model: PieceModel, framed: bool = True) -> DataFrame:
    """Add `ids`, the encoding of each whole `text`, between the begin and end ids if `framed`. Nothing is shuffled.

    A null text is empty, and an empty text has no ids of its own. Every row gives one row, also a repeated one.
    Other columns pass through, null or not, but one named `ids` is replaced.
    """
    encoder = cache_per_worker(docs.sparkSession, partial(BacktrackingEncoder, model))
    ids = map_texts(
        "text",
        lambda texts: _to_list_array(*encoder().encode(texts, framed)),
        "array<int>",
    )
    return docs.withColumn("ids", ids)


def decode(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace `decoded`, the text of `ids`.

    A null or empty list gives the empty text. An id that is null or outside the vocabulary reads as the unknown piece.
    """
    decoder = cache_per_worker(rows.sparkSession, partial(Decoder, model))

    @F.arrow_udf("string")
    def decode_ids(lists: pa.Array) -> pa.Array:
        return decoder().decode(lists)

    return rows.withColumn("decoded", decode_ids("ids"))


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """`encode` and then `decode` in one worker, with `ids` as a binary of little-endian unsigned 32-bit integers.

    As two steps of one task they would take turns in two workers, and each turn would empty the encoder's caches.
    """
    coders = cache_per_worker(
        docs.sparkSession, lambda: (BacktrackingEncoder(model), Decoder(model))
    )

    def there_and_back(texts: pa.Array) -> pa.Array:
        encoder, decoder = coders()
        encoded = encoder.encode(texts, framed=True)
        fields = {
            "ids": to_binary_array(*encoded),
            "decoded": decoder.decode(_to_list_array(*encoded)),
        }
        return pa.record_batch(fields).to_struct_array()

    both = map_texts("text", there_and_back, "struct<ids: binary, decoded: string>")
    return docs.withColumns({"ids": both["ids"], "decoded": both["decoded"]})
