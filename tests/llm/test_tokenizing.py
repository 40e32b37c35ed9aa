import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, pre_tokenizers

from classmill.llm import arrays, jobs, sentence_pieces, tokenizing
from classmill.llm.plain_words import LETTERS
from classmill.llm.sentence_pieces import BacktrackingEncoder, Decoder, PieceModel
from classmill.llm.tokenizing import vocabulary_path
from tests.llm.corpus import (
    documents,
    sort_rows,
    prose,
    collect_sorted_tuples,
    add_conflicting_columns,
)

FRAGMENTS = [
    *" \n\r\t.,;!'s1aAé▁\xa0 ́\0語\U0001f9ed",
    "  ",
    "the",
    "ing",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
        "".join
    ),
    max_size=6,
)
thorough_settings = settings(max_examples=200, deadline=None, derandomize=True)


def as_lists(ids, offsets):
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module", params=[jobs.BYTE_VOCABULARY, jobs.WORD_VOCABULARY])
def library_and_encoder(request):
    tokenizer_json = Path(vocabulary_path(request.param)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), tokenizing._build_library_encoder(
        tokenizer_json, plain_specials=False
    )


@pytest.fixture(scope="module")
def piece_model():
    return PieceModel.read(vocabulary_path(jobs.PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def piece_encoder(piece_model):
    return BacktrackingEncoder(piece_model)


@pytest.fixture(scope="module")
def piece_decoder(piece_model):
    return Decoder(piece_model)


@thorough_settings
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(library_and_encoder, texts):
    tokenizer, encoder = library_and_encoder
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert as_lists(*encoder.encode(pa.array(texts, pa.string()), end_id=7)) == expected


def test_word_cache_stays_bounded_and_correct_when_full(
    library_and_encoder, monkeypatch
):
    tokenizer, encoder = library_and_encoder
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 64)
    for text in (prose(seed, 100).replace(" ", " #") for seed in range(5)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
        assert 0 < len(encoder._known) < 64 + 150


def test_falls_back_to_full_text_when_tokenizer_crosses_word_boundaries():
    tokenizer = Tokenizer.from_file(vocabulary_path(jobs.BYTE_VOCABULARY))
    splitter = pre_tokenizers.Split(Regex(".{1,5}"), "isolated")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [splitter, pre_tokenizers.ByteLevel(False, use_regex=False)]
    )
    ids, _ = tokenizing._build_library_encoder(tokenizer.to_str(), False).encode(
        pa.array([prose(1, 80)])
    )
    assert ids.tolist() == tokenizer.encode(prose(1, 80)).ids


def test_slices_cover_all_rows_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 10)
    texts = pa.array(["skipped", "abcd", "", "x" * 35, "efg", "hijklmnop", ""])[1:]
    batches = [texts[rows].to_pylist() for rows in arrays.text_slices(texts)]
    assert len(batches) > 2 and sum(batches, []) == texts.to_pylist()


@thorough_settings
@given(texts=TEXTS)
def test_backtracking_encoder_matches_sentencepiece(
    piece_encoder, piece_library, texts
):
    expected = [
        piece_library.encode(text, add_bos=True, add_eos=True) for text in texts
    ]
    assert (
        as_lists(*piece_encoder.encode(pa.array(texts, pa.string()), framed=True))
        == expected
    )


def test_encoder_matches_sentencepiece_on_tied_scores_and_full_vocabulary(
    piece_model, piece_encoder, piece_library
):
    texts = [
        *(f"x{pattern * n}y" for pattern in (" ", "-", "ab", "0") for n in range(70)),
        *piece_model.ids,
    ]
    assert piece_model.keeps_to_words()
    assert as_lists(
        *piece_encoder.encode(pa.array(texts), framed=False)
    ) == piece_library.encode(texts)


@thorough_settings
@given(
    ids=st.lists(
        st.integers(0, 300)
        | st.sampled_from([1, 2, 198, 172, 229, 28705])
        | st.integers(0, 31999)
    )
)
def test_decoder_matches_sentencepiece(piece_decoder, piece_library, ids):
    assert piece_decoder.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        piece_library.decode(ids)
    ]


def test_decoder_handles_nulls_and_out_of_vocabulary_ids(piece_decoder, piece_library):
    decoded = piece_decoder.decode(
        pa.array([None, [None, -1, 32000]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == ["", piece_library.decode([0, 0, 0])]


def test_dataframe_encode_and_decode_match_sentencepiece_on_edge_cases(
    scattered, odd_rows, piece_model, piece_library
):
    docs = add_conflicting_columns(documents(scattered, odd_rows), "ids", "decoded")
    result = sentence_pieces.decode(
        sentence_pieces.encode(docs, piece_model), piece_model
    )
    encoded = [
        (doc_id, piece_library.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in odd_rows
    ]
    expected = [
        (doc_id, ids, piece_library.decode(ids), "extra") for doc_id, ids in encoded
    ]
    assert collect_sorted_tuples(
        result, "doc_id", "ids", "decoded", "odd.name"
    ) == sort_rows(expected)


def test_alphabetic_word_encoding_matches_reference_tokenizer(library_and_encoder):
    tokenizer, encoder = library_and_encoder
    rng = random.Random(0)
    alphabets = [LETTERS, "etaoinshr", "ab", "z", "éÉüßΣσςİıжЖ"]
    words = [
        "".join(rng.choices(letters, k=rng.randint(1, 36)))
        for letters in alphabets
        for _ in range(600)
    ]
    text = " ".join(words) + "\n".join(words)
    assert encoder._plain.select(
        pa.array([" Zwölf", "word", " a b", " x1"], pa.binary())
    ).tolist() == [1, 1, 0, 0]
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )
