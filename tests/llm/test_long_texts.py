"""Test that chunked text processing matches unchunked results and uses bounded memory."""

import tracemalloc
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from classmill.llm import (
    arrays,
    jobs,
    kneser_ney,
    quality,
    simhash,
    text_measures,
    tokenizing,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

PARTS = [
    "a",
    "B",
    " ",
    "  ",
    "\n",
    "\x0b",
    "12",
    "é",
    "İ",
    "語",
    "\U0001f9ed",
    "\xa0",
    " to be ",
]
TEXTS = st.lists(st.lists(st.sampled_from(PARTS), max_size=30).map("".join), max_size=5)
GRAMS = pd.DataFrame(
    {
        "gram": ["a", " ", "ab", " ab"],
        "context": ["", "", "a", " a"],
        "weight": [0.3, 0.2, 0.5, 0.6],
    }
)
MODELS = kneser_ney.InMemoryModels(
    3, {"aa": kneser_ney.CharacterModel.of(GRAMS, 3, 2)}, None
)


def count_ngrams(texts):
    counts = Counter()
    for rows, ngrams, ngram_indices, offsets in kneser_ney.iter_character_ngrams(
        texts, 3
    ):
        counts.update(
            zip(
                rows.start + arrays.offsets_to_row_indices(offsets),
                map(tuple, ngrams[ngram_indices]),
            )
        )
    return counts


@settings(max_examples=200, deadline=None, derandomize=True)
@given(TEXTS, st.integers(1, 12))
def test_results_are_independent_of_chunk_size(texts, slice_bytes):
    texts = pa.array(texts, pa.string())

    def compute_results():
        simhashes = [
            simhash.compute_fingerprints(texts, n_words).to_pylist()
            for n_words in (1, 3)
        ]
        return simhashes, count_ngrams(texts), MODELS.score(texts).to_pylist()

    simhashes, ngrams, scores = compute_results()
    with patch.object(arrays, "SLICE_BYTES", slice_bytes):
        assert compute_results() == (
            simhashes,
            ngrams,
            [row | {"bits": pytest.approx(row["bits"])} for row in scores],
        )


@pytest.mark.parametrize(
    "read",
    [MODELS.score, lambda texts: simhash.compute_fingerprints(texts, 3)],
    ids=["bits", "simhash"],
)
def test_peak_memory_is_below_half_the_input_size(read, monkeypatch):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 1 << 12)
    texts = pa.array([prose(1, 1000) * 200])
    tracemalloc.start()
    try:
        read(texts)
        assert tracemalloc.get_traced_memory()[1] < texts.nbytes / 2
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def measure():
    piece_file, byte_file = map(
        Path,
        map(tokenizing.vocabulary_path, [jobs.PIECE_VOCABULARY, jobs.BYTE_VOCABULARY]),
    )
    piece_encoder = quality._build_piece_encoder(piece_file.read_bytes(), by_word=True)
    byte_encoder = tokenizing._build_library_encoder(
        byte_file.read_text(encoding="utf-8"), plain_specials=True
    )
    is_fallback = np.arange(32_768) < 259
    return lambda texts: quality.measure_texts(
        texts, piece_encoder, byte_encoder, is_fallback
    ).to_pylist()


def assert_chunked_measure_matches(measure, texts, slice_bytes, block_windows):
    texts = pa.array(texts, pa.string())
    expected = [
        row | {"token_entropy": pytest.approx(row["token_entropy"])}
        for row in measure(texts)
    ]
    with patch.object(arrays, "SLICE_BYTES", slice_bytes), patch.object(
        text_measures, "BLOCK_WINDOWS", block_windows
    ):
        assert measure(texts) == expected


@settings(max_examples=150, deadline=None, derandomize=True)
@given(TEXTS, st.integers(1, 3), st.integers(1, 40), st.integers(1, 9))
def test_quality_metrics_are_independent_of_chunk_size(
    measure, texts, n_copies, slice_bytes, block_windows
):
    assert_chunked_measure_matches(
        measure, [text * n_copies for text in texts], slice_bytes, block_windows
    )


@pytest.mark.parametrize("slice_bytes", [37, 900])
def test_detects_repetition_across_distant_chunks(measure, slice_bytes):
    text = "\n".join(
        [
            prose(1, 40),
            prose(2, 600, "cc"),
            prose(1, 40),
            "la " * 200,
            prose(3, 300),
            prose(1, 20),
        ]
    )
    assert_chunked_measure_matches(
        measure, [*filter(None, EDGE_CASE_TEXTS), text, "", text], slice_bytes, 50
    )


@pytest.mark.parametrize(
    "text", [prose(1, 1000), "la la la\n" * 1000], ids=["prose", "one word"]
)
def test_quality_metrics_use_bounded_memory_per_word(measure, monkeypatch, text):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 1 << 14)
    monkeypatch.setattr(text_measures, "BLOCK_WINDOWS", 1 << 12)
    texts = pa.array([text * 150])
    measure(pa.array([text]))
    tracemalloc.start()
    try:
        (metrics,) = measure(texts)
        assert tracemalloc.get_traced_memory()[1] < 12 * metrics["n_words"]
    finally:
        tracemalloc.stop()
