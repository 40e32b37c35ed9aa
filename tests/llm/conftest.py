import pytest
from sentencepiece import SentencePieceProcessor

from classmill.llm import jobs
from classmill.llm.tokenizing import vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, prose


@pytest.fixture(scope="session")
def piece_library():
    return SentencePieceProcessor(model_file=vocabulary_path(jobs.PIECE_VOCABULARY))


@pytest.fixture(scope="session")
def odd_rows():
    """Return rows with edge-case, regular and very long texts, plus a duplicate row, a duplicate ID and a null ID."""
    regular_texts = [
        prose(seed, 7 * seed, lang) for seed in range(12) for lang in ("aa", "cc")
    ]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *regular_texts, prose(0, 60_000)]))
    return [*rows, rows[20], (21, prose(99, 30)), (None, prose(98, 30))]
