import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from classmill.llm.fill_in_middle import SentinelTokens, fill_in_middle, restore_text
from classmill.llm.wavelet_matrix import WaveletMatrix
from tests.llm.corpus import (
    documents,
    sort_rows,
    prose,
    collect_sorted_tuples,
    add_conflicting_columns,
)

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "sentence": r"[^.!?\n]*[.!?\n]|[^.!?\n]+",
    "word": r"[^ \t\n]*[ \t\n]|[^ \t\n]+",
    "character": r"(?s).",
}
TRICKY_TEXTS = [
    "\n",
    "\n\n\n",
    "a\r\nb\r",
    "has <S> inside\n",
    "<M>",
    "<\nP>\n<S\n>M><",
    "🐢\né\n \n🐢",
    "[m]",
]


def reference_example(doc_id, text, unit, percent, markers):
    text, digest = (
        text or "",
        hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest(),
    )
    hash_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    units = re.findall(UNIT_PATTERNS[unit], text)
    if (
        not text
        or any(marker in text for marker in markers)
        or hash_values[2] % 100 >= percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    parts = {
        "p": markers.prefix + prefix,
        "s": markers.suffix + suffix,
        "m": markers.middle + middle,
    }
    fim_format = "spm" if hash_values[3] % 100 < 50 else "psm"
    return (
        doc_id,
        len(units),
        fim_format,
        len(prefix),
        len(middle),
        "".join(parts[part] for part in fim_format),
        text,
    )


@settings(deadline=None)
@given(st.integers(0, 200), st.sets(st.integers(0, 7)), st.integers(0, 2**32))
def test_rank_and_select_match_linear_scan(length, target_symbols, seed):
    rng = np.random.default_rng(seed)
    symbols = rng.integers(8, size=length, dtype=np.uint8)
    counts = rng.integers(40, size=20)
    starts, ends = np.sort(rng.integers(length + 1, size=(2, 20)), axis=0)
    matrix = WaveletMatrix(symbols, 3)
    offsets_by_range = [
        [low, *(i + 1 for i in range(low, high) if symbols[i] in target_symbols)]
        for low, high in zip(starts, ends)
    ]
    assert matrix.rank(target_symbols, starts, ends).tolist() == [
        len(offsets) - 1 for offsets in offsets_by_range
    ]
    expected = [
        offsets[count] if count < len(offsets) else end
        for offsets, count, end in zip(offsets_by_range, counts, ends)
    ]
    assert matrix.select(target_symbols, starts, ends, counts).tolist() == expected


@pytest.mark.parametrize(
    "unit, percent, markers",
    [
        ("line", 100, SentinelTokens()),
        ("sentence", 60, SentinelTokens()),
        ("word", 100, SentinelTokens("[p]", "[s]", "[m]")),
        ("character", 100, SentinelTokens()),
    ],
)
def test_examples_match_reference_and_round_trip(
    scattered, odd_rows, unit, percent, markers
):
    rows = [
        *odd_rows,
        *enumerate(TRICKY_TEXTS * 6, 100),
        (-1, prose(3, 500, "cc") * 700),
    ]
    docs_df = add_conflicting_columns(
        documents(scattered, rows), "n", "form", "cuts", "output"
    )
    result_df = fill_in_middle(docs_df, unit, percent, markers=markers).withColumn(
        "restored", restore_text(markers)
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        reference_example(*row, unit, percent, markers) for row in rows
    )


@pytest.mark.parametrize(
    "options",
    [
        {"unit": "page"},
        {"markers": SentinelTokens("")},
        {"markers": SentinelTokens("<S>")},
        {"markers": SentinelTokens("|p|")},
    ],
)
def test_rejects_unknown_units_and_ambiguous_sentinels(spark, options):
    with pytest.raises(ValueError):
        fill_in_middle(documents(spark, [(1, "text")]), **options)
