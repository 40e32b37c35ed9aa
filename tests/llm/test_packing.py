import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from classmill.llm import jobs, packing
from classmill.llm.tokenizing import ID_TYPE, vocabulary_path
from tests.llm.corpus import (
    documents,
    sort_rows,
    collect_sorted_tuples,
    add_conflicting_columns,
)
from tests.support import create_df, collect_rows


def reference_best_two_fit(lengths, capacity):
    """Run best-two-fit bin packing on individual pieces, filling one bin at a time."""
    unpacked, bins = sorted(lengths, reverse=True), []
    while unpacked:
        packed = []
        for length in list(unpacked):
            if sum(packed) + length <= capacity:
                packed.append(length)
                unpacked.remove(length)
        free_space = capacity - sum(packed[:-1])
        if pairs := [
            pair
            for pair in combinations(unpacked, 2)
            if packed[-1] < sum(pair) <= free_space
        ]:
            pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            unpacked = sorted(
                (Counter([*unpacked, packed.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            packed += pair
        bins.append(packed)
    return bins


def expand_planned_bins(lengths, capacity):
    return [
        pattern
        for pattern, repeats in packing.best_two_fit(Counter(lengths), capacity)
        for _ in range(repeats)
    ]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 9), max_size=8))
def test_histogram_packing_matches_reference(counts):
    lengths = list(Counter(counts).elements())
    assert expand_planned_bins(lengths, 20) == reference_best_two_fit(lengths, 20)


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert expand_planned_bins([4, 4, 3, 3, 3, 3], 10) == [[4, 3, 3], [4, 3, 3]]


def test_plan_size_is_bounded_for_large_corpus():
    counts = {
        length: random.Random(length).randrange(10**10) for length in range(1, 257)
    }
    plan = list(packing.best_two_fit(counts, 256))
    assert len(plan) < 3 * 256
    assert sum(sum(pattern) * repeats for pattern, repeats in plan) == sum(
        map(np.prod, counts.items())
    )


def test_assignments_match_plan_when_one_length_spans_partitions(scattered):
    lengths = [13] * 150 + [random.Random(seed).randint(1, 64) for seed in range(150)]
    pieces = create_df(
        scattered,
        (
            {"doc_id": n, "piece": 0, "length": length}
            for n, length in enumerate(lengths)
        ),
    )
    bins = {}
    packed_df = packing.pack_pieces(
        add_conflicting_columns(pieces, "offset", "rank", "row"), 64
    )
    for sequence_id, offset, length, extra in sorted(
        collect_sorted_tuples(packed_df, "sequence_id", "offset", "length", "rank")
    ):
        assert offset == sum(bins.setdefault(sequence_id, [])) and extra == "extra"
        bins[sequence_id].append(length)
    assert bins == dict(enumerate(expand_planned_bins(lengths, 64)))


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack_pieces(
            create_df(spark, [{"doc_id": 1, "piece": 0, "length": 65}]), 64
        )


def test_packing_preserves_all_token_ids_for_edge_case_rows(scattered, odd_rows):
    path = vocabulary_path(jobs.BYTE_VOCABULARY)
    capacity = 128
    tokenizer = Tokenizer.from_file(path)
    expected = []
    rows = [
        *odd_rows,
        (100, " a" * (capacity - 1)),
        (101, " a" * capacity),
        (102, " a" * (2 * capacity - 1)),
    ]
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append((doc_id, piece, start, ids[start:end]))
    pieces = packing.tokenize_and_split(
        add_conflicting_columns(documents(scattered, rows), "length", "ids"),
        path,
        capacity,
        end_id=0,
    )
    actual = []
    for sequence in collect_rows(packing.packed_sequences(pieces, capacity)):
        ids = np.frombuffer(sequence["ids"], ID_TYPE).tolist()
        assert (
            len(ids) == sum(part["length"] for part in sequence["pieces"]) <= capacity
        )
        for part in sequence["pieces"]:
            actual.append(
                (
                    part["doc_id"],
                    part["piece"],
                    part["start"],
                    ids[part["offset"] :][: part["length"]],
                )
            )
    assert sort_rows(actual) == sort_rows(expected)
