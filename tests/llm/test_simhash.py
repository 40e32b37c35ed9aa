import random
import re

import numpy as np
import pytest
import xxhash

from classmill.llm import simhash
from classmill.plans.components import with_components
from tests.llm.corpus import (
    documents,
    sort_rows,
    prose,
    collect_sorted_tuples,
    add_conflicting_columns,
)
from tests.support import create_df


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, 42).intdigest() for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def reference_groups(fingerprints, max_distance=3):
    """Map each fingerprint to its connected component using all-pairs Hamming distance."""
    groups = {fp: {fp} for fp in fingerprints}
    for a in groups:
        for b in groups:
            if (
                groups[a] is not groups[b]
                and ((a ^ b) % 2**64).bit_count() <= max_distance
            ):
                groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return groups


@pytest.mark.parametrize(
    "max_distance, assumed_size", [(3, 0), (3, 10**7), (2, 0), (4, 0)]
)
def test_fingerprint_edges_yield_same_components_as_brute_force(
    scattered, max_distance, assumed_size
):
    rng, fingerprints = random.Random(max_distance), {0, 2**63, 2**64 - 1}
    for _ in range(40):
        fp = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(
                fp := fp
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
    fingerprints = {
        to_signed_int64(fp)
        for fp in fingerprints | {fp ^ rng.getrandbits(9) << 55 for _ in range(150)}
    }
    nodes = create_df(scattered, ({"fingerprint": fp} for fp in fingerprints))
    edges = simhash.fingerprint_edges(nodes, assumed_size, max_distance)
    expected = [
        (fp, min(group))
        for fp, group in reference_groups(fingerprints, max_distance).items()
    ]
    assert collect_sorted_tuples(
        with_components(nodes, edges, [], "fingerprint", "least")
    ) == sort_rows(expected)


@pytest.fixture(scope="module")
def planted(odd_rows):
    """Return rows including exact and near duplicates, each with its expected fingerprint, component and group."""
    base = prose(500, 3000)
    variants = [base.replace(base.split()[n], "changed", 1) for n in range(0, 400, 20)]
    rows = [
        *odd_rows,
        *enumerate([base, base.upper(), *variants, *[prose(501, 60)] * 40], start=200),
        (None, base),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_groups(fingerprints)
    assert len(groups[reference_fingerprint(base)]) > 3

    def min_doc_id(fp):
        ids = [
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in groups[fp] and doc_id is not None
        ]
        return min(ids, default=None)

    return [
        (doc_id, text, fp, min_doc_id(fp), min(groups[fp]))
        for (doc_id, text), fp in zip(rows, fingerprints)
    ]


def test_groups_match_reference_for_edge_cases_and_duplicates(scattered, planted):
    docs = add_conflicting_columns(
        documents(scattered, [row[:2] for row in planted]),
        "fingerprint",
        "component_id",
    )
    expected = [(doc_id, fp, component) for doc_id, _, fp, component, _ in planted]
    assert collect_sorted_tuples(simhash.near_duplicate_groups(docs)) == sort_rows(
        expected
    )


def test_deduplication_keeps_one_row_per_group(scattered, planted):
    docs = add_conflicting_columns(
        documents(scattered, [row[:2] for row in planted]),
        "fingerprint",
        "row",
        "stays",
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    group_by_text = {text: group for _, text, _, _, group in planted}
    assert deduped_df.columns == docs.columns
    actual = [
        (doc_id, group_by_text[text])
        for doc_id, text in collect_sorted_tuples(deduped_df, "doc_id", "text")
    ]
    assert sort_rows(actual) == sort_rows(
        {(component, group) for *_, component, group in planted}
    )
