import hashlib
import math
import re
import zlib
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from classmill.llm import importance
from classmill.llm.importance import (
    Features,
    select_sampled_documents,
    importance_ranks,
)
from classmill.llm.radix_sort import radix_ranks
from classmill.plans.lineage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    collect_sorted_tuples,
    add_conflicting_columns,
)

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def reference_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_buckets(text, features):
    words = reference_words(text)
    ngrams = (
        words[start : start + n]
        for n in range(1, features.longest_run + 1)
        for start in range(len(words) - n + 1)
    )
    return [
        zlib.crc32(" ".join(ngram).encode()) % features.n_buckets for ngram in ngrams
    ]


def reference_ranks(rows, targets, percent=10, min_words=20, features=Features()):
    corpus_counts = Counter(
        bucket for _, text in rows for bucket in reference_buckets(text, features)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in reference_buckets(text, features)
    )
    n_corpus = corpus_counts.total() + features.n_buckets
    n_target = target_counts.total() + features.n_buckets
    scored_rows = []
    for doc_id, text in rows:
        buckets = reference_buckets(text, features)
        ratios = (
            (target_counts[bucket] + 1)
            * n_corpus
            / ((corpus_counts[bucket] + 1) * n_target)
            for bucket in buckets
        )
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        id_hash = int(
            hashlib.sha256(
                f"2024:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        scored_rows.append([doc_id, len(buckets), weight, score, None])
    candidates = [
        row
        for row, (_, text) in zip(scored_rows, rows)
        if len(reference_words(text)) >= min_words
    ]
    candidates.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], 1):
        row[4] = rank
    return sort_rows(map(tuple, scored_rows))


def test_radix_ranks_match_stable_sort(scattered):
    rng = Random(0)
    rows = [
        (n, rng.choice([3] * 20 + [*range(-20, 20)]), 7, rng.randrange(1000, 1006))
        for n in range(600)
    ]
    df = scattered.createDataFrame(
        pa.table(list(zip(*rows)), ["n", "hot", "same", "minor"])
    ).coalesce(1)
    sort_keys = [F.bitwise_not("hot"), F.col("same"), F.col("minor")]
    expected = sorted(rows, key=lambda row: (-row[1], row[3]))
    ranked_df = radix_ranks(df, sort_keys, digit_bits=4, block_rows=50)
    assert collect_sorted_tuples(ranked_df, "n", "rank") == sort_rows(
        (row[0], rank) for rank, row in enumerate(expected, 1)
    )


def test_radix_ranks_support_full_int64_range(spark):
    values = [-(2**63), -(2**40), -1, 0, 1, 2**16, 2**48 + 1, 2**63 - 1]
    df = spark.createDataFrame(
        pa.table({"value": Random(0).sample(values, len(values))})
    )
    assert collect_sorted_tuples(
        radix_ranks(df, [F.col("value")]), "rank", "value"
    ) == list(enumerate(values, 1))


@pytest.mark.parametrize("features", [Features(), Features(3, 101)])
def test_features_are_independent_of_chunk_boundaries(monkeypatch, features):
    monkeypatch.setattr(
        importance,
        "STRETCH",
        re.compile(importance.STRETCH.pattern.replace(b"1048576", b"3")),
    )
    for text in [
        *filter(None, EDGE_CASE_TEXTS),
        prose(1, 80, "cc"),
        "snake_case @Home [x] `Q` 4.5",
    ]:
        chunks = list(features.of(pa.py_buffer(text.encode())))
        assert sum(n_words for n_words, _ in chunks) == len(reference_words(text))
        assert sorted(bucket for _, buckets in chunks for bucket in buckets) == sorted(
            reference_buckets(text, features)
        )


def test_ranks_match_reference_for_edge_case_rows(scattered, odd_rows):
    rows = [*odd_rows, (-5, "long " * 300_000), odd_rows[30]]
    features = Features(2, 500)
    targets = [None, "", prose(1, 300, "cc"), prose(1, 300, "cc")]
    docs_df = add_conflicting_columns(
        documents(scattered, rows), "rank", "score", "weight", "sums", "_position"
    )
    ranks_df = materialize(
        importance_ranks(
            docs_df, documents(scattered, enumerate(targets)), 60, 3, features=features
        )
    )
    expected = reference_ranks(rows, targets, 60, 3, features)
    assert collect_sorted_tuples(ranks_df, *COLUMNS) == expected
    sampled_ids = {row[0] for row in expected if row[4]}
    assert collect_sorted_tuples(select_sampled_documents(docs_df, ranks_df)) == [
        row for row in collect_sorted_tuples(docs_df) if row[0] in sampled_ids
    ]


def test_breaks_ties_by_lowest_id_and_accepts_empty_target(spark, monkeypatch):
    monkeypatch.setattr(importance, "_gumbel_noise", lambda seed: F.lit(0))
    docs_df = documents(
        spark, [(doc_id, "all the same") for doc_id in (9, None, -3, 4, 4)]
    )
    ranks_df = importance_ranks(docs_df, docs_df.limit(0), percent=80, min_words=1)
    assert collect_sorted_tuples(ranks_df, "rank", "doc_id") == [
        (1, -3),
        (2, 4),
        (3, 4),
        (4, 9),
        (None, None),
    ]


@pytest.mark.parametrize(
    "options",
    [{"percent": 101}, {"features": Features(0)}, {"features": Features(1, 2**23)}],
)
def test_rejects_invalid_options(spark, options):
    docs_df = documents(spark, [(1, "text")])
    with pytest.raises(ValueError):
        importance_ranks(docs_df, docs_df, **options)
