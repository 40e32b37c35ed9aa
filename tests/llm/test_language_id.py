import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from classmill.llm import kneser_ney, language_id
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    prose,
    collect_sorted_tuples,
    add_conflicting_columns,
)
from tests.support import collect_rows

FOREIGN_TEXTS = [
    "日本語のテキストです" * 9,
    "Wyjątkowo krzywy most przy wjeździe do miasta był zamknięty",
    "xq jvw qxj " * 20,
]


def extract_ngrams(text, order):
    padded = " " * (order - 1) + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def reference_probability(counts, ngram):
    """Compute the interpolated Kneser-Ney probability using its recursive definition."""
    if not ngram:
        return 1 / kneser_ney.ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (1 + list(counts.values()).count(n) for n in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        (
            max(counts[ngram] - discount, 0)
            + discount * len(context_counts) * lower_order_prob
        )
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


def to_code_points(ngrams):
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def run_language_id(spark, identifier, texts):
    predictions_df = language_id.identify_languages(
        documents(spark, enumerate(texts)), identifier
    )
    return sorted(collect_rows(predictions_df), key=lambda row: row["doc_id"])


@pytest.fixture(scope="module")
def training_rows():
    return [
        (seed, prose(seed, 90, lang), lang) for seed in range(40) for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def identifier(scattered, training_rows):
    invalid_rows = [(1, None, "aa"), (2, "123", "digits"), (3, prose(1, 50), None)]
    return language_id.fit_identifier(
        add_conflicting_columns(
            documents(scattered, training_rows + invalid_rows), "middle", "gram"
        )
    )


def test_probabilities_match_reference_and_sum_to_one(scattered):
    rows = [(seed, prose(seed, 40), "aa") for seed in range(30)] + [
        (0, "Zwölf Boxkämpfer, zwölf!", "bb")
    ] * 2
    models = kneser_ney.fit_character_models(
        documents(scattered, rows), order=3, held_grams=10_000
    ).held.by_language
    counts = Counter(extract_ngrams(rows[-1][1], 3) * 2)
    query_ngrams = extract_ngrams("zwölf kämpfe q", 3)
    expected = [
        -math.log2(reference_probability(counts, ngram)) for ngram in query_ngrams
    ]
    assert models["bb"].bits(to_code_points(query_ngrams)) == pytest.approx(
        expected, abs=1e-4
    )
    symbols = set("".join(SYLLABLES["aa"]) + " ")
    for context in ("th", " a", "qq"):
        *seen_probs, unseen_prob = np.exp2(
            -models["aa"].bits(
                to_code_points([context + symbol for symbol in [*symbols, "語"]])
            )
        )
        assert sum(seen_probs) + unseen_prob * (
            kneser_ney.ALPHABET_SIZE - len(symbols)
        ) == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("held_grams", [1, 200])
def test_models_exceeding_in_memory_limit_match_reference(scattered, held_grams):
    rows = [
        (seed, prose(seed, 40, lang), lang) for seed in range(5) for lang in SYLLABLES
    ]
    models = kneser_ney.fit_character_models(
        documents(scattered, rows), order=3, held_grams=held_grams
    )
    n_in_memory = sum(
        len(model.weights.hashes) for model in models.held.by_language.values()
    )
    assert held_grams // 2 <= n_in_memory <= held_grams < models.weights.count()
    texts = [None, "12", "語 q", *[prose(7, 12, lang) for lang in SYLLABLES] * 2]
    counts_by_lang = [
        Counter(
            ngram
            for row in rows
            if row[2] == lang
            for ngram in extract_ngrams(row[1], 3)
        )
        for lang in SYLLABLES
    ]
    scored_rows = models.with_scores(
        documents(scattered, enumerate(texts)), "scores"
    ).collect()
    assert len(scored_rows) == len(texts)
    for row in scored_rows:
        query_ngrams = extract_ngrams(row["text"] or "", 3)
        expected = [
            -sum(
                math.log2(reference_probability(counts, ngram))
                for ngram in query_ngrams
            )
            for counts in counts_by_lang
        ]
        assert row["scores"]["bits"] == pytest.approx(expected, rel=1e-6)


def test_predictions_are_independent_of_in_memory_limit(
    scattered, identifier, training_rows, odd_rows
):
    capped_identifier = language_id.fit_identifier(
        documents(scattered, training_rows), held_grams=1500
    )
    assert (
        identifier.models.held.contexts is None
        and capped_identifier.models.held.contexts is not None
    )
    docs_df = add_conflicting_columns(
        documents(scattered, [*odd_rows, *enumerate(FOREIGN_TEXTS)]),
        "digest",
        "gram",
        "bits",
        "n",
    )
    expected, actual = (
        collect_sorted_tuples(language_id.identify_languages(docs_df, model))
        for model in (identifier, capped_identifier)
    )
    assert actual == [pytest.approx(row, abs=1e-5) for row in expected]
    assert collect_sorted_tuples(
        language_id.drop_unknown_languages(docs_df, capped_identifier)
    ) == [row[:-4] for row in expected if not row[-1]]


def test_identifies_and_accepts_held_out_texts_of_any_length(scattered, identifier):
    cases = [
        (lang, prose(1000 + n, n, lang))
        for lang in SYLLABLES
        for n in (*range(3, 40), 50_000)
    ]
    predictions = run_language_id(scattered, identifier, [text for _, text in cases])
    assert identifier.languages == list(SYLLABLES)
    assert [(row["lang_pred"], row["rejected"]) for row in predictions] == [
        (lang, False) for lang, _ in cases
    ]


def test_prediction_uses_full_text(scattered, identifier):
    mixed_text = prose(1, 500, "aa") + prose(2, 5000, "bb")
    assert run_language_id(scattered, identifier, [mixed_text])[0]["lang_pred"] == "bb"


def test_unknown_languages_get_a_known_label_but_are_rejected(scattered, identifier):
    for row in run_language_id(scattered, identifier, FOREIGN_TEXTS):
        assert row["lang_pred"] in SYLLABLES and row["rejected"]


def test_threshold_tightens_for_long_texts_and_fit_uses_all_data(spark):
    rows = [(seed, prose(seed, 90), "aa") for seed in range(200)]
    identifier = language_id.fit_identifier(documents(spark, rows))
    # Simulate a closely related language by reversing every sixth word.
    related_text = " ".join(
        word if n % 6 else word[::-1] for n, word in enumerate(prose(500, 1000).split())
    )
    related_row, *known_lang_rows = run_language_id(
        spark,
        identifier,
        [related_text, *(prose(1000 + n, n) for n in (*range(3, 99), 50_000))],
    )
    assert (
        related_row["cross_entropy"]
        < identifier.usual_bits[0] + identifier.tolerated_bits[0]
    )
    assert related_row["rejected"] and not any(
        row["rejected"] for row in known_lang_rows
    )
    counts = Counter(ngram for row in rows for ngram in extract_ngrams(row[1], 4))
    query_ngrams = extract_ngrams("the stand", 4)
    expected = [
        -math.log2(reference_probability(counts, ngram)) for ngram in query_ngrams
    ]
    assert identifier.models.held.by_language["aa"].bits(
        to_code_points(query_ngrams)
    ) == pytest.approx(expected, abs=1e-4)


def test_breaks_language_ties_alphabetically(spark):
    tied_identifier = language_id.fit_identifier(
        documents(spark, [(1, prose(1, 30), lang) for lang in ("zz", "mm")])
    )
    assert [
        (row["lang_pred"], row["score"])
        for row in run_language_id(spark, tied_identifier, [prose(2, 30)])
    ] == [("mm", 0.5)]


def test_handles_edge_case_rows(scattered, identifier, odd_rows):
    docs_df = add_conflicting_columns(
        documents(scattered, odd_rows), "score", "rejected"
    )
    predictions = collect_rows(language_id.identify_languages(docs_df, identifier))
    assert len(predictions) == len(odd_rows)
    for row in predictions:
        bits, length = (
            identifier.models.held.score(pa.array([row["text"] or ""]))[0]
            .as_py()
            .values()
        )
        if length:
            odds = np.exp2((min(bits) - np.array(bits)) / identifier.temperature)
            assert (row["lang_pred"], row["cross_entropy"]) == (
                identifier.languages[odds.argmax()],
                min(bits) / length,
            )
            assert row["score"] == pytest.approx(1 / odds.sum(), rel=1e-12)
        assert 0 <= row["score"] <= 1
        assert (row["lang_pred"] == "und") == (
            not any(map(str.isalpha, row["text"] or ""))
        )
        assert row["lang_pred"] != "und" or (
            row["score"],
            row["cross_entropy"],
            row["rejected"],
        ) == (0, None, True)
    accepted_rows = collect_sorted_tuples(
        language_id.drop_unknown_languages(docs_df, identifier), "text", "rejected"
    )
    assert Counter(accepted_rows) == Counter(
        (row["text"], "extra") for row in predictions if not row["rejected"]
    )


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = documents(spark, [(1, prose(1, 80), None)])
    predictions_df = language_id.identify_languages(
        docs_df, language_id.fit_identifier(docs_df)
    )
    assert collect_sorted_tuples(predictions_df, "lang_pred", "score", "rejected") == [
        ("und", 0.0, True)
    ]


def test_single_pass_weighted_fit_matches_separate_fits(scattered):
    retained_text = prose(1, 40)
    retracted_text = prose(2, 40)
    rows = [
        ("aa", retained_text, 1, 2),
        ("aa", retracted_text, 1, 1),
        ("aa", retracted_text, 0, -1),
        ("bb", prose(3, 9, "bb"), 1, 0),
    ]
    texts_df = scattered.createDataFrame(
        rows, "lang string, text string, plain int, weighted int"
    )
    unweighted, weighted = (
        models.held
        for models in kneser_ney.fit_weighted_models(
            texts_df, ["plain", "weighted"], 3, 10_000
        )
    )
    assert (list(unweighted.by_language), list(weighted.by_language)) == (
        ["aa", "bb"],
        ["aa"],
    )
    for in_memory_models, training_texts in (
        (unweighted, [retained_text, retracted_text]),
        (weighted, [retained_text, retained_text]),
    ):
        counts, query_ngrams = Counter(
            ngram for text in training_texts for ngram in extract_ngrams(text, 3)
        ), extract_ngrams(retracted_text, 3)
        expected = [
            -math.log2(reference_probability(counts, ngram)) for ngram in query_ngrams
        ]
        assert in_memory_models.by_language["aa"].bits(
            to_code_points(query_ngrams)
        ) == pytest.approx(expected, abs=1e-4)


def test_threshold_changes_smoothly_with_training_set_size(spark):
    rows = [
        (seed, prose(seed, 90), f"of{n:02}") for n in range(1, 24) for seed in range(n)
    ]
    identifier = language_id.fit_identifier(documents(spark, rows))
    for tolerance in (identifier.tolerated_bits, identifier.long_tolerated_bits):
        thresholds = identifier.usual_bits + tolerance
        assert np.abs(np.diff(thresholds)).max() < (thresholds[0] - thresholds[-1]) / 4
