import base64
import math
import random
import re
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from classmill.llm import jobs, quality, text_measures
from classmill.llm.tokenizing import vocabulary_path
from tests.llm.corpus import (
    documents,
    prose,
    collect_sorted_tuples,
    add_conflicting_columns,
)
from tests.support import collect_rows


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = Counter(zip(words, words[1:], words[2:]))
    repeated = {
        i + offset
        for i in range(len(words))
        if trigrams[tuple(words[i : i + 3])] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def reference_entropy(ids):
    windows = [
        ids[max(min(start, len(ids) - 64), 0) :][:64]
        for start in range(0, len(ids), 64)
    ] or [[0]]
    return fmean(
        -sum(n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values())
        for ids in windows
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                ["a ", "b ", "é", "\n", "\r\n", "\x0b", "#|", "\xa0", "\x1c"]
            )
        ).map("".join)
    )
)
def test_word_counts_match_reference(texts):
    counts = text_measures.word_counts(pa.array(texts, pa.string()))
    assert list(zip(*(counts[name].tolist() for name in quality.COUNTS))) == list(
        map(plain_counts, texts)
    )


def test_dominant_script_has_highest_letter_count():
    texts = pa.array(["abc где", "ab где", "ქართული a", "12 !", ""])
    assert text_measures.dominant_scripts(texts, ["LATIN", "CYRILLIC"]).tolist() == [
        0,
        1,
        2,
        3,
        3,
    ]


@pytest.fixture(scope="module")
def labelled(odd_rows):
    """Return clean and synthetic low-quality documents with their expected rejection reasons."""
    words = prose(77, 300).split()
    encoded = [
        base64.b64encode(random.Random(seed).randbytes(24)).decode()
        for seed in range(80)
    ]
    cases = [
        *(
            (prose(seed, 150 + 9 * seed, lang), lang, None)
            for seed in range(100, 140)
            for lang in ("aa", "bb")
        ),
        (prose(5, 200, "cc"), "rare", None),
        (" ".join(words).title().swapcase(), "aa", "fertility"),
        *[(" ".join(encoded), "aa", "fertility")] * 60,
        (" ".join(encoded), None, "fertility"),
        (" ".join(f"{word * 3}\U000f0001" for word in words), None, "byte_fallback"),
        (" ".join(f"{word} is" for word in words), "aa", "entropy"),
    ]
    rows = [(doc_id, *case) for doc_id, case in enumerate(cases, start=1000)]
    return [
        *rows,
        (1000, "short", "aa", "base"),
        *((doc_id, text, None, "any") for doc_id, text in odd_rows),
    ]


@pytest.fixture(scope="module")
def docs(scattered, labelled):
    return add_conflicting_columns(
        documents(scattered, [row[:3] for row in labelled]),
        "kept",
        "n_words",
        "measures",
        "row",
    )


@pytest.fixture(scope="module")
def verdicts(docs):
    return collect_rows(jobs.quality_rules().judge(docs))


def find_verdict(verdicts, doc_id, text):
    counts = plain_counts(text or "")
    return next(
        row
        for row in verdicts
        if (row["doc_id"], *map(row.get, quality.COUNTS)) == (doc_id, *counts)
    )


def test_reports_metrics_and_rejection_reasons(labelled, verdicts, piece_library):
    assert len(verdicts) == len(labelled)
    for doc_id, text, _, reason in labelled:
        row = find_verdict(verdicts, doc_id, text)
        ids = piece_library.encode(text or "")
        assert row["chars_per_token"] == pytest.approx(
            len(text or "") / max(len(ids), 1)
        )
        assert row["token_entropy"] == pytest.approx(reference_entropy(ids))
        assert row["base_failed"] == (
            row["n_words"] < 50 or 100 * row["n_repeat_words"] > 50 * row["n_words"]
        )
        assert row["base_failed"] == (row["reason"] == "base") and row["kept"] == (
            row["reason"] is None
        )
        assert reason in ("any", row["reason"]), row


def test_filter_returns_passing_rows_unchanged(docs, labelled, verdicts):
    filtered_df = jobs.quality_rules().keep(docs)
    expected = [
        (doc_id, text)
        for doc_id, text, *_ in labelled
        if find_verdict(verdicts, doc_id, text)["kept"]
    ]
    assert filtered_df.columns == docs.columns and Counter(
        collect_sorted_tuples(filtered_df, "doc_id", "text")
    ) == Counter(expected)


@pytest.fixture(scope="module")
def sample(spark, data_root):
    """Return sample rows, IDs labelled good that pass, and IDs labelled bad that fail a threshold band."""
    table, labels = (
        pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        for name in ("documents", "labels")
    )
    rows = [(row["doc_id"], row["text"], row["lang"]) for row in table.to_pylist()]
    is_good = {row["doc_id"]: row["quality"] for row in labels.to_pylist()}
    reasons = dict(
        collect_sorted_tuples(
            jobs.quality_rules().judge(documents(spark, rows)), "doc_id", "reason"
        )
    )
    good_ids = {
        doc_id for doc_id in is_good if is_good[doc_id] and reasons[doc_id] is None
    }
    bad_ids = {
        doc_id
        for doc_id in is_good
        if not is_good[doc_id] and reasons[doc_id] not in (None, "base")
    }
    assert len(good_ids) > 100 and len(bad_ids) > 10
    return rows, good_ids, bad_ids


def test_null_or_rare_lang_uses_predicted_language_thresholds(spark, sample):
    rows, good_ids, bad_ids = sample
    relabelled = [
        (n, text, [None, f"rare{n}"][n % 2] if n in good_ids | bad_ids else lang)
        for n, text, lang in rows
    ]
    passed_ids = {
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            jobs.quality_rules().keep(documents(spark, relabelled)), "doc_id"
        )
    }
    assert passed_ids & (good_ids | bad_ids) == good_ids


def test_corpus_without_lang_uses_thresholds_fitted_per_script(spark, sample):
    rows, good_ids, bad_ids = sample
    passed_by_id = dict(
        collect_sorted_tuples(
            jobs.quality_rules().judge(documents(spark, [row[:2] for row in rows])),
            "doc_id",
            "kept",
        )
    )
    assert len(passed_by_id) == len(rows) and all(
        passed_by_id[doc_id] for doc_id in good_ids
    )
    assert fmean(passed_by_id[doc_id] for doc_id in bad_ids) <= 0.25


def reference_rates(text, sp_model, byte_tokenizer):
    ids = sp_model.encode(text)
    byte_ids = byte_tokenizer.encode(text, add_special_tokens=False).ids
    fallbacks = [
        token
        for token in ids
        if sp_model.is_byte(token) and sp_model.id_to_piece(token) != "<0x0A>"
    ]
    return (
        len(text) / len(ids),
        len(text) / len(byte_ids),
        len(fallbacks) / len(ids),
        reference_entropy(ids),
    )


def reference_verdicts(rates, n_words, fixed_band):
    """Return whether each text passes the quality filter, assuming distinct, unlabelled texts in a single script."""
    q1, median, q3 = np.percentile(rates.round(3), [25, 50, 75], axis=0)
    length_scale = np.sqrt(
        (np.exp(np.median(np.log(n_words).round(2))) / n_words).clip(1)
    )
    margins = (
        np.maximum(3 * (q3 - q1), list(quality.LEAST_MARGINS.values()))
        * length_scale[:, None]
    )
    chars, byte_chars, fallback, entropy = (
        min((len(rates) - 1) / 19, 1) * (rates - median) / margins
    ).T
    chars_in_range = (np.maximum(chars, byte_chars) >= -1) & (
        np.minimum(chars, byte_chars) <= 1
    )
    min_chars, max_chars, max_fallback, min_entropy = fixed_band
    in_fixed_band = (rates >= [min_chars, 0, 0, min_entropy]) & (
        rates <= [max_chars, np.inf, max_fallback, np.inf]
    )
    return (
        chars_in_range & (fallback <= 1) & (entropy >= -1) & in_fixed_band.all(axis=1)
    ).tolist()


@pytest.mark.parametrize("n_texts", [19, 20])
def test_rates_and_verdicts_match_reference_with_and_without_small_sample_shrinkage(
    spark, piece_library, n_texts
):
    words = prose(77, 300).split()
    uppercase_variants = [
        " ".join([*map(str.upper, words[:n]), *words[n:]]) for n in (20, 120, 300)
    ]
    texts = [
        *(prose(seed, 200 + 9 * seed) for seed in range(n_texts - 3)),
        *uppercase_variants,
    ]
    byte_tokenizer = Tokenizer.from_file(vocabulary_path(jobs.BYTE_VOCABULARY))
    rates = np.array(
        [reference_rates(text, piece_library, byte_tokenizer) for text in texts]
    )
    expected = reference_verdicts(
        rates,
        np.array([len(text.split()) for text in texts]),
        quality.SCRIPT_BANDS["LATIN"],
    )
    actual = (
        jobs.quality_rules()
        .judge(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .toArrow()
        .to_pandas()
    )
    assert actual[quality.RATES].to_numpy() == pytest.approx(rates)
    assert (
        actual["kept"].tolist() == expected and all(expected[:-2]) and not expected[-1]
    )


def test_language_classifier_trains_on_bounded_sample(spark, monkeypatch):
    train_labels, fit = [], quality.fit_identifier
    monkeypatch.setattr(
        quality,
        "fit_identifier",
        lambda rows: train_labels.extend(collect_sorted_tuples(rows, "lang"))
        or fit(rows),
    )
    rows = [
        (seed, prose(seed, 150, lang), lang)
        for seed in range(25)
        for lang in ("aa", "bb")
    ] * 2
    unlabelled = [
        (100, prose(100, 150, "bb"), None),
        (101, prose(101, 150, "aa").upper(), None),
    ]
    verdicts = jobs.quality_rules(training_texts=6).judge(
        documents(spark, rows + unlabelled)
    )
    assert collect_sorted_tuples(verdicts.where("doc_id >= 100"), "doc_id", "kept") == [
        (100, True),
        (101, False),
    ]
    assert train_labels == [("aa",)] * 6 + [("bb",)] * 6
