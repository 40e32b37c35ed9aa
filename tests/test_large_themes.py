"""Tests that theme clustering is independent of partitioning and extra iterations do not reshuffle the answers."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from classmill.models import themes
from tests.brute_force.common import Row
from tests.support import assert_same_rows, create_df, collect_rows, traffic


def make_answers(prompt_idx, texts):
    prompt = Row(assignment_id=1, path="a", prompt_idx=prompt_idx)
    return [
        Row(prompt, login=f"s{i}", answer_text=text) for i, text in enumerate(texts)
    ]


def reference_kmeans(rows, n_themes):
    """Cluster one prompt's answers with k-means, using dicts as sparse vectors."""
    counts = Counter(word for row in rows for word in row.answer_text.split())
    idf = {word: math.log((len(rows) + 1) / count) for word, count in counts.items()}

    def normalize(vector):
        return {
            word: weight / math.hypot(*vector.values())
            for word, weight in vector.items()
        }

    def get_top_words(scores, n):
        return sorted(scores, key=lambda word: (-scores[word], word))[:n]

    vectors = [
        normalize({word: idf[word] for word in row.answer_text.split()}) for row in rows
    ]
    top_words = [
        max(vector, key=lambda word: (counts[word] * idf[word], word), default="")
        for vector in vectors
    ]
    seeds = get_top_words(Counter(filter(None, top_words)), n_themes)
    prev_labels, labels = None, [theme * (theme in seeds) for theme in top_words]
    while prev_labels != labels:
        sums = defaultdict(Counter)
        for vector, theme in zip(vectors, labels):
            sums[theme].update(vector if theme else {})
        weights = {
            theme: {word: round(total, 9) for word, total in totals.items()}
            for theme, totals in sums.items()
        }
        best_matches = [(0.0, True, "")] * len(rows)
        for candidate, centroid in zip(weights, map(normalize, weights.values())):
            for i, vector in enumerate(vectors):
                cosine = round(
                    sum(
                        weight * centroid.get(word, 0)
                        for word, weight in vector.items()
                    ),
                    9,
                )
                best_matches[i] = max(
                    best_matches[i], (float(cosine), candidate == labels[i], candidate)
                )
        prev_labels, labels = labels, [theme for *_, theme in best_matches]
    return [
        Row(
            row,
            similarity=cosine,
            keywords=", ".join(get_top_words(weights[theme], 3)),
            theme_size=labels.count(theme),
        )
        for row, (cosine, _, theme) in zip(rows, best_matches)
    ]


@pytest.mark.parametrize(
    "options", [{}, {"block_words": 50}], ids=["whole", "in blocks"]
)
def test_themes_match_reference_kmeans(spark, options):
    # The answers are synthetic.
    rng = Random(0)
    words = [f"{stem}{i}" for stem in ("w", "é") for i in range(8)]
    texts = [
        [" ".join(rng.sample(words, rng.randint(1, 5))) for _ in range(size)]
        for size in (1, 3, 9, 22, 40)
    ]
    answers_per_prompt = [
        make_answers(i, [*prompt_texts, "alone", ""])
        for i, prompt_texts in enumerate(texts)
    ]
    actual_df = themes.response_themes(
        create_df(spark, sum(answers_per_prompt, [])), n_themes=3, **options
    )
    expected = [row for rows in answers_per_prompt for row in reference_kmeans(rows, 3)]
    assert_same_rows(actual_df.drop("theme_no", "is_example"), expected)


def test_extra_iterations_do_not_reshuffle_answers(spark):
    # The answers are synthetic. Each link in the chain takes one more iteration to be assigned to the theme.
    rng = Random(0)
    words = [f"w{i}" for i in range(2000)]
    texts = [" ".join(["link0", *rng.sample(words, 40)]) for _ in range(300)]

    def measure_bytes_moved(n_links):
        links = [f"link{i} link{i + 1}" for i in range(n_links)]
        with traffic(spark) as metrics:
            rows = collect_rows(
                themes.response_themes(
                    create_df(spark, make_answers(0, texts + links)), n_themes=1
                )
            )
        assert {row.theme_no for row in rows} == {1}
        return metrics["moved"]

    assert measure_bytes_moved(8) < 1.2 * measure_bytes_moved(1)


def test_extra_iterations_do_not_reshuffle_blocks(spark):
    # The answers are synthetic. They fill two blocks, which is fewer than the session's shuffle partitions.
    rng = Random(0)
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(["link0", *rng.sample(words, 40)]) for _ in range(2000)]

    def measure_bytes_moved(n_links):
        links = [f"link{i} link{i + 1}" for i in range(n_links)]
        answers_df = create_df(spark, make_answers(0, texts + links))
        with traffic(spark) as metrics:
            rows = collect_rows(
                themes.response_themes(answers_df, n_themes=1, block_words=50_000)
            )
        assert [row.theme_no for row in rows] == [1] * (len(texts) + n_links)
        return metrics["moved"]

    assert measure_bytes_moved(8) < 1.2 * measure_bytes_moved(1)
