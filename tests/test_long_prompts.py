"""Tests for long prompts, which are compared with each distinct cell text only once. All texts are synthetic."""

import pytest

from classmill.cli import get_coursework_jobs
from classmill.operators import answers, notebooks
from classmill.plans.lineage import materialize
from tests.samples.notebooks import cell, notebook
from tests.samples.repos import DEADLINE
from tests.support import assert_same_rows, create_df, collect_rows

FIRST, SECOND = (
    f"## Exercise {name}\n" + f"Explain {name} in your own words. " * 60
    for name in ("loops", "sets")
)


def parse(spark, texts_by_login):
    starter_cells = [
        cell(text, metadata={"allow_multi_cell": True}) for text in (FIRST, SECOND)
    ]
    cells_by_login = {"origin": starter_cells} | {
        login: map(cell, texts) for login, texts in texts_by_login.items()
    }
    files = (
        dict(
            assignment_id=1,
            login=login,
            path="a.ipynb",
            saved_at=DEADLINE,
            content=notebook(*cells),
        )
        for login, cells in cells_by_login.items()
    )
    parsed_df = materialize(notebooks.parse_notebooks(create_df(spark, files)))
    return parsed_df, answers.build_prompts(parsed_df)


@pytest.mark.parametrize(
    "name, long_prompt", [("match_prompts", 0), ("answer_status", 45)]
)
def test_results_are_independent_of_long_prompt_threshold(
    spark, awkward, monkeypatch, name, long_prompt
):
    monkeypatch.setattr(answers, "LONG_PROMPT", long_prompt)
    assert_same_rows(
        get_coursework_jobs()[name](spark, awkward.data_dir), awkward.expected(name)
    )


def test_edit_distance_is_computed_once_per_distinct_text(spark):
    variants = [FIRST + "!", FIRST[:-3], FIRST.upper(), FIRST]
    parsed_df, prompts_df = parse(
        spark, {f"s{n}": [variants[n % 4], f"answer {n}", SECOND] for n in range(200)}
    )
    candidates_df = answers.find_candidate_cells(
        parsed_df, prompts_df, answers.MAX_DISTANCE
    )
    assert candidates_df.count() == 150
    distances_df = answers.compute_candidate_distances(
        candidates_df, prompts_df, answers.MAX_DISTANCE
    )
    assert sorted(row.distance for row in collect_rows(distances_df)) == [-1, 1, 3]


def test_answer_ends_at_edited_prompt_despite_earlier_exact_match(spark):
    parsed_df, prompts_df = parse(
        spark,
        {
            "edited": [SECOND + "?", FIRST + "!", "a", "b", SECOND + "??", "c"],
            "moved": [SECOND, FIRST, "a", SECOND + "?", "b"],
        },
    )
    actual_df = (
        answers.extract_answers(parsed_df, prompts_df)
        .filter("prompt_idx = 0")
        .select("login", "distance", "answer_text")
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        ("edited", 1, "a\nb"),
        ("moved", 0, "a"),
    ]
