"""Validate each job's output against a plain SQL or brute-force reference, or otherwise against its invariants."""

import json
import math
from bisect import bisect_left, bisect_right
from datetime import timedelta
from statistics import fmean

import pytest

from classmill.cli import get_coursework_jobs
from classmill.jobs.notebooks import answer_review_sample
from classmill.plain_sql import statements
from tests.brute_force import ExpectedResults
from tests.brute_force.common import Row, group_rows, add_row_numbers
from tests.brute_force.notebooks import ANSWER_KEY, PROMPT_KEY
from tests.support import assert_same_rows, collect_rows

EXACT_JOBS = [
    name
    for name in get_coursework_jobs()
    if name in statements() or hasattr(ExpectedResults, name)
]
# Text columns with no fixed wording or formatting; other tests cover them.
IGNORED_COLUMNS = ["detail", "cleaned"]


def assert_job_matches_expected(runs, job_name):
    expected = runs.expected(job_name)
    assert expected
    tolerance = 1e-6 if job_name == "prompt_difficulty_model" else 1e-9
    assert_same_rows(runs.rows(job_name).drop(*IGNORED_COLUMNS), expected, tolerance)


@pytest.mark.parametrize("job_name", EXACT_JOBS)
def test_job_matches_reference_on_edge_case_data(awkward, job_name):
    assert_job_matches_expected(awkward, job_name)


@pytest.mark.parametrize("job_name", EXACT_JOBS)
def test_job_matches_reference_on_typical_data(ordinary, job_name):
    assert_job_matches_expected(ordinary, job_name)


def test_clear_notebook_outputs_preserves_other_content(awkward):
    key = "assignment_id login path"
    actual = {
        row.pick(key): json.loads(row.cleaned)
        for row in collect_rows(awkward.rows("clear_notebook_outputs"))
    }
    assert actual == {
        row.pick(key): row.cleaned for row in awkward.expected("clear_notebook_outputs")
    }


def test_approx_distinct_counts_are_within_five_percent(awkward, ordinary):
    for runs in (awkward, ordinary):
        commits = runs.brute_force.table("repo_commits")
        commits_by_period = group_rows(
            (
                Row(row, period=f"{row.committed_at:{fmt}}")
                for row in commits
                for fmt in ("%Y-%m", "%Y", "all")
            ),
            "period",
        )
        estimates = collect_rows(runs.rows("approx_active_authors"))
        assert sorted(row.pick("period") for row in estimates) == sorted(
            commits_by_period
        )
        for row in estimates:
            for estimate_col, source_col in (
                ("n_authors", "author_login"),
                ("n_repos", "repo"),
                ("n_commits", "sha"),
            ):
                exact_count = len(
                    {commit[source_col] for commit in commits_by_period[row.period,]}
                    - {None}
                )
                assert abs(row[estimate_col] - exact_count) <= max(
                    2, 0.05 * exact_count
                )


def test_approx_quantile_rank_error_is_within_one_percent(awkward, ordinary):
    for runs in (awkward, ordinary):
        estimates = group_rows(
            collect_rows(runs.rows("approx_commit_time_quantiles")), "assignment_id"
        )
        for (assignment_id,), commits in group_rows(
            runs.expected("student_commits"), "assignment_id"
        ).items():
            deadline = runs.brute_force.assignments[assignment_id].deadline
            assert sorted(row.percent for row in estimates[assignment_id,]) == (
                [10, 50, 90, 99] if deadline else []
            )
            for row in estimates[assignment_id,]:
                values = sorted(
                    (commit.authored_at - deadline) // timedelta(seconds=1)
                    for commit in commits
                )
                min_rank = bisect_left(values, row.seconds_after) + 1
                max_rank = bisect_right(values, row.seconds_after)
                tolerance = 0.01 * len(values) + 1
                assert row.n_commits == len(values) and min_rank <= max_rank
                assert (
                    min_rank - tolerance
                    <= len(values) * row.percent / 100
                    <= max_rank + tolerance
                )


def test_review_sample_is_complete_and_uniform(awkward, ordinary):
    for runs in (awkward, ordinary):
        answered = {
            row.pick(ANSWER_KEY): row
            for row in add_row_numbers(
                runs.brute_force.answered, PROMPT_KEY, "login", "place"
            )
        }
        sample = collect_rows(runs.rows("answer_review_sample"))
        sample_by_prompt = group_rows(sample, PROMPT_KEY)
        for prompt, rows in group_rows(answered.values(), PROMPT_KEY).items():
            assert [row.n_answered for row in sample_by_prompt[prompt]] == [
                len(rows)
            ] * min(5, len(rows))
        assert all(
            row.answer_text == answered[row.pick(ANSWER_KEY)].answer_text
            for row in sample
        )
        relative_ranks = [
            (answered[row.pick(ANSWER_KEY)].place - 0.5) / row.n_answered
            for row in sample
            if row.n_answered > 5
        ]
        assert abs(fmean(relative_ranks) - 0.5) <= 1.2 / math.sqrt(len(relative_ranks))


def test_review_sample_is_deterministic_per_seed(spark, awkward):
    def collect_answer_keys(df):
        return {row.pick(ANSWER_KEY) for row in collect_rows(df)}

    baseline_keys = collect_answer_keys(awkward.rows("answer_review_sample"))
    assert (
        collect_answer_keys(answer_review_sample(spark, awkward.data_dir))
        == baseline_keys
    )
    assert (
        collect_answer_keys(answer_review_sample(spark, awkward.data_dir, seed=1))
        != baseline_keys
    )
