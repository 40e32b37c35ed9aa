"""Tests for error-prone rules, using small hand-computed examples. All people and texts are synthetic."""

from datetime import timedelta

import pytest

from classmill.jobs.activity import uncredited_commits
from classmill.operators import (
    answer_stats,
    answers,
    listings,
    notebooks,
    readmes,
    sessions,
    submissions,
    surveys,
)
from tests.samples.documents import FIXED_COLUMNS, to_csv_text
from tests.samples.notebooks import cell, notebook
from tests.samples.repos import DEADLINE
from tests.support import create_df, collect_rows, write_tables

FIRST, SECOND = (
    "## Exercise A\nDescribe the loop.",
    "## Quick Poll 2\nHow long did all of this take you?",
)


def extract(spark, starter_cells, **texts_by_login):
    files = (
        dict(
            assignment_id=1,
            login=login,
            path="a.ipynb",
            saved_at=DEADLINE,
            content=notebook(*cells),
        )
        for login, cells in {
            "origin": starter_cells,
            **{login: map(cell, texts) for login, texts in texts_by_login.items()},
        }.items()
    )
    parsed_df = notebooks.parse_notebooks(create_df(spark, files))
    return answers.extract_answers(parsed_df, answers.build_prompts(parsed_df)).drop(
        "metadata"
    )


def test_prompt_matching_allows_ten_edits_and_breaks_ties_by_earliest_cell(spark):
    answers_df = extract(
        spark,
        [cell(FIRST)],
        ten=[FIRST + "🐢" * 10, "yes"],
        eleven=[FIRST + "🐢" * 11, "yes"],
        tied=[FIRST + "!", "early", FIRST + "?", "late"],
        closer=[FIRST + "!", "early", FIRST, "late"],
        empty=[],
    )
    assert {
        row.login: row.pick("distance status answer_text")
        for row in collect_rows(answers_df)
    } == {
        "ten": (10, "answered", "yes"),
        "eleven": (None, "missed", None),
        "tied": (1, "answered", "early"),
        "closer": (0, "answered", "late"),
        "empty": (None, "missed", None),
    }


def test_multi_cell_answer_boundaries(spark):
    starter = [
        cell(text, metadata={"allow_multi_cell": True}) for text in (FIRST, SECOND)
    ]
    answers_df = extract(
        spark,
        starter,
        whole=[FIRST, "a", "b", SECOND, "1", "h"],
        trailing=[FIRST, "a", "", SECOND],
        cut=[FIRST, "a"],
    )
    assert {
        row.pick("login prompt_name"): row.answer_text or row.status
        for row in collect_rows(answers_df)
    } == {
        ("whole", "1. Exercise A"): "a\nb",
        ("whole", "2. Quick Poll 2"): "1\nh",
        ("trailing", "1. Exercise A"): "blank",
        ("trailing", "2. Quick Poll 2"): "missed",
        ("cut", "1. Exercise A"): "missed",
        ("cut", "2. Quick Poll 2"): "missed",
    }
    assert [
        row.pick("slug response")
        for row in collect_rows(answer_stats.get_poll_responses(answers_df))
    ] == [("quick_poll", "1h")]


def test_readme_titles_and_headings(spark):
    cases = {
        "# About Me\nhi": "##  Ada\nhi",
        "# Hello\n##x": "##  Hello (Ada)\n###  x",
        "# I am Ada": "##  I am Ada\n",
        None: "##  Ada\n",
    }
    titled_df = readmes.retitle_readmes(
        create_df(spark, (dict(readme=text, display_name="Ada") for text in cases))
    )
    assert {
        row.readme: row.markdown
        for row in collect_rows(readmes.normalize_headings(titled_df, "section"))
    } == cases


@pytest.mark.parametrize(
    "prefix, logins", [(None, ["l", "nn", ""]), ("hw-", ["al", "ann", "solo"])]
)
def test_infers_logins_from_repo_names(spark, prefix, logins):
    repos_df = create_df(
        spark,
        (
            dict(assignment_id=key, name=name)
            for key, name in [(1, "hw-al"), (1, "hw-ann"), (2, "solo")]
        ),
    )
    assert [
        row.login
        for row in collect_rows(listings.infer_logins(repos_df, prefix).orderBy("name"))
    ] == logins


@pytest.mark.parametrize(
    "drop, kept", [("any", ["Rating"]), ("all", ["Rating", "Comment"])]
)
def test_drops_questions_with_blank_answers(spark, drop, kept):
    csv_rows = [
        [*FIXED_COLUMNS, "Rating", "Comment", "Unused"],
        ["Final", "bo", "", "Ada", "King", "ada", "1", "4", "", ""],
        ["Final", "ada", "", "Bo", "Li", "bo", "2", "5", "N/A", ""],
    ]
    export = dict(
        survey_id=1,
        org="u",
        file_name="a.csv",
        exported_at=DEADLINE,
        content=to_csv_text(csv_rows).encode(),
    )
    parsed_df = surveys.parse_exports(create_df(spark, [export]))
    questions_df = surveys.with_question_texts(
        surveys.survey_questions(surveys.survey_records(parsed_df), drop), parsed_df
    )
    assert [
        row.question
        for row in collect_rows(questions_df.filter("kept").orderBy("question_pos"))
    ] == kept


@pytest.mark.parametrize(
    "ignore_case, picked", [(False, ["Zara", "ana"]), (True, ["ana", "bea"])]
)
def test_selects_first_matching_logins(spark, ignore_case, picked):
    submissions_df = create_df(
        spark,
        (dict(assignment_id=1, login=login) for login in ("bea", "Al", "Zara", "ana")),
    )
    selected_df = submissions.select_submissions(
        submissions_df, match="a", limit=2, ignore_case=ignore_case
    )
    assert [row.login for row in collect_rows(selected_df.orderBy("pick_no"))] == picked


def test_sessions_split_only_on_gaps_over_30_minutes(spark):
    times = [DEADLINE + timedelta(seconds=seconds) for seconds in (0, 1800, 3600, 5401)]
    commits_df = create_df(
        spark,
        (
            dict(repo="a/b", author_login="a", authored_at=time, files=["x", "x"])
            for time in times
        ),
    )
    actual = sorted(
        row.pick("started_at ended_at n_commits n_paths")
        for row in collect_rows(sessions.sessionize_commits(commits_df))
    )
    assert actual == [(times[0], times[2], 3, 1), (times[3], times[3], 1, 1)]


def test_classifies_authors_of_uncredited_commits(spark, tmp_path):
    expected_by_author = {
        ("ada", "ada@x.example"): None,
        ("ada-at-home", "ADA@x.example"): ("self", None),
        (None, "office@x.example"): ("staff", None),
        ("prof", None): ("staff", None),
        ("helper", ""): ("staff", None),
        ("Bo", "twins@x.example"): ("classmate", "bo"),
        ("cy", "twins@x.example"): ("classmate", "bo"),
        ("Prof", None): ("unknown", None),
        (None, None): ("unknown", None),
    }
    commits = [
        dict(
            repo="ada/hw",
            seq=seq,
            sha=f"c{seq}",
            parents=[],
            author_login=login,
            author_email=email,
        )
        for seq, (login, email) in enumerate(expected_by_author)
    ]
    commits += [dict(commits[-1], seq=20, sha="merge", parents=["a", "b"]), commits[1]]
    commits += [
        dict(repo=repo, seq=21, sha="start", parents=[], author_login="prof")
        for repo in ("u/hw", "ada/hw")
    ]
    staff_fields = dict(instructors=["prof"], excluded_emails=["office@x.example"])
    data_dir = write_tables(
        tmp_path,
        assignments=[
            dict(
                assignment_id=1,
                org="u",
                origin_repo="u/hw",
                mode="fork",
                **staff_fields,
            )
        ],
        repos=[
            dict(repo="u/hw"),
            *(
                dict(repo=f"{n}/hw", owner_login=n, fork_of="u/hw")
                for n in ("ada", "bo", "cy")
            ),
        ],
        team_members=[dict(org="u", team="NINJAS", login="helper")],
        repo_commits=commits,
    )
    result_df = uncredited_commits(spark, data_dir).orderBy("seq")
    assert [
        row.pick("written_by classmate") for row in collect_rows(result_df)
    ] == list(filter(None, expected_by_author.values()))
