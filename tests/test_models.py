"""Tests for held-out quality and other model properties. Models with a unique exact solution are in `test_results`."""

import math
from bisect import bisect_left, bisect_right
from datetime import timedelta
from functools import partial
from random import Random
from statistics import fmean

import pytest

from classmill.jobs.models import comment_rating_model, late_risk_model
from classmill.models import comment_rating, late_risk, peer_credit, themes
from tests.brute_force.common import Row, group_rows
from tests.brute_force.notebooks import PROMPT_KEY
from tests.samples.repos import DEADLINE
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    read_versioned_table,
)


def area_under_roc(rows):
    on_time_risks = sorted(row.risk for row in rows if not row.is_late)
    return fmean(
        (bisect_left(on_time_risks, row.risk) + bisect_right(on_time_risks, row.risk))
        / 2
        / len(on_time_risks)
        for row in rows
        if row.is_late
    )


def read_quality_by_split(spark, folder):
    return {
        row.split: row
        for row in collect_rows(read_versioned_table(spark, folder / "quality"))
    }


def test_late_risk_meets_auc_threshold_on_held_out_year(spark, data_root, tmp_path):
    splits = group_rows(
        collect_rows(late_risk_model(spark, str(data_root / "sf0.1"), tmp_path)),
        "split",
    )
    assert (
        area_under_roc(splits["train",]) >= 0.7
        and area_under_roc(splits["test",]) >= 0.7
    )
    assert read_quality_by_split(spark, tmp_path)[
        "test"
    ].area_under_roc == pytest.approx(
        area_under_roc(splits["test",])
    )
    assert list((tmp_path / "models").glob("*/metadata"))


def test_late_risk_features_ignore_commits_after_prediction_cutoff(spark):
    rng = Random(0)
    submissions = [
        Row(assignment_id=i, login=f"s{student}", deadline=DEADLINE + timedelta(days=i))
        for i in range(7)
        for student in range(30)
    ]

    def sample_time_near(deadline):
        return deadline + timedelta(hours=12 * rng.randrange(-8, 9))

    commits = [
        Row(
            row,
            authored_at=sample_time_near(row.deadline),
            committed_at=sample_time_near(row.deadline),
        )
        for row in rng.choices(submissions, k=400)
    ]

    def build_features(known_commits):
        rows = collect_rows(
            late_risk.examples(
                create_df(spark, submissions), create_df(spark, known_commits)
            )
        )
        return {row.login: row.inputs for row in rows if row.assignment_id == 5}

    cutoff = DEADLINE + timedelta(days=3)
    full_history_features = build_features(commits)
    assert (
        build_features([commit for commit in commits if commit.committed_at <= cutoff])
        == full_history_features
    )
    assert (
        build_features([commit for commit in commits if commit.committed_at < cutoff])
        != full_history_features
    )


def test_late_risk_labels_are_correct_and_reruns_are_deterministic(spark, awkward):
    commits = group_rows(awkward.expected("student_commits"), "assignment_id login")
    expected = []
    for row in awkward.expected("student_submissions"):
        if deadline := awkward.brute_force.assignments[row.assignment_id].deadline:
            times = [
                commit.authored_at for commit in commits[row.assignment_id, row.login]
            ]
            expected.append(
                Row(
                    row,
                    split="train" if deadline.year < 2025 else "test",
                    is_late=not times or max(times) > deadline,
                )
            )
    assert_same_rows(awkward.rows("late_risk_model").drop("risk"), expected)
    assert_same_rows(
        late_risk_model(spark, awkward.data_dir),
        collect_rows(awkward.rows("late_risk_model")),
        tolerance=0,
    )


def test_comment_rating_beats_baseline_rmse_on_held_out_year(
    spark, data_root, tmp_path
):
    splits = group_rows(
        collect_rows(comment_rating_model(spark, str(data_root / "sf0.1"), tmp_path)),
        "split",
    )
    train_mean = fmean(row.mean_rating for row in splits["train",])
    rmse = math.sqrt(
        fmean((row.mean_rating - row.predicted) ** 2 for row in splits["test",])
    )
    baseline_rmse = math.sqrt(
        fmean((row.mean_rating - train_mean) ** 2 for row in splits["test",])
    )
    assert rmse <= 0.8 * baseline_rmse
    assert read_quality_by_split(spark, tmp_path)["test"].pick(
        "rmse baseline_rmse"
    ) == pytest.approx((rmse, baseline_rmse))


def test_comment_rating_labels_and_default_prediction_without_training_data(
    spark, awkward
):
    reviews = awkward.expected("commented_reviews")
    assert_same_rows(awkward.rows("comment_rating_model").drop("predicted"), reviews)
    untrained_df = comment_rating_model(
        spark, awkward.data_dir, test_from="2000-01-01T00:00:00Z"
    )
    assert_same_rows(
        untrained_df, [Row(row, split="test", predicted=3.0) for row in reviews]
    )


def test_writes_ability_and_leniency_tables(spark, awkward):
    abilities = collect_rows(
        read_versioned_table(
            spark, awkward.folder("prompt_difficulty_model") / "abilities"
        )
    )
    probabilities = {
        row.pick(PROMPT_KEY): row.answer_chance
        for row in awkward.expected("prompt_difficulty_model")
    }
    attempts = group_rows(awkward.brute_force.required, "login")
    assert len(abilities) == len(attempts)
    for student in abilities:
        predicted = sum(
            1
            / (
                1
                + (1 / probabilities[row.pick(PROMPT_KEY)] - 1)
                * math.exp(-student.ability)
            )
            for row in attempts[student.login,]
        )
        assert student.n_answered - predicted == pytest.approx(
            student.ability, abs=1e-5
        )
    assert_same_rows(
        read_versioned_table(
            spark, awkward.folder("rater_adjusted_ratings") / "leniency"
        ),
        awkward.brute_force.rating_effects("rater"),
    )


def test_join_based_solver_for_large_teams_matches_in_task_solver(spark):
    rng = Random(0)
    students = [f"u{i:03}" for i in range(1020)]
    reviews = [
        (rater, person)
        for rater in students[5:]
        for person in rng.sample(students, 200)
        if person != rater
    ]
    reviews += [("x", "y"), ("y", "x"), ("y", "z")]
    ratings_df = create_df(
        spark,
        (
            Row(survey_id=1, rater=a, person=b, rating=rng.randint(1, 5))
            for a, b in reviews
        ),
    )
    teams = [
        Row(survey_id=1, username=name, team=team[0])
        for team in (students, "xyz")
        for name in team
    ]
    assert len(reviews) > 200_000
    for solve in (
        partial(peer_credit.peer_standing, create_df(spark, teams)),
        peer_credit.rating_effects,
    ):
        assert_same_rows(
            solve(ratings_df),
            collect_rows(solve(ratings_df, large_team=2 * len(reviews))),
        )


def test_comment_rating_uses_rare_words_and_is_deterministic(spark):
    def fit_predict(rows):
        examples_df = create_df(spark, rows).repartition(3)
        scored_df = comment_rating.score(examples_df, comment_rating.train(examples_df))
        return {row.rater: row.predicted for row in collect_rows(scored_df)}

    # Each of the 1,200 uninformative words occurs twice as often as either of the two predictive words.
    reviews = [
        ([f"filler{n}" for n in range(start, start + 100)], 3.0)
        for start in range(0, 1200, 100)
    ] * 10
    reviews += [(["superb"], 5.0), (["absent"], 1.0)] * 5
    rows = [
        Row(
            survey_id=1,
            rater=str(i),
            evaluatee="e",
            split="train",
            mean_rating=rating,
            words=words,
        )
        for i, (words, rating) in enumerate(reviews)
    ]
    predicted = fit_predict(rows)
    assert (
        predicted["120"] == predicted["122"] > 4.5
        and predicted["121"] == predicted["123"] < 1.5
    )
    assert fit_predict(rows[::-1]) == predicted


def test_theme_assignment_uses_lowest_weight_word_and_runs_to_convergence(spark):
    # Each chained answer shares one word with the previous answer; the first shares the theme's 61st-ranked word.
    base_text = " ".join(f"topic{i}" for i in range(60))
    texts = [
        *[base_text] * 3,
        f"{base_text} link0",
        *(f"link{i} link{i + 1}" for i in range(4)),
    ]
    prompt = Row(assignment_id=1, path="a", prompt_idx=0)
    rows = [
        Row(prompt, login=f"s{i}", answer_text=text) for i, text in enumerate(texts)
    ]
    assert {
        row.theme_no
        for row in collect_rows(
            themes.response_themes(create_df(spark, rows), n_themes=1)
        )
    } == {1}


def test_recovers_ground_truth_themes(spark):
    # The feedback is synthetic.
    rng = Random(0)
    topics = [
        "setup install failed laptop",
        "great fun puzzle enjoyed",
        "wording unclear confused example",
    ]
    true_labels = {f"s{i}": rng.choice([0, 0, 1, 1, 2]) for i in range(300)}
    texts = {
        login: " ".join(
            [
                "The",
                "week",
                *rng.sample(topics[topic].split(), 3),
                f"noise{rng.randrange(80)}",
            ]
        )
        for login, topic in true_labels.items()
    }
    rows = [
        dict(assignment_id=1, path="a", prompt_idx=0, login=login, answer_text=text)
        for login, text in [*texts.items(), ("odd", "?!"), ("silent", None)]
    ]
    clusters = group_rows(
        collect_rows(themes.response_themes(create_df(spark, rows), n_themes=3)),
        "theme_no",
    )
    assert [row.login for row in clusters.pop((themes.OTHER,))] == ["odd"]
    assert sorted(
        sorted({true_labels[row.login] for row in members})
        for members in clusters.values()
    ) == [[0], [1], [2]]
    for members in clusters.values():
        assert set(members[0].keywords.split(", ")) <= set(
            topics[true_labels[members[0].login]].split()
        )
        assert (
            members[0].theme_size == len(members)
            and sum(row.is_example for row in members) == 3
        )


def test_every_answer_has_one_theme(awkward):
    assert_same_rows(
        awkward.rows("response_themes").select(
            *PROMPT_KEY.split(), "login", "answer_text"
        ),
        awkward.brute_force.answered,
    )


def test_comment_rating_training_raises_if_not_converged(spark, monkeypatch):
    reviews = (
        Row(split="train", mean_rating=1.0 + n % 5, words=[f"a{n % 7}", f"b{n % 11}"])
        for n in range(60)
    )
    monkeypatch.setattr(comment_rating, "MOST_STEPS", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        comment_rating.train(create_df(spark, reviews), most_features=64)
