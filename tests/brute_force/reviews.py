import re
from functools import cached_property
from statistics import fmean

import numpy as np

from tests.brute_force.common import (
    Base,
    Row,
    components,
    parse_csv_rows,
    group_rows,
    add_row_numbers,
)

REQUIRED_COLUMNS = [
    "surveyname",
    "eval_uname",
    "part_fname",
    "part_lname",
    "part_uname",
    "part_id",
]


def classify_section(rater, evaluatee):
    return "overall" if evaluatee == "" else "self" if evaluatee == rater else "peer"


class Reviews(Base):
    @cached_property
    def exports(self):
        return {export.survey_id: export for export in self.table("survey_exports")}

    @cached_property
    def export_tables(self):
        tables = {
            survey_id: parse_csv_rows(export.content.decode("latin-1"))
            for survey_id, export in self.exports.items()
        }
        return {
            survey_id: rows if rows and set(REQUIRED_COLUMNS) <= set(rows[0]) else None
            for survey_id, rows in tables.items()
        }

    @cached_property
    def survey_answers(self):
        rows = []
        for survey_id, (header, *records) in (
            (survey_id, table)
            for survey_id, table in self.export_tables.items()
            if table
        ):
            (
                title_idx,
                evaluatee_idx,
                first_name_idx,
                last_name_idx,
                rater_idx,
                part_id_idx,
            ) = map(header.index, REQUIRED_COLUMNS)
            records = [
                record
                for record in records
                if len(record) == len(header) and record[rater_idx]
            ]
            for pair, record in {
                (record[rater_idx], record[evaluatee_idx]): record for record in records
            }.items():
                base_row = Row(
                    self.exports[survey_id],
                    rater=pair[0],
                    evaluatee=pair[1],
                    section=classify_section(*pair),
                )
                base_row.update(
                    survey_name=records[0][title_idx],
                    first_name=record[first_name_idx],
                    last_name=record[last_name_idx],
                )
                for pos, (question, answer) in enumerate(
                    zip(header[part_id_idx + 1 :], record[part_id_idx + 1 :]), 1
                ):
                    rows.append(
                        Row(
                            base_row,
                            question_pos=pos,
                            question=question,
                            answer=answer or None,
                        )
                    )
        return rows

    @cached_property
    def survey_short_names(self):
        people = []
        for (survey_id,), rows in group_rows(self.survey_answers, "survey_id").items():
            names = {
                rater_rows[0].rater: min(
                    row.pick("first_name last_name") for row in rater_rows
                )
                for rater_rows in group_rows(rows, "rater").values()
            }
            for username in {*names, *(row.evaluatee for row in rows)} - {""}:
                name, short_name = names.get(username), username
                if name:
                    is_ambiguous = any(
                        other != name and other[0] == name[0]
                        for other in names.values()
                    )
                    short_name = " ".join(name) if is_ambiguous else name[0]
                people.append(
                    Row(
                        survey_id=survey_id,
                        username=username,
                        short_name=short_name,
                        responded=bool(name),
                    )
                )
        return people

    @property
    def survey_questions(self):
        answers_by_question = group_rows(self.survey_answers, "survey_id question_pos")
        for (survey_id, section, pos), rows in group_rows(
            self.survey_answers, "survey_id section question_pos"
        ).items():
            is_integer = all(
                re.fullmatch("[+-]?[0-9]+", row.answer or "")
                for row in answers_by_question[survey_id, pos]
            )
            n_blank = sum(row.answer is None for row in rows)
            is_kept = n_blank == 0 and not (section == "overall" and is_integer)
            yield Row(
                rows[0],
                n_records=len(rows),
                n_blank=n_blank,
                is_integer=is_integer,
                kept=is_kept,
                rows=rows,
            )

    def kept(self, section):
        return [
            question
            for question in self.survey_questions
            if question.kept and question.section == section
        ]

    @property
    def reciprocal_reviews(self):
        names = {
            row.pick("survey_id username"): row.short_name
            for row in self.survey_short_names
        }
        for question in self.kept("peer"):
            answers = {row.pick("rater evaluatee"): row.answer for row in question.rows}
            for a, b in {*answers, *(pair[::-1] for pair in answers)}:
                name_fields = Row(
                    person_name=names[question.survey_id, a],
                    teammate_name=names[question.survey_id, b],
                )
                yield Row(
                    question,
                    person=a,
                    teammate=b,
                    received=answers.get((b, a)),
                    given=answers.get((a, b)),
                    **name_fields
                )

    @property
    def peer_survey_report(self):
        overall_answers = group_rows(
            (row for question in self.kept("overall") for row in question.rows),
            "survey_id rater",
        )
        self_answers = {
            row.pick("survey_id rater question_pos"): row.answer
            for question in self.kept("self")
            for row in question.rows
        }
        peer_reviews = group_rows(self.reciprocal_reviews, "survey_id person")
        questions = group_rows(self.kept("peer"), "survey_id")
        respondents = [row for row in self.survey_short_names if row.responded]
        for person in add_row_numbers(
            respondents, "survey_id", "short_name username", "section_no"
        ):
            key = person.pick("survey_id username")
            base_row = Row(
                person=person.username,
                section_no=person.section_no,
                person_name=person.short_name,
            )
            base_row.update(
                teammate="",
                teammate_name=None,
                received=None,
                given=None,
                own_answer=None,
            )
            yield from (
                Row(base_row | row, kind="overall", own_answer=row.answer)
                for row in overall_answers[key]
            )
            yield from (Row(base_row | row, kind="peer") for row in peer_reviews[key])
            for question in questions[key[:1]]:
                yield Row(
                    base_row | question,
                    kind="self",
                    own_answer=self_answers.get((*key, question.question_pos)),
                )

    def ratings(self, *sections):
        rows = (
            row
            for row in self.survey_answers
            if row.section in sections and row.answer in list("12345")
        )
        return [Row(row, person=row.evaluatee, rating=int(row.answer)) for row in rows]

    @property
    def self_vs_peer_ratings(self):
        for rows in group_rows(
            self.ratings("self", "peer"), "survey_id person question_pos"
        ).values():
            self_rating = next(
                (row.rating for row in rows if row.section == "self"), None
            )
            peer_ratings = [row.rating for row in rows if row.section == "peer"]
            mean = fmean(peer_ratings) if peer_ratings else None
            yield Row(
                rows[0],
                self_rating=self_rating,
                n_peers=len(peer_ratings),
                peer_mean=mean,
                gap=self_rating and mean and self_rating - mean,
            )

    @property
    def peer_rating_trend(self):
        for person_ratings in group_rows(self.ratings("peer"), "org person").values():
            previous = Row(previous_survey_id=None, previous_mean=None)
            for (_, survey_id), rows in sorted(
                group_rows(person_ratings, "exported_at survey_id").items()
            ):
                mean = fmean(row.rating for row in rows)
                yield Row(rows[0], n_ratings=len(rows), mean_rating=mean, **previous)
                previous = Row(previous_survey_id=survey_id, previous_mean=mean)

    @property
    def stream_survey_intake(self):
        for rows in group_rows(self.ratings("peer"), "org person").values():
            yield Row(
                rows[0],
                n_surveys=len(group_rows(rows, "survey_id")),
                n_raters=len(group_rows(rows, "rater")),
                n_ratings=len(rows),
                mean_rating=fmean(row.rating for row in rows),
                last_exported_at=max(row.exported_at for row in rows),
            )

    @property
    def survey_teams(self):
        people = {
            row.pick("survey_id username"): row for row in self.survey_short_names
        }
        reviews = group_rows(self.survey_answers, "section")["peer",]
        teams = components(
            people,
            [
                (row.pick("survey_id rater"), row.pick("survey_id evaluatee"))
                for row in reviews
            ],
        )
        for key, team in teams.items():
            n_responded = sum(people[member].responded for member in team)
            yield Row(
                people[key],
                team=min(team)[1],
                team_size=len(team),
                n_responded=n_responded,
            )

    @property
    def missing_peer_reviews(self):
        answers_by_review = group_rows(self.survey_answers, "survey_id rater evaluatee")
        for members in group_rows(self.survey_teams, "survey_id team").values():
            for member in members:
                for evaluatee in ["", *(other.username for other in members)]:
                    if not answers_by_review[
                        member.survey_id, member.username, evaluatee
                    ]:
                        yield Row(
                            member,
                            rater=member.username,
                            evaluatee=evaluatee,
                            section=classify_section(member.username, evaluatee),
                        )

    @property
    def peer_standing(self):
        ratings_by_review = group_rows(self.ratings("peer"), "survey_id rater person")
        for (survey_id, _), members in group_rows(
            self.survey_teams, "survey_id team"
        ).items():
            usernames = [member.username for member in members]
            weights = np.array(
                [
                    [
                        sum(row.rating for row in ratings_by_review[survey_id, a, b])
                        for b in usernames
                    ]
                    for a in usernames
                ]
            )
            weights[weights.sum(axis=1) == 0] = 1
            transition_matrix = weights / weights.sum(axis=1, keepdims=True)
            standings = np.linalg.solve(
                np.eye(len(usernames)) - 0.85 * transition_matrix.T,
                np.full(len(usernames), 0.15),
            )
            yield from (
                Row(member, standing=standing)
                for member, standing in zip(members, standings.tolist())
            )

    def rating_effects(self, role):
        for rows in group_rows(self.ratings("peer"), "survey_id").values():
            effect_keys = sorted(
                {
                    (factor, row[factor])
                    for row in rows
                    for factor in ("person", "rater")
                }
            )
            design = np.array(
                [[row[factor] == name for factor, name in effect_keys] for row in rows],
                float,
            )
            ratings = np.array([row.rating for row in rows])
            coefficients = np.linalg.solve(
                design.T @ design + np.eye(len(effect_keys)),
                design.T @ (ratings - ratings.mean()),
            )
            for (name,), user_rows in group_rows(rows, role).items():
                effect = float(coefficients[effect_keys.index((role, name))])
                stats = Row(
                    n_ratings=len(user_rows),
                    raw_mean=fmean(row.rating for row in user_rows),
                )
                yield Row(
                    user_rows[0],
                    **stats,
                    leniency=effect,
                    adjusted=fmean(ratings) + effect
                )

    @property
    def rater_adjusted_ratings(self):
        return self.rating_effects("person")

    @property
    def commented_reviews(self):
        answers = group_rows(
            (row for row in self.survey_answers if row.answer),
            "survey_id rater evaluatee",
        )
        for key, rows in group_rows(
            self.ratings("peer"), "survey_id rater evaluatee"
        ).items():
            if len(answers[key]) > len(rows):
                split = "train" if rows[0].exported_at.year < 2025 else "test"
                yield Row(
                    rows[0], split=split, mean_rating=fmean(row.rating for row in rows)
                )
