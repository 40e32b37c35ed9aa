"""Jobs for peer and self review surveys."""

from pyspark.sql import DataFrame, SparkSession

from classmill.coursework import Coursework
from classmill.operators import peer_reviews, surveys
from classmill.operators.quarantine import build_quarantine
from classmill.plans.lineage import materialize
from classmill.reports.pages import render_survey_reports
from classmill.sinks.output import Output
from classmill.sources.folders import scan_survey_exports

ENTRY_KEY = ["survey_id", "person", "kind", "question_pos", "teammate"]
ENTRY_COLUMNS = [
    *ENTRY_KEY,
    "section_no",
    "person_name",
    "question",
    "teammate_name",
    "received",
    "given",
    "own_answer",
]


def _load_parsed_exports(
    spark: SparkSession, data_dir: str, csv_dir: str | None, encoding: str
) -> DataFrame:
    if csv_dir:
        whole_files, file_chunks = scan_survey_exports(
            spark, csv_dir, surveys.get_split_threshold(encoding), surveys.PIECE_BYTES
        )
        return materialize(
            surveys.parse_split_exports(whole_files, file_chunks, encoding)
        )
    return materialize(
        surveys.parse_exports(Coursework(spark, data_dir)["survey_exports"], encoding)
    )


def _materialize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the survey records so that jobs that reuse them parse them only once."""
    return materialize(Coursework(spark, data_dir).survey_records)


def survey_answers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    csv_dir: str | None = None,
    encoding: str = surveys.ENCODING,
) -> DataFrame:
    """Unpivot the wide review exports into the long-format `answers` table. Invalid input goes to `quarantine`.

    If `csv_dir` is set, the exports are read from the CSV files in that directory.
    """
    parsed = _load_parsed_exports(spark, data_dir, csv_dir, encoding)
    answers = surveys.build_answer_table(parsed)
    return Output(spark, out_dir).write(
        tables={"answers": answers, "quarantine": build_quarantine(parsed)}
    )["answers"]


def survey_short_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the shortest unambiguous name for each person in a survey."""
    return surveys.derive_short_names(Coursework(spark, data_dir).survey_records)


def survey_questions(
    spark: SparkSession, data_dir: str, *, drop: str = "any"
) -> DataFrame:
    """Classify each survey's questions into its overall, self and peer sections."""
    parsed = _load_parsed_exports(spark, data_dir, None, surveys.ENCODING)
    questions = surveys.with_question_texts(
        surveys.survey_questions(surveys.survey_records(parsed), drop), parsed
    )
    return questions.select(
        *surveys.QUESTION_KEY, "question", "n_records", "n_blank", "is_integer", "kept"
    )


def reciprocal_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the review each person received from a teammate with the review they gave that teammate."""
    records = _materialize_records(spark, data_dir)
    return peer_reviews.reciprocal_reviews(
        records, surveys.survey_questions(records), surveys.derive_short_names(records)
    )


def peer_survey_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    csv_dir: str | None = None,
    encoding: str = surveys.ENCODING,
    drop: str = "any",
) -> DataFrame:
    """Render each review export as an HTML report under `reports`, with one section per respondent.

    Returns the report entries and writes the `quarantine` table. If `csv_dir` is set, the exports are read from the CSV
    files in that directory. `drop="any"` drops questions with any blank answer; `drop="all"` drops only all-blank ones.
    """
    parsed = _load_parsed_exports(spark, data_dir, csv_dir, encoding)
    records = surveys.survey_records(parsed)
    questions = surveys.with_question_texts(
        surveys.survey_questions(records, drop), parsed
    )
    entries = materialize(
        peer_reviews.build_report_entries(
            records, questions, surveys.derive_short_names(records)
        )
    )
    Output(spark, out_dir).write(
        tables={"quarantine": build_quarantine(parsed)},
        documents={"reports": render_survey_reports(entries, records)},
    )
    return entries.select(ENTRY_COLUMNS)


def self_vs_peer_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how students rate themselves with how their teammates rate them."""
    return peer_reviews.compare_self_and_peer_ratings(
        Coursework(spark, data_dir).survey_records
    )


def peer_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each student's peer ratings across consecutive surveys of a course."""
    return peer_reviews.compute_peer_rating_trend(
        Coursework(spark, data_dir).survey_records
    )


def survey_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each survey's project teams from its reviewer-reviewee pairs."""
    return peer_reviews.survey_teams(_materialize_records(spark, data_dir)).drop(
        "responded"
    )


def missing_peer_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the overall, self and peer reviews that each team member has not submitted."""
    records = _materialize_records(spark, data_dir)
    return peer_reviews.find_missing_reviews(
        records, peer_reviews.survey_teams(records)
    )
