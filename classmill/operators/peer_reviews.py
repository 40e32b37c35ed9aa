"""Derive ratings, teams and report entries from peer and self reviews."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classmill.operators.surveys import (
    QUESTION_KEY,
    RECORD_KEY,
    get_participants,
    record_section,
    survey_answers,
)
from classmill.plans.components import with_components
from classmill.plans.lineage import materialize, run_concurrently
from classmill.plans.ranking import with_row_number
from classmill.plans.skew import HotKeys, lookup_join, with_group_totals

# The answers that count as ratings.
RATINGS = ["1", "2", "3", "4", "5"]

PERSON_KEY = ["survey_id", "person"]
PAIR_KEY = [*PERSON_KEY, "teammate", "question_pos"]
TEAM_KEY = ["survey_id", "team"]


def filter_by_section(df: DataFrame, section: str) -> DataFrame:
    """Return the records, answers or questions in the given section."""
    return df.filter(F.col("section") == section)


def ratings(records: DataFrame) -> DataFrame:
    """Return the answers that are ratings, with the integer value in `rating` and the evaluatee in `person`."""
    rating_answers = survey_answers(records).filter(F.col("answer").isin(RATINGS))
    return rating_answers.withColumn(
        "rating", F.col("answer").try_cast("int")
    ).withColumnRenamed("evaluatee", "person")


def get_peer_ratings(records: DataFrame) -> DataFrame:
    """Return the `ratings` that people gave their teammates."""
    return ratings(filter_by_section(records, "peer"))


def _with_short_name(
    df: DataFrame, names: DataFrame, username_column: str
) -> DataFrame:
    name_lookup = names.select(
        "survey_id",
        F.col("username").alias(username_column),
        F.col("short_name").alias(f"{username_column}_name"),
    )
    return lookup_join(df, name_lookup, ["survey_id", username_column])


def reciprocal_reviews(
    records: DataFrame, questions: DataFrame, names: DataFrame
) -> DataFrame:
    """Return the `received` and `given` answers for each person, teammate and question."""
    peer_answers = lookup_join(
        survey_answers(filter_by_section(records, "peer")),
        questions.filter("kept"),
        QUESTION_KEY,
        "left_semi",
    )
    with_names = _with_short_name(
        _pair_reciprocal_answers(peer_answers, names), names, "person"
    )
    return with_names.select(
        *PAIR_KEY, "person_name", "teammate_name", "received", "given"
    )


def _pair_reciprocal_answers(peer_answers: DataFrame, names: DataFrame) -> DataFrame:
    """Pair reciprocal answers in a single aggregation by emitting each answer for both its evaluatee and its rater."""
    answer, null = F.col("answer"), F.lit(None)

    def build_pair_struct(
        person: str, teammate: str, received: Column, given: Column
    ) -> Column:
        key_columns = F.col(person).alias("person"), F.col(teammate).alias("teammate")
        return F.struct(*key_columns, received.alias("received"), given.alias("given"))

    both_directions = F.array(
        build_pair_struct("evaluatee", "rater", answer, null),
        build_pair_struct("rater", "evaluatee", null, answer),
    )
    pairs = (
        peer_answers.select("survey_id", "question_pos", F.inline(both_directions))
        .groupBy(*PAIR_KEY)
        .agg(F.max("received").alias("received"), F.max("given").alias("given"))
    )
    return _with_short_name(pairs, names, "teammate")


def _number_sections(
    records: DataFrame, names: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return each respondent with their `section_no` and the `file_name` of their survey's export."""
    respondents = names.filter("responded").select(
        "survey_id",
        F.col("username").alias("person"),
        F.col("short_name").alias("person_name"),
    )
    with_file_names = hot_keys.join(
        respondents,
        records.select("survey_id", "file_name").distinct(),
        ["survey_id"],
        "person",
    )
    return with_row_number(
        with_file_names, ["survey_id"], ["person_name", "person"], "section_no"
    )


def build_report_entries(
    records: DataFrame, questions: DataFrame, names: DataFrame
) -> DataFrame:
    """Build the entries of each respondent's report section: `overall` answers, `peer` comparisons and `self` reviews.

    `questions` must include the question text. `questions` and `names` are materialized once and reused across joins.
    """
    questions, names, hot_keys = run_concurrently(
        records.sparkSession,
        partial(materialize, questions.filter("kept")),
        partial(materialize, names),
        partial(HotKeys, records, ["survey_id"]),
    )
    peer_questions = filter_by_section(questions, "peer").select(
        "survey_id", "question_pos", "question", "is_integer"
    )

    def get_section_answers(section: str) -> DataFrame:
        return hot_keys.join(
            survey_answers(filter_by_section(records, section)),
            questions,
            QUESTION_KEY,
            "rater",
        )

    def get_own_answers(section: str) -> DataFrame:
        answers = get_section_answers(section).withColumnsRenamed(
            {"rater": "person", "answer": "own_answer"}
        )
        return answers.select(*PERSON_KEY, "question_pos", "question", "own_answer")

    overall_entries = get_own_answers("overall").withColumn("kind", F.lit("overall"))
    reviews = _pair_reciprocal_answers(get_section_answers("peer"), names)
    peer_entries = hot_keys.join(
        reviews, peer_questions, ["survey_id", "question_pos"], "person"
    ).withColumn("kind", F.lit("peer"))
    sections = _number_sections(records, names, hot_keys)
    self_entries = (
        hot_keys.join(
            sections.select(*PERSON_KEY), peer_questions, ["survey_id"], "person"
        )
        .join(
            get_own_answers("self").drop("question"),
            [*PERSON_KEY, "question_pos"],
            "left",
        )
        .withColumn("kind", F.lit("self"))
    )
    entries = overall_entries.unionByName(
        peer_entries, allowMissingColumns=True
    ).unionByName(self_entries, allowMissingColumns=True)
    return entries.fillna({"teammate": ""}).join(sections, PERSON_KEY)


def compare_self_and_peer_ratings(records: DataFrame) -> DataFrame:
    """Compute the self rating, the mean peer rating and the `gap` between them for each person and question."""
    is_self = F.col("section") == "self"
    return (
        ratings(records.filter(F.col("section") != "overall"))
        .groupBy(*PERSON_KEY, "question_pos")
        .agg(
            F.max(F.when(is_self, F.col("rating"))).alias("self_rating"),
            F.count_if(~is_self).alias("n_peers"),
            F.avg(F.when(~is_self, F.col("rating"))).alias("peer_mean"),
        )
        .withColumn("gap", F.col("self_rating") - F.col("peer_mean"))
    )


def compute_peer_rating_trend(records: DataFrame) -> DataFrame:
    """Compute each person's mean peer rating per survey, with the mean from their previous survey in the course."""
    person_window = Window.partitionBy("org", "person").orderBy(
        "exported_at", "survey_id"
    )
    return (
        get_peer_ratings(records)
        .groupBy(*PERSON_KEY, "org", "exported_at")
        .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
        .withColumn("previous_survey_id", F.lag("survey_id").over(person_window))
        .withColumn("previous_mean", F.lag("mean_rating").over(person_window))
        .drop("exported_at")
    )


def team_members(records: DataFrame) -> DataFrame:
    """Assign each participant a `team`: the minimum username in their connected component of the peer review graph."""
    edges = filter_by_section(records, "peer").select(
        "survey_id", F.col("rater").alias("a"), F.col("evaluatee").alias("b")
    )
    return with_components(
        get_participants(records).drop("name"), edges, ["survey_id"], "username", "team"
    )


def survey_teams(records: DataFrame) -> DataFrame:
    """Return `team_members` with each team's size and respondent count."""
    members = materialize(team_members(records))
    with_counts = with_group_totals(
        members, TEAM_KEY, team_size=F.count("*"), n_responded=F.count_if("responded")
    )
    return with_counts.select(
        "survey_id", "username", "team", "team_size", "n_responded", "responded"
    )


def find_missing_reviews(records: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the overall, self and peer records that each team member has not submitted.

    Record counts identify the raters with missing reviews, and only those are joined to their teammates. This bounds
    the join: every generated pair is either an input record or an output row.
    """
    review_counts = records.groupBy("survey_id", "rater").agg(
        F.count("*").alias("n_given")
    )
    incomplete_raters = (
        teams.withColumnRenamed("username", "rater")
        .join(review_counts, ["survey_id", "rater"], "left")
        .filter(F.zeroifnull("n_given") <= F.col("team_size"))
    )
    # The team's first member emits an extra row for the overall record, whose evaluatee is ''.
    evaluatee_array = F.when(
        F.col("username") == F.col("team"), F.array("username", F.lit(""))
    ).otherwise(F.array("username"))
    evaluatees = teams.select(*TEAM_KEY, F.explode(evaluatee_array).alias("evaluatee"))
    missing_reviews = lookup_join(incomplete_raters, evaluatees, TEAM_KEY).join(
        records, RECORD_KEY, "left_anti"
    )
    return missing_reviews.select(*RECORD_KEY, record_section(), "responded")
