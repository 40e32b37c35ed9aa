"""Counts, lists and samples of the extracted answers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.hashes import digest
from classmill.functions.text import concat, collapse_whitespace, strip
from classmill.operators.answers import (
    ANSWER_KEY,
    PROMPT_KEY,
    STATUSES,
    slice_answer_cells,
    answered,
    is_required,
)
from classmill.operators.notebooks import TEMPLATE_KEY
from classmill.operators.rosters import attach_names
from classmill.plans.edit_join import edit_distance_self_join
from classmill.plans.lineage import materialize
from classmill.plans.ranking import with_row_number, top_n
from classmill.plans.skew import HotKeys

# Sentinel login, prompt index and label for the totals in the answer count matrix.
ALL_STUDENTS, ALL_PROMPTS, TOTAL = "", -1, "Total"


def with_student_names(
    df: DataFrame, assignments: DataFrame, names: DataFrame
) -> DataFrame:
    """Add `student`: the name from the course roster, falling back to the login."""
    with_org = df.join(
        assignments.select("assignment_id", "org"), "assignment_id", "left"
    )
    return attach_names(with_org, names, "student")


def status_count_aggs() -> list[Column]:
    """Return the aggregate expressions `n_answered`, `n_blank` and `n_missed`."""
    return [
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in STATUSES
    ]


def prompt_completion(answers: DataFrame, prompts: DataFrame) -> DataFrame:
    """For each prompt, count the students by status (answered, blank or missed) and the distinct answers."""
    count_cols = [f"n_{status}" for status in STATUSES]
    per_prompt = (
        answers.groupBy(*PROMPT_KEY, digest("answer_text").alias("digest"))
        .agg(*status_count_aggs())
        .groupBy(*PROMPT_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.count("digest").alias("n_distinct"),
        )
    )
    return (
        prompts.select(*PROMPT_KEY, "prompt_name")
        .join(per_prompt, PROMPT_KEY, "left")
        .fillna(0, [*count_cols, "n_distinct"])
    )


def answer_counts(
    answers: DataFrame, assignments: DataFrame, names: DataFrame
) -> DataFrame:
    """Build each template's prompt-by-student matrix of answered flags in long format, with row and column totals."""
    answered_flag = F.isnotnull("answer_text").cast("bigint")
    student_total = F.struct(
        F.lit(ALL_PROMPTS).alias("prompt_idx"),
        F.lit(TOTAL).alias("prompt_name"),
        F.sum(answered_flag).alias("n_answered"),
    )
    flags = F.collect_list(
        F.struct("prompt_idx", "prompt_name", answered_flag.alias("n_answered"))
    )
    per_student = materialize(
        answers.groupBy(*TEMPLATE_KEY, "login").agg(
            F.array_append(flags, student_total).alias("marks")
        )
    )
    courses = assignments.select("assignment_id", "org")
    with_org = HotKeys(per_student, ["assignment_id"]).join(
        per_student, courses, ["assignment_id"], "login", "left"
    )
    student_columns = with_row_number(
        attach_names(with_org, names, "student"),
        TEMPLATE_KEY,
        ["student", "login"],
        "column_no",
    )
    cells = student_columns.select(
        *TEMPLATE_KEY, "login", "student", "column_no", F.inline("marks")
    )
    prompt_totals = (
        cells.groupBy(*PROMPT_KEY, "prompt_name")
        .agg(F.sum("n_answered").alias("n_answered"))
        .withColumns(
            {
                "login": F.lit(ALL_STUDENTS),
                "student": F.lit(TOTAL),
                "column_no": F.lit(0),
            }
        )
    )
    return cells.unionByName(prompt_totals).select(
        *ANSWER_KEY, "prompt_name", "student", "column_no", "n_answered"
    )


def find_missing_answers(answers: DataFrame) -> DataFrame:
    """Return one numbered report line for each required prompt that a student left blank or missed."""
    missing = answers.filter(is_required() & F.isnull("answer_text"))
    label = F.when(F.col("status") == "blank", "Blank").otherwise("Missed")
    message = concat(label, " ", F.col("prompt_name"), ": ", F.col("login"))
    lines = materialize(missing.select(*ANSWER_KEY, "status", message.alias("message")))
    numbered = with_row_number(lines, TEMPLATE_KEY, ["prompt_idx", "login"], "line_no")
    return numbered.select(*ANSWER_KEY, "line_no", "status", "message")


def dedupe_answers(answers: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate answers per prompt, returning `n_students` and the minimum `login` for each distinct answer.

    `extra_cols` are taken from that login's row. Map-side aggregation combines common answers before the shuffle.
    """
    return dedupe_by_digest(
        answered(answers).withColumn("digest", digest("answer_text")), *extra_cols
    )


def dedupe_by_digest(hashed_answers: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate like `dedupe_answers`, using a precomputed `digest` instead of the answer text."""
    return (
        hashed_answers.groupBy(*PROMPT_KEY, "digest")
        .agg(
            F.min("login").alias("login"),
            F.count("*").alias("n_students"),
            *(F.min_by(name, "login").alias(name) for name in extra_cols),
        )
        .drop("digest")
    )


def rank_answers_by_length(answers: DataFrame) -> DataFrame:
    """Rank each prompt's distinct answers by length, shortest first."""
    deduped = dedupe_answers(answers, "answer_text").withColumn(
        "n_chars", F.length("answer_text")
    )
    ranked = with_row_number(deduped, PROMPT_KEY, ["n_chars", "login"], "length_rank")
    return ranked.select(
        *PROMPT_KEY, "length_rank", "login", "n_students", "n_chars", "answer_text"
    )


def find_similar_answer_pairs(
    answers: DataFrame, min_chars: int = 80, max_distance: int = 10
) -> DataFrame:
    """Find all pairs of distinct, long answers to the same non-poll prompt that are within `max_distance` edits."""
    long_answers = answers.filter(
        ~F.col("is_poll") & (F.length("answer_text") >= min_chars)
    )
    deduped = dedupe_answers(long_answers, "answer_text")
    return edit_distance_self_join(
        deduped, PROMPT_KEY, "login", "answer_text", max_distance
    )


def sample_answers_for_review(
    answers: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample `sample_size` answers per prompt, uniformly and reproducibly, by lowest hash of seed, prompt and login."""
    candidates = materialize(answered(answers).select(*ANSWER_KEY, "answer_text"))
    sample_hash = F.xxhash64(F.lit(seed).cast("bigint"), *ANSWER_KEY)
    sampled = top_n(
        candidates.withColumn("lot", sample_hash),
        PROMPT_KEY,
        ["lot", "login"],
        sample_size,
        "draw_no",
    )
    counts = candidates.groupBy(*PROMPT_KEY).agg(F.count("*").alias("n_answered"))
    return sampled.join(counts, PROMPT_KEY).select(
        *ANSWER_KEY, "n_answered", "answer_text"
    )


def polls(df: DataFrame) -> DataFrame:
    """Filter prompts or answers to polls, and add the `slug` that identifies the poll in file names."""
    slug = F.lower(F.translate(F.btrim("prompt_name", F.lit(" .0123456789")), " ", "_"))
    return df.filter("is_poll").withColumn("slug", slug)


def get_poll_responses(answers: DataFrame) -> DataFrame:
    """Return each poll `response`: the answer's cells concatenated without a separator."""
    response = strip(F.array_join(slice_answer_cells("texts"), ""))
    return polls(answered(answers)).select(
        *ANSWER_KEY, "slug", response.alias("response")
    )


def poll_results(
    responses: DataFrame, assignments: DataFrame, names: DataFrame
) -> DataFrame:
    """Add student names to the output of `get_poll_responses`."""
    with_names = with_student_names(responses, assignments, names)
    return with_names.select(*ANSWER_KEY, "slug", "student", "response")


def get_top_poll_responses(answers: DataFrame, limit: int = 5) -> DataFrame:
    """Return each poll's most common responses and their share of the total, normalizing case and whitespace."""
    response_counts = materialize(
        get_poll_responses(answers)
        .groupBy(
            *PROMPT_KEY, collapse_whitespace(F.lower("response")).alias("response")
        )
        .agg(F.count("*").alias("n_students"))
    )
    totals = response_counts.groupBy(*PROMPT_KEY).agg(
        F.sum("n_students").alias("n_responses")
    )
    top_responses = top_n(
        response_counts, PROMPT_KEY, [F.desc("n_students"), "response"], limit, "place"
    )
    share = (F.col("n_students") / F.col("n_responses")).alias("share")
    return top_responses.join(totals, PROMPT_KEY).select(
        *PROMPT_KEY, "place", "response", "n_students", share
    )
