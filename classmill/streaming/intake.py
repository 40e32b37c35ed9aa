"""Streaming ingestion of notebooks, listings and review exports.

Each input arrives once, so micro-batches are parsed with the batch operators and their aggregates are merged into
the result table. Invalid inputs are appended to the `quarantine` table and never fail the stream.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.coursework import Coursework
from classmill.functions.columns import alias_columns
from classmill.operators import (
    answer_stats,
    answers,
    listings,
    notebooks,
    peer_reviews,
    surveys,
)
from classmill.operators.answers import PROMPT_KEY
from classmill.operators.quarantine import build_quarantine
from classmill.plans.lineage import materialize, run_concurrently
from classmill.plans.skew import ensure_parallelism
from classmill.sinks.output import Output
from classmill.streaming.runner import merge_aggregates, create_empty_df, run_stream

COMPLETION_SCHEMA = """
    assignment_id bigint, path string, prompt_idx int, n_answered bigint, n_blank bigint, n_missed bigint,
    last_saved_at timestamp"""
CATALOG_SCHEMA = """
    repo string, name string, template_of string, readme string, n_commits int, listing_id bigint,
    fetched_at timestamp, node_no int, first_seen timestamp, n_pages bigint"""
RATINGS_SCHEMA = """
    org string, person string, n_surveys bigint, n_raters bigint, n_ratings bigint, points bigint,
    mean_rating double, last_exported_at timestamp"""


def _write_quarantine(output: Output, parsed: DataFrame, version: int) -> None:
    output.table("quarantine").upsert(build_quarantine(parsed), version=version)


def stream_prompt_completion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain the `completion` table: how many students have answered, left blank or missed each prompt."""
    data = Coursework(spark, data_dir)
    output = Output(spark, out_dir)
    prompts = data.prompts
    table = output.table(
        "completion", PROMPT_KEY, create_empty_df(spark, COMPLETION_SCHEMA)
    )
    sums = {f"n_{status}": F.sum(f"n_{status}") for status in answers.STATUSES}

    def write_batch(batch: DataFrame, version: int) -> None:
        parsed = materialize(notebooks.parse_notebooks(ensure_parallelism(batch)))
        answers_by_prompt = answers.extract_answers(parsed, prompts).groupBy(
            *PROMPT_KEY
        )
        counts = answers_by_prompt.agg(
            *answer_stats.status_count_aggs(), F.max("saved_at").alias("last_saved_at")
        )
        run_concurrently(
            spark,
            lambda: _write_quarantine(output, parsed, version),
            lambda: merge_aggregates(
                table, counts, version, **sums, last_saved_at=F.max("last_saved_at")
            ),
        )

    notebook_stream = notebooks.filter_student_rows(
        notebooks.notebook_files(data.stream("stored_files", files_per_batch))
    )
    run_stream(notebook_stream, write_batch, output, every_seconds)
    return table.read()


def _latest_record_aggregates() -> dict[str, Column]:
    columns = dict.fromkeys(
        [*listings.CATALOG_COLUMNS[1:], *listings.OBSERVATION_ORDER]
    )
    return {
        name: F.max_by(name, F.struct(*listings.OBSERVATION_ORDER)) for name in columns
    }


def _build_catalog(pages: DataFrame) -> DataFrame:
    aggs = {
        **_latest_record_aggregates(),
        "first_seen": F.min("fetched_at"),
        "n_pages": F.count_distinct("listing_id"),
    }
    return (
        listings.extract_repo_observations(pages)
        .groupBy("repo")
        .agg(*alias_columns(aggs))
    )


def stream_repo_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain the `catalog` table as listings arrive. An older listing never overwrites a newer one."""
    data = Coursework(spark, data_dir)
    output = Output(spark, out_dir)
    table = output.table("catalog", ["repo"], create_empty_df(spark, CATALOG_SCHEMA))
    merge_aggs = {
        **_latest_record_aggregates(),
        "first_seen": F.min("first_seen"),
        "n_pages": F.sum("n_pages"),
    }

    def write_batch(batch: DataFrame, version: int) -> None:
        pages = materialize(listings.parse_listings(ensure_parallelism(batch)))
        run_concurrently(
            spark,
            lambda: _write_quarantine(output, pages, version),
            lambda: merge_aggregates(
                table, _build_catalog(pages), version, **merge_aggs
            ),
        )

    run_stream(
        data.stream("listing_pages", files_per_batch),
        write_batch,
        output,
        every_seconds,
    )
    last_seen = F.col("fetched_at").alias("last_seen")
    return table.read().select(
        *listings.CATALOG_COLUMNS, "first_seen", last_seen, "n_pages"
    )


def _aggregate_ratings(ratings: DataFrame, new_raters: DataFrame) -> DataFrame:
    """Aggregate ratings and count new raters per course and person."""
    totals = ratings.groupBy("org", "person").agg(
        F.count_distinct("survey_id").alias("n_surveys"),
        F.count("*").alias("n_ratings"),
        F.sum("rating").alias("points"),
        F.avg("rating").alias("mean_rating"),
        F.max("exported_at").alias("last_exported_at"),
    )
    rater_counts = new_raters.groupBy("org", "person").agg(
        F.count("*").alias("n_raters")
    )
    return totals.join(rater_counts, ["org", "person"], "left").fillna({"n_raters": 0})


def stream_survey_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain the `ratings` table as review exports arrive: each student's running peer rating per course.

    All answers are appended to the `answers` table, and `raters` tracks each student's distinct raters.
    """
    data = Coursework(spark, data_dir)
    output = Output(spark, out_dir)
    table = output.table(
        "ratings", ["org", "person"], create_empty_df(spark, RATINGS_SCHEMA)
    )
    raters = output.table("raters")
    rater_key = ["org", "person", "rater"]
    merge_aggs = {
        **{
            name: F.sum(name)
            for name in ("n_surveys", "n_raters", "n_ratings", "points")
        },
        "mean_rating": F.sum("points") / F.sum("n_ratings"),
        "last_exported_at": F.max("last_exported_at"),
    }

    def write_batch(batch: DataFrame, version: int) -> None:
        parsed = materialize(surveys.parse_exports(batch))
        records = surveys.survey_records(parsed)
        ratings = peer_reviews.get_peer_ratings(records)
        new_raters = ratings.select(rater_key).distinct()
        if version > 1:
            new_raters = new_raters.join(
                raters.read(before=version), rater_key, "left_anti"
            )
        new_answers = surveys.build_answer_table(parsed)
        run_concurrently(
            spark,
            lambda: _write_quarantine(output, parsed, version),
            lambda: output.table("answers").upsert(new_answers, version=version),
            lambda: raters.upsert(new_raters, version=version),
            lambda: merge_aggregates(
                table, _aggregate_ratings(ratings, new_raters), version, **merge_aggs
            ),
        )

    run_stream(
        data.stream("survey_exports", files_per_batch),
        write_batch,
        output,
        every_seconds,
    )
    return table.read().drop("points")
