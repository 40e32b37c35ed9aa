"""Incremental download and answer extraction as a single restartable job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.coursework import Coursework
from classmill.jobs.downloads import download_changed_files, open_output_store
from classmill.operators import answers, notebooks, refresh
from classmill.operators.answers import ANSWER_KEY
from classmill.operators.trees import FILE_KEY
from classmill.plans.lineage import materialize, run_concurrently
from classmill.sinks.output import Output


def _extract_statuses(parsed: DataFrame) -> DataFrame:
    return answers.extract_answers(parsed, answers.build_prompts(parsed)).select(
        answers.STATUS_COLUMNS
    )


def _get_rejected_files(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.isnotnull("rejection")).select(*FILE_KEY, "rejection.*")


def refresh_answer_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Download changed files, re-extract the affected answers, and merge them into the `answers` table.

    Returns the changes. Also writes the outputs of `download_changed_files` and the `quarantine` table.

    The `answers` table's version is the last store version processed. It acts as a high-water mark, so after an
    interruption at any point, the next run picks up the unprocessed store versions.
    """
    data = Coursework(spark, data_dir)
    output = Output(spark, out_dir)
    store = open_output_store(data, output)
    answers_table = output.table("answers", ANSWER_KEY)
    quarantine = output.table("quarantine", [*FILE_KEY, "part"])

    def bootstrap_tables() -> None:
        if answers_table.version is None:
            base_notebooks = materialize(data.notebooks)
            quarantine.replace(_get_rejected_files(base_notebooks), version=0)
            answers_table.replace(_extract_statuses(base_notebooks), version=0)

    run_concurrently(
        spark,
        bootstrap_tables,
        partial(download_changed_files, spark, data_dir, output.root),
    )

    changed = store.written_since(answers_table.version)
    unchanged = store.read(
        matching=materialize(refresh.find_notebooks_to_reprocess(store.read(), changed))
    )
    parsed = materialize(notebooks.parse_notebooks(changed.unionByName(unchanged)))
    old_statuses = answers_table.read(matching=parsed.select(FILE_KEY))
    diff = materialize(refresh.diff_answers(old_statuses, _extract_statuses(parsed)))
    quarantine.replace_groups(
        parsed.select(FILE_KEY), _get_rejected_files(parsed), store.version
    )
    answers_table.upsert(
        diff.filter(F.isnotnull("new")).select(*ANSWER_KEY, "new.*"),
        deleted=diff.filter(F.isnull("new")),
        version=store.version,
    )
    return refresh.classify_answer_changes(diff)
