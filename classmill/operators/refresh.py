"""Refresh extracted answers incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.operators.answers import ANSWER_KEY
from classmill.operators.notebooks import TEMPLATE_KEY, notebook_files
from classmill.operators.submissions import ORIGIN
from classmill.operators.trees import FILE_KEY
from classmill.plans.skew import lookup_join


def find_notebooks_to_reprocess(store: DataFrame, changed: DataFrame) -> DataFrame:
    """Return the keys of unchanged notebooks whose template changed, or that are the template of a changed notebook."""
    stored = notebook_files(store).select(*FILE_KEY)
    changed = notebook_files(changed).select(*FILE_KEY)
    affected_templates = changed.groupBy(*TEMPLATE_KEY).agg(
        F.bool_or(F.col("login") == ORIGIN).alias("has_new_template")
    )
    candidates = lookup_join(stored, affected_templates, TEMPLATE_KEY).filter(
        F.col("has_new_template") | (F.col("login") == ORIGIN)
    )
    return candidates.join(changed, FILE_KEY, "left_anti").select(*FILE_KEY)


def diff_answers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the answers that differ, with their values in `old` and `new` structs. A missing side is null."""
    values = F.struct("status", "n_cells", "answer_text")
    before = old.select(*ANSWER_KEY, values.alias("old"))
    after = new.select(*ANSWER_KEY, values.alias("new"))
    return before.join(after, ANSWER_KEY, "full").filter(~F.equal_null("old", "new"))


def classify_answer_changes(differences: DataFrame) -> DataFrame:
    """Classify each status or text change as an `insert`, `update` or `delete`, ignoring other differences."""
    is_unchanged = F.equal_null("old.status", "new.status") & F.equal_null(
        "old.answer_text", "new.answer_text"
    )
    return differences.filter(~is_unchanged).select(
        *ANSWER_KEY,
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
        .alias("change"),
        F.col("old.status").alias("old_status"),
        F.col("new.status").alias("new_status"),
        F.col("new.answer_text").alias("new_text"),
    )
