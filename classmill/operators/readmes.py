"""Format student READMEs as sections of a combined document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.text import concat, first_line, strip
from classmill.operators.listings import OBSERVATION_KEY
from classmill.plans.ranking import with_row_number

# The placeholder title in a template's README, which does not identify the author.
DEFAULT_TITLE = "# About Me"


def normalize_headings(documents: DataFrame, column: str) -> DataFrame:
    """Add `markdown`, the text of `column` with one space after each heading marker, and a `demoted` flag.

    If the text has a top-level heading, every heading is demoted one level so that it nests under a document title.
    """
    normalized = F.regexp_replace(column, r"(?mdU)^(#++)\s*+", "$1 ")
    has_top_heading = normalized.rlike(r"(?md)^# ")
    markdown = F.when(
        has_top_heading, F.regexp_replace(normalized, r"(?md)^#++", "$0# ")
    ).otherwise(normalized)
    return documents.withColumns({"markdown": markdown, "demoted": has_top_heading})


def retitle_readmes(submissions: DataFrame) -> DataFrame:
    """Add `section`: the `readme` with a title that includes the student's `display_name`."""
    text, name = F.col("text"), F.col("display_name")
    original_title = F.col("own_title")
    title = F.col("title")
    body = F.when(original_title.isNull(), text).otherwise(
        F.substr(text, F.length(original_title) + 2)
    )
    title_with_name = F.when(title.contains(name), title).otherwise(
        concat(title, " (", name, ")")
    )
    return (
        submissions.withColumn("text", strip(F.coalesce("readme", F.lit(""))))
        .withColumn("own_title", F.when(text.startswith("# "), first_line(text)))
        .withColumn(
            "title",
            F.when(original_title != DEFAULT_TITLE, original_title).otherwise(
                concat("# ", name)
            ),
        )
        .withColumn("section", concat(title_with_name, "\n", body))
        .drop("text", "own_title", "title")
    )


def build_readme_sections(submissions: DataFrame, observations: DataFrame) -> DataFrame:
    """Build each submission's section of its assignment's digest, numbered in display name order.

    Only keys and names are sorted and numbered. The README text is added afterwards in one join with `observations`.
    """
    submission_names = submissions.select(
        "assignment_id", "repo", "display_name", *OBSERVATION_KEY
    )
    numbered = with_row_number(
        submission_names, ["assignment_id"], ["display_name", "repo"], "section_no"
    )
    with_readmes = numbered.join(
        observations.select(*OBSERVATION_KEY, "readme"), OBSERVATION_KEY
    )
    return normalize_headings(retitle_readmes(with_readmes), "section").select(
        "assignment_id", "repo", "section_no", "display_name", "markdown"
    )
