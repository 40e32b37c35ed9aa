"""Parse manually maintained rosters, which map logins to display names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions import csv_text
from classmill.functions.columns import ColumnOrName
from classmill.functions.text import concat, null_if_empty, strip, strip_bom, words
from classmill.operators.quarantine import filter_accepted, rejection
from classmill.plans.lineage import with_column_evaluated_once
from classmill.plans.skew import get_last_per_key, lookup_join

# The column headers of the two roster layouts.
FULL_NAME_LAYOUT = ["Full Name", "Nickname", "GitHub"]
SPLIT_NAME_LAYOUT = ["GitHub Login", "Last"]
# First-name columns for the split layout. The first of these that a file has is used.
FIRST_NAME_COLUMNS = ["Preferred", "English", "First"]


def _has_columns(names: list[str]) -> Column:
    return F.array_size(F.array_except(F.lit(names), "header")) == 0


def _first_name_column() -> Column:
    return F.get(
        F.filter(
            F.lit(FIRST_NAME_COLUMNS), lambda name: F.array_contains("header", name)
        ),
        0,
    )


def parse_rosters(course_files: DataFrame) -> DataFrame:
    """Return each roster file's `header` and `text`, with a `rejection` if the header matches neither layout."""
    files = course_files.filter(F.col("kind") == "roster").withColumn(
        "text", strip_bom("content")
    )
    has_known_layout = _has_columns(FULL_NAME_LAYOUT) | (
        _has_columns(SPLIT_NAME_LAYOUT) & _first_name_column().isNotNull()
    )
    return with_column_evaluated_once(files, "header", csv_text.header("text")).select(
        "file_id",
        "org",
        "saved_at",
        "header",
        "text",
        rejection(
            "roster",
            "file_id",
            F.col("content"),
            (~has_known_layout, "columns", "the header fits neither roster layout"),
        ),
    )


def roster_names(rosters: DataFrame) -> DataFrame:
    """Return one `display_name` per course and login, from the last valid record of the latest file."""

    def get_field(column: Column | str) -> Column:
        return null_if_empty(csv_text.get_field_value("values", "header", column))

    records = (
        filter_accepted(rosters)
        .withColumns(
            {
                "has_full_name": _has_columns(FULL_NAME_LAYOUT),
                "first_name_column": _first_name_column(),
            }
        )
        .select(
            "*", F.posexplode(csv_text.records("text")).alias("record_no", "record")
        )
        .filter(F.col("record_no") > 0)
    )
    records = with_column_evaluated_once(
        records, "values", csv_text.fields(F.col("record"))
    )
    from_full_name = F.when(
        F.array_size("words") > 1,
        concat(
            F.coalesce(get_field("Nickname"), F.get("words", 0)),
            " ",
            F.try_element_at("words", F.lit(-1)),
        ),
    ).otherwise(F.get("words", 0))
    from_split_name = concat(
        get_field(F.col("first_name_column")), " ", get_field("Last")
    )
    has_full_name = F.col("has_full_name")
    names = records.withColumn("words", words(get_field("Full Name"))).select(
        "org",
        F.when(has_full_name, get_field("GitHub"))
        .otherwise(get_field("GitHub Login"))
        .alias("login"),
        F.when(has_full_name, from_full_name)
        .otherwise(from_split_name)
        .alias("display_name"),
        "saved_at",
        "file_id",
        "record_no",
    )
    valid_names = names.filter(F.isnotnull("login") & F.isnotnull("display_name"))
    latest = get_last_per_key(
        valid_names, ["org", "login"], ["saved_at", "file_id", "record_no"]
    )
    return latest.select("org", "login", "display_name", "file_id")


def attach_names(
    df: DataFrame, names: DataFrame, output_column: str = "display_name"
) -> DataFrame:
    """Add the roster name for each row's `org` and `login`, falling back to the login if there is no match."""
    name_lookup = names.select(
        "org", "login", F.col("display_name").alias(output_column)
    )
    return lookup_join(df, name_lookup, ["org", "login"], "left").withColumn(
        output_column, F.coalesce(output_column, "login")
    )


def _login_key(login: ColumnOrName) -> Column:
    return F.lower(strip(login)).alias("login_key")


def reconcile_with_roster(
    submissions: DataFrame, names: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Match each assignment's repos to its course's roster by login, ignoring case and surrounding whitespace."""
    key = ["assignment_id", "login_key"]
    assignments_with_repos = assignments.join(
        submissions.select("assignment_id").distinct(), "assignment_id", "left_semi"
    )
    expected = names.join(assignments_with_repos, "org").select(
        "assignment_id", _login_key("login"), "display_name"
    )
    dropped = assignments.select(
        "assignment_id", F.explode("dropped").alias("login")
    ).select("assignment_id", _login_key("login"), F.lit(True).alias("is_dropped"))
    status = (
        F.when(F.col("is_dropped"), "dropped")
        .when(F.isnull("repo"), "no_repo")
        .when(F.isnull("display_name"), "not_on_roster")
        .otherwise("submitted")
    )
    return (
        submissions.select("assignment_id", _login_key("login"), "repo")
        .unionByName(expected, allowMissingColumns=True)
        .unionByName(dropped, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("repo", "display_name", "is_dropped")
            )
        )
        .filter(F.isnotnull("repo") | F.isnotnull("display_name"))
        .select(*key, status.alias("status"), "repo", "display_name")
    )
