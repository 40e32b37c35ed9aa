"""Nicknames, logins and enrollment history of registered students."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classmill.functions.text import name_key, strip, unaccented_name_key
from classmill.operators.class_lists import ROW_KEY
from classmill.plans.skew import lookup_join

# Matches a line of a nickname list: First "Nick" Last, with straight or curly quotes.
NICKNAME_PATTERN = r'(?dU)\A(.+?)\s*["“](.+)["”]\s*(.+)'

CLASS_KEY = ["org", "title"]
HISTORY_KEY = ["first_page_id", "full_name"]


def parse_nicknames(course_files: DataFrame) -> DataFrame:
    """Parse non-blank nickname lines into three name fields. `status` is `read` on success, otherwise `unread`."""
    fields = enumerate(["first_name", "nickname", "last_name"], start=1)
    is_valid = F.col("line").rlike(NICKNAME_PATTERN)
    return (
        course_files.filter(F.col("kind") == "nicknames")
        .select(
            "file_id",
            "org",
            F.posexplode(F.split("content", r"\r?\n")).alias("index", "line"),
        )
        .filter(strip("line") != "")
        .select(
            "file_id",
            (F.col("index") + 1).alias("line_no"),
            "org",
            "line",
            F.when(is_valid, "read").otherwise("unread").alias("status"),
            *(
                F.when(
                    is_valid, F.regexp_extract("line", NICKNAME_PATTERN, group)
                ).alias(name)
                for group, name in fields
            ),
        )
    )


def match_nicknames(students: DataFrame, nicknames: DataFrame) -> DataFrame:
    """Add `nickname` and `matched`, falling back to the first name. If several match, use the one that sorts first."""
    join_keys = {"first_key": name_key("first_name"), "last_key": name_key("last_name")}
    valid_entries = nicknames.filter(F.col("status") == "read")
    lookup = (
        valid_entries.withColumns(join_keys)
        .groupBy("org", *join_keys)
        .agg(F.min("nickname").alias("nickname"))
    )
    return (
        lookup_join(
            students.withColumns(join_keys), lookup, ["org", *join_keys], "left"
        )
        .withColumns(
            {
                "matched": F.isnotnull("nickname"),
                "nickname": F.coalesce("nickname", "first_name"),
            }
        )
        .drop(*join_keys)
    )


def link_students_to_roster(students: DataFrame, names: DataFrame) -> DataFrame:
    """Link a student to a login if exactly one course roster entry matches by full name or nickname and last name."""
    roster = names.select(
        "org", "login", unaccented_name_key("display_name").alias("key")
    )
    logins = roster.groupBy("org", "key").agg(
        F.count("*").alias("n_logins"), F.min("login").alias("login")
    )
    name_keys = F.array(
        unaccented_name_key("full_name"),
        unaccented_name_key(F.concat_ws(" ", "nickname", "last_name")),
    )
    student_keys = students.select(
        *ROW_KEY,
        "org",
        "full_name",
        F.explode(F.array_distinct(name_keys)).alias("key"),
    )
    # Each login has one roster name, so summing across keys cannot double-count a login.
    n_candidates = F.zeroifnull(F.sum("n_logins")).cast("int")
    return (
        lookup_join(student_keys, logins, ["org", "key"], "left")
        .groupBy(*ROW_KEY, "full_name")
        .agg(
            F.when(n_candidates == 0, "unmatched")
            .when(n_candidates == 1, "linked")
            .otherwise("ambiguous")
            .alias("status"),
            n_candidates.alias("n_candidates"),
            F.when(n_candidates == 1, F.min("login")).alias("login"),
        )
    )


def build_class_snapshots(parsed_pages: DataFrame, students: DataFrame) -> DataFrame:
    """Return one row per page with a valid table and heading, with the distinct `full_names` of its students."""
    valid_pages = parsed_pages.filter(F.isnotnull("rows") & F.isnotnull("course"))
    names_by_page = students.groupBy("page_id").agg(
        F.collect_set("full_name").alias("full_names")
    )
    return valid_pages.select("page_id", "org", "course.title", "saved_at").join(
        names_by_page, "page_id", "left"
    )


def build_enrollment_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per student and run of consecutive class snapshots that list them.

    Uses gaps and islands: within a run, a snapshot's row numbers per class and per student differ by a constant.
    In both windows, a partition has at most one narrow row per snapshot of a class, regardless of class size.
    """
    class_window = Window.partitionBy(*CLASS_KEY).orderBy("saved_at", "page_id")
    student_window = Window.partitionBy(*CLASS_KEY, "full_name").orderBy("save_no")
    timeline = snapshots.select(
        "page_id",
        F.row_number().over(class_window).alias("save_no"),
        F.lead("saved_at").over(class_window).alias("next_saved_at"),
    )
    return (
        snapshots.join(timeline, "page_id")
        .withColumn("full_name", F.explode("full_names"))
        .withColumn("run", F.col("save_no") - F.row_number().over(student_window))
        .groupBy(*CLASS_KEY, "full_name", "run")
        .agg(
            F.min_by("page_id", "save_no").alias("first_page_id"),
            F.min("saved_at").alias("valid_from"),
            F.max_by("next_saved_at", "save_no").alias("valid_to"),
            F.count("*").cast("int").alias("n_saves"),
        )
        .select(*HISTORY_KEY, *CLASS_KEY, "valid_from", "valid_to", "n_saves")
    )
