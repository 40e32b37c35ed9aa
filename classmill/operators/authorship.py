"""Find commits in students' repos that no report credits to them, and identify their authors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.operators.commits import commits_of, is_merge, is_student_email
from classmill.operators.graphs import author_identifier, resolve_identities, identifier
from classmill.operators.submissions import SUBMISSION_KEY, get_staff_members
from classmill.operators.trees import filter_origin_repos
from classmill.plans.lineage import materialize
from classmill.plans.skew import HotKeys, lookup_join

SIGNATURE_KEY = [*SUBMISSION_KEY, "signature"]


def uncredited_commits(
    submissions: DataFrame,
    assignments: DataFrame,
    team_members: DataFrame,
    commits: DataFrame,
) -> DataFrame:
    """Return each submission's commits with a different or null author login, excluding merges and starter commits.

    `written_by` is the first match among `self` (the student under another identity), `staff`, `classmate` and
    `unknown`. Identities come from `graphs.resolve_identities`. Each signature (author login and email) is classified
    once per submission, so authors with many commits do not inflate the joins.
    """
    students = materialize(submissions.select(*SUBMISSION_KEY, "repo", "origin_repo"))
    non_merge_commits = commits.filter(~is_merge()).select(
        "repo", "seq", "sha", "author_login", "author_email"
    )
    non_owner_commits = commits_of(non_merge_commits, students).filter(
        ~F.equal_null("author_login", "login")
    )
    starter_commits = (
        filter_origin_repos(commits, assignments)
        .select("origin_repo", "sha")
        .distinct()
    )
    uncredited = materialize(
        lookup_join(
            non_owner_commits, starter_commits, starter_commits.columns, "left_anti"
        )
        .select(
            *SUBMISSION_KEY,
            "seq",
            "sha",
            F.struct("author_login", "author_email").alias("signature")
        )
        .distinct()
    )
    signatures = uncredited.select(SIGNATURE_KEY).distinct()
    authors = _resolve_signature_authors(
        signatures, students, assignments, team_members, resolve_identities(commits)
    )
    return (
        HotKeys(uncredited, SUBMISSION_KEY)
        .join(uncredited, authors, SIGNATURE_KEY, spread_by="seq")
        .select(
            *SUBMISSION_KEY,
            "seq",
            "sha",
            "signature.*",
            "person",
            "written_by",
            "classmate"
        )
    )


def _resolve_signature_authors(
    signatures: DataFrame,
    students: DataFrame,
    assignments: DataFrame,
    team_members: DataFrame,
    identities: DataFrame,
) -> DataFrame:
    """Resolve each signature to a `person` and classify their relationship to the submission."""
    owners = students.withColumn("identifier", identifier("login", "login")).join(
        identities, "identifier"
    )
    owners = materialize(
        owners.select(*SUBMISSION_KEY, "person", F.lit(True).alias("is_owner"))
    )
    classmates = owners.groupBy("assignment_id", "person").agg(
        F.min("login").alias("classmate")
    )
    enriched = signatures.select("*", "signature.*").withColumn(
        "identifier", author_identifier()
    )
    staff = (
        get_staff_members(team_members)
        .withColumnRenamed("login", "author_login")
        .withColumn("in_team", F.lit(True))
    )
    for lookup_df, join_key in (
        (
            assignments.select(
                "assignment_id", "org", "instructors", "excluded_emails"
            ),
            ["assignment_id"],
        ),
        (identities, ["identifier"]),
        (staff, ["org", "author_login"]),
        (owners, [*SUBMISSION_KEY, "person"]),
        (classmates, ["assignment_id", "person"]),
    ):
        enriched = lookup_join(enriched, lookup_df, join_key, "left")
    is_listed_staff = ~is_student_email("author_email") | F.array_contains(
        "instructors", F.col("author_login")
    )
    written_by = (
        F.when(F.col("is_owner"), "self")
        .when(is_listed_staff | F.col("in_team"), "staff")
        .when(F.isnotnull("classmate"), "classmate")
        .otherwise("unknown")
    )
    classmate = F.when(written_by == "classmate", F.col("classmate"))
    return enriched.select(
        *SIGNATURE_KEY,
        "person",
        written_by.alias("written_by"),
        classmate.alias("classmate")
    )
