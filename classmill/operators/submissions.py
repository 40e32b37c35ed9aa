"""Identify student submission repos and match them to assignments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.paths import join_path
from classmill.functions.text import null_if_empty
from classmill.plans.ranking import with_row_number, top_n
from classmill.plans.skew import lookup_join

# Reserved login used to store an assignment's starter repo alongside the student submissions.
ORIGIN = "origin"
# Teams whose members count as staff (case-insensitive).
STAFF_TEAMS = ("instructors", "faculty", "ninjas")
# The only team excluded from the file times report (case-sensitive).
INSTRUCTOR_TEAM = "Instructors"

SUBMISSION_KEY = ["assignment_id", "login"]


def _join_origin_repos(assignments: DataFrame, repos: DataFrame, how: str) -> DataFrame:
    origins = repos.select(F.col("repo").alias("origin_repo")).distinct()
    return assignments.filter(F.col("mode").isin("fork", "prefix")).join(
        origins, "origin_repo", how
    )


def filter_known_origins(assignments: DataFrame, repos: DataFrame) -> DataFrame:
    """Return the fork and prefix assignments whose starter repo exists."""
    return _join_origin_repos(assignments, repos, "left_semi")


def unknown_origins(assignments: DataFrame, repos: DataFrame) -> DataFrame:
    """Return the fork and prefix assignments that are skipped because their starter repo does not exist."""
    return _join_origin_repos(assignments, repos, "left_anti").select(
        "assignment_id", "org", "origin_repo"
    )


def discover_submissions(assignments: DataFrame, repos: DataFrame) -> DataFrame:
    """Find every copy of each assignment's starter repo, including staff copies, and attribute it to a login.

    A fork is attributed to its owner, and `<starter>-<login>` to that login. Each repo is exploded into one candidate
    starter name per dash in its name, which turns the prefix match into an equi-join.
    """
    forks = repos.filter(F.isnotnull("fork_of")).select(
        "repo",
        "owner_login",
        F.lit("fork").alias("mode"),
        F.col("fork_of").alias("origin_repo"),
        F.col("owner_login").alias("login"),
        null_if_empty("owner_name").alias("profile_name"),
    )
    prefix_candidates = (
        repos.select(
            "repo",
            "owner_login",
            F.posexplode(F.split("repo", "-")).alias("n_dashes", "_"),
        )
        .filter(F.col("n_dashes") > 0)
        .withColumn("origin_repo", F.expr("substring_index(repo, '-', n_dashes)"))
        .select(
            "repo",
            "owner_login",
            F.lit("prefix").alias("mode"),
            "origin_repo",
            F.substr("repo", F.length("origin_repo") + 2).alias("login"),
        )
    )
    return (
        forks.unionByName(prefix_candidates, allowMissingColumns=True)
        .join(assignments, ["mode", "origin_repo"])
        .select(
            "assignment_id",
            "org",
            "origin_repo",
            "deadline",
            "login",
            "owner_login",
            "repo",
            F.coalesce("profile_name", "login").alias("display_name"),
        )
    )


def get_staff_members(team_members: DataFrame) -> DataFrame:
    """Return the distinct `org` and `login` of all staff team members."""
    is_staff = F.col("team").rlike(rf"(?i)\A({'|'.join(STAFF_TEAMS)})\z")
    return team_members.filter(is_staff).select("org", "login").distinct()


def exclude_staff(submissions: DataFrame, team_members: DataFrame) -> DataFrame:
    """Drop submissions that are owned by or attributed to a staff team member."""
    staff = get_staff_members(team_members)
    for login_col in ("login", "owner_login"):
        submissions = lookup_join(
            submissions,
            staff.withColumnRenamed("login", login_col),
            ["org", login_col],
            "left_anti",
        )
    return submissions


def exclude_instructors_and_dropped(
    submissions: DataFrame, assignments: DataFrame, team_members: DataFrame
) -> DataFrame:
    """Drop submissions from the instructor team and from logins the assignment lists as instructors or dropped."""
    instructors = team_members.filter(F.col("team") == INSTRUCTOR_TEAM)
    logins = F.flatten(F.array_compact(F.array("instructors", "dropped")))
    exclusions = assignments.select("assignment_id", F.explode(logins).alias("login"))
    return submissions.join(instructors, ["org", "login"], "left_anti").join(
        exclusions, SUBMISSION_KEY, "left_anti"
    )


def student_submissions(
    assignments: DataFrame, repos: DataFrame, team_members: DataFrame
) -> DataFrame:
    """Return one repo per assignment and student, with the assignment's `org`, `origin_repo` and `deadline`.

    If several repos have the same login, the first by name is kept.
    """
    candidates = discover_submissions(filter_known_origins(assignments, repos), repos)
    return (
        exclude_staff(candidates.filter(~F.col("login").isin("", ORIGIN)), team_members)
        .groupBy(*SUBMISSION_KEY, "org", "origin_repo", "deadline")
        .agg(
            F.min("repo").alias("repo"),
            F.min_by("display_name", "repo").alias("display_name"),
        )
    )


def filter_by_login(submissions: DataFrame, match: str) -> DataFrame:
    """Return the submissions whose login contains `match`."""
    return submissions.filter(F.col("login").contains(match)) if match else submissions


def select_submissions(
    submissions: DataFrame, match: str = "", limit: int = 0, ignore_case: bool = False
) -> DataFrame:
    """Select the first `limit` matching logins per assignment, ranked in `pick_no`. A limit of 0 keeps all.

    Uppercase sorts first unless `ignore_case` is set.
    """
    if limit < 0:
        raise ValueError(f"The limit must not be negative: {limit}")
    order_by = [F.lower("login"), "login"] if ignore_case else ["login"]
    if limit:
        return top_n(
            filter_by_login(submissions, match),
            ["assignment_id"],
            order_by,
            limit,
            "pick_no",
        )
    return with_row_number(
        filter_by_login(submissions, match), ["assignment_id"], order_by, "pick_no"
    )


def add_origin_rows(submissions: DataFrame, assignments: DataFrame) -> DataFrame:
    """Append each assignment's starter repo under the login `origin`, and add the clone `folder` to every row."""
    origins = assignments.select(
        "assignment_id",
        "origin_repo",
        F.lit(ORIGIN).alias("login"),
        F.col("origin_repo").alias("repo"),
    )
    return submissions.unionByName(origins, allowMissingColumns=True).withColumn(
        "folder", join_path(F.translate("origin_repo", "/", "-"), "login")
    )
