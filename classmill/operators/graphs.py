"""Multi-hop graph queries over forks, commits, accounts and copied files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.text import concat, null_if_empty
from classmill.operators.trees import get_content_submitters
from classmill.plans import ancestry
from classmill.plans.chains import resolve_chain_ends
from classmill.plans.components import with_components
from classmill.plans.lineage import materialize
from classmill.plans.skew import HotKeys, lookup_join, with_group_totals


def fork_lineage(repos: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each repo's `root_repo` and `depth`. `overlooked` flags starter repo forks a one-hop search would miss."""
    roots = resolve_chain_ends(
        repos.select(
            F.col("repo").alias("node"), F.col("fork_of").alias("parent")
        ).distinct()
    )
    lineage = roots.select(
        F.col("node").alias("repo"),
        F.col("end").alias("root_repo"),
        F.col("hops").cast("int").alias("depth"),
    )
    starter_repos = (
        assignments.filter(F.col("mode") == "fork")
        .groupBy(F.col("origin_repo").alias("root_repo"))
        .agg(F.min("assignment_id").alias("assignment_id"))
    )
    is_indirect_fork = F.isnotnull("assignment_id") & (F.col("depth") >= 2)
    joined = HotKeys(lineage, ["root_repo"]).join(
        lineage, starter_repos, ["root_repo"], spread_by="repo", how="left"
    )
    return joined.select(
        "repo",
        "root_repo",
        "depth",
        "assignment_id",
        is_indirect_fork.alias("overlooked"),
    )


def compute_commit_generations(
    commits: DataFrame, block_size: int = ancestry.BLOCK_SIZE
) -> DataFrame:
    """Compute each commit's `generation` and `on_mainline` flag in its repo from ancestry rather than timestamps."""
    deduplicated = commits.groupBy("repo", "sha").agg(
        F.min("seq").alias("seq"), F.min_by("parents", "seq").alias("parents")
    )
    edges = deduplicated.select(
        "repo",
        "sha",
        "seq",
        F.posexplode_outer("parents").alias("parent_no", "parent_sha"),
    )
    parent_seqs = deduplicated.select(
        "repo", F.col("sha").alias("parent_sha"), F.col("seq").alias("parent")
    )
    resolved_edges = lookup_join(
        edges, parent_seqs, ["repo", "parent_sha"], "left"
    ).select(
        "repo",
        "sha",
        "seq",
        "parent",
        (F.zeroifnull("parent_no") == 0).alias("is_first"),
    )
    return ancestry.compute_generations(resolved_edges, block_size)


def identifier(kind: str, column: str) -> Column:
    """Build the identifier `resolve_identities` uses for a `login` or `email`, or null if the value is missing."""
    return concat(f"{kind}:", F.lower(null_if_empty(column)))


def author_identifier() -> Column:
    """Return the commit author's login identifier, falling back to email. Both resolve to the same person."""
    return F.coalesce(
        identifier("login", "author_login"), identifier("email", "author_email")
    )


def resolve_identities(commits: DataFrame) -> DataFrame:
    """Map each `identifier` to a `person`, linking logins and emails that appear on the same commit."""
    endpoints = identifier("login", "author_login").alias("a"), identifier(
        "email", "author_email"
    ).alias("b")
    edges = materialize(commits.select(*endpoints).distinct())
    identifiers = edges.select(
        F.explode(F.array_compact(F.array("a", "b"))).alias("identifier")
    ).distinct()
    return materialize(with_components(identifiers, edges, [], "identifier", "person"))


def summarize_author_identities(commits: DataFrame) -> DataFrame:
    """Return the output of `resolve_identities` with identifier and commit counts per person."""
    identities = resolve_identities(commits)
    commit_counts = (
        commits.select("sha", author_identifier().alias("identifier"))
        .distinct()
        .join(identities, "identifier")
        .groupBy("person")
        .agg(F.count_distinct("sha").alias("n_commits"))
    )
    with_counts = with_group_totals(identities, ["person"], n_identifiers=F.count("*"))
    return lookup_join(with_counts, commit_counts, ["person"]).select(
        "identifier", "person", "n_identifiers", "n_commits"
    )


def find_copy_rings(novel_files: DataFrame, assignments: DataFrame) -> DataFrame:
    """Find connected components of students with identical files per course. `ring` is a component's smallest login.

    Linking each file's submitters to the smallest login among them, rather than pairwise, gives the same components.
    """
    submitters = materialize(
        get_content_submitters(novel_files).select("assignment_id", "sha", "login")
    )
    groups = submitters.groupBy("assignment_id", "sha").agg(
        F.min("login").alias("first_holder"), F.count("*").alias("n")
    )
    shared_files = groups.filter(F.col("n") >= 2).join(
        assignments.select("assignment_id", "org"), "assignment_id"
    )
    edges = materialize(
        lookup_join(submitters, shared_files, ["assignment_id", "sha"]).select(
            "org", F.col("login").alias("a"), F.col("first_holder").alias("b")
        )
    )
    students = edges.groupBy("org", F.col("a").alias("login")).agg(
        F.count("*").alias("n_shared")
    )
    members = materialize(with_components(students, edges, ["org"], "login", "ring"))
    with_ring_sizes = with_group_totals(
        members, ["org", "ring"], ring_size=F.count("*")
    )
    return with_ring_sizes.select("org", "login", "ring", "ring_size", "n_shared")
