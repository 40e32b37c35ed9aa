"""Parse saved API listings of an organization's repos and identify the repos created from templates."""

from collections.abc import Iterator
from functools import cache, partial
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from classmill.functions import json_scan, json_text
from classmill.functions.json_scan import Projection, Shape, Value, elements, get_path
from classmill.functions.times import parse_instant, utc_offset_minutes
from classmill.operators.commits import is_student_email
from classmill.operators.json_inputs import JsonFormat, parse_documents
from classmill.operators.quarantine import filter_accepted
from classmill.plans.lineage import materialize
from classmill.plans.pieces import get_piece_index_columns
from classmill.plans.skew import get_last_per_key, lookup_join, with_group_totals

NODES_PATH = ["data", "organization", "repositories", "nodes"]
# The first scan validates the whole page and locates its nodes. Nodes are parsed only if the page is accepted.
PAGE_SHAPE = Projection(
    errors=[{}],
    data=Projection(organization=Projection(repositories=Projection(nodes=[None]))),
)
NODE_SCHEMA = """struct<
    name: string,
    nameWithOwner: string,
    readme: struct<text: string>,
    templateRepository: struct<nameWithOwner: string>,
    ref: struct<target: struct<history: struct<edges: array<struct<node: struct<
        oid: string,
        authoredDate: string,
        committedDate: string,
        pushedDate: string,
        author: struct<name: string, email: string, date: string>
    >>>>>>
>"""

OBSERVATION_KEY = ["listing_id", "node_no"]
# Sort order for a repo's observations; the last one is the current record.
OBSERVATION_ORDER = ["fetched_at", *OBSERVATION_KEY]
CATALOG_COLUMNS = ["repo", "name", "template_of", "readme", "n_commits", "listing_id"]


def parse_listings(pages: DataFrame) -> DataFrame:
    """Parse each page into `nodes` or a `rejection`. A page that reports errors is rejected even if it has data.

    Valid JSON of any size is supported. Large pages are split into multiple rows, each with its `first_node` offset.
    """
    inputs = pages.select(
        "listing_id", "fetched_at", "body", *get_piece_index_columns(pages)
    )
    return parse_documents(inputs, "body", _build_json_format(), "listing_id")


@cache
def _build_json_format() -> JsonFormat:
    path = f".{'.'.join(NODES_PATH)}"
    is_valid = json_text.has_array("json", path) & F.isnull(
        json_text.field("json", ".errors", "variant")
    )
    columns = {
        "nodes": json_text.field("json", path, f"array<{NODE_SCHEMA}>"),
        "first_node": F.lit(0),
    }
    scan_rows = partial(
        _iter_node_batches, json_scan.schema_to_shape(DataType.fromDDL(NODE_SCHEMA))
    )
    return JsonFormat(
        "listing", is_valid, columns, PAGE_SHAPE, _validate_page, scan_rows
    )


def _validate_page(page: Value) -> tuple[str, str] | None:
    if (errors := get_path(page, "errors")) is not None:
        messages = (
            json_scan.as_text(get_path(error, "message")) for error in elements(errors)
        )
        return "errors", "; ".join(filter(None, messages)) or json_scan.as_json(errors)
    return (
        None
        if isinstance(get_path(page, *NODES_PATH), list)
        else ("no_nodes", "the response holds no list of repos")
    )


def _iter_node_batches(node_shape: Shape, page: Value, n_runs: int) -> Iterator[dict]:
    """Yield a scanned page's nodes in at most `n_runs` batches of similar byte size, parsing one batch at a time."""
    nodes = get_path(page, *NODES_PATH)
    offsets = list(accumulate(map(len, nodes), initial=0))
    for _, batch in groupby(
        range(len(nodes)), key=lambda index: offsets[index] * n_runs // offsets[-1]
    ):
        indices = list(batch)
        parsed_nodes = (json_scan.scan(nodes[index], node_shape) for index in indices)
        yield {
            "nodes": [json_scan.cast(node, node_shape) for node in parsed_nodes],
            "first_node": indices[0],
        }


def extract_repo_observations(listings: DataFrame) -> DataFrame:
    """Return one row per repo occurrence in an accepted page, with its commits in `history`, newest first."""
    nodes = filter_accepted(listings).select(
        "*", F.posexplode("nodes").alias("place", "node")
    )
    nodes = nodes.withColumn("node_no", F.col("first_node") + F.col("place"))
    history = F.col("node.ref.target.history.edges.node")
    return nodes.select(
        F.col("node.nameWithOwner").alias("repo"),
        F.col("node.name").alias("name"),
        F.col("node.templateRepository.nameWithOwner").alias("template_of"),
        F.col("node.readme.text").alias("readme"),
        F.zeroifnull(F.array_size(history)).alias("n_commits"),
        history.alias("history"),
        *OBSERVATION_ORDER,
    ).filter(F.isnotnull("repo"))


def repo_catalog(listings: DataFrame) -> DataFrame:
    """Return the latest observation of each repo."""
    return get_last_per_key(
        extract_repo_observations(listings), ["repo"], OBSERVATION_ORDER
    )


def build_commit_log(catalog: DataFrame) -> DataFrame:
    """Explode each repo's history into one row per commit. `seq` 0 is the newest."""
    return catalog.select(
        "repo", F.posexplode("history").alias("seq", "commit")
    ).select(
        "repo",
        "seq",
        F.col("commit.oid").alias("sha"),
        F.col("commit.author.name").alias("author_name"),
        F.col("commit.author.email").alias("author_email"),
        _authored_at(F.col("commit")).alias("authored_at"),
        parse_instant(F.col("commit.committedDate")).alias("committed_at"),
        parse_instant(F.col("commit.pushedDate")).alias("pushed_at"),
        utc_offset_minutes(F.col("commit.author.date")).alias("offset_minutes"),
    )


def _authored_at(commit: Column) -> Column:
    return parse_instant(F.coalesce(commit["author"]["date"], commit["authoredDate"]))


def _join_template_assignments(
    assignments: DataFrame, catalog: DataFrame, how: str
) -> DataFrame:
    listed_repos = catalog.select(F.col("repo").alias("origin_repo"))
    return assignments.filter(F.col("mode") == "template").join(
        listed_repos, "origin_repo", how
    )


def unlisted_templates(assignments: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the template assignments that are skipped because their template is missing from the listings."""
    return _join_template_assignments(assignments, catalog, "left_anti").select(
        "assignment_id", "org", "origin_repo"
    )


def infer_logins(repos: DataFrame, name_prefix: str | None = None) -> DataFrame:
    """Add `login` by stripping the longest common prefix of an assignment's repo names from each `name`.

    This equals the common prefix of the min and max names, so two aggregates suffice. It also strips any leading
    characters shared by all logins, or the whole name if there is only one repo; pass `name_prefix` to avoid that.
    """
    if name_prefix is not None:
        suffix = F.when(
            F.col("name").startswith(name_prefix),
            F.substr("name", F.lit(len(name_prefix) + 1)),
        )
        return repos.withColumn("login", F.coalesce(suffix, "name"))
    min_name, max_name = F.min("name"), F.max("name")
    prefix_lengths = F.filter(
        F.sequence(F.lit(0), F.length(min_name)),
        lambda n: F.left(min_name, n) == F.left(max_name, n),
    )
    with_prefix_length = with_group_totals(
        repos, ["assignment_id"], prefix_length=F.array_max(prefix_lengths)
    )
    return with_prefix_length.withColumn(
        "login", F.substr("name", F.col("prefix_length") + 1)
    ).drop("prefix_length")


def template_submissions(
    assignments: DataFrame, catalog: DataFrame, name_prefix: str | None = None
) -> DataFrame:
    """Return the repos created from each assignment's template, with their login and latest observation key.

    `own_times` holds the author timestamp of every commit that was not made from a staff email address.
    """
    student_commits = F.filter(
        "history", lambda commit: is_student_email(commit["author"]["email"])
    )
    templates = _join_template_assignments(
        assignments, catalog, "left_semi"
    ).withColumnRenamed("origin_repo", "template_of")
    repos = lookup_join(catalog, templates, ["template_of"]).select(
        "assignment_id",
        "org",
        "deadline",
        "time_zone",
        "repo",
        "name",
        *OBSERVATION_KEY,
        F.coalesce(F.transform(student_commits, _authored_at), F.array()).alias(
            "own_times"
        ),
    )
    with_counts = repos.withColumn(
        "own_commits", F.array_size("own_times").cast("bigint")
    )
    return infer_logins(materialize(with_counts), name_prefix)


def filter_active_submissions(submissions: DataFrame) -> DataFrame:
    """Return the template submissions with at least one student commit."""
    return submissions.filter(F.col("own_commits") > 0)
