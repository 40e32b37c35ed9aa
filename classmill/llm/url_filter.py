"""Apply URL allow and block rules using a sort-merge range join built from native DataFrame functions.

With its labels reversed, a host is a prefix of all its subdomains: `org.example.` is a prefix of `org.example.blog.`.
In sorted order, keys sharing a prefix form an interval, and any two such intervals are nested or disjoint. Rules and
URLs can therefore be sorted together and matched in a single sweep, using a stack of the rules whose intervals are
open. The first sweep finds the rule hosts that match each URL's host, and the second finds those hosts' rules that
match its path.

Keys are range-partitioned with the page as a tie-breaker, so a hot host or URL is spread across many partitions.
Neither side is broadcast, and there is no limit on the number of rules, even for a single host.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classmill.functions.columns import ColumnOrName
from classmill.functions.text import concat
from classmill.plans.lineage import materialize, materialize_all
from classmill.plans.skew import lookup_join

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
SMALL_RULESET_THRESHOLD = 10_000


def _ascii_lower(text: ColumnOrName) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _host_key(host: ColumnOrName) -> Column:
    return concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), ".")


def _path_key(host_key: Column, path: Column) -> Column:
    """Join a host key and path with a slash. Hosts contain no slashes, so prefix matches never cross hosts."""
    return concat(host_key, "/", path)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default_verdict: str = "allow"
) -> DataFrame:
    """Return each page's page_id, host, path, rule (host and path of the best match, or null) and verdict.

    `rules` has host, path and verdict columns. A rule matches its host and all subdomains when the URL's path starts
    with the rule's path. The longest rule takes precedence, then `block` over `allow`, then the longer host. A null
    rule path is treated as empty, and rules with a null host or verdict are ignored. Hosts are compared with A-Z
    lowercased, and paths are compared exactly.

    A URL's host follows the first `://` and ends at `/`, `?` or `#`; its path then ends at `?` or `#`. Both are empty
    if the URL is null or has no `://`. Each input row produces one output row, including duplicates and rows with a
    null page_id. Other columns are ignored, and empty input produces empty output.
    """
    rules = rules.filter(
        F.col("host").isNotNull() & F.col("verdict").isNotNull()
    ).select(
        _ascii_lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    host, path = (
        F.coalesce(F.regexp_extract("url", HOST_AND_PATH, group), F.lit(""))
        for group in (1, 2)
    )
    urls = pages.select(
        F.struct("page_id", _ascii_lower(host).alias("host"), path.alias("path")).alias(
            "page"
        )
    )

    name = F.concat("host", "path")
    priority = F.struct(
        F.length(name).alias("length"),
        "verdict",
        F.length("host").alias("depth"),
        name.alias("name"),
    )
    # Use a single partition for small rule sets, which are not worth distributing.
    rules = rules.coalesce(1) if rules.count() <= SMALL_RULESET_THRESHOLD else rules
    host_stacks, path_stacks = materialize_all(
        _build_rule_stacks(rules, _host_key("host"), F.lit(0)),
        _build_rule_stacks(
            rules, _path_key(_host_key("host"), F.col("path")), priority
        ),
    )

    host_matches = _match_prefix_rules(
        urls.withColumn("key", _host_key("page.host")), host_stacks
    )
    # Assign the row id in the task that writes the row's hosts, so they share one id even if the task is retried.
    with_row_ids = host_matches.withColumn(
        "page", F.struct("page.*", F.monotonically_increasing_id().alias("row_no"))
    )
    page_hosts = materialize(
        with_row_ids.select("page", F.explode_outer("stack.key").alias("host_key"))
    )
    path_key = _path_key(F.col("host_key"), F.col("page.path"))
    path_matches = _match_prefix_rules(
        page_hosts.select("page", path_key.alias("key")), path_stacks
    )
    by_page = path_matches.groupBy(
        "page.row_no", "page.page_id", "page.host", "page.path"
    )
    best_matches = by_page.agg(F.max(F.array_max("stack.rule")).alias("won"))
    verdict = F.coalesce("won.verdict", F.lit(default_verdict))
    return best_matches.select(
        "page_id",
        "host",
        "path",
        F.col("won.name").alias("rule"),
        verdict.alias("verdict"),
    )


def _match_prefix_rules(probes: DataFrame, rule_stacks: DataFrame) -> DataFrame:
    """For each probe (page, key), return the page and the `stack` of rules (key, rule) whose keys prefix its key.

    When the sweep reaches a rule, the stack becomes that rule on top of its enclosing rules. The stack is
    forward-filled until the next rule, and rules whose intervals have ended are filtered out.
    """
    events = rule_stacks.unionByName(probes, allowMissingColumns=True)
    partitioned = materialize(
        events.repartitionByRange("key", "page").withColumn(
            "slice", F.spark_partition_id()
        )
    )
    # Seed each partition with the last stack from the preceding partitions. This needs only one row per partition.
    last_stacks = partitioned.groupBy("slice").agg(
        F.max_by("stack", F.when(F.isnull("page"), F.col("key"))).alias("stack")
    )
    preceding_window = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    initial_stacks = last_stacks.coalesce(1).withColumn(
        "stack", F.last("stack", ignorenulls=True).over(preceding_window)
    )
    # Nulls sort first, so the initial stack precedes all keys, and a rule precedes pages with the same key.
    running_window = (
        Window.partitionBy("slice")
        .orderBy("key", "page")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.unionByName(initial_stacks, allowMissingColumns=True)
        .withColumn("stack", F.last("stack", ignorenulls=True).over(running_window))
        .filter(F.col("page").isNotNull())
        .select(
            "page",
            F.filter(
                "stack", lambda entry: F.col("key").startswith(entry["key"])
            ).alias("stack"),
        )
    )


def _build_rule_stacks(rules: DataFrame, key: Column, rule: Column) -> DataFrame:
    """For each distinct key, collect the rules whose keys prefix it, shortest first (at most one per character)."""
    distinct_rules = rules.groupBy(key.alias("key")).agg(F.max(rule).alias("rule"))
    prefixes = F.transform(
        F.sequence(F.lit(1), F.length("key")), lambda length: F.left("key", length)
    )
    prefix_keys = distinct_rules.select(
        F.col("key").alias("inner"), F.explode(prefixes).alias("key")
    )
    enclosing_rules = lookup_join(prefix_keys, distinct_rules, ["key"]).groupBy(
        F.col("inner").alias("key")
    )
    return enclosing_rules.agg(
        F.sort_array(F.collect_list(F.struct("key", "rule"))).alias("stack")
    )
