"""Tests for the distributed primitives, with thresholds lowered so small inputs exercise the large-data code paths."""

from itertools import accumulate, combinations
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from classmill.cli import get_coursework_jobs
from classmill.operators.graphs import compute_commit_generations
from classmill.plans.chains import resolve_chain_ends
from classmill.plans.components import with_components
from classmill.plans.edit_join import generate_candidate_pairs, edit_distance_self_join
from classmill.plans.groups import map_whole_groups
from classmill.plans.lineage import (
    materialize,
    materialize_all,
    scratch_space,
    get_shared_folder,
)
from classmill.plans.ranking import top_n, with_running_sums
from classmill.plans.skew import HotKeys, bloom_semi_join, with_group_totals
from classmill.plans.subsequence import compute_lcs_length
from classmill.session import apply_defaults
from classmill.storage import is_file, qualify_path
from tests.brute_force.common import Row, components, edit_distance, group_rows
from tests.brute_force.histories import compute_generations
from tests.brute_force.notebooks import common_subsequence_length
from tests.samples.notebooks import edited
from tests.support import assert_same_rows, read_folder_bytes, create_df, collect_rows


@pytest.fixture(scope="module")
def lopsided():
    """Return skewed rows in which one hot key and the null key far exceed the average partition size."""
    rng = Random(0)
    return [
        Row(
            group=rng.choice([None, 7, 7, rng.randrange(30)]),
            place=position,
            size=rng.randrange(4),
        )
        for position in range(3000)
    ]


def test_running_sums_across_partitions(scattered, lopsided):
    expected = [
        Row(row, total=total)
        for rows in group_rows(lopsided, "group").values()
        for row, total in zip(rows, accumulate(row.size for row in rows))
    ]
    assert_same_rows(
        with_running_sums(
            create_df(scattered, lopsided), ["group"], ["place"], total=F.col("size")
        ),
        expected,
    )


@pytest.mark.parametrize("n", [3, 1200])
def test_top_n(scattered, lopsided, n):
    expected = [
        Row(row, rank=rank)
        for rows in group_rows(lopsided, "group").values()
        for rank, row in enumerate(rows[::-1][:n], 1)
    ]
    assert_same_rows(
        top_n(create_df(scattered, lopsided), ["group"], [F.desc("place")], n, "rank"),
        expected,
    )


def test_groups_are_not_split_across_batches(scattered, lopsided):
    df = create_df(scattered, lopsided).dropna()
    sums_df = map_whole_groups(
        df,
        ["group"],
        lambda batch: batch.groupby("group", as_index=False)["size"].sum(),
        "group long, size long",
    )
    assert_same_rows(
        sums_df, collect_rows(df.groupBy("group").agg(F.sum("size").alias("size")))
    )


def test_aqe_skew_join_applies_to_aggregated_lookup(spark, capsys):
    session = apply_defaults(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(20_000).withColumn(
        "key", F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    )
    totals_df = with_group_totals(df, ["key"], n=F.count("*"))
    assert {row.n for row in collect_rows(totals_df)} == {1, 18_001}
    totals_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salting_redistributes_hot_key_from_single_partition(spark, monkeypatch, how):
    monkeypatch.setattr("classmill.plans.skew.ROWS_PER_SALT", 100)
    session = apply_defaults(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    key = F.when(F.col("id") % 10 > 0, 0).when(F.col("id") > 10, F.col("id"))
    df = session.range(0, 20_000, numPartitions=1).withColumn("key", key)
    lookup_df = session.range(100).select(
        F.floor(F.col("id") / 2).alias("key"), F.col("id").alias("value")
    )
    joined_df = HotKeys(df, ["key"]).join(df, lookup_df, ["key"], "id", how)
    assert_same_rows(joined_df, collect_rows(df.join(lookup_df, "key", how)))
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


@pytest.mark.parametrize(
    "name", ["answer_counts", "fork_lineage", "peer_survey_report"]
)
def test_salting_preserves_job_results(spark, awkward, monkeypatch, name):
    monkeypatch.setattr("classmill.plans.skew.ROWS_PER_SALT", 2)
    monkeypatch.setattr("classmill.plans.skew.is_small", lambda df: False)
    assert_same_rows(
        get_coursework_jobs()[name](spark, awkward.data_dir), awkward.expected(name)
    )


def test_salting_preserves_report_files(spark, awkward, monkeypatch, tmp_path):
    unsalted_reports = read_folder_bytes(
        awkward.folder("peer_survey_report") / "reports"
    )
    monkeypatch.setattr("classmill.plans.skew.ROWS_PER_SALT", 2)
    get_coursework_jobs()["peer_survey_report"](spark, awkward.data_dir, tmp_path)
    assert (
        unsalted_reports and read_folder_bytes(tmp_path / "reports") == unsalted_reports
    )


@pytest.mark.parametrize("links_per_task", [300, 5000])
def test_connected_components_of_path_star_and_random_graphs(
    scattered, monkeypatch, links_per_task
):
    monkeypatch.setattr("classmill.plans.components.MAX_LOCAL_LINKS", links_per_task)
    rng = Random(0)
    path = rng.sample(range(400), 400)
    edges = [("path", a, b) for a, b in zip(path, path[1:])] + [
        ("star", 399, b) for b in range(0, 400, 2)
    ]
    edges += [
        ("random", rng.randrange(400), rng.randrange(400)) for _ in range(220)
    ] + [("random", 5, 5)]
    nodes = [
        Row(scope=scope, id=node_id)
        for scope in ("path", "star", "random")
        for node_id in range(400)
    ]
    expected = components(
        [node.pick("scope id") for node in nodes],
        [((scope, a), (scope, b)) for scope, a, b in edges],
    )
    edges_df = create_df(
        scattered,
        (dict(scope=scope, a=a, b=b) for scope, a, b in [*edges, ("random", 1, None)]),
    )
    actual_df = with_components(
        create_df(scattered, nodes), edges_df, ["scope"], "id", "least"
    )
    assert_same_rows(
        actual_df,
        [Row(node, least=min(expected[node.scope, node.id])[1]) for node in nodes],
    )


def test_resolve_chain_ends_handles_long_chain_and_cycle(spark):
    nodes = [
        Row(node=node, parent=node - 1, end=0, hops=node) for node in range(1, 200)
    ]
    nodes += [
        Row(node=node, parent=parent, end=None, hops=None)
        for node, parent in [(-1, -2), (-2, -1), (-3, -1)]
    ]
    assert_same_rows(
        resolve_chain_ends(create_df(spark, nodes).select("node", "parent")), nodes
    )


def test_commit_generations_across_multiple_blocks(spark):
    rng, commits = Random(0), []
    repo_seqs = {
        "in order": range(150),
        "shuffled": [0, *rng.sample(range(1, 40), 39)],
        "headless": range(-30, -1),
    }
    repo_seqs["within one block"] = range(7)
    for repo, seqs in repo_seqs.items():
        for index, seq in enumerate(seqs):
            parents = [
                str(index + offset)
                for offset in rng.sample([1, 1, 1, 2, 3, 20], rng.choice([1, 1, 2, 3]))
            ]
            commits.append(Row(repo=repo, seq=seq, sha=str(index), parents=parents))
    assert_same_rows(
        compute_commit_generations(create_df(spark, commits), block_size=8),
        compute_generations(commits),
    )


@pytest.mark.parametrize("max_distance", [3, 10])
def test_edit_distance_join_finds_all_pairs_in_dense_and_sparse_bands(
    spark, max_distance
):
    rng = Random(max_distance)
    originals = [
        "starter code " * rng.randrange(5)
        + "".join(rng.choices("abcdé \n🐢", k=rng.randrange(60)))
        for _ in range(40)
    ]
    rows = [
        Row(
            group=rng.randrange(2),
            name=f"n{index:03}",
            text=edited(rng, rng.choice(originals), rng.randrange(12)),
        )
        for index in range(400)
    ]
    expected = [
        Row(a, name_a=a.name, name_b=b.name, distance=distance)
        for a, b in combinations(rows, 2)
        if a.group == b.group
        and (distance := edit_distance(a.text, b.text, max_distance)) is not None
    ]
    assert_same_rows(
        edit_distance_self_join(
            create_df(spark, rows),
            ["group"],
            "name",
            "text",
            max_distance,
            crowded_band=6,
        ),
        expected,
    )


@pytest.mark.parametrize("n_texts", [900, 20_000])
def test_candidate_generation_prunes_long_unrelated_texts(spark, n_texts):
    rng = Random(0)
    words = "the list loop value returns a of each item function we then print index is".split()
    texts = [" ".join(rng.choices(words, k=600))[:1500] for _ in range(n_texts)]
    texts += [edited(rng, text, 8) for text in texts[:20]]
    df = create_df(
        spark, (Row(group=0, id=index, text=text) for index, text in enumerate(texts))
    )
    candidates = {
        tuple(sorted(row.values()))
        for row in collect_rows(generate_candidate_pairs(df, ["group"], 10))
    }
    assert {(index, n_texts + index) for index in range(20)} <= candidates and len(
        candidates
    ) < len(texts)


@pytest.mark.parametrize("block_items", [3, 1000])
def test_lcs_length_with_single_and_multiple_blocks(block_items):
    rng = Random(0)
    for _ in range(300):
        first = rng.choices("abcd", k=rng.randrange(30))
        second = rng.choices("bcde", k=rng.randrange(30))
        assert compute_lcs_length(
            first, second, block_items
        ) == common_subsequence_length(first, second)


def test_scratch_space_uses_shared_folder_and_cleans_up_on_exit(spark):
    outer_df = materialize(spark.range(5))
    with scratch_space(spark):
        scratch_file = materialize_all(spark.range(5))[0].inputFiles()[0]
        assert qualify_path(spark, scratch_file).startswith(
            qualify_path(spark, get_shared_folder(spark))
        )
    assert not is_file(spark, scratch_file) and outer_df.count() == 5


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("n_words", [1, 1 << 22])
def test_bloom_semi_join_is_exact_despite_hash_collisions(
    scattered, monkeypatch, n_words
):
    monkeypatch.setattr("classmill.plans.bloom.MAX_WORDS", n_words)
    monkeypatch.setattr("classmill.plans.bloom.BITS_PER_KEY", 1)
    monkeypatch.setattr("classmill.plans.skew.is_small", lambda df: False)
    df = scattered.range(200).selectExpr(
        "nullif(cast(id % 50 AS string), '0') AS key", "id"
    )
    keys_df = scattered.sql(
        "SELECT explode(array('7', '7', '31', 'absent', NULL)) AS key"
    )
    matched_ids = sorted(
        row.id for row in bloom_semi_join(df, keys_df, "key").collect()
    )
    assert matched_ids == [n for n in range(200) if n % 50 in (7, 31)]
