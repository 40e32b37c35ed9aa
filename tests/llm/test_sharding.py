from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from classmill.llm import kd_tree
from classmill.llm.kd_tree import TIE_BITS, fit_tree
from classmill.llm.sharding import (
    assign_shards,
    find_invalid_shards,
    shard_manifest,
    write_shards,
)
from classmill.plans.lineage import materialize
from tests.brute_force.common import group_rows
from tests.llm.corpus import (
    documents,
    sort_rows,
    prose,
    collect_sorted_tuples,
    add_conflicting_columns,
)
from tests.support import collect_rows


def reference_leaves(points, start, end):
    """Map each point's keys to its k-d tree leaf by sorting the points at every node."""
    if end - start == 1:
        return {keys: start for keys, _ in points}
    coordinates = np.array([keys for keys, _ in points]) >> TIE_BITS
    axis = np.argmax(np.ptp(coordinates, axis=0))
    mid = (start + end) // 2
    points = sorted(points, key=lambda point: point[0][axis])
    prefix_sums = [0, *accumulate(weight for _, weight in points)]
    target = prefix_sums[-1] * (mid - start) / (end - start)
    n_left = min(
        range(len(points) - (end - mid), mid - start - 1, -1),
        key=lambda n: abs(prefix_sums[n] - target),
    )
    return reference_leaves(points[:n_left], start, mid) | reference_leaves(
        points[n_left:], mid, end
    )


def test_kd_tree_matches_sort_based_reference(spark, monkeypatch):
    monkeypatch.setattr(kd_tree, "HISTOGRAM_BINS", 64)
    rng, points = Random(1), []
    for weight in [20_000, *(rng.randrange(1, 100) for _ in range(800))]:
        coordinates = (
            rng.randrange(1000),
            rng.choice([0, 0, 0, 900]),
            rng.randrange(300, 700),
        )
        tiebreaker = rng.getrandbits(TIE_BITS)
        points.append(
            (
                tuple(
                    coordinate << TIE_BITS | tiebreaker for coordinate in coordinates
                ),
                weight,
            )
        )
    keys, weights = zip(*points)
    points_df = spark.createDataFrame(
        pa.table({"keys": keys, "weight": weights, "units": [1] * len(points)})
    )
    tree = fit_tree(materialize(points_df.repartition(2)), 7)
    assert dict(zip(keys, tree.locate(np.array(keys)).tolist())) == reference_leaves(
        points, 0, 7
    )


def test_shards_are_balanced_and_clustered_and_split_only_oversized_groups(spark):
    rows = [
        (n, prose(n, 10 + n % 40, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 600)
    ]
    rows += [(2000 + n, rows[n // 2][1], "cc") for n in range(0, 600, 2)]
    rows += [(3000 + n, prose(0, 30), "aa") for n in range(750)]
    actual = collect_rows(
        assign_shards(documents(spark, rows), ["lang", "source"], n_shards=6)
    )
    sizes = [
        sum(row.size for row in shard) for shard in group_rows(actual, "shard").values()
    ]
    assert len(sizes) == 6 and max(
        abs(size - np.mean(sizes)) for size in sizes
    ) <= 2 * max(row.size for row in actual)
    split_groups = [
        group
        for group in group_rows(actual, "text_hash").values()
        if len({row.shard for row in group}) > 1
    ]
    assert [len(group) for group in split_groups] == [750] and len(
        {row.shard for row in split_groups[0]}
    ) < 6
    bb_shards = {row.shard for row in actual if row.doc_id in range(301, 1200, 2)}
    assert len(bb_shards) < 6


def test_all_edge_case_rows_are_assigned_and_written_in_slot_order(
    scattered, odd_rows, tmp_path
):
    docs = add_conflicting_columns(
        documents(scattered, odd_rows), "size", "slot", "shard", "keys", "axis_0"
    ).withColumns(
        {
            "quality": F.expr(
                "get(array(double('nan'), double('-inf'), 1.7e308, -1.7e308, null), int(doc_id % 5))"
            ),
            "day": F.expr("date_add(date'2024-01-01', int(doc_id))"),
        }
    )
    sizes = [(doc_id, len((text or "").encode()) + 16) for doc_id, text in odd_rows]
    target_bytes = sum(size for _, size in sizes) // 3 + 1
    assigned_df = materialize(
        assign_shards(
            docs, ["lang", "quality", "day", "odd.name"], target_bytes=target_bytes
        )
    )
    actual = collect_rows(assigned_df.orderBy("shard", "slot"))
    assert sort_rows(row.pick("doc_id size") for row in actual) == sort_rows(sizes)

    write_shards(docs, assigned_df, str(tmp_path / "shards"))
    written = [
        pq.read_table(tmp_path / "shards" / f"shard={shard}").to_pylist()
        for shard in range(3)
    ]
    positions = [
        (shard, slot, row["doc_id"])
        for shard, rows in enumerate(written)
        for slot, row in enumerate(rows)
    ]
    assert positions == [row.pick("shard slot doc_id") for row in actual]
    assert Counter(
        (row["doc_id"], row["text"]) for rows in written for row in rows
    ) == Counter(odd_rows)


def test_manifest_validation_detects_missing_added_and_modified_rows(spark):
    docs = documents(
        spark, [(1, "one"), (2, "two"), (3, None), (None, "né"), (None, "né")], 1
    )
    shard_ids = F.explode(F.sequence(F.lit(0), F.lit(4)))
    manifest = materialize(
        shard_manifest(assign_shards(docs, n_shards=1).withColumn("shard", shard_ids))
    )
    assert collect_sorted_tuples(manifest.drop("checksum")) == [
        (shard, 5, 92, 16, 19) for shard in range(5)
    ]
    corrupted_df = (
        docs.withColumn("shard", shard_ids)
        .filter("shard <> 1 OR doc_id IS NOT NULL")
        .withColumn("text", F.expr("if(shard = 2, upper(text), text)"))
        .withColumn(
            "doc_id", F.expr("if(shard = 3 AND doc_id < 3, 3 - doc_id, doc_id)")
        )
        .withColumn("shard", F.expr("if(shard = 4, 5, shard)"))
    )
    expected_errors = ["changed", "changed", "changed", "missing", "unlisted"]
    assert collect_sorted_tuples(find_invalid_shards(corrupted_df, manifest)) == list(
        enumerate(expected_errors, 1)
    )
    assert find_invalid_shards(corrupted_df.limit(0), manifest.limit(0)).isEmpty()


def test_fewer_documents_than_shards(spark):
    actual = collect_rows(
        assign_shards(documents(spark, [(1, None), (2, ""), (3, "one")], 1), n_shards=4)
    )
    assert sorted(row.pick("doc_id slot") for row in actual) == [(1, 0), (2, 1), (3, 0)]


@pytest.mark.parametrize(
    "size",
    [{}, {"n_shards": 0}, {"target_bytes": 0}, {"n_shards": 2, "target_bytes": 9}],
)
def test_requires_exactly_one_positive_sizing_option(spark, size):
    with pytest.raises(ValueError):
        assign_shards(documents(spark, [(1, "text")], 1), **size)
