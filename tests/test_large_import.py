"""Tests that the download tree import reads files in sorted order and writes their contents without a shuffle."""

from random import Random

from pyspark.sql import functions as F

from classmill.jobs.store import download_tree_import
from classmill.operators.downloads import STORE_KEY
from classmill.sinks.tables import VersionedTable
from classmill.sources.folders import read_files
from tests.brute_force.common import group_rows
from tests.support import collect_rows, save_files, traffic, write_tables


def test_import_avoids_shuffling_contents_and_rerun_writes_only_changes(
    spark, tmp_path
):
    # The contents are synthetic random bytes, too large in total to broadcast.
    rng, session = Random(0), spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    files = {f"u-hw/s{i}/a.bin": rng.randbytes(5000) for i in range(1000)}
    data_dir = write_tables(
        tmp_path / "in", assignments=[dict(assignment_id=1, origin_repo="u/hw")]
    )
    root = save_files(tmp_path / "tree", files)
    with traffic(session) as metrics:
        assert download_tree_import(
            session, data_dir, tmp_path, root=root
        ).count() == len(files)
    assert metrics["moved"] < 2.5 * sum(map(len, files.values()))
    changes = {"u-hw/s1/a.bin": b"changed", "u-hw/s1/b.bin": b"new"}
    download_tree_import(
        session, data_dir, tmp_path, root=save_files(tmp_path / "tree", changes)
    )
    store = VersionedTable(session, tmp_path / "store", STORE_KEY)
    assert {
        f"u-hw/{row.dst}": row.content for row in collect_rows(store.written_since(1))
    } == changes
    assert {
        f"u-hw/{row.dst}": row.content for row in collect_rows(store.read())
    } == files | changes


def test_each_task_reads_its_files_once_in_sorted_order(spark, tmp_path):
    names = [f"u-hw{i}/s{student}/a.py" for i in range(12) for student in range(20)]
    files_df = read_files(spark, save_files(tmp_path, dict.fromkeys(names, b"")))
    rows_by_task = group_rows(
        collect_rows(files_df.withColumn("task", F.spark_partition_id())), "task"
    )
    paths_per_task = [
        [row.name for row in task_rows] for task_rows in rows_by_task.values()
    ]
    assert sorted(sum(paths_per_task, [])) == sorted(names) and all(
        paths == sorted(paths) for paths in paths_per_task
    )
