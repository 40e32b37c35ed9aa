"""Tests for streaming jobs with incremental input, compaction between runs and mid-batch failures."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from classmill.cli import get_coursework_jobs
from classmill.functions.hashes import git_blob_hash
from classmill.operators.downloads import STORE_KEY
from classmill.operators.trees import FILE_KEY
from classmill.sinks.tables import VersionedTable
from classmill.streaming.intake import stream_repo_catalog
from tests.brute_force.common import Row
from tests.samples import repos
from tests.support import (
    assert_same_rows,
    compacting_afterwards,
    stopping_before,
    write_part,
    write_tables,
    read_versioned_table,
)

# Job name -> (source tables, sink whose write is forced to fail). Other writes in that batch may have succeeded.
STREAMS = {
    "stream_file_times": (["repo_commits"], "file_times"),
    "stream_lateness": (["repo_commits"], "lateness"),
    "stream_commit_activity": (["repo_commits"], "hourly_activity"),
    "stream_work_sessions": (["repo_commits"], "sessions"),
    "stream_prompt_completion": (["stored_files"], "quarantine"),
    "stream_repo_catalog": (["listing_pages"], "quarantine"),
    "stream_survey_intake": (["survey_exports"], "ratings"),
    "stream_file_download": (["tree_entries", "git_blobs"], "store"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_restart_causes_no_data_loss_or_duplicates(
    spark, awkward, awkward_rows, tmp_path, name
):
    (source_tables, failing_table), job = STREAMS[name], get_coursework_jobs()[name]
    splits = {table: ([], []) for table in source_tables}
    for table, (initial_rows, new_rows) in splits.items():
        for index, row in enumerate(awkward_rows[table]):
            is_starter = row.get("login") == "origin" or row.get("repo") in (
                "u/hw",
                "u/lab",
                "u/lab-2",
                "v/hw",
            )
            (initial_rows if is_starter or index % 2 else new_rows).append(row)
    initial_tables = awkward_rows | {
        table: initial_rows for table, (initial_rows, _) in splits.items()
    }
    data_dir = write_tables(tmp_path / "in", **initial_tables)
    out_dir = tmp_path / "out"

    with compacting_afterwards():
        job(spark, data_dir, out_dir)
    for table, (_, new_rows) in splits.items():
        write_part(data_dir, table, new_rows)
    with stopping_before(failing_table):
        job(spark, data_dir, out_dir)
    assert_same_rows(
        job(spark, data_dir, out_dir, files_per_batch=1), awkward.expected(name)
    )

    if name == "stream_survey_intake":
        assert_same_rows(
            read_versioned_table(spark, out_dir / "answers"),
            awkward.expected("survey_answers"),
        )
    if name == "stream_file_download":
        stored_df = read_versioned_table(spark, out_dir / "store", STORE_KEY).select(
            *FILE_KEY, git_blob_hash("content").alias("sha")
        )
        existing = {
            key: Row(file, sha=repos.git_hash(file.content))
            for key, file in awkward.brute_force.store.items()
        }
        fetched = [row for row in awkward.expected(name) if row.status == "fetched"]
        assert_same_rows(
            stored_df,
            (
                existing
                | {row.pick("assignment_id login path"): row for row in fetched}
            ).values(),
        )


def test_running_stream_ingests_new_file(spark, awkward, awkward_rows, tmp_path):
    pages = awkward_rows["listing_pages"]
    catalog = VersionedTable(spark, tmp_path / "out" / "catalog")
    data_dir = write_tables(tmp_path / "in", listing_pages=pages[::2])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_repo_catalog, spark, data_dir, tmp_path / "out", every_seconds=1
        )

        def wait_for_version(version):
            deadline = time.monotonic() + 120
            while (
                catalog.version != version
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)

        wait_for_version(1)
        write_part(data_dir, "listing_pages", pages[1::2])
        wait_for_version(2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert_same_rows(future.result(), awkward.expected("stream_repo_catalog"))
