"""Tests that reads and writes of many small files are batched by folder."""

import os
from unittest.mock import patch

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import functions as F

from classmill.sinks import files
from classmill.sources import folders
from classmill.sources.folders import read_files
from tests.brute_force.common import group_rows
from tests.support import read_folder_bytes, create_df, collect_rows, save_files


def test_small_folder_is_read_by_one_task_and_large_folder_by_all_tasks(
    spark, tmp_path
):
    names = [f"1/s{student}/{i}" for student in range(10) for i in range(5)]
    tree = {
        name: name.encode() for name in [*names, *(f"1/busy/{i}" for i in range(1500))]
    }
    files_df = read_files(spark, save_files(tmp_path, tree))
    rows = collect_rows(
        files_df.withColumns(
            {"task": F.spark_partition_id(), "login": F.split("name", "/")[1]}
        )
    )
    assert sorted(row.pick("name content") for row in rows) == sorted(tree.items())
    n_tasks = {
        login: len({row.task for row in group})
        for (login,), group in group_rows(rows, "login").items()
    }
    assert n_tasks.pop("busy") == spark.sparkContext.defaultParallelism and set(
        n_tasks.values()
    ) == {1}


def test_new_folder_is_committed_with_single_rename(spark, tmp_path, monkeypatch):
    save_files(tmp_path, {"old/kept": b"kept", "old/replaced": b"before"})
    tree = {f"new/s{i % 7}/{i}": b"x" * i for i in range(50)} | {
        "old/replaced": b"after"
    }
    targets, original_replace = [], os.replace

    def spy_replace(source, target):
        targets.append(os.path.relpath(target, tmp_path))
        original_replace(source, target)

    monkeypatch.setattr(os, "rename", spy_replace)
    monkeypatch.setattr(os, "replace", spy_replace)
    with files._staged_destination(spark, str(tmp_path)) as destination:
        writer = files._TaskWriter(destination)
        for name, content in tree.items():
            writer.put(pa.py_buffer(content), name)
        assert (
            not (tmp_path / "new").exists()
            and (tmp_path / "old/replaced").read_bytes() == b"before"
        )
        writer.flush()
    assert sorted(targets) == ["new", "old/replaced"] and read_folder_bytes(
        tmp_path
    ) == tree | {"old/kept": b"kept"}


def test_concurrent_writes_to_same_folders_lose_no_files(spark, tmp_path):
    tree = {f"{i % 40}/s{i % 3}/_{i}": b"%d" % i for i in range(1000)}
    files_df = create_df(
        spark, ({"file": name, "content": content} for name, content in tree.items())
    )
    files.write_files(files_df.repartition(8), str(tmp_path))
    assert read_folder_bytes(tmp_path) == tree and len(list(tmp_path.iterdir())) == 40


def test_writer_opens_each_file_once_without_stat_calls(spark, tmp_path):
    tree = {f"s{i % 7}/src/{i}": b"x" * i for i in range(50)}
    with files._staged_destination(spark, str(tmp_path)) as destination:
        writer = files._TaskWriter(destination)
        with patch("os.open", wraps=os.open) as mock_open, patch(
            "os.stat", wraps=os.stat
        ) as mock_stat:
            for name, content in tree.items():
                writer.put(pa.py_buffer(content), name)
        writer.flush()
    assert (mock_open.call_count, mock_stat.call_count) == (
        len(tree),
        0,
    ) and read_folder_bytes(tmp_path) == tree


def test_reader_prefetches_files_before_first_read(tmp_path):
    tree = {f"s/{i}": b"x" * 1000 * i for i in range(folders.READ_AHEAD_FILES + 20)}
    contents = folders._read(
        fs.LocalFileSystem(),
        save_files(tmp_path, tree),
        pa.record_batch({"name": [*tree]}),
        None,
    )
    with patch("os.posix_fadvise", create=True) as mock_fadvise, patch(
        "os.POSIX_FADV_WILLNEED", create=True
    ):
        first = next(contents)
        assert mock_fadvise.call_count == folders.READ_AHEAD_FILES
    assert [first, *contents] == list(tree.values())
