from random import Random

import pytest
from pyspark.sql import functions as F

from classmill import storage
from classmill.plans import buckets
from classmill.reports import sheets
from classmill.sinks import tables
from classmill.sinks.files import contained_path, write_documents, write_files
from classmill.sinks.output import Output
from classmill.sinks.tables import VersionedTable
from tests.support import (
    read_folder_bytes,
    create_df,
    collect_rows,
    read_versioned_table,
)


def make_key_value_df(spark, **values):
    return create_df(
        spark, ({"key": key, "value": value} for key, value in values.items())
    )


def as_dict(df):
    rows = collect_rows(df)
    assert len({row.key for row in rows}) == len(rows)
    return {row.key: row.value for row in rows}


def get_scanned_buckets(df):
    return {file.split("/")[-2] for file in df.inputFiles()}


def test_upserts_overlay_the_base_and_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_EVERY", 2)
    table = VersionedTable(
        spark, tmp_path, ["key"], base=make_key_value_df(spark, a=1, b=1, c=1)
    )
    table.upsert(
        make_key_value_df(spark, a=2, d=2), deleted=make_key_value_df(spark, b=0)
    )
    table.upsert(make_key_value_df(spark, b=3), deleted=make_key_value_df(spark, d=0))
    assert as_dict(table.read()) == {"a": 2, "b": 3, "c": 1}
    assert as_dict(table.written_since(1)) == {"b": 3}
    table.upsert(make_key_value_df(spark, e=4))
    table.upsert(make_key_value_df(spark, e=5), deleted=make_key_value_df(spark, c=0))
    assert as_dict(table.read()) == {"a": 2, "b": 3, "e": 5}
    assert all("-last4-" in file for file in table.read().inputFiles())
    assert as_dict(table.read(before=2)) == {"a": 2, "c": 1, "d": 2}
    assert as_dict(table.written_since(2)) == {"e": 5}
    table.replace(table.read())
    assert as_dict(
        VersionedTable(
            spark, tmp_path, ["key"], base=make_key_value_df(spark, z=0)
        ).read()
    ) == {"a": 2, "b": 3, "e": 5}


def test_versioned_writes_are_idempotent_and_uncommitted_versions_are_ignored(
    spark, tmp_path
):
    table = VersionedTable(spark, tmp_path)
    table.upsert(make_key_value_df(spark, a=1), version=1)
    table.upsert(make_key_value_df(spark, a=1), version=1)
    writer = make_key_value_df(spark, lost=0).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(str(tmp_path / "0000000002-last1-unfinished"))
    assert table.version == 1
    table.upsert(make_key_value_df(spark, b=2), version=2)
    assert as_dict(table.read()) == {"a": 1, "b": 2}


def test_compaction_preserves_writer_version_and_unversioned_replace_fails(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_EVERY", 3)
    table = VersionedTable(spark, tmp_path, ["key"])
    table.upsert(make_key_value_df(spark, a=1, b=1), version=1)
    table.upsert(make_key_value_df(spark, b=2), version=2)
    table.compact()
    table.upsert(make_key_value_df(spark, b=0), version=2)
    table.upsert(make_key_value_df(spark, c=3), version=3)
    assert as_dict(table.read()) == {"a": 1, "b": 2, "c": 3} and as_dict(
        table.written_since(2)
    ) == {"c": 3}
    assert all(
        "2-full-" in file or "3-last1-" in file for file in table.read().inputFiles()
    )
    with pytest.raises(ValueError, match="compact"):
        table.replace(table.read())


def test_small_lookup_prunes_buckets(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, ["key"], bucket_by=["key"])
    for value, n_rows in ((1, 400_000), (2, 1000)):
        table.upsert(
            spark.range(n_rows).select(
                F.col("id").alias("key"), F.lit(value).alias("value")
            )
        )
    assert len(get_scanned_buckets(table.read())) == buckets.N_BUCKETS
    for keys in ([5], [999, 1000, 399_999]):
        matched_df = table.read(
            matching=create_df(spark, ({"key": key} for key in keys))
        )
        assert as_dict(matched_df) == {key: 2 if key < 1000 else 1 for key in keys}
        assert 1 <= len(get_scanned_buckets(matched_df)) <= len(keys)


def test_bucketed_write_accepts_empty_dataframe(spark, tmp_path):
    VersionedTable(spark, tmp_path, ["key"], bucket_by=["key"]).upsert(
        make_key_value_df(spark, a=1).filter("value > 1")
    )
    table = VersionedTable(spark, tmp_path, ["key"], bucket_by=["key"])
    assert (
        table.read().columns == ["key", "value"]
        and as_dict(table.read(matching=make_key_value_df(spark, a=1))) == {}
    )


def test_lookup_applies_changes_across_bucketed_and_unbucketed_versions(
    spark, tmp_path
):
    table = VersionedTable(spark, tmp_path, ["key"], bucket_by=["key"])
    table.upsert(make_key_value_df(spark, a=1, b=1, c=1, d=1))
    VersionedTable(spark, tmp_path, ["key"]).compact()
    table.upsert(
        make_key_value_df(spark, b=2, e=2, f=2), deleted=make_key_value_df(spark, c=0)
    )
    table.upsert(make_key_value_df(spark, e=3))
    keys_df = make_key_value_df(spark, a=0, b=0, c=0, e=0).select("key")
    assert as_dict(table.read(matching=keys_df)) == {"a": 1, "b": 2, "e": 3}
    assert as_dict(table.read(matching=keys_df.limit(0))) == {}
    assert read_versioned_table(spark, tmp_path, ["key"]).columns == ["key", "value"]


def test_renamed_files_are_reported(spark, tmp_path):
    files_df = create_df(
        spark,
        [{"file": "plain", "content": b"1"}, {"file": "é" * 200, "content": b"2"}],
    )
    Output(spark, tmp_path).write(files={"copies": files_df})
    (report,) = collect_rows(read_versioned_table(spark, tmp_path / "renamed_copies"))
    assert report.file == "é" * 200 and read_folder_bytes(tmp_path / "copies") == {
        "plain": b"1",
        report.written_as: b"2",
    }


def test_reading_missing_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, tmp_path / "absent").read()


def test_rerun_overwrites_matching_files_and_preserves_others(spark, tmp_path):
    root = tmp_path / "100% [out]"
    write_files(
        create_df(
            spark,
            [{"file": "a/x.gz", "content": b"old"}, {"file": "b", "content": b""}],
        ),
        str(root),
    )
    write_files(
        create_df(
            spark,
            [
                {"file": "a/x.gz", "content": b"new"},
                {"file": "../up", "content": b"in"},
            ],
        ),
        str(root),
    )
    assert read_folder_bytes(root) == {"a/x.gz": b"new", "b": b"", "%2E%2E/up": b"in"}


def test_long_file_names_are_truncated_without_collisions():
    first, second = (
        contained_path(f"/x/{'é' * 200}{digit}{'é' * 200}.csv") for digit in "12"
    )
    assert (
        first != second
        and first.startswith("x/")
        and first.endswith(".csv")
        and len(first.encode()) < 255
    )


@pytest.fixture(params=["kernel", "file system", "stream"])
def joined_by(request, spark, monkeypatch, tmp_path):
    """Force one strategy for concatenating document parts. Hadoop's raw local file system simulates HDFS."""

    def raise_unavailable(*args):
        raise OSError("not available in this test")

    if request.param != "kernel":
        monkeypatch.setattr("classmill.sinks.files._splice", raise_unavailable)
    if request.param != "stream":
        monkeypatch.setattr("classmill.sinks.files.COPY_BUFFER_BYTES", 0)
    if request.param == "file system":
        locate = storage._locate
        raw_fs = locate(spark, "file:/")[0].getRawFileSystem()
        test_dir = str(tmp_path)
        monkeypatch.setattr(
            storage,
            "_locate",
            lambda *args: (
                (raw_fs, locate(*args)[1])
                if test_dir in str(args[1])
                else locate(*args)
            ),
        )


def test_all_renamed_documents_are_reported(spark, tmp_path):
    names = ["a", "b" * 300, "c", "d" * 300]
    fragments_df = create_df(
        spark, ({"file": name, "position": 0, "text": name[0]} for name in names)
    )
    renamed = {
        row.file: row.written_as
        for row in collect_rows(write_documents(fragments_df, str(tmp_path)))
    }
    assert len(renamed) == 2 and read_folder_bytes(tmp_path) == {
        renamed.get(name, name): name[0].encode() for name in names
    }


def test_document_can_span_all_partitions(scattered, tmp_path, joined_by):
    line_counts = {
        f"{index:02}.txt": 2000 if index == 10 else index + 1 for index in range(30)
    }
    fragments = [
        {"file": name, "position": line, "text": f"{line} é\n"}
        for name, n_lines in line_counts.items()
        for line in range(n_lines)
    ]
    write_documents(
        create_df(scattered, Random(0).sample(fragments, len(fragments))), str(tmp_path)
    )
    assert read_folder_bytes(tmp_path) == {
        name: "".join(f"{line} é\n" for line in range(n_lines)).encode()
        for name, n_lines in line_counts.items()
    }


def test_sparse_sheet_preserves_empty_cells_across_blocks(scattered, tmp_path):
    width = 3 * sheets.BLOCK_COLUMNS + 5
    columns = range(1, width + 1)
    columns_by_row = [
        columns,
        [1],
        [width],
        [sheets.BLOCK_COLUMNS - 1, sheets.BLOCK_COLUMNS, width - 2],
        columns[700::9],
    ]
    cells = (
        {
            "file": "s.csv",
            "row": row,
            "row_label": f"r{row}",
            "column_no": n,
            "column_label": f"c{n}",
            "value": f"v{n}",
        }
        for row, populated in enumerate(columns_by_row)
        for n in populated
    )
    write_documents(
        sheets.render_matrix_sheet(create_df(scattered, cells), "who", has_gaps=True),
        str(tmp_path),
    )
    lines = [["who", *(f"c{n}" for n in columns)]]
    lines += [
        [f"r{row}", *(f"v{n}" * (n in populated) for n in columns)]
        for row, populated in enumerate(columns_by_row)
    ]
    assert (tmp_path / "s.csv").read_text() == "".join(
        ",".join(line) + "\n" for line in lines
    )
