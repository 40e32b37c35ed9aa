"""Tests for chunked parsing of review exports. All data is synthetic, and the malformed quoting is intentional."""

from random import Random

import pytest
from pyspark.sql import functions as F

from classmill.functions import csv_text
from classmill.jobs.reviews import survey_answers
from classmill.operators import surveys
from classmill.operators.quarantine import filter_accepted, build_quarantine
from classmill.plans.csv_chunks import align_to_records
from classmill.plans.lineage import materialize
from classmill.plans.pieces import split_into_pieces
from classmill.sources.folders import scan_survey_exports
from classmill.sources.tables import Tables
from tests.brute_force.common import group_rows
from tests.samples.documents import FIXED_COLUMNS
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    save_files,
    read_versioned_table,
)


def force_file_splitting(monkeypatch, piece_bytes):
    monkeypatch.setattr(surveys, "SPLIT_BYTES", 0)
    monkeypatch.setattr(surveys, "PIECE_BYTES", piece_bytes)


def reassemble_quarantined_inputs(quarantine_df):
    parts = group_rows(
        sorted(collect_rows(quarantine_df), key=lambda row: row.part),
        "input_id item reason",
    )
    return {key: b"".join(row.raw for row in rows) for key, rows in parts.items()}


@pytest.mark.parametrize("piece_bytes", [1, 7])
def test_chunked_records_match_whole_file_regardless_of_quoting(spark, piece_bytes):
    rng = Random(piece_bytes)
    texts = [
        "".join(rng.choices(['"', '""', ",", "\n", "\r\n", "a", "é"], k=n % 60 + 1))
        for n in range(400)
    ]
    files_df = create_df(
        spark, ({"file": i, "content": text.encode()} for i, text in enumerate(texts))
    )
    records_col = csv_text.records(F.col("content").cast("string")).alias("records")
    chunks_df = align_to_records(
        split_into_pieces(files_df, "content", piece_bytes), "file"
    ).select("*", records_col)
    chunks_by_file = group_rows(
        sorted(collect_rows(chunks_df), key=lambda row: row.chunk_no), "file"
    )
    assert sum(map(len, chunks_by_file.values())) > 3 * len(texts)
    for whole_file in collect_rows(files_df.select("*", records_col)):
        file_chunks = chunks_by_file[whole_file.file,]
        assert [chunk.chunk_no for chunk in file_chunks] == list(
            range(len(file_chunks))
        )
        assert b"".join(chunk.content for chunk in file_chunks) == whole_file.content
        assert [
            record for chunk in file_chunks for record in chunk.records
        ] == whole_file.records


def test_splitting_exports_preserves_answers_and_rejections(
    spark, awkward, monkeypatch, tmp_path
):
    rejected = reassemble_quarantined_inputs(
        read_versioned_table(spark, awkward.folder("survey_answers") / "quarantine")
    )
    force_file_splitting(monkeypatch, piece_bytes=61)
    assert_same_rows(
        survey_answers(spark, awkward.data_dir, tmp_path),
        awkward.expected("survey_answers"),
    )
    quarantine_df = read_versioned_table(spark, tmp_path / "quarantine")
    assert (
        reassemble_quarantined_inputs(quarantine_df) == rejected
        and not quarantine_df.filter("part > 0").isEmpty()
    )
    invalid_df = build_quarantine(
        surveys.validate_exports(Tables(spark, awkward.data_dir)["survey_exports"])
    )
    assert reassemble_quarantined_inputs(invalid_df) == {
        key: raw for key, raw in rejected.items() if key[2] == "columns"
    }


def test_folder_scan_reads_large_file_in_pieces(spark, tmp_path):
    header = ",".join(['\ufeff"two\nlines"', *FIXED_COLUMNS, "Comment"])
    malformed = ["too short"] * 9
    records = [
        f',Títle {n},bo,,Zoë,🐢,rater{n % 40},1,"\ufeffsays ""{n}""\r\nand, more"'
        for n in range(50)
    ]
    files = {
        "u/large.csv": "\r\n".join([header, *malformed, *records]).encode(),
        "u/small.csv": header.encode(),
    }
    root = save_files(tmp_path, files)
    unsplit_df, pieces_df = scan_survey_exports(
        spark, root, split_bytes=500, piece_bytes=33
    )
    assert [row.file_name for row in collect_rows(unsplit_df)] == ["small.csv"]
    assert {len(row.piece) for row in collect_rows(pieces_df)} == {
        33,
        len(files["u/large.csv"]) % 33,
    }
    parsed_df = materialize(surveys.parse_split_exports(unsplit_df, pieces_df, "UTF-8"))
    valid_df = (
        filter_accepted(parsed_df)
        .filter(F.isnotnull("rater"))
        .select("survey_name", "rater", "last_name", "answers")
    )
    expected = [
        ("Títle 0", f"rater{n % 40}", "🐢", [f'\ufeffsays "{n}"\r\nand, more'])
        for n in range(10, 50)
    ]
    assert sorted(map(tuple, valid_df.collect())) == sorted(expected)
    assert sorted(row["item"] for row in collect_rows(build_quarantine(parsed_df))) == [
        f"record {n}" for n in range(1, 10)
    ]


def test_only_ascii_compatible_encodings_are_split():
    assert (
        surveys.get_split_threshold("UTF-8")
        == surveys.get_split_threshold("ISO-8859-1")
        < surveys.get_split_threshold("UTF-16")
    )
