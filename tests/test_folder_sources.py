"""Test that jobs return the same rows from raw file folders as from input tables."""

from classmill.jobs.courses import roster_names, site_capture_worklist
from classmill.jobs.enrollment import flashcard_deck
from classmill.jobs.responses import responses_notebook
from classmill.jobs.reviews import survey_answers
from classmill.jobs.store import download_tree_import
from classmill.operators.downloads import STORE_KEY
from classmill.sinks.tables import VersionedTable
from tests.samples.documents import (
    FIXED_COLUMNS,
    HEADINGS,
    render_class_list,
    to_csv_text,
)
from tests.samples.repos import git_hash
from tests.support import (
    assert_same_rows,
    read_folder_bytes,
    collect_rows,
    save_files,
    write_tables,
    read_versioned_table,
)


def test_builds_responses_notebook_from_download_folders(spark, awkward):
    download_dir = str(awkward.folder("scan_download_folders") / "folders")
    result_df = responses_notebook(
        spark,
        awkward.data_dir,
        assignment_id=1,
        notebook="sub/é.ipynb.ipynb",
        folders=download_dir,
    )
    expected = [
        row
        for row in awkward.expected("responses_notebook")
        if row.pick("assignment_id path") == (1, "sub/é.ipynb.ipynb")
    ]
    assert expected
    assert_same_rows(result_df, expected)


def test_reads_review_exports_from_csv_with_custom_encoding(spark, tmp_path):
    # The names and the comment are synthetic test data.
    export = to_csv_text(
        [
            [*FIXED_COLUMNS, "Comment"],
            ["Final", "bo", "", "Zoë", "Li", "zoe", "1", "très bien ☺"],
        ]
    )
    csv_dir = save_files(
        tmp_path,
        {
            "course/_final.CSV": export.encode(),
            "notes.txt": export.encode(),
            "latin.csv": b"caf\xe9",
        },
    )
    answers = collect_rows(
        survey_answers(spark, "no tables needed", csv_dir=csv_dir, encoding="UTF-8")
    )
    assert [row.pick("first_name section answer") for row in answers] == [
        ("Zoë", "peer", "très bien ☺")
    ]


def test_reads_rosters_and_site_lists_from_csv(spark, tmp_path):
    # The student record is synthetic test data.
    csv_dir = save_files(
        tmp_path,
        {
            "course/list.csv": b"First,Last,GitHub Login,Heroku URL\nAda,King,ada,https://a.example/\n"
        },
    )
    names = collect_rows(roster_names(spark, "no tables needed", csv_dir=csv_dir))
    assert [row.pick("org login display_name") for row in names] == [
        ("course", "ada", "Ada King")
    ]
    screenshots = collect_rows(
        site_capture_worklist(spark, "no tables needed", csv_dir=csv_dir)
    )
    assert sorted(row.image_file for row in screenshots) == [
        "Ada-iphone-8.png",
        "Ada.png",
    ]


def test_builds_flashcard_deck_from_saved_html_page(spark, tmp_path):
    # The student records are synthetic test data.
    rows = [
        [f'<img src="./list_files/{photo}">{name}', "FF", "Registered"]
        for photo, name in [("1.jpg", "King, Ada"), ("2.jpg", "Li, Bo")]
    ]
    page = render_class_list(HEADINGS[0], ["Student", "Class", "Status"], rows).encode()
    html_dir = save_files(
        tmp_path / "in",
        {
            "course/list.html": page,
            "course/list_files/1.jpg": b"photo",
            "course/list_files/frame.html": page,
        },
    )
    cards = collect_rows(
        flashcard_deck(spark, "no tables needed", tmp_path / "out", html_dir=html_dir)
    )
    assert sorted(card.pick("card_no text_2 has_photo") for card in cards) == [
        (1, "Ada King", True),
        (2, "Bo Li", False),
    ]
    assert (
        read_folder_bytes(tmp_path / "out" / "decks")[
            f"{cards[0].page_id}/CMPX1200 §1 Fa24/Ada King.jpg"
        ]
        == b"photo"
    )


def test_download_tree_import_is_idempotent_and_reports_skipped_files(spark, tmp_path):
    cases = {
        "u-hw-1/master/a.py": (b"start", 1, "origin", "starter"),
        "u-hw-1/ada/a.py": (b"start", 1, "ada", "unchanged"),
        "u-hw-1/bo/a.py": (b"", 1, "bo", "changed"),
        "u-hw-1/bo/sub/.a.py": (b"start", 1, "bo", "new"),
        "u-hw-1/origin/a.py": (b"start", 1, None, "reserved"),
        "U-hw-1/master/a.py": (b"start", None, None, "unknown_folder"),
    }
    files = {name: content for name, (content, *_) in cases.items()} | {
        "notes": b"",
        "u-hw-1/list.csv": b"",
    }
    assignments = [
        dict(assignment_id=2, origin_repo="u-hw/1"),
        dict(assignment_id=1, origin_repo="u/hw-1"),
    ]
    data_dir = write_tables(tmp_path / "in", assignments=assignments)
    root = save_files(tmp_path / "tree", files)
    for _ in range(2):
        rows = collect_rows(
            download_tree_import(
                spark, data_dir, tmp_path, root=root, baseline="master"
            )
        )
        actual = {
            f"{row.folder}/{row.subfolder}/{row.path}": row.pick(
                "sha assignment_id login status"
            )
            for row in rows
        }
        assert actual == {
            name: (git_hash(content), *rest) for name, (content, *rest) in cases.items()
        }
    store = VersionedTable(spark, tmp_path / "store", STORE_KEY)
    expected_files = {
        "origin/a.py": b"start",
        "ada/a.py": b"start",
        "bo/a.py": b"",
        "bo/sub/.a.py": b"start",
    }
    assert {
        row.dst: row.content for row in collect_rows(store.read())
    } == expected_files and store.written_since(1).isEmpty()
    reasons = sorted(
        row.reason
        for row in collect_rows(read_versioned_table(spark, tmp_path / "not_stored"))
    )
    assert reasons == ["outside", "outside", "reserved", "unknown_folder"]
