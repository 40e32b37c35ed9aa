"""Tests for the files and tables that jobs write. Files are read back with the standard library."""

import json
import re
from html import escape, unescape
from urllib.parse import unquote

import pytest

from classmill.jobs.activity import file_times_report
from classmill.jobs.enrollment import flashcard_deck
from classmill.jobs.listings import readme_digest
from classmill.jobs.notebooks import clear_notebook_outputs
from tests.brute_force.common import Row, parse_csv_rows, group_rows
from tests.brute_force.notebooks import PROMPT_KEY, TEMPLATE_KEY, parse_cell, slugify
from tests.support import (
    assert_same_rows,
    read_folder_bytes,
    collect_rows,
    save_files,
    read_versioned_table,
)


def read_folder_texts(folder):
    return {
        name: content.decode() for name, content in read_folder_bytes(folder).items()
    }


def read_folder_csvs(folder):
    return {
        name: parse_csv_rows(text) for name, text in read_folder_texts(folder).items()
    }


def sort_rows(rows, columns):
    return sorted(rows, key=lambda row: row.pick(columns))


def test_writes_file_time_sheets(awkward):
    expected = {}
    for (assignment_id,), rows in group_rows(
        awkward.expected("file_times_report"), "assignment_id"
    ).items():
        paths = [path for _, path in sorted(group_rows(rows, "column_no path"))]
        mod_times = {
            row.pick("repo path"): f"{row.mod_time:%Y-%m-%dT%H:%M:%SZ}" for row in rows
        }
        lines = [
            [login, *(mod_times.get((repo, path), "") for path in paths)]
            for login, repo in sorted(group_rows(rows, "login repo"))
        ]
        origin = awkward.brute_force.assignments[assignment_id].origin_repo.replace(
            "/", " "
        )
        expected[f"{assignment_id}/{origin} file times.csv"] = [
            ["student", *paths],
            *lines,
        ]
    assert read_folder_csvs(awkward.folder("file_times_report") / "sheets") == expected


def test_rerun_for_one_starter_repo_overwrites_only_its_sheet(spark, awkward, tmp_path):
    sheets = read_folder_bytes(awkward.folder("file_times_report") / "sheets")
    save_files(tmp_path / "sheets", dict.fromkeys(sheets, b"outdated"))
    file_times_report(spark, awkward.data_dir, tmp_path, origin_repo="v/hw")
    expected = {
        name: sheet if "v hw" in name else b"outdated" for name, sheet in sheets.items()
    }
    assert (
        read_folder_bytes(tmp_path / "sheets") == expected
        and len(set(expected.values())) == 2
    )


def test_writes_answer_count_sheets(awkward):
    expected = {}
    counts = sort_rows(awkward.expected("answer_counts"), "prompt_idx column_no")
    for (assignment_id, path), rows in group_rows(counts, TEMPLATE_KEY).items():
        total, *prompts = group_rows(rows, "prompt_idx").values()
        lines = [
            [cells[0].prompt_name, *(str(cell.n_answered) for cell in cells)]
            for cells in [*prompts, total]
        ]
        expected[f"{assignment_id}/{path[:-6]}_response_counts.csv"] = [
            ["", *(cell.student for cell in total)],
            *lines,
        ]
    assert read_folder_csvs(awkward.folder("answer_counts") / "sheets") == expected


@pytest.mark.parametrize("job_name", ["poll_results", "responses_notebook"])
def test_writes_poll_sheets(awkward, job_name):
    results = group_rows(
        sort_rows(awkward.expected("poll_results"), "student login"), PROMPT_KEY
    )
    expected = {}
    for poll in group_rows(awkward.expected("notebook_prompts"), "is_poll")[True,]:
        slug = slugify(poll.prompt_name).replace("/", "_")
        lines = [[row.student, row.response] for row in results[poll.pick(PROMPT_KEY)]]
        name = f"{poll.assignment_id}/{poll.path[:-6]}/{poll.prompt_idx + 1}_{slug}.csv"
        expected[name] = [["Student", "Response"], *lines]
    assert read_folder_csvs(awkward.folder(job_name) / "polls") == expected


def test_writes_gradebook_sheets(awkward):
    actual = {
        name: [line[:3] for line in lines[1:]]
        for name, lines in read_folder_csvs(
            awkward.folder("student_gradebook") / "sheets"
        ).items()
    }
    courses = group_rows(
        sort_rows(awkward.expected("student_gradebook"), "login"), "org"
    )
    assert actual == {
        f"{org}.csv": [[row.login, row.display_name, str(row.n_repos)] for row in rows]
        for (org,), rows in courses.items()
    }


def test_writes_readme_digests(awkward):
    sections = group_rows(
        sort_rows(awkward.expected("readme_digest"), "section_no"), "assignment_id"
    )
    expected = {
        f"{key}.md": "".join(f"{row.markdown}\n\n---\n\n" for row in rows)
        for (key,), rows in sections.items()
    }
    assert read_folder_texts(awkward.folder("readme_digest") / "digests") == expected


def test_readme_digest_filters_by_template(spark, awkward):
    expected = [
        row
        for row in awkward.expected("readme_digest")
        if row.origin_repo == "u/intro1"
    ]
    assert_same_rows(
        readme_digest(
            spark, awkward.data_dir, template="u/intro1", name_prefix="intro1-"
        ),
        expected,
    )


def test_writes_cleaned_notebooks_as_files(spark, awkward, tmp_path):
    clear_notebook_outputs(spark, awkward.data_dir, tmp_path, as_folders=True)
    written = {
        name: json.loads(content)
        for name, content in read_folder_bytes(tmp_path / "folders").items()
    }
    expected_rows = awkward.expected("clear_notebook_outputs")
    assert written == {
        f"{row.assignment_id}/{row.login}/{row.path}": row.cleaned
        for row in expected_rows
    }


def test_writes_late_work_reports(awkward):
    expected = {
        f"{row.assignment_id}.txt": "" for row in awkward.expected("late_work_report")
    }
    statuses = ["No commits", "Late", "Some late commits"]
    for row in sorted(
        awkward.expected("lateness_summary"), key=lambda row: statuses.index(row.status)
    ):
        expected[f"{row.assignment_id}.txt"] += f"{row.status}: {row.logins}\n"
    late_commits = sort_rows(
        awkward.expected("late_commit_times"), "login repo authored_at"
    )
    for (key, login, _), rows in group_rows(
        late_commits, "assignment_id login repo"
    ).items():
        expected[f"{key}.txt"] += f"  {login}:\n" + "".join(
            f"    {row.label}\n" for row in rows
        )
    assert read_folder_texts(awkward.folder("late_work_report") / "reports") == expected


def test_collated_copies_are_byte_identical(awkward):
    copies = [row for row in awkward.expected("collate_notebook_files") if row.dst]
    expected = {
        f"{row.assignment_id}/{row.dst}": awkward.brute_force.store[
            row.pick("assignment_id login path")
        ].content
        for row in copies
    }
    assert (
        read_folder_bytes(awkward.folder("collate_notebook_files") / "collated")
        == expected
    )


@pytest.mark.parametrize(
    "job_name, suffix",
    [
        ("responses_notebook", "_responses"),
        ("named_responses_notebook", "_responses_with_names"),
    ],
)
def test_combined_notebooks_round_trip(awkward, job_name, suffix):
    written = read_folder_bytes(awkward.folder(job_name) / "notebooks")
    rows = group_rows(awkward.expected(job_name), TEMPLATE_KEY)
    for template in group_rows(awkward.brute_force.readable, "login")["origin",]:
        notebook = json.loads(
            written.pop(f"{template.assignment_id}/{template.path[:-6]}{suffix}.ipynb")
        )
        cells = [
            parse_cell(*cell).pick("pos cell_type text")
            for cell in enumerate(notebook["cells"])
        ]
        assert cells == [
            row.pick("cell_no cell_type text")
            for row in rows[template.pick(TEMPLATE_KEY)]
        ]
        assert not any(
            cell.get("outputs") for cell in notebook["cells"] if isinstance(cell, dict)
        )
        assert notebook | {"cells": []} == template.json | {"cells": []}
    assert not written


def test_notebook_pages_include_every_cell_and_escape_student_html(awkward):
    rendered = collect_rows(awkward.rows("responses_html_export"))
    assert_same_rows(
        awkward.rows("responses_html_export").drop("html", "out_name"),
        awkward.expected("responses_notebook"),
    )
    pages = read_folder_texts(awkward.folder("responses_html_export") / "pages")
    for (assignment_id, name), cells in group_rows(
        sort_rows(rendered, "cell_no"), "assignment_id out_name"
    ).items():
        assert "".join(cell.html for cell in cells) in pages[f"{assignment_id}/{name}"]
    assert "&lt;script&gt;" in "".join(pages.values()) and "<script>" not in "".join(
        pages.values()
    )


def test_writes_review_reports(awkward):
    pages = read_folder_texts(awkward.folder("peer_survey_report") / "reports")
    for (survey_id,), entries in group_rows(
        awkward.expected("peer_survey_report"), "survey_id"
    ).items():
        header, *sections = pages.pop(f"{survey_id}/review {survey_id}.html").split(
            "<section>"
        )
        assert f"<title>{escape(entries[0].survey_name)}</title>" in header
        for section, rows in zip(
            sections,
            group_rows(
                sort_rows(entries, "section_no question_pos"), "section_no"
            ).values(),
            strict=True,
        ):
            rows_by_kind, expected = group_rows(rows, "kind"), [rows[0].person_name]
            expected += [
                text
                for row in rows_by_kind["overall",]
                for text in (row.question, row.own_answer)
            ]
            for question in rows_by_kind["self",]:
                peer_rows = sort_rows(
                    group_rows(rows_by_kind["peer",], "question_pos")[
                        question.question_pos,
                    ],
                    "teammate_name teammate",
                )
                expected += [question.question, "Rated by teammates", "Rated teammates"]
                expected += [
                    text or ""
                    for row in peer_rows
                    for text in (row.teammate_name, row.received, row.given)
                ]
                expected += [f"Self: {question.own_answer or ''}"]
            actual = [unescape(text) for text in re.split("<[^>]*>", section)]
            assert [text for text in actual if text.strip()] == [
                text for text in expected if text.strip()
            ]
            assert re.findall(r'<table class="(\w+)"', section) == [
                "integer" if row.is_integer else "text" for row in rows_by_kind["self",]
            ]
    assert not pages


def expected_deck_rows(awkward, extension):
    return {
        f"{page_id}/{name}.{extension}": [
            ["Text 2", "Picture 1", "Text 1"],
            *([card.text_2, card.picture_1 or "", ""] for card in cards),
        ]
        for (page_id, name), cards in group_rows(
            awkward.expected("flashcard_deck"), "page_id deck_name"
        ).items()
    }


def test_writes_flashcard_decks_and_photos(spark, awkward):
    folder = awkward.folder("flashcard_deck")
    cards = awkward.expected("flashcard_deck")
    written = read_folder_bytes(folder / "decks")
    expected_sheets = expected_deck_rows(awkward, "csv")
    assert {
        name: parse_csv_rows(written.pop(name).decode()) for name in expected_sheets
    } == expected_sheets
    photos = awkward.brute_force.photos
    assert written == {
        f"{card.page_id}/{card.deck_name}/{card.picture_1}": photos[
            card.page_id, card.picture_1
        ]
        for card in cards
        if card.has_photo
    }
    assert_same_rows(
        read_versioned_table(spark, folder / "without_photo"),
        [card for card in cards if not card.has_photo],
    )


@pytest.mark.parametrize("deck_format", ["pdf", "xlsx"])
def test_unknown_deck_format_raises(spark, awkward, deck_format):
    with pytest.raises(ValueError, match="Unknown deck format"):
        flashcard_deck(spark, awkward.data_dir, deck_format=deck_format)


def test_contact_sheets_link_to_their_photos(awkward):
    for (page_id, name), figures in group_rows(
        awkward.expected("contact_sheet"), "page_id deck_name"
    ).items():
        folder = awkward.folder("contact_sheet") / "decks" / str(page_id)
        page = (folder / f"{name}.html").read_text(encoding="utf-8")
        assert f"<h1>{escape(figures[0].title)}</h1>" in page
        assert re.findall("<figcaption>(.*?)</figcaption>", page) == [
            escape(figure.caption) for figure in figures
        ]
        assert re.findall('<img src="(.*?)"', page) == [
            figure.img_src for figure in figures if figure.img_src
        ]
        assert all(
            (folder / unquote(figure.img_src)).is_file()
            for figure in figures
            if figure.has_photo
        )


@pytest.mark.parametrize(
    "job_name, source",
    [
        *(
            (name, "listing")
            for name in (
                "repo_catalog",
                "readme_digest",
                "late_work_report",
                "stream_repo_catalog",
            )
        ),
        *(
            (name, "notebook")
            for name in (
                "notebook_cells",
                "clear_notebook_outputs",
                "responses_notebook",
            )
        ),
        *(
            (name, "notebook")
            for name in ("named_responses_notebook", "responses_html_export")
        ),
        *(
            (name, "survey")
            for name in ("survey_answers", "peer_survey_report", "stream_survey_intake")
        ),
        *(
            (name, "enrollment")
            for name in ("enrollment_records", "flashcard_deck", "contact_sheet")
        ),
        ("roster_names", "roster"),
        ("site_capture_worklist", "sites"),
    ],
)
def test_invalid_inputs_are_quarantined(spark, awkward, job_name, source):
    quarantine_df = read_versioned_table(
        spark, awkward.folder(job_name) / "quarantine"
    ).drop("detail", "part", "raw")
    is_record_error = quarantine_df.reason.isin("field_count", "no_rater", "name")
    assert_same_rows(
        quarantine_df.filter(~is_record_error),
        [row for row in awkward.expected("rejected_inputs") if row["source"] == source],
    )
    assert quarantine_df.filter(is_record_error).isEmpty() == (
        source not in ("survey", "enrollment")
    )


def test_jobs_quarantine_only_the_input_subset_they_read(spark, awkward):
    rejected = group_rows(map(Row, awkward.expected("rejected_inputs")), "source")
    expected = {
        "stream_prompt_completion": [
            row
            for row in rejected["notebook",]
            if not row["item"].startswith("origin/")
        ],
        "class_list_cells": [
            row for row in rejected["enrollment",] if row.reason == "table"
        ],
    }
    for job_name, rows in expected.items():
        assert rows
        quarantine_df = read_versioned_table(
            spark, awkward.folder(job_name) / "quarantine"
        )
        assert_same_rows(quarantine_df.drop("detail", "part", "raw"), rows)


def test_quarantine_preserves_raw_inputs_and_error_messages(spark, awkward):
    rows = group_rows(
        collect_rows(
            read_versioned_table(
                spark, awkward.folder("rejected_inputs") / "quarantine"
            )
        ),
        "source",
    )
    assert "slow down" in {row.detail for row in rows["listing",]}
    assert all(
        row.raw
        == awkward.brute_force.store[row.input_id, *row["item"].split("/", 1)].content
        for row in rows["notebook",]
    )


def test_skipped_assignments_and_notebooks_are_reported(spark, awkward):
    def read_distinct_values(job_name, table, column):
        return {
            row[column]
            for row in collect_rows(
                read_versioned_table(spark, awkward.folder(job_name) / table)
            )
        }

    assert read_distinct_values(
        "download_changed_files", "unknown_origins", "origin_repo"
    ) == {"u/gone"}
    assert read_distinct_values(
        "readme_digest", "unlisted_templates", "origin_repo"
    ) == {"u/intro6"}
    assert "mine.ipynb" in read_distinct_values(
        "responses_notebook", "without_template", "path"
    )
