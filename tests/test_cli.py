import pytest

from classmill import cli
from tests.support import collect_rows, write_tables, read_versioned_table


def test_keyword_arguments_become_typed_options():
    options = cli.build_parser().parse_args(
        ["download_changed_files", "tables", "--limit", "3", "--dry-run"]
    )
    assert (options.job.__name__, options.limit, options.dry_run, options.flatten) == (
        "download_changed_files",
        3,
        True,
        False,
    )
    assert (
        not cli.build_parser()
        .parse_args(["deck_media_sync", "tables", "--no-delete"])
        .delete
    )


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.get_coursework_jobs():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--out-dir" in capsys.readouterr().out and name in parser.format_help()


def test_job_writes_result_table(spark, tmp_path):
    cli.main(
        [
            "site_capture_worklist",
            write_tables(tmp_path / "in"),
            "--out-dir",
            str(tmp_path),
            "--extra-name",
            "me",
        ]
    )
    screenshots = {
        row.pick("url image_file")
        for row in collect_rows(read_versioned_table(spark, tmp_path / "result"))
    }
    assert screenshots == {
        ("http://localhost:3000", "me.png"),
        ("http://localhost:3000", "me-iphone-8.png"),
    }
