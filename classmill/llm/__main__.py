"""CLI entry point: `python -m classmill.llm JOB DATA_DIR [--out-dir FOLDER] [options]`."""

from classmill import cli
from classmill.llm import jobs

cli.main(
    parser=cli.build_parser(
        cli.discover_jobs(jobs),
        "classmill.llm",
        "Training corpus preparation on Apache Spark.",
    )
)
