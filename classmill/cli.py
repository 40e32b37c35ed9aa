"""Command-line interface: `python -m classmill JOB DATA_DIR [--out-dir FOLDER] [options]`.

Each job function is a subcommand. Its docstring is the help text, and its keyword-only parameters are the options.
"""

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from classmill import jobs, streaming
from classmill.plans.lineage import scratch_space
from classmill.session import build_session
from classmill.sinks.output import Output

Job = Callable[..., DataFrame]


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: job
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def get_coursework_jobs() -> dict[str, Job]:
    """Return all batch and streaming coursework jobs, keyed by name."""
    jobs_by_name = {}
    for package in (jobs, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs_by_name |= discover_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs_by_name.items()))


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    help_text = f"default: {parameter.default!r}"
    if parameter.annotation is bool:
        subparser.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            default=parameter.default,
            help=help_text,
        )
    else:
        value_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[
            0
        ]
        subparser.add_argument(
            flag, type=value_type, default=parameter.default, help=help_text
        )


def build_parser(
    jobs_by_name: Mapping[str, Job] | None = None,
    program: str = "classmill",
    description: str = "Coursework analytics on Apache Spark.",
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job, defaulting to the coursework jobs."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs_by_name or get_coursework_jobs()).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--out-dir",
            help="where to write the job's outputs and its rows, as the table `result`; "
            "without it the first rows are shown and nothing is kept",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    out_dir = options["out_dir"]
    if "out_dir" not in inspect.signature(job).parameters:
        del options["out_dir"]
    spark = build_session()
    with scratch_space(spark):
        result_df = job(spark, **options)
        if out_dir:
            Output(spark, out_dir).table("result").replace(result_df)
        else:
            result_df.show()
