import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import inheritable_thread_target

from classmill.cli import get_coursework_jobs
from classmill.plain_sql import statements
from classmill.plans.lineage import materialize, scratch_space
from classmill.session import apply_defaults, build_session
from tests.brute_force import ExpectedResults
from tests.samples import make_edge_case_tables
from tests.support import write_tables

JOBS = get_coursework_jobs()


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    with scratch_space(session):
        yield session


@pytest.fixture(scope="session")
def scattered(spark):
    """Return a non-UTC session that splits even small inputs across multiple tasks and Arrow batches."""
    session = apply_defaults(spark.newSession())
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


class JobRunCache:
    """Runs each job once per dataset and caches the result, so tests can share its rows and output files."""

    def __init__(self, spark, data_dir, out_root):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.out_root = out_root
        self.brute_force = ExpectedResults(data_dir)
        self._results = {}

    def _run(self, job_name):
        accepts_out_dir = "out_dir" in inspect.signature(JOBS[job_name]).parameters
        return materialize(
            JOBS[job_name](
                self.spark,
                self.data_dir,
                *[str(self.out_root / job_name)] * accepts_out_dir
            )
        )

    def run_all(self, job_names):
        """Run uncached jobs concurrently, since query planning dominates the runtime on tables this small."""
        with ThreadPoolExecutor(5) as pool:
            for job_name in job_names:
                if job_name not in self._results:
                    self._results[job_name] = pool.submit(
                        inheritable_thread_target(self.spark)(self._run), job_name
                    )

    def rows(self, job_name):
        self.run_all([job_name])
        return self._results[job_name].result()

    def folder(self, job_name):
        self.rows(job_name)
        return self.out_root / job_name

    def expected(self, job_name):
        return (
            self.brute_force.sql(job_name)
            if job_name in statements()
            else list(getattr(self.brute_force, job_name))
        )


def _runs_for_selected_tests(request, spark, data_dir, out_root):
    runs = JobRunCache(spark, data_dir, out_root)
    dependent_tests = [
        item
        for item in request.session.items
        if {request.fixturename, "job_name"} <= set(item.fixturenames)
    ]
    runs.run_all(item.callspec.params["job_name"] for item in dependent_tests)
    return runs


@pytest.fixture(scope="session")
def awkward_rows():
    return make_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward(request, scattered, awkward_rows, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)
    return _runs_for_selected_tests(
        request, scattered, data_dir, tmp_path_factory.mktemp("out")
    )


@pytest.fixture(scope="session")
def ordinary(request, spark, data_root, tmp_path_factory):
    return _runs_for_selected_tests(
        request, spark, data_root / "sf0.01", tmp_path_factory.mktemp("out")
    )
