"""Helpers for building input tables and comparing results."""

import math
import uuid
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from classmill.sinks.tables import VersionedTable
from classmill.sources.tables import SCHEMAS
from tests.brute_force.common import Row

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

# Upper bound on the size of a task result that contains only task metrics.
TASK_REPORT_BYTES = 32_000


def write_part(data_dir, table_name, rows):
    """Atomically append the rows to a table as a Parquet part file. Missing columns are written as null."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table_name].split(","))
    )
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / "_incoming")
    (table_dir / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(data_dir, **tables):
    """Write all input tables; those that are not given are empty."""
    for table_name in SCHEMAS:
        write_part(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def collect_rows(df):
    return [Row(row) for row in df.toArrow().to_pylist()]


def read_versioned_table(spark, path, key=()):
    return VersionedTable(spark, str(path), key).read()


def save_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def read_folder_bytes(folder):
    """Read a folder recursively and return each file's bytes, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def evaluate(spark, expression, *values, data_type="string"):
    """Evaluate the expression for each input, supplied in a column named `value`."""
    df = spark.createDataFrame(
        pa.table({"value": pa.array(values, ARROW_TYPES[data_type])})
    )
    return [row.result for row in collect_rows(df.select(expression.alias("result")))]


def create_df(spark, rows):
    """Create a DataFrame from dicts, using Arrow schema inference."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))


@contextmanager
def traffic(spark):
    """Collect task byte metrics for the block: `moved` (shuffle, spill and output) and `returned` (to the driver)."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = {"moved": 0, "returned": 0}
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group)
        for sid in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics["moved"] += (
                stage.shuffleWriteBytes()
                + stage.diskBytesSpilled()
                + stage.outputBytes()
            )
            metrics["returned"] += max(
                0, stage.resultSize() - TASK_REPORT_BYTES * stage.numCompleteTasks()
            )


@contextmanager
def stopping_before(table_name):
    """Inject a failure just before the named result table is written, and assert that the block raises it."""
    original_write = VersionedTable._write

    def failing_write(table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise RuntimeError("stopped for the test")
        original_write(table, *args)

    with patch.object(VersionedTable, "_write", failing_write), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


@contextmanager
def compacting_afterwards():
    """On exit, compact every result table that the block upserted into."""
    with patch.object(
        VersionedTable, "upsert", autospec=True, side_effect=VersionedTable.upsert
    ) as upsert_spy:
        yield
    assert upsert_spy.called
    for call in upsert_spy.call_args_list:
        call.args[0].compact()


def assert_same_rows(df, expected, tolerance=1e-9):
    """Assert that `df` matches the expected rows on its own columns, ignoring row order."""

    def sort_key(row):
        return repr(
            [
                value.timestamp() if isinstance(value, datetime) else value
                for value in row
                if not isinstance(value, float)
            ]
        )

    def is_close(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, abs_tol=tolerance)
            if both_floats
            else left == right
        )

    columns = df.columns
    actual_rows, expected_rows = (
        sorted((tuple(row[name] for name in columns) for row in rows), key=sort_key)
        for rows in (collect_rows(df), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if not all(map(is_close, actual_row, expected_row)):
            pytest.fail(
                f"{df.columns}\nfound  {actual_row}\nwanted {expected_row}\n({len(actual_rows)} and {len(expected_rows)} rows)"
            )
    assert len(actual_rows) == len(expected_rows)
