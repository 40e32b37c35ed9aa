"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from classmill.cli import get_coursework_jobs
from classmill.coursework import Coursework


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(job_name):
        get_coursework_jobs()[job_name](spark, str(data_root / "sf0.001")).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans_of(plan_of, monkeypatch):
    """Extend `plan_of` to also capture the plans of the job's intermediate Parquet writes."""
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plan_of


@pytest.mark.parametrize(
    "name",
    [
        "student_submissions",
        "outdated_starter_files",
        "roster_reconciliation",
        "enrollment_roster_links",
        "answer_cells",
    ],
)
def test_uses_only_equi_joins_and_vectorized_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(name)
    )


def test_notebooks_are_scanned_and_parsed_once(plan_of):
    plan = plan_of("answer_status")
    assert (
        plan.count("parseJson")
        == plan.count("scan_pieces(")
        == len(re.findall(r"\) \w*Python", plan))
        == 1
    )
    assert len(re.findall("Location: .*stored_files", plan)) == 1
    assert "StringEndsWith(path,.ipynb)" in plan


@pytest.mark.parametrize(
    "name", ["sync_status", "identical_starter_files", "store_duplicate_savings"]
)
def test_contents_are_hashed_before_any_shuffle(plan_of, name):
    exchanges = re.findall(r"\) \w*Exchange\nInput.*", plan_of(name))
    assert exchanges and not any("content#" in exchange for exchange in exchanges)


def test_per_assignment_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("select_submissions"))


def test_scans_prune_unused_columns(plan_of):
    assert "ReadSchema: struct<repo:string,seq:int,sha:string>" in plan_of(
        "novel_files"
    )


def test_origin_repo_filter_is_pushed_down_to_store_scan(spark, awkward, capsys):
    coursework = Coursework(spark, awkward.data_dir, origin_repo="v/hw")
    coursework.store.filter(coursework.in_scope).explain("formatted")
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(assignment_id", capsys.readouterr().out
    )


@pytest.mark.parametrize("name", ["orphaned_store_files", "file_times_report"])
def test_tree_entries_are_scanned_at_most_twice_for_students_and_starters(
    all_plans_of, name
):
    assert 1 <= len(re.findall(r"Location: .*tree_entries", all_plans_of(name))) <= 2


def test_readmes_are_shuffled_at_most_once_before_building_sections(all_plans_of):
    exchanges = re.findall(r"\) \w*Exchange\nInput.*", all_plans_of("readme_digest"))
    assert (
        exchanges
        and sum(
            bool(re.search(r"\b(readme|markdown)#", exchange)) for exchange in exchanges
        )
        <= 1
    )
