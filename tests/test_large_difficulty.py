"""Tests that the difficulty model's fit is independent of partitioning and its parameters stay on the executors."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from classmill.models import difficulty
from classmill.session import apply_defaults
from tests.brute_force.common import Row
from tests.support import create_df, collect_rows, traffic

REQUIRED_PROMPT_FIELDS = {"path": "a", "is_poll": False, "is_optional": False}


def test_fit_converges_when_blocks_share_prompts(spark):
    # The student data is synthetic.
    rng = Random(0)
    rows = [
        Row(
            REQUIRED_PROMPT_FIELDS,
            assignment_id=assignment_id,
            prompt_idx=idx,
            login=f"s{student}",
            answer_text=rng.choice(["a", None]),
        )
        for student in range(30)
        for assignment_id in rng.sample(range(5), 2)
        for idx in range(2)
    ]
    rows += rows[:3]
    fit = difficulty.fit_difficulties(create_df(spark, rows), block_observations=40)
    students = collect_rows(fit.abilities)
    prompts = collect_rows(fit.prompts)
    params = {row.login: row.ability for row in students}
    params |= {
        (row.assignment_id, row.prompt_idx): -math.log(1 / row.answer_chance - 1)
        for row in prompts
    }
    residual_sums = Counter()
    for row in rows:
        keys = [row.login, (row.assignment_id, row.prompt_idx)]
        probability = 1 / (1 + math.exp(-sum(params[key] for key in keys)))
        residual_sums.update(
            dict.fromkeys(keys, (row.answer_text is not None) - probability)
        )
    assert dict(residual_sums) == pytest.approx(params, abs=1e-5)
    assert (
        sum(row.n_prompts for row in students)
        == sum(row.n_students for row in prompts)
        == len(rows)
    )


def test_abilities_are_not_collected_to_driver(spark):
    columns = {name: F.lit(value) for name, value in REQUIRED_PROMPT_FIELDS.items()} | {
        "assignment_id": F.lit(1).cast("bigint"),
        "prompt_idx": (F.col("id") % 2).cast("int"),
        "login": F.md5(F.floor(F.col("id") / 2).cast("string")),
        "answer_text": F.when(F.xxhash64("id") > 0, "a"),
    }
    with traffic(spark) as metrics:
        assert (
            difficulty.fit_difficulties(
                spark.range(40_000).withColumns(columns)
            ).abilities.count()
            == 20_000
        )
    assert metrics["returned"] < 20_000 * 8


def test_observations_are_not_reshuffled_when_partitions_outnumber_blocks(spark):
    # The student data is synthetic.
    columns = {name: F.lit(value) for name, value in REQUIRED_PROMPT_FIELDS.items()} | {
        "assignment_id": F.lit(1).cast("bigint"),
        "prompt_idx": (F.col("id") % 200).cast("int"),
        "login": F.floor(F.col("id") / 200).cast("string"),
        "answer_text": F.when(F.xxhash64("id") > 0, "a"),
    }

    def measure_bytes_moved(n_partitions):
        session = apply_defaults(spark.newSession())
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        answers_df = (
            session.range(800_000)
            .filter(F.xxhash64("id", "id") % 20 == 0)
            .withColumns(columns)
        )
        with traffic(session) as metrics:
            difficulty.fit_difficulties(
                answers_df, tolerance=1e-3, block_observations=250_000
            )
        return metrics["moved"]

    assert measure_bytes_moved(3) < 1.2 * measure_bytes_moved(2)


def test_fit_is_empty_without_required_prompts(spark):
    poll = Row(
        REQUIRED_PROMPT_FIELDS,
        is_poll=True,
        assignment_id=1,
        prompt_idx=0,
        login="s",
        answer_text="a",
    )
    assert all(
        df.isEmpty() for df in difficulty.fit_difficulties(create_df(spark, [poll]))
    )
