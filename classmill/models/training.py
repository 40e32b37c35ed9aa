"""Shared helpers for supervised models: a time-based train/test split and model persistence before scoring."""

import uuid
from datetime import UTC, datetime
from typing import TypeVar

from pyspark.ml import Model
from pyspark.sql import Column
from pyspark.sql import functions as F

# Rows at or after this timestamp are held out, so that models are evaluated on later terms than they were trained on.
TEST_FROM = "2025-01-01T00:00:00Z"
# Round scores to this many decimals, because floating-point sums vary slightly with task completion order.
SCORE_DECIMALS = 6

SavedModel = TypeVar("SavedModel", bound=Model)


def train_test_label(timestamp_col: str, test_from: str) -> Column:
    """Label a row `train` if `timestamp_col` is before `test_from` (ISO 8601 with offset), otherwise `test`."""
    return (
        F.when(F.col(timestamp_col) < F.lit(test_from).cast("timestamp"), "train")
        .otherwise("test")
        .alias("split")
    )


def is_train() -> Column:
    """Return whether the row is in the training set."""
    return F.col("split") == "train"


def save_and_load(model: SavedModel, model_dir: str) -> SavedModel:
    """Save the model under a unique name in `model_dir` and reload it, so that scoring uses the persisted model."""
    path = f"{model_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    model.save(path)
    return type(model).load(path)
