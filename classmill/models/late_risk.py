"""Predict the risk of a late or missing submission two days before the deadline."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classmill.functions.times import MICROS_PER_HOUR, micros_between
from classmill.models.training import (
    SCORE_DECIMALS,
    TEST_FROM,
    is_train,
    train_test_label,
)
from classmill.operators.submissions import SUBMISSION_KEY
from classmill.plans.ranking import with_running_sums

NOTICE_HOURS = 48
# A commit within this many hours before the deadline marks the submission as rushed.
RUSH_HOURS = 6

# History features: counts over a student's previous deadlines.
HABITS = ["past_due", "past_worked", "past_late", "past_early", "past_rushed"]


def _summarize_commits(submissions: DataFrame, own_commits: DataFrame) -> DataFrame:
    """Aggregate commit statistics for each submission that has a deadline."""
    hours_to_deadline = micros_between("committed_at", "deadline") / MICROS_PER_HOUR
    is_early = hours_to_deadline >= NOTICE_HOURS
    commit_stats = own_commits.groupBy(*SUBMISSION_KEY).agg(
        F.count_if(is_early).alias("n_early"),
        F.max(F.when(is_early, hours_to_deadline - NOTICE_HOURS)).alias(
            "hours_since_first"
        ),
        F.min(F.when(is_early, hours_to_deadline - NOTICE_HOURS)).alias(
            "hours_since_last"
        ),
        F.bool_or(hours_to_deadline.between(0, RUSH_HOURS)).alias("rushed"),
        F.min("committed_at").alias("first_commit_at"),
        F.min(
            F.when(F.col("authored_at") > F.col("deadline"), F.col("committed_at"))
        ).alias("first_late_at"),
    )
    return (
        submissions.filter(F.isnotnull("deadline"))
        .select(*SUBMISSION_KEY, "deadline")
        .join(commit_stats, SUBMISSION_KEY, "left")
    )


def _with_history_features(outcomes: DataFrame) -> DataFrame:
    """Add the point-in-time `HABITS` features, as of `NOTICE_HOURS` before each submission's deadline.

    Historical events, timestamped when they became known, share a per-student timeline with the forecasts. A running
    sum then counts exactly the events that precede each forecast, avoiding a self-join on a student's submissions.
    """
    deadline = F.unix_micros("deadline")

    def get_observed_time(timestamp_col: str) -> Column:
        return F.when(
            F.isnotnull(timestamp_col),
            F.greatest(deadline, F.unix_micros(timestamp_col)),
        )

    event_times = {
        "past_due": deadline,
        "past_worked": get_observed_time("first_commit_at"),
        "past_late": get_observed_time("first_late_at"),
        "past_early": F.when(F.col("n_early") > 0, deadline),
        "past_rushed": F.when(F.col("rushed"), deadline),
        "forecast": deadline - NOTICE_HOURS * MICROS_PER_HOUR,
    }
    events = F.array(
        *(
            F.struct(F.lit(event).alias("event"), ts.alias("at"))
            for event, ts in event_times.items()
        )
    )
    timeline = outcomes.select("*", F.inline(events)).filter(F.isnotnull("at"))
    is_forecast = F.col("event") == "forecast"
    indicators = {
        feature: (F.col("event") == feature).cast("int") for feature in HABITS
    }
    order_by = ["at", is_forecast, "assignment_id", "event"]
    return with_running_sums(timeline, ["login"], order_by, **indicators).filter(
        is_forecast
    )


def examples(
    submissions: DataFrame, own_commits: DataFrame, test_from: str = TEST_FROM
) -> DataFrame:
    """Build each submission's `split`, `is_late` label and `inputs`. Features exclude commits after forecast time."""
    smoothed_n_past = F.col("past_due") + 1
    features = [
        F.isnotnull("hours_since_first").cast("double"),
        *(
            F.log1p(F.zeroifnull(name))
            for name in ("n_early", "hours_since_first", "hours_since_last")
        ),
        *(F.col(feature) / smoothed_n_past for feature in HABITS),
    ]
    is_late = F.isnull("first_commit_at") | F.isnotnull("first_late_at")
    return _with_history_features(_summarize_commits(submissions, own_commits)).select(
        *SUBMISSION_KEY,
        train_test_label("deadline", test_from),
        is_late.alias("is_late"),
        F.array(*features).alias("inputs")
    )


def _with_features(rows: DataFrame) -> DataFrame:
    return rows.withColumn("features", array_to_vector(F.col("inputs")))


def train(rows: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression on the training split. Return None unless both classes are present."""
    train_df = rows.filter(is_train()).withColumn(
        "label", F.col("is_late").cast("double")
    )
    if train_df.agg(F.avg("label")).first()[0] in (None, 0, 1):
        return None
    return LogisticRegression(regParam=0.01).fit(_with_features(train_df))


def score(rows: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Predict each example's `risk`, defaulting to 0.5 if `model` is None."""
    if model is None:
        return rows.drop("inputs").withColumn("risk", F.lit(0.5))
    risk = F.round(vector_to_array(F.col("probability"))[1], SCORE_DECIMALS)
    return model.transform(_with_features(rows)).select(
        *SUBMISSION_KEY, "split", "is_late", risk.alias("risk")
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC per split. The window has one row per distinct risk, so at most a million rows."""
    n_late = F.col("n_late")
    n_on_time = F.col("n_on_time")
    n_on_time_below = (
        F.sum(n_on_time).over(Window.partitionBy("split").orderBy("risk"))
        - n_on_time / 2
    )
    n_pairs = F.sum(n_late).cast("double") * F.sum(n_on_time)
    return (
        predictions.groupBy("split", "risk")
        .agg(
            F.count_if("is_late").alias("n_late"),
            F.count_if(~F.col("is_late")).alias("n_on_time"),
        )
        .withColumn("n_ranked_right", n_late * n_on_time_below)
        .groupBy("split")
        .agg(
            F.sum(n_late).alias("n_late"),
            F.sum(n_on_time).alias("n_on_time"),
            F.try_divide(F.sum("n_ranked_right"), n_pairs).alias("area_under_roc"),
        )
    )
