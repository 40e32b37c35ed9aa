"""Predict a peer review's rating from its comments, using ridge regression on bag-of-words features."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.text import terms
from classmill.models.training import (
    SCORE_DECIMALS,
    TEST_FROM,
    is_train,
    train_test_label,
)
from classmill.operators.peer_reviews import RATINGS, filter_by_section
from classmill.operators.surveys import RECORD_KEY

# Hash buckets per distinct word, sized to keep collisions rare, and the cap on the total number of buckets.
FEATURES_PER_WORD, MOST_FEATURES = 32, 1 << 22
# Regularization keeps the problem well conditioned, so the solver converges long before this iteration limit.
MOST_STEPS = 10_000
LOWEST, NEUTRAL, HIGHEST = 1.0, 3.0, 5.0


def examples(records: DataFrame, test_from: str = TEST_FROM) -> DataFrame:
    """Return `split`, `mean_rating` and `words` for each peer review that has both ratings and comments."""
    ratings = F.filter("answers", lambda answer: answer.isin(RATINGS))
    comments = F.filter("answers", lambda answer: ~answer.isin("", *RATINGS))
    rating_sum = F.aggregate(
        ratings, F.lit(0), lambda acc, rating: acc + rating.cast("int")
    )
    return (
        filter_by_section(records, "peer")
        .filter((F.array_size(ratings) > 0) & (F.array_size(comments) > 0))
        .select(
            *RECORD_KEY,
            train_test_label("exported_at", test_from),
            (rating_sum / F.array_size(ratings)).alias("mean_rating"),
            terms(F.array_join(comments, " ")).alias("words"),
        )
    )


def train(rows: DataFrame, most_features: int = MOST_FEATURES) -> PipelineModel | None:
    """Fit the model on the training split. Return None if it has no words; raise if the fit does not converge."""
    train_df = rows.filter(is_train())
    vocab_size = train_df.select(F.explode("words")).distinct().count()
    if not vocab_size:
        return None
    n_features = min(1 << (vocab_size * FEATURES_PER_WORD).bit_length(), most_features)
    hasher = HashingTF(
        inputCol="words", outputCol="features", numFeatures=n_features, binary=True
    )
    regression = LinearRegression(
        labelCol="mean_rating",
        regParam=0.002,
        solver="l-bfgs",
        standardization=False,
        maxIter=MOST_STEPS,
    )
    model = regression.fit(hasher.transform(train_df))
    if model.summary.totalIterations >= MOST_STEPS:
        raise RuntimeError(f"The rating model did not converge in {MOST_STEPS} steps")
    return PipelineModel([hasher, model])


def score(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each review's `predicted` rating, defaulting to the scale midpoint if `model` is None."""
    rows = (
        rows.withColumn("prediction", F.lit(NEUTRAL))
        if model is None
        else model.transform(rows)
    )
    predicted = F.round(
        F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), "prediction")), SCORE_DECIMALS
    )
    return rows.select(
        *RECORD_KEY, "split", "mean_rating", predicted.alias("predicted")
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Compute the RMSE per split for the model and for a baseline that always predicts the training mean."""
    label = F.col("mean_rating")
    train_mean = predictions.filter(is_train()).agg(F.avg(label)).scalar()
    return (
        predictions.withColumn("baseline", train_mean)
        .groupBy("split")
        .agg(
            F.count("*").alias("n_reviews"),
            F.sqrt(F.avg((label - F.col("predicted")) ** 2)).alias("rmse"),
            F.sqrt(F.avg((label - F.col("baseline")) ** 2)).alias("baseline_rmse"),
        )
    )
