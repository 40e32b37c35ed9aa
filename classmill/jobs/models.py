"""Model training and scoring jobs."""

from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from classmill.coursework import Coursework
from classmill.models import comment_rating, difficulty, late_risk, peer_credit, themes
from classmill.models.training import TEST_FROM, save_and_load
from classmill.operators import peer_reviews
from classmill.plans.lineage import materialize
from classmill.sinks.output import Output


def _train_and_score(
    model_module: ModuleType, examples: DataFrame, output: Output, **hyperparams: int
) -> DataFrame:
    """Run a model module's `train`, `score` and `quality`, saving the model, scores and evaluation metrics."""
    examples = materialize(examples)
    model = model_module.train(examples, **hyperparams)
    if model is not None:
        model = save_and_load(model, output.path("models"))
    scored = output.table("scores").replace(model_module.score(examples, model))
    output.table("quality").replace(model_module.quality(scored))
    return scored


def late_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_from: str = TEST_FROM,
) -> DataFrame:
    """Predict, two days before a deadline, which students will not finish on time.

    Trains on deadlines before `test_from`. Saves the model under `models` and writes the `scores` and `quality`
    tables.
    """
    data = Coursework(spark, data_dir)
    examples = late_risk.examples(data.submissions, data.own_commits, test_from)
    return _train_and_score(late_risk, examples, Output(spark, out_dir))


def comment_rating_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_from: str = TEST_FROM,
    most_features: int = comment_rating.MOST_FEATURES,
) -> DataFrame:
    """Predict each peer review's rating from its comments, to detect ratings that are inconsistent with the text.

    Trains on exports before `test_from`. Saves the model under `models` and writes the `scores` and `quality`
    tables.
    """
    examples = comment_rating.examples(
        Coursework(spark, data_dir).survey_records, test_from
    )
    return _train_and_score(
        comment_rating, examples, Output(spark, out_dir), most_features=most_features
    )


def prompt_difficulty_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each exercise's difficulty, controlling for student ability. Writes the `abilities` table."""
    fit = difficulty.fit_difficulties(Coursework(spark, data_dir).answers)
    Output(spark, out_dir).table("abilities").replace(fit.abilities)
    return fit.prompts


def response_themes(
    spark: SparkSession, data_dir: str, *, n_themes: int = 5, n_examples: int = 3
) -> DataFrame:
    """Cluster each prompt's answers into themes, so that staff in large courses can review a few examples of each."""
    return themes.response_themes(
        Coursework(spark, data_dir).answers, n_themes, n_examples
    )


def peer_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's share of team credit, giving more weight to ratings from highly rated teammates."""
    records = materialize(Coursework(spark, data_dir).survey_records)
    return peer_credit.peer_standing(
        peer_reviews.team_members(records), peer_reviews.get_peer_ratings(records)
    )


def rater_adjusted_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Adjust peer ratings for harsh and lenient raters. Writes the `leniency` table."""
    ratings = peer_reviews.get_peer_ratings(Coursework(spark, data_dir).survey_records)
    effects = materialize(peer_credit.rating_effects(ratings))
    Output(spark, out_dir).table("leniency").replace(
        peer_credit.compute_rater_leniency(effects)
    )
    return peer_credit.compute_adjusted_ratings(effects)
