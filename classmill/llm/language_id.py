"""Language identification: predict the language whose Kneser-Ney model has the lowest per-character cross-entropy.

The final models are trained on all labelled text. Rejection is calibrated with separate calibration models, which hold
out some long documents entirely and a snippet from the middle of every remaining long document. The holdout
cross-entropies under the true language set the rejection thresholds for long and short texts, and the temperature that
best classifies the snippets converts cross-entropies to probabilities. One pass counts n-grams for both sets of models.

Thresholds use shrinkage. With few holdout documents, a language's long-text threshold stays near its snippet
threshold; with few snippets, that stays near 1.5 times the entropy of a uniform distribution over its letters.
"""

import uuid
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.llm.kneser_ney import CharacterModels, fit_weighted_models
from classmill.llm.shrinkage import trust
from classmill.llm.tasks import sanitize_text

UNDETERMINED = "und"
SNIPPET_CHARS = 64
# Minimum cross-entropy spread as a fraction of the median, so homogeneous training text cannot set a tight threshold.
MIN_SPREAD = 0.1
MIN_DOCUMENT_SPREAD = 0.05
# One in this many long documents is held out entirely.
HOLDOUT_INTERVAL = 5
# Overlapping n-grams make the raw scores overconfident, so temperatures below 1 are never needed.
TEMPERATURES = 2 ** np.arange(0, 7, 0.5)
MIN_SCORE = 0.5


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models, with each language's baseline cross-entropy and the tolerance above it.

    The tolerance is `tolerated_bits` at snippet length and approaches `long_tolerated_bits` as texts get longer.
    """

    models: CharacterModels
    usual_bits: np.ndarray
    tolerated_bits: np.ndarray
    long_tolerated_bits: np.ndarray
    temperature: float = 1.0

    @property
    def languages(self) -> list[str]:
        """The languages seen in training, in alphabetical order."""
        return list(self.models.held.by_language)

    def verdicts(self, scores: Column) -> dict[str, Column]:
        """Build the prediction columns for `identify_languages` from a text's model scores."""
        bits, length = scores["bits"], scores["length"]
        cross_entropy = F.array_min(bits) / length
        best_idx = F.when(
            cross_entropy.isNotNull(), F.array_position(bits, F.array_min(bits)) - 1
        ).cast("int")
        score = F.when(
            best_idx.isNotNull(), 1 / _total_odds(bits, F.lit(self.temperature))
        ).otherwise(0.0)

        def select_best(values: list, data_type: str = "double") -> Column:
            return F.get(F.lit(values).cast(f"array<{data_type}>"), best_idx)

        # Sampling variance decreases with text length, but topic variance does not.
        short_var, long_var = (
            select_best((tol**2).tolist())
            for tol in (self.tolerated_bits, self.long_tolerated_bits)
        )
        ratio = SNIPPET_CHARS / length
        threshold = select_best(self.usual_bits.tolist()) + F.sqrt(
            short_var * ratio + long_var * F.greatest(1 - ratio, F.lit(0))
        )
        return {
            "lang_pred": F.coalesce(
                select_best(self.languages, "string"), F.lit(UNDETERMINED)
            ),
            "score": score,
            "cross_entropy": cross_entropy,
            "rejected": (score < MIN_SCORE) | (cross_entropy > threshold),
        }


def _odds(lang_bits: Column, bits: Column, temperature: Column) -> Column:
    """Return the ratio of a language's probability to that of the most likely language."""
    return F.pow(F.lit(2.0), (F.array_min(bits) - lang_bits) / temperature)


def _total_odds(bits: Column, temperature: Column) -> Column:
    return F.aggregate(
        bits,
        F.lit(0.0),
        lambda acc, lang_bits: acc + _odds(lang_bits, bits, temperature),
    )


def fit_identifier(
    labelled: DataFrame,
    order: int = 4,
    tolerated_spreads: float = 8.0,
    held_grams: int = 1_000_000,
) -> LanguageIdentifier:
    """Fit a language identifier on the `text` and `lang` columns. Rows with a null lang or no letters are ignored.

    A text is rejected if its cross-entropy is more than `tolerated_spreads` above its language's median; one spread is
    the distance from that median to the 84th percentile. As text length grows, the threshold falls from the snippet
    threshold to the document threshold. Duplicate rows are each counted, and are held out together.
    `held_grams` caps the broadcast n-grams; the rest are joined, so it affects the query plan but not the results.
    """
    df = labelled.select(
        F.col("lang").cast("string").alias("lang"), sanitize_text("text").alias("text")
    )
    df = df.filter(F.col("lang").isNotNull()).withColumn(
        "middle", (F.length("text") / 2).cast("int")
    )
    is_long = F.col("middle") >= 2 * SNIPPET_CHARS
    is_holdout = is_long & (F.pmod(F.xxhash64("text"), F.lit(HOLDOUT_INTERVAL)) == 0)
    train_df = df.select(
        "lang", F.inline(_weighted_training_texts(is_long & ~is_holdout, is_holdout))
    )
    models, calibration_models = fit_weighted_models(
        train_df, ["in_final", "in_trial"], order, held_grams
    )
    uniform_bits = np.log2(
        [max(model.n_symbols, 2) for model in models.held.by_language.values()]
    )
    identifier = LanguageIdentifier(
        models, uniform_bits, uniform_bits / 2, uniform_bits / 2
    )
    if not calibration_models.held.by_language:
        return identifier
    # Trim partial words at the snippet boundaries, unless the script has no spaces.
    snippet = F.regexp_replace(
        F.substring("text", F.col("middle"), SNIPPET_CHARS),
        r"\A\S{0,20}\s|\s\S{0,20}\z",
        "",
    )
    holdout_df = (
        df.filter(
            is_long & F.col("lang").isin(list(calibration_models.held.by_language))
        )
        .withColumn(
            "is_whole",
            F.explode(
                F.when(is_holdout, F.lit([False, True])).otherwise(F.lit([False]))
            ),
        )
        .select(
            "lang",
            "is_whole",
            F.when(F.col("is_whole"), F.col("text")).otherwise(snippet).alias("text"),
        )
    )
    return _calibrate(identifier, calibration_models, holdout_df, tolerated_spreads)


def _weighted_training_texts(has_holdout_snippet: Column, is_holdout: Column) -> Column:
    """Build a row's training examples, with their weights in the final and calibration models.

    To hold out a snippet, the calibration models subtract the surrounding passage and add it back without the snippet.
    """

    def make_example(text: Column, in_final: int, in_trial: int | Column) -> Column:
        return F.struct(
            text.alias("text"),
            F.lit(in_final).alias("in_final"),
            F.lit(in_trial).alias("in_trial"),
        )

    margin = SNIPPET_CHARS // 2
    full_example = make_example(F.col("text"), 1, (~is_holdout).cast("int"))
    passage = F.substring("text", F.col("middle") - margin, SNIPPET_CHARS + 2 * margin)
    without_snippet = F.overlay(passage, F.lit(" "), margin + 1, SNIPPET_CHARS)
    adjusted_examples = F.array(
        full_example, make_example(passage, 0, -1), make_example(without_snippet, 0, 1)
    )
    return F.when(has_holdout_snippet, adjusted_examples).otherwise(
        F.array(full_example)
    )


def _calibrate(
    identifier: LanguageIdentifier,
    calibration_models: CharacterModels,
    holdout_df: DataFrame,
    tolerated_spreads: float,
) -> LanguageIdentifier:
    lang_to_idx = {lang: idx for idx, lang in enumerate(identifier.languages)}
    bits = F.col("scores.bits")
    label_bits = F.element_at(
        bits,
        F.array_position(
            F.lit(list(calibration_models.held.by_language)), F.col("lang")
        ).cast("int"),
    )

    def brier_score(temperature: Column) -> Column:
        """Return a bounded loss, so a few bad labels cannot inflate the temperature. Half temperature squares odds."""
        total_odds = _total_odds(bits, temperature)
        label_odds = _odds(label_bits, bits, temperature)
        return (
            _total_odds(bits, temperature / 2) / total_odds - 2 * label_odds
        ) / total_odds + 1

    # Round to limit cardinality, since an exact percentile keeps every distinct value in memory.
    cross_entropy = F.round(label_bits / F.col("scores.length"), 2)
    stats_df = (
        calibration_models.with_scores(holdout_df, "scores")
        .withColumn("losses", F.transform(F.lit(TEMPERATURES.tolist()), brier_score))
        .groupBy("lang", "is_whole")
        .agg(
            trust(F.count(cross_entropy)),
            F.percentile(cross_entropy, [0.5, 0.84, 0.99]),
            F.array(*(F.sum(F.col("losses")[idx]) for idx in range(len(TEMPERATURES)))),
        )
    )
    baseline = identifier.usual_bits.copy()
    tolerance = identifier.tolerated_bits.copy()
    losses = 0 * TEMPERATURES
    doc_thresholds, doc_weights = np.zeros((2, len(baseline)))
    for lang, is_full_doc, weight, percentiles, group_losses in stats_df.collect():
        if not is_full_doc:
            losses += group_losses
        if not weight:
            continue
        idx, (median, p84, p99) = lang_to_idx[lang], percentiles
        if is_full_doc:
            # Quotations and code give documents a longer tail than their spread suggests.
            spread = max(p84 - median, MIN_DOCUMENT_SPREAD * median)
            doc_thresholds[idx], doc_weights[idx] = (
                median + max(tolerated_spreads * spread, 2 * (p99 - median)),
                weight,
            )
        else:
            baseline[idx] += weight * (median - baseline[idx])
            tolerance[idx] += weight * (
                tolerated_spreads * max(p84 - median, MIN_SPREAD * median)
                - tolerance[idx]
            )
    return replace(
        identifier,
        usual_bits=baseline,
        tolerated_bits=tolerance,
        long_tolerated_bits=tolerance
        + doc_weights * ((doc_thresholds - baseline).clip(0, tolerance) - tolerance),
        temperature=float(TEMPERATURES[losses.round(6).argmin()]),
    )


def _with_scores(
    df: DataFrame, identifier: LanguageIdentifier
) -> tuple[DataFrame, str]:
    """Return the scored DataFrame and its scores column name, which is randomized to avoid collisions."""
    scores_col = f"scores_{uuid.uuid4().hex}"
    return identifier.models.with_scores(df, scores_col), scores_col


def identify_languages(df: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add or replace lang_pred, score, cross_entropy (bits per character) and rejected, using only the full `text`.

    lang_pred is the most likely trained language, with ties broken alphabetically, and score is its probability.
    A text is rejected if its cross-entropy exceeds that language's threshold or its score is below 0.5. If the text is
    null or has no letters, or no languages were trained, the row is rejected as `und` with score 0 and null
    cross-entropy. Returns one row per input row, including duplicates. Other columns pass through; input may be empty.
    """
    scored_df, scores_col = _with_scores(df, identifier)
    return scored_df.withColumns(identifier.verdicts(F.col(scores_col))).drop(
        scores_col
    )


def drop_unknown_languages(df: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects, leaving the rest unchanged."""
    scored_df, scores_col = _with_scores(df, identifier)
    return scored_df.filter(~identifier.verdicts(F.col(scores_col))["rejected"]).drop(
        scores_col
    )
