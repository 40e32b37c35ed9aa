"""Text quality filters based on tokenizer fertility.

A public vocabulary is trained on a large amount of prose, so the way it tokenizes a text indicates how prose-like the
text is. All-caps text, symbol noise and encoded data have few characters per token; mojibake and unusual code points
trigger byte fallback; lists, menus and repetition have low token entropy. Typical values depend on script and language,
so a text must fall within both the wide, fixed band (accepted range) for its script and the narrow band fitted to its
language. The smaller that band's sample, the more it is shrunk toward the band of the text's predicted language. That
band is in turn shrunk toward one fitted to all texts in the script, which widens until only the fixed band applies.
"""

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from classmill.functions.hashes import digest
from classmill.llm.arrays import iter_text_chunks
from classmill.llm.language_id import fit_identifier, identify_languages
from classmill.llm.sentence_pieces import PieceModel, with_dummy_prefix
from classmill.llm.shrinkage import trust
from classmill.llm.tasks import map_texts, cache_per_worker, sanitize_text
from classmill.llm.text_measures import (
    SPACES,
    dominant_scripts,
    token_statistics,
    word_counts,
)
from classmill.llm.tokenizing import TextEncoder, load_tokenizer
from classmill.plans.lineage import materialize, materialize_with_metrics
from classmill.plans.ranking import top_n
from classmill.plans.skew import lookup_join, bloom_semi_join

# Per-script thresholds for vocabularies of 30,000 to 50,000 pieces trained mostly on English: min and max characters
# per token, max fraction of byte-fallback tokens, and min token entropy in bits.
SCRIPT_BANDS = {
    "LATIN": (1.4, 8.0, 0.25, 3.5),
    "CYRILLIC": (1.0, 6.0, 0.3, 3.5),
    "GREEK": (0.6, 4.0, 0.5, 3.0),
    "ARABIC": (0.6, 4.0, 0.5, 3.0),
    "HEBREW": (0.6, 4.0, 0.5, 3.0),
    "DEVANAGARI": (0.6, 4.0, 0.5, 3.0),
    "THAI": (0.6, 4.0, 0.5, 3.0),
    "HANGUL": (0.4, 4.0, 0.8, 3.5),
    "HIRAGANA": (0.4, 4.0, 0.8, 3.5),
    "KATAKANA": (0.4, 4.0, 0.8, 3.5),
    "CJK": (0.4, 4.0, 0.8, 3.5),
    "OTHER": (0.25, 8.0, 1.0, 2.0),
    "NONE": (1.4, 8.0, 0.25, 3.5),
}
LEAST_WORDS = 50
TRAINING_TEXTS = 500
# Fitted band columns. Each band is shrunk toward the ones listed before it.
BANDS = ["script_band", "predicted_band", "band"]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RATES = ["chars_per_token", "chars_per_byte_token", "fallback_share", "token_entropy"]
# Minimum margin around the median of each rate, even for a language whose texts have very low variance.
LEAST_MARGINS = dict(zip(RATES, [0.15, 0.15, 0.05, 0.15]))


class QualityRules:
    """Evaluates text quality with a byte-fallback SentencePiece model, cross-checked against a byte-level tokenizer.

    A language's band extends `iqr_multiplier` interquartile ranges from the median of each rate, and is wider for
    shorter-than-typical texts, whose rates vary more. Characters per token count as an outlier only if both
    tokenizers agree; the fallback share has only an upper bound, and entropy only a lower bound.

    Bands are fitted on all texts. Language is predicted only for texts whose lang is null or rare, using a classifier
    trained on at most `training_texts` distinct texts per language, sampled by hash.
    """

    def __init__(
        self,
        piece_model_path: str,
        byte_tokenizer_path: str,
        iqr_multiplier: float = 3.0,
        training_texts: int = TRAINING_TEXTS,
    ):
        self._model = PieceModel.read(piece_model_path)
        self._model_file = Path(piece_model_path).read_bytes()
        self._byte_tokenizer_path = byte_tokenizer_path
        self._tolerated_spreads = iqr_multiplier
        self._training_texts = training_texts

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, the counts, base_failed, kept, reason, script and rates for each (doc_id, text, lang) row.

        A text fails the base rule if it has fewer than 50 words, or if over half of them are in repeated trigrams.
        `reason` is the first that applies of `base`, `fertility`, `byte_fallback` and `entropy`, or null for a kept
        text. Null text is treated as empty: it has zero counts and rates and fails the base rule. A text whose lang is
        null or unique within its script is checked against the band of its predicted language, or of its script if no
        known language matches. Bounds are inclusive. Duplicates get the same result and count once when fitting bands.
        Very long texts are measured in full, in chunks of a few megabytes that never split a word or line; only the
        distinct lines and one number per word are retained across chunks. Other columns are ignored, and empty input
        gives empty output.
        """
        metrics_df = materialize(self._measure(docs))
        results_df = self._with_verdicts(
            _fit_bands(docs, metrics_df, self._training_texts)(metrics_df)
        )
        return results_df.select(
            "doc_id", *COUNTS, "base_failed", "kept", "reason", "script", *RATES
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass `judge`, with all their original columns."""
        metrics_df = materialize(self._measure(docs))
        with_bands = _fit_bands(docs, metrics_df, self._training_texts)
        by_id = self._with_verdicts(with_bands(metrics_df)).groupBy("doc_id")
        status_df = by_id.agg(
            F.bool_or("kept").alias("some_kept"), F.bool_and("kept").alias("all_kept")
        )
        rejected_ids_df, stats = materialize_with_metrics(
            status_df.filter(~F.col("all_kept")), mixed=F.bool_or("some_kept")
        )
        same_id = docs["doc_id"].eqNullSafe(rejected_ids_df["doc_id"])
        passed_df = docs.join(rejected_ids_df, same_id, "left_anti")
        if not stats["mixed"]:
            return passed_df
        # A doc_id shared by passing and rejected rows cannot identify which to keep, so re-evaluate those rows.
        ambiguous_df = self._measure(
            docs.join(rejected_ids_df.filter("some_kept"), same_id, "left_semi"),
            F.struct("*").alias("row"),
        )
        return passed_df.union(
            self._with_verdicts(with_bands(ambiguous_df)).filter("kept").select("row.*")
        )

    def _measure(self, docs: DataFrame, *carried: Column) -> DataFrame:
        spark = docs.sparkSession
        piece_encoder = cache_per_worker(
            spark,
            partial(
                _build_piece_encoder, self._model_file, self._model.keeps_to_words()
            ),
        )
        byte_encoder = load_tokenizer(
            spark, self._byte_tokenizer_path, plain_specials=True
        )
        # Most vocabularies encode newlines and tabs as bytes, but these do not indicate low quality.
        is_fallback = np.zeros(len(self._model.surfaces), bool)
        is_fallback[np.delete(self._model.byte_ids, list(SPACES))] = True

        def compute_metrics(texts: pa.Array) -> pa.Array:
            return measure_texts(texts, piece_encoder(), byte_encoder(), is_fallback)

        fields = [
            *(f"{name}: long" for name in COUNTS),
            *(f"{name}: double" for name in RATES),
            "script: string",
        ]
        metrics_col = map_texts("text", compute_metrics, f"struct<{', '.join(fields)}>")
        keys = "doc_id", F.col("lang").cast("string").alias("lang"), _text_digest()
        metrics_df = docs.select(*keys, *carried, metrics_col.alias("measures")).select(
            "*", "measures.*"
        )
        base_failed = (F.col("n_words") < LEAST_WORDS) | (
            2 * F.col("n_repeat_words") > F.col("n_words")
        )
        return metrics_df.drop("measures").withColumn("base_failed", base_failed)

    def _excess(self, rate: str, bands: list[Column]) -> Column:
        """Return the rate's deviation from the center of the blended bands, scaled so the bounds are -1 and 1."""
        deviation = F.lit(0.0)
        for band in bands:
            q1, median, q3 = (band["quartiles"][rate][index] for index in range(3))
            length_factor = F.sqrt(
                F.greatest(F.try_divide(band["usual_words"], "n_words"), F.lit(1))
            )
            margin = (
                F.greatest(
                    self._tolerated_spreads * (q3 - q1), F.lit(LEAST_MARGINS[rate])
                )
                * length_factor
            )
            weight = F.zeroifnull(band["trust"])
            deviation = (
                weight * F.zeroifnull((F.col(rate) - median) / margin)
                + (1 - weight) * deviation
            )
        return deviation

    def _with_verdicts(self, banded_df: DataFrame) -> DataFrame:
        out_of_bounds = _outside_fixed_band()
        bands = [F.col(name) for name in BANDS if name in banded_df.columns]
        deviations = {rate: self._excess(rate, bands) for rate in RATES}
        fertility_deviations = (
            deviations["chars_per_token"],
            deviations["chars_per_byte_token"],
        )
        is_outlier = (F.greatest(*fertility_deviations) < -1) | (
            F.least(*fertility_deviations) > 1
        )
        reason = (
            F.when(F.col("base_failed"), "base")
            .when(out_of_bounds["fertility"] | is_outlier, "fertility")
            .when(
                out_of_bounds["byte_fallback"] | (deviations["fallback_share"] > 1),
                "byte_fallback",
            )
            .when(
                out_of_bounds["entropy"] | (deviations["token_entropy"] < -1), "entropy"
            )
        )
        return banded_df.withColumn("reason", reason).withColumn(
            "kept", F.col("reason").isNull()
        )


def measure_texts(
    texts: pa.Array,
    piece_encoder: TextEncoder,
    byte_encoder: TextEncoder,
    is_fallback: np.ndarray,
) -> pa.Array:
    """Compute each full text's counts, rates and script within a task. `is_fallback` flags byte-fallback piece ids."""
    n_tokens, n_fallback, entropy = token_statistics(
        _encode_chunks(texts, piece_encoder), len(texts), is_fallback
    )
    n_byte_tokens = np.zeros(len(texts), np.int64)
    for row_slice, chunk, _ in iter_text_chunks(texts, byte_encoder.boundary):
        n_byte_tokens[row_slice] += np.diff(byte_encoder.encode(chunk)[1])
    n_chars = pc.utf8_length(texts).to_numpy()
    scripts = list(SCRIPT_BANDS)
    fields = word_counts(texts) | {
        "chars_per_token": n_chars / n_tokens.clip(1),
        "chars_per_byte_token": n_chars / n_byte_tokens.clip(1),
        "fallback_share": n_fallback / n_tokens.clip(1),
        "token_entropy": entropy,
        "script": pa.array(scripts).take(dominant_scripts(texts, scripts[:-2])),
    }
    return pa.record_batch(fields).to_struct_array()


def _encode_chunks(
    texts: pa.Array, piece_encoder: TextEncoder
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, bool]]:
    is_continuation = False
    for row_slice, chunk, has_more in iter_text_chunks(texts, piece_encoder.boundary):
        yield row_slice, *piece_encoder.encode(
            chunk if is_continuation else with_dummy_prefix(chunk)
        ), has_more
        is_continuation = has_more


def _text_digest() -> Column:
    return digest(sanitize_text("text")).alias("digest")


def _outside_fixed_band() -> dict[str, Column]:
    """Map each rejection reason to a predicate that is true when the rate is outside the script's fixed band."""
    bands = F.create_map(
        *(
            F.lit(item)
            for script, band in SCRIPT_BANDS.items()
            for item in (script, list(band))
        )
    )
    min_chars, max_chars, max_fallback, min_entropy = (
        bands[F.col("script")][index] for index in range(4)
    )
    return {
        "fertility": ~F.col("chars_per_token").between(min_chars, max_chars),
        "byte_fallback": F.col("fallback_share") > max_fallback,
        "entropy": F.col("token_entropy") < min_entropy,
    }


def _compute_quartiles(metrics_df: DataFrame, *group: str) -> DataFrame:
    # Round to limit cardinality, since an exact percentile keeps every distinct value in memory.
    quartiles = F.struct(
        *(
            F.percentile(F.round(name, 3), [0.25, 0.5, 0.75]).alias(name)
            for name in RATES
        )
    )
    median_words = F.exp(F.median(F.round(F.log("n_words"), 2)))
    return (
        metrics_df.filter(~F.col("base_failed"))
        .select(*group, "n_words", "word_chars", *RATES)
        .distinct()
        .groupBy(*group)
        .agg(
            quartiles.alias("quartiles"),
            median_words.alias("usual_words"),
            trust(F.count("*")).alias("trust"),
        )
        .filter(F.col("trust") > 0)
        .select(*group, F.struct("quartiles", "usual_words", "trust").alias("band"))
    )


def _fit_bands(
    docs: DataFrame, metrics_df: DataFrame, training_texts: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins the `BANDS` with nonzero weight onto the metrics of any subset of `docs`."""
    lang_bands_df = materialize(
        _compute_quartiles(
            metrics_df.filter(F.col("lang").isNotNull()), "lang", "script"
        )
    )

    def with_lang_band(df: DataFrame) -> DataFrame:
        return lookup_join(df, lang_bands_df, ["lang", "script"], "left")

    # Texts that fail the fixed rules need no fallback band and are unsuitable as training examples.
    candidates_df = with_lang_band(metrics_df).filter(
        ~F.col("base_failed") & ~F.greatest(*_outside_fixed_band().values())
    )
    needs_fallback_df = materialize(
        candidates_df.filter(F.zeroifnull("band.trust") < 1)
        .select("digest", "script")
        .distinct()
    )
    if needs_fallback_df.isEmpty():
        return with_lang_band
    labelled_df = (
        candidates_df.filter(F.col("band").isNotNull())
        .select("lang", "digest")
        .distinct()
    )
    training_df = materialize(
        top_n(labelled_df, ["lang"], ["digest"], training_texts, "rank").drop("rank")
    )
    predicted_df = lookup_join(
        needs_fallback_df,
        _predict_languages(docs, needs_fallback_df, training_df),
        ["digest"],
        "left",
    )
    script_bands_df = _compute_quartiles(metrics_df, "script").withColumnRenamed(
        "band", "script_band"
    )
    joined_df = lookup_join(
        with_lang_band(predicted_df), script_bands_df, ["script"], "left"
    )
    fallback_bands_df = materialize(
        joined_df.select("digest", "script_band", F.col("band").alias("predicted_band"))
    )
    return lambda df: lookup_join(
        with_lang_band(df), fallback_bands_df, ["digest"], "left"
    )


def _predict_languages(
    docs: DataFrame, targets_df: DataFrame, training_df: DataFrame
) -> DataFrame:
    """Return the digest and predicted lang of each target text identified as one of the training languages."""
    texts = docs.select("text", _text_digest())
    training_texts_df = bloom_semi_join(texts, training_df, "digest").dropDuplicates(
        ["digest"]
    )
    classifier = fit_identifier(
        materialize(lookup_join(training_df, training_texts_df, ["digest"]))
    )
    predicted_df = identify_languages(
        bloom_semi_join(texts, targets_df, "digest"), classifier
    )
    return (
        predicted_df.filter(~F.col("rejected"))
        .groupBy("digest")
        .agg(F.min("lang_pred").alias("lang"))
    )


def _build_piece_encoder(model_file: bytes, by_word: bool) -> TextEncoder:
    processor = SentencePieceProcessor(model_proto=model_file)
    # SentencePiece prepends a space to every string. A NUL sentinel absorbs it, and no piece contains NUL.
    n_prefix_tokens = len(processor.encode("\0"))

    def encode_words(words: list[str]) -> Iterator[list[int]]:
        return (
            ids[n_prefix_tokens:]
            for ids in processor.encode([f"\0{word}" for word in words], num_threads=1)
        )

    return TextEncoder(encode_words, by_word)
