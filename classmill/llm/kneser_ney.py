"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), fitted in Spark and stored in sorted hash arrays.

    P(c | h) = weight(hc) + backoff(h) * P(c | h without its first character)

Text is normalized to lowercase letters and Unicode marks; each run of other characters collapses to a single space.

N-grams are never pruned, so the models grow with the corpus. Small models are broadcast in full. For larger ones, only
the n-grams of the most frequent contexts are broadcast. These cover most of any text; the rest are scored with joins.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.hashes import digest
from classmill.llm.arrays import (
    CHARACTER_START,
    to_code_points,
    factorize,
    map_characters,
    offsets_to_row_indices,
    row_sums,
    iter_text_chunks,
)
from classmill.llm.tasks import map_texts, cache_per_worker, sanitize_text
from classmill.plans.lineage import (
    materialize,
    run_concurrently,
    with_column_evaluated_once,
)
from classmill.plans.skew import lookup_join, with_group_totals

# Approximate alphabet size for the uniform distribution that unigrams back off to.
ALPHABET_SIZE = 150_000
MIN_BACKOFF = 1e-15
# One random odd multiplier per n-gram position.
HASH_FACTORS = np.random.default_rng(1998).integers(
    0, 2**64, 16, np.uint64
) | np.uint64(1)


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else ord(" ")
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Trailing zeros do not affect the hash."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column, factor in zip(ngrams.T, HASH_FACTORS):
        hashes += column * factor
    return hashes


def _ngrams_to_strings(ngrams: np.ndarray) -> pa.Array:
    return pa.array(
        ngrams.astype("<u4").view(f"<U{ngrams.shape[1]}").ravel(), pa.string()
    )


def _context() -> Column:
    return F.left("gram", F.length("gram") - 1)


def iter_character_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Extract all n-grams chunk by chunk, carrying the last n-gram over as context when a text spans chunks.

    Yields the row slice, the distinct n-grams as rows of code points, each character's n-gram index, and row offsets.
    """
    prefix = padding = " " * order
    for rows, chunk, continues in iter_text_chunks(texts, CHARACTER_START):
        padded_texts = [f"{prefix}{text} " for text in chunk.to_pylist()]
        if continues:
            padded_texts[-1] = padded_texts[-1][:-1]
        ngrams, ngram_ids, offsets = _extract_padded_ngrams(padded_texts, order)
        yield rows, ngrams, ngram_ids, offsets
        if not continues:
            prefix = padding
        elif offsets[-1] > offsets[-2]:
            prefix = "".join(map(chr, ngrams[ngram_ids[-1]]))


def _extract_padded_ngrams(
    padded_texts: list[str], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    code_points, offsets = to_code_points(padded_texts)
    symbols = map_characters(code_points, _normalize_character, np.uint32)
    is_space = symbols == ord(" ")
    is_predicted = np.append(False, ~(is_space[1:] & is_space[:-1]))
    keep_mask = is_predicted.copy()
    prefix_indices = offsets[:-1, None] + np.arange(order)
    keep_mask[prefix_indices], is_predicted[prefix_indices] = True, False
    windows = np.lib.stride_tricks.sliding_window_view(symbols[keep_mask], order)
    starts = np.flatnonzero(is_predicted[keep_mask]) - (order - 1)
    ngram_ids, n_distinct = factorize(_hash_ngrams(windows)[starts])
    distinct_starts = np.empty(n_distinct, np.int64)
    distinct_starts[ngram_ids] = starts
    return (
        windows[distinct_starts],
        ngram_ids,
        np.searchsorted(np.flatnonzero(is_predicted), offsets),
    )


@dataclass(frozen=True)
class HashArray:
    """A lookup table from n-gram to numeric value, stored as parallel arrays sorted by 64-bit n-gram hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, values: pd.Series, order: int) -> "HashArray":
        """Build a lookup table from a numeric Series indexed by strings of at most `order` characters."""
        hashes = _hash_ngrams(
            np.array(values.index.tolist(), f"<U{order}").view("<u4").reshape(-1, order)
        )
        sort_indices = np.argsort(hashes)
        return cls(hashes[sort_indices], values.to_numpy(np.float32)[sort_indices])

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        """Look up each row of code points by binary search, returning `default` for missing n-grams."""
        if not len(self.hashes):
            return np.full(len(ngrams), default)
        query_hashes = _hash_ngrams(ngrams)
        indices = np.minimum(
            np.searchsorted(self.hashes, query_hashes), len(self.hashes) - 1
        )
        return np.where(
            self.hashes[indices] == query_hashes, self.values[indices], default
        )


@dataclass(frozen=True)
class CharacterModel:
    """A character n-gram model for one language."""

    weights: HashArray
    backoffs: HashArray
    n_symbols: int

    @classmethod
    def of(cls, pdf: pd.DataFrame, order: int, n_symbols: int) -> "CharacterModel":
        """Build a model from `gram`, `context` and `weight` columns. Each included context must have all its rows."""
        backoffs = (1 - pdf.groupby("context")["weight"].sum()).clip(lower=MIN_BACKOFF)
        return cls(
            HashArray.of(pdf.set_index("gram")["weight"], order),
            HashArray.of(backoffs, order),
            n_symbols,
        )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last character."""
        probability = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for i in reversed(range(ngrams.shape[1])):
            probability = (
                self.weights.get(ngrams[:, i:], 0)
                + self.backoffs.get(ngrams[:, i:-1], 1) * probability
            )
        return -np.log2(probability)


@dataclass(frozen=True)
class InMemoryModels:
    """The broadcast models, sorted by language. Limited to the n-grams of `contexts`, or complete if that is None."""

    order: int
    by_language: dict[str, CharacterModel]
    contexts: HashArray | None

    def covers(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a mask of the n-grams that can be scored entirely in memory."""
        if self.contexts is None:
            return np.ones(len(ngrams), bool)
        return np.all(
            [self.contexts.get(ngrams[:, i:-1], 0) for i in range(self.order)], axis=0
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Compute the struct for `CharacterModels.with_scores`, summing bits over covered n-grams only."""
        bits = np.zeros((len(texts), len(self.by_language)))
        lengths = np.zeros(len(texts), np.int64)
        has_letter = np.zeros(len(texts), bool)
        for rows, ngrams, ngram_ids, offsets in iter_character_ngrams(
            texts, self.order
        ):
            is_covered = self.covers(ngrams)
            for lang_idx, model in enumerate(self.by_language.values()):
                bits[rows, lang_idx] += row_sums(
                    (model.bits(ngrams) * is_covered)[ngram_ids], offsets, np.float64
                )
            has_letter[rows] |= row_sums(
                map_characters(ngrams[:, -1], str.isalpha, bool)[ngram_ids],
                offsets,
                bool,
            )
            lengths[rows] += np.diff(offsets)
        text_bits = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * bits.shape[1], bits.ravel()
        )
        return pa.record_batch(
            {"bits": text_bits, "length": pa.array(lengths, mask=~has_letter)}
        ).to_struct_array()

    def uncovered(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count occurrences of each uncovered n-gram per text, given batches of `digest` and `text`."""
        for batch in batches:
            for rows, ngrams, ngram_ids, offsets in iter_character_ngrams(
                batch["text"], self.order
            ):
                is_uncovered = ~self.covers(ngrams)[ngram_ids]
                digests = batch["digest"][rows]
                pairs, counts = np.unique(
                    offsets_to_row_indices(offsets)[is_uncovered] * len(ngrams)
                    + ngram_ids[is_uncovered],
                    return_counts=True,
                )
                row, ngram_id = np.divmod(pairs, max(len(ngrams), 1))
                yield pa.record_batch(
                    {
                        "digest": digests.take(row),
                        "gram": _ngrams_to_strings(ngrams[ngram_id]),
                        "n": counts,
                    }
                )


@dataclass(frozen=True)
class CharacterModels:
    """Models for all languages: the full n-gram table (lang, gram, context, weight) and its broadcast subset."""

    weights: DataFrame
    held: InMemoryModels

    def with_scores(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the struct `output_col`: total `bits` of `text` per language, and `length` (null if it has no letters).

        Scores do not depend on how much of the models is broadcast. Fully broadcast models need no shuffle.
        """
        in_memory_models = self.held
        get_models = cache_per_worker(df.sparkSession, lambda: in_memory_models)
        scores = map_texts(
            "text",
            lambda texts: get_models().score(texts),
            "struct<bits: array<double>, length: long>",
        )
        scored_df = with_column_evaluated_once(df, output_col, scores)
        if in_memory_models.contexts is None:
            return scored_df
        join_key = f"{output_col}_digest"
        uncovered_col = f"{output_col}_more"
        uncovered_df = self._uncovered_bits(df, get_models).toDF(
            join_key, uncovered_col
        )
        joined_df = lookup_join(
            scored_df.withColumn(join_key, digest(sanitize_text("text"))),
            uncovered_df,
            [join_key],
            "left",
        )
        covered_bits = F.col(output_col)["bits"]
        bits = F.coalesce(
            F.zip_with(covered_bits, uncovered_col, lambda x, y: x + y), covered_bits
        )
        return joined_df.withColumn(
            output_col, F.col(output_col).withField("bits", bits)
        ).drop(join_key, uncovered_col)

    def _uncovered_bits(
        self, df: DataFrame, get_models: Callable[[], InMemoryModels]
    ) -> DataFrame:
        """Sum the per-language bits of uncovered n-grams by text digest. Fully covered texts are omitted."""
        texts_df = df.select(sanitize_text("text").alias("text")).withColumn(
            "digest", digest("text")
        )
        schema = f"{texts_df.select('digest').schema.toDDL()}, gram string, n long"
        counts_df = materialize(
            texts_df.mapInArrow(
                lambda batches: get_models().uncovered(batches), schema
            ).distinct()
        )
        totals = (
            F.sum(F.col("n") * F.col("bits")[lang_idx])
            for lang_idx in range(len(self.held.by_language))
        )
        scored_df = lookup_join(
            counts_df, self._gram_bits(counts_df.select("gram").distinct()), ["gram"]
        )
        return scored_df.groupBy("digest").agg(F.array(*totals))

    def _gram_bits(self, ngrams_df: DataFrame) -> DataFrame:
        """Compute `CharacterModel.bits` with joins. Every language has the empty context, so no score is missing."""
        suffixes = F.array(
            *(F.right("gram", F.lit(size + 1)) for size in range(self.held.order))
        )
        suffixes_df = ngrams_df.select(
            F.col("gram").alias("whole"), F.posexplode(suffixes).alias("step", "gram")
        )
        backoff = F.greatest(1 - F.sum("weight"), F.lit(MIN_BACKOFF))
        backoffs_df = self.weights.groupBy("context", "lang").agg(
            backoff.alias("backoff")
        )
        matched_df = lookup_join(
            suffixes_df.withColumn("context", _context()), backoffs_df, ["context"]
        )
        steps = F.sort_array(
            F.collect_list(
                F.struct("step", F.zeroifnull("weight").alias("weight"), "backoff")
            )
        )
        probability = F.aggregate(
            steps,
            F.lit(1 / ALPHABET_SIZE),
            lambda p, step: step["weight"] + step["backoff"] * p,
        )
        return (
            lookup_join(
                matched_df,
                self.weights.select("gram", "lang", "weight"),
                ["gram", "lang"],
                "left",
            )
            .groupBy("whole", "lang")
            .agg((-F.log2(probability)).alias("bits"))
            .groupBy(F.col("whole").alias("gram"))
            .agg(
                F.sort_array(F.collect_list(F.struct("lang", "bits")))["bits"].alias(
                    "bits"
                )
            )
        )


def fit_character_models(df: DataFrame, order: int, held_grams: int) -> CharacterModels:
    """Fit one model per `lang` on all of its `text`. Both columns must be non-null.

    The n-grams are counted and smoothed on the cluster. At most `held_grams` of them are collected and broadcast.
    """
    return fit_weighted_models(
        df.select("lang", "text", F.lit(1).alias("times")), ["times"], order, held_grams
    )[0]


def fit_weighted_models(
    df: DataFrame, weight_cols: Sequence[str], order: int, held_grams: int
) -> list[CharacterModels]:
    """Fit models as in `fit_character_models` for each column in `weight_cols`, using a single pass over the texts.

    Each weight multiplies the row's n-gram counts. A negative weight subtracts counts contributed by other rows.
    """
    counts_df = materialize(_count_ngrams(df, weight_cols, order))
    ngram_dfs = (
        counts_df.select("lang", "gram", F.col(name).alias("n")).where(F.col("n") > 0)
        for name in weight_cols
    )
    return run_concurrently(
        df.sparkSession,
        *(
            partial(_fit_smoothed_models, ngram_df, order, held_grams)
            for ngram_df in ngram_dfs
        ),
    )


def _fit_smoothed_models(
    longest: DataFrame, order: int, held_grams: int
) -> CharacterModels:
    counts_df = materialize(_with_continuation_counts(longest, order))
    counts_df = counts_df.withColumns({"size": F.length("gram"), "context": _context()})
    n1 = F.count_if(F.col("n") == 1) + 1
    n2 = F.count_if(F.col("n") == 2) + 1
    by_size_df = counts_df.groupBy("lang", "size").agg(
        (n1 / (n1 + 2 * n2)).alias("discount"), F.sum("n").alias("all")
    )
    by_context_df = counts_df.groupBy("lang", "context").agg(
        F.sum("n").alias("in_context")
    )
    joined_df = lookup_join(
        lookup_join(counts_df, by_size_df, ["lang", "size"]),
        by_context_df,
        ["lang", "context"],
    )
    weight = (F.col("n") - F.col("discount")) / F.col("in_context")
    rel_freq = F.col("n") / F.col("all")
    weights_df = materialize(
        joined_df.select(
            "lang", "gram", "context", weight.alias("weight"), rel_freq.alias("share")
        )
    )
    return CharacterModels(
        weights_df, _collect_in_memory_models(weights_df, order, held_grams)
    )


def _collect_in_memory_models(
    weights_df: DataFrame, order: int, held_grams: int
) -> InMemoryModels:
    """Collect the n-grams to broadcast. A context is included with all its n-grams in all languages, or omitted."""
    sizes = sorted(
        weights_df.groupBy("lang")
        .agg(F.count_if(F.col("context") == ""), F.count("*"))
        .collect()
    )
    if sum(ngram_count for _, _, ngram_count in sizes) <= held_grams:
        pdf, contexts = weights_df.drop("share").toArrow().to_pandas(), None
    else:
        ranked_df = with_group_totals(
            weights_df, ["context"], use=F.max("share")
        ).orderBy(F.desc("use"), "context")
        pdf = materialize(ranked_df.limit(held_grams)).toArrow().to_pandas()
        # Drop the last context, which the limit may have truncated.
        pdf = pdf[
            pdf["context"] != pdf["context"][pdf["use"] == pdf["use"].min()].max()
        ]
        contexts = HashArray.of(pdf.groupby("context").size(), order)
    models = {
        lang: CharacterModel.of(pdf[pdf["lang"] == lang], order, n_symbols)
        for lang, n_symbols, _ in sizes
    }
    return InMemoryModels(order, models, contexts)


def _count_ngrams(df: DataFrame, weight_cols: Sequence[str], order: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                for rows, ngrams, ngram_ids, offsets in iter_character_ngrams(
                    lang_batch["text"], order
                ):
                    columns = {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": _ngrams_to_strings(ngrams),
                    }
                    for name in weight_cols:
                        weights = np.repeat(
                            lang_batch[name][rows].to_numpy().astype(float),
                            np.diff(offsets),
                        )
                        columns[name] = np.bincount(ngram_ids, weights).astype(np.int64)
                    yield pa.record_batch(columns)

    schema = ", ".join(
        ["lang string", "gram string", *(f"{name} long" for name in weight_cols)]
    )
    partial_counts_df = df.select("lang", "text", *weight_cols).mapInArrow(
        count_partition, schema
    )
    return partial_counts_df.groupBy("lang", "gram").agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )


def _with_continuation_counts(longest: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams with their continuation counts (the number of distinct preceding characters)."""
    suffixes = F.array(
        *(F.right("gram", F.lit(size)) for size in range(2, order + 1))
    ).cast("array<string>")
    suffixes_df = longest.select("lang", F.explode(suffixes).alias("ending")).distinct()
    lower_order_df = suffixes_df.groupBy(
        "lang", F.substring("ending", 2, order).alias("gram")
    ).agg(F.count("*").alias("n"))
    return longest.unionByName(lower_order_df)
