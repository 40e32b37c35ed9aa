"""Cluster each prompt's answers into themes: cosine k-means over word weights, for all prompts at once.

Prompts with more answers need more iterations, so answers are never shuffled between iterations. A small prompt is
clustered within one task. A larger one is split into blocks that stay on the executors: each iteration aggregates their
word weights into theme centroids, and sends each block the centroid entries for its own words. No word is dropped.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classmill.functions.text import terms
from classmill.operators.answers import ANSWER_KEY, PROMPT_KEY, answered
from classmill.plans.blocks import map_blocks, pinned, join_block_parameters
from classmill.plans.groups import map_whole_groups
from classmill.plans.lineage import (
    materialize,
    materialize_with_metrics,
    with_column_evaluated_once,
)
from classmill.plans.ranking import top_n
from classmill.plans.skew import lookup_join, with_group_totals

THEME_KEY = [*PROMPT_KEY, "theme"]
WORD_KEY = [*PROMPT_KEY, "word"]
BLOCK_KEY = [*PROMPT_KEY, "block"]
N_KEYWORDS = 3
# Number of the catch-all theme for answers that share no word with any other theme.
OTHER = 0
# Round sums to this many decimals so that ties do not depend on floating-point summation order.
DECIMALS = 9
# Approximate maximum number of words from one prompt's answers per task.
BLOCK_WORDS = 1_000_000

PROMPT_SCHEMA = "assignment_id bigint, path string, prompt_idx int"
THEME_ASSIGNMENT_SCHEMA = (
    f"{PROMPT_SCHEMA}, login string, theme string, similarity double, keywords string"
)
BLOCK_SCHEMA = f"""{PROMPT_SCHEMA}, block bigint, login array<string>, theme array<string>, words array<string>,
    lengths array<int>, codes array<int>, weights array<double>"""
ITERATION_SCHEMA = f"""{PROMPT_SCHEMA}, block bigint, theme array<string>, similarity array<double>, moved boolean,
    masses array<struct<theme: string, word: string, weight: double>>"""


def response_themes(
    answers: DataFrame,
    n_themes: int = 5,
    n_examples: int = 3,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return each answer with its `theme_no` (1 is the largest), `keywords`, `theme_size` and centroid `similarity`.

    `is_example` flags the `n_examples` most representative answers per theme. `block_words` only affects partitioning.
    """
    if n_themes < 1:
        raise ValueError("At least one theme is needed")
    texts = materialize(_tokenize(answered(answers).select(*ANSWER_KEY, "answer_text")))
    clustered = texts.drop("words").join(
        _assign_themes(texts, n_themes, block_words), ANSWER_KEY, "left"
    )
    clustered = materialize(
        clustered.fillna({"theme": "", "similarity": 0.0, "keywords": ""})
    )
    examples = top_n(
        clustered, THEME_KEY, [F.desc("similarity"), "login"], n_examples, "example_no"
    )
    return (
        lookup_join(clustered, _summarize_themes(clustered), THEME_KEY)
        .join(examples.select(*ANSWER_KEY, "example_no"), ANSWER_KEY, "left")
        .withColumn("is_example", F.isnotnull("example_no"))
        .select(
            *ANSWER_KEY,
            "theme_no",
            "keywords",
            "theme_size",
            "similarity",
            "is_example",
            "answer_text",
        )
    )


def _tokenize(texts: DataFrame) -> DataFrame:
    """Add each answer's distinct `words`, removing stop words unless nothing would remain (e.g. a plain "no")."""
    remover = StopWordsRemover(inputCol="terms", outputCol="words", caseSensitive=True)
    tokenized = remover.transform(
        with_column_evaluated_once(
            texts, "terms", F.array_distinct(terms("answer_text"))
        )
    )
    words = F.when(F.array_size("words") > 0, F.col("words")).otherwise(F.col("terms"))
    return tokenized.withColumn("words", words).drop("terms")


def _assign_themes(texts: DataFrame, n_themes: int, block_words: int) -> DataFrame:
    """Return the `theme`, `keywords` and centroid `similarity` for each answer with at least one word."""
    n_blocks = F.ceil(F.sum(F.array_size("words")) / block_words)
    is_large = F.col("n_blocks") > 1
    sizes = texts.groupBy(*PROMPT_KEY).agg(
        F.count("*").alias("n_answers"), n_blocks.alias("n_blocks")
    )
    sizes, metrics = materialize_with_metrics(
        sizes, n_blocks=F.sum(F.when(is_large, F.col("n_blocks")))
    )
    texts = texts.drop("answer_text")
    small_prompts = lookup_join(
        texts.where(F.array_size("words") > 0), sizes.where(~is_large), PROMPT_KEY
    )
    clustered = map_whole_groups(
        small_prompts,
        PROMPT_KEY,
        lambda pdf: _cluster_prompts_local(pdf, n_themes),
        THEME_ASSIGNMENT_SCHEMA,
    )
    if metrics["n_blocks"]:
        sizes = materialize(sizes.where(is_large))
        word_weights = materialize(
            _compute_word_weights(lookup_join(texts, sizes, PROMPT_KEY, "left_semi"))
        )
        members = lookup_join(_seed_themes(word_weights, n_themes), sizes, PROMPT_KEY)
        members = members.withColumn(
            "block", F.pmod(F.xxhash64("login"), F.col("n_blocks"))
        )
        clustered = clustered.unionByName(
            _cluster_blocks(members.drop("n_answers", "n_blocks"), metrics["n_blocks"])
        )
    return clustered.dropDuplicates(ANSWER_KEY)


class _SparseVectors(NamedTuple):
    """Sparse answer vectors, stored as concatenated word `codes` and `weights`. Every vector must be non-empty."""

    lengths: np.ndarray
    codes: np.ndarray
    weights: np.ndarray

    def masses(self, is_member: np.ndarray) -> np.ndarray:
        """Sum each word's weight over the selected answers, returning NaN for words that none of them contain."""
        sums = np.bincount(self.codes, self.weights * is_member.repeat(self.lengths))
        return np.where(sums > 0, sums, np.nan)

    def nearest(
        self, themes: np.ndarray, centroids: Iterable[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each answer's nearest centroid (1-based, or `OTHER` if none shares a word) and cosine similarity.

        Ties go to the current assignment in `themes`, otherwise to the last centroid. An answer therefore only moves
        to a strictly more similar centroid, which increases the prompt's total similarity and guarantees convergence.
        """
        offsets = self.lengths.cumsum() - self.lengths
        best = np.full(len(themes), OTHER)
        similarity = np.full(len(themes), -1.0)
        is_unknown = np.ones(len(self.codes), bool)
        for theme_id, centroid in enumerate(centroids, start=1):
            is_shared = (~np.isnan(centroid))[self.codes]
            is_unknown &= ~is_shared
            cosine = np.add.reduceat(
                self.weights * np.nan_to_num(centroid)[self.codes], offsets
            ).round(DECIMALS)
            is_better = (cosine > similarity) | (cosine == similarity) & (
                best != themes
            )
            is_better &= np.logical_or.reduceat(is_shared, offsets)
            best[is_better], similarity[is_better] = theme_id, cosine[is_better]
        stays_unassigned = (
            (themes == OTHER)
            & (similarity <= 0)
            & np.logical_or.reduceat(is_unknown, offsets)
        )
        best[stays_unassigned], similarity[stays_unassigned] = OTHER, 0.0
        return best, similarity


def _cluster_prompts_local(texts: pd.DataFrame, n_themes: int) -> pd.DataFrame:
    """Run k-means in memory on whole prompts, weighted and seeded as in `_compute_word_weights` and `_seed_themes`."""
    prompt_ids = texts.groupby(PROMPT_KEY, sort=False).ngroup().to_numpy()
    lengths = texts["words"].map(len).to_numpy()
    offsets = lengths.cumsum() - lengths
    # Each code identifies a (prompt, word) pair. Within a prompt, codes follow the sort order of the words.
    word_ids, vocabulary = pd.factorize(
        np.concatenate(texts["words"].to_list()), sort=True
    )
    codes, pairs = pd.factorize(
        prompt_ids.repeat(lengths) * len(vocabulary) + word_ids, sort=True
    )
    prompt_by_code = pairs // len(vocabulary)
    words = vocabulary[pairs % len(vocabulary)]
    doc_freq = np.bincount(codes)[codes]
    idf = np.log((texts["n_answers"].to_numpy().repeat(lengths) + 1) / doc_freq)
    vectors = _SparseVectors(
        lengths,
        codes,
        idf / np.sqrt(np.add.reduceat(idf * idf, offsets)).repeat(lengths),
    )
    is_top_word = doc_freq * idf == np.maximum.reduceat(doc_freq * idf, offsets).repeat(
        lengths
    )
    top_word_codes = np.maximum.reduceat(codes * is_top_word, offsets)
    seeds = np.sort(
        _top_codes_by_weight(np.bincount(top_word_codes), prompt_by_code, n_themes)
    )
    theme_by_code = np.full(len(words), OTHER)
    theme_by_code[seeds] = _positions_within_groups(prompt_by_code[seeds]) + 1
    theme_ids = range(1, theme_by_code.max() + 1)

    def compute_centroids(themes: np.ndarray) -> Iterator[np.ndarray]:
        for theme_id in theme_ids:
            weight_sums = vectors.masses(themes == theme_id).round(DECIMALS)
            yield weight_sums / np.sqrt(
                np.bincount(prompt_by_code, np.nan_to_num(weight_sums) ** 2)
            )[prompt_by_code]

    prev_themes, themes = None, theme_by_code[top_word_codes]
    while not np.array_equal(prev_themes, themes):
        prev_themes, (themes, similarity) = themes, vectors.nearest(
            themes, compute_centroids(themes)
        )
    theme_names, keywords = np.full(
        (2, prompt_ids.max() + 1, theme_ids.stop), "", object
    )
    theme_names[prompt_by_code[seeds], theme_by_code[seeds]] = words[seeds]
    for theme_id in theme_ids:
        top_codes = _top_codes_by_weight(
            vectors.masses(themes == theme_id).round(DECIMALS),
            prompt_by_code,
            N_KEYWORDS,
        )
        parts = np.where(
            _positions_within_groups(prompt_by_code[top_codes]) > 0,
            ", " + words[top_codes],
            words[top_codes],
        )
        np.add.at(keywords[:, theme_id], prompt_by_code[top_codes], parts)
    result = {
        "theme": theme_names[prompt_ids, themes],
        "similarity": similarity,
        "keywords": keywords[prompt_ids, themes],
    }
    return texts[ANSWER_KEY].assign(**result)


def _positions_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its group. `group_ids` must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


def _top_codes_by_weight(
    weights: np.ndarray, group_ids: np.ndarray, n: int
) -> np.ndarray:
    """Return each group's top `n` codes with positive weight, by descending weight. Ties go to the lower code."""
    codes = np.flatnonzero(weights > 0)
    codes = codes[np.lexsort((-weights[codes], group_ids[codes]))]
    return codes[_positions_within_groups(group_ids[codes]) < n]


def _compute_word_weights(texts: DataFrame) -> DataFrame:
    """Compute each word's L2-normalized IDF `weight`. An answer's initial `theme` is its top word by count * IDF."""
    tokens = texts.select(*ANSWER_KEY, F.explode("words").alias("word"))
    sizes = texts.groupBy(*PROMPT_KEY).agg(F.count("*").alias("n_answers"))
    frequencies = lookup_join(tokens.groupBy(*WORD_KEY).count(), sizes, PROMPT_KEY)
    idf = F.log((F.col("n_answers") + 1) / F.col("count"))
    answer_window = Window.partitionBy(*ANSWER_KEY)
    return lookup_join(tokens, frequencies, WORD_KEY).select(
        *ANSWER_KEY,
        "word",
        (idf / F.sqrt(F.sum(idf * idf).over(answer_window))).alias("weight"),
        F.max_by("word", F.struct(F.col("count") * idf, "word"))
        .over(answer_window)
        .alias("theme"),
    )


def _seed_themes(word_weights: DataFrame, n_themes: int) -> DataFrame:
    """Keep the `n_themes` most common initial themes and set the rest to ''. Co-occurring words seed only one theme."""
    sizes = (
        word_weights.where(F.col("word") == F.col("theme")).groupBy(*THEME_KEY).count()
    )
    top_themes = top_n(sizes, PROMPT_KEY, [F.desc("count"), "theme"], n_themes, "place")
    theme = F.when(F.isnotnull("place"), F.col("theme")).otherwise("")
    return (
        lookup_join(word_weights, materialize(top_themes), THEME_KEY, "left")
        .withColumn("theme", theme)
        .select(word_weights.columns)
    )


def _compute_centroid_sums(members: DataFrame) -> DataFrame:
    """Compute each theme's unnormalized centroid by summing word weights over its answers."""
    by_word = members.where(F.col("theme") != "").groupBy(*THEME_KEY, "word")
    return by_word.agg(F.round(F.sum("weight"), DECIMALS).alias("mass"))


def _cluster_blocks(members: DataFrame, n_blocks: int) -> DataFrame:
    """Run distributed k-means on prompts that span multiple blocks. Converged prompts skip later iterations."""
    # Use roughly one task per block, because multiple blocks in one file would be read as a single batch.
    blocks = (
        members.repartition(n_blocks, *BLOCK_KEY)
        .groupBy(*BLOCK_KEY)
        .applyInPandas(_pack_block, BLOCK_SCHEMA)
    )
    blocks = materialize(blocks)
    vocabulary = materialize(
        blocks.select(*BLOCK_KEY, F.posexplode("words").alias("code", "word"))
    )
    state = materialize(
        map_blocks(blocks.drop("login"), _build_block_state, ITERATION_SCHEMA)
    )
    converged = {}
    with pinned(blocks.drop("login", "theme"), BLOCK_KEY, n_blocks) as vectors:
        while True:
            inputs = join_block_parameters(
                vectors,
                BLOCK_KEY,
                state.select(*BLOCK_KEY, "theme"),
                _get_block_centroids(state, vocabulary),
            )
            state = map_blocks(inputs, _reassign_themes, ITERATION_SCHEMA)
            state, metrics = materialize_with_metrics(
                state, any_moved=F.bool_or("moved"), n_left=F.count("*")
            )
            if not metrics["any_moved"]:
                converged[metrics["n_left"]] = state
                break
            active_prompts = state.where("moved").select(PROMPT_KEY).distinct()
            # Among iterations with equal block counts, only the last has converged prompts, so overwrite the others.
            converged[metrics["n_left"]] = lookup_join(
                state, active_prompts, PROMPT_KEY, "left_anti"
            )
            state = lookup_join(state, active_prompts, PROMPT_KEY, "left_semi")
    state = materialize(reduce(DataFrame.unionByName, converged.values()))
    clustered = join_block_parameters(
        blocks.select(*BLOCK_KEY, "login"), BLOCK_KEY, state
    )
    clustered = clustered.select(
        *PROMPT_KEY, F.inline(F.arrays_zip("login", "theme", "similarity"))
    )
    return lookup_join(clustered, _extract_keywords(state), THEME_KEY, "left")


def _pack_block(members: pd.DataFrame) -> pd.DataFrame:
    """Pack a block's answer vectors into a single row."""
    members = members.sort_values(["login", "word"])
    (codes, words), answers = pd.factorize(members["word"]), members.drop_duplicates(
        "login"
    )
    block = {name: members[name].iloc[0] for name in BLOCK_KEY}
    block |= {
        "login": answers["login"].to_numpy(),
        "theme": answers["theme"].to_numpy(),
        "words": words.to_numpy(),
    }
    vectors = _SparseVectors(
        np.bincount(pd.factorize(members["login"])[0]),
        codes,
        members["weight"].to_numpy(),
    )
    return pd.DataFrame(
        [block | {name: values.tolist() for name, values in vectors._asdict().items()}]
    )


def _build_block_state(block: dict, similarity: np.ndarray | None = None) -> dict:
    """Return a block's themes and partial centroid sums. `moved` is true unless a final `similarity` is given."""
    vectors = _SparseVectors(*(block[name] for name in _SparseVectors._fields))
    partial_sums = []
    for theme in sorted({*block["theme"]} - {""}):
        sums = vectors.masses(block["theme"] == theme)
        partial_sums += [
            (theme, word, weight)
            for word, weight in zip(block["words"][sums > 0], sums[sums > 0].tolist())
        ]
    state = {
        "similarity": similarity,
        "moved": similarity is None,
        "masses": partial_sums,
    }
    return {name: block[name] for name in [*BLOCK_KEY, "theme"]} | state


def _get_block_centroids(state: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return normalized centroid entries for each block's words, as arrays `offer` (theme), `code`, `pull` (weight)."""
    centroid_sums = _compute_centroid_sums(
        state.select(*PROMPT_KEY, F.inline("masses"))
    )
    centroids = with_group_totals(
        centroid_sums, THEME_KEY, length=F.sqrt(F.sum(F.col("mass") ** 2))
    )
    entry = F.struct(
        F.col("theme").alias("offer"),
        "code",
        (F.col("mass") / F.col("length")).alias("pull"),
    )
    by_block = vocabulary.join(centroids.hint("merge"), WORD_KEY).groupBy(*BLOCK_KEY)
    return by_block.agg(F.collect_list(entry).alias("all")).select(
        *BLOCK_KEY, "all.offer", "all.code", "all.pull"
    )


def _reassign_themes(block: dict) -> dict:
    """Assign each answer in a block to its nearest centroid."""
    theme_names = pd.Index(["", *sorted({*block["offer"]})])
    entry_themes = theme_names.get_indexer(block["offer"])
    prev_themes = theme_names.get_indexer(block["theme"])

    def build_centroid(theme_id: int) -> np.ndarray:
        weights = np.full(len(block["words"]), np.nan)
        weights[block["code"][entry_themes == theme_id]] = block["pull"][
            entry_themes == theme_id
        ]
        return weights

    vectors = _SparseVectors(*(block[name] for name in _SparseVectors._fields))
    themes, similarity = vectors.nearest(
        prev_themes, map(build_centroid, range(1, len(theme_names)))
    )
    return _build_block_state(
        block | {"theme": theme_names[themes].to_numpy()},
        similarity if (themes == prev_themes).all() else None,
    )


def _extract_keywords(state: DataFrame) -> DataFrame:
    """Return the highest-weighted words of each theme's centroid."""
    centroid_sums = _compute_centroid_sums(
        state.select(*PROMPT_KEY, F.inline("masses"))
    )
    top_words = top_n(
        centroid_sums, THEME_KEY, [F.desc("mass"), "word"], N_KEYWORDS, "place"
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy(*THEME_KEY).agg(
        F.array_join(sorted_words, ", ").alias("keywords")
    )


def _summarize_themes(clustered: DataFrame) -> DataFrame:
    """Count the answers in each theme and number the themes by descending size."""
    is_other = F.col("theme") == ""
    size_window = Window.partitionBy(*PROMPT_KEY).orderBy(
        is_other, F.desc("theme_size"), "theme"
    )
    return (
        clustered.groupBy(*THEME_KEY)
        .agg(F.count("*").alias("theme_size"))
        .withColumn(
            "theme_no",
            F.when(is_other, OTHER).otherwise(F.row_number().over(size_window)),
        )
    )
