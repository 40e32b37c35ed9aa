"""Importance resampling: sample the documents in a corpus that best match a set of target texts.

The corpus and target are each reduced to hashed word n-gram counts. A document's weight is the log likelihood ratio of
its n-grams under the target versus the corpus, computed from a lookup array of per-bucket log ratios. Taking the top k
by weight plus Gumbel noise samples without replacement in proportion to those likelihood ratios
(Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).

Log ratios and noise are fixed-point integers in thousandths of a nat, so results do not depend on summation order.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.llm.draws import DRAW_RANGE, random_draws
from classmill.llm.radix_sort import radix_ranks
from classmill.llm.tasks import map_texts, sanitize_text
from classmill.plans.lineage import materialize, materialize_with_metrics

PER_NAT = 1000
# Limits the size of the counts collected to the driver and of the log ratio array sent to tasks.
MAX_BUCKETS = 1 << 22
# Words consist of ASCII alphanumerics and non-ASCII bytes. This table lowercases ASCII and maps other bytes to spaces.
WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
# Texts are read in chunks of about 1 MiB that end on a word boundary.
STRETCH = re.compile(rb"(?s).{1,1048576}+[0-9A-Za-z\x80-\xff]*+")


class Features(NamedTuple):
    """Hashed n-gram features: all space-joined n-grams of 1 to `longest_run` words, bucketed by CRC-32."""

    longest_run: int = 1
    n_buckets: int = 10_000

    def of(self, text: pa.Buffer) -> Iterator[tuple[int, np.ndarray]]:
        """For each chunk of a UTF-8 text, yield its word count and the bucket indices of the n-grams ending in it."""
        previous_words = []
        for chunk in STRETCH.finditer(text):
            words = chunk[0].translate(WORD_BYTES).split()
            hashes = list(map(crc32, words))
            for ngram_size in range(2, self.longest_run + 1):
                window = previous_words[1 - ngram_size :] + words
                hashes += map(
                    crc32,
                    map(
                        b" ".join, zip(*(window[shift:] for shift in range(ngram_size)))
                    ),
                )
            previous_words = (previous_words + words[-self.longest_run :])[
                -self.longest_run :
            ]
            yield len(words), np.array(hashes, np.int64) % self.n_buckets


def bucket_counts(docs: DataFrame, features: Features) -> np.ndarray:
    """Count features per bucket over the full text of all documents. Each task pre-aggregates into one array."""
    if features.longest_run < 1 or not 1 <= features.n_buckets <= MAX_BUCKETS:
        raise ValueError(
            f"Features need runs of at least one word and 1 to {MAX_BUCKETS} buckets: {features}"
        )

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.n_buckets, np.int64)
        for text in (text for batch in batches for text in batch["text"]):
            for _, buckets in features.of(text.as_buffer()):
                np.add.at(counts, buckets, 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    partial_counts = docs.select(sanitize_text("text").alias("text")).mapInArrow(
        count_partition_features, "bucket long, n long"
    )
    merged_counts = partial_counts.groupBy("bucket").sum("n").toArrow()
    totals = np.zeros(features.n_buckets, np.int64)
    totals[merged_counts[0].to_numpy()] = merged_counts[1].to_numpy()
    return totals


def bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of target to corpus probability, with add-one smoothing."""
    smoothed_corpus = corpus_counts + 1
    smoothed_target = target_counts + 1
    ratios = (
        smoothed_target
        * float(smoothed_corpus.sum())
        / (smoothed_corpus * float(smoothed_target.sum()))
    )
    return np.floor(PER_NAT * np.log(ratios)).astype(np.int64)


def _importance_weights(features: Features, log_ratios: np.ndarray) -> Column:
    def compute_weights(texts: pa.Array) -> pa.Array:
        sums = np.zeros((3, len(texts)), np.int64)
        for row, text in enumerate(texts):
            for n_words, buckets in features.of(text.as_buffer()):
                sums[:, row] += n_words, len(buckets), log_ratios[buckets].sum()
        return pa.StructArray.from_arrays(
            list(sums), ["n_words", "n_features", "weight"]
        )

    return map_texts(
        "text", compute_weights, "n_words long, n_features long, weight long"
    )


def _gumbel_noise(seed: int) -> Column:
    (draw,) = random_draws(seed, 1)
    return F.floor(-PER_NAT * F.log(-F.log((draw + 0.5) / DRAW_RANGE)))


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    percent: float = 10,
    min_words: int = 20,
    seed: int = 2024,
    features: Features = Features(),
) -> DataFrame:
    """Return each document's doc_id, n_words, n_features, weight and score, plus a 1-based `rank` if it is sampled.

    Among documents with at least `min_words` words, the top `percent` by score are sampled, rounded down. Ties are
    broken by ascending doc_id, nulls last. Features come from the `text` column of both tables; other columns are
    ignored. A null or empty text has no features and a weight of 0. Long texts are read in full, in chunks of about
    1 MiB. Rows are not deduplicated, so duplicates count separately and get consecutive ranks. An empty corpus produces
    empty output, and an empty target is treated as a uniform distribution over buckets.
    """
    if not 0 <= percent <= 100:
        raise ValueError(
            f"The percentage to draw must lie between 0 and 100: {percent}"
        )
    log_ratios = bucket_log_ratios(
        bucket_counts(docs, features), bucket_counts(target, features)
    )
    weighted = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        _importance_weights(features, log_ratios).alias("sums"),
    )
    is_candidate = F.col("n_words") >= min_words
    scored, metrics = materialize_with_metrics(
        weighted.select("doc_id", "sums.*").withColumn(
            "score", F.col("weight") + _gumbel_noise(seed)
        ),
        n_candidates=F.count_if(is_candidate),
    )
    ranked = radix_ranks(
        scored.filter(is_candidate),
        [F.bitwise_not("score"), F.isnull("doc_id"), F.zeroifnull("doc_id")],
    )
    is_sampled = F.col("rank") <= int(percent * metrics["n_candidates"] // 100)
    candidates = ranked.withColumn("rank", F.when(is_sampled, F.col("rank")))
    return candidates.unionByName(
        scored.filter(~is_candidate), allowMissingColumns=True
    )


def select_sampled_documents(docs: DataFrame, ranks: DataFrame) -> DataFrame:
    """Filter `docs` to the rows whose doc_id was sampled by `importance_ranks`."""
    # Materialize the ids so Spark knows their actual size. If it can broadcast them, the texts are not shuffled.
    sampled_ids = materialize(
        ranks.filter(F.isnotnull("rank")).select("doc_id").distinct()
    )
    return docs.join(
        sampled_ids, docs["doc_id"].eqNullSafe(sampled_ids["doc_id"]), "left_semi"
    )
