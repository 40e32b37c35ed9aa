"""Exact edit-distance self-join that uses blocking to avoid comparing all pairs.

Texts within `k` edits differ in length by at most `k`, so a text's shorter matches can only be in its own length band
or the one below. Small bands of short texts are filtered with a trigram sketch. In all other bands, candidates must
also share a chunk: `k` edits cannot affect all `k + 1` disjoint chunks of a text, so at least one appears in the
matching text, shifted by at most `k` positions (Qin et al., "Efficient Exact Edit Similarity Query Processing with
the Asymmetric Signature Scheme", 2011). Longer texts use wider chunks, and each text is indexed by its rarest ones,
so shared boilerplate does not generate candidates.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.text import concat
from classmill.plans.lineage import (
    materialize,
    materialize_with_metrics,
    with_column_evaluated_once,
)
from classmill.plans.ranking import top_n
from classmill.plans.skew import lookup_join, ensure_parallelism, with_group_totals

# Up to this many texts per band, comparing sketches is cheaper than shuffling chunks to prune candidates.
LARGE_BAND_THRESHOLD = 1000
# Above this length most sketch bits are set, so the sketch no longer prunes anything.
MAX_SKETCH_TEXT_LENGTH = 250
NARROWEST_CHUNK, WIDEST_CHUNK = 5, 24
# Texts indexed by the same chunk are salted into tiles of about this size, which can run in separate tasks.
TEXTS_PER_TILE = 1000
SKETCH_COLUMNS = [f"sketch_{word}" for word in range(4)]


def edit_distance_self_join(
    df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    text_col: str,
    max_distance: int,
    crowded_band: int = LARGE_BAND_THRESHOLD,
) -> DataFrame:
    """Return all pairs of rows in the same group whose `text_col` values are within `max_distance` edits.

    The result has `group_cols`, `<key_col>_a` and `<key_col>_b` (smaller key first), and `distance` in code points.
    """
    records = materialize(
        df.select(
            *group_cols,
            key_col,
            F.col(text_col).alias("text"),
            F.monotonically_increasing_id().alias("id"),
        )
    )

    def with_suffix(suffix: str) -> DataFrame:
        return records.withColumnsRenamed(
            {column: f"{column}_{suffix}" for column in ("id", key_col, "text")}
        )

    pair_cols = f"{key_col}_a", f"{key_col}_b"
    return (
        generate_candidate_pairs(records, group_cols, max_distance, crowded_band)
        .join(with_suffix("a"), "id_a")
        .join(with_suffix("b"), [*group_cols, "id_b"])
        .select(
            *group_cols,
            F.least(*pair_cols).alias(pair_cols[0]),
            F.greatest(*pair_cols).alias(pair_cols[1]),
            F.levenshtein("text_a", "text_b", max_distance).alias("distance"),
        )
        .filter(F.col("distance") >= 0)
    )


def generate_candidate_pairs(
    records: DataFrame,
    group_cols: Sequence[str],
    max_distance: int,
    crowded_band: int = LARGE_BAND_THRESHOLD,
) -> DataFrame:
    """Return (`id_a`, `id_b`) pairs that may be within `max_distance` edits. `records` must have `id` and `text`."""
    texts = materialize(_with_blocking_features(records, group_cols, max_distance))
    band = F.col("band")
    needs_chunks = (F.col("count") > crowded_band) | (
        band > MAX_SKETCH_TEXT_LENGTH // (max_distance + 1)
    )
    bands = texts.groupBy("group", "band").count().filter(needs_chunks & (band > 1))
    # At this width every text in the band below has at least `max_distance + 1` chunks, and long texts have extras.
    width = F.least(
        band - 1,
        F.greatest(F.floor(band / 3), F.lit(NARROWEST_CHUNK)),
        F.lit(WIDEST_CHUNK),
    )
    chunked_bands, metrics = materialize_with_metrics(
        bands.select("group", "band", width.alias("width")), n=F.count("*")
    )
    index_texts = texts.withColumn("band", F.explode(F.array(band, band + 1)))
    candidates = _find_candidates_by_length(
        index_texts, texts, chunked_bands, max_distance
    )
    return (
        candidates.union(
            _find_candidates_by_chunk(index_texts, texts, chunked_bands, max_distance)
        )
        if metrics["n"]
        else candidates
    )


def _char_ngrams(width: Column | str) -> Column:
    """Return all character n-grams of length `width` in the `text` column, in order."""
    return F.regexp_extract_all("text", concat("(?s)(?=(.{", width, "}))."), 1)


def _with_blocking_features(
    records: DataFrame, group_cols: Sequence[str], max_distance: int
) -> DataFrame:
    """Compute each text's length, length band and 256-bit sketch, in which each trigram sets one bit."""

    def build_sketch_word(word_index: int) -> Column:
        word_bits = F.filter("bits", lambda bit: F.shiftright(bit, 6) == word_index)
        zero = F.lit(0).cast("bigint")
        one = F.lit(1).cast("bigint")
        return F.aggregate(
            word_bits,
            zero,
            lambda acc, bit: acc.bitwiseOR(F.call_function("shiftleft", one, bit)),
        )

    bit_positions = F.array_distinct(
        F.transform(
            _char_ngrams("3"),
            lambda trigram: F.pmod(F.hash(trigram), 64 * len(SKETCH_COLUMNS)),
        )
    )
    return with_column_evaluated_once(
        ensure_parallelism(records), "bits", bit_positions
    ).select(
        "id",
        "text",
        F.xxhash64(*group_cols).alias("group"),
        F.length("text").alias("length"),
        F.floor(F.length("text") / (max_distance + 1)).alias("band"),
        *(
            build_sketch_word(word_index).alias(column)
            for word_index, column in enumerate(SKETCH_COLUMNS)
        ),
    )


def _prune_candidates(pairs: DataFrame, max_distance: int) -> DataFrame:
    """Return the IDs of pairs that pass the length and sketch filters, where `a` precedes `b` by length, then ID."""
    length_diff = F.col("b.length") - F.col("a.length")
    is_ordered = (length_diff > 0) | (
        (length_diff == 0) & (F.col("a.id") < F.col("b.id"))
    )
    # An edit removes at most three trigrams, so it accounts for at most three bits set only in `b`.
    n_bits_only_in_b = reduce(
        add,
        (
            F.bit_count(F.col(f"b.{column}").bitwiseAND(F.bitwise_not(f"a.{column}")))
            for column in SKETCH_COLUMNS
        ),
    )
    is_candidate = (
        is_ordered
        & (length_diff <= max_distance)
        & (n_bits_only_in_b <= 3 * max_distance)
    )
    return pairs.filter(is_candidate).select(
        F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")
    )


def _find_candidates_by_length(
    index_texts: DataFrame,
    texts: DataFrame,
    chunked_bands: DataFrame,
    max_distance: int,
) -> DataFrame:
    """Find candidate pairs in unchunked bands. The join fan-out per row of `index_texts` is bounded."""
    unchunked_texts = texts.join(chunked_bands, ["group", "band"], "left_anti")
    return _prune_candidates(
        lookup_join(
            index_texts.alias("a"), unchunked_texts.alias("b"), ["group", "band"]
        ),
        max_distance,
    )


def _find_candidates_by_chunk(
    index_texts: DataFrame,
    texts: DataFrame,
    chunked_bands: DataFrame,
    max_distance: int,
) -> DataFrame:
    """Find pairs in `chunked_bands` where one text contains one of the other's rarest chunks at a nearby position."""
    width, position = F.col("width"), F.col("place")

    def explode_substrings(df: DataFrame, substrings: Column) -> DataFrame:
        exploded = df.join(chunked_bands, ["group", "band"]).select(
            "*", F.posexplode(substrings).alias("place", "piece")
        )
        return exploded.select(
            "id",
            "band",
            "width",
            "length",
            *SKETCH_COLUMNS,
            "place",
            F.xxhash64("group", "band", "piece").alias("piece"),
        )

    def bucketize(offset: Column) -> Column:
        return F.floor(offset / (2 * max_distance + 1))

    disjoint_chunks = F.regexp_extract_all("text", concat("(?s).{", width, "}"), 0)
    chunks = explode_substrings(index_texts, disjoint_chunks).withColumn(
        "place", position * width
    )
    chunks_with_frequency = with_group_totals(chunks, ["piece"], frequency=F.count("*"))
    signatures = materialize(
        top_n(
            chunks_with_frequency,
            ["id", "band"],
            ["frequency", "piece", "place"],
            max_distance + 1,
            "rarity",
        )
        .withColumn(
            "zone",
            F.explode(
                F.sequence(
                    bucketize(position - max_distance),
                    bucketize(position + max_distance),
                )
            ),
        )
        .withColumn(
            "tile",
            F.pmod(F.xxhash64("id"), F.ceil(F.col("frequency") / TEXTS_PER_TILE)),
        )
    )
    join_keys = ["piece", "zone", "tile"]
    ngrams = explode_substrings(texts, _char_ngrams(width)).withColumn(
        "zone", bucketize(position)
    )
    probes = lookup_join(
        ngrams, signatures.select(join_keys).distinct(), ["piece", "zone"]
    )
    pairs = lookup_join(probes.alias("b"), signatures.alias("a"), join_keys)
    aligned_pairs = pairs.filter(
        F.abs(F.col("a.place") - F.col("b.place")) <= max_distance
    )
    return _prune_candidates(aligned_pairs, max_distance).distinct()
