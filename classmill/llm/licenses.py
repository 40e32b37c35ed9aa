"""License detection with built-in DataFrame functions: MinHash LSH finds candidates, shingle containment verifies them.

Each text is split into two-word shingles, grouped into sliding windows of `WINDOW` shingles with 50% overlap. Each
window has `N_BANDS` MinHash bands, which are joined against an index of all license template windows. The index is
small and is broadcast, so the corpus is not shuffled: only the passage around a collision is sent on for verification.

A three-word notice covers a quarter of a window, while a long header spans many. The number of rows per band is
therefore chosen per template: the largest for which a passage that would pass verification still collides with
probability at least `COLLISION_PROBABILITY`. Later band rows are computed only for windows that match on the first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classmill.llm.license_templates import LICENSES, TERMS, License
from classmill.llm.literals import string_table
from classmill.llm.tasks import sanitize_text
from classmill.plans.lineage import materialize_with_metrics, with_column_evaluated_once

# Matches runs of letters and digits; a version such as 2.0 counts as one word.
WORD_PATTERN = r"[\p{L}\p{N}]++(?:\.\d++)?"
# An SPDX tag or license field may list several licenses (`License: MIT OR Apache-2.0`). Each is tagged separately.
SPDX_TAG = "spdx-license-identifier:"
LICENSE_FIELD_PATTERN = r"""\blicen[cs]e["']?[ \t]*+[:=]"""
ADDITIONAL_LICENSE_PATTERN = rf"""(?:{SPDX_TAG}|\G(?!\A))[ \t("']*+[\w.+-]++(?: with [\w.-]++)?\)*+ (?:or|and) """
WINDOW, STRIDE = 8, 4
N_BANDS, MAX_BAND_ROWS = 32, 4
COLLISION_PROBABILITY = 0.999
# Limits the size of the broadcast index, which has at most `N_BANDS` rows per word.
MAX_TEMPLATE_CHARS = 500_000
SHINGLE_COLUMNS = [f"shingle_{slot}" for slot in range(WINDOW)]


def _words(lowercase_text: Column) -> Column:
    return F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0)


def _with_words(df: DataFrame) -> DataFrame:
    text = F.col("lower_case")
    tagged = F.regexp_replace(
        F.regexp_replace(text, LICENSE_FIELD_PATTERN, f"$0 {SPDX_TAG} "),
        ADDITIONAL_LICENSE_PATTERN,
        f"$0{SPDX_TAG} ",
    )
    words = _words(F.when(text.contains("licen"), tagged).otherwise(text))
    return with_column_evaluated_once(
        df.withColumn("lower_case", F.lower(sanitize_text("text"))), "words", words
    ).drop("lower_case")


def _shingles(words: Column) -> Column:
    n_shingles = F.greatest(F.size(words) - 1, F.lit(0))
    left_words = F.slice(words, 1, n_shingles)
    right_words = F.slice(words, 2, n_shingles)
    return F.array_distinct(
        F.zip_with(
            left_words, right_words, lambda left, right: F.concat_ws(" ", left, right)
        )
    )


def _window_bands(df: DataFrame, stride: int) -> DataFrame:
    """Explode `words` into one row per window and `band`, with the window's `start` and its shingle hashes.

    Exploding keeps this in generated code, which higher-order array functions would not. Windows that run past the
    end of the text are padded with the last shingle.
    """
    last_pos = F.size("words") - 2
    starts = F.sequence(
        F.lit(0), F.greatest(last_pos - WINDOW + stride, F.lit(0)), F.lit(stride)
    )
    windows = df.withColumn("start", F.explode(F.when(last_pos >= 0, starts)))
    positions = (F.least(F.col("start") + slot, last_pos) for slot in range(WINDOW))
    hashes = (
        F.xxhash64(F.get("words", pos), F.get("words", pos + 1)).alias(name)
        for name, pos in zip(SHINGLE_COLUMNS, positions)
    )
    hashed = windows.select("*", F.inline(F.array(F.struct(*hashes))))
    return hashed.withColumn(
        "band",
        F.explode(F.array(*(F.xxhash64(F.lit(band)) for band in range(N_BANDS)))),
    )


def _minhash(band_row: int) -> Column:
    return F.least(
        *(
            F.xxhash64(F.col(name).bitwiseXOR(F.col("band").bitwiseXOR(band_row)))
            for name in SHINGLE_COLUMNS
        )
    )


def rows_per_band(n_shingles: Column, min_containment: float) -> Column:
    """Return the rows per band for a template of `n_shingles`, or null if none reaches `COLLISION_PROBABILITY`.

    Alternate windows split a text into non-overlapping tiles. An occurrence of the template spans a bounded number of
    tiles, so by the pigeonhole principle one holds at least an equal share of the matching shingles. This gives a lower
    bound J on its Jaccard similarity to a template window; b bands of r rows collide with probability 1 - (1 - J^r)^b.
    """
    n_tiles = F.ceil((n_shingles - STRIDE - 1) / WINDOW) + 1
    min_shared = F.ceil(F.ceil(n_shingles * min_containment - 1e-9) / n_tiles)
    similarity = min_shared / (WINDOW + F.least(n_shingles, F.lit(WINDOW)) - min_shared)
    row_counts = range(1, MAX_BAND_ROWS + 1)
    return F.greatest(
        *(
            F.when(1 - (1 - similarity**r) ** N_BANDS >= COLLISION_PROBABILITY, r)
            for r in row_counts
        )
    )


def _build_templates(
    spark: SparkSession, licenses: Sequence[License], min_containment: float
) -> DataFrame:
    rows = [
        (*lic[:3], f"{lic.name} {lic.marks}", text)
        for lic in licenses
        for text in lic.wordings
    ]
    if not 0 < sum(len(row[-1]) for row in rows) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The wordings must have from 1 to {MAX_TEMPLATE_CHARS} characters in all"
        )
    table = string_table(spark, ["license", "family", "terms", "marks", "text"], rows)
    templates = _with_words(table.withColumnRenamed("row_no", "wording")).withColumns(
        {
            "shingles": _shingles(F.col("words")),
            "marks": F.array_intersect(_words(F.lower("marks")), "words"),
        }
    )
    templates, metrics = materialize_with_metrics(
        templates.withColumn(
            "n_rows", rows_per_band(F.size("shingles"), min_containment)
        ),
        unsure=F.min(F.when(F.isnull("n_rows"), F.col("text"))),
    )
    if metrics["unsure"] is not None:
        raise ValueError(
            f"At containment {min_containment}, the bands might miss {metrics['unsure']!r}"
        )
    return templates


def find_licenses(
    docs: DataFrame,
    licenses: Sequence[License] = LICENSES,
    min_containment: float = 0.8,
) -> DataFrame:
    """Return one row per doc_id and license detected anywhere in `text`: doc_id, license, terms and containment.

    Containment is the exact fraction of a template's distinct shingles found in the passage around a collision, which
    extends at least the template's length in both directions. Case, punctuation and line breaks are ignored. The shared
    shingles must include every word that identifies the license or its version. A match is dropped in favour of one
    from the same family with more shared shingles if it is partial or a subset of that match; ties are all kept. Rows
    with the same doc_id, including null, are treated as one document.
    """
    templates = _build_templates(docs.sparkSession, licenses, min_containment)
    minhashes = [
        F.when(F.col("n_rows") > row, _minhash(row)).alias(f"row_{row}")
        for row in range(MAX_BAND_ROWS)
    ]
    index = (
        _window_bands(templates, 1)
        .select("wording", F.size("words").alias("reach"), *minhashes)
        .distinct()
    )

    join_condition = _minhash(0) == F.col("row_0")
    hits = _window_bands(_with_words(docs.select("doc_id", "text")), STRIDE).join(
        F.broadcast(index), join_condition
    )
    for row in range(1, MAX_BAND_ROWS):
        is_match = F.isnull(f"row_{row}") | (_minhash(row) == F.col(f"row_{row}"))
        hits = with_column_evaluated_once(hits, "agrees", is_match).filter("agrees")

    # Align passages to a grid so a notice's many collisions deduplicate to a few passages, each verified once.
    passage_start = F.greatest(
        (F.floor(F.col("start") / F.col("reach")) - 1) * F.col("reach"), F.lit(0)
    ).cast("int")
    passage = F.array_join(
        F.slice("words", passage_start + 1, 3 * F.col("reach") + WINDOW), " "
    )
    candidates = hits.select("doc_id", "wording", passage.alias("passage")).distinct()
    shared = F.array_intersect("shingles", _shingles(F.split("passage", " ")))
    compared = with_column_evaluated_once(
        candidates.join(F.broadcast(templates), "wording"), "shared", shared
    )
    scored = compared.withColumn("containment", F.size("shared") / F.size("shingles"))
    missing_keywords = F.array_except(
        "marks", F.split(F.array_join("shared", " "), " ")
    )
    return _best_match_per_family(
        scored.filter(
            (F.col("containment") >= min_containment) & (F.size(missing_keywords) == 0)
        )
    )


def _best_match_per_family(matches: DataFrame) -> DataFrame:
    """Drop superseded matches within each document and license family, comparing at most one match per template."""

    def is_superseded_by(other_shared: Column) -> Column:
        is_subset = F.size(F.array_except("shared", other_shared)) == 0
        return (F.size(other_shared) > F.size("shared")) & (
            (F.col("containment") < 1) | is_subset
        )

    return (
        matches.groupBy("doc_id", "family", "license", "terms", "wording")
        .agg(F.max(F.struct("containment", "shared")).alias("best"))
        .select("*", "best.*")
        .withColumn(
            "rivals",
            F.collect_list("shared").over(Window.partitionBy("doc_id", "family")),
        )
        .filter(~F.exists("rivals", is_superseded_by))
        .groupBy("doc_id", "license", "terms")
        .agg(F.max("containment").alias("containment"))
    )


def scan_licenses(
    docs: DataFrame,
    licenses: Sequence[License] = LICENSES,
    min_containment: float = 0.8,
) -> DataFrame:
    """Summarize `find_licenses` for each input row: doc_id, sorted `licenses`, strictest terms and highest containment.

    A text that is null, empty or has no license notice gets no licenses, the terms `none` and a null containment.
    Duplicate rows produce duplicate results. Other columns are ignored, and empty input produces empty output.
    """
    summaries = (
        find_licenses(docs, licenses, min_containment)
        .groupBy(F.col("doc_id").alias("found_in"))
        .agg(
            F.sort_array(F.collect_list("license")).alias("licenses"),
            F.max_by("terms", F.array_position(F.lit(TERMS), F.col("terms"))).alias(
                "terms"
            ),
            F.max("containment").alias("containment"),
        )
    )
    return (
        docs.select("doc_id")
        .join(summaries, F.col("doc_id").eqNullSafe(F.col("found_in")), "left")
        .select(
            "doc_id",
            F.coalesce("licenses", F.array()).alias("licenses"),
            F.coalesce("terms", F.lit("none")).alias("terms"),
            "containment",
        )
    )
