"""Build training sequences from raw documents: language ID, quality filtering, near-duplicate removal and packing.

Each stage takes the session, the previous stage's output and the data directory. The first three filter rows without
modifying them; the last returns the placement of each document chunk in the packed sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from classmill.llm import jobs, language_id, simhash
from classmill.plans.lineage import materialize
from classmill.plans.skew import ensure_parallelism
from classmill.session import apply_defaults


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or matches none of the labelled languages.

    The result is empty if the input is empty or has no labelled text. Duplicate rows are kept or dropped together,
    and other columns pass through. Very long texts are evaluated in full, in chunks of a few megabytes.
    """
    apply_defaults(spark)
    docs = ensure_parallelism(docs)
    return language_id.drop_unknown_languages(
        docs, language_id.fit_identifier(docs.filter(~jobs.is_held_out()))
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short or repetitive, or tokenizes unlike prose in its language and script.

    Empty input produces empty output. Duplicate rows are kept or dropped together, and other columns pass through.
    Very long texts are evaluated in full, in chunks of a few megabytes.
    """
    apply_defaults(spark)
    return jobs.quality_rules().keep(ensure_parallelism(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping one row with the lowest doc_id per group.

    Null and empty texts are treated as duplicates of each other. Empty input produces empty output, and other columns
    pass through. Very long texts are fingerprinted in full, in chunks of a few megabytes.
    """
    apply_defaults(spark)
    return simhash.drop_near_duplicates(
        ensure_parallelism(docs), shingle_words=3, max_distance=3
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, treating null text as empty, and pack the chunks into sequences of 2,048 tokens.

    Very long texts are split into as many chunks as needed, and duplicate rows are each packed. Empty input produces
    empty output, and other columns are ignored.
    """
    apply_defaults(spark)
    return jobs.compute_piece_placements(ensure_parallelism(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage for the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
