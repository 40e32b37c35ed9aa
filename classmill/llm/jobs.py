"""Runnable jobs. Each applies one operator, with its production settings, to a full table in the data directory."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.llm import (
    chats,
    importance,
    language_id,
    licenses,
    packing,
    sentence_pieces,
    sharding,
    simhash,
    token_files,
    url_filter,
)
from classmill.llm.fill_in_middle import fill_in_middle, restore_text
from classmill.llm.literals import string_table
from classmill.llm.multi_index import MAX_CENTROIDS, SAMPLE_SIZE, MultiIndex
from classmill.llm.quality import TRAINING_TEXTS, QualityRules
from classmill.llm.tasks import repartition_small_scan
from classmill.llm.tokenizing import ID_TYPE, vocabulary_path
from classmill.plans.lineage import materialize, make_scratch_path
from classmill.plans.skew import ensure_parallelism
from classmill.session import apply_defaults
from classmill.sinks.output import Output

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 2048
# Default URL rules as (host, path, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(_read_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, which is excluded from training and used for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on the labels of three quarters of the corpus."""
    docs = _read_documents(spark, data_dir)
    predictions = language_id.identify_languages(
        docs, language_id.fit_identifier(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Compute each document's SimHash fingerprint and the smallest doc_id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def compute_piece_placements(
    docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize and pack the given documents, returning the same schema as `packed_pieces`."""
    pieces = packing.tokenize_and_split(
        docs, vocabulary_path(BYTE_VOCABULARY, tokenizer_dir), capacity, end_id=0
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack all documents into training sequences, and return each piece's placement and token id checksum."""
    return compute_piece_placements(
        _read_documents(spark, data_dir), tokenizer_dir, capacity
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with a SentencePiece model, and return digests of the ids and decoded text."""
    model = sentence_pieces.PieceModel.read(
        vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    return sentence_pieces.round_trip(_read_documents(spark, data_dir), model).select(
        "doc_id",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def arrow_token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_bytes: int = token_files.SHARD_BYTES,
) -> DataFrame:
    """Write all documents' token ids as Arrow shards, then read them back to return each document's location and checksum.

    The shards and their manifest are written to a new `tokens-...` subdirectory of the output directory.
    """
    vocab_path = vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    parent_dir = out_dir or make_scratch_path(spark, "output")
    docs = _read_table(spark, data_dir, "documents")
    tokens_dir = token_files.write_token_files(
        docs,
        parent_dir,
        vocab_path,
        end_id=1,
        sequence_length=sequence_length,
        shard_bytes=shard_bytes,
    )
    return (
        token_files.read_documents(spark, tokens_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def nearest_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    query_step: int = 50,
    k: int = 5,
    recall: float = 0.97,
    max_centroids: int = MAX_CENTROIDS,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours, by cosine, of each embedding whose vec_id is divisible by `query_step`.

    The number of search candidates is tuned to reach the target `recall` on a sample of the queries. Each of the two
    vector subspaces gets at most `max_centroids` centroids, fitted on a sample of `sample_size` vectors.
    """
    vectors = _read_table(spark, data_dir, "embeddings")
    index = MultiIndex(vectors, sample_size, max_centroids=max_centroids)
    queries = vectors.filter(F.col("vec_id") % query_step == 0)
    return index.search(queries, k, index.candidates_for_recall(queries, k, recall))


def chat_transcripts(
    spark: SparkSession,
    data_dir: str,
    *,
    trained_role: str = "assistant",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render logged conversations as ChatML with loss spans, dropping duplicates and prefixes of longer conversations.

    A conversation with more than `turns_per_part` turns is split into rows whose texts concatenate to the full transcript.
    """
    return chats.format_chats(
        _read_table(spark, data_dir, "conversations"), trained_role, turns_per_part
    )


def quality_rules(
    tokenizer_dir: str | None = None, training_texts: int = TRAINING_TEXTS
) -> QualityRules:
    """Build the quality rules used by `document_quality`."""
    vocab_paths = (
        vocabulary_path(name, tokenizer_dir)
        for name in (PIECE_VOCABULARY, BYTE_VOCABULARY)
    )
    return QualityRules(*vocab_paths, training_texts=training_texts)


def document_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    training_texts: int = TRAINING_TEXTS,
) -> DataFrame:
    """Compute each document's word statistics and tokenizer fertility, and report whether it is kept or why it is rejected.

    The language of unlabelled documents is predicted by a classifier trained on `training_texts` texts per language.
    """
    return quality_rules(tokenizer_dir, training_texts).judge(
        _read_documents(spark, data_dir)
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules_table: str | None = None,
    default_verdict: str = "allow",
) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL.

    `rules_table` is the path to a Parquet table of host, path and verdict. If it is not set, the default rules apply.
    """
    pages = _read_table(spark, data_dir, "pages")
    default_rules = string_table(spark, ["host", "path", "verdict"], URL_RULES)
    rules = spark.read.parquet(rules_table) if rules_table else default_rules
    return url_filter.apply_url_rules(pages, rules, default_verdict)


def document_licenses(
    spark: SparkSession, data_dir: str, *, min_containment: float = 0.8
) -> DataFrame:
    """Detect the licenses declared in each document and report the most restrictive terms among them."""
    docs = repartition_small_scan(_read_table(spark, data_dir, "documents"))
    return licenses.scan_licenses(docs, min_containment=min_containment)


def importance_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    target_table: str = "benchmark",
    percent: float = 10,
    min_words: int = 20,
    longest_run: int = 1,
    n_buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Compute each document's importance weight against the target table, and rank the sampled documents.

    If `out_dir` is set, the sampled documents are written to its `sample` table.
    """
    docs = _read_documents(spark, data_dir)
    target = _read_table(spark, data_dir, target_table)
    features = importance.Features(longest_run, n_buckets)
    ranks = importance.importance_ranks(
        docs, target, percent, min_words, seed, features
    )
    if out_dir:
        Output(spark, out_dir).table("sample").replace(
            importance.select_sampled_documents(docs, ranks)
        )
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")


def infill_examples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    unit: str = "line",
    percent: int = 100,
    suffix_first_percent: int = 50,
    seed: int = 7,
) -> DataFrame:
    """Build fill-in-the-middle training examples, and return digests of each transformed and restored text.

    If `out_dir` is set, the transformed texts are written to its `examples` table.
    """
    examples = fill_in_middle(
        _read_documents(spark, data_dir), unit, percent, suffix_first_percent, seed
    )
    if out_dir:
        examples = Output(spark, out_dir).table("examples").replace(examples)
    digests = {
        "output_sha256": F.sha2("output", 256),
        "restored_sha256": F.sha2(restore_text(), 256),
    }
    return examples.withColumns(digests).drop("output")


def document_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_shards: int = 40,
    target_bytes: int | None = None,
    dimensions: str = "lang source",
) -> DataFrame:
    """Assign documents to shards of near-equal size, clustered by length and metadata.

    `target_bytes`, the target size per shard, overrides `n_shards`. If `out_dir` is set, the documents are written to a
    new `shards-...` subdirectory. Once that write completes, the `manifest` table records the subdirectory in its
    `folder` column, along with each shard's counts and checksum.
    """
    docs = _read_table(spark, data_dir, "documents")
    sizing_options = (
        {"n_shards": n_shards}
        if target_bytes is None
        else {"target_bytes": target_bytes}
    )
    assignments = sharding.assign_shards(docs, dimensions.split(), **sizing_options)
    if out_dir:
        output = Output(spark, out_dir)
        shards_dir = f"shards-{uuid.uuid4().hex}"
        assignments = materialize(assignments)
        sharding.write_shards(docs, assignments, output.path(shards_dir))
        output.table("manifest").replace(
            sharding.shard_manifest(assignments).withColumn("folder", F.lit(shards_dir))
        )
    # Adding a shard changes every byte-balanced shard, so there is no incremental assignment and `grown_shard` is null.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )
