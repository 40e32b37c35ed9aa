import hashlib
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import inheritable_thread_target
from tokenizers import Tokenizer

import corpus_pipeline
from classmill.cli import discover_jobs
from classmill.llm import jobs, plain_sql, sharding
from classmill.llm.arrays import SLICE_BYTES
from classmill.llm.tokenizing import ID_TYPE, vocabulary_path
from classmill.plans.lineage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    collect_sorted_tuples,
    add_conflicting_columns,
)
from tests.llm.test_importance import reference_ranks
from tests.llm.test_multi_index import brute_force
from tests.llm.test_simhash import reference_fingerprint
from tests.support import collect_rows, read_versioned_table

JOBS = discover_jobs(jobs)


def run_all(spark, jobs_by_name, data_dir):
    def run_job(job):
        return collect_rows(job(spark, str(data_dir)))

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(run_job), job)
            for name, job in jobs_by_name.items()
        }


@pytest.fixture(scope="module")
def sample(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def results(spark, sample):
    return run_all(spark, JOBS, sample)


@pytest.fixture(scope="module")
def docs(sample):
    return {
        row["doc_id"]: row
        for row in pq.read_table(sample / "documents.parquet").to_pylist()
    }


def encode_docs(docs, vocabulary, eos_id):
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    return {
        doc_id: np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, eos_id],
            ID_TYPE,
        )
        for doc_id, doc in sorted(docs.items())
    }


def test_predicts_language_of_held_out_documents(results, docs):
    rows = results["document_languages"].result()
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in docs
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == docs[row["doc_id"]]["lang"]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.95
    )


def test_fingerprints_are_unsigned_hex(results, docs):
    expected = {
        doc_id: f"{reference_fingerprint(doc['text']) % 2**64:016x}"
        for doc_id, doc in docs.items()
    }
    assert {
        row["doc_id"]: row["fingerprint"] for row in results["simhash_groups"].result()
    } == expected


def test_packing_preserves_all_tokens_and_is_near_optimal(results, docs):
    rows = results["packed_pieces"].result()
    token_ids = encode_docs(docs, jobs.BYTE_VOCABULARY, 0)
    n_tokens = sum(map(len, token_ids.values()))
    assert all(
        zlib.crc32(token_ids[row["doc_id"]][row["start"] :][: row["length"]])
        == row["ids_crc32"]
        for row in rows
    )
    assert sum(row["length"] for row in rows) == n_tokens
    assert len({row["sequence_id"] for row in rows}) <= n_tokens / 2048 + 2


def test_nearest_neighbours_meet_recall_target(results, sample):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in pq.read_table(sample / "embeddings.parquet").to_pylist()
    }
    expected = {
        (row[0], row[2])
        for row in brute_force(
            vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
        )
    }
    actual = {
        (row["query_id"], row["vec_id"])
        for row in results["nearest_neighbours"].result()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_sentencepiece_digests(results, docs, piece_library):
    rows = results["sentencepiece_round_trip"].result()
    assert len(rows) == len(docs)
    for row in rows:
        token_ids = piece_library.encode(
            docs[row["doc_id"]]["text"], add_bos=True, add_eos=True
        )
        assert (row["n_tokens"], row["ids_sha256"]) == (
            len(token_ids),
            hashlib.sha256(np.array(token_ids, ID_TYPE)).hexdigest(),
        )
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(piece_library.decode(token_ids).encode()).hexdigest()
        )


def test_token_file_checksums(results, docs):
    expected, start = [], 0
    for doc_id, token_ids in encode_docs(docs, jobs.WORD_VOCABULARY, 1).items():
        expected.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(token_ids),
                "ids_crc32": zlib.crc32(token_ids),
            }
        )
        start += len(token_ids)
    assert (
        sorted(results["arrow_token_files"].result(), key=lambda row: row["doc_id"])
        == expected
    )


def test_quality_filter_agrees_with_labels(results, sample):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(sample / "labels.parquet").to_pylist()
    }
    rows = [
        row
        for row in results["document_quality"].result()
        if row["doc_id"] in labels and row["n_words"] >= 50
    ]
    assert np.mean([row["kept"] for row in rows if labels[row["doc_id"]]]) >= 0.97
    assert np.mean([row["kept"] for row in rows if not labels[row["doc_id"]]]) <= 0.4


@pytest.mark.parametrize(
    "name", ["url_verdicts", "importance_sample", "infill_examples"]
)
def test_job_output_matches_reference_sql(results, sample, name):
    with duckdb.connect() as conn:
        for table in ("pages", "documents", "benchmark"):
            conn.read_parquet(str(sample / f"{table}.parquet")).create_view(table)
        expected = conn.sql(getattr(plain_sql, name.upper())).fetchall()
    assert sort_rows(
        tuple(row.values()) for row in results[name].result()
    ) == sort_rows(expected)


def test_importance_sample_matches_reference(results, docs, sample):
    targets = pq.read_table(sample / "benchmark.parquet")["text"].to_pylist()
    expected = reference_ranks(
        [(doc_id, doc["text"]) for doc_id, doc in docs.items()], targets
    )
    assert (
        sort_rows(tuple(row.values()) for row in results["importance_sample"].result())
        == expected
    )


def test_all_shards_are_non_empty_with_contiguous_slots(results, docs):
    rows = results["document_shards"].result()
    contents = {doc_id: doc["text"].encode() for doc_id, doc in docs.items()}
    assert sort_rows(
        row.pick("doc_id size text_crc32 law grown_shard") for row in rows
    ) == sort_rows(
        (doc_id, len(content) + 16, zlib.crc32(content), "bytes", None)
        for doc_id, content in contents.items()
    )
    counts = Counter(row.shard for row in rows)
    assert sorted(row.pick("shard slot") for row in rows) == [
        (shard, slot) for shard in range(40) for slot in range(counts[shard])
    ]
    assert len(counts) == 40


def test_writes_samples_examples_and_shards_to_output_dir(
    spark, results, docs, sample, tmp_path
):
    jobs.importance_sample(spark, sample, tmp_path)
    sampled_docs = [
        docs[row.doc_id] for row in results["importance_sample"].result() if row.rank
    ]
    assert sampled_docs and sort_rows(
        collect_rows(read_versioned_table(spark, tmp_path / "sample"))
    ) == sort_rows(sampled_docs)

    jobs.infill_examples(spark, sample, tmp_path)
    examples = collect_rows(read_versioned_table(spark, tmp_path / "examples"))
    digests = {
        row.doc_id: hashlib.sha256(row.output.encode()).hexdigest() for row in examples
    }
    assert digests == {
        row.doc_id: row.output_sha256 for row in results["infill_examples"].result()
    }

    assignments_df = jobs.document_shards(
        spark, sample, tmp_path, n_shards=3, dimensions="lang"
    )
    (shards_dir,) = tmp_path.glob("shards-*")
    assert collect_sorted_tuples(
        spark.read.parquet(str(shards_dir)), "doc_id", "shard"
    ) == collect_sorted_tuples(assignments_df, "doc_id", "shard")
    manifest_df = read_versioned_table(spark, tmp_path / "manifest")
    assert collect_sorted_tuples(manifest_df, "shard", "folder") == [
        (shard, shards_dir.name) for shard in range(3)
    ]
    assert sharding.find_invalid_shards(
        spark.read.parquet(str(shards_dir)), manifest_df
    ).isEmpty()


def test_detects_licenses_in_documents_with_a_notice(results, docs):
    ids_with_notice = {
        doc_id
        for doc_id, doc in docs.items()
        if "license" in doc["text"].lower() or "rights reserved" in doc["text"]
    }
    assert (
        ids_with_notice
        and {
            row["doc_id"]
            for row in results["document_licenses"].result()
            if row["licenses"]
        }
        == ids_with_notice
    )


def test_distinct_conversations_keep_all_their_turns(results, sample):
    n_turns = Counter(
        pq.read_table(sample / "conversations.parquet")["conv_id"].to_pylist()
    )
    assert {
        row["conv_id"]: row["n_turns"] for row in results["chat_transcripts"].result()
    } == n_turns


def test_empty_input_returns_no_rows(spark, sample, tmp_path):
    for table in ("documents", "embeddings", "pages", "conversations", "benchmark"):
        pq.write_table(
            pq.read_table(sample / f"{table}.parquet")[:0],
            tmp_path / f"{table}.parquet",
        )
    for name, future in run_all(
        spark, JOBS | {"pipeline": corpus_pipeline.run}, tmp_path
    ).items():
        assert future.result() == [], name


def test_each_pipeline_stage_retains_expected_documents(spark):
    clean_rows = [
        (n, prose(n, 200 + 5 * n, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 40)
    ]
    # The unknown-language and mostly uppercase texts are synthetic.
    unknown_lang_row = (
        100,
        " ".join(f"qx{'jvw'[n % 3]}{'yq' * (n % 7)}" for n in range(200)),
        None,
    )
    uppercase_row = (101, prose(101, 300).title().swapcase(), "aa")
    near_duplicate_row = (102, clean_rows[0][1] + " ", "aa")
    edge_case_rows = [
        (doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS, start=200)
    ]
    df = add_conflicting_columns(
        documents(
            spark,
            [
                *clean_rows,
                clean_rows[1],
                unknown_lang_row,
                uppercase_row,
                near_duplicate_row,
                *edge_case_rows,
            ],
        ),
        "kept",
        "score",
        "length",
    )
    input_columns, ids_by_stage = df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == input_columns
        df = materialize(stage(spark, df, ""))
        ids_by_stage.append(
            sorted(doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id"))
        )
    assert [doc_id for doc_id in ids_by_stage[0] if doc_id < 200] == sorted(
        [*range(80), 1, 101, 102]
    )
    assert ids_by_stage[1] == sorted([*range(80), 1, 102])
    assert ids_by_stage[2] == sorted(set(ids_by_stage[3])) == list(range(80))


def test_pipeline_does_not_truncate_long_text(spark):
    long_text = prose(99, 400_000)
    assert len(long_text) > SLICE_BYTES
    regular_rows = [(n, prose(n, 200 + 5 * n), "aa") for n in range(30)]
    df = documents(
        spark,
        [*regular_rows, (99, long_text, "aa"), (100, f"{long_text} the end", "aa")],
    )
    for _, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, ""))
    token_ids = (
        Tokenizer.from_file(vocabulary_path(jobs.BYTE_VOCABULARY))
        .encode(long_text, add_special_tokens=False)
        .ids
    )
    assert collect_sorted_tuples(
        df.where("doc_id >= 99").groupBy("doc_id").sum("length")
    ) == [(99, len(token_ids) + 1)]


@pytest.mark.parametrize("name", ["url_verdicts", "document_licenses"])
def test_url_and_license_jobs_avoid_udfs_and_rdds(
    spark, sample, monkeypatch, capsys, name
):
    monkeypatch.setattr(
        type(spark.range(0)),
        "rdd",
        property(lambda _: pytest.fail("an RDD was asked for")),
    )
    JOBS[name](spark, str(sample)).explain()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", capsys.readouterr().out)
