from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from classmill.llm import jobs, token_files
from classmill.llm.tokenizing import ID_TYPE, vocabulary_path
from tests.llm.corpus import (
    documents,
    sort_rows,
    collect_sorted_tuples,
    add_conflicting_columns,
)
from tests.support import collect_rows

LENGTH = 16


@pytest.fixture(scope="module")
def folder(scattered, odd_rows, tmp_path_factory):
    docs = add_conflicting_columns(documents(scattered, odd_rows), "shard", "ids")
    base_dir = str(tmp_path_factory.mktemp("tokens"))
    return token_files.write_token_files(
        docs, base_dir, vocabulary_path(jobs.WORD_VOCABULARY), 1, LENGTH
    )


@pytest.fixture(scope="module")
def manifest(spark, folder):
    return collect_rows(spark.read.parquet(f"{folder}/manifest").orderBy("shard"))


@pytest.fixture(scope="module")
def encoded(odd_rows):
    tokenizer = Tokenizer.from_file(vocabulary_path(jobs.WORD_VOCABULARY))
    ordered = sorted(odd_rows, key=lambda row: (row[0] is not None, row[0], row[1]))
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in ordered
    ]


def test_documents_round_trip_ignoring_failed_attempt_files(scattered, folder, encoded):
    Path(urlparse(folder).path, "shard-000000-attempt.arrow").write_bytes(
        b"ARROW1 cut off for the test"
    )
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc, start, len(ids), np.array(ids, ID_TYPE).tobytes())
        for (doc, ids), start in zip(encoded, starts)
    ]
    assert collect_sorted_tuples(
        token_files.read_documents(scattered, folder)
    ) == sort_rows(expected)


def test_sequences_are_fixed_length_and_padded_only_at_shard_end(
    folder, manifest, encoded
):
    tokens = []
    for shard in manifest:
        # Skip the magic bytes so the shard can be read as an Arrow IPC stream.
        content = Path(urlparse(folder).path, shard["file"]).read_bytes()
        table = pa.ipc.open_stream(
            content[content.index(b"\xff\xff\xff\xff") :]
        ).read_all()
        assert table.schema.field("input_ids").type == pa.list_(pa.uint16(), LENGTH)
        ids, mask = (
            table[name].combine_chunks().flatten().to_pylist()
            for name in ("input_ids", "attention_mask")
        )
        assert (
            shard["first_token"] == len(tokens)
            and shard["n_sequences"] == table.num_rows
        )
        assert mask == [True] * shard["n_tokens"] + [False] * (
            -shard["n_tokens"] % LENGTH
        )
        tokens += ids[: shard["n_tokens"]]
    assert len(manifest) > 1 and tokens == [
        token for _, ids in encoded for token in ids
    ]


def test_shard_supports_zero_copy_random_access(folder, manifest, encoded):
    largest = max(manifest, key=lambda shard: shard["n_tokens"])
    tokens = [token for _, ids in encoded for token in ids][largest["first_token"] :]
    shard = token_files.TokenShard(f"{folder}/{largest['file']}")
    allocated_before = pa.total_allocated_bytes()
    sequences = {index: shard[index] for index in (1000, 0, 255, 256)}
    assert (
        pa.total_allocated_bytes() <= allocated_before
        and len(shard) == largest["n_sequences"]
    )
    for index, sequence in sequences.items():
        assert (
            sequence["input_ids"].to_numpy(zero_copy_only=True).tolist()
            == tokens[index * LENGTH :][:LENGTH]
        )
    with pytest.raises(IndexError):
        shard[len(shard)]


def test_shards_split_by_byte_size_at_document_boundaries(
    spark, odd_rows, encoded, tmp_path
):
    vocab_path = vocabulary_path(jobs.WORD_VOCABULARY)
    folder = token_files.write_token_files(
        documents(spark, odd_rows), tmp_path, vocab_path, 1, LENGTH, shard_bytes=600
    )
    manifest = collect_rows(spark.read.parquet(f"{folder}/manifest").orderBy("shard"))
    assert [shard["shard"] for shard in manifest] == list(range(len(manifest))) and len(
        manifest
    ) > 6
    for shard, cumulative_docs in zip(
        manifest, accumulate(shard["n_documents"] for shard in manifest)
    ):
        assert 2 * (shard["n_tokens"] - len(encoded[cumulative_docs - 1][1])) < 600
    actual = token_files.read_documents(spark, folder).orderBy("start").collect()
    assert [
        (row["doc_id"], np.frombuffer(row["ids"], ID_TYPE).tolist()) for row in actual
    ] == encoded
