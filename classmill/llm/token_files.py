"""Read and write token ids as Arrow files that a training loop can memory-map.

A dataset is a folder of shards plus a Parquet `manifest`. Each shard is an Arrow IPC file: a stream of record batches
with a footer of their offsets. Each row is one fixed-length sequence, and every batch except the last has the same
number of rows, so a sequence can be located by index and read zero-copy:

    input_ids       fixed-size list of uint16, or of uint32 for a larger vocabulary
    attention_mask  fixed-size list of bool, false for the padding at the end of a shard
    end_mask        fixed-size list of bool, true for the last token of each document
    doc_ids         list of int64: the documents that end in this sequence

Shards hold consecutive doc_id ranges and are written in parallel. Each task attempt writes to unique file names, and
only files listed in the manifest belong to the dataset, so executor loss cannot add a partially written shard to it.
"""

import uuid
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from classmill import storage
from classmill.llm.arrays import to_binary_array, lengths_to_offsets, text_slices
from classmill.llm.tasks import sanitize_text
from classmill.llm.tokenizing import ID_TYPE, load_tokenizer
from classmill.plans.lineage import materialize

SEQUENCES_PER_BATCH = 256
SHARD_BYTES = 512 << 20


def write_token_files(
    docs: DataFrame,
    parent_folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    plain_specials: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> str:
    """Write all token ids of each `text`, followed by `end_id`, to a new folder in doc_id order and return its URI.

    Texts are shuffled once and tokenized in the writing task. Shards end at document boundaries, so each holds
    `shard_bytes` of ids to within one document, and a task's last shard may be smaller. The manifest has the columns
    shard (zero-based), file, n_documents, n_tokens, n_sequences, first_token and first_sequence.

    A null or empty text produces only `end_id`. Every row is a document: null doc_ids sort first, and rows with the
    same doc_id are ordered by text. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = storage.qualify_path(
        spark, storage.ManagedFolder(spark, parent_folder, "tokens").uri
    )
    get_encoder = load_tokenizer(spark, tokenizer_path, plain_specials)
    id_type = (
        np.uint16
        if max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
        < 2**16
        else np.uint32
    )
    tokens_per_shard = max(shard_bytes // np.dtype(id_type).itemsize, 1)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        chunks = (b[rows] for b in batches for rows in text_slices(b["text"]))
        encoded = (
            (chunk["doc_id"], *get_encoder().encode(chunk["text"], end_id=end_id))
            for chunk in chunks
        )
        for shard_index, parts in groupby(
            _split_by_shard(encoded, tokens_per_shard), key=itemgetter(0)
        ):
            file_name = (
                f"shard-{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}.arrow"
            )
            filesystem, path = storage.get_arrow_filesystem(f"{folder}/{file_name}")
            with filesystem.open_output_stream(path) as sink:
                writer = _ShardWriter(sink, id_type, sequence_length)
                for _, *part in parts:
                    writer.add(*part)
                totals = writer.finish()
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "shard": partition_id << 32 | shard_index,
                        "file": file_name,
                        **totals,
                    }
                ]
            )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shards = sorted_texts.withColumn("text", sanitize_text("text")).mapInArrow(
        write_shards,
        "shard long, file string, n_documents long, n_tokens long, n_sequences long",
    )
    preceding_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_columns = {
        "shard": F.count("*").over(preceding_window),
        "first_token": F.coalesce(F.sum("n_tokens").over(preceding_window), F.lit(0)),
        "first_sequence": F.coalesce(
            F.sum("n_sequences").over(preceding_window), F.lit(0)
        ),
    }
    materialize(shards).withColumns(offset_columns).write.parquet(f"{folder}/manifest")
    return folder


def _split_by_shard(
    chunks: Iterator[tuple], tokens_per_shard: int
) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Split chunks by the shard in which each document starts, yielding (shard index, doc_ids, ids, offsets)."""
    token_offset = 0
    for doc_ids, ids, offsets in chunks:
        shard_indices, starts = np.unique(
            (token_offset + offsets[:-1]) // tokens_per_shard, return_index=True
        )
        for shard_index, (start, end) in zip(
            shard_indices.tolist(), pairwise([*starts.tolist(), len(doc_ids)])
        ):
            bounds = offsets[start : end + 1]
            yield shard_index, doc_ids[start:end], ids[
                bounds[0] : bounds[-1]
            ], bounds - bounds[0]
        token_offset += len(ids)


class _ShardWriter:
    """Packs the token ids of consecutive documents into fixed-length sequences and writes them in batches."""

    def __init__(self, sink: pa.NativeFile, id_type: type, sequence_length: int):
        mask_type = pa.list_(pa.bool_(), sequence_length)
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_type), sequence_length),
                "attention_mask": mask_type,
                "end_mask": mask_type,
                "doc_ids": pa.list_(pa.int64()),
            }
        )
        self._file = pa.ipc.new_file(sink, self._schema)
        self._length = sequence_length
        self._ids = np.zeros(0, id_type)
        self._is_end = np.zeros(0, bool)
        self._doc_ids = pa.array([], pa.int64())
        self._totals = {"n_documents": 0, "n_tokens": 0, "n_sequences": 0}

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        is_end = np.zeros(len(ids), bool)
        is_end[offsets[1:] - 1] = True
        self._ids = np.concatenate([self._ids, ids], dtype=self._ids.dtype)
        self._is_end = np.concatenate([self._is_end, is_end])
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        while len(self._ids) >= SEQUENCES_PER_BATCH * self._length:
            self._write(SEQUENCES_PER_BATCH * self._length)

    def finish(self) -> dict[str, int]:
        if len(self._ids):
            self._write(len(self._ids))
        self._file.close()
        return self._totals

    def _write(self, n_tokens: int) -> None:
        flat_columns = [
            self._ids[:n_tokens],
            np.ones(n_tokens, bool),
            self._is_end[:n_tokens],
        ]
        ids, is_token, is_end = (
            np.pad(values, (0, -n_tokens % self._length)) for values in flat_columns
        )
        doc_offsets = lengths_to_offsets(
            np.count_nonzero(is_end.reshape(-1, self._length), axis=1)
        )
        n_documents = int(doc_offsets[-1])
        columns = [
            pa.FixedSizeListArray.from_arrays(values, self._length)
            for values in (ids, is_token, is_end)
        ]
        doc_ids = pa.ListArray.from_arrays(
            pa.array(doc_offsets, pa.int32()), self._doc_ids[:n_documents]
        )
        self._file.write_batch(
            pa.record_batch([*columns, doc_ids], schema=self._schema)
        )
        self._ids, self._is_end = self._ids[n_tokens:], self._is_end[n_tokens:]
        self._doc_ids = self._doc_ids[n_documents:]
        for name, count in zip(self._totals, (n_documents, n_tokens, len(doc_ids))):
            self._totals[name] += count


class TokenShard:
    """Random-access reader for the sequences of one shard. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, uri: str):
        filesystem, path = storage.get_arrow_filesystem(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        self._file = pa.ipc.open_file(
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        )
        self._batch_rows = self._file.get_batch(0).num_rows

    def __len__(self) -> int:
        last_index = self._file.num_record_batches - 1
        return last_index * self._batch_rows + self._file.get_batch(last_index).num_rows

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        """Return the four columns of the sequence at `index`, relative to the start of the shard."""
        batch_index, row = divmod(range(len(self))[index], self._batch_rows)
        batch = self._file.get_batch(batch_index)
        return {name: batch[name][row].values for name in batch.column_names}

    def documents(self, first_token: int) -> Iterator[pa.RecordBatch]:
        """Yield the shard's documents with the schema of `read_documents`."""
        pending_ids = []
        for batch in map(self._file.get_batch, range(self._file.num_record_batches)):
            ends = (
                np.flatnonzero(
                    batch["end_mask"].flatten().to_numpy(zero_copy_only=False)
                )
                + 1
            )
            offsets = np.append(0, ends + sum(map(len, pending_ids)))
            pending_ids.append(batch["input_ids"].flatten().to_numpy())
            if len(ends):
                ids = np.concatenate(pending_ids, dtype=ID_TYPE)
                columns = [
                    batch["doc_ids"].flatten(),
                    first_token + offsets[:-1],
                    np.diff(offsets),
                    to_binary_array(ids, offsets),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )
                pending_ids = [ids[offsets[-1] :]]
                first_token = first_token + offsets[-1]


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents of a token dataset, with one task per shard.

    Returns doc_id, start (the document's global token offset), n_tokens and ids (little-endian uint32).
    """
    folder = storage.qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            yield from TokenShard(f"{folder}/{shard['file']}").documents(
                shard["first_token"]
            )

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "first_token")
    repartitioned = manifest.repartition(max(manifest.count(), 1))
    return repartitioned.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )
