"""Streaming file download that handles tree listings and file payloads arriving in either order, with any delay.

A stream-stream join without a watermark would hold every payload in the state store, so both streams are unioned
into one query instead. Payloads are stored in a table, and each micro-batch processes newly listed files and pending
files whose payloads have just arrived. The tables are bucketed by lookup key to limit how much history is scanned.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.coursework import Coursework
from classmill.operators import downloads, trees
from classmill.operators.store import hash_contents
from classmill.operators.submissions import SUBMISSION_KEY
from classmill.operators.trees import FILE_KEY
from classmill.plans.lineage import materialize, materialize_all, run_concurrently
from classmill.plans.skew import lookup_join
from classmill.sinks.output import Output
from classmill.streaming.runner import create_empty_df, run_stream

STATUS_SCHEMA = "assignment_id bigint, login string, path string, sha string, status string, n_bytes bigint"


def _distinct_hashes(df: DataFrame) -> DataFrame:
    return df.select("sha").distinct()


def _get_pending_files(
    listed_files: DataFrame, known_files: DataFrame, unblocked_files: DataFrame
) -> DataFrame:
    """Return newly listed files, plus waiting files whose payloads arrived in this micro-batch."""
    new_files = listed_files.join(known_files, FILE_KEY, "left_anti").withColumn(
        "is_new", F.lit(True)
    )
    return new_files.select(*FILE_KEY, "sha", "is_new").union(
        unblocked_files.select(*FILE_KEY, "sha", F.lit(False))
    )


def _resolve_file_status(
    pending_files: DataFrame, stored_files: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Classify each file as `current` (already stored), `fetched` (payload available) or `waiting` (no payload yet)."""
    payload_sizes = payloads.groupBy("sha").agg(F.max("n_bytes").alias("payload_bytes"))
    joined = lookup_join(
        pending_files.join(stored_files, [*FILE_KEY, "sha"], "left"),
        payload_sizes,
        ["sha"],
        "left",
    )
    status = (
        F.when(F.isnotnull("stored_bytes"), "current")
        .when(F.isnotnull("payload_bytes"), "fetched")
        .otherwise("waiting")
    )
    n_bytes = F.coalesce("stored_bytes", "payload_bytes")
    return joined.select(
        *FILE_KEY, "sha", status.alias("status"), n_bytes.alias("n_bytes"), "is_new"
    )


def stream_file_download(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Upsert each non-starter student file into the `store` table once both its listing and payload have arrived.

    Returns the `files` table, which tracks each file's status. The `payloads` table stores the received payloads,
    and `waiting` tracks files whose payload is still missing.
    """
    data = Coursework(spark, data_dir)
    output = Output(spark, out_dir)
    students, head_commits, starter_hashes, stored_files = materialize_all(
        data.submissions,
        data["repo_commits"].filter(F.col("seq") == 0).select("repo", "seq", "sha"),
        trees.get_starter_hashes(data["tree_entries"], data.assignments),
        hash_contents(data["stored_files"]).select(
            *FILE_KEY,
            F.col("git_sha").alias("sha"),
            F.col("n_bytes").alias("stored_bytes"),
        ),
    )
    store = output.table("store", downloads.STORE_KEY, data.store)
    files = output.table(
        "files",
        FILE_KEY,
        create_empty_df(spark, STATUS_SCHEMA),
        bucket_by=SUBMISSION_KEY,
    )
    payloads = output.table("payloads", bucket_by=["sha"])
    waiting = output.table("waiting", [*FILE_KEY, "sha"], files.base, bucket_by=["sha"])
    is_waiting = F.col("status") == "waiting"

    def write_batch(batch: DataFrame, version: int) -> None:
        new_payloads = batch.filter(F.isnotnull("content_b64")).select(
            "sha", "content_b64", "n_bytes"
        )
        payloads.upsert(new_payloads, version=version)
        listed_files = materialize(
            trees.novel_files(students, starter_hashes, head_commits, batch)
        )
        known_files = files.read(before=version, matching=listed_files.select(FILE_KEY))
        unblocked_files = waiting.read(
            before=version,
            matching=_distinct_hashes(payloads.written_since(version - 1)),
        )
        pending_files = materialize(
            _get_pending_files(listed_files, known_files, unblocked_files)
        )
        matched_payloads = payloads.read(matching=_distinct_hashes(pending_files))
        statuses = _resolve_file_status(pending_files, stored_files, matched_payloads)
        statuses = materialize(statuses.filter(F.col("is_new") | ~is_waiting))
        changes = statuses.drop("is_new")
        resolved_files = statuses.filter(~F.col("is_new"))
        fetched_files = downloads.with_file_destinations(
            changes.filter(F.col("status") == "fetched")
        )
        run_concurrently(
            spark,
            partial(
                store.upsert,
                downloads.materialize_files(fetched_files, matched_payloads),
                version=version,
            ),
            partial(files.upsert, changes, version=version),
            partial(
                waiting.upsert,
                changes.filter(is_waiting),
                deleted=resolved_files,
                version=version,
            ),
        )

    entries = trees.filter_file_entries(data.stream("tree_entries", files_per_batch))
    decoded_size = F.octet_length(F.unbase64("content_b64")).cast("bigint")
    blobs = data.stream("git_blobs", files_per_batch).withColumn(
        "n_bytes", decoded_size
    )
    run_stream(
        entries.unionByName(blobs, allowMissingColumns=True),
        write_batch,
        output,
        every_seconds,
    )
    return files.read()
