"""Count the lines students added to and removed from the starter files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.hashes import digest
from classmill.operators.notebooks import (
    SUFFIX,
    TEMPLATE_KEY,
    filter_student_rows,
    parse_notebooks,
    filter_template_rows,
)
from classmill.operators.quarantine import filter_accepted
from classmill.operators.trees import FILE_KEY
from classmill.plans.lineage import materialize, with_column_evaluated_once
from classmill.plans.pieces import concat_pieces
from classmill.plans.skew import lookup_join
from classmill.plans.subsequence import common_lengths


def _split_lines(text: Column) -> Column:
    """Split text on LF or CRLF, dropping the line endings. A trailing newline does not add an empty line."""
    return F.regexp_extract_all(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit(r"(?!\z)([^\n]*+)\n?"), 1
    )


def _with_digest_and_lines(files: DataFrame) -> DataFrame:
    """Return each file's `digest` and `lines`. `lines` is null for binary files; valid notebooks use their cell text."""
    notebooks = materialize(
        parse_notebooks(
            files, carried=[digest("content").alias("digest")], columns=["texts"]
        )
    )
    rejected = notebooks.filter(F.isnotnull("rejection")).groupBy(*FILE_KEY)
    raw_files = files.filter(~F.col("path").endswith(SUFFIX)).select(
        *FILE_KEY, "content"
    )
    raw_files = raw_files.union(
        rejected.agg(concat_pieces("rejection.part", "rejection.raw"))
    )
    text = F.col("content").cast("string")
    columns = [*FILE_KEY, "digest", "lines"]
    plain_lines = _split_lines(F.when(~text.contains("\0"), F.try_validate_utf8(text)))
    return (
        with_column_evaluated_once(
            filter_accepted(notebooks),
            "lines",
            F.flatten(F.transform("texts", _split_lines)),
        )
        .select(columns)
        .union(
            with_column_evaluated_once(
                raw_files.withColumn("digest", digest("content")), "lines", plain_lines
            ).select(columns)
        )
    )


def diff_against_starter(files: DataFrame) -> DataFrame:
    """Return line counts for each student file that was `added`, or `modified` from the starter file at its path.

    `n_kept` is the length of the longest common subsequence of the two files' lines. The counts are null if either file
    is binary (`is_binary`), meaning it is not valid UTF-8 or contains a NUL byte.
    """
    file_lines = _with_digest_and_lines(files)
    # Materialize the starter files for accurate size statistics. A broadcast join avoids shuffling the student files.
    starter_files = materialize(
        filter_template_rows(file_lines).select(
            *TEMPLATE_KEY, F.struct("digest", "lines").alias("old")
        )
    )
    with_starters = lookup_join(
        filter_student_rows(file_lines), starter_files, TEMPLATE_KEY, "left"
    )
    is_new = F.isnull("old")
    is_binary = F.isnull("lines") | (~is_new & F.isnull("old.lines"))
    lcs_length = common_lengths(F.when(~is_new, F.col("lines")), F.col("old.lines"))
    return (
        with_starters.filter(~F.equal_null("digest", "old.digest"))
        .withColumn("n_kept", F.when(~is_binary, lcs_length))
        .select(
            *FILE_KEY,
            F.when(is_new, "added").otherwise("modified").alias("change"),
            is_binary.alias("is_binary"),
            "n_kept",
            (F.array_size("lines") - F.col("n_kept")).alias("n_added"),
            (F.zeroifnull(F.array_size("old.lines")) - F.col("n_kept")).alias(
                "n_removed"
            ),
        )
    )
