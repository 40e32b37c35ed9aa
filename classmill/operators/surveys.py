"""Peer and self review exports: wide CSV files whose question columns differ from file to file.

A record is what one rater said about one evaluatee. It keeps its answers in an array, which only those steps unnest
that need one row per answer. The texts of the questions are kept once per file, and joined where they are shown.
"""

import codecs
import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classmill.functions import csv_text
from classmill.functions.columns import ColumnOrName
from classmill.functions.text import concat, null_if_empty, decode_utf8, strip_bom
from classmill.operators.quarantine import filter_accepted, rejection
from classmill.plans.csv_chunks import align_to_records
from classmill.plans.lineage import materialize, with_column_evaluated_once
from classmill.plans.pieces import split_into_pieces
from classmill.plans.ranking import top_n
from classmill.plans.skew import lookup_join, ensure_parallelism

ENCODING = "ISO-8859-1"
# The columns that an export must have. The questions follow the last one.
NEEDED_COLUMNS = [
    "surveyname",
    "eval_uname",
    "part_fname",
    "part_lname",
    "part_uname",
    "part_id",
]
# An export of more bytes is parsed by many tasks, in pieces of which a batch of 512 still fits an executor's memory.
SPLIT_BYTES = 8 << 20
PIECE_BYTES = 128 << 10

EXPORT_COLUMNS = ["survey_id", "org", "file_name", "exported_at"]
CHUNK_KEY = ["survey_id", "chunk_no"]
RECORD_KEY = ["survey_id", "rater", "evaluatee"]
ANSWER_COLUMNS = [
    *RECORD_KEY,
    "question_pos",
    "survey_name",
    "first_name",
    "last_name",
    "section",
    "question",
    "answer",
]
QUESTION_KEY = ["survey_id", "section", "question_pos"]


def _is_utf8(encoding: str) -> bool:
    return codecs.lookup(encoding).name == "utf-8"


def _decode_content(encoding: str) -> Column:
    """The text of `content`. Bytes that are not UTF-8 are replaced, so that one such file does not fail a job."""
    if _is_utf8(encoding):
        text = decode_utf8("content")
        return F.when(F.col("chunk_no") == 0, strip_bom(text)).otherwise(text)
    return F.decode("content", encoding)


def get_split_threshold(encoding: str) -> float:
    """The size above which an export is split. That takes an encoding in which quotes and line ends are ASCII."""
    return SPLIT_BYTES if '",\n'.encode(encoding) == b'",\n' else math.inf


def _split_exports_by_size(
    exports: DataFrame, encoding: str
) -> tuple[DataFrame, DataFrame]:
    """The exports that one task parses, and the pieces of the others."""
    is_large = F.zeroifnull(F.octet_length("content")) > get_split_threshold(encoding)
    exports = exports.select(*EXPORT_COLUMNS, "content")
    return ensure_parallelism(exports.filter(~is_large)), split_into_pieces(
        exports.filter(is_large), "content", PIECE_BYTES
    )


def _build_chunks(
    whole: DataFrame, pieces: DataFrame, encoding: str
) -> tuple[DataFrame, DataFrame | None]:
    """Runs of whole records with their export's `header` and `rejection`: one per whole export, and those of pieces."""
    header = csv_text.header(_decode_content(encoding))
    missing = F.array_except(F.lit(NEEDED_COLUMNS), "header")
    lacks_columns = (
        F.array_size(missing) > 0,
        "columns",
        concat("missing columns: ", F.array_join(missing, ", ")),
    )
    verdict = rejection(
        "survey", "survey_id", F.col("content"), lacks_columns, part=F.col("chunk_no")
    )
    single = with_column_evaluated_once(
        whole.withColumn("chunk_no", F.lit(0)), "header", header
    ).select("*", verdict)
    if pieces.isEmpty():
        return single, None
    chunks = materialize(
        align_to_records(pieces, "survey_id", skips_mark=_is_utf8(encoding))
    )
    headers = materialize(
        chunks.filter(F.col("chunk_no") == 0).select(
            "survey_id", header.alias("header")
        )
    )
    return single, _join_chunk_metadata(
        chunks, chunks.select(CHUNK_KEY).join(headers, "survey_id")
    ).select("*", verdict)


def _join_chunk_metadata(chunks: DataFrame, facts: DataFrame) -> DataFrame:
    """Joined by export alone, all chunks of one would meet in a task. Written out, the facts show their true size."""
    return chunks.join(materialize(facts), CHUNK_KEY)


def validate_exports(exports: DataFrame, encoding: str = ENCODING) -> DataFrame:
    """Only the `rejection` of each export, or of each part of a large one, if a needed column is missing."""
    checked = (
        rows.select("rejection")
        for rows in _build_chunks(*_split_exports_by_size(exports, encoding), encoding)
        if rows is not None
    )
    return reduce(DataFrame.union, checked)


def _field_value(values: ColumnOrName, column: str) -> Column:
    return csv_text.get_field_value(values, "header", column)


def _record_checks(values: ColumnOrName) -> list[tuple[Column, str, str]]:
    return [
        (
            F.array_size(values) != F.array_size("header"),
            "field_count",
            "more or fewer fields than in the header",
        ),
        (
            _field_value(values, "part_uname") == "",
            "no_rater",
            "the record names no rater",
        ),
    ]


def _first_survey_name(found: Column, line: Column) -> Column:
    """The survey name of the first usable record. Lines after it are not parsed."""
    values = csv_text.fields(line)
    is_dropped = reduce(or_, (failed for failed, _, _ in _record_checks(values)))
    return F.coalesce(found, F.when(~is_dropped, _field_value(values, "surveyname")))


def parse_exports(exports: DataFrame, encoding: str = ENCODING) -> DataFrame:
    """One row per record, with a `rejection` if it is dropped, and one per file with its `questions` or its rejection.

    A later record of the same rater about the same evaluatee corrects an earlier one, which is left out. A large file
    is cut into pieces at the scan and parsed by many tasks, with the same result.
    """
    return parse_split_exports(*_split_exports_by_size(exports, encoding), encoding)


def parse_split_exports(
    whole: DataFrame, pieces: DataFrame, encoding: str = ENCODING
) -> DataFrame:
    """`parse_exports` for some exports that come `whole`, and others that come as a row per `piece_no` and `piece`."""
    single, several = _build_chunks(whole, pieces, encoding)
    chunks = _with_lines(single, encoding).withColumn("first_index", F.lit(0))
    if several is not None:
        several = materialize(
            _with_lines(several, encoding).withColumn("n_lines", F.array_size("lines"))
        )
        in_export = Window.partitionBy("survey_id").orderBy("chunk_no")
        all_chunks = in_export.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        places = several.select(
            *CHUNK_KEY,
            (F.sum("n_lines").over(in_export) - F.col("n_lines")).alias("first_index"),
            F.first("survey_name", ignorenulls=True)
            .over(all_chunks)
            .alias("survey_name"),
        )
        chunks = chunks.unionByName(
            _join_chunk_metadata(several.drop("survey_name", "n_lines"), places)
        )
    rows = chunks.select("*", F.posexplode("lines").alias("place", "line"))
    return _parse_records(
        rows.withColumn("index", F.col("first_index") + F.col("place"))
    )


def _with_lines(chunks: DataFrame, encoding: str) -> DataFrame:
    """Replace each chunk's content by its unparsed `lines` and the first `survey_name` in them.

    A null line stands for the file itself. It takes the header's place, and it is the only line of a rejected chunk.
    """
    is_first = F.col("chunk_no") == 0
    own_line = F.array(F.lit(None).cast("string"))
    found = F.filter(
        csv_text.records(_decode_content(encoding)),
        lambda line, at: (~is_first | (at > 0)) & (line != ""),
    )
    lines = F.concat(F.slice(own_line, 1, is_first.cast("int")), found)
    return with_column_evaluated_once(
        chunks, "lines", F.when(F.isnull("rejection"), lines).otherwise(own_line)
    ).select(
        *EXPORT_COLUMNS,
        "chunk_no",
        "header",
        "rejection",
        "lines",
        F.aggregate("lines", F.lit(None).cast("string"), _first_survey_name).alias(
            "survey_name"
        ),
    )


def _parse_records(rows: DataFrame) -> DataFrame:
    item = concat("record ", F.col("index"))
    dropped = rejection(
        "survey", "survey_id", F.col("line"), *_record_checks("values"), item=item
    )
    first_question = F.array_position("header", "part_id").cast("int") + 1
    records = with_column_evaluated_once(
        rows, "values", csv_text.fields(F.col("line"))
    ).select(
        *EXPORT_COLUMNS,
        "survey_name",
        "index",
        _field_value("values", "part_uname").alias("rater"),
        _field_value("values", "eval_uname").alias("evaluatee"),
        _field_value("values", "part_fname").alias("first_name"),
        _field_value("values", "part_lname").alias("last_name"),
        F.when(
            F.isnull("line"), F.slice("header", first_question, F.array_size("header"))
        ).alias("questions"),
        F.slice("values", first_question, F.array_size("values")).alias("answers"),
        F.coalesce("rejection", dropped).alias("rejection"),
    )
    same_record = [*RECORD_KEY, "rejection.item", "rejection.part"]
    return top_n(records, same_record, [F.desc("index")], 1, "age").drop("index", "age")


def record_section() -> Column:
    """The `section` of a row's rater and evaluatee: `overall` without an evaluatee, else `self` or `peer`."""
    evaluatee = F.col("evaluatee")
    section = (
        F.when(evaluatee == "", "overall")
        .when(evaluatee == F.col("rater"), "self")
        .otherwise("peer")
    )
    return section.alias("section")


def survey_records(parsed: DataFrame) -> DataFrame:
    """The usable records of the exports that have questions, each with its section."""
    return (
        filter_accepted(parsed)
        .filter(F.array_size("answers") > 0)
        .drop("questions")
        .withColumn("section", record_section())
    )


def with_question_texts(rows: DataFrame, parsed: DataFrame) -> DataFrame:
    """Add `question`, the header that the parsed export gives each row's `question_pos`."""
    texts = filter_accepted(parsed).select(
        "survey_id", F.posexplode("questions").alias("question_pos", "question")
    )
    texts = texts.withColumn("question_pos", F.col("question_pos") + 1)
    return lookup_join(rows, texts, ["survey_id", "question_pos"]).select(
        *rows.columns, "question"
    )


def survey_answers(records: DataFrame) -> DataFrame:
    """One row per record and question. `question_pos` counts from 1, and only an empty `answer` is null."""
    answers = records.select(
        "*", F.posexplode("answers").alias("question_pos", "answer")
    ).drop("answers")
    return answers.withColumns(
        {"question_pos": F.col("question_pos") + 1, "answer": null_if_empty("answer")}
    )


def build_answer_table(parsed: DataFrame) -> DataFrame:
    """The `survey_answers` of parsed exports as they are published, with the text of each question."""
    return with_question_texts(survey_answers(survey_records(parsed)), parsed).select(
        ANSWER_COLUMNS
    )


def get_participants(records: DataFrame) -> DataFrame:
    """Everybody who rates or is rated in a survey, whether they `responded`, and if so under which `name`."""
    as_rater = F.struct(
        F.col("rater").alias("username"),
        F.struct("first_name", "last_name").alias("name"),
    )
    as_evaluatee = F.struct(
        F.col("evaluatee").alias("username"), F.lit(None).alias("name")
    )
    return (
        records.select("survey_id", F.inline(F.array(as_rater, as_evaluatee)))
        .filter(F.col("username") != "")
        .groupBy("survey_id", "username")
        .agg(F.min("name").alias("name"))
        .withColumn("responded", F.isnotnull("name"))
    )


def derive_short_names(records: DataFrame) -> DataFrame:
    """Each participant's first name if that tells them apart, else the full name; the username if neither is known."""
    namesakes = Window.partitionBy(
        "survey_id", "responded", F.coalesce("name.first_name", "username")
    )
    is_distinctive = F.min("name.last_name").over(namesakes) == F.max(
        "name.last_name"
    ).over(namesakes)
    short_name = (
        F.when(~F.col("responded"), F.col("username"))
        .when(is_distinctive, F.col("name.first_name"))
        .otherwise(F.concat_ws(" ", "name.first_name", "name.last_name"))
    )
    return get_participants(records).select(
        "survey_id", "username", short_name.alias("short_name"), "responded"
    )


def survey_questions(records: DataFrame, drop: str = "any") -> DataFrame:
    """Which questions are `kept` in each section of a survey.

    A question is dropped from a section if `any` of its answers there is blank, or, with `drop="all"`, only if all
    are. The overall section also drops questions that hold integers throughout, since its ratings are placeholders.
    """
    if drop not in ("any", "all"):
        raise ValueError(f"drop must be 'any' or 'all', not {drop!r}")
    has_answers = (
        F.col("n_blank") == 0
        if drop == "any"
        else F.col("n_blank") < F.col("n_records")
    )
    in_all_sections = Window.partitionBy("survey_id", "question_pos")
    return (
        survey_answers(records)
        .groupBy(*QUESTION_KEY)
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(F.isnull("answer")).alias("n_blank"),
            (
                F.count_if(F.col("answer").rlike(r"\A[+-]?[0-9]+\z")) == F.count("*")
            ).alias("is_integer"),
        )
        .withColumn("is_integer", F.bool_and("is_integer").over(in_all_sections))
        .withColumn(
            "kept",
            has_answers & ~((F.col("section") == "overall") & F.col("is_integer")),
        )
    )
