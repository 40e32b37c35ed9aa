"""CSV report rendering."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classmill.functions import csv_text
from classmill.functions.paths import join_path
from classmill.functions.text import concat
from classmill.functions.times import format_instant
from classmill.operators.answer_stats import ALL_PROMPTS, polls
from classmill.operators.decks import deck_file_path
from classmill.operators.responses import notebook_stem
from classmill.plans.skew import with_group_totals
from classmill.reports.fragments import (
    Position,
    union_fragments,
    build_row_fragments,
    build_file_fragments,
)

HEADER, BODY, END = 0, 1, 2
# Maximum number of adjacent cells of a matrix row in one window partition.
BLOCK_COLUMNS = 1024


def render_table_sheet(
    df: DataFrame,
    file: Column,
    order_by: Position,
    columns: Mapping[str, Column],
    sheets: DataFrame | None = None,
) -> DataFrame:
    """Render CSV fragments: a header with the names of `columns`, then one line of values per row.

    To also write files that have no data rows, pass `sheets` with a row for every file.
    """
    return union_fragments(
        build_file_fragments(
            df if sheets is None else sheets,
            file,
            ([HEADER], csv_text.line(*map(F.lit, columns))),
        ),
        build_row_fragments(
            df, file, ([BODY, *order_by], csv_text.line(*columns.values()))
        ),
    )


def render_matrix_sheet(cells: DataFrame, row_header: str, has_gaps: bool) -> DataFrame:
    """Render cells as a CSV matrix without pivoting, so each file can have its own columns, with no limit on width.

    Each cell has `file`, `row` (the sort key), `row_label`, `column_no` (contiguous from 1), `column_label` and
    `value`. Unless `has_gaps` is set, every row must have a cell in every column.
    """
    file = F.col("file")
    column_no = F.col("column_no")
    header = concat(
        F.when(column_no == 1, row_header + ",").otherwise(","),
        csv_text.quote(F.col("column_label")),
    )
    label = concat("\n", csv_text.quote(F.col("row_label")))
    value = csv_text.quote(F.col("value"))
    cell_fragment = [BODY, "row", column_no], F.concat_ws(
        "", F.when(column_no == 1, label), F.lit(","), value
    )
    return union_fragments(
        build_file_fragments(
            cells,
            file,
            ([HEADER, None, column_no], header),
            ([END], F.when(column_no == 1, "\n")),
            using=["column_no", "column_label"],
        ).filter(F.isnotnull("text")),
        (
            _render_sparse_rows(cells, label, value)
            if has_gaps
            else build_row_fragments(cells, file, cell_fragment)
        ),
    )


def _render_sparse_rows(cells: DataFrame, label: Column, value: Column) -> DataFrame:
    """Render sparse rows in blocks of columns, padding missing cells with commas.

    Each cell pads the gap before it within its block. Block-level fragments pad the remaining gaps.
    """
    file, column_no, first_no, last_no = map(
        F.col, ["file", "column_no", "first_no", "last_no"]
    )
    cells = cells.withColumn("block", F.floor(column_no / BLOCK_COLUMNS))
    block_window = Window.partitionBy("file", "row", "block").orderBy(column_no)
    padded_cells = cells.withColumn(
        "n_commas", column_no - F.lag(column_no).over(block_window)
    )

    blocks = cells.groupBy("file", "row", "block", "row_label").agg(
        F.min(column_no).alias("first_no"), F.max(column_no).alias("last_no")
    )
    row_window = Window.partitionBy("file", "row").orderBy("block")
    blocks = with_group_totals(blocks, ["file"], n_columns=F.max(last_no)).withColumns(
        {
            "n_commas": first_no - F.lag(last_no, 1, 0).over(row_window),
            "n_trailing": F.when(
                F.lead("block").over(row_window).isNull(), F.col("n_columns") - last_no
            ).otherwise(0),
        }
    )
    padding = F.repeat(F.lit(","), "n_commas")
    return union_fragments(
        build_row_fragments(
            padded_cells,
            file,
            ([BODY, "row", column_no, BODY], F.concat_ws("", padding, value)),
        ),
        build_row_fragments(
            blocks,
            file,
            (
                [BODY, "row", first_no, HEADER],
                F.concat_ws("", F.when(F.col("n_commas") == first_no, label), padding),
            ),
            ([BODY, "row", last_no, END], F.repeat(F.lit(","), "n_trailing")),
        ),
    )


def render_mod_time_matrix(mod_times: DataFrame) -> DataFrame:
    """Render a student-by-file matrix of last modification times for each assignment."""
    file_name = concat(F.translate("origin_repo", "./", "  "), " file times.csv")
    cells = mod_times.select(
        join_path("assignment_id", file_name).alias("file"),
        F.struct("login", "repo").alias("row"),
        F.col("login").alias("row_label"),
        "column_no",
        F.col("path").alias("column_label"),
        format_instant("mod_time", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("value"),
    )
    return render_matrix_sheet(cells, "student", has_gaps=True)


def render_answer_count_matrix(counts: DataFrame) -> DataFrame:
    """Render a prompt-by-student matrix for each template, with totals in the first column and the last row."""
    cells = counts.select(
        join_path(
            "assignment_id", concat(notebook_stem(), "_response_counts.csv")
        ).alias("file"),
        F.struct(F.col("prompt_idx") == ALL_PROMPTS, "prompt_idx").alias("row"),
        F.col("prompt_name").alias("row_label"),
        (F.col("column_no") + 1).alias("column_no"),
        F.col("student").alias("column_label"),
        F.col("n_answered").alias("value"),
    )
    return render_matrix_sheet(cells, "", has_gaps=False)


def build_poll_sheets(results: DataFrame, prompts: DataFrame) -> DataFrame:
    """Build a CSV of student responses for each poll. The prompt number in the file name prevents slug collisions."""
    file_name = concat(
        F.col("prompt_idx") + 1, "_", F.translate("slug", "/", "_"), ".csv"
    )
    columns = {"Student": F.col("student"), "Response": F.col("response")}
    file = join_path("assignment_id", notebook_stem(), file_name)
    return render_table_sheet(
        results, file, ["student", "login"], columns, sheets=polls(prompts)
    )


def deck_columns() -> dict[str, Column]:
    """Return the flashcard deck columns: the name on the back, and the photo without text on the front."""
    return {
        "Text 2": F.col("full_name"),
        "Picture 1": F.col("image_dst"),
        "Text 1": F.lit(""),
    }


def build_deck_sheets(cards: DataFrame) -> DataFrame:
    """Build a flashcard CSV for each class list."""
    return render_table_sheet(
        cards,
        deck_file_path(concat(F.col("deck_name"), ".csv")),
        ["card_no"],
        deck_columns(),
    )
