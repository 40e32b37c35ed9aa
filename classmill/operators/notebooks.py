"""Parse and clean Jupyter notebook files.

Each notebook is parsed into a single row, with its cells in parallel arrays and its outputs dropped, so that answers
can be extracted without shuffling cells.
"""

from collections.abc import Callable, Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions import json_scan, json_text
from classmill.functions.json_scan import Projection, Value, elements, get_path
from classmill.operators.json_inputs import JsonFormat, parse_documents
from classmill.operators.quarantine import filter_accepted
from classmill.operators.submissions import ORIGIN
from classmill.operators.trees import FILE_KEY
from classmill.plans.pieces import get_piece_index_columns

SUFFIX = ".ipynb"
TEMPLATE_KEY = ["assignment_id", "path"]

# First-line patterns that classify a Markdown cell as an exercise or a poll. Exercises take precedence.
EXERCISE_HEADING = r"(?i)\A#+ Exercise"
POLL_HEADING = r"(?id)\A#+ .*(poll|Notes for the Instructors|Reading Journal Feedback)"

CELL_FLAGS = ["is_question", "is_poll", "is_optional", "allow_multi_cell"]
METADATA_SCHEMA = (
    f"struct<problem: variant, {', '.join(f'{flag}: variant' for flag in CELL_FLAGS)}>"
)
OUTPUT_SCHEMA = "struct<output_type: string, ename: variant, evalue: variant>"
OBJECT_SCHEMA = "map<string, variant>"
# The scanner keeps only the output fields needed to report errors.
OUTPUT_SHAPE = Projection(output_type=None, ename=None, evalue=None)
CELL_SHAPE = {
    "cell_type": None,
    "source": [None],
    "metadata": {},
    "execution_count": None,
    "outputs": [OUTPUT_SHAPE],
}

# Columns needed to extract answers, to also extract prompts, and to write notebooks back out, respectively.
TEXT_COLUMNS = ("cell_types", "texts")
CELL_COLUMNS = (*TEXT_COLUMNS, "metadata")
JSON_COLUMNS = ("cell_json", "other_fields", "output_counts")


def notebook_files(files: DataFrame) -> DataFrame:
    """Return the files with a notebook extension."""
    return files.filter(F.col("path").endswith(SUFFIX))


def filter_template_rows(df: DataFrame) -> DataFrame:
    """Return the rows that belong to template files."""
    return df.filter(F.col("login") == ORIGIN)


def filter_student_rows(df: DataFrame) -> DataFrame:
    """Return the rows that belong to student files."""
    return df.filter(F.col("login") != ORIGIN)


def parse_notebooks(
    files: DataFrame,
    with_json: bool = False,
    carried: Sequence[Column] = (),
    columns: Sequence[str] = CELL_COLUMNS,
) -> DataFrame:
    """Parse each notebook into the requested `columns` or a `rejection`, passing the `carried` columns through.

    Available columns are `cell_types`, `texts`, `metadata` (the known flags and `problem`) and `runs` (each cell's
    `was_run` flag, and the `name` and `text` of its first `error`). `with_json` adds `cell_json` with outputs cleared,
    the top-level `other_fields` as a JSON object, and `output_counts`, each cell's original number of outputs. Valid
    JSON of any size is supported. Files may be whole, or split into chunks by a folder source.
    """
    columns = (*columns, *JSON_COLUMNS * with_json)
    inputs = notebook_files(files).select(
        *FILE_KEY, "saved_at", *carried, "content", *get_piece_index_columns(files)
    )
    parsed = parse_documents(
        inputs,
        "content",
        _build_json_format(columns),
        "assignment_id",
        F.concat_ws("/", "login", "path"),
    )
    return (
        parsed
        if with_json
        else parsed.withColumn("cell_json", F.lit(None).cast("array<string>"))
    )


@cache
def _build_json_format(columns: tuple[str, ...]) -> JsonFormat:
    column_exprs = {name: COLUMN_PARSERS[name].of_variant() for name in columns}
    has_cells = json_text.has_array("json", ".cells")
    scan_rows = partial(
        _scan_notebook, {name: COLUMN_PARSERS[name].of_scan for name in columns}
    )
    # Attachments and saved widgets can be as large as outputs, and are only needed to write the notebook back out.
    shape_type = dict if set(columns) & set(JSON_COLUMNS) else Projection
    return JsonFormat(
        "notebook",
        has_cells,
        column_exprs,
        shape_type(cells=[shape_type(CELL_SHAPE)]),
        _validate_notebook,
        scan_rows,
    )


def _validate_notebook(notebook: Value) -> tuple[str, str] | None:
    return (
        None
        if isinstance(get_path(notebook, "cells"), list)
        else ("no_cells", "the JSON has no array of cells")
    )


def _scan_notebook(
    readings: dict[str, Callable], notebook: dict, n_pieces: int
) -> list[dict]:
    return [{name: extract(notebook) for name, extract in readings.items()}]


def _parse_cells(data_type: str) -> Column:
    return json_text.field("json", ".cells", f"array<{data_type}>")


def _extract_cell_field(name: str, data_type: str) -> Column:
    return _parse_cells(f"struct<{name}: {data_type}>")[name]


def _make_cell_scanner(extract: Callable[[Value], object]) -> Callable[[dict], list]:
    return lambda notebook: [extract(cell) for cell in notebook["cells"]]


def _text(source: Column) -> Column:
    return F.coalesce(
        F.array_join(source.try_cast("array<string>"), ""),
        json_text.string_value(source),
        F.lit(""),
    )


def _scan_cell_text(cell: Value) -> str:
    source = get_path(cell, "source")
    return json_scan.string_value(source) or "".join(
        json_scan.as_text(line) or "" for line in elements(source)
    )


def _parse_cell_metadata(stored: Column) -> Column:
    flags = (json_text.boolean_value(stored[flag]).alias(flag) for flag in CELL_FLAGS)
    return F.struct(json_text.string_value(stored["problem"]).alias("problem"), *flags)


def _scan_cell_metadata(cell: Value) -> dict:
    flags = {
        flag: json_scan.boolean_value(get_path(cell, "metadata", flag))
        for flag in CELL_FLAGS
    }
    return {
        "problem": json_scan.string_value(get_path(cell, "metadata", "problem")),
        **flags,
    }


def _run(cell: Column) -> Column:
    def to_error_struct(error: Column) -> Column:
        name = json_text.string_value(error["ename"])
        text = json_text.string_value(error["evalue"])
        return F.struct(name.alias("name"), text.alias("text"))

    errors = F.transform(
        F.filter(cell["outputs"], lambda output: output["output_type"] == "error"),
        to_error_struct,
    )
    return F.struct(
        json_text.is_number(cell["execution_count"]).alias("was_run"),
        F.get(errors, 0).alias("error"),
    )


def _scan_cell_execution(cell: Value) -> dict:
    errors = (
        {
            "name": json_scan.string_value(output.get("ename")),
            "text": json_scan.string_value(output.get("evalue")),
        }
        for output in elements(get_path(cell, "outputs"))
        if json_scan.string_value(get_path(output, "output_type")) == "error"
    )
    return {
        "was_run": json_scan.is_number(get_path(cell, "execution_count")),
        "error": next(errors, None),
    }


def _clear_cell_outputs(cell: Column) -> Column:
    empty_array = F.parse_json(F.lit("[]"))
    fields = F.transform_values(
        cell.try_cast(OBJECT_SCHEMA),
        lambda name, value: F.when(name == "outputs", empty_array).otherwise(value),
    )
    has_outputs = F.to_json(F.try_variant_get(cell, "$.outputs", "variant")) != "[]"
    return F.when(has_outputs, F.to_json(fields)).otherwise(F.to_json(cell))


def _clear_scanned_cell_outputs(cell: Value) -> str:
    return json_scan.as_json(
        cell if get_path(cell, "outputs") is None else cell | {"outputs": []}
    )


class _ColumnParser(NamedTuple):
    """The variant-based and scanner-based parsers for one notebook column."""

    of_variant: Callable[[], Column]
    of_scan: Callable[[dict], object]


COLUMN_PARSERS = {
    "cell_types": _ColumnParser(
        lambda: _extract_cell_field("cell_type", "string"),
        _make_cell_scanner(lambda cell: json_scan.as_text(get_path(cell, "cell_type"))),
    ),
    "texts": _ColumnParser(
        lambda: F.transform(_extract_cell_field("source", "variant"), _text),
        _make_cell_scanner(_scan_cell_text),
    ),
    "metadata": _ColumnParser(
        lambda: F.transform(
            _extract_cell_field("metadata", METADATA_SCHEMA), _parse_cell_metadata
        ),
        _make_cell_scanner(_scan_cell_metadata),
    ),
    "runs": _ColumnParser(
        lambda: F.transform(
            _parse_cells(
                f"struct<execution_count: variant, outputs: array<{OUTPUT_SCHEMA}>>"
            ),
            _run,
        ),
        _make_cell_scanner(_scan_cell_execution),
    ),
    "cell_json": _ColumnParser(
        lambda: F.transform(_parse_cells("variant"), _clear_cell_outputs),
        _make_cell_scanner(_clear_scanned_cell_outputs),
    ),
    "other_fields": _ColumnParser(
        lambda: F.to_json(
            F.map_filter(
                json_text.field("json", "", OBJECT_SCHEMA),
                lambda name, _: name != "cells",
            )
        ),
        lambda notebook: json_scan.as_json(
            {name: value for name, value in notebook.items() if name != "cells"}
        ),
    ),
    "output_counts": _ColumnParser(
        lambda: F.transform(
            _extract_cell_field("outputs", "array<boolean>"),
            lambda outputs: F.zeroifnull(F.array_size(outputs)),
        ),
        _make_cell_scanner(lambda cell: len(elements(get_path(cell, "outputs")))),
    ),
}


# A notebook is serialized as this prefix, its comma-separated cells, and `closing_json`.
OPENING_JSON = '{"cells":['


def closing_json() -> Column:
    """Build the JSON that follows a notebook's last cell from the row's `other_fields`."""
    suffix = F.substr("other_fields", F.lit(2))
    return F.concat(F.when(suffix == "}", "]").otherwise("],"), suffix)


def clear_outputs(notebooks: DataFrame) -> DataFrame:
    """Serialize notebooks parsed `with_json` to `cleaned` JSON without outputs, and count the removed outputs."""
    return filter_accepted(notebooks).select(
        *FILE_KEY,
        F.array_size("output_counts").alias("n_cells"),
        F.array_size(F.array_remove("output_counts", 0)).alias("n_cleared"),
        F.aggregate(
            "output_counts", F.lit(0), lambda total, count: total + count
        ).alias("n_outputs"),
        F.concat(
            F.lit(OPENING_JSON), F.array_join("cell_json", ","), closing_json()
        ).alias("cleaned"),
    )


def notebook_cells(notebooks: DataFrame) -> DataFrame:
    """Explode notebooks into one row per cell, with its `pos`, type, text, metadata flags and `problem` name.

    An exercise or poll heading overrides the stored `is_question` and `is_poll`.
    """
    cells = filter_accepted(notebooks).select(
        *FILE_KEY,
        F.array_size("texts").alias("n_cells"),
        F.posexplode(F.arrays_zip("cell_types", "texts", "metadata")).alias(
            "pos", "cell"
        ),
    )
    cell_columns = (
        F.col("cell.cell_types").alias("cell_type"),
        F.col("cell.texts").alias("text"),
        "cell.metadata.*",
    )
    return tag_cells(cells.select(*FILE_KEY, "n_cells", "pos", *cell_columns))


def tag_cells(cells: DataFrame) -> DataFrame:
    """Flag the Markdown cells that start with an exercise or poll heading."""
    is_markdown = F.col("cell_type") == "markdown"
    is_exercise = is_markdown & F.col("text").rlike(EXERCISE_HEADING)
    is_poll = is_markdown & ~is_exercise & F.col("text").rlike(POLL_HEADING)
    return cells.withColumns(
        {
            "is_question": F.when(is_exercise | is_poll, True).otherwise(
                F.col("is_question")
            ),
            "is_poll": F.when(is_poll, True).otherwise(F.col("is_poll")),
        }
    )


def without_template(notebooks: DataFrame) -> DataFrame:
    """Return the keys of valid student notebooks that have no valid template to extract prompts from."""
    valid_keys = filter_accepted(notebooks).select(*FILE_KEY)
    return filter_student_rows(valid_keys).join(
        filter_template_rows(valid_keys), TEMPLATE_KEY, "left_anti"
    )
