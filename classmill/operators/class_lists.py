"""Parse class lists saved from the registrar's site as HTML pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions import markup
from classmill.functions.csv_text import get_field_value
from classmill.functions.text import concat, null_if_empty, strip
from classmill.operators.quarantine import filter_accepted, rejection
from classmill.plans.lineage import with_column_evaluated_once

# HTML id of the class list table, and regexes for the term, the course and section, and student names.
TABLE_ID = "pg0_V_ggClassList"
TERM_PATTERN = r"(Spring|Fall) Term - ([0-9]{4})"
COURSE_PATTERN = r"(?d)\A(.+)-0([0-9]+)"
NAME_PATTERN = r"(?mdU)^(.+?), (\S+)"

# Maps the registrar's class codes to display names.
CLASS_YEARS = {
    "FF": "First-year",
    "SO": "Sophomore",
    "JR": "Junior",
    "SR": "Senior",
    "TF": "Transfer",
    "XR": "Cross-registered",
}
# First word of the Status field for enrolled students.
REGISTERED = "Registered"

ROW_KEY = ["page_id", "row_idx"]


def parse_pages(pages: DataFrame, table_id: str = TABLE_ID) -> DataFrame:
    """Parse each page's `columns`, data `rows` and `course` heading, and set `rejection` if any of them is invalid.

    `rows` is null without a valid table and `course` is null without a valid heading, independently of each other.
    """
    parsed = with_column_evaluated_once(
        pages, "table", F.get(markup.elements("html", "table", table_id), 0)
    )
    parsed = _with_course(_with_table_data(parsed))
    has_required_columns = F.array_contains("columns", "Class") & F.array_contains(
        "columns", "Status"
    )
    page_rejection = rejection(
        "enrollment",
        "page_id",
        F.col("html"),
        (
            F.isnull("rows"),
            "table",
            "no class list table with one header row and a data row",
        ),
        (
            F.isnull("course"),
            "heading",
            "the heading does not give a term, a course number and a section",
        ),
        (
            ~has_required_columns,
            "columns",
            "the table has no Class or no Status column",
        ),
    )
    return parsed.select(
        "page_id", "org", "saved_at", "columns", "rows", "course", page_rejection
    )


def _header_cells(row: Column) -> Column:
    return F.filter(row, lambda cell: cell.rlike(r"(?i)\A<th"))


def _with_table_data(pages: DataFrame) -> DataFrame:
    grid = F.transform(
        markup.elements("table", "tr"), lambda row: markup.elements(row, "t[dh]")
    )
    header_rows = F.filter(
        F.transform("grid", _header_cells), lambda cells: F.array_size(cells) > 0
    )
    column_names = F.transform(
        F.get(header_rows, 0),
        lambda cell, index: F.coalesce(
            null_if_empty(markup.inner_html(cell)), concat("_", index)
        ),
    )
    data_rows = F.filter(
        "grid",
        lambda row: (F.array_size(row) == F.array_size("columns"))
        & (F.array_size(_header_cells(row)) == 0),
    )
    pages = with_column_evaluated_once(pages, "grid", grid)
    pages = with_column_evaluated_once(
        pages, "columns", F.when(F.array_size(header_rows) == 1, column_names)
    )
    pages = with_column_evaluated_once(
        pages,
        "rows",
        F.transform(data_rows, lambda row: F.transform(row, markup.inner_html)),
    )
    return pages.withColumn("rows", F.when(F.array_size("rows") > 0, F.col("rows")))


def _with_course(pages: DataFrame) -> DataFrame:
    """Parse the heading `term | program | number-section | course name` into a `course` struct."""
    head_rows = F.flatten(
        F.transform(
            markup.elements("table", "thead"), lambda head: markup.elements(head, "tr")
        )
    )
    pages = pages.withColumn(
        "heading", markup.decode_entities(markup.strip_tags(F.get(head_rows, 0)))
    )
    pages = with_column_evaluated_once(
        pages, "fields", F.transform(F.split("heading", r"\|"), strip)
    )
    season, year = (
        F.regexp_extract(F.get("fields", 0), TERM_PATTERN, group) for group in (1, 2)
    )
    number, section = (
        F.regexp_extract(F.get("fields", 2), COURSE_PATTERN, group) for group in (1, 2)
    )
    term_code = F.concat(F.substring(season, 1, 2), F.substring(year, 3, 2))
    course = F.struct(
        number.alias("course_number"),
        section.alias("section"),
        season.alias("season"),
        year.try_cast("int").alias("course_year"),
        F.get("fields", 3).alias("course_name"),
        concat(number, " §", section, " ", season, " ", year).alias("title"),
        concat(
            number, " §", F.regexp_replace(section, r"\A0+(?=.)", ""), " ", term_code
        ).alias("deck_name"),
    )
    is_valid = (F.array_size("fields") == 4) & (season != "") & (number != "")
    return with_column_evaluated_once(pages, "course", F.when(is_valid, course))


def explode_table_cells(parsed: DataFrame) -> DataFrame:
    """Explode each valid table into one row per data cell, regardless of which columns it has."""
    return (
        parsed.select(
            "page_id", "columns", F.posexplode("rows").alias("row_idx", "row")
        )
        .select("*", F.posexplode("row").alias("col_idx", "cell_html"))
        .select(
            *ROW_KEY,
            "col_idx",
            F.get("columns", "col_idx").alias("column_name"),
            "cell_html",
        )
    )


def course_headers(parsed: DataFrame) -> DataFrame:
    """Return the course, section and term of each page with a valid heading."""
    return parsed.filter(F.isnotnull("course")).select("page_id", "course.*")


def parse_students(parsed: DataFrame) -> DataFrame:
    """Extract the registered students from accepted pages. Rows without a parsable name get a `rejection`."""
    status = F.regexp_extract(
        get_field_value("row", "columns", "Status"), r"[\p{L}\p{N}_]+", 0
    )
    photo_cells = F.filter(
        "row", lambda cell: F.array_size(markup.find_opening_tags(cell, "img")) > 0
    )
    rows = (
        filter_accepted(parsed)
        .select("*", F.posexplode("rows").alias("row_idx", "row"))
        .filter(status == REGISTERED)
    )
    img_tag = F.get(markup.find_opening_tags("cell", "img"), 0)
    student = F.struct(
        F.translate(
            strip(markup.decode_entities(markup.strip_tags("cell"))), "_", " "
        ).alias("text"),
        markup.decode_entities(markup.get_attribute(img_tag, "src")).alias("image_src"),
    )
    rows = with_column_evaluated_once(
        with_column_evaluated_once(rows, "cell", F.get(photo_cells, 0)),
        "student",
        student,
    )
    last_name, first_name = (
        F.regexp_extract("student.text", NAME_PATTERN, group) for group in (1, 2)
    )
    full_name = concat(first_name, " ", last_name)
    class_years = F.map_from_arrays(
        F.lit(list(CLASS_YEARS)), F.lit(list(CLASS_YEARS.values()))
    )
    return rows.select(
        *ROW_KEY,
        "org",
        "course.title",
        "course.deck_name",
        first_name.alias("first_name"),
        last_name.alias("last_name"),
        full_name.alias("full_name"),
        F.try_element_at(class_years, get_field_value("row", "columns", "Class")).alias(
            "class_year"
        ),
        "student.image_src",
        F.concat(
            full_name, F.regexp_substr("student.image_src", F.lit(r"\.[^.]+\z"))
        ).alias("image_dst"),
        rejection(
            "enrollment",
            "page_id",
            F.array_join("row", "\n"),
            (
                null_if_empty(first_name).isNull(),
                "name",
                "no cell with a photo and a name as Last, First",
            ),
            item=concat("row ", F.col("row_idx")),
        ),
    )
