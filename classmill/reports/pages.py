"""Render HTML pages. All data values are escaped, and pages load no network resources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.markdown import render_code_block, render_markdown
from classmill.functions.markup import escape
from classmill.functions.paths import base_name, join_path
from classmill.functions.text import concat
from classmill.operators.decks import deck_file_path
from classmill.reports.fragments import (
    FragmentSpec,
    union_fragments,
    build_row_fragments,
    build_file_fragments,
)

TOP, BODY, BOTTOM = 0, 1, 2

BASE_STYLE = "body { font: 16px/1.4 system-ui, sans-serif; margin: 2em auto; max-width: 60em; padding: 0 1em; }"
CONTACT_STYLE = """
main { display: grid; gap: 1em; grid-template-columns: repeat(auto-fill, 7em); }
figure { margin: 0; text-align: center; break-inside: avoid; }
img { width: 100%; aspect-ratio: 3 / 4; object-fit: contain; }"""
REVIEW_STYLE = """
section + section { break-before: page; }
dt { font-weight: 600; margin-top: 1em; }
dd { break-inside: avoid; white-space: pre-line; }
th, td { padding: 0.1em 1em 0.1em 0; text-align: left; vertical-align: top; }
table.integer td { text-align: right; }"""
NOTEBOOK_STYLE = """
.question { border-top: 2px solid #888; margin-top: 2em; }
.answer { border-left: 3px solid #ccc; margin: 0.7em 0; padding-left: 1em; }
pre { overflow-x: auto; }"""


def _render_template(template: str, *values: Column | str) -> Column:
    """Replace each `%s` in the template with the corresponding HTML-escaped column value."""
    return F.format_string(template, *map(escape, values))


def _page_layout(title: Column | str, style: str) -> list[FragmentSpec]:
    header = concat(
        _render_template(
            '<!DOCTYPE html>\n<html>\n<head>\n<meta charset="utf-8">\n<title>%s</title>\n',
            title,
        ),
        f"<style>\n{BASE_STYLE}{style}\n</style>\n</head>\n<body>\n",
        _render_template("<h1>%s</h1>\n<main>\n", title),
    )
    return [([TOP], header), ([BOTTOM], "</main>\n</body>\n</html>\n")]


def _html_file_name(name: Column | str) -> Column:
    return concat(F.regexp_replace(name, r"\.[^./]*\z", ""), ".html")


def render_contact_sheets(cards: DataFrame) -> DataFrame:
    """Render one page per class roster, showing each person's photo and name."""
    file_path = deck_file_path(concat(F.translate("deck_name", "/", "_"), ".html"))
    photo = F.when(
        F.isnotnull("img_src"),
        _render_template('<img src="%s" alt="%s">', "img_src", "full_name"),
    ).otherwise("")
    figure = concat(
        "<figure>",
        photo,
        _render_template("<figcaption>%s</figcaption></figure>\n", "full_name"),
    )
    return union_fragments(
        build_file_fragments(
            cards, file_path, *_page_layout("title", CONTACT_STYLE), using=["title"]
        ),
        build_row_fragments(cards, file_path, ([BODY, "card_no"], figure)),
    )


def render_survey_reports(entries: DataFrame, records: DataFrame) -> DataFrame:
    """Render one page per survey, with a section for each respondent.

    Each section lists their overall answers, followed by a teammate table and self-review for each peer question.
    """
    file_path = join_path("survey_id", _html_file_name(base_name("file_name")))
    surveys = records.select("survey_id", "file_name", "survey_name").distinct()
    sections = entries.select(
        "survey_id", "file_name", "section_no", "person_name"
    ).distinct()
    is_overall, is_peer, is_self = (
        F.col("kind") == kind for kind in ("overall", "peer", "self")
    )

    section_start_pos, overall_pos, peer_pos, section_end_pos = (
        [BODY, "section_no", index] for index in range(4)
    )
    table_start_pos, table_row_pos, table_end_pos = (
        [*peer_pos, "question_pos", index] for index in range(3)
    )
    table_header = _render_template(
        '<dt>%s</dt>\n<dd><table class="%s"><tr><th></th><th>Rated by teammates</th><th>Rated teammates</th></tr>\n',
        "question",
        F.when(F.col("is_integer"), "integer").otherwise("text"),
    )
    teammate_row = _render_template(
        "<tr><th>%s</th><td>%s</td><td>%s</td></tr>\n",
        "teammate_name",
        "received",
        "given",
    )
    self_review = _render_template("</table><p>Self: %s</p></dd>\n", "own_answer")
    overall_answer = _render_template(
        "<dt>%s</dt>\n<dd>%s</dd>\n", "question", "own_answer"
    )
    return union_fragments(
        build_row_fragments(
            surveys, file_path, *_page_layout("survey_name", REVIEW_STYLE)
        ),
        build_row_fragments(
            sections,
            file_path,
            (
                section_start_pos,
                _render_template("<section>\n<h2>%s</h2>\n<dl>\n", "person_name"),
            ),
            (section_end_pos, "</dl>\n</section>\n"),
        ),
        build_row_fragments(
            entries,
            file_path,
            ([*overall_pos, "question_pos"], F.when(is_overall, overall_answer)),
            (table_start_pos, F.when(is_self, table_header)),
            (
                [*table_row_pos, "teammate_name", "teammate"],
                F.when(is_peer, teammate_row),
            ),
            (table_end_pos, F.when(is_self, self_review)),
        ).filter(F.isnotnull("text")),
    )


def render_cells(cells: DataFrame) -> DataFrame:
    """Render each cell of the combined notebooks as an `html` block for the page named by `out_name`."""
    text = F.col("text")
    content = F.when(F.col("cell_type") == "markdown", render_markdown(text)).otherwise(
        render_code_block(text)
    )
    html = concat('<div class="', F.col("role"), '">\n', content, "\n</div>\n")
    return cells.select(
        "assignment_id",
        "path",
        "cell_no",
        _html_file_name("out_name").alias("out_name"),
        "prompt_idx",
        "role",
        html.alias("html"),
    )


def render_notebook_pages(rendered_cells: DataFrame) -> DataFrame:
    """Build notebook pages from the output of `render_cells`."""
    file_path = join_path("assignment_id", "out_name")
    return union_fragments(
        build_row_fragments(
            rendered_cells.filter(F.col("cell_no") == 0),
            file_path,
            *_page_layout("path", NOTEBOOK_STYLE),
        ),
        build_row_fragments(
            rendered_cells, file_path, ([BODY, "cell_no"], F.col("html"))
        ),
    )
