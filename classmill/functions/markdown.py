"""Expressions for rendering notebook Markdown as HTML.

Supports the syntax common in answers: fenced code, headings, bullet lists, paragraphs, emphasis and inline code.
All text is escaped first, so student-written HTML is displayed as text and never executed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from classmill.functions.markup import escape
from classmill.functions.text import concat

BULLET = r"[ \t]*+[-*+] "
FENCE = r"```++[^`\n]*+(?![^\n])"
HEADING = r"#{1,6} "
TEXT_LINE = r"[^\S\n]*+\S.*+"
BLOCK_KINDS = [
    rf"{FENCE}(?:\n(?!{FENCE}).*+)*+(?:\n{FENCE})?+",
    rf"{HEADING}.*+",
    rf"{BULLET}.*+(?:\n{BULLET}.*+)*+",
    rf"{TEXT_LINE}(?:\n(?!{FENCE}|{HEADING}|{BULLET}){TEXT_LINE})*+",
]
BLOCK = rf"(?md)^(?:{'|'.join(BLOCK_KINDS)})"
CODE_SPAN = r"(`++)[^`\n]++\1"
CODE_OR_PROSE = rf"{CODE_SPAN}|`++|[^`]++"
EMPHASIS = {
    r"\*\*(?=\S)([^*\n]++)\*\*": "<strong>$1</strong>",
    r"\*(?=\S)([^*\n]++)(?<=\S)\*": "<em>$1</em>",
}


def render_code_block(text: Column) -> Column:
    """Render text as an escaped HTML code block."""
    return concat("<pre><code>", escape(text), "</code></pre>")


def render_markdown(text: Column) -> Column:
    """Render Markdown text as HTML blocks."""
    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(BLOCK), 0), _render_block), "\n"
    )


def _render_block(block: Column) -> Column:
    inline = F.array_join(
        F.transform(
            F.regexp_extract_all(escape(block), F.lit(CODE_OR_PROSE), 0), _render_span
        ),
        "",
    )
    level = F.instr(block, " ") - 1
    code = F.regexp_replace(block, rf"\A{FENCE}\n?|\n?(?<=\n){FENCE}\z", "")
    list_items = F.regexp_replace(inline, rf"(?md)^{BULLET}(.*)", "<li>$1</li>")
    return (
        F.when(block.rlike(rf"\A{FENCE}"), render_code_block(code))
        .when(
            block.rlike(rf"\A{HEADING}"),
            concat("<h", level, ">", F.substr(inline, level + 2), "</h", level, ">"),
        )
        .when(block.rlike(rf"\A{BULLET}"), concat("<ul>", list_items, "</ul>"))
        .otherwise(concat("<p>", inline, "</p>"))
    )


def _render_span(span: Column) -> Column:
    prose = span
    for pattern, replacement in EMPHASIS.items():
        prose = F.regexp_replace(prose, pattern, replacement)
    return F.when(
        span.rlike(CODE_SPAN), concat("<code>", F.btrim(span, F.lit("`")), "</code>")
    ).otherwise(prose)
