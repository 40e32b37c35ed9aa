"""Jobs that parse saved class lists and build flashcard decks and contact sheets from them."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.coursework import Coursework
from classmill.operators import class_lists, decks, enrollment
from classmill.operators.class_lists import ROW_KEY
from classmill.operators.decks import MEDIA_KEY
from classmill.operators.quarantine import filter_accepted, build_quarantine
from classmill.plans.lineage import materialize, run_concurrently
from classmill.plans.skew import ensure_parallelism
from classmill.reports import pages, sheets
from classmill.sinks.output import Output
from classmill.sources.folders import scan_saved_media, scan_saved_pages

DECK_FORMATS = ("csv", "html")
RECORD_COLUMNS = [
    *ROW_KEY,
    "first_name",
    "last_name",
    "full_name",
    "class_year",
    "image_src",
    "image_dst",
]


class _IngestedPages(NamedTuple):
    """Class list pages, parsed once and reused across all outputs of a job."""

    pages: DataFrame
    students: DataFrame
    quarantine: DataFrame


def _ingest_pages(raw_pages: DataFrame) -> _IngestedPages:
    parsed = materialize(class_lists.parse_pages(raw_pages))
    student_rows = materialize(class_lists.parse_students(parsed))
    return _IngestedPages(
        parsed, filter_accepted(student_rows), build_quarantine(parsed, student_rows)
    )


def _load_inputs(
    spark: SparkSession, data_dir: str, html_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Load the saved pages and their media files, from `html_dir` if it is set."""
    data = Coursework(spark, data_dir)
    if html_dir:
        return scan_saved_pages(spark, html_dir), materialize(
            scan_saved_media(spark, html_dir)
        )
    return data.saved_pages, data["media_files"]


def class_list_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the class list table from each saved page. Pages without a valid table are written to `quarantine`."""
    parsed = materialize(Coursework(spark, data_dir).class_lists)
    Output(spark, out_dir).write(
        tables={
            "quarantine": build_quarantine(parsed).filter(F.col("reason") == "table")
        }
    )
    return class_lists.explode_table_cells(parsed)


def course_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the course number, section and term from the heading of each saved class list."""
    return class_lists.course_headers(Coursework(spark, data_dir).class_lists)


def enrollment_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the enrolled students with their names, class year and photo.

    Writes the `enrollment` and `quarantine` tables.
    """
    ingested = _ingest_pages(Coursework(spark, data_dir).saved_pages)
    tables = {
        "enrollment": ingested.students.select(RECORD_COLUMNS),
        "quarantine": ingested.quarantine,
    }
    return Output(spark, out_dir).write(tables=tables)["enrollment"]


def nickname_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each line of the manually maintained nickname lists is parsed, so that staff can correct them."""
    return enrollment.parse_nicknames(Coursework(spark, data_dir)["course_files"])


def _enrolled_with_nicknames(data: Coursework) -> DataFrame:
    return enrollment.match_nicknames(
        data.enrolled, enrollment.parse_nicknames(data["course_files"])
    )


def enrollment_nicknames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrolled student with their preferred name."""
    return _enrolled_with_nicknames(Coursework(spark, data_dir)).select(
        *ROW_KEY, "full_name", "nickname", "matched"
    )


def enrollment_roster_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the registrar's student records to code host logins by name."""
    data = Coursework(spark, data_dir)
    return enrollment.link_students_to_roster(
        _enrolled_with_nicknames(data), data.names
    )


def enrollment_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge class list snapshots into the `history` table of enrollment intervals per student.

    Only pages not yet in the `saves` table are parsed, and only the affected classes are recomputed. Loading is
    idempotent, and snapshots may arrive out of order.
    """
    output = Output(spark, out_dir)
    snapshots = output.table("saves")
    history = output.table("history", enrollment.HISTORY_KEY)
    new_pages = Coursework(spark, data_dir).saved_pages
    if snapshots.version is not None:
        new_pages = new_pages.join(snapshots.read(), "page_id", "left_anti")
    ingested = _ingest_pages(new_pages)
    snapshots.upsert(
        enrollment.build_class_snapshots(ingested.pages, ingested.students)
    )
    affected = snapshots.groups_changed_since(
        history.version or 0, enrollment.CLASS_KEY
    )
    history.replace_groups(
        affected.select(enrollment.CLASS_KEY),
        enrollment.build_enrollment_history(affected),
        snapshots.version,
    )
    return history.read()


def _sync_media(
    output: Output,
    cards: DataFrame,
    photos: DataFrame,
    media_files: DataFrame,
    delete: bool,
) -> DataFrame:
    table = output.table(
        "deck_media", MEDIA_KEY, base=decks.filter_media_by_folder(media_files, "deck")
    )
    plan = materialize(decks.plan_media_sync(cards, photos, table.read(), delete))
    upserts = photos.join(
        plan.filter(F.col("action").isin("copied", "replaced")), MEDIA_KEY, "left_semi"
    )
    table.upsert(
        upserts.select(*MEDIA_KEY, "content"),
        deleted=plan.filter(F.col("action") == "deleted"),
    )
    return plan


def deck_media_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    delete: bool = True,
) -> DataFrame:
    """Upsert new and changed deck photos into the `deck_media` table, removing stale ones if `delete` is set.

    The table overlays these changes on the input deck media. Returns the action taken for each file.
    """
    data = Coursework(spark, data_dir)
    cards = materialize(decks.build_deck_cards(data.enrolled, data["media_files"]))
    photos = decks.get_deck_photos(cards, data["media_files"])
    return _sync_media(
        Output(spark, out_dir), cards, photos, data["media_files"], delete
    )


def _publish_decks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    html_dir: str | None,
    deck_format: str,
    delete: bool,
) -> DataFrame:
    if deck_format not in DECK_FORMATS:
        raise ValueError(
            f"Unknown deck format {deck_format!r}; choose one of {', '.join(DECK_FORMATS)}"
        )
    raw_pages, media_files = _load_inputs(spark, data_dir, html_dir)
    ingested = _ingest_pages(raw_pages)
    output = Output(spark, out_dir)
    cards = materialize(decks.build_deck_cards(ingested.students, media_files))
    photos = materialize(decks.get_deck_photos(cards, media_files))
    files = decks.build_photo_files(ensure_parallelism(photos, "page_id"))
    documents = {
        "decks": (
            sheets.build_deck_sheets(cards)
            if deck_format == "csv"
            else pages.render_contact_sheets(cards)
        )
    }
    without_photo = cards.filter(~F.col("has_photo")).select(
        "page_id", "card_no", "full_name", "image_src"
    )
    tables = {"quarantine": ingested.quarantine, "without_photo": without_photo}
    run_concurrently(
        spark,
        partial(output.write, tables, documents, {"decks": files}),
        partial(_sync_media, output, cards, photos, media_files, delete),
    )
    return cards


def flashcard_deck(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    html_dir: str | None = None,
    deck_format: str = "csv",
    delete: bool = False,
) -> DataFrame:
    """Build a flashcard deck of names and photos from each saved class list, as `csv` or `html`.

    Returns the cards. Writes each deck and its photo folder to `decks/<page id>`, and records that need review to the
    `quarantine` and `without_photo` tables. Updates the `deck_media` table as `deck_media_sync` does. `delete` removes
    stale photos from that table but not from disk; use `deck_folder_publish` for folders without them. If `html_dir`
    is set, reads the browser-saved pages and photos from that folder.
    """
    cards = _publish_decks(spark, data_dir, out_dir, html_dir, deck_format, delete)
    card_columns = (
        column.alias(name.lower().replace(" ", "_"))
        for name, column in sheets.deck_columns().items()
    )
    return cards.select("page_id", "card_no", "deck_name", *card_columns, "has_photo")


def contact_sheet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    html_dir: str | None = None,
    delete: bool = False,
) -> DataFrame:
    """Build a web page of enrolled students' photos and names from each saved class list.

    Returns the figures and writes the same outputs as `flashcard_deck` in `html` format.
    """
    cards = _publish_decks(spark, data_dir, out_dir, html_dir, "html", delete)
    return cards.select(
        "page_id",
        F.col("card_no").alias("figure_no"),
        "title",
        F.col("full_name").alias("caption"),
        "img_src",
    )
