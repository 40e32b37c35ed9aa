"""Publish the deck folders that users import into a flashcard program.

classmill never deletes files from previous runs, so removing a photo from a deck creates a new edition: a sibling
folder containing the retained files. Decks with only added or changed photos are updated in place. Edition 0 contains
the deck's initial media and is immutable.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.coursework import Coursework
from classmill.functions.paths import join_path
from classmill.functions.text import concat
from classmill.operators import decks
from classmill.operators.decks import MEDIA_KEY
from classmill.plans.lineage import materialize, materialize_all, run_concurrently
from classmill.plans.skew import lookup_join, ensure_parallelism
from classmill.reports import sheets
from classmill.sinks.files import sanitize_file_name
from classmill.sinks.output import Output
from classmill.sinks.tables import VersionedTable
from classmill.sources.folders import read_files


def _read_media(
    output: Output, editions: DataFrame, known_paths: DataFrame
) -> DataFrame:
    """Read the editions' media files, mapping sanitized file names back to their originals in `known_paths`."""
    edition_paths = lookup_join(
        known_paths.select(MEDIA_KEY).dropna(), editions, ["page_id"]
    )
    sanitized = edition_paths.select(
        "path", sanitize_file_name(join_path("media_folder", "path")).alias("name")
    )
    renamed = sanitized.filter(~F.col("name").endswith(concat("/", F.col("path"))))
    original_paths, folder_prefixes = materialize_all(
        renamed.groupBy("name").agg(F.min("path").alias("was")),
        editions.select(
            "page_id", concat(sanitize_file_name("media_folder"), "/").alias("prefix")
        ),
    )
    files = read_files(output.spark, output.path("decks"), shared_levels=1)
    return (
        files.withColumn(
            "page_id", F.substring_index("name", "/", 1).try_cast("bigint")
        )
        .join(folder_prefixes, "page_id")
        .filter(F.col("name").startswith(F.col("prefix")))
        .join(original_paths, "name", "left")
        .select(
            "page_id",
            F.coalesce("was", F.substr("name", F.length("prefix") + 1)).alias("path"),
            "content",
        )
    )


def _write_initial_versions(
    output: Output, cards: DataFrame, base_media: DataFrame
) -> DataFrame:
    """Write `base_media` as edition 0 of each deck in `cards`, and return those editions."""
    initial_decks = cards.select(
        "page_id", F.lit(0).alias("edition"), "deck_name"
    ).distinct()
    folder = join_path("page_id", "edition", "deck_name")
    editions = materialize(
        initial_decks.select("page_id", "edition", folder.alias("media_folder"))
    )
    files = lookup_join(base_media, editions, ["page_id"]).dropDuplicates(MEDIA_KEY)
    output.write(files={"decks": _to_file_rows(ensure_parallelism(files, "page_id"))})
    return editions


def _to_file_rows(media: DataFrame) -> DataFrame:
    return media.select(join_path("media_folder", "path").alias("file"), "content")


def _plan_next_versions(
    cards: DataFrame, plan: DataFrame, published: DataFrame
) -> DataFrame:
    """Return each deck's target `edition`, an `is_new` flag, and its `media_folder` relative to `decks`."""
    with_deletes = (
        plan.filter(F.col("action") == "deleted")
        .select("page_id", F.lit(True).alias("shrinks"))
        .distinct()
    )
    folder = join_path("page_id", "edition", "deck_name")
    is_initial = F.col("edition") == 0
    return (
        cards.select("page_id", "deck_name")
        .distinct()
        .join(published, "page_id")
        .join(with_deletes, "page_id", "left")
        .withColumn(
            "is_new",
            is_initial | F.isnotnull("shrinks") | (F.col("media_folder") != folder),
        )
        .withColumn("edition", F.col("edition") + F.col("is_new").cast("int"))
        .select("page_id", "edition", folder.alias("media_folder"), "is_new")
    )


def _sync_table(table: VersionedTable, files: DataFrame, editions: DataFrame) -> None:
    """Sync the table with `files` for the decks in `editions`, writing only the changes."""
    existing = table.read(matching=editions.select("page_id")).select(
        *MEDIA_KEY, F.md5("content").alias("md5")
    )
    upserts = files.join(existing, [*MEDIA_KEY, "md5"], "left_anti").select(
        *MEDIA_KEY, "content"
    )
    table.upsert(upserts, deleted=existing.join(files, MEDIA_KEY, "left_anti"))


def deck_folder_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    delete: bool = True
) -> DataFrame:
    """Publish the current cards to the deck folders, excluding stale photos if `delete` is set.

    Returns the media files as read back after the write. Each deck is stored in `decks/<page id>/<edition>` as a card
    file and a media folder of the same name. The `editions` table tracks the current editions, `deck_media` mirrors
    their folders, `deleted` lists the files excluded by this run, and `renamed_decks` lists those whose names are
    invalid on the file system. A new deck's initial media is written first, so every run plans against files on disk.
    """
    data = Coursework(spark, data_dir)
    output = Output(spark, out_dir)
    cards = materialize(decks.build_deck_cards(data.enrolled, data["media_files"]))
    media_table = output.table(
        "deck_media",
        MEDIA_KEY,
        base=decks.filter_media_by_folder(data["media_files"], "deck"),
    )
    empty_editions = spark.createDataFrame(
        [], "page_id bigint, edition int, media_folder string"
    ).limit(0)
    editions_table = output.table("editions", ["page_id"], base=empty_editions)
    published = editions_table.read()
    base_media = media_table.read()
    known_paths = base_media.select(MEDIA_KEY).union(
        cards.select("page_id", "image_dst")
    )
    published = published.unionByName(
        _write_initial_versions(
            output, cards.join(published, "page_id", "left_anti"), base_media
        )
    )
    existing = _read_media(output, published, known_paths)
    photos, existing = materialize_all(
        decks.get_deck_photos(cards, data["media_files"]).drop("deck_name"), existing
    )
    plan = materialize(decks.plan_media_sync(cards, photos, existing, delete))
    editions = materialize(_plan_next_versions(cards, plan, published))

    actions = lookup_join(plan, editions, ["page_id"])
    is_copied = F.col("action").isin("copied", "replaced")
    retained = existing.join(
        actions.filter("is_new").filter(~is_copied & (F.col("action") != "deleted")),
        MEDIA_KEY,
    )
    to_write = (
        ensure_parallelism(photos, "page_id")
        .join(actions.filter(is_copied), MEDIA_KEY)
        .unionByName(retained)
    )
    # The card file is written next to the media folder and shares its name.
    edition_cards = lookup_join(cards, editions, ["page_id"]).withColumn(
        "deck_name", join_path("edition", "deck_name")
    )
    output.write(
        tables={"deleted": plan.filter(F.col("action") == "deleted").select(MEDIA_KEY)},
        documents={"decks": sheets.build_deck_sheets(edition_cards)},
        files={"decks": _to_file_rows(to_write)},
    )

    files = materialize(
        _read_media(output, editions, known_paths).withColumn("md5", F.md5("content"))
    )
    run_concurrently(
        spark,
        partial(editions_table.upsert, editions.drop("is_new")),
        partial(_sync_table, media_table, files, editions),
    )
    card_counts = cards.groupBy("page_id", F.col("image_dst").alias("path")).agg(
        F.count("*").alias("n_cards")
    )
    file_stats = files.select(
        *MEDIA_KEY, F.octet_length("content").cast("bigint").alias("n_bytes"), "md5"
    )
    return file_stats.join(card_counts, MEDIA_KEY, "left").fillna({"n_cards": 0})
