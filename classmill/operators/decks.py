"""Flashcard decks, contact sheets and photos of registered students."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classmill.functions.hashes import digest
from classmill.functions.paths import join_path, url_encode_path
from classmill.functions.text import concat
from classmill.plans.skew import get_last_per_key, lookup_join

MEDIA_KEY = ["page_id", "path"]


def filter_media_by_folder(media_files: DataFrame, folder: str) -> DataFrame:
    """Return the media files in `folder`: `saved` for files saved with the pages, or `deck` for deck files."""
    return media_files.filter(F.col("folder") == folder).select(*MEDIA_KEY, "content")


def _get_saved_media(media_files: DataFrame) -> DataFrame:
    return filter_media_by_folder(media_files, "saved").withColumnRenamed(
        "path", "image_src"
    )


def build_deck_cards(students: DataFrame, media_files: DataFrame) -> DataFrame:
    """Add each student's `card_no` within the page, photo link (`img_src`) and `has_photo` flag."""
    # All rows of a page come from a single HTML value, which bounds the window partition size.
    page_window = Window.partitionBy("page_id").orderBy("row_idx")
    photos = _get_saved_media(media_files).select(
        "page_id", "image_src", F.lit(True).alias("is_saved")
    )
    return (
        students.withColumn("card_no", F.row_number().over(page_window))
        .join(photos, ["page_id", "image_src"], "left")
        .withColumn("has_photo", F.isnotnull("is_saved") & F.isnotnull("image_dst"))
        .withColumn(
            "img_src",
            concat(
                "./", url_encode_path("deck_name"), "/", url_encode_path("image_dst")
            ),
        )
        .drop("is_saved")
    )


def get_deck_photos(cards: DataFrame, media_files: DataFrame) -> DataFrame:
    """Return the `content` for each `path` in a page's deck. If students share a name, use the last with a photo."""
    candidates = cards.filter("has_photo").select(
        "page_id", F.col("image_dst").alias("path"), "deck_name", "image_src", "row_idx"
    )
    sources = get_last_per_key(candidates, MEDIA_KEY, ["row_idx"])
    return sources.join(_get_saved_media(media_files), ["page_id", "image_src"]).select(
        *MEDIA_KEY, "deck_name", "content"
    )


def deck_file_path(*segments: Column | str) -> Column:
    """Build a `file` path under the page's own output folder, so decks with the same name do not collide."""
    return join_path("page_id", *segments).alias("file")


def build_photo_files(photos: DataFrame) -> DataFrame:
    """Map the output of `get_deck_photos` to files in a folder next to the deck and named after it."""
    return photos.select(deck_file_path("deck_name", "path"), "content")


def plan_media_sync(
    cards: DataFrame, photos: DataFrame, deck_files: DataFrame, delete: bool = True
) -> DataFrame:
    """Return the sync `action` and resulting `md5` for each existing or expected deck file.

    Pages without cards are skipped. A file that no card references is marked `deleted`, or `stale` if `delete` is
    false; files in subfolders are `ignored`.
    """

    def hash_files(files: DataFrame, name: str) -> DataFrame:
        return files.select(
            *MEDIA_KEY,
            digest("content").alias(name),
            F.md5("content").alias(f"{name}_md5"),
        )

    referenced = cards.select(
        "page_id", F.col("image_dst").alias("path"), F.lit(True).alias("is_used")
    ).dropna()
    existing = lookup_join(
        hash_files(deck_files, "present"),
        cards.select("page_id").distinct(),
        ["page_id"],
        "left_semi",
    )
    state_columns = ["is_used", "source", "source_md5", "present", "present_md5"]
    files = (
        referenced.unionByName(hash_files(photos, "source"), allowMissingColumns=True)
        .unionByName(existing, allowMissingColumns=True)
        .groupBy(*MEDIA_KEY)
        .agg(*(F.max(name).alias(name) for name in state_columns))
    )
    unused_action = F.when(F.col("path").contains("/"), "ignored").otherwise(
        "deleted" if delete else "stale"
    )
    action = (
        F.when(F.isnull("is_used"), unused_action)
        .when(F.isnull("source"), "no_source")
        .when(F.isnull("present"), "copied")
        .when(F.col("source") != F.col("present"), "replaced")
        .otherwise("unchanged")
    )
    md5 = F.when(F.col("action") != "deleted", F.coalesce("source_md5", "present_md5"))
    return files.withColumn("action", action).select(
        *MEDIA_KEY, "action", md5.alias("md5")
    )
