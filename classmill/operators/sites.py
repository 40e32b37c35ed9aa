"""Parse lists of student web apps and build the screenshot worklist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.text import concat, first_line, strip
from classmill.operators.quarantine import filter_accepted, rejection

# Header of the URL column, matched case-insensitively.
URL_COLUMN = "Heroku URL"
# Used when an extra site is given without a URL.
DEFAULT_URL = "http://localhost:3000"
# Devices to capture: name, image name suffix, and window width and height (None if the device sets them).
DEVICES = [("MacBook Pro", "", 1280, 800), ("iPhone 8", "-iphone-8", None, None)]


def parse_site_lists(course_files: DataFrame) -> DataFrame:
    """Return each site list with the index of its URL column, or a `rejection` if the column is missing."""
    header = F.split(strip(first_line("content")), ",")
    url_position = F.array_position(
        F.transform(header, lambda name: name.rlike(rf"(?iu)\A{URL_COLUMN}\z")), True
    )
    site_lists = course_files.filter(F.col("kind") == "sites").withColumn(
        "url_index", url_position.cast("int") - 1
    )
    missing_column_check = (
        F.col("url_index") < 0,
        "columns",
        f"the header has no column {URL_COLUMN}",
    )
    return site_lists.select(
        "file_id",
        "content",
        "url_index",
        rejection("sites", "file_id", F.col("content"), missing_column_check),
    )


def extract_sites(site_lists: DataFrame) -> DataFrame:
    """Extract the site name and URL from every line that has a URL. CSV quoting is not supported."""
    fields = F.split(strip("line"), ",")
    return (
        filter_accepted(site_lists)
        .select(
            "file_id",
            "url_index",
            F.posexplode(F.split("content", "\n")).alias("index", "line"),
        )
        .select(
            "file_id",
            (F.col("index") + 1).alias("line_no"),
            fields[0].alias("site_name"),
            F.get(fields, "url_index").alias("url"),
        )
        .filter((F.col("line_no") > 1) & (F.col("url") != ""))
    )


def build_screenshot_worklist(
    sites: DataFrame, extra_name: str | None = None, extra_url: str = DEFAULT_URL
) -> DataFrame:
    """Return one screenshot task per site and device. The optional extra site has a null `file_id` and `line_no`."""
    if extra_name:
        extra_site = sites.sparkSession.range(1).select(
            F.lit(extra_name).alias("site_name"), F.lit(extra_url).alias("url")
        )
        sites = sites.unionByName(extra_site, allowMissingColumns=True)
    screenshots = F.array(
        *(
            F.struct(
                F.lit(device).alias("device"),
                concat(F.col("site_name"), f"{suffix}.png").alias("image_file"),
                F.lit(width).cast("int").alias("width"),
                F.lit(height).cast("int").alias("height"),
            )
            for device, suffix, width, height in DEVICES
        )
    )
    return sites.select("*", F.inline(screenshots)).select(
        "file_id",
        "line_no",
        "device",
        "site_name",
        "url",
        "image_file",
        "width",
        "height",
    )
