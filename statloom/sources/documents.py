"""Readers for saved web pages (one per file) and JSON Lines logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    replace,
    try_url_decode,
    url_decode,
    xxhash64,
)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per saved page, with columns ``page_id, url, fetched_at, html``.

    Each file name is the page's percent-encoded URL. Its modification time is used as ``fetched_at``.
    """
    files = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    # Spark reports the file name as part of a URI, which adds a second layer of percent-encoding.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return files.select(
        xxhash64("_metadata.file_path").alias("page_id"),
        coalesce(try_url_decode(file_name), file_name).alias("url"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        col("value").alias("html"),
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as ``line_id, json_line``, leaving the JSON unparsed to preserve malformed records."""
    lines = spark.read.text(path)
    return lines.select(
        monotonically_increasing_id().alias("line_id"), col("value").alias("json_line")
    )
