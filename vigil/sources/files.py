"""Readers for feed files as they are downloaded, producing the same row
shapes the parsers take (``kev_rows``, ``url_feed_lines``, ``url_list_lines``).

* Catalog snapshots are headered CSV with quoted fields that may hold
  newlines and doubled quotes; every column is read as text, unknown columns
  included, and the parser selects what it needs.
* URL feed and URL-list files are split into numbered physical lines; a CRLF
  ending leaves its '\\r' on the line, as the line parsers expect. A large file
  is read by several tasks: each counts the lines of its own piece, and running
  totals over the pieces number them through.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_kev_csv(spark: SparkSession, path: str, run_date: dt.date) -> DataFrame:
    """One catalog fetch: ``run_date``, ``row_no`` (1-based record position)
    and every header column as text. A quoted-multiline CSV file is never
    split, so each file is one partition and record ids within it are in
    file order."""
    rows = (spark.read.option("header", "true").option("multiLine", "true")
            .option("escape", '"').option("inferSchema", "false")
            .option("mode", "PERMISSIVE").csv(path))
    ordinal = (F.monotonically_increasing_id()
               - F.spark_partition_id().cast("long") * F.lit(1 << 33))
    return rows.select(F.lit(run_date).cast("date").alias("run_date"),
                       (ordinal + 1).cast("int").alias("row_no"), "*")


def _file_name(folder: str) -> Column:
    """A file's path below ``folder``."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substring_index(path, f"/{folder.rstrip('/').rsplit('/', 1)[-1]}/", -1)


def _file_date(name: str) -> Column:
    """The date in a file's name or in that of its folder."""
    return F.try_to_date(F.regexp_extract(name, r"\d{4}-\d{2}-\d{2}", 0), "yyyy-MM-dd")


def read_catalog_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """All fetches under ``folder``/kev, one CSV file with the same header each:
    ``file_name``, ``run_date`` from that name, ``row_no`` rising along a file,
    and every header column as text."""
    rows = (spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
            .option("recursiveFileLookup", "true").csv(f"{folder.rstrip('/')}/kev"))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return (rows.select(_file_name(folder).alias("file_name"), (place + 1).alias("row_no"), "*")
            .withColumn("run_date", _file_date("file_name")))


def read_feed_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of all URL feed files under ``folder``/url_feed, which have their run date in the path."""
    lines = _numbered_lines(spark, f"{folder.rstrip('/')}/url_feed", _file_name(folder))
    return lines.select(F.col("file").alias("file_name"), _file_date("file").alias("run_date"), "line_no", "line")


def downloaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """(feed, file_name, run_date) of every downloaded file, empty ones too; none is read."""
    found = [spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{folder.rstrip('/')}/{part}")
             .select(F.lit(feed).alias("feed"), _file_name(folder).alias("file_name"))
             for feed, part in (("kev", "kev"), ("urlhaus", "url_feed"))]
    return found[0].union(found[1]).withColumn("run_date", _file_date("file_name"))


def _numbered_lines(spark: SparkSession, path: str, name: Column | None = None) -> DataFrame:
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
        (F.col("_metadata.file_path") if name is None else name).alias("file"),
        F.col("_metadata.file_modification_time").alias("modified"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")))
    pieces = lines.groupBy("file", "piece").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))
    start = pieces.select("file", "piece", (F.coalesce(earlier, F.lit(0)) - F.col("first") + 1).alias("start"))
    return lines.join(start, ["file", "piece"]).select(
        "file", "modified", (F.col("place") + F.col("start")).cast("int").alias("line_no"), "line")


def read_feed_files(spark: SparkSession, path: str, run_date: dt.date) -> DataFrame:
    """Physical lines of URL feed files fetched for ``run_date``."""
    return _numbered_lines(spark, path).select(
        F.col("file").alias("file_name"), F.lit(run_date).cast("date").alias("run_date"),
        "line_no", "line")


def read_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of polled URL-list files; the poll time is the file's
    modification time."""
    return _numbered_lines(spark, path).select(
        F.col("file").alias("list_file"), F.col("modified").alias("poll_time"),
        "line_no", "line")
