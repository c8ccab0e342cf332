"""Snapshot loading: parsed catalog and URL-feed rows into bronze and raw.

A run date fails when any of its URL feed files fails delimiter detection;
a failed date loads nothing from either feed. Bronze holds one fetch per
feed and date (one copy of each catalog record, no '-refetch' URL files) and
a rerun replaces only the dates it writes; raw tables are append-only, so a
second daily load appends again, while a backfill replaces its dates.

Every load is entered in a ledger. A date that a backfill finds failed or
missing has no new rows to replace the old ones with, so readers go by the
ledger (``current_rows``): rows from before a date's last backfill are void.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.columns import ts_literal
from vigil.sinks import append_partitions, read_or_none, run_concurrently, write_partitions
from vigil.sources.files import downloaded_files, read_catalog_downloads, read_feed_downloads
from vigil.sources.kev import RAW_KEV_COLUMNS, parse_kev_rows
from vigil.sources.url_feed import RAW_URL_COLUMNS, detect_delimiters, feed_rows

REFETCH_MARK = "-refetch"


def failed_dates(delimiters: DataFrame) -> DataFrame:
    """Run dates with at least one URL feed file whose detection failed."""
    return (delimiters.filter(F.col("status") == "failed")
            .select("run_date").distinct())


def _loaded_at(loaded_at) -> F.Column:
    return ts_literal(loaded_at or dt.datetime.now(dt.timezone.utc))


def parsed_snapshots(kev_rows: DataFrame, url_lines: DataFrame):
    """(catalog rows, URL rows, delimiters, failed dates) before any load
    decision; URL rows keep ``file_name`` for the one-fetch bronze rule."""
    delimiters = detect_delimiters(url_lines)
    failed = failed_dates(delimiters)
    kev = parse_kev_rows(kev_rows)
    urls = feed_rows(url_lines, delimiters)
    return kev, urls, delimiters, failed


def raw_kev_table(kev_rows: DataFrame, url_lines: DataFrame, loaded_at=None) -> DataFrame:
    """The raw catalog table after one load of every run date: parsed rows
    of dates that did not fail, stamped with the load time."""
    kev, _, _, failed = parsed_snapshots(kev_rows, url_lines)
    return (kev.join(failed, "run_date", "left_anti")
            .select(*RAW_KEV_COLUMNS, _loaded_at(loaded_at).alias("ingested_at")))


def raw_url_table(url_lines: DataFrame, loaded_at=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The raw URL snapshot table after one load of every run date; ``keep``
    adds columns of the parsed rows, such as their file and line."""
    delimiters = detect_delimiters(url_lines)
    urls = feed_rows(url_lines, delimiters)
    return (urls.join(failed_dates(delimiters), "run_date", "left_anti")
            .select(*RAW_URL_COLUMNS, *keep, _loaded_at(loaded_at).alias("ingested_at")))


def load_report(dates: DataFrame, kev: DataFrame, urls: DataFrame,
                failed: DataFrame) -> DataFrame:
    """Per run date: status and rows loaded per feed (0 when failed)."""
    kc = kev.groupBy("run_date").agg(F.count(F.lit(1)).alias("k"))
    uc = urls.groupBy("run_date").agg(F.count(F.lit(1)).alias("u"))
    flag = failed.withColumn("failed", F.lit(True))
    out = (dates.join(flag, "run_date", "left").join(kc, "run_date", "left")
           .join(uc, "run_date", "left"))
    is_failed = F.coalesce(F.col("failed"), F.lit(False))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "run_date",
        F.when(is_failed, "failed").otherwise("ok").alias("status"),
        F.when(is_failed, zero).otherwise(F.coalesce(F.col("k"), zero))
        .cast("bigint").alias("kev_rows_loaded"),
        F.when(is_failed, zero).otherwise(F.coalesce(F.col("u"), zero))
        .cast("bigint").alias("urlhaus_rows_loaded"))


def _one_fetch_kev(kev: DataFrame) -> DataFrame:
    return kev.dropDuplicates(["run_date", "row_no"])


def _one_fetch_urls(urls: DataFrame) -> DataFrame:
    return urls.filter(~F.col("file_name").contains(REFETCH_MARK))


LEDGER_SCHEMA = "run_date date, status string, loaded_at timestamp, replaces boolean"


def _enter(report: DataFrame, warehouse: str, stamp: F.Column, replaces: bool) -> DataFrame:
    """Add a load's report to the ledger, after its rows are written; returns the report."""
    report = _collected(report)
    (report.select("run_date", "status", stamp.alias("loaded_at"), F.lit(replaces).alias("replaces"))
     .coalesce(1).write.mode("append").parquet(f"{warehouse}/ledger"))
    return report


def current_rows(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """Rows of a bronze or raw table, such as ``raw/kev``, that the ledger has not made void."""
    rows = spark.read.parquet(f"{warehouse}/{table}")
    ledger = read_or_none(spark, f"{warehouse}/ledger", LEDGER_SCHEMA)
    if ledger is None:
        return rows
    since = ledger.where("replaces").groupBy("run_date").agg(F.max("loaded_at").alias("since"))
    return rows.join(since, "run_date", "left").where("since is null or ingested_at >= since").select(rows.columns)


def _collected(report: DataFrame) -> DataFrame:
    spark = report.sparkSession
    return spark.createDataFrame(report.orderBy("run_date").collect(), report.schema)


def _store(kev: DataFrame, urls: DataFrame, warehouse: str, stamp: F.Column) -> None:
    """Write bronze per feed and date and append to the raw tables, as concurrent jobs."""
    run_concurrently(
        lambda: write_partitions(_one_fetch_kev(kev).withColumn("ingested_at", stamp), f"{warehouse}/bronze/kev"),
        lambda: write_partitions(_one_fetch_urls(urls).drop("line_no").withColumn("ingested_at", stamp),
                                 f"{warehouse}/bronze/urlhaus"),
        lambda: append_partitions(kev.select(*RAW_KEV_COLUMNS, stamp.alias("ingested_at")), f"{warehouse}/raw/kev"),
        lambda: append_partitions(urls.select(*RAW_URL_COLUMNS, stamp.alias("ingested_at")),
                                  f"{warehouse}/raw/urlhaus_recent"))


def load_downloads(spark: SparkSession, folder: str, warehouse: str, loaded_at=None) -> DataFrame:
    """Load downloaded catalog and URL feed files into bronze and the raw tables; a report row per file.

    As in the daily load, a run date with a URL feed file whose delimiter cannot
    be told loads nothing from either feed, and all its files count as failed.
    Report: feed, file_name, run_date, status, rows_loaded, rows_without_key (no
    CVE id or URL) and text_chars, the characters of descriptions or URLs."""
    rows = read_catalog_downloads(spark, folder)
    kev, urls, _, failed = parsed_snapshots(rows, read_feed_downloads(spark, folder))
    kev_ok, urls_ok = (df.join(failed, "run_date", "left_anti").persist(StorageLevel.MEMORY_AND_DISK) for df in (kev, urls))
    try:
        _store(kev_ok, urls_ok, warehouse, _loaded_at(loaded_at))

        def counts(feed: str, df: DataFrame, place: str, key: str, text: str) -> DataFrame:
            return df.groupBy(F.col(place).cast("string").alias("place")).agg(
                F.count("*").alias("rows_loaded"), F.count_if(F.col(key).isNull()).alias("rows_without_key"),
                F.sum(F.length(text)).alias("text_chars")).withColumn("feed", F.lit(feed))

        loaded = counts("kev", kev_ok, "run_date", "cve_id", "short_description").unionByName(
            counts("urlhaus", urls_ok, "file_name", "url", "url"))
        files = downloaded_files(spark, folder).join(failed.withColumn("failed", F.lit(True)), "run_date", "left")
        place = F.when(F.col("feed") == "kev", F.col("run_date").cast("string")).otherwise(F.col("file_name"))
        report = files.withColumn("place", place).join(loaded, ["feed", "place"], "left").select(
            "feed", "file_name", "run_date", F.when(F.col("failed"), "failed").otherwise("ok").alias("status"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_loaded", "rows_without_key", "text_chars")])
        path = f"{warehouse}/reports/files"
        report.write.mode("append").parquet(path)
        return spark.read.parquet(path)
    finally:
        kev_ok.unpersist()
        urls_ok.unpersist()


def daily_snapshot_load(kev_rows: DataFrame, url_lines: DataFrame, warehouse: str,
                        loaded_at=None) -> DataFrame:
    """Load every run date present in the inputs: bronze per feed
    (partitioned by run_date, replacing only the dates written) and append
    to the raw tables. Returns the per-date load report.

    The parsed rows feed four writes and the report, so they are persisted
    (memory and disk) for the duration of the job and released after."""
    kev, urls, _, failed = parsed_snapshots(kev_rows, url_lines)
    stamp = _loaded_at(loaded_at)
    kev_ok = kev.join(failed, "run_date", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    urls_ok = urls.join(failed, "run_date", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _store(kev_ok, urls_ok, warehouse, stamp)
        dates = (kev_rows.select(F.col("run_date").cast("date").alias("run_date"))
                 .unionByName(url_lines.select(F.col("run_date").cast("date")
                                               .alias("run_date")))
                 .distinct())
        return _enter(load_report(dates, kev_ok, urls_ok, failed), warehouse, stamp, replaces=False)
    finally:
        kev_ok.unpersist()
        urls_ok.unpersist()


def snapshot_backfill(kev_rows: DataFrame, url_lines: DataFrame, warehouse: str,
                      start: dt.date, end: dt.date, loaded_at=None) -> DataFrame:
    """Load the inclusive date range in one job, replacing those dates in
    bronze and raw (one fetch per date), so a rerun gives the same tables.
    Dates that now fail or are missing have no current rows afterwards.
    Only dates in range are read; the report has every calendar date in the
    range, 'missing' where neither feed has rows."""
    if start > end:
        raise ValueError("start must not be after end")
    in_range = F.col("run_date").between(F.lit(start), F.lit(end))
    kev_rows, url_lines = kev_rows.filter(in_range), url_lines.filter(in_range)
    kev, urls, _, failed = parsed_snapshots(kev_rows, url_lines)
    stamp = _loaded_at(loaded_at)
    kev_ok = _one_fetch_kev(kev.join(failed, "run_date", "left_anti")).persist(
        StorageLevel.MEMORY_AND_DISK)
    urls_ok = _one_fetch_urls(urls.join(failed, "run_date", "left_anti")).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        run_concurrently(
            lambda: write_partitions(kev_ok.withColumn("ingested_at", stamp), f"{warehouse}/bronze/kev"),
            lambda: write_partitions(urls_ok.drop("line_no").withColumn("ingested_at", stamp), f"{warehouse}/bronze/urlhaus"),
            lambda: write_partitions(
                kev_ok.select(*RAW_KEV_COLUMNS, stamp.alias("ingested_at")),
                f"{warehouse}/raw/kev"),
            lambda: write_partitions(
                urls_ok.select(*RAW_URL_COLUMNS, stamp.alias("ingested_at")),
                f"{warehouse}/raw/urlhaus_recent"))
        spark = kev_rows.sparkSession
        calendar = spark.range(1).select(
            F.explode(F.sequence(F.lit(start), F.lit(end))).alias("run_date"))
        present = (kev_rows.select(F.col("run_date").cast("date").alias("run_date"))
                   .unionByName(url_lines.select(F.col("run_date").cast("date")
                                                 .alias("run_date"))).distinct()
                   .withColumn("present", F.lit(True)))
        report = load_report(calendar, kev_ok, urls_ok, failed).join(
            present, "run_date", "left")
        zero = F.lit(0).cast("bigint")
        missing = F.col("present").isNull()
        return _enter(report.select(
            "run_date",
            F.when(missing, "missing").otherwise(F.col("status")).alias("status"),
            F.when(missing, zero).otherwise(F.col("kev_rows_loaded"))
            .alias("kev_rows_loaded"),
            F.when(missing, zero).otherwise(F.col("urlhaus_rows_loaded"))
            .alias("urlhaus_rows_loaded")), warehouse, stamp, replaces=True)
    finally:
        kev_ok.unpersist()
        urls_ok.unpersist()
