"""Watching that every listed URL is delivered on the topic in time.

Polled lists and topic records are two streams that meet per event id. What is
known of a URL, its first listing and its first delivery, only ever moves to an
earlier time. So the order in which the streams arrive does not matter, nothing
is ever too late to count, and each micro-batch merely appends the URLs it has
news of. Alerts are read from there, for any moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.columns import event_id_for_url, ts_literal
from vigil.sinks import read_or_none
from vigil.sources.polls import LIST_SCHEMA
from vigil.sources.records import decode_messages
from vigil.sources.url_list import list_urls

SIGHTING_SCHEMA = "event_id string, url string, listed timestamp, delivered timestamp"


def list_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed URL-list lines as a stream of files."""
    reader = spark.readStream.schema(LIST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _earliest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("event_id").agg(*[F.min(c).alias(c) for c in ("url", "listed", "delivered")])


def sightings(list_lines: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Streaming: each URL's first listing and first delivery so far. A record
    delivers the URL whose event id it carries; invalid ones deliver nothing."""
    never = F.lit(None).cast("timestamp")
    listed = list_urls(list_lines).select(event_id_for_url("url").alias("event_id"), "url", F.col("poll_time").alias("listed"),
                                          never.alias("delivered"))
    delivered = decode_messages(messages, as_of).where("valid").select(
        "event_id", F.lit(None).cast("string").alias("url"), never.alias("listed"), F.col("msg_time").alias("delivered"))
    return _earliest(listed.unionByName(delivered))


def start_watch(list_lines: DataFrame, messages: DataFrame, root: str, checkpoint: str, as_of):
    """Start the checkpointed watch over all that has landed; returns the StreamingQuery."""
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{root}/sightings")

    return (sightings(list_lines, messages, as_of).writeStream.outputMode("update").foreachBatch(append)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def undelivered_alerts(spark: SparkSession, root: str, grace: dt.timedelta = dt.timedelta(minutes=15), now=None) -> DataFrame:
    """One alert per URL that was not delivered within ``grace`` of its first listing:
    event_id, url, listed_at, delivered_at (NULL until it comes, however late).

    URLs still in their grace at ``now`` give none; without it every grace is over."""
    rows = read_or_none(spark, f"{root}/sightings", SIGHTING_SCHEMA)
    if rows is None:
        rows = spark.createDataFrame([], SIGHTING_SCHEMA)
    due = F.col("listed") + grace
    late = F.col("delivered").isNull() | (F.col("delivered") > due)
    over = F.lit(True) if now is None else due < ts_literal(now)
    return _earliest(rows).where(F.col("listed").isNotNull() & late & over).select(
        "event_id", "url", F.col("listed").alias("listed_at"), F.col("delivered").alias("delivered_at"))
