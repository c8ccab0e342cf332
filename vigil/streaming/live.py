"""Continuously maintained views over the event topic.

* host activity: distinct delivered records and distinct event ids per URL
  host, as two deduplicating aggregations (one per distinct key) over records
  that are decoded once, whose complete results are joined on read;
* hourly delivery health: distinct records per one-hour window of broker
  time, split into valid and rejected, with nothing dropped as late;
* event-time windows: hourly event counts by event time with a watermark,
  so records later than the allowed lateness are dropped and closed windows
  are emitted once.

Aggregations in complete mode publish each micro-batch's full result as the
next version of a table (``vigil.sinks.VersionedTable``). A batch that is tried
again, or comes from a new checkpoint, simply gives the newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.columns import url_host
from vigil.sinks import VersionedTable
from vigil.sources.records import MESSAGE_KEY, decode_messages


class PublishVersion:
    """``foreachBatch`` sink keeping the latest complete result as a table."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        VersionedTable(batch.sparkSession, self.root).publish(batch)


HOST_SCHEMA = ("_kafka_topic string, _kafka_partition int, _kafka_offset bigint, event_id string, "
               "msg_time timestamp, host string")


def delivered_hosts(messages: DataFrame, as_of) -> DataFrame:
    """Streaming: valid records with their URL's host, for any number of host views."""
    return (decode_messages(messages, as_of).filter("valid")
            .select(*MESSAGE_KEY, "event_id", "msg_time", url_host("url").alias("host")))


def delivered_hosts_stream(spark: SparkSession, path: str) -> DataFrame:
    """What ``start_append`` stored of ``delivered_hosts``, as a stream."""
    return spark.readStream.schema(HOST_SCHEMA).parquet(path)


def host_record_counts(delivered: DataFrame) -> DataFrame:
    """Streaming: distinct records and latest broker time per host."""
    return (delivered.dropDuplicates(MESSAGE_KEY)
            .groupBy("host").agg(F.count(F.lit(1)).cast("bigint").alias("records"),
                                 F.max("msg_time").alias("last_msg_time")))


def host_event_counts(delivered: DataFrame) -> DataFrame:
    """Streaming: distinct event ids per host."""
    return (delivered.select("host", "event_id")
            .dropDuplicates(["host", "event_id"])
            .groupBy("host").agg(F.count(F.lit(1)).cast("bigint").alias("events")))


def hourly_delivery_counts(messages: DataFrame, as_of) -> DataFrame:
    """Streaming: per UTC hour of broker time, distinct records, valid and
    rejected. No watermark, so no record is ever dropped as late."""
    dec = (decode_messages(messages, as_of).select(*MESSAGE_KEY, "msg_time", "valid")
           .dropDuplicates(MESSAGE_KEY))
    return (dec.groupBy(F.window("msg_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("records"),
                 F.count_if("valid").cast("bigint").alias("valid"),
                 F.count_if(~F.col("valid")).cast("bigint").alias("rejected"))
            .select(F.col("w.start").alias("window_start"), "records", "valid", "rejected"))


def event_time_windows(messages: DataFrame, as_of, lateness: str = "2 hours",
                       ahead: str = "1 hour") -> DataFrame:
    """Streaming: hourly counts of distinct valid records by event time;
    records older than the watermark (max event time seen - ``lateness``)
    are dropped, and a window is emitted once the watermark passes it.

    Events dated more than ``ahead`` after the broker received them are wrong
    and not counted: one of them would make all later records late."""
    dec = (decode_messages(messages, as_of).filter("valid")
           .filter(F.col("event_time") <= F.col("msg_time") + F.expr(f"interval {ahead}"))
           .select(*MESSAGE_KEY, "event_time", "event_id")
           .withWatermark("event_time", lateness)
           .dropDuplicates([*MESSAGE_KEY, "event_time"]))
    return (dec.groupBy(F.window("event_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("events"))
            .select(F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "events"))


def start_complete(view: DataFrame, table_root: str, checkpoint: str,
                   available_now: bool = True):
    """Run a complete-mode aggregation into a versioned table."""
    writer = (view.writeStream.outputMode("complete")
              .foreachBatch(PublishVersion(table_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_append(view: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Run an append-mode view (a watermarked aggregation, or plain rows) into a Parquet folder."""
    writer = (view.writeStream.outputMode("append").format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_latest(spark: SparkSession, table_root: str) -> DataFrame | None:
    return VersionedTable(spark, table_root).read()
