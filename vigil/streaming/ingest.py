"""Event-topic ingestion as a Structured Streaming job.

Each micro-batch, inside one ``foreachBatch``:

1. stamps one flush time for the batch;
2. archives every record whose body is a JSON object as a JSON line holding
   its fields plus ``_kafka_topic``, ``_kafka_partition``, ``_kafka_offset``
   (overriding same-named body fields) and ``_consumer_ingested_at``, under
   ``dt=YYYY-MM-DD/hour=HH`` of the flush time;
3. writes records that cannot become raw events to a rejects output;
4. folds the batch's valid records per event_id and appends them to the
   keyed raw event table (``vigil.plans.event_table``).

Spark commits the batch's offsets only after the function returns, so a batch
counts as done only when every sink succeeded. A retried batch may archive
twice (allowed); rows that it appends to the table again change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.columns import ts_literal
from vigil.operators.events import RAW_EVENT_COLUMNS, TOPIC_ORDER, fold_ordered
from vigil.plans.event_table import EventTable
from vigil.sources.records import MESSAGE_KEY, decode_messages

TOPIC_SCHEMA = ("msg_topic string, msg_partition int, msg_offset bigint, "
                "msg_time timestamp, msg_key binary, msg_value string")
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def topic_file_stream(spark: SparkSession, landing: str, pattern: str = "*.parquet",
                      max_files_per_trigger: int | None = None,
                      min_partitions: int | None = None) -> DataFrame:
    """Topic records landed as Parquet files with the topic's columns. With
    ``min_partitions`` each micro-batch is spread round-robin over that many
    tasks, for landings made of a few large files."""
    reader = (spark.readStream.schema(TOPIC_SCHEMA).option("pathGlobFilter", pattern))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)
    return stream.repartition(min_partitions) if min_partitions else stream


def topic_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       max_offsets_per_trigger: int | None = None,
                       min_partitions: int | None = None) -> DataFrame:
    """The event topic read from Kafka from the earliest offset, renamed to
    the landed topic columns (needs the Kafka connector on the classpath).
    ``min_partitions`` lets the source split large offset ranges."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return reader.load().select(
        F.col("topic").alias("msg_topic"), F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"), F.col("timestamp").alias("msg_time"),
        F.col("key").alias("msg_key"), F.col("value").cast("string").alias("msg_value"))


def archive_line(decoded: DataFrame, flush_text: Column) -> Column:
    """The archived JSON line of a decoded record: its body fields with the
    record's lineage and flush stamp set (body fields of the same names are
    replaced). Bodies that are no JSON object by the rules of ``decode_body``
    yield NULL, so a replay cannot bring back a record that was rejected for it."""
    lineage = F.struct(
        F.col("_kafka_topic"), F.col("_kafka_partition"), F.col("_kafka_offset"),
        flush_text.alias("_consumer_ingested_at"))
    lineage_map = F.try_variant_get(F.parse_json(F.to_json(lineage)), "$",
                                    "map<string,variant>")
    names = ["_kafka_topic", "_kafka_partition", "_kafka_offset", "_consumer_ingested_at"]
    body_map = F.map_filter(F.try_variant_get(F.col("__v"), "$", "map<string,variant>"),
                            lambda k, _v: ~k.isin(names))
    is_object = F.col("reason").isNull() | F.col("reason").isin("missing_event_id", "bad_time")
    return F.when(is_object, F.to_json(F.map_concat(body_map, lineage_map)))


class EventIngest:
    """The ingest job's ``foreachBatch`` function and its outputs.

    ``root`` is a shared folder holding ``archive/``, ``rejects/`` and the
    ``raw_events/`` table."""

    def __init__(self, root: str, as_of, clock=None):
        self.root = root.rstrip("/")
        self.as_of = as_of
        self.clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        flushed = self.clock()
        flush_ts = ts_literal(flushed)
        flush_text = F.date_format(flush_ts, ISO_MICROS)
        decoded = decode_messages(batch, self.as_of).persist()
        try:
            lines = decoded.select(archive_line(decoded, flush_text).alias("value"),
                                   F.date_format(flush_ts, "yyyy-MM-dd").alias("dt"),
                                   F.date_format(flush_ts, "HH").alias("hour"))
            (lines.filter(F.col("value").isNotNull())
             .write.mode("append").partitionBy("dt", "hour").text(f"{self.root}/archive"))
            (decoded.filter(~F.col("valid"))
             .select(*MESSAGE_KEY, "reason", F.col("msg_value").alias("raw_value"),
                     F.lit(batch_id).alias("batch_id"))
             .write.mode("append").parquet(f"{self.root}/rejects"))
            valid = (decoded.filter("valid")
                     .withColumn("_consumer_ingested_at", flush_ts)
                     .withColumn("inserted_at", flush_ts))
            EventTable(spark, f"{self.root}/raw_events").append(fold_ordered(valid, TOPIC_ORDER), flushed)
        finally:
            decoded.unpersist()


def start_ingest(stream: DataFrame, root: str, checkpoint: str, as_of,
                 available_now: bool = True, processing_time: str | None = None):
    """Start the checkpointed ingest query; returns the StreamingQuery."""
    writer = (stream.writeStream.foreachBatch(EventIngest(root, as_of))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingested_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The keyed raw event table, one row per event id."""
    table = EventTable(spark, f"{root.rstrip('/')}/raw_events").read()
    return None if table is None else table.select(*RAW_EVENT_COLUMNS)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archived lines with their dt/hour partition values as text."""
    return (spark.read.option("recursiveFileLookup", "false")
            .schema("value string, dt string, hour string")
            .text(f"{root.rstrip('/')}/archive"))


def read_archive_lines(spark: SparkSession, root: str) -> DataFrame:
    """The archive written by this job in the shape of landed archive lines
    (object_key, line_no, dt, hour, line), ready for replay."""
    files = (spark.read.schema("value string, dt string, hour string")
             .text(f"{root.rstrip('/')}/archive", wholetext=True))
    return files.select(
        F.col("_metadata.file_path").alias("object_key"), "dt", "hour",
        F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n"))
        .alias("pos", "line")).select(
        "object_key", (F.col("pos") + 1).cast("int").alias("line_no"), "dt", "hour", "line")
