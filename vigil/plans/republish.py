"""Sending archived events that the topic no longer holds back to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vigil.plans.replay import archived_records
from vigil.sources.records import MESSAGE_KEY

STAMPS = [*MESSAGE_KEY, "_consumer_ingested_at"]


def expired_records(lines: DataFrame, valid_topic: DataFrame, as_of, invalid: Observation | None = None) -> DataFrame:
    """Archived records that are missing among the topic's valid ones, one row each.

    ``value`` is the message as it was before the archive stamped it: unknown
    fields and JSON nulls stay. Of several copies the one flushed first counts,
    then the smallest file name and line number. ``invalid`` counts the lines
    that are skipped for being no valid record."""
    archived = archived_records(lines, as_of, invalid=invalid, content=False)
    first = F.min_by(F.struct("event_id", "line"), F.struct("_consumer_ingested_at", "object_key", "line_no"))
    records = archived.groupBy(*MESSAGE_KEY).agg(first.alias("r")).join(valid_topic.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")
    fields = F.try_variant_get(F.parse_json("r.line"), "$", "map<string,variant>")
    topic, partition, offset = (F.col(name) for name in MESSAGE_KEY)
    return records.select(topic.alias("source_topic"), partition.alias("source_partition"), offset.alias("source_offset"),
                          "r.event_id", F.to_json(F.map_filter(fields, lambda name, _: ~name.isin(STAMPS))).alias("value"))


def republish(lines: DataFrame, valid_topic: DataFrame, as_of, target: str) -> DataFrame:
    """Write the expired records as unkeyed messages under ``target``/topic and the
    numbers of read and skipped archive lines under ``target``/report; returns
    what was published. For a broker, write key and value to its sink instead."""
    skipped = Observation()
    records = expired_records(lines, valid_topic, as_of, skipped)
    records.withColumn("key", F.lit(None).cast("binary")).write.parquet(f"{target}/topic")
    counts, spark = skipped.get, lines.sparkSession
    spark.createDataFrame([(counts["lines"], counts["invalid"])], "lines long, invalid_lines long").write.json(f"{target}/report")
    return spark.read.parquet(f"{target}/topic").drop("key")
