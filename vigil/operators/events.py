"""Keyed event state: fold records into one row per event_id, and merge.

The raw event table keeps, per event_id, the identity fields of the first
arrival (event_time, source, url, feed, inserted_at) and the delivery fields
of the last (ingested_at, payload, lineage, _consumer_ingested_at), even
when that moves ingested_at backwards. Redelivered copies change nothing.

Folding is one ``groupBy(event_id)`` with ``min_by``/``max_by`` over the
arrival order. Both aggregates combine partially before the shuffle, so a
hot event_id is reduced on every map task and never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_FIELDS = ["event_time", "source", "url", "feed", "inserted_at"]
LAST_FIELDS = ["ingested_at", "payload", "_consumer_ingested_at", "_kafka_topic",
               "_kafka_partition", "_kafka_offset"]
RAW_EVENT_COLUMNS = ["event_id", "event_time", "ingested_at", "source", "url",
                     "feed", "payload", "_consumer_ingested_at", "_kafka_topic",
                     "_kafka_partition", "_kafka_offset", "inserted_at"]
FACT_COLUMNS = ["event_id", "event_time", "ingested_at", "source", "url", "feed"]

# Arrival order of topic records: broker time, then partition, then offset.
TOPIC_ORDER = ["msg_time", "_kafka_partition", "_kafka_offset"]


def _fold(rows: DataFrame) -> DataFrame:
    first = F.min_by(F.struct(*FIRST_FIELDS), "_first")
    last = F.max_by(F.struct(*LAST_FIELDS), "_last")
    folded = rows.groupBy("event_id").agg(first.alias("f"), last.alias("l"),
                                          F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    return folded.select("event_id", "f.*", "l.*", "_first", "_last").select(
        *RAW_EVENT_COLUMNS, "_first", "_last")


def fold_ordered(records: DataFrame, order: list[str]) -> DataFrame:
    """``fold_events`` that keeps the arrival order of each row's first and
    last record, so that it can be merged with other folds in any sequence.

    Among copies of one record the one written first counts."""
    return _fold(records.withColumn("_first", F.struct(*order, F.unix_micros("inserted_at").alias("written")))
                 .withColumn("_last", F.struct(*order, (-F.unix_micros("_consumer_ingested_at")).alias("written"))))


def fold_events(records: DataFrame, order: list[str]) -> DataFrame:
    """One row per event_id: first-arrival identity, last-arrival delivery.

    ``records`` carries the raw event columns plus the ``order`` columns."""
    return fold_ordered(records, order).select(*RAW_EVENT_COLUMNS)


def fold_topic_records(normalized: DataFrame) -> DataFrame:
    """The keyed raw table as a consumer that flushes each record as it is
    appended would leave it: the flush time (_consumer_ingested_at) of the
    last arrival and the write time (inserted_at) of the first are taken as
    their broker append times. Copies may be present; they fold away."""
    records = (normalized
               .withColumn("_consumer_ingested_at", F.col("msg_time"))
               .withColumn("inserted_at", F.col("msg_time")))
    return fold_events(records, TOPIC_ORDER)


def merge_folded(*parts: DataFrame) -> DataFrame:
    """Merge results of ``fold_ordered``, given in any order. What arrived first
    or last is read from the stored order, not from which part is newer, so
    records that are delivered again in a later batch change nothing."""
    return _fold(reduce(DataFrame.unionByName, parts))
