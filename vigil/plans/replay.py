"""Rebuilding the keyed raw event table from the JSON-lines archive, alone
or together with the retained topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vigil.operators.events import fold_events
from vigil.sources.records import MESSAGE_KEY, decode_archive_lines

ARCHIVE_ORDER = ["_consumer_ingested_at", "_kafka_partition", "_kafka_offset",
                 "object_key", "line_no"]


def _in_range(start: tuple[str, str] | None, end: tuple[str, str] | None) -> F.Column:
    """Inclusive (dt, hour) range as plain comparisons on the two partition
    columns, so it prunes partitions and pushes down to the scan."""
    dt_, hour = F.col("dt"), F.col("hour")
    cond = F.lit(True)
    if start is not None:
        cond = cond & ((dt_ > start[0]) | ((dt_ == start[0]) & (hour >= start[1])))
    if end is not None:
        cond = cond & ((dt_ < end[0]) | ((dt_ == end[0]) & (hour <= end[1])))
    return cond


def archived_records(lines: DataFrame, as_of, start=None, end=None,
                     invalid: Observation | None = None, content: bool = True) -> DataFrame:
    """Valid archived records of the inclusive (dt, hour) range. The range
    filter is on the partition columns, so only those partitions are read.
    When ``invalid`` is given it counts the skipped lines as the data flows.
    Without ``content`` source, url, feed and payload are left out."""
    if start is not None or end is not None:
        lines = lines.filter(_in_range(start, end))
    decoded = decode_archive_lines(lines, as_of, content)
    if invalid is not None:
        decoded = decoded.observe(invalid, F.count_if(~F.col("valid")).alias("invalid"),
                                  F.count(F.lit(1)).alias("lines"))
    return decoded.filter("valid")


def replay_archive(lines: DataFrame, as_of, start=None, end=None,
                   invalid: Observation | None = None) -> DataFrame:
    """The keyed raw event table rebuilt from archived lines, folded in
    arrival order (flush stamp, partition, offset, file, line). A retried
    copy arrives later, so it sets the last-arrival columns; replaying the
    same range twice gives the same table."""
    recs = archived_records(lines, as_of, start, end, invalid)
    recs = recs.withColumn("inserted_at", F.col("_consumer_ingested_at"))
    return fold_events(recs, ARCHIVE_ORDER)


def history_records(lines: DataFrame, valid_topic: DataFrame, as_of) -> DataFrame:
    """Every record once across archive and topic, with its origin.

    An archived record takes the fields of its earliest archived copy and
    arrives at that copy's flush time; a topic-only record arrives at its
    broker time and has no flush stamp."""
    fields = ["event_id", "event_time", "ingested_at", "source", "url", "feed", "payload"]
    archived = archived_records(lines, as_of).select(
        *MESSAGE_KEY, *fields, "_consumer_ingested_at", F.col("_consumer_ingested_at").alias("arrival"),
        F.lit("archive").alias("origin"), "object_key", "line_no")
    delivered = valid_topic.select(
        *MESSAGE_KEY, *fields, F.lit(None).cast("timestamp").alias("_consumer_ingested_at"), F.col("msg_time").alias("arrival"),
        F.lit("topic").alias("origin"), F.lit(None).cast("string").alias("object_key"), F.lit(None).cast("int").alias("line_no"))
    # "archive" sorts before "topic", so any archived copy comes before those of the topic.
    first_copy = F.min_by(F.struct(*fields, "_consumer_ingested_at", "arrival", "origin"),
                          F.struct("origin", "arrival", "object_key", "line_no"))
    return (archived.unionByName(delivered).groupBy(*MESSAGE_KEY).agg(first_copy.alias("r"))
            .select(*MESSAGE_KEY, "r.*"))


def rebuild_history(records: DataFrame) -> DataFrame:
    """Fold ``history_records`` into one row per event_id."""
    folded = fold_events(records.withColumn("inserted_at", F.col("arrival")),
                         ["arrival", "_kafka_partition", "_kafka_offset"])
    return folded.drop("inserted_at")
