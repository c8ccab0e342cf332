"""Compaction of the JSON-lines archive: one copy per record, few files per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import parse_iso_timestamp

RECORD = ["_kafka_topic", "_kafka_partition", "_kafka_offset"]
LINEAGE = "_kafka_topic string, _kafka_partition int, _kafka_offset bigint, _consumer_ingested_at string"


def first_copies(lines: DataFrame) -> DataFrame:
    """(dt, hour, line) of the earliest flushed copy of every archived record,
    then the smallest file name and line number. A line without full lineage is
    a record of its own."""
    read = F.from_json("line", LINEAGE, {"allowNonNumericNumbers": "true"})
    rows = lines.select("*", read.alias("r")).select("*", "r.*")
    stamp = parse_iso_timestamp("_consumer_ingested_at")
    known = F.lit(True)
    for c in RECORD:
        known &= F.col(c).isNotNull()
    alone = F.when(~known, F.struct("object_key", "line_no"))
    return (rows.groupBy(*RECORD, alone.alias("alone"))
            .agg(F.min_by(F.struct("dt", "hour", "line"),
                          F.struct(stamp.isNull(), stamp, "object_key", "line_no")).alias("kept"))
            .select("kept.*"))


def compact_archive(lines: DataFrame, target: str) -> DataFrame:
    """Write the first copies as text under ``target``/dt=/hour=, leaving the
    archive itself alone; per dt of the archive: its files, lines and the
    records kept from it."""
    (first_copies(lines).hint("rebalance", "dt", "hour")
     .write.partitionBy("dt", "hour").text(target))
    kept = (compacted_lines(lines.sparkSession, target)
            .groupBy("dt").agg(F.count(F.lit(1)).alias("records")))
    return (lines.groupBy("dt").agg(F.count_distinct("object_key").alias("files"),
                                    F.count(F.lit(1)).alias("lines"))
            .join(kept, "dt", "left")
            .select("dt", "files", "lines", F.coalesce("records", F.lit(0).cast("bigint")).alias("records")))


def compacted_lines(spark, target: str) -> DataFrame:
    """Lines of a compacted archive: line, dt, hour."""
    return (spark.read.schema("value string, dt string, hour string").text(target)
            .withColumnRenamed("value", "line"))
