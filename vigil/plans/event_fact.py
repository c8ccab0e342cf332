"""Event-fact maintenance on stored tables.

The fact is a whole-table versioned dataset (see ``vigil.sinks``): each
refresh reads the newest version, computes the lookback bound from it before
writing, merges, and publishes the result as the next version in one atomic
step. Writing each version also cuts the lineage between refreshes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vigil.functions.columns import EPOCH, as_utc, ts_literal
from vigil.operators.events import FACT_COLUMNS, TOPIC_ORDER
from vigil.operators.incremental import (
    DEFAULT_LOOKBACK, carried_fact, carry_forward, fold_changes, latest_ingested, lookback_increment, merge_fact)
from vigil.sinks import VersionedTable, write_partitions


def refresh_fact_table(raw: DataFrame, fact: VersionedTable,
                       lookback: dt.timedelta = DEFAULT_LOOKBACK,
                       latest: dt.datetime | None = None) -> tuple[int, dt.datetime]:
    """One refresh of the stored fact from the raw table.

    Returns the new version and its max ingested_at, observed while writing
    so the next refresh needs no extra pass to find its bound. ``latest`` is
    the current version's max when the caller already knows it. Without a
    stored fact the first build takes every raw row."""
    current = fact.read()
    if current is None:
        merged = raw.select(*FACT_COLUMNS)
    else:
        bound = (latest if latest is not None else latest_ingested(current)) - lookback
        merged = merge_fact(current, lookback_increment(raw, bound))
    obs = Observation()
    version = fact.publish(merged.observe(obs, F.max("ingested_at").alias("m")))
    m = obs.get["m"]
    return version, (as_utc(m) if m is not None else EPOCH)


def arrival_days(records: DataFrame) -> list[dt.date]:
    """UTC dates of broker time present, ascending (one value per day
    reaches the driver)."""
    days = records.select(F.to_date("msg_time").alias("d")).distinct().orderBy("d")
    return [r["d"] for r in days.collect() if r["d"] is not None]


def daily_fact_chain(valid_records: DataFrame, versions: VersionedTable, scratch: str,
                     lookback: dt.timedelta = DEFAULT_LOOKBACK,
                     days: list[dt.date] | None = None) -> DataFrame:
    """Replay the daily refresh schedule: after each arrival day D the raw
    table holds the fold of the records that arrived before the end of D, and
    the fact is refreshed from it with the bound taken from the previous
    version before writing; one fact version per day. Returns the last one.

    ``valid_records`` are decoded topic records with ``msg_time``; they are
    written once to ``scratch``, one partition per arrival day. A version holds
    what its day changed: the day's records folded per event_id, with those
    marked that the refresh selected. ``fold_changes`` over the versions up to a
    day gives the fact of that day, so a day costs what it brings, whatever the
    fact has grown to. Rows of earlier days can only be selected when the
    bound has fallen, because the fact's latest row was replaced by an older
    one; that day's version holds the whole state. ``versions`` must be a table
    without versions. ``days`` are the arrival days to refresh on (all delivered
    records', valid or not); by default the days of the valid records."""
    dated = valid_records.select(*FACT_COLUMNS, *TOPIC_ORDER, F.to_date("msg_time").alias("arrival_day"))
    write_partitions(dated, scratch, "arrival_day")
    spark = valid_records.sparkSession
    recs = spark.read.schema(dated.schema).parquet(scratch)
    latest, holder, fallen, paths = None, None, False, []
    changes = carry_forward(None, recs, None, TOPIC_ORDER)
    schema = changes.schema

    def state() -> DataFrame:
        # By path and with the known schema: no footers are read between days.
        return fold_changes(spark.read.schema(schema).parquet(*paths))

    for day in (days if days is not None else arrival_days(recs)):
        bound = None if latest is None else latest - lookback
        new = carry_forward(state() if fallen else None, recs.where(F.col("arrival_day") == F.lit(day)), bound, TOPIC_ORDER)
        obs, time = Observation(), F.col("fact.ingested_at")
        versions.publish(new.observe(
            obs, F.max(time).alias("latest"), F.max_by("event_id", time).alias("holder"),
            F.count_if(F.col("fact").isNotNull() & (F.col("event_id") == F.lit(holder))).alias("replaced")))
        paths = [versions.last_path] if fallen else [*paths, versions.last_path]
        found = obs.get
        top = EPOCH if found["latest"] is None else as_utc(found["latest"])
        before = latest
        if holder is None or fallen or top >= latest:
            latest, holder = top, found["holder"]
        elif found["replaced"]:
            row = carried_fact(state()).agg(F.max("ingested_at"), F.max_by("event_id", "ingested_at")).first()
            latest, holder = as_utc(row[0]), row[1]
        fallen = before is not None and latest < before
    return carried_fact(state() if paths else changes)


def lookback_misses(raw: DataFrame, chained: DataFrame) -> DataFrame:
    """Event ids whose raw row is absent from the chained fact ('missing') or
    differs from it in any of the six columns ('stale'), NULL equal to NULL."""
    r = raw.select(*FACT_COLUMNS).alias("r")
    c = chained.select(*FACT_COLUMNS).alias("c")
    j = r.join(c, F.col("r.event_id") == F.col("c.event_id"), "left")
    same = F.lit(True)
    for col in FACT_COLUMNS[1:]:
        same = same & F.col(f"r.{col}").eqNullSafe(F.col(f"c.{col}"))
    missing = F.col("c.event_id").isNull()
    return (j.filter(missing | ~same)
            .select(F.col("r.event_id").alias("event_id"),
                    F.when(missing, "missing").otherwise("stale").alias("kind"),
                    F.col("r.ingested_at").alias("raw_ingested_at"),
                    F.col("c.ingested_at").alias("fact_ingested_at")))
