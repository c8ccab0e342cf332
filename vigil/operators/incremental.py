"""The incremental threat-event fact: lookback selection and merge.

The fact is refreshed from the raw event table by taking rows ingested no
earlier than (the fact's latest ingested_at - lookback), replacing fact rows
with the same event_id and inserting the rest. Nothing is deleted, and rows
of the raw table that fall below the bound keep the fact's older values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import EPOCH, as_utc, ts_literal
from vigil.operators.events import FACT_COLUMNS

DEFAULT_LOOKBACK = dt.timedelta(hours=48)


def latest_ingested(fact: DataFrame) -> dt.datetime:
    """max(ingested_at) of the fact, 1970-01-01 UTC when it is empty. One
    scalar comes back to the driver so the bound becomes a literal that
    prunes files and row groups of the raw table."""
    row = fact.agg(F.max("ingested_at").alias("m")).first()
    value = row["m"] if row is not None else None
    return as_utc(value) if value is not None else EPOCH


def lookback_bound(fact: DataFrame, lookback: dt.timedelta = DEFAULT_LOOKBACK
                   ) -> dt.datetime:
    return latest_ingested(fact) - lookback


def lookback_increment(staged: DataFrame, bound: dt.datetime) -> DataFrame:
    """Rows with ingested_at >= bound (inclusive to the microsecond); a NULL
    ingested_at is never selected and event_time plays no part."""
    return (staged.filter(F.col("ingested_at") >= ts_literal(bound))
            .select(*FACT_COLUMNS))


def merge_fact(fact: DataFrame, increment: DataFrame) -> DataFrame:
    """Fact rows whose event_id is not in the increment, plus the increment."""
    keep = fact.select(*FACT_COLUMNS).join(
        increment.select("event_id"), "event_id", "left_anti")
    return keep.unionByName(increment.select(*FACT_COLUMNS))


def refresh_fact(raw: DataFrame, fact: DataFrame | None,
                 lookback: dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """One refresh. Without a fact (first build) the result is the raw
    table's six columns; otherwise the lookback merge."""
    if fact is None:
        return raw.select(*FACT_COLUMNS)
    bound = lookback_bound(fact, lookback)
    return merge_fact(fact, lookback_increment(raw, bound))


def carry_forward(state: DataFrame | None, records: DataFrame, bound: dt.datetime | None,
                  order: list[str]) -> DataFrame:
    """The next state of a fact that is refreshed as records arrive.

    A state has one row per event_id with all that later refreshes need:
    ``first`` (arrival order and identity of its first record), ``last``
    (arrival order and ingested_at of its last one) and ``fact``, the ingested_at
    of its row in the fact, NULL until a refresh has selected it. The row's other
    fields are those of ``first``, which later arrivals don't change, and are
    not stored twice. Given the ``records`` that arrived since ``state``, the
    result equals folding all records so far and merging the rows ingested at or
    after ``bound`` into the fact; without a bound every row is taken. Records
    that arrive again change nothing."""
    new = records.select(
        "event_id", F.struct(*order, "event_time", "source", "url", "feed").alias("first"),
        F.struct(*order, "ingested_at").alias("last"),
        F.lit(None).cast("struct<ingested_at:timestamp>").alias("fact"))
    merged = (new if state is None else state.select(*new.columns).unionByName(new)).groupBy("event_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.first("fact", ignorenulls=True).alias("fact"))
    row = F.struct("last.ingested_at")
    selected = F.lit(True) if bound is None else F.col("last.ingested_at") >= ts_literal(bound)
    return merged.withColumn("fact", F.when(selected, row).otherwise(F.col("fact")))


def fold_changes(changes: DataFrame) -> DataFrame:
    """The state that results from ``changes``, each of which is a state of
    ``carry_forward`` over a part of the records, or over all records up to one.

    A refresh never selects an older record of an event_id after a newer one,
    so the fact holds the selected row whose last record is the latest."""
    selected = F.when(F.col("fact").isNotNull(), F.col("last"))
    return changes.groupBy("event_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max_by("fact", selected).alias("fact"))


def carried_fact(state: DataFrame) -> DataFrame:
    """The fact that a state of ``carry_forward`` holds."""
    return state.where("fact is not null").select("event_id", "first.*", "fact.*").select(*FACT_COLUMNS)
