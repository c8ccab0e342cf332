"""Data-quality checks and guardrails.

Row checks return the violating rows (no rows means a pass). The suite runner
reduces each check to a failure count, fusing all not-null checks of a
relation into a single aggregate pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.columns import as_utc, minutes_since, ts_literal


# -- row checks ---------------------------------------------------------------

def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose column is NULL, all columns unchanged."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value occurring in two or more rows."""
    return (df.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("unique_field"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_records"))
            .filter(F.col("n_records") > 1))


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """One row per distinct non-NULL value outside ``values``, with its rows."""
    c = F.col(column)
    return (df.filter(c.isNotNull() & ~c.isin(list(values)))
            .groupBy(c.alias("value_field"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_records")))


def check_clock_skew(raw_events: DataFrame, minutes: int = 10) -> DataFrame:
    """Events whose event_time is strictly more than ``minutes`` after their
    ingested_at; a NULL event_time never fails."""
    ahead = F.col("ingested_at") + F.make_dt_interval(mins=F.lit(minutes))
    return (raw_events.filter(F.col("event_time") > ahead)
            .select("event_id", "event_time", "ingested_at"))


def check_recent_lineage(raw_events: DataFrame, as_of) -> DataFrame:
    """Events ingested in the last day (inclusive) lacking topic, partition
    or offset lineage."""
    since = ts_literal(as_utc(as_of) - dt.timedelta(days=1))
    lacking = (F.col("_kafka_topic").isNull() | F.col("_kafka_partition").isNull()
               | F.col("_kafka_offset").isNull())
    return (raw_events.filter((F.col("ingested_at") >= since) & lacking)
            .select("event_id", "ingested_at", "_kafka_topic", "_kafka_partition",
                    "_kafka_offset"))


# -- freshness and guardrails -------------------------------------------------

def source_freshness(raw_events: DataFrame, as_of, warn_after: float = 20,
                     error_after: float = 60) -> DataFrame:
    """Age of the latest ingestion: 'error' when empty or above
    ``error_after`` minutes, 'warn' above ``warn_after``, else 'pass'."""
    latest = raw_events.agg(F.max("ingested_at").alias("max_loaded_at"))
    age = minutes_since("max_loaded_at", as_of)
    status = (F.when(F.col("max_loaded_at").isNull() | (age > error_after), "error")
              .when(age > warn_after, "warn").otherwise("pass"))
    return latest.select("max_loaded_at", age.alias("age_minutes"),
                         status.alias("status"))


def check_ingest_lag(raw_events: DataFrame, as_of, max_minutes: float = 15) -> DataFrame:
    """'fail' when the table is empty or the latest ingestion is older than
    ``max_minutes``."""
    latest = raw_events.agg(F.max("ingested_at").alias("latest_ingested_at"))
    lag = minutes_since("latest_ingested_at", as_of)
    status = F.when(lag.isNull() | (lag > max_minutes), "fail").otherwise("pass")
    return latest.select("latest_ingested_at", lag.alias("lag_minutes"),
                         status.alias("status"))


def check_consumer_lag(messages: DataFrame, raw_events: DataFrame,
                       max_lag: int = 10_000) -> DataFrame:
    """Sum over topic partitions of (highest topic offset - highest stored
    offset, -1 when none is stored)."""
    source = messages.groupBy(F.col("msg_topic").alias("t"),
                              F.col("msg_partition").cast("int").alias("p")).agg(
        F.max("msg_offset").alias("source_max"))
    stored = (raw_events.filter(F.col("_kafka_topic").isNotNull()
                                & F.col("_kafka_partition").isNotNull())
              .groupBy(F.col("_kafka_topic").alias("t"),
                       F.col("_kafka_partition").alias("p"))
              .agg(F.max("_kafka_offset").alias("stored_max")))
    lag = F.col("source_max") - F.coalesce(F.col("stored_max"), F.lit(-1))
    per = source.join(stored, ["t", "p"], "left").select(lag.alias("lag"))
    total = per.agg(F.count(F.lit(1)).cast("bigint").alias("partitions"),
                    F.coalesce(F.sum("lag"), F.lit(0)).cast("bigint").alias("total_lag"))
    status = F.when(F.col("total_lag") > max_lag, "fail").otherwise("pass")
    return total.select("partitions", "total_lag", status.alias("status"))


def _daily_counts(datasets: dict[str, DataFrame]) -> DataFrame:
    frames = [df.filter(F.col("run_date").isNotNull()).groupBy("run_date")
              .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
              .select(F.lit(name).alias("dataset"), "run_date", "row_count")
              for name, df in datasets.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_min_rows(datasets: dict[str, DataFrame], minimum: int = 1) -> DataFrame:
    """(dataset, run_date) pairs below ``minimum`` rows over every calendar
    date from the earliest to the latest run_date of all datasets, so dates
    with no rows at all are flagged too. The calendar has one row per day."""
    daily = _daily_counts(datasets)
    span = daily.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi"))
    names = daily.sparkSession.createDataFrame([(n,) for n in datasets], "dataset string")
    calendar = (span.filter(F.col("lo").isNotNull())
                .select(F.explode(F.sequence("lo", "hi")).alias("run_date"))
                .crossJoin(names))
    full = calendar.join(daily, ["dataset", "run_date"], "left").select(
        "dataset", "run_date",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))
    return full.filter(F.col("row_count") < minimum)


def check_daily_change(datasets: dict[str, DataFrame], max_ratio: float = 20.0
                       ) -> DataFrame:
    """Dates whose row count differs from the previous date with rows by more
    than ``max_ratio`` either way; the first date passes. The window runs
    over one row per dataset and day."""
    daily = _daily_counts(datasets)
    w = Window.partitionBy("dataset").orderBy("run_date")
    steps = daily.select("dataset", "run_date", "row_count",
                         F.lag("run_date").over(w).alias("prev_run_date"),
                         F.lag("row_count").over(w).alias("prev_count"))
    hi = F.greatest("row_count", "prev_count").cast("double")
    lo = F.least("row_count", "prev_count").cast("double")
    ratio = hi / lo
    return (steps.filter(F.col("prev_run_date").isNotNull())
            .select("dataset", "run_date", "prev_run_date", "row_count",
                    "prev_count", ratio.alias("ratio"))
            .filter(F.col("ratio") > max_ratio))


# -- the suite ----------------------------------------------------------------

class Check:
    """One configured check: relation, type, column and its arguments."""

    def __init__(self, relation: str, check_type: str, column: str | None = None,
                 values=None):
        self.relation, self.check_type = relation, check_type
        self.column, self.values = column, values


def default_suite() -> list[Check]:
    """The 42 configured checks over raw, staging and mart relations."""
    s: list[Check] = []
    for c in ["event_id", "ingested_at", "source", "_kafka_topic",
              "_kafka_partition", "_kafka_offset"]:
        s.append(Check("raw_events", "not_null", c))
    s.append(Check("raw_events", "unique", "event_id"))
    s.append(Check("raw_events", "accepted_values", "source", ["urlhaus"]))
    s.append(Check("raw_events", "clock_skew"))
    s.append(Check("raw_events", "recent_lineage"))
    for c in ["cve_id", "vendor_project", "product", "run_date"]:
        s.append(Check("stg_kev", "not_null", c))
    for c in ["url", "url_status", "run_date"]:
        s.append(Check("stg_urlhaus", "not_null", c))
    s.append(Check("stg_urlhaus", "accepted_values", "url_status",
                   ["online", "offline", "unknown"]))
    for c in ["vendor_key", "vendor_project"]:
        s.append(Check("dim_vendor", "not_null", c))
        s.append(Check("dim_vendor", "unique", c))
    for c in ["product_key", "vendor_key", "vendor_project", "product"]:
        s.append(Check("dim_product", "not_null", c))
    s.append(Check("dim_product", "unique", "product_key"))
    for c in ["url_key", "url"]:
        s.append(Check("dim_url", "not_null", c))
        s.append(Check("dim_url", "unique", c))
    for c in ["cve_id", "date_day"]:
        s.append(Check("fact_kev", "not_null", c))
    for c in ["url_key", "date_day"]:
        s.append(Check("fact_url_events", "not_null", c))
    for c in ["event_id", "event_time", "ingested_at", "source", "url"]:
        s.append(Check("event_fact", "not_null", c))
    s.append(Check("event_fact", "unique", "event_id"))
    s.append(Check("event_fact", "accepted_values", "source", ["urlhaus"]))
    return s


def run_checks(relations: dict[str, DataFrame], suite: list[Check], as_of,
               relation_names: list[str] | None = None) -> DataFrame:
    """One row per check: relation, check_type, column_name, failures, status.

    Not-null checks of one relation share a single aggregate pass; unique
    and accepted-values checks are one partially aggregated groupBy each."""
    spark = next(iter(relations.values())).sparkSession
    wanted = set(relation_names) if relation_names else None
    frames = []
    order = {id(c): i for i, c in enumerate(suite)}
    by_rel: dict[str, list[Check]] = {}
    for c in suite:
        if wanted is None or c.relation in wanted:
            by_rel.setdefault(c.relation, []).append(c)
    for rel, checks in by_rel.items():
        df = relations[rel]
        nn = [c for c in checks if c.check_type == "not_null"]
        if nn:
            agg = df.agg(*[F.count_if(F.col(c.column).isNull()).cast("bigint")
                           .alias(f"c{i}") for i, c in enumerate(nn)])
            frames.append(agg.select(F.explode(F.array(*[
                F.struct(F.lit(order[id(c)]).alias("i"),
                         F.col(f"c{i}").alias("failures"))
                for i, c in enumerate(nn)])).alias("r")).select("r.*"))
        for c in checks:
            if c.check_type == "not_null":
                continue
            if c.check_type == "unique":
                rows = check_unique(df, c.column)
            elif c.check_type == "accepted_values":
                rows = check_accepted_values(df, c.column, c.values)
            elif c.check_type == "clock_skew":
                rows = check_clock_skew(df)
            elif c.check_type == "recent_lineage":
                rows = check_recent_lineage(df, as_of)
            else:
                raise ValueError(f"unknown check type {c.check_type!r}")
            frames.append(rows.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
                          .select(F.lit(order[id(c)]).alias("i"), "failures"))
    results = frames[0]
    for f in frames[1:]:
        results = results.unionByName(f)
    meta = spark.createDataFrame(
        [(order[id(c)], c.relation, c.check_type, c.column)
         for cs in by_rel.values() for c in cs],
        "i int, relation string, check_type string, column_name string")
    status = F.when(F.col("failures") == 0, "pass").otherwise("fail")
    return (meta.join(results, "i")
            .select("relation", "check_type", "column_name", "failures",
                    status.alias("status"), "i")
            .orderBy("i").drop("i"))


def summarize_checks(results: DataFrame) -> DataFrame:
    """Number of checks per status."""
    return results.groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("checks"))


def guardrails(datasets: dict[str, DataFrame], messages: DataFrame,
               raw_events: DataFrame, as_of, minimum: int = 1,
               max_ratio: float = 20.0, max_ingest_lag_minutes: float = 15,
               max_consumer_lag: int = 10_000) -> DataFrame:
    """Post-load guardrails, one row per (guardrail, dataset) with failures
    and pass/fail: minimum rows and day-over-day change per snapshot dataset,
    ingest lag and consumer lag for the event stream."""
    min_rows = check_min_rows(datasets, minimum)
    change = check_daily_change(datasets, max_ratio)
    spark = raw_events.sparkSession
    names = spark.createDataFrame([(n,) for n in datasets], "dataset string")
    per = []
    for label, rows in (("min_rows", min_rows), ("daily_change", change)):
        counts = rows.groupBy("dataset").agg(F.count(F.lit(1)).alias("failures"))
        per.append(names.join(counts, "dataset", "left").select(
            F.lit(label).alias("guardrail"), "dataset",
            F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures")))
    for label, rows in (("ingest_lag", check_ingest_lag(raw_events, as_of,
                                                        max_ingest_lag_minutes)),
                        ("consumer_lag", check_consumer_lag(messages, raw_events,
                                                            max_consumer_lag))):
        per.append(rows.select(F.lit(label).alias("guardrail"),
                               F.lit("events").alias("dataset"),
                               F.when(F.col("status") == "fail", 1).otherwise(0)
                               .cast("bigint").alias("failures")))
    out = per[0]
    for f in per[1:]:
        out = out.unionByName(f)
    status = F.when(F.col("failures") == 0, "pass").otherwise("fail")
    return out.select("guardrail", "dataset", "failures", status.alias("status"))
