"""Analytical queries over the marts, the raw event table and the event fact.

Each function validates its parameters, takes ``as_of`` as the clock (a
literal, so time filters fold into constants and reach the Parquet scan) and
returns a lazy DataFrame. Rankings are ordered by measure descending, then
label ascending in binary string order, and cut with ``orderBy().limit()``,
which Spark plans as a bounded top-k rather than a full sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.columns import (
    as_utc, hour_bucket, micros_between, minutes_since, round_half_up,
    ts_literal, url_host, utc_date)
from vigil.operators.marts import kev_with_vendor

NO_DATA_LAG_MINUTES = 1_000_000_000.0


def _check_range(name: str, value: int, low: int, high: int) -> None:
    if not isinstance(value, int) or isinstance(value, bool) or not low <= value <= high:
        raise ValueError(f"{name} must be an integer from {low} to {high}, got {value!r}")


def _since(as_of, **span) -> F.Column:
    return ts_literal(as_utc(as_of) - dt.timedelta(**span))


def _today(as_of) -> F.Column:
    return F.lit(as_utc(as_of).date())


def latest_ingest(raw_events: DataFrame) -> DataFrame:
    """One row: the latest ingested_at of the raw event table (NULL if empty)."""
    return raw_events.agg(F.max("ingested_at").alias("latest_ingested_at"))


def platform_health_summary(raw_events: DataFrame, fact_kev: DataFrame,
                            event_fact: DataFrame | None, as_of) -> DataFrame:
    """One row, also on empty inputs: counts, latest times and lags (minutes,
    two decimals, negative when the latest time is after ``as_of``, 1e9 when
    there is nothing). Global aggregates, each exactly one row, joined.

    ``event_fact=None`` means the fact is the first build of the raw table
    (its six columns, one row per event_id); its count and latest event time
    then come from the same single pass over the raw table."""
    fact_aggs = [F.count(F.lit(1)).alias("threat_rows_total"),
                 F.max("event_time").alias("latest_event_time")]
    stream_aggs = [
        F.count(F.lit(1)).alias("stream_events_total"),
        F.max("ingested_at").alias("latest_stream_ingested_at"),
        F.max("_consumer_ingested_at").alias("_latest_flush"),
        F.count("_kafka_offset").alias("rows_with_kafka_metadata")]
    kev = fact_kev.agg(
        F.count(F.lit(1)).alias("kev_rows_total"),
        F.count_distinct("cve_id").alias("kev_unique_cves"),
        F.max("date_day").alias("latest_kev_date"))
    if event_fact is None:
        joined = raw_events.agg(*stream_aggs, *fact_aggs).crossJoin(kev)
    else:
        joined = (raw_events.agg(*stream_aggs).crossJoin(kev)
                  .crossJoin(event_fact.agg(*fact_aggs)))
    none = F.lit(NO_DATA_LAG_MINUTES)
    return joined.select(
        F.col("stream_events_total").cast("bigint"),
        "latest_stream_ingested_at",
        F.coalesce(minutes_since("latest_stream_ingested_at", as_of), none)
        .alias("stream_ingest_lag_minutes"),
        F.coalesce(minutes_since("_latest_flush", as_of), none)
        .alias("consumer_heartbeat_lag_minutes"),
        F.col("rows_with_kafka_metadata").cast("bigint"),
        F.col("kev_rows_total").cast("bigint"),
        F.col("kev_unique_cves").cast("bigint"),
        "latest_kev_date",
        F.col("threat_rows_total").cast("bigint"),
        "latest_event_time")


def threat_event_trends(event_fact: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Per UTC day of event_time in the trailing window (inclusive start, no
    upper bound, no gap filling): rows and exact distinct URLs."""
    _check_range("days", days, 1, 90)
    return (event_fact.filter(F.col("event_time") >= _since(as_of, days=days))
            .groupBy(utc_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("event_count"),
                 F.count_distinct("url").cast("bigint").alias("unique_urls"))
            .orderBy("day"))


def top_malicious_hosts(event_fact: DataFrame, as_of, days: int = 7,
                        limit: int = 10) -> DataFrame:
    """Hosts (plain string cut of the URL) with the most events in the window."""
    _check_range("days", days, 1, 30)
    _check_range("limit", limit, 1, 100)
    return (event_fact.filter(F.col("event_time") >= _since(as_of, days=days))
            .groupBy(url_host("url").alias("host"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("event_count"))
            .orderBy(F.col("event_count").desc(), F.col("host").asc())
            .limit(limit))


def _mean_delay_seconds(total_us: F.Column, samples: F.Column) -> F.Column:
    exact = total_us.cast("decimal(20,0)") / (samples * 1_000_000).cast("decimal(17,0)")
    return F.when(samples > 0, round_half_up(exact, 2)).otherwise(F.lit(0.0))


def stream_lag_trends(raw_events: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Per UTC hour of ingested_at in the window: mean (ingested_at -
    event_time) in seconds over rows with an event_time (two decimals, 0.0
    when none has one) and the count of all rows."""
    _check_range("hours", hours, 1, 168)
    delay = micros_between("event_time", "ingested_at")
    return (raw_events.filter(F.col("ingested_at") >= _since(as_of, hours=hours))
            .groupBy(hour_bucket("ingested_at").alias("bucket_hour"))
            .agg(F.sum(delay).alias("_us"), F.count(delay).alias("_n"),
                 F.count(F.lit(1)).cast("bigint").alias("samples"))
            .select("bucket_hour",
                    _mean_delay_seconds(F.col("_us"), F.col("_n"))
                    .alias("avg_event_delay_seconds"),
                    "samples")
            .orderBy("bucket_hour"))


def top_vendors(fact_kev: DataFrame, dim_product: DataFrame, n: int = 5) -> DataFrame:
    """Vendors ranked by catalog fact rows (snapshot repeats included). Rows
    without a known vendor group under NULL, labelled 'unknown' after
    grouping, so a real vendor named 'unknown' stays a separate row."""
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be a positive integer, got {n!r}")
    counts = (kev_with_vendor(fact_kev, dim_product)
              .groupBy("vendor_project")
              .agg(F.count(F.lit(1)).cast("bigint").alias("cve_count"))
              .select(F.coalesce("vendor_project", F.lit("unknown")).alias("vendor"),
                      "cve_count"))
    top = counts.orderBy(F.col("cve_count").desc(), F.col("vendor").asc()).limit(n)
    # The ranking window runs over at most n rows.
    rank = F.row_number().over(
        Window.orderBy(F.col("cve_count").desc(), F.col("vendor").asc()))
    return top.select(rank.cast("int").alias("rank"), "vendor", "cve_count")


def kev_risk_summary(fact_kev: DataFrame, dim_product: DataFrame, as_of,
                     n: int = 5) -> DataFrame:
    """One row, also on empty input: totals, distinct CVEs, date range, rows
    due strictly before today, and the top vendors as an ordered list."""
    today = _today(as_of)
    summary = fact_kev.agg(
        F.count(F.lit(1)).cast("bigint").alias("kev_total"),
        F.count_distinct("cve_id").cast("bigint").alias("unique_cves"),
        F.min("date_added").alias("first_added"),
        F.max("date_added").alias("latest_added"),
        F.count_if(F.col("due_date") < today).cast("bigint").alias("overdue_count"))
    ranked = top_vendors(fact_kev, dim_product, n).agg(
        F.array_sort(F.collect_list(F.struct("rank", "vendor", "cve_count")))
        .alias("_ranked"))
    top = F.transform(F.col("_ranked"), lambda r: F.struct(
        r["vendor"].alias("vendor"), r["cve_count"].alias("cve_count")))
    return summary.crossJoin(ranked).select(
        "kev_total", "unique_cves", "first_added", "latest_added", "overdue_count",
        top.alias("top_vendors"))


def vendor_frequency(dim_vendor: DataFrame, limit: int = 10) -> DataFrame:
    """Rows per vendor in the vendor dimension, top ten; any count above 1
    reveals a broken dimension."""
    return (dim_vendor.groupBy("vendor_project")
            .agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))
            .orderBy(F.col("cnt").desc(), F.col("vendor_project").asc())
            .limit(limit))


def host_daily_activity(event_fact: DataFrame) -> DataFrame:
    """Per (UTC day of event_time, host): events and distinct URLs, whole span."""
    return (event_fact.filter(F.col("event_time").isNotNull())
            .groupBy(utc_date("event_time").alias("day"), url_host("url").alias("host"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("event_count"),
                 F.count_distinct("url").cast("bigint").alias("unique_urls")))


def latest_snapshot_date(stg_kev: DataFrame):
    """The greatest catalog run_date, as one value (None when empty)."""
    row = stg_kev.agg(F.max("run_date").alias("d")).first()
    return row["d"] if row is not None else None


def _latest_snapshot(stg_kev: DataFrame) -> DataFrame:
    latest = latest_snapshot_date(stg_kev)
    if latest is None:
        return stg_kev.limit(0)
    return stg_kev.filter((F.col("run_date") == F.lit(latest))
                          & F.col("cve_id").isNotNull())


def kev_overdue_by_vendor(stg_kev: DataFrame, as_of) -> DataFrame:
    """Per vendor (NULL its own row) in the latest snapshot: distinct CVEs,
    distinct CVEs past due, and the oldest due date among those."""
    today = _today(as_of)
    overdue = F.col("due_date") < today
    return (_latest_snapshot(stg_kev).groupBy("vendor_project").agg(
        F.count_distinct("cve_id").cast("bigint").alias("total_cves"),
        F.count_distinct(F.when(overdue, F.col("cve_id"))).cast("bigint")
        .alias("overdue_cves"),
        F.min(F.when(overdue, F.col("due_date"))).alias("oldest_due")))


def kev_overdue_list(stg_kev: DataFrame, as_of) -> DataFrame:
    """Each CVE of the latest snapshot past its due date, with whole days
    overdue; among several qualifying rows the earliest due date wins, then
    the smallest vendor, then the smallest product (NULL last)."""
    today = _today(as_of)
    rows = _latest_snapshot(stg_kev).filter(F.col("due_date") < today)
    pick = F.struct(F.col("due_date"),
                    F.col("vendor_project").isNull(), F.col("vendor_project"),
                    F.col("product").isNull(), F.col("product"))
    chosen = rows.groupBy("cve_id").agg(
        F.min_by(F.struct("vendor_project", "product", "due_date"), pick).alias("r"))
    return chosen.select(
        "cve_id", F.col("r.vendor_project").alias("vendor_project"),
        F.col("r.product").alias("product"), F.col("r.due_date").alias("due_date"),
        F.datediff(today, F.col("r.due_date")).cast("int").alias("days_overdue"))


def table_row_counts(relations: list[tuple[str, DataFrame]]) -> DataFrame:
    """Labelled row counts side by side, one global count per relation."""
    frames = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name, df in relations]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def approx_daily_unique_urls(event_fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of event_time: exact rows and a HyperLogLog++ estimate of
    distinct URLs (relative standard deviation ``rsd``), one pass, with
    fixed-size sketches merged map-side."""
    return (event_fact.filter(F.col("event_time").isNotNull())
            .groupBy(utc_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("event_count"),
                 F.approx_count_distinct("url", rsd).cast("double")
                 .alias("approx_unique_urls")))


def approx_lag_quantiles(raw_events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour of ingested_at: exact samples and approximate median and
    95th percentile of the delay in seconds (rank error 1/accuracy)."""
    delay = micros_between("event_time", "ingested_at").cast("double") / 1e6
    q = F.percentile_approx(delay, [0.5, 0.95], accuracy)
    return (raw_events.filter(F.col("event_time").isNotNull())
            .groupBy(hour_bucket("ingested_at").alias("bucket_hour"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("samples"), q.alias("q"))
            .select("bucket_hour", "samples",
                    F.col("q")[0].alias("p50_delay_seconds"),
                    F.col("q")[1].alias("p95_delay_seconds")))


def approx_top_hosts(event_fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Hosts holding at least ``share`` of all events. Counts are exact: a
    partially aggregated count per host (bounded memory per task, spilling
    if needed) filtered against their sum, which is a single-row side and
    takes the shuffled counts again instead of reading the fact twice."""
    per_host = (event_fact.groupBy(url_host("url").alias("host"))
                .agg(F.count(F.lit(1)).cast("bigint").alias("approx_count")))
    total = per_host.agg(F.sum("approx_count").alias("_n"))
    return (per_host.crossJoin(total)
            .filter(F.col("approx_count") >= F.col("_n") * F.lit(share))
            .select("host", "approx_count"))


def reporter_activity(stg_urlhaus: DataFrame) -> DataFrame:
    """Per reporter (NULL its own row) over the URL snapshots: snapshot rows,
    distinct URLs, first and last run date, and rows still online — who feeds
    the list and how much of it stays live."""
    return stg_urlhaus.groupBy("reporter").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("url").cast("bigint").alias("distinct_urls"),
        F.min("run_date").alias("first_seen"),
        F.max("run_date").alias("last_seen"),
        F.count_if(F.col("url_status") == "online").cast("bigint").alias("online_rows"))


def event_source_mix(raw_events: DataFrame) -> DataFrame:
    """Per UTC day of ingested_at and source value: raw events and their
    share of the day, to see when records from unexpected sources arrive."""
    per = (raw_events.groupBy(utc_date("ingested_at").alias("day"), "source")
           .agg(F.count(F.lit(1)).cast("bigint").alias("events")))
    # The window runs over one row per (day, source) pair.
    day_total = F.sum("events").over(Window.partitionBy("day"))
    return per.select("day", "source", "events",
                      F.round(F.col("events") / day_total, 6).alias("share"))


def vendor_exposure_trend(stg_kev: DataFrame) -> DataFrame:
    """Per catalog run date and vendor (NULL its own row): distinct listed
    CVEs and how many of them were already past due on that date, so
    remediation can be followed over time rather than only in the latest
    snapshot. One partially aggregated groupBy; the distinct counts are
    rewritten by Spark into a (date, vendor, cve) pre-aggregation."""
    rows = stg_kev.filter(F.col("cve_id").isNotNull() & F.col("run_date").isNotNull())
    overdue = F.col("due_date") < F.col("run_date")
    return rows.groupBy("run_date", "vendor_project").agg(
        F.count_distinct("cve_id").cast("bigint").alias("listed_cves"),
        F.count_distinct(F.when(overdue, F.col("cve_id"))).cast("bigint")
        .alias("overdue_cves"))
