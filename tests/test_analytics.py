import datetime as dt

import pytest

from vigil.operators import analytics, marts

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 4, 30, tzinfo=UTC)
RAW = ("event_id string, event_time timestamp, ingested_at timestamp, source string, "
       "url string, feed string, payload string, _consumer_ingested_at timestamp, "
       "_kafka_topic string, _kafka_partition int, _kafka_offset bigint, "
       "inserted_at timestamp")
FACT = ("cve_key string, product_key string, date_day date, cve_id string, "
        "vulnerability_name string, date_added date, due_date date, required_action string, "
        "notes string")
STG = ("cve_id string, vendor_project string, product string, vulnerability_name string, "
       "date_added date, short_description string, required_action string, due_date date, "
       "notes string, source_url string, run_date date, ingested_at timestamp")
EVENT_FACT = ("event_id string, event_time timestamp, ingested_at timestamp, source string, "
              "url string, feed string")


def test_empty_inputs_give_one_row_summaries(spark):
    raw = spark.createDataFrame([], RAW)
    fact = spark.createDataFrame([], FACT)
    ev = spark.createDataFrame([], EVENT_FACT)
    dim = marts.dim_product(spark.createDataFrame([], STG))
    h = analytics.platform_health_summary(raw, fact, ev, AS_OF).collect()
    assert len(h) == 1
    assert (h[0].stream_events_total, h[0].kev_rows_total, h[0].threat_rows_total) == (0, 0, 0)
    assert h[0].stream_ingest_lag_minutes == h[0].consumer_heartbeat_lag_minutes == 1e9
    assert h[0].latest_kev_date is None and h[0].latest_event_time is None
    k = analytics.kev_risk_summary(fact, dim, AS_OF).collect()
    assert len(k) == 1 and k[0].kev_total == 0 and k[0].top_vendors == []
    assert analytics.latest_ingest(raw).collect()[0].latest_ingested_at is None


def test_health_lags_are_minutes(spark):
    t = dt.datetime(2026, 4, 29, 23, 59)
    raw = spark.createDataFrame(
        [("evt-1", t, t, "urlhaus", "http://mal.example", "urlhaus", "{}", t, "x", 0, 10, t)],
        RAW)
    h = analytics.platform_health_summary(
        raw, spark.createDataFrame([], FACT), spark.createDataFrame([], EVENT_FACT),
        AS_OF).first()
    assert h.stream_ingest_lag_minutes == 1.0 and h.consumer_heartbeat_lag_minutes == 1.0
    assert h.rows_with_kafka_metadata == 1


def test_overdue_counts_strictly_before_today_and_vendor_labels(spark):
    today = AS_OF.date()
    rows = [("CVE-1", "Acme", None, today - dt.timedelta(days=1)),
            ("CVE-2", "unknown", "Box", today),
            ("CVE-3", "Zed", "Thing", None)]
    stg = spark.createDataFrame(
        [(c, v, p, "n", today, "d", "a", due, None, "s", today, None) for c, v, p, due in rows],
        STG)
    fact, dim = marts.fact_kev(stg), marts.dim_product(stg)
    k = analytics.kev_risk_summary(fact, dim, AS_OF).first()
    assert k.overdue_count == 1 and k.kev_total == 3 and k.unique_cves == 3
    top = [(r.rank, r.vendor, r.cve_count) for r in analytics.top_vendors(fact, dim).collect()]
    assert top == [(1, "Zed", 1), (2, "unknown", 1), (3, "unknown", 1)]


def test_lag_buckets_mean_over_present_event_times(spark):
    h = dt.datetime(2026, 4, 29, 20)
    rows = [(f"e{i}", et, h, "urlhaus", None, None, "{}", None, "x", 0, i, h)
            for i, et in enumerate([h - dt.timedelta(seconds=1),
                                    h - dt.timedelta(seconds=2), None])]
    rows.append(("e9", None, h + dt.timedelta(hours=1), "urlhaus", None, None, "{}", None,
                 "x", 0, 9, h))
    out = analytics.stream_lag_trends(spark.createDataFrame(rows, RAW), AS_OF, 24).collect()
    assert [(r.avg_event_delay_seconds, r.samples) for r in out] == [(1.5, 3), (0.0, 1)]


@pytest.mark.parametrize("call", [
    lambda df: analytics.threat_event_trends(df, AS_OF, 0),
    lambda df: analytics.threat_event_trends(df, AS_OF, 91),
    lambda df: analytics.top_malicious_hosts(df, AS_OF, 31, 10),
    lambda df: analytics.top_malicious_hosts(df, AS_OF, 7, 101),
    lambda df: analytics.stream_lag_trends(df, AS_OF, 169),
])
def test_out_of_range_parameters_are_rejected(spark, call):
    with pytest.raises(ValueError):
        call(spark.createDataFrame([], RAW))


def test_top_hosts_merge_unknown_and_order_binary(spark):
    t = dt.datetime(2026, 4, 29)
    urls = ["http://B.example/x", "https://a.example", "http://", None, "unknown",
            "http://B.example/y"]
    ev = spark.createDataFrame([(f"e{i}", t, t, "s", u, "f") for i, u in enumerate(urls)],
                               EVENT_FACT)
    got = [(r.host, r.event_count) for r in
           analytics.top_malicious_hosts(ev, AS_OF, 7, 10).collect()]
    assert got == [("unknown", 3), ("B.example", 2), ("a.example", 1)]
