"""Whole-table checks of the reporting queries against plain-Python versions."""

import datetime as dt

import pytest

import brute as B
from vigil import queries as Q

AS_OF = dt.datetime(2026, 4, 30, tzinfo=dt.timezone.utc)
UTC = dt.timezone.utc


@pytest.fixture(params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_kev_parse_report(spark, root):
    got = {r.run_date: (r.rows, r.null_cve_id, r.null_vendor, r.null_product, r.bad_date_added,
                        r.bad_due_date, r.distinct_cves)
           for r in Q.kev_parse_report(spark, root).collect()}
    assert got == B.kev_parse_report(root)


def test_marts(spark, root):
    assert Q.fact_kev(spark, root).count() == len(B.fact_kev(root))
    got = {(r.vendor_project, r.product, r.product_key, r.vendor_key)
           for r in Q.dim_product(spark, root).collect()}
    assert got == {(v, p, B.md5(f"{v}|{p}"), B.md5(v)) for v, p in B.dim_product(root)}
    vendors = {r["vendor_project"] for r in B.stg_kev(root)} - {None}
    assert {(r.vendor_project, r.vendor_key) for r in Q.dim_vendor(spark, root).collect()} == {
        (v, B.md5(v)) for v in vendors}
    urls = {r["url"] for r in B.stg_urlhaus(root)} - {None}
    assert {(r.url, r.url_key, r.host) for r in Q.dim_url(spark, root).collect()} == {
        (u, B.md5(u), None) for u in urls}
    dates = {r["run_date"] for r in B.stg_kev(root)} | {r["run_date"] for r in B.stg_urlhaus(root)}
    assert {r.date_day for r in Q.dim_date(spark, root).collect()} == dates
    assert [(r.vendor, r.cve_count) for r in Q.top_vendors(spark, root).collect()] == \
        B.top_vendors(root)


def test_event_fact_summaries(spark, root):
    raw = B.raw_events(root, AS_OF)
    h = Q.platform_health_summary(spark, root).first()
    assert h.stream_events_total == h.threat_rows_total == len(raw)
    assert h.kev_rows_total == len(B.fact_kev(root))
    assert h.kev_unique_cves == len({r["cve_id"] for r in B.fact_kev(root)})
    latest = max(v["ingested_at"] for v in raw.values())
    assert h.stream_ingest_lag_minutes == round((AS_OF - latest).total_seconds() / 60, 2)
    days = {}
    for v in raw.values():
        if v["event_time"] is not None:
            days.setdefault(v["event_time"].date(), []).append(v["url"])
    got = {r.day: (r.event_count, r.approx_unique_urls)
           for r in Q.approx_daily_unique_urls(spark, root).collect()}
    for d, urls in days.items():
        exact = len({u for u in urls if u is not None})
        assert got[d][0] == len(urls) and abs(got[d][1] - exact) <= 0.05 * exact
    n = len(raw)
    counts = {}
    for v in raw.values():
        counts[B.host(v["url"])] = counts.get(B.host(v["url"]), 0) + 1
    got = {r.host: r.approx_count for r in Q.approx_top_hosts(spark, root).collect()}
    assert {h for h, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[h] >= 0.009 * n and counts[h] - 0.001 * n <= c <= counts[h]
               for h, c in got.items())


def test_added_reports(spark, root):
    per = {}
    for r in B.stg_urlhaus(root):
        d = per.setdefault(r["reporter"], [0, set(), []])
        d[0] += 1
        if r["url"] is not None:
            d[1].add(r["url"])
        d[2].append((r["run_date"], r["url_status"]))
    want = {k: (n, len(u), min(x for x, _ in o), max(x for x, _ in o),
                sum(1 for _, s in o if s == "online")) for k, (n, u, o) in per.items()}
    got = {r.reporter: (r.rows, r.distinct_urls, r.first_seen, r.last_seen, r.online_rows)
           for r in Q.reporter_activity(spark, root).collect()}
    assert got == want
    mix = Q.event_source_mix(spark, root).collect()
    raw = B.raw_events(root, AS_OF)
    assert sum(r.events for r in mix) == len(raw)
    days = {}
    for r in mix:
        days[r.day] = days.get(r.day, 0) + r.share
    assert all(abs(v - 1) < 1e-4 for v in days.values())


def test_lag_quantiles_are_within_rank_error(spark, root):
    raw = B.raw_events(root, AS_OF)
    hours = {}
    for v in raw.values():
        if v["event_time"] is not None:
            h = v["ingested_at"].replace(minute=0, second=0, microsecond=0)
            hours.setdefault(h, []).append((v["ingested_at"] - v["event_time"]).total_seconds())
    got = {r.bucket_hour.replace(tzinfo=UTC): r for r in
           Q.approx_lag_quantiles(spark, root).collect()}
    assert set(got) == set(hours)
    for h, delays in hours.items():
        delays.sort()
        n = len(delays)
        assert got[h].samples == n
        for q, est in ((0.5, got[h].p50_delay_seconds), (0.95, got[h].p95_delay_seconds)):
            ranks = [i + 1 for i, d in enumerate(delays) if abs(d - est) < 1e-6]
            lo = sum(1 for d in delays if d < est - 1e-6)
            assert ranks or 0 < lo < n
            rank = ranks[0] if ranks else lo
            assert any(abs(r / n - q) <= 0.01 + 1 / n for r in (ranks or [rank]))


def test_vendor_exposure_trend(spark, root):
    want = {}
    for r in B.stg_kev(root):
        if r["cve_id"] is None or r["run_date"] is None:
            continue
        d = want.setdefault((r["run_date"], r["vendor_project"]), [set(), set()])
        d[0].add(r["cve_id"])
        if r["due_date"] is not None and r["due_date"] < r["run_date"]:
            d[1].add(r["cve_id"])
    got = {(r.run_date, r.vendor_project): (r.listed_cves, r.overdue_cves)
           for r in Q.vendor_exposure_trend(spark, root).collect()}
    assert got == {k: (len(a), len(b)) for k, (a, b) in want.items()}
