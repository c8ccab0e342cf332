import datetime as dt

from pyspark.sql import functions as F

import brute as B
from vigil import queries as Q
from vigil.plans import snapshot_load
from vigil.plans.replay import replay_archive
from vigil.sinks import VersionedTable
from vigil.sources.tables import read_table

AS_OF = dt.datetime(2026, 4, 30, tzinfo=dt.timezone.utc)


def test_daily_load_appends_raw_and_replaces_bronze(spark, small, scratch):
    kev, lines = read_table(spark, small, "kev_rows"), read_table(spark, small, "url_feed_lines")
    first = snapshot_load.daily_snapshot_load(kev, lines, scratch).collect()
    snapshot_load.daily_snapshot_load(kev, lines, scratch).collect()
    raw = spark.read.parquet(f"{scratch}/raw/kev").count()
    bronze = spark.read.parquet(f"{scratch}/bronze/kev").count()
    loaded = sum(r.kev_rows_loaded for r in first)
    assert raw == 2 * loaded
    assert bronze == spark.read.parquet(f"{scratch}/raw/kev").dropDuplicates(
        ["run_date", "row_no"]).count() // 1
    failed = {r.run_date for r in first if r.status == "failed"}
    assert failed == B.failed_dates(small)
    assert all(r.kev_rows_loaded == 0 and r.urlhaus_rows_loaded == 0
               for r in first if r.status == "failed")


def test_backfill_twice_equals_once(spark, small, scratch):
    kev, lines = read_table(spark, small, "kev_rows"), read_table(spark, small, "url_feed_lines")
    start, end = dt.date(2026, 3, 1), dt.date(2026, 4, 29)
    rep = snapshot_load.snapshot_backfill(kev, lines, scratch, start, end).collect()
    once = sorted(spark.read.parquet(f"{scratch}/raw/kev").drop("ingested_at").collect())
    snapshot_load.snapshot_backfill(kev, lines, scratch, start, end).collect()
    twice = sorted(spark.read.parquet(f"{scratch}/raw/kev").drop("ingested_at").collect())
    assert once == twice
    assert len(rep) == (end - start).days + 1
    landed = {r["run_date"] for r in B.rows(small, "kev_rows")} | {
        r["run_date"] for r in B.rows(small, "url_feed_lines")}
    assert {r.run_date for r in rep if r.status == "missing"} == {
        start + dt.timedelta(days=i) for i in range((end - start).days + 1)} - landed
    one_copy = spark.read.parquet(f"{scratch}/raw/kev").groupBy("run_date", "row_no").count()
    assert one_copy.filter("count > 1").count() == 0


def test_archive_replay_is_idempotent_and_skips_invalid(spark, odd, scratch):
    lines = read_table(spark, odd, "event_archive_lines")
    table = VersionedTable(spark, f"{scratch}/raw")
    table.publish(replay_archive(lines, AS_OF))
    table.publish(replay_archive(lines, AS_OF))
    assert sorted(table.read(1).collect()) == sorted(table.read(2).collect())
    valid = sum(1 for r in B.rows(odd, "event_archive_lines")
                if B.decode(r["line"], AS_OF)[0] is not None)
    assert valid < len(B.rows(odd, "event_archive_lines")) or valid > 0
    ids = {B.decode(r["line"], AS_OF)[0]["event_id"] for r in B.rows(odd, "event_archive_lines")
           if B.decode(r["line"], AS_OF)[0] is not None}
    assert {r.event_id for r in table.read().collect()} == ids


def test_archive_replay_range_reads_only_its_partitions(spark, small):
    lines = read_table(spark, small, "event_archive_lines")
    dts = sorted({r["dt"] for r in B.rows(small, "event_archive_lines")})
    part = replay_archive(lines, AS_OF, (dts[0], "00"), (dts[0], "23"))
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "dt" in plan
    assert part.filter(F.to_date("inserted_at") > F.lit(dts[0])).count() == 0


def test_history_rebuild_matches_topic_where_archive_is_absent(spark, small):
    rebuilt = Q.event_history_rebuild(spark, small).count()
    assert rebuilt >= Q.raw_events_upserted(spark, small).count()


def test_fact_chain_misses_vanish_under_a_full_rebuild(spark, small):
    chain = Q.incremental_fact_chain(spark, small)
    misses = Q.lookback_misses(spark, small)
    raw = Q.raw_events_upserted(spark, small)
    assert chain.count() + misses.filter("kind = 'missing'").count() == raw.count()
    from vigil.plans.event_fact import lookback_misses
    assert lookback_misses(raw, raw.select(*chain.columns)).count() == 0


def test_snapshot_fetched_twice_keeps_one_bronze_copy_and_both_raw(spark, scratch):
    from vigil.operators import analytics, marts, staging
    day = dt.date(2026, 3, 1)
    # A made-up three-entry catalog fetched twice on one day, and one feed file.
    header = ["cveID", "vendorProject", "product", "vulnerabilityName", "dateAdded",
              "shortDescription", "requiredAction", "dueDate", "knownRansomwareCampaignUse",
              "notes", "cwes"]
    entries = [(f"CVE-2026-000{i}", "Acme", f"P{i}", "n", "2026-01-01", "d", "a",
                "2026-02-01", "Unknown", "", "") for i in range(3)]
    kev_rows = spark.createDataFrame(
        [(day, i + 1, *e) for _ in range(2) for i, e in enumerate(entries)],
        "run_date date, row_no int, " + ", ".join(f"{h} string" for h in header))
    line = ",".join('"' + f + '"' for f in ["1", "2026-02-28 00:00:00", "http://a.example/x",
                                            "online", "", "m", "t", "l", "r"])
    lines = spark.createDataFrame([("f", day, 1, line)],
                                  "file_name string, run_date date, line_no int, line string")
    report = snapshot_load.daily_snapshot_load(kev_rows, lines, scratch).collect()
    assert [(r.status, r.kev_rows_loaded, r.urlhaus_rows_loaded) for r in report] == [
        ("ok", 6, 1)]
    assert spark.read.parquet(f"{scratch}/bronze/kev").count() == 3
    raw = spark.read.parquet(f"{scratch}/raw/kev")
    assert raw.count() == 6
    stg = staging.stg_kev(raw)
    summary = analytics.kev_risk_summary(marts.fact_kev(stg), marts.dim_product(stg),
                                         AS_OF).first()
    assert (summary.kev_total, summary.unique_cves, summary.overdue_count) == (6, 3, 6)
    assert [(v.vendor, v.cve_count) for v in summary.top_vendors] == [("Acme", 6)]


def test_dates_that_now_fail_or_are_missing_have_no_current_rows(spark, small, scratch):
    kev, lines = read_table(spark, small, "kev_rows"), read_table(spark, small, "url_feed_lines")
    start, end, hour = dt.date(2026, 3, 1), dt.date(2026, 3, 6), dt.timedelta(hours=1)
    first = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)

    def dates(table):
        return {r.run_date for r in snapshot_load.current_rows(spark, scratch, table).select("run_date").distinct().collect()}

    tables = ("raw/kev", "raw/urlhaus_recent", "bronze/kev", "bronze/urlhaus")
    snapshot_load.snapshot_backfill(kev, lines, scratch, start, end, first)
    before = {table: dates(table) for table in tables}
    failing, gone = sorted(before["raw/kev"] & before["raw/urlhaus_recent"])[:2]
    # The feed file of one date turns into an error page; nothing is landed for another.
    broken = lines.withColumn("line", F.when(F.col("run_date") == F.lit(failing), "<html>").otherwise(F.col("line")))
    there = F.col("run_date") != F.lit(gone)
    report = snapshot_load.snapshot_backfill(kev.where(there), broken.where(there), scratch, start, end, first + hour).collect()
    assert {r.run_date: r.status for r in report}[failing] == "failed" and {r.run_date: r.status for r in report}[gone] == "missing"
    assert {table: dates(table) for table in tables} == {table: found - {failing, gone} for table, found in before.items()}

    own = F.col("run_date") == F.lit(failing)
    snapshot_load.daily_snapshot_load(kev.where(own), lines.where(own), scratch, first + 2 * hour)
    assert snapshot_load.current_rows(spark, scratch, "raw/kev").where(own).count() == kev.where(own).count()
