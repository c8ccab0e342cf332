"""Plan shape: no Python evaluation on query paths, no shuffle in the
row-for-row facts, and time windows pushed to the scan of stored tables."""

import datetime as dt

from pyspark.sql import functions as F

from vigil import queries as Q
from vigil.operators import analytics, marts, staging
from vigil.sinks import append_partitions, write_partitions

AS_OF = dt.datetime(2026, 4, 30, tzinfo=dt.timezone.utc)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_query_paths_stay_in_the_jvm(spark, small):
    for fn in (Q.platform_health_summary, Q.top_malicious_hosts, Q.stream_lag_trends,
               Q.kev_risk_summary, Q.url_feed_rows, Q.quality_suite_run):
        text = plan(fn(spark, small))
        assert "EvalPython" not in text and "PythonUDF" not in text, fn.__name__


def test_facts_on_stored_staging_do_not_shuffle(spark, small, scratch):
    i = Q.Inputs(spark, small)
    i.raw_kev.write.parquet(f"{scratch}/raw_kev")
    i.raw_urls.write.parquet(f"{scratch}/raw_urls")
    kev = staging.stg_kev(spark.read.parquet(f"{scratch}/raw_kev"))
    urls = staging.stg_urlhaus(spark.read.parquet(f"{scratch}/raw_urls"))
    for df in (marts.fact_kev(kev), marts.fact_url_events(urls)):
        assert "Exchange" not in plan(df)


def test_time_window_reaches_the_scan(spark, small, scratch):
    i = Q.Inputs(spark, small)
    i.event_fact.write.parquet(f"{scratch}/fact")
    fact = spark.read.parquet(f"{scratch}/fact")
    text = plan(analytics.top_malicious_hosts(fact, AS_OF, 7, 10))
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in text
    assert "TakeOrderedAndProject" in text


def test_event_fold_combines_before_the_shuffle(spark, small):
    from vigil.operators.events import fold_topic_records
    from vigil.sources import records
    i = Q.Inputs(spark, small)
    folded = fold_topic_records(records.normalized_messages(i.messages, AS_OF, distinct=False))
    text = plan(folded)
    exchange = text.index("Exchange hashpartitioning(event_id")
    assert "partial_min_by" in text[exchange:] and "partial_max_by" in text[exchange:]


def test_a_large_date_is_written_by_several_tasks(spark, scratch):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        rows = spark.range(0, 100_000, numPartitions=8).selectExpr(
            "id", "sha2(string(id), 256) as text", "if(id < 90000, date'2026-03-01', date'2026-03-02') as run_date")
        write_partitions(rows, f"{scratch}/t")
        append_partitions(rows, f"{scratch}/t")
    finally:
        spark.conf.set(size, before)
    table = spark.read.parquet(f"{scratch}/t")
    assert table.count() == 200_000
    files = table.groupBy("run_date").agg(F.count_distinct("_metadata.file_path").alias("n"))
    assert files.where("run_date = '2026-03-01'").first().n > 2


def test_history_is_read_once_from_each_source(spark, small):
    from vigil.plans.replay import history_records
    i = Q.Inputs(spark, small)
    text = plan(history_records(i.table("event_archive_lines"), i.normalized, i.as_of))
    assert text.count("FileScan parquet") == 2
