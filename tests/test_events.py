import datetime as dt

from pyspark.sql import functions as F

from vigil.operators.events import (
    FACT_COLUMNS, RAW_EVENT_COLUMNS, TOPIC_ORDER, fold_events, fold_ordered, fold_topic_records, merge_folded)
from vigil.plans.event_fact import daily_fact_chain
from vigil.sinks import VersionedTable
from vigil.operators.incremental import (
    carried_fact, carry_forward, lookback_increment, merge_fact, refresh_fact)
from vigil.operators import analytics

UTC = dt.timezone.utc
T = dt.datetime(2026, 3, 1, 10)
SCHEMA = ("_kafka_topic string, _kafka_partition int, _kafka_offset bigint, event_id string, "
          "event_time timestamp, ingested_at timestamp, source string, url string, "
          "feed string, payload string, msg_time timestamp")


def rec(offset, key, at, url, ingested=None, partition=0):
    # Made-up normalized records: event_time and ingested_at default to the arrival time.
    ingested = ingested or at
    return ("t", partition, offset, key, at, ingested, "urlhaus", url, "text_recent",
            '{"url": "%s"}' % url if url else "{}", at)


def test_first_arrival_identity_last_arrival_delivery(spark):
    rows = [rec(1, "a", T, "u1"), rec(2, "a", T + dt.timedelta(hours=1), "u2"),
            rec(3, "b", T, None), rec(4, "b", T + dt.timedelta(hours=1), "u3")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = {r.event_id: r for r in fold_topic_records(df).collect()}
    assert out["a"].event_time == T and out["a"].url == "u1"
    assert out["a"].ingested_at == T + dt.timedelta(hours=1) and "u2" in out["a"].payload
    assert out["b"].url is None
    late = spark.createDataFrame(rows + [rec(5, "a", T + dt.timedelta(hours=2), "u9",
                                             ingested=T - dt.timedelta(hours=1))], SCHEMA)
    again = {r.event_id: r for r in fold_topic_records(late).collect()}
    assert again["a"].ingested_at == T - dt.timedelta(hours=1)  # moves backwards
    delays = analytics.stream_lag_trends(
        fold_topic_records(late).filter("event_id = 'a'"),
        dt.datetime(2026, 3, 1, 12, tzinfo=UTC), 24).collect()
    assert delays[0].avg_event_delay_seconds == -3600.0


def test_batches_applied_in_order_equal_one_fold(spark):
    rows = [rec(i, f"k{i % 3}", T + dt.timedelta(minutes=i), f"u{i}", partition=i % 2)
            for i in range(12)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn(
        "_consumer_ingested_at", F.col("msg_time")).withColumn("inserted_at", F.col("msg_time"))
    whole = fold_events(df, TOPIC_ORDER)
    cut = T + dt.timedelta(minutes=5)
    first = fold_ordered(df.filter(F.col("msg_time") < cut), TOPIC_ORDER)
    second = fold_ordered(df.filter(F.col("msg_time") >= cut), TOPIC_ORDER)
    merged = merge_folded(first, second)
    assert sorted(whole.collect()) == sorted(merged.select(*RAW_EVENT_COLUMNS).collect())
    redelivered = merge_folded(merge_folded(merged, second), first).select(*RAW_EVENT_COLUMNS)
    assert sorted(redelivered.collect()) == sorted(whole.collect())


def fact_rows(spark, rows):
    return spark.createDataFrame(
        rows, "event_id string, event_time timestamp, ingested_at timestamp, source string, "
              "url string, feed string")


def test_lookback_is_inclusive_to_the_microsecond(spark):
    bound = dt.datetime(2026, 1, 8, tzinfo=UTC)
    staged = fact_rows(spark, [("x", None, dt.datetime(2026, 1, 8), "s", "u", "f"),
                               ("y", None, dt.datetime(2026, 1, 7, 23, 59, 59, 999999),
                                "s", "u", "f"),
                               ("z", None, None, "s", "u", "f")])
    assert [r.event_id for r in lookback_increment(staged, bound).collect()] == ["x"]


def test_refresh_replaces_matches_and_keeps_the_rest(spark):
    base = dt.datetime(2026, 1, 10)
    fact = fact_rows(spark, [("a", None, base, "s", "old", "f"),
                             ("b", None, base - dt.timedelta(days=5), "s", "old", "f")])
    raw = fact_rows(spark, [("a", None, base + dt.timedelta(hours=1), "s", "new", "f"),
                            ("b", None, base - dt.timedelta(days=4), "s", "new", "f"),
                            ("c", None, base - dt.timedelta(hours=47), "s", "new", "f")])
    out = {r.event_id: r.url for r in refresh_fact(raw, fact).collect()}
    assert out == {"a": "new", "b": "old", "c": "new"}
    again = refresh_fact(raw, refresh_fact(raw, fact))
    assert sorted(again.collect()) == sorted(refresh_fact(raw, fact).collect())


def test_carried_state_equals_folding_all_records_again(spark):
    """Three deliveries, with late records, a repeated one and lookbacks that miss some."""
    rows = [rec(i, f"k{i % 5}", T + dt.timedelta(hours=7 * i), f"u{i}",
                ingested=T + dt.timedelta(hours=(31 * i) % 97)) for i in range(24)]
    state = fact = None
    for start, end, bound in ((0, 8, None), (7, 16, dt.datetime(2026, 3, 3, tzinfo=UTC)),
                              (16, 24, dt.datetime(2026, 3, 4, 12, tzinfo=UTC)), (24, 24, dt.datetime(2026, 3, 1, tzinfo=UTC))):
        folded = fold_topic_records(spark.createDataFrame(rows[:end], SCHEMA))
        fact = (folded.select(*FACT_COLUMNS) if fact is None
                else merge_fact(fact, lookback_increment(folded, bound)))
        state = carry_forward(state, spark.createDataFrame(rows[start:end], SCHEMA), bound, TOPIC_ORDER)
        assert sorted(carried_fact(state).collect()) == sorted(fact.collect())


def test_carried_state_holds_each_url_once(spark):
    """The record is made up for the test."""
    state = carry_forward(None, spark.createDataFrame([rec(0, "k", T, "u")], SCHEMA), None, TOPIC_ORDER)
    assert state.schema.simpleString().count("url:") == 1 and [r.url for r in carried_fact(state).collect()] == ["u"]


def test_daily_versions_hold_what_each_day_changed(spark, scratch):
    """Made-up deliveries. The newest row is replaced by older ones, so the bound falls and late rows get selected after all."""
    hours = [[("top", 200), ("a", 100), ("b", 165)], [("top", 160), ("late", 140), ("a", 120), ("b", 150)], [("b", 100), ("c", 130)],
             [("d", 90), ("top", 115)], [("e", 70)], [("a", 119), ("f", 300)], [("g", 299), ("d", 10)]]
    rows = [rec(100 * day + n, key, T + dt.timedelta(days=day, minutes=n), f"u{day}", ingested=T + dt.timedelta(hours=hour))
            for day, arrived in enumerate(hours) for n, (key, hour) in enumerate(arrived)]
    fact = None
    for day in range(len(hours)):
        end = sum(map(len, hours[:day + 1]))
        fact = refresh_fact(fold_topic_records(spark.createDataFrame(rows[:end], SCHEMA)), fact).localCheckpoint()
    versions = VersionedTable(spark, f"{scratch}/fact")
    chained = daily_fact_chain(spark.createDataFrame(rows, SCHEMA), versions, f"{scratch}/records")
    assert sorted(chained.collect()) == sorted(fact.collect())
    assert versions.latest_version() == len(hours) and versions.read().count() == len(hours[-1])
