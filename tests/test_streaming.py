import collections
import datetime as dt
import hashlib
import json
import os
import pathlib

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import brute as B
from vigil import queries as Q
from vigil.plans.event_table import EventTable
from vigil.streaming import ingest, live

AS_OF = dt.datetime(2026, 4, 30, tzinfo=dt.timezone.utc)
UTC = dt.timezone.utc


def utc(t):
    return None if t is None else (t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC))


def land_in_time_slices(src: str, table: str, time_col: str, landing: str, parts: int):
    """Split a landed table by time into ``parts`` files, oldest first, with
    increasing modification times so a file stream reads them in order."""
    os.makedirs(landing, exist_ok=True)
    t = pq.read_table(f"{src}/{table}.parquet").sort_by(time_col)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{landing}/{table}-{i:03d}.parquet"
        pq.write_table(t.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        paths.append(path)
    return paths


def test_ingest_in_batches_with_restart_equals_one_fold(spark, small, scratch):
    landing = f"{scratch}/landing"
    land_in_time_slices(small, "topic_messages", "msg_time", landing, 4)
    hidden = f"{landing}/topic_messages-003.parquet"
    os.rename(hidden, f"{scratch}/held-back.parquet")
    out, ckpt = f"{scratch}/out", f"{scratch}/checkpoint"
    stream = ingest.topic_file_stream(spark, landing, max_files_per_trigger=1)
    ingest.start_ingest(stream, out, ckpt, AS_OF).awaitTermination()
    os.rename(f"{scratch}/held-back.parquet", hidden)  # a later poll lands after a stop
    stream = ingest.topic_file_stream(spark, landing, max_files_per_trigger=1)
    ingest.start_ingest(stream, out, ckpt, AS_OF).awaitTermination()
    table = ingest.ingested_table(spark, out)
    got = {r.event_id: (utc(r.event_time), utc(r.ingested_at), r.source, r.url, r.feed,
                        json.loads(r.payload), r._kafka_offset) for r in table.collect()}
    want = {k: (v["event_time"], v["ingested_at"], v["source"], v["url"], v["feed"],
                v["payload"], v["_kafka_offset"]) for k, v in B.raw_events(small, AS_OF).items()}
    assert got == want
    rejects = spark.read.parquet(f"{out}/rejects").select(
        "_kafka_topic", "_kafka_partition", "_kafka_offset", "reason").distinct().collect()
    assert {(r[0], r[1], r[2]): r[3] for r in rejects} == B.topic_records(small, AS_OF)[1]
    lines = ingest.read_archive(spark, out)
    assert lines.select("hour").distinct().count() >= 1
    sample = json.loads(lines.first().value)
    assert {"_kafka_topic", "_kafka_partition", "_kafka_offset",
            "_consumer_ingested_at"} <= set(sample)


def listing_polls(root):
    polls = collections.defaultdict(list)
    for r in B.rows(root, "url_list_lines"):
        url = r["line"].strip()
        if url and not url.startswith("#"):
            polls[url].append(r["poll_time"].astimezone(UTC))
    return polls


def sha(url):
    return hashlib.sha256(url.encode("utf-8")).hexdigest()


def test_larger_landings_are_read_by_more_tasks(spark, scratch):
    spark.range(100_000).selectExpr("sha2(string(id), 256) text").write.parquet(f"{scratch}/landed.parquet")
    few, many = (Q._tasks(spark, f"{scratch}/landed.parque[t]", size) for size in (8 << 20, 64 << 10))
    assert few >= spark.sparkContext.defaultParallelism and many > 50


def test_live_views_equal_whole_table_counts(spark, small):
    valid, rejected = B.topic_records(small, AS_OF)
    hosts = collections.defaultdict(lambda: [0, set(), None])
    for v in valid.values():
        h = hosts[B.host(v["url"])]
        h[0] += 1
        h[1].add(v["event_id"])
        h[2] = max(h[2], v["msg_time"]) if h[2] else v["msg_time"]
    want = {k: (n, len(ids), t) for k, (n, ids, t) in hosts.items()}
    got = {r.host: (r.records, r.events, utc(r.last_msg_time))
           for r in Q.live_host_event_counts(spark, small).collect()}
    assert got == want
    hourly = collections.defaultdict(lambda: [0, 0])
    times = {(r["msg_topic"], r["msg_partition"], r["msg_offset"]): r["msg_time"]
             for r in B.rows(small, "topic_messages")}
    for key, t in times.items():
        hourly[t.astimezone(UTC).replace(minute=0, second=0, microsecond=0)][
            0 if key in valid else 1] += 1
    got = {utc(r.window_start): (r.valid, r.rejected)
           for r in Q.live_hourly_delivery_counts(spark, small).collect()}
    assert got == {k: tuple(v) for k, v in hourly.items()}


def test_host_views_share_one_decoding_and_an_empty_topic_gives_no_hosts(spark, scratch, monkeypatch):
    """The records are made up for the test; one is delivered twice."""
    decode, decoded = live.decode_messages, []
    monkeypatch.setattr(live, "decode_messages", lambda *args: decoded.append(1) or decode(*args))
    at = dt.datetime(2026, 4, 1, tzinfo=UTC)
    rows = [("t", 0, offset, at, None, json.dumps({"event_id": event, "payload": {"url": f"http://{host}/x"}}))
            for offset, event, host in ((1, "a", "h"), (1, "a", "h"), (2, "a", "h"), (3, "b", "h"), (4, "c", "other"))]
    for name, found in (("full", rows), ("empty", [])):
        spark.createDataFrame(found, ingest.TOPIC_SCHEMA).write.parquet(f"{scratch}/{name}/topic_messages.parquet")
    got = {(r.host, r.records, r.events) for r in Q.live_host_event_counts(spark, f"{scratch}/full").collect()}
    assert got == {("h", 3, 2), ("other", 1, 1)} and len(decoded) == 1
    assert Q.live_host_event_counts(spark, f"{scratch}/empty").collect() == []


def test_replaying_our_archive_rebuilds_the_ingested_table(spark, small, scratch):
    from vigil.plans.replay import replay_archive
    landing = f"{scratch}/landing"
    land_in_time_slices(small, "topic_messages", "msg_time", landing, 3)
    out = f"{scratch}/out"
    stream = ingest.topic_file_stream(spark, landing, max_files_per_trigger=1)
    ingest.start_ingest(stream, out, f"{scratch}/ckpt", AS_OF).awaitTermination()
    live_rows = {r.event_id: r for r in ingest.ingested_table(spark, out).collect()}
    replayed = {r.event_id: r for r in
                replay_archive(ingest.read_archive_lines(spark, out), AS_OF).collect()}
    assert set(replayed) == set(live_rows)
    once = {k for k, n in collections.Counter(
        v["event_id"] for v in B.topic_records(small, AS_OF)[0].values()).items() if n == 1}
    cols = ["event_time", "ingested_at", "source", "url", "feed", "payload",
            "_kafka_topic", "_kafka_partition", "_kafka_offset"]
    for k in once:
        assert [replayed[k][c] for c in cols] == [live_rows[k][c] for c in cols]


def test_event_time_windows_emit_closed_hours_exactly(spark, small):
    valid, _ = B.topic_records(small, AS_OF)
    times = [v["event_time"] for v in valid.values() if v["event_time"] is not None]
    watermark = max(times) - dt.timedelta(hours=2)
    hours = collections.Counter(t.replace(minute=0, second=0, microsecond=0) for t in times)
    closed = {h: n for h, n in hours.items() if h + dt.timedelta(hours=1) <= watermark}
    got = {utc(r.window_start): r.events for r in Q.live_event_time_windows(spark, small).collect()}
    assert got == closed


def test_an_event_dated_years_ahead_makes_no_later_one_late(spark, scratch):
    # Made-up records, one per micro-batch; the first has a wrong year.
    os.makedirs(f"{scratch}/topic")
    arrivals = [dt.datetime(2026, 4, 1, hour, 30, tzinfo=UTC) for hour in (1, 2, 3, 9, 10)]
    for i, t in enumerate(arrivals):
        body = {"event_id": f"e{i}", "event_time": (t.replace(year=2036) if i == 0 else t).isoformat()}
        path = f"{scratch}/topic/{i}.parquet"
        pq.write_table(pa.table({
            "msg_topic": ["t"], "msg_partition": pa.array([0], pa.int32()), "msg_offset": [i],
            "msg_time": pa.array([t], pa.timestamp("us", "UTC")), "msg_key": pa.array([None], pa.binary()),
            "msg_value": [json.dumps(body)]}), path)
        os.utime(path, (1_700_000_000 + i * 10,) * 2)
    stream = ingest.topic_file_stream(spark, f"{scratch}/topic", max_files_per_trigger=1)
    live.start_append(live.event_time_windows(stream, AS_OF), f"{scratch}/windows", f"{scratch}/cp").awaitTermination()
    got = {utc(r.window_start).hour: r.events for r in spark.read.parquet(f"{scratch}/windows").collect()}
    assert got == {2: 1, 3: 1}


class FailOnceAfterArchive(ingest.EventIngest):
    """Ingest that crashes once, on its second batch, after the archive and
    rejects are written but before the table is updated."""

    failed = False

    def __call__(self, batch, batch_id):
        if batch_id == 1 and not FailOnceAfterArchive.failed:
            self.archive_only(batch, batch_id)
            FailOnceAfterArchive.failed = True
            raise RuntimeError("injected failure between archive and upsert")
        return super().__call__(batch, batch_id)

    def archive_only(self, batch, batch_id):
        from pyspark.sql import functions as F
        from vigil.functions.columns import ts_literal
        flush = ts_literal(self.clock())
        dec = ingest.decode_messages(batch, self.as_of)
        dec.select(ingest.archive_line(dec, F.date_format(flush, ingest.ISO_MICROS))
                   .alias("value"), F.date_format(flush, "yyyy-MM-dd").alias("dt"),
                   F.date_format(flush, "HH").alias("hour")).filter("value is not null") \
            .write.mode("append").partitionBy("dt", "hour").text(f"{self.root}/archive")


def test_restart_after_a_failed_batch_loses_and_repeats_nothing(spark, small, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    land_in_time_slices(small, "topic_messages", "msg_time", landing, 3)

    def run():
        stream = ingest.topic_file_stream(spark, landing, max_files_per_trigger=1)
        return (stream.writeStream.foreachBatch(FailOnceAfterArchive(out, AS_OF))
                .option("checkpointLocation", ckpt).trigger(availableNow=True).start())

    first = run()
    try:
        first.awaitTermination()
    except Exception:
        pass
    assert FailOnceAfterArchive.failed and first.exception() is not None
    run().awaitTermination()
    got = {r.event_id: (utc(r.ingested_at), r._kafka_offset)
           for r in ingest.ingested_table(spark, out).collect()}
    want = {k: (v["ingested_at"], v["_kafka_offset"])
            for k, v in B.raw_events(small, AS_OF).items()}
    assert got == want
    from pyspark.sql import functions as F
    stamps = ingest.read_archive_lines(spark, out).select(
        F.get_json_object("line", "$._consumer_ingested_at").alias("s")).distinct()
    assert stamps.count() == 4  # three batches, the failed one archived twice


def test_new_checkpoint_over_an_existing_table_loses_nothing(spark, small, scratch):
    topic = spark.read.parquet(f"{small}/topic_messages.parquet")
    half = topic.agg(F.percentile_approx("msg_offset", 0.5)).first()[0]
    for i, part in enumerate((topic.where(F.col("msg_offset") > half), topic.where(F.col("msg_offset") <= half))):
        part.write.parquet(f"{scratch}/in{i}")
        ingest.start_ingest(ingest.topic_file_stream(spark, f"{scratch}/in{i}"), f"{scratch}/out", f"{scratch}/cp{i}",
                            dt.datetime(2026, 4, 30)).awaitTermination()
    from vigil import queries
    columns = ["event_id", "event_time", "_kafka_partition", "_kafka_offset"]
    rows = lambda df: {tuple(r) for r in df.select(columns).collect()}
    assert rows(ingest.ingested_table(spark, f"{scratch}/out")) == rows(queries.raw_events_upserted(spark, small))


def write_topic(folder, number, bodies):
    """One landed file of made-up records with the given texts."""
    os.makedirs(folder, exist_ok=True)
    path, n = f"{folder}/{number}.parquet", len(bodies)
    pq.write_table(pa.table({
        "msg_topic": ["t"] * n, "msg_partition": pa.array([0] * n, pa.int32()), "msg_offset": [100 * number + i for i in range(n)],
        "msg_time": pa.array([dt.datetime(2026, 4, 1, number, tzinfo=UTC)] * n, pa.timestamp("us", "UTC")),
        "msg_key": pa.array([None] * n, pa.binary()), "msg_value": bodies}), path)
    os.utime(path, (1_700_000_000 + number * 10,) * 2)


def test_rejected_records_do_not_come_back_through_the_archive(spark, scratch):
    write_topic(f"{scratch}/topic", 1, ['{"event_id":"good"}', '{"event_id":"x"} {"b":2}', '{"event_id":"nan","n":NaN}', '[1]', None, "{}"])
    stream = ingest.topic_file_stream(spark, f"{scratch}/topic")
    ingest.start_ingest(stream, f"{scratch}/out", f"{scratch}/cp", AS_OF).awaitTermination()
    lines = [json.loads(r.value) for r in ingest.read_archive(spark, f"{scratch}/out").collect()]
    assert sorted(line.get("event_id", "") for line in lines) == ["", "good"]


def test_compaction_changes_no_row_and_later_batches_still_count(spark, scratch):
    url = lambda offset: json.dumps({"event_id": f"e{offset % 3}", "source": f"s{offset}"})
    days = iter([dt.datetime(2026, 5, day, tzinfo=UTC) for day in (1, 2, 3)])
    job = ingest.EventIngest(f"{scratch}/out", AS_OF, clock=lambda: next(days))
    table, rows = EventTable(spark, f"{scratch}/out/raw_events"), lambda: sorted(map(tuple, table.read().collect()))
    write_topic(f"{scratch}/topic", 2, [url(i) for i in range(4)])
    write_topic(f"{scratch}/topic", 1, [url(i) for i in range(5, 7)])
    write_topic(f"{scratch}/topic", 3, [url(i) for i in range(7, 12)])
    batches = [spark.read.schema(ingest.TOPIC_SCHEMA).parquet(f"{scratch}/topic/{i}.parquet") for i in (2, 1, 3)]
    assert table.read() is None
    job(batches[0], 0)
    job(batches[1], 1)
    before = rows()
    table.compact(dt.date(2026, 5, 2))
    assert rows() == before
    job(batches[2], 2)
    after = rows()
    table.compact(dt.date(2026, 5, 4))
    assert rows() == after and {r[0]: (r[3], r[10]) for r in after} == {"e0": ("s6", 302), "e1": ("s1", 303), "e2": ("s5", 304)}


def test_live_view_restarts_after_a_stop_between_write_and_commit(spark, scratch):
    write_topic(f"{scratch}/topic", 1, ['{"event_id":"a"}', '{"event_id":"b"}'])

    def run(checkpoint):
        stream = ingest.topic_file_stream(spark, f"{scratch}/topic", max_files_per_trigger=1)
        live.start_complete(live.hourly_delivery_counts(stream, AS_OF), f"{scratch}/view", checkpoint).awaitTermination()
        return sorted(r.records for r in live.read_latest(spark, f"{scratch}/view").collect())

    assert run(f"{scratch}/cp") == [2]
    # The batch was written, but the query stopped before it could mark it as done.
    for name in ("0", ".0.crc"):
        os.remove(f"{scratch}/cp/commits/{name}")
    write_topic(f"{scratch}/topic", 2, ['{"event_id":"c"}'])
    assert run(f"{scratch}/cp") == [1, 2]
    assert run(f"{scratch}/new-checkpoint") == [1, 2]
