import collections
import datetime as dt
import json
import re

import pytest

import brute as B
from vigil import queries as Q
from vigil.sources import kev, records, url_feed

AS_OF = dt.datetime(2026, 4, 30, tzinfo=dt.timezone.utc)
UTC = dt.timezone.utc


def utc(t):
    if t is None:
        return None
    return t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC)


def feed_lines(spark, files):
    rows = [(name, dt.date(2026, 3, 1), i + 1, line)
            for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, run_date date, line_no int, line string")


# Feed lines below are made up for the tests.
def q9(*fields):
    return ",".join('"' + f.replace('"', '""') + '"' for f in fields)


GOOD = ["1", "2026-02-28 22:13:38", "http://a.example/x", "online", "", "malware", "t1",
        "https://portal.example/1/", "rep"]


def test_detection_needs_strictly_more_than_80_percent(spark):
    four_of_five = ["# header"] + [q9(*GOOD)] * 4 + [q9(*(GOOD[:2] + ["ftp://x"] + GOOD[3:]))]
    five_of_six = four_of_five + [q9(*GOOD)]
    only_comments = ["# a", "#", "   ", "\t"]
    lines = feed_lines(spark, {"f4": four_of_five, "f5": five_of_six, "fc": only_comments})
    got = {r.file_name: (r.delimiter, r.status, r.data_lines)
           for r in url_feed.detect_delimiters(lines).collect()}
    assert got == {"f4": (None, "failed", 5), "f5": (",", "ok", 6), "fc": (None, "failed", 0)}


def test_rows_are_padded_skipped_and_dated(spark):
    short = "\t".join(GOOD[:7])
    long_ = "\t".join(GOOD + ["extra"])
    bad_date = "\t".join([GOOD[0], "not a date"] + GOOD[2:])
    crlf = "\t".join(GOOD) + "\r"
    lines = feed_lines(spark, {"t": ["#c", "\t".join(GOOD), short, long_, bad_date, crlf]})
    rows = sorted(url_feed.feed_rows(lines).collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in rows] == [2, 3, 5, 6]
    assert rows[1].urlhaus_link is None and rows[1].reporter is None
    assert rows[2].date_added is None and rows[2].url == "http://a.example/x"
    assert rows[3].reporter == "rep"
    assert rows[0].date_added == dt.datetime(2026, 2, 28, 22, 13, 38)
    assert rows[0].host is None and rows[0].larted is None
    report = url_feed.parse_report(lines).first()
    assert (report.data_lines, report.rows_kept, report.long_rows_skipped,
            report.short_rows_padded, report.bad_dates) == (5, 4, 1, 1, 1)


def test_quoted_fields_keep_separators_and_quotes(spark):
    fields = GOOD[:6] + ['a,"b"', GOOD[7], " spaced "]
    lines = feed_lines(spark, {"c": [q9(*fields)] * 5})
    row = url_feed.feed_rows(lines).first()
    assert row.tags == 'a,"b"' and row.reporter == " spaced "


def test_record_fallbacks_and_rejects(spark):
    # Made-up topic records covering each fallback and each reject reason.
    bodies = [
        '{"event_id": "a", "ingested_at": "2026-03-01T10:00:00Z"}',
        '{"event_id": "b"}',
        '{"event_id": "c", "source": "", "event_time": null, "payload": null}',
        '{"event_id": "d", "payload": [1], "source": "URLhaus "}',
        '{"event_id": "e", "payload": {"url": 5, "feed": "x", "more": 1}}',
        None, "ping", '{"event_id": "f", "x": NaN}', '{"event_id": "g", "event_id": "h"}',
        "[1, 2]", '{"event_id": ""}', '{"event_id": 7}',
        '{"event_id": "i", "event_time": "2026-02-30T25:61:00"}',
        '{"event_id": "j", "event_time": "2026-03-01 10:00:00+02:00"}',
        '{"event_id": "k"} trailing',
        '{"event_id": "l"}, {"b": 2}', '{"event_id": "m"}] {}', '{"event_id": "n", "x": ["]"]}',
    ]
    msgs = spark.createDataFrame(
        [("t", 0, i, dt.datetime(2026, 3, 1), None, b) for i, b in enumerate(bodies)],
        "msg_topic string, msg_partition int, msg_offset bigint, msg_time timestamp, "
        "msg_key binary, msg_value string")
    ok = {r.event_id: r for r in records.normalized_messages(msgs, AS_OF).collect()}
    bad = {r._kafka_offset: r.reason for r in records.rejected_messages(msgs, AS_OF).collect()}
    assert ok["a"].event_time == ok["a"].ingested_at == dt.datetime(2026, 3, 1, 10)
    assert ok["b"].event_time is None and utc(ok["b"].ingested_at) == AS_OF
    assert ok["c"].source == "urlhaus" and ok["c"].payload == "null"
    assert ok["b"].payload == "{}" and ok["d"].payload == "[1]" and ok["d"].url is None
    assert ok["d"].source == "URLhaus "
    assert ok["e"].url is None and ok["e"].feed == "x"
    assert json.loads(ok["e"].payload) == {"url": 5, "feed": "x", "more": 1}
    assert ok["j"].event_time == dt.datetime(2026, 3, 1, 8)
    assert bad == {5: "null_value", 6: "bad_json", 7: "bad_json", 8: "bad_json",
                   9: "not_object", 10: "missing_event_id", 11: "missing_event_id",
                   12: "bad_time", 14: "bad_json", 15: "bad_json", 16: "bad_json"}
    assert "n" in ok


def counter(rows):
    return collections.Counter(rows)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_parsers_match_plain_python(spark, which, request):
    root = request.getfixturevalue(which)
    got = {r.file_name: (r.delimiter, r.status, r.data_lines)
           for r in Q.url_feed_delimiters(spark, root).collect()}
    want = {k: (v["delimiter"], v["status"], v["data_lines"])
            for k, v in B.delimiters(root).items()}
    assert got == want
    cols = ["file_name", "line_no", "url", "url_status", "date_added", "threat", "tags",
            "urlhaus_link", "reporter", "run_date"]
    got = counter(tuple(utc(r[c]) if c == "date_added" else r[c] for c in cols)
                  for r in Q.url_feed_rows(spark, root).collect())
    assert got == counter(tuple(r[c] for c in cols) for r in B.feed_rows(root))
    cols = ["run_date", "row_no", "cve_id", "vendor_project", "product", "date_added",
            "short_description", "due_date", "notes"]
    got = counter(tuple(r[c] for c in cols) for r in Q.kev_raw_rows(spark, root).collect())
    assert got == counter(tuple(r[c] for c in cols) for r in B.kev_raw_rows(root))
    cols = ["cve_id", "vendor_project", "product", "vulnerability_name", "run_date"]
    got = counter(tuple(r[c] for c in cols) for r in Q.stg_kev(spark, root).collect())
    assert got == counter(tuple(r[c] for c in cols) for r in B.stg_kev(root))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_records_and_fold_match_plain_python(spark, which, request):
    root = request.getfixturevalue(which)
    valid, rejected = B.topic_records(root, AS_OF)

    def key(r):
        return (r._kafka_topic, r._kafka_partition, r._kafka_offset)

    got = {key(r): (r.event_id, utc(r.event_time), utc(r.ingested_at), r.source, r.url,
                    r.feed, json.loads(r.payload))
           for r in Q.event_messages_normalized(spark, root).collect()}
    want = {k: (v["event_id"], v["event_time"], v["ingested_at"], v["source"], v["url"],
                v["feed"], v["payload"]) for k, v in valid.items()}
    assert got == want
    got = {key(r): r.reason for r in Q.event_messages_rejected(spark, root).collect()}
    assert got == rejected
    raw = B.raw_events(root, AS_OF)
    got = {r.event_id: (utc(r.event_time), utc(r.ingested_at), r.source, r.url, r.feed,
                        json.loads(r.payload), r._kafka_partition, r._kafka_offset)
           for r in Q.raw_events_upserted(spark, root).collect()}
    want = {k: (v["event_time"], v["ingested_at"], v["source"], v["url"], v["feed"],
                v["payload"], v["_kafka_partition"], v["_kafka_offset"])
            for k, v in raw.items()}
    assert got == want


def test_catalog_parser_requires_every_header(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 1), 1, "CVE-1")],
                               "run_date date, row_no int, cveID string")
    with pytest.raises(ValueError):
        kev.parse_kev_rows(df)


def test_decoding_stays_short_enough_for_the_jvm_to_compile(spark):
    """The JVM never compiles methods of over 8,000 bytes of bytecode; they run many times slower."""
    messages = spark.createDataFrame([("t", 0, 0, AS_OF, None, "{}")], "msg_topic string, msg_partition int, msg_offset long,"
                                     "msg_time timestamp, msg_key binary, msg_value string")
    records.normalized_messages(messages, AS_OF, distinct=False).createOrReplaceTempView("decoded_messages")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = spark.sql("EXPLAIN CODEGEN SELECT * FROM decoded_messages").first()[0]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", plan)]
    assert sizes and max(sizes) < 8000
