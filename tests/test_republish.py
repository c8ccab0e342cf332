import json

import brute as B
import pytest

from vigil import queries as Q
from vigil.plans.republish import STAMPS, expired_records
from vigil.sources import records

AS_OF = Q.DEFAULT_AS_OF


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_topic_and_republished_records_together_hold_all_history(spark, request, folder):
    root = request.getfixturevalue(folder)
    sent = Q.archive_republish(spark, root).collect()
    ids = lambda df: {r.event_id for r in df.select("event_id").collect()}
    assert {r.event_id for r in sent} | ids(Q.event_messages_normalized(spark, root)) == ids(Q.event_history_rebuild(spark, root))

    copies = {}
    for line in B.rows(root, "event_archive_lines"):
        if B.decode(line["line"], AS_OF)[0] is not None:
            body = json.loads(line["line"])
            copies.setdefault(tuple(body[name] for name in STAMPS[:3]), []).append(
                (body["_consumer_ingested_at"], line["object_key"], line["line_no"], {k: v for k, v in body.items() if k not in STAMPS}))
    kept = B.topic_records(root, AS_OF)[0].keys()
    expected = {key: min(found, key=lambda c: c[:3])[3] for key, found in copies.items() if key not in kept}
    assert {(r.source_topic, r.source_partition, r.source_offset): json.loads(r.value) for r in sent} == expected


def test_unknown_fields_and_nulls_stay_and_the_first_copy_counts(spark):
    # Made-up archive lines of one record, and one that is no JSON.
    stamped = lambda flushed, **body: json.dumps(body | {
        "_kafka_topic": "t", "_kafka_partition": 0, "_kafka_offset": 5, "_consumer_ingested_at": f"2026-04-01T0{flushed}:00:00+00:00"})
    lines = [("b", 1, "2026-04-01", "02", stamped(2, event_id="late")), ("c", 1, "2026-04-01", "01", "{broken"),
             ("a", 1, "2026-04-01", "01", stamped(1, event_id="first", new={"deep": [1, None]}, payload=None, text="é"))]
    archive = spark.createDataFrame(lines, "object_key string, line_no int, dt string, hour string, line string")
    none = records.normalized_messages(spark.createDataFrame(
        [], "msg_topic string, msg_partition int, msg_offset long, msg_time timestamp, msg_value string"), AS_OF)
    (found,) = expired_records(archive, none, AS_OF).collect()
    assert json.loads(found.value) == {"event_id": "first", "new": {"deep": [1, None]}, "payload": None, "text": "é"}


def test_records_are_judged_alike_without_reading_their_content(spark):
    # Made-up records, some of them damaged on purpose.
    bodies = ['{"event_id":"a","event_time":"2026-04-01T00:00:00Z","source":"x","payload":{"url":"http://a.test/[1]"}}', '{"event_id":"b"} 1',
              '{"event_id":"c","ingested_at":"soon"}', '{"event_id":""}', '["d"]', "{broken", None, '{"event_id":"e","payload":null}']
    messages = spark.createDataFrame([("t", 0, n, None, body) for n, body in enumerate(bodies)],
                                     "msg_topic string, msg_partition int, msg_offset long, msg_time timestamp, msg_value string")
    full, lean = (records.decode_messages(messages, AS_OF, content) for content in (True, False))
    assert set(full.columns) - set(lean.columns) == {"source", "url", "feed", "payload"}
    rows = lambda df: sorted(map(str, df.select("_kafka_offset", "event_id", "event_time", "ingested_at", "valid", "reason").collect()))
    assert rows(lean) == rows(full)
    assert {r._kafka_offset for r in records.valid_message_keys(messages, AS_OF).collect()} == {0, 7}
