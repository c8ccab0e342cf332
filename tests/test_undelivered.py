import datetime as dt
import os

import brute as B
import pytest
from test_streaming import AS_OF, land_in_time_slices, sha, utc

from vigil import queries as Q
from vigil.streaming import ingest, undelivered

GRACE = dt.timedelta(minutes=15)


def expected(root, now=None):
    listed, delivered = {}, {}
    for row in B.rows(root, "relay_list_lines"):
        url, time = row["line"].strip(), utc(row["poll_time"])
        if url and not url.startswith("#"):
            listed[url] = min(time, listed.get(url, time))
    for row in B.rows(root, "relay_messages"):
        fields, _ = B.decode(row["msg_value"], AS_OF)
        if fields:
            time = utc(row["msg_time"])
            delivered[fields["event_id"]] = min(time, delivered.get(fields["event_id"], time))
    return {(sha(url), url, time, delivered.get(sha(url))) for url, time in listed.items()
            if (sha(url) not in delivered or delivered[sha(url)] > time + GRACE) and (now is None or time + GRACE < now)}


def alerts(df):
    return {(r.event_id, r.url, utc(r.listed_at), utc(r.delivered_at)) for r in df.collect()}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_urls_not_delivered_in_time(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert alerts(Q.live_undelivered_urls(spark, root)) == expected(root) != set()


@pytest.mark.parametrize("ahead", ["relay_list_lines", "relay_messages"])
def test_restarts_and_the_stream_that_is_ahead_do_not_matter(spark, small, scratch, ahead):
    for table, time in (("relay_list_lines", "poll_time"), ("relay_messages", "msg_time")):
        land_in_time_slices(small, table, time, f"{scratch}/{table}", 2)
        if table != ahead:
            os.rename(f"{scratch}/{table}", f"{scratch}/later")
            os.makedirs(f"{scratch}/{table}")

    def run():
        lists = undelivered.list_file_stream(spark, f"{scratch}/relay_list_lines", max_files_per_trigger=1)
        topic = ingest.topic_file_stream(spark, f"{scratch}/relay_messages", max_files_per_trigger=1)
        undelivered.start_watch(lists, topic, f"{scratch}/out", f"{scratch}/cp", AS_OF).awaitTermination()

    run()
    behind = {"relay_list_lines": "relay_messages", "relay_messages": "relay_list_lines"}[ahead]
    for name in os.listdir(f"{scratch}/later"):
        os.rename(f"{scratch}/later/{name}", f"{scratch}/{behind}/{name}")
    run()
    assert alerts(undelivered.undelivered_alerts(spark, f"{scratch}/out")) == expected(small)
    now = dt.datetime(2026, 3, 30, 1, tzinfo=dt.timezone.utc)
    assert alerts(undelivered.undelivered_alerts(spark, f"{scratch}/out", now=now)) == expected(small, now)
