"""Archives: exact round trip of made-up pages, revisits, single-record reads."""

import hashlib

import pytest
import zstandard
from pyarrow import fs

from vigil.llm import warc
from vigil.session import run_folder

LONG = "<p>" + "é" * 60 + "</p>"
PAGES = [(5, "http://a.example/x y\r\nWARC-Type: bad", LONG), (2, "http://b.example/", LONG), (9, None, LONG),
         (3, "", None), (4, "http://c.example/", ""), (6, "u", "short"), (7, "u", "short"),
         (8, "u", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n" * 9), (None, "u", LONG), (10, "u", "x" * 3_000_000)]


@pytest.fixture(scope="module")
def archive(spark):
    folder = run_folder(spark, "archive-test")
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, payload_digest string")
    return warc.write_archives(warc.with_record_types(pages), folder), folder


def test_round_trip(archive):
    got = {r.page_id: r for r in warc.read_records(*archive).collect()}
    assert len(got) == len(PAGES)
    for page_id, _, html in PAGES:
        r, payload = got[page_id], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = page_id in (5, 9)
        assert (r.record_type, r.refers_to) == (("revisit", 2) if revisit else ("response", None))
        assert r.html == (None if revisit else html or "")


def test_one_record_and_plain_decompression(archive):
    index, folder = archive
    assert [r.html for r in warc.read_records(index.where("page_id = 6"), folder).collect()] == ["short"]
    system, path = fs.FileSystem.from_uri(folder)
    name = index.where("page_id = 6").first().file
    with system.open_input_stream(f"{path}/{name}", compression=None) as file:
        plain = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert plain.count(b"WARC-Record-ID") == index.where(index.file == name).count()


def test_empty_table(spark):
    folder = run_folder(spark, "archive-test")
    pages = warc.with_record_types(spark.createDataFrame([], "page_id long, url string, html string"))
    assert warc.read_records(warc.write_archives(pages, folder), folder).collect() == []
