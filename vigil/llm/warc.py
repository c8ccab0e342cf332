"""Web archives as seekable Zstandard bundles.

Records are grouped into independent Zstandard frames, and each file ends with
a seek table: a skippable frame that lists every frame's compressed and plain
size. Readers that know nothing of it see an ordinary ``.warc.zst`` file. With
the table and the index (record id -> file, frame, offset in the frame) one
record costs the reading of one frame.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import stored
from vigil.session import open_folder

#: Zstandard's seekable format: a skippable frame's magic number, the magic
#: number that closes the seek table, and the sizes of its parts.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
ENTRY, FOOTER = struct.Struct("<II"), struct.Struct("<IBI")
FRAME_BYTES = 1 << 20
FILE_BYTES = 256 << 20
#: Frames that a task reads back, about.
TASK_FRAMES = 32
ID_PREFIX = "<urn:page:"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX_SCHEMA = "page_id long, file string, frame int, offset int, length int"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, html string")


def with_record_types(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """(page_id, url, html, payload_digest, refers_to) of every page.

    Among equal payloads of at least ``least_bytes`` the smallest page_id stays
    a response and the others refer to it. A null html is an empty payload; rows
    without a page_id are always responses. Only digests that repeat are joined,
    and the join may split a digest that many pages share.
    """
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("payload_digest"))
    firsts = (digests.where((F.octet_length("html") >= least_bytes) & F.col("page_id").isNotNull())
              .groupBy("payload_digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
              .where("copies > 1").drop("copies"))
    return (digests.join(stored(firsts, "repeated-payloads"), "payload_digest", "left")
            .select("page_id", "url", "html", "payload_digest",
                    F.when(F.col("page_id") > F.col("first_id"), F.col("first_id")).alias("refers_to")))


def _uri(url: str) -> str:
    """``url`` with anything that could end a header line percent-encoded."""
    return "".join(c if "!" <= c <= "~" else "".join(f"%{b:02X}" for b in c.encode()) for c in url)


def _record(page_id: int | None, url: str | None, html: str, digest: str, refers_to: int | None, date: str) -> bytes:
    payload = html.encode()
    name = f"{ID_PREFIX}{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>"
    block = HTTP_HEAD if refers_to is not None else HTTP_HEAD + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name}",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Payload-Length: {len(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        head.append(f"WARC-Target-URI: {_uri(url)}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {ID_PREFIX}{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _page_id(name: str | None) -> int | None:
    return int(name[len(ID_PREFIX):-1]) if name and name.startswith(ID_PREFIX) else None


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[len(HTTP_HEAD):int(fields["Content-Length"])]
    if fields["WARC-Type"] == "response":
        size, digest, html = len(payload), hashlib.sha256(payload).hexdigest(), payload.decode()
    else:
        size, digest, html = int(fields["WARC-Payload-Length"]), fields["WARC-Payload-Digest"].split(":")[1], None
    return (_page_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
            _page_id(fields.get("WARC-Refers-To")), size, digest, html)


class _Bundle:
    """One archive file being written, frame by frame."""

    def __init__(self, system: fs.FileSystem, folder: str, level: int):
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.out = system.open_output_stream(f"{folder}/{self.name}", compression=None)
        self.zstd, self.frames, self.records, self.size, self.written = zstandard.ZstdCompressor(level), [], [], 0, 0

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        if self.records and self.size + len(record) > FRAME_BYTES:
            self.end_frame()
        at = (self.name, len(self.frames), self.size, len(record))
        self.records.append(record)
        self.size += len(record)
        return at

    def end_frame(self) -> None:
        frame = self.zstd.compress(b"".join(self.records))
        self.out.write(frame)
        self.frames.append((len(frame), self.size))
        self.written += self.size
        self.records, self.size = [], 0

    def close(self) -> None:
        if self.records:
            self.end_frame()
        table = b"".join(ENTRY.pack(*f) for f in self.frames) + FOOTER.pack(len(self.frames), 0, SEEKABLE)
        self.out.write(ENTRY.pack(SKIPPABLE, len(table)) + table)
        self.out.close()


def write_archives(pages: DataFrame, folder: str, level: int = 3) -> DataFrame:
    """Write ``pages`` (as ``with_record_types`` gives them) under ``folder``; returns the index.

    ``folder`` is any path or URI that every executor can write to. A task that
    is run again writes files with new names, and the index, stored once, names
    only the files of the attempts that counted.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        bundle = None
        for batch in batches:
            places = []
            for row in zip(*(batch.column(c).to_pylist() for c in range(5))):
                if bundle is None or bundle.written > FILE_BYTES:
                    if bundle:
                        bundle.close()
                    bundle = _Bundle(system, path, level)
                places.append((row[0], *bundle.add(_record(*row, date))))
            if places:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*places), (pa.int64(), pa.string(), *[pa.int32()] * 3))],
                    ["page_id", "file", "frame", "offset", "length"])
        if bundle:
            bundle.close()

    ready = pages.select("page_id", "url", "html", "payload_digest", "refers_to")
    return stored(ready.mapInArrow(write, INDEX_SCHEMA), "archive-index")


def _frames(file: pa.NativeFile) -> list[tuple[int, int]]:
    """(start, compressed size) of every frame, from the seek table at the file's end."""
    end = file.size()
    file.seek(end - FOOTER.size)
    count, _, magic = FOOTER.unpack(file.read(FOOTER.size))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(end - FOOTER.size - count * ENTRY.size)
    table, start, frames = file.read(count * ENTRY.size), 0, []
    for size, _ in ENTRY.iter_unpack(table):
        frames.append((start, size))
        start += size
    return frames


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, read from the archives and parsed.

    Pass the whole index to read everything, or some of its rows to read only
    their frames. Frames are dealt over the tasks; each is decompressed once.
    A revisit has no html and keeps the size and digest of its response.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        zstd, name, file, frames = zstandard.ZstdDecompressor(), None, None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["file"] != name:
                    name = row["file"]
                    file = system.open_input_file(f"{path}/{name}")
                    frames = _frames(file)
                start, size = frames[row["frame"]]
                file.seek(start)
                plain = zstd.decompress(file.read(size))
                records = [_parsed(plain[p["offset"]:p["offset"] + p["length"]]) for p in row["places"]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*records), (
                        pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                    [f.split()[0] for f in RECORD_SCHEMA.split(", ")])

    frames = stored(index.groupBy("file", "frame").agg(F.collect_list(F.struct("offset", "length")).alias("places")), "frames")
    # A number of partitions that is asked for stays: few rows here stand for much data.
    dealt = frames.repartition(1 + frames.count() // TASK_FRAMES, "file", F.floor(F.col("frame") / TASK_FRAMES))
    return dealt.sortWithinPartitions("file", "frame").mapInArrow(read, RECORD_SCHEMA)
