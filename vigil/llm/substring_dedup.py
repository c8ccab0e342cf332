"""Remove word sequences that an earlier document already has.

A window is ``window`` consecutive words. Every window is dealt to a shard by its
anchor, the run of ``ANCHOR`` words in it with the smallest hash: equal windows
have equal anchors, so a shard sees all copies of its windows and documents are
never compared with each other. Each shard builds an FM-index of its distinct
passages, streams them through it and reports, for every window that is matched
in full, the first document that has it.

Only anchors that at least two documents share lead to a shard. A Bloom filter
of fixed size tells which; what it lets through in error is found to be unique
in the shard. Anchors that very many documents share, such as those at the edge
of a common passage, deal their windows out one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vigil.llm.fm_index import FmIndex
from vigil.llm.storage import stored
from vigil.llm.words import BASE, INVERSE, _mix, find_words, hash_runs, hash_words, pieces, powers

ANCHOR = 5
#: Words are told apart by this many bytes of their hash.
WORD_BYTES = 5
FILTER_BITS = 27
SHARD_WORDS = 400_000
HOT_DOCUMENTS = 5_000


def _windows(data: np.ndarray, offsets: np.ndarray, window: int):
    """(words, hashes, first word of every window, its text, its anchor's place, the anchors' hashes)."""
    words = find_words(data, offsets)
    hashes = hash_words(data, words)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    n = max(0, len(hashes) - window + 1)
    start = np.flatnonzero(text[:n] == text[window - 1:]) if n else np.zeros(0, np.int64)
    anchors, span = hash_runs(hashes, min(ANCHOR, window)), window - min(ANCHOR, window) + 1
    if not len(start):
        return words, hashes, start, text[start], start, anchors
    place = start + np.lib.stride_tricks.sliding_window_view(anchors, span).argmin(1)[start]
    return words, hashes, start, text[start], place, anchors


def _hash_spans(short: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans of (shortened) word hashes, wherever they lie."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((short + np.uint64(1)) * powers(BASE, len(short)))])
    return _mix((sums[end] - sums[start]) * powers(INVERSE, len(short) + 1)[start] + (end - start).astype(np.uint64))


def _short(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - 8 * WORD_BYTES)


class AnchorFilter:
    """Which anchors are shared, or hot, in a bit table whose size does not depend on the data."""

    def __init__(self, anchors: DataFrame):
        rows = (anchors.select(F.shiftrightunsigned("anchor", 64 - FILTER_BITS + 6).alias("word"),
                               F.expr(f"shiftleft(1L, cast(shiftrightunsigned(anchor, {64 - FILTER_BITS}) & 63 as int))").alias("bit"))
                .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
        self.bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
        self.bits[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)

    def __call__(self, anchors: np.ndarray) -> np.ndarray:
        at = anchors >> np.uint64(64 - FILTER_BITS)
        return self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) == 1


def _anchor_counts(texts: DataFrame, window: int) -> DataFrame:
    """(anchor, n): documents per anchor."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in pieces(batch.column(0)):
                _, _, _, text, place, anchors = _windows(data, offsets, window)
                own, at = np.unique(place, return_index=True)
                once = np.unique(_mix(anchors[own] + text[at].astype(np.uint64)), return_index=True)[1]
                found, n = np.unique(anchors[own][once], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["anchor", "n"])

    return texts.mapInArrow(counted, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))


def _passages(docs: DataFrame, window: int, shared, hot, shards: int | None = None) -> DataFrame:
    """Runs of windows with one shared anchor: with their shard and words to index, or with their places to trace them."""
    schema = ("shard int, words binary, doc_id long" if shards
              else "passage long, doc_id long, version int, start int")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = batch.column(0), batch.column(1)
            for row, data, offsets in pieces(batch.column(2)):
                words, hashes, start, text, place, anchors = _windows(data, offsets, window)
                own = np.flatnonzero(shared.value(anchors[place])) if len(place) else place
                if not len(own):
                    continue
                start, text, place = start[own], text[own], place[own]
                alone = hot.value(anchors[place])
                begins = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | alone[1:]]))
                ends = np.append(begins[1:], len(start)) - 1
                first, last = start[begins], start[ends] + window
                short = _short(hashes)
                passage = _hash_spans(short, first, last)
                at = pa.array(row + text[begins])
                if shards:
                    raw = short.view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES].tobytes()
                    key = np.where(alone[begins], passage, anchors[place[begins]])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((key % np.uint64(shards)).astype(np.int32)),
                         pa.array([raw[a:b] for a, b in zip((first * WORD_BYTES).tolist(), (last * WORD_BYTES).tolist())], pa.binary()),
                         ids.take(at)], ["shard", "words", "doc_id"])
                else:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(passage.view(np.int64)), ids.take(at), versions.take(at),
                         pa.array((first - words.first[text[begins]]).astype(np.int32))],
                        ["passage", "doc_id", "version", "start"])

    return docs.select("doc_id", "version", "text").mapInArrow(cut, schema)


def _first_documents(window: int):
    """For one shard's distinct passages, the first document that has each of their windows."""
    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lengths = np.array([len(w) for w in table["words"].to_pylist()]) // WORD_BYTES
        raw = np.zeros((int(lengths.sum()), 8), np.uint8)
        raw[:, :WORD_BYTES] = np.frombuffer(b"".join(table["words"].to_pylist()), np.uint8).reshape(-1, WORD_BYTES)
        short = raw.reshape(-1).view(np.uint64)
        ends = np.cumsum(lengths)
        passage = _hash_spans(short, ends - lengths, ends)
        # One separator, symbol 0, after each passage keeps matches inside passages.
        codes = np.unique(short, return_inverse=True)[1] + 1
        owner = np.repeat(np.arange(len(lengths)), lengths)
        text, owner_at = np.zeros(len(codes) + len(lengths), np.int64), np.zeros(len(codes) + len(lengths), np.int64)
        text[np.arange(len(codes)) + owner] = codes
        owner_at[np.arange(len(codes)) + owner] = owner
        index = FmIndex(text, window)
        windows = lengths - window + 1
        of = np.repeat(np.arange(len(lengths)), windows)
        within = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
        stops = (ends - lengths + np.arange(len(lengths)))[of] + within + window
        matched, low, high = index.match(text, stops, window)
        assert (matched == window).all()
        docs = table["first_doc"].to_numpy()[owner_at[index.suffixes]]
        ranges, at = np.unique(low, return_index=True)
        bounds = np.stack([ranges, high[at]], 1).ravel()
        smallest = np.minimum.reduceat(np.append(docs, np.iinfo(np.int64).max), bounds)[::2]
        first = smallest[np.searchsorted(ranges, low)]
        useful = np.minimum.reduceat(first, np.cumsum(windows) - windows) < table["last_doc"].to_numpy()
        lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(windows)]).astype(np.int32), pa.array(first))
        return pa.table({"passage": passage.view(np.int64), "firsts": lists}).filter(pa.array(useful))

    return search


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, version, spans): per document, runs of windows, and for each window whether an earlier one has it."""
    context = docs.sparkSession.sparkContext
    counts = stored(_anchor_counts(docs.select("text"), window).where("n > 1"), "anchors")
    shared = context.broadcast(AnchorFilter(counts))
    hot = context.broadcast(AnchorFilter(counts.where(F.col("n") > HOT_DOCUMENTS)))
    shards = (counts.agg(F.sum("n")).first()[0] or 0) * 2 * window // SHARD_WORDS + 1

    known = docs.where("doc_id is not null")
    distinct = (_passages(known, window, shared, hot, shards).groupBy("shard", "words")
                .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")))
    firsts = stored(distinct.groupBy("shard").applyInArrow(
        _first_documents(window), "passage long, firsts array<long>"), "repeated-passages")
    return (_passages(known, window, shared, hot).join(firsts, "passage")
            .where(F.array_min("firsts") < F.col("doc_id"))
            .select("doc_id", "version", "start", F.transform("firsts", lambda f: f < F.col("doc_id")).alias("repeated"))
            .groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "repeated")).alias("spans")))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """``docs`` without the words that an earlier document already has, plus n_words and n_removed.

    A word goes if any window of ``window`` words that covers it also starts in a
    document with a smaller id; windows are those of the input. Words are runs of
    anything but white space, compared as they are. A removed word takes the
    white space after it along; other text and columns stay untouched. Texts
    shorter than a window and rows with a null id keep all words, a null text
    stays null, and repeated rows count as one document.
    """
    extra = [c for c in docs.columns if c not in (id_col, text_col)]
    names = [f"kept_{i}" for i in range(len(extra))]
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.hash(text_col).alias("version"),
                       *(F.col(f"`{c}`").alias(n) for c, n in zip(extra, names)))
    found = repeated_windows(rows.select("doc_id", "version", "text"), window)
    joined = rows.join(found, ["doc_id", "version"], "left").select("text", "spans", "doc_id", *names)
    schema = StructType([joined.schema["text"], StructField("n_words", LongType()), StructField("n_removed", LongType()),
                         *joined.schema.fields[2:]])

    def removed_words(spans: pa.Array, first: np.ndarray) -> np.ndarray:
        gone = np.zeros(first[-1] + 1, np.int64)
        for i, own in enumerate(spans.to_pylist()):
            for span in own or ():
                at = first[i] + span["start"] + np.flatnonzero(span["repeated"])
                gone[at] += 1
                gone[at + window] -= 1
        return np.flatnonzero(np.cumsum(gone)[:-1])

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in pieces(batch.column(0)):
                part = batch.slice(row, len(offsets) - 1)
                words = find_words(data, offsets)
                gone = removed_words(part.column(1), words.first)
                until = np.append(words.starts[1:], len(data))
                last = words.first[1:][np.diff(words.first) > 0] - 1
                until[last] = offsets[1:][np.diff(words.first) > 0]
                change = np.zeros(len(data) + 1, np.int8)
                change[words.starts[gone]] += 1
                np.subtract.at(change, until[gone], 1)
                stays = np.cumsum(change[:-1], dtype=np.int8) == 0
                places = np.concatenate([[0], np.cumsum(stays)])[offsets]
                text = pa.LargeStringArray.from_buffers(
                    len(part), pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data[stays])).cast(pa.string())
                text = pc.if_else(part.column(0).is_null(), pa.scalar(None, pa.string()), text)
                counts = np.diff(np.searchsorted(gone, words.first))
                yield pa.RecordBatch.from_arrays([text, pa.array(np.diff(words.first)), pa.array(counts), *part.columns[2:]],
                                                 schema.names)

    result = joined.mapInArrow(cleaned, schema)
    columns = {id_col: "doc_id", text_col: "text", **dict(zip(extra, names))}
    added = [c for c in ("n_words", "n_removed") if c not in docs.columns]
    return result.select(*(F.col(columns[c]).alias(c) for c in docs.columns), *added)
