"""Token ids in binary files, with an index that finds any document's ids by its key.

Data files hold nothing but ids, of 16 bits where the vocabulary allows it and
else 32, documents in ascending order of their keys. Index files map keys to (file, offset, length) through a minimal
perfect hash: n keys get the slots 0 to n - 1 without any key being stored, and
a fingerprint in each slot tells keys that were never written. Looking up a key
costs the same however many there are.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigil.llm.storage import stored
from vigil.llm.words import Words, hash_words, pieces
from vigil.session import open_folder

FILE_BYTES = 256 << 20
#: Keys that share an index file, about.
INDEX_KEYS = 1 << 20
#: Bytes of payload handed to Spark at a time.
READ_BYTES = 8 << 20
#: Distinct words remembered by a Python worker before it forgets them.
REMEMBERED_WORDS = 2_000_000


def _kinds() -> np.ndarray:
    """The kind of each byte: blank, letter, digit, other sign, white space, unknown or apostrophe."""
    kinds = np.full(256, UNKNOWN, np.uint8)
    kinds[33:127] = SIGN
    kinds[[*range(65, 91), *range(97, 123)]] = LETTER
    kinds[48:58], kinds[9:14], kinds[32], kinds[39] = DIGIT, SPACE, BLANK, APOSTROPHE
    # First bytes of two-byte letters: Latin with marks, Cyrillic.
    kinds[[*range(0xC3, 0xC9), 0xD0, 0xD1]] = LETTER
    return kinds


def _partings() -> np.ndarray:
    """[kind before, kind behind]: where byte-level vocabularies begin a new word whatever stands around it."""
    parts = np.zeros((7, 7), bool)
    parts[np.ix_([LETTER, DIGIT, SIGN, APOSTROPHE], [BLANK, SPACE])] = True
    parts[LETTER, [DIGIT, SIGN, APOSTROPHE]] = parts[DIGIT, [LETTER, SIGN, APOSTROPHE]] = True
    parts[SIGN, [LETTER, DIGIT]] = True
    return parts


BLANK, LETTER, DIGIT, SIGN, SPACE, UNKNOWN, APOSTROPHE = range(7)
KINDS, PARTINGS = _kinds(), _partings().ravel()


def word_starts(data: np.ndarray) -> np.ndarray:
    """Whether a word surely starts at each byte; words between two such places are encoded as one."""
    kinds = KINDS[data]
    second = np.flatnonzero((data[:-1] >= 0xC3) & (kinds[:-1] == LETTER)) + 1
    kinds[second] = LETTER
    # The multiplication and division signs lie among the letters.
    signs = second[(data[second - 1] == 0xC3) & np.isin(data[second], (0x97, 0xB7))]
    kinds[signs] = kinds[signs - 1] = UNKNOWN
    starts = np.zeros(len(data), bool)
    starts[1:] = PARTINGS[kinds[:-1] * np.uint8(7) + kinds[1:]]
    written = ~np.isin(kinds, (BLANK, SPACE, UNKNOWN))
    starts[2:] |= written[:-2] & (kinds[1:-1] == SPACE) & written[2:]
    return starts


class PayloadEncoder:
    """Texts to the bytes of their token ids, each distinct word encoded once.

    That holds for byte-level vocabularies, whose words depend on nothing around
    them; with others, and in texts that spell out a special token, whole texts
    are encoded. Words are told apart by 64-bit hashes.
    """

    def __init__(self, definition: str, end_id: int | None):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parsed = json.loads(definition)
        cut = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        self.by_word = not parsed.get("normalizer") and cut.items() <= (parsed.get("pre_tokenizer") or {}).items()
        self.special = [token["content"] for token in parsed.get("added_tokens", [])]
        self.kind = np.dtype("<u2" if max(self.tokenizer.get_vocab_size(), end_id or 0) < 1 << 16 else "<u4")
        self.end = b"" if end_id is None else np.array([end_id], self.kind).tobytes()
        self.forget()

    def forget(self) -> None:
        """Hashes of known words, rising, where their ids start, how many they are, and all ids."""
        self.hashes, self.first, self.count, self.ids = np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int), np.zeros(0, self.kind)

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = self._encoded(words)
        count = np.fromiter(map(len, found), int, len(found))
        at = np.searchsorted(self.hashes, hashes)
        self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(count) - count)
        self.count, self.hashes = np.insert(self.count, at, count), np.insert(self.hashes, at, hashes)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), self.kind, count.sum()))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The payload of every text, null ones empty, followed by the end id if there is one."""
        for row, data, offsets in pieces(texts):
            own = texts.slice(row, len(offsets) - 1)
            whole = pa.array([not self.by_word] * len(own))
            for token in self.special:
                whole = pc.or_(whole, pc.fill_null(pc.match_substring(own, token), False))
            apart = dict(zip(np.flatnonzero(whole).tolist(), self._encoded([t or "" for t in own.filter(whole).to_pylist()])))
            starts = np.append(word_starts(data), True) if len(data) else np.ones(1, bool)
            starts[offsets] = True
            bounds = np.flatnonzero(starts)
            hashes, at, words = np.unique(hash_words(data, Words(bounds[:-1], bounds[1:], bounds)), return_index=True, return_inverse=True)
            if len(self.hashes) > REMEMBERED_WORDS:
                self.forget()
            new = ~np.isin(hashes, self.hashes, assume_unique=True)
            self._learn(hashes[new], [data[a:b].tobytes().decode() for a, b in zip(bounds[at[new]], bounds[at[new] + 1])])
            known = np.searchsorted(self.hashes, hashes)[words]
            count = self.count[known]
            ends = np.append(0, np.cumsum(count))
            ids = self.ids[np.repeat(self.first[known] - ends[:-1], count) + np.arange(ends[-1])]
            cuts = ends[np.searchsorted(bounds, offsets)].tolist()
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                yield (np.array(apart[i], self.kind) if i in apart else ids[a:b]).tobytes() + self.end


@lru_cache(maxsize=1)
def _encoder(definition: str, end_id: int | None) -> PayloadEncoder:
    # Spark's tasks use all cores already.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PayloadEncoder(definition, end_id)


def _mixed(hashes: np.ndarray, seed: int) -> np.ndarray:
    h = hashes ^ np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class PerfectHash:
    """A minimal perfect hash of distinct 64-bit hashes.

    Each level has one bit per cell. A key that has a cell to itself sets the
    bit and stops there; the others go on to the next, smaller level. A key's
    slot is the number of bits set before its own.
    """

    levels: list[np.ndarray]

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        levels, left = [], hashes
        while len(left):
            cells = _mixed(left, len(levels)) % np.uint64(2 * len(left))
            alone = np.bincount(cells.astype(np.int64), minlength=2 * len(left)) == 1
            levels.append(alone)
            left = left[~alone[cells]]
            if len(levels) > 200:
                raise ValueError("the hashes are not distinct")
        return cls(levels)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Slots of the keys; any number, or -1, for keys it was not built with."""
        slots, open_, before = np.full(len(hashes), -1), np.arange(len(hashes)), 0
        for seed, level in enumerate(self.levels):
            cells = _mixed(hashes[open_], seed) % np.uint64(len(level))
            hit = level[cells]
            ranks = np.cumsum(level)
            slots[open_[hit]] = before + ranks[cells[hit]] - 1
            open_, before = open_[~hit], before + int(ranks[-1])
        return slots


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (_mixed(hashes, 1 << 20) >> np.uint64(32)).astype("<u4")


def write_index(out: pa.NativeFile, hashes: np.ndarray, places: np.ndarray) -> None:
    """The index file of some keys: level sizes, level bits, fingerprints and places by slot."""
    table = PerfectHash.build(hashes)
    slots = table.slots(hashes)
    prints, ordered = np.zeros(len(hashes), "<u4"), np.zeros(places.shape, "<i8")
    prints[slots], ordered[slots] = _fingerprints(hashes), places
    out.write(np.array([len(hashes), len(table.levels), *map(len, table.levels)], "<i8").tobytes())
    for level in table.levels:
        out.write(np.packbits(level).tobytes())
    out.write(prints.tobytes())
    out.write(ordered.tobytes())


def find_places(data: bytes, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(known, places) of the keys by an index file's content."""
    count, levels = np.frombuffer(data, "<i8", 2)
    sizes, at = np.frombuffer(data, "<i8", levels, 16), 16 + 8 * int(levels)
    bits = []
    for size in sizes.tolist():
        packed = np.frombuffer(data, np.uint8, -(-size // 8), at)
        bits.append(np.unpackbits(packed, count=size).astype(bool))
        at += len(packed)
    prints, places = np.frombuffer(data, "<u4", count, at), np.frombuffer(data, "<i8", 3 * count, at + 4 * int(count)).reshape(-1, 3)
    slots = PerfectHash(bits).slots(hashes)
    known = slots >= 0
    known[known] = prints[slots[known]] == _fingerprints(hashes[known])
    return known, places[slots[known]]


@dataclass
class TokenFiles:
    """A folder of data and index files, and the tables that name them.

    ``shards``: shard, file, first (ids in all files before it). ``indexes``: bucket, file.
    """

    folder: str
    id_bytes: int
    buckets: int
    shards: DataFrame
    indexes: DataFrame


def _with_hash(keys: DataFrame, buckets: int) -> DataFrame:
    """``keys`` (id, ...) with the key's hash and the index file it belongs to."""
    hashed = F.xxhash64("id")
    return keys.select("*", hashed.alias("hash"), (F.shiftrightunsigned(hashed, 17) % buckets).alias("bucket"))


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> TokenFiles:
    """Encode whole texts and write their ids under ``folder``, a path or URI that all executors can write to.

    Null texts are empty. A null key comes first and can be looked up like any
    other; of rows that share a key all are stored and the first is indexed.
    Files of tasks that were run again stay unused: the index names only those
    that counted.
    """
    id_bytes = PayloadEncoder(tokenizer_json, end_id).kind.itemsize

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        encoder, part, out, number, written = _encoder(tokenizer_json, end_id), TaskContext.get().partitionId(), None, 0, 0
        for batch in batches:
            places = []
            for payload in encoder.encode(batch.column(1)):
                if out is None or written >= FILE_BYTES:
                    if out:
                        out.close()
                    name, number, written = f"{uuid.uuid4().hex}.ids", number + 1, 0
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                out.write(payload)
                places.append((part, number, name, written // id_bytes, len(payload) // id_bytes))
                written += len(payload)
            if places:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*places), (
                        pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64())))],
                    ["id", "part", "number", "file", "offset", "length"])
        if out:
            out.close()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # The last key only spreads rows that share an id.
    ordered = rows.withColumn("row", F.monotonically_increasing_id()).repartitionByRange("id", "row").sortWithinPartitions("id", "row")
    written = stored(ordered.select("id", "text").mapInArrow(
        write, "id long, part long, number long, file string, offset long, length long"), "token-places")
    # One row per file of up to FILE_BYTES.
    files = written.groupBy("part", "number", "file").agg(F.sum("length").alias("length"))
    earlier = Window.orderBy("part", "number")
    shards = stored(files.select(
        F.row_number().over(earlier).cast("long").alias("shard"), "file",
        (F.sum("length").over(earlier) - F.col("length")).alias("first")), "token-shards")

    keys = written.join(shards, "file").groupBy("id").agg(F.min(F.struct("shard", "offset", "length")).alias("place"))
    buckets = 1 + written.count() // INDEX_KEYS

    def index(group: pa.Table) -> pa.Table:
        system, path = open_folder(folder)
        name = f"{uuid.uuid4().hex}.index"
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            write_index(out, group["hash"].to_numpy().view(np.uint64), _columns(group, "shard", "offset", "length"))
        return pa.table({"bucket": group["bucket"][:1], "file": [name]})

    indexes = _with_hash(keys, buckets).select("bucket", "hash", "place.*").groupBy("bucket").applyInArrow(
        index, "bucket long, file string")
    return TokenFiles(folder, id_bytes, buckets, shards, stored(indexes, "token-indexes"))


def _columns(table: pa.Table, *names: str) -> np.ndarray:
    return np.stack([table[name].to_numpy() for name in names], 1)


def _read_runs(file: pa.NativeFile, places: np.ndarray, id_bytes: int) -> Iterator[tuple[int, int, list[bytes]]]:
    """(from, to, payloads) of ascending (offset, length) rows, neighbours read at once."""
    start = 0
    while start < len(places):
        begin, end = int(places[start, 0]), start
        stop = begin
        while end < len(places) and places[end, 0] <= stop + 2048 and (end == start or (stop - begin) * id_bytes < READ_BYTES):
            stop, end = max(stop, int(places[end].sum())), end + 1
        file.seek(begin * id_bytes)
        ids = np.frombuffer(file.read((stop - begin) * id_bytes), f"<u{id_bytes}").astype("<u4")
        yield start, end, [ids[o - begin:o - begin + n].tobytes() for o, n in places[start:end].tolist()]
        start = end


def read_tokens(files: TokenFiles, keys: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, start, payload) of every distinct key that was written; other keys give no row.

    ``start`` counts the ids of all documents before it, ``payload`` holds the
    document's ids, 32 bits each, lowest byte first.
    """
    folder, id_bytes = files.folder, files.id_bytes

    def find(group: pa.Table) -> pa.Table:
        system, path = open_folder(folder)
        with system.open_input_file(f"{path}/{group['file'][0].as_py()}") as file:
            known, places = find_places(file.read(), group["hash"].to_numpy().view(np.uint64))
        return pa.table([group["id"].filter(pa.array(known)), *places.T.copy()], ["id", "shard", "offset", "length"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (system, path), name, file = open_folder(folder), None, None
        for batch in batches:
            names, places = batch["file"].to_numpy(zero_copy_only=False), _columns(batch, "offset", "length")
            for own in np.split(np.arange(len(names)), np.flatnonzero(names[1:] != names[:-1]) + 1):
                if len(own) and names[own[0]] != name:
                    name = names[own[0]]
                    file = system.open_input_file(f"{path}/{name}")
                for begin, end, payloads in _read_runs(file, places[own], id_bytes):
                    rows = batch.slice(own[begin], end - begin)
                    yield pa.RecordBatch.from_arrays([rows["id"], rows["start"], pa.array(payloads, pa.binary())],
                                                     ["id", "start", "payload"])

    asked = _with_hash(keys.select(F.col(id_col).cast("long").alias("id")).distinct(), files.buckets)
    found = asked.join(files.indexes, "bucket").groupBy("bucket").applyInArrow(
        find, "id long, shard long, offset long, length long")
    # A number of partitions that is asked for stays: small rows here stand for much data.
    dealt = (found.join(files.shards, "shard").select("id", "file", "offset", "length", (F.col("first") + F.col("offset")).alias("start"))
             .repartition(max(1, files.shards.count()), "file").sortWithinPartitions("file", "offset"))
    return dealt.mapInArrow(read, "id long, start long, payload binary").withColumnRenamed("id", id_col)
