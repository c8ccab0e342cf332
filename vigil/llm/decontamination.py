"""Find benchmark items in documents, reworded ones included.

Documents and items are compared as short passages in a latent semantic space:
TF-IDF vectors projected on the leading singular vectors of the items' passages,
found by a randomised SVD. Passages close to an item by cosine are candidates;
a candidate counts when the item's words appear there in order (longest common
subsequence) and so do those of its answer, the item's last sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.words import LOWER, _mix, find_words, hash_words, pieces

#: Words are told apart by this many hash values.
FEATURES = 1 << 18
#: ASCII bytes other than letters and digits part words.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
WINDOW, STRIDE = 24, 12
MATCH_SCHEMA = "id long, place long, item_id long, cosine double, common_share double, first_word int, last_word int"


def _features(data: np.ndarray, offsets: np.ndarray):
    words = find_words(data, offsets, BETWEEN)
    return words, (hash_words(LOWER[data], words) % np.uint64(FEATURES)).astype(np.int64)


def inverse_frequencies(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """log(documents / documents with the word) per hashed word, over all documents."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros(FEATURES + 1, np.int64), 0
        for batch in batches:
            for _, data, offsets in pieces(batch.column(0)):
                words, features = _features(data, offsets)
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
                n[:-1] += np.bincount(np.unique(owner * FEATURES + features) % FEATURES, minlength=FEATURES)
                n[-1] += len(offsets) - 1
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n[seen])], ["feature", "n"])

    rows = (docs.select(text_col).mapInArrow(counted, "feature long, n long")
            .groupBy("feature").agg(F.sum("n").alias("n")).toArrow())
    n = np.zeros(FEATURES + 1)
    n[rows["feature"].to_numpy()] = rows["n"].to_numpy()
    return np.log((n[-1] + 1) / np.maximum(n[:-1], 1))


def item_passages(items: DataFrame, idf: np.ndarray, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item_id, features, weights) of each item's passages of up to two windows; weights have length one."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first, data, offsets in pieces(batch.column(1)):
                words, features = _features(data, offsets)
                for i, (start, end) in enumerate(zip(words.first, words.first[1:])):
                    parts = max(1, round((end - start) / (2 * WINDOW)))
                    for own in np.array_split(features[start:end], parts):
                        kinds, times = np.unique(own, return_counts=True)
                        weights = times * idf[kinds]
                        if weights.any():
                            rows.append((batch.column(0)[first + i].as_py(), kinds, weights / np.linalg.norm(weights)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["item_id", "features", "weights"])

    return (items.select(F.col(id_col).cast("long"), text_col)
            .mapInArrow(cut, "item_id long, features array<long>, weights array<double>"))


def randomised_svd(passages: DataFrame, rank: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """(features, right singular vectors) of sparse rows (features, weights).

    Tasks multiply their rows with a random sign matrix and send back sums whose
    size depends on ``rank`` and the number of distinct features alone; only
    those are factorised on the driver. Exact when the rows' rank is below ``rank``.
    """
    def sketch(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        cells = features.astype(np.uint64)[:, None] * np.uint64(rank) + np.arange(rank, dtype=np.uint64)
        return weights @ ((_mix(cells + np.uint64(1)) & np.uint64(1)).astype(np.float64) * 2 - 1)

    def rows_of(batches):
        for batch in batches:
            for f, w in zip(batch.column(0), batch.column(1)):
                yield np.array(f.as_py()), np.array(w.as_py())

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rank, rank))
        for f, w in rows_of(batches):
            y = sketch(f, w)
            total += np.outer(y, y)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(rank)), pa.array(list(total))], ["i", "row"])

    rows = passages.select("features", "weights")
    gram = np.zeros((rank, rank))
    for part in rows.mapInArrow(products, "i long, row array<double>").toArrow().to_pylist():
        gram[part["i"]] += part["row"]
    values, vectors = np.linalg.eigh(gram)
    kept = values > max(values[-1], 1e-300) * 1e-10
    basis = vectors[:, kept] / np.sqrt(values[kept])

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for f, w in rows_of(batches):
            q = sketch(f, w) @ basis
            for feature, weight in zip(f.tolist(), w):
                sums[feature] = sums.get(feature, 0) + weight * q
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array(list(sums.values()))], ["feature", "row"])

    parts = rows.mapInArrow(projected, "feature long, row array<double>").toArrow()
    if not len(parts):
        return np.zeros(0, np.int64), np.zeros((0, 0))
    features, at = np.unique(parts["feature"].to_numpy(), return_inverse=True)
    matrix = np.zeros((len(features), basis.shape[1]))
    np.add.at(matrix, at, np.array(parts["row"].to_pylist()))
    left, strength, _ = np.linalg.svd(matrix, full_matrices=False)
    return features, left[:, strength > strength[0] * 1e-8]


def common_subsequence(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence; one big-integer step per word of ``b``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full, row = (1 << len(a)) - 1, (1 << len(a)) - 1
    for word in b:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _plain_words(text: str) -> list[bytes]:
    return text.encode().translate(bytes(32 if BETWEEN[b] else LOWER[b] for b in range(256))).split()


def _answer(text: str) -> list[bytes]:
    sentences = [words for s in re.split(r"[.!?\n]+", text) if (words := _plain_words(s))]
    return sentences[-1] if sentences else []


def benchmark_matches(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text", least_cosine: float = 0.3,
                      least_common: float = 0.7, block_items: int = 4000, rank: int = 256) -> DataFrame:
    """Documents that contain a benchmark item: one row per document and item.

    Returns id, item_id, cosine, common_share (the item's share of words found in
    order) and the words of the document it was compared with. Each latent space
    covers fewer passages than ``rank``, so that none is cut off from its space.
    Documents are never moved: each meets the spaces of all items in one pass, or
    in one pass for every ``block_items`` passages, which bounds what the
    executors are sent. Items are told apart by id and text, so several can share
    an id or have none. Null or empty texts and items, and words that stand in
    every document, match nothing.
    """
    idf = inverse_frequencies(docs, text_col)
    known = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).where("text is not null")
    table = known.distinct().toArrow()
    placed = docs.sparkSession.createDataFrame(table.select(["text"]).add_column(0, "place", pa.array(np.arange(len(table)))))
    passages = item_passages(placed, idf, "place").toArrow()
    result = None
    for first in range(0, max(1, len(passages)), block_items):
        found = _search(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")),
                        table, passages.slice(first, block_items), idf, least_cosine, least_common, rank)
        result = found if result is None else result.union(found)
    if len(passages) > block_items:
        best = F.max_by(F.struct("cosine", "common_share", "first_word", "last_word"), F.struct("common_share", "cosine"))
        result = result.groupBy("id", "place", "item_id").agg(best.alias("best")).select("id", "place", "item_id", "best.*")
    return result.drop("place").withColumnRenamed("id", id_col)


@dataclass
class LatentSpace:
    """The space of some passages: ``row`` leads from a hashed word to its vector in ``loaded``,
    whose last row is for all other words; ``latent`` has the passages, the first of them number ``first``."""

    first: int
    row: np.ndarray
    loaded: np.ndarray
    latent: np.ndarray


def latent_spaces(spark: SparkSession, passages: pa.Table, idf: np.ndarray, rank: int) -> list[LatentSpace]:
    """Spaces of consecutive passages, a sixteenth fewer than ``rank`` in each: the random sketch then keeps them whole."""
    spaces, most = [], max(1, rank * 15 // 16)
    for first in range(0, len(passages), most):
        own = passages.slice(first, most).select(["features", "weights"])
        features, vectors = randomised_svd(spark.createDataFrame(own), rank)
        row = np.full(FEATURES, len(features), np.int32)
        row[features] = np.arange(len(features))
        loaded = np.vstack([vectors * idf[features][:, None], np.zeros((1, vectors.shape[1]))]).astype(np.float32)
        latent = [np.array(q["weights"]) @ vectors[row[q["features"]]] for q in own.to_pylist()]
        spaces.append(LatentSpace(first, row, loaded, np.array(latent, np.float32)))
    return spaces


def _search(docs: DataFrame, items: pa.Table, passages: pa.Table, idf: np.ndarray, least_cosine: float,
            least_common: float, rank: int) -> DataFrame:
    spaces = latent_spaces(docs.sparkSession, passages, idf, rank)
    owners = passages["item_id"].to_numpy()
    ids, texts = items["item_id"].to_pylist(), items["text"].to_pylist()
    words_of = {i: (_plain_words(texts[i]), _answer(texts[i])) for i in np.unique(owners).tolist()}
    squares = idf ** 2

    def candidates(words, own):
        """(text, first word, last word, query, cosine) of windows close to an item."""
        counts = np.diff(words.first)
        windows = np.where(counts > 0, np.maximum(0, -(-(counts - WINDOW) // STRIDE)) + 1, 0)
        text = np.repeat(np.arange(len(counts)), windows)
        start = words.first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)) * STRIDE
        end = np.minimum(start + WINDOW, words.first[text + 1])
        sums = lambda v: np.concatenate([[0], np.cumsum(v)])
        weight = squares[own]
        all_ = sums(weight)
        norm = all_[end] - all_[start]
        for space in spaces:
            rows, other = space.row[own], len(space.loaded) - 1
            in_items = sums(np.where(rows < other, weight, 0))
            near = np.flatnonzero((norm > 1e-9) & (in_items[end] - in_items[start] >= least_cosine ** 2 * norm))
            for some in np.array_split(near, len(near) // 4096 + 1):
                vector = np.zeros((len(some), space.loaded.shape[1]), np.float32)
                for i in range(WINDOW):
                    at = start[some] + i
                    vector += space.loaded[np.where(at < end[some], rows[np.minimum(at, len(own) - 1)], other)]
                cosine = vector @ space.latent.T / np.sqrt(norm[some])[:, None]
                for w, q in zip(*np.nonzero(cosine >= least_cosine)):
                    yield text[some[w]], start[some[w]], end[some[w]], space.first + q, float(cosine[w, q])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[tuple, tuple] = {}
            for first, data, offsets in pieces(batch.column(1)):
                if not spaces:
                    break
                words, own = _features(data, offsets)
                lowered = LOWER[data].tobytes()
                for text, start, end, q, cosine in candidates(words, own):
                    item, answer = words_of[int(owners[q])]
                    begin = max(words.first[text], start - len(item))
                    stop = min(words.first[text + 1], end + len(item))
                    key = (first + int(text), int(owners[q]))
                    if key in best and best[key][1] == 1.0:
                        continue
                    region = [lowered[a:b] for a, b in zip(words.starts[begin:stop], words.ends[begin:stop])]
                    share = common_subsequence(item, region) / len(item)
                    if share >= least_common and common_subsequence(answer, region) >= least_common * len(answer):
                        best[key] = max(best.get(key, (0, 0)), (cosine, share, int(begin - words.first[text]),
                                                              int(stop - words.first[text])), key=lambda m: m[1])
            if best:
                rows = [(batch.column(0)[k[0]].as_py(), k[1], ids[k[1]], *m) for k, m in best.items()]
                types = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 [f.split()[0] for f in MATCH_SCHEMA.split(", ")])

    return docs.mapInArrow(search, MATCH_SCHEMA)
