"""Language-model scores by prediction by partial matching over bytes.

The model is a trie of byte contexts: for each context of up to ``order`` bytes,
how often each next byte followed it in the training texts. A byte is predicted
from the longest context that has seen it. Every context passed on the way down
costs an escape, whose share is the number of distinct bytes the context has
seen (method C), and bytes seen in a longer context are excluded from the shorter
ones, so no probability is spent on them twice.

No machine holds the whole model. Contexts that end in the same three bytes lie
in one part of it, which is all that their next bytes need besides the counts of
shorter contexts; those are few, whatever the corpus, and go to every part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import stored
from vigil.llm.words import LOWER, find_words, hash_words, pieces

#: Bytes that UTF-8 never uses stand for what precedes a text and for its end.
BEFORE, END = 0xFE, 0xFF
#: Byte values that can occur in UTF-8 (0 to BF and C2 to F4), and the end.
SYMBOLS = 192 + 51 + 1


def grams(data: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """(grams, offsets): each byte of each text, and its end, with the ``order`` bytes before it.

    The latest byte is the lowest one of a gram. A-Z are lower-cased.
    """
    lengths = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(lengths)) * (order + 1)
    padded = np.full(len(data) + len(lengths) * (order + 1), BEFORE, np.uint8)
    place = np.ones(len(padded), bool)
    for i in range(order):
        place[starts + i] = False
    stops = starts + order + lengths
    place[stops] = False
    padded[place] = LOWER[data]
    padded[stops] = END
    place[stops] = True
    found = np.zeros(len(padded), np.uint64)
    for i in range(order, -1, -1):
        found[order:] = (found[order:] << np.uint64(8)) | padded[order - i:len(padded) - i]
    return found[place], np.concatenate([[0], np.cumsum(lengths + 1)])


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Level:
    """Contexts of one length: next bytes with counts, and per context their sum, number,
    and the sum of the same bytes' counts one level below."""

    keys: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    below: np.ndarray


class Trie:
    """Predicts bytes from the counts of context and next byte of every length up to ``order``.

    ``shorter`` has the levels of the shortest contexts if they are built already.
    """

    def __init__(self, order: int, lengths: np.ndarray, keys: np.ndarray, counts: np.ndarray, shorter: list[Level] | None = None):
        self.order, self.levels = order, list(shorter or ())
        for length in range(len(self.levels), order + 1):
            own = lengths == length
            sort = np.argsort(keys[own])
            k, c = keys[own][sort], counts[own][sort].astype(np.float64)
            contexts, first = np.unique(k >> np.uint64(8), return_index=True)
            lower = np.zeros(len(k))
            if length:
                under = self.levels[-1]
                at, found = _find(under.keys, k & np.uint64((1 << 8 * length) - 1))
                lower = np.where(found, under.counts[at] if len(under.counts) else 0, 0)
            add = lambda values: np.add.reduceat(values, first) if len(first) else np.zeros(0)
            self.levels.append(Level(k, c, contexts, add(c), np.diff(np.append(first, len(k))), add(lower)))

    def log10(self, wanted: np.ndarray) -> np.ndarray:
        """log10 of the probability of each gram's last byte after the bytes before it."""
        result = np.zeros(len(wanted))
        open_ = np.arange(len(wanted))
        excluded, number = np.zeros(len(wanted)), np.zeros(len(wanted))
        for length in range(self.order, -1, -1):
            level, gram = self.levels[length], wanted[open_] & np.uint64((1 << 8 * (length + 1)) - 1)
            at, known = _find(level.contexts, gram >> np.uint64(8))
            if len(level.contexts):
                total = np.where(known, level.totals[at] - excluded, 0)
                new = np.where(known, level.distinct[at] - number, 0)
                place, seen = _find(level.keys, gram)
                share = np.where(seen, level.counts[place], np.where(new > 0, new, 1)) / np.where(
                    new > 0, total + new, 1)
                result[open_] += np.log10(share)
                excluded = np.where(known, level.below[at], 0)
                number = np.where(known, level.distinct[at], 0)
                open_, excluded, number = open_[~seen], excluded[~seen], number[~seen]
        result[open_] -= np.log10(SYMBOLS - number)
        return result


#: Kinds of counted keys, and the key of the token that ends every text.
WORD, GRAM, END_TOKEN = 0, 1, np.uint64((1 << 64) - 1)
COUNT_SCHEMA = "kind int, key long, n long"
#: Bytes of text handled at a time; each takes about forty bytes of memory meanwhile.
TEXT_BYTES = 1 << 20
#: Distinct keys that a task counts before it passes their counts on.
HELD_KEYS = 1 << 20


def _lowered_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of the lower-cased words, first word of each text)."""
    words = find_words(data, offsets)
    return hash_words(LOWER[data], words), words.first


def _tally(keys: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct keys, how often each occurs, or the sum of its ``n``)."""
    if n is None:
        keys = np.sort(keys)
    else:
        sort = np.argsort(keys)
        keys, n = keys[sort], n[sort]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = np.flatnonzero(new)
    return keys[first], np.diff(first, append=len(keys)) if n is None else np.add.reduceat(n, first)


def _keys(texts: pa.ChunkedArray | pa.Array, kind: int, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(keys, first key of each text) of the words or byte grams of some texts, piece by piece."""
    for _, data, offsets in pieces(texts, TEXT_BYTES):
        yield _lowered_words(data, offsets) if kind == WORD else grams(data, offsets, order)


def corpus_counts(texts: DataFrame, order: int) -> DataFrame:
    """Counts (kind, key, n) of all words and byte grams of a one-column table of texts."""
    def rows(kind: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(n), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(n)], ["kind", "key", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {WORD: [], GRAM: []}
        for batch in batches:
            for kind, own in held.items():
                for keys, first in _keys(batch.column(0), kind, order):
                    own.append(_tally(keys))
                    if kind == WORD:
                        own.append((np.array([END_TOKEN]), np.array([len(first) - 1])))
                    if sum(len(k) for k, _ in own) > HELD_KEYS:
                        own[:] = [_tally(*map(np.concatenate, zip(*own)))]
                        if len(own[0][0]) > HELD_KEYS // 2:
                            yield rows(kind, *own.pop())
        for kind, own in held.items():
            if own:
                yield rows(kind, *_tally(*map(np.concatenate, zip(*own))))

    return texts.mapInArrow(counted, COUNT_SCHEMA).groupBy("kind", "key").agg(F.sum("n").alias("n"))


#: Contexts of up to this many bytes go to every part of the model.
SHORT = 2


def short_levels(counts: DataFrame, order: int) -> list[Level]:
    """Levels of the contexts of up to ``SHORT`` bytes, from ``corpus_counts``."""
    top = min(order, SHORT)
    rows = (counts.where(F.col("kind") == GRAM)
            .groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * (top + 1)) - 1)).alias("gram")).agg(F.sum("n").alias("n")).toArrow())
    return Trie(top, *_suffixes(rows["gram"].to_numpy().astype(np.uint64), rows["n"].to_numpy(), range(top + 1))).levels


def _suffixes(keys: np.ndarray, n: np.ndarray, lengths: range) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(lengths, grams, counts) of grams cut to contexts of each length."""
    found = [np.zeros((3, 0), np.uint64)]
    for length in lengths:
        grams_, at = np.unique(keys & np.uint64((1 << 8 * (length + 1)) - 1), return_inverse=True)
        sums = np.bincount(at, n, len(grams_)).astype(np.uint64)
        found.append(np.stack([np.full(len(grams_), length, np.uint64), grams_, sums]))
    return tuple(np.concatenate(found, axis=1))


#: Spreads 24 bits of a key, by the upper half of a product, over the model's parts.
SPREAD = 0x9E3779B1


def _part(kind: int, keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of each key: for a gram by the last three bytes of its context, for a word by its hash."""
    own = (keys >> np.uint64(8) if kind == GRAM else keys) & np.uint64(0xFFFFFF)
    return ((own * np.uint64(SPREAD) & np.uint64(0xFFFFFFFF)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _part_column(parts: int) -> Column:
    """``_part`` of the rows of ``corpus_counts``."""
    own = F.when(F.col("kind") == GRAM, F.shiftright("key", 8)).otherwise(F.col("key")).bitwiseAND(F.lit(0xFFFFFF))
    return F.shiftright((own * F.lit(SPREAD)).bitwiseAND(F.lit(0xFFFFFFFF)) * F.lit(parts), 32)


def _distinct(arrays: list[np.ndarray], parts: int = 1, kind: int = GRAM) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """The distinct keys of some arrays by part and value, and for each array the places of its keys among them.

    None of the arrays may be empty.
    """
    coded = pa.chunked_array([pa.array(a) for a in arrays]).dictionary_encode()
    keys = coded.chunk(0).dictionary.to_numpy()
    sort = np.argsort(keys)
    if parts > 1:
        sort = sort[np.argsort(_part(kind, keys[sort], parts), kind="stable")]
    place = np.empty(len(keys), np.int32)
    place[sort] = np.arange(len(keys), dtype=np.int32)
    return keys[sort], (place[c.indices.to_numpy()] for c in coded.chunks)


def _looked_up(order: int, shorter):
    """For one part of the model: the counts of the words and log10 probabilities of the grams that buckets ask for."""
    def look_up(counts: pa.Table, wanted: pa.Table) -> pa.Table:
        kinds, values = wanted["kind"].to_numpy(), np.empty(len(wanted), object)
        own_kind = counts["kind"].to_numpy()
        for kind in (WORD, GRAM):
            rows = np.flatnonzero(kinds == kind)
            if not len(rows):
                continue
            asked = [np.frombuffer(k, np.uint64) for k in wanted["keys"].take(pa.array(rows)).to_pylist()]
            distinct, places = _distinct(asked)
            keys, n = (counts[c].to_numpy()[own_kind == kind] for c in ("key", "n"))
            keys = keys.view(np.uint64)
            if kind == GRAM:
                found = Trie(order, *_suffixes(keys, n, range(len(shorter.value), order + 1)), shorter.value).log10(distinct)
            else:
                sort = np.argsort(keys)
                place, there = _find(keys[sort], distinct)
                found = np.where(there, n[sort][place] if len(n) else 0, 0).astype(np.float64)
            for row, place in zip(rows, places):
                values[row] = found[place].tobytes()
        return pa.table({"bucket": wanted["bucket"], "kind": wanted["kind"], "part": wanted["part"],
                         "found": pa.array(values, pa.binary())})

    return look_up


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                order: int = 5, bucket_bytes: int = 16 << 20) -> DataFrame:
    """log10 probabilities of every text of ``docs`` under models of the ``training`` texts.

    Returns id, n_tokens, n_known, train_tokens, base_score, score. ``score`` is
    the byte model's; ``base_score`` that of single words with add-one smoothing,
    each text's end counted as a token. A-Z are lower-cased; a null text is
    empty. Documents are dealt into buckets of about ``bucket_bytes``; each gets
    what the corpus says of its own distinct words and byte grams, so no task and
    no machine holds the whole model, and every count matters, however rare.
    ``order`` can be up to 6.
    """
    counts = stored(corpus_counts(training.select(text_col), order), "corpus-counts")
    shorter = docs.sparkSession.sparkContext.broadcast(short_levels(counts, order))
    words = counts.where(F.col("kind") == WORD).select("key", "n")
    train_tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = size // bucket_bytes + 1

    placed = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
              .withColumn("bucket", F.pmod(F.xxhash64("id", "text"), F.lit(buckets))).repartition(buckets, "bucket"))

    def coded(table: pa.Table, kind: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per piece of text: its distinct keys (of words, the end last), the place of each key among them, and each text's first."""
        for keys, first in _keys(table["text"], kind, order):
            code = pa.array(keys).dictionary_encode()
            own = code.dictionary.to_numpy()
            yield np.append(own, END_TOKEN) if kind == WORD else own, code.indices.to_numpy(), first

    def used(table: pa.Table) -> pa.Table:
        rows = []
        for kind in (WORD, GRAM):
            own = [_tally(keys)[0] for keys, _ in _keys(table["text"], kind, order)]
            keys, _ = _distinct([*own, np.array([END_TOKEN])] if kind == WORD else own, buckets, kind)
            bounds = np.searchsorted(_part(kind, keys, buckets), np.arange(buckets + 1))
            rows += [(kind, part, keys[a:b].tobytes()) for part, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
        kinds, parts, keys = zip(*rows)
        return pa.table({"bucket": np.full(len(rows), table["bucket"][0].as_py(), np.int64), "kind": pa.array(kinds, pa.int32()),
                         "part": pa.array(parts, pa.int64()), "keys": pa.array(keys, pa.binary())})

    def sums(table: pa.Table, known: pa.Table, kind: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Per piece of text: the score of each text, or of words n_tokens, n_known and base_score."""
        found = np.frombuffer(b"".join(known.filter(pc.field("kind") == kind).sort_by("part")["found"].to_pylist()))
        dictionaries, indices, firsts = zip(*coded(table, kind))
        places = _distinct(dictionaries, buckets, kind)[1]
        del dictionaries
        add = lambda values, at: np.diff(np.concatenate([[0], np.cumsum(values)])[at])
        for place, index, first in zip(places, indices, firsts):
            values = found[place]
            if kind == GRAM:
                yield (add(values[index], first),)
                continue
            last, tokens = values[-1], np.diff(first) + 1
            base = add(np.log10(values + 1)[index], first) + np.log10(last + 1) - tokens * np.log10(train_tokens + vocabulary + 1)
            yield tokens, add((values > 0)[index], first) + (last > 0), base

    def scored(table: pa.Table, known: pa.Table) -> pa.Table:
        tokens, known_tokens, base = map(np.concatenate, zip(*sums(table, known, WORD)))
        score, = map(np.concatenate, zip(*sums(table, known, GRAM)))
        return pa.table({"id": table["id"], "n_tokens": tokens.astype(np.int64), "n_known": known_tokens.astype(np.int64),
                         "base_score": base, "score": score})

    wanted = placed.groupBy("bucket").applyInArrow(used, "bucket long, kind int, part long, keys binary")
    found = (counts.withColumn("part", _part_column(buckets)).groupBy("part").cogroup(wanted.groupBy("part"))
             .applyInArrow(_looked_up(order, shorter), "bucket long, kind int, part long, found binary"))
    scores = placed.groupBy("bucket").cogroup(found.groupBy("bucket")).applyInArrow(
        scored, "id long, n_tokens long, n_known long, base_score double, score double")
    return scores.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
