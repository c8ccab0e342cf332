"""Byte-level BPE encoding and decoding with shared prefixes.

The BPE encoding of a word's prefix is the encoding of a shorter prefix plus
one last token. So a word is described by the last token of each of its
prefixes, and words that share a prefix share those states. Distinct words are
visited in byte order, which is a depth-first walk over their trie: the states
of the prefix shared with the word before are kept, only the rest is computed.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: How byte-level BPE cuts a text into words: contractions, then letters,
#: numbers and other characters with one leading blank, then white space.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Distinct words, and pairs of tokens, remembered by a Python worker before it forgets the rest.
REMEMBERED_WORDS = 400_000
REMEMBERED_PAIRS = 1_000_000
#: Characters tokenised together; bounds the words held at once.
CHUNK_CHARS = 2_000_000


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files:
    printable Latin-1 bytes stand for themselves, the others for 256 and up."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """One vocabulary: the JSON text of a tokenizer file with a byte-level BPE model."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        names = _byte_names()
        raw = lambda token: bytes(names[c] for c in token)
        self.ids = {raw(token): i for token, i in parsed["model"]["vocab"].items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"])
        self.ranks = {(raw(a), raw(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.tokens = {i: token for token, i in self.ids.items()} | {
            i: text.encode() for text, i in self.special.items()}
        self.longest = max(map(len, self.ids))
        self.kept_apart: dict[tuple[int, int], bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}

    def merged(self, word: bytes) -> list[bytes]:
        """Plain BPE: merge the adjacent pair of lowest rank until none is left."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 60), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, last: int, token: int) -> bool:
        """Whether BPE leaves ``token`` after ``last`` (-1: at a word's start) as it is."""
        parts = ([self.tokens[last]] if last >= 0 else []) + [self.tokens[token]]
        return tuple(parts) not in self.ranks and self.merged(b"".join(parts)) == parts

    def learn(self, words: set[str]) -> None:
        """Encode new distinct words, each shared prefix once."""
        self.words.update((text, (i,)) for text, i in self.special.items())
        find, apart, longest = self.ids.get, self.kept_apart, self.longest
        # For each prefix of the word at hand: its last token, and where that starts.
        before, last, begins = b"", [-1], [0]
        for word, text in sorted((w.encode(), w) for w in words - self.special.keys()):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1:], begins[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                # The last token most often grows by a byte; else any start may fit, and only one does.
                for start in chain((begins[-1],), range(end - 1, max(-1, end - longest - 1), -1)):
                    token = find(word[start:end])
                    if token is None:
                        continue
                    pair = (last[start], token)
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self._follows(*pair)
                    if fits:
                        last.append(token)
                        begins.append(start)
                        break
                else:
                    raise ValueError(f"the vocabulary lacks byte {word[end - 1]}")
            before, end, found = word, len(word), []
            while end:
                found.append(last[end])
                end = begins[end]
            self.words[text] = tuple(found[::-1])

    def _cut(self, text: str) -> list[str]:
        """Special tokens and, between them, words."""
        parts = self.specials.split(text) if self.specials else [text]
        return WORDS.findall(text) if len(parts) == 1 else list(chain.from_iterable(
            [part] if part in self.special else WORDS.findall(part) for part in parts))

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text; special tokens written in a text keep their own id."""
        cut = [self._cut(text) for text in texts]
        words = set(chain.from_iterable(cut))
        new = words - self.words.keys()
        if len(self.words) + len(new) > REMEMBERED_WORDS:
            self.words = {w: self.words[w] for w in words - new}
            self.kept_apart = {} if len(self.kept_apart) > REMEMBERED_PAIRS else self.kept_apart
        self.learn(new)
        return [list(chain.from_iterable(map(self.words.__getitem__, found))) for found in cut]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _vocabulary(definition: str) -> ByteBpe:
    return ByteBpe(definition)


def _chunks(texts: Iterable[str]) -> Iterator[list[str]]:
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def encode_texts(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                 decoded_col: str | None = None) -> DataFrame:
    """(id, ids: array of int) of every row; null and empty texts give an empty array.

    ``tokenizer_json`` is the content of the tokenizer file; it is sent to the
    executors, a few MB whatever the data. No shuffle: rows stay where they are read.
    ``decoded_col`` adds the text that the ids decode to, by the same Python
    worker; ``decode_ids`` after this would run a second one beside each.
    """
    names = ["id", "ids", *([decoded_col] if decoded_col else [])]
    schema = "id long, ids array<int>" + (f", `{decoded_col}` string" if decoded_col else "")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _vocabulary(tokenizer_json)
        for batch in batches:
            done = 0
            for texts in _chunks(t.as_py() or "" for t in batch.column(1)):
                ids = bpe.encode_batch(texts)
                columns = [batch.column(0).slice(done, len(texts)), pa.array(ids, pa.list_(pa.int32()))]
                if decoded_col:
                    columns.append(pa.array(map(bpe.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)
                done += len(texts)
        # The worker lives on and may need the memory for other work.
        bpe.words = {}
        pa.default_memory_pool().release_unused()

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(encoded, schema).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, tokenizer_json: str, ids_col: str = "ids", decoded_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its token ids; a null array gives null."""
    if decoded_col in encoded.columns:
        raise ValueError(f"column {decoded_col} is there already")
    schema = StructType([*encoded.schema.fields, StructField(decoded_col, StringType())])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _vocabulary(tokenizer_json)
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index(ids_col))
            texts = [bpe.decode(i.values.to_numpy().tolist()) if i.is_valid else None for i in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, decoded_col])

    return encoded.mapInArrow(decoded, schema)
