"""SimHash near-duplicate groups, with candidates pruned by the pigeonring rule.

A text's fingerprint takes a majority vote, bit by bit, over the XXH64 hashes
of its word shingles. Two texts are linked when their fingerprints differ in at
most ``max_bits`` bits; a group is everything reachable over such links.

Pigeonring rule: cut the 64 bits into ``m`` segments laid on a ring. If two
fingerprints differ in at most ``t`` bits, then from at least one segment on,
every chain of ``l`` consecutive segments differs in at most ``l * t / m`` bits.
As long as that budget is below one bit the chain must be equal, which gives an
equality key for the join; the longer chains prune what the key lets through,
and only the survivors get the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.components import connected_components
from vigil.llm.storage import stored

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
HASH_SEED = 42
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit SimHash of one text; 0 for null and for texts without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
             for i in range(start, min(n, start + BLOCK))), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    packed = np.packbits(votes * 2 > n, bitorder="little")
    return int(packed.view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint as a signed long) of every row of ``docs``."""
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(fingerprints, "id long, fingerprint long")


def _chain_mask(start: int, length: int, segments: int) -> int:
    """Signed 64-bit mask of ``length`` segments from ``start`` on, around the ring."""
    edges = [64 * i // segments for i in range(segments + 1)]
    mask = sum(((1 << (edges[k + 1] - edges[k])) - 1) << edges[k]
               for k in {(start + i) % segments for i in range(length)})
    return mask - (1 << 64) if mask >> 63 else mask


def _differing(a: Column, b: Column, mask: int = -1) -> Column:
    return F.bit_count(a.bitwiseXOR(b).bitwiseAND(F.lit(mask)))


def fingerprint_links(prints: DataFrame, max_bits: int = 2, segments: int = 5,
                      bucket_limit: int = 256) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` (0 to 2) bits apart.

    ``prints`` has one column of distinct signed fingerprints. Buckets of up to
    ``bucket_limit`` fingerprints with an equal chain are joined and pruned by
    the longer chains. In larger buckets pairs would grow with the square, so
    there each fingerprint meets the others at its one-bit neighbours: two
    fingerprints within two bits share one, and a point has at most 65 of them.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    prints = prints.toDF("f")
    if max_bits == 0:
        return prints.select(F.col("f").alias("a"), F.col("f").alias("b")).where("false")
    budget = [length * max_bits // segments for length in range(segments + 1)]
    equal = budget.count(0) - 1
    keyed = prints.select("f", F.explode(F.array(*(
        F.struct(F.lit(i).alias("start"), F.col("f").bitwiseAND(F.lit(_chain_mask(i, equal, segments))).alias("key"))
        for i in range(segments)))).alias("k")).select("f", "k.*")
    sizes = keyed.groupBy("start", "key").count().where("count > 1")
    shared = stored(keyed.join(sizes, ["start", "key"]), "fingerprint-buckets")

    left = shared.where(F.col("count") <= bucket_limit).select("start", "key", F.col("f").alias("a"))
    right = left.select("start", "key", F.col("a").alias("b"))
    within = F.lit(False)
    for i in range(segments):
        chain = F.col("start") == i
        for length in range(equal + 1, segments + 1):
            chain &= _differing(F.col("a"), F.col("b"), _chain_mask(i, length, segments)) <= budget[length]
        within |= chain
    pairs = (left.join(right, ["start", "key"]).where(F.col("a") < F.col("b")).where(within)
             .where(_differing(F.col("a"), F.col("b")) <= max_bits).select("a", "b"))

    points = [F.struct(F.col("f").alias("point"), F.lit(True).alias("own"))] + [
        F.struct(F.col("f").bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63))).alias("point"), F.lit(False).alias("own"))
        for i in range(64)]
    near = (shared.where(F.col("count") > bucket_limit).select("f").distinct()
            .select("f", F.explode(F.array(*points)).alias("p")).select("f", "p.*")
            .groupBy("point").agg(F.collect_set("f").alias("fs"), F.max("own").alias("own"))
            .where((F.size("fs") > 1) & (F.col("own") | F.lit(max_bits == 2)))
            .select(F.when(F.col("own"), F.col("point")).otherwise(F.array_min("fs")).alias("a"),
                    F.explode("fs").alias("b")).where("a != b"))
    return pairs.union(near).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per row of ``docs``: id, fingerprint (16 hex digits), component_id.

    component_id is the smallest id reachable over links, the row's own included.
    Texts without words (null, empty) share fingerprint zero and so one group.
    Rows with a null id keep their fingerprint and join no group (null
    component_id) unless a row with an id has the same fingerprint. Equal
    fingerprints are reduced to one row before any comparison, so copies cost
    nothing beyond their own row.
    """
    prints = stored(with_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    links = fingerprint_links(first.where("first_id is not null").select("fingerprint"), max_bits)
    ids = first.select(F.col("fingerprint").alias("b"), F.col("first_id").alias("id_b"))
    linked = (links.join(ids.toDF("a", "id_a"), "a").join(ids, "b").select("id_a", "id_b"))
    groups = connected_components(linked).withColumnRenamed("node", "first_id")
    resolved = stored(first.join(groups, "first_id", "left")
                      .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")), "groups")
    return (prints.join(resolved, "fingerprint")
            .select(F.col("id").alias(id_col),
                    F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
