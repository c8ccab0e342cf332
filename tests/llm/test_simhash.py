"""SimHash groups against an all-pairs version on small rows."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from vigil.llm import simhash


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits):
    group = {i: i for i in prints}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    ids = sorted(prints)
    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {i: root(i) for i in ids}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    base = [" ".join(rng.choices(words, k=200)) for _ in range(4)]
    texts = [None, "", " \t\n", "One", "one", "two words", "É x Ünï", "a\x00b c d e"] + base
    for _ in range(60):
        copy = rng.choice(base).split(" ")
        copy[rng.randrange(200)] = "x"
        texts.append(" ".join(copy))
    return list(enumerate(texts))


def test_groups_match_all_pairs(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    groups = plain_groups(prints, 2)
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}


@pytest.mark.parametrize("bits", [1, 2])
@pytest.mark.parametrize("limit", [1, 256])
def test_links_connect_all_close_fingerprints(spark, bits, limit):
    rng = random.Random(bits)
    prints = set()
    for _ in range(6):
        seed = rng.getrandbits(64)
        prints |= {seed} | {seed ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(25)}
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    links = simhash.fingerprint_links(spark.createDataFrame([(s,) for s in signed], "f long"), bits,
                                      bucket_limit=limit).collect()
    assert all((signed[r.a] ^ signed[r.b]).bit_count() <= bits for r in links)
    group = {p: p for p in prints}
    for _ in prints:
        for r in links:
            group[signed[r.a]] = group[signed[r.b]] = min(group[signed[r.a]], group[signed[r.b]])
    expected = plain_groups({p: p for p in prints}, bits)
    assert group == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).collect() == []
