"""The word index and the removal of repeated passages against plain versions, on made-up texts."""

import random
import re

import numpy as np
import pytest

from vigil.llm import substring_dedup
from vigil.llm.fm_index import FmIndex


def test_matching_statistics():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(1, 5, 400), 0)
    index, pattern = FmIndex(text, 6), rng.integers(1, 5, 200)
    matched, low, high = index.match(pattern, np.arange(1, 201), 6)
    for end in range(1, 201):
        best = max(n for n in range(0, min(6, end) + 1)
                   if any((text[i:i + n] == pattern[end - n:end]).all() for i in range(len(text) - n)))
        assert matched[end - 1] == best
        own = pattern[end - best:end]
        places = sorted(i for i in range(len(text) - best + 1) if (text[i:i + best] == own).all())
        assert sorted(index.suffixes[low[end - 1]:high[end - 1]]) == places


def plain(rows, window):
    cut = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(cut):
        for p in range(len(cut[i]) - window + 1):
            first.setdefault(tuple(cut[i][p:p + window]), i)
    result = {}
    for i, words in cut.items():
        gone = {p + k for p in range(len(words) - window + 1) if first[tuple(words[p:p + window])] < i for k in range(window)}
        result[i] = (len(words), len(gone), [w for p, w in enumerate(words) if p not in gone])
    return result


@pytest.mark.parametrize("window, hot, shard", [(13, 5000, 400_000), (7, 3, 200), (3, 2, 50)])
def test_removal_matches_plain_version(spark, monkeypatch, window, hot, shard):
    monkeypatch.setattr(substring_dedup, "HOT_DOCUMENTS", hot)
    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", shard)
    rng = random.Random(window)
    words = [f"w{i}" for i in range(30)] + ["é", "A", "a", "x\x00", " "]
    shared = [[rng.choice(words) for _ in range(rng.randrange(5, 60))] for _ in range(8)]
    texts = [None, "", " \n", "one", " ".join(shared[0]), " ".join(shared[0])]
    for _ in range(80):
        parts = [rng.choice(shared) if rng.random() < 0.5 else [rng.choice(words) for _ in range(rng.randrange(30))] for _ in range(5)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(w for p in parts for w in p))
    rows = [(i * 7 % 101, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "kept", 5) for i, t in rows], "doc_id long, text string, spans string, version int")
    got = substring_dedup.remove_repeats(docs, window=window).collect()
    expected = plain(rows, window)
    assert len(got) == len(rows) and {(r.spans, r.version) for r in got} == {("kept", 5)}
    for r in got:
        assert (r.n_words, r.n_removed, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) == expected[r.doc_id]
        if not r.n_removed:
            assert r.text == dict(rows)[r.doc_id]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text), (2, text + " x")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in substring_dedup.remove_repeats(docs).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, 20), (2, 20)]
    assert substring_dedup.remove_repeats(docs.limit(0)).collect() == []
