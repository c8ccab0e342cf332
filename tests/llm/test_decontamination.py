"""Benchmark items in documents, exact and reworded; all texts are made up for the test."""

import random

import numpy as np
import pytest

from vigil.llm import decontamination as d


@pytest.fixture(scope="module")
def words():
    rng = random.Random(8)
    return [rng.choice("bdfgklmnprst") + rng.choice("aeiou") + rng.choice("bdfgklmnprst") + rng.choice("aeiou") + str(i % 7)
            for i in range(3000)]


def test_planted_items_are_found_and_others_are_not(spark, words):
    rng = random.Random(9)
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, f"{text(rng.randrange(12, 60))}? {text(3)}.") for i in range(60)] + [(60, None), (61, ""), (62, "?!")]
    docs, expected = [(-1, None), (-2, ""), (-3, items[0][1].upper())], {(-3, 0)}
    for i in range(400):
        body = text(rng.randrange(5, 300)).split(" ")
        if i % 4 == 0:
            item = rng.randrange(60)
            copy = items[item][1].split(" ")
            if i % 8 == 0:
                for at in range(4, len(copy) - 4, 9):
                    copy[at] = rng.choice(words)
            at = rng.randrange(len(body))
            body[at:at] = copy
            expected.add((i, item))
        docs.append((i, " ".join(body)))
    found = d.benchmark_matches(spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, item_id int"),
                                spark.createDataFrame(items, "item_id long, text string"), block_items=40).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)


def test_every_copy_is_found_among_many_items(spark, words):
    rng = random.Random(10)
    items = [(i, " ".join(rng.choices(words, k=38)) + ".") for i in range(1200)]
    docs = [(i, " ".join(rng.choices(words, k=17)) + " " + text) for i, text in items]
    found = d.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                                spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i, _ in items]


def test_items_with_the_same_or_no_id(spark, words):
    rng = random.Random(11)
    texts = [" ".join(rng.choices(words, k=30)) for _ in range(5)]
    items = list(zip([7, 7, None, None, 8], texts))
    found = d.benchmark_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                spark.createDataFrame(items + items[:1], "item_id long, text string"), block_items=3).collect()
    assert {r.doc_id: r.item_id for r in found} == {i: item for i, (item, _) in enumerate(items)} and len(found) == 5


def test_factors_reproduce_the_rows(spark):
    rows = [([1, 5], [0.6, 0.8]), ([5, 9], [1.0, 2.0]), ([1, 5], [1.2, 1.6])]
    features, vectors = d.randomised_svd(spark.createDataFrame(rows, "features array<long>, weights array<double>"), rank=16)
    assert features.tolist() == [1, 5, 9] and vectors.shape == (3, 2)
    for own, weights in rows:
        x = np.zeros(3)
        x[np.searchsorted(features, own)] = weights
        assert np.allclose(vectors @ (vectors.T @ x), x)


def test_common_subsequence():
    assert d.common_subsequence(list("abcbdab"), list("bdcaba")) == 4
    assert d.common_subsequence([], ["a"]) == d.common_subsequence(["a"], []) == 0


def test_empty_tables(spark, words):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert d.benchmark_matches(docs.limit(0), items).collect() == []
    assert d.benchmark_matches(docs, items.limit(0)).collect() == []
