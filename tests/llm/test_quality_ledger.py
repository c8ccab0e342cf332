"""The quality ledger against plain counting, on made-up texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from vigil.llm import quality_ledger


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(again))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    pieces = ["a", "b", "c ", "\n", " ", "\t", "é🙂", "#", "x|y", "A", "\x0b", "\x1c", " ", "a b c"]
    return [None, "", "\n\n", "one", "a b c a b c"] + [
        " ".join(rng.choices(pieces, k=rng.randrange(1, 120))) for _ in range(150)]


def test_measurements_and_verdicts(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("words", F.lit("clash"))
    rows = quality_ledger.ledger(docs).withColumn("base", quality_ledger.passes("base")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, chars, symbols, lines, again = plain(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, lines, again)
        assert r.base == (n >= 50 and 100 * again <= 50 * n)


def test_ablation_counts_documents_a_rule_alone_fails(spark):
    rows = spark.createDataFrame([(1, 0), (2, 1), (3, 3), (4, 2), (5, 2), (6, 32)], "doc_id long, failed long")
    got = {r.rule: (r.fails, r.fails_alone) for r in quality_ledger.ablation(rows, "base").collect()}
    assert got == {"few_words": (2, 1), "repeated_phrases": (3, 2)}
    assert {(r.fails, r.fails_alone) for r in quality_ledger.ablation(rows.limit(0), "v1").collect()} == {(0, 0)}
