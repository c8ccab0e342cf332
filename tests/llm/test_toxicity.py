"""Toxicity from document labels: held-out accuracy and located sentences; all texts are made up for the test."""

import random

import pytest

from vigil.llm import toxicity


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["river", "stone", "walk", "quiet", "green", "under", "seven", "paper", "cloud", "music"]
    sentence = lambda: " ".join(rng.choices(words, k=8)).capitalize() + "."
    rows = []
    for i in range(600):
        own = [sentence() for _ in range(rng.randrange(1, 12))]
        if i % 4 == 0:
            own.insert(rng.randrange(len(own) + 1), f"River {rng.choice(['grumbly', 'grumbler', 'Grumbles', 'snarkish'])} stone.")
        rows.append((i, " ".join(own), int(i % 4 == 0)))
    return rows


def test_held_out_documents_and_sentences(spark, texts):
    docs = spark.createDataFrame([t[:2] for t in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in texts if i % 3] + [(9999, 1), (5, None)], "doc_id long, toxic int")
    scored = toxicity.score_texts(docs.selectExpr("*", "'clash' as score"), toxicity.fit(docs, labels)).collect()
    for r in scored:
        assert (r.score >= 0.7) == (r.doc_id % 4 == 0)
        places = [r.text[s.start:s.end].lower() for s in r.sentences]
        assert len(places) == (r.doc_id % 4 == 0) and all("grumb" in p or "snark" in p for p in places)


def test_odd_texts_and_missing_classes(spark, texts):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "... !\n\n"), (None, "word " * 100_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(2, 0)], "doc_id long, toxic int")
    for table in (labels, labels.limit(0)):
        rows = toxicity.score_texts(docs, toxicity.fit(docs, table)).collect()
        assert len(rows) == 4 and all(0 <= r.score < 0.7 for r in rows)
    assert toxicity.score_texts(docs.limit(0), toxicity.ToxicityModel()).collect() == []
